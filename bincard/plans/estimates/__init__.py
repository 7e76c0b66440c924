"""Estimates derived from the ledgers: approximate aggregates, forecasts, risk scores and segments."""
