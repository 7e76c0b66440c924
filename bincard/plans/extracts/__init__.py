"""Extracts and listings that each apply one operator to the source tables."""
