"""Audits of source data inconsistencies and the errors they cause in the stock jobs."""
