"""Batch jobs that write tables.

Every job validates its sources before writing and is idempotent: it can be rerun after an
interruption without losing or duplicating rows.
"""
