"""Sinks for tables written by partition overwrite or upserted by key."""
