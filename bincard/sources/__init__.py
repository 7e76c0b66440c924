"""Data sources: declared schemas, file and database readers, and stored parameterized queries."""
