"""Stock queries, each built as a lazy DataFrame plan over a mapping of source tables.

Every subpackage has a ``reports`` module, which binds its plans to a table directory and a run,
and an ``sql`` directory with the equivalent queries in plain SQL.
"""
