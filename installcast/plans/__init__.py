"""Predefined queries over a directory of click tables.

Each query is a function of `(spark, tables_dir)` that returns a DataFrame. Queries that write
data use the session's scratch space; the underlying jobs take an output directory instead.

Where a result can be expressed in SQL, a `*_SQL` constant next to the query provides a DuckDB
reference implementation that is not designed to scale. The tests check that the two agree.
"""
