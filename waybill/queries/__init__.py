"""Predefined queries over a directory of the standard tables.

Every query is a function of ``(spark, tables_dir)``. It runs a job with the default settings,
writes to a new scratch directory, and returns the output as flattened rows. Each ``x_sql`` module
provides DuckDB reference SQL for module ``x``, which the tests compare against.
"""
