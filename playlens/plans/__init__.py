"""Predefined queries over a directory of tables, each a function taking ``(spark, data_dir)``.

Queries that can be expressed in SQL have a matching ``*_SQL`` constant in DuckDB's dialect, and
the tests verify that both return the same rows.
"""
