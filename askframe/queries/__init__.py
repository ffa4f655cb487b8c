"""Predefined jobs over a directory of the standard input tables (see `askframe.sources.inputs`).

Each takes `(spark, data_dir)` and returns a DataFrame. Intermediate tables are written to a new path in the shared
scratch directory; call `askframe.plans` functions directly to choose the location. Each module's `_sql` counterpart
provides equivalent DuckDB queries for the results that can be expressed in SQL.
"""
