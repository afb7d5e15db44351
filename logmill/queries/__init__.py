"""Predefined queries over a directory of Parquet tables. Each takes ``(spark, tables_dir)``.

The tables are defined in ``logmill.sources.tables``. The directory is read-only: query output and
learned state go to the application's scratch space. For queries that can be expressed in plain SQL,
the ``*_sql`` modules provide an equivalent DuckDB statement as an independent check.
"""
