"""All jobs and reports, exposed as functions of ``(spark, data_dir)`` that return a DataFrame.

Queries run with default settings on a directory of Parquet tables, using the dates in
``simrec.queries.standard``. Output is written to a new path under the shared directory. Where a
result can be expressed in SQL, the companion ``_sql`` module provides the DuckDB equivalent.
"""
