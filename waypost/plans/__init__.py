"""Batch jobs and reports.

Functions that take ``(spark, data_dir)`` are report entry points that read the Parquet tables in a
data directory; their keyword arguments configure the report. The other functions take DataFrames
or file paths. The ``sql`` directory holds DuckDB SQL implementations of reports, which the tests
compare with the Spark results.
"""
