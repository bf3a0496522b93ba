"""Structured Streaming jobs that consume a live feed.

Each job stores its output and checkpoint in one directory. When restarted on that directory, it
resumes from the checkpoint and processes every message exactly once. Functions that take
``(spark, data_dir)`` run their job over the table in the data directory and return the final
result. The ``sql`` directory has equivalent DuckDB queries, which the tests compare against.
"""
