"""Run Spark jobs concurrently when sequential execution would leave cluster cores idle."""

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Key = TypeVar("Key")
Result = TypeVar("Result")


def run_concurrently(
    spark: SparkSession, jobs: Mapping[Key, Callable[[], Result]]
) -> dict[Key, Result]:
    """Run a few independent Spark jobs, one thread each, and return their results by job key."""
    wrap_target = inheritable_thread_target(spark)
    with ThreadPoolExecutor(max_workers=len(jobs)) as pool:
        futures = {
            key: pool.submit(copy_context().run, wrap_target(job))
            for key, job in jobs.items()
        }
        return {key: future.result() for key, future in futures.items()}
