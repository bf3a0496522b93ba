"""Materialized views for a set of charts, stored together in one version of an output directory."""

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from waypost.operators.selection import append_rows
from waypost.parallelism import run_concurrently
from waypost.sources.versions import VersionedFolder


def write_views(
    spark: SparkSession,
    view_builders: Mapping[str, Callable[[], DataFrame]],
    version_dir: str,
) -> None:
    """Build all views concurrently and write each as Parquet to a subdirectory named after it."""

    def write_view(name: str) -> None:
        view_builders[name]().write.parquet(f"{version_dir}/{name}")

    run_concurrently(spark, {name: partial(write_view, name) for name in view_builders})


def read_view(spark: SparkSession, output_dir: str, name: str) -> DataFrame:
    """Read a view from the latest published version."""
    return spark.read.parquet(
        f"{VersionedFolder(spark, output_dir).current().path}/{name}"
    )


def summarize_views(
    spark: SparkSession, output_dir: str, view_measures: Mapping[str, str]
) -> DataFrame:
    """Return each view's row count and the sum and maximum of its measure column."""
    summaries = [
        read_view(spark, output_dir, name).agg(
            lit(name).alias("view_name"),
            count("*").alias("n_rows"),
            F.sum(measure_col).cast("double").alias("total"),
            F.max(measure_col).cast("double").alias("peak"),
        )
        for name, measure_col in view_measures.items()
    ]
    return append_rows(*summaries)
