"""Add group statistics and running totals to rows, for groups of any size.

These helpers avoid windows over an entire group, which would shuffle the group into a single task.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    equal_null,
    spark_partition_id,
    struct,
    zeroifnull,
)

from waypost.functions.columns import ColumnOrName
from waypost.sources.scratch import materialize


def join_groups(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe equi-join on grouping columns, keeping the left side's join keys."""
    right_keys = {key: f"_right_{key}" for key in keys}
    conditions = [equal_null(key, right_key) for key, right_key in right_keys.items()]
    return left.join(right.withColumnsRenamed(right_keys), conditions, how).drop(
        *right_keys.values()
    )


def join_group_stats(
    df: DataFrame, stats: DataFrame, by: Sequence[str] = (), *, stored: bool = False
) -> DataFrame:
    """Add the columns of `stats`, which has at most one row per group, to each row of `df`.

    Without grouping columns, `stats` is attached as a scalar subquery. Otherwise it is materialized
    first (set `stored` if it already is), so that Spark can broadcast it if its measured size
    allows and use a skew-aware shuffle join if not.
    """
    if by:
        return join_groups(df, stats if stored else materialize(stats), by, "left")
    stats_struct = stats.select(struct("*")).scalar()
    return df.withColumn("_stats", stats_struct).select("*", "_stats.*").drop("_stats")


def with_min_max(df: DataFrame, col: ColumnOrName, by: Sequence[str] = ()) -> DataFrame:
    """Add ``_lo`` and ``_hi``, the minimum and maximum of `col` within each row's group."""
    min_max_df = df.groupBy(*by).agg(F.min(col).alias("_lo"), F.max(col).alias("_hi"))
    return join_group_stats(df, min_max_df, by)


def sketch_merge_key(df: DataFrame) -> Column:
    """Return a bucket key for partially merging per-task sketches before the final merge."""
    n_buckets = math.isqrt(df.sparkSession.sparkContext.defaultParallelism) * 4
    return spark_partition_id() % n_buckets


def with_running_total(
    df: DataFrame, order: Sequence[ColumnOrName], weight: Column, by: Sequence[str] = ()
) -> DataFrame:
    """Add ``running_total``, the cumulative sum of `weight` within each group, and ``group_total``.

    `order` should be unique within a group. Rows are range-partitioned into ranges of about equal
    size, which are summed in parallel. If a group spans several ranges, its running total in each
    range is then offset by its total in the preceding ranges.
    """
    partitioned_df = materialize(
        df.repartitionByRange(*by, *order).withColumn("_range", spark_partition_id())
    )
    # Each range is written to a separate file.
    n_ranges = len(partitioned_df.inputFiles())
    if n_ranges <= 1:
        return _sum_within_ranges(partitioned_df, order, weight, by).drop("_range")

    # Hash partitioning on the range ID would assign several ranges to some tasks, none to others.
    local_totals_df = _sum_within_ranges(
        partitioned_df.repartitionById(n_ranges, "_range"), order, weight, by
    )
    global_totals = {
        "running_total": F.col("running_total") + zeroifnull("_before"),
        "group_total": F.col("group_total") + zeroifnull("_elsewhere"),
    }
    return (
        join_groups(
            local_totals_df,
            broadcast(_compute_range_offsets(partitioned_df, weight, by)),
            ["_range", *by],
            "left",
        )
        .withColumns(global_totals)
        .drop("_range", "_before", "_elsewhere")
    )


def _sum_within_ranges(
    partitioned_df: DataFrame,
    order: Sequence[ColumnOrName],
    weight: Column,
    by: Sequence[str],
) -> DataFrame:
    range_window = Window.partitionBy("_range", *by).orderBy(*order)
    running_window = range_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = range_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return partitioned_df.withColumns(
        {
            "running_total": F.sum(weight).over(running_window),
            "group_total": F.sum(weight).over(full_window),
        }
    )


def _compute_range_offsets(
    partitioned_df: DataFrame, weight: Column, by: Sequence[str]
) -> DataFrame:
    """For each range, return each group's total weight in preceding ranges and in all other ranges.

    Only the first and last group of a range can span other ranges, so the result has at most two
    rows per shuffle partition and is safe to broadcast.
    """
    group_window = Window.partitionBy(*by)
    range_total = F.col("_own")
    return (
        partitioned_df.groupBy("_range", *by)
        .agg(F.sum(weight).alias("_own"))
        .select(
            "_range",
            *by,
            (
                F.sum(range_total).over(group_window.orderBy("_range")) - range_total
            ).alias("_before"),
            (F.sum(range_total).over(group_window) - range_total).alias("_elsewhere"),
        )
        .filter("_elsewhere != 0")
    )
