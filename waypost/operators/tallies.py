"""Exact statistics for arbitrarily large groups, computed from value counts.

Spark's built-in exact percentile buffers all of a group's distinct values in a single task. This
module computes cumulative counts over a distributed sort instead.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    ceil,
    floor,
    isnotnull,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    lit,
    percentile_approx,
    sqrt,
    when,
    zeroifnull,
)

from waypost.functions.columns import ColumnOrName, as_column
from waypost.functions.numeric import has_multiple_values, weighted_mean
from waypost.operators.groups import (
    join_group_stats,
    sketch_merge_key,
    with_running_total,
)


def count_by_value(
    df: DataFrame, col: ColumnOrName, by: Sequence[str] = ()
) -> DataFrame:
    """Count rows (``n``) per group and distinct ``value``, including null."""
    return df.groupBy(*by, as_column(col).alias("value")).agg(F.count("*").alias("n"))


def count_where(condition: Column) -> Column:
    """Count the source rows matching `condition`, as an aggregate over `count_by_value` output."""
    return zeroifnull(F.sum(when(condition, F.col("n"))))


def with_group_mean(
    counts_df: DataFrame, col: str, by: Sequence[str] = (), *, few_groups: bool = False
) -> DataFrame:
    """Add each group's mean to `count_by_value` output, as required by `sample_stddev`.

    If the number of groups is known to be small, set `few_groups` to broadcast the means without
    materializing them to disk.
    """
    means_df = counts_df.groupBy(*by).agg(weighted_mean(col, "n").alias("_mean"))
    return join_group_stats(
        counts_df,
        broadcast(means_df) if few_groups else means_df,
        by,
        stored=few_groups,
    )


def sample_stddev(col: str) -> Column:
    """Compute the sample standard deviation, as an aggregate over `with_group_mean` output.

    The result is null for groups with fewer than two non-null values.
    """
    deviation = F.col(col) - F.col("_mean")
    count = count_where(isnotnull(col))
    sum_of_squares = when(
        has_multiple_values(col), F.sum(F.col("n") * deviation * deviation)
    ).otherwise(0.0)
    return when(count > 1, sqrt(sum_of_squares / (count - 1)))


def with_cumulative_counts(counts_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add cumulative counts to `count_by_value` output, as required by `quantile`.

    Rows with a null value are kept but do not contribute to the cumulative counts.
    """
    return with_running_total(counts_df, ["value"], _non_null_count(), by)


def quantile(p: float) -> Column:
    """Compute the `p` quantile, as an aggregate over `with_cumulative_counts` output.

    The result is the linearly interpolated value at position p*(n-1).
    """
    position = (F.col("group_total") - 1) * p
    lower, upper = (
        F.min(when(F.col("running_total") > rank, F.col("value")))
        for rank in (floor(position), ceil(position))
    )
    return lower + (upper - lower) * (F.max(position) % 1)


def summary_aggregates() -> list[Column]:
    """Return count, min, quartile, mean and max aggregates for `with_cumulative_counts` output."""
    return [
        F.sum(_non_null_count()).alias("n_values"),
        F.min("value").alias("min_value"),
        quantile(0.25).alias("q1"),
        quantile(0.5).alias("median_value"),
        weighted_mean("value", "n").alias("mean_value"),
        quantile(0.75).alias("q3"),
        F.max("value").alias("max_value"),
    ]


def approx_summary_aggregates(
    col: ColumnOrName, rank_error: float = 0.0005
) -> list[Column]:
    """Approximate `summary_aggregates` over raw rows, in a single pass with bounded memory.

    Each quartile's rank is off by at most `rank_error` times the count.
    """
    quartiles = percentile_approx(col, [0.25, 0.5, 0.75], round(1 / rank_error))
    return [
        F.count(col).alias("n_values"),
        F.min(col).alias("min_value"),
        quartiles[0].alias("q1"),
        quartiles[1].alias("median_value"),
        avg(col).alias("mean_value"),
        quartiles[2].alias("q3"),
        F.max(col).alias("max_value"),
    ]


def approx_quartiles(
    df: DataFrame, col: str, by: Sequence[str], sketch_size: int = 8192
) -> DataFrame:
    """Return each group's exact count, min and max, and approximate quartiles from a KLL sketch.

    Quartiles are exact for groups of up to `sketch_size` values. For larger groups, the normalized
    rank error is below 3 / `sketch_size` with 99% confidence. Partial sketches are merged in two
    stages, so no single task has to merge every sketch of a large group. Null values and all-null
    groups are excluded.
    """
    partial_df = (
        df.filter(isnotnull(col))
        .groupBy(*by, sketch_merge_key(df).alias("_merger"))
        .agg(
            F.count("*").alias("_n"),
            F.min(col).alias("_min"),
            F.max(col).alias("_max"),
            kll_sketch_agg_double(F.col(col).cast("double"), sketch_size).alias(
                "_sketch"
            ),
        )
    )
    merged_sketch = kll_merge_agg_double("_sketch", sketch_size)
    quartiles = kll_sketch_get_quantile_double(merged_sketch, lit([0.25, 0.5, 0.75]))
    return partial_df.groupBy(*by).agg(
        F.sum("_n").alias("n_values"),
        F.min("_min").alias("min_value"),
        *[
            quartiles[i].alias(name)
            for i, name in enumerate(["q1", "median_value", "q3"])
        ],
        F.max("_max").alias("max_value"),
    )


def _non_null_count() -> Column:
    return when(isnotnull("value"), F.col("n")).otherwise(0)
