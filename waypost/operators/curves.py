"""Univariate Gaussian kernel density estimation (KDE)."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    exp,
    explode,
    floor,
    greatest,
    isnotnull,
    least,
    lit,
    nullifzero,
    posexplode,
    sequence,
    try_divide,
    zeroifnull,
)

from waypost.functions.columns import ColumnOrName
from waypost.functions.parsing import finite_or_null
from waypost.operators.groups import join_group_stats, join_groups
from waypost.operators.tallies import (
    with_cumulative_counts,
    quantile,
    sample_stddev,
    count_by_value,
    with_group_mean,
)
from waypost.sources.scratch import materialize

# At ten bandwidths the kernel is 2e-22 of its peak, which is negligible in double precision.
_KERNEL_CUTOFF = 10
# At this resolution, the binning error is about 1% at the kernel cutoff and far less near the peak.
_BINS_PER_BANDWIDTH = 32


def density_1d(
    df: DataFrame,
    col: ColumnOrName,
    bandwidth: float | None = None,
    points: int = 512,
    by: Sequence[str] = (),
    binned: bool = False,
) -> DataFrame:
    """Estimate each group's density at evenly spaced points from its minimum to its maximum.

    Returns ``point_no``, ``x``, ``density``, ``bandwidth`` and ``n_values``. Groups with fewer
    than two finite values are omitted. The default bandwidth is Silverman's (1986) rule.

    The table is scanned once to count its distinct values, and each value then contributes to the
    points within the kernel cutoff. With `binned`, linear binning is applied first, which bounds
    that work regardless of the column's cardinality.
    """
    if points < 2:
        raise ValueError(f"a curve needs at least 2 points, not {points}")
    if bandwidth is not None and not bandwidth > 0:
        raise ValueError(f"the bandwidth must be positive, not {bandwidth}")

    value_counts = with_cumulative_counts(
        count_by_value(df, finite_or_null(col), by).filter(isnotnull("value")), by
    )
    curve_params = materialize(
        _compute_curve_params(value_counts, bandwidth, points, by)
    )
    weighted_values = join_group_stats(
        value_counts.select(*by, "value", "n"), curve_params, by, stored=True
    )
    if binned:
        weighted_values = join_group_stats(
            _apply_linear_binning(weighted_values, by), curve_params, by, stored=True
        )

    x = F.col("start") + F.col("point_no") * F.col("spacing")
    distance = (x - F.col("value")) / F.col("bandwidth")
    kernel_sums = (
        weighted_values.filter(isnotnull("bandwidth"))
        .repartition(df.sparkSession.sparkContext.defaultParallelism, *by, "value")
        .withColumn("point_no", explode(_points_within_cutoff(points)))
        .groupBy(*by, "point_no")
        .agg(F.sum(F.col("n") * exp(distance * distance * -0.5)).alias("height"))
    )
    all_points = curve_params.withColumn(
        "point_no", explode(sequence(lit(0), lit(points - 1)))
    )
    normalizer = F.col("n_values") * F.col("bandwidth") * math.sqrt(math.tau)
    return join_groups(all_points, kernel_sums, [*by, "point_no"], "left").select(
        *by,
        "point_no",
        x.alias("x"),
        (zeroifnull("height") / normalizer).alias("density"),
        "bandwidth",
        "n_values",
    )


def _compute_curve_params(
    value_counts: DataFrame, bandwidth: float | None, points: int, by: Sequence[str]
) -> DataFrame:
    """Compute each group's value count, bandwidth, first evaluation point and point spacing."""
    if bandwidth is None:
        value_counts = with_group_mean(value_counts, "value", by)
    bandwidth_expr = (
        _silverman_bandwidth() if bandwidth is None else lit(float(bandwidth))
    )
    return (
        value_counts.groupBy(*by)
        .agg(
            F.sum("n").alias("n_values"),
            bandwidth_expr.alias("bandwidth"),
            F.min("value").alias("start"),
            ((F.max("value") - F.min("value")) / (points - 1)).alias("spacing"),
        )
        .filter("n_values >= 2")
    )


def _silverman_bandwidth() -> Column:
    stddev = sample_stddev("value")
    spread = least(stddev, (quantile(0.75) - quantile(0.25)) / 1.34)
    scale = coalesce(nullifzero(spread), nullifzero(stddev), lit(1.0))
    return scale * 0.9 * F.pow(F.sum("n"), -0.2)


def _apply_linear_binning(weighted_values: DataFrame, by: Sequence[str]) -> DataFrame:
    """Split each value's count linearly between the two nearest nodes of a fine grid."""
    step = F.col("bandwidth") / _BINS_PER_BANDWIDTH
    position = (F.col("value") - F.col("start")) / step
    fraction = position % 1
    is_upper = F.col("is_upper")
    node = F.col("start") + (position - fraction + is_upper) * step
    return (
        weighted_values.select(
            "*", posexplode(array(1 - fraction, fraction)).alias("is_upper", "share")
        )
        .select(*by, node.alias("value"), (F.col("n") * F.col("share")).alias("n"))
        .groupBy(*by, "value")
        .agg(F.sum("n").alias("n"))
    )


def _points_within_cutoff(points: int) -> Column:
    offset = F.col("value") - F.col("start")
    radius = F.col("bandwidth") * _KERNEL_CUTOFF
    # If all values are equal, the divisions return null and the range covers every point.
    first = greatest(floor(try_divide(offset - radius, "spacing")), lit(0))
    last = least(ceil(try_divide(offset + radius, "spacing")), lit(points - 1))
    return sequence(first.cast("int"), last.cast("int"))
