"""Histograms and color scale buckets. Bins are equal-width and include their upper edge."""

from collections.abc import Sequence
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    ceil,
    collect_list,
    greatest,
    isnotnull,
    least,
    lit,
    map_from_entries,
    map_keys,
    posexplode,
    sequence,
    struct,
    try_divide,
    try_element_at,
    unix_millis,
    when,
    zeroifnull,
)

from waypost.functions.columns import ColumnOrName, evaluate_once
from waypost.functions.numeric import clamp
from waypost.functions.parsing import finite_or_null
from waypost.operators.groups import with_min_max

# Keeps a value that lies on an edge in the lower bin despite floating-point error.
_EDGE_TOLERANCE = 1e-9


class _BinLayout(NamedTuple):
    """Bin indexes and boundaries, as expressions over ``_value``, its range, and ``_index``."""

    index_of_value: Column
    all_indexes: Column
    lower_edge: Column
    centre: Column
    upper_edge: Column


def histogram(
    df: DataFrame,
    col: ColumnOrName,
    bins: int = 30,
    align: Literal["edge", "center"] = "edge",
    by: Sequence[str] = (),
) -> DataFrame:
    """Count finite values in bins: ``bin``, ``lower_edge``, ``centre``, ``upper_edge`` and ``n``.

    With ``align="edge"`` the bins span the minimum to the maximum, and the first bin includes the
    minimum. With ``align="center"`` they are centred on multiples of range / (bins - 1), and a
    constant column gets a single bin. Empty bins are returned with a count of 0.
    """
    layout_builders = {"edge": _edge_layout, "center": _centred_layout}
    if align not in layout_builders:
        raise ValueError(f"align must be 'edge' or 'center', not {align!r}")
    if bins < 2:
        raise ValueError(f"a histogram needs at least 2 bins, not {bins}")
    layout = layout_builders[align](bins)

    values = df.select(*by, evaluate_once(finite_or_null(col)).alias("_value"))
    bin_counts = (
        with_min_max(values.filter(isnotnull("_value")), "_value", by)
        .withColumn("_index", layout.index_of_value)
        .groupBy(*by, "_lo", "_hi", "_index")
        .count()
    )
    return (
        bin_counts.groupBy(*by, "_lo", "_hi")
        .agg(map_from_entries(collect_list(struct("_index", "count"))).alias("_counts"))
        .select("*", posexplode(layout.all_indexes).alias("_position", "_index"))
        .select(
            *by,
            (F.col("_position") + 1).alias("bin"),
            layout.lower_edge.alias("lower_edge"),
            layout.centre.alias("centre"),
            layout.upper_edge.alias("upper_edge"),
            zeroifnull(try_element_at("_counts", "_index")).alias("n"),
        )
    )


def time_histogram(df: DataFrame, ts: ColumnOrName, bins: int = 30) -> DataFrame:
    """Count timestamps in centred bins over their range, measured in epoch milliseconds."""
    return histogram(df, unix_millis(ts), bins, "center")


def add_shade_buckets(
    df: DataFrame,
    col: str,
    lo: float = 0,
    hi: float = 100,
    buckets: int = 100,
    by: Sequence[str] = (),
) -> DataFrame:
    """Add ``clamped`` (`col` clamped to [`lo`, `hi`]) and its ``shade`` from 1 to `buckets`.

    The buckets span the observed range of the clamped values rather than [`lo`, `hi`], so a map
    always uses its full palette. Null and non-finite values get a null shade.
    """
    clamped_df = df.withColumn("clamped", clamp(col, lo, hi))
    shade = _clamped_bin_index(F.col("clamped"), buckets)
    return (
        with_min_max(clamped_df, "clamped", by)
        .withColumn("shade", shade)
        .drop("_lo", "_hi")
    )


def _edge_layout(bins: int) -> _BinLayout:
    lo, hi, index = map(F.col, ("_lo", "_hi", "_index"))
    width = (hi - lo) / bins
    return _BinLayout(
        index_of_value=_clamped_bin_index(F.col("_value"), bins),
        all_indexes=sequence(lit(1), lit(bins)),
        lower_edge=lo + (index - 1) * width,
        centre=lo + (index - 0.5) * width,
        upper_edge=lo + index * width,
    )


def _centred_layout(bins: int) -> _BinLayout:
    lo, hi, index = map(F.col, ("_lo", "_hi", "_index"))
    width = (hi - lo) / (bins - 1)
    centre = when(lo == hi, lo).otherwise(index * width)
    non_empty_bins = map_keys("_counts")
    return _BinLayout(
        index_of_value=zeroifnull(
            ceil(try_divide("_value", width) - 0.5 - _EDGE_TOLERANCE)
        ),
        all_indexes=sequence(array_min(non_empty_bins), array_max(non_empty_bins)),
        lower_edge=centre - width / 2,
        centre=centre,
        upper_edge=centre + width / 2,
    )


def _clamped_bin_index(value: Column, bins: int) -> Column:
    lo, hi = F.col("_lo"), F.col("_hi")
    index = ceil(try_divide((value - lo) * bins, hi - lo) - _EDGE_TOLERANCE)
    # A zero-width range gives a null index, which `greatest` turns into bin 1.
    return when(
        value.isNotNull(), least(greatest(index, lit(1)), lit(bins)).cast("int")
    )
