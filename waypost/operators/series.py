"""Time series: counts per interval, latest values and inflation adjustment."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, struct, trunc, when

from waypost.functions.columns import evaluate_once
from waypost.functions.parsing import finite_or_null
from waypost.functions.temporal import floor_time
from waypost.operators.groups import join_group_stats


def counts_per_minute(
    df: DataFrame, timestamp_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Count rows (``n_posts``) per UTC ``post_minute``. Minutes with no rows are omitted."""
    return (
        df.select(
            evaluate_once(floor_time(timestamp_col, "minute")).alias("post_minute"), *by
        )
        .filter(isnotnull("post_minute"))
        .groupBy("post_minute", *by)
        .agg(count("*").alias("n_posts"))
    )


def latest_value(
    df: DataFrame,
    time_col: str,
    value_col: str,
    by: Sequence[str] = (),
    extra_aggs: Sequence[Column] = (),
) -> DataFrame:
    """Return the latest finite value (``last_value``) and its time (``last_time``) per series.

    Ties on time are broken by the highest value. `extra_aggs` are computed over all rows in the
    series.
    """
    finite_value = finite_or_null(value_col)
    observation = struct(
        col(time_col).alias("last_time"), finite_value.alias("last_value")
    )
    latest = F.max(when(finite_value.isNotNull(), observation)).alias("_latest")
    return (
        df.groupBy(*by)
        .agg(*extra_aggs, latest)
        .select("*", "_latest.*")
        .drop("_latest")
    )


def adjust_for_inflation(
    prices_df: DataFrame, cpi_df: DataFrame, date_col: str, value_cols: Sequence[str]
) -> DataFrame:
    """Adjust `value_cols` to the latest CPI month's price level and add the ``factor`` applied.

    `cpi_df` has one ``cpi`` per ``index_month``; only positive, finite values are used. Months
    after the latest CPI month get a factor of 1, and any other month without a CPI gets null.
    """
    valid_cpi_df = cpi_df.select("index_month", "cpi").filter(finite_or_null("cpi") > 0)
    latest_cpi_df = latest_value(valid_cpi_df, "index_month", "cpi").toDF(
        "_last_month", "_last_cpi"
    )
    month = trunc(date_col, "month")
    factor = when(month > col("_last_month"), 1.0).otherwise(
        col("_last_cpi") / col("_cpi")
    )
    return (
        join_group_stats(prices_df, latest_cpi_df)
        .join(valid_cpi_df.toDF("_month", "_cpi"), month == col("_month"), "left")
        .withColumn("factor", factor)
        .withColumns(
            {name: finite_or_null(name) * col("factor") for name in value_cols}
        )
        .drop("_month", "_cpi", "_last_month", "_last_cpi")
    )
