"""Arrival delay reports: overall and by origin, carrier, state, aircraft age and manufacturer."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_distinct

from waypost.functions.numeric import pearson, weighted_mean
from waypost.functions.parsing import parse_number
from waypost.operators.binning import histogram, add_shade_buckets
from waypost.operators.lookups import impute_floor_mean
from waypost.operators.regression import regression_metrics
from waypost.operators.selection import cast_columns, drop_sentinel
from waypost.operators.tallies import (
    with_cumulative_counts,
    count_where,
    quantile,
    approx_quartiles,
    count_by_value,
)
from waypost.plans.flights import (
    DEFAULT_PLANE_AGE,
    LABEL,
    enrich_flights,
    labelled,
    with_airports,
    with_plane_age,
)
from waypost.sources.scratch import materialize, new_scratch_path
from waypost.sources.tables import read_table
from waypost.sources.versions import publish_table

MIN_BINS, MAX_BINS = 5, 50


def delay_histogram(
    spark: SparkSession, data_dir: str, *, column: str = LABEL, bins: int = 30
) -> DataFrame:
    """Count flights in equal-width bins between a column's minimum and maximum."""
    if not MIN_BINS <= bins <= MAX_BINS:
        raise ValueError(
            f"the number of bins must be from {MIN_BINS} to {MAX_BINS}, not {bins}"
        )
    flights = cast_columns(read_table(spark, data_dir, "flights"), {column: "double"})
    return histogram(flights, column, bins).selectExpr(
        "bin", "lower_edge", "upper_edge", "n AS n_flights"
    )


def flight_quartiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate arrival delay quartiles per origin, with the exact count, min and max."""
    return approx_quartiles(
        _read_labelled_flights(spark, data_dir), LABEL, ["origin"]
    ).toDF("origin", "n_flights", "min_delay", "q1", "median_delay", "q3", "max_delay")


def delay_baseline_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-carrier metrics for a baseline that predicts arrival delay = departure delay."""
    flights = cast_columns(
        _read_labelled_flights(spark, data_dir), {"dep_delay": "int"}
    )
    metrics = regression_metrics(flights, LABEL, "dep_delay", ["unique_carrier"])
    return metrics.selectExpr(
        "unique_carrier", "n_rows AS n_flights", "mse", "rmse", "r2"
    )


def delay_by_state_pair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize arrival delay and its correlation with departure delay for each state pair."""
    flights = cast_columns(
        _read_labelled_flights(spark, data_dir), {"dep_delay": "int"}
    )
    return (
        with_airports(flights, read_table(spark, data_dir, "airports"))
        .groupBy("origin_state", "dest_state")
        .agg(
            count("*").alias("n_flights"),
            F.min(LABEL).alias("min_delay"),
            avg(LABEL).alias("mean_delay"),
            F.max(LABEL).alias("max_delay"),
            pearson(LABEL, "dep_delay").alias("correlation"),
        )
    )


def delay_by_plane_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean and exact median arrival delay per aircraft age, mean-imputing missing ages."""
    flights = with_plane_age(
        _read_labelled_flights(spark, data_dir), read_table(spark, data_dir, "planes")
    )
    # Aggregate before imputing to avoid a second scan of the flights to compute the mean age.
    delay_counts = materialize(
        count_by_value(flights, LABEL, ["plane_age", "age_filled"])
    )
    imputed_df = impute_floor_mean(
        delay_counts, "plane_age", DEFAULT_PLANE_AGE, weight="n"
    )
    return (
        with_cumulative_counts(imputed_df, ["plane_age"])
        .groupBy("plane_age")
        .agg(
            F.sum("n").alias("n_flights"),
            count_where(col("age_filled")).alias("n_filled"),
            weighted_mean("value", "n").alias("mean_delay"),
            quantile(0.5).alias("median_delay"),
        )
    )


def delay_by_manufacturer(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Publish the enriched flights, and summarize fleet size, age and delays per manufacturer."""
    tables = (
        read_table(spark, data_dir, name) for name in ("flights", "airports", "planes")
    )
    enriched_df = publish_table(
        enrich_flights(*tables), output_dir or new_scratch_path(spark, "flights")
    )
    return (
        enriched_df.withColumn(LABEL, parse_number(LABEL))
        .groupBy("manufacturer")
        .agg(
            count("*").alias("n_flights"),
            count_distinct("tail_num").alias("n_aircraft"),
            avg("plane_age").alias("mean_age"),
            count(LABEL).alias("n_labelled"),
            avg(LABEL).alias("mean_delay"),
        )
    )


def state_delay_shading(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each state's shade bucket, based on the mean arrival delay of its outbound flights."""
    airports = drop_sentinel(read_table(spark, data_dir, "airports"), ["state_code"])
    state_delays = (
        _read_labelled_flights(spark, data_dir)
        .groupBy(col("origin").alias("iata"))
        .agg(count("*").alias("n"), F.sum(LABEL).alias("total"))
        .join(airports, "iata")
        .groupBy("state_code")
        .agg(
            F.sum("n").alias("n_flights"),
            (F.sum("total") / F.sum("n")).alias("mean_delay"),
        )
    )
    return add_shade_buckets(materialize(state_delays), "mean_delay").drop("clamped")


def _read_labelled_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    return labelled(read_table(spark, data_dir, "flights"))
