"""Profiling and exploratory analysis of the raw flight data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull

from waypost.functions.parsing import parse_number
from waypost.functions.temporal import hhmm_to_minutes
from waypost.operators import profiling
from waypost.operators.selection import rename_columns
from waypost.plans.flights import (
    CLOCK_COLUMNS,
    CYCLIC_FEATURES,
    LABEL,
    derive_features,
    labelled,
)
from waypost.sources.csv_files import read_csv
from waypost.sources.schemas import FLIGHT_COLUMNS, STUDY_COLUMNS
from waypost.sources.tables import read_table

MEASURE_COLUMNS = (LABEL, "dep_delay", "crs_elapsed_time", "distance", "taxi_out")
CANDIDATE_FEATURES = (
    "flight_year",
    "crs_elapsed_time",
    "dep_delay",
    "distance",
    "taxi_out",
    "date_epoch",
    "is_weekend",
    *CYCLIC_FEATURES,
    "day_of_week_cos",
    "month_sin",
    "month_cos",
    "day_of_month_sin",
    "day_of_month_cos",
)


def infer_csv_types(
    spark: SparkSession, path: str, *, multiline: bool = False
) -> DataFrame:
    """Infer each CSV column's type from all its values, with and without the ``NA`` marker.

    Spark's schema inference treats a numeric column as a string if it contains a single ``NA``,
    which is why the flight jobs read strings and cast them explicitly.
    """
    raw_df = read_csv(spark, path, infer_types=False, multiline=multiline)
    return profiling.infer_types(raw_df, raw_df.columns)


def flight_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute missing-value counts and summary statistics for each delay study column."""
    flights = read_table(spark, data_dir, "flights")
    return profiling.describe_columns(
        flights, STUDY_COLUMNS, profiling.missing_value_aggregates()
    )


def flight_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute value counts for the delay study columns and the cancellation code."""
    flights = read_table(spark, data_dir, "flights")
    return profiling.value_counts(flights, [*STUDY_COLUMNS, "cancellation_code"])


def flight_distinct_counts_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each column's cardinality to identify candidate categorical features."""
    return profiling.distinct_counts(
        read_table(spark, data_dir, "flights"), FLIGHT_COLUMNS
    )


def flight_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact min, quartiles, mean and max of delays, durations and distance."""
    return profiling.quartile_summary(
        read_table(spark, data_dir, "flights"), MEASURE_COLUMNS
    )


def flight_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the flights dropped by each filter that the delay models require."""
    stages = {
        "labelled": parse_number(LABEL).isNotNull(),
        "dated": isnotnull("date_epoch") & isnotnull("day_of_week"),
        "timed": isnotnull("dep_delay") & isnotnull("dep_time"),
        "usable": isnotnull("origin"),
    }
    return profiling.count_rows_by_stage(
        derive_features(read_table(spark, data_dir, "flights")), stages
    )


def flight_delay_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Pearson's r between the arrival delay and each candidate feature."""
    features = derive_features(
        labelled(read_table(spark, data_dir, "flights", spread=True))
    )
    return profiling.correlate_with(features, LABEL, CANDIDATE_FEATURES)


def flight_clock_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each HHMM string's correct minutes after midnight with its legacy overlap value."""
    counts = profiling.value_counts(
        read_table(spark, data_dir, "flights"), CLOCK_COLUMNS
    ).dropna()
    return rename_columns(counts, {"column_value": "clock_text"}).withColumns(
        {
            f"{mode}_minutes": hhmm_to_minutes("clock_text", mode)
            for mode in ("clock", "overlap")
        }
    )
