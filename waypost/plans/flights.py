"""Transform raw, all-string flight records into typed and enriched features."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnull

from waypost.functions.columns import evaluate_once
from waypost.functions.numeric import cyclic_encode
from waypost.functions.parsing import parse_number
from waypost.functions.temporal import (
    MINUTES_PER_DAY,
    ClockMode,
    epoch_from_parts,
    hhmm_to_minutes,
    is_weekend,
)
from waypost.operators.lookups import enrich_by_role, enrich_with_age, impute_floor_mean
from waypost.operators.selection import (
    cast_columns,
    drop_sentinel,
    fill_constant,
    filter_not_null,
    project,
)
from waypost.sources.schemas import LEAKAGE_COLUMNS, STUDY_COLUMNS
from waypost.sources.tables import read_table

LABEL = "arr_delay"
CLOCK_COLUMNS = ("dep_time", "crs_dep_time", "crs_arr_time")
AIRPORT_COLUMNS = ("origin_city", "origin_state", "dest_city", "dest_state")
# Fallbacks for a missing taxi-out time (minutes), and for plane age when all ages are missing.
DEFAULT_TAXI_OUT = 15
DEFAULT_PLANE_AGE = 10

CYCLIC_FEATURES = (
    *(
        f"{time_col}_{component}"
        for time_col in CLOCK_COLUMNS
        for component in ("sin", "cos")
    ),
    "day_of_week_sin",
)
FEATURE_COLUMNS = (
    "flight_year",
    "unique_carrier",
    "flight_num",
    "tail_num",
    "origin",
    "dest",
    "crs_elapsed_time",
    LABEL,
    "dep_delay",
    "distance",
    "taxi_out",
    "is_weekend",
    "date_epoch",
    *CYCLIC_FEATURES,
)

_INTEGER_COLUMNS = (
    "flight_year",
    "flight_month",
    "day_of_month",
    "day_of_week",
    "crs_elapsed_time",
    "dep_delay",
    "distance",
    "taxi_out",
)
# Maps each cyclic feature to its (source column, period).
_CYCLES = {
    **{time_col: (time_col, MINUTES_PER_DAY) for time_col in CLOCK_COLUMNS},
    "day_of_week": ("day_of_week", 7),
    "month": ("flight_month", 12),
    "day_of_month": ("day_of_month", 31),
}


def labelled(flights: DataFrame) -> DataFrame:
    """Parse the arrival delay as a number and drop flights where it is missing or invalid."""
    return filter_not_null(
        flights.withColumn(LABEL, evaluate_once(parse_number(LABEL))), LABEL
    )


def derive_features(flights: DataFrame, clock_mode: ClockMode = "clock") -> DataFrame:
    """Cast the columns known at departure and add all candidate features. No rows are dropped.

    Columns that would leak the label (arrival delay) are removed.
    """
    projected_df = project(flights, drop=(*LEAKAGE_COLUMNS, "cancelled"))
    typed_df = cast_columns(
        projected_df, dict.fromkeys(_INTEGER_COLUMNS, "int")
    ).withColumns(
        {time_col: hhmm_to_minutes(time_col, clock_mode) for time_col in CLOCK_COLUMNS}
    )
    # Split parsing and derivation into separate codegen methods; combined they near the JIT limit.
    typed_df = typed_df.withColumn("dep_time", evaluate_once("dep_time"))
    derived_cols = {
        "is_weekend": is_weekend("day_of_week"),
        "date_epoch": epoch_from_parts("flight_year", "flight_month", "day_of_month"),
    }
    for feature, (source_col, period) in _CYCLES.items():
        encoded = cyclic_encode(source_col, period)
        derived_cols |= {
            f"{feature}_sin": encoded["sin"],
            f"{feature}_cos": encoded["cos"],
        }
    return fill_constant(typed_df, {"taxi_out": DEFAULT_TAXI_OUT}).withColumns(
        derived_cols
    )


def with_airports(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Add the city and state of each flight's origin and destination."""
    column_mapping = {"city": "city", "state_code": "state"}
    return enrich_by_role(flights, airports, ["origin", "dest"], "iata", column_mapping)


def with_plane_age(flights: DataFrame, planes: DataFrame) -> DataFrame:
    """Add ``manufacturer``, ``plane_age`` and an ``age_filled`` flag for missing ages."""
    enriched_df = enrich_with_age(
        flights,
        planes,
        "tail_num",
        "flight_year",
        "built_year",
        "plane_age",
        ["manufacturer"],
    )
    return enriched_df.withColumn("age_filled", isnull("plane_age"))


def enrich_flights(
    flights: DataFrame, airports: DataFrame, planes: DataFrame
) -> DataFrame:
    """Drop flights with missing values, then add airport locations and plane manufacturer and age.

    Missing ages are imputed with the mean age across the remaining flights, rounded down.
    """
    complete_df = drop_sentinel(
        flights, [name for name in STUDY_COLUMNS if name != "cancelled"]
    )
    imputed_df = impute_floor_mean(
        with_plane_age(complete_df, planes), "plane_age", DEFAULT_PLANE_AGE
    )
    return with_airports(imputed_df, airports)


def prepare_flights(
    flights: DataFrame,
    airports: DataFrame | None = None,
    planes: DataFrame | None = None,
    clock_mode: ClockMode = "clock",
) -> DataFrame:
    """Build the feature table: one typed row per flight with a valid arrival delay.

    If both lookup tables are given, flights are first filtered and enriched by `enrich_flights`.
    """
    if (airports is None) != (planes is None):
        raise ValueError("give both airports and planes, or neither")
    output_cols = FEATURE_COLUMNS
    if airports is not None:
        flights = enrich_flights(flights, airports, planes)
        output_cols += (*AIRPORT_COLUMNS, "plane_age")
    return project(derive_features(labelled(flights), clock_mode), keep=output_cols)


def flight_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the typed feature table used to train the delay models."""
    return prepare_flights(read_table(spark, data_dir, "flights", spread=True))


def flight_features_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the feature table with legacy ``overlap`` time parsing, to reproduce older models."""
    flights = read_table(spark, data_dir, "flights", spread=True)
    return prepare_flights(flights, clock_mode="overlap")
