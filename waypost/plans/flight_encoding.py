"""Feature encoding steps for the delay models, each exposed as a table for inspection."""

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, get, unwrap_udt

from waypost.operators.features import (
    DEFAULT_SEED,
    Categories,
    assemble_features,
    assign_split,
    category_indexes,
    index_categories,
    one_hot,
    scale_features,
)
from waypost.operators.profiling import correlate_with
from waypost.operators.selection import cast_columns, rename_columns
from waypost.plans.delay_models import (
    BASIC_FEATURES,
    CATEGORICAL_FEATURES,
    FIRST_SCORED_YEAR,
)
from waypost.plans.flights import (
    CLOCK_COLUMNS,
    LABEL,
    flight_features,
    labelled,
    with_airports,
)
from waypost.sources.scratch import materialize
from waypost.sources.tables import read_table

# Natural key of a flight: rows that match on these columns describe the same flight.
FLIGHT_KEY = (
    "flight_year",
    "flight_month",
    "day_of_month",
    "unique_carrier",
    "flight_num",
    "origin",
)
# Numeric codes whose order and differences are not necessarily meaningful.
PLAIN_CODES = (
    "flight_month",
    "day_of_month",
    "day_of_week",
    *CLOCK_COLUMNS,
    "flight_num",
)


def one_hot_encode_origins(
    flights: DataFrame, first_scored_year: int = FIRST_SCORED_YEAR
) -> DataFrame:
    """Fit a one-hot origin encoder on flights before ``first_scored_year`` and encode the rest.

    Adds ``origin_index`` and ``origin_vector``. Flights with an unseen origin are dropped.
    """
    typed_df = cast_columns(labelled(flights), {"flight_year": "int"})
    is_train = col("flight_year") < first_scored_year
    return one_hot(typed_df.filter(is_train), typed_df.filter(~is_train), ["origin"])


def with_scaled_features(features: DataFrame) -> DataFrame:
    """Add ``scaled_features``, the linear model's input vector scaled to unit variance."""
    indexed_df = index_categories(features, features, ["origin"])
    input_cols = [
        "origin_index" if name == "origin" else name for name in BASIC_FEATURES
    ]
    assembled_df = assemble_features(indexed_df, input_cols)
    return scale_features(assembled_df, assembled_df)


def flight_train_test_split(
    spark: SparkSession,
    data_dir: str,
    *,
    train_fraction: float = 0.7,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Assign each labelled flight to the train or test set using a reproducible random split."""
    flights = labelled(read_table(spark, data_dir, "flights")).select(
        *FLIGHT_KEY, LABEL
    )
    return assign_split(flights, train_fraction, seed, FLIGHT_KEY)


def flight_category_indexes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the category index assigned to each carrier, airport, city and state."""
    flights = labelled(read_table(spark, data_dir, "flights"))
    enriched_df = with_airports(flights, read_table(spark, data_dir, "airports"))
    return rename_columns(
        category_indexes(enriched_df, CATEGORICAL_FEATURES), {"n_rows": "n_flights"}
    )


def flight_code_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Pearson's r between the arrival delay and each numeric code and category index."""
    flights = labelled(read_table(spark, data_dir, "flights", spread=True))
    enriched_df = with_airports(flights, read_table(spark, data_dir, "airports"))
    categories = Categories.learn(enriched_df, CATEGORICAL_FEATURES)
    typed_df = cast_columns(enriched_df, dict.fromkeys(PLAIN_CODES, "int"))
    feature_cols = [*PLAIN_CODES, *map(categories.coded, CATEGORICAL_FEATURES)]
    return correlate_with(
        categories.index(typed_df, keep_unseen=True), LABEL, feature_cols
    )


def flight_origin_one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size and non-zero index of each encoded flight's one-hot origin vector."""
    # Read both from the sparse vector's underlying struct to avoid converting it to dense.
    vector = unwrap_udt("origin_vector")
    return one_hot_encode_origins(read_table(spark, data_dir, "flights")).select(
        *FLIGHT_KEY[1:],
        "origin_index",
        vector["size"].alias("vector_size"),
        get(vector["indices"], 0).alias("hot_position"),
    )


def flight_scaled_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand each flight's scaled feature vector into one column per feature."""
    passthrough_cols = ["unique_carrier", "flight_num", "origin", "date_epoch", LABEL]
    required_cols = dict.fromkeys([*passthrough_cols, *BASIC_FEATURES])
    scaled_df = with_scaled_features(
        materialize(flight_features(spark, data_dir).select(*required_cols))
    )
    scaled_exprs = [
        f"scaled[{i}] AS {name}_scaled" for i, name in enumerate(BASIC_FEATURES)
    ]
    return scaled_df.withColumn(
        "scaled", vector_to_array("scaled_features")
    ).selectExpr(*passthrough_cols, *scaled_exprs)
