"""Regression models that predict a flight's arrival delay from features known at takeoff."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count, lit, stack, timestamp_seconds

from waypost.functions.columns import evaluate_once
from waypost.functions.numeric import cyclic_encode
from waypost.functions.temporal import (
    MINUTES_PER_DAY,
    ClockMode,
    hhmm_to_minutes,
    utc_date,
)
from waypost.operators.features import DEFAULT_SEED, train_test_split
from waypost.operators.regression import (
    Model,
    TrainingSet,
    fit_forest,
    fit_linear,
    forest_importances,
    linear_coefficients,
    load_model,
    predict,
    regression_metrics,
    save_model,
)
from waypost.operators.selection import append_rows, drop_nulls
from waypost.operators.tuning import cross_validate_linear
from waypost.parallelism import run_concurrently
from waypost.plans.flights import (
    AIRPORT_COLUMNS,
    LABEL,
    derive_features,
    flight_features,
    labelled,
    prepare_flights,
)
from waypost.sources.csv_files import read_flight_csv
from waypost.sources.scratch import Workspace, materialize, new_scratch_path
from waypost.sources.tables import create_literal_table, read_table
from waypost.sources.versions import publish_table

BASIC_FEATURES = (
    "dep_delay",
    "taxi_out",
    "dep_time_sin",
    "dep_time_cos",
    "day_of_week_sin",
    "origin",
    "date_epoch",
)
ENRICHED_FEATURES = (
    *BASIC_FEATURES,
    "plane_age",
    "unique_carrier",
    "dest",
    *AIRPORT_COLUMNS,
)
CATEGORICAL_FEATURES = ("unique_carrier", "origin", "dest", *AIRPORT_COLUMNS)
MODEL_TRAINERS = {"linear": fit_linear, "forest": fit_forest}
# Forecast models are trained on the years before this one.
FIRST_SCORED_YEAR = 2008

_SAMPLE_ROWS = 15
_METRICS_SCHEMA = (
    "model string, feature_set string, n_train bigint, n_test bigint,"
    " r2 double, mse double, rmse double"
)


@dataclass(frozen=True)
class ModelComparison:
    """Fitted models keyed by kind and feature set, with one row of test metrics per model."""

    models: dict[tuple[str, str], Model]
    metrics: DataFrame


@dataclass(frozen=True)
class DelayStudyResult:
    """Row counts, sample rows, coefficients and metrics returned by `run_delay_study`."""

    rows_read: int
    rows_prepared: int
    sample: DataFrame
    coefficients: DataFrame
    metrics: DataFrame

    def show(self) -> None:
        """Print the row counts and result tables."""
        print(
            f"Flights read: {self.rows_read}; with a known arrival delay: {self.rows_prepared}"
        )
        for table in (self.sample, self.coefficients, self.metrics):
            table.show()


def build_training_set(
    train: DataFrame, features: Sequence[str] = BASIC_FEATURES, *, drawn: bool = False
) -> TrainingSet:
    """Encode and materialize prepared flights for training on `features` or a subset of them."""
    categorical = [name for name in features if name in CATEGORICAL_FEATURES]
    return TrainingSet.of(train, LABEL, features, categorical, drawn=drawn)


def fit_delay_model(kind: str, train: DataFrame, **params: float) -> Model:
    """Fit the ``linear`` or ``forest`` model on the basic features. Scans `train` twice."""
    return MODEL_TRAINERS[kind](
        build_training_set(train, drawn=kind == "forest"), BASIC_FEATURES, **params
    )


def compare_delay_models(
    train: DataFrame, test: DataFrame, feature_sets: Mapping[str, Sequence[str]]
) -> ModelComparison:
    """Fit both kinds of model on each feature set, and evaluate them on the test set.

    All models use the same training and test rows: those that are valid for every model. They
    also share the category indices, standard deviations and row count.
    """
    required_features = sorted(set().union(*feature_sets.values()))
    train, test = (drop_nulls(df, [LABEL, *required_features]) for df in (train, test))
    training_set = build_training_set(train, required_features)
    training_jobs = {
        (kind, name): partial(fit, training_set, features)
        for kind, fit in MODEL_TRAINERS.items()
        for name, features in feature_sets.items()
    }
    models = run_concurrently(train.sparkSession, training_jobs)

    scored_df = training_set.categories.index(test)
    stack_args = []
    for i, ((kind, name), model) in enumerate(models.items()):
        prediction_col = f"prediction_{i}"
        scored_df = model.score_coded(scored_df).withColumn(
            prediction_col, evaluate_once("prediction")
        )
        scored_df = scored_df.drop("prediction")
        stack_args += [lit(kind), lit(name), col(prediction_col)]
    stacked = stack(lit(len(models)), *stack_args).alias(
        "model", "feature_set", "prediction"
    )
    metrics = regression_metrics(
        scored_df.select(LABEL, stacked), LABEL, by=["model", "feature_set"]
    )
    metric_rows = [
        (
            row.model,
            row.feature_set,
            training_set.n_rows,
            row.n_rows,
            row.r2,
            row.mse,
            row.rmse,
        )
        for row in metrics.collect()
    ]
    return ModelComparison(
        models, create_literal_table(train.sparkSession, metric_rows, _METRICS_SCHEMA)
    )


def run_delay_study(
    spark: SparkSession,
    path: str,
    *,
    seed: int = DEFAULT_SEED,
    clock_mode: ClockMode = "clock",
    multiline: bool = False,
) -> DelayStudyResult:
    """Prepare flights from CSV files, split them 70/30, then fit and evaluate both models.

    The files are scanned once; row counts are observed while the split is materialized.
    """
    read_observation = Observation()
    prepared_observation = Observation()
    row_count = count("*").alias("rows")
    flights = read_flight_csv(spark, path, multiline=multiline).observe(
        read_observation, row_count
    )
    prepared_df = prepare_flights(flights, clock_mode=clock_mode)
    with Workspace():
        inputs = prepared_df.select(LABEL, *BASIC_FEATURES).observe(
            prepared_observation, row_count
        )
        train, test = train_test_split(inputs, seed=seed)
        comparison = compare_delay_models(train, test, {"basic": BASIC_FEATURES})
    return DelayStudyResult(
        rows_read=read_observation.get["rows"],
        rows_prepared=prepared_observation.get["rows"],
        sample=prepared_df.limit(_SAMPLE_ROWS),
        coefficients=linear_coefficients(spark, comparison.models["linear", "basic"]),
        metrics=comparison.metrics.drop("feature_set"),
    )


def compare_clock_modes(
    flights: DataFrame, seed: int = DEFAULT_SEED
) -> tuple[DataFrame, DataFrame]:
    """Evaluate both models under both time parsing modes, on the same split of the raw flights.

    Returns the metrics and the linear coefficients, each with a ``clock_mode`` column.
    """
    spark = flights.sparkSession
    common_features = [
        name for name in BASIC_FEATURES if not name.startswith("dep_time")
    ]
    features = derive_features(
        labelled(flights).withColumn("clock_text", col("dep_time"))
    )
    modes = ("clock", "overlap")
    minute_cols = {
        f"{mode}_minutes": hhmm_to_minutes("clock_text", mode) for mode in modes
    }

    def evaluate_mode(
        mode: ClockMode, splits: Sequence[DataFrame]
    ) -> tuple[DataFrame, DataFrame]:
        encoded_time = cyclic_encode(f"{mode}_minutes", MINUTES_PER_DAY)
        time_features = {
            "dep_time_sin": encoded_time["sin"],
            "dep_time_cos": encoded_time["cos"],
        }
        train, test = (
            drop_nulls(split, [*common_features, f"{mode}_minutes"]).withColumns(
                time_features
            )
            for split in splits
        )
        comparison = compare_delay_models(train, test, {"basic": BASIC_FEATURES})
        linear_model = comparison.models["linear", "basic"]
        mode_col = lit(mode).alias("clock_mode")
        # Every usable training row was fitted, but test rows with an unseen origin weren't scored.
        n_usable = (
            lit(linear_model.n_rows + test.count()).cast("bigint").alias("n_usable")
        )
        metrics = comparison.metrics.select(
            mode_col, "model", n_usable, "n_train", "n_test", "r2", "mse", "rmse"
        )
        return metrics, linear_coefficients(spark, linear_model).select(mode_col, "*")

    with Workspace():
        inputs = features.select(LABEL, *common_features, "clock_text")
        splits = train_test_split(inputs, seed=seed, derived=minute_cols)
        evaluation_jobs = {mode: partial(evaluate_mode, mode, splits) for mode in modes}
        metrics, coefficients = zip(*run_concurrently(spark, evaluation_jobs).values())
    return append_rows(*metrics), append_rows(*coefficients)


def train_forecast(
    kind: str,
    flights: DataFrame,
    model_dir: str,
    first_scored_year: int = FIRST_SCORED_YEAR,
) -> None:
    """Fit a model on raw flights before `first_scored_year`; save it with its encoding and scaling.

    If there are no such flights, every origin is unseen and the model produces no predictions.
    """
    historical_df = prepare_flights(flights).filter(
        col("flight_year") < first_scored_year
    )
    with Workspace():
        train = drop_nulls(_materialize_model_inputs(historical_df), BASIC_FEATURES)
        save_model(flights.sparkSession, fit_delay_model(kind, train), model_dir)


def forecast(
    flights: DataFrame, model_dir: str, first_scored_year: int = FIRST_SCORED_YEAR
) -> DataFrame:
    """Score raw flights (batch or streaming) from `first_scored_year` onward with a saved model."""
    scoring_df = prepare_flights(flights).filter(
        col("flight_year") >= first_scored_year
    )
    return predict(load_model(flights.sparkSession, model_dir), scoring_df).select(
        utc_date(timestamp_seconds("date_epoch")).alias("flight_date"),
        "unique_carrier",
        "flight_num",
        "origin",
        "dep_delay",
        LABEL,
        "prediction",
    )


def delay_linear_predictions(
    spark: SparkSession, data_dir: str, *, model_dir: str | None = None
) -> DataFrame:
    """Train, save and reload a linear model, then predict delays from `FIRST_SCORED_YEAR` on."""
    return _train_and_forecast("linear", spark, data_dir, model_dir)


def delay_forest_predictions(
    spark: SparkSession, data_dir: str, *, model_dir: str | None = None
) -> DataFrame:
    """Train, save and reload a random forest, then predict delays from `FIRST_SCORED_YEAR` on."""
    return _train_and_forecast("forest", spark, data_dir, model_dir)


def delay_linear_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the coefficients and intercept of a linear model fitted on all flights."""
    with Workspace():
        model = fit_delay_model(
            "linear", _materialize_model_inputs(flight_features(spark, data_dir))
        )
    n_rows = lit(model.n_rows).cast("bigint")
    return linear_coefficients(spark, model).withColumn("n_rows", n_rows)


def delay_forest_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feature importances of a random forest fitted on all flights."""
    with Workspace():
        model = fit_delay_model(
            "forest", _materialize_model_inputs(flight_features(spark, data_dir))
        )
    return forest_importances(spark, model)


def delay_models_enriched(
    spark: SparkSession, data_dir: str, *, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Evaluate both models with and without carrier, destination, airport and plane age features."""
    features = prepare_flights(
        read_table(spark, data_dir, "flights", spread=True),
        read_table(spark, data_dir, "airports"),
        read_table(spark, data_dir, "planes"),
    )
    feature_sets = {"basic": BASIC_FEATURES, "enriched": ENRICHED_FEATURES}
    with Workspace():
        train, test = train_test_split(
            features.select(LABEL, *ENRICHED_FEATURES), seed=seed
        )
        return compare_delay_models(train, test, feature_sets).metrics


def delay_models_clock_comparison(
    spark: SparkSession,
    data_dir: str,
    *,
    seed: int = DEFAULT_SEED,
    output_dir: str | None = None,
) -> DataFrame:
    """Evaluate both models under correct and legacy time parsing, and publish the coefficients."""
    flights = read_table(spark, data_dir, "flights", spread=True)
    metrics, coefficients = compare_clock_modes(flights, seed)
    publish_table(
        coefficients.coalesce(1), output_dir or new_scratch_path(spark, "coefficients")
    )
    return metrics


def delay_model_tuning(
    spark: SparkSession,
    data_dir: str,
    *,
    penalties: Sequence[float] = (0.03, 0.3, 3.0),
    mixes: Sequence[float] = (0.0, 0.8, 1.0),
    folds: int = 3,
    model_dir: str | None = None,
) -> DataFrame:
    """Grid search the linear model, save the refitted best, and return each trial's mean CV RMSE."""
    numeric_features = [name for name in BASIC_FEATURES if name != "origin"]
    with Workspace():
        train = drop_nulls(
            _materialize_model_inputs(flight_features(spark, data_dir)), BASIC_FEATURES
        )
        trials = cross_validate_linear(
            train, LABEL, numeric_features, "origin", penalties, mixes, folds
        )
        best = min(trials)
        model = fit_delay_model(
            "linear", train, regParam=best.penalty, elasticNetParam=best.mix
        )
        save_model(spark, model, model_dir or new_scratch_path(spark, "tuned-model"))
    return create_literal_table(
        spark,
        [(t.penalty, t.mix, t.n_rows, t.mean_rmse, t is best) for t in trials],
        "penalty double, mix double, n_rows bigint, mean_rmse double, is_best boolean",
    )


def _materialize_model_inputs(features: DataFrame) -> DataFrame:
    """Materialize the label and basic features so training passes don't re-parse the raw text."""
    return materialize(features.select(LABEL, *BASIC_FEATURES))


def _train_and_forecast(
    kind: str, spark: SparkSession, data_dir: str, model_dir: str | None
) -> DataFrame:
    flights = read_table(spark, data_dir, "flights", spread=True)
    model_dir = model_dir or new_scratch_path(spark, f"{kind}-model")
    train_forecast(kind, flights, model_dir)
    return forecast(flights, model_dir)
