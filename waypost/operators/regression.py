"""Train, persist and evaluate regression models.

Models score rows containing the raw feature columns. Category mappings are kept in a table that is
joined to those rows, so there is no limit on cardinality.
"""

import json
import math
from collections.abc import Sequence
from dataclasses import dataclass, field
from itertools import islice

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import ElementwiseProduct, VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, RandomForestRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    lit,
    sqrt,
    stddev,
    try_divide,
    var_pop,
    when,
    zeroifnull,
)

from waypost.functions.numeric import has_multiple_values
from waypost.operators.features import DEFAULT_SEED, Categories, with_random_draw
from waypost.operators.forest import train_random_forest
from waypost.sources.filesystem import Folder
from waypost.sources.scratch import Workspace, materialize, materialize_with_metrics
from waypost.sources.tables import create_literal_table
from waypost.sources.versions import VersionedFolder

LINEAR_SETTINGS = {"maxIter": 100, "regParam": 0.3, "elasticNetParam": 0.8, "tol": 1e-9}
FOREST_SETTINGS = {"numTrees": 8, "maxDepth": 8, "maxBins": 28, "seed": DEFAULT_SEED}

# MLlib's random forest caches 4 bytes per row per one-hot column, so this limit equals 1 GB.
_MOST_EXPANDED_CELLS = 250_000_000
_MIN_FOREST_CELLS_PER_TASK = 500_000


@dataclass(frozen=True)
class TrainingSet:
    """Materialized training data with indexed categorical features, reusable across fits."""

    rows: DataFrame
    label: str
    categories: Categories
    deviations: dict[str, float]
    n_rows: int

    @classmethod
    def of(
        cls,
        train: DataFrame,
        label: str,
        features: Sequence[str],
        categorical: Sequence[str] = (),
        *,
        drawn: bool = False,
    ) -> "TrainingSet":
        """Index the `categorical` subset of `features` by frequency, then drop rows with nulls.

        Rows from a train/test split keep their random ``draw`` column, so `fit_forest` does not
        need to generate one. For other inputs, set `drawn` to materialize the same ``draw`` values
        that `fit_forest` would generate.
        """
        categories = Categories.learn(train, categorical)
        non_null_df = train.select(
            label, *features, *{"draw"} & {*train.columns}
        ).dropna()
        indexed_df = categories.index(non_null_df).drop(*categorical)
        if drawn and "draw" not in indexed_df.columns:
            indexed_df = with_random_draw(indexed_df)
        stddev_aggregates = [
            zeroifnull(stddev(categories.coded(name))) for name in features
        ]
        rows, (n_rows, *stddevs) = materialize_with_metrics(
            indexed_df, count("*"), *stddev_aggregates
        )
        return cls(rows, label, categories, dict(zip(features, stddevs)), n_rows)


@dataclass(frozen=True)
class Model:
    """An MLlib pipeline and its category mappings. `pipeline` is None if training had no rows.

    The optional `prediction` expression matches the pipeline's output without building a feature
    vector for each row.
    """

    features: list[str]
    categories: Categories
    n_rows: int
    pipeline: PipelineModel | None
    prediction: Column | None = field(default=None, compare=False)

    def score_coded(self, indexed_df: DataFrame) -> DataFrame:
        """Add ``prediction`` to rows whose categorical features are already indexed."""
        if self.pipeline is None:
            return indexed_df.withColumn("prediction", lit(None).cast("double")).filter(
                lit(False)
            )
        if self.prediction is None:
            return self.pipeline.transform(indexed_df).select(
                *indexed_df.columns, "prediction"
            )
        non_null_df = indexed_df.dropna(
            subset=[self.categories.coded(name) for name in self.features]
        )
        return non_null_df.select("*", self.prediction.alias("prediction"))


def fit_linear(
    train: TrainingSet, features: Sequence[str], **params: float | str
) -> Model:
    """Fit an elastic net on features divided by their sample standard deviation.

    Categorical features are encoded by frequency rank. `params` override `LINEAR_SETTINGS`.
    """
    categories = train.categories.among(features)
    if not train.n_rows:
        return Model(list(features), categories, 0, None)
    input_cols = [categories.coded(name) for name in features]
    scale_factors = [_safe_reciprocal(train.deviations[name]) for name in features]
    scaled_cols = [
        col(name).cast("double") * factor
        for name, factor in zip(input_cols, scale_factors)
    ]
    vector_metadata = {"ml_attr": {"num_attrs": len(input_cols)}}
    feature_vector = array_to_vector(array(*scaled_cols)).alias(
        "scaled_features", metadata=vector_metadata
    )
    linear_model = LinearRegression(
        featuresCol="scaled_features",
        labelCol=train.label,
        standardization=False,
        **{**LINEAR_SETTINGS, **params},
    ).fit(train.rows.select("*", feature_vector))
    stages = [
        _build_assembler(input_cols),
        ElementwiseProduct(
            scalingVec=scale_factors, inputCol="features", outputCol="scaled_features"
        ),
        linear_model,
    ]
    weights = linear_model.coefficients.toArray().tolist()
    prediction = (
        sum(value * weight for value, weight in zip(scaled_cols, weights))
        + linear_model.intercept
    )
    return Model(
        list(features), categories, train.n_rows, PipelineModel(stages), prediction
    )


def fit_forest(
    train: TrainingSet, features: Sequence[str], **params: float | str
) -> Model:
    """Fit a random forest with one-hot encoded categories. `params` override `FOREST_SETTINGS`.

    Uses MLlib if the one-hot encoded data fits in 1 GB, and `train_random_forest` otherwise. Both
    train on all rows with the same algorithm, but sample differently for a given seed.
    """
    categories = train.categories.among(features)
    if not train.n_rows:
        return Model(list(features), categories, 0, None)
    # A single-valued categorical feature has no one-hot columns, so its constant index is used.
    one_hot_features = [name for name, size in categories.sizes.items() if size > 1]
    input_cols = [
        f"{name}_vector" if name in one_hot_features else categories.coded(name)
        for name in features
    ]
    feature_stages = [
        *([categories.among(one_hot_features).encoder()] if one_hot_features else []),
        _build_assembler(input_cols),
    ]
    estimator = RandomForestRegressor(
        labelCol=train.label, **{**FOREST_SETTINGS, **params}
    )
    with_draw_df = (
        train.rows if "draw" in train.rows.columns else with_random_draw(train.rows)
    )
    train_df = with_draw_df.select(
        "draw", train.label, *map(categories.coded, features)
    )
    n_cells = train.n_rows * (len(features) + sum(categories.sizes.values()))
    if n_cells <= _MOST_EXPANDED_CELLS:
        pipeline = Pipeline(stages=[*feature_stages, estimator]).fit(
            _repartition_for_forest(train_df, n_cells)
        )
        return Model(list(features), categories, train.n_rows, pipeline)
    cardinalities = {
        categories.coded(name): categories.sizes.get(name, 0) for name in features
    }
    with Workspace():
        # The data is read twice, so materialize it to avoid repeating the shuffle that adds `draw`.
        materialized_df = (
            train_df if with_draw_df is train.rows else materialize(train_df)
        )
        forest_model, prediction = train_random_forest(
            estimator, materialized_df, cardinalities, train.n_rows
        )
    pipeline = PipelineModel([*feature_stages, forest_model])
    return Model(list(features), categories, train.n_rows, pipeline, prediction)


def predict(model: Model, df: DataFrame) -> DataFrame:
    """Add ``prediction``, dropping rows with a null feature or a category unseen in training."""
    return model.score_coded(model.categories.index(df)).select(
        *df.columns, "prediction"
    )


def save_model(spark: SparkSession, model: Model, path: str) -> None:
    """Save a model and its category mappings as the current version under `path`."""
    metadata = {
        "features": model.features,
        "sizes": model.categories.sizes,
        "n_rows": model.n_rows,
    }

    def write_version(version_path: str) -> None:
        model.categories.table.write.parquet(f"{version_path}/categories")
        if model.pipeline is not None:
            model.pipeline.save(f"{version_path}/pipeline")
        Folder(spark, version_path).write_text("model.json", json.dumps(metadata))

    VersionedFolder(spark, path).publish(write_version)


def load_model(spark: SparkSession, path: str) -> Model:
    """Load the latest model that `save_model` wrote under `path`."""
    version_path = VersionedFolder(spark, path).current().path
    metadata = json.loads(Folder(spark, version_path).read_text("model.json"))
    return Model(
        metadata["features"],
        Categories(spark.read.parquet(f"{version_path}/categories"), metadata["sizes"]),
        metadata["n_rows"],
        PipelineModel.load(f"{version_path}/pipeline") if metadata["n_rows"] else None,
    )


def regression_metrics(
    df: DataFrame, label: str, prediction: str = "prediction", by: Sequence[str] = ()
) -> DataFrame:
    """Evaluate predictions in one pass over the ``n_rows`` that have both a label and a prediction.

    Returns ``mean_label``, ``mean_prediction``, ``mse``, ``rmse`` and ``r2``. ``r2`` is null if all
    labels are equal.
    """
    residual = col(label).cast("double") - col(prediction)
    mse = avg(residual * residual)
    return (
        df.dropna(subset=[label, prediction])
        .groupBy(*by)
        .agg(
            count("*").alias("n_rows"),
            avg(label).alias("mean_label"),
            avg(prediction).alias("mean_prediction"),
            mse.alias("mse"),
            sqrt(mse).alias("rmse"),
            when(has_multiple_values(label), 1 - try_divide(mse, var_pop(label))).alias(
                "r2"
            ),
        )
    )


def linear_coefficients(spark: SparkSession, model: Model) -> DataFrame:
    """Return the coefficient of each ``feature`` of a `fit_linear` model, plus the intercept.

    ``weight`` is in scaled units, and ``deviation`` is the standard deviation used for scaling.
    Both are null if there were no training rows.
    """
    rows = [(name, None, None) for name in [*model.features, "intercept"]]
    if model.pipeline is not None:
        _, scaler, linear_model = model.pipeline.stages
        stddevs = map(_safe_reciprocal, scaler.getScalingVec().toArray())
        rows = list(zip(model.features, linear_model.coefficients.toArray(), stddevs))
        rows.append(("intercept", linear_model.intercept, None))
    return create_literal_table(
        spark, rows, "feature string, weight double, deviation double"
    )


def forest_importances(spark: SparkSession, model: Model) -> DataFrame:
    """Return each ``feature``'s share of the total variance reduction in a `fit_forest` model.

    The ``importance`` of a categorical feature is summed over its one-hot columns. All importances
    are null if there were no training rows.
    """
    rows = [(name, None) for name in model.features]
    if model.pipeline is not None:
        importances = iter(model.pipeline.stages[-1].featureImportances.toArray())
        encoded_widths = [
            max(model.categories.sizes.get(name, 0) - 1, 1) for name in model.features
        ]
        rows = [
            (name, sum(islice(importances, width)))
            for name, width in zip(model.features, encoded_widths)
        ]
    return create_literal_table(spark, rows, "feature string, importance double")


def _repartition_for_forest(rows: DataFrame, n_cells: int) -> DataFrame:
    """Repartition training rows by their expanded size, which can be 100 times their size on disk.

    Partition count and size both scale with the square root of `n_cells`. Partitioning and sorting
    by ``draw`` makes the bootstrap sample reproducible on any cluster and when a lost partition is
    recomputed.
    """
    n_partitions = max(math.isqrt(n_cells // _MIN_FOREST_CELLS_PER_TASK), 1)
    return rows.repartition(n_partitions, "draw").sortWithinPartitions(*rows.columns)


def _build_assembler(input_cols: list[str]) -> VectorAssembler:
    return VectorAssembler(
        inputCols=input_cols, outputCol="features", handleInvalid="skip"
    )


def _safe_reciprocal(value: float) -> float:
    """Return 1 / `value`, or 0 if `value` is 0, so that constant features are scaled to 0."""
    return 1 / value if value else 0.0
