"""Tests for random forests trained on per-category aggregates against MLlib on one-hot features."""

import numpy as np
import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import functions as F
from pyspark.sql.functions import udf

from tests.support import rows
from waypost.operators import features, forest, regression
from waypost.plans import delay_models
from waypost.sources.scratch import materialize

FEATURE_COLUMNS = ["size", "kind", "same", "level", "place"]
CATEGORICAL_COLUMNS = ["kind", "same", "place"]
N_FLIGHTS, N_AIRPORTS = 80_000, 5000


def forbid_one_hot_features(monkeypatch):
    def fail_on_fit(*_):
        raise AssertionError("the forest keeps a number per row and indicator")

    monkeypatch.setattr(RandomForestRegressor, "fit", fail_on_fit)


def count_evaluations(spark, monkeypatch, module, name, data_type):
    """Patch a column function and return an accumulator counting its per-row evaluations."""
    original_fn = getattr(module, name)
    evaluation_count = spark.sparkContext.accumulator(0)

    @udf(data_type)
    def counting_udf(value):
        evaluation_count.add(1)
        return value

    monkeypatch.setattr(module, name, lambda *args: counting_udf(original_fn(*args)))
    return evaluation_count


def fit_model(table, **params):
    train = regression.TrainingSet.of(
        table, "label", FEATURE_COLUMNS, CATEGORICAL_COLUMNS
    )
    return regression.fit_forest(train, FEATURE_COLUMNS, **params)


def collect_predictions(model, table):
    return np.array(rows(regression.predict(model, table), "id", "prediction"))


@pytest.fixture(scope="module")
def table(spark):
    features_df = spark.range(3001).selectExpr(
        "id",
        "pmod(xxhash64(id, 1), 997) / 7 - 20 AS size",
        "pmod(xxhash64(id, 2), 9) AS kind",
        "'x' AS same",
        "pmod(xxhash64(id, 3), 5) AS level",
        "pmod(xxhash64(id, 4), 30) AS place",
        "pmod(xxhash64(id, 5), 1009) / 100 AS noise",
    )
    label_expr = "size / 2 + 40 * (kind % 3) + level * level + if(place < 3, 70, 0) + noise AS label"
    return materialize(features_df.selectExpr("*", label_expr))


@pytest.fixture(scope="module")
def many_airports_dir(spark, tmp_path_factory):
    """Write a synthetic flight dataset in which arrival delay equals departure delay."""
    flight_columns = {
        "flight_year": "2007",
        "flight_month": "id % 12 + 1",
        "day_of_month": "id % 28 + 1",
        "day_of_week": "id % 7 + 1",
        "dep_time": "1000 + id % 13 * 100 + id % 59",
        "origin": f"id % {N_AIRPORTS}",
        **dict.fromkeys(["dep_delay", "arr_delay"], "pmod(xxhash64(id), 4) * 30"),
        **dict.fromkeys(["dest", "tail_num", "unique_carrier", "taxi_out"], "id % 11"),
        **dict.fromkeys(["crs_dep_time", "crs_arr_time", "crs_elapsed_time"], "100"),
        **dict.fromkeys(["flight_num", "distance"], "id"),
    }
    table_specs = {
        "flights": (N_FLIGHTS, flight_columns),
        "airports": (
            N_AIRPORTS,
            {"iata": "id", "city": "id % 90", "state_code": "id % 9"},
        ),
        "planes": (11, {"tail_num": "id", "built_year": "1990 + id"}),
    }
    data_dir = tmp_path_factory.mktemp("many-airports")
    for name, (n_rows, columns) in table_specs.items():
        select_exprs = [
            f"string({expr}) AS {column}" for column, expr in columns.items()
        ]
        spark.range(n_rows).selectExpr(*select_exprs).write.parquet(
            str(data_dir / f"{name}.parquet")
        )
    return str(data_dir)


@pytest.mark.parametrize(
    "params",
    [
        {"maxDepth": 8},
        {"maxDepth": 0},
        {"maxDepth": 4, "minInstancesPerNode": 90, "minInfoGain": 30},
    ],
)
def test_trees_match_mllib_without_random_sampling(table, monkeypatch, params):
    params = {
        "numTrees": 2,
        "bootstrap": False,
        "featureSubsetStrategy": "all",
        **params,
    }
    expected = fit_model(table, **params)
    monkeypatch.setattr(regression, "_MOST_EXPANDED_CELLS", 0)
    forbid_one_hot_features(monkeypatch)
    actual = fit_model(table, **params)
    assert collect_predictions(actual, table) == pytest.approx(
        collect_predictions(expected, table), abs=1e-6
    )
    assert (
        actual.pipeline.stages[-1].totalNumNodes
        == expected.pipeline.stages[-1].totalNumNodes
    )


def test_node_impurity_stats_match_mllib(spark, table, monkeypatch, tmp_path):
    def compute_impurity_stats(model_dir):
        model = fit_model(table, numTrees=1, bootstrap=False, maxDepth=3)
        model.pipeline.stages[-1].save(str(model_dir))
        saved_nodes = spark.read.parquet(str(model_dir / "data")).collect()
        return np.array(sorted(row.nodeData.impurityStats for row in saved_nodes))

    expected = compute_impurity_stats(tmp_path / "expanded")
    monkeypatch.setattr(regression, "_MOST_EXPANDED_CELLS", 0)
    assert compute_impurity_stats(tmp_path / "grouped") == pytest.approx(expected)


def test_seed_determines_forest_regardless_of_partitioning_and_pass_count(
    table, monkeypatch
):
    monkeypatch.setattr(regression, "_MOST_EXPANDED_CELLS", 0)
    expected = collect_predictions(fit_model(table.coalesce(1), maxDepth=2), table)
    assert collect_predictions(
        fit_model(table, maxDepth=2, seed=-1), table
    ) != pytest.approx(expected)
    monkeypatch.setattr(forest, "_MOST_CELLS_PER_PASS", 700)
    assert collect_predictions(
        fit_model(table.repartition(5), maxDepth=2), table
    ) == pytest.approx(expected)


def test_each_tree_samples_rows_and_features_independently(
    spark, table, monkeypatch, tmp_path
):
    monkeypatch.setattr(regression, "_MOST_EXPANDED_CELLS", 0)
    fit_model(table, numTrees=60, maxDepth=1).pipeline.stages[-1].save(
        str(tmp_path / "trees")
    )
    nodes_df = spark.read.parquet(str(tmp_path / "trees" / "data")).select("nodeData.*")
    roots = nodes_df.where("id = 0").select("rawCount", "split.featureIndex").toPandas()
    assert roots.rawCount.mean() == pytest.approx(3001, rel=0.01)
    assert roots.rawCount.std() == pytest.approx(3001**0.5, rel=0.3)
    assert roots.featureIndex.nunique() > 3


def test_high_cardinality_forest_predicts_after_save_and_load(
    spark, monkeypatch, tmp_path
):
    forbid_one_hot_features(monkeypatch)
    df = spark.range(60_000).selectExpr(
        "id % 6000 AS place", "if(place = 77, 9D, 1D) AS label"
    )
    train = regression.TrainingSet.of(df, "label", ["place"], ["place"])
    model = regression.fit_forest(train, ["place"], featureSubsetStrategy="all")
    regression.save_model(spark, model, str(tmp_path))
    predictions_df = regression.predict(regression.load_model(spark, str(tmp_path)), df)
    metrics = regression.regression_metrics(predictions_df, "label").first()
    assert (metrics.n_rows, metrics.rmse) == (60_000, 0)


@pytest.mark.parametrize("fit", [regression.fit_linear, regression.fit_forest])
def test_large_model_predictions_match_pipeline_without_assembling_vectors(
    table, monkeypatch, fit
):
    monkeypatch.setattr(regression, "_MOST_EXPANDED_CELLS", 0)
    model = fit(
        regression.TrainingSet.of(table, "label", FEATURE_COLUMNS, CATEGORICAL_COLUMNS),
        FEATURE_COLUMNS,
    )
    size_with_missing = (
        "CASE id % 50 WHEN 0 THEN NULL WHEN 1 THEN double('NaN') ELSE size * 2 END"
    )
    # In every other row, level falls exactly on a split threshold.
    scoring_df = table.withColumns(
        {"size": F.expr(size_with_missing), "level": F.expr("level + id % 2 / 2")}
    )
    expected = rows(
        model.pipeline.transform(model.categories.index(scoring_df)), "id", "prediction"
    )
    assert len(expected) == 3001 - 121

    monkeypatch.setattr(
        VectorAssembler, "transform", lambda *_: pytest.fail("built vectors")
    )
    assert collect_predictions(model, scoring_df) == pytest.approx(
        np.array(expected), abs=1e-9
    )


def test_enriched_delay_models_avoid_one_hot_features(
    spark, many_airports_dir, monkeypatch
):
    forbid_one_hot_features(monkeypatch)
    metrics = delay_models.delay_models_enriched(spark, many_airports_dir).toPandas()
    assert list(metrics.n_train + metrics.n_test) == [N_FLIGHTS] * 4
    assert (metrics.r2 > 0.8).all()


def test_clock_comparison_avoids_one_hot_features(
    spark, many_airports_dir, monkeypatch
):
    forbid_one_hot_features(monkeypatch)
    metrics = delay_models.delay_models_clock_comparison(
        spark, many_airports_dir
    ).toPandas()
    assert (
        list(metrics.n_train + metrics.n_test)
        == list(metrics.n_usable)
        == [N_FLIGHTS] * 4
    )
    assert (metrics.r2 > 0.8).all()


def test_clock_comparison_parses_each_time_once_per_mode(
    spark, many_airports_dir, monkeypatch
):
    parse_count = count_evaluations(
        spark, monkeypatch, delay_models, "hhmm_to_minutes", "int"
    )
    flights_df = spark.read.parquet(f"{many_airports_dir}/flights.parquet")
    # Twenty origins have 16 flights each. Eighty have only one, so some are unseen in training.
    subset_df = flights_df.where("int(origin) < 20 OR int(flight_num) < 100")
    metrics = delay_models.compare_clock_modes(subset_df)[0].toPandas()
    assert list(metrics.n_usable) == [400] * 4
    assert (metrics.n_train + metrics.n_test < 400).all()
    assert parse_count.value == 2 * 400


def test_feature_importances_avoid_one_hot_features(
    spark, many_airports_dir, monkeypatch
):
    forbid_one_hot_features(monkeypatch)
    importances = dict(
        rows(delay_models.delay_forest_importances(spark, many_airports_dir))
    )
    assert importances.keys() == set(delay_models.BASIC_FEATURES)
    assert sum(importances.values()) == pytest.approx(1)
    assert importances["dep_delay"] > 0.8


def test_feature_importances_draw_one_random_value_per_flight(
    spark, many_airports_dir, monkeypatch
):
    draw_count = count_evaluations(spark, monkeypatch, features, "uniform", "double")
    delay_models.delay_forest_importances(spark, many_airports_dir)
    assert draw_count.value == N_FLIGHTS


def test_random_draws_are_computed_once_and_match_when_precomputed(
    spark, table, monkeypatch
):
    monkeypatch.setattr(regression, "_MOST_EXPANDED_CELLS", 0)
    draw_count = count_evaluations(spark, monkeypatch, features, "uniform", "double")
    expected = collect_predictions(fit_model(table, maxDepth=1), table)
    assert draw_count.value == 3001
    train = regression.TrainingSet.of(
        table, "label", FEATURE_COLUMNS, CATEGORICAL_COLUMNS, drawn=True
    )
    actual = collect_predictions(
        regression.fit_forest(train, FEATURE_COLUMNS, maxDepth=1), table
    )
    assert draw_count.value == 2 * 3001
    assert actual == pytest.approx(expected)
