"""Test splits, encodings and delay models against NumPy reference fits and held-out flights."""

import numpy as np
import pytest
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.sql.functions import lit

from tests.support import run_sql_definition, rows
from waypost.catalog import reports
from waypost.operators import features, regression
from waypost.operators.tuning import cross_validate_linear, assign_folds
from waypost.plans import delay_models
from waypost.plans.delay_models import BASIC_FEATURES
from waypost.plans.flight_encoding import FLIGHT_KEY, flight_train_test_split
from waypost.plans.flights import flight_features
from waypost.sources.csv_files import write_csv
from waypost.sources.schemas import LEAKAGE_COLUMNS, FLIGHT_HEADERS
from waypost.sources.scratch import materialize
from waypost.sources.tables import create_literal_table, read_table
from waypost.sources.versions import read_published
from waypost.streaming.scoring import stream_delay_scoring


def fit_reference_elastic_net(inputs, labels, penalty=0.3, l1_ratio=0.8):
    """Fit an elastic net to scaled inputs using proximal gradient descent."""
    centred = inputs - inputs.mean(axis=0)
    weights = np.zeros(inputs.shape[1])
    gram = centred.T @ centred / len(labels)
    label_cov = centred.T @ labels / len(labels)
    for _ in range(5000):
        l2_gradient = penalty * (1 - l1_ratio) / labels.std() * weights
        updated = weights - 0.1 * (gram @ weights - label_cov + l2_gradient)
        weights = np.sign(updated) * np.maximum(
            np.abs(updated) - 0.1 * penalty * l1_ratio, 0
        )
    return weights, labels.mean() - inputs.mean(axis=0) @ weights


def build_feature_matrix(train, flights):
    counts = train.origin.value_counts()
    ranked = sorted(counts.index, key=lambda origin: (-counts[origin], origin))
    encoded = flights.assign(
        origin=flights.origin.map({o: rank for rank, o in enumerate(ranked)})
    )
    return encoded[list(BASIC_FEATURES)].to_numpy(float)


@pytest.fixture(scope="module")
def usable(sample_dir):
    flights = run_sql_definition(sample_dir, "flight_features").df()
    return flights.dropna(subset=BASIC_FEATURES)


@pytest.fixture(scope="module")
def least_squares_rmse(usable):
    inputs = build_feature_matrix(usable, usable)
    labels = usable.arr_delay.to_numpy()
    standardised = (inputs - inputs.mean(axis=0)) / inputs.std(axis=0)
    return np.sqrt(
        np.linalg.lstsq(standardised, labels - labels.mean())[1][0] / len(labels)
    )


@pytest.fixture(scope="module")
def exact_forecast(usable):
    train = usable[usable.flight_year < 2008]
    test = usable[(usable.flight_year >= 2008) & usable.origin.isin(train.origin)]
    stddevs = build_feature_matrix(train, train).std(axis=0, ddof=1)
    weights, intercept = fit_reference_elastic_net(
        build_feature_matrix(train, train) / stddevs, train.arr_delay.to_numpy()
    )
    return test.assign(
        prediction=build_feature_matrix(train, test) / stddevs @ weights + intercept
    )


def test_keyed_split_is_balanced_and_consistent_per_key(spark, sample_dir):
    split = flight_train_test_split(spark, sample_dir).toPandas()
    assert len(split) == len(run_sql_definition(sample_dir, "flight_features").df())
    assert split.groupby(list(FLIGHT_KEY), dropna=False).side.nunique().max() == 1
    flights = split.drop_duplicates(FLIGHT_KEY).assign(
        trains=lambda df: df.side == "train"
    )
    for column in ("flight_year", "flight_month", "unique_carrier", "origin"):
        groups = (
            flights.groupby(column).trains.agg(["mean", "size"]).query("size >= 100")
        )
        assert ((groups["mean"] - 0.7).abs() <= 2.5 / np.sqrt(groups["size"])).all()


def test_keyed_split_depends_on_seed_but_not_row_order(spark, awkward_dir):
    flights = read_table(spark, awkward_dir, "flights")
    split = rows(features.assign_split(flights, key=FLIGHT_KEY))
    assert rows(features.assign_split(flights.repartition(5), key=FLIGHT_KEY)) == split
    assert rows(features.assign_split(flights, seed=1, key=FLIGHT_KEY)) != split


@pytest.mark.parametrize("n_rows", [5000, 250_000])
def test_unkeyed_split_distributes_duplicate_rows(spark, n_rows):
    train, test = features.train_test_split(
        spark.range(n_rows).select(lit(1).alias("same")), 0.6
    )
    assert train.count() + test.count() == n_rows
    assert train.count() == pytest.approx(0.6 * n_rows, abs=2 * n_rows**0.5)


def test_one_hot_skips_unseen_values_and_encodes_rarest_as_zeros(spark):
    schema = "a string, b string"
    train = create_literal_table(
        spark, [("y", "only"), ("y", "only"), ("z", "only"), ("x", None)], schema
    )
    test = create_literal_table(
        spark, [(a, "only") for a in ("x", "y", "z", "new", None)], schema
    )
    encoded = features.one_hot(train, test, ["a", "b"]).collect()
    vectors = {row.a: row.a_vector.toArray().tolist() for row in encoded}
    assert vectors == {"y": [1, 0], "x": [0, 1], "z": [0, 0]}
    assert {row.b_vector.size for row in encoded} == {0}


def test_scaling_does_not_centre_and_zeroes_constant_features(spark):
    df = create_literal_table(
        spark, [(2, 0.1), (4, 0.1), (6, 0.1), (None, 0.1)], "a int, b double"
    )
    assembled = features.assemble_features(df, ["a", "b"])
    scaled = features.scale_features(assembled, assembled).collect()
    assert sorted(list(row.scaled_features) for row in scaled) == [
        [1, 0],
        [2, 0],
        [3, 0],
    ]


def test_regression_metrics_match_mllib(spark):
    scored = spark.range(100).selectExpr(
        "double(id % 17) AS label", "id / 9 AS prediction"
    )
    metrics = regression.regression_metrics(scored, "label").first()
    for name in ("mse", "rmse", "r2"):
        assert metrics[name] == pytest.approx(
            RegressionEvaluator(metricName=name).evaluate(scored)
        )


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_coefficients_match_reference_elastic_net(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    scaled = run_sql_definition(data_dir, "flight_scaled_features").df()
    inputs = scaled.filter(like="_scaled").to_numpy()
    labels = scaled.arr_delay.to_numpy()
    actual = (
        delay_models.delay_linear_coefficients(spark, data_dir)
        .toPandas()
        .set_index("feature")
    )
    weights = actual.weight[list(BASIC_FEATURES)].to_numpy()
    assert weights == pytest.approx(
        fit_reference_elastic_net(inputs, labels)[0], abs=0.01
    )
    assert (inputs @ weights).mean() + actual.weight["intercept"] == pytest.approx(
        labels.mean()
    )
    assert set(actual.n_rows) == {len(scaled)}
    assert actual.deviation["date_epoch"] == pytest.approx(scaled.date_epoch.std())


def test_saved_linear_model_matches_reference_predictions(
    spark, sample_dir, exact_forecast
):
    actual = delay_models.delay_linear_predictions(spark, sample_dir).toPandas()
    sort_cols = ["origin", "arr_delay", "prediction"]
    expected = exact_forecast.sort_values(sort_cols).prediction.to_numpy()
    assert actual.sort_values(sort_cols).prediction.to_numpy() == pytest.approx(
        expected, abs=0.05
    )


def test_streaming_scoring_reports_daily_metrics(spark, sample_dir, exact_forecast):
    by_day = exact_forecast.eval("squared = (arr_delay - prediction) ** 2").groupby(
        "date_epoch"
    )
    rmse = np.sqrt(by_day.squared.mean())
    expected = [by_day.size(), by_day.arr_delay.mean(), by_day.prediction.mean(), rmse]
    actual = [row[1:] for row in rows(stream_delay_scoring(spark, sample_dir))]
    assert np.array(actual) == pytest.approx(np.transpose(expected), abs=0.05)


def test_saved_forest_outperforms_mean_baseline(
    spark, sample_dir, usable, exact_forecast
):
    labels = usable[usable.flight_year < 2008].arr_delay
    actual = delay_models.delay_forest_predictions(spark, sample_dir).toPandas()
    assert len(actual) == len(exact_forecast)
    assert actual.prediction.between(labels.min(), labels.max()).all()
    mse = ((actual.prediction - actual.arr_delay) ** 2).mean()
    assert mse <= 0.75 * ((labels.mean() - actual.arr_delay) ** 2).mean()


@pytest.mark.parametrize("tables", ["tiny_dir", "awkward_dir"])
def test_forest_importances_sum_to_one(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    importances = dict(rows(delay_models.delay_forest_importances(spark, data_dir)))
    assert importances.keys() == set(BASIC_FEATURES)
    assert sum(importances.values()) == pytest.approx(1)


def test_perfectly_predictive_categorical_feature_gets_all_importance(spark):
    columns = [
        "id % 7 AS noise",
        "string(id % 4) AS kind",
        "'x' AS same",
        "id % 4D AS label",
    ]
    df = spark.range(504).selectExpr(*columns)
    feature_cols = ["noise", "kind", "same"]
    train = regression.TrainingSet.of(df, "label", feature_cols, feature_cols[1:])
    model = regression.fit_forest(train, feature_cols, featureSubsetStrategy="all")
    importances = dict(rows(regression.forest_importances(spark, model)))
    assert importances == pytest.approx({"noise": 0, "kind": 1, "same": 0}, abs=1e-9)


def test_high_cardinality_model_saves_loads_and_predicts(spark, many_ranges, tmp_path):
    # All origins are equally frequent, so each origin's rank equals its numeric ID.
    df = spark.range(120_000).selectExpr(
        "lpad(id, 6, '0') AS origin", "2D * id + 5 AS label"
    )
    train = regression.TrainingSet.of(df, "label", ["origin"], ["origin"])
    fitted = regression.fit_linear(train, ["origin"], regParam=0)
    regression.save_model(spark, fitted, str(tmp_path))

    model = regression.load_model(spark, str(tmp_path))
    assert model.categories.sizes == {"origin": 120_000}
    test = df.union(
        create_literal_table(spark, [("unseen", 0.0)], "origin string, label double")
    )
    metrics = regression.regression_metrics(
        regression.predict(model, test), "label"
    ).first()
    assert (metrics.n_rows, metrics.rmse) == (120_000, pytest.approx(0, abs=1e-3))


@pytest.mark.parametrize(
    "name",
    ["delay_linear_predictions", "delay_forest_predictions", "stream_delay_scoring"],
)
def test_predictions_are_empty_without_training_data(spark, tiny_dir, tmp_path, name):
    holdout_df = read_table(spark, tiny_dir, "flights").where("flight_year = '2008'")
    holdout_df.write.parquet(str(tmp_path / "flights.parquet"))
    actual = reports()[name](spark, str(tmp_path))
    assert actual.columns[0] == "flight_date"
    assert actual.collect() == []


def test_seeded_metrics_and_folds_are_independent_of_partitioning(spark, tiny_dir):
    df = materialize(
        flight_features(spark, tiny_dir).select("arr_delay", *BASIC_FEATURES)
    )
    results = []
    for partitioned_df in (
        df.coalesce(1),
        df.repartition(5).sortWithinPartitions("origin"),
    ):
        splits = features.train_test_split(partitioned_df, seed=3)
        metrics = delay_models.compare_delay_models(
            *splits, {"basic": BASIC_FEATURES}
        ).metrics
        results.append(
            (
                rows(assign_folds(partitioned_df, 3)),
                rows(metrics, "n_train", "n_test", "rmse"),
            )
        )
    (folds, metric_rows), (other_folds, other_metric_rows) = results
    assert folds == other_folds
    assert np.array(metric_rows) == pytest.approx(np.array(other_metric_rows))


def test_clock_modes_drop_invalid_rows_independently(spark, tiny_dir, tmp_path):
    actual = delay_models.delay_models_clock_comparison(
        spark, tiny_dir, output_dir=str(tmp_path)
    )
    actual = actual.toPandas().set_index(["clock_mode", "model"]).sort_index()
    for mode, table in {
        "clock": "flight_features",
        "overlap": "flight_features_overlap",
    }.items():
        n_usable = len(
            run_sql_definition(tiny_dir, table).df().dropna(subset=BASIC_FEATURES)
        )
        forest, linear = actual.loc[mode].itertuples()
        assert forest[1:4] == linear[1:4]
        assert (
            0.9 * n_usable
            < linear.n_train + linear.n_test
            <= n_usable
            == linear.n_usable
        )
        assert linear.n_train / n_usable == pytest.approx(0.7, abs=0.05)
        assert linear.r2 > 0.5
    weight_counts = read_published(spark, str(tmp_path)).groupBy("clock_mode").count()
    assert rows(weight_counts) == [("clock", 8), ("overlap", 8)]


def test_delay_study_runs_from_csv(
    spark, sample_dir, usable, least_squares_rmse, tmp_path, capsys
):
    flights = read_table(spark, sample_dir, "flights")
    raw_df = flights.select(*FLIGHT_HEADERS.values()).toDF(*FLIGHT_HEADERS)
    write_csv(raw_df, str(tmp_path / "flights"), null_marker="")
    study = delay_models.run_delay_study(spark, str(tmp_path / "flights"))

    assert study.rows_read == flights.count()
    assert study.rows_prepared == flight_features(spark, sample_dir).count()
    assert study.sample.count() == 15
    assert not {"cancelled", *LEAKAGE_COLUMNS} & set(study.sample.columns)
    forest, linear = study.metrics.orderBy("model").collect()
    assert (forest.n_train, forest.n_test) == (linear.n_train, linear.n_test)
    assert linear.n_train / len(usable) == pytest.approx(0.7, abs=0.02)
    assert 0.99 * len(usable) <= linear.n_train + linear.n_test <= len(usable)
    assert linear.rmse == pytest.approx(least_squares_rmse, rel=0.15)
    assert forest.r2 > 0.3
    study.show()
    assert "intercept" in capsys.readouterr().out


def test_enriched_models_use_same_split(
    spark, sample_dir, least_squares_rmse, monkeypatch
):
    original_compare = delay_models.compare_delay_models
    models = {}

    def compare_and_capture_models(*args):
        comparison = original_compare(*args)
        models.update(comparison.models)
        return comparison

    monkeypatch.setattr(
        delay_models, "compare_delay_models", compare_and_capture_models
    )
    actual = (
        delay_models.delay_models_enriched(spark, sample_dir)
        .toPandas()
        .set_index("model")
    )

    numeric_cols = "dep_delay taxi_out dep_time_sin dep_time_cos day_of_week_sin date_epoch".split()
    categorical_cols = (
        "unique_carrier dest origin_city origin_state dest_city dest_state".split()
    )
    for (model_type, feature_set), model in models.items():
        suffix, assembler_index = (
            ("index", 0) if model_type == "linear" else ("vector", -2)
        )
        expected = {*numeric_cols, f"origin_{suffix}"}
        if feature_set == "enriched":
            expected |= {
                "plane_age",
                *(f"{name}_{suffix}" for name in categorical_cols),
            }
        assert set(model.pipeline.stages[assembler_index].getInputCols()) == expected
    assert len(actual) == 4
    assert actual.n_train.nunique() == actual.n_test.nunique() == 1
    assert actual.rmse["linear"].to_numpy() == pytest.approx(
        least_squares_rmse, rel=0.2
    )
    assert (actual.r2["forest"] > 0.3).all()


def test_tuning_saves_best_model(
    spark, sample_dir, usable, least_squares_rmse, tmp_path
):
    trials = delay_models.delay_model_tuning(
        spark, sample_dir, model_dir=str(tmp_path)
    ).collect()
    (best,) = (trial for trial in trials if trial.is_best)
    assert [trial.n_rows for trial in trials] == [len(usable)] * 9
    assert best.mean_rmse == min(trial.mean_rmse for trial in trials)
    assert best.mean_rmse == pytest.approx(least_squares_rmse, rel=0.05)
    refitted = regression.load_model(spark, str(tmp_path)).pipeline.stages[-1]
    assert (refitted.getRegParam(), refitted.getElasticNetParam()) == (
        best.penalty,
        best.mix,
    )


def test_single_pass_cross_validation_matches_per_fold_fits(spark, tiny_dir):
    numeric_cols = ["dep_delay", "date_epoch", "taxi_out", "constant"]
    flights = flight_features(spark, tiny_dir).withColumn("constant", lit(7))
    df = materialize(flights.select(*numeric_cols, "arr_delay", "origin").dropna())
    (trial,) = cross_validate_linear(
        df, "arr_delay", numeric_cols, "origin", [3], [0.1], 2, seed=5
    )

    folds_df = materialize(assign_folds(df, 2, seed=5))
    fold_rmses = []
    for fold in (0, 1):
        train = folds_df.where(f"fold != {fold}")
        test = folds_df.where(f"fold = {fold}")
        encoded = regression.TrainingSet.of(
            train, "arr_delay", [*numeric_cols, "origin"], ["origin"]
        )
        model = regression.fit_linear(
            encoded, [*numeric_cols, "origin"], regParam=3, elasticNetParam=0.1
        )
        metrics = regression.regression_metrics(
            regression.predict(model, test), "arr_delay"
        )
        fold_rmses.append(metrics.first().rmse)
    assert trial.mean_rmse == pytest.approx(np.mean(fold_rmses), rel=1e-4)
