"""Tests for ranks, quantiles, histograms, KDE and sketches against NumPy and plain sorting."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from tests.support import run_sql_definition, get_physical_plan, rows, setting
from waypost.operators import profiling, ranking
from waypost.operators.binning import histogram, add_shade_buckets
from waypost.operators.curves import density_1d
from waypost.operators.tallies import (
    with_cumulative_counts,
    quantile,
    approx_quartiles,
    count_by_value,
)
from waypost.operators.terms import frequent_items
from waypost.plans.delay_reports import flight_quartiles_approx
from waypost.plans.documents import follower_density_approx
from waypost.plans.flight_exploration import flight_distinct_counts_approx
from waypost.plans.vocabulary import frequent_bigrams_approx
from waypost.sources.tables import create_literal_table

parametrize_datasets = pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])


def create_values_df(spark, values):
    return create_literal_table(spark, [(value,) for value in values], "v double")


@pytest.fixture
def skewed_groups():
    """Return values for a null key, a hot key spanning range partitions, and many small groups."""
    rng = np.random.default_rng(1)
    sizes = {None: 300, "hot": 1500, **{f"small-{n}": n for n in range(1, 40)}}
    return {
        group: rng.lognormal(3, 1, size).round(1).tolist()
        for group, size in sizes.items()
    }


@pytest.fixture
def skewed(spark, skewed_groups):
    pairs = [
        (group, value) for group, values in skewed_groups.items() for value in values
    ]
    return create_literal_table(spark, pairs, "g string, v double")


def test_ranks_are_consecutive_across_range_partitions(
    skewed, skewed_groups, many_ranges
):
    ranked_df = ranking.rank_by_frequency(
        skewed.groupBy("g", "v").count(), "v", "count", ["g"]
    )
    ranks = {(row.g, row.v): row["rank"] for row in ranked_df.collect()}
    assert len(ranked_df.inputFiles()) > 1
    for group, values in skewed_groups.items():
        sorted_counts = sorted(
            Counter(values).items(), key=lambda item: (-item[1], item[0])
        )
        assert [ranks[group, value] for value, _ in sorted_counts] == list(
            range(1, len(sorted_counts) + 1)
        )


def test_quantiles_are_exact_across_range_partitions(
    spark, skewed, skewed_groups, many_ranges
):
    with_nulls = skewed.union(
        create_literal_table(spark, [("hot", None)] * 9, "g string, v double")
    )
    probabilities = [0, 0.25, 0.5, 0.9, 1]
    cumulative_df = with_cumulative_counts(
        count_by_value(with_nulls, "v", ["g"]), ["g"]
    )
    for group, *actual in (
        cumulative_df.groupBy("g").agg(*map(quantile, probabilities)).collect()
    ):
        assert actual == pytest.approx(np.quantile(skewed_groups[group], probabilities))


def test_top_k_prunes_before_shuffle_or_falls_back_to_range_partitioning(spark, skewed):
    counts = skewed.groupBy("g", "v").count()
    pruned_df = ranking.top_k(counts, "v", "count", 5, ["g"])
    assert "5, Partial" in get_physical_plan(pruned_df)
    with setting(spark, "spark.sql.optimizer.windowGroupLimitThreshold", "2"):
        assert rows(ranking.top_k(counts, "v", "count", 5, ["g"])) == rows(pruned_df)


def test_preview_and_head_and_tail(spark):
    df = spark.range(3)
    assert rows(ranking.preview(df, ["id"], n=5, offset=2)) == [(2, 3)]
    large_offset_df = ranking.preview(spark.range(50_000), ["id"], n=1, offset=40_000)
    assert rows(large_offset_df) == [(40_000, 40_001)]
    head_tail_rows = rows(
        ranking.head_and_tail(df, ["id"], 2), "which_end", "row_no", "id"
    )
    assert head_tail_rows == [
        ("head", 1, 0),
        ("head", 2, 1),
        ("tail", 1, 1),
        ("tail", 2, 2),
    ]


def test_column_summary_statistics(spark):
    df = create_literal_table(
        spark, [(1, 2.0), (3, math.nan), (None, None)], "a int, `b.c` double"
    )
    stats = rows(profiling.describe_columns(df, df.columns))
    assert stats == [
        ("a", 2, 2.0, math.sqrt(2), 1.0, 3.0),
        ("b.c", 1, 2.0, None, 2.0, 2.0),
    ]
    assert rows(profiling.missing_counts(df, ["a"], "3")) == [("a", 3, 1, 1, 0, 1)]
    assert rows(profiling.column_range(df, "a")) == [(3, 1, 2.0, 3)]
    assert rows(profiling.quartile_summary(df, ["a"], exact=False), "q1", "q3") == [
        (1.0, 3.0)
    ]


def test_correlation_is_null_for_constant_column(spark):
    df = spark.range(0, 999, numPartitions=7).selectExpr(
        "id", "-2 * id AS down", "0.1D AS flat"
    )
    actual = rows(profiling.correlate_with(df, "id", ["down", "flat"]))
    assert actual == [("down", 999, pytest.approx(-1)), ("flat", 999, None)]


def test_bins_include_their_upper_edge(spark):
    df = create_values_df(spark, [0.0, 2.0, 3.0, 10.0, None, math.inf])
    assert [n for _, n in rows(histogram(df, "v", 5), "bin", "n")] == [2, 1, 0, 0, 1]
    assert rows(histogram(df, "v", 3, "center"), "centre", "n") == [
        (0, 2),
        (5, 1),
        (10, 1),
    ]


def test_equal_values_fall_in_the_first_bin(spark):
    df = create_values_df(spark, [4.0, 4.0])
    assert rows(histogram(df, "v", 3), "bin", "n") == [(1, 2), (2, 0), (3, 0)]
    assert rows(histogram(df, "v", 3, "center"), "bin", "centre", "n") == [(1, 4.0, 2)]
    assert rows(add_shade_buckets(df, "v"), "shade") == [(1,), (1,)]


def test_histogram_computes_bins_per_group(skewed, skewed_groups):
    bins = histogram(skewed, "v", 7, by=["g"]).groupBy("g")
    for group, *actual in bins.agg(
        count("*"), F.sum("n"), F.max("upper_edge")
    ).collect():
        assert actual == pytest.approx(
            [7, len(skewed_groups[group]), max(skewed_groups[group])]
        )


def test_shade_buckets_span_observed_range(spark):
    bucketed_df = add_shade_buckets(
        create_values_df(spark, [20.0, 45.0, 70.0, None]), "v"
    )
    assert rows(bucketed_df, "shade") == [(None,), (1,), (50,), (100,)]


def test_density_with_explicit_bandwidth(spark):
    curve = rows(
        density_1d(create_values_df(spark, [0.0, 2.0]), "v", 1, 3), "x", "density"
    )
    normal_pdf = [math.exp(-z * z / 2) / math.sqrt(math.tau) for z in range(3)]
    edge_density = (normal_pdf[0] + normal_pdf[2]) / 2
    assert np.array(curve) == pytest.approx(
        np.array([(0, edge_density), (1, normal_pdf[1]), (2, edge_density)])
    )


def test_density_with_too_few_or_constant_values(spark):
    assert density_1d(create_values_df(spark, [0.1, None]), "v").count() == 0
    constant_df = (
        density_1d(create_values_df(spark, [0.1] * 3), "v")
        .groupBy("x", "bandwidth", "density")
        .count()
    )
    bandwidth = 0.9 * 3**-0.2
    peak = 1 / (bandwidth * math.sqrt(math.tau))
    assert rows(constant_df) == [pytest.approx((0.1, bandwidth, peak, 512))]


@parametrize_datasets
def test_binned_density_is_close_to_exact_density(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    exact = run_sql_definition(data_dir, "follower_density_by_language").df()
    actual = follower_density_approx(spark, data_dir).toPandas()
    joined = actual.merge(
        exact, on=["lang", "point_no", "n_values"], suffixes=("", "_exact")
    )
    assert len(joined) == len(exact) == len(actual)
    assert np.allclose(
        joined[["x", "bandwidth"]], joined[["x_exact", "bandwidth_exact"]]
    )
    peaks = joined.groupby("lang", dropna=False).density_exact.transform("max")
    assert ((joined.density - joined.density_exact).abs() <= 0.01 * peaks).all()


@parametrize_datasets
def test_approx_quartiles_are_within_rank_error(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    delays = dict(run_sql_definition(data_dir, "delays_by_origin").fetchall())
    actual = flight_quartiles_approx(spark, data_dir).collect()
    assert len(actual) == len(delays)
    for origin, n, min_delay, *quartiles, max_delay in actual:
        values = np.array(delays[origin])
        assert (n, min_delay, max_delay) == (len(values), values.min(), values.max())
        for probability, quartile in zip((0.25, 0.5, 0.75), quartiles):
            assert (values < quartile).sum() <= (probability + 0.001) * n + 1
            assert (values <= quartile).sum() >= (probability - 0.001) * n - 1


def test_approx_quartiles_use_two_stage_aggregation_for_large_groups(spark):
    n = 600_000
    df = spark.range(n + 2, numPartitions=40).selectExpr(
        f"CASE WHEN id < {n} THEN 'hot' WHEN id > {n} THEN 'void' END AS key",
        f"nullif(id, {n + 1}) AS value",
    )
    quartiles_df = approx_quartiles(df, "value", ["key"])
    assert get_physical_plan(quartiles_df).count("hashpartitioning(") == 2
    summaries = {key: summary for key, *summary in quartiles_df.collect()}
    expected_quartiles = [
        pytest.approx(p * n, abs=0.001 * n) for p in (0.25, 0.5, 0.75)
    ]
    assert summaries == {
        "hot": [n, 0, *expected_quartiles, n - 1],
        None: [1, n, n, n, n, n],
    }


@parametrize_datasets
def test_approx_distinct_counts_are_within_tolerance(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    exact = sorted(run_sql_definition(data_dir, "flight_distinct_counts").fetchall())
    expected = [
        (name, n_present, pytest.approx(n, rel=0.03)) for name, n_present, n in exact
    ]
    assert rows(flight_distinct_counts_approx(spark, data_dir)) == expected


def assert_frequent_items(actual, counts, support, error):
    total = sum(counts.values())
    assert {row.n_total for row in actual} == {total}
    assert {item for item, n in counts.items() if n >= support * total} <= {
        row[0] for row in actual
    }
    for item, estimate, _ in actual:
        assert counts[item] >= (support - error) * total
        assert abs(estimate - counts[item]) <= error / 2 * total


@parametrize_datasets
def test_frequent_bigrams_have_no_false_negatives(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    counts = dict(run_sql_definition(data_dir, "bigram_counts").fetchall())
    assert_frequent_items(
        frequent_bigrams_approx(spark, data_dir).collect(), counts, 0.0005, 0.0001
    )


def test_frequent_items_when_cardinality_exceeds_sketch_capacity(spark):
    item_expr = "string(if(id % 2 = 0, -id, int(sqrt(id % 3001)))) AS item"
    items_df = spark.range(0, 400_000, numPartitions=20).selectExpr(item_expr)
    actual = frequent_items(items_df, "item", 0.01, 0.002).collect()
    assert_frequent_items(
        actual, dict(rows(items_df.groupBy("item").count())), 0.01, 0.002
    )


def test_distinct_counts_merge_hll_sketches_in_two_stages(spark):
    df = spark.range(0, 60_000, numPartitions=30).selectExpr(
        "id % 5000 AS a", "'NA' AS b"
    )
    counts = profiling.distinct_counts(df, ["a", "b"])
    assert rows(counts) == [("a", 60_000, pytest.approx(5000, rel=0.03)), ("b", 0, 0)]
    final_stage, first_stage = get_physical_plan(counts).split("Exchange")[1:3]
    assert "SinglePartition" in final_stage and "partial_hll_union_agg" in final_stage
    assert (
        "hashpartitioning(merger" in first_stage
        and "partial_hll_sketch_agg" in first_stage
    )
