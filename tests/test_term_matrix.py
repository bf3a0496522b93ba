"""Tests for the cleaned term-document matrix: query plan and edge cases, on synthetic texts."""

import re

import pytest
from pyspark.sql.functions import col, spark_partition_id, when

from tests.support import get_physical_plan, rows, setting
from waypost.operators import terms
from waypost.sources.tables import create_literal_table


@pytest.fixture
def matrix_of(spark):
    """Yield a term-document matrix builder, with automatic broadcast joins disabled."""
    stopwords = create_literal_table(
        spark, [("para",), ("para",), (None,)], "word string"
    )
    entries = [("casas", "casa"), ("casa", "cas"), ("ir", "andar"), ("para", "parar")]
    stems = create_literal_table(
        spark, [*entries, ("sol", None), (None, "x")], "term string, stem string"
    )
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        yield lambda posts, stemmed=None: terms.clean_term_counts(
            posts, "id", "text", stopwords, stems, stemmed
        )


def create_posts_df(spark, posts):
    return create_literal_table(spark, posts, "id long, text string")


@pytest.mark.parametrize("stemmed", [None, False, True])
def test_shuffles_only_once_before_explode(spark, matrix_of, stemmed):
    plan = get_physical_plan(
        matrix_of(create_posts_df(spark, [(n, "casas") for n in range(100)]), stemmed)
    )
    assert re.findall(r"Exchange hashpartitioning\((\w+)", plan) == ["id"]
    assert plan.index("Generate explode") < plan.index("Exchange hashpartitioning")


def test_large_word_lists_are_not_broadcast(spark, matrix_of, monkeypatch):
    monkeypatch.setattr(terms, "BROADCAST_ENTRIES", 4)
    matrix = matrix_of(
        create_posts_df(spark, [(None, "Casas para"), (None, "casas"), (1, None)])
    )
    assert "Broadcast" not in get_physical_plan(matrix)
    assert rows(matrix) == [(False, None, "casas", 2), (True, None, "casa", 2)]


@pytest.mark.parametrize("n_empty_posts", [0, 25, 200])
def test_null_and_duplicate_handling_is_independent_of_key_skew(
    spark, matrix_of, n_empty_posts
):
    posts = [
        (1, "Casas, para ir"),
        (1, "Casas, para ir"),
        (1, None),
        (2, "ca-sa 12 sol"),
    ]
    posts += [
        (None, "sol"),
        (None, "SOL!"),
        *((10 + n, "") for n in range(n_empty_posts)),
    ]
    words = [(None, "sol", 2), (1, "casas", 2), (2, "casa", 1), (2, "sol", 1)]
    stems = [
        (None, "sol", 2),
        (1, "andar", 2),
        (1, "casa", 2),
        (2, "cas", 1),
        (2, "sol", 1),
    ]
    expected = [(False, *row) for row in words] + [(True, *row) for row in stems]
    assert rows(matrix_of(create_posts_df(spark, posts))) == expected


@pytest.mark.parametrize("hot_id", [7, None])
def test_hot_key_rows_are_not_shuffled_to_one_partition(spark, hot_id):
    ids = when(col("id") % 5 == 2, hot_id).otherwise(col("id"))
    posts = spark.range(0, 20_000, numPartitions=8).select(ids.alias("id"))
    non_skewed_df, skewed_df = terms._split_by_key_skew(posts, "id")
    assert rows(skewed_df.groupBy("id").count()) == [(hot_id, 4000)]
    assert "Exchange" not in get_physical_plan(skewed_df)
    partition_sizes = [
        n for _, n in rows(non_skewed_df.groupBy(spark_partition_id()).count())
    ]
    assert sum(partition_sizes) == 16_000
    assert max(partition_sizes) < 2000
