"""Tests for approximate nearest neighbour search, with recall measured against brute force."""

import math
from collections import defaultdict

import numpy as np
import pytest

from tests.llm.corpora import read_table_rows, add_conflicting_columns
from tests.support import rows
from waypost.llm.neighbours import find_nearest_neighbours
from waypost.llm.reports import embedding_neighbours
from waypost.llm.reranking import Vectors, find_top_k_candidates
from waypost.llm.stable_hashing import (
    HashTables,
    generate_perturbation_sets,
    tune_hash_tables,
)
from waypost.sources.tables import create_literal_table


def create_embeddings_df(spark, vectors):
    return add_conflicting_columns(
        create_literal_table(spark, vectors, "vec_id long, embedding array<double>")
    )


def validate_and_compute_recall(result_df, vectors, query_ids, k):
    """Validate the ranks and scores in a result, and return its recall@k."""
    ids = np.array(list(vectors))
    matrix = np.array(list(vectors.values()), float)
    neighbours_by_query, hits = defaultdict(list), 0
    for query_id, rank, vec_id, score in rows(result_df):
        neighbours_by_query[query_id].append((-score, vec_id))
        assert rank == len(neighbours_by_query[query_id])
        assert score == pytest.approx(
            np.dot(vectors[query_id], vectors[vec_id]), rel=1e-12
        )
    assert list(neighbours_by_query) == sorted(query_ids)
    for query_id, neighbours in neighbours_by_query.items():
        assert neighbours == sorted(set(neighbours)) and len(neighbours) == k
        exact_ranking = ids[
            np.lexsort((ids, -(matrix * vectors[query_id]).sum(axis=1)))
        ]
        hits += len(
            {vec_id for _, vec_id in neighbours}
            & set(exact_ranking[exact_ranking != query_id][:k])
        )
    return hits / (k * len(neighbours_by_query))


def generate_clustered_vectors(n_rows, seed=0):
    rng = np.random.default_rng(seed)
    vectors = rng.normal(size=(40, 24))[np.arange(n_rows) % 40] + rng.normal(
        0, 0.3, (n_rows, 24)
    )
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def test_report_meets_recall_target(spark, sample_dir):
    vectors = dict(read_table_rows(sample_dir, "embeddings", "vec_id", "embedding"))
    query_ids = [vec_id for vec_id in vectors if vec_id % 20 == 0]
    assert (
        validate_and_compute_recall(
            embedding_neighbours(spark, sample_dir), vectors, query_ids, 20
        )
        >= 0.9
    )


def test_recall_with_unequal_norms_skew_and_small_cells(spark, many_ranges):
    matrix = generate_clustered_vectors(1500) * np.random.default_rng(1).uniform(
        0.5, 2, (1500, 1)
    )
    matrix[::3] = matrix[0]
    vectors = dict(enumerate(matrix.tolist()))
    embeddings_df = create_embeddings_df(spark, vectors.items())
    queries_df = embeddings_df.filter("vec_id % 7 = 0")
    result_df = find_nearest_neighbours(
        embeddings_df, queries_df, k=5, sample_queries=60, cell_values=24 * 400
    )
    assert validate_and_compute_recall(result_df, vectors, range(0, 1500, 7), 5) >= 0.9


def test_tuned_hash_tables_probe_small_fraction_of_clustered_vectors():
    vectors = generate_clustered_vectors(8000)
    tables = tune_hash_tables(vectors[:400], vectors[400:800], 1.0, 8000, 12, 512, 0.95)
    collision_counts = sum(
        np.isin(
            tables.buckets(vectors, table_idx), tables.probes(vectors[-1:], table_idx)
        )
        for table_idx in range(12)
    )
    assert (collision_counts > 0).mean() < 0.2
    assert (collision_counts[39::40] > 0).mean() > 0.8


def test_probes_are_distinct_and_ordered_by_hit_rate():
    assert len({tuple(flags) for flags in generate_perturbation_sets(3, 1000)}) == 3**3
    vectors = generate_clustered_vectors(8000)
    tables = HashTables.random(1.0, (1, 24, 8), width=1.5, n_probes=64)
    probes = tables.probes(vectors[:4000], 0)
    assert len(set(probes[0])) == 64
    hit_rates = (probes == tables.buckets(vectors[4000:], 0)[:, None]).mean(axis=0)
    group_rates = [group.mean() for group in np.split(hit_rates, [1, 4, 16])]
    assert group_rates == sorted(group_rates, reverse=True)


@pytest.mark.parametrize("n_buckets", [1, 7, 400])
@pytest.mark.parametrize("noise", [0, 1e-16, 1])
def test_reranking_matches_per_candidate_scoring(n_buckets, noise):
    rng = np.random.default_rng(n_buckets)
    values = rng.integers(-1, 2, (600, 4)) / 3 + noise * rng.normal(size=(600, 4))
    ids = rng.permutation(600)
    buckets = rng.integers(n_buckets, size=600)
    probes = np.array([rng.permutation(n_buckets + 2)[:3] for _ in range(50)])
    expected = []
    for query_idx in range(50):
        candidates = np.flatnonzero(
            np.isin(buckets, probes[query_idx]) & (ids != ids[query_idx])
        )
        costs = -np.einsum(
            "ij,ij->i", values[[query_idx] * len(candidates)], values[candidates]
        )
        expected += [
            (query_idx, row_id, -cost)
            for cost, row_id in sorted(zip(costs, ids[candidates]))[:5]
        ]
    queries = Vectors(ids[:50], values[:50])
    indexed_vectors = Vectors(ids, values)
    assert (
        list(zip(*find_top_k_candidates(queries, probes, indexed_vectors, buckets, 5)))
        == expected
    )


def test_ignores_invalid_vectors_and_breaks_ties_by_lowest_id(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
    ]
    vectors = [
        (1, [1.0, 0.0]),
        (2, [2.0]),
        (3, [2.0, 5.0]),
        (3, [2.0, 5.0]),
        (4, [-1.0, 0.0]),
    ]
    embeddings_df = create_embeddings_df(
        spark, [*vectors, (None, [9.0, 9.0]), *enumerate(invalid_vectors, start=-9)]
    )
    result_df = find_nearest_neighbours(
        embeddings_df, embeddings_df.filter("vec_id <= 1")
    )
    assert rows(result_df) == [(1, 1, 2, 2.0), (1, 2, 3, 2.0), (1, 3, 4, -1.0)]


def test_empty_input_returns_no_neighbours(spark):
    assert (
        find_nearest_neighbours(
            create_embeddings_df(spark, []), create_embeddings_df(spark, [(1, [1.0])])
        ).collect()
        == []
    )
