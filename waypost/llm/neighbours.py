"""Approximate nearest-neighbour search by inner product, using multi-probe LSH.

The buckets of each hash table are partitioned into *cells* sized to fit one task. Each row is
shuffled to the cell of its bucket, and each query to the cells of the buckets it probes. Candidates
are scored exactly within a cell, then each query's top results are merged across tables and ranked.
Skewed cells with too many rows or queries, e.g. from duplicate vectors, are split into blocks.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    broadcast,
    ceil,
    col,
    collect_list,
    count,
    exists,
    explode,
    flatten,
    forall,
    hypot,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    xxhash64,
)

from waypost.llm.batches import Batches
from waypost.llm.reranking import Vectors, find_top_k_candidates
from waypost.llm.stable_hashing import HashTables, tune_hash_tables
from waypost.llm.tables import deduplicate_by_id
from waypost.sources.scratch import Workspace, materialize

_QUERY_BATCH_SIZE = 256
_ROWS_PER_QUERY_IN_BLOCK = 8
_MERGE_FAN_IN = 1024
_RESULT_SCHEMA = "query_id long, found array<struct<cost double, vec_id long>>"


def find_nearest_neighbours(
    embeddings: DataFrame,
    queries: DataFrame,
    k: int = 20,
    recall: float = 0.96,
    n_tables: int = 12,
    max_probes: int = 512,
    sample_queries: int = 128,
    cell_values: int = 1 << 21,
) -> DataFrame:
    """Return ``query_id``, ``rank``, ``vec_id`` and ``score`` for each query's approximate top `k`.

    Both inputs have ``vec_id`` and ``embedding`` columns, and a query never matches its own id. The
    score is the double-precision inner product; ranks start at 1, with ties broken by smaller id.
    Every row is indexed. The hash tables are tuned to reach `recall` against the exact neighbours
    of up to `sample_queries` queries. Queries with fewer than `k` results fall back to exhaustive
    search. Each task holds about `cell_values` components of the indexed vectors at a time.

    Vectors that are null, empty or all zero, or that contain a null or non-finite component, are
    excluded. Shorter vectors are zero-padded. Rows with a null id are dropped, and the rest are
    deduplicated by id, keeping the greatest vector. If either input is empty, so is the result.
    """
    with Workspace() as workspace:
        rows, queries = materialize(_filter_valid_vectors(embeddings)), materialize(
            _filter_valid_vectors(queries)
        )
        norm = aggregate("embedding", lit(0.0), lambda acc, x: hypot(acc, x))
        n_rows, max_norm, max_length = rows.agg(
            count("*"), F.max(norm), F.max(size("embedding"))
        ).first()
        n_dimensions = max(
            max_length or 1, queries.agg(F.max(size("embedding"))).first()[0] or 1
        )
        cell_rows = max(1, cell_values // n_dimensions)
        search = partial(
            _search_top_k, rows=rows, n_rows=n_rows, cell_rows=cell_rows, k=k
        )
        tables = exhaustive = HashTables.exhaustive(max_norm or 1.0, n_dimensions)

        sample = materialize(
            queries.orderBy(xxhash64("vec_id"), "vec_id").limit(sample_queries)
        )
        pairs = _collect_vector_pairs(search(sample, exhaustive), sample, rows)
        if len(pairs):
            examples = [
                _to_matrix(column.combine_chunks(), n_dimensions)
                for column in pairs.columns
            ]
            tables = tune_hash_tables(
                *examples, max_norm, n_rows, n_tables, max_probes, recall
            )

        results = search(queries, tables)
        complete_results = results.filter(size("found") == k)
        fallback_queries = queries.join(
            complete_results, col("vec_id") == col("query_id"), "left_anti"
        )
        if complete_results.count() < queries.count():
            results = complete_results.unionByName(search(fallback_queries, exhaustive))
        return workspace.keep(
            results.select("query_id", posexplode("found")).select(
                "query_id",
                (col("pos") + 1).alias("rank"),
                "col.vec_id",
                (0.0 - col("col.cost")).alias("score"),
            )
        )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = forall("embedding", lambda value: F.abs(value) < math.inf)
    vectors = vectors.select(col("vec_id").cast("long"), "embedding")
    return deduplicate_by_id(vectors, "vec_id", "embedding").filter(
        is_finite & exists("embedding", lambda value: value != 0)
    )


def _collect_vector_pairs(
    results: DataFrame, sample: DataFrame, rows: DataFrame
) -> pa.Table:
    """Collect the (query, neighbour) vector pairs for the sampled queries to the driver."""
    neighbours = results.join(sample.toDF("query_id", "query"), "query_id").select(
        "query", explode("found.vec_id").alias("vec_id")
    )
    return (
        rows.join(broadcast(neighbours), "vec_id")
        .select("query", "embedding")
        .toArrow()
    )


def _search_top_k(
    queries: DataFrame,
    tables: HashTables,
    rows: DataFrame,
    n_rows: int,
    cell_rows: int,
    k: int,
) -> DataFrame:
    """Materialize each query's top `k` rows in ``found``, with the negated score as ``cost``."""
    n_cells = max(1, math.ceil(2 * n_rows / cell_rows))

    def assign_cells(vectors: DataFrame, probing: bool) -> DataFrame:
        add_cells = partial(_add_cells, tables=tables, n_cells=n_cells, probing=probing)
        schema = vectors.withColumn("cells", lit(None).cast("array<long>")).schema
        with_cells = materialize(vectors.mapInArrow(add_cells, schema))
        return with_cells.select("vec_id", "embedding", explode("cells").alias("cell"))

    def count_blocks(vectors: DataFrame, block_size: int, output_col: str) -> DataFrame:
        return vectors.groupBy("cell").agg(
            ceil(count("*") / block_size).alias(output_col)
        )

    rows = assign_cells(rows, probing=False)
    queries = assign_cells(queries, probing=True)
    queries_per_block = math.ceil(cell_rows / _ROWS_PER_QUERY_IN_BLOCK)
    block_counts = materialize(
        count_blocks(rows, cell_rows, "row_block").join(
            count_blocks(queries, queries_per_block, "query_block"), "cell"
        )
    )

    def group_by_block(
        vectors: DataFrame, salt_col: str, replicate_col: str
    ) -> GroupedData:
        return (
            vectors.join(block_counts, "cell")
            .withColumn(salt_col, pmod(xxhash64("vec_id"), salt_col))
            .withColumn(
                replicate_col, explode(sequence(lit(0), col(replicate_col) - 1))
            )
            .groupBy("cell", "row_block", "query_block")
        )

    candidates = (
        group_by_block(queries, "query_block", "row_block")
        .cogroup(group_by_block(rows, "row_block", "query_block"))
        .applyInArrow(
            lambda left, right: _search_block(left, right, tables, k), _RESULT_SCHEMA
        )
    )
    # A row appears at most once per table, so the distinct top k are in the first k * n_tables.
    ranked = sort_array(flatten(collect_list("found")))
    top_k = F.slice(
        array_distinct(F.slice(ranked, 1, k * tables.n_tables)), 1, k
    ).alias("found")
    # Aggregate in two stages to bound the list size for queries that span many blocks.
    salt = xxhash64("found") % math.ceil(n_cells / _MERGE_FAN_IN)
    merged = (
        candidates.groupBy("query_id", salt).agg(top_k).groupBy("query_id").agg(top_k)
    )
    return materialize(merged)


def _to_matrix(vectors: pa.ListArray, n_dimensions: int) -> np.ndarray:
    matrix = np.zeros((len(vectors), n_dimensions))
    mask = np.arange(n_dimensions) < vectors.value_lengths().to_numpy()[:, None]
    matrix[mask] = vectors.flatten().to_numpy()
    return matrix


def _add_cells(
    batches: Batches, tables: HashTables, n_cells: int, probing: bool
) -> Batches:
    """Append the distinct cell ids of each vector's buckets. Each id encodes its table index."""
    get_buckets = tables.probes if probing else tables.buckets
    for batch in batches:
        for start in range(0, len(batch), _QUERY_BATCH_SIZE):
            chunk = batch.slice(start, _QUERY_BATCH_SIZE)
            vectors = _to_matrix(chunk["embedding"], tables.n_dimensions)
            cells_per_table = [
                (get_buckets(vectors, table_index) >> 16) % n_cells * tables.n_tables
                + table_index
                for table_index in range(tables.n_tables)
            ]
            cells = np.sort(np.column_stack(cells_per_table), axis=1)
            is_new = np.diff(cells, axis=1, prepend=-1) > 0
            offsets = np.append(0, np.cumsum(is_new.sum(axis=1)))
            yield chunk.append_column(
                "cells", pa.ListArray.from_arrays(offsets, cells[is_new])
            )


def _search_block(
    query_block: pa.Table, row_block: pa.Table, tables: HashTables, k: int
) -> pa.Table:
    """Score the rows in each query's probed buckets and return its top `k` within this block."""

    def to_vectors(block: pa.Table) -> Vectors:
        values = _to_matrix(block["embedding"].combine_chunks(), tables.n_dimensions)
        return Vectors(block["vec_id"].to_numpy(), values)

    table_index = (query_block if len(query_block) else row_block)["cell"][
        0
    ].as_py() % tables.n_tables
    queries = to_vectors(query_block)
    rows = to_vectors(row_block)
    probes = tables.probes(queries.values, table_index)
    buckets = tables.buckets(rows.values, table_index)
    query_indices, ids, scores = find_top_k_candidates(
        queries, probes, rows, buckets, k
    )
    neighbours = pa.StructArray.from_arrays([-scores, ids], ["cost", "vec_id"])
    offsets = np.searchsorted(query_indices, np.arange(len(query_block) + 1))
    return pa.table(
        {
            "query_id": queries.ids,
            "found": pa.ListArray.from_arrays(offsets, neighbours),
        }
    )
