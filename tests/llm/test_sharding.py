"""Tests that shards are balanced, contiguously indexed, deterministic and split by metadata."""

import zlib

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import expr

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    get_texts_by_id,
    documents,
    generate_text,
    read_table_rows,
)
from tests.support import rows
from waypost.llm.reports import kd_shards
from waypost.llm.sharding import shard_documents, write_shards


def compute_shard_sizes(assignments_df, texts):
    expected = [
        (n, len(t.encode()) + 1, zlib.crc32(t.encode())) for n, t in texts.items()
    ]
    assert rows(assignments_df, "doc_id", "size", "text_crc32") == expected
    shards = assignments_df.toPandas().groupby("shard")
    assert all(sorted(group.slot) == list(range(len(group))) for _, group in shards)
    return shards["size"].sum()


def test_report_balances_bytes_and_colocates_duplicates(spark, sample_dir):
    assignments_df = kd_shards(spark, sample_dir)
    sizes = compute_shard_sizes(
        assignments_df,
        get_texts_by_id(read_table_rows(sample_dir, "documents", "doc_id", "text")),
    )
    assert sizes.to_dict() == pytest.approx(
        dict.fromkeys(range(8), sizes.mean()), rel=0.05
    )
    groups = assignments_df.toPandas().groupby("text_crc32")
    assert groups.shard.nunique()[groups["size"].sum() <= sizes.mean() / 16].max() == 1
    assert set(rows(assignments_df, "law", "grown_shard")) == {("bytes", None)}


def test_skewed_group_is_split_regardless_of_input_partitioning(spark, many_ranges):
    texts = [(n, generate_text(n if n % 3 else 0, 20)) for n in range(900)]
    docs = documents(spark, texts)
    total_bytes = sum(len(text.encode()) + 1 for _, text in texts)
    assignments_df = shard_documents(docs, target_bytes=total_bytes // 3 + 1)
    assert list(
        compute_shard_sizes(assignments_df, get_texts_by_id(texts))
    ) == pytest.approx([total_bytes / 3] * 3, rel=0.03)
    assert rows(shard_documents(docs.repartition(7), n_shards=3)) == rows(
        assignments_df
    )


def test_each_node_is_split_along_its_widest_dimension(spark):
    grid_df = documents(spark, [(n, f"{n:03}") for n in range(100)]).withColumns(
        {"x": expr("1000 + doc_id % 10"), "y": expr("1000 + doc_id div 10")}
    )
    assignments_df = shard_documents(grid_df, n_shards=4, dimensions=["lang", "x", "y"])
    assert rows(assignments_df, "doc_id", "shard") == [
        (n, n % 10 // 5 * 2 + n // 50) for n in range(100)
    ]


def test_edge_case_rows_are_sharded_and_written_in_order(spark, tmp_path):
    texts = [(1, generate_text(1, 50_000)), (2, "é"), (3, "é"), *EDGE_CASE_ROWS]
    docs = documents(spark, texts).withColumn(
        "odd", expr("double(if(doc_id > 1, 'NaN', '-5'))")
    )
    assignments_df = shard_documents(docs, n_shards=2, dimensions=["odd", "a.b"])
    assert set(compute_shard_sizes(assignments_df, get_texts_by_id(texts)).index) <= {
        0,
        1,
    }

    write_shards(docs, assignments_df, str(tmp_path / "shards"))
    written = pq.read_table(tmp_path / "shards", columns=["shard", "slot", "doc_id"])
    assert list(zip(*written.to_pydict().values())) == rows(
        assignments_df, "shard", "slot", "doc_id"
    )


def test_empty_input_returns_no_shards(spark):
    assert shard_documents(documents(spark, []), n_shards=2).collect() == []
