"""Tests for benchmark decontamination against a brute-force search. All items are synthetic."""

import random
import re

import pytest
from pyspark.sql.functions import lit

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    read_table_rows,
    add_conflicting_columns,
)
from tests.support import get_physical_plan, rows, setting
from waypost.llm.decontamination import decontaminate, find_contamination
from waypost.llm.reports import benchmark_leaks
from waypost.llm.window_hashes import FINGERPRINT_BITS, STRIDES, WindowHasher
from waypost.sources import scratch
from waypost.sources.tables import create_literal_table


def create_benchmark_df(spark, items):
    return add_conflicting_columns(
        create_literal_table(spark, items, "item_id long, text string")
    )


def shingles(text):
    words = "".join(char if char.isalnum() else " " for char in text.lower()).split()
    return set(zip(*[words[offset:] for offset in range(5)]))


@pytest.mark.parametrize(("tile", "sizes"), [(4, [1, 3, 10, 12]), (3, [2, 5, 80])])
def test_window_fingerprints_equal_bitwise_majority_of_hashes(spark, tile, sizes):
    rng = random.Random(tile)
    hashes = [rng.getrandbits(64) - 2**63 for _ in range(150)] + [-1] * 250
    hashes_df = create_literal_table(spark, [(hashes,)], "hashes array<long>")
    result_df = WindowHasher(tile, max(sizes)).fingerprints(hashes_df, lit(sizes))

    def bitwise_majority(window):
        bits = range(FINGERPRINT_BITS)
        return sum(
            1 << bit
            for bit in bits
            if 2 * sum(h >> bit & 1 for h in window) > len(window)
        )

    assert rows(result_df, "size", "at", "fingerprint") == [
        (size, start, bitwise_majority(hashes[start : start + size * tile]))
        for size in sizes
        for start in range(0, len(hashes) - size * tile + 1, STRIDES[size] * tile)
    ]


def test_report_matches_brute_force_search(spark, sample_dir):
    items = {
        n: shingles(text)
        for n, text in read_table_rows(sample_dir, "benchmark", "item_id", "text")
    }
    docs = {
        n: shingles(text)
        for n, text in read_table_rows(sample_dir, "documents", "doc_id", "text")
    }
    expected = [
        (doc_id, item_id)
        for doc_id, doc_shingles in docs.items()
        for item_id, item_shingles in items.items()
        if len(item_shingles & doc_shingles) >= 0.8 * len(item_shingles)
    ]
    assert (
        rows(benchmark_leaks(spark, sample_dir), "doc_id", "item_id")
        == sorted(expected)
        != []
    )


def test_sharded_index_finds_copies_of_any_length_at_any_offset(spark):
    items = [
        (length, generate_text(length, length))
        for length in (8, 9, 10, 11, 23, 38, 70, 256)
    ]
    offsets = (0, 1, 2, 3, 505, 511, 1023)
    texts = {
        (
            length,
            offset,
        ): f"{generate_text(-offset - 1000, offset)} {text.upper()}!{' tail' * (offset % 3)}"
        for length, text in items
        for offset in offsets
    }
    docs = documents(spark, list(enumerate(texts.values())))
    expected = [
        (n, length, 1, offset, offset + length, 0)
        for n, (length, offset) in enumerate(texts)
    ]
    assert (
        rows(
            find_contamination(docs, create_benchmark_df(spark, items), index_rows=4000)
        )
        == expected
    )


def test_finds_edited_copies_and_rejects_hard_negatives(spark):
    items = [(n, generate_text(n, 60)) for n in range(30)]
    edited_copies, hard_negatives = [], []
    for n, text in items:
        words = text.split()
        edited_words = [*words[: 2 * n], *["other"] * (n % 3), *words[2 * n + 1 :]]
        edited_copies.append(
            (
                n,
                " ".join(
                    [
                        generate_text(100 + n, n),
                        *edited_words,
                        generate_text(200 + n, 9),
                    ]
                ),
            )
        )
        hard_negatives += [
            (100 + n, " ".join(reversed(words))),
            (200 + n, " ".join(words[:40] * 2)),
        ]
    result_df = find_contamination(
        documents(spark, edited_copies + hard_negatives),
        create_benchmark_df(spark, items),
    )
    pairs = rows(result_df, "doc_id", "item_id")
    assert all(doc_id == item_id for doc_id, item_id in pairs)
    assert len(pairs) >= 0.95 * len(edited_copies)


def test_downweights_shingles_shared_by_many_items(spark):
    preamble = generate_text(0, 54)
    items = [(n, f"{preamble} {generate_text(n, 6)}") for n in range(1, 30)]
    docs = documents(
        spark, [(1, f"{preamble} {generate_text(99, 6)}"), (2, items[4][1])]
    )
    result_df = find_contamination(docs, create_benchmark_df(spark, items))
    assert rows(result_df, "doc_id", "item_id") == [(2, 5)]


def test_texts_are_scanned_once_and_verified_without_shuffle(
    spark, tmp_path, monkeypatch
):
    item = generate_text(1, 30)
    documents(spark, [(1, item), (2, generate_text(2, 30))]).write.parquet(
        str(tmp_path / "docs")
    )
    docs = spark.read.parquet(str(tmp_path / "docs"))
    plans, original_store = [], scratch._store

    def record_plan_and_store(df, owner):
        plans.append(get_physical_plan(df))
        return original_store(df, owner)

    monkeypatch.setattr(scratch, "_store", record_plan_and_store)
    with setting(spark, "spark.sql.adaptive.enabled", "false"):
        assert rows(
            find_contamination(docs, create_benchmark_df(spark, [(7, item)])), "doc_id"
        ) == [(1,)]

    [search_plan] = [
        plan for plan in plans if "struct<doc_id:bigint,text:string>" in plan
    ]
    assert "hashpartitioning" not in search_plan
    # Both operators must share a codegen stage, or the document's words are copied for every window.
    operators = (r"Generate inline\(arrays_zip", r"BroadcastHashJoin \[key")
    assert (
        len(
            {
                re.search(rf"\*\((\d+)\) {operator}", search_plan)[1]
                for operator in operators
            }
        )
        == 1
    )


@pytest.mark.parametrize("broadcast_rows", [0, 1000])
def test_match_spans_and_scores_with_duplicates_and_nulls(
    spark, monkeypatch, broadcast_rows
):
    monkeypatch.setattr("waypost.llm.tables.BROADCAST_ROWS", broadcast_rows)
    item = generate_text(1, 44)
    repetitive_text = "la " * 12
    words = item.split()
    texts = [
        (
            1,
            " ".join(
                [
                    generate_text(2, 10),
                    *words[-5:],
                    *words,
                    *words[:5],
                    generate_text(3, 10),
                ]
            ),
        ),
        (2, " ".join(words[:-1])),
        (2, None),
        (3, f"{generate_text(4, 3)} {item} {generate_text(5, 20)} {item}"),
        *[(4, repetitive_text)] * 2,
        (None, item),
    ]
    benchmark = create_benchmark_df(
        spark, [(None, item), (None, item), (1, repetitive_text), (2, None)]
    )
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        result_df = find_contamination(
            documents(spark, texts + EDGE_CASE_ROWS), benchmark
        )
    # The repetitive text matches at several offsets; the match that ends first is reported.
    assert rows(result_df) == [
        (1, None, 1, 10, 64, 0),
        (2, None, 39 / 40, 0, 43, 0),
        (3, None, 1, 3, 47, 0),
        (4, 1, 1, 0, 11, 0),
    ]


def test_similar_window_without_shared_shingles_never_matches(spark):
    # Both texts start with the same four word bigrams, in a different order.
    docs = documents(spark, [(1, "a c a b a")])
    benchmark = create_benchmark_df(spark, [(1, "a b a c a d e f")])
    assert rows(find_contamination(docs, benchmark, threshold=0)) == []


def test_handles_edge_case_rows_in_both_tables(spark):
    item = generate_text(1, 20)
    long_item = generate_text(2, 900)
    items = [
        (None, item),
        (None, item),
        (1, None),
        (2, ""),
        (3, "said twice"),
        (4, long_item),
    ]
    texts = [
        (1, item),
        (1, item),
        (2, f"{generate_text(3, 40_000)} {long_item}"),
        (3, generate_text(4, 99)),
    ]
    docs = documents(spark, [*texts, *EDGE_CASE_ROWS])
    benchmark = create_benchmark_df(spark, items)
    assert rows(find_contamination(docs, benchmark), "doc_id", "item_id") == [
        (1, None),
        (2, 4),
    ]
    clean_df = decontaminate(docs, benchmark)
    assert clean_df.columns == docs.columns
    assert rows(clean_df, "doc_id") == [(n,) for n in (-5, -4, -3, -2, -1, 3)]


def test_empty_input_returns_no_matches(spark):
    sample_rows = [(1, generate_text(1, 20))]
    assert (
        rows(
            find_contamination(
                documents(spark, []), create_benchmark_df(spark, sample_rows)
            )
        )
        == []
    )
    assert (
        rows(
            find_contamination(
                documents(spark, sample_rows), create_benchmark_df(spark, [])
            )
        )
        == []
    )
