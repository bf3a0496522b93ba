"""Tests for suffix arrays and substring deduplication against brute-force references."""

from importlib.resources import files
from itertools import groupby, pairwise
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_ROWS,
    get_texts_by_id,
    documents,
    generate_text,
)
from tests.support import assert_same_rows, query
from waypost.llm.anchors import find_segments
from waypost.llm.repeats import remove_repeats, strip_repeats
from waypost.llm.reports import suffix_dedup
from waypost.llm.suffix_array import compute_lcp_array, build_suffix_array


def brute_force_dedup(texts, length):
    seen, results = set(), {}
    for doc_id, text in texts.items():
        data = text.encode()
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if data[start : start + length] in seen:
                duplicate_mask[start : start + length] = b"\1" * length
            seen.add(data[start : start + length])
        runs = [
            list(run)
            for is_duplicate, run in groupby(
                range(len(data)), duplicate_mask.__getitem__
            )
            if is_duplicate
        ]
        kept_bytes = bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )
        results[doc_id] = (
            len(data),
            [(run[0], run[-1] + 1) for run in runs],
            kept_bytes,
        )
    return results


def collect_dedup_results(df):
    return {
        r.doc_id: (r.n_bytes, [tuple(s) for s in r.spans], r.kept) for r in df.collect()
    }


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(st.sampled_from(b"\0\0ab\xff"), min_size=1, max_size=200),
    st.integers(1, 210),
)
def test_suffixes_are_sorted_to_the_given_depth(values, depth):
    data = np.array(values, np.uint8)
    suffix_array = build_suffix_array(data, depth)
    prefixes = [bytes(values[start : start + depth]) for start in suffix_array]
    assert sorted(suffix_array) == list(range(len(data)))
    assert prefixes == sorted(prefixes)
    expected_lcp = [len(commonprefix(pair)) for pair in pairwise(prefixes)]
    assert compute_lcp_array(data, suffix_array, depth).tolist() == [0, *expected_lcp]


@pytest.mark.parametrize("length", [2, 9, 100])
def test_segments_cover_each_window_once_and_equal_windows_share_an_anchor(length):
    texts = [
        text.encode()
        for text in [
            "",
            generate_text(1, 12_000),
            "x",
            "ab" * 90,
            generate_text(1, 11_500),
        ]
    ]
    offsets = np.cumsum([0, *map(len, texts)])
    positions, anchor_by_window = [], {}
    for segments in find_segments(
        np.frombuffer(b"".join(texts), np.uint8), offsets, length
    ):
        for text_index, start, end, anchor in zip(*segments):
            for pos in range(start, end):
                positions.append((text_index, pos))
                assert (
                    anchor_by_window.setdefault(
                        texts[text_index][pos : pos + length], anchor
                    )
                    == anchor
                )
    assert positions == [
        (n, pos) for n, t in enumerate(texts) for pos in range(len(t) - length + 1)
    ]


@pytest.mark.parametrize(("length", "hot_anchor"), [(100, 16_384), (100, 3), (12, 3)])
def test_remove_repeats_matches_brute_force(spark, many_ranges, length, hot_anchor):
    shared_text = generate_text(0, 40)
    ascii_text = generate_text(5, 40, "abcdefgh")
    rows = [
        (
            n,
            f"{generate_text(n, 9)}{shared_text[n % 7 : 130 + n]}{generate_text(-n, 5)}",
        )
        for n in range(10, 70)
    ]
    rows += [(n, shared_text) for n in range(100, 140)]
    rows += [
        (1, "\0" * 350),
        (2, "ha " * 90),
        (3, "é" + ascii_text),
        (4, "©" + ascii_text + "😀"),
    ]
    rows += [
        (5, f"<{ascii_text[:99]}>"),
        (6, ascii_text[:100]),
        (7, ascii_text[:50]),
        (8, ascii_text[50:100]),
    ]
    rows += [
        (2**62, generate_text(2, 30_000) + generate_text(2, 15_000)),
        (9, generate_text(2, 20_000)[-900:]),
        *EDGE_CASE_ROWS,
    ]
    deduped_df = remove_repeats(
        documents(spark, rows).repartition(3), length, hot_anchor
    )
    assert collect_dedup_results(deduped_df) == brute_force_dedup(
        get_texts_by_id(rows), length
    )


def test_strip_repeats_preserves_other_columns_and_utf8_boundaries(spark):
    # "é" and "©" end in the same UTF-8 byte, so the repeat starts mid-character.
    passage = generate_text(1, 30, "abc")
    docs = documents(
        spark, [(1, f"é{passage}é"), (2, f"x©{passage}ñy"), (3, None), (4, "")]
    )
    stripped_df = strip_repeats(docs)
    assert stripped_df.dtypes == docs.dtypes
    actual = sorted(stripped_df.collect())
    assert [row.text for row in actual] == [f"é{passage}é", "xy", None, ""]
    assert list(actual[1][5:]) == CONFLICTING_COLUMNS


def test_empty_input_returns_no_repeats(spark):
    assert remove_repeats(documents(spark, [])).collect() == []


def test_report_matches_reference_sql(spark, tiny_dir):
    statement = files("waypost.llm").joinpath("sql/repeated_bytes.sql").read_text()
    expected = query(tiny_dir, statement).to_arrow_table()
    assert_same_rows(suffix_dedup(spark, tiny_dir).toArrow(), expected)
