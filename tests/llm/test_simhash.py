"""Tests for SimHash fingerprints, Hamming links and connected components against brute force."""

import random
from itertools import combinations

import numpy as np
import pytest
import xxhash

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    get_texts_by_id,
    documents,
    generate_text,
    read_table_rows,
)
from tests.support import rows
from waypost.llm.components import connected_components
from waypost.llm.reports import simhash_groups
from waypost.llm.simhash import (
    drop_near_duplicates,
    find_hamming_links,
    find_near_duplicate_groups,
)
from waypost.sources.tables import create_literal_table


def fingerprint(text):
    words = text.encode().lower().split()
    shingles = [
        b" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_components(nodes, links):
    groups = {node: {node} for node in nodes}
    for a, b in links:
        if groups[a] is not groups[b]:
            groups[a] |= groups[b]
            groups.update(dict.fromkeys(groups[b], groups[a]))
    return {node: min(group) for node, group in groups.items()}


def brute_force_components(fingerprints, radius=3):
    pairs = combinations(fingerprints, 2)
    links = [
        (a, b)
        for a, b in pairs
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= radius
    ]
    return reference_components(fingerprints, links)


def test_report_matches_brute_force(spark, sample_dir):
    fingerprints = {
        n: fingerprint(text)
        for n, text in read_table_rows(sample_dir, "documents", "doc_id", "text")
    }
    groups = brute_force_components(fingerprints)
    expected = [(n, f"{bits:016x}", groups[n]) for n, bits in fingerprints.items()]
    assert rows(simhash_groups(spark, sample_dir)) == sorted(expected)


def test_edge_case_rows_get_fingerprints_and_groups(spark):
    long_text = generate_text(1, 70_000)
    texts = [
        (1, "One"),
        (2, "ONE\v"),
        (3, "É a"),
        (4, "é a"),
        (5, "a b c d"),
        *EDGE_CASE_ROWS,
    ]
    texts += [(6, long_text), (7, f"{long_text} end"), (8, "ha " * 500)]
    fingerprints = {n: fingerprint(text) for n, text in get_texts_by_id(texts).items()}
    actual = rows(find_near_duplicate_groups(documents(spark, texts)))
    assert {n: bits % 2**64 for n, bits, _ in actual} == fingerprints
    assert {n: group for n, _, group in actual} == brute_force_components(fingerprints)


@pytest.mark.parametrize(
    ("radius", "bucket_rows"), [(3, 2048), (3, 40), (0, 8), (5, 300)]
)
def test_hamming_links_preserve_components_in_dense_clusters(
    spark, many_ranges, radius, bucket_rows
):
    rng = random.Random(radius)
    centres = [rng.getrandbits(64) for _ in range(40)]
    near_duplicates = {
        centre ^ sum(1 << bit for bit in rng.sample(range(0, 64, 3), rng.randrange(7)))
        for centre in centres * 4 + centres[:1] * 700
    }
    fingerprints = dict(enumerate(near_duplicates))
    signed_fingerprints = [
        (node, bits - (bits >> 63 << 64)) for node, bits in fingerprints.items()
    ]
    nodes_df = create_literal_table(
        spark, signed_fingerprints, "node long, fingerprint long"
    )
    links = find_hamming_links(nodes_df, radius, bucket_rows=bucket_rows).collect()
    assert reference_components(fingerprints, links) == brute_force_components(
        fingerprints, radius
    )


@pytest.mark.parametrize("links_per_task", [10_000, 40])
def test_connected_components_on_chain_star_and_pair_graphs(spark, links_per_task):
    links = [(n, n + 1) for n in range(150)] + [(999, n) for n in range(500, 600)]
    links += [(-n, -n - 1) for n in range(1, 40, 2)] * 2
    components_df = connected_components(
        create_literal_table(spark, links, "a long, b long"), links_per_task
    )
    assert dict(rows(components_df)) == reference_components(
        {node for link in links for node in link}, links
    )


def test_drop_near_duplicates_keeps_smallest_id_per_group(spark):
    text = generate_text(1, 3000)
    docs = documents(
        spark, [(3, text), (2, f"{text} more"), (9, text), (4, generate_text(2, 50))]
    )
    deduped_df = drop_near_duplicates(docs)
    assert rows(deduped_df) == rows(docs.filter("doc_id IN (2, 4)"))


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicate_groups(documents(spark, [])).collect() == []
