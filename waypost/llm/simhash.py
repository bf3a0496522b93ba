"""Group near-duplicate documents by the Hamming distance between their SimHash fingerprints.

Distinct fingerprints are bucketed so that any two within the radius share a bucket. Within each
bucket, candidate pairs are pruned using a table of distances to reference fingerprints (pivots):
by the triangle inequality, the largest difference between two rows of that table is a lower bound
on the pair's distance. Exact distances are computed only for the remaining pairs.
"""

from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    explode_outer,
    greatest,
    isnull,
    least,
    lit,
    reverse,
    shiftleft,
    shiftright,
    size,
    transform,
    when,
    xxhash64,
)

from waypost.llm.batches import Batches, find_run_starts, rebatch_by_group
from waypost.llm.components import connected_components, find_local_components
from waypost.llm.tables import deduplicate_by_id, exclude_stored_ids
from waypost.llm.words import (
    find_words,
    lower_ascii,
    get_ngram_words,
    word_ngram_structs,
)
from waypost.sources.scratch import Workspace, materialize

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_BUCKET_KEY = ["mask", "key"]
_BLOCK_ROWS = 16_384
_MAX_RADIUS = 12


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    radius: int = 3,
    n_pivots: int = 32,
    bucket_rows: int = 2048,
) -> DataFrame:
    """Return each document's ``doc_id``, ``fingerprint`` and ``component_id``.

    Fingerprints that differ in at most `radius` bits are connected, and each connected component
    is labelled with its smallest id. No edge is missed: buckets with more than `bucket_rows`
    fingerprints are split recursively, never truncated. Duplicate fingerprints count only once.

    Null and blank texts have fingerprint 0 and are matched like any other. Texts are never
    truncated. Rows with a null id are dropped, and duplicate ids resolve to the row with the
    greatest text. Empty input returns no rows.
    """
    with Workspace() as workspace:
        texts_df = deduplicate_by_id(docs.select("doc_id", "text"))
        fingerprints_df = materialize(fingerprints(texts_df, shingle_words))
        min_doc_id = F.min("doc_id").cast("long").alias("node")
        nodes_df = materialize(fingerprints_df.groupBy("fingerprint").agg(min_doc_id))
        components_df = connected_components(
            find_hamming_links(nodes_df, radius, n_pivots, bucket_rows)
        )
        labels_df = nodes_df.join(components_df, "node", "left").select(
            "fingerprint", coalesce("component", "node").alias("component_id")
        )
        return workspace.keep(
            fingerprints_df.join(labels_df, "fingerprint").select(
                "doc_id", *labels_df.columns
            )
        )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, radius: int = 3
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate group, with all its columns."""
    docs = deduplicate_by_id(docs)
    groups_df = find_near_duplicate_groups(docs, shingle_words, radius)
    return exclude_stored_ids(docs, groups_df.filter("doc_id != component_id"))


def fingerprints(texts_df: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Return the SimHash ``fingerprint`` of each ``doc_id``.

    A bit is set if it is set in more than half of the XXH64 hashes of the text's shingles. Text is
    split on ASCII whitespace, and only A-Z are lowercased. A text with fewer than `shingle_words`
    words forms a single shingle.
    """
    n_words = size("words")
    n_shingles = greatest(n_words - shingle_words + 1, least(n_words, lit(1)))
    ngrams = word_ngram_structs("words", shingle_words, n_shingles)
    shingle = concat_ws(" ", *get_ngram_words(col("run"), shingle_words))
    hashes_df = (
        texts_df.select(
            "doc_id", find_words(lower_ascii("text"), _WORD_PATTERN).alias("words")
        )
        .select("doc_id", explode_outer(ngrams).alias("run"))
        .select(
            "doc_id", when(isnull("run"), 0).otherwise(xxhash64(shingle)).alias("hash")
        )
    )
    # Each sum packs the counters for two bits, 32 bits each. No text is long enough to overflow one.
    packed_sums = [
        F.sum(shiftright("hash", bit).bitwiseAND(1 << 32 | 1)) for bit in range(32)
    ]
    counts_df = hashes_df.groupBy("doc_id").agg(
        F.count("*").alias("n"), array(*packed_sums).alias("sums")
    )
    bit_counts = concat(
        transform("sums", lambda packed: packed.bitwiseAND((1 << 32) - 1)),
        transform("sums", lambda packed: shiftright(packed, 32)),
    )
    majority_bits = aggregate(
        reverse(bit_counts),
        lit(0).cast("long"),
        lambda acc, count: shiftleft(acc, 1).bitwiseOR(
            (2 * count > col("n")).cast("long")
        ),
    )
    return counts_df.select("doc_id", majority_bits.alias("fingerprint"))


def find_hamming_links(
    nodes_df: DataFrame, radius: int = 3, n_pivots: int = 32, bucket_rows: int = 2048
) -> DataFrame:
    """Connect the ``node`` ids of all distinct ``fingerprint`` values within `radius` bits.

    Returns edges (``a``, ``b``) with the same connected components as the full set of close pairs.
    The number of edges is at most the total number of rows in the buckets.
    """
    if not 0 <= radius <= _MAX_RADIUS:
        raise ValueError(f"radius must lie between 0 and {_MAX_RADIUS}")
    # Any bucket above this size has enough unmasked bits left to be split again.
    max_bucket_rows = max(bucket_rows, 1 << radius)
    bucketed_df = nodes_df.select(
        "node", "fingerprint", lit(0).cast("long").alias("mask")
    )
    finalized_dfs = []
    while True:
        bucketed_df = materialize(
            bucketed_df.drop("key")
            .mapInArrow(
                partial(_split_buckets, radius=radius),
                "node long, fingerprint long, mask long",
            )
            .withColumn("key", col("fingerprint").bitwiseAND(col("mask")))
        )
        oversized_df = materialize(
            bucketed_df.groupBy(*_BUCKET_KEY)
            .count()
            .filter(col("count") > max_bucket_rows)
        )
        if oversized_df.isEmpty():
            break
        finalized_dfs.append(bucketed_df.join(oversized_df, _BUCKET_KEY, "left_anti"))
        bucketed_df = bucketed_df.join(oversized_df, _BUCKET_KEY, "left_semi")

    pivots = np.random.default_rng(0).integers(1 << 64, size=n_pivots, dtype=np.uint64)
    return (
        reduce(DataFrame.unionByName, finalized_dfs, bucketed_df)
        .repartition(*_BUCKET_KEY)
        .sortWithinPartitions(*_BUCKET_KEY)
        .mapInArrow(
            partial(_link_buckets, pivots=pivots, radius=radius), "a long, b long"
        )
    )


def _split_buckets(batches: Batches, radius: int) -> Batches:
    """Split each row's unmasked bits into ``radius + 1`` blocks and emit one copy per block.

    By the pigeonhole principle, two fingerprints within the radius match on at least one block, so
    they still share a bucket.
    """
    bits = np.int64(1) << np.arange(64)
    for batch in batches:
        masks, mask_idx = np.unique(batch["mask"], return_inverse=True)
        free_bits = bits & ~masks[:, None]
        block_of_bit = np.cumsum(free_bits != 0, axis=1) % (radius + 1)
        for block in range(radius + 1):
            extended_masks = masks | np.bitwise_or.reduce(
                free_bits, axis=1, where=block_of_bit == block
            )
            yield batch.select(["node", "fingerprint"]).append_column(
                "mask", extended_masks[mask_idx]
            )


def _link_buckets(batches: Batches, pivots: np.ndarray, radius: int) -> Batches:
    for batch in rebatch_by_group(batches, _BUCKET_KEY, _BLOCK_ROWS):
        starts = find_run_starts(*[batch[name].to_numpy() for name in _BUCKET_KEY])
        buckets = np.repeat(starts, np.diff(starts, append=len(batch)))
        simhashes = batch["fingerprint"].to_numpy().view(np.uint64)
        pairs = _find_close_pairs(simhashes, buckets, pivots, radius)
        nodes, component_ids = find_local_components(*batch["node"].to_numpy()[pairs])
        yield pa.record_batch({"a": component_ids, "b": nodes})


def _find_close_pairs(
    simhashes: np.ndarray, buckets: np.ndarray, pivots: np.ndarray, radius: int
) -> np.ndarray:
    """Return the index pairs that share a bucket and are within `radius` bits of each other.

    Sweeps each bucket by distance to the first pivot, prunes with all pivots, and verifies the
    remaining candidates.
    """
    distances = np.bitwise_count(simhashes[:, None] ^ pivots).astype(np.int8)
    # Distances are at most 64, so a spacing of 128 keeps a sweep from crossing into another bucket.
    sort_keys = buckets * 128 + distances[:, 0]
    order = np.argsort(sort_keys)
    sort_keys = sort_keys[order]
    distances = distances[order]
    simhashes = simhashes[order]
    window_ends = np.searchsorted(sort_keys, sort_keys + radius, "right")

    pairs = [np.empty((2, 0), np.int64)]
    left, offset = np.arange(len(sort_keys)), 1
    while len(left := left[left + offset < window_ends[left]]):
        candidates = left[
            np.abs(distances[left] - distances[left + offset]).max(axis=1) <= radius
        ]
        matches = candidates[
            np.bitwise_count(simhashes[candidates] ^ simhashes[candidates + offset])
            <= radius
        ]
        pairs.append(np.stack([matches, matches + offset]))
        offset += 1
    return order[np.concatenate(pairs, axis=1)]
