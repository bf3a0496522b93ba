"""Detect benchmark contamination in training documents using only built-in Spark functions.

Each document is covered with sliding windows sized to match the benchmark items, and each window
gets a SimHash fingerprint of its word bigrams. (With unigrams, stop words such as "the" and "of"
would make unrelated windows look similar.) Multi-index hashing finds all item fingerprints within a
Hamming radius: at least one of the four bit blocks must differ by at most a quarter of the radius,
and the index holds every such variant of every block. Candidate matches are then verified against
the actual words, in the same task that read them.

To avoid fingerprinting every length at every offset, windows start one stride apart, and an item's
size minus that stride is rounded down to one of a fixed set of sizes. The item is indexed at every
window alignment, so a verbatim copy always yields a document window at distance 0.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_intersect,
    array_max,
    array_position,
    bit_count,
    broadcast,
    ceil,
    col,
    collect_list,
    concat_ws,
    count,
    explode,
    floor,
    greatest,
    lit,
    log1p,
    lower,
    map_from_entries,
    map_keys,
    min_by,
    pmod,
    reverse,
    sequence,
    shiftleft,
    shiftright,
    struct,
    transform,
    xxhash64,
    zip_with,
)

from waypost.functions.columns import evaluate_once
from waypost.llm.tables import broadcast_if_small, deduplicate_by_id, exclude_stored_ids
from waypost.llm.window_hashes import FINGERPRINT_BITS, STRIDES, WindowHasher, stride
from waypost.llm.words import find_words, get_ngram_words, word_ngram_structs
from waypost.sources.scratch import Workspace, materialize

_WORD_PATTERN = r"[\p{L}\p{N}]+"
_N_BLOCKS = 4
_BLOCK_BITS = FINGERPRINT_BITS // _N_BLOCKS
# The index also returns most fingerprints just outside the radius, and those are verified too.
_NEAR_MISS_BITS = 3
_MAX_TILE_SIZE = 4
_PASSAGE_WORDS = 256
_PASSAGE_KEY = ["item_id", "passage"]


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    radius: int = 7,
    min_item_words: int = 8,
    index_rows: int = 2_000_000,
) -> DataFrame:
    """Return one row per document (``doc_id``, ``text``) and item (``item_id``, ``text``) found in it.

    ``similarity`` is the weighted fraction of the item's shingles found at one location in the
    document, and is at least `threshold`. Shingles shared by many items get lower weights.
    ``start`` and ``end`` (zero-based word offsets, end exclusive) span the shared shingles of the
    best match, and ``distance`` is its Hamming distance. Ties are broken by lowest distance, then
    by earliest position. Case and punctuation are ignored.

    The index has about 700 rows per item and is broadcast. If it exceeds `index_rows`, it is split
    into shards of about that size, each of which requires a scan of the documents.

    Items longer than 256 words are split into equal passages, and a match on any passage counts.
    Items shorter than `min_item_words`, including null ones, never match, since they would cause
    false positives in clean text. Duplicate items count once, and a null ``item_id`` is treated as
    a regular id. Documents are never truncated, and null or empty ones never match. Documents with
    a null id are ignored, and duplicate ids are resolved by keeping the greatest text. The result
    is empty if either input is empty.
    """
    if min_item_words < max(shingle_words, 2):
        raise ValueError(
            "min_item_words must be enough for a shingle and for a pair of words"
        )
    texts = deduplicate_by_id(docs.select("doc_id", "text"))
    tile_size = min(_MAX_TILE_SIZE, min_item_words // 2)
    with Workspace() as workspace:
        passages = materialize(_split_passages(benchmark, tile_size, min_item_words))
        window_sizes = sorted(
            row.tiles for row in passages.select("tiles").distinct().collect()
        )
        hasher = WindowHasher(tile_size, max(window_sizes, default=1))
        index = materialize(_build_multi_index(passages, hasher, radius))
        weights = _group_weights_by_passage(passages, shingle_words)
        windows = _fingerprint_document_windows(texts, hasher, window_sizes)
        verified_matches = (
            materialize(
                _verify_candidates(candidates, weights, shingle_words, threshold)
            )
            for candidates in _find_candidates(windows, index, radius, index_rows)
        )
        match_struct = struct("similarity", "start", "end", "distance")
        best_match = min_by(
            match_struct, struct(-col("similarity"), "distance", "start", "end")
        )
        return workspace.keep(
            reduce(DataFrame.union, verified_matches)
            .groupBy("doc_id", "item_id")
            .agg(best_match.alias("best"))
            .select("doc_id", "item_id", "best.*")
        )


def decontaminate(
    docs: DataFrame, benchmark: DataFrame, threshold: float = 0.8
) -> DataFrame:
    """Deduplicate documents by id and drop those flagged by `find_contamination`, keeping all columns."""
    docs = deduplicate_by_id(docs)
    return exclude_stored_ids(docs, find_contamination(docs, benchmark, threshold))


def _words() -> Column:
    return find_words(lower("text"), _WORD_PATTERN)


def _with_pair_hashes(df: DataFrame, words: Column) -> DataFrame:
    """Add a ``hashes`` column with the hash of each word bigram."""
    n_bigrams = greatest(F.size("hashed") - 1, lit(0))
    slices = [F.slice("hashed", start, n_bigrams) for start in (1, 2)]
    return (
        df.withColumn("hashed", evaluate_once(transform(words, lambda w: xxhash64(w))))
        .withColumn(
            "hashes", evaluate_once(zip_with(*slices, lambda a, b: xxhash64(a, b)))
        )
        .drop("hashed")
    )


def _split_passages(benchmark: DataFrame, tile_size: int, min_words: int) -> DataFrame:
    """Split items into passages. ``tiles`` is the largest window size that fits at every alignment."""
    n_words = F.size("words").cast("long")
    n_parts = ceil(n_words / _PASSAGE_WORDS)
    start, end = (
        floor((col("part") + k) * n_words / n_parts).cast("int") for k in (0, 1)
    )
    window_sizes = lit(list(STRIDES))
    valid_sizes = F.filter(
        window_sizes, lambda size: (size + stride(size)) * tile_size <= col("length")
    )
    return (
        benchmark.select("item_id", _words().alias("words"))
        .filter(n_words >= min_words)
        .withColumn("part", explode(sequence(lit(0), n_parts - 1)))
        .select("item_id", F.slice("words", start + 1, end - start).alias("words"))
        .distinct()
        .withColumns(
            {"passage": xxhash64("item_id", "words"), "length": F.size("words")}
        )
        .withColumn("tiles", array_max(valid_sizes))
    )


def _split_bit_blocks(bits: Column) -> list[Column]:
    mask = (1 << _BLOCK_BITS) - 1
    return [
        shiftright(bits, n * _BLOCK_BITS).bitwiseAND(mask) for n in range(_N_BLOCKS)
    ]


def _block_keys() -> Column:
    """Generate one join key per block, packing the window size, block index and block bits."""
    keys = [
        shiftleft(col("size") * _N_BLOCKS + block_index, _BLOCK_BITS) + block
        for block_index, block in enumerate(_split_bit_blocks(col("fingerprint")))
    ]
    return explode(array(*keys))


def _build_multi_index(
    passages: DataFrame, hasher: WindowHasher, radius: int
) -> DataFrame:
    flip_masks = [
        sum(1 << bit for bit in bits)
        for n_bits in range(radius // _N_BLOCKS + 1)
        for bits in combinations(range(_BLOCK_BITS), n_bits)
    ]
    shifts = sequence(lit(0), stride(col("tiles")) * hasher.tile - 1)
    shifted_passages = _with_pair_hashes(
        passages.withColumn("shift", explode(shifts)),
        F.slice("words", col("shift") + 1, _PASSAGE_WORDS),
    )
    return (
        hasher.fingerprints(shifted_passages, array("tiles"))
        .withColumn("key", _block_keys())
        .withColumn("flip", explode(lit(flip_masks)))
        .select(
            col("key").bitwiseXOR(col("flip")).alias("key"),
            col("fingerprint").alias("item_fingerprint"),
            (col("shift") + col("at")).alias("item_at"),
            "passage",
            "length",
        )
    )


def _fingerprint_document_windows(
    texts: DataFrame, hasher: WindowHasher, sizes: list[int]
) -> DataFrame:
    features = _with_pair_hashes(
        texts.select("doc_id", _words().alias("words")), col("words")
    )
    return hasher.fingerprints(features, lit(sizes).cast("array<int>"))


def _find_candidates(
    windows: DataFrame, index: DataFrame, radius: int, index_rows: int
) -> Iterator[DataFrame]:
    """Yield, for each index shard, the document spans whose fingerprints are close to a passage's.

    Each candidate holds the ``words`` starting at offset ``first``, with a margin for insertions.

    There are several probe rows per word of the corpus. Within Spark's generated code, all probe
    rows of a document share one words array, so they must never be shuffled or materialized.
    """
    diff_bits = col("fingerprint").bitwiseXOR(col("item_fingerprint"))
    distance = bit_count(diff_bits)
    # Two windows join once per matching block. Deduplicate by keeping only the first such block.
    matches = array(
        *[
            bit_count(block) <= radius // _N_BLOCKS
            for block in _split_bit_blocks(diff_bits)
        ]
    )
    is_first_match = (
        array_position(matches, True) - 1 == shiftright("key", _BLOCK_BITS) % _N_BLOCKS
    )
    passage_start = col("at") - col("item_at")
    margin = ceil(col("length") / 8).cast("int")
    span_start = greatest(passage_start - margin, lit(0))
    span_words = F.slice(
        "words", span_start + 1, passage_start + col("length") + margin - span_start
    )
    n_shards = index.count() // index_rows + 1
    for shard_id in range(n_shards):
        yield (
            windows.withColumn("key", _block_keys())
            .join(broadcast(index.filter(pmod("passage", n_shards) == shard_id)), "key")
            .filter((distance <= radius + _NEAR_MISS_BITS) & is_first_match)
            .withColumns(
                {"distance": distance, "first": span_start, "words": span_words}
            )
            .select("doc_id", "passage", "distance", "first", "words")
        )


def _with_shingles(df: DataFrame, width: int) -> DataFrame:
    """Replace the ``words`` column with an ordered array of ``shingles``."""
    ngrams = word_ngram_structs(
        "words", width, greatest(F.size("words") - width + 1, lit(0))
    )
    shingles = transform(
        ngrams, lambda ngram: concat_ws(" ", *get_ngram_words(ngram, width))
    )
    return df.withColumn("shingles", shingles).drop("words")


def _compute_shingle_weights(passages: DataFrame, width: int) -> DataFrame:
    """Compute IDF weights for shingles across passages, normalized to sum to 1 per passage."""
    shingle = explode("shingles").alias("shingle")
    shingles = _with_shingles(passages, width).select(*_PASSAGE_KEY, shingle).distinct()
    idf = log1p(passages.count() / count("*")).alias("rarity")
    weight = col("rarity") / F.sum("rarity").over(Window.partitionBy("passage"))
    shingles_with_idf = shingles.join(shingles.groupBy("shingle").agg(idf), "shingle")
    return shingles_with_idf.select(*_PASSAGE_KEY, "shingle", weight.alias("weight"))


def _group_weights_by_passage(passages: DataFrame, width: int) -> DataFrame:
    """Materialize one row per passage with a map of shingle ``weights``, broadcast if small."""
    weights = map_from_entries(collect_list(struct("shingle", "weight"))).alias(
        "weights"
    )
    weights_df = materialize(
        _compute_shingle_weights(passages, width).groupBy(*_PASSAGE_KEY).agg(weights)
    )
    return broadcast_if_small(weights_df, weights_df.select(explode("weights")).count())


def _verify_candidates(
    candidates: DataFrame, weights: DataFrame, width: int, threshold: float
) -> DataFrame:
    """Keep candidates whose shingles shared with the passage have a total weight of at least `threshold`.

    A candidate is only slightly longer than a passage, so it is scored within its row, without a shuffle.
    """
    weight_map = col("weights")
    shared_shingles = array_intersect("shingles", map_keys("weights"))
    total_weight = aggregate(
        "shared", lit(0.0), lambda acc, shingle: acc + weight_map[shingle]
    )

    def count_leading_unmatched(shingles: Column) -> Column:
        return (
            array_position(shingles, array_intersect(shingles, "shared")[0]).cast("int")
            - 1
        )

    span_end = col("first") + F.size("shingles") + width - 1
    return (
        _with_shingles(candidates, width)
        .join(weights, "passage")
        .withColumn("shared", evaluate_once(shared_shingles))
        .filter(F.size("shared") > 0)
        .withColumn("similarity", evaluate_once(F.round(total_weight, 9)))
        .filter(col("similarity") >= threshold)
        .withColumn("start", col("first") + count_leading_unmatched(col("shingles")))
        .withColumn("end", span_end - count_leading_unmatched(reverse("shingles")))
        .select("doc_id", "item_id", "similarity", "start", "end", "distance")
    )
