"""Deduplicate long substrings across a corpus with suffix arrays, keeping the first occurrence.

A suffix array of the whole corpus would not fit in one task, so smaller ones are built only over
candidate duplicates:

1. Assign an anchor to every window of `length` bytes (see `anchors`) and count the anchors.
   Windows whose anchor occurs only once cannot be duplicates.
2. Extract the text segments around the remaining anchors, keep the earliest of identical segments,
   and shuffle by anchor. This co-locates equal windows in the same block of the same task.
3. Build a suffix array per block. Adjacent suffixes with a common prefix of `length` bytes are
   occurrences of the same window, and all but the earliest are duplicates.

Hashes are only used for partitioning; equality is decided by comparing bytes. A document's set of
windows is represented by ``edges``, an unordered array of its range boundaries (starts and ends).
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    col,
    collect_list,
    concat,
    count,
    explode,
    flatten,
    lit,
    sequence,
    struct,
    substring,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from waypost.functions.columns import quoted
from waypost.llm.anchors import MAX_WINDOW_BYTES, find_segments
from waypost.llm.batches import (
    Batches,
    flatten_binary_array,
    concat_ranges,
    slice_batches,
    rebatch_by_group,
)
from waypost.llm.suffix_array import compute_lcp_array, build_suffix_array
from waypost.llm.tables import deduplicate_by_id
from waypost.llm.words import to_utf8_bytes
from waypost.session import with_settings
from waypost.sources.scratch import Workspace, materialize

_SLICE_BYTES = 1 << 22
_BLOCK_BYTES = 1 << 18
_SPANS_TYPE = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
# Each step is materialized, so its shuffle files can be deleted before the next step writes more.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def remove_repeats(
    docs: DataFrame, length: int = 100, skew_threshold: int = 16_384
) -> DataFrame:
    """Remove every byte covered by a substring of `length` bytes that also occurs earlier.

    Occurrences are ordered by ``doc_id``, then by start offset. They may overlap, never span
    documents, and are detected on the original input. Returns one row per document with
    ``doc_id``, ``n_bytes``, ``spans`` (the maximal removed byte ranges, end-exclusive) and
    ``kept`` (the remaining UTF-8 bytes, which may contain partial characters).

    An anchor with more than `skew_threshold` distinct segments is spread across all tasks, which
    does not affect the result. Null text is treated as empty, and text is never truncated. Rows
    with a null id are dropped, and rows sharing an id are deduplicated to the one with the greatest
    text. Empty input returns no rows.
    """
    texts = deduplicate_by_id(docs.select("doc_id", "text"))
    rows = texts.select(
        "doc_id", struct("doc_id").alias("row"), to_utf8_bytes("text").alias("data")
    )
    return _deduplicate_substrings(rows, length, skew_threshold, False).select(
        "row.doc_id", "n_bytes", "spans", "kept"
    )


def strip_repeats(
    docs: DataFrame, length: int = 100, skew_threshold: int = 16_384
) -> DataFrame:
    """Strip duplicate substrings from ``text`` as in `remove_repeats`, preserving all columns.

    Removed spans expand to character boundaries so the text stays valid UTF-8. Null text stays null.
    """
    row = struct("*").withField("text", substring("text", 1, 0))
    rows = deduplicate_by_id(docs).select(
        "doc_id", row.alias("row"), to_utf8_bytes("text").alias("data")
    )
    columns = {name: col(f"row.{quoted(name)}") for name in docs.columns}
    columns["text"] = when(columns["text"].isNotNull(), col("kept").cast("string"))
    return _deduplicate_substrings(rows, length, skew_threshold, True).select(
        *[column.alias(name) for name, column in columns.items()]
    )


def _deduplicate_substrings(
    rows: DataFrame, length: int, skew_threshold: int, whole_characters: bool
) -> DataFrame:
    if not 2 <= length <= MAX_WINDOW_BYTES:
        raise ValueError(f"length must lie between 2 and {MAX_WINDOW_BYTES}")
    first_occurrences = _find_first_occurrences(
        rows.select("doc_id", "data"), length, skew_threshold
    )
    result_schema = StructType.fromDDL(
        "n_bytes long, spans array<struct<start long, end long>>, kept binary"
    )
    return _join_range_boundaries(rows, first_occurrences).mapInArrow(
        partial(
            _remove_repeated_spans, length=length, whole_characters=whole_characters
        ),
        StructType([rows.schema["row"], *result_schema]),
    )


def _find_first_occurrences(
    texts: DataFrame, length: int, skew_threshold: int
) -> DataFrame:
    """Materialize each document's range boundaries for windows with no earlier occurrence."""
    texts = with_settings(texts, _SHUFFLE_CLEANUP_CONF)
    with Workspace() as workspace:
        singleton_boundaries = materialize(
            _collect_range_boundaries(_find_singleton_segments(texts, length))
        )
        shared_segments = _join_range_boundaries(
            texts, singleton_boundaries
        ).mapInArrow(
            partial(_extract_shared_segments, length=length),
            "anchor long, data binary, doc_id long, start long",
        )
        earliest_windows = (
            _split_hot_anchors(
                materialize(_deduplicate_segments(shared_segments)),
                length,
                skew_threshold,
            )
            .repartition("anchor")
            .sortWithinPartitions("anchor")
            .mapInArrow(
                partial(_find_earliest_windows, length=length),
                "doc_id long, start long, end long",
            )
        )
        boundaries_by_doc = singleton_boundaries.unionByName(
            _collect_range_boundaries(earliest_windows)
        ).groupBy("doc_id")
        return workspace.keep(
            boundaries_by_doc.agg(flatten(collect_list("edges")).alias("edges"))
        )


def _find_singleton_segments(texts: DataFrame, length: int) -> DataFrame:
    location_aggs = [F.min(name).alias(name) for name in ("doc_id", "start", "end")]
    return (
        texts.mapInArrow(
            partial(_extract_all_segments, length=length),
            "anchor long, doc_id long, start long, end long",
        )
        .groupBy("anchor")
        .agg(count("*").alias("n_segments"), *location_aggs)
        .filter("n_segments = 1")
    )


def _collect_range_boundaries(window_ranges: DataFrame) -> DataFrame:
    """Collect the boundaries of each document's disjoint ranges, merging adjacent ranges."""
    starts = collect_list("start")
    ends = collect_list("end")
    boundaries = concat(array_except(starts, ends), array_except(ends, starts))
    return (
        window_ranges.repartition("doc_id")
        .groupBy("doc_id")
        .agg(boundaries.alias("edges"))
    )


def _join_range_boundaries(texts: DataFrame, boundaries: DataFrame) -> DataFrame:
    """Left join the boundaries using a shuffle hash join to avoid sorting the texts."""
    return texts.join(boundaries.hint("shuffle_hash"), "doc_id", "left")


def _deduplicate_segments(segments: DataFrame) -> DataFrame:
    first_occurrence = F.min(struct("doc_id", "start")).alias("first")
    return (
        segments.groupBy("anchor", "data")
        .agg(first_occurrence)
        .select("anchor", "data", "first.*")
    )


def _split_hot_anchors(
    segments: DataFrame, length: int, skew_threshold: int
) -> DataFrame:
    """Reduce skew by exploding hot anchors' segments into windows, each keyed by its own hash."""
    hot_anchors = materialize(
        segments.groupBy("anchor").count().filter(col("count") > skew_threshold)
    )
    window = substring("data", col("shift") + 1, length)
    windows = (
        segments.join(hot_anchors, "anchor", "left_semi")
        .withColumn("shift", explode(sequence(lit(0), F.length("data") - length)))
        .select(
            xxhash64(window).alias("anchor"),
            window.alias("data"),
            "doc_id",
            (col("start") + col("shift")).alias("start"),
        )
    )
    return segments.join(hot_anchors, "anchor", "left_anti").unionByName(
        _deduplicate_segments(windows)
    )


def _extract_all_segments(batches: Batches, length: int) -> Batches:
    for batch in batches:
        doc_ids = batch["doc_id"].to_numpy()
        for text_idx, start, end, anchor in find_segments(
            *flatten_binary_array(batch["data"]), length
        ):
            yield pa.record_batch(
                {
                    "anchor": anchor,
                    "doc_id": doc_ids[text_idx].astype(np.int64),
                    "start": start,
                    "end": end,
                }
            )


def _extract_shared_segments(batches: Batches, length: int) -> Batches:
    """Extract non-singleton segments, keeping the earliest of any duplicates within a chunk."""
    for batch in slice_batches(batches, "data", _SLICE_BYTES):
        candidate_regions = sorted(
            (doc["doc_id"], start, doc["data"][start : end + length - 1])
            for doc in batch.to_pylist()
            for start, end in _complement_window_ranges(
                doc["edges"], len(doc["data"]), length
            )
        )
        if not candidate_regions:
            continue
        doc_ids, starts, texts = zip(*candidate_regions)
        doc_ids = np.array(doc_ids)
        starts = np.array(starts)
        for text_idx, start, end, anchor in find_segments(
            *flatten_binary_array(pa.array(texts)), length
        ):
            byte_ranges = zip(
                text_idx.tolist(), start.tolist(), (end + length - 1).tolist()
            )
            data = pa.array([texts[i][lo:hi] for i, lo, hi in byte_ranges], pa.binary())
            _, first_indices = np.unique(
                data.dictionary_encode().indices, return_index=True
            )
            yield pa.record_batch(
                {
                    "anchor": anchor,
                    "data": data,
                    "doc_id": doc_ids[text_idx],
                    "start": starts[text_idx] + start,
                }
            ).take(first_indices)


def _find_earliest_windows(batches: Batches, length: int) -> Batches:
    """Build a suffix array per block and yield the ranges of first-occurrence windows."""
    for block in rebatch_by_group(batches, ["anchor"], _BLOCK_BYTES // length):
        # Sort so that a lower offset in the block means an earlier position in the corpus.
        block = block.sort_by([("doc_id", "ascending"), ("start", "ascending")])
        data, offsets = flatten_binary_array(block["data"])
        is_window = np.zeros(len(data), bool)
        is_window[concat_ranges(offsets[:-1], np.diff(offsets) - length + 1)] = True

        suffix_array = build_suffix_array(data, length)
        group_starts = np.flatnonzero(
            compute_lcp_array(data, suffix_array, length) < length
        )
        is_earliest = np.zeros(len(data) + 1, bool)
        is_earliest[
            np.minimum.reduceat(
                np.where(is_window[suffix_array], suffix_array, len(data)), group_starts
            )
        ] = 1

        starts, ends = (
            np.flatnonzero(np.diff(is_earliest[:-1], prepend=False)).reshape(-1, 2).T
        )
        segment_idx = np.searchsorted(offsets, starts, "right") - 1
        shift = block["start"].to_numpy()[segment_idx] - offsets[segment_idx]
        yield pa.record_batch(
            {
                "doc_id": block["doc_id"].take(segment_idx),
                "start": starts + shift,
                "end": ends + shift,
            }
        )


def _remove_repeated_spans(
    batches: Batches, length: int, whole_characters: bool
) -> Batches:
    for batch in slice_batches(batches, "data", _SLICE_BYTES):
        texts = batch["data"].to_pylist()
        spans = [
            _find_repeated_spans(data, boundaries, length, whole_characters)
            for data, boundaries in zip(texts, batch["edges"].to_pylist())
        ]
        yield pa.record_batch(
            {
                "row": batch["row"],
                "n_bytes": pa.array(map(len, texts), pa.int64()),
                "spans": pa.array(spans, _SPANS_TYPE),
                "kept": pa.array(map(_delete_spans, texts, spans), pa.binary()),
            }
        )


def _complement_window_ranges(
    boundaries: list[int] | None, n_bytes: int, length: int
) -> list[tuple[int, int]]:
    """Return the window ranges of a text that fall outside the ranges given by `boundaries`."""
    bounds = [0, *sorted(boundaries or ()), n_bytes - length + 1]
    return [
        (start, end) for start, end in zip(bounds[::2], bounds[1::2]) if start < end
    ]


def _find_repeated_spans(
    data: bytes,
    first_occurrence_boundaries: list[int] | None,
    length: int,
    whole_characters: bool,
) -> list[tuple[int, int]]:
    def splits_character(position: int) -> bool:
        return (
            whole_characters
            and 0 < position < len(data)
            and data[position] & 0xC0 == 0x80
        )

    spans = []
    for start, end in _complement_window_ranges(
        first_occurrence_boundaries, len(data), length
    ):
        end += length - 1
        while splits_character(start):
            start -= 1
        while splits_character(end):
            end += 1
        if spans and start <= spans[-1][1]:
            start, _ = spans.pop()
        spans.append((start, end))
    return spans


def _delete_spans(data: bytes, spans: list[tuple[int, int]]) -> bytes:
    bounds = [0, *(boundary for span in spans for boundary in span), len(data)]
    return b"".join(data[start:end] for start, end in zip(bounds[::2], bounds[1::2]))
