"""Pack document chunks into as few training sequences as possible, with optimality bounds.

Chunks are hash-partitioned, and each partition is packed with best-fit decreasing. Dual-feasible
functions (Fekete and Schepers, 2001) give a lower bound on its number of sequences. A partition
that meets its bound is provably optimal and is left unchanged. The remaining partitions are
paired, and the chunks in each pair's unfilled sequences are repacked together.
"""

from bisect import bisect_left, insort
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    pmod,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from waypost.llm.batches import find_run_starts
from waypost.sources.scratch import Workspace, materialize

_PIECE_KEY = ["doc_id", "piece"]
_PLACEMENT_COLUMNS = [
    "sequence_id",
    "offset",
    "partition",
    "n_sequences",
    "lower_bound",
]
_PLACEMENT_SCHEMA = ", ".join(
    f"{name} long" for name in [*_PIECE_KEY, "length", *_PLACEMENT_COLUMNS]
)
_ROUNDING_STEPS = np.arange(1, 21)[:, None]


def pack_pieces(
    pieces: DataFrame,
    capacity: int,
    partition_pieces: int = 50_000,
    max_rounds: int = 3,
) -> DataFrame:
    """Assign each chunk a ``sequence_id`` and an ``offset``, packed contiguously from 0.

    `pieces` has one row per ``doc_id`` and ``piece``, as returned by `tokens.tokenize_into_chunks`,
    with a ``length`` from 1 to `capacity`. Other columns are preserved. The result also includes
    the chunk's ``partition``, that partition's ``n_sequences``, and a ``lower_bound`` on the number
    of sequences it needs. Existing columns with any of these five names are overwritten.

    Chunks of equal length are placed in key order, so the result is independent of input order and
    partitioning. Empty input returns no rows.
    """
    pieces = materialize(pieces.drop(*_PLACEMENT_COLUMNS))
    n_partitions = max(1, -(-pieces.count() // partition_pieces))
    with Workspace() as workspace:
        packed = (
            pieces.select(*[col(name).cast("long") for name in [*_PIECE_KEY, "length"]])
            .withColumn("partition", pmod(xxhash64(*_PIECE_KEY), lit(n_partitions)))
            .groupBy("partition")
            .applyInArrow(
                lambda table: _pack_partition(table, capacity), _PLACEMENT_SCHEMA
            )
        )
        for round_number in range(min(max_rounds, (n_partitions - 1).bit_length())):
            packed = materialize(packed)
            exceeds_bound = col("n_sequences") > col("lower_bound")
            if packed.filter(exceeds_bound).isEmpty():
                break
            # Pair partitions whose ids differ in one bit, using a different bit each round.
            repacked = (
                packed.filter(exceeds_bound)
                .withColumn("pair", col("partition").bitwiseOR(1 << round_number))
                .groupBy("pair")
                .applyInArrow(
                    lambda table: _repack_partition_pair(table, capacity),
                    _PLACEMENT_SCHEMA,
                )
            )
            packed = packed.filter(~exceeds_bound).unionByName(repacked)
        placements = workspace.keep(packed.drop("length"))
    return pieces.join(placements.hint("shuffle_hash"), _PIECE_KEY)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return the concatenated ``ids`` and ordered ``pieces`` for each ``sequence_id``."""
    sorted_pieces = sort_array(
        collect_list(struct("offset", *_PIECE_KEY, "length", "ids"))
    )
    return packed.groupBy("sequence_id").agg(
        aggregate(
            sorted_pieces, lit(b""), lambda acc, piece: concat(acc, piece.ids)
        ).alias("ids"),
        transform(sorted_pieces, lambda piece: piece.dropFields("ids")).alias("pieces"),
    )


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Return each item's bin index, placing items longest first into the fullest bin that fits."""
    if not np.all((lengths >= 1) & (lengths <= capacity)):
        raise ValueError(f"every length must lie between 1 and {capacity}")
    order = np.argsort(-lengths, kind="stable")
    residuals = []
    bins_by_residual = defaultdict(list)
    n_bins = 0
    bins = np.empty(len(lengths), np.int64)
    for item_idx, length in zip(order.tolist(), lengths[order].tolist()):
        best_fit_idx = bisect_left(residuals, length)
        if best_fit_idx == len(residuals):
            residual = capacity
            bin_id = n_bins
            n_bins = n_bins + 1
        else:
            residual = residuals[best_fit_idx]
            bin_id = bins_by_residual[residual].pop()
            if not bins_by_residual[residual]:
                del residuals[best_fit_idx]
        if not bins_by_residual[residual - length]:
            insort(residuals, residual - length)
        bins_by_residual[residual - length].append(bin_id)
        bins[item_idx] = bin_id
    return bins


def lower_bound(lengths: np.ndarray, capacity: int) -> int:
    """Return a lower bound on the number of bins needed to pack `lengths`.

    A dual-feasible function transforms lengths so that any set of items that fits in a bin still
    fits afterwards. The transformed total divided by the capacity is therefore a lower bound.
    This returns the tightest bound from two families of such functions.
    """
    sizes, counts = np.unique(lengths, return_counts=True)
    cum_sizes, cum_counts = (
        np.append(0, np.cumsum(values)) for values in (sizes * counts, counts)
    )
    # Items below the threshold count as zero; items above capacity - threshold count as a full bin.
    thresholds = np.append(sizes[2 * sizes <= capacity], (capacity + 1) // 2)
    small_end = np.searchsorted(sizes, thresholds)
    large_start = np.searchsorted(sizes, capacity - thresholds, "right")
    totals = (
        cum_sizes[large_start]
        - cum_sizes[small_end]
        + (cum_counts[-1] - cum_counts[large_start]) * capacity
    )
    # Round lengths down to multiples of 1 / (k + 1) of a bin, then count each unit as 1 / k.
    k = _ROUNDING_STEPS
    quotients, remainders = np.divmod(sizes * (k + 1), capacity)
    rounded_totals = np.where(remainders == 0, sizes * k, quotients * capacity) @ counts
    return int(
        max(
            -(-totals.max() // capacity),
            (-(-rounded_totals // (k[:, 0] * capacity))).max(),
        )
    )


def _sort_by_piece_key(pieces: pa.Table) -> pa.Table:
    return pieces.sort_by([(name, "ascending") for name in _PIECE_KEY])


def _pack_partition(pieces: pa.Table, capacity: int) -> pa.Table:
    pieces = _sort_by_piece_key(pieces)
    bins = best_fit_decreasing(pieces["length"].to_numpy(), capacity)
    return _build_placements(pieces, bins, pieces["partition"][0].as_py(), capacity)


def _repack_partition_pair(pair: pa.Table, capacity: int) -> pa.Table:
    """Repack two partitions' unfilled sequences together if that reduces the sequence count."""
    pair = _sort_by_piece_key(pair.drop_columns("pair"))
    lengths = pair["length"].to_numpy()
    partitions = pair["partition"].to_numpy().copy()
    _, bins = np.unique(pair["sequence_id"].to_numpy(), return_inverse=True)
    is_unfilled = np.bincount(bins, lengths) < capacity
    repack_mask = is_unfilled[bins]
    new_bins = best_fit_decreasing(lengths[repack_mask], capacity)
    if new_bins.max() + 1 >= is_unfilled.sum():
        return pair
    partition_ids = np.unique(partitions)
    bins[repack_mask], partitions[repack_mask] = (
        len(is_unfilled) + new_bins,
        partition_ids[new_bins % len(partition_ids)],
    )
    return pa.concat_tables(
        _build_placements(
            pair.filter(partitions == partition),
            bins[partitions == partition],
            partition,
            capacity,
        )
        for partition in np.unique(partitions)
    )


def _build_placements(
    pieces: pa.Table, bins: np.ndarray, partition: int, capacity: int
) -> pa.Table:
    """Convert a partition's bins to sequence ids and offsets, with its sequence count and bound."""
    order = np.argsort(bins, kind="stable")
    pieces = pieces.select([*_PIECE_KEY, "length"]).take(order)
    lengths = pieces["length"].to_numpy()
    bin_starts = find_run_starts(bins[order])
    sequence_idx = np.searchsorted(bin_starts, np.arange(len(order)), "right") - 1
    offsets = np.cumsum(lengths) - lengths
    partition_stats = (partition, len(bin_starts), lower_bound(lengths, capacity))
    new_columns = [
        partition << 32 | sequence_idx,
        offsets - offsets[bin_starts[sequence_idx]],
    ]
    new_columns += [np.full(len(order), value) for value in partition_stats]
    return pa.table(
        [*pieces.columns, *new_columns], [*pieces.column_names, *_PLACEMENT_COLUMNS]
    )
