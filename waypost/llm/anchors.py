"""Content-defined partition keys that send identical substrings of a corpus to the same task.

A *window* is a fixed-length substring. Its *anchor* (or minimizer) is the shorter substring in it
with the lowest hash (winnowing), so identical windows have identical anchors. Adjacent windows
usually share an anchor, and each such run of windows is a *segment*.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from waypost.llm.batches import find_run_starts

MAX_WINDOW_BYTES = 1 << 15
# A key packs a hash into its upper 16 bits and a position within the chunk into its lower 16 bits.
_CHUNK_BYTES = 1 << 16
_POSITION_MASK = np.uint32(_CHUNK_BYTES - 1)
_MAX_ANCHOR_BYTES = 32
_HASH_MULTIPLIERS = (
    np.random.default_rng(0).integers(1 << 64, size=_MAX_ANCHOR_BYTES, dtype=np.uint64)
    | 1
)


class Segments(NamedTuple):
    """Parallel arrays of each segment's text index, range of window start offsets and anchor hash."""

    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    anchor: np.ndarray


def find_segments(
    data: np.ndarray, offsets: np.ndarray, length: int
) -> Iterator[Segments]:
    """Group all windows of the concatenated texts into segments, one chunk of bytes at a time."""
    anchor_width = min(_MAX_ANCHOR_BYTES, 1 << (length // 4).bit_length())
    boundaries = np.sort(np.concatenate([offsets, offsets - length + 1]))
    for base in range(0, len(data) - length + 1, _CHUNK_BYTES - length + 1):
        chunk = data[base : base + _CHUNK_BYTES]
        keys = _compute_anchor_keys(chunk, anchor_width, length)
        chunk_boundaries = boundaries[
            slice(*np.searchsorted(boundaries, [base, base + len(keys)]))
        ]
        starts = np.sort(
            np.concatenate([find_run_starts(keys) + base, chunk_boundaries]),
            kind="stable",
        )
        ends = np.append(starts[1:], base + len(keys))
        text_indices = np.searchsorted(offsets, starts, "right") - 1
        is_valid = (starts < ends) & (starts + length <= offsets[text_indices + 1])
        text_indices = text_indices[is_valid]
        starts = starts[is_valid]
        ends = ends[is_valid]
        anchors = sliding_window_view(chunk, anchor_width)[
            keys[starts - base] & _POSITION_MASK
        ]
        hashes = (anchors @ _HASH_MULTIPLIERS[:anchor_width]).view(np.int64)
        yield Segments(
            text_indices,
            starts - offsets[text_indices],
            ends - offsets[text_indices],
            hashes,
        )


def _compute_anchor_keys(
    chunk: np.ndarray, anchor_width: int, length: int
) -> np.ndarray:
    """Return each window's anchor key. The rolling hash and sliding minimum both use span doubling."""
    multipliers = _HASH_MULTIPLIERS.astype(np.uint32)
    hashes, span = chunk.astype(np.uint32), 1
    while span < anchor_width:
        hashes = hashes[:-span] * multipliers[span] + hashes[span:]
        span *= 2
    keys = hashes * multipliers[0] & ~_POSITION_MASK | np.arange(
        len(hashes), dtype=np.uint32
    )
    n_candidates, span = length - anchor_width + 1, 1
    while span < n_candidates:
        step = min(span, n_candidates - span)
        keys = np.minimum(keys[:-step], keys[step:])
        span += step
    return keys
