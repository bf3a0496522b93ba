"""Two-stage suffix sorting (Itoh and Tanaka, 1999) of a block of bytes within a single task."""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from waypost.llm.batches import concat_ranges, find_run_starts

_COMPARISON_BATCH_SIZE = 4096


def build_suffix_array(data: np.ndarray, depth: int) -> np.ndarray:
    """Return the start offsets of all suffixes of `data`, sorted by their first `depth` bytes.

    Suffixes are bucketed by first byte. S-type suffixes (smaller than their successor) fill the end
    of each bucket and are sorted directly. L-type suffixes are placed by induced sorting, without
    comparisons: a scan of the buckets reaches each one's successor first, then writes the suffix to
    the next free position at the head of its bucket.
    """
    bucket_sizes = np.bincount(data, minlength=256)
    bucket_ends = np.cumsum(bucket_sizes)
    bucket_heads = bucket_ends - bucket_sizes
    is_s_type = _is_s_type(data)
    suffix_array = np.empty(len(data), np.int64)

    # Put shorter suffixes first, so the stable sorts break ties caused by zero padding correctly.
    s_suffixes = np.flatnonzero(is_s_type)[::-1]
    s_suffixes = s_suffixes[np.argsort(data[s_suffixes], kind="stable")]
    prefixes = _sliding_byte_windows(data, depth).view(f"S{depth}")[:, 0]
    for bucket in filter(len, np.split(s_suffixes, find_run_starts(data[s_suffixes]))):
        end = bucket_ends[data[bucket[0]]]
        suffix_array[end - len(bucket) : end] = bucket[
            np.argsort(prefixes[bucket], kind="stable")
        ]

    def induce(successors: np.ndarray) -> None:
        l_suffixes = successors[(successors > 0) & ~is_s_type[successors - 1]] - 1
        counts = np.bincount(data[l_suffixes], minlength=256)
        suffix_array[concat_ranges(bucket_heads, counts)] = l_suffixes[
            np.argsort(data[l_suffixes], kind="stable")
        ]
        bucket_heads[:] += counts

    induce(np.array([len(data)]))
    scan_pos = 0
    for byte in np.flatnonzero(bucket_sizes):
        while scan_pos < bucket_ends[byte]:
            filled_end = (
                bucket_heads[byte]
                if scan_pos < bucket_heads[byte]
                else bucket_ends[byte]
            )
            induce(suffix_array[scan_pos:filled_end])
            scan_pos = filled_end
    return suffix_array


def compute_lcp_array(
    data: np.ndarray, suffix_array: np.ndarray, depth: int
) -> np.ndarray:
    """Return each suffix's longest common prefix length with the previous one, capped at `depth`."""
    prefixes = _sliding_byte_windows(data, depth + 1)
    lcp = np.zeros(len(suffix_array), np.int32)
    for offset in range(1, len(suffix_array), _COMPARISON_BATCH_SIZE):
        starts = suffix_array[offset - 1 : offset + _COMPARISON_BATCH_SIZE]
        batch_prefixes = prefixes[starts]
        mismatches = batch_prefixes[1:] != batch_prefixes[:-1]
        mismatches[:, depth] = True
        min_lengths = len(data) - np.maximum(starts[1:], starts[:-1])
        lcp[offset : offset + _COMPARISON_BATCH_SIZE] = np.minimum(
            mismatches.argmax(axis=1), min_lengths
        )
    return lcp


def _is_s_type(data: np.ndarray) -> np.ndarray:
    """Flag S-type suffixes: those whose leading run of equal bytes is followed by a larger byte."""
    starts = find_run_starts(data)
    is_ascending = np.append(data[starts[:-1]] < data[starts[1:]], False)
    return np.repeat(is_ascending, np.diff(starts, append=len(data)))


def _sliding_byte_windows(data: np.ndarray, width: int) -> np.ndarray:
    return sliding_window_view(np.pad(data, (0, width)), width)
