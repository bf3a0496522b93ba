"""Helpers for resizing a task's Arrow batches so that NumPy works on chunks of predictable size."""

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

Batches = Iterator[pa.RecordBatch]


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str, n_bytes: int
) -> Batches:
    """Split batches into slices of about `n_bytes` of `column`, exceeding that by at most one row."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        slice_ids = (np.cumsum(sizes) - sizes) // n_bytes
        for start, end in pairwise([*find_run_starts(slice_ids), len(batch)]):
            yield batch.slice(start, end - start)


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str], n_rows: int
) -> Batches:
    """Rebatch input sorted by `keys` into batches of about `n_rows` without splitting any group."""
    buffered = None
    for batch in batches:
        buffered = batch if buffered is None else pa.concat_batches([buffered, batch])
        group_starts = find_run_starts(*[buffered[key].to_numpy() for key in keys])
        split_points = group_starts[find_run_starts(group_starts // n_rows)]
        for start, end in pairwise(split_points):
            yield buffered.slice(start, end - start)
        buffered = buffered.slice(split_points.max(initial=0))
    if buffered is not None and len(buffered):
        yield buffered


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive equal rows."""
    is_run_start = np.ones(len(columns[0]), bool)
    is_run_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_run_start)


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + count)`` for each pair in `starts` and `counts`."""
    return np.repeat(starts - (np.cumsum(counts) - counts), counts) + np.arange(
        counts.sum()
    )


def flatten_binary_array(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a binary array's concatenated bytes and the offsets of its values within them."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def build_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from bytes and offsets; the zero-copy inverse of `flatten_binary_array`."""
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)
