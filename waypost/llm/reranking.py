"""Exact reranking of the candidates within a single task.

All queries that probe a bucket are scored against its rows in one matrix multiplication. Its
rounding depends on the matrix shapes, so it is only used to select candidates, with an error
margin. Candidates are then rescored pairwise, so a pair gets the same score in every task.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from waypost.llm.batches import find_run_starts

_SCORE_BATCH_SIZE = 1 << 20
_PAIR_BATCH_SIZE = 1 << 12


class Vectors(NamedTuple):
    """Vector ids and a matrix with one row per id."""

    ids: np.ndarray
    values: np.ndarray


def find_top_k_candidates(
    queries: Vectors, probes: np.ndarray, rows: Vectors, buckets: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find each query's top `k` rows by inner product among the buckets it probes.

    Returns query indices, row ids and scores, ordered by query and then by rank. Ties are broken
    by the smaller id, and rows with the query's own id are excluded.
    """
    # Keep k + 1 copies of each vector, since one of them may be the query's own row.
    kept_idx = _limit_duplicates(rows, buckets, k + 1)
    top_k = _TopKBuffer(queries, Vectors(rows.ids[kept_idx], rows.values[kept_idx]), k)
    for query_batch, start, end in _iter_probed_buckets(probes, buckets[kept_idx]):
        top_k.offer(query_batch, start, end)
    query_idx, row_idx, scores = top_k.settle()
    return query_idx, rows.ids[kept_idx[row_idx]], scores


def _rank_within_groups(*group_keys: np.ndarray) -> np.ndarray:
    """Return each row's zero-based position within its run of equal keys."""
    starts = find_run_starts(*group_keys)
    n_rows = len(group_keys[0])
    return np.arange(n_rows) - np.repeat(starts, np.diff(starts, append=n_rows))


def _limit_duplicates(
    rows: Vectors, buckets: np.ndarray, max_copies: int
) -> np.ndarray:
    """Return row indices sorted by bucket, with at most `max_copies` of a vector per bucket.

    The copies with the smallest ids are kept, since they win every tie.
    """
    row_bytes = rows.values.view(f"V{rows.values.itemsize * rows.values.shape[1]}")[
        :, 0
    ]
    _, vector_codes = np.unique(row_bytes, return_inverse=True)
    order = np.lexsort((rows.ids, vector_codes, buckets))
    return order[_rank_within_groups(buckets[order], vector_codes[order]) < max_copies]


def _iter_probed_buckets(
    probes: np.ndarray, buckets: np.ndarray
) -> Iterator[tuple[np.ndarray, int, int]]:
    """Yield batches of the query indices that probe each bucket, with the bucket's row range.

    `buckets` must be sorted. Large buckets come first because they raise the score thresholds
    fastest, which prunes more candidates.
    """
    if not len(buckets):
        return
    keys, starts, sizes = np.unique(buckets, return_index=True, return_counts=True)
    key_idx = np.searchsorted(keys[:-1], probes)
    hits = keys[key_idx] == probes
    probed_buckets = key_idx[hits]
    query_idx = np.nonzero(hits)[0][np.argsort(probed_buckets)]
    bounds = np.append(0, np.cumsum(np.bincount(probed_buckets, minlength=len(keys))))
    for bucket in np.argsort(-sizes):
        bucket_queries = query_idx[bounds[bucket] : bounds[bucket + 1]]
        step = _SCORE_BATCH_SIZE // sizes[bucket] + 1
        for offset in range(0, len(bucket_queries), step):
            yield bucket_queries[offset : offset + step], starts[bucket], starts[
                bucket
            ] + sizes[bucket]


class _TopKBuffer:
    """Tracks each query's running top k rows and the score threshold for new candidates."""

    def __init__(self, queries: Vectors, rows: Vectors, k: int) -> None:
        self._queries = queries
        self._rows = rows
        self._k = k
        score_bound = np.abs(queries.values) @ np.abs(rows.values).max(
            axis=0, initial=0
        )
        self._margin = 4 * queries.values.shape[1] * np.spacing(score_bound)
        self._floor = np.full(len(queries.ids), -np.inf)
        self._pairs = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
        self._n_new = 0

    def offer(self, query_idx: np.ndarray, start: int, end: int) -> None:
        """Score queries against a row range and buffer the pairs that meet the threshold."""
        scores = self._queries.values[query_idx] @ self._rows.values[start:end].T
        is_unset = self._floor[query_idx] == -np.inf
        if end - start > self._k and is_unset.any():
            kth = -self._k - 1
            self._raise_floor(
                query_idx[is_unset], np.partition(scores[is_unset], kth)[:, kth]
            )
        # Negate the comparison so a pair is kept if its score or margin overflowed to NaN.
        flat_idx = np.flatnonzero(~(scores < self._floor[query_idx, None]))
        query_offsets, row_offsets = np.divmod(flat_idx, end - start)
        self._pairs.append(
            (query_idx[query_offsets], start + row_offsets, scores.ravel()[flat_idx])
        )
        self._n_new += len(flat_idx)
        if self._n_new > 2 * self._k * len(self._floor):
            self.settle()

    def settle(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Prune to each query's top k and return query indices, row indices and exact scores."""
        query_idx, row_idx, scores = map(np.concatenate, zip(*self._pairs))
        for offset in range(
            len(query_idx) - self._n_new, len(query_idx), _PAIR_BATCH_SIZE
        ):
            batch = slice(offset, offset + _PAIR_BATCH_SIZE)
            pairs = (
                self._queries.values[query_idx[batch]],
                self._rows.values[row_idx[batch]],
            )
            scores[batch] = np.einsum("ij,ij->i", *pairs)
        ids = self._rows.ids[row_idx]
        order = np.lexsort((ids, -scores, query_idx))
        order = order[ids[order] != self._queries.ids[query_idx[order]]]
        ranks = _rank_within_groups(query_idx[order])
        top_k = order[ranks < self._k]
        kth = order[ranks == self._k - 1]
        self._raise_floor(query_idx[kth], scores[kth])
        self._pairs, self._n_new = [
            (query_idx[top_k], row_idx[top_k], scores[top_k])
        ], 0
        return self._pairs[0]

    def _raise_floor(self, query_idx: np.ndarray, scores: np.ndarray) -> None:
        self._floor[query_idx] = scores - self._margin[query_idx]
