"""LSH with 2-stable projections (Datar et al., 2004) and multi-probe queries (Lv et al., 2007).

The tables find near neighbours by Euclidean distance. For maximum inner product search, rows are
scaled into the unit ball and augmented with one coordinate that gives them unit norm, and queries
are normalized. The nearest augmented row then has the largest inner product.
"""

import heapq
import math
from dataclasses import dataclass, replace

import numpy as np

# Slot width, as a multiple of the distance from a query to its more distant true neighbours.
_WIDTH_PER_DISTANCE = 3.0


@dataclass(frozen=True)
class HashTables:
    """LSH tables, each of which quantizes a few random projections into slots.

    A bucket is a combination of slots, keyed by a random linear combination of the slot indices.
    """

    largest_norm: float
    directions: np.ndarray
    shifts: np.ndarray
    multipliers: np.ndarray
    perturbations: np.ndarray

    @classmethod
    def random(
        cls,
        largest_norm: float,
        shape: tuple[int, int, int],
        width: float,
        n_probes: int,
    ) -> "HashTables":
        """Create random tables. `shape` is (number of tables, vector length, hashes per table)."""
        n_tables, n_dimensions, n_hashes = shape
        rng = np.random.default_rng(0)
        return cls(
            largest_norm,
            rng.standard_normal((n_tables, n_dimensions + 1, n_hashes)) / width,
            rng.random((n_tables, n_hashes)),
            rng.integers(-(1 << 63), 1 << 63, (n_tables, n_hashes)),
            generate_perturbation_sets(n_hashes, n_probes),
        )

    @classmethod
    def exhaustive(cls, largest_norm: float, n_dimensions: int) -> "HashTables":
        """Create one table with a single bucket, so every query is compared with every row."""
        return cls.random(largest_norm, (1, n_dimensions, 0), 1.0, 1)

    @property
    def n_tables(self) -> int:
        return len(self.directions)

    @property
    def n_dimensions(self) -> int:
        return self.directions.shape[1] - 1

    def buckets(self, rows: np.ndarray, table_idx: int) -> np.ndarray:
        """Return the bucket key of each row."""
        projections = (
            augment_rows(rows, self.largest_norm) @ self.directions[table_idx]
            + self.shifts[table_idx]
        )
        return np.floor(projections).astype(np.int64) @ self.multipliers[table_idx]

    def probes(self, queries: np.ndarray, table_idx: int) -> np.ndarray:
        """Return the bucket keys to probe for each query, most promising first."""
        projections = (
            augment_queries(queries) @ self.directions[table_idx]
            + self.shifts[table_idx]
        )
        slots = np.floor(projections)
        multipliers = self.multipliers[table_idx]
        boundary_order = np.argsort(
            np.hstack([projections - slots, slots + 1 - projections]), axis=1
        )
        key_deltas = np.concatenate([-multipliers, multipliers])[boundary_order]
        return (slots.astype(np.int64) @ multipliers)[
            :, None
        ] + key_deltas @ self.perturbations.T


def augment_rows(rows: np.ndarray, largest_norm: float) -> np.ndarray:
    """Scale rows into the unit ball and append the coordinate that gives them unit norm."""
    scaled = rows / largest_norm
    return np.column_stack(
        [scaled, np.sqrt(np.maximum(0, 1 - (scaled**2).sum(axis=1)))]
    )


def augment_queries(queries: np.ndarray) -> np.ndarray:
    """Normalize queries to unit length and append a zero coordinate."""
    scaled = queries / np.abs(queries).max(axis=1, keepdims=True)
    return np.pad(
        scaled / np.linalg.norm(scaled, axis=1, keepdims=True), ((0, 0), (0, 1))
    )


def generate_perturbation_sets(n_hashes: int, n_probes: int) -> np.ndarray:
    """Return one row of flags per probe, marking the slot boundaries to cross, nearest first.

    A bucket is more likely to hold a neighbour when the squared distances from the query to the
    crossed boundaries are small, so sets are ordered by the expected sum of those squared distances.
    """
    n_boundaries = 2 * n_hashes
    rank = np.arange(1, n_hashes + 1)
    near_scores = rank * (rank + 1) / (4 * (n_hashes + 1) * (n_hashes + 2))
    expected_scores = [*near_scores, *(1 - rank / (n_hashes + 1) + near_scores)[::-1]]
    perturbation_sets = [()]
    heap = [(expected_scores[0], (0,))] if n_hashes else []
    while heap and len(perturbation_sets) < n_probes:
        _, boundaries = heapq.heappop(heap)
        # A slot's two boundaries have mirrored ranks and are mutually exclusive.
        is_valid = n_boundaries - 1 - boundaries[-1] not in boundaries
        if is_valid:
            perturbation_sets.append(boundaries)
        if boundaries[-1] + 1 < n_boundaries:
            for prefix in (
                (boundaries[:-1], boundaries) if is_valid else (boundaries[:-1],)
            ):
                next_set = (*prefix, boundaries[-1] + 1)
                heapq.heappush(
                    heap,
                    (sum(expected_scores[boundary] for boundary in next_set), next_set),
                )
    flags = np.zeros((len(perturbation_sets), n_boundaries), np.int64)
    for row, boundaries in zip(flags, perturbation_sets):
        row[list(boundaries)] = 1
    return flags


def tune_hash_tables(
    queries: np.ndarray,
    neighbours: np.ndarray,
    largest_norm: float,
    n_rows: int,
    n_tables: int,
    max_probes: int,
    recall: float,
) -> HashTables:
    """Choose the most hashes per table, then the fewest probes, that reach `recall` on sample pairs.

    Each row of `neighbours` is a true neighbour of the corresponding row of `queries`.
    """
    distances = np.linalg.norm(
        augment_queries(queries) - augment_rows(neighbours, largest_norm), axis=1
    )
    width = _WIDTH_PER_DISTANCE * max(np.quantile(distances, recall), 1e-6)
    unique_queries, query_idx = np.unique(queries, axis=0, return_inverse=True)
    for n_hashes in range(math.ceil(math.log2(n_rows)), 0, -1):
        shape = (n_tables, queries.shape[1], n_hashes)
        tables = HashTables.random(largest_norm, shape, width, max_probes)
        hits = sum(
            tables.probes(unique_queries, table_idx)[query_idx]
            == tables.buckets(neighbours, table_idx)[:, None]
            for table_idx in range(n_tables)
        )
        meets_recall = np.logical_or.accumulate(hits > 0, axis=1).mean(axis=0) >= recall
        if meets_recall.any():
            return replace(
                tables, perturbations=tables.perturbations[: meets_recall.argmax() + 1]
            )
    return HashTables.exhaustive(largest_norm, queries.shape[1])
