"""A persisted table of keyed aggregates, updated by idempotent batch upserts."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession

from waypost.sources.versions import DEFAULT_RETAINED_VERSIONS, VersionedFolder

MergeRule = Callable[[str], Column]


class MergedTable:
    """A table with one row per key, updated incrementally from batches of partial aggregates.

    `merge_rules` maps each value column to the aggregate function that combines its partial
    results, such as ``F.sum`` or ``F.max``, so the result does not depend on batch order.

    Rewriting the whole table on every batch would get more expensive as it grows. Instead, parts
    are compacted like the carries of a binary counter: batch 2 compacts batch 1, batch 4 compacts
    batches 1 to 3, and so on. After n batches, a row has been rewritten at most log2(n) times and a
    read merges as many parts. Superseded parts are deleted after `history` further batches, which
    gives in-flight readers time to finish.

    Set `in_order` when batches arrive sequentially, as streaming micro-batches do. Only the latest
    batch can then be replayed, so the labels of older batches do not need to be retained.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        merge_rules: Mapping[str, MergeRule],
        history: int = DEFAULT_RETAINED_VERSIONS,
        in_order: bool = False,
    ) -> None:
        self._spark = spark
        self._parts = VersionedFolder(
            spark, path, history, _get_active_parts, not in_order
        )
        self._keys = keys
        self._rules = merge_rules

    def upsert(self, rows: DataFrame, batch_label: str) -> bool:
        """Insert new keys and update existing ones. Return False if the batch was already merged.

        An interrupted upsert leaves the table unchanged and is safe to retry.
        """
        if self._parts.has_label(batch_label):
            return False
        version_number = self._parts.next_number()
        parts_to_compact = _get_active_parts(version_number - 1) - _get_active_parts(
            version_number
        )
        if parts_to_compact:
            rows = rows.unionByName(self._read_parts(parts_to_compact))
        self._parts.publish(self._merge(rows).write.parquet, batch_label)
        return True

    def read(self) -> DataFrame:
        """Return the table as of the last committed batch. Safe during a concurrent upsert."""
        parts = _get_active_parts(self._parts.current().number)
        df = self._read_parts(parts)
        return df if len(parts) == 1 else self._merge(df)

    def superseded(self) -> list[str]:
        """List the directories of parts superseded by compaction, for a cleanup job to delete."""
        return self._parts.superseded()

    def _read_parts(self, part_numbers: set[int]) -> DataFrame:
        return self._spark.read.parquet(
            *(self._parts.numbered(n).path for n in sorted(part_numbers))
        )

    def _merge(self, rows: DataFrame) -> DataFrame:
        agg_exprs = [rule(name).alias(name) for name, rule in self._rules.items()]
        return rows.groupBy(*self._keys).agg(*agg_exprs)


def _get_active_parts(num_batches: int) -> set[int]:
    """Return the parts covering the first `num_batches` batches exactly once: 7 gives {4, 6, 7}."""
    parts = set()
    while num_batches:
        parts.add(num_batches)
        num_batches &= num_batches - 1
    return parts
