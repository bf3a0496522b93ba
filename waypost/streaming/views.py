"""Two strategies for materializing a streaming aggregate in a table that is readable at any time.

Neither uses a watermark, because posts must be counted no matter how late they arrive.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from waypost.session import with_settings
from waypost.sources.merged_table import MergedTable, MergeRule
from waypost.sources.versions import publish_table, read_published
from waypost.streaming import running

Transform = Callable[[DataFrame], DataFrame]

# Each shuffle partition has a state store that writes files in every micro-batch. Low-cardinality
# keys don't need the thousands of partitions that suit a large cluster.
_STATE_PARTITION_SETTINGS = {"spark.sql.shuffle.partitions": "4"}


def _identity(table: DataFrame) -> DataFrame:
    return table


@dataclass(frozen=True)
class SnapshotView:
    """An aggregate over a fixed key set, kept in the state store and published every micro-batch.

    `aggregate` builds the streaming aggregation, and `present` derives the final result on read.
    """

    aggregate: Transform
    present: Transform = _identity

    def start(
        self, stream: DataFrame, output_dir: str, every: str | None = None
    ) -> StreamingQuery:
        """Start or resume materializing the view in `output_dir`, using a separate SparkSession."""

        def publish_snapshot(snapshot: DataFrame, _batch_id: int) -> None:
            publish_table(snapshot, f"{output_dir}/table")

        writer = with_settings(
            self.aggregate(stream), _STATE_PARTITION_SETTINGS
        ).writeStream
        return running.start(
            writer.outputMode("complete").foreachBatch(publish_snapshot),
            output_dir,
            every,
        )

    def read(self, spark: SparkSession, output_dir: str) -> DataFrame:
        """Return the result as of the last completed micro-batch."""
        return self.present(read_published(spark, f"{output_dir}/table"))


@dataclass(frozen=True)
class MergedView:
    """An aggregate over an unbounded key set, upserted into a `MergedTable` every micro-batch.

    Without a watermark, streaming state for such keys would grow indefinitely, so this view keeps
    none. `contribute` maps a micro-batch, row by row, to `keys` and the columns merged by `rules`.
    """

    contribute: Transform
    keys: Sequence[str]
    rules: Mapping[str, MergeRule]
    present: Transform = _identity

    def start(
        self, stream: DataFrame, output_dir: str, every: str | None = None
    ) -> StreamingQuery:
        """Start or resume materializing the view in `output_dir`. Batch replays are idempotent."""

        def upsert_batch(batch: DataFrame, batch_id: int) -> None:
            table = self.table(batch.sparkSession, output_dir)
            table.upsert(self.contribute(batch), f"batch-{batch_id}")

        return running.start(
            stream.writeStream.foreachBatch(upsert_batch), output_dir, every
        )

    def read(self, spark: SparkSession, output_dir: str) -> DataFrame:
        """Return the result as of the last completed micro-batch."""
        return self.present(self.table(spark, output_dir).read())

    def table(self, spark: SparkSession, output_dir: str) -> MergedTable:
        """Return the view's backing table."""
        return MergedTable(
            spark, f"{output_dir}/table", self.keys, self.rules, in_order=True
        )


LiveView = SnapshotView | MergedView
