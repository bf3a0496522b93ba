"""Partition a corpus into size-balanced shards of similar documents using a k-d tree.

Each distinct text is a point whose coordinates come from its metadata, weighted by the total bytes
of its duplicates. Each node is split at the exact weighted median of its widest dimension, measured
relative to the whole corpus. All nodes on a level are split by one distributed sort of the points;
the texts themselves are read once and not shuffled.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    asinh,
    ceil,
    coalesce,
    col,
    crc32,
    element_at,
    length,
    lit,
    pmod,
    shiftright,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import NumericType

from waypost.functions.columns import quoted
from waypost.llm.tables import deduplicate_by_id
from waypost.llm.words import to_utf8_bytes
from waypost.operators.groups import join_group_stats, with_running_total
from waypost.sources.scratch import Workspace, materialize

_POINT_KEY = ["content", "part"]
# Duplicate groups above _WHOLE_GROUP_SHARE of a shard are salted into parts of about _PART_SHARE.
_WHOLE_GROUP_SHARE, _PART_SHARE = 1 / 16, 1 / 128


def shard_documents(
    docs: DataFrame,
    target_bytes: int = 1 << 30,
    n_shards: int | None = None,
    dimensions: Sequence[str] = ("lang", "source", "n_chars"),
) -> DataFrame:
    """Return each document's ``doc_id``, ``size``, ``text_crc32``, ``shard`` and ``slot``.

    A document's size is the UTF-8 byte length of its ``text`` plus 1. Nodes are split until each
    leaf holds about `target_bytes`, or until there are `n_shards` leaves if specified. A node with
    an odd leaf count is split in proportion to its children's leaf counts. Shards and slots are
    zero-based.

    Numeric `dimensions` are log-scaled and other types are hashed; null, NaN and infinity map to 0.
    Ties are broken by text hash, so one source or language can span many shards. Identical texts
    get consecutive slots in one shard, unless they exceed 1/16 of a shard, in which case they may
    be split to keep shards balanced.

    Null text is treated as empty, and a text larger than a shard is never split. Rows with a null
    id are dropped, and duplicate ids resolve to the row with the greatest text. Empty input
    returns no rows.
    """
    if not dimensions or target_bytes < 1 or n_shards is not None and n_shards < 1:
        raise ValueError(
            "sharding needs a dimension, and a positive size or number of shards"
        )
    axes = [f"axis_{i}" for i in range(len(dimensions))]
    with Workspace() as workspace:
        metadata_df = materialize(
            deduplicate_by_id(docs).select(
                "doc_id",
                (length(to_utf8_bytes("text")).cast("long") + 1).alias("size"),
                crc32(to_utf8_bytes("text")).alias("text_crc32"),
                xxhash64(to_utf8_bytes("text")).alias("content"),
                *[
                    _coordinate(docs, name).alias(axis)
                    for name, axis in zip(dimensions, axes)
                ],
            )
        )
        total_bytes, *extents = metadata_df.agg(
            F.sum("size"), *map(_extent, axes)
        ).first()
        total_bytes = total_bytes or 1
        n_shards = n_shards or math.ceil(total_bytes / target_bytes)
        salted_df = _salt_heavy_texts(metadata_df, total_bytes / n_shards)
        points_df = (
            salted_df.groupBy(*_POINT_KEY)
            .agg(
                F.sum("size").alias("weight"),
                *[F.min(axis).alias(axis) for axis in axes],
            )
            .withColumns({"shard": lit(0), "n_leaves": lit(n_shards)})
        )
        for _ in range((n_shards - 1).bit_length()):
            points_df = _split_nodes(materialize(points_df), dict(zip(axes, extents)))

        assigned_df = salted_df.join(
            points_df.select(*_POINT_KEY, "shard"), _POINT_KEY
        ).drop("part", *axes)
        numbered_df = with_running_total(
            materialize(assigned_df), ["content", "doc_id"], lit(1), by=["shard"]
        )
        slot = (col("running_total") - 1).alias("slot")
        return workspace.keep(
            numbered_df.select("doc_id", "size", "text_crc32", "shard", slot)
        )


def write_shards(docs: DataFrame, assignment: DataFrame, path: str) -> None:
    """Write the documents as Parquet, partitioned by shard and sorted by slot.

    A large shard is written by several tasks, and its file names also sort in slot order. `path`
    must not exist. Existing ``shard`` or ``slot`` columns are replaced by those in `assignment`.
    """
    slots_df = assignment.select("doc_id", "shard", "slot")
    assigned_df = deduplicate_by_id(docs).drop("shard", "slot").join(slots_df, "doc_id")
    sorted_df = assigned_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)


def _coordinate(docs: DataFrame, col_name: str) -> Column:
    value = col(quoted(col_name))
    if isinstance(docs.schema[col_name].dataType, NumericType):
        coordinate = when(F.abs(value.cast("double")) < math.inf, asinh(value))
    else:
        coordinate = when(value.isNotNull(), xxhash64(value).cast("double"))
    return coalesce(coordinate, lit(0.0))


def _extent(axis: str) -> Column:
    return F.max(axis) - F.min(axis)


def _salt_heavy_texts(metadata_df: DataFrame, shard_bytes: float) -> DataFrame:
    """Add a ``part`` salt that splits up oversized duplicate groups. Other texts get part 0."""
    shard_fraction = F.sum("size") / shard_bytes
    n_parts = when(
        shard_fraction > _WHOLE_GROUP_SHARE, ceil(shard_fraction / _PART_SHARE)
    ).alias("n_parts")
    skewed_df = materialize(metadata_df.groupBy("content").agg(n_parts).dropna())
    salt = zeroifnull(pmod(xxhash64("doc_id"), "n_parts"))
    return (
        metadata_df.join(skewed_df, "content", "left")
        .withColumn("part", salt)
        .drop("n_parts")
    )


def _split_nodes(points_df: DataFrame, extents: dict[str, float | None]) -> DataFrame:
    """Split every node. A node is identified by its first ``shard`` and spans ``n_leaves`` shards."""
    widths = array(
        *[_extent(axis) / (extent or 1.0) for axis, extent in extents.items()]
    )
    widest_axis = array_position(widths, array_max(widths)).cast("int").alias("widest")
    projected_df = join_group_stats(
        points_df, points_df.groupBy("shard").agg(widest_axis), ["shard"]
    ).withColumn("place", element_at(array(*extents), col("widest")))
    ranked_df = with_running_total(
        projected_df, ["place", *_POINT_KEY], col("weight"), by=["shard"]
    )

    n_leaves = col("n_leaves")
    n_left = shiftright("n_leaves", 1)
    quantile = (col("running_total") - col("weight") / 2) / col("group_total")
    is_left = quantile < n_left / n_leaves
    child_cols = {
        "shard": col("shard") + when(is_left, 0).otherwise(n_left),
        "n_leaves": when(is_left, n_left).otherwise(n_leaves - n_left),
    }
    return ranked_df.withColumns(child_cols).select(*points_df.columns)
