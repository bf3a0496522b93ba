"""Order reply trees of any size and depth in depth-first order, using only built-in functions.

A short conversation is collected into one row and ordered by sorting its root-to-message paths.

A long conversation may not fit in one task, so it is ordered with an Euler tour, which visits each
message once on entry and once after each of its replies. Each visit (``stop``) points to its
predecessor, so counting the entries up to a visit is a list ranking problem. Pointer jumping
solves it in a logarithmic number of joins.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_position,
    coalesce,
    col,
    collect_list,
    expr,
    get,
    inline,
    lit,
    posexplode_outer,
    size,
    sort_array,
    struct,
    try_element_at,
    when,
)

from waypost.operators.groups import with_running_total
from waypost.sources.scratch import materialize


def compute_reply_positions(messages: DataFrame, row_messages: int) -> DataFrame:
    """Compute ``position``, ``depth``, ``reply_to`` and ``is_linked`` for each message.

    `messages` is a materialized DataFrame with ``conv_id``, the sort key ``message``, and
    ``source``, the key of the earlier message it replies to (null means the previous message).
    Conversations with up to `row_messages` messages are processed in a single row; this threshold
    does not affect the result.
    """
    long_threads = materialize(
        messages.groupBy("conv_id").count().filter(col("count") > row_messages)
    )
    if long_threads.isEmpty():
        return _order_short_threads(messages)
    return _order_short_threads(
        messages.join(long_threads, "conv_id", "left_anti")
    ).unionByName(
        _order_long_threads(messages.join(long_threads, "conv_id", "left_semi"))
    )


def depth_first_positions(trees: DataFrame) -> DataFrame:
    """Return ``conv_id``, ``number``, zero-based ``position`` and ``depth`` for each message.

    `trees` is a materialized DataFrame with ``conv_id``, ``number`` and ``parent``. Messages are
    numbered from 0 within each conversation, and only message 0 has no parent. Replies are visited
    in ``number`` order.
    """
    tour = materialize(_build_euler_tour(trees.select("conv_id", "number", "parent")))
    max_number = trees.agg(F.max("number")).first()[0] or 0
    for _ in range((2 * max_number).bit_length()):
        tour = materialize(_jump_pointers(tour))
    return tour.filter("stop.n_done = 0").select(
        "conv_id",
        "stop.number",
        (col("arrivals") - 1).alias("position"),
        (col("descent") - 1).alias("depth"),
    )


def _order_short_threads(messages: DataFrame) -> DataFrame:
    def append_path(paths: Column, reply: Column) -> Column:
        parent_idx = coalesce(array_position("keys", reply.source).cast("int"), lit(-1))
        parent_path = coalesce(try_element_at(paths, parent_idx), array())
        return array_append(paths, array_append(parent_path, size(paths)))

    def get_path_message(index: int) -> Column:
        return get("thread", try_element_at("path", lit(index)))

    thread = sort_array(collect_list(struct("message", "source")))
    paths = aggregate("thread", array().cast("array<array<int>>"), append_path)
    return (
        messages.groupBy("conv_id")
        .agg(thread.alias("thread"), thread["message"].alias("keys"))
        .select("conv_id", "thread", sort_array(paths).alias("paths"))
        .select(
            "conv_id", "thread", posexplode_outer("paths").alias("position", "path")
        )
        .select(
            "conv_id",
            get_path_message(-1)["message"].alias("message"),
            col("position").cast("long"),
            (size("path") - 1).cast("long").alias("depth"),
            get_path_message(-2)["message"].alias("reply_to"),
            get_path_message(-1)["source"].isNotNull().alias("is_linked"),
        )
    )


def _order_long_threads(messages: DataFrame) -> DataFrame:
    numbered = materialize(
        with_running_total(messages, ["message"], lit(1), by=["conv_id"]).select(
            *messages.columns, (col("running_total") - 1).alias("number")
        )
    )
    sources = numbered.selectExpr("conv_id", "message AS source", "number AS quoted")
    predecessors = numbered.selectExpr(
        "conv_id", "message AS previous", "number + 1 AS number"
    )
    trees = materialize(
        numbered.join(sources, ["conv_id", "source"], "left")
        .join(predecessors, ["conv_id", "number"], "left")
        .selectExpr(
            "conv_id",
            "message",
            "number",
            "coalesce(quoted, nullif(number - 1, -1)) AS parent",
            "coalesce(source, previous) AS reply_to",
            "source IS NOT NULL AS is_linked",
        )
    )
    return trees.join(depth_first_positions(trees), ["conv_id", "number"]).drop(
        "number", "parent"
    )


def _build_euler_tour(trees: DataFrame) -> DataFrame:
    """Emit two visits per message: entering it, and returning to its parent (if it has one)."""

    def visit_key(number_col: str, n_done_expr: str) -> Column:
        key = struct(
            col(number_col).alias("number"),
            expr(n_done_expr).cast("long").alias("n_done"),
        )
        return when(col(number_col).isNotNull(), key)

    def build_edge(
        target: Column, source: Column, position_delta: int, depth_delta: int
    ) -> Column:
        return struct(
            target.alias("stop"),
            source.alias("earlier"),
            lit(position_delta).cast("long").alias("arrivals"),
            lit(depth_delta).cast("long").alias("descent"),
        )

    reply_counts = trees.groupBy("conv_id", col("parent").alias("number")).count()
    down_edge = build_edge(
        visit_key("number", "0"), visit_key("parent", "running_total - 1"), 1, 1
    )
    up_edge = build_edge(
        visit_key("parent", "running_total"),
        visit_key("number", "coalesce(count, 0)"),
        0,
        -1,
    )
    return (
        with_running_total(trees, ["number"], lit(1), by=["conv_id", "parent"])
        .join(reply_counts, ["conv_id", "number"], "left")
        .select("conv_id", inline(array(down_edge, up_edge)))
        .filter(col("stop").isNotNull())
    )


def _jump_pointers(tour: DataFrame) -> DataFrame:
    has_predecessor = col("earlier").isNotNull()
    predecessors = tour.select(
        "conv_id", col("stop").alias("earlier"), struct("*").alias("there")
    )
    updated = (
        tour.filter(has_predecessor)
        .join(predecessors, ["conv_id", "earlier"])
        .select(
            "conv_id",
            "stop",
            "there.earlier",
            expr("arrivals + there.arrivals").alias("arrivals"),
            expr("descent + there.descent").alias("descent"),
        )
    )
    return tour.filter(~has_predecessor).unionByName(updated)
