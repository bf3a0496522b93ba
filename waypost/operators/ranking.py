"""Ranking, top-k and previews. Ties in count are always broken by key in ascending order."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, desc, lit

from waypost.functions.columns import ColumnOrName
from waypost.operators.groups import with_running_total
from waypost.operators.selection import append_rows

_PARTIAL_TOP_K_SETTING = "spark.sql.optimizer.windowGroupLimitThreshold"
_MAX_SINGLE_TASK_ROWS = 10_000


def with_row_number(
    df: DataFrame, order: Sequence[ColumnOrName], output: str, by: Sequence[str] = ()
) -> DataFrame:
    """Add a 1-based row number within each group in the given order, using a distributed sort."""
    numbered_df = with_running_total(df, order, lit(1), by)
    return numbered_df.withColumnRenamed("running_total", output).drop("group_total")


def rank_by_frequency(
    counts: DataFrame,
    key: str,
    count_col: str,
    by: Sequence[str] = (),
    rank: str = "rank",
    n_rows: int | None = None,
) -> DataFrame:
    """Rank keys consecutively from 1 by descending count. A null key sorts last among ties.

    If `counts` is materialized and known to be small, pass `n_rows` to skip the distributed sort.
    """
    order = _frequency_sort_order(key, count_col)
    if n_rows is None or n_rows > _MAX_SINGLE_TASK_ROWS:
        return with_row_number(counts, order, rank, by)
    row_number = F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    return counts.coalesce(1).withColumn(rank, row_number.cast("bigint"))


def top_k(
    counts: DataFrame,
    key: str,
    count_col: str,
    k: int,
    by: Sequence[str] = (),
    rank: str = "rank",
) -> DataFrame:
    """Return the `k` most frequent keys of each group, ranked as in `rank_by_frequency`.

    Each task emits only its local top `k` per group, so large groups do not cause a large shuffle.
    """
    if k < 1:
        raise ValueError(f"k must be at least 1, not {k}")
    order = _frequency_sort_order(key, count_col)
    if k > int(counts.sparkSession.conf.get(_PARTIAL_TOP_K_SETTING)):
        ranked_df = rank_by_frequency(counts, key, count_col, by, rank)
    elif by:
        group_window = Window.partitionBy(*by).orderBy(*order)
        ranked_df = counts.withColumn(rank, F.row_number().over(group_window))
    else:
        ranked_df = _first_rows(counts, order, k, rank)
    return ranked_df.filter(col(rank) <= k).withColumn(rank, col(rank).cast("int"))


def filter_min_frequency(
    counts: DataFrame, count_col: str, min_count: int = 75
) -> DataFrame:
    """Keep the rows whose count is at least `min_count`."""
    return counts.filter(col(count_col) >= min_count)


def preview(
    df: DataFrame, order: Sequence[str], n: int = 15, offset: int = 0
) -> DataFrame:
    """Skip `offset` rows and return the next `n`, with their row number as ``row_no``."""
    return _first_rows(df, order, offset + n, "row_no").filter(col("row_no") > offset)


def head_and_tail(df: DataFrame, order: Sequence[str], n: int = 500) -> DataFrame:
    """Return the first and last `n` rows. A row that falls in both appears twice.

    ``which_end`` is ``head`` or ``tail``, and ``row_no`` ascends from 1 within each.
    """
    tail_df = df.orderBy(*(desc(name) for name in order)).limit(n)
    return append_rows(
        preview(df, order, n).withColumn("which_end", lit("head")),
        preview(tail_df, order, n).withColumn("which_end", lit("tail")),
    )


def _frequency_sort_order(key: str, count_col: str) -> list[Column]:
    return [desc(count_col), asc_nulls_last(key)]


def _first_rows(
    df: DataFrame, order: Sequence[ColumnOrName], n: int, output: str
) -> DataFrame:
    if n > _MAX_SINGLE_TASK_ROWS:
        return with_row_number(df, order, output).filter(col(output) <= n)
    row_number = F.row_number().over(Window.orderBy(*order))
    return df.orderBy(*order).limit(n).withColumn(output, row_number)
