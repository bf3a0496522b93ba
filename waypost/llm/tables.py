"""Corpus table loading, and the id deduplication and broadcast helpers shared by all operators."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, max_by, struct, xxhash64

from waypost.sources.tables import read_table

BROADCAST_ROWS = 500_000


def read_corpus(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a table from `data_dir`, partitioned for expensive per-row processing."""
    return read_table(spark, data_dir, name, spread=True)


def deduplicate_by_id(
    rows: DataFrame, id_col: str = "doc_id", content_col: str = "text"
) -> DataFrame:
    """Drop rows with a null id and keep the row with the greatest `content_col` for each id.

    The duplicate check reads only the ids, so no content is shuffled if they are already unique.
    """
    non_null_df = rows.filter(col(id_col).isNotNull())
    if non_null_df.groupBy(id_col).count().filter("count > 1").count() == 0:
        return non_null_df
    ordering = struct(content_col, xxhash64(struct("*").cast("string")))
    max_row = max_by(struct("*"), ordering).alias("_row")
    return non_null_df.groupBy(id_col).agg(max_row).select("_row.*")


def broadcast_if_small(df: DataFrame, n_rows: int) -> DataFrame:
    """Add a broadcast hint if `n_rows` is at most `BROADCAST_ROWS`. Assumes narrow rows.

    Larger tables use a shuffle join, where adaptive query execution handles skewed keys.
    """
    return broadcast(df) if n_rows <= BROADCAST_ROWS else df


def exclude_stored_ids(docs: DataFrame, stored_ids: DataFrame) -> DataFrame:
    """Drop documents whose ``doc_id`` is in a materialized table, preserving column order."""
    excluded_ids_df = broadcast_if_small(
        stored_ids.select("doc_id"), stored_ids.count()
    )
    return docs.join(excluded_ids_df, "doc_id", "left_anti").to(docs.schema)
