"""Post counts per minute and hour, either fully recomputed or updated incrementally."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from waypost.functions.temporal import DateLike, floor_time, from_epoch_millis
from waypost.operators.selection import append_rows, filter_date_range
from waypost.operators.series import counts_per_minute
from waypost.plans.export import clean_posts, with_post_time
from waypost.sources.merged_table import MergedTable
from waypost.sources.tables import read_table

# Default date range of the dashboard.
FIRST_DAY, LAST_DAY = "2016-04-14", "2016-04-22"


def build_timeline(
    posts: DataFrame,
    start: DateLike | None = FIRST_DAY,
    end: DateLike | None = LAST_DAY,
) -> DataFrame:
    """Count cleaned posts per minute between two dates, inclusive."""
    filtered_df = filter_date_range(posts, "post_date", start, end)
    return counts_per_minute(filtered_df, "posted_at", ["post_date"])


def refresh_timeline(export_df: DataFrame, batch_id: str, timeline_dir: str) -> bool:
    """Upsert one batch of raw export rows into the stored counts per minute and language.

    Late-arriving posts are counted by event time, and earlier batches are not reprocessed.
    Idempotent: returns False and changes nothing if ``batch_id`` has already been merged.
    """
    counts = counts_per_minute(clean_posts(export_df), "posted_at", ["lang"])
    return _get_counts_table(export_df.sparkSession, timeline_dir).upsert(
        counts, batch_id
    )


def read_timeline(spark: SparkSession, timeline_dir: str) -> DataFrame:
    """Read the counts maintained by `refresh_timeline`."""
    return _get_counts_table(spark, timeline_dir).read()


def post_timeline(
    spark: SparkSession,
    data_dir: str,
    *,
    start: DateLike | None = FIRST_DAY,
    end: DateLike | None = LAST_DAY,
) -> DataFrame:
    """Count geotagged posts per minute between two dates."""
    return build_timeline(
        clean_posts(read_table(spark, data_dir, "post_export")), start, end
    )


def posts_combined_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all exported posts and post documents by source, hour and language, unfiltered."""
    docs_df = read_table(spark, data_dir, "post_docs")
    sources = {
        "export": with_post_time(read_table(spark, data_dir, "post_export")),
        "docs": docs_df.withColumn("posted_at", from_epoch_millis("timestamp_ms")),
    }
    source_dfs = [
        posts.select(lit(name).alias("source"), "posted_at", "lang")
        for name, posts in sources.items()
    ]
    return (
        append_rows(*source_dfs)
        .groupBy("source", floor_time("posted_at", "hour").alias("hour_start"), "lang")
        .agg(count("*").alias("n_posts"))
    )


def _get_counts_table(spark: SparkSession, timeline_dir: str) -> MergedTable:
    return MergedTable(spark, timeline_dir, ["post_minute", "lang"], {"n_posts": F.sum})
