"""Feed ingestion: write posts to an archive and all other messages to a quarantine.

Both are partitions of a single file sink, so the feed is read and parsed once and each micro-batch
is committed to both atomically.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    isnull,
    length,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from waypost.functions.geo import BoundingBox
from waypost.functions.temporal import from_epoch_millis, utc_date
from waypost.operators.profiling import range_aggregates
from waypost.operators.selection import filter_equals
from waypost.plans.documents import presence_aggregates
from waypost.sources.schemas import FEED_SCHEMA, build_post_schema
from waypost.sources.scratch import new_scratch_path
from waypost.sources.tables import BATCH_BYTES, get_table_path
from waypost.streaming import running
from waypost.streaming.feed import (
    QUARANTINE_REASONS,
    REGIONS,
    FeedFormat,
    filter_by_geofence,
    parse_messages,
    read_post_stream,
    split_bad_records,
)

_ARCHIVE, _QUARANTINE = "archive", "quarantine"
_STORED_SCHEMA = (
    f"{FEED_SCHEMA}, post_id bigint, reason string, output string, post_date date"
)


def start_archive_stream(
    messages: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Start a query that appends raw payloads to the date-partitioned archive or the quarantine."""
    reason_counts = [
        count_if(col("reason") == reason).alias(reason) for reason in QUARANTINE_REASONS
    ]
    output_df = messages.select(
        "seq_no",
        "received_at",
        "payload",
        col("post.id").alias("post_id"),
        "reason",
        when(isnull("reason"), _ARCHIVE).otherwise(_QUARANTINE).alias("output"),
        utc_date(from_epoch_millis("post.timestamp_ms")).alias("post_date"),
    ).observe("messages", count("post_id").alias("archived"), *reason_counts)
    writer = output_df.writeStream.format("parquet").partitionBy("output", "post_date")
    return running.start(writer.option("path", f"{folder}/messages"), folder, every)


def capture_feed(
    spark: SparkSession,
    source_path: str,
    region: BoundingBox | None,
    folder: str,
    *,
    file_format: FeedFormat = "parquet",
    bytes_per_batch: int = BATCH_BYTES,
    every: str | None = None,
) -> None:
    """Archive posts from a directory of feed files, filtered to `region` unless it is None.

    Invalid messages are quarantined and their counts logged; they never fail the query. Source
    failures do, and are logged and raised.
    """
    feed = read_post_stream(spark, source_path, file_format, bytes_per_batch)
    location_fields = ("coordinates", "place") if region else ()
    messages = parse_messages(feed, build_post_schema("timestamp_ms", *location_fields))
    if region:
        messages = filter_by_geofence(messages, region)
    running.await_query(start_archive_stream(messages, folder, every))


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Read the archived posts from committed batches, including the full JSON payload."""
    return _read_output(spark, folder, _ARCHIVE).select(
        "seq_no", "post_id", "post_date", "payload"
    )


def read_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Read the quarantined messages with their rejection reasons."""
    return _read_output(spark, folder, _QUARANTINE).select(
        "seq_no", "reason", "payload"
    )


def summarize_archive_by_day(archive: DataFrame) -> DataFrame:
    """Count archived messages, distinct posts and payload characters per day."""
    return archive.groupBy("post_date").agg(
        count("*").alias("n_messages"),
        count_distinct("post_id").alias("n_posts"),
        F.sum(length("payload")).alias("n_chars"),
    )


def summarize_archive_by_language(archive: DataFrame) -> DataFrame:
    """Compute summary statistics for archived posts and their authors per language."""
    # Parse ``geo`` as a string so that it counts as present regardless of its structure.
    schema = build_post_schema("lang", "user", "possibly_sensitive").add(
        "geo", "string"
    )
    posts, _ = split_bad_records(parse_messages(archive, schema))
    return posts.groupBy("lang").agg(
        count("*").alias("n_posts"),
        count_distinct("user.id").alias("n_authors"),
        *presence_aggregates(),
        *range_aggregates("user.followers_count", "followers"),
    )


def feed_capture(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    bytes_per_batch: int = BATCH_BYTES,
) -> DataFrame:
    """Ingest the posts in the ``peninsula`` region and return the resulting archive."""
    feed_path = get_table_path(data_dir, "post_feed")
    folder = output_dir or new_scratch_path(spark, "capture")
    capture_feed(
        spark, feed_path, REGIONS["peninsula"], folder, bytes_per_batch=bytes_per_batch
    )
    return read_archive(spark, folder)


def feed_capture_report(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    bytes_per_batch: int = BATCH_BYTES,
) -> DataFrame:
    """Run `feed_capture` and return per-language summary statistics for its archive."""
    archive = feed_capture(
        spark, data_dir, output_dir=output_dir, bytes_per_batch=bytes_per_batch
    )
    return summarize_archive_by_language(archive)


def feed_quarantine(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    bytes_per_batch: int = BATCH_BYTES,
) -> DataFrame:
    """Ingest the whole feed and return the quarantined messages with their rejection reasons."""
    feed_path = get_table_path(data_dir, "post_feed")
    folder = output_dir or new_scratch_path(spark, "capture")
    capture_feed(spark, feed_path, None, folder, bytes_per_batch=bytes_per_batch)
    return read_quarantine(spark, folder)


def _read_output(spark: SparkSession, folder: str, output: str) -> DataFrame:
    # Read from the sink's root: only then does Spark use its metadata log to skip uncommitted batches.
    sink_df = spark.read.schema(_STORED_SCHEMA).parquet(f"{folder}/messages")
    return filter_equals(sink_df, output=output)
