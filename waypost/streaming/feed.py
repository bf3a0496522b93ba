"""Read and parse the live feed, separate posts from bad records, and apply a geofence.

A feed is any DataFrame with ``seq_no``, ``received_at`` and ``payload`` columns. All
transformations are stateless, so they work on both streaming and batch DataFrames.
"""

from typing import Literal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, isnull, when
from pyspark.sql.types import StructType

from waypost.functions.columns import evaluate_once
from waypost.functions.geo import BoundingBox, post_footprint
from waypost.functions.text import is_blank
from waypost.sources.json_documents import parse_objects
from waypost.sources.schemas import FEED_SCHEMA, build_post_schema
from waypost.sources.tables import BATCH_BYTES, read_parquet_stream

FeedFormat = Literal["parquet", "text"]

# The capture regions: a town, the metropolitan area around it, and the Iberian peninsula.
REGIONS = {
    "town": BoundingBox(-3.406054, 40.462477, -3.335267, 40.521660),
    "metro": BoundingBox(-4.6506, 39.8591, -2.9432, 41.2262),
    "peninsula": BoundingBox(-11.949371, 35.650688, 4.354341, 44.144845),
}
# Why a message is quarantined: it is empty, a non-post JSON object, or not exactly one JSON object.
QUARANTINE_REASONS = ("blank", "notice", "broken")


def read_post_stream(
    spark: SparkSession,
    path: str,
    file_format: FeedFormat = "parquet",
    bytes_per_batch: int = BATCH_BYTES,
) -> DataFrame:
    """Read the files arriving in a directory as a streaming feed.

    Parquet files contain the three feed columns. Text files contain one message per line; their
    ``seq_no`` is null and their ``received_at`` is the file modification time.
    """
    if file_format == "parquet":
        return read_parquet_stream(spark, path, FEED_SCHEMA, bytes_per_batch)
    if file_format != "text":
        raise ValueError(f"the format must be 'parquet' or 'text', not {file_format!r}")
    lines = spark.readStream.option("maxBytesPerTrigger", bytes_per_batch).text(path)
    return lines.selectExpr(
        "bigint(NULL) AS seq_no",
        "_metadata.file_modification_time AS received_at",
        "value AS payload",
    )


def parse_messages(feed: DataFrame, schema: StructType) -> DataFrame:
    """Parse each payload, adding a ``post`` struct for posts and a quarantine ``reason`` otherwise.

    A post is a payload that is exactly one JSON object with an integer ``id``.
    """
    document = col("_document")
    is_post = document["id"].isNotNull()
    reason = (
        when(is_post, None)
        .when(document.isNotNull(), "notice")
        .when(isnull("payload") | is_blank("payload"), "blank")
        .otherwise("broken")
    )
    return (
        parse_objects(feed, "payload", schema, "_document")
        .withColumns({"post": when(is_post, document), "reason": reason})
        .drop("_document")
    )


def split_bad_records(messages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split parsed messages into posts, with their fields flattened to columns, and bad records."""
    is_post = isnull("reason")
    posts = messages.filter(is_post).select("*", "post.*").drop("post", "reason")
    return posts, messages.filter(~is_post).drop("post")


def extract_posts(feed: DataFrame, *fields: str) -> DataFrame:
    """Return the posts in a feed, with ``id`` and the given JSON fields as columns."""
    posts, _ = split_bad_records(parse_messages(feed, build_post_schema(*fields)))
    return posts


def footprint(prefix: str = "") -> Column:
    """Return a post's geographic footprint, derived from ``coordinates`` and ``place``."""
    return post_footprint(
        f"{prefix}coordinates.coordinates", f"{prefix}place.bounding_box.coordinates"
    )


def filter_by_geofence(messages: DataFrame, bbox: BoundingBox) -> DataFrame:
    """Filter parsed messages to drop posts outside a bounding box. The boundary is inclusive.

    Posts with exact coordinates are matched on those alone; other posts match if their place
    intersects the box. Non-post messages pass through unchanged.
    """
    with_footprint = messages.withColumn(
        "_footprint", evaluate_once(footprint("post."))
    )
    return with_footprint.filter(isnotnull("reason") | bbox.touches("_footprint")).drop(
        "_footprint"
    )
