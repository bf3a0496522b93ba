"""Live views of the feed: location, volume, hashtags, sentiment, current posts and arrival lag.

Duplicate deliveries and late posts are all counted. Each ``*_view`` function defines a view that
can be started on any feed and read while it runs.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    isnotnull,
    isnull,
    lit,
    struct,
    try_divide,
    unix_millis,
    when,
)

from waypost.functions.columns import evaluate_once
from waypost.functions.geo import BoundingBox, get_coordinate
from waypost.functions.temporal import floor_time, from_epoch_millis, utc_date
from waypost.operators.density import bin_on_box, density_on_box
from waypost.operators.grids import density_raster, make_axes
from waypost.operators.ranking import top_k
from waypost.operators.selection import filter_equals, filter_not_null
from waypost.operators.sentiment import sentiment_scores
from waypost.operators.terms import extract_hashtags, hashtag_terms
from waypost.plans.export import MAP_BOX
from waypost.plans.maps import NODE_COLUMNS
from waypost.plans.sentiment import LEXICON_LANGUAGE
from waypost.sources.schemas import build_post_schema
from waypost.sources.scratch import new_scratch_path
from waypost.sources.tables import BATCH_BYTES, read_table, get_table_path
from waypost.streaming import running
from waypost.streaming.feed import (
    REGIONS,
    extract_posts,
    footprint,
    parse_messages,
    read_post_stream,
)
from waypost.streaming.views import LiveView, MergedView, SnapshotView

LATENESS_THRESHOLD_MS = 60_000


def region_counts_view(regions: Mapping[str, BoundingBox] = REGIONS) -> SnapshotView:
    """Count posts per region and match type (``point`` or ``place``)."""

    def aggregate(feed: DataFrame) -> DataFrame:
        matches = [
            when(bbox.touches("footprint"), name) for name, bbox in regions.items()
        ]
        return (
            extract_posts(feed, "coordinates", "place")
            .select(evaluate_once(footprint()).alias("footprint"))
            .withColumn("region_name", explode(array(*matches)))
            .filter(isnotnull("region_name"))
            .groupBy("region_name", col("footprint.kind").alias("matched_by"))
            .agg(count("*").alias("n_posts"))
        )

    return SnapshotView(aggregate)


def heatmap_view(
    bbox: BoundingBox = MAP_BOX, bandwidth: float = 0.3, grid_size: int = 100
) -> SnapshotView:
    """Estimate the density of posts with exact coordinates. Only grid weights are kept in state."""
    axes = make_axes(bandwidth, grid_size)

    def aggregate(feed: DataFrame) -> DataFrame:
        lon, lat = (
            get_coordinate("coordinates.coordinates", index) for index in (0, 1)
        )
        points = extract_posts(feed, "coordinates").select(
            lon.alias("lon"), lat.alias("lat")
        )
        return bin_on_box(points, "lon", "lat", bbox, axes)

    def finalize(cells: DataFrame) -> DataFrame:
        return density_raster(density_on_box(cells, bbox, axes)).select(*NODE_COLUMNS)

    return SnapshotView(aggregate, finalize)


def minute_counts_view() -> MergedView:
    """Count posts per event-time minute and language."""

    def prepare_updates(feed: DataFrame) -> DataFrame:
        minute = floor_time("posted_at", "minute").alias("post_minute")
        return _extract_timestamped_posts(feed, "lang").select(
            minute, "lang", lit(1).alias("n_posts")
        )

    return MergedView(prepare_updates, ["post_minute", "lang"], {"n_posts": F.sum})


def top_hashtags_view(stop_words: DataFrame, k: int = 10) -> MergedView:
    """Rank hashtag terms per language and day. All are counted, as any may reach the top k."""

    def prepare_updates(feed: DataFrame) -> DataFrame:
        posts = filter_not_null(
            _extract_timestamped_posts(feed, "lang", "text"), "lang"
        )
        dated_posts = extract_hashtags(posts, "text").withColumn(
            "post_date", utc_date("posted_at")
        )
        terms = hashtag_terms(
            dated_posts, "hashtags", "lang", stop_words, ["post_date"]
        )
        return terms.withColumn("n_uses", lit(1))

    def finalize(counts: DataFrame) -> DataFrame:
        return top_k(counts, "term", "n_uses", k, ["lang", "post_date"], "term_rank")

    return MergedView(
        prepare_updates, ["lang", "post_date", "term"], {"n_uses": F.sum}, finalize
    )


def hourly_sentiment_view(lexicon: DataFrame) -> MergedView:
    """Average the sentiment of English posts per event-time hour."""

    def prepare_updates(feed: DataFrame) -> DataFrame:
        posts = filter_equals(
            _extract_timestamped_posts(feed, "lang", "text"), lang=LEXICON_LANGUAGE
        )
        return sentiment_scores(posts, "text", lexicon).select(
            floor_time("posted_at", "hour").alias("hour_start"),
            lit(1).alias("n_posts"),
            isnotnull("sentiment").cast("int").alias("n_scored"),
            "sentiment",
        )

    def finalize(sums: DataFrame) -> DataFrame:
        mean = try_divide("sentiment", "n_scored")
        return sums.withColumn("mean_sentiment", mean).drop("sentiment")

    merge_rules = dict.fromkeys(["n_posts", "n_scored", "sentiment"], F.sum)
    return MergedView(prepare_updates, ["hour_start"], merge_rules, finalize)


def current_posts_view() -> MergedView:
    """Deduplicate posts by ID, keeping the latest delivery and the delivery count."""

    def prepare_updates(feed: DataFrame) -> DataFrame:
        # Structs compare field by field, so max picks the latest delivery, breaking ties by seq_no.
        delivery = struct(
            "received_at", "seq_no", "text", "lang", "user.followers_count"
        )
        return extract_posts(feed, "text", "lang", "user").select(
            col("id").alias("post_id"),
            lit(1).alias("n_deliveries"),
            delivery.alias("latest"),
        )

    def finalize(posts: DataFrame) -> DataFrame:
        return posts.selectExpr(
            "post_id",
            "latest.seq_no",
            "n_deliveries",
            "latest.text AS post_text",
            "latest.lang",
            "latest.followers_count",
        )

    return MergedView(
        prepare_updates, ["post_id"], {"n_deliveries": F.sum, "latest": F.max}, finalize
    )


def arrival_lag_view(late_after_ms: int = LATENESS_THRESHOLD_MS) -> MergedView:
    """Count messages, posts and late posts per arrival hour, and track the maximum lag."""

    def prepare_updates(feed: DataFrame) -> DataFrame:
        lag_ms = unix_millis("received_at") - unix_millis(
            from_epoch_millis("post.timestamp_ms")
        )
        return parse_messages(feed, build_post_schema("timestamp_ms")).select(
            floor_time("received_at", "hour").alias("hour_start"),
            lit(1).alias("n_messages"),
            isnull("reason").cast("int").alias("n_posts"),
            when(lag_ms > late_after_ms, 1).otherwise(0).alias("n_late"),
            lag_ms.alias("max_lag_ms"),
        )

    merge_rules = {
        "n_messages": F.sum,
        "n_posts": F.sum,
        "n_late": F.sum,
        "max_lag_ms": F.max,
    }
    return MergedView(prepare_updates, ["hour_start"], merge_rules)


def feed_region_counts(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    bytes_per_batch: int = BATCH_BYTES,
) -> DataFrame:
    """Return post counts per capture region and match type (point or place)."""
    return _refresh_and_read_view(
        region_counts_view(), spark, data_dir, output_dir, bytes_per_batch
    )


def stream_heatmap(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    bytes_per_batch: int = BATCH_BYTES,
) -> DataFrame:
    """Return the density heatmap of the feed's posts that have exact coordinates."""
    return _refresh_and_read_view(
        heatmap_view(), spark, data_dir, output_dir, bytes_per_batch
    )


def stream_minute_counts(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    bytes_per_batch: int = BATCH_BYTES,
) -> DataFrame:
    """Return post counts per minute and language for the live timeline."""
    return _refresh_and_read_view(
        minute_counts_view(), spark, data_dir, output_dir, bytes_per_batch
    )


def stream_top_hashtags(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    bytes_per_batch: int = BATCH_BYTES,
) -> DataFrame:
    """Return the most frequent hashtag terms per language and day for the live bar chart."""
    view = top_hashtags_view(read_table(spark, data_dir, "stop_words"))
    return _refresh_and_read_view(view, spark, data_dir, output_dir, bytes_per_batch)


def stream_sentiment_hourly(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    bytes_per_batch: int = BATCH_BYTES,
) -> DataFrame:
    """Return the hourly mean sentiment of the feed's English posts."""
    view = hourly_sentiment_view(read_table(spark, data_dir, "lexicon"))
    return _refresh_and_read_view(view, spark, data_dir, output_dir, bytes_per_batch)


def stream_post_upsert(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    bytes_per_batch: int = BATCH_BYTES,
) -> DataFrame:
    """Return the latest record for each post, deduplicating redeliveries."""
    return _refresh_and_read_view(
        current_posts_view(), spark, data_dir, output_dir, bytes_per_batch
    )


def stream_arrival_lag(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    bytes_per_batch: int = BATCH_BYTES,
) -> DataFrame:
    """Return message, post and late-post counts and the maximum lag per arrival hour."""
    return _refresh_and_read_view(
        arrival_lag_view(), spark, data_dir, output_dir, bytes_per_batch
    )


def _extract_timestamped_posts(feed: DataFrame, *fields: str) -> DataFrame:
    posted_at = evaluate_once(from_epoch_millis("timestamp_ms"))
    posts = extract_posts(feed, "timestamp_ms", *fields).withColumn(
        "posted_at", posted_at
    )
    return filter_not_null(posts, "posted_at")


def _refresh_and_read_view(
    view: LiveView,
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    bytes_per_batch: int,
) -> DataFrame:
    output_dir = output_dir or new_scratch_path(spark, "live-view")
    feed = read_post_stream(
        spark, get_table_path(data_dir, "post_feed"), "parquet", bytes_per_batch
    )
    running.await_query(view.start(feed, output_dir))
    return view.read(spark, output_dir)
