"""Load stored post documents and profile their timestamps, languages and authors."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from waypost.functions.geo import get_coordinate
from waypost.functions.temporal import from_epoch_millis
from waypost.functions.text import normalize_quotes
from waypost.operators.binning import histogram, time_histogram
from waypost.operators.curves import density_1d
from waypost.operators.groups import join_group_stats
from waypost.operators.profiling import range_aggregates
from waypost.operators.ranking import preview, rank_by_frequency
from waypost.operators.selection import filter_not_null, flatten_structs, rename_columns
from waypost.sources.json_documents import explode_objects, read_json_documents
from waypost.sources.schemas import build_post_schema
from waypost.sources.tables import read_table

FOLLOWERS_COLUMN = "author.followers_count"
DEFAULT_BINS = 30


def load_post_documents(spark: SparkSession, path: str) -> DataFrame:
    """Load a directory of captured JSON posts (``*.txt``) into a flattened DataFrame.

    Nested fields get names like ``user_id``; arrays are not exploded. Curly double quotes in the
    text become straight quotes, and ``posted_at``, ``geo_lat`` and ``geo_lon`` are added.
    """
    flattened_df = flatten_structs(
        filter_not_null(read_json_documents(spark, path), "id")
    )
    return rename_columns(
        flattened_df, {"id": "post_id", "text": "post_text"}
    ).withColumns(
        {
            "post_text": normalize_quotes("post_text"),
            "posted_at": from_epoch_millis("timestamp_ms"),
            "geo_lat": get_coordinate("geo_coordinates", 0),
            "geo_lon": get_coordinate("geo_coordinates", 1),
        }
    )


def read_posts(spark: SparkSession, path: str, fields: Sequence[str]) -> DataFrame:
    """Read `fields` from JSON posts, using the ``post_docs`` column names. Requires ``text``."""
    posts = filter_not_null(
        read_json_documents(spark, path, build_post_schema(*fields)), "id"
    )
    column_mapping = {"id": "post_id", "text": "post_text", "user": "author"}
    return rename_columns(
        posts.withColumn("text", normalize_quotes("text")), column_mapping
    )


def presence_aggregates() -> list[Column]:
    """Return aggregates that count the non-null ``geo`` and ``possibly_sensitive`` values."""
    return [
        count("geo").alias("n_geo"),
        count("possibly_sensitive").alias("n_sensitive_set"),
    ]


def summarize_posts(posts: DataFrame) -> DataFrame:
    """Return a single-row summary of post counts, follower count range and time range."""
    posted_at = from_epoch_millis("timestamp_ms")
    return posts.agg(
        count("*").alias("n_posts"),
        *presence_aggregates(),
        count_if(col("lang") == "en").alias("n_english"),
        *range_aggregates(FOLLOWERS_COLUMN, "followers"),
        F.min(posted_at).alias("first_at"),
        F.max(posted_at).alias("last_at"),
    )


def rank_languages(posts: DataFrame) -> DataFrame:
    """Return the post count, share and rank of each language."""
    counts = posts.groupBy("lang").agg(count("*").alias("n_posts"))
    ranked_df = rank_by_frequency(counts, "lang", "n_posts")
    return join_group_stats(
        ranked_df, ranked_df.agg(F.sum("n_posts").alias("total"))
    ).selectExpr(
        "lang", "n_posts", "n_posts / total AS share", "int(rank) AS lang_rank"
    )


def bin_posts_by_friends(posts: DataFrame, bins: int = DEFAULT_BINS) -> DataFrame:
    """Count posts by how many accounts their author follows, in centred bins."""
    counts = histogram(posts, "author.friends_count", bins, "center")
    return counts.selectExpr("bin", "centre", "n AS n_posts")


def bin_posts_by_time(posts: DataFrame, bins: int = DEFAULT_BINS) -> DataFrame:
    """Count posts in equal-width bins over their time range."""
    counts = time_histogram(posts, from_epoch_millis("timestamp_ms"), bins)
    return counts.selectExpr("bin", "centre AS centre_ms", "n AS n_posts")


def estimate_follower_density(posts: DataFrame) -> DataFrame:
    """Estimate the density of the authors' follower counts."""
    return density_1d(posts, FOLLOWERS_COLUMN).drop("n_values")


def feed_joined_posts_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every post in the feed, including those concatenated into one message by a restart."""
    feed = read_table(spark, data_dir, "post_feed", spread=True)
    parsed_df = explode_objects(
        feed, "payload", build_post_schema("text", "lang"), "post"
    )
    return filter_not_null(parsed_df, "post.id").selectExpr(
        "seq_no",
        "object_no",
        "post.id AS post_id",
        "post.text AS post_text",
        "post.lang",
    )


def post_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize all stored posts in one row: counts, follower count range and time range."""
    return summarize_posts(_read_post_docs(spark, data_dir))


def post_preview(
    spark: SparkSession, data_dir: str, *, first: int = 15, position: int = 535
) -> DataFrame:
    """Return the first posts ordered by id, plus the post at row number `position`."""
    sort_cols = ["post_id", "post_text"]
    preview_df = preview(
        _read_post_docs(spark, data_dir).select(*sort_cols),
        sort_cols,
        max(first, position),
    )
    is_selected = (col("row_no") <= first) | (col("row_no") == position)
    return preview_df.filter(is_selected).select("row_no", *sort_cols)


def post_language_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the post count, share and rank of each language in the stored posts."""
    return rank_languages(_read_post_docs(spark, data_dir))


def geotagged_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored posts that have exact coordinates, with nested fields flattened."""
    return flatten_structs(
        filter_not_null(_read_post_docs(spark, data_dir), "geo")
    ).select(
        "post_id",
        from_epoch_millis("timestamp_ms").alias("posted_at"),
        "lang",
        "author_id",
        get_coordinate("geo_coordinates", 0).alias("latitude"),
        get_coordinate("geo_coordinates", 1).alias("longitude"),
        "place_name",
        "place_country_code",
    )


def sensitivity_marks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count posts with a non-null sensitivity flag per language, and how often it is true."""
    posts_with_flag = filter_not_null(
        _read_post_docs(spark, data_dir), "possibly_sensitive"
    )
    return posts_with_flag.groupBy("lang").agg(
        count("*").alias("n_marked"),
        count_if("possibly_sensitive").alias("n_sensitive"),
        (count_if("possibly_sensitive") / count("*")).alias("sensitive_share"),
    )


def friends_histogram(
    spark: SparkSession, data_dir: str, *, bins: int = DEFAULT_BINS
) -> DataFrame:
    """Count stored posts by how many accounts their author follows, in centred bins."""
    return bin_posts_by_friends(_read_post_docs(spark, data_dir), bins)


def post_time_histogram(
    spark: SparkSession, data_dir: str, *, bins: int = DEFAULT_BINS
) -> DataFrame:
    """Count stored posts in equal-width time bins, for the bar and polar charts."""
    return bin_posts_by_time(_read_post_docs(spark, data_dir), bins)


def follower_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the density of the authors' follower counts in the stored posts."""
    return estimate_follower_density(_read_post_docs(spark, data_dir))


def follower_density_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the density of follower counts per language from finely binned values."""
    densities = density_1d(
        _read_post_docs(spark, data_dir), FOLLOWERS_COLUMN, by=["lang"], binned=True
    )
    return densities.select("lang", "point_no", "x", "n_values", "bandwidth", "density")


def _read_post_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "post_docs")
