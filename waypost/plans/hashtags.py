"""Hashtag usage in the post export, aggregated by language, day, area and hour."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, explode, floor, lit, lower, substr

from waypost.functions.temporal import DateLike, floor_time
from waypost.functions.text import find_hashtags
from waypost.operators.ranking import top_k
from waypost.operators.selection import (
    filter_date_range,
    filter_language,
    filter_supported_languages,
    filter_not_null,
)
from waypost.operators.terms import count_occurrences, hashtag_terms, tokenize_with
from waypost.plans.export import (
    clean_posts,
    filter_valid_coordinates,
    filter_within_map,
)
from waypost.sources.languages import ALL_LANGUAGES
from waypost.sources.scratch import materialize
from waypost.sources.tables import read_table

SHORTEST_LIST = 10
DEFAULT_LIST = 25
LONGEST_LIST = 100


def rank_hashtags(
    posts: DataFrame,
    stop_words: DataFrame,
    language: str = ALL_LANGUAGES,
    day: DateLike | None = None,
    k: int = DEFAULT_LIST,
) -> DataFrame:
    """Rank hashtag terms in cleaned posts per language and day, optionally filtering on either."""
    if not SHORTEST_LIST <= k <= LONGEST_LIST:
        raise ValueError(
            f"the list length must be from {SHORTEST_LIST} to {LONGEST_LIST}, not {k}"
        )
    supported_df = filter_supported_languages(posts, "lang")
    filtered_df = filter_date_range(
        filter_language(supported_df, "lang", language), "post_date", day, day
    )
    counts = count_occurrences(
        hashtag_terms(filtered_df, "hashtags", "lang", stop_words, ["post_date"])
    )
    return top_k(counts, "term", "n_uses", k, ["lang", "post_date"], "term_rank")


def top_hashtags(
    spark: SparkSession,
    data_dir: str,
    *,
    language: str = ALL_LANGUAGES,
    day: DateLike | None = None,
    k: int = DEFAULT_LIST,
) -> DataFrame:
    """Return the top ``k`` hashtag terms per supported language and day."""
    posts = clean_posts(read_table(spark, data_dir, "post_export"))
    return rank_hashtags(
        posts, read_table(spark, data_dir, "stop_words"), language, day, k
    )


def post_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each exported post's hashtags verbatim, numbered in order of appearance."""
    export_df = read_table(spark, data_dir, "post_export")
    tags = tokenize_with(export_df, "post_id", "post_text", find_hashtags)
    return tags.toDF("post_id", "tag_no", "hashtag")


def top_hashtags_by_area(
    spark: SparkSession, data_dir: str, *, k: int = 10
) -> DataFrame:
    """Return the top ``k`` hashtags in each one-degree grid cell of the map."""
    counts = _count_tags(
        filter_within_map(
            filter_valid_coordinates(read_table(spark, data_dir, "post_export"))
        ),
        cell_lon=floor("longitude").cast("int"),
        cell_lat=floor("latitude").cast("int"),
    )
    return top_k(counts, "tag", "n_uses", k, ["cell_lon", "cell_lat"], "tag_rank")


def hashtag_timeline(spark: SparkSession, data_dir: str, *, k: int = 10) -> DataFrame:
    """Return hourly counts for the overall top ``k`` hashtags."""
    posts = clean_posts(read_table(spark, data_dir, "post_export"))
    counts = _count_tags(posts, hour_start=floor_time("posted_at", "hour"))
    hourly_counts = filter_not_null(materialize(counts), "hour_start")
    totals = hourly_counts.groupBy("tag").agg(F.sum("n_uses").alias("total"))
    top_tags = top_k(totals, "tag", "total", k, rank="tag_rank")
    return hourly_counts.join(top_tags, "tag").select(
        "tag", "tag_rank", "hour_start", "n_uses"
    )


def _count_tags(posts: DataFrame, **group_exprs: Column) -> DataFrame:
    """Count occurrences of each ``tag`` (the lowercased hashtag without its ``#``) per group."""
    return (
        posts.select("*", explode(find_hashtags("post_text")).alias("hashtag"))
        .withColumns({**group_exprs, "tag": lower(substr("hashtag", lit(2)))})
        .groupBy(*group_exprs, "tag")
        .agg(count("*").alias("n_uses"))
    )
