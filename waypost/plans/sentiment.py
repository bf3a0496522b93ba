"""Sentiment analysis of the post documents written in the lexicon's language."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    avg,
    col,
    count,
    count_if,
    explode,
    isnotnull,
    isnull,
    lower,
    size,
    transform,
)

from waypost.functions.numeric import weighted_mean
from waypost.functions.temporal import from_epoch_millis, utc_date
from waypost.operators import sentiment
from waypost.operators.curves import density_1d
from waypost.operators.profiling import quartile_summary
from waypost.operators.ranking import rank_by_frequency
from waypost.operators.selection import drop_nulls, filter_equals
from waypost.operators.tallies import (
    with_cumulative_counts,
    count_where,
    quantile,
    count_by_value,
)
from waypost.sources.scratch import materialize, new_scratch_path
from waypost.sources.tables import read_table
from waypost.sources.versions import publish_table

LEXICON_LANGUAGE = "en"
SCORE_COLUMNS = ("post_id", "n_terms", "positivity", "negativity", "sentiment")


def score_posts(posts: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Filter to English posts and add their sentiment scores."""
    english_posts = filter_equals(posts, lang=LEXICON_LANGUAGE)
    return sentiment.sentiment_scores(english_posts, "post_text", lexicon)


def opinions(scores: DataFrame) -> DataFrame:
    """Filter to scored posts with non-zero sentiment."""
    return scores.filter("sentiment != 0")


def estimate_score_densities(scores: DataFrame) -> DataFrame:
    """Estimate the density of each sentiment measure."""
    unpivoted_df = scores.unpivot([], sentiment.MEASURES, "measure", "score")
    return density_1d(unpivoted_df, "score", by=["measure"]).drop("n_values")


def rank_lexicon_words(
    posts: DataFrame, lexicon: DataFrame, category: str = "joy"
) -> DataFrame:
    """Count and rank the words of one lexicon category in the English posts."""
    english_posts = filter_equals(posts, lang=LEXICON_LANGUAGE)
    counts = sentiment.lexicon_word_counts(
        english_posts, "post_text", lexicon, category
    )
    ranked_df = rank_by_frequency(counts, "word", "n_uses")
    return ranked_df.selectExpr("word", "n_uses", "int(rank) AS word_rank")


def summarize_scores(scores: DataFrame) -> DataFrame:
    """Compute the counts, quartiles and mean of each sentiment measure, including neutral posts."""
    count_aggs = [
        count_where(isnull("value")).alias("n_unscored"),
        count_where(col("value") != 0).alias("n_nonzero"),
    ]
    return quartile_summary(scores, sentiment.MEASURES, extra=count_aggs).selectExpr(
        "column_name AS measure",
        "n_values AS n_scored",
        "n_unscored",
        "n_nonzero",
        "min_value",
        "q1",
        "median_value",
        "mean_value",
        "q3",
        "max_value",
    )


def sentiment_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each English post's positivity, negativity and net sentiment."""
    return _load_scored_posts(spark, data_dir).select(*SCORE_COLUMNS)


def sentiment_report(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Summarize the scores of English posts and publish the non-neutral posts as a table."""
    scores = materialize(sentiment_scores(spark, data_dir))
    publish_table(opinions(scores), output_dir or new_scratch_path(spark, "opinions"))
    return summarize_scores(scores)


def sentiment_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the density curve of each sentiment measure across English posts."""
    return estimate_score_densities(_load_scored_posts(spark, data_dir))


def sentiment_by_place(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and exact median sentiment of English posts per place and day."""
    group_exprs = {
        "country_code": col("place.country_code"),
        "place_name": col("place.name"),
        "post_date": utc_date(from_epoch_millis("timestamp_ms")),
    }
    group_cols = list(group_exprs)
    posts = drop_nulls(
        _load_scored_posts(spark, data_dir).withColumns(group_exprs), group_cols[1:]
    )
    return (
        with_cumulative_counts(
            count_by_value(posts, "sentiment", group_cols), group_cols
        )
        .groupBy(*group_cols)
        .agg(
            F.sum("n").alias("n_posts"),
            count_where(isnotnull("value")).alias("n_scored"),
            weighted_mean("value", "n").alias("mean_sentiment"),
            quantile(0.5).alias("median_sentiment"),
        )
    )


def hashtag_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count positive and negative English posts and average their sentiment per hashtag entity."""
    tags = transform(array_compact("entities.hashtags.text"), lambda tag: lower(tag))
    return (
        _load_scored_posts(spark, data_dir)
        .filter(size("entities.hashtags.text") > 0)
        .select("sentiment", explode(array_distinct(tags)).alias("tag"))
        .groupBy("tag")
        .agg(
            count("*").alias("n_posts"),
            count_if(col("sentiment") > 0).alias("n_positive"),
            count_if(col("sentiment") < 0).alias("n_negative"),
            avg("sentiment").alias("mean_sentiment"),
        )
    )


def joy_word_counts(
    spark: SparkSession, data_dir: str, *, category: str = "joy"
) -> DataFrame:
    """Return ranked word counts for one lexicon category across English posts."""
    posts, lexicon = (
        read_table(spark, data_dir, name) for name in ("post_docs", "lexicon")
    )
    return rank_lexicon_words(posts, lexicon, category)


def _load_scored_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    posts, lexicon = (
        read_table(spark, data_dir, name) for name in ("post_docs", "lexicon")
    )
    return score_posts(posts, lexicon)
