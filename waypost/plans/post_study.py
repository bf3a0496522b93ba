"""End-to-end post analysis job that reads raw JSON files and writes ten materialized views."""

from pyspark.sql import DataFrame, SparkSession

from waypost.plans import documents, sentiment, vocabulary
from waypost.plans.stored_views import summarize_views, write_views
from waypost.sources.scratch import Workspace, materialize
from waypost.sources.versions import VersionedFolder

WORD_LISTS = ("stop_words", "stems", "lexicon")
# Maps each view to the measure column plotted in its chart.
VIEW_MEASURES = {
    "post_overview": "n_posts",
    "post_language_ranking": "n_posts",
    "friends_histogram": "n_posts",
    "post_time_histogram": "n_posts",
    "follower_density": "density",
    "sentiment_density": "density",
    "stem_word_cloud": "n_uses",
    "top_bigrams": "n_uses",
    "joy_word_counts": "n_uses",
    "sentiment_report": "mean_value",
}

_FIELDS = ("text", "timestamp_ms", "lang", "possibly_sensitive", "user", "geo")


def build_post_study(
    spark: SparkSession,
    posts_dir: str,
    stop_words: DataFrame,
    stems: DataFrame,
    lexicon: DataFrame,
    output_dir: str,
) -> DataFrame:
    """Write the views for a directory of JSON posts (``*.txt``) and return a summary of each.

    The files are parsed once, skipping records that are not posts. Non-neutral English posts are
    also written, as ``opinions``. All tables from the previous run are replaced atomically.
    """

    def write_tables(version_dir: str) -> None:
        posts = materialize(documents.read_posts(spark, posts_dir, _FIELDS))
        scores = materialize(
            sentiment.score_posts(posts, lexicon).select(*sentiment.SCORE_COLUMNS)
        )
        view_builders = {
            "follower_density": lambda: documents.estimate_follower_density(posts),
            "sentiment_density": lambda: sentiment.estimate_score_densities(scores),
            "top_bigrams": lambda: vocabulary.rank_bigrams(posts, stop_words),
            "stem_word_cloud": lambda: vocabulary.count_frequent_stems(
                posts, stems, stop_words
            ),
            "sentiment_report": lambda: sentiment.summarize_scores(scores),
            "joy_word_counts": lambda: sentiment.rank_lexicon_words(posts, lexicon),
            "post_language_ranking": lambda: documents.rank_languages(posts),
            "friends_histogram": lambda: documents.bin_posts_by_friends(posts),
            "post_time_histogram": lambda: documents.bin_posts_by_time(posts),
            "post_overview": lambda: documents.summarize_posts(posts),
            "opinions": lambda: sentiment.opinions(scores),
        }
        write_views(spark, view_builders, version_dir)

    with Workspace():
        VersionedFolder(spark, output_dir).publish(write_tables)
    return summarize_views(spark, output_dir, VIEW_MEASURES)
