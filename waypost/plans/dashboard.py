"""End-to-end dashboard pipeline, from the raw export to three materialized views."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col, explode, lit, when

from waypost.functions.temporal import DateLike
from waypost.operators.profiling import column_range
from waypost.plans.export import clean_posts
from waypost.plans.hashtags import rank_hashtags
from waypost.plans.maps import build_heatmap, filter_posts
from waypost.plans.stored_views import summarize_views, write_views
from waypost.plans.timelines import FIRST_DAY, LAST_DAY, build_timeline
from waypost.sources.languages import (
    ALL_LANGUAGES,
    LANGUAGE_CODES,
    build_language_table,
)
from waypost.sources.scratch import Workspace, new_scratch_path
from waypost.sources.tables import read_table
from waypost.sources.versions import VersionedFolder

# View name -> measure column plotted in its chart.
VIEW_MEASURES = {"where": "density", "when": "n_posts", "what": "n_uses"}


def build_dashboard(
    export_df: DataFrame,
    stop_words: DataFrame,
    output_dir: str,
    timeline_start: DateLike | None = FIRST_DAY,
    timeline_end: DateLike | None = LAST_DAY,
) -> DataFrame:
    """Write the cleaned posts and the three views derived from them; return a summary per view.

    The four tables atomically replace those of the previous run once all are written.
    """
    spark = export_df.sparkSession

    def write_tables(version_dir: str) -> None:
        cleaned_df = clean_posts(export_df)
        cleaned_df.write.partitionBy("post_date").parquet(f"{version_dir}/posts")
        posts = spark.read.schema(cleaned_df.schema).parquet(f"{version_dir}/posts")
        view_builders = {
            "where": lambda: build_heatmap(filter_posts(posts)),
            "when": lambda: build_timeline(posts, timeline_start, timeline_end),
            "what": lambda: rank_hashtags(posts, stop_words),
        }
        write_views(spark, view_builders, version_dir)

    with Workspace():
        VersionedFolder(spark, output_dir).publish(write_tables)
    return summarize_views(spark, output_dir, VIEW_MEASURES)


def dashboard_build(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Build and publish the dashboard views, and return each one's row count, total and maximum."""
    return build_dashboard(
        read_table(spark, data_dir, "post_export"),
        read_table(spark, data_dir, "stop_words"),
        output_dir or new_scratch_path(spark, "dashboard"),
    )


def dashboard_language_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and date range of geotagged posts for each language menu entry."""
    lang = col("lang")
    all_languages = lit(ALL_LANGUAGES)
    language_entry = when(lang.isin(*LANGUAGE_CODES.values()), lang)
    posts = clean_posts(read_table(spark, data_dir, "post_export")).select(
        "post_date", explode(array(all_languages, language_entry)).alias("entry")
    )
    date_ranges = column_range(posts, "post_date", ["entry"])
    return (
        build_language_table(spark, with_all=True)
        .join(date_ranges, coalesce(lang, all_languages) == col("entry"), "left")
        .selectExpr(
            "language_name",
            "lang",
            "zeroifnull(n_rows) AS n_posts",
            "value_min AS first_date",
            "value_max AS last_date",
        )
    )
