"""Profile, clean and load the post export, in which every column is a string."""

from pyspark.sql import DataFrame, SparkSession

from waypost.functions.columns import evaluate_once
from waypost.functions.geo import BoundingBox
from waypost.functions.parsing import parse_date, parse_number
from waypost.functions.temporal import combine_date_time
from waypost.operators import profiling
from waypost.operators.ranking import head_and_tail
from waypost.operators.selection import (
    cast_columns,
    drop_nulls,
    filter_bbox,
    filter_keyword,
    filter_not_null,
    project,
    rename_columns,
)
from waypost.operators.series import counts_per_minute
from waypost.operators.terms import extract_hashtags
from waypost.parallelism import run_concurrently
from waypost.sources.csv_files import LATIN_1, read_export_csv, write_csv
from waypost.sources.schemas import EXPORT_HEADERS, PROFILE_COLUMNS
from waypost.sources.scratch import new_scratch_path
from waypost.sources.tables import read_table
from waypost.sources.versions import (
    VersionedFolder,
    publish_table,
    read_published,
    resolve_current_path,
)

# Map extent: the Iberian peninsula and its surroundings.
MAP_BOX = BoundingBox(west=-12, south=35, east=7, north=44)
COORDINATES = ("latitude", "longitude")
COUNT_COLUMNS = ("favs", "reposts", "followers", "friends", "listed")

# The leading underscore makes Spark skip this subdirectory when reading the cleaned posts.
_MISSING_VALUES_DIR = "_missing_values"


def filter_valid_coordinates(export_df: DataFrame) -> DataFrame:
    """Parse the coordinates as numbers, and drop posts where either is missing or invalid."""
    for name in COORDINATES:
        export_df = export_df.withColumn(name, evaluate_once(parse_number(name)))
    return drop_nulls(export_df, COORDINATES)


def filter_within_map(posts: DataFrame, bbox: BoundingBox = MAP_BOX) -> DataFrame:
    """Keep the geotagged posts that lie strictly inside the bounding box."""
    return filter_bbox(posts, "longitude", "latitude", bbox)


def with_post_time(export_df: DataFrame) -> DataFrame:
    """Parse ``post_date`` and add ``posted_at`` (UTC, minute precision); each is null if invalid."""
    parsed_df = export_df.withColumn(
        "post_date", evaluate_once(parse_date("post_date"))
    )
    return parsed_df.withColumn(
        "posted_at", combine_date_time("post_date", "post_hour")
    )


def anonymize_posts(export_df: DataFrame) -> DataFrame:
    """Drop the user profile columns and the posts without valid coordinates."""
    return filter_valid_coordinates(project(export_df, drop=PROFILE_COLUMNS))


def clean_posts(export_df: DataFrame) -> DataFrame:
    """Build the dashboard table: apply `anonymize_posts`, parse times and extract ``hashtags``."""
    return extract_hashtags(with_post_time(anonymize_posts(export_df)), "post_text")


def read_export(spark: SparkSession, path: str, encoding: str = LATIN_1) -> DataFrame:
    """Read export CSV files that use either the workbook's headers or this project's column names.

    `path` may also be the output directory of `write_clean_export`.
    """
    return rename_columns(
        read_export_csv(spark, resolve_current_path(spark, path), encoding),
        EXPORT_HEADERS,
    )


def write_clean_export(export_df: DataFrame, output_dir: str) -> str:
    """Publish the output of `anonymize_posts` as UTF-8 CSV files, and return their directory.

    The files replace those of the previous run, so a recursive read of `output_dir` returns each
    post once. Also writes a missing-value report on the raw export for `read_missing_values`.
    """
    spark = export_df.sparkSession
    posts = anonymize_posts(export_df)
    versioned_folder = VersionedFolder(spark, output_dir, history=1)

    def write_report() -> None:
        missing_counts = profiling.missing_counts(export_df, export_df.columns)
        publish_table(missing_counts, f"{output_dir}/{_MISSING_VALUES_DIR}")

    def write_outputs(version_dir: str) -> None:
        run_concurrently(
            spark,
            {"posts": lambda: write_csv(posts, version_dir), "report": write_report},
        )

    published_path = versioned_folder.publish(write_outputs)
    versioned_folder.hide_superseded()
    return published_path


def read_missing_values(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the per-column null, ``NA`` and blank counts from the last `write_clean_export` run."""
    return read_published(spark, f"{output_dir}/{_MISSING_VALUES_DIR}")


def load_dashboard(
    spark: SparkSession, path: str, timeline_dir: str, encoding: str = LATIN_1
) -> DataFrame:
    """Read export CSV files, apply `clean_posts`, and publish a table of post counts per minute."""
    posts = clean_posts(read_export(spark, path, encoding))
    publish_table(counts_per_minute(posts, "posted_at", ["post_date"]), timeline_dir)
    return posts


def post_export_inspection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the missing and blank counts and the maximum value length of each export column."""
    export_df = read_table(spark, data_dir, "post_export")
    return profiling.missing_counts(export_df, export_df.columns)


def post_export_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact quartiles of the export's coordinate and count columns, to reveal outliers."""
    export_df = read_table(spark, data_dir, "post_export")
    return profiling.quartile_summary(export_df, [*COORDINATES, *COUNT_COLUMNS])


def post_export_clean(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write the geotagged posts to CSV without the user profile columns, and read them back."""
    export_df = read_table(spark, data_dir, "post_export")
    path = write_clean_export(
        export_df, output_dir or new_scratch_path(spark, "clean-export")
    )
    return cast_columns(
        read_export(spark, path, "UTF-8"), dict.fromkeys(COORDINATES, "double")
    )


def post_keyword_search(
    spark: SparkSession,
    data_dir: str,
    *,
    pattern: str = "velmi(ra|to)",
    regex: bool = True,
) -> DataFrame:
    """Return the posts within the map extent whose text matches `pattern`, ignoring case."""
    export_df = read_table(spark, data_dir, "post_export")
    matched_df = filter_keyword(export_df, "post_text", pattern, regex)
    return filter_within_map(filter_valid_coordinates(matched_df)).select(
        "post_id", "post_date", "lang", "post_text", *COORDINATES
    )


def post_head_and_tail(
    spark: SparkSession, data_dir: str, *, n: int = 500
) -> DataFrame:
    """Return the `n` earliest and `n` latest exported posts as a small sample."""
    sort_cols = ["posted_at", "post_id"]
    posts = with_post_time(read_table(spark, data_dir, "post_export"))
    timestamped_df = filter_not_null(
        posts.withColumn("posted_at", evaluate_once("posted_at")), "posted_at"
    )
    return head_and_tail(timestamped_df.select(*sort_cols), sort_cols, n).select(
        "which_end", "row_no", *sort_cols
    )
