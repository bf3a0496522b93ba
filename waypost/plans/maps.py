"""Spatial density of posts: heatmaps, contour lines and hotspots."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count

from waypost.functions.geo import BoundingBox
from waypost.functions.temporal import DateLike
from waypost.operators.contours import contour_levels, contour_segments, level_coverage
from waypost.operators.density import density_2d, local_density
from waypost.operators.grids import density_raster, scale_intensity
from waypost.operators.hotspots import find_hotspots
from waypost.operators.outlines import contour_lines
from waypost.operators.selection import (
    filter_date_range,
    filter_keyword,
    filter_language,
    filter_supported_languages,
)
from waypost.plans.export import (
    COORDINATES,
    MAP_BOX,
    clean_posts,
    filter_valid_coordinates,
    filter_within_map,
)
from waypost.sources.languages import ALL_LANGUAGES
from waypost.sources.scratch import materialize, new_scratch_path
from waypost.sources.tables import read_table
from waypost.sources.versions import publish_table

DEFAULT_BANDWIDTH, DEFAULT_GRID_SIZE = 0.001, 100
# Bandwidths (longitude, latitude) and nodes per axis for the fine grid.
FINE_BANDWIDTH = (0.0045, 0.0068)
FINE_GRID_SIZE = 1000

NODE_COLUMNS = ("ix", "iy", "x", "y", "density")


def filter_posts(
    posts: DataFrame,
    bbox: BoundingBox = MAP_BOX,
    language: str = ALL_LANGUAGES,
    start: DateLike | None = None,
    end: DateLike | None = None,
    keyword: str = "",
) -> DataFrame:
    """Apply the map filters to cleaned posts. Posts with a null date are always dropped."""
    filtered_df = filter_language(filter_within_map(posts, bbox), "lang", language)
    return filter_keyword(
        filter_date_range(filtered_df, "post_date", start, end), "post_text", keyword
    )


def build_heatmap(
    posts: DataFrame,
    bandwidth: float = DEFAULT_BANDWIDTH,
    grid_size: int = DEFAULT_GRID_SIZE,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Build a heatmap of geotagged posts: grid nodes dense enough to show, with colour intensity."""
    grid = density_2d(posts, "longitude", "latitude", bandwidth, grid_size, group_cols)
    return scale_intensity(
        density_raster(grid).select(*group_cols, *NODE_COLUMNS), by=group_cols
    )


def post_heatmap(
    spark: SparkSession,
    data_dir: str,
    *,
    language: str = ALL_LANGUAGES,
    start: DateLike | None = None,
    end: DateLike | None = None,
    keyword: str = "",
    bandwidth: float = DEFAULT_BANDWIDTH,
    grid_size: int = DEFAULT_GRID_SIZE,
) -> DataFrame:
    """Build the dashboard heatmap, by default from all posts that have a date."""
    posts = filter_posts(
        _read_clean_posts(spark, data_dir), MAP_BOX, language, start, end, keyword
    )
    if keyword:
        # The heatmap scans its input twice, so materialize to run the keyword search only once.
        posts = materialize(posts.select(*COORDINATES))
    return build_heatmap(posts, bandwidth, grid_size)


def post_heatmap_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a smoothed heatmap for a preset filter: one keyword in Spanish posts over five days."""
    return post_heatmap(
        spark,
        data_dir,
        language="Spanish",
        start="2016-04-15",
        end="2016-04-19",
        keyword="velmi",
        bandwidth=0.3,
        grid_size=200,
    )


def post_heatmap_by_language(
    spark: SparkSession, data_dir: str, *, bandwidth: float = 0.1, grid_size: int = 100
) -> DataFrame:
    """Build a heatmap per supported language, each on a grid fitted to that language's posts."""
    posts = filter_supported_languages(
        filter_posts(_read_clean_posts(spark, data_dir)), "lang"
    )
    return build_heatmap(posts, bandwidth, grid_size, ["lang"])


def post_heatmap_finest(
    spark: SparkSession,
    data_dir: str,
    *,
    bandwidth: float = 0.5,
    grid_size: int = 2000,
    block_size: int = 20,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish the highest-resolution heatmap's nodes as a table and return per-block statistics."""
    posts = filter_posts(_read_clean_posts(spark, data_dir))
    raster = density_raster(
        density_2d(posts, "longitude", "latitude", bandwidth, grid_size)
    )
    nodes = publish_table(
        raster.select(*NODE_COLUMNS), output_dir or new_scratch_path(spark, "map")
    )
    block_cols = [
        (col(f"i{axis}") / block_size).cast("int").alias(f"block_{axis}")
        for axis in "xy"
    ]
    return nodes.groupBy(*block_cols).agg(
        count("*").cast("int").alias("n_nodes"),
        avg("density").alias("mean_density"),
        F.max("density").alias("max_density"),
    )


def post_density_raster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rasterize the fine grid of all posts, with each visible cell's bounds and colour intensity."""
    raster = density_raster(_build_fine_grid(spark, data_dir))
    return scale_intensity(
        raster.select("ix", "iy", "west", "east", "south", "north", "density")
    )


def density_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the fine raster's connected components, with their size, peak and share of posts."""
    return find_hotspots(density_raster(_build_fine_grid(spark, data_dir)))


def post_density_contours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fine grid's density contours as line segments per grid cell."""
    return _build_fine_contours(spark, data_dir).drop("from_side", "to_side")


def contour_polygons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fine grid's density contours as ordered vertices for drawing polygons."""
    return contour_lines(_build_fine_contours(spark, data_dir))


def contour_levels_by_day(
    spark: SparkSession, data_dir: str, *, bandwidth: float = 0.1, grid_size: int = 200
) -> DataFrame:
    """Compute daily contour levels, with the area and share of posts at or above each level."""
    group_cols = ["post_date"]
    posts = filter_posts(_read_clean_posts(spark, data_dir))
    grid = materialize(
        density_2d(posts, "longitude", "latitude", bandwidth, grid_size, group_cols)
    )
    coverage = level_coverage(grid, contour_levels(grid, by=group_cols), group_cols)
    return coverage.withColumn("n_nodes", col("n_nodes").cast("int"))


def post_local_density(
    spark: SparkSession, data_dir: str, *, bandwidth: float = 0.3
) -> DataFrame:
    """Estimate the local density around each post within the map bounds."""
    posts = filter_valid_coordinates(read_table(spark, data_dir, "post_export")).select(
        "post_id", *COORDINATES
    )
    return local_density(posts, "longitude", "latitude", MAP_BOX, bandwidth)


def _read_clean_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_posts(read_table(spark, data_dir, "post_export"))


def _build_fine_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    posts = filter_within_map(
        filter_valid_coordinates(read_table(spark, data_dir, "post_export"))
    )
    return density_2d(posts, "longitude", "latitude", FINE_BANDWIDTH, FINE_GRID_SIZE)


def _build_fine_contours(spark: SparkSession, data_dir: str) -> DataFrame:
    grid = materialize(_build_fine_grid(spark, data_dir))
    return contour_segments(grid, contour_levels(grid))
