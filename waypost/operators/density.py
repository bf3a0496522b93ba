"""Binned 2D Gaussian kernel density estimation (Wand 1994).

A map-side aggregation reduces the points to four corner weights per non-empty grid cell. After
that, the cost depends only on the grid size.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, first, least, lit, struct

from waypost.functions.geo import BoundingBox
from waypost.functions.parsing import finite_or_null
from waypost.operators.grids import (
    CORNERS,
    FRAME_COLUMNS,
    Axes,
    Axis,
    cell_corners,
    make_axes,
)
from waypost.operators.groups import join_group_stats
from waypost.operators.selection import drop_nulls, filter_bbox
from waypost.operators.smoothing import smooth_cells
from waypost.sources.scratch import materialize

# Grid padding beyond the outermost points, in bandwidths.
_MARGIN = 1.5
# At this resolution, the combined binning and interpolation error at a peak is at most 0.8%.
_LOCAL_STEPS_PER_BANDWIDTH = 8
_LOCAL_CUTOFF = 5.0


def density_2d(
    df: DataFrame,
    x: str,
    y: str,
    bandwidth: float | Sequence[float],
    grid: int | Sequence[int] = (100, 100),
    by: Sequence[str] = (),
) -> DataFrame:
    """Estimate each group's density on a grid fitted to the extent of that group's points."""
    axes = make_axes(bandwidth, grid)
    coords = df.select(
        *by, finite_or_null(x).alias("_x"), finite_or_null(y).alias("_y")
    )
    points = drop_nulls(coords, ["_x", "_y"])
    frame_aggs = [count("*").alias("n_points")]
    for axis in axes:
        start = F.min(f"_{axis.name}") - _MARGIN * axis.bandwidth
        end = F.max(f"_{axis.name}") + _MARGIN * axis.bandwidth
        step = (end - start) / (axis.nodes - 1)
        frame_aggs += [start.alias(f"{axis.name}0"), step.alias(f"d{axis.name}")]
    points_with_frame = join_group_stats(
        points, points.groupBy(*by).agg(*frame_aggs), by
    )
    group_constants = [first(name).alias(name) for name in (*FRAME_COLUMNS, "n_points")]
    cells = (
        _assign_cells(points_with_frame, axes)
        .groupBy(*by, "ix", "iy")
        .agg(*_corner_weight_sums(), *group_constants)
    )
    return smooth_cells(cells, axes, by)


def bin_on_box(
    df: DataFrame, x: str, y: str, box: BoundingBox, axes: Axes
) -> DataFrame:
    """Sum the corner weights of the points in a bounding box, on a grid spanning exactly that box.

    The grid doesn't depend on the points, so this also works as a streaming aggregation.
    """
    return (
        _assign_cells_on_box(df.select(x, y), x, y, box, axes)
        .groupBy("ix", "iy")
        .agg(*_corner_weight_sums())
    )


def density_on_box(cells: DataFrame, box: BoundingBox, axes: Axes) -> DataFrame:
    """Convert the output of `bin_on_box` to a density grid. `cells` is read twice."""
    total = cells.agg(F.sum(sum(map(col, CORNERS))).alias("n_points"))
    return smooth_cells(
        join_group_stats(cells, total).withColumns(_box_frame_columns(box, axes)), axes
    )


def local_density(
    df: DataFrame, x: str, y: str, box: BoundingBox, bandwidth: float
) -> DataFrame:
    """Return the points in a bounding box, with their ``density`` evaluated at each point.

    To avoid a pairwise self-join, the density is computed on a fine grid and interpolated. The
    error is within 1% of the maximum exact density.
    """
    step = bandwidth / _LOCAL_STEPS_PER_BANDWIDTH
    axes = (
        Axis(
            "x", bandwidth, math.ceil((box.east - box.west) / step) + 1, _LOCAL_CUTOFF
        ),
        Axis(
            "y", bandwidth, math.ceil((box.north - box.south) / step) + 1, _LOCAL_CUTOFF
        ),
    )
    grid = density_on_box(materialize(bin_on_box(df, x, y, box, axes)), box, axes)
    cells = materialize(cell_corners(grid).select("ix", "iy", *CORNERS))
    density = sum(col(corner) * weight for corner, weight in _corner_weights().items())
    points = df.select(x, y, struct("*").alias("_row"))
    return (
        _assign_cells_on_box(points, x, y, box, axes)
        .join(cells, ["ix", "iy"], "left")
        .select("_row.*", density.alias("density"))
    )


def _box_frame_columns(box: BoundingBox, axes: Axes) -> dict[str, Column]:
    return {
        "x0": lit(float(box.west)),
        "y0": lit(float(box.south)),
        "dx": lit((box.east - box.west) / (axes[0].nodes - 1)),
        "dy": lit((box.north - box.south) / (axes[1].nodes - 1)),
    }


def _assign_cells_on_box(
    df: DataFrame, x: str, y: str, box: BoundingBox, axes: Axes
) -> DataFrame:
    points = filter_bbox(df, x, y, box).withColumnsRenamed({x: "_x", y: "_y"})
    return _assign_cells(points.withColumns(_box_frame_columns(box, axes)), axes)


def _assign_cells(points: DataFrame, axes: Axes) -> DataFrame:
    """Add each point's cell index (``ix``, ``iy``) and fractional offset (``_rx``, ``_ry``)."""
    cell_cols = {}
    for axis in axes:
        position = expr(f"(_{axis.name} - {axis.name}0) / d{axis.name}")
        cell_index = least(position.cast("int"), lit(axis.nodes - 2))
        cell_cols |= {
            f"i{axis.name}": cell_index,
            f"_r{axis.name}": position - cell_index,
        }
    return points.withColumns(cell_cols)


def _corner_weights() -> dict[str, Column]:
    x_weights, y_weights = ((1 - col(name), col(name)) for name in ("_rx", "_ry"))
    return {corner: x_weights[i] * y_weights[j] for corner, (i, j) in CORNERS.items()}


def _corner_weight_sums() -> list[Column]:
    return [F.sum(weight).alias(corner) for corner, weight in _corner_weights().items()]
