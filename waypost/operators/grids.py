"""Density grids, their cells, and the rasters derived from them.

A grid table is sparse: it has one row per node with positive density. Each row contains ``ix``,
``iy``, the position ``x``, ``y``, the ``density``, and the grid's step sizes ``dx``, ``dy`` and
node counts ``nx``, ``ny``.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, lit, try_divide, when

from waypost.operators.groups import with_min_max
from waypost.sources.scratch import materialize

# Nodes below this density are rendered as transparent on a map.
MASK_THRESHOLD = 0.001
# Cell corners as index offsets from the cell's south-west node.
CORNERS = {"sw": (0, 0), "se": (1, 0), "nw": (0, 1), "ne": (1, 1)}
# Columns that locate a grid: its origin and step sizes.
FRAME_COLUMNS = ("x0", "y0", "dx", "dy")


@dataclass(frozen=True)
class Axis:
    """A grid axis and its kernel settings. The kernel is truncated at `cutoff` bandwidths."""

    name: str
    bandwidth: float
    nodes: int
    cutoff: float = 3.4

    def __post_init__(self) -> None:
        if self.nodes < 2:
            raise ValueError(f"the grid size must be at least 2, not {self.nodes}")
        if not 0 < self.bandwidth < math.inf:
            raise ValueError(f"the bandwidth must be positive, not {self.bandwidth}")


Axes = tuple[Axis, Axis]


def make_axes(
    bandwidth: float | Sequence[float], grid_size: int | Sequence[int]
) -> Axes:
    """Build the x and y axes from a bandwidth and node count, each a scalar or an (x, y) pair."""
    (hx, hy), (nx, ny) = (
        setting if isinstance(setting, Sequence) else (setting, setting)
        for setting in (bandwidth, grid_size)
    )
    return Axis("x", hx, nx), Axis("y", hy, ny)


def cell_corners(grid: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the corner densities ``sw``, ``se``, ``nw`` and ``ne`` of each non-empty cell.

    ``ix``, ``iy``, ``x`` and ``y`` refer to the cell's south-west node.
    """
    east_offset = F.col("_east")
    north_offset = F.col("_north")
    densities = [
        F.sum(
            when((east_offset == i) & (north_offset == j), F.col("density")).otherwise(
                0.0
            )
        ).alias(corner)
        for corner, (i, j) in CORNERS.items()
    ]
    south_west_cols = {
        "ix": F.col("ix") - east_offset,
        "iy": F.col("iy") - north_offset,
        "x": F.col("x") - east_offset * F.col("dx"),
        "y": F.col("y") - north_offset * F.col("dy"),
    }
    return (
        grid.withColumn("_east", explode(lit([0, 1])))
        .withColumn("_north", explode(lit([0, 1])))
        .withColumns(south_west_cols)
        .filter("ix BETWEEN 0 AND nx - 2 AND iy BETWEEN 0 AND ny - 2")
        .groupBy(*by, "ix", "iy")
        .agg(*(F.min(name).alias(name) for name in ("x", "y", "dx", "dy")), *densities)
    )


def density_raster(grid: DataFrame, threshold: float = MASK_THRESHOLD) -> DataFrame:
    """Keep nodes with density >= `threshold` and add their bounds, half a step on each side."""
    return grid.filter(F.col("density") >= threshold).selectExpr(
        "*",
        "x - dx / 2 AS west",
        "x + dx / 2 AS east",
        "y - dy / 2 AS south",
        "y + dy / 2 AS north",
    )


def scale_intensity(
    df: DataFrame, col: str = "density", by: Sequence[str] = ()
) -> DataFrame:
    """Add ``intensity``: `col` min-max scaled to [0, 1] for a colour ramp, or null if constant."""
    intensity = try_divide(F.col(col) - F.col("_lo"), F.col("_hi") - F.col("_lo"))
    min_max_df = with_min_max(materialize(df), col, by)
    return min_max_df.withColumn("intensity", intensity).drop("_lo", "_hi")
