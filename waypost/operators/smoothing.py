"""Tiled Gaussian smoothing of weights on a sparse grid."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, expr, floor, greatest, least, lit, sequence

from waypost.operators.grids import CORNERS, FRAME_COLUMNS, Axes, Axis
from waypost.operators.tiles import TILE_SIZE, apply_per_tile


class _AxisKernel(NamedTuple):
    """A 1-D kernel that maps weighted source nodes to a tile's output nodes along one axis."""

    tile_nodes: np.ndarray
    # Shape: (number of tile nodes, number of source nodes).
    matrix: np.ndarray
    # Matrix column index of each cell's lower node. The upper node is in the next column.
    cell_columns: np.ndarray


def smooth_cells(cells: DataFrame, axes: Axes, by: Sequence[str] = ()) -> DataFrame:
    """Smooth the corner weights of non-empty cells into a density grid.

    `cells` has ``ix``, ``iy``, one weight per corner, the grid's frame columns and ``n_points``.
    Each cell is replicated to every tile within the kernel radius, so tiles can be processed
    independently.
    """
    for axis in axes:
        cells = _explode_overlapping_tiles(cells, axis)
    passthrough_cols = [*by, *FRAME_COLUMNS]

    def convolve(tile: pa.Table) -> pa.Table:
        ix, iy, density = _convolve_tile(tile, axes)
        constants = {
            name: pa.repeat(tile[name][0], len(density)) for name in passthrough_cols
        }
        return pa.table({**constants, "ix": ix, "iy": iy, "density": density})

    schema = cells.select(
        *passthrough_cols, "ix", "iy", F.col("sw").alias("density")
    ).schema
    return apply_per_tile(cells, by, convolve, schema).select(
        *by,
        "ix",
        "iy",
        expr("x0 + ix * dx AS x"),
        expr("y0 + iy * dy AS y"),
        "density",
        "dx",
        "dy",
        *(lit(axis.nodes).alias(f"n{axis.name}") for axis in axes),
    )


def _explode_overlapping_tiles(cells: DataFrame, axis: Axis) -> DataFrame:
    cell_index = F.col(f"i{axis.name}")
    step = F.col(f"d{axis.name}")
    last_node = lit(axis.nodes - 1)
    radius = least(floor(axis.cutoff * axis.bandwidth / step), last_node)
    first_tile = floor(greatest(cell_index - radius, lit(0)) / TILE_SIZE)
    last_tile = floor(least(cell_index + 1 + radius, last_node) / TILE_SIZE)
    return cells.select(
        "*",
        radius.alias(f"reach_{axis.name}"),
        explode(sequence(first_tile, last_tile)).alias(f"tile_{axis.name}"),
    )


def _convolve_tile(
    cells: pa.Table, axes: Axes
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the x indices, y indices and densities of a tile's nodes with positive density.

    The kernel is separable, so the convolution reduces to two matrix products.
    """
    x_kernel, y_kernel = (_build_axis_kernel(cells, axis) for axis in axes)
    weights = np.zeros((x_kernel.matrix.shape[1], y_kernel.matrix.shape[1]))
    for corner, (i, j) in CORNERS.items():
        weights[x_kernel.cell_columns + i, y_kernel.cell_columns + j] += cells[
            corner
        ].to_numpy()
    density = (
        x_kernel.matrix
        @ weights
        @ y_kernel.matrix.T
        / _get_first_value(cells, "n_points")
    )
    x_idx, y_idx = np.nonzero(density > 0)
    return x_kernel.tile_nodes[x_idx], y_kernel.tile_nodes[y_idx], density[x_idx, y_idx]


def _build_axis_kernel(cells: pa.Table, axis: Axis) -> _AxisKernel:
    step = _get_first_value(cells, f"d{axis.name}")
    radius = _get_first_value(cells, f"reach_{axis.name}")
    taps = np.exp(-0.5 * (np.arange(radius + 1) * step / axis.bandwidth) ** 2)
    taps /= (2 * taps.sum() - taps[0]) * step

    first_node = _get_first_value(cells, f"tile_{axis.name}") * TILE_SIZE
    tile_nodes = np.arange(
        first_node, min(first_node + TILE_SIZE, axis.nodes), dtype=np.int32
    )
    lower_nodes = cells[f"i{axis.name}"].to_numpy()
    source_nodes = np.union1d(lower_nodes, lower_nodes + 1)
    distances = np.abs(tile_nodes[:, None] - source_nodes)
    matrix = np.where(distances <= radius, taps[np.minimum(distances, radius)], 0.0)
    return _AxisKernel(tile_nodes, matrix, np.searchsorted(source_nodes, lower_nodes))


def _get_first_value(cells: pa.Table, col: str) -> int | float:
    return cells[col][0].as_py()
