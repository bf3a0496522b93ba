"""Connected-component labelling for rasters.

Components are first labelled within each tile. Only cells on tile borders are then used to merge
components across progressively larger tiles, so the number of iterations depends on the grid size
rather than on a component's shape.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr

from waypost.operators.groups import join_groups
from waypost.operators.tiles import (
    TILE_SIZE,
    TILES_PER_BLOCK,
    grid_side,
    with_tile_labels,
)
from waypost.sources.scratch import materialize

# A cell's ID is ix * _CELL_ID_STRIDE + iy, so IDs sort by ix and then by iy.
_CELL_ID_STRIDE = 1 << 32


def label_connected_components(
    cells: DataFrame, by: Sequence[str] = (), tile_size: int = TILE_SIZE
) -> DataFrame:
    """Add ``first_ix`` and ``first_iy``: the smallest cell in each cell's 4-connected component."""
    singletons_df = cells.withColumn("patch", col("ix") * _CELL_ID_STRIDE + col("iy"))
    tile_components_df = (
        _merge_components_within_tiles(singletons_df, by, tile_size)
        .drop("patch")
        .withColumnRenamed("merged", "patch")
    )
    labelled_df = materialize(tile_components_df)
    grid_size = grid_side(labelled_df)
    while tile_size < grid_size:
        is_border = ((col("ix") + 1) % tile_size < 2) | (
            (col("iy") + 1) % tile_size < 2
        )
        tile_size *= TILES_PER_BLOCK
        border_df = labelled_df.filter(is_border).select(*by, "ix", "iy", "patch")
        label_updates_df = (
            _merge_components_within_tiles(border_df, by, tile_size)
            .filter("merged != patch")
            .drop("ix", "iy")
            .distinct()
        )
        labelled_df = (
            join_groups(
                labelled_df, materialize(label_updates_df), [*by, "patch"], "left"
            )
            .withColumn("patch", coalesce("merged", "patch"))
            .drop("merged")
        )
    first_cell_cols = {
        "first_ix": expr(f"int(patch DIV {_CELL_ID_STRIDE})"),
        "first_iy": expr(f"int(patch % {_CELL_ID_STRIDE})"),
    }
    return labelled_df.withColumns(first_cell_cols).drop("patch")


def find_hotspots(raster: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the size, peak, mass and bounds of each connected component of a ``density_raster``."""
    return (
        label_connected_components(raster, by)
        .groupBy(*by, "first_ix", "first_iy")
        .agg(
            count("*").alias("n_cells"),
            F.max("density").alias("peak_density"),
            expr("sum(density * dx * dy) AS mass"),
            F.min("west").alias("west"),
            F.max("east").alias("east"),
            F.min("south").alias("south"),
            F.max("north").alias("north"),
        )
    )


def _merge_components_within_tiles(
    cells: DataFrame, by: Sequence[str], tile_size: int
) -> DataFrame:
    return with_tile_labels(
        cells, by, tile_size, _merge_components, ["ix", "iy", "patch"], ["merged"]
    )


def _merge_components(
    ix: np.ndarray, iy: np.ndarray, component_ids: np.ndarray
) -> tuple[np.ndarray]:
    """Merge components with adjacent cells and return each cell's smallest merged component ID."""
    cell_ids = ix.astype(np.int64) * _CELL_ID_STRIDE + iy
    labels, label_indices = np.unique(component_ids, return_inverse=True)
    neighbours = [
        np.intersect1d(cell_ids + offset, cell_ids, return_indices=True)[1:]
        for offset in (1, _CELL_ID_STRIDE)
    ]
    edges = label_indices[np.hstack(neighbours)]

    # Vectorized union-find: attach each edge's larger root to its smaller one, then compress paths.
    root = np.arange(len(labels))
    while np.any(root[edges[0]] != root[edges[1]]):
        np.minimum.at(root, root[edges].max(axis=0), root[edges].min(axis=0))
        while np.any(root[root] != root):
            root = root[root]
    return (labels[root[label_indices]],)
