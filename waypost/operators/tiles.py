"""Apply NumPy functions to the square tiles of a grid.

Spark partitions the grid and each task processes one tile at a time, so memory usage depends on
the tile size rather than on the number of input points.
"""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, greatest, zeroifnull
from pyspark.sql.types import LongType, StructField, StructType

import waypost

TILE_SIZE = 256
# Computations that cross tile boundaries are completed in blocks with this many tiles per side.
TILES_PER_BLOCK = 8
TILE_COLUMNS = ("tile_x", "tile_y")

# Pickle functions by value so this package does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(waypost)


def apply_per_tile(
    df: DataFrame,
    by: Sequence[str],
    func: Callable[[pa.Table], pa.Table],
    schema: StructType,
) -> DataFrame:
    """Apply `func` to each group and tile (``tile_x``, ``tile_y``) and combine the results."""
    keys = [*by, *TILE_COLUMNS]
    # Input size is a poor proxy for a tile's compute cost, so prevent size-based coalescing.
    num_partitions = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(num_partitions, *keys).groupBy(*keys).applyInArrow(func, schema)
    )


def with_tile_labels(
    df: DataFrame,
    by: Sequence[str],
    tile_size: int,
    label_func: Callable[..., Sequence[np.ndarray]],
    input_cols: Sequence[str],
    output_cols: Sequence[str],
) -> DataFrame:
    """Add integer label columns computed per tile, assigning rows to tiles by ``ix`` and ``iy``.

    `label_func` takes one array per input column and returns one array per output column.
    """
    original_cols = df.columns

    def label_tile(tile: pa.Table) -> pa.Table:
        labels = label_func(*(tile[name].to_numpy() for name in input_cols))
        label_arrays = [pa.array(values, pa.int64()) for values in labels]
        return pa.table(
            [*tile.select(original_cols).columns, *label_arrays],
            names=[*original_cols, *output_cols],
        )

    tile_indices = [floor(col(index_col) / tile_size) for index_col in ("ix", "iy")]
    schema = StructType(
        [*df.schema, *(StructField(name, LongType()) for name in output_cols)]
    )
    return apply_per_tile(
        df.withColumns(dict(zip(TILE_COLUMNS, tile_indices))), by, label_tile, schema
    )


def grid_side(df: DataFrame) -> int:
    """Return the side length of the smallest tile that covers every ``ix`` and ``iy``."""
    return df.agg(zeroifnull(F.max(greatest("ix", "iy")))).first()[0] + 1
