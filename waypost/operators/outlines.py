"""Chain contour segments into ordered polylines of any length.

Segments are first chained within each tile. Each open chain is then collapsed into a single edge,
and the edges are chained recursively within progressively larger tiles. A task therefore processes
at most one tile's segments, or the edges that cross tile borders within one block of tiles.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    expr,
    lit,
    max_by,
    pmod,
    shiftleft,
    struct,
    when,
    zeroifnull,
)

from waypost.operators.groups import join_groups
from waypost.operators.ranking import with_row_number
from waypost.operators.tiles import (
    TILE_SIZE,
    TILES_PER_BLOCK,
    grid_side,
    with_tile_labels,
)
from waypost.sources.scratch import materialize


def contour_lines(
    segments: DataFrame, by: Sequence[str] = (), tile_size: int = TILE_SIZE
) -> DataFrame:
    """Assemble the output of ``contour_segments`` into lines with higher values on their left.

    Each segment yields one vertex at its start point (``x``, ``y``). ``vertex_no`` counts from the
    start of an open line or, for a ring (``is_closed``), from its smallest segment by ``ix``, ``iy``
    and ``sides``. ``line_no`` numbers each level's lines in order of their smallest segment.
    """
    level_keys = [*by, "level_rank"]
    is_forward = col("from_side") < col("to_side")
    edges_df = segments.select(
        *level_keys,
        "ix",
        "iy",
        "sides",
        when(is_forward, col("x0")).otherwise(col("x1")).alias("x"),
        when(is_forward, col("y0")).otherwise(col("y1")).alias("y"),
        _side_id("from_side").alias("head"),
        _side_id("to_side").alias("tail"),
        lit(1).cast("bigint").alias("length"),
    )
    tile_chains_df = _chain_within_tiles(edges_df, level_keys, tile_size)
    chained_df = _chain_across_tiles(
        tile_chains_df, level_keys, tile_size, grid_side(tile_chains_df)
    )

    lines_df = chained_df.groupBy(*level_keys, "line").agg(
        count("*").alias("n_vertices"),
        bool_or(col("tail") == col("line")).alias("is_closed"),
        F.min(struct("ix", "iy", "sides", "offset")).alias("smallest"),
    )
    numbered_df = with_row_number(lines_df, ["smallest"], "line_no", level_keys)
    start_offset = when(col("is_closed"), col("smallest.offset")).otherwise(0)
    vertex_no = pmod(col("offset") - start_offset, "n_vertices") + 1
    return join_groups(chained_df, numbered_df, [*level_keys, "line"]).select(
        *level_keys,
        "ix",
        "iy",
        "sides",
        col("line_no").cast("int"),
        vertex_no.cast("int").alias("vertex_no"),
        "is_closed",
        "x",
        "y",
    )


def _side_id(side_col: str) -> Column:
    """Encode a cell side by its midpoint in half steps, so both adjacent cells get the same ID."""
    mid_x = expr(
        f"2L * ix + CASE {side_col} WHEN 'W' THEN 0 WHEN 'E' THEN 2 ELSE 1 END"
    )
    mid_y = expr(
        f"2L * iy + CASE {side_col} WHEN 'S' THEN 0 WHEN 'N' THEN 2 ELSE 1 END"
    )
    return shiftleft(mid_x, 32) + mid_y


def _chain_within_tiles(
    edges_df: DataFrame, level_keys: Sequence[str], tile_size: int
) -> DataFrame:
    return materialize(
        with_tile_labels(
            edges_df,
            level_keys,
            tile_size,
            _trace_chains,
            ["head", "tail", "length"],
            ["line", "offset"],
        )
    )


def _chain_across_tiles(
    chained_df: DataFrame, level_keys: Sequence[str], tile_size: int, grid_size: int
) -> DataFrame:
    """Convert tile-local ``line`` and ``offset`` values into global ones for the whole grid."""
    if tile_size >= grid_size:
        return chained_df
    open_chains_df = (
        chained_df.groupBy(*level_keys, "line")
        .agg(
            F.min("ix").alias("ix"),
            F.min("iy").alias("iy"),
            max_by("tail", "offset").alias("tail"),
            F.sum("length").alias("length"),
        )
        .withColumnRenamed("line", "head")
        .filter("head != tail")
    )
    block_size = tile_size * TILES_PER_BLOCK
    block_chains_df = _chain_within_tiles(open_chains_df, level_keys, block_size)
    line_mapping_df = _chain_across_tiles(
        block_chains_df, level_keys, block_size, grid_size
    ).select(
        *level_keys,
        col("head").alias("line"),
        col("line").alias("whole_line"),
        col("offset").alias("shift"),
    )
    global_cols = {
        "line": coalesce("whole_line", "line"),
        "offset": col("offset") + zeroifnull("shift"),
    }
    return (
        join_groups(chained_df, line_mapping_df, [*level_keys, "line"], "left")
        .withColumns(global_cols)
        .drop("whole_line", "shift")
    )


def _trace_chains(
    heads: np.ndarray, tails: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return each edge's line ID (its chain's first head) and the total length preceding it."""
    edge_by_head = {head: edge for edge, head in enumerate(heads.tolist())}
    line_ids = np.full(len(heads), -1, np.int64)
    offsets = np.zeros(len(heads), np.int64)
    # Visit edges with no predecessor first, so that any remaining edges belong to rings.
    for start_edge in np.lexsort((heads, np.isin(heads, tails))):
        edge, offset = start_edge, 0
        while edge is not None and line_ids[edge] < 0:
            line_ids[edge], offsets[edge] = heads[start_edge], offset
            offset += lengths[edge]
            edge = edge_by_head.get(tails[edge])
    return line_ids, offsets
