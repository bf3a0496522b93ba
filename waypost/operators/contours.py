"""Contour lines of a density grid: level selection and marching squares."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    create_map,
    explode,
    expr,
    first,
    floor,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    log10,
    posexplode,
    sequence,
    struct,
    transform,
    when,
)

from waypost.functions.columns import evaluate_once
from waypost.operators.grids import CORNERS, cell_corners
from waypost.operators.groups import join_group_stats

# Cell sides in counter-clockwise order, each mapped to its (start, end) corners.
SIDES = {"S": ("sw", "se"), "E": ("se", "ne"), "N": ("ne", "nw"), "W": ("nw", "sw")}

_STEP_MULTIPLES = [1, 2, 5, 10]


def contour_levels(grid: DataFrame, n: int = 10, by: Sequence[str] = ()) -> DataFrame:
    """Return up to `n` evenly spaced levels, as ``level_value`` and an ascending ``level_rank``.

    The step is the smallest 1, 2 or 5 times a power of ten that is at least 1/n of the density
    range. The levels are its multiples strictly inside that range. Missing nodes count as 0.
    """
    has_all_nodes = count("*") == F.max(col("nx").cast("bigint") * col("ny"))
    lo = col("lo")
    hi = col("hi")
    step = col("step")
    min_step = (hi - lo) / n
    magnitude = F.pow(lit(10.0), floor(log10(min_step)))
    candidate_steps = transform(
        lit(_STEP_MULTIPLES), lambda multiple: multiple * magnitude
    )
    multiples = transform(
        sequence(floor(lo / step), ceil(hi / step)), lambda k: k * step
    )
    levels = F.filter(multiples, lambda level: (level > lo) & (level < hi))
    return (
        grid.groupBy(*by)
        .agg(
            when(has_all_nodes, F.min("density")).otherwise(0.0).alias("lo"),
            F.max("density").alias("hi"),
        )
        .withColumn(
            "step", array_min(F.filter(candidate_steps, lambda size: size >= min_step))
        )
        .select(*by, posexplode(levels).alias("level_rank", "level_value"))
        .withColumn("level_rank", col("level_rank") + 1)
    )


def level_coverage(
    grid: DataFrame, levels: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``n_nodes``, ``area`` and ``mass`` of the region at or above each level.

    ``mass`` is the probability mass: the estimated fraction of points in the region.
    """
    cell_area = first("dx") * first("dy")
    return (
        _join_levels(grid, levels, by)
        .filter("density >= level_value")
        .groupBy(*by, "level_rank", "level_value")
        .agg(
            count("*").alias("n_nodes"),
            (count("*") * cell_area).alias("area"),
            (F.sum("density") * cell_area).alias("mass"),
        )
    )


def contour_segments(
    grid: DataFrame, levels: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the contour segments for each level and grid cell using marching squares.

    A corner is *high* if it is at or above the level. ``sides`` lists a segment's two cell sides
    alphabetically; it crosses the first at (``x0``, ``y0``) and the second at (``x1``, ``y1``).
    Segments are directed from ``from_side`` to ``to_side``, with the high corners on the left.
    """
    crossed_cells = _join_levels(cell_corners(grid, by), levels, by).filter(
        (least(*CORNERS) < col("level_value"))
        & (greatest(*CORNERS) >= col("level_value"))
    )
    side0 = least("from_side", "to_side")
    side1 = greatest("from_side", "to_side")
    point0 = col("crossings")[side0]
    point1 = col("crossings")[side1]
    return (
        crossed_cells.withColumn("crossings", evaluate_once(_crossing_point_map()))
        .withColumn("exits", evaluate_once(_exit_side_map()))
        .select("*", explode("exits").alias("from_side", "to_side"))
        .filter(isnotnull("to_side"))
        .select(
            *by,
            "level_rank",
            "level_value",
            "ix",
            "iy",
            concat(side0, side1).alias("sides"),
            point0["x"].alias("x0"),
            point0["y"].alias("y0"),
            point1["x"].alias("x1"),
            point1["y"].alias("y1"),
            "from_side",
            "to_side",
        )
    )


def _join_levels(df: DataFrame, levels: DataFrame, by: Sequence[str]) -> DataFrame:
    """Join each row to every level of its group. Assumes few levels per group."""
    level = struct("level_rank", "level_value")
    joined = join_group_stats(
        df, levels.groupBy(*by).agg(collect_list(level).alias("_levels")), by
    )
    return joined.select(*df.columns, inline("_levels"))


def _exit_side_map() -> Column:
    """Map each side to the exit side of the segment that starts on it, or null if none does.

    Going counter-clockwise around the cell, a segment starts where the density falls below the
    level and ends where it rises again. A saddle cell has two candidate exits: the search goes
    forward if the cell centre is high, which isolates a low corner, and backward otherwise.
    """
    level = col("level_value")
    is_high = {corner: col(corner) >= level for corner in CORNERS}
    is_centre_high = expr("(sw + se + nw + ne) / 4") >= level
    rising_sides = [
        when(is_high[end] > is_high[start], side)
        for side, (start, end) in SIDES.items()
    ]
    entries = []
    for i, (side, (start, end)) in enumerate(SIDES.items()):
        candidates = rising_sides[i + 1 :] + rising_sides[:i]
        exit_side = when(is_centre_high, coalesce(*candidates)).otherwise(
            coalesce(*reversed(candidates))
        )
        entries += [lit(side), when(is_high[start] > is_high[end], exit_side)]
    return create_map(*entries)


def _crossing_point_map() -> Column:
    """Map each side to the point on it where the interpolated density equals the level."""

    def crossing_fraction(start: str, end: str) -> Column:
        return expr(f"try_divide(level_value - {start}, {end} - {start})")

    offsets_from_sw = {
        "S": (crossing_fraction("sw", "se"), 0),
        "N": (crossing_fraction("nw", "ne"), 1),
        "W": (0, crossing_fraction("sw", "nw")),
        "E": (1, crossing_fraction("se", "ne")),
    }
    x, y, dx, dy = map(col, ("x", "y", "dx", "dy"))
    entries = []
    for side, (x_offset, y_offset) in offsets_from_sw.items():
        entries += [
            lit(side),
            struct((x + x_offset * dx).alias("x"), (y + y_offset * dy).alias("y")),
        ]
    return create_map(*entries)
