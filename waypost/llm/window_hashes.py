"""SimHash fingerprints of sliding windows, with built-in functions only.

A window's fingerprint holds the bits that are set in over half of its features' hashes. Counting
them anew for every window and size would be far too slow. So the bits are counted once per *tile*
of a few features, and those counts are added up in pairs, pairs of pairs and so on. A window is a
run of up to five such blocks. The counters are packed side by side into *lanes* of a few long
integers, so that one addition advances several.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    arrays_zip,
    col,
    explode,
    expr,
    inline,
    lit,
    map_from_arrays,
    sequence,
    shiftleft,
    shiftright,
    struct,
)

from waypost.functions.columns import evaluate_once

FINGERPRINT_BITS = 60
_MAX_BLOCKS = 5
# More in one step would make its generated method too long for the JIT compiler.
_INTEGERS_PER_STEP = 3
# Each size of window, with the size of its blocks, which is also the step between two windows.
STRIDES = {1: 1, 2: 1} | {
    n << level: 1 << level for level in range(5) for n in (3, 4, 5)
}


def stride(size: Column) -> Column:
    """Look a size up in `STRIDES`."""
    return map_from_arrays(lit(list(STRIDES)), lit(list(STRIDES.values())))[size]


@dataclass(frozen=True)
class WindowHasher:
    """Fingerprints windows of up to `largest_size` tiles of `tile` features each."""

    tile: int
    largest_size: int

    def fingerprints(self, texts: DataFrame, sizes: Column) -> DataFrame:
        """Replace each row's feature ``hashes`` by a row per window of each of `sizes` tiles.

        The new columns are the window's first feature ``at``, its ``size`` and its ``fingerprint``.
        """
        passed_on = texts.drop("hashes").columns
        n_blocks = F.size("blocks")
        following = {
            f"block_{n}": F.slice("blocks", n + 1, n_blocks) for n in range(_MAX_BLOCKS)
        }
        runs = inline(arrays_zip(sequence(lit(0), n_blocks), *following.values()))
        windows = (
            self._with_blocks(texts, sizes)
            .withColumn("n_blocks", n_blocks)
            .select("*", runs.alias("first_block", *following))
            .withColumn("size", explode("sizes"))
            .filter("first_block * stride + size <= n_blocks * stride")
            .withColumn("fingerprint", lit(0))
        )
        for first in self._lanes[::_INTEGERS_PER_STEP]:
            bits = map(self._majority, self._lanes[first : first + _INTEGERS_PER_STEP])
            so_far = sum(bits, col("fingerprint"))
            windows = windows.withColumn("fingerprint", evaluate_once(so_far))
        at = col("first_block") * col("stride") * self.tile
        return windows.select(*passed_on, at.alias("at"), "size", "fingerprint")

    @property
    def _lanes(self) -> range:
        """The integers of a block. Number j counts the bits j, j + lane width, and so on.

        There are as many as a lane has bits: the fewest that hold a window's counts and divide the
        fingerprint evenly.
        """
        widths = range(
            (self.tile * self.largest_size).bit_length(), FINGERPRINT_BITS + 1
        )
        return range(next(width for width in widths if FINGERPRINT_BITS % width == 0))

    @property
    def _ones(self) -> int:
        return sum(1 << bit for bit in range(0, FINGERPRINT_BITS, len(self._lanes)))

    def _with_blocks(self, texts: DataFrame, sizes: Column) -> DataFrame:
        """Give each text a row per ``stride``, with its ``blocks`` and their window ``sizes``."""
        levels, source, width = [], "hashes", self.tile
        lanes = [f"(shiftright({{part}}, {j}) & {self._ones})" for j in self._lanes]
        for step in sorted(
            {step for size, step in STRIDES.items() if size <= self.largest_size}
        ):
            name = f"blocks_{step}"
            texts = texts.withColumn(
                name, evaluate_once(_sum_array_blocks(source, width, lanes))
            )
            own_sizes = array_intersect(
                sizes, lit([n for n in STRIDES if STRIDES[n] == step])
            )
            levels.append(struct(lit(step), col(name).alias("blocks"), own_sizes))
            source = name
            width = 2
            lanes = [f"{{part}}[{j}]" for j in self._lanes]
        stacked = inline(array(*levels)).alias("stride", "blocks", "sizes")
        return texts.select("*", stacked).filter("size(sizes) > 0")

    def _majority(self, j: int) -> Column:
        """Return the bits that integer j counts, where over half the window's features have them.

        Every count is raised by so much that it then reaches the top bit of its lane.
        """
        top = len(self._lanes) - 1
        raised_by = (
            f"({(1 << top) - 1} - shiftright(size * {self.tile}, 1)) * {self._ones}"
        )
        counts = [
            f"if(size > stride * {n}, get(block_{n}, {j}), 0)"
            for n in range(_MAX_BLOCKS)
        ]
        raised = expr(" + ".join([raised_by, *counts]))
        return shiftleft(shiftright(raised, top).bitwiseAND(self._ones), j)


def _sum_array_blocks(parts: str, width: int, lanes: list[str]) -> Column:
    """Add up each `width` elements of an array. `lanes` says in SQL what a ``{part}`` adds."""
    fetched = ", ".join(f"{parts}[n * {width} + {k}] AS part_{k}" for k in range(width))
    sums = ", ".join(
        " + ".join(lane.format(part=f"block.part_{k}") for k in range(width))
        for lane in lanes
    )
    numbered = f"array_repeat(0, int(size({parts}) div {width}))"
    blocks = f"transform({numbered}, (_, n) -> struct({fetched}))"
    return expr(f"transform({blocks}, block -> array({sums}))")
