"""Test density grids, contours, outlines and hotspots against dense or brute-force references."""

from collections import defaultdict

import numpy as np
import pytest

from tests.support import run_sql_definition, rows
from waypost.operators.contours import contour_levels, contour_segments
from waypost.operators.density import density_2d
from waypost.operators.grids import scale_intensity
from waypost.operators.hotspots import label_connected_components
from waypost.operators.outlines import contour_lines
from waypost.plans import maps
from waypost.sources.tables import create_literal_table
from waypost.sources.versions import read_published

GRID_SCHEMA = "ix int, iy int, x double, y double, density double, dx double, dy double, nx int, ny int"
# Maps each cell side to the adjacent cell's (x offset, y offset, shared side).
NEIGHBOUR_BY_SIDE = {
    "E": (1, 0, "W"),
    "W": (-1, 0, "E"),
    "N": (0, 1, "S"),
    "S": (0, -1, "N"),
}

parametrize_datasets = pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])


def reference_density(points, bandwidths, sizes):
    """Compute a linearly binned Gaussian kernel density estimate on a dense grid."""
    axis_densities = []
    for values, h, m in zip(points.T, bandwidths, sizes):
        nodes, step = np.linspace(
            values.min() - 1.5 * h, values.max() + 1.5 * h, m, retstep=True
        )
        radius = min(int(3.4 * h / step), m - 1)
        kernel = np.exp(-0.5 * (np.arange(-radius, radius + 1) * step / h) ** 2)
        kernel /= kernel.sum() * step
        bin_weights = np.maximum(0, 1 - np.abs(values[:, None] - nodes) / step)
        axis_densities.append(
            np.array([np.convolve(w, kernel)[radius : radius + m] for w in bin_weights])
        )
    return axis_densities[0].T @ axis_densities[1] / len(points)


def grid_to_matrix(grid, shape):
    nodes = grid.select("ix", "iy", "density").toArrow()
    matrix = np.zeros(shape)
    np.add.at(
        matrix,
        (nodes["ix"].to_numpy(), nodes["iy"].to_numpy()),
        nodes["density"].to_numpy(),
    )
    return matrix


def matrix_to_grid(spark, matrix):
    matrix = np.array(matrix, dtype=float)
    nodes = [
        (i, j, i, j, v, 1, 1, *matrix.shape)
        for (i, j), v in np.ndenumerate(matrix)
        if v
    ]
    return create_literal_table(spark, nodes, GRID_SCHEMA)


def compute_contour_segments(spark, matrix, *level_values):
    levels = create_literal_table(
        spark, enumerate(level_values, 1), "level_rank int, level_value double"
    )
    return contour_segments(matrix_to_grid(spark, matrix), levels)


def trace_contour_lines(segments):
    """Chain segments sequentially and return (level, ix, iy, sides, line, vertex, closed) rows."""
    segment_by_entry = {(s.level_rank, s.ix, s.iy, s.from_side): s for s in segments}
    successors = {}
    for segment in segments:
        dx, dy, side = NEIGHBOUR_BY_SIDE[segment.to_side]
        entry_key = (segment.level_rank, segment.ix + dx, segment.iy + dy, side)
        successors[segment] = segment_by_entry.get(entry_key)
    predecessors = {target: source for source, target in successors.items()}
    positions, line_counts = {}, defaultdict(int)
    for start in sorted(segments, key=lambda s: (s.ix, s.iy, s.sides)):
        if start in positions:
            continue
        line = [start]
        while successors[line[-1]] not in (None, start):
            line.append(successors[line[-1]])
        is_closed = successors[line[-1]] is not None
        while not is_closed and line[0] in predecessors:
            line.insert(0, predecessors[line[0]])
        line_counts[start.level_rank] += 1
        positions |= {
            s: (line_counts[s.level_rank], n, is_closed) for n, s in enumerate(line, 1)
        }
    return sorted(
        (s.level_rank, s.ix, s.iy, s.sides, *pos) for s, pos in positions.items()
    )


def flood_fill(cells):
    """Map each cell to the minimum cell of its 4-connected component."""
    root_by_cell = {}
    for root in sorted(cells):
        stack = [root]
        while stack:
            i, j = cell = stack.pop()
            if cell in cells and cell not in root_by_cell:
                root_by_cell[cell] = root
                stack += [(i + 1, j), (i - 1, j), (i, j + 1), (i, j - 1)]
    return root_by_cell


@pytest.mark.parametrize(
    ("count", "bandwidths", "sizes"),
    [
        (200, (0.3, 0.05), (600, 300)),
        (200, (1e-4, 1e-4), (20, 2)),
        (1, (0.1, 0.1), (300, 100)),
    ],
)
def test_tiled_density_matches_dense_reference(spark, count, bandwidths, sizes):
    points = np.random.default_rng(2).normal(size=(count, 2))
    points[: count // 3] = points[0]
    invalid_points = [(None, 1.0), (np.nan, 1.0), (1.0, np.inf)]
    df = create_literal_table(
        spark, [*points.tolist(), *invalid_points], "a double, b double"
    )
    actual = grid_to_matrix(density_2d(df, "a", "b", bandwidths, sizes), sizes)
    assert np.allclose(
        actual, reference_density(points, bandwidths, sizes), rtol=1e-9, atol=1e-12
    )


@pytest.mark.parametrize(
    "settings", [{"grid_size": 1}, {"bandwidth": 0}, {"bandwidth": -1}]
)
def test_heatmap_rejects_invalid_settings(spark, tiny_dir, settings):
    with pytest.raises(ValueError, match="must be"):
        maps.post_heatmap(spark, tiny_dir, **settings)


def test_intensity_is_null_for_uniform_density(spark):
    assert rows(scale_intensity(matrix_to_grid(spark, [[2, 2]])), "intensity") == [
        (None,),
        (None,),
    ]


@parametrize_datasets
def test_finest_heatmap_publishes_full_grid_and_returns_summary(
    spark, request, tmp_path, tables
):
    data_dir = request.getfixturevalue(tables)
    points = (
        run_sql_definition(data_dir, "mapped_posts")
        .df()
        .dropna()[["lon", "lat"]]
        .to_numpy()
    )
    expected = reference_density(points, (0.5, 0.5), (2000, 2000))
    expected[expected < 0.001] = 0

    overview = maps.post_heatmap_finest(
        spark, data_dir, output_dir=str(tmp_path)
    ).collect()
    assert np.allclose(
        grid_to_matrix(read_published(spark, str(tmp_path)), expected.shape), expected
    )
    assert sum(block.n_nodes for block in overview) == np.count_nonzero(expected)
    for i, j, *actual in overview:
        block = expected[20 * i : 20 * i + 20, 20 * j : 20 * j + 20]
        assert actual == pytest.approx(
            [(block > 0).sum(), block[block > 0].mean(), block.max()]
        )


@parametrize_datasets
def test_local_density_approximates_exact_kde(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    result = maps.post_local_density(spark, data_dir)
    mapped_posts = run_sql_definition(data_dir, "mapped_posts").select(
        "post_id", "lat", "lon"
    )
    assert rows(result.drop("density")) == sorted(mapped_posts.fetchall())

    posts = result.toPandas()
    points = posts[["longitude", "latitude"]].to_numpy()
    squared_distances = ((points[:, None] - points) ** 2).sum(axis=2)
    exact = np.exp(-squared_distances / (2 * 0.3**2)).mean(axis=1) / (
        2 * np.pi * 0.3**2
    )
    assert np.abs(posts.density - exact).max(skipna=False) <= 0.01 * exact.max()
    assert posts.groupby(["longitude", "latitude"]).density.nunique().max() == 1


def test_contour_levels_are_strictly_within_density_range(spark):
    sparse_levels = contour_levels(matrix_to_grid(spark, [[0, 11], [12, 20]]))
    assert rows(sparse_levels) == [(rank, 2.0 * rank) for rank in range(1, 10)]
    dense_levels = contour_levels(matrix_to_grid(spark, [[10, 11], [12, 20]]))
    assert rows(dense_levels) == [(rank, 10.0 + rank) for rank in range(1, 10)]
    assert contour_levels(matrix_to_grid(spark, [[3, 3], [3, 3]])).count() == 0


@pytest.mark.parametrize(
    ("corners", "level", "expected"),
    [
        ([[0, 0], [1, 1]], 0.5, [("NS", 0.5, 1, 0.5, 0, "N")]),
        ([[1, 0], [0, 0]], 1.0, [("SW", 0, 0, 0, 0, "S")]),
        (
            [[1, 0], [0, 1]],
            0.5,
            [("ES", 1, 0.5, 0.5, 0, "S"), ("NW", 0.5, 1, 0, 0.5, "N")],
        ),
        (
            [[1, 0], [0, 1]],
            0.75,
            [("EN", 1, 0.75, 0.75, 1, "N"), ("SW", 0.25, 0, 0, 0.25, "S")],
        ),
    ],
)
def test_contour_segments_for_single_cell(spark, corners, level, expected):
    actual = compute_contour_segments(spark, corners, level)
    assert rows(actual, "sides", "x0", "y0", "x1", "y1", "from_side") == expected


def test_closed_contour_is_counter_clockwise_around_peak(spark):
    ring = contour_lines(
        compute_contour_segments(spark, [[0, 0, 0], [0, 1, 0], [0, 0, 0]], 0.5)
    )
    assert rows(ring, "vertex_no", "x", "y") == [
        (1, 0.5, 1),
        (2, 1, 0.5),
        (3, 1.5, 1),
        (4, 1, 1.5),
    ]


def test_contour_lines_are_chained_across_tile_levels(spark):
    segments = compute_contour_segments(
        spark, np.random.default_rng(3).random((30, 30)), 0.3, 0.5
    )
    lines = contour_lines(segments, tile_size=3)
    assert rows(lines.drop("x", "y")) == trace_contour_lines(segments.collect())


@parametrize_datasets
def test_contour_polygons_connect_all_segments_in_order(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    segments = run_sql_definition(data_dir, "post_density_contours").df()
    vertices = maps.contour_polygons(spark, data_dir).toPandas()
    joined = vertices.merge(segments).sort_values("vertex_no")
    assert len(joined) == len(segments) == len(vertices)
    for _, line in joined.groupby(["level_rank", "line_no"]):
        starts = line[["x", "y"]].to_numpy()
        ends = line[["x0", "y0"]].to_numpy() + line[["x1", "y1"]].to_numpy() - starts
        assert line.vertex_no.tolist() == list(range(1, len(line) + 1))
        assert np.allclose(starts[1:], ends[:-1], rtol=0, atol=1e-9)
        assert set(line.is_closed) == {
            np.allclose(starts[0], ends[-1], rtol=0, atol=1e-9)
        }


def test_connected_components_are_merged_across_tile_levels(spark):
    noise = set(
        map(
            tuple,
            np.argwhere(np.random.default_rng(4).random((30, 30)) < 0.58).tolist(),
        )
    )
    snake = {
        (i, j)
        for i in range(30)
        for j in range(30)
        if i % 2 == 0 or j == i % 4 // 2 * 29
    }
    shapes = {"noise": noise, "snake": snake}
    cells = [(name, *cell) for name, shape in shapes.items() for cell in shape]
    labelled = label_connected_components(
        create_literal_table(spark, cells, "g string, ix int, iy int"), ["g"], 3
    )
    assert rows(labelled) == sorted(
        (name, *cell, *root)
        for name in shapes
        for cell, root in flood_fill(shapes[name]).items()
    )


@parametrize_datasets
def test_hotspots_match_flood_fill_reference(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    raster = run_sql_definition(data_dir, "post_density_raster").df()
    cells = list(zip(raster.ix, raster.iy))
    raster[["first_ix", "first_iy"]] = list(map(flood_fill(set(cells)).get, cells))
    raster["mass"] = (
        raster.density * (raster.east - raster.west) * (raster.north - raster.south)
    )
    bbox_aggs = {"west": "min", "east": "max", "south": "min", "north": "max"}
    expected = raster.groupby(["first_ix", "first_iy"], as_index=False).agg(
        {"ix": "size", "density": "max", "mass": "sum", **bbox_aggs}
    )
    assert np.allclose(
        rows(maps.density_hotspots(spark, data_dir)), expected, rtol=1e-9
    )
