"""Random forest training on one-hot features without materializing the indicator columns.

MLlib stores one value per row and indicator, and scans them at every depth. A row sets only one
indicator per categorical column, so label sums per category are enough to evaluate all its splits.
Here each depth is one grouped aggregation whose per-row cost is independent of the cardinality.
"""

import json
import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrow_udf, least, lit, max_by, struct, when

import waypost
from waypost.operators.features import uniform
from waypost.sources.scratch import Workspace, materialize, new_scratch_path
from waypost.sources.tables import create_literal_table

cloudpickle.register_pickle_by_value(waypost)

# As in MLlib, bin edges are computed from a sample of about this size. Training uses all rows.
_BIN_EDGE_SAMPLE_ROWS = 10_000
# A task holds 24 bytes per (node, slot) cell. A depth that exceeds this limit takes several passes.
_MOST_CELLS_PER_PASS = 4_000_000
# The probability of sampling a row more often than this is below double precision.
_MAX_BOOTSTRAP_COUNT = 20
# Passing single rows to NumPy costs several times more than summing them, so pack them in blocks.
_ROWS_PER_BLOCK = 128
# Large enough that even the deepest nodes get many rows per batch.
_BLOCKS_PER_BATCH = 2048

_NODE_STATS = ("n", "total", "squares")
_HISTOGRAM_SCHEMA = (
    "node long, feature long, slot long, n double, total double, squares double"
)
_WHOLE_NODE, _NO_FEATURE = -1, -2
_SAVED_NODES_SCHEMA = (
    "treeID int, nodeData struct<id: int, prediction: double, impurity: double,"
    " impurityStats: array<double>, rawCount: bigint, gain: double,"
    " leftChild: int, rightChild: int,"
    " split: struct<featureIndex: int, leftCategoriesOrThreshold: array<double>,"
    " numCategories: int>>"
)


@dataclass(frozen=True)
class _Slot:
    """A histogram slot (one numeric bin or one category) and its candidate split.

    A row's slot for `column` is in `right` when its `feature` value is above `threshold`.
    """

    column: int
    feature: int
    threshold: float = math.inf
    right: range = range(0)


@dataclass
class _Node:
    """A tree node and its `_NODE_STATS`. Once split, its children are at `left` and `left` + 1."""

    tree: int
    sums: Sequence[float] = (0.0, 0.0, 0.0)
    split: _Slot | None = None
    gain: float = -1.0
    left: int = -1


def train_random_forest(
    settings: RandomForestRegressor,
    rows: DataFrame,
    sizes: Mapping[str, int],
    n_rows: int,
) -> tuple[RandomForestRegressionModel, Column]:
    """Fit the forest configured by `settings`, using MLlib's algorithm but different random draws.

    `rows` must contain the label, ``draw`` and the columns in `sizes`. A column of size 2 or more
    is a category index with that cardinality; any other is numeric. The returned model scores
    vectors of these columns in the same order, one-hot encoded with the last category as all
    zeros. The returned expression computes the same predictions directly from the columns.
    """
    numeric_cols = [name for name, size in sizes.items() if size < 2]
    bin_edges = _compute_bin_edges(settings, rows, numeric_cols, n_rows)
    slots, slot_offsets = _build_slot_layout(sizes, bin_edges)
    features = np.array([slot.feature for slot in slots])
    n_features = int(features.max()) + 1
    record = np.dtype(
        [
            ("label", float),
            ("slots", np.min_scalar_type(len(slots)), (len(sizes) + 1,)),
            ("draws", np.uint8, (settings.getNumTrees(),)),
        ]
    )
    build_histograms = partial(
        _build_node_histograms,
        record=record,
        features=features,
        columns=np.array([slot.column for slot in slots]),
        n_candidates=_feature_subset_size(settings, n_features),
        seed=settings.getSeed(),
    )
    nodes = [_Node(tree) for tree in range(settings.getNumTrees())]
    frontier = range(len(nodes))
    nodes_per_pass = max(_MOST_CELLS_PER_PASS // len(slots), 1)
    with Workspace():
        bagged_df = materialize(
            _pack_bootstrap_samples(settings, rows, slot_offsets, bin_edges, record)
        )
        for depth in range(max(settings.getMaxDepth(), 1)):
            routes, is_last_depth = (
                _build_routing_table(nodes),
                depth + 1 >= settings.getMaxDepth(),
            )
            for start in range(0, len(frontier), nodes_per_pass):
                node_ids = frontier[start : start + nodes_per_pass]
                trees = {nodes[node_id].tree for node_id in node_ids}
                histograms = bagged_df.mapInArrow(
                    partial(
                        build_histograms,
                        routes=routes,
                        trees=trees,
                        wanted=node_ids,
                        last=is_last_depth,
                    ),
                    _HISTOGRAM_SCHEMA,
                )
                for node_id, best in sorted(
                    _find_best_splits(settings, histograms, n_rows).collect()
                ):
                    node = nodes[node_id]
                    node.sums = best.whole
                    if best.gain is not None and depth < settings.getMaxDepth():
                        node.split, node.gain, node.left = (
                            slots[best.slot],
                            best.gain,
                            len(nodes),
                        )
                        part, rest = _Node(node.tree, best.part), _Node(
                            node.tree, best.rest
                        )
                        nodes += (
                            [rest, part]
                            if best.slot in node.split.right
                            else [part, rest]
                        )
            frontier = range(frontier.stop, len(nodes))
    model = _to_mllib_model(rows.sparkSession, settings, nodes, n_features)
    return model, _build_prediction_expr(
        nodes, settings.getNumTrees(), slot_offsets, numeric_cols
    )


def _compute_bin_edges(
    settings: RandomForestRegressor,
    rows: DataFrame,
    numeric_cols: Sequence[str],
    n_rows: int,
) -> dict[str, np.ndarray]:
    if not numeric_cols:
        return {}
    n_bins = min(settings.getMaxBins(), n_rows)
    sample_fraction = max(n_bins**2, _BIN_EDGE_SAMPLE_ROWS) / n_rows
    sample_df = rows.filter(uniform(settings.getSeed(), ["draw"]) < sample_fraction)
    table = sample_df.select(
        *(F.col(name).cast("double") for name in numeric_cols)
    ).toArrow()
    return {
        name: _equal_frequency_edges(col.to_numpy(), n_bins)
        for name, col in zip(numeric_cols, table.columns)
    }


def _equal_frequency_edges(sample: np.ndarray, n_bins: int) -> np.ndarray:
    """Return approximately equal-frequency bin edges, at midpoints between adjacent values."""
    values, counts = np.unique(sample, return_counts=True)
    midpoints = (values[:-1] + values[1:]) / 2
    if len(values) <= n_bins:
        return midpoints
    edges, cumulative_counts = [], np.cumsum(counts)
    for midpoint, current_count, next_count in zip(
        midpoints, cumulative_counts, cumulative_counts[1:]
    ):
        target = (len(edges) + 1) * len(sample) / n_bins
        if abs(current_count - target) < abs(next_count - target):
            edges.append(midpoint)
    return np.array(edges)


def _build_slot_layout(
    sizes: Mapping[str, int], bin_edges: Mapping[str, np.ndarray]
) -> tuple[list[_Slot], dict[str, int]]:
    """Return the slots of all columns and each column's start offset. Slot 0 counts every row."""
    slots = [_Slot(0, _WHOLE_NODE)]
    slot_offsets = {}
    feature_ids = count()
    for column, (name, size) in enumerate(sizes.items(), 1):
        slot_offsets[name] = start = len(slots)
        if name in bin_edges:
            feature = next(feature_ids)
            stop = start + len(bin_edges[name]) + 1
            for slot, edge in enumerate([*bin_edges[name], math.inf], start):
                slots.append(_Slot(column, feature, edge, range(slot + 1, stop)))
        else:
            for slot in range(start, start + size - 1):
                slots.append(
                    _Slot(column, next(feature_ids), 0.5, range(slot, slot + 1))
                )
            slots.append(_Slot(column, _NO_FEATURE))
    return slots, slot_offsets


def _feature_subset_size(settings: RandomForestRegressor, n_features: int) -> int:
    """Return the number of candidate features per node. Each one-hot indicator counts as one."""
    strategy = settings.getFeatureSubsetStrategy().lower()
    size_by_strategy = {
        "auto": n_features if settings.getNumTrees() == 1 else n_features / 3,
        "all": n_features,
        "onethird": n_features / 3,
        "sqrt": math.sqrt(n_features),
        "log2": max(math.log2(n_features), 1),
    }
    if strategy.isdigit():
        return min(int(strategy), n_features)
    return math.ceil(
        size_by_strategy[strategy]
        if strategy in size_by_strategy
        else float(strategy) * n_features
    )


def _pack_bootstrap_samples(
    settings: RandomForestRegressor,
    rows: DataFrame,
    slot_offsets: Mapping[str, int],
    bin_edges: Mapping[str, np.ndarray],
    record: np.dtype,
) -> DataFrame:
    """Pack each row's label, slot per column and bootstrap count per tree into binary blocks.

    The counts come from hashing the row's ``draw``, so they don't depend on order or partitioning.
    """
    rate = settings.getSubsamplingRate()
    trees = range(settings.getNumTrees())
    poisson_pmf = [
        math.exp(-rate) * rate**k / math.factorial(k)
        for k in range(_MAX_BOOTSTRAP_COUNT)
    ]
    cdf = np.cumsum(poisson_pmf if settings.getBootstrap() else [1 - rate])

    def pack_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matrix = batch["row"].flatten().to_numpy().reshape(len(batch), -1).T.copy()
            (label,), values, uniforms = np.split(matrix, [1, 1 + len(slot_offsets)])
            packed = np.zeros(len(batch), record)
            packed["label"] = label
            for column, ((name, start), value) in enumerate(
                zip(slot_offsets.items(), values), 1
            ):
                bins = (
                    bin_edges[name].searchsorted(value) if name in bin_edges else value
                )
                packed["slots"][:, column] = start + bins
            bootstrap_counts = np.zeros(uniforms.shape, np.uint8)
            for bound in cdf[cdf <= uniforms.max()]:
                bootstrap_counts += uniforms >= bound
            packed["draws"] = bootstrap_counts.T
            data, block_size = packed.tobytes(), _ROWS_PER_BLOCK * record.itemsize
            blocks = [
                data[offset : offset + block_size]
                for offset in range(0, len(data), block_size)
            ]
            yield pa.record_batch({"block": blocks})

    row = array(
        *(
            F.col(name).cast("double")
            for name in (settings.getLabelCol(), *slot_offsets)
        ),
        *(uniform(settings.getSeed(), ["draw", lit(tree)]) for tree in trees),
    )
    return rows.select(row.alias("row")).mapInArrow(pack_batches, "block binary")


def _unpack_blocks(
    batches: Iterable[pa.RecordBatch], record: np.dtype
) -> Iterator[tuple]:
    """Yield (labels, slots by column, bootstrap counts by tree) for each chunk of blocks."""
    for batch in batches:
        for offset in range(0, len(batch), _BLOCKS_PER_BATCH):
            blocks = batch["block"].slice(offset, _BLOCKS_PER_BATCH).to_pylist()
            packed = np.frombuffer(b"".join(blocks), record)
            yield packed["label"].astype(float), packed["slots"].T.copy(), packed[
                "draws"
            ].T.copy()


def _build_routing_table(nodes: Sequence[_Node]) -> dict[int, tuple[int, int, range]]:
    """Map each internal node to its left child, its split column and the slots that go right."""
    return {
        node_id: (node.left, node.split.column, node.split.right)
        for node_id, node in enumerate(nodes)
        if node.split
    }


def _route_rows_to_leaves(
    routes: Mapping[int, tuple], slots: np.ndarray, node: int, rows: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    """Route `rows` down from `node`, and yield each leaf reached along with its row indexes."""
    if node not in routes:
        yield node, rows
        return
    left_child, column, right_slots = routes[node]
    row_slots = slots[column].take(rows)
    goes_right = (right_slots.start <= row_slots) & (row_slots < right_slots.stop)
    for child, child_rows in enumerate(
        (rows.compress(~goes_right), rows.compress(goes_right)), left_child
    ):
        if len(child_rows):
            yield from _route_rows_to_leaves(routes, slots, child, child_rows)


def _build_node_histograms(
    batches: Iterable[pa.RecordBatch],
    *,
    record: np.dtype,
    features: np.ndarray,
    columns: np.ndarray,
    n_candidates: int,
    seed: int,
    routes: Mapping[int, tuple],
    trees: Iterable[int],
    wanted: range,
    last: bool,
) -> Iterator[pa.RecordBatch]:
    """Aggregate a partition's label stats per `wanted` node and slot, for its candidate features.

    The gain doesn't need sums of squares, so they are only computed per node. At the `last` depth
    they are also computed per slot, because the children get no pass of their own.
    """
    slot_mask = np.zeros((len(wanted), len(features)), bool)
    for node_mask, node_id in zip(slot_mask, wanted):
        feature_ranks = np.random.default_rng([seed % 2**64, node_id]).permutation(
            features.max() + 1
        )
        node_mask[:] = (features >= 0) & (
            feature_ranks.take(features, mode="clip") < n_candidates
        )
    candidate_columns = [
        np.unique(columns[node_mask]).tolist() for node_mask in slot_mask
    ]
    slot_mask[:, 0] = True

    # Store `n` in the real part and `total` in the imaginary part, so one addition updates both.
    packed_sums = np.zeros(slot_mask.shape, complex)
    sum_squares = np.zeros(slot_mask.shape)
    for labels, slots, bootstrap_counts in _unpack_blocks(batches, record):
        for tree in trees:
            for node_id, rows in _route_rows_to_leaves(
                routes, slots, tree, np.flatnonzero(bootstrap_counts[tree] > 0)
            ):
                if node_id not in wanted:
                    continue
                node_offset = node_id - wanted.start
                node_labels = labels.take(rows)
                row_stats = bootstrap_counts[tree].take(rows).astype(complex)
                row_stats.imag = weighted_labels = row_stats.real * node_labels
                weighted_squares = weighted_labels * node_labels
                packed_sums[node_offset, 0] += row_stats.sum()
                sum_squares[node_offset, 0] += weighted_squares.sum()
                for column in candidate_columns[node_offset]:
                    row_slots = slots[column].take(rows).astype(np.intp)
                    np.add.at(packed_sums[node_offset], row_slots, row_stats)
                    if last:
                        np.add.at(sum_squares[node_offset], row_slots, weighted_squares)

    output_mask = slot_mask & (packed_sums.real > 0)
    node_offsets, slot_ids = (
        np.ascontiguousarray(axis) for axis in np.nonzero(output_mask)
    )
    stats = [
        stat[output_mask] for stat in (packed_sums.real, packed_sums.imag, sum_squares)
    ]
    yield pa.record_batch(
        [node_offsets + wanted.start, features[slot_ids], slot_ids, *stats],
        ["node", "feature", "slot", *_NODE_STATS],
    )


def _find_best_splits(
    settings: RandomForestRegressor, histograms: DataFrame, n_rows: int
) -> DataFrame:
    """Find each ``node``'s split with the largest variance reduction. Ties go to the lowest slot.

    ``part`` holds the cumulative stats of a feature's slots up to that one, ``rest`` the remainder,
    and ``whole`` the node totals. ``gain`` is null if there is no valid split.
    """
    node_window = Window.partitionBy("node")
    cumulative_window = Window.partitionBy("node", "feature").orderBy("slot")
    part = F.col("part")
    rest = F.col("rest")
    whole = F.col("whole")
    gain = part[0] * rest[0] * ((part[1] / part[0] - rest[1] / rest[0]) / whole[0]) ** 2
    min_instances = max(
        settings.getMinInstancesPerNode(),
        settings.getMinWeightFractionPerNode() * n_rows,
    )
    tolerance = whole[2] / whole[0] * math.ulp(1)
    valid_gain = when((gain > tolerance) & (gain >= settings.getMinInfoGain()), gain)
    # Compare gains in single precision so that ties don't depend on summation order.
    sort_key = struct(F.col("gain").cast("float"), -F.col("slot"))
    return (
        histograms.groupBy("node", "feature", "slot")
        .agg(*(F.sum(name).alias(name) for name in _NODE_STATS))
        .withColumn(
            "whole",
            F.max(when(F.col("slot") == 0, array(*_NODE_STATS))).over(node_window),
        )
        .withColumn(
            "part",
            array(*(F.sum(name).over(cumulative_window) for name in _NODE_STATS)),
        )
        .withColumn(
            "rest", array(*(whole[i] - part[i] for i in range(len(_NODE_STATS))))
        )
        .withColumn("gain", when(least(part[0], rest[0]) >= min_instances, valid_gain))
        .groupBy("node")
        .agg(
            max_by(struct("slot", "gain", "part", "rest", "whole"), sort_key).alias(
                "best"
            )
        )
    )


def _build_prediction_expr(
    nodes: Sequence[_Node],
    n_trees: int,
    slot_offsets: Mapping[str, int],
    numeric_cols: Sequence[str],
) -> Column:
    """Build an expression for the mean tree prediction from numeric and category index columns."""
    input_cols, split_rules = list(slot_offsets), []
    # A value in (`low`, `high`] goes right. A leaf points to itself.
    for node_id, node in enumerate(nodes):
        if node.split is None:
            split_rules.append((node_id, 0, math.inf, math.inf))
            continue
        col_index = node.split.column - 1
        if input_cols[col_index] in numeric_cols:
            split_rules.append((node.left, col_index, node.split.threshold, math.inf))
        else:
            category_index = (
                node.split.right.start - slot_offsets[input_cols[col_index]]
            )
            split_rules.append(
                (node.left, col_index, category_index - 1, category_index)
            )
    left, column, low, high = map(np.array, zip(*split_rules))
    node_means = np.array(
        [total / n if n else 0.0 for n, total, _ in (node.sums for node in nodes)]
    )

    @arrow_udf("double")
    def score(rows: pa.Array) -> pa.Array:
        values = rows.flatten().to_numpy()
        offsets = np.arange(len(rows)) * len(input_cols)
        total = np.zeros(len(rows))
        for tree in range(n_trees):
            node, prev_node = np.full(len(rows), tree), None
            while not np.array_equal(node, prev_node):
                value = values.take(offsets + column.take(node))
                prev_node = node
                node = left.take(node) + (
                    (low.take(node) < value) & (value <= high.take(node))
                )
            total += node_means.take(node)
        return pa.array(total / n_trees)

    return score(array(*(F.col(name).cast("double") for name in input_cols)))


def _to_mllib_model(
    spark: SparkSession,
    settings: RandomForestRegressor,
    nodes: Sequence[_Node],
    n_features: int,
) -> RandomForestRegressionModel:
    """Save the trees in MLlib's format and load them back for scoring, persistence and inspection."""

    def build_metadata_json(model_type: str, params: dict, **sizes: int) -> str:
        metadata = {
            "class": f"org.apache.spark.ml.regression.{model_type}RegressionModel",
            **sizes,
        }
        metadata |= {"uid": settings.uid, "timestamp": 0, "sparkVersion": spark.version}
        return json.dumps(metadata | {"paramMap": params, "defaultParamMap": {}})

    trees = range(settings.getNumTrees())
    path = new_scratch_path(spark, "forest")
    params = {param.name: value for param, value in settings.extractParamMap().items()}
    forest_metadata = build_metadata_json(
        "RandomForest", params, numFeatures=n_features, numTrees=len(trees)
    )
    create_literal_table(spark, [(forest_metadata,)], "value string").coalesce(
        1
    ).write.text(f"{path}/metadata")
    trees_metadata = [
        (tree, build_metadata_json("DecisionTree", {}), 1.0) for tree in trees
    ]
    for name, records, schema in (
        (
            "treesMetadata",
            trees_metadata,
            "treeID int, metadata string, weights double",
        ),
        ("data", _serialize_nodes(nodes), _SAVED_NODES_SCHEMA),
    ):
        create_literal_table(spark, records, schema).coalesce(1).write.parquet(
            f"{path}/{name}"
        )
    return RandomForestRegressionModel.load(path)


def _serialize_nodes(nodes: Sequence[_Node]) -> Iterator[tuple]:
    id_counters = {node.tree: count() for node in nodes}
    node_ids = [next(id_counters[node.tree]) for node in nodes]
    for node_id, node in zip(node_ids, nodes):
        n, total, sum_squares = node.sums
        mean, variance = (
            (total / n, (sum_squares - total * total / n) / n) if n else (0.0, 0.0)
        )
        children, split = (-1, -1), (-1, [], -1)
        if node.split:
            children = node_ids[node.left : node.left + 2]
            split = (node.split.feature, [node.split.threshold], -1)
        yield node.tree, (
            node_id,
            mean,
            variance,
            node.sums,
            int(n),
            node.gain,
            *children,
            split,
        )
