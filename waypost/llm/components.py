"""Distributed connected components for graphs of any size."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    xxhash64,
)

from waypost.llm.batches import Batches
from waypost.sources.scratch import Workspace, materialize


def connected_components(edges: DataFrame, edges_per_task: int = 500_000) -> DataFrame:
    """Label each ``node`` of the edge list (``a``, ``b``) with the smallest node in its ``component``.

    Each round contracts every node into the neighbour with the lowest seeded hash, which shrinks
    even a long chain by a constant factor. Once at most `edges_per_task` edges remain, a single
    task finishes the computation. Self-loops are ignored.
    """
    with Workspace() as workspace:
        edges, leader_maps = materialize(_deduplicate_links(edges)), []
        while edges.count() > edges_per_task:
            leader_maps.append(
                materialize(_select_leaders(edges, seed=len(leader_maps)))
            )
            for endpoint in "ab":
                leaders = leader_maps[-1].withColumnRenamed("node", endpoint)
                edges = (
                    edges.join(leaders, endpoint)
                    .withColumn(endpoint, col("leader"))
                    .drop("leader")
                )
            edges = materialize(_deduplicate_links(edges))

        labels = edges.coalesce(1).mapInArrow(
            _label_partition, "node long, component long"
        )
        for leader_map in reversed(leader_maps):
            labels = materialize(
                leader_map.join(
                    labels.withColumnRenamed("node", "leader"), "leader", "left"
                ).select("node", coalesce("component", "leader").alias("component"))
            )
        return workspace.keep(_relabel_by_min_node(labels) if leader_maps else labels)


def find_local_components(
    a: np.ndarray, b: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the nodes of an in-memory edge list and the smallest node in each one's component."""
    nodes, endpoints = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b = np.split(endpoints, 2)
    parent = np.arange(len(nodes))
    while len(a):
        np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        is_unmerged = parent[a] != parent[b]
        a = parent[a[is_unmerged]]
        b = parent[b[is_unmerged]]
    return nodes, nodes[parent]


def _deduplicate_links(edges: DataFrame) -> DataFrame:
    endpoints = [least("a", "b").alias("a"), greatest("a", "b").alias("b")]
    return edges.filter("a != b").select(*endpoints).distinct()


def _select_leaders(edges: DataFrame, seed: int) -> DataFrame:
    endpoints = explode(array("a", "b"))
    leader = min_by("neighbour", xxhash64(lit(seed), "neighbour"))
    neighbours = edges.withColumn("node", endpoints).withColumn("neighbour", endpoints)
    return neighbours.groupBy("node").agg(leader.alias("leader"))


def _relabel_by_min_node(labels: DataFrame) -> DataFrame:
    min_nodes = labels.groupBy("component").agg(F.min("node").alias("smallest"))
    joined = labels.join(materialize(min_nodes), "component")
    return joined.select("node", col("smallest").alias("component"))


def _label_partition(batches: Batches) -> Batches:
    if buffered := list(batches):
        edges = pa.concat_batches(buffered)
        nodes, labels = find_local_components(
            edges["a"].to_numpy(), edges["b"].to_numpy()
        )
        yield pa.record_batch({"node": nodes, "component": labels})
