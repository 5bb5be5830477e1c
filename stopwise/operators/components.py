"""Connected components of a graph of any size and diameter."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from stopwise.functions.expressions import named_columns
from stopwise.operators.arrays import numbers
from stopwise.operators.joins import skew_lookup_join
from stopwise.runtime.scratch import materialize, release

EDGES_PER_TASK = 500_000


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Label each ``node`` found in ``source`` or ``target`` with the minimum node id of its ``component``.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): each node merges into the neighbour with the smallest
    hash, which removes a constant fraction of the nodes per iteration, even on long chains and around hubs. Once at
    most ``edges_per_task`` edges remain, a single task labels them, and the labels are propagated back through the
    contractions.
    """
    edges = _deduplicate_edges(edges)
    contractions = []
    while edges.count() > edges_per_task:
        representatives = _choose_representatives(edges, seed=len(contractions))
        contractions.append(representatives)
        previous_edges = edges
        for end, other_end in (("source", "target"), ("target", "source")):
            edges = edges.join(
                representatives.withColumnRenamed("node", end), end
            ).selectExpr(f"leader AS {end}", other_end)
        edges = _deduplicate_edges(edges.filter("source <> target"))
        release(previous_edges)

    labels = edges.coalesce(1).mapInArrow(
        _label_remaining_components, "node BIGINT, component BIGINT"
    )
    for representatives in reversed(contractions):
        joined = representatives.join(
            labels.withColumnRenamed("node", "leader"), "leader", "left"
        )
        previous_labels = labels
        labels = materialize(
            joined.selectExpr("node", "nvl(component, leader) AS component"), "labels"
        )
        release(previous_labels, representatives)
    if contractions:
        min_nodes = labels.groupBy("component").agg(*named_columns(least="min(node)"))
        labels = skew_lookup_join(labels, min_nodes, "component").selectExpr(
            "node", "least AS component"
        )
    components = materialize(labels, "components")
    release(edges)
    return components


def label_components(edges: np.ndarray, num_nodes: int) -> np.ndarray:
    """Label nodes 0 to ``num_nodes`` - 1 with the minimum node id of their component, given a (2, n) array of edges.

    Runs a vectorised union-find inside a task: links each root to its smallest adjacent root, compresses the paths, and
    repeats until no edge connects two trees.
    """
    parent = np.arange(num_nodes)
    while edges.size:
        np.minimum.at(parent, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        edges = parent[edges]
        edges = edges[:, edges[0] != edges[1]]
    return parent


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    canonical_edges = edges.selectExpr(
        "least(source, target) AS source", "greatest(source, target) AS target"
    )
    return materialize(canonical_edges.distinct(), "edges")


def _choose_representatives(edges: DataFrame, seed: int) -> DataFrame:
    min_hash_neighbours = (
        edges.selectExpr(
            "stack(2, source, target, target, source) AS (node, neighbour)"
        )
        .groupBy("node")
        .agg(*named_columns(best=f"min_by(neighbour, xxhash64({seed}, neighbour))"))
    )
    representative_sql = (
        f"if(xxhash64({seed}, best) < xxhash64({seed}, node), best, node)"
    )
    return materialize(
        min_hash_neighbours.select("node", *named_columns(leader=representative_sql)),
        "leaders",
    )


def _label_remaining_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    edge_arrays = [
        np.stack([numbers(batch["source"]), numbers(batch["target"])])
        for batch in batches
    ]
    if edge_arrays:
        nodes, edges = np.unique(np.hstack(edge_arrays), return_inverse=True)
        yield pa.record_batch(
            {
                "node": nodes,
                "component": nodes[label_components(edges.reshape(2, -1), len(nodes))],
            }
        )
