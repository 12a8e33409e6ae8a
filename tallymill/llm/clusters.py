"""Cluster near-duplicate pairs using connected components."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, struct

from tallymill.operators.components import contract_graph, resolve_components
from tallymill.operators.joins import skew_aware_join
from tallymill.plans.lineage import materialize

EDGE_SCHEMA = "a bigint, b bigint"

# About 100 MB of working arrays.
EDGES_PER_TASK = 1_000_000


def with_cluster_leaders(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add a ``leader`` to each distinct ``node``: its component's minimum ``(first_id, node)``.

    Nodes represent content rather than ids, so different contents that share an id stay separate.
    """
    node_key = struct("first_id", "node")
    members = materialize(
        connected_components(edges).join(nodes.select("node", "first_id"), "node")
    )
    leaders = materialize(
        members.groupBy("component").agg(F.min(node_key).alias("leader"))
    )
    node_leaders = skew_aware_join(members, leaders, ["component"]).select(
        "node", "leader"
    )
    return nodes.join(node_leaders, "node", "left").withColumn(
        "leader", coalesce("leader", node_key)
    )


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Label each ``node`` that has an edge with its ``component``, the smallest reachable node.

    Distributed graph contraction runs until at most ``edges_per_task`` edges remain. A single task
    then processes the remainder, which avoids many further iterations over very little data.
    """
    merges, remaining_edges = contract_graph(
        materialize(edges.toDF("a", "b")), edges_per_task
    )
    last_merge = materialize(
        remaining_edges.coalesce(1).mapInArrow(
            _label_components, "node bigint, label bigint"
        )
    )
    if not merges:
        return last_merge.toDF("node", "component")
    return resolve_components([*merges, last_merge]).select("node", "component")


def union_components(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Merge the components connected by edges from ``a`` to ``b`` using vectorised union-find.

    Both ``roots`` and the result map each index to the smallest member of its component.
    """
    while (unmerged := roots[a] != roots[b]).any():
        a = roots[a[unmerged]]
        b = roots[b[unmerged]]
        roots = roots.copy()
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots


def _label_components(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if endpoints := [
        np.stack([batch["a"].to_numpy(), batch["b"].to_numpy()]) for batch in batches
    ]:
        nodes, indexes = np.unique(np.hstack(endpoints), return_inverse=True)
        roots = union_components(np.arange(len(nodes)), *indexes.reshape(2, -1))
        yield pa.record_batch({"node": nodes, "label": nodes[roots]})
