"""Connected components by randomised graph contraction (Bögeholz, Brand and Todor, ICDE 2020).

Each pass merges every node into the neighbour with the lowest hash, itself included. This shrinks
even a long chain by a constant factor, so the number of passes is logarithmic. The first pass
compares node IDs instead of hashes, which collapses every star centred on its smallest node.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from tallymill.operators.joins import skew_aware_join
from tallymill.plans.lineage import materialize, materialize_if_large


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return each ``node`` with its ``component`` (smallest node ID) and the component ``size``.

    ``nodes`` has one column of distinct node IDs. ``edges`` has two columns that reference those
    IDs and is treated as undirected.
    """
    mappings, _ = contract_graph(_to_undirected_edges(edges.toDF("a", "b")))
    return resolve_components(
        [nodes.toDF("node").withColumn("label", col("node")), *mappings]
    )


def contract_graph(
    edges: DataFrame, max_edges: int = 0
) -> tuple[list[DataFrame], DataFrame]:
    """Merge nodes until at most ``max_edges`` of the materialized edges (``a``, ``b``) remain.

    Returns the ``node`` to ``label`` mapping of each pass and the remaining edges between labels.
    """
    mappings = []
    while edges.count() > max_edges:
        labels = materialize_if_large(
            _get_min_neighbour_labels(edges, pass_no=len(mappings) + 1)
        )
        edges = _to_undirected_edges(
            _relabel(_relabel(edges, "a", labels), "b", labels, skewed_like=edges)
        )
        mappings.append(labels)
    return mappings, edges


def resolve_components(mappings: Sequence[DataFrame]) -> DataFrame:
    """Return the final ``component`` and its ``size`` for each ``node`` in the first mapping."""
    # Resolve in reverse so that each join processes only that pass's nodes instead of all nodes.
    labels = mappings[-1]
    for mapping in reversed(mappings[:-1]):
        labels = materialize_if_large(_relabel(mapping, "label", labels))

    components = labels.groupBy("label").agg(
        F.min("node").alias("component"), count("*").alias("size")
    )
    return skew_aware_join(labels, materialize_if_large(components), ["label"]).drop(
        "label"
    )


def _to_undirected_edges(edges: DataFrame) -> DataFrame:
    endpoints = least("a", "b").alias("a"), greatest("a", "b").alias("b")
    return materialize(edges.filter(col("a") != col("b")).select(*endpoints).distinct())


def _get_min_neighbour_labels(edges: DataFrame, pass_no: int) -> DataFrame:
    def rank_endpoint(endpoint_col: str) -> Column:
        rank = lit(0) if pass_no == 1 else xxhash64(lit(pass_no), endpoint_col)
        return struct(rank.alias("rank"), col(endpoint_col).alias("label"))

    min_endpoint = least(rank_endpoint("a"), rank_endpoint("b")).alias("end")
    return (
        edges.select(explode(array("a", "b")).alias("node"), min_endpoint)
        .groupBy("node")
        .agg(F.min("end")["label"].alias("label"))
    )


def _relabel(
    df: DataFrame,
    node_col: str,
    labels: DataFrame,
    skewed_like: DataFrame | None = None,
) -> DataFrame:
    """Replace the nodes in ``node_col`` with their labels, leaving unlabelled nodes unchanged."""
    mapping = labels.select(col("node").alias(node_col), col("label").alias("_new"))
    joined = skew_aware_join(df, mapping, [node_col], "left", skewed_like=skewed_like)
    return joined.withColumn(node_col, coalesce("_new", node_col)).drop("_new")
