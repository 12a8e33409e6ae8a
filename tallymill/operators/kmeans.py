"""Lloyd's k-means with caller-supplied initial centres and deterministic tie-breaking.

MLlib chooses its own initial centres, so its cluster numbers change between runs. Here each cluster
number always corresponds to the same initial centre.
"""

from collections.abc import Sequence
from functools import reduce
from operator import add

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_min, coalesce, col, element_at, lit, when

from tallymill.plans.lineage import with_pushdown_barrier, materialize

TIE_TOLERANCE = 1e-9

Centres = Sequence[Sequence[float]]


def kmeans(
    points: DataFrame,
    feature_cols: Sequence[str],
    centres: Centres,
    max_iterations: int,
) -> DataFrame:
    """Add a 1-based ``cluster_no`` and the ``squared_distance`` to that cluster's centre.

    Each iteration runs one aggregation that returns a row per centre. An empty cluster keeps its
    previous centre.
    """
    points = materialize(points)
    distances = _squared_distances(feature_cols, len(centres))
    cluster_no = _nearest_centre_number(col("_distances"), len(centres))

    def assign_clusters(centres: Centres) -> DataFrame:
        # Pass the centres as a column, not inlined literals, so iterations reuse the compiled code.
        df = with_pushdown_barrier(
            points, _centres=lit(np.ravel(centres).astype(float))
        )
        return df.withColumn("_distances", distances).withColumn(
            "cluster_no", cluster_no
        )

    for _ in range(max_iterations):
        clusters = assign_clusters(centres).groupBy("cluster_no")
        means = {
            cluster: mean for cluster, *mean in clusters.avg(*feature_cols).collect()
        }
        new_centres = [
            means.get(cluster, centre) for cluster, centre in enumerate(centres, 1)
        ]
        if new_centres == centres:
            break
        centres = new_centres
    distance = element_at("_distances", col("cluster_no")).alias("squared_distance")
    return assign_clusters(centres).select(*points.columns, "cluster_no", distance)


def _squared_distances(feature_cols: Sequence[str], n_centres: int) -> Column:
    """Return an array of squared distances to each centre in the flattened ``_centres`` column."""

    def build_distance_expr(centre_idx: int) -> Column:
        indexed_cols = enumerate(feature_cols, start=centre_idx * len(feature_cols))
        diffs = [col(name) - col("_centres")[idx] for idx, name in indexed_cols]
        return reduce(add, (diff * diff for diff in diffs))

    return array(*map(build_distance_expr, range(n_centres)))


def _nearest_centre_number(distances: Column, n_centres: int) -> Column:
    """Return the nearest centre's 1-based number, using the lowest for ties within tolerance."""
    threshold = array_min(distances) + TIE_TOLERANCE
    return coalesce(
        *(when(distances[idx] <= threshold, idx + 1) for idx in range(n_centres))
    )
