"""Brute-force reference implementations used to verify the algorithms in tests."""

import math
from collections.abc import Iterable, Sequence
from datetime import datetime, timedelta
from statistics import fmean


def reference_sessions(
    events: Iterable[tuple[str, datetime]], gap: timedelta
) -> list[tuple]:
    """Return (key, start time, end time, event count) for each session."""
    sessions = []
    for key, event_time in sorted(events):
        if sessions and sessions[-1][0] == key and event_time - sessions[-1][2] <= gap:
            _, start_time, _, n_events = sessions.pop()
            sessions.append((key, start_time, event_time, n_events + 1))
        else:
            sessions.append((key, event_time, event_time, 1))
    return sessions


def reference_components(nodes: Iterable, edges: Iterable[tuple]) -> list[tuple]:
    """Return (node, smallest node in its connected component, component size) for each node."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        merged = components[a] | components[b]
        components.update(dict.fromkeys(merged, merged))
    return [
        (node, min(component), len(component)) for node, component in components.items()
    ]


def reference_kmeans(
    points: Sequence, centroids: Sequence, n_iterations: int
) -> list[tuple[int, float]]:
    """Return (1-based cluster id, squared distance to its centroid) for each point."""
    centroids = list(centroids)

    def assign_cluster(point):
        distances = [math.dist(point, centroid) ** 2 for centroid in centroids]
        return next(
            (k, d) for k, d in enumerate(distances, 1) if d <= min(distances) + 1e-9
        )

    for _ in range(n_iterations):
        assignments = [assign_cluster(point)[0] for point in points]
        for cluster_id in set(assignments):
            members = [
                point
                for point, k in zip(points, assignments, strict=True)
                if k == cluster_id
            ]
            centroids[cluster_id - 1] = [
                fmean(values) for values in zip(*members, strict=True)
            ]
    return [assign_cluster(point) for point in points]


def area_under_curve(positives: Sequence[float], negatives: Sequence[float]) -> float:
    """Return ROC AUC: the probability that a positive outscores a negative. Ties count as half."""
    return fmean((p > n) + (p == n) / 2 for p in positives for n in negatives)
