"""Brute-force reference implementations for results that are hard to express in SQL."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

import numpy as np


def trace_ancestors(
    node: str, parents: Mapping[str, str | None]
) -> tuple[list[str], bool]:
    """Return the path from a node up through its ancestors, and whether it reaches a cycle."""
    path = [node]
    while (parent := parents[path[-1]]) in parents:
        if parent in path:
            return path, True
        path.append(parent)
    return path, False


def least_connected(memberships: Iterable[tuple[str, str]]) -> dict[str, str]:
    """Map each member to the smallest member of its connected component, linked by shared items."""
    members_by_item: dict[str, set[str]] = {}
    for member, item in memberships:
        members_by_item.setdefault(item, set()).add(member)
    components: list[set[str]] = []
    for members in members_by_item.values():
        merged = members.union(
            *(component for component in components if component & members)
        )
        components = [
            *(component for component in components if not component & members),
            merged,
        ]
    return {member: min(component) for component in components for member in component}


def assert_clusters_converged(
    points: list[tuple], cluster_ids: list[int], centroid_distances: list[float], k: int
) -> None:
    """Assert that clusters are non-empty and the reported centroid distances are correct.

    Each point must also be assigned to its nearest centroid, within a tolerance.
    """
    assert set(cluster_ids) == set(range(min(k, len(set(points)))))
    assert len(set(zip(points, cluster_ids))) == len(set(points))
    vectors = np.array(points)
    labels = np.array(cluster_ids)
    centroids = np.array(
        [
            vectors[labels == cluster_id].mean(axis=0)
            for cluster_id in sorted(set(cluster_ids))
        ]
    )
    distances = np.linalg.norm(vectors[:, None] - centroids[None], axis=2)
    assigned_distances = distances[np.arange(len(points)), labels]
    np.testing.assert_allclose(centroid_distances, assigned_distances, atol=1e-9)
    assert (assigned_distances - distances.min(axis=1)).max() <= 0.01
