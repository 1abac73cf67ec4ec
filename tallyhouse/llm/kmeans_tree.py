"""A hierarchical k-means tree and its best-bin-first traversal (Muja and Lowe, 2009)."""

from __future__ import annotations

import heapq
import math
from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from tallyhouse.llm.batches import lengths_to_offsets, reduce_segments

KMEANS_ITERATIONS = 12


def squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return pairwise squared Euclidean distances between rows. Rounding error scales with their squared norms."""
    distances = (-2 * left) @ right.T
    distances += np.einsum("ij,ij->i", right, right)
    distances += np.einsum("ij,ij->i", left, left)[:, None]
    return distances


@dataclass(frozen=True)
class KMeansTree:
    """A k-means tree rooted at node 0. The children of node ``n`` are ``range(first_child[n], first_child[n + 1])``."""

    centres: np.ndarray
    first_child: list[int]

    @classmethod
    def fit(
        cls, points: np.ndarray, branching: int, leaf_points: int, seed: int = 0
    ) -> KMeansTree:
        """Split clusters until each has at most about ``leaf_points`` points, or only identical points."""
        rng = np.random.default_rng(seed)
        centres = [np.zeros(points.shape[1])]
        first_child = []
        queue = deque([points])
        while queue:
            node_points = queue.popleft()
            first_child.append(len(centres))
            num_clusters = min(branching, math.ceil(len(node_points) / leaf_points))
            clusters = (
                _run_kmeans(node_points, num_clusters, rng)
                if len(node_points) > 1.5 * leaf_points
                else []
            )
            if len(clusters) > 1:
                centres.extend(cluster.mean(axis=0) for cluster in clusters)
                queue.extend(clusters)
        return cls(np.array(centres), [*first_child, len(centres)])

    def leaves_of(self, points: np.ndarray) -> np.ndarray:
        """Assign each point to a leaf by greedily descending to the nearest child."""
        leaves = np.zeros(len(points), np.int32)
        stack = [(0, np.arange(len(points)))]
        while stack:
            node, point_idx = stack.pop()
            start, end = self.first_child[node : node + 2]
            if start == end:
                leaves[point_idx] = node
            else:
                nearest = squared_distances(
                    points[point_idx], self.centres[start:end]
                ).argmin(axis=1)
                stack.extend(
                    (start + child, point_idx[nearest == child])
                    for child in np.unique(nearest)
                )
        return leaves

    def best_bin_first(self, query: np.ndarray) -> Iterator[int]:
        """Yield all leaves, always expanding the queued node whose centre is nearest to ``query``."""
        queue = [(0.0, 0)]
        while queue:
            _, node = heapq.heappop(queue)
            start, end = self.first_child[node : node + 2]
            if start == end:
                yield node
            else:
                deltas = self.centres[start:end] - query
                for entry in zip(
                    np.einsum("ij,ij->i", deltas, deltas).tolist(), range(start, end)
                ):
                    heapq.heappush(queue, entry)


def _run_kmeans(
    points: np.ndarray, num_clusters: int, rng: np.random.Generator
) -> list[np.ndarray]:
    """Return at most ``num_clusters`` non-empty clusters, using Lloyd's algorithm with random initial centres."""
    centres = points[rng.choice(len(points), num_clusters, replace=False)]
    for _ in range(KMEANS_ITERATIONS):
        nearest = squared_distances(points, centres).argmin(axis=1)
        grouped = points[np.argsort(nearest, kind="stable")]
        sizes = np.unique(nearest, return_counts=True)[1]
        centres = (
            reduce_segments(np.add, grouped, lengths_to_offsets(sizes)) / sizes[:, None]
        )
    return np.split(grouped, np.cumsum(sizes)[:-1])
