"""A hierarchical k-means tree with best-bin-first traversal (Muja and Lowe, 2009)."""

import heapq
from collections import deque
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from typing import Self

import numpy as np

_ROOT = 0
_LLOYD_ITERATIONS = 10


def _centroid_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return squared distances to the centroids, minus each point's squared norm."""
    return np.einsum("ij,ij->i", centroids, centroids) - 2 * points @ centroids.T


@dataclass(frozen=True)
class KMeansTree:
    """The centroid and children of each node. Leaves are identified by node index."""

    centres: np.ndarray
    children: list[range]

    def leaves_of(self, points: np.ndarray) -> np.ndarray:
        """Assign each point to a leaf by descending to the nearest child at every level."""
        leaves = np.empty(len(points), np.int32)
        stack = [(_ROOT, np.arange(len(points)))]
        while stack:
            node, indices = stack.pop()
            if children := self.children[node]:
                centroids = self.centres[children.start : children.stop]
                nearest = _centroid_distances(points[indices], centroids).argmin(axis=1)
                stack += [
                    (children[i], indices[nearest == i]) for i in np.unique(nearest)
                ]
            else:
                leaves[indices] = node
        return leaves

    def best_bins(self, point: np.ndarray) -> Iterator[int]:
        """Yield all leaves in best-bin-first order, starting with the point's assigned leaf.

        Each descent adds its unexplored branches to a priority queue, and the next descent
        starts from the nearest queued branch.
        """
        queue = [(0.0, _ROOT)]
        while queue:
            _, node = heapq.heappop(queue)
            while children := self.children[node]:
                distances = _centroid_distances(
                    point, self.centres[children.start : children.stop]
                )
                (_, node), *unexplored = sorted(zip(distances.tolist(), children))
                for branch in unexplored:
                    heapq.heappush(queue, branch)
            yield node

    def deepened(self, splits: Mapping[int, np.ndarray]) -> Self:
        """Return a new tree with each leaf in ``splits`` split into the given child centroids."""
        children = list(self.children)
        for leaf, centroids in splits.items():
            children[leaf] = range(len(children), len(children) + len(centroids))
            children += [range(0)] * len(centroids)
        return KMeansTree(np.concatenate([self.centres, *splits.values()]), children)


def k_means(
    points: np.ndarray, num_clusters: int, rng: np.random.Generator
) -> np.ndarray:
    """Compute centroids with Lloyd's algorithm, dropping empty clusters."""
    centroids = points[rng.choice(len(points), num_clusters, replace=False)]
    for _ in range(_LLOYD_ITERATIONS):
        nearest = _centroid_distances(points, centroids).argmin(axis=1)
        centroids = np.array(
            [points[nearest == i].mean(axis=0) for i in np.unique(nearest)]
        )
    return centroids


def build_kmeans_tree(sample: np.ndarray, branching: int, leaf_size: int) -> KMeansTree:
    """Split the sample by k-means until leaves have at most ``leaf_size`` points or can't split."""
    rng = np.random.default_rng(0)
    centroids = [np.zeros(sample.shape[1])]
    children = []
    queue = deque([sample])
    while queue:
        points, first_child = queue.popleft(), len(centroids)
        if len(points) > leaf_size:
            child_centroids = k_means(
                points, min(branching, -(-len(points) // leaf_size)), rng
            )
            nearest = _centroid_distances(points, child_centroids).argmin(axis=1)
            if len(cluster_ids := np.unique(nearest)) > 1:
                centroids.extend(child_centroids[cluster_ids])
                queue.extend(points[nearest == i] for i in cluster_ids)
        children.append(range(first_child, len(centroids)))
    return KMeansTree(np.array(centroids), children)
