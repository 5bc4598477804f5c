"""A hierarchical k-means tree with best-bin-first traversal (Muja and Lowe, 2014)."""

import heapq
from collections.abc import Iterator

import numpy as np

_ITERATIONS = 10


class KMeansTree:
    """A k-means tree rooted at node 0. Leaves are numbered depth first, so nearby leaf ids are spatially close."""

    def __init__(self, sample: np.ndarray, branching: int, leaf_size: int):
        """Recursively split the sample with k-means until no cluster has more than ``leaf_size`` points."""
        rng = np.random.default_rng(0)
        sample = np.unique(sample, axis=0)
        centroids = [np.zeros(sample.shape[1])]
        self.children: dict[int, range] = {}
        self.leaves: dict[int, int] = {}
        stack = [(0, sample)]
        while stack:
            node, points = stack.pop()
            clusters = (
                _kmeans(points, branching, rng) if len(points) > leaf_size else []
            )
            if len(clusters) < 2:
                self.leaves[node] = len(self.leaves)
                continue
            self.children[node] = range(len(centroids), len(centroids) + len(clusters))
            centroids += [cluster.mean(axis=0) for cluster in clusters]
            stack += zip(self.children[node], clusters)
        self.centres = np.array(centroids)

    def leaves_of(self, points: np.ndarray) -> np.ndarray:
        """Return the leaf id of each point, found by greedily descending to the nearest child."""
        leaf_ids = np.zeros(len(points), np.int64)
        stack = [(0, np.arange(len(points)))]
        while stack:
            node, indices = stack.pop()
            if node in self.leaves:
                leaf_ids[indices] = self.leaves[node]
            else:
                nearest = _nearest_centroid(points[indices], self._centres_below(node))
                stack += [
                    (self.children[node][child], indices[nearest == child])
                    for child in np.unique(nearest)
                ]
        return leaf_ids

    def best_bins_first(self, query: np.ndarray) -> Iterator[int]:
        """Yield all leaf ids in best-bin-first order, using a priority queue keyed on centroid distance."""
        queue = [(0.0, 0)]
        while queue:
            _, node = heapq.heappop(queue)
            if node in self.leaves:
                yield self.leaves[node]
            else:
                distances = np.square(self._centres_below(node) - query).sum(axis=1)
                for branch in zip(distances.tolist(), self.children[node]):
                    heapq.heappush(queue, branch)

    def _centres_below(self, node: int) -> np.ndarray:
        return self.centres[self.children[node].start : self.children[node].stop]


def _nearest_centroid(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return (np.square(centroids).sum(axis=1) - 2 * (points @ centroids.T)).argmin(
        axis=1
    )


def _kmeans(
    points: np.ndarray, num_clusters: int, rng: np.random.Generator
) -> list[np.ndarray]:
    centroids = points[rng.permutation(len(points))[:num_clusters]]
    for _ in range(_ITERATIONS):
        nearest = _nearest_centroid(points, centroids)
        clusters = [points[nearest == cluster_id] for cluster_id in np.unique(nearest)]
        centroids, prev_centroids = (
            np.array([cluster.mean(axis=0) for cluster in clusters]),
            centroids,
        )
        if np.array_equal(centroids, prev_centroids):
            break
    return clusters
