"""The in-memory part of a vector index: balanced centroids and their search graph.

All vectors are L2-normalized, and the metric is cosine distance (1 - cosine similarity).
"""

from dataclasses import dataclass

import numpy as np

_REFINEMENT_ITERATIONS = 4
_NEAR_EDGES, _RANDOM_EDGES = 16, 3
_REPLICA_CANDIDATES = 8
_MATRIX_CELLS = 1 << 22
# Keeps distance ratios finite when a vector coincides with a centroid.
_MIN_DISTANCE = 1e-6


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    """Scale vectors to unit length and cast to float32. Zero vectors remain zero."""
    vectors = vectors.astype(np.float64)
    norms = np.linalg.norm(vectors, axis=-1, keepdims=True)
    return (vectors / np.where(norms > 0, norms, 1)).astype(np.float32)


def _bisecting_kmeans(
    vectors: np.ndarray, k: int, rng: np.random.Generator
) -> list[np.ndarray]:
    """Return the centroids of `k` equal-sized clusters, using recursive balanced 2-means splits."""
    if k == 1:
        return [vectors.mean(axis=0)]
    split_index = len(vectors) * (k // 2) // k
    direction = rng.normal(size=vectors.shape[1])
    for _ in range(_REFINEMENT_ITERATIONS):
        low, high = np.split(
            vectors[np.argsort(vectors @ direction, kind="stable")], [split_index]
        )
        direction = high.mean(axis=0) - low.mean(axis=0)
    return _bisecting_kmeans(low, k // 2, rng) + _bisecting_kmeans(
        high, k - k // 2, rng
    )


def _nearest_centroids(
    vectors: np.ndarray, centroids: np.ndarray, k: int
) -> np.ndarray:
    """Return the indices of each vector's `k` nearest centroids, nearest first."""
    results, k = [], min(k, len(centroids))
    for batch in np.array_split(
        vectors, 1 + len(vectors) * len(centroids) // _MATRIX_CELLS
    ):
        distances = -batch @ centroids.T
        top_k = np.argpartition(distances, k - 1, axis=1)[:, :k]
        results.append(
            np.take_along_axis(
                top_k, np.take_along_axis(distances, top_k, 1).argsort(1), 1
            )
        )
    return np.concatenate(results)


@dataclass(frozen=True)
class CentroidGraph:
    """Posting list centroids (`centres`) and their adjacency lists (`edges`)."""

    centres: np.ndarray
    edges: np.ndarray

    @staticmethod
    def fit(sample: np.ndarray, centroid_count: int, seed: int) -> "CentroidGraph":
        """Cluster a sample and link each centroid to its nearest neighbours and a few random ones.

        Each centroid also links to the next, forming a ring that makes every centroid reachable.
        """
        rng = np.random.default_rng(seed)
        centroids = l2_normalize(
            np.array(_bisecting_kmeans(sample, centroid_count, rng))
        )
        for _ in range(_REFINEMENT_ITERATIONS):
            sums = centroids * _MIN_DISTANCE
            np.add.at(sums, _nearest_centroids(sample, centroids, 1)[:, 0], sample)
            centroids = l2_normalize(sums)
        random_edges = rng.integers(
            centroid_count, size=(centroid_count, _RANDOM_EDGES)
        )
        ring_edges = (np.arange(centroid_count) + 1) % centroid_count
        edges = np.column_stack(
            [
                _nearest_centroids(centroids, centroids, _NEAR_EDGES + 1),
                random_edges,
                ring_edges,
            ]
        )
        return CentroidGraph(centroids, np.sort(edges, axis=1))

    def assign(
        self, vectors: np.ndarray, max_replicas: int, max_distance_ratio: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each vector's candidate centroids and a mask of those it is assigned to.

        A vector is assigned to its nearest centroid and replicated to others within
        `max_distance_ratio` times that distance. A candidate is skipped if it is closer to an
        already assigned centroid than to the vector.
        """
        candidates = _nearest_centroids(vectors, self.centres, _REPLICA_CANDIDATES)
        distances = self._distances(vectors, candidates)
        pairwise_distances = 1 - self.centres[candidates] @ self.centres[
            candidates
        ].transpose(0, 2, 1)
        is_assigned = distances <= max_distance_ratio * distances[:, :1]
        for rank in range(1, candidates.shape[1]):
            already_assigned = is_assigned[:, :rank]
            is_covered = (
                already_assigned
                & (pairwise_distances[:, rank, :rank] < distances[:, rank, None])
            ).any(axis=1)
            is_assigned[:, rank] &= ~is_covered & (
                already_assigned.sum(axis=1) < max_replicas
            )
        return candidates, is_assigned

    def search(self, vectors: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the `beam` nearest centroids found by best-first search, and their distances."""
        beam = min(beam, len(self.centres))
        rows = np.arange(len(vectors))
        nearest = np.zeros((len(rows), beam), int)
        distances = np.full((len(rows), beam), np.inf)
        is_open = np.zeros(nearest.shape, bool)
        is_visited = np.zeros((len(rows), len(self.centres)), bool)
        is_open[:, 0] = is_visited[:, 0] = True
        distances[:, :1] = self._distances(vectors, nearest[:, :1])
        while len(rows):
            best = is_open[rows].argmax(axis=1)
            is_open[rows, best] = False
            neighbours = self.edges[nearest[rows, best]]
            is_new = ~is_visited[rows[:, None], neighbours]
            is_new[:, 1:] &= neighbours[:, 1:] != neighbours[:, :-1]
            is_visited[rows[:, None], neighbours] = True
            new_distances = np.where(
                is_new, self._distances(vectors[rows], neighbours), np.inf
            )
            order = np.hstack([distances[rows], new_distances]).argsort(kind="stable")[
                :, :beam
            ]
            for current, new in (
                (nearest, neighbours),
                (distances, new_distances),
                (is_open, is_new),
            ):
                current[rows] = np.take_along_axis(
                    np.hstack([current[rows], new]), order, axis=1
                )
            rows = rows[is_open[rows].any(axis=1)]
        return nearest, distances

    def _distances(self, vectors: np.ndarray, centroid_ids: np.ndarray) -> np.ndarray:
        return (1 - np.einsum("vd,vcd->vc", vectors, self.centres[centroid_ids])).clip(
            _MIN_DISTANCE
        )
