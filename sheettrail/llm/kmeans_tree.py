"""A hierarchical k-means tree over unit vectors, with best-bin-first search.

Based on Muja and Lowe, "Scalable Nearest Neighbor Algorithms for High Dimensional Data" (2014).
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count
from math import ceil

import numpy as np

LLOYD_STEPS = 10
MAX_DEPTH = 24


@dataclass(frozen=True)
class Node:
    """An internal node with one centroid per child. Leaves are integer ids, numbered from left to right."""

    centres: np.ndarray
    children: tuple[Node | int, ...]


@dataclass(frozen=True)
class KMeansTree:
    """A fitted tree, holding its root node and leaf count."""

    root: Node | int
    leaves: int

    @classmethod
    def fit(
        cls, sample: np.ndarray, branching_factor: int, leaf_size: int
    ) -> KMeansTree:
        """Recursively cluster the sample until each cluster has at most ``leaf_size`` points or cannot be split."""
        rng, leaf_ids = np.random.default_rng(0), count()

        def build_subtree(points: np.ndarray, depth: int) -> Node | int:
            if len(points) <= leaf_size or depth == MAX_DEPTH:
                return next(leaf_ids)
            centroids, labels = _spherical_kmeans(
                points, min(branching_factor, ceil(len(points) / leaf_size)), rng
            )
            if len(centroids) < 2:
                return next(leaf_ids)
            return Node(
                centroids,
                tuple(
                    build_subtree(points[labels == child], depth + 1)
                    for child in range(len(centroids))
                ),
            )

        return cls(build_subtree(sample, 0), next(leaf_ids))

    def leaves_of(self, vectors: np.ndarray) -> np.ndarray:
        """Assign each vector to a leaf by following the nearest centroid at every level."""
        leaf_ids = np.zeros(len(vectors), np.int32)
        stack = [(self.root, np.arange(len(vectors)))]
        while stack:
            node, indices = stack.pop()
            if isinstance(node, int):
                leaf_ids[indices] = node
                continue
            labels = (vectors[indices] @ node.centres.T).argmax(axis=1)
            stack += [
                (node.children[child], indices[labels == child])
                for child in np.unique(labels)
            ]
        return leaf_ids

    def visit(self, query: np.ndarray) -> Iterator[int]:
        """Yield all leaves best bin first: descend to a leaf, queue unexplored branches and resume from the nearest."""
        tiebreaker = count()
        queue = [(0.0, next(tiebreaker), self.root)]
        while queue:
            node = heapq.heappop(queue)[2]
            while not isinstance(node, int):
                nearest, *others = sorted(
                    zip((-(node.centres @ query)).tolist(), tiebreaker, node.children)
                )
                for branch in others:
                    heapq.heappush(queue, branch)
                node = nearest[2]
            yield node


def normalize_rows(vectors: np.ndarray) -> np.ndarray:
    """Scale each row to unit L2 norm, leaving all-zero rows unchanged."""
    vectors = rescale_rows(vectors)
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    return vectors / np.where(norms > 0, norms, 1)


def rescale_rows(vectors: np.ndarray) -> np.ndarray:
    """Scale each row by a power of two to avoid overflow or underflow when squaring. Preserves cosine similarity."""
    return np.ldexp(
        vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True, initial=0))[1]
    )


def _spherical_kmeans(
    points: np.ndarray, n_clusters: int, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Run spherical k-means and return the centroids of non-empty clusters and each point's cluster label."""
    centroids = points[rng.choice(len(points), n_clusters, replace=False)]
    for _ in range(LLOYD_STEPS):
        labels = (points @ centroids.T).argmax(axis=1)
        centroids = normalize_rows((labels == np.arange(n_clusters)[:, None]) @ points)
        # Reseed empty clusters (e.g. from duplicate initial centroids) with the points farthest from any centroid.
        if len(empty_clusters := np.flatnonzero(~centroids.any(axis=1))):
            centroids[empty_clusters] = points[
                np.argsort((points @ centroids.T).max(axis=1))[: len(empty_clusters)]
            ]
    nonempty_clusters, labels = np.unique(
        (points @ centroids.T).argmax(axis=1), return_inverse=True
    )
    return centroids[nonempty_clusters], labels
