"""In-memory random-projection trees for maximum inner product search.

Trees follow Dasgupta and Freund, "Random Projection Trees and Low Dimensional Manifolds". An extra
dimension gives all vectors the same norm, which reduces maximum inner product search to angular
nearest neighbour search (Bachrach et al., "Speeding Up the Xbox Recommender System").
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from heapq import heappop, heappush
from itertools import islice
from math import ceil, log2

import numpy as np

from curbflow.llm.vectors import normalize_rows


@dataclass(frozen=True)
class ForestSettings:
    """Build and search parameters for a random-projection forest.

    Attributes:
        trees: Number of trees. More trees reach the same recall with fewer candidates.
        leaf_rows: Maximum number of vectors per leaf.
        recall: Target recall for searches within one forest.
        region_recall: Target fraction of true neighbours in the forests a query is routed to.
        tuning_queries: Number of queries also run by brute force to tune the search budget.
    """

    trees: int = 16
    leaf_rows: int = 128
    recall: float = 0.97
    region_recall: float = 0.99
    tuning_queries: int = 64
    seed: int = 0


def steps_for(recall: float, hit_steps: Sequence[int]) -> int:
    """Return the steps needed to reach ``recall``, given the step that hit each true neighbour."""
    return int(np.quantile(hit_steps or [1], recall, method="higher"))


class ProjectionTrees:
    """Balanced trees in heap order: the children of node ``n`` are ``2n + 1`` and ``2n + 2``.

    Attributes:
        leaves: Row indices of the training vectors, indexed by tree and then leaf.
    """

    def __init__(self, vectors: np.ndarray, trees: int, leaf_rows: int, seed: int):
        self._depth = max(0, ceil(log2(len(vectors) / max(leaf_rows, 2))))
        self._inner_nodes = 2**self._depth - 1
        self._scale = np.abs(vectors).max()
        self._radius = np.linalg.norm(vectors / self._scale, axis=1).max()
        self._normals = np.zeros(
            (trees, self._inner_nodes, vectors.shape[1] + 1), np.float32
        )
        self._cuts = np.zeros((trees, self._inner_nodes), np.float32)
        points = self._on_sphere(vectors)
        rng = np.random.default_rng(seed)
        self.leaves = [self._grow(tree, points, rng) for tree in range(trees)]

    def leaf_of(self, vectors: np.ndarray, tree: int = 0) -> np.ndarray:
        """Return the leaf index of each vector in ``tree``. Unseen vectors are supported."""
        points = self._on_sphere(vectors)
        nodes = np.zeros(len(vectors), int)
        for _ in range(self._depth):
            projections = np.einsum("ij,ij->i", points, self._normals[tree, nodes])
            nodes = 2 * nodes + 1 + (projections > self._cuts[tree, nodes])
        return nodes - self._inner_nodes

    def by_promise(self, query: np.ndarray) -> Iterator[tuple[int, int]]:
        """Yield (tree, leaf) pairs best-first across all trees, by total squared margin crossed."""
        direction = np.append(normalize_rows(query[None]), 0).astype(np.float32)
        margins = (self._normals @ direction - self._cuts).tolist()
        inner_nodes = self._inner_nodes
        queue = [(0.0, tree, 0) for tree in range(len(margins))]
        while queue:
            cost, tree, node = heappop(queue)
            while node < inner_nodes:
                margin = margins[tree][node]
                go_right = margin > 0
                heappush(queue, (cost + margin * margin, tree, 2 * node + 2 - go_right))
                node = 2 * node + 1 + go_right
            yield tree, node - inner_nodes

    def _grow(
        self, tree: int, points: np.ndarray, rng: np.random.Generator
    ) -> list[np.ndarray]:
        """Split each node at the median projection onto the line through two of its points."""
        nodes = [np.arange(len(points), dtype=np.int32)]
        for node in range(self._inner_nodes):
            rows = nodes[node]
            first, second = points[rng.choice(rows, 2, replace=False)]
            normal = first - second
            if not np.linalg.norm(normal):
                normal = rng.standard_normal(len(normal), np.float32)
            self._normals[tree, node] = normal / np.linalg.norm(normal)
            projections = points[rows] @ self._normals[tree, node]
            mid = len(rows) // 2
            order = np.argpartition(projections, [mid - 1, mid])
            self._cuts[tree, node] = projections[order[mid - 1 : mid + 1]].mean()
            nodes += [rows[order[:mid]], rows[order[mid:]]]
        return nodes[self._inner_nodes :]

    def _on_sphere(self, vectors: np.ndarray) -> np.ndarray:
        """Map to unit vectors with an extra coordinate, which is 0 above the max training norm."""
        scaled = vectors / np.maximum(
            self._scale, np.abs(vectors).max(axis=1, keepdims=True)
        )
        scaled /= np.maximum(
            self._radius, np.linalg.norm(scaled, axis=1, keepdims=True)
        )
        extra_coord = np.sqrt(np.maximum(1 - np.einsum("ij,ij->i", scaled, scaled), 0))
        return np.column_stack([scaled, extra_coord]).astype(np.float32)


class ProjectionForest:
    """Approximate nearest neighbour index that reranks leaf candidates by exact inner product."""

    def __init__(self, vectors: np.ndarray, settings: ForestSettings):
        self._vectors = vectors
        self._settings = settings
        self._trees = ProjectionTrees(
            vectors, settings.trees, settings.leaf_rows, settings.seed
        )

    def nearest(
        self, query: np.ndarray, k: int, leaves: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Probe the best ``leaves`` leaves; return the top ``k`` rows and exact inner products.

        Ties are broken by lowest row index. Extra leaves are probed until there are enough rows.
        """
        seen = np.zeros(len(self._vectors), bool)
        leaf_iter = self._candidates(query)
        seen[np.concatenate(list(islice(leaf_iter, leaves)))] = True
        while np.count_nonzero(seen) < min(k, len(seen)):
            seen[next(leaf_iter)] = True
        return self._rerank(query, np.flatnonzero(seen), k)

    def leaves_needed(self, queries: np.ndarray, k: int) -> int:
        """Estimate how many leaves to probe for the target recall, measured against brute force."""
        all_rows = np.arange(len(self._vectors))
        hit_steps = []
        for query in queries[:: ceil(len(queries) / self._settings.tuning_queries)]:
            missing = np.zeros(len(all_rows), bool)
            missing[self._rerank(query, all_rows, k)[0]] = True
            expected_hits = len(hit_steps) + np.count_nonzero(missing)
            for num_probed, leaf in enumerate(self._candidates(query), start=1):
                hit_steps += [num_probed] * np.count_nonzero(missing[leaf])
                missing[leaf] = False
                if len(hit_steps) == expected_hits:
                    break
        return steps_for(self._settings.recall, hit_steps)

    def _candidates(self, query: np.ndarray) -> Iterator[np.ndarray]:
        return (
            self._trees.leaves[tree][leaf]
            for tree, leaf in self._trees.by_promise(query)
        )

    def _rerank(
        self, query: np.ndarray, rows: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        # Unlike matmul, einsum sums every row in the same order, so duplicates get equal scores.
        scores = np.einsum("ij,j->i", self._vectors.take(rows, axis=0), query)
        if len(rows) > k:
            top_k_mask = ~(scores < np.partition(scores, -k)[-k])
            rows = rows[top_k_mask]
            scores = scores[top_k_mask]
        top_k = np.argsort(-scores, kind="stable")[:k]
        return rows[top_k], scores[top_k]
