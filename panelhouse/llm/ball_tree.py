"""An exact search tree for the largest inner products with sparse vectors.

Every node covers rows with a centre and a radius in each column: it is a ball in a maximum norm that the node weighs
by its own spread.  No row inside scores above the query's product with centre plus radius, so whole subtrees are
skipped once enough better rows are known.  (With one radius for all columns nothing could be skipped: rows differ in
thousands of columns, of which a query asks for a few.)  Bounds are floating-point and rounded up; scores are computed
in whole numbers at the leaves.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass

import numpy as np

LEAF_ROWS = 32
#: Relative error allowed for in every bound; double precision stays far below it.
SLACK = 1e-9


@dataclass
class Sparse:
    """Rows of whole numbers: row ``i`` holds ``values[starts[i]:starts[i + 1]]`` in the columns ``at``.

    Each row has at least one value.
    """

    starts: np.ndarray
    at: np.ndarray
    values: np.ndarray

    def __len__(self) -> int:
        return len(self.starts) - 1

    def rows(self, which: np.ndarray) -> Sparse:
        sizes = np.diff(self.starts)[which]
        starts = np.concatenate([[0], np.cumsum(sizes)])
        take = np.arange(starts[-1]) + np.repeat(self.starts[which] - starts[:-1], sizes)
        return Sparse(starts, self.at[take], self.values[take])

    def dot(self, vector: np.ndarray) -> np.ndarray:
        """Each row's inner product with a dense vector, in whole numbers if the vector has them."""
        return np.add.reduceat(self.values * vector[self.at], self.starts[:-1])

    def mean(self, width: int) -> np.ndarray:
        return np.bincount(self.at, self.values, width) / len(self)


class Best:
    """The best rows so far for one query: highest score first, then lowest id."""

    def __init__(self, most: int):
        self.most = most
        self.scores, self.ids = np.zeros(0, np.int64), np.zeros(0, np.int64)

    @property
    def least(self) -> int:
        """A row with a lower score cannot enter; scores of zero never do."""
        return int(self.scores[-1]) if len(self.scores) == self.most else 1

    def offer(self, scores: np.ndarray, ids: np.ndarray) -> None:
        enter = scores >= self.least
        if enter.any():
            scores, ids = np.concatenate([self.scores, scores[enter]]), np.concatenate([self.ids, ids[enter]])
            first = np.lexsort((ids, -scores))[:self.most]
            self.scores, self.ids = scores[first], ids[first]


class BallTree:
    """A tree over ``vectors`` (none negative) of ``width`` columns, whose rows are known by ``ids``."""

    def __init__(self, vectors: Sparse, ids: np.ndarray, width: int, leaf_rows: int = LEAF_ROWS):
        self.width, self.leaf_rows = width, leaf_rows
        self.below: list[tuple] = []  # of each node: two child nodes, or a leaf's rows and ids
        self.edges: list[tuple[np.ndarray, np.ndarray]] = []  # of each node: columns, and centre plus radius there
        if len(vectors):
            self._grow(vectors, ids)
        columns = np.concatenate([np.zeros(0, np.int64), *(at for at, _ in self.edges)])
        order = np.argsort(columns, kind="stable")
        self.first = np.searchsorted(columns[order], np.arange(width + 1))
        self.nodes = np.repeat(np.arange(len(self.edges)), [len(at) for at, _ in self.edges])[order]
        self.edge = np.concatenate([np.zeros(0, np.int64), *(edge for _, edge in self.edges)])[order]
        self.edges.clear()

    def _grow(self, rows: Sparse, ids: np.ndarray) -> tuple[int, np.ndarray]:
        """Add the node of these rows and all below it; returns its number and its edge in every column."""
        node = len(self.below)
        self.below.append((rows, ids))
        self.edges.append((ids, ids))
        if len(rows) > self.leaf_rows:
            halves = (self._grow(rows.rows(half), ids[half]) for half in self._halves(rows))
            (one, edge), (other, edge2) = halves
            self.below[node], edge = (one, other), np.maximum(edge, edge2)
        else:
            edge = np.zeros(self.width, np.int64)
            np.maximum.at(edge, rows.at, rows.values)
        columns = np.flatnonzero(edge)
        self.edges[node] = columns, edge[columns]
        return node, edge

    def _halves(self, rows: Sparse) -> tuple[np.ndarray, np.ndarray]:
        """Rows divided in the middle of the line between two rows that lie far apart."""
        lengths = np.add.reduceat(rows.values.astype(float) ** 2, rows.starts[:-1])

        def farthest(point: np.ndarray) -> np.ndarray:
            return rows.rows(np.array([(lengths - 2 * rows.dot(point)).argmax()])).mean(self.width)

        one = farthest(rows.mean(self.width))
        order = np.argsort(rows.dot(one - farthest(one)), kind="stable")
        return order[:len(order) // 2], order[len(order) // 2:]

    def bounds(self, at: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """For each node a score that none of its rows exceeds."""
        starts, sizes = self.first[at], self.first[at + 1] - self.first[at]
        take = np.arange(sizes.sum()) + np.repeat(starts - (np.cumsum(sizes) - sizes), sizes)
        most = np.bincount(self.nodes[take], self.edge[take] * np.repeat(weights, sizes).astype(float), len(self.below))
        return most * (1 + SLACK) + 1

    def search(self, at: np.ndarray, weights: np.ndarray, best: Best) -> int:
        """Offer ``best`` every row that can enter it, best nodes first; returns how many rows were scored.

        The query has the positive whole numbers ``weights`` in the different columns ``at``.
        """
        if not self.below:
            return 0
        bounds = self.bounds(at, weights).tolist()
        query = np.zeros(self.width, np.int64)
        query[at] = weights
        ahead, scored = [(-bounds[0], 0)], 0
        while ahead and -ahead[0][0] >= best.least:
            below = self.below[heapq.heappop(ahead)[1]]
            if isinstance(below[0], Sparse):
                best.offer(below[0].dot(query), below[1])
                scored += len(below[1])
            else:
                for child in below:
                    heapq.heappush(ahead, (-bounds[child], child))
        return scored
