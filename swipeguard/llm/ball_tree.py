"""Exact top-k search by inner product over ball trees, one tree for each shard of vectors."""

from __future__ import annotations

import heapq
from dataclasses import dataclass

import numpy as np

LEAF_ROWS = 64


@dataclass
class BallTree:
    """A binary tree of balls. Node ``i`` covers rows ``first[i]:last[i]`` and has the children ``2i + 1`` and ``2i + 2``."""

    keys: np.ndarray
    rows: np.ndarray
    first: np.ndarray
    last: np.ndarray
    centres: np.ndarray
    radii: np.ndarray

    @classmethod
    def build(cls, keys: np.ndarray, rows: np.ndarray) -> BallTree:
        """Halve the rows again and again along the line between two far ones."""
        depth = max(0, int(np.ceil(np.log2(max(1, len(rows)) / LEAF_ROWS))))
        nodes = (2 << depth) - 1
        order, first, last = np.argsort(keys, kind="stable"), np.zeros(nodes, int), np.zeros(nodes, int)
        centres, radii = np.zeros((nodes, rows.shape[1])), np.zeros(nodes)
        last[0] = len(rows)
        for node in range(nodes):
            own = order[first[node]:last[node]]
            points = rows[own].astype(np.float64)
            centres[node] = points.mean(axis=0)
            distance = ((points - centres[node]) ** 2).sum(axis=1)
            radii[node] = np.sqrt(distance.max())
            if 2 * node + 2 < nodes:
                far = points[distance.argmax()]
                other = points[((points - far) ** 2).sum(axis=1).argmax()]
                middle = len(own) // 2
                order[first[node]:last[node]] = own[np.argsort(points @ (other - far), kind="stable")]
                first[2 * node + 1], last[2 * node + 1] = first[node], first[node] + middle
                first[2 * node + 2], last[2 * node + 2] = first[node] + middle, last[node]
        return cls(keys[order], rows[order], first, last, centres, radii)

    def search(self, keys: np.ndarray, queries: np.ndarray, floors: np.ndarray, k: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """The best k (keys, scores) of each query, without its own key and without scores below its floor.

        All queries share one walk through the tree, always on to the open node with the
        highest upper bound of an inner product. A query enters a node only if its bound
        there reaches the query's kth score so far, and leaves out all below it otherwise.
        """
        floors = np.maximum(floors, self._first_floors(keys, queries, k))
        lengths = np.linalg.norm(queries, axis=1)
        best_keys, best = np.full((len(keys), k), np.iinfo(np.int64).max), np.full((len(keys), k), -np.inf)

        def enter(node: int, active: np.ndarray) -> None:
            bounds = queries[active] @ self.centres[node] + lengths[active] * self.radii[node]
            # Rounding must never hide a row.
            bounds += 1e-9 * (1 + np.abs(bounds))
            near = bounds >= floors[active]
            if near.any():
                heapq.heappush(open_nodes, (-bounds[near].max(), node, active[near], bounds[near]))

        open_nodes: list = []
        enter(0, np.arange(len(keys)))
        while open_nodes:
            _, node, active, bounds = heapq.heappop(open_nodes)
            active = active[bounds >= floors[active]]
            if not len(active):
                continue
            if 2 * node + 2 < len(self.first):
                enter(2 * node + 1, active)
                enter(2 * node + 2, active)
                continue
            found_keys, found = self._scores(node, keys[active], queries[active])
            better = (found >= floors[active, None]).any(axis=1)
            active = active[better]
            both_keys, both = np.hstack([best_keys[active], np.broadcast_to(found_keys, found.shape)[better]]), np.hstack([best[active], found[better]])
            top = np.lexsort((both_keys, -both), axis=1)[:, :k]
            best_keys[active], best[active] = np.take_along_axis(both_keys, top, 1), np.take_along_axis(both, top, 1)
            floors[active] = np.maximum(floors[active], best[active, -1])
        good = (best > -np.inf) & (best >= floors[:, None])
        return [(x[g], y[g].astype(np.int64)) for x, y, g in zip(best_keys, best, good, strict=True)]

    def _first_floors(self, keys: np.ndarray, queries: np.ndarray, k: int) -> np.ndarray:
        """Each query's kth score in the leaf that it reaches by always taking the better child: a floor to begin with."""
        floors, todo = np.full(len(keys), -np.inf), [(0, np.arange(len(keys)))]
        while todo:
            node, active = todo.pop()
            if not len(active):
                continue
            if 2 * node + 2 < len(self.first):
                children = [2 * node + 1, 2 * node + 2]
                left, right = (queries[active] @ self.centres[children].T).T
                todo += [(children[0], active[left >= right]), (children[1], active[left < right])]
                continue
            _, found = self._scores(node, keys[active], queries[active])
            if found.shape[1] >= k:
                floors[active] = np.partition(found, -k, axis=1)[:, -k]
        return floors

    def _scores(self, leaf: int, keys: np.ndarray, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The leaf's keys and every query's scores with its rows; a query's own key gets none."""
        rows = slice(self.first[leaf], self.last[leaf])
        scores = np.rint(queries @ self.rows[rows].astype(np.float64).T)
        scores[keys[:, None] == self.keys[rows]] = -np.inf
        return self.keys[rows], scores
