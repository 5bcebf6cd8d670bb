"""Cover trees over integer vectors and dual-tree search for the largest inner products."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

SHRINK = 1.25  # how much smaller the covering radius gets from a node to its children
LEAF_ROWS = 8


@dataclass
class CoverTree:
    """Vectors in tree order; node i covers rows first[i]:last[i] within radius[i] of centre[i]."""

    ids: np.ndarray
    vectors: np.ndarray
    centre: np.ndarray
    radius: np.ndarray
    first: np.ndarray
    last: np.ndarray
    child: np.ndarray  # number of the first child, or 0 for a leaf
    children: np.ndarray


def _cover(points: np.ndarray, first: np.ndarray, radius: float) -> np.ndarray:
    """The centre nearest to each point: ``first``, and others further than ``radius`` apart."""
    owner = np.zeros(len(points), np.int64)
    near = ((points - first) ** 2).sum(1)
    centre = 0
    while True:
        furthest = int(near.argmax())
        if near[furthest] <= radius * radius:
            return owner
        centre += 1
        distance = ((points - points[furthest]) ** 2).sum(1)
        closer = distance < near
        owner[closer] = centre
        near = np.minimum(near, distance)


def build(ids: np.ndarray, vectors: np.ndarray) -> CoverTree:
    """Index the rows of ``vectors``; children follow their parent's siblings."""
    order = np.argsort(ids, kind="stable")
    points = vectors.astype(np.float64)
    nodes: list[list] = []
    level, placed = [(order, None)], np.arange(len(ids))
    spans = [(0, len(ids))]
    while level:
        next_level, next_spans = [], []
        for (rows, parent), (first, last) in zip(level, spans, strict=True):
            placed[first:last] = rows
            own = points[rows]
            centre = own[((own - own.mean(0)) ** 2).sum(1).argmin()] if len(own) else np.zeros(points.shape[1])
            radius = float(np.sqrt(((own - centre) ** 2).sum(1).max(initial=0)))
            number = len(nodes)
            nodes.append([centre, radius, first, last, 0, 0])
            if parent is not None:
                if not nodes[parent][5]:
                    nodes[parent][4] = number
                nodes[parent][5] += 1
            if len(rows) > LEAF_ROWS and radius > 0:
                owner = _cover(own, centre, radius / SHRINK)
                at = first
                for part in range(int(owner.max()) + 1):
                    inside = rows[owner == part]
                    next_level.append((inside, number))
                    next_spans.append((at, at + len(inside)))
                    at += len(inside)
        level, spans = next_level, next_spans
    centre, radius, first, last, child, children = map(np.array, zip(*nodes, strict=True))
    return CoverTree(ids[placed], points[placed], centre, radius, first, last, child, children)


class Best:
    """The ``k`` best rows met so far by each query, ties to the smaller id."""

    def __init__(self, queries: CoverTree, k: int, floor: np.ndarray):
        self.k, self.floor = k, floor  # floor: scores that k rows are known to reach
        self.scores = np.full((len(queries.ids), k), -np.inf)
        self.ids = np.full((len(queries.ids), k), np.iinfo(np.int64).max)

    def kth(self, first: int, last: int) -> np.ndarray:
        """The score that a row must reach to count, for each query of a group."""
        return np.maximum(self.scores[first:last, -1], self.floor[first:last])

    def worst(self, first: int, last: int) -> float:
        """The least kth score of a group of queries."""
        return float(self.kth(first, last).min(initial=np.inf))

    def add(self, first: int, last: int, scores: np.ndarray, ids: np.ndarray) -> None:
        if len(ids) > 4 * self.k:  # columns that reach no query's k best, ties included, can go
            kth = np.partition(scores, -self.k, 1)[:, -self.k]
            useful = (scores >= np.maximum(kth, self.scores[first:last, -1])[:, None]).any(0)
            scores, ids = scores[:, useful], ids[useful]
        scores = np.concatenate([self.scores[first:last], scores], 1)
        ids = np.concatenate([self.ids[first:last], np.broadcast_to(ids, (last - first, len(ids)))], 1)
        order = np.lexsort((ids, -scores), axis=1)[:, : self.k]
        self.scores[first:last] = np.take_along_axis(scores, order, 1)
        self.ids[first:last] = np.take_along_axis(ids, order, 1)


def _bounds(queries: CoverTree, q: int, rows: CoverTree, nodes: np.ndarray) -> np.ndarray:
    """The largest inner product that any query of q can have with any row of each node."""
    centre, radius = rows.centre[nodes], rows.radius[nodes]
    own, spread = queries.centre[q], queries.radius[q]
    most = centre @ own + spread * np.sqrt((centre**2).sum(1)) + radius * (np.sqrt(own @ own) + spread)
    return most + 1e-9 * np.abs(most) + 1e-6


def _reach(own: np.ndarray, rows: CoverTree, nodes: np.ndarray) -> np.ndarray:
    """The largest inner product that each single query can have with any row of each node."""
    most = own @ rows.centre[nodes].T + np.sqrt((own**2).sum(1))[:, None] * rows.radius[nodes]
    return most + 1e-9 * np.abs(most) + 1e-6


def search(queries: CoverTree, rows: CoverTree, best: Best) -> None:
    """Update ``best`` with all of ``rows``; a query never meets a row of its own id."""
    todo = [(0, np.zeros(1, np.int64))] if len(queries.ids) and len(rows.ids) else []
    while todo:
        q, nodes = todo.pop()
        first, last = int(queries.first[q]), int(queries.last[q])
        bounds = _bounds(queries, q, rows, nodes)
        order = np.argsort(-bounds)
        nodes = nodes[order][bounds[order] >= best.worst(first, last)]
        own = queries.vectors[first:last]
        if not queries.children[q]:  # a few queries: each has a closer bound than their group
            reach = _reach(own, rows, nodes)
            useful = (reach >= best.kth(first, last)[:, None]).any(0)
            nodes, reach = nodes[useful], reach[:, useful]
        if not len(nodes):
            continue
        inner = rows.children[nodes] > 0
        opened = [np.arange(c, c + n) for c, n in zip(rows.child[nodes[inner]], rows.children[nodes[inner]], strict=True)]
        if queries.children[q]:
            both = np.concatenate([nodes[~inner], *opened])
            todo += [(int(queries.child[q]) + i, both) for i in range(int(queries.children[q]))]
            continue
        if opened:  # go down to the leaves, then meet the most promising ones first
            todo.append((q, np.concatenate([nodes[~inner], *opened])))
            continue
        while len(nodes):
            at = np.concatenate([np.arange(rows.first[n], rows.last[n]) for n in nodes[:16]])
            scores = own @ rows.vectors[at].T
            scores[queries.ids[first:last, None] == rows.ids[at][None, :]] = -np.inf
            best.add(first, last, scores, rows.ids[at])
            useful = 16 + np.flatnonzero((reach[:, 16:] >= best.kth(first, last)[:, None]).any(0))
            nodes, reach = nodes[useful], reach[:, useful]
