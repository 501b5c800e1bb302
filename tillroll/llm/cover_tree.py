"""Exact search for the largest inner products with two cover trees.

Queries and data are each put in a tree in which every node covers its points
within a known radius. From the centres and radii of two nodes follows an upper
bound for all products between them; a pair of nodes is skipped once the bound is
below the worst of the k best scores of every query under the first.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.vector_shards import search_shards, usable

LEAF = 64
FAN = 16


@dataclass
class Node:
    """The points start to end of a tree's order, all within ``radius`` of ``centre``."""

    start: int
    end: int
    centre: np.ndarray
    radius: float
    norm: float
    children: list[Node] = field(default_factory=list)


class CoverTree:
    """Points in tree order (``ids``, ``x``) and the ``root`` over them."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.x, self.order = vectors, np.arange(len(ids))
        self.root = self._node(0, len(ids), 0)
        self.x, self.ids = vectors[self.order], ids[self.order]

    def _node(self, start: int, end: int, first: int) -> Node:
        """Cover the points around one of them; split them among centres that lie apart until few are left."""
        own = self.order[start:end]
        centre = self.x[own[first]]
        apart = np.sqrt(((self.x[own] - centre) ** 2).sum(axis=1))
        node = Node(start, end, centre, float(apart.max()), float(np.sqrt((centre**2).sum())))
        if end - start <= LEAF or node.radius == 0:
            return node
        centres, nearest, group = [first], apart, np.zeros(len(own), np.int64)
        while len(centres) < FAN and nearest.max() > node.radius / 2:
            centres.append(int(np.argmax(nearest)))
            other = np.sqrt(((self.x[own] - self.x[own[centres[-1]]]) ** 2).sum(axis=1))
            group = np.where(other < nearest, len(centres) - 1, group)
            nearest = np.minimum(nearest, other)
        order = np.argsort(group, kind="stable")
        self.order[start:end] = own[order]
        bounds = np.searchsorted(group[order], np.arange(len(centres) + 1))
        for k, (a, b) in enumerate(zip(bounds, bounds[1:])):
            if b > a:
                node.children.append(self._node(start + int(a), start + int(b), int(np.flatnonzero(order[a:b] == centres[k])[0])))
        return node


def largest_products(queries: CoverTree, data: CoverTree, k: int) -> tuple[np.ndarray, np.ndarray]:
    """For each query in tree order the ids and scores of its ``k`` largest products, ties to the smaller id (-1: fewer)."""
    ids = np.full((len(queries.ids), k), -1, np.int64)
    scores = np.full((len(queries.ids), k), -np.inf)

    def bound(q: Node, d: Node) -> float:
        return float(q.centre @ d.centre) + q.radius * d.norm + d.radius * q.norm + q.radius * d.radius

    waiting = [(queries.root, data.root)]
    while waiting:
        q, d = waiting.pop()
        if bound(q, d) * (1 + 1e-12) + 1e-6 < scores[q.start : q.end, -1].min():
            continue
        if q.children and (q.radius >= d.radius or not d.children):
            waiting += [(child, d) for child in q.children]
        elif d.children:
            waiting += sorted(((q, child) for child in d.children), key=lambda pair: bound(*pair))
        else:
            own, others = slice(q.start, q.end), data.ids[d.start : d.end]
            new = queries.x[own] @ data.x[d.start : d.end].T
            new[queries.ids[own][:, None] == others] = -np.inf
            all_scores = np.concatenate([scores[own], new], axis=1)
            all_ids = np.concatenate([ids[own], np.broadcast_to(others, new.shape)], axis=1)
            best = np.lexsort((all_ids, -all_scores), axis=1)[:, :k]
            scores[own], ids[own] = np.take_along_axis(all_scores, best, 1), np.take_along_axis(all_ids, best, 1)
    return np.where(np.isfinite(scores), ids, -1), scores


def top_products(vectors: DataFrame, is_query: Column, k: int = 5, scale: int = 256, shard_rows: int = 16384) -> DataFrame:
    """The ``k`` largest inner products of each query with all other vectors: query_id, rank, vec_id, score.

    Components are first turned into whole numbers, floor(``scale`` * x), so
    scores are exact while they stay below 2^53. ``is_query`` is a condition on
    vec_id. Null vectors and those with null or non-finite components take no
    part; a query never finds its own vec_id.
    """
    whole = usable(vectors, zero=True).withColumn("vector", F.transform("vector", lambda x: F.floor(x * scale).cast("double")))

    def search(data: CoverTree, queries: np.ndarray, matrix: np.ndarray):
        tree = CoverTree(queries, matrix)
        ids, scores = largest_products(tree, data, k)
        found = ids >= 0
        return np.repeat(tree.ids, found.sum(axis=1)), ids[found], scores[found].astype(np.int64)

    return search_shards(whole, is_query, shard_rows, CoverTree, search, k, nearest_first=False)
