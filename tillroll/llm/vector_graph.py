"""Approximate nearest neighbours with a pruned directed graph for each shard.

Vectors enter the graph in growing batches. A greedy beam search from the middle
of the data proposes neighbours for each; pruning then keeps the closest one, drops
every candidate that is clearly closer to a kept neighbour than to the vector
itself, and goes on with the rest, so that the kept edges point in different
directions. Queries follow the same greedy search.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame

from tillroll.llm.vector_shards import search_shards, usable


class PrunedGraph:
    """A directed graph over distinct vectors, searched greedily from its entry."""

    def __init__(self, vectors: np.ndarray, degree: int = 32, beam: int = 48, relax: float = 1.2, batch: int = 512):
        self.x = vectors.astype(np.float32)
        self.degree, self.relax = degree, np.float32(relax**2)
        self.edges = np.full((len(vectors), degree), -1, np.int64)
        self.entry = int(np.argmin(((self.x - self.x.mean(axis=0)) ** 2).sum(axis=1)))
        order = np.random.default_rng(7).permutation(len(vectors))
        order, done = order[order != self.entry], 0
        while done < len(order):
            new = order[done : done + min(batch, max(1, done))]
            found, _ = self.search(self.x[new], beam)
            self.edges[new] = self._prune(new, found)
            self._link_back(new)
            done += len(new)

    def _distances(self, queries: np.ndarray, ids: np.ndarray) -> np.ndarray:
        apart = self.x[ids] - queries[:, None, :]
        return np.where(ids >= 0, np.einsum("bnd,bnd->bn", apart, apart), np.float32(np.inf))

    def search(self, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``beam`` closest vectors met for each query, nearest first (-1: fewer met), with squared distances."""
        n = len(queries)
        ids = np.full((n, beam), -1, np.int64)
        ids[:, 0] = self.entry
        apart, seen = self._distances(queries, ids), ids < 0
        active = np.arange(n)
        while len(active):
            place = np.argmin(seen[active], axis=1)
            seen[active, place] = True
            near = self.edges[ids[active, place]]
            near = np.where((near[:, :, None] == ids[active][:, None, :]).any(axis=2), -1, near)
            all_ids = np.concatenate([ids[active], near], axis=1)
            all_apart = np.concatenate([apart[active], self._distances(queries[active], near)], axis=1)
            all_seen = np.concatenate([seen[active], near < 0], axis=1)
            best = np.argsort(all_apart, axis=1, kind="stable")[:, :beam]
            ids[active], apart[active] = np.take_along_axis(all_ids, best, 1), np.take_along_axis(all_apart, best, 1)
            seen[active] = np.take_along_axis(all_seen, best, 1)
            active = active[~seen[active].all(axis=1)]
        return ids, apart

    def _prune(self, nodes: np.ndarray, candidates: np.ndarray) -> np.ndarray:
        """Up to ``degree`` diverse neighbours for each node from its candidates."""
        apart = np.where(candidates == nodes[:, None], np.float32(np.inf), self._distances(self.x[nodes], candidates))
        order = np.argsort(apart, axis=1, kind="stable")
        candidates, apart = np.take_along_axis(candidates, order, 1), np.take_along_axis(apart, order, 1)
        vectors, open_ = self.x[candidates], np.isfinite(apart)
        kept, rows = np.full((len(nodes), self.degree), -1, np.int64), np.arange(len(nodes))
        for k in range(self.degree):
            pick = np.argmax(open_, axis=1)
            some = open_[rows, pick]
            if not some.any():
                break
            kept[some, k] = candidates[rows, pick][some]
            gap = vectors - vectors[rows, pick][:, None, :]
            open_ &= self.relax * np.einsum("bnd,bnd->bn", gap, gap) > apart
            open_[rows, pick] = False
        return kept

    def _link_back(self, new: np.ndarray) -> None:
        """Add the reverse of the new nodes' edges; nodes with too many are pruned again."""
        source, target = np.repeat(new, self.degree), self.edges[new].ravel()
        source, target = source[target >= 0], target[target >= 0]
        order = np.argsort(target, kind="stable")
        source, target = source[order], target[order]
        nodes, first, counts = np.unique(target, return_index=True, return_counts=True)
        wide = np.full((len(nodes), int(counts.max(initial=0))), -1, np.int64)
        wide[np.repeat(np.arange(len(nodes)), counts), np.arange(len(target)) - np.repeat(first, counts)] = source
        held = (self.edges[nodes] >= 0).sum(axis=1)
        fits = held + counts <= self.degree
        for node, start, own in zip(nodes[fits], held[fits], wide[fits]):
            own = own[own >= 0]
            self.edges[node, start : start + len(own)] = own
        full = np.flatnonzero(~fits)
        for part in np.array_split(full, max(1, len(full) // 512)):
            if len(part):
                self.edges[nodes[part]] = self._prune(nodes[part], np.concatenate([self.edges[nodes[part]], wide[part]], axis=1))


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 10, beam: int = 192, shard_rows: int = 8192) -> DataFrame:
    """The ``k`` nearest vectors found for each query by Euclidean distance: query_id, rank, vec_id, score.

    ``is_query`` is a condition on vec_id. Every usable vector is indexed; vectors
    that are null, zero or not finite take no part, and a query never finds its
    own vec_id. Equal vectors share one place in the graph, and each is reported.
    """

    def build(ids: np.ndarray, matrix: np.ndarray):
        distinct, group = np.unique(matrix, axis=0, return_inverse=True)
        order = np.lexsort((ids, group.ravel()))
        starts = np.searchsorted(group.ravel()[order], np.arange(len(distinct) + 1))
        return PrunedGraph(distinct), distinct, ids[order], starts

    def search(index, queries: np.ndarray, matrix: np.ndarray):
        graph, distinct, ids, starts = index
        found, _ = graph.search(matrix.astype(np.float32), max(beam, k + 1))
        rows: list[tuple[int, int, float]] = []
        for query, vector, near in zip(queries.tolist(), matrix, found):
            near = near[near >= 0]
            apart = np.sqrt(((distinct[near] - vector) ** 2).sum(axis=1))
            own = []
            for place in np.argsort(apart, kind="stable"):
                if len(own) >= k and apart[place] > own[-1][2]:
                    break
                members = ids[starts[near[place]] : starts[near[place] + 1]][: k + 1]
                own += [(query, int(m), float(apart[place])) for m in members if m != query]
            rows += sorted(own, key=lambda r: (r[2], r[1]))[:k]
        found_queries, found_ids, scores = zip(*rows) if rows else ((), (), ())
        return np.array(found_queries, np.int64), np.array(found_ids, np.int64), np.array(scores, np.float64)

    return search_shards(usable(vectors, zero=False), is_query, shard_rows, build, search, k, nearest_first=True)
