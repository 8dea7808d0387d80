"""Hierarchical navigable small-world graphs over unit vectors, built and searched in batches.

Layer l holds the first n / 16**l vectors, so levels need no storage. Upper layers are built
first and lead every search of the next one to its region.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property

import numpy as np

LINKS = 24
BUILD_BEAM = 64
_FAN = 16
#: Links are followed through nodes that are this much less similar than asked for, too.
_MARGIN = 0.02
#: Nodes whose links are followed at once.
_STEP = 1 << 16


def _choose(near: np.ndarray, candidates: np.ndarray, vectors: np.ndarray, links: int) -> np.ndarray:
    """``links`` of each row's candidates, nearest first, preferring those not closer to one chosen already.

    ``near`` holds their similarities, descending; -1 marks a missing candidate. The rule keeps
    links out of dense groups, without which a search could not leave or enter them.
    """
    points = vectors[np.maximum(candidates, 0)]
    between = points @ points.transpose(0, 2, 1)
    blocked = np.full(candidates.shape, -2.0, np.float32)
    picked = np.zeros(candidates.shape, bool)
    count = np.zeros(len(candidates), np.int64)
    for k in range(candidates.shape[1]):
        take = (candidates[:, k] >= 0) & (near[:, k] > blocked[:, k]) & (count < links)
        picked[:, k] = take
        count += take
        blocked = np.where(take[:, None], np.maximum(blocked, between[:, k]), blocked)
    order = np.argsort(np.where(candidates < 0, 2, 1 - picked), axis=1, kind="stable")[:, :links]
    return np.take_along_axis(candidates, order, 1)


class SmallWorld:
    def __init__(self, vectors: np.ndarray, layers: list[np.ndarray] | None = None) -> None:
        self.vectors = vectors
        self.layers: list[np.ndarray] = layers if layers is not None else []  # from the top down
        if layers is None:
            sizes = [len(vectors)]
            while sizes[-1] > 4 * _FAN:
                sizes.append(sizes[-1] // _FAN)
            for size in reversed(sizes):
                self._add_layer(size)

    def _add_layer(self, size: int) -> None:
        layer = np.full((size, LINKS), -1, np.int32)
        done = 0
        while done < size:
            batch = np.arange(done, min(size, done + min(512, max(32, done // 4))))
            mine = self.vectors[batch]
            own = mine @ mine.T
            np.fill_diagonal(own, -2)
            within = np.argsort(-own, axis=1, kind="stable")[:, : LINKS // 2 if done else LINKS]
            ids, near = batch[within], np.take_along_axis(own, within, 1)
            if done:
                found, close = self._beam(mine, self._entries(mine, done), layer, BUILD_BEAM, done)
                ids, near = np.concatenate((ids, found), 1), np.concatenate((near, close), 1)
            ids = np.where(near > -2, ids, -1)
            order = np.argsort(-near, axis=1, kind="stable")
            ids, near = np.take_along_axis(ids, order, 1), np.take_along_axis(near, order, 1)
            layer[batch] = _pad(_choose(near, ids, self.vectors, LINKS))
            self._link_back(layer, batch)
            done += len(batch)
        self.layers.append(layer)

    def _link_back(self, layer: np.ndarray, batch: np.ndarray) -> None:
        """Add each new node to the lists of those it links to, choosing again among old and new."""
        to, new = layer[batch].ravel(), np.repeat(batch, LINKS)
        to, new = to[to >= 0], new[to >= 0]
        near = np.einsum("ij,ij->i", self.vectors[to], self.vectors[new])
        order = np.lexsort((-near, to))
        to, new = to[order], new[order]
        nodes, first, counts = np.unique(to, return_index=True, return_counts=True)
        rank = np.arange(len(to)) - np.repeat(first, counts)
        more = np.full((len(nodes), min(int(counts.max(initial=1)), 2 * LINKS)), -1, np.int32)
        inside = rank < more.shape[1]
        more[np.repeat(np.arange(len(nodes)), counts)[inside], rank[inside]] = new[inside]
        more[(more[:, :, None] == layer[nodes][:, None, :]).any(2)] = -1
        ids = np.concatenate((layer[nodes], more), 1)
        near = np.where(ids >= 0, np.einsum("ij,ikj->ik", self.vectors[nodes], self.vectors[np.maximum(ids, 0)]), -2)
        order = np.argsort(-near, axis=1, kind="stable")
        layer[nodes] = _choose(np.take_along_axis(near, order, 1), np.take_along_axis(ids, order, 1), self.vectors, LINKS)

    def _entries(self, queries: np.ndarray, limit: int) -> np.ndarray:
        start = np.zeros((len(queries), 1), np.int32)
        for upper in self.layers:
            size = min(len(upper), limit)
            found, _ = self._beam(queries, start, upper, 8, size)
            start = np.where(found[:, :2] >= 0, found[:, :2], found[:, :1])
        return start[:, :1]

    def _beam(self, queries: np.ndarray, start: np.ndarray, layer: np.ndarray, width: int, limit: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``width`` nearest nodes that a best-first search of a layer meets, with similarities, descending."""
        n = len(queries)
        seen = np.zeros((n, limit + 1), bool)
        seen[:, limit] = True  # stands for missing links
        ids = np.full((n, width), -1, np.int32)
        near = np.full((n, width), -2.0, np.float32)
        open_ = np.zeros((n, width), bool)
        ids[:, 0] = start[:, 0]
        near[:, 0] = np.einsum("ij,ij->i", queries, self.vectors[start[:, 0]])
        open_[:, 0] = True
        seen[np.arange(n), start[:, 0]] = True
        active = np.arange(n)
        while len(active):
            best = np.argmax(np.where(open_[active], near[active], -3), axis=1)
            going = open_[active, best]
            active, best = active[going], best[going]
            if not len(active):
                break
            open_[active, best] = False
            links = layer[ids[active, best]]
            links = np.where((links < 0) | (links >= limit), limit, links)
            fresh = ~seen[active[:, None], links]
            seen[active[:, None], links] = True
            close = np.where(fresh, np.einsum("ij,ikj->ik", queries[active], self.vectors[np.minimum(links, limit - 1)]), -2)
            all_near = np.concatenate((near[active], close), 1)
            keep = np.argpartition(-all_near, width - 1, axis=1)[:, :width]
            near[active] = np.take_along_axis(all_near, keep, 1)
            ids[active] = np.take_along_axis(np.concatenate((ids[active], np.where(fresh, links, -1)), 1), keep, 1)
            open_[active] = np.take_along_axis(np.concatenate((open_[active], fresh), 1), keep, 1)
        order = np.argsort(-near, axis=1, kind="stable")
        return np.take_along_axis(ids, order, 1), np.take_along_axis(near, order, 1)

    def search(self, queries: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        width = min(width, len(self.vectors))
        start = np.zeros((len(queries), 1), np.int32)
        for upper in self.layers[:-1]:
            found, _ = self._beam(queries, start, upper, min(8, len(upper)), len(upper))
            start = found[:, :1]
        return self._beam(queries, start, self.layers[-1], width, len(self.vectors))

    @cached_property
    def _both_ways(self) -> tuple[np.ndarray, np.ndarray]:
        """Links of the lowest layer in both directions, so that nodes that none links to are found; those of node i begin at ``first[i]``."""
        layer = self.layers[-1]
        a, b = np.repeat(np.arange(len(layer)), LINKS)[layer.ravel() >= 0], layer[layer >= 0].astype(np.int64)
        a, b = np.concatenate((a, b)), np.concatenate((b, a))
        return np.append(0, np.cumsum(np.bincount(a, minlength=len(layer)))), b[np.argsort(a, kind="stable")]

    def within(self, queries: np.ndarray, least: float, width: int) -> tuple[np.ndarray, np.ndarray]:
        """(query, node) found with a similarity of ``least`` or more.

        A beam of ``width`` finds where the near nodes are. From there, links are followed as
        long as they lead to near nodes, so a large group costs no wider beam.
        """
        rows, nodes = [], []
        for k in range(0, len(queries), 512):
            part = queries[k : k + 512]
            for row, node in self._spread(part, *self.search(part, width), least):
                rows.append(row + k)
                nodes.append(node)
        return np.concatenate(rows or [np.zeros(0, np.int64)]), np.concatenate(nodes or [np.zeros(0, np.int64)])

    def _spread(self, queries: np.ndarray, ids: np.ndarray, near: np.ndarray, least: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        n = len(self.vectors)
        first, linked = self._both_ways
        seen = np.zeros((len(queries), n), bool)
        row, at = np.nonzero(ids >= 0)
        node, close = ids[row, at].astype(np.int64), near[row, at]
        seen[row, node] = True
        waiting = []
        while True:
            yield row[close >= least], node[close >= least]
            waiting.append((row[close >= least - _MARGIN], node[close >= least - _MARGIN]))
            while waiting and not len(waiting[-1][0]):
                waiting.pop()
            if not waiting:
                return
            row, node = waiting.pop()
            waiting.append((row[_STEP:], node[_STEP:]))
            row, node = row[:_STEP], node[:_STEP]
            counts = first[node + 1] - first[node]
            ends = np.cumsum(counts)
            row, node = np.repeat(row, counts), linked[np.arange(ends[-1]) + np.repeat(first[node] - ends + counts, counts)]
            fresh = ~seen[row, node]
            row, node = np.divmod(np.unique(row[fresh] * n + node[fresh]), n)
            seen[row, node] = True
            close = np.einsum("ij,ij->i", queries[row], self.vectors[node])


def _pad(ids: np.ndarray) -> np.ndarray:
    return np.pad(ids, ((0, 0), (0, LINKS - ids.shape[1])), constant_values=-1)
