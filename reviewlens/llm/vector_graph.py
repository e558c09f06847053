"""A hierarchical navigable small-world graph over the vectors of one shard, searched in batches.

Vectors within half the link angle of an earlier one don't become nodes: they join its ball. Any two
of a ball link for certain, so dense groups of near copies neither clog the graph nor need comparing
pair by pair, and the angles to a ball's centre tell about most of its members at once.

Every node is on level 0, and the first of every ``_RISE`` nodes are on the next level too. A search
descends from the top and keeps a beam of the nearest nodes; all searches of a batch move in step.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np

WIDTH = 32  # nodes in a beam, before audits
_LINKS = 16  # of a node on each level
_RISE = 16
_BUILD_WIDTH = 48
_BATCH = 512
_PAIRS = 1 << 16  # vectors compared in one go
_PORTION = 1 << 20  # pairs of a query and a ball in hand
_PROBES = 256
_RECALL = 0.99
_SLACK = 1e-7  # angles this close to a bound are decided by the exact cosine


class Graph:
    """Nodes are numbered in the order in which they come."""

    def __init__(self, dimensions: int):
        self.vectors = np.zeros((0, dimensions), np.float32)
        self.levels = [np.zeros((0, 2 * _LINKS), np.int32)]

    def load(self, levels: Sequence[bytes]) -> None:
        """Take over the levels of a stored graph with the same vectors."""
        self.levels = [np.frombuffer(x, np.int32).reshape(-1, _LINKS if i else 2 * _LINKS) for i, x in enumerate(levels)]

    def search(self, queries: np.ndarray, width: int, level: int = 0) -> tuple[np.ndarray, np.ndarray]:
        """The nearest nodes found on a level, best first, and their cosines (-inf: none)."""
        start = np.zeros((len(queries), 1), np.int32)
        for upper in range(len(self.levels) - 1, level, -1):
            start = self._walk(queries, start, 4, upper)[0][:, :1]
        return self._walk(queries, start, width, level)

    def _walk(self, queries: np.ndarray, start: np.ndarray, width: int, level: int) -> tuple[np.ndarray, np.ndarray]:
        links = self.levels[level]
        nodes = np.zeros((len(queries), width), np.int32)
        near = np.full((len(queries), width), -np.inf, np.float32)
        ahead = np.zeros((len(queries), width), bool)
        seen = np.zeros((len(queries), len(links)), bool)
        active = np.arange(len(queries))
        if len(links):
            nodes[:, :1], ahead[:, 0] = start, True
            near[:, 0] = np.einsum("qd,qd->q", queries, self.vectors[start[:, 0]])
            seen[active, start[:, 0]] = True
        while True:
            at = ahead[active].argmax(1)
            more = ahead[active, at]
            active, at = active[more], at[more]
            if not len(active):
                return nodes, near
            ahead[active, at] = False
            beside = links[nodes[active, at]]
            new = beside >= 0
            beside = np.where(new, beside, 0)
            new &= ~seen[active[:, None], beside]
            row, column = np.nonzero(new)
            seen[active[row], beside[row, column]] = True
            cosines = np.full(beside.shape, -np.inf, np.float32)
            cosines[row, column] = np.einsum("pd,pd->p", queries[active[row]], self.vectors[beside[row, column]])
            cosines = np.concatenate([near[active], cosines], 1)
            best = np.argsort(-cosines, 1)[:, :width]
            near[active] = np.take_along_axis(cosines, best, 1)
            nodes[active] = np.take_along_axis(np.concatenate([nodes[active], beside], 1), best, 1)
            ahead[active] = np.take_along_axis(np.concatenate([ahead[active], new], 1), best, 1)

    def _choose(self, nodes: np.ndarray, near: np.ndarray, count: int) -> np.ndarray:
        """Up to ``count`` of the nodes in each row: first those that no chosen one is nearer to."""
        order = np.argsort(-near, 1)
        nodes, near = np.take_along_axis(nodes, order, 1), np.take_along_axis(near, order, 1)
        vectors = self.vectors[nodes]
        between = vectors @ vectors.transpose(0, 2, 1)
        chosen = np.zeros(nodes.shape, bool)
        for i in range(nodes.shape[1]):
            hidden = ((between[:, i] > near[:, i, None]) & chosen).any(1)
            chosen[:, i] = ~hidden & (near[:, i] > -np.inf)
        order = np.argsort(~chosen, 1, kind="stable")[:, :count]
        return np.where(np.take_along_axis(near, order, 1) > -np.inf, np.take_along_axis(nodes, order, 1), -1).astype(np.int32)

    def add(self, vectors: np.ndarray) -> None:
        """Add a batch of nodes."""
        self.vectors = np.vstack([self.vectors, vectors.astype(np.float32)])
        level, count = 0, len(self.vectors)
        while level == 0 or count > 1:
            if level == len(self.levels):
                self.levels.append(np.zeros((0, _LINKS), np.int32))
            for start in range(len(self.levels[level]), count, _BATCH):
                self._link(level, start, min(count, start + _BATCH))
            level, count = level + 1, count // _RISE

    def _link(self, level: int, start: int, end: int) -> None:
        new, width = self.vectors[start:end], self.levels[level].shape[1]
        nodes, near = self.search(new, _BUILD_WIDTH, level)
        # Nodes of a batch don't find each other in the graph.
        own = new @ new.T
        np.fill_diagonal(own, -np.inf)
        top = np.argsort(-own, 1)[:, : _BUILD_WIDTH // 2]
        nodes = np.concatenate([nodes, (top + start).astype(np.int32)], 1)
        links = self._choose(nodes, np.concatenate([near, np.take_along_axis(own, top, 1)], 1), width)
        self.levels[level] = np.vstack([self.levels[level], links])
        # The nodes linked to link back, as far as they have room for the best.
        back, source = links.ravel(), np.repeat(np.arange(start, end, dtype=np.int32), links.shape[1])
        back, source = back[back >= 0], source[back >= 0]
        near = np.einsum("pd,pd->p", self.vectors[back], self.vectors[source])
        order = np.lexsort((-near, back))
        back, source = back[order], source[order]
        targets, first, counts = np.unique(back, return_index=True, return_counts=True)
        place = np.arange(len(back)) - np.repeat(first, counts)
        keep = place < width
        offered = np.full((len(targets), width), -1, np.int32)
        offered[np.repeat(np.arange(len(targets)), counts)[keep], place[keep]] = source[keep]
        for i in range(0, len(targets), _BATCH):
            at = targets[i : i + _BATCH]
            held = self.levels[level][at]
            both = np.concatenate([held, np.where((offered[i : i + _BATCH, :, None] == held[:, None]).any(2), -1, offered[i : i + _BATCH])], 1)
            near = np.where(both >= 0, (self.vectors[both] @ self.vectors[at][:, :, None])[:, :, 0], -np.inf)
            self.levels[level][at] = self._choose(both, near, width)


@dataclass
class Shard:
    """Unit vectors in balls around the nodes of a graph, ordered by ball and angle to its centre."""

    vectors: np.ndarray
    rows: np.ndarray  # the callers' numbers of the vectors
    ball: np.ndarray
    angle: np.ndarray
    centres: np.ndarray  # place of every ball's centre
    graph: Graph
    width: int = WIDTH


def build(vectors: np.ndarray, rows: np.ndarray, min_cosine: float) -> Shard:
    """Index unit vectors for links of ``min_cosine`` or more."""
    reach = np.arccos(min_cosine) / 2 - _SLACK
    graph = Graph(vectors.shape[1])
    ball, angle, centres = np.zeros(len(vectors), np.int64), np.zeros(len(vectors)), np.zeros(0, np.int64)
    start = 0
    while start < len(vectors):
        end = min(len(vectors), start + min(_BATCH, max(1, start)))
        batch = vectors[start:end]
        nearest = graph.search(batch.astype(np.float32), 8)[0][:, 0] if len(centres) else np.zeros(len(batch), int)
        away = _angles(batch, vectors[centres[nearest]]) if len(centres) else np.full(len(batch), np.inf)
        ball[start:end], angle[start:end] = nearest, away
        left = np.flatnonzero(away > reach)
        between = np.arccos(np.clip(batch[left] @ batch[left].T, -1, 1))
        new: list[int] = []
        for i in range(len(left)):
            beside = between[i, new]
            if len(new) and beside.min() <= reach:
                ball[start + left[i]], angle[start + left[i]] = len(centres) + int(beside.argmin()), beside.min()
            else:
                ball[start + left[i]], angle[start + left[i]] = len(centres) + len(new), 0.0
                new.append(i)
        if new:
            centres = np.r_[centres, start + left[new]]
            graph.add(batch[left[new]])
        start = end
    angle[centres] = 0.0
    order = np.lexsort((np.arange(len(vectors)) != centres[ball], angle, ball)) if len(vectors) else np.zeros(0, int)
    place = np.argsort(order)
    shard = Shard(vectors[order], rows[order], ball[order], angle[order], place[centres], graph)
    _audit(shard, min_cosine)
    return shard


def _angles(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip(np.einsum("pd,pd->p", a, b), -1, 1))


def _audit(shard: Shard, min_cosine: float) -> None:
    """Widen the beam until probes find their links: vectors turned away by all of the link angle."""
    some = shard.vectors[np.linspace(0, len(shard.vectors) - 1, min(_PROBES, len(shard.vectors))).astype(int)]
    aside = np.random.Generator(np.random.PCG64(1)).standard_normal(some.shape)
    aside -= np.einsum("pd,pd->p", aside, some)[:, None] * some
    aside /= np.maximum(np.linalg.norm(aside, axis=1, keepdims=True), 1e-30)
    turn = np.arccos(min_cosine) * 0.99
    probes = np.cos(turn) * some + np.sin(turn) * aside
    probes /= np.linalg.norm(probes, axis=1, keepdims=True)
    expected = int(np.count_nonzero(probes @ shard.vectors.T >= min_cosine))
    while shard.width < len(shard.centres) and links(shard, probes, min_cosine)[0].sum() < _RECALL * expected:
        shard.width *= 2


def _in_reach(shard: Shard, queries: np.ndarray, least: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of a query and a ball whose centre has a cosine of ``least`` or more, in bounded portions.

    Beams that are full of such balls are widened; beyond a quarter of the graph, all of it is compared.
    """
    open_, width = np.arange(len(queries)), shard.width
    small = queries.astype(np.float32)
    while len(open_):
        whole, full = width * 4 > len(shard.centres), []
        step = max(1, _PORTION // (len(shard.centres) if whole else max(width * 64, len(shard.centres) // 32)))
        for i in range(0, len(open_), step):
            at = open_[i : i + step]
            if whole:
                query, node = np.nonzero(small[at] @ shard.graph.vectors.T >= least)
                yield at[query], node
                continue
            nodes, near = shard.graph.search(small[at], width)
            done = near[:, -1] < least
            query, place = np.nonzero((near >= least) & done[:, None])
            yield at[query], nodes[query, place].astype(np.int64)
            full.append(at[~done])
        open_, width = np.concatenate([*full, np.zeros(0, int)]), width * 2


def _linked(shard: Shard, queries: np.ndarray, query: np.ndarray, ball: np.ndarray, min_cosine: float) -> np.ndarray:
    """How many vectors of its ball each pair's query links with."""
    link = np.arccos(min_cosine)
    away = np.concatenate(
        [_angles(queries[query[i : i + _PAIRS]], shard.vectors[shard.centres[ball[i : i + _PAIRS]]]) for i in range(0, len(query), _PAIRS)]
        or [np.zeros(0)]
    )
    # Members in order of ball and angle are one rising sequence: angles are below 4.
    place = shard.ball * 8.0 + shard.angle
    start, end = np.searchsorted(shard.ball, ball), np.searchsorted(shard.ball, ball, "right")
    # By the triangle inequality, members up to ``sure`` link, and those from there to ``first`` don't.
    sure = np.clip(np.searchsorted(place, ball * 8.0 + np.maximum(link - away - _SLACK, -1), "right"), start, end)
    first = np.clip(np.searchsorted(place, ball * 8.0 + np.maximum(away - link - _SLACK, -1)), sure, end)
    found, sizes, at = sure - start, end - first, 0
    upto = np.cumsum(sizes)
    while at < len(sizes):
        before = upto[at] - sizes[at]
        stop = max(at + 1, int(np.searchsorted(upto, before + _PAIRS, "right")))
        pair = np.repeat(np.arange(at, stop), sizes[at:stop])
        member = np.arange(len(pair)) - np.repeat(upto[at:stop] - sizes[at:stop] - before, sizes[at:stop]) + first[pair]
        for i in range(0, len(pair), _PAIRS):
            some = slice(i, i + _PAIRS)
            linked = np.einsum("pd,pd->p", queries[query[pair[some]]], shard.vectors[member[some]]) >= min_cosine
            found[at:stop] += np.bincount(pair[some][linked] - at, minlength=stop - at)
        at = stop
    return found


def _unite(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Unite the sets of each pair; ``root`` has the smallest of its set for every element."""
    while True:
        low, high = np.minimum(root[a], root[b]), np.maximum(root[a], root[b])
        apart = low < high
        if not apart.any():
            return root
        np.minimum.at(root, high[apart], low[apart])
        while (root[root] != root).any():
            root = root[root]


def links(shard: Shard, queries: np.ndarray, min_cosine: float, own: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """How many of the shard's vectors each query links with, and the sets that the links make.

    Sets are of the queries, in order, and then the balls: for each, the smallest place in its set.
    ``own`` is the ball of each query if the queries are the shard's vectors themselves.
    """
    counts, root = np.zeros(len(queries), np.int64), np.arange(len(queries) + len(shard.centres))
    least = float(np.cos(min(np.pi, 1.5 * np.arccos(min_cosine)))) - 1e-5
    met = np.zeros(len(queries), bool)

    def take(query: np.ndarray, ball: np.ndarray) -> None:
        nonlocal root
        found = _linked(shard, queries, query, ball, min_cosine)
        np.add.at(counts, query, found)
        root = _unite(root, query[found > 0], ball[found > 0] + len(queries))

    for query, ball in _in_reach(shard, queries, least):
        if own is not None:
            met[query[ball == own[query]]] = True
        take(query, ball)
    if own is not None:
        missed = np.flatnonzero(~met)
        take(missed, own[missed])
    return counts, root
