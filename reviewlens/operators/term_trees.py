"""Regression trees over binary term vectors, trained on the terms that rows hold.

A row holds some dozens of a vocabulary's tens of thousands of terms, so a split's statistics come
from the rows that hold its term, and those of the other rows are what is left of the node's. Tasks sum
up their rows' labels by node and term, Spark brings together the sums of each node, and the best split
of each comes back. Work and memory follow the terms in the rows, not rows times vocabulary. Rows are put into
plain arrays once, which every pass then reads.

Trees grow as usual for variance impurity: the split of largest gain is taken, ties going to the
smaller term number, until ``max_depth`` or until no split gains anything. Sibling leaves that predict
the same are merged. A term's indicator has a single split, so no binning is needed.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext, inheritable_thread_target
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.session import checkpoint_root, ship_by_value

ship_by_value(__name__)

# Nodes that one pass over the rows looks at: a task keeps three sums for each of their terms.
PASS_NODES = 64

# Terms of all its rows that a task looks at, on average. With fewer, a pass takes longer to start than to count.
TASK_TERMS = 1 << 21

# Chances that a row is drawn at most 0, 1, 2, ... times into a sample as large as the table, with replacement.
_DRAWN = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(16)])


@dataclass
class Terms:
    """The terms of a batch of rows: entry i says that row ``row[i]`` holds term ``term[i]``."""

    rows: int
    row: np.ndarray
    term: np.ndarray

    @staticmethod
    def of(vectors: pa.StructArray) -> Terms:
        """Non-zero entries of stored vectors, sparse ones (type 0) and dense ones."""
        values, indices = vectors.field("values"), vectors.field("indices")
        lengths = np.diff(values.offsets.to_numpy())
        row = np.repeat(np.arange(len(vectors)), lengths)
        term = np.arange(len(row)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        sparse = vectors.field("type").to_numpy(zero_copy_only=False) == 0
        term[sparse[row]] = indices.flatten().to_numpy()
        held = values.flatten().to_numpy() != 0
        return Terms(len(vectors), row[held], term[held])

    def among(self, trees: list[Tree]) -> Terms:
        """Only the terms that these trees split on."""
        used = np.concatenate([[0], *[tree.term[tree.term >= 0] for tree in trees]]).astype(int)
        wanted = np.zeros(max(int(self.term.max(initial=0)), int(used.max())) + 1, bool)
        wanted[used] = True
        kept = np.flatnonzero(wanted[self.term])
        return Terms(self.rows, self.row[kept], self.term[kept])


@dataclass
class Tree:
    """Node 1 is the root; rows without the node's term go on to node 2i, those with it to 2i + 1. Leaves have term -1."""

    term: np.ndarray
    prediction: np.ndarray

    @staticmethod
    def leaf(max_depth: int) -> Tree:
        return Tree(np.full(2 << max_depth, -1), np.zeros(2 << max_depth))

    @property
    def depth(self) -> int:
        return int(np.flatnonzero(self.term >= 0).max(initial=0)).bit_length()

    @property
    def num_nodes(self) -> int:
        return 2 * int(np.count_nonzero(self.term >= 0)) + 1

    def leaves(self, held: Terms) -> np.ndarray:
        """The leaf that each row comes to."""
        node = np.ones(held.rows, np.int64)
        used = np.unique(self.term[self.term >= 0])
        if not len(used):
            return node
        place = np.searchsorted(used, held.term).clip(max=len(used) - 1)
        known = used[place] == held.term
        has = np.zeros((held.rows, len(used)), bool)
        has[held.row[known], place[known]] = True
        for _ in range(self.depth):
            term = self.term[node]
            ahead = 2 * node + has[np.arange(held.rows), np.searchsorted(used, term)]
            node = np.where(term >= 0, ahead, node)
        return node

    def merge_equal_leaves(self) -> None:
        for node in np.flatnonzero(self.term >= 0)[::-1]:
            absent, present = 2 * node, 2 * node + 1
            if self.term[absent] == self.term[present] == -1 and self.prediction[absent] == self.prediction[present]:
                self.term[node], self.prediction[node] = -1, self.prediction[absent]

    def rules(self, terms: dict[int, str], node: int = 1, indent: str = " ") -> str:
        """The splits as text, a line each."""
        if self.term[node] < 0:
            return f"{indent}Predict: {self.prediction[node]}\n"
        term = repr(terms.get(int(self.term[node]), f"feature {self.term[node]}"))
        absent, present = (self.rules(terms, 2 * node + i, indent + " ") for i in (0, 1))
        return f"{indent}If ({term} absent)\n{absent}{indent}Else ({term} present)\n{present}"


@dataclass
class TreesModel:
    """Trees whose weighted predictions are added up, and divided by ``divisor``."""

    num_features: int
    trees: list[Tree] = field(default_factory=list)
    weights: list[float] = field(default_factory=list)
    divisor: int = 1

    def values(self, held: Terms) -> np.ndarray:
        total, held = np.zeros(held.rows), held.among(self.trees)
        for tree, weight in zip(self.trees, self.weights, strict=True):
            total += weight * tree.prediction[tree.leaves(held)]
        return total / self.divisor

    def predict(self, rows: DataFrame) -> DataFrame:
        """``(review_id, label, prediction)`` of rows (review_id, label, features)."""

        def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                found = pa.array(self.values(Terms.of(batch.column("features"))))
                yield pa.RecordBatch.from_arrays([batch.column("review_id"), batch.column("label"), found], ["review_id", "label", "prediction"])

        rows = rows.select("review_id", "label", "features")
        kinds = {f.name: f.dataType.simpleString() for f in rows.schema}
        return rows.mapInArrow(score, f"review_id {kinds['review_id']}, label {kinds['label']}, prediction double")


def _variance(n, total, squares):
    with np.errstate(divide="ignore", invalid="ignore"):
        return np.where(n > 0, (squares - total * total / n) / n, 0.0)


def _best_split(size: int):
    """Task code: from all sums of a node, the term of its best split (-1: none gains) and the means on either side."""

    def best(frame: pd.DataFrame) -> pd.DataFrame:
        sums = np.zeros((3, size + 1))
        for terms, part in frame.sort_values("part")[["terms", "sums"]].itertuples(index=False):
            sums[:, np.frombuffer(terms, np.int32)] += np.frombuffer(part).reshape(3, -1)
        whole, present = sums[:, size:], sums[:, :size]
        absent = whole - present
        sides = [present[0] / whole[0] * _variance(*present), absent[0] / whole[0] * _variance(*absent)]
        gain = np.where((present[0] > 0) & (absent[0] > 0), _variance(*whole) - sides[1] - sides[0], 0.0)
        term = int(gain.argmax()) if size else 0
        split = size > 0 and gain[term] > 0
        means = [side[1, term] / side[0, term] if split else 0.0 for side in (absent, present)]
        return pd.DataFrame({
            "slot": frame["slot"].iloc[:1], "term": term if split else -1, "mean": whole[1, 0] / whole[0, 0], "absent": means[0], "present": means[1],
        })

    return best


_BATCHES = "labels binary, lengths binary, terms binary, draws binary"


def batches_of(rows: DataFrame, seeds: list[int]) -> DataFrame:
    """Rows (review_id, label, features) as plain arrays, a batch in each row, checkpointed where they lie.

    Each of ``seeds`` gives every row a number that depends on its review_id alone.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held = Terms.of(batch.column("features"))
            arrays = {
                "labels": batch.column("label").to_numpy(), "lengths": np.bincount(held.row, minlength=held.rows).astype(np.int32),
                "terms": held.term.astype(np.int32), "draws": batch.column("draws").flatten().to_numpy(),
            }
            yield pa.RecordBatch.from_pydict({name: pa.array([a.tobytes()], pa.binary()) for name, a in arrays.items()})

    checkpoint_root(rows.sparkSession)
    draws = F.array(*[F.xxhash64("review_id", F.lit(seed)) for seed in seeds]).cast("array<bigint>")
    rows = rows.select(F.col("label").cast("double").alias("label"), "features", draws.alias("draws"))
    packed = rows.mapInArrow(pack, _BATCHES).checkpoint(eager=True)
    size = packed.agg(F.sum(F.length("terms"))).first()[0] or 0
    return packed.coalesce(max(1, size // (TASK_TERMS * np.dtype(np.int32).itemsize)))


def _chosen(seed: int, node: int, size: int) -> np.ndarray:
    """Which terms a node's split may use, a third of all, and true for the node's own sums behind them."""
    chosen = np.zeros(size + 1, bool)
    chosen[np.random.default_rng([seed, node]).choice(size, -(-size // 3), replace=False)] = True
    chosen[size] = True
    return chosen


def grow(
    batches: DataFrame, size: int, max_depth: int, seeds: list[int] | None = None, before: TreesModel | None = None, first_draw: int = 0
) -> list[Tree]:
    """Trees for the rows that ``batches_of`` made arrays of, with ``size`` features.

    Without ``seeds``, one tree over all rows and terms. With them, a tree for each: it learns from rows drawn
    with replacement, and each split chooses among a third of the terms. Rows are drawn by review_id, so the
    draw doesn't follow partitions; the seeds' numbers stand in the batches from ``first_draw`` on. With ``before``, the tree predicts twice what that model leaves of the labels:
    the slope of the squared error.
    """
    trees = [Tree.leaf(max_depth) for _ in seeds or [0]]
    pending = [(t, 1) for t in range(len(trees))]
    while pending:
        pending.sort(key=lambda p: (p[1].bit_length(), p))
        now, pending = sorted(pending[:PASS_NODES]), pending[PASS_NODES:]

        def count(frames: Iterator[pa.RecordBatch], now: list[tuple[int, int]] = now) -> Iterator[pa.RecordBatch]:
            sums = np.zeros((3, len(now), size + 1))
            chosen = np.stack([_chosen(seeds[t], node, size) for t, node in now]) if seeds else None
            for batch in (row for frame in frames for row in frame.to_pylist()):
                label, lengths = np.frombuffer(batch["labels"]), np.frombuffer(batch["lengths"], np.int32)
                held = Terms(len(label), np.repeat(np.arange(len(label)), lengths), np.frombuffer(batch["terms"], np.int32))
                if before:
                    label = 2 * (label - before.values(held))
                known = held.among(trees)
                chance = (np.frombuffer(batch["draws"], np.uint64) / 2.0**64).reshape(held.rows, -1)
                for t in sorted({t for t, _ in now}):
                    slots = [i for i, (tree, _) in enumerate(now) if tree == t]
                    slot = np.full(2 << max_depth, -1)
                    slot[[now[i][1] for i in slots]] = np.arange(len(slots))
                    at = slot[trees[t].leaves(known)]
                    times = np.searchsorted(_DRAWN, chance[:, first_draw + t], side="right").astype(float) if seeds else np.ones(held.rows)
                    own = np.flatnonzero((at >= 0) & (times > 0))
                    row, term = held.row, held.term
                    if len(own) < held.rows:
                        inside = np.zeros(held.rows, bool)
                        inside[own] = True
                        inside = np.flatnonzero(inside[row])
                        row, term = row[inside], term[inside]
                    cell = (at * (size + 1))[row] + term
                    if seeds:
                        wanted = np.flatnonzero(chosen[slots[0] : slots[-1] + 1].ravel()[cell])
                        row, cell = row[wanted], cell[wanted]
                    for total, worth in zip(sums, (times, times * label, times * label * label), strict=True):
                        found = np.bincount(cell, worth[row], len(slots) * (size + 1)).reshape(len(slots), -1)
                        found[:, size] = np.bincount(at[own], worth[own], len(slots))
                        total[slots[0] : slots[-1] + 1] += found
            part = TaskContext.get().partitionId()
            for i in range(len(now)):
                seen = sums[0, i] > 0
                if seen[size]:
                    terms = np.flatnonzero(seen).astype(np.int32)
                    yield pa.RecordBatch.from_pydict({
                        "slot": pa.array([i], pa.int32()), "part": pa.array([part], pa.int32()),
                        "terms": [terms.tobytes()], "sums": [np.ascontiguousarray(sums[:, i, terms]).tobytes()],
                    })

        counted = batches.mapInArrow(count, "slot int, part int, terms binary, sums binary")
        found = counted.groupBy("slot").applyInPandas(_best_split(size), "slot int, term int, mean double, absent double, present double")
        for split in found.collect():
            t, node = now[split["slot"]]
            tree = trees[t]
            if node == 1:
                tree.prediction[1] = split["mean"]
            if split["term"] >= 0:
                tree.term[node] = split["term"]
                tree.prediction[2 * node], tree.prediction[2 * node + 1] = split["absent"], split["present"]
                if node.bit_length() < max_depth:
                    pending += [(t, 2 * node), (t, 2 * node + 1)]
    for tree in trees:
        tree.merge_equal_leaves()
    return trees


@dataclass(frozen=True)
class TreesRegressor:
    """A single tree; with ``samples``, the mean of so many trees; with ``rounds``, a boosted sum of so many.

    In boosting, each tree after the first corrects those before it, and counts ``step`` times.
    """

    max_depth: int = 5
    samples: int = 0
    rounds: int = 1
    step: float = 1.0
    seed: int = 0

    @property
    def seeds(self) -> list[int]:
        return [self.seed + i for i in range(self.samples)]

    def fit(self, train: DataFrame) -> TreesModel:
        return fit_together([self], train)[0]

    def fit_batches(self, batches: DataFrame, size: int, first_draw: int = 0) -> TreesModel:
        """Fit to rows that ``batches_of`` made arrays of, with this model's draws from ``first_draw`` on."""
        trees = grow(batches, size, self.max_depth, self.seeds, first_draw=first_draw)
        model = TreesModel(size, trees, [1.0] * len(trees), len(trees))
        for _ in range(self.rounds - 1):
            model.trees += grow(batches, size, self.max_depth, before=model)
            model.weights.append(self.step)
        return model


def fit_together(regressors: Sequence[TreesRegressor], train: DataFrame) -> list[TreesModel]:
    """Fit several models to the same rows (review_id, label, features), which are put into arrays once.

    The models grow side by side: a pass is short, and between two of them a single model leaves the cluster idle.
    """
    first = train.select("features").first()
    if first is None:
        raise ValueError("there are no rows to train on")
    batches = batches_of(train, [seed for r in regressors for seed in r.seeds])
    draws = [sum(r.samples for r in regressors[:i]) for i in range(len(regressors))]
    with ThreadPoolExecutor(len(regressors)) as pool:
        fits = [
            pool.submit(inheritable_thread_target(train.sparkSession)(r.fit_batches), batches, first[0].size, draw)
            for r, draw in zip(regressors, draws, strict=True)
        ]
        return [fit.result() for fit in fits]
