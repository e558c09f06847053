"""Latent Dirichlet allocation over binary bag-of-words review vectors.

Training is expectation-maximisation. Reviews lie in blocks, and terms in shelves of ``SHELF`` numbers.
In each iteration every block gets the topic counts of its own terms, settles its reviews' mixtures of
topics under them, and sends back what its terms are expected to count for; shelves add these up. So no
task, broadcast or driver holds the counts of all terms, and nothing is kept for each review.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reviewlens.session import checkpoint_root, ship_by_value, shuffles_released, stored, table_dir

ship_by_value(__name__)

SEED = 42
TERM_PRIOR = 0.1  # added to every term's count in every topic
MIXTURE_STEPS = 12  # by which a review's mixture settles in one iteration
SHELF = 512
BLOCK_CELLS = 2_000_000  # a block closes with the review that brings it to so many terms
_CELLS = 4096  # terms of reviews worked on at once, so that their counts stay in the processor's cache
_TASK_BITS = 33
_ALL = -1  # in place of a block: the row holds a shelf's own counts

_BLOCKS = "block bigint, ids array<string>, sizes binary, terms binary, places binary"
_COUNTS = "block bigint, shelf int, terms binary, counts binary"
_SUMMED = f"{_COUNTS}, sums array<double>"  # sums: a shelf's counts over all its terms


@dataclass
class TopicModel:
    k: int
    mixture_prior: float
    blocks: DataFrame  # the reviews
    counts: DataFrame  # by shelf, and by block and shelf: terms and their expected counts in each topic
    totals: np.ndarray  # expected number of terms in each topic
    size: int  # of the vocabulary


def _pack(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Blocks of reviews: each has a sorted list of its terms, and its reviews' terms as places in that list."""
    block = TaskContext.get().partitionId() << _TASK_BITS
    ids, terms, held = [], [], 0

    def close() -> pd.DataFrame:
        listed, places = np.unique(np.concatenate([*terms, np.zeros(0, np.int32)]), return_inverse=True)
        sizes = np.array([len(t) for t in terms], np.int64)
        return pd.DataFrame([(block, ids, sizes.tobytes(), listed.astype(np.int32).tobytes(), places.astype(np.int32).tobytes())])

    for frame in frames:
        for name, own in zip(frame["review_id"], frame["indices"], strict=True):
            ids.append(name)
            terms.append(np.asarray(own, np.int32))
            held += len(own)
            if held >= BLOCK_CELLS:
                yield close()
                block, ids, terms, held = block + 1, [], [], 0
    if ids:
        yield close()


def _by_shelf(block: int, terms: np.ndarray, counts: np.ndarray) -> pd.DataFrame:
    shelves, starts = np.unique(terms // SHELF, return_index=True)
    parts = zip(shelves.tolist(), np.split(terms, starts[1:]), np.split(counts.astype(np.float32), starts[1:]), strict=False)
    return pd.DataFrame([(block, s, t.tobytes(), c.tobytes()) for s, t, c in parts], columns=["block", "shelf", "terms", "counts"])


def first_counts(terms: np.ndarray, times: np.ndarray, k: int) -> np.ndarray:
    """Divide terms' counts among the topics at random, the same way for a term in every block."""
    noise = np.stack([np.random.default_rng((SEED, int(term))).random(k) for term in terms]) if len(terms) else np.zeros((0, k))
    return times[:, None] * noise / noise.sum(axis=1, keepdims=True)


def _alike(sizes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Some rows of equal size at a time, and where their cells lie if all rows lie end to end."""
    starts = np.cumsum(sizes) - sizes
    for size in np.unique(sizes[sizes > 0]).tolist():
        rows, step = np.flatnonzero(sizes == size), max(1, _CELLS // size)
        for i in range(0, len(rows), step):
            yield rows[i : i + step], starts[rows[i : i + step], None] + np.arange(size)


def expected_counts(weights: np.ndarray, places: np.ndarray, sizes: np.ndarray, prior: float) -> tuple[np.ndarray, np.ndarray]:
    """Expected counts by topic of a block's terms and of its reviews, given the terms' chances in each topic.

    A review's mixture starts even and settles in ``MIXTURE_STEPS`` steps.
    """
    k = weights.shape[1]
    counts, mixtures = np.zeros(weights.shape, np.float32), np.zeros((len(sizes), k), np.float32)
    smoothed, scales = np.zeros((len(sizes), k), np.float32), np.zeros(len(places), np.float32)
    for at, cells in _alike(sizes):
        held = weights[places[cells]]
        mixture = np.full((len(at), 1, k), cells.shape[1] / k, np.float32)
        for _ in range(MIXTURE_STEPS):
            before = mixture + np.float32(prior)
            scale = 1 / (held @ before.transpose(0, 2, 1))
            mixture = before * (scale.transpose(0, 2, 1) @ held)
        mixtures[at], smoothed[at], scales[cells] = mixture[:, 0], before[:, 0], scale[:, :, 0]
    # The same cells by term: each adds its share of its review's mixture.
    order = np.argsort(places, kind="stable")
    reviews, scales = np.repeat(np.arange(len(sizes)), sizes)[order], scales[order]
    for at, cells in _alike(np.bincount(places, minlength=len(weights))):
        counts[at] = weights[at] * (scales[cells][:, None] @ smoothed[reviews[cells]])[:, 0]
    return counts, mixtures


def _add_up(k: int):
    """Task code: the sum of a shelf's counts over all blocks, and the part of it that each block needs."""

    def add(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("block")
        shelf = int(rows["shelf"].iloc[0])
        total, found = np.zeros((SHELF, k)), np.zeros(SHELF, bool)
        terms = [np.frombuffer(t, np.int32) - shelf * SHELF for t in rows["terms"]]
        for own, counts in zip(terms, rows["counts"], strict=True):
            total[own] += np.frombuffer(counts, np.float32).reshape(-1, k)
            found[own] = True
        total, listed = total.astype(np.float32), np.flatnonzero(found)
        whole = (_ALL, shelf, (listed + shelf * SHELF).astype(np.int32).tobytes(), total[listed].tobytes(), total.sum(axis=0, dtype=float))
        parts = zip(rows["block"], rows["terms"], terms, strict=True)
        return pd.DataFrame([whole, *[(block, shelf, names, total[own].tobytes(), None) for block, names, own in parts]])

    return add


def _settled(model: TopicModel, make, schema: str) -> DataFrame:
    """Call ``make(block, counts, mixtures)`` for each block with the expected counts of its terms and reviews."""
    k, prior, room = model.k, model.mixture_prior, model.totals + TERM_PRIOR * model.size

    def run(block: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        block = block.iloc[0]
        known = b"".join(rows.sort_values("shelf")["counts"])
        counts = np.frombuffer(known, np.float32).reshape(-1, k)
        weights = ((counts + TERM_PRIOR) / room).astype(np.float32)
        places, sizes = np.frombuffer(block["places"], np.int32), np.frombuffer(block["sizes"], np.int64)
        return make(block, *expected_counts(weights, places, sizes, prior))

    own = model.counts.where(F.col("block") != _ALL).select("block", "shelf", "counts")
    return model.blocks.groupBy("block").cogroup(own.groupBy("block")).applyInPandas(run, schema)


def fit_lda(corpus: DataFrame, k: int = 100, iterations: int = 20, doc_concentration: float | None = None) -> TopicModel:
    """Train on ``corpus`` (review_id, features), whose vectors are sparse and binary.

    ``doc_concentration`` is the symmetric Dirichlet prior on document-topic mixtures (above 1); by
    default it is 50 / k + 1, which favours evenly mixed documents.
    """
    spark = corpus.sparkSession
    checkpoint_root(spark)
    vector = F.unwrap_udt("features")
    size = corpus.agg(F.max(vector["size"])).first()[0] or 0
    blocks = stored(corpus.select("review_id", vector["indices"].alias("indices")).mapInPandas(_pack, _BLOCKS), "topic_blocks")
    prior = 50 / k if doc_concentration is None else doc_concentration - 1

    def start(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for row in frame.itertuples(index=False):
                terms = np.frombuffer(row.terms, np.int32)
                times = np.bincount(np.frombuffer(row.places, np.int32), minlength=len(terms))
                yield _by_shelf(row.block, terms, first_counts(terms, times, k))

    def send(block: pd.Series, counts: np.ndarray, _: np.ndarray) -> pd.DataFrame:
        return _by_shelf(block["block"], np.frombuffer(block["terms"], np.int32), counts)

    def summed(rows: DataFrame, path: str) -> TopicModel:
        rows.groupBy("shelf").applyInPandas(_add_up(k), _SUMMED).write.parquet(path)
        counts = spark.read.schema(_SUMMED).parquet(path)
        sums = counts.where(F.col("block") == _ALL).select("shelf", "sums").collect()
        # Added in the shelves' order, so that equal tables give equal models.
        totals = np.sum([np.zeros(k), *[row["sums"] for row in sorted(sums)]], axis=0)
        return TopicModel(k, prior, blocks, counts, totals, size)

    with shuffles_released(spark):
        path = table_dir(spark, "topic_counts")
        model = summed(blocks.select("block", "terms", "places").mapInPandas(start, _COUNTS), path)
        for _ in range(iterations):
            old, path = path, table_dir(spark, "topic_counts")
            model = summed(_settled(model, send, _COUNTS), path)
            # The counts that this iteration has replaced.
            folder = spark._jvm.org.apache.hadoop.fs.Path(old)
            folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
    return model


def _term_counts(model: TopicModel, topics: int, below: int | None = None) -> DataFrame:
    """``(topic, idx, weight)``: the terms' expected counts in the first topics; ``below`` bounds idx."""
    k, shown = model.k, min(topics, model.k)

    def unpack(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for terms, counts in zip(frame["terms"], frame["counts"], strict=True):
                terms = np.frombuffer(terms, np.int32)
                counts = np.frombuffer(counts, np.float32).reshape(-1, k)[:, :shown]
                yield pd.DataFrame({"topic": np.tile(np.arange(shown), len(terms)), "idx": np.repeat(terms, shown), "weight": counts.reshape(-1)})

    rows = model.counts.where(F.col("block") == _ALL).select("shelf", "terms", "counts")
    if below is not None:
        rows = rows.where(F.col("shelf") * SHELF < below)
    found = rows.mapInPandas(unpack, "topic int, idx int, weight double")
    return found if below is None else found.where(F.col("idx") < below)


def topic_top_terms(model: TopicModel, vocab: DataFrame, topics: int = 5, terms: int = 100) -> DataFrame:
    """``(topic, pos, term, weight)``: the heaviest terms of the first topics, normalised weights."""
    heaviest = Window.partitionBy("topic").orderBy(F.col("weight").desc(), "idx")
    first = _term_counts(model, topics).withColumn("pos", F.row_number().over(heaviest) - 1).where(F.col("pos") < terms)
    totals = F.array(*[F.lit(float(n)) for n in model.totals[:topics]])
    # ``first`` has topics x terms rows; the vocabulary is unbounded, so no broadcast hint on it.
    return first.join(vocab.select("idx", "term"), "idx").select("topic", "pos", "term", (F.col("weight") / totals[F.col("topic")]).alias("weight"))


def topic_term_weights(
    spark: SparkSession, model: TopicModel, vocab: DataFrame, topics: int = 5, terms: int = 100
) -> DataFrame:
    """``(topic, idx, term, weight)``: raw weights of the first vocabulary entries in the first topics."""
    return _term_counts(model, topics, terms).join(vocab.select("idx", "term").where(F.col("idx") < terms), "idx").select(
        "topic", "idx", "term", "weight"
    )


def leading_topics(spark: SparkSession, model: TopicModel, corpus: DataFrame) -> DataFrame:
    """The documents the model was trained on, with ``topic`` and ``share``: their largest topic, ties to the smaller number.

    Both are null where a document has no terms. ``corpus`` has one row for each review_id.
    """

    def lead(block: pd.Series, _: np.ndarray, mixtures: np.ndarray) -> pd.DataFrame:
        some = np.frombuffer(block["sizes"], np.int64) > 0
        counts = mixtures[some].astype(float)
        # The largest of k shares is 1 / k or more; rounding must not take it below.
        share = np.clip(counts.max(axis=1) / counts.sum(axis=1), 1 / counts.shape[1], 1)
        return pd.DataFrame({"id": np.asarray(block["ids"], object)[some], "topic": counts.argmax(axis=1), "share": share})

    shares = _settled(model, lead, "id string, topic int, share double")
    return corpus.join(shares, F.col("review_id").eqNullSafe(F.col("id")), "left").drop("id")
