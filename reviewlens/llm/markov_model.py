"""Scoring texts with a hidden Markov language model trained on the same corpus.

Latent states take turns along a text, and each has its own distribution of words. Training is
Baum-Welch over all training texts, from the corpus's word counts on: tasks compute the expected
counts of their texts under the present parameters, Spark sums them, and the sums give the next
parameters, until the likelihood settles. A text's score is its exact likelihood under the model,
by the scaled forward recursion.

Every word has a probability of its own in each state. These are as many as the corpus has words,
so they stay in a table. Texts are kept in blocks, each with a list of its words, and the table is
joined to those lists; no task or broadcast holds the whole vocabulary.

Words are runs of characters other than ASCII white space; A-Z count as lower case. Each text
closes with an end token. Defined results: null and empty texts are the end token alone; repeated
rows count and score separately; texts with a null key are trained on; an empty table gives an empty
result.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.llm.words import mix, runs, word_hashes
from reviewlens.session import checkpoint_root, shuffles_released, table_dir

STATES = 6
SETTLED = 1e-3  # training ends when an iteration adds less to the mean log-likelihood of a token
_SEGMENT = 128
_ADD = 0.1  # added to every word's count
_END = np.uint64(0x5EED)
_TASK_BITS = 33
# What a row of expected counts is about: a word, the start of a text, or moves from state i (_MOVES + i).
_WORD, _START, _MOVES = 0, 1, 2


def _tokens(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words and end tokens in order, and the number of tokens of each text."""
    hashes, counts = word_hashes(texts)
    out = np.full(len(hashes) + len(counts), _END, np.uint64)
    keep = np.ones(len(out), bool)
    keep[np.cumsum(counts + 1) - 1] = False
    out[keep] = hashes
    return out, counts + 1


@dataclass
class Model:
    start: np.ndarray  # chance of each state at the start of a text
    moves: np.ndarray
    emits: np.ndarray  # (symbol, state)


@dataclass
class Parameters:
    """All of the model but the words' own counts, which ``table`` holds."""

    table: str  # Parquet folder: part, word (hash), expected count in each state
    start: np.ndarray
    moves: np.ndarray
    share: np.ndarray  # of the training tokens, by state
    tokens: int
    distinct: int

    @property
    def room(self) -> float:
        return self.tokens + _ADD * (self.distinct + 1)

    def model(self, counts: np.ndarray) -> Model:
        """The model for a list of words with these expected counts; unseen words have zeros.

        Over all states, a word is as likely as its smoothed count in the corpus says.
        """
        return Model(self.start, self.moves, (counts / self.share + _ADD) / self.room)


def _segments(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Cut texts into segments, longest first: start, length, text number, place in the text."""
    pieces = -(-sizes // _SEGMENT)
    text = np.repeat(np.arange(len(sizes)), pieces)
    place = np.arange(len(text)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    start = (np.cumsum(sizes) - sizes)[text] + place * _SEGMENT
    length = np.minimum(sizes[text] - place * _SEGMENT, _SEGMENT)
    order = np.argsort(-length, kind="stable")
    return start[order], length[order], text[order], place[order]


def _link(model: Model, symbols: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Natural log-likelihood of each text, and what each segment takes from those around it.

    Segments are turned into the matrices by which they move the state vector, all in step, so
    that a long text takes no more steps than a short one; then each text multiplies its own. For
    each segment, in the order of ``_segments``: the states' chances at the end of the segment
    before, and the states' weights at its own end by all that follows.
    """
    states = len(model.start)
    start, length, text, place = _segments(sizes)
    logs = np.zeros(len(start))
    carry = np.where((place == 0)[:, None, None], np.eye(states), model.moves)
    for t in range(int(length[0]) if len(length) else 0):
        k = int(np.count_nonzero(length > t))
        if t:
            carry[:k] = (carry[:k].reshape(-1, states) @ model.moves).reshape(-1, states, states)
        carry[:k] *= model.emits.take(symbols.take(start[:k] + t), axis=0)[:, None, :]
        if t % 8 == 7 or t == length[0] - 1:
            top = carry.max((1, 2))
            carry /= top[:, None, None]
            logs += np.log(top)
    total = np.bincount(text, logs, len(sizes))
    vector, weight = np.tile(model.start, (len(sizes), 1)), np.ones((len(sizes), states))
    before, after = np.empty((len(start), states)), np.ones((len(start), states))
    order = np.lexsort((text, place))
    ends = np.searchsorted(place[order], np.arange(int(place.max()) + 2)) if len(place) else np.zeros(1, int)
    steps = [order[a:b] for a, b in zip(ends, ends[1:], strict=False)]
    for at in steps:
        own = text[at]
        before[at] = vector[own]
        moved = np.einsum("ds,dst->dt", vector[own], carry[at])
        scale = moved.sum(1)
        vector[own] = moved / scale[:, None]
        total[own] += np.log(scale)
    for at in reversed(steps):
        own = text[at]
        after[at] = weight[own]
        moved = np.einsum("dst,dt->ds", carry[at], weight[own])
        weight[own] = moved / moved.max(1, keepdims=True)
    return total, before, after


def log_likelihood(model: Model, symbols: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Exact natural log-likelihood of each text (each has a token or more)."""
    return _link(model, symbols, sizes)[0]


def expected_counts(model: Model, symbols: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, float]:
    """Baum-Welch's expected counts of whole texts: starts, moves and symbols by state; and the log-likelihood."""
    states = len(model.start)
    moves, emits = np.zeros((states, states)), np.zeros((len(model.emits), states))
    start, length, _, place = _segments(sizes)
    if not len(start):
        return np.zeros(states), moves, emits, 0.0
    total, before, after = _link(model, symbols, sizes)
    first = place == 0
    active = [int(np.count_nonzero(length > t)) for t in range(length[0])]
    ahead, scales, emitted = [], [], []
    for t, k in enumerate(active):
        emit = model.emits.take(symbols.take(start[:k] + t), axis=0)
        now = (ahead[-1][:k] @ model.moves if t else np.where(first[:, None], model.start, before @ model.moves)) * emit
        scale = now.sum(1, keepdims=True)
        ahead.append(now / scale)
        scales.append(scale)
        emitted.append(emit)
    behind = np.zeros((0, states))
    shares = [None] * len(active)
    for t in range(len(active) - 1, -1, -1):
        k, n = active[t], len(behind)
        full = np.empty((k, states))
        if n:
            next_ = emitted[t + 1] * behind / scales[t + 1]
            moves += ahead[t][:n].T @ next_
            full[:n] = next_ @ model.moves.T
        full[n:] = after[n:k] / (ahead[t][n:] * after[n:k]).sum(1, keepdims=True)
        behind = full
        shares[t] = ahead[t] * behind
    moves += before[~first].T @ (emitted[0] * behind / scales[0])[~first]
    at = np.concatenate([symbols.take(start[:k] + t) for t, k in enumerate(active)])
    weights = np.concatenate(shares)
    for s in range(states):
        emits[:, s] = np.bincount(at, weights[:, s], len(emits))
    return shares[0][first].sum(0), model.moves * moves, emits, float(total.sum())


def _names(states: int) -> list[str]:
    return [f"s{i}" for i in range(states)]


def _counts_schema(states: int) -> str:
    return "part int, word bigint, " + ", ".join(f"{n} double" for n in _names(states)) + ", log double"


def _count_rows(words: np.ndarray, counts: np.ndarray, part: int | np.ndarray = _WORD, log: float = 0.0) -> pd.DataFrame:
    rows = pd.DataFrame(counts, columns=_names(counts.shape[1]))
    rows.insert(0, "part", part)
    rows.insert(1, "word", words)
    return rows.assign(log=log)


def store_blocks(rows: DataFrame) -> DataFrame:
    """Store texts (key, held_out, text) in blocks of words' places in the block's own word list.

    Keys are kept as strings, since pandas would make whole numbers beside a null into floats.
    """

    def pack(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        block = TaskContext.get().partitionId() << _TASK_BITS
        for frame in frames:
            for held_out, part in frame.groupby("held_out"):
                column = part["text"].tolist()
                keys = part["key"].tolist()
                for start, end in runs(column):
                    hashes, sizes = _tokens(column[start:end])
                    words, symbols = np.unique(hashes, return_inverse=True)
                    yield pd.DataFrame(
                        {
                            "block": [block],
                            "held_out": [bool(held_out)],
                            "keys": [keys[start:end]],
                            "words": [words.view(np.int64)],
                            "symbols": [symbols.astype(np.int32).tobytes()],
                            "sizes": [sizes.astype(np.int64).tobytes()],
                        }
                    )
                    block += 1

    schema = "block bigint, held_out boolean, keys array<string>, words array<bigint>, symbols binary, sizes binary"
    path = table_dir(rows.sparkSession, "text_blocks")
    rows.withColumn("key", F.col("key").cast("string")).mapInPandas(pack, schema).write.parquet(path)
    return rows.sparkSession.read.schema(schema).parquet(path)


def _with_counts(blocks: DataFrame, parameters: Parameters, work, schema: str) -> DataFrame:
    """Call ``work(block, counts)`` for each block with the expected counts of its words."""
    names = _names(len(parameters.start))
    table = blocks.sparkSession.read.schema(_counts_schema(len(names))).parquet(parameters.table).where(F.col("part") == _WORD)
    listed = blocks.select(F.col("block").alias("of"), F.posexplode("words").alias("place", "word")).join(table, "word").select("of", "place", *names)

    def run(block: pd.DataFrame, found: pd.DataFrame) -> pd.DataFrame:
        counts = np.zeros((len(block["words"].iloc[0]), len(names)))
        counts[found["place"].to_numpy(int)] = found[names].to_numpy(float)
        return work(block.iloc[0], counts)

    return blocks.groupBy("block").cogroup(listed.groupBy("of")).applyInPandas(run, schema)


def _sum(spark: SparkSession, rows: DataFrame, states: int) -> tuple[Parameters, float]:
    """Store the sums of expected counts; the parameters that follow, and the log-likelihood."""
    names = _names(states)
    path = table_dir(spark, "word_states")
    rows.groupBy("part", "word").agg(*[F.sum(n).alias(n) for n in [*names, "log"]]).write.parquet(path)
    table = spark.read.schema(_counts_schema(states)).parquet(path)
    sums = table.groupBy("part").agg(F.count(F.lit(1)).alias("n"), *[F.sum(n).alias(n) for n in [*names, "log"]]).collect()
    parts = {r["part"]: np.array([r[n] for n in names]) for r in sums}
    words = parts.get(_WORD, np.zeros(states))
    start = parts.get(_START, np.zeros(states)) + 0.01
    moves = np.stack([parts.get(_MOVES + i, np.eye(states)[i] * 9 + 1 / states) for i in range(states)]) + 0.01
    share = np.maximum(words, 1e-9) / np.maximum(words, 1e-9).sum()
    distinct = sum(r["n"] for r in sums if r["part"] == _WORD)
    found = Parameters(path, start / start.sum(), moves / moves.sum(1, keepdims=True), share, round(words.sum()), distinct)
    return found, sum(r["log"] for r in sums)


def _remove(spark: SparkSession, parameters: Parameters) -> None:
    """Remove the table of parameters that this training has replaced."""
    path = spark._jvm.org.apache.hadoop.fs.Path(parameters.table)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def first_counts(words: np.ndarray, times: np.ndarray, states: int) -> np.ndarray:
    """Divide words' counts among the states at random, the same way for a word everywhere."""
    noise = mix(words[:, None] + np.arange(1, states + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    weight = np.exp(2.4 * (noise / 2.0**64 - 0.5))
    return times[:, None] * weight / weight.sum(1, keepdims=True)


def train(blocks: DataFrame, states: int = STATES, settled: float = SETTLED) -> Parameters:
    """Fit the model on all texts of the blocks."""
    spark, schema = blocks.sparkSession, _counts_schema(states)

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for listed, symbols in zip(frame["words"], frame["symbols"], strict=True):
                times = np.bincount(np.frombuffer(symbols, np.int32), minlength=len(listed))
                yield _count_rows(listed, first_counts(listed.view(np.uint64), times, states))

    parameters, _ = _sum(spark, blocks.select("words", "symbols").mapInPandas(count, schema), states)
    before = -np.inf
    while parameters.tokens:

        def expect(block: pd.Series, counts: np.ndarray, parameters: Parameters = parameters) -> pd.DataFrame:
            symbols, sizes = np.frombuffer(block["symbols"], np.int32), np.frombuffer(block["sizes"], np.int64)
            start, moves, emits, log = expected_counts(parameters.model(counts), symbols, sizes)
            rest = _count_rows(np.zeros(states + 1, np.int64), np.vstack([start, moves]), np.arange(_START, _MOVES + states))
            rest.loc[0, "log"] = log
            return pd.concat([_count_rows(block["words"], emits), rest])

        old = parameters
        parameters, log = _sum(spark, _with_counts(blocks, old, expect, schema), states)
        _remove(spark, old)
        if log / parameters.tokens - before < settled:
            break
        before = log / parameters.tokens
    return parameters


def score_texts(
    documents: DataFrame, held_out: str = "held_out", key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Train on the rows where boolean column ``held_out`` isn't true, and score all rows.

    One row per document: key, held_out, ``n_tokens``, ``n_known`` (tokens seen in training),
    ``train_tokens``, ``base_score`` (log10 probability under smoothed word counts) and ``score``
    (log10 probability under the hidden Markov model).
    """
    checkpoint_root(documents.sparkSession)
    rows = documents.select(F.col(key).alias("key"), F.coalesce(held_out, F.lit(False)).alias("held_out"), F.col(text).alias("text"))
    blocks = store_blocks(rows)
    with shuffles_released(documents.sparkSession):
        parameters = train(blocks.where("not held_out"))

    def score(block: pd.Series, counts: np.ndarray) -> pd.DataFrame:
        symbols, sizes = np.frombuffer(block["symbols"], np.int32), np.frombuffer(block["sizes"], np.int64)
        owner, times = np.repeat(np.arange(len(sizes)), sizes), np.rint(counts.sum(1))
        return pd.DataFrame(
            {
                "key": pd.Series(list(block["keys"]), dtype=object),
                "held_out": block["held_out"],
                "n_tokens": sizes,
                "n_known": np.bincount(owner[times[symbols] > 0], minlength=len(sizes)),
                "train_tokens": parameters.tokens,
                "base_score": np.bincount(owner, np.log10((times + _ADD) / parameters.room)[symbols], len(sizes)),
                "score": log_likelihood(parameters.model(counts), symbols, sizes) / np.log(10),
            }
        )

    kind = rows.schema["key"].dataType
    schema = "key string, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double"
    return _with_counts(blocks, parameters, score, schema).withColumn("key", F.col("key").cast(kind)).withColumnRenamed("key", key)
