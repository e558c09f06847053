"""Text quality by weak supervision instead of filters that must all pass.

Each rule looks at one measure of a text and votes *good*, *bad*, or abstains. How far a rule can
be trusted isn't set by hand: expectation-maximisation estimates, from the agreement of the
rules over the whole corpus, how often each vote is cast for good and for bad texts. The votes of
a text then give its posterior probability of being good, and that decides.

Only the number of texts with each combination of votes reaches the driver: at most three to the
power of the number of rules, whatever the size of the corpus.

Defined results: null and empty texts have no words, fail the base rule and are not kept; repeated
rows are judged alike; an empty table gives an empty result; other columns pass through.
"""

from __future__ import annotations

import itertools
import re
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlens.llm.words import mix, runs, shingles, word_hashes

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
KEEP_PROBABILITY = 0.5
ITERATIONS = 50

_SYMBOLS = "#*$%&|<>"
_MARKED = re.compile(r"[#*$%&|<>][^ \t\n\r\x0b\x0c]*")
_SPACES = " \t\n\r\x0b\x0c"
_MEASURES = (
    "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
    "n_lines", "n_upper", "n_ends", "n_shouts", "n_distinct", "n_marked",
)
_MEASURES_TYPE = ", ".join(f"{m} bigint" for m in _MEASURES)


def measure(texts: Sequence[str | None]) -> pd.DataFrame:
    """Counts that the rules look at, one row per text.

    ``n_repeat_words`` counts the words inside 3-word windows found twice or more in the text,
    ``n_dup_lines`` the lines with a word that equal an earlier line, ``n_ends`` full stops,
    question marks and their kind, ``n_shouts`` exclamation marks, ``n_upper`` capital letters A-Z, ``n_marked`` words with a symbol.
    """
    hashes, counts = word_hashes(texts, lower=False)
    owner = np.repeat(np.arange(len(texts)), counts)
    out = np.zeros((len(texts), len(_MEASURES)), np.int64)
    out[:, 0] = counts
    out[:, 4] = _repeated(hashes, counts, owner)
    distinct = np.unique(mix(hashes + owner.astype(np.uint64)), return_index=True)[1]
    out[:, 9] = np.bincount(owner[distinct], minlength=len(texts))
    for i, text in enumerate(texts):
        if text:
            lines = text.split("\n")
            full = [line for line in lines if line.strip(_SPACES)]
            capitals = np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8)
            out[i, 1] = len(text) - sum(map(text.count, _SPACES))
            out[i, 2] = sum(map(text.count, _SYMBOLS))
            out[i, 3] = len(full) - len(set(full))
            out[i, 5] = len(full)
            out[i, 6] = np.count_nonzero((capitals > 64) & (capitals < 91))
            out[i, 7] = sum(map(text.count, ".?。？।"))
            out[i, 8] = text.count("!")
            out[i, 10] = len(_MARKED.findall(text)) if out[i, 2] else 0
    return pd.DataFrame(out, columns=list(_MEASURES))


def _repeated(hashes: np.ndarray, counts: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """Words of each text that lie in a 3-word window found at least twice in it."""
    if len(hashes) < 3:
        return np.zeros(len(counts), np.int64)
    long = np.where(counts < 3, 0, counts)
    kept = np.repeat(counts >= 3, counts)
    windows, text = shingles(hashes[kept], long, 3)
    _, group, times = np.unique(mix(windows + text.astype(np.uint64)), return_inverse=True, return_counts=True)
    again = times[group] > 1
    # A text's windows are two fewer than its words: the offset shifts by two from text to text.
    begin = np.flatnonzero(again) + 2 * (np.cumsum(long > 0) - 1)[text[again]]
    hit = np.zeros(int(long.sum()), bool)
    for i in range(3):
        hit[begin + i] = True
    return np.bincount(owner[kept][hit], minlength=len(counts))


def measures(text: Column | str) -> Column:
    """The measures of a text column as one struct column."""

    @F.pandas_udf(_MEASURES_TYPE)
    def run(columns: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for column in columns:
            texts = column.tolist()
            parts = [measure(texts[start:end]) for start, end in runs(texts)]
            yield pd.concat(parts, ignore_index=True) if parts else measure([])

    return run(text)


def _vote(bad: Column, good: Column) -> Column:
    return F.when(bad, -1).when(good, 1).otherwise(0)


def rules(m: str = "_m") -> dict[str, Column]:
    """Every rule's vote on the measures in struct column ``m``: 1 good, -1 bad, 0 abstains."""
    c = {name: F.col(f"{m}.{name}") for name in _MEASURES}
    words = F.greatest(c["n_words"], F.lit(1))
    return {
        "length": _vote(words < MIN_WORDS, words >= 2 * MIN_WORDS),
        "symbols": _vote(c["n_symbols"] * 10 > words, c["n_symbols"] * 100 < words),
        "marked_words": _vote(c["n_marked"] * 10 > words, c["n_marked"] * 100 < words),
        "sentences": _vote(c["n_ends"] * 100 < words, (c["n_ends"] * 50 > words) & (c["n_ends"] * 3 < words)),
        "capitals": _vote(c["n_upper"] * 10 > c["word_chars"] * 3, c["n_upper"] * 10 < c["word_chars"]),
        "shouting": _vote(c["n_shouts"] * 10 > words, c["n_shouts"] * 100 < words),
        "repeats": _vote(c["n_repeat_words"] * 10 > words * 3, c["n_repeat_words"] * 10 < words),
        "lines": _vote((c["n_dup_lines"] > 2) & (c["n_dup_lines"] * 10 > c["n_lines"] * 3), c["n_dup_lines"] * 10 < c["n_lines"]),
        "variety": _vote(c["n_distinct"] * 5 < F.least(words, F.lit(200)), c["n_distinct"] * 10 > F.least(words, F.lit(200)) * 3),
        "word_size": _vote(
            (c["word_chars"] < words * 2) | (c["word_chars"] > words * 15),
            (c["word_chars"] > words * 3) & (c["word_chars"] < words * 10),
        ),
    }


def estimate(votes: np.ndarray, weights: np.ndarray, iterations: int = ITERATIONS) -> np.ndarray:
    """Posterior probability of *good* for each row of votes, fitted by expectation-maximisation.

    ``weights`` says how many texts cast each row. The first guess is the plain majority, where a
    bad vote outweighs a good one, since rules see faults more surely than merit.
    """
    if not len(votes):
        return np.zeros(0)
    good = 1 / (1 + np.exp(-(1.0 + (votes == 1).sum(1) * 0.5 - (votes == -1).sum(1) * 3.0)))
    cast = np.stack([votes == v for v in (-1, 0, 1)], axis=2).astype(float)
    for _ in range(iterations):
        logit = 0.0
        for sign, share in ((1, good), (-1, 1 - good)):
            mass = weights * share
            # One pseudo-text for every kind of vote keeps rare votes from being certain.
            chance = (np.einsum("i,ijv->jv", mass, cast) + 1) / (mass.sum() + 3)
            logit = logit + sign * (np.log(mass.sum() + 1) + np.einsum("ijv,jv->i", cast, np.log(chance)))
        good = 1 / (1 + np.exp(-np.clip(logit, -500, 500)))
    return good


def assess(documents: DataFrame, text: str = "text", measured: str = "_m") -> DataFrame:
    """Add the measures as struct ``measured``, ``quality`` (the posterior), ``base_failed`` and ``kept``.

    A text fails the base rule if it has fewer than 50 words or more than half of them lie in
    repeated 3-word windows; it is kept if it passes and is good with probability 0.5 or more.
    """
    with_measures = documents.withColumn(measured, measures(text))
    names = list(rules(measured))
    code = sum(((vote + 1) * 3**i for i, vote in enumerate(rules(measured).values())), F.lit(0))
    cast = documents.select(measures(text).alias(measured)).groupBy(code.alias("code")).count()
    counts = {row["code"]: row["count"] for row in cast.collect()}
    codes = np.array(sorted(counts), np.int64)
    votes = codes[:, None] // 3 ** np.arange(len(names)) % 3 - 1
    posterior = estimate(votes, np.array([counts[c] for c in codes.tolist()], float))
    table = F.create_map(*itertools.chain.from_iterable((F.lit(int(c)), F.lit(float(p))) for c, p in zip(codes, posterior, strict=True))) if len(codes) else F.create_map().cast("map<int,double>")
    few = F.col(f"{measured}.n_words") < MIN_WORDS
    repeated = F.col(f"{measured}.n_repeat_words") * 100 > F.col(f"{measured}.n_words") * MAX_REPEAT_PERCENT
    return (
        with_measures.withColumn("quality", F.element_at(table, code))
        .withColumn("base_failed", few | repeated)
        .withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= KEEP_PROBABILITY))
    )
