"""License notices in texts: shared runs of words pick candidates, an alignment measures them.

A template can be matched with some of its words changed. However these lie, a run of words stays
whole between them, so the runs of up to three words are indexed: as many words as every match at the
coverage limit must share. The index is as small as the template library and goes along with every
task. Where a text hits it, a sequence alignment within a band around the hit's diagonal counts the
template's words that the text holds, in order, and where they stand.

Words that tell licenses apart (names, versions, Lesser, ShareAlike, NonCommercial) must be the same in
a notice and its template. Of matches that overlap, the one with the most evidence is reported: words
matched less words missing.

Words are runs of letters and digits; case and punctuation don't matter.

Defined results: null and empty texts match nothing; repeated rows give repeated matches; an empty
table or template library gives no rows.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from itertools import groupby

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.llm.license_notices import NOTICES
from reviewlens.llm.words import runs, shingles, word_hashes

MIN_COVERAGE = 0.8

_GRAM, _BAND = 3, 8
_NOTICE_WORDS = 80  # longer templates are whole license texts, which differ in more than single words
_TELLING = {
    w: names[0]
    for names in (
        ("lesser", "library general"), ("affero",), ("sa", "sharealike", "alike"), ("nc", "noncommercial", "commercial"),
        ("nd", "noderivatives", "noderivs", "derivatives"), ("mit",), ("apache",), ("bsd",), ("isc",), ("mozilla", "mpl"),
        ("eclipse", "epl"), ("boost",), ("zlib",), ("unlicense",), ("cc0",), ("artistic",), ("wtfpl",), ("gnu",), ("gpl",),
        ("lgpl",), ("agpl",), ("documentation",), ("european", "eupl"), ("python",), ("academic",), ("microsoft",),
        ("later",), ("only",),
    )
    for w in names
}
_VERSION = re.compile(r"v?([1-9][0-9]?)")
_WORD = re.compile(r"[^\W_]+")
_MATCHES = "license string, coverage double, matched_words int, start bigint, end bigint"


def _plain(text: str | None) -> str | None:
    return " ".join(_WORD.findall(text)) if text else text


def _telling(words: list[str]) -> list[str]:
    """The words that tell licenses apart, in one spelling; version 2.0 is version 2."""
    pairs = zip(words, [*words[1:], ""], strict=True)
    found = (_TELLING.get(w) or _TELLING.get(f"{w} {after}") or ((m := _VERSION.fullmatch(w)) and m[1]) for w, after in pairs)
    return [w for w in found if w]


def _sure_run(words: int, min_coverage: float) -> int:
    """The length of a run of words, up to ``_GRAM``, that every match shares with its template."""
    matched = max(1, math.ceil(words * min_coverage - 1e-9))
    return min(_GRAM, -(-matched // (words - matched + 1)))


def align(text: list[str], template: list[str], diagonal: int, low: int, high: int) -> tuple[int, int, int]:
    """Best local alignment within the band and text[low:high]: template words matched, first and last word in the text.

    A match scores 2, a word skipped or changed on either side costs 1.
    """
    best = (0, 0, 0, -1)  # score, matches, first, last
    above: dict[int, tuple[int, int, int, int]] = {}
    for row, word in enumerate(template):
        now: dict[int, tuple[int, int, int, int]] = {}
        for at in range(max(low, row + diagonal - _BAND), min(high, row + diagonal + _BAND + 1)):
            score, matches, first, last = above.get(at - 1, (0, 0, at, at - 1))
            if text[at] == word:
                cell = (score + 2, matches + 1, first if matches else at, at)
            else:
                cell = (score - 1, matches, first, last)
            for score, matches, first, last in filter(None, (above.get(at), now.get(at - 1))):
                if score - 1 > cell[0]:
                    cell = (score - 1, matches, first, last)
            if cell[0] > 0:
                now[at] = cell
                best = max(best, cell, key=lambda c: (c[0], -c[2]))
        above = now
    return best[1], best[2], best[3]


class Scanner:
    """The inverted index of a template library."""

    def __init__(self, templates: Mapping[str, str | Sequence[str]], min_coverage: float):
        wordings = [(n, w) for n in sorted(templates) for w in ([templates[n]] if isinstance(templates[n], str) else templates[n])]
        split = [(n, _WORD.findall(w.lower())) for n, w in wordings]
        self.names, self.words = [n for n, w in split if w], [w for _, w in split if w]
        self.telling = [_telling(w) for w in self.words]
        self.min_coverage = min_coverage
        widths = np.array([_sure_run(len(w), min_coverage) for w in self.words], int)
        self.index: dict[int, dict[int, list[tuple[int, int]]]] = {}
        hashes, counts = word_hashes([" ".join(w) for w in self.words])
        for width in np.unique(widths).tolist():
            index = self.index[width] = defaultdict(list)
            grams, owner = shingles(hashes, counts, width, short_texts=False)
            place = np.arange(len(grams)) - np.searchsorted(owner, owner)
            for g, t, p in zip(grams.tolist(), owner.tolist(), place.tolist(), strict=True):
                if widths[t] == width:
                    index[g].append((t, p))

    def scan(self, texts: list[str | None]) -> Iterator[tuple[int, str, float, int, int, int]]:
        """(text number, license, coverage, matched words, start, end) of every match, in code points."""
        hashes, counts = word_hashes([_plain(t) for t in texts])
        hits: dict[int, set[tuple[int, int, int]]] = defaultdict(set)
        for width, index in self.index.items():
            grams, owner = shingles(hashes, counts, width, short_texts=False)
            first = np.searchsorted(owner, np.arange(len(counts)))
            for i in np.flatnonzero(np.isin(grams, np.array(list(index), np.uint64))).tolist():
                number = int(owner[i])
                place = i - int(first[number])
                hits[number].update((t, place, place - at) for t, at in index[int(grams[i])])
        for number in sorted(hits):
            words = list(_WORD.finditer(texts[number]))
            for t, matched, first, last in self._matches([w[0].lower() for w in words], sorted(hits[number])):
                yield number, self.names[t], matched / len(self.words[t]), matched, words[first].start(), words[last].end()

    def _matches(self, text: list[str], hits: list[tuple[int, int, int]]) -> list[tuple[int, int, int, int]]:
        """(template, matched words, first, last) of the best matches that don't overlap, in order."""
        found = []
        for template, own in groupby(hits, key=lambda h: h[0]):
            found += self._of_template(text, template, own)
        found.sort(key=lambda m: (len(self.words[m[0]]) - 2 * m[1], -m[1], m[2], self.names[m[0]]))
        best: list[tuple[int, int, int]] = []  # first, last, number of the match; sorted
        for i, (_, _, first, last) in enumerate(found):
            at = bisect_left(best, (first,))
            if (at == 0 or best[at - 1][1] < first) and (at == len(best) or best[at][0] > last):
                best.insert(at, (first, last, i))
        return [found[i] for _, _, i in best]

    def _of_template(self, text: list[str], template: int, hits: Iterable[tuple[int, int, int]]) -> Iterator[tuple[int, int, int, int]]:
        words, seen = self.words[template], set()
        wanted, least = set(words), self.min_coverage * len(words) - 1e-9
        short = len(words) <= _NOTICE_WORDS
        spans: list[tuple[int, int]] = []  # stretches of the text that are settled, in order
        for _, place, diagonal in hits:
            while True:
                at = bisect_left(spans, (place + 1,))
                low = spans[at - 1][1] if at else 0
                high = spans[at][0] if at < len(spans) else len(text)
                if place < low or (diagonal, low, high) in seen:
                    break
                seen.add((diagonal, low, high))
                # Most hits are common phrases; too few of the template's words are near them.
                near = text[max(low, diagonal - _BAND) : max(0, min(high, diagonal + len(words) + _BAND))]
                if len(wanted.intersection(near)) < len(wanted) - (len(words) - least):
                    break
                matched, first, last = align(text, words, diagonal, low, high)
                if matched < least or not matched:
                    break
                spans.insert(at, (first, last + 1))
                if not short or _telling(text[first : last + 1]) == self.telling[template]:
                    yield template, matched, first, last


def find_licenses(
    documents: DataFrame,
    templates: Mapping[str, str | Sequence[str]] = NOTICES,
    key: str = "doc_id",
    text: str = "text",
    min_coverage: float = MIN_COVERAGE,
) -> DataFrame:
    """One row for each license notice found in a document: which, how much of it, and where.

    ``templates`` maps names to notices or whole license texts, one or several wordings each; the library must fit into a task.
    """

    def scan(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        scanner = Scanner(templates, min_coverage)
        for frame in frames:
            texts = frame["text"].tolist()
            for start, end in runs(texts):
                found = pd.DataFrame(
                    scanner.scan(texts[start:end]),
                    columns=["row", "license", "coverage", "matched_words", "start", "end"],
                )
                found.insert(0, "key", frame["key"].iloc[start + found.pop("row").to_numpy(int)].to_numpy())
                yield found

    rows = documents.select(F.col(key).alias("key"), F.col(text).alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    return rows.mapInPandas(scan, f"key {kind}, {_MATCHES}").withColumnRenamed("key", key)
