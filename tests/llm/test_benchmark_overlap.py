"""Benchmark windows against a search at every position, on made-up texts."""

from __future__ import annotations

import random
import re

import pytest

from reviewlens.llm import benchmark_overlap

_WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def _words(text):
    return _WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def _expected(docs, items):
    windows = {}
    for item, text in items:
        words = _words(text)
        for k in range(max(1, len(words) - 9) if words else 0):
            windows.setdefault(tuple(words[k : k + 10]), set()).add(str(item))
    out = []
    for key, text in docs:
        words, hit, held = _words(text), set(), set()
        for n in {len(w) for w in windows}:
            for k in range(len(words) - n + 1):
                if found := windows.get(tuple(words[k : k + n])):
                    hit |= set(range(k, k + n))
                    held |= found
        out.append((key, len(words), len(hit), tuple(sorted(held)), bool(hit)))
    return sorted(out, key=str)


@pytest.mark.parametrize("broadcast", [100_000, 2])
def test_hits_equal_those_of_a_plain_search(spark, monkeypatch, broadcast):
    monkeypatch.setattr(benchmark_overlap, "MAX_BROADCAST_WORDS", broadcast)
    rnd = random.Random(1)
    text = lambda n: "".join(rnd.choice(["a", "B", "b", "é", "É", "c", "1", "dd"]) + rnd.choice([" ", ".", "\n", "-"]) for _ in range(n))
    docs = [(i if i % 7 else None, text(rnd.randint(0, 60))) for i in range(80)] + [(1, None), (2, ""), (3, "...")]
    items = [(i, text(rnd.choice([2, 3, 10, 12]))) for i in range(15)] + [(90, None), (91, "")]
    docs, items = docs + docs[5:9], items + items[:2]
    found = benchmark_overlap.find_overlap(
        spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    ).collect()
    assert sorted(((r.doc_id, r.n_words, r.n_hit, tuple(r["items"]), r.contaminated) for r in found), key=str) == _expected(docs, items)


def test_items_without_an_id_are_found(spark):
    docs = spark.createDataFrame([(1, "so one two three it is"), (2, "clean")], "doc_id long, text string")
    items = spark.createDataFrame([(None, "one two three")], "item_id long, text string")
    found = benchmark_overlap.find_overlap(docs, items).collect()
    assert {(r.doc_id, r.n_hit, tuple(r["items"]), r.contaminated) for r in found} == {(1, 3, (), True), (2, 0, (), False)}
