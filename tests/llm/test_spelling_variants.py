"""Spelling variants against a comparison of all pairs of words, on made-up words."""

from __future__ import annotations

import random
from collections import Counter

from reviewlens.llm.spelling_variants import group_spellings, near_words


def _near(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def _words():
    rnd = random.Random(5)
    words = {"".join(rnd.choice("abé") for _ in range(rnd.randint(1, 9))) for _ in range(500)}
    for w in list(words)[:100]:
        at = rnd.randrange(len(w))
        words |= {w[:at] + w[at + 1 :], w[:at] + "z" + w[at:], w + "a"} - {""}
    return sorted(words | {"a" * n for n in range(1, 12)} | {"x" * 3000, "x" * 3001, "x" * 1500 + "y" + "x" * 1499, "🙂🙂", "🙂🙃"})


def test_near_words_equal_those_of_all_pairs(spark):
    words = _words()
    found = near_words(spark.createDataFrame([(w,) for w in [*words, None, words[0]]], "word string")).collect()
    assert len(found) == len(set(found))
    assert set(map(tuple, found)) == {(a, b) for a in words for b in words if _near(a, b)}


def test_forms_and_roots(spark):
    rnd = random.Random(6)
    rows = [w for w in _words()[:300] if len(w) > 3 for _ in range(rnd.choice([1, 2, 3, 10, 11, 60]))]
    rows += ["chain"] * 100 + ["chains"] * 20 + ["chainsx"] * 4 + ["chainsxy"] * 2 + [None, None]
    count = {w: n for w, n in Counter(r for r in rows if r).items() if len(w) >= 4 and n >= 2}
    near = {w: sorted((-count[o], o) for o in count if _near(w, o)) for w in count}
    form = {w: o[0][1] if o and -o[0][0] >= 5 * count[w] else None for w, o in near.items()}

    def root(w):
        return root(form[w]) if form[w] else w

    expected = {(w, form[w], root(w), count[w], len(near[w]), count.get(form[w])) for w in count}
    assert ("chainsx", "chains", "chain", 4, 2, 20) in expected
    table = spark.createDataFrame([(w, 1, "x") for w in rows], "word string, n int, root string")
    assert set(map(tuple, group_spellings(table, min_length=4, min_count=2).collect())) == expected


def test_empty_table(spark):
    assert group_spellings(spark.createDataFrame([], "word string")).count() == 0
