"""Near duplicates against a comparison of all pairs, on made-up texts."""

from __future__ import annotations

import random

from reviewlens.llm.near_duplicates import find_near_duplicates


def _expected(rows):
    sets = []
    for _, text in rows:
        words = (text or "").lower().split()
        sets.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    label = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= 75 * len(a | sets[j]) and label[i] != label[j]:
                old, new = label[i], label[j]
                label = [new if x == old else x for x in label]
    keys = {}
    for (key, _), x in zip(rows, label, strict=True):
        if key is not None:
            keys[x] = min(key, keys.get(x, key))
    return sorted(((k, len(s), keys.get(x)) for (k, _), s, x in zip(rows, sets, label, strict=True)), key=str)


def _rows():
    rnd = random.Random(2)
    rows = []
    for _ in range(10):
        base = [rnd.choice("abcdefghij") + str(rnd.randint(0, 30)) for _ in range(rnd.choice([3, 6, 20, 60, 120]))]
        for _ in range(rnd.choice([1, 2, 8, 20])):
            words = list(base)
            for _ in range(rnd.randint(0, max(1, len(words) // 25))):
                words[rnd.randrange(len(words))] = rnd.choice("xyz") + str(rnd.randint(0, 9))
            rows.append((len(rows), " ".join(words)))
    return [*rows, (None, rows[3][1]), (None, None), (900, ""), (901, " \n"), (902, "One"), (903, "one"), rows[5], rows[5]]


def test_classes_equal_those_of_all_pairs(spark):
    rows = _rows()
    found = find_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((tuple(r)[:3] for r in found), key=str) == _expected(rows)


def test_empty_table(spark):
    assert find_near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0
