"""What each pipeline stage keeps, on made-up documents with nulls, repeats and columns of clashing names."""

from __future__ import annotations

import random

import pytest

from corpus_pipeline import STAGES

_SCHEMA = "doc_id long, text string, kept boolean, _number int, items string"


def _text(seed, words=120):
    rnd = random.Random(seed)
    letters = "abcdefghijklmnoprstuvw"
    return " ".join("".join(rnd.choice(letters) for _ in range(rnd.randint(2, 9))) for _ in range(words)).capitalize() + "."


@pytest.fixture
def folder(spark, tmp_path):
    items = [(1, " ".join(_text(3).split()[20:40])), (None, None)]
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def _rows():
    rows = [(i, _text(i), False, 7, "x") for i in range(1, 9)]
    rows[4] = (5, rows[4][1] + " Write to someone@mail.example or +49 170 1234567.", None, 7, "x")
    near = rows[6][1].replace(rows[6][1].split()[60], "changed")
    return rows + [rows[1], (20, near, None, None, None), (21, None, True, 1, "y"), (22, "", True, 1, "y"), (None, _text(30), True, 1, "y"), (23, "short text", True, 1, "y")]


def _run(spark, folder, name, rows):
    found = dict(STAGES)[name](spark, spark.createDataFrame(rows, _SCHEMA), folder)
    if name != "packing":
        assert found.columns == [c.split()[0] for c in _SCHEMA.split(", ")]
    return found.collect()


def _ids(rows):
    return sorted((r[0] for r in rows), key=str)


def test_stages_keep_what_they_should(spark, folder):
    rows = _rows()
    assert {21, 22, 23}.isdisjoint(_ids(_run(spark, folder, "quality", rows)))
    once = _run(spark, folder, "near_duplicates", rows)
    assert _ids(once) == sorted([*range(1, 9), 21, 22, None, 23], key=str)
    assert set(map(tuple, once)) <= set(rows)
    clean = _run(spark, folder, "benchmark_overlap", rows)
    assert sorted(map(str, map(tuple, clean))) == sorted(str(r) for r in rows if r[0] != 3)
    hidden = {r.doc_id: r for r in _run(spark, folder, "personal_data", rows)}
    assert hidden[5].text.endswith("Write to [EMAIL] or [PHONE].") and hidden[21].text is None
    assert tuple(hidden[1]) == rows[0]
    packed = _run(spark, folder, "packing", rows)
    assert {r.doc_id for r in packed} == {r[0] for r in rows}


@pytest.mark.parametrize("name", [name for name, _ in STAGES])
def test_stages_take_an_empty_table(spark, folder, name):
    assert _run(spark, folder, name, []) == []
