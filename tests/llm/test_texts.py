"""Operators on single texts: coder, encoder, packing, personal data, pages, quality, licenses, scores.

All texts, addresses and numbers are made up for these tests.
"""

from __future__ import annotations

import itertools
import math
import os
import random
import re
import time

import numpy as np
import pytest

from reviewlens.llm import markov_model, packing
from reviewlens.llm.encoding import TextEncoder
from reviewlens.llm.html_text import render_html
from reviewlens.llm.licenses import NOTICES, Scanner, find_licenses
from reviewlens.llm.personal_data import Finder, redact
from reviewlens.llm.quality import assess, measure
from reviewlens.llm.range_coder import CorruptBlock, decode_block, encode_block
from reviewlens.llm.token_files import read_token_file, write_token_file

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
ODD = ["", " a", "a ", "a  b", "a\n\nb \n c", "x\x1cy!", "it's\t\tgo", "a\0b", "<|endoftext|> hi", "é   x", "a\x85b", "\n", "!\x1c a"]


@pytest.mark.parametrize("size", [0, 1, 2, 300, 9000])
def test_blocks_come_back(size):
    ids = np.random.default_rng(size).zipf(1.3, size) % 1000
    data, check = encode_block(ids, 1000)
    assert (decode_block(data, size, check, 1000) == ids).all()
    if size > 1:
        with pytest.raises(CorruptBlock):
            decode_block(data, size, check ^ 1, 1000)


def test_cached_encoding_equals_whole_texts():
    encoder = TextEncoder(TOKENIZER)
    ids, sizes = encoder.encode([*ODD, None])
    whole = [encoder._tokenizer.encode(t, add_special_tokens=False).ids for t in ODD]
    assert ids.tolist() == [i for w in whole for i in w] and sizes.tolist() == [*map(len, whole), 0]


def test_token_file_round_trip(spark, tmp_path):
    rows = [(i, t) for i, t in enumerate(ODD)] + [(None, None), (3, "again " * 50)]
    write_token_file(spark.createDataFrame(rows, "doc_id long, text string"), f"{tmp_path}/t", TOKENIZER, 2, 50257, block_tokens=20)
    back = sorted(read_token_file(spark, f"{tmp_path}/t").collect(), key=lambda r: r.start)
    encoder = TextEncoder(TOKENIZER)._tokenizer
    assert sorted(([*r.ids] for r in back)) == sorted(encoder.encode(t or "", add_special_tokens=False).ids + [2] for _, t in rows)
    assert [r.start for r in back] == [0, *itertools.accumulate(len(r.ids) for r in back)][:-1]


def test_groups_stay_within_capacity():
    sizes = [random.Random(1).randint(1, 500) for _ in range(90)]
    groups = packing.fill(sizes, 1024)
    assert sorted(i for g in groups for i in g) == list(range(90))
    assert all(sum(sizes[i] for i in g) <= 1024 for g in groups)


def test_base_spans_equal_plain_patterns():
    email, phone = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"), re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
    rnd, finder = random.Random(3), Finder()
    for _ in range(5000):
        text = "".join(rnd.choice(["@", ".", "a", "b-", "1", "23", "+", "4", " ", "(", "é", "5555555"]) for _ in range(rnd.randint(0, 30)))
        found = finder.spans(text)
        assert [s[:2] for s in found if s[2] == "email"] == [m.span() for m in email.finditer(text)]
        good = [m.span() for m in phone.finditer(text) if 10 <= len(re.sub("[^0-9]", "", m[0])) <= 15]
        assert [s[:2] for s in found if s[2] == "phone"] == good


def test_redaction_leaves_clean_texts(spark):
    rows = [("mail jo@x.example now",), ("clean",), (None,), ("",)]
    assert [r.text for r in redact(spark.createDataFrame(rows, "text string")).collect()] == ["mail [EMAIL] now", "clean", None, ""]


def test_long_items_and_all_spellings_of_cues_are_hidden(spark):
    # Made-up credentials and numbers.
    long = "eyJ0" + "aB3_" * 400 + ".x9"
    rows = [
        (f"token={long} end", "token=[CREDENTIAL] end"),
        (f"see https://jo:{long}@x.example end", "see [ADDRESS] end"),
        ("account 12 3456 7890 1234 5678 9012 3456 end", "account [ACCOUNT] end"),
        ("İ Social Security number 123-45-6789.", "İ Social Security number [ACCOUNT]."),
        ("API key: abcd1234efgh", "API key: [CREDENTIAL]"),
        ("apiKey=abcd1234efgh==", "apiKey=[CREDENTIAL]"),
        ("iBan DE89 3704 0044 0532 0130 00 was used", "iBan [ACCOUNT] was used"),
    ]
    found = redact(spark.createDataFrame(rows, "text string, want string")).collect()
    assert [r.text for r in found] == [r.want for r in found]


def test_page_layout():
    html = "<head><title>T</title></head><p>One<p hidden>no<ul><li>a<li>b</ul><table><tr><td>long<td>1<tr><td>x<td>2</table>"
    assert render_html(html) == "One\n\n- a\n- b\n\nlong  1\nx     2"
    assert render_html(None) == "" and render_html("<b") in ("", "<b")


@pytest.mark.parametrize(
    ("html", "text"),
    [
        ("<table><td>text</table>", "text"),
        ("<table><tr><td>a</tr></tr><td>b<td>c<tr><td>d</table>", "a\nb  c\nd"),
        ("<table><tr><form><td>text<td>more</form><tr><td>x</table>", "text  more\nx"),
        ("<table><caption>Cap</caption>loose<div>block</div><tr><td>cell</table>", "Cap\nloose\nblock\ncell"),
        ("<table><tr><td>a</td><table><tr><td>inner</table><tr><td>b</table>", "inner\n\na\nb"),
        ("<table><tr>stray<td>a</tr><tr hidden><td>no</table>", "stray\na"),
    ],
)
def test_all_visible_table_content_is_kept(html, text):
    assert render_html(html) == text


def test_layout_inside_table_cells_is_kept():
    html = (
        "<table><tr><td><h1>Title</h1><p>First para.<p>Second para.<ul><li>a<li>b</ul><pre>x  y\nz</pre></td><td>nav</td></tr>"
        "<tr><td>k</td><td>v</td></tr></table>"
    )
    assert render_html(html) == "Title\n\nFirst para.\n\nSecond para.\n\n- a\n- b\n\nx  y\nz\nnav\nk  v"


def test_spanned_rows_and_visibility():
    assert render_html("<table><tr><td rowspan=2>a<td>b<tr><td>c<tr><td>d<td>e</table>") == "a  b\n   c\nd  e"
    hidden = '<div style="visibility: hidden">no<ul><li>no</ul><p style="visibility:visible">yes<b> too</b></p>no</div><div style="display:none"><p style="visibility:visible">no</div>'
    assert render_html(hidden) == "yes too"


@pytest.mark.parametrize("tag", ["<div>", "<b><p>", "<li>", "<table><tr><td>", "<button><p>", "</i>", "<i><td></i>"])
def test_pages_with_many_unclosed_tags_end_soon(tag):
    start = time.process_time()
    assert "end" in render_html("<i><div>" + tag * 50_000 + "end")
    assert time.process_time() - start < 20


def test_texts_of_repeated_cues_end_soon():
    finder, start = Finder(), time.process_time()
    for cue in ("tel:", "mailto:", "account ", "token=", "://", "a@", "+1", "1.", "iban "):
        finder.spans(cue * (1_000_000 // len(cue)))
    assert time.process_time() - start < 60
    text = "mailto:tel:1234567sip:tel:123 xmpp:tel:me@here.example/tel:"
    assert [s for s in finder.spans(text) if s[2] == "address"] == [(7, 29, "address"), (30, 58, "address")]


def test_quality_measures_and_verdict(spark):
    m = measure(["a b c a b c x", None, "", "l#\nl#\n\nk"])
    assert m.n_words.tolist() == [7, 0, 0, 3] and m.n_repeat_words.tolist() == [6, 0, 0, 0]
    assert m.n_dup_lines.tolist() == [0, 0, 0, 1] and m.n_symbols.tolist() == [0, 0, 0, 2]
    good = " ".join(f"Word{i} here." if i % 9 == 0 else f"word{i}" for i in range(150))
    judged = assess(spark.createDataFrame([(good,), ("few words",), (None,)], "text string")).collect()
    assert [r.kept for r in judged] == [True, False, False]
    assert assess(spark.createDataFrame([], "text string")).count() == 0


def test_license_is_found_in_place(spark):
    text = "Some prose before. released under the mit license! And after."
    (row,) = find_licenses(spark.createDataFrame([(1, text), (2, None), (3, "released under")], "doc_id long, text string")).collect()
    assert (row.license, text[row.start : row.end]) == ("MIT", "released under the mit license")


@pytest.mark.parametrize(
    ("text", "names"),
    [
        ("This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation.", ["LGPL-notice"]),
        ("This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version.", ["LGPL-2.1-or-later"]),
        ("This work is licensed under the GNU General Public License, version 2.", ["GPL-2.0"]),
        ("This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.", ["CC-BY-SA-4.0"]),
        ("Licensed under CC BY-NC 4.0. All rights reserved.", ["CC-BY-NC-4.0", "All-rights-reserved"]),
        ("Released under the Apache License.", []),
        ("Released under the ISC License.", ["ISC"]),
    ],
)
def test_licenses_are_told_apart(text, names):
    assert [m[1] for m in Scanner(NOTICES, 0.8).scan([text])] == names


def test_repeated_and_changed_notices_are_all_found():
    text = "left-pad Licensed under the MIT License. chalk Released under the MIT License. ms Released under a MIT License. x Released under the MIT License."
    found = list(Scanner(NOTICES, 0.8).scan([text, None, ""]))
    assert [(m[1], m[3]) for m in found] == [("MIT", 4), ("MIT", 5), ("MIT", 4), ("MIT", 5)]


def test_likelihood_sums_over_all_state_paths():
    r = np.random.default_rng(1)
    m = markov_model.Model(r.dirichlet([1] * 2), r.dirichlet([1] * 2, 2), r.dirichlet([1] * 4, 2).T)
    symbols = r.integers(0, 4, 7)
    total = sum(
        math.prod(m.emits[s, p] * (m.moves[path[t - 1], p] if t else m.start[p]) for t, (s, p) in enumerate(zip(symbols, path, strict=True)))
        for path in itertools.product(range(2), repeat=7)
    )
    assert markov_model.log_likelihood(m, symbols, np.array([7]))[0] == pytest.approx(math.log(total))


def test_state_moves_are_counted_along_the_whole_text():
    r = np.random.default_rng(1)
    m = markov_model.Model(r.dirichlet([1] * 3), r.dirichlet([1] * 3, 3), r.dirichlet([1] * 9, 3).T)
    symbols = r.integers(0, 9, 700)
    _, moves, emits, _ = markov_model.expected_counts(m, symbols, np.array([400, 300]))
    assert moves.sum() == pytest.approx(698)
    want = np.zeros((3, 3))
    for text in (symbols[:400], symbols[400:]):
        ahead, behind = [m.start * m.emits[text[0]]], [np.ones(3)]
        for a, b in zip(text[1:], text[:0:-1], strict=True):
            ahead.append((p := ahead[-1] @ m.moves * m.emits[a]) / p.sum())
            behind.append((p := m.moves @ (m.emits[b] * behind[-1])) / p.sum())
        for t, b in enumerate(behind[-2::-1]):
            both = ahead[t][:, None] * m.moves * m.emits[text[t + 1]] * b
            want += both / both.sum()
    assert moves == pytest.approx(want)
    assert emits.sum(1) == pytest.approx(np.bincount(symbols, minlength=9))


def test_every_word_has_states_of_its_own(spark):
    texts = [(i, False, " ".join(f"w{j}" for j in range(i * 500, i * 500 + 1000))) for i in range(40)]
    blocks = markov_model.store_blocks(spark.createDataFrame(texts, "key long, held_out boolean, text string"))
    found = markov_model.train(blocks, states=2, settled=0.1)
    words = spark.read.parquet(found.table).where("part = 0").selectExpr("count(*) n", "sum(s0 + s1) times", "count_if(abs(s0 - s1) > 0.1) own").first()
    assert (words.n, found.distinct, found.tokens) == (20501, 20501, 40040)
    assert words.times == pytest.approx(40040) and words.own > 10000


def test_held_out_texts_score_above_word_counts(spark, sf001):
    documents = spark.read.parquet(f"{sf001}/documents.parquet").selectExpr("*", "doc_id % 10 = 0 held_out")
    held = markov_model.score_texts(documents).where("held_out").selectExpr("sum(score) s", "sum(base_score) b").first()
    assert held.s > held.b


def test_texts_with_and_without_keys_are_scored(spark):
    rows = [((1 << 60) + 1, "a b a"), (None, "a b"), (3, None)]
    scored = markov_model.score_texts(spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "doc_id = 3 held_out")).collect()
    assert {(r.doc_id, r.n_tokens, r.n_known, r.train_tokens) for r in scored} == {((1 << 60) + 1, 4, 4, 7), (None, 3, 3, 7), (3, 1, 1, 7)}
