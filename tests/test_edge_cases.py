"""Hand-built inputs with the awkward cases: empty strings, nulls, ties, repeats, odd white space.

Every row, name, id and text in this module is made up for the tests.
"""

from __future__ import annotations

import datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from reviewlens.functions.checkins import checkin_peak, checkin_total
from reviewlens.functions.text import tokens_alnum, tokens_space, tokens_whitespace, word_count
from reviewlens.operators import checkins, cohorts, histograms, itemsets, regression, reviews, vocabulary
from reviewlens.operators.indexing import dense_index, id_index
from reviewlens.plans import ingest
from reviewlens.sources.name_lists import load_name_lists
from reviewlens.sources.review_lines import classify_review_lines
from reviewlens.sources.schemas import REVIEWS


def test_word_count_and_tokenizers(spark):
    df = spark.createDataFrame([("",), (" a  b ",), ("a\nb\tc",), (None,), ("x y z",)], "text string")
    rows = df.select(
        word_count("text").alias("w"), tokens_whitespace("text").alias("ws"), tokens_space("text").alias("sp")
    ).collect()
    assert [r.w for r in rows] == [1, 5, 1, None, 1]
    assert [r.ws for r in rows] == [[], ["a", "b"], ["a", "b", "c"], None, ["x", "y", "z"]]
    assert rows[0].sp == [""] and rows[1].sp == ["", "a", "", "b", ""]


def test_alnum_tokens_keep_empty_and_accents(spark):
    df = spark.createDataFrame([("Café_No.1 -- ÉTÉ!",)], "text string")
    assert df.select(tokens_alnum("text")).first()[0] == ["caféno1", "", "été"]


def test_tokenizers_match_python_split(spark):
    texts = ["Hello,  World!\tNew\nline", "  lead and trail  ", "\x1csep\x1fx", "日本 語　テスト 🙂🙂", "a b"]
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    got = [r[0] for r in df.select(tokens_whitespace("text")).collect()]
    assert got == [t.split() for t in texts]
    got_words = [r[0] for r in df.select(word_count("text")).collect()]
    assert got_words == [len(t.split(" ")) for t in texts]


def test_name_lists_skip_header_and_trim(spark):
    lines = ["# h"] * 6 + [" Ann\t", "Sam", "Sam", "", "  ", "mary ann "]
    df = spark.createDataFrame([("female", i + 1, l) for i, l in enumerate(lines)], "cohort string, line_no bigint, line string")
    out = load_name_lists(df).orderBy("line_no").collect()
    assert [r.name for r in out] == ["Ann", "Sam", "Sam", "", "", "mary ann"]


def test_histogram_edges_against_numpy(spark):
    values = [0, 1, 1, 2, 7, 8, 9, 10, None]
    df = spark.createDataFrame([(v,) for v in values], "v long")
    got = [r.n for r in histograms.histogram(df, "v", 1, 9, 8).collect()]
    assert got == [2, 1, 0, 0, 0, 0, 1, 2]
    kept = [v for v in values if v is not None]
    assert got == list(np.histogram(kept, bins=8, range=(1, 9))[0])


def test_loglog_fit_nulls_for_single_point(spark):
    pts = spark.createDataFrame([(0.0, 1.0)], "log_x double, log_n double")
    row = histograms.loglog_linearity([("one", pts)]).first()
    assert row.n_points == 1 and row.slope is None and row.r2 is None


def test_checkin_totals_peaks_and_ties(spark):
    df = spark.createDataFrame(
        [("b1", {"0-1": 9}), ("b2", {"0-1": 9, "1-2": 1}), ("b3", {"2-3": 6, "3-4": 6}), ("b4", {}), ("b5", None)],
        "business_id string, checkin_info map<string,bigint>",
    )
    rows = df.select("business_id", checkin_total("checkin_info"), checkin_peak("checkin_info")).collect()
    assert [tuple(r)[1:] for r in rows] == [(9, 9), (10, 9), (12, 6), (0, None), (None, None)]
    by_slot = sorted(r.business_id for r in checkins.peak_checkin_ids(df).collect())
    by_total = [r.business_id for r in checkins.peak_checkin_ids(df, "total").collect()]
    assert by_slot == ["b1", "b2"] and by_total == ["b3"]


def test_slot_profile_ignores_malformed_keys(spark):
    df = spark.createDataFrame(
        [("b1", {"0-0": 2, "6-23": 3, "7-1": 5, "01-2": 4, "x": 1})], "business_id string, checkin_info map<string,bigint>"
    )
    prof = {(r.day, r.hour): r.n for r in checkins.checkin_slot_profile(df).collect()}
    assert len(prof) == 168 and prof[(0, 0)] == 2 and prof[(6, 23)] == 3 and sum(prof.values()) == 5


def test_cohort_users_exact_case_and_overlap(spark):
    names = spark.createDataFrame(
        [("A", 7, "Sam"), ("A", 8, "Sam"), ("B", 7, "Sam"), ("B", 8, "Ann")], "cohort string, line_no bigint, name string"
    )
    users = spark.createDataFrame(
        [("u1", "Sam"), ("u2", "Ann"), ("u3", "sam"), ("u4", "Zed"), ("u5", None), ("u6", "Ann ")], "user_id string, name string"
    )
    got = sorted(tuple(r) for r in cohorts.cohort_users(users, names).collect())
    assert got == [("A", "u1"), ("B", "u1"), ("B", "u2")]


def test_vocab_top_and_drop_top_split_at_cut(spark):
    counts = spark.createDataFrame([("a", 3), ("b", 2), ("c", 2), ("d", 1)], "term string, n bigint")
    top = sorted(r.term for r in vocabulary.top_terms(counts, 2).collect())
    index = {r.term: r.idx for r in vocabulary.top_term_index(counts, 3).collect()}
    assert index == {"a": 0, "b": 1, "c": 2}
    rest = vocabulary.drop_top_terms(counts, 2).orderBy("idx").collect()
    assert top == ["a", "b"] and [(r.term, r.idx) for r in rest] == [("c", 0), ("d", 1)]


def _reviews(spark, rows):
    return spark.createDataFrame(rows, REVIEWS)


def test_binary_bow_ignores_unknown_and_blank_terms(spark):
    vocab = spark.createDataFrame([("", 0), ("a", 1), ("b", 2)], "term string, idx int")
    revs = _reviews(
        spark,
        [
            ("r1", "u", "b", 1.0, datetime.date(2010, 1, 1), "a a z", (0, 1, 0), "review"),
            ("r2", "u", "b", 1.0, datetime.date(2010, 1, 1), "z", (0, None, 0), "review"),
            ("r3", "u", "b", 1.0, datetime.date(2010, 1, 1), None, None, "review"),
        ],
    )
    out = {r.review_id: r for r in vocabulary.binary_bow(revs, vocab, tokens_whitespace("text"), F.col("votes.funny").cast("double")).collect()}
    assert out["r1"].indices == [1] and out["r1"].size == 3 and out["r1"].label == 1.0
    assert out["r2"].indices == [] and out["r2"].label is None
    assert out["r3"].indices == []


def test_constant_baseline_mode_and_ties(spark):
    train = spark.createDataFrame([(f"t{i}", float(v)) for i, v in enumerate([0, 0, 0, 1, 1, 5])], "review_id string, label double")
    val = spark.createDataFrame([("v0", 0.0), ("v1", 2.0)], "review_id string, label double")
    err = regression.regression_error(regression.constant_predictions(train, val)).first()
    assert err.n == 2 and err.mse == pytest.approx(2.0) and err.rmse == pytest.approx(2.0**0.5)
    rare = regression.regression_error(regression.constant_predictions(train, val, pick="least")).first()
    assert rare.mse == pytest.approx(17.0)
    tied = spark.createDataFrame([("a", 3.0), ("b", 1.0), ("c", 3.0), ("d", 1.0)], "review_id string, label double")
    assert regression.most_common_label(tied).first()[0] == 1.0


def test_fpgrowth_threshold_counts_empty_but_not_null_baskets(spark):
    with_empty = spark.createDataFrame([(["a"],), ([],), ([],)], "categories array<string>")
    model, n = itemsets.fit_fpgrowth(itemsets.baskets(with_empty), 0.5)
    assert n == 3 and itemsets.frequent_itemsets(model).count() == 0
    with_null = spark.createDataFrame([(["a"],), (None,), (None,)], "categories array<string>")
    model, n = itemsets.fit_fpgrowth(itemsets.baskets(with_null), 0.5)
    assert n == 1 and [(r.items, r.freq) for r in itemsets.frequent_itemsets(model).collect()] == [(["a"], 1)]


def test_support_threshold_is_exact():
    assert itemsets.support_threshold(700, 0.01) == 7
    assert itemsets.support_threshold(701, 0.01) == 8
    assert itemsets.support_threshold(3000, 0.001) == 3


def test_fpgrowth_matches_brute_force_subsets(spark):
    import itertools
    import random

    rnd = random.Random(7)
    items = list("abcdefg")
    baskets = [sorted(set(rnd.sample(items, rnd.randint(0, 5)))) for _ in range(120)]
    df = spark.createDataFrame([(b,) for b in baskets], "categories array<string>")
    model, _ = itemsets.fit_fpgrowth(itemsets.baskets(df), 0.05)
    got = {tuple(r.items): r.freq for r in itemsets.frequent_itemsets(model).collect()}
    counts = {}
    for b in baskets:
        for k in range(1, len(b) + 1):
            for s in itertools.combinations(b, k):
                counts[s] = counts.get(s, 0) + 1
    threshold = itemsets.support_threshold(len(baskets), 0.05)
    assert got == {s: c for s, c in counts.items() if c >= threshold}


def test_dense_index_is_stable_under_repartitioning(spark):
    ids = spark.createDataFrame([(f"id{i:04d}",) for i in range(500)], "id string")
    a = {r.id: r.idx for r in dense_index(ids, [F.col("id")], num_partitions=3).collect()}
    b = {r.id: r.idx for r in dense_index(ids.repartition(7), [F.col("id")], num_partitions=5).collect()}
    assert a == b and sorted(a.values()) == list(range(500))


def test_id_index_restarts_per_kind(spark):
    ids = spark.createDataFrame([("user", "u2"), ("user", "u1"), ("business", "b1")], "kind string, id string")
    got = sorted(tuple(r) for r in id_index(ids).collect())
    assert got == [("business", "b1", 0), ("user", "u1", 0), ("user", "u2", 1)]


# Raw lines below are made up for the test: each exercises one validity rule.
RAW_LINES = [
    (1, '{"review_id": "r1", "user_id": "u1", "business_id": "b1", "stars": 4, "date": "2018-01-02", "votes": {"useful": 1, "funny": null}}  '),
    (2, "   "),
    (3, '{"review_id": "r2", "user_id": "u1", "business_id": "b1", "stars": 4'),
    (4, '{"review_id": "r3", "user_id": "u1", "business_id": "b1"} {"x": 1}'),
    (5, '{"user_id": "u1", "business_id": "b1"}'),
    (6, '{"review_id": 5, "user_id": "u1", "business_id": "b1"}'),
    (7, '{"review_id": "r4", "user_id": "u1", "business_id": "b1", "stars": "4.0"}'),
    (8, '{"review_id": "r5", "user_id": "u1", "business_id": "b1", "date": "2018-02-30"}'),
    (9, '{"review_id": "r6", "user_id": "u1", "business_id": "b1", "votes": {"useful": 1.5}}'),
    (10, '{"review_id": "r7", "user_id": "u1", "business_id": "b1", "useful": 3, "text": "caf\\u00e9 ok", "extra": [1]}'),
    (11, "[1, 2]"),
    (12, ""),
    (13, '{"review_id": "r8", "user_id": "u1", "business_id": "b1", "votes": null, "stars": null, "date": null}'),
]


def test_review_line_validation_reasons(spark):
    lines = spark.createDataFrame(RAW_LINES, "line_id bigint, line string")
    out = {r.line_id: r for r in classify_review_lines(lines).collect()}
    assert set(out) == {1, 3, 4, 5, 6, 7, 8, 9, 10, 11, 13}
    reasons = {k: r.reason for k, r in out.items()}
    assert reasons == {
        1: None, 3: "malformed", 4: "malformed", 5: "missing_key", 6: "missing_key", 7: "bad_type",
        8: "bad_type", 9: "bad_type", 10: None, 11: "malformed", 13: None,
    }
    assert out[1].stars == 4.0 and out[1].date == datetime.date(2018, 1, 2) and out[1].votes_useful == 1
    assert out[10].text == "café ok" and out[10].votes_useful is None


def test_merge_delivery_latest_wins_and_is_idempotent(spark):
    cols = "review_id string, user_id string, business_id string, stars double, date date, text string, votes_useful bigint, votes_funny bigint, votes_cool bigint, type string"
    d = datetime.date(2011, 1, 1)
    stored = spark.createDataFrame([("r1", "u", "b", 1.0, d, "old", 0, 0, 0, "review"), ("r2", "u", "b", 2.0, d, "keep", 0, 0, 0, "review")], cols)
    delivered = spark.createDataFrame(
        [(5, "r1", "u", "b", 3.0, d, "mid", 0, 0, 0, "review"), (9, "r1", "u", "b", None, d, "new", 0, 0, 0, "review"),
         (7, "r3", "u", "b", 5.0, d, "added", 1, 1, 1, "review")],
        "line_id bigint, " + cols,
    )
    once = reviews.merge_delivery(stored, delivered)
    twice = reviews.merge_delivery(once, delivered)
    got = {r.review_id: (r.text, r.stars, r.source) for r in once.collect()}
    assert got == {"r1": ("new", None, "delivered"), "r2": ("keep", 2.0, "stored"), "r3": ("added", 5.0, "delivered")}
    assert sorted(map(tuple, twice.collect())) == sorted(map(tuple, once.collect()))


def test_json_lines_reader_fails_on_a_truncated_line(spark):
    import tempfile

    from pyspark.errors import PySparkException
    from py4j.protocol import Py4JJavaError

    from reviewlens.sources.tables import read_json_lines

    folder = tempfile.mkdtemp(prefix="json-lines-")
    # Made-up review lines: one complete, one cut off mid-object.
    good = '{"review_id": "r1", "user_id": "u", "business_id": "b", "stars": 5.0, "votes": {"useful": 1}}'
    with open(f"{folder}/ok.json", "w") as f:
        f.write(good + "\n")
    assert read_json_lines(spark, f"{folder}/ok.json", REVIEWS).first().votes.useful == 1
    with open(f"{folder}/bad.json", "w") as f:
        f.write(good + "\n" + '{"review_id": "r2", "user_id"' + "\n")
    with pytest.raises((PySparkException, Py4JJavaError)):
        read_json_lines(spark, f"{folder}/bad.json", REVIEWS).collect()


def test_friend_reciprocity_counts_each_direction(spark):
    from reviewlens.operators.friends import friend_reciprocity

    users = spark.createDataFrame(
        [("a", ["b", "c", "b", "x"]), ("b", ["a"]), ("c", []), ("d", None), ("e", ["e"])],
        "user_id string, friends array<string>",
    )
    got = {r.user_id: (r.n_listed, r.n_mutual) for r in friend_reciprocity(users).collect()}
    assert got == {"a": (3, 1), "b": (1, 1), "c": (0, 0), "d": (0, 0), "e": (1, 1)}


def test_name_list_text_file_round_trip(spark):
    import tempfile

    from reviewlens.sources.name_lists import read_name_list_text

    folder = tempfile.mkdtemp(prefix="names-")
    # A made-up name list: six header lines, then names with stray white space.
    with open(f"{folder}/female.txt", "w") as f:
        f.write("\n".join(["# header"] * 6 + [" Ann\t", "Sam", "Sam"]) + "\n")
    raw = read_name_list_text(spark, f"{folder}/female.txt", "female")
    assert raw.count() == 9
    names = [r.name for r in load_name_lists(raw).orderBy("line_no").collect()]
    assert names == ["Ann", "Sam", "Sam"]


def test_delivered_objects_may_repeat_field_names(spark, tmp_path):
    keys = '"review_id":"r","user_id":"u","business_id":"b"'
    lines = [(1, "{" + keys + ',"x":1,"x":2}'), (2, "{" + keys + ',"stars":1,"stars":4.5}'), (3, "{" + keys)]
    spark.createDataFrame(lines, "line_id bigint, line string").write.parquet(f"{tmp_path}/review_lines.parquet")
    loaded = ingest.ingest_review_lines(spark, str(tmp_path), f"{tmp_path}/table").orderBy("line_id").collect()
    assert [(r.line_id, r.stars) for r in loaded] == [(1, None), (2, 4.5)]
    assert [(r.line_id, r.reason) for r in ingest.validate_review_lines(spark, str(tmp_path)).collect()] == [(3, "malformed")]


def test_a_delivery_without_lines_loads_nothing(spark, tmp_path):
    spark.createDataFrame([], "line_id bigint, line string").write.parquet(f"{tmp_path}/review_lines.parquet")
    assert ingest.ingest_review_lines(spark, str(tmp_path)).isEmpty()
    assert ingest.validate_review_lines(spark, str(tmp_path)).isEmpty()
