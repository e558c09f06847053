"""Similar sets, nearby places, network standing, typical words and sentiment against plain computations.

Every row, name, id and text in this module is made up for the tests.
"""

from __future__ import annotations

import datetime
import math
import random

import numpy as np
import pytest
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from reviewlens.operators import friends, histories, network, places, sentiment, vocabulary
from reviewlens.operators.reviews import reviews_of_city, store_by_city


def test_network_steps_store_users_as_numbers(spark, monkeypatch):
    kinds, real = [], network.stored
    monkeypatch.setattr(network, "stored", lambda table, name: kinds.append((name, dict(table.dtypes))) or real(table, name))
    found = network.network_rank(spark.createDataFrame([("a", ["b", "x"]), ("b", ["a", "a"]), ("c", ["a"])], "user_id string, friends array<string>"))
    assert {r.user_id: r.listed_by for r in found.collect()} == {"a": 2, "b": 1, "c": 0}
    steps = [columns for name, columns in kinds if name in ("friend_edges", "network_sums")]
    assert len(steps) > 2 and all("string" not in columns.values() for columns in steps)


@pytest.mark.parametrize("cell_places", [500, 3])
def test_rivals_across_the_meridian_at_the_poles_and_in_crowds(spark, cell_places):
    rnd = random.Random(2)
    points = [(rnd.choice([0.0, 40.4, -89.999, 89.99, 90.0, -90.0]) + rnd.uniform(-0.01, 0.01), rnd.uniform(-180, 180)) for _ in range(150)]
    points += [(lat + rnd.uniform(-0.02, 0.02), lon + rnd.uniform(-0.02, 0.02)) for lat, lon in [(12, 180), (-60.5, -180), (70, 0), (51, 7)] for _ in range(60)]
    points = [(max(-90.0, min(90.0, lat)), (lon + 180) % 360 - 180) for lat, lon in points] + [(5.0, 180.0), (5.0, -180.0), (90.0, 3.0), (90.0, -100.0)]
    table = spark.createDataFrame([(i, *p) for i, p in enumerate(points)], "place_id int, latitude double, longitude double")
    found = places.near_pairs(table, 1.0, cell_places).select("one.place_id", "other.place_id").collect()

    def apart(a, b):
        x, y = ([math.cos(math.radians(p[0])) * math.cos(math.radians(p[1])), math.cos(math.radians(p[0])) * math.sin(math.radians(p[1])), math.sin(math.radians(p[0]))] for p in (a, b))
        return 2 * 6371 * math.asin(min(1, math.dist(x, y) / 2))

    expected = {(i, j) for i, a in enumerate(points) for j, b in enumerate(points) if i != j and apart(a, b) <= 1}
    assert len(found) == len(expected) > 200
    assert set(map(tuple, found)) == expected


def test_rivals_share_a_category_and_are_open(spark):
    rows = [
        ("a", 1, 10.0, 10.0, 3.0, ["x", "y", None]), ("b", 1, 10.001, 10.0, 4.0, ["y", "x"]), ("c", 1, 10.0, 10.001, None, ["x"]),
        ("d", 0, 10.0, 10.0, 5.0, ["x"]), ("e", 1, 10.0, 10.0, 5.0, [None, "X"]), ("f", 1, 0.0, 0.0, 5.0, ["x"]),
        ("g", 1, None, 10.0, 5.0, ["x"]), ("h", 1, 10.0, 10.0, 1.0, None), ("i", 1, 91.0, 10.0, 1.0, ["x"]),
    ]
    table = spark.createDataFrame(rows, "business_id string, is_open bigint, latitude double, longitude double, stars double, categories array<string>")
    assert {tuple(r) for r in places.nearby_rivals(table).collect()} == {
        ("a", 3.0, 2, 4.0, 1), ("b", 4.0, 2, 3.0, 0), ("c", None, 2, 3.5, 0), ("e", 5.0, 0, None, 0), ("h", 1.0, 0, None, 0),
    }


def test_network_rank_is_within_one_percent_of_the_exact_solution(spark):
    rnd = random.Random(3)
    n = 120
    # User 0 is listed by everyone; a third list nobody; some list themselves, repeats, strangers or nulls.
    friends = [[0, *[rnd.randrange(n) for _ in range(rnd.choice([1, 3, 40]))]] if i % 3 else None for i in range(n)]
    rows = [(f"u{i}", None if f is None else [f"u{x}" for x in f] + ["stranger", None, f"u{i}"]) for i, f in enumerate(friends)]
    found = {r.user_id: r for r in network.network_rank(spark.createDataFrame(rows, "user_id string, friends array<string>")).collect()}
    spread, listed = np.full((n, n), 1 / n), np.zeros(n, int)
    for i, f in enumerate(friends):
        out = set(f or []) - {i}
        if out:
            spread[:, i] = 0
            spread[list(out), i] = 1 / len(out)
            listed[list(out)] += 1
    exact = np.linalg.solve(np.eye(n) - 0.85 * spread, np.full(n, 0.15 / n))
    assert [found[f"u{i}"].listed_by for i in range(n)] == listed.tolist()
    assert np.abs(np.array([found[f"u{i}"].score for i in range(n)]) / exact - 1).max() < 0.01


def test_network_rank_without_users_or_edges(spark):
    schema = "user_id string, friends array<string>"
    assert network.network_rank(spark.createDataFrame([], schema)).count() == 0
    assert [tuple(r) for r in network.network_rank(spark.createDataFrame([("a", None), ("b", [])], schema)).orderBy("user_id").collect()] == [
        ("a", 0, 0.5), ("b", 0, 0.5)
    ]


def test_typical_words_are_ranked_by_exact_fractions(spark):
    # In category "c", the words have excesses of 1/3 - 1/6 and 2/3 - 3/6: equal, but not as doubles.
    assert 1 / 3 - 1 / 6 != 2 / 3 - 3 / 6
    texts = {"b1": ["Zwei! one zwei", "one", "all"], "b2": ["one", "all", "all ALL."]}
    reviews = [(f"{b}{i}", b, t) for b, ts in texts.items() for i, t in enumerate(ts)]
    reviews += [reviews[0], ("n", "b1", None)]
    kinds = [("b1", ["c", "c", None, "every"]), ("b2", ["every"]), ("b3", ["none"])]
    found = vocabulary.typical_words(
        spark.createDataFrame(reviews, "review_id string, business_id string, text string"),
        spark.createDataFrame(kinds, "business_id string, categories array<string>"),
        F.split(F.lower(F.regexp_replace("text", "[!.]", "")), " "), 20,
    ).orderBy("rank").collect()
    assert [(r.category, r["rank"], r.word, r.n, r.n_reviews) for r in found] == [("c", 1, "one", 2, 3), ("c", 2, "zwei", 1, 3)]


def test_typical_words_takes_each_text_apart_once(spark):
    taken = spark.sparkContext.accumulator(0)

    def words(text):
        taken.add(1)
        return text.split(" ")

    reviews = spark.createDataFrame([(f"r{i}", f"b{i % 4}", f"all w{i % 4}") for i in range(20)], "review_id string, business_id string, text string")
    kinds = spark.createDataFrame([(f"b{i}", [f"c{i % 2}"]) for i in range(4)], "business_id string, categories array<string>")
    found = vocabulary.typical_words(reviews, kinds, F.udf(words, "array<string>")("text"), 20).collect()
    assert {(r.category, r.word, r.n) for r in found} == {("c0", "w0", 5), ("c0", "w2", 5), ("c1", "w1", 5), ("c1", "w3", 5)}
    assert taken.value == 20


def test_histories_with_a_busy_day_and_late_rows(spark):
    day = datetime.date(2010, 1, 1)
    rows = [("a", "b", day, 4.0), ("a", "b", day, 4.0), ("c", "b", day, None), ("d", "b", day + datetime.timedelta(2), 1.0), ("e", "b", day + datetime.timedelta(1), 2.0)]
    found = histories.stars_when_reviewed(spark.createDataFrame(rows, "review_id string, business_id string, date date, stars double")).collect()
    assert {(r.review_id, r.n_before, r.mean_before) for r in found} == {("a", 0, None), ("c", 0, None), ("e", 1, 4.0), ("d", 2, 3.0)}


def _sentiment_rows(spark, label_of):
    rnd = random.Random(4)
    rows = []
    for i in range(3000):
        label = label_of(i)
        words = sorted({rnd.randrange(1, 40) for _ in range(rnd.randrange(9))} | ({0} if label else set()))
        rows.append((str(i), "val" if i % 5 == 0 else "train", label, Vectors.sparse(40, words, [1.0] * len(words))))
    return spark.createDataFrame(rows, ["review_id", "split", "label", "features"])


def test_sentiment_learns_a_telling_word_and_is_right_on_average(spark):
    scored = sentiment.score_sentiment(_sentiment_rows(spark, lambda i: int(i % 3 > 0))).cache()
    accuracy = sentiment.sentiment_accuracy(scored).first()
    assert accuracy.n == 600 and accuracy.accuracy >= 0.95 and abs(accuracy.baseline - 2 / 3) < 0.01
    means = scored.where("split = 'train'").agg(F.avg("probability"), F.avg("label")).first()
    assert abs(means[0] - means[1]) < 0.02


@pytest.mark.parametrize("label", [0, 1])
def test_sentiment_of_equal_labels(spark, label):
    scored = sentiment.score_sentiment(_sentiment_rows(spark, lambda i: label))
    assert {r.prediction for r in scored.select("prediction").distinct().collect()} == {label}


def test_binary_vectors_equal_those_of_the_vectorizer(spark):
    docs = spark.createDataFrame([("a", ["x", "y", "x"]), ("b", []), ("c", None), ("d", ["new"]), ("e", ["z", "x"])], "review_id string, tokens array<string>")
    vocab = spark.createDataFrame([("x", 0), ("y", 1), ("z", 2)], "term string, idx int")
    found = {r.review_id: r.features for r in vocabulary.binary_vectors(docs, vocab).collect()}
    assert found == {
        "a": Vectors.sparse(3, [0, 1], [1.0, 1.0]), "b": Vectors.sparse(3, [], []), "c": Vectors.sparse(3, [], []),
        "d": Vectors.sparse(3, [], []), "e": Vectors.sparse(3, [0, 2], [1.0, 1.0]),
    }


def test_suggestions_with_a_friend_that_all_list(spark):
    users = [(f"u{i:02}", ["hub", "hub", None, f"u{i:02}", f"u{(i + 1) % 40:02}"]) for i in range(40)] + [("hub", [f"u{i:02}" for i in range(0, 40, 3)] + ["gone"])]
    table = spark.createDataFrame(users, "user_id string, friends array<string>")
    lists = {u: {f for f in friends if f and f != u} for u, friends in users}
    expected = []
    for user, own in lists.items():
        counts = {c: sum(c in lists.get(f, ()) for f in own) for c in lists if c != user and c not in own}
        best = sorted((-n, c) for c, n in counts.items() if n)[:10]
        expected += [(user, i + 1, c, -n) for i, (n, c) in enumerate(best)]
    assert sorted(map(tuple, friends.friend_suggestions(table, block_users=6).collect())) == sorted(expected)


def test_cities_are_kept_as_they_are_and_stored_once(spark, odd, tmp_path):
    reviews = spark.read.parquet(f"{odd}/reviews.parquet")
    ids = [r[0] for r in reviews.select("business_id").distinct().orderBy("business_id").limit(7).collect()]
    cities = ["", " ", "007", "Bonn", "bonn", "Bonn ", "x/y=" + "z" * 300]
    businesses = spark.createDataFrame(list(zip(ids, cities)), "business_id string, city string")
    path = str(tmp_path / "cities")
    first = store_by_city(reviews, businesses, path).count()
    table = store_by_city(reviews, businesses, path)
    assert table.count() == first == reviews.select("review_id").distinct().count()
    for business, city in zip(ids, cities):
        found = reviews_of_city(spark, path, city)
        assert {r.business_id for r in found.select("business_id").collect()} == {business}
        assert found.count() == table.where(F.col("city") == city).count()
    assert reviews_of_city(spark, path, None).count() == table.where("city is null").count() > 0
