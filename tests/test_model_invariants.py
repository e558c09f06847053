"""Model queries have no fixed output; these tests check the laws they must obey on planted data."""

from __future__ import annotations

import math
import random
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from reviewlens.functions.text import tokens_lower, tokens_space, tokens_whitespace
from reviewlens.operators import  regression, sketches, topics, vocabulary
from reviewlens.operators.indexing import train_val_split
from reviewlens.plans import models, text
from reviewlens.session import checkpoint_root
from reviewlens.sources.tables import distinct_reviews, read_table

WORDS = ["alpha", "beta", "gamma", "delta", "eps", "zeta", "eta", "theta", "iota", "kappa"]


@pytest.fixture(scope="module")
def joke_rows(spark):
    """200 made-up documents; those containing 'joke' are labelled 4, the rest 0."""
    rnd = random.Random(3)
    docs = []
    for i in range(200):
        words = rnd.sample(WORDS, 5) + (["joke"] if i % 2 else [])
        rnd.shuffle(words)
        docs.append((f"r{i:03d}", " ".join(words), 4.0 if i % 2 else 0.0))
    df = spark.createDataFrame(docs, "review_id string, text string, label double")
    counts = df.select(F.explode(tokens_space("text")).alias("term")).groupBy("term").count().withColumnRenamed("count", "n")
    vocab = vocabulary.top_term_index(counts, 100)
    rows = vocabulary.vectorizer(vocabulary.vocabulary_list(vocab), "tokens").transform(
        df.select("review_id", "label", tokens_whitespace("text").alias("tokens"))
    )
    return train_val_split(rows).cache(), vocab


def test_trees_find_the_planted_term_and_beat_the_baseline(spark, joke_rows):
    rows, vocab = joke_rows
    train, val = rows.where("split = 'train'"), rows.where("split = 'val'")
    base = regression.regression_error(regression.constant_predictions(train, val)).first().mse
    fitted = {name: make().fit(train) for name, make in regression.MODELS.items()}
    for name, model in fitted.items():
        scored = regression.predict(model, val)
        assert scored.count() == val.count()
        assert regression.regression_error(scored).first().mse < base, name
    rules = {r.model: r.rules for r in regression.describe_tree_rules(spark, {"tree": fitted["tree"]}, vocab).collect()}
    assert "If ('joke' absent)" in rules["tree"].splitlines()[1]
    shapes = regression.describe_trees(spark, fitted).collect()
    by_model = {}
    for r in shapes:
        by_model.setdefault(r.model, []).append(r)
        assert r.num_nodes % 2 == 1 and r.num_nodes <= 2 ** (r.depth + 1) - 1
    assert [len(by_model[m]) for m in ("tree", "forest", "boosted")] == [1, 10, 10]
    assert all(r.depth <= 3 for r in by_model["boosted"])
    assert [r.weight for r in sorted(by_model["boosted"], key=lambda r: r.tree)] == [1.0] + [0.1] * 9


def _planted_ratings(spark):
    """Made-up ratings from a rank-2 user x item matrix, about 70% observed."""
    rnd = random.Random(11)
    users = [(rnd.uniform(0.5, 1.5), rnd.uniform(0.5, 1.5)) for _ in range(60)]
    items = [(rnd.uniform(0.5, 1.5), rnd.uniform(0.5, 1.5)) for _ in range(40)]
    rows = []
    for u, (a, b) in enumerate(users):
        for i, (c, d) in enumerate(items):
            if rnd.random() < 0.7:
                rows.append((f"r{u}_{i}", f"u{u:02d}", f"b{i:02d}", a * c + b * d))
    rows.append(("lonely", "u_new", "b00", 1.0))
    return spark.createDataFrame(rows, "review_id string, user_id string, business_id string, rating double")


class _EqualPredictions:
    """Stands in for a model that predicts the same for all items and lists the last of them first."""

    def __init__(self, items):
        self.itemFactors = items
        self._items = sorted((r.item for r in items.collect()), reverse=True)

    def recommendForUserSubset(self, users, size):
        recs = F.array(*[F.struct(F.lit(i).alias("item"), F.lit(3.0).cast("float").alias("rating")) for i in self._items[:size]])
        return users.select("user", recs.alias("recommendations"))


def test_lda_separates_disjoint_vocabularies(spark):
    rnd = random.Random(5)
    a, b = ["apple", "pear", "plum", "fig", "kiwi", "lime"], ["bolt", "nut", "screw", "gear", "rivet", "pin"]
    docs = [(f"d{i}", " ".join(rnd.choices(a if i % 2 else b, k=10))) for i in range(200)]
    df = spark.createDataFrame(docs, "review_id string, text string").select("review_id", tokens_lower("text").alias("tokens"))
    terms = sorted(a + b)
    vocab = spark.createDataFrame([(t, i) for i, t in enumerate(terms)], "term string, idx int")
    corpus = vocabulary.vectorizer(terms, "tokens").transform(df)
    model = topics.fit_lda(corpus, k=2, iterations=30, doc_concentration=1.1)
    top = topics.topic_top_terms(model, vocab, topics=2, terms=6).collect()
    groups = []
    for t in (0, 1):
        words = {r.term for r in top if r.topic == t}
        assert words in (set(a), set(b))
        groups.append(frozenset(words))
    assert groups[0] != groups[1]
    weights = topics.topic_term_weights(spark, model, vocab, topics=2, terms=8).collect()
    assert len(weights) == 16 and all(r.weight >= 0 and math.isfinite(r.weight) for r in weights)


def test_leading_topics_tell_disjoint_groups_apart(spark):
    rnd = random.Random(5)
    terms = [f"{group}{i}" for group in "ab" for i in range(300)]
    docs = [(f"{'ab'[i % 2]}{i}", rnd.sample(terms[i % 2 * 300 :][:300], 10)) for i in range(2000)] + [("none", []), ("null", None)]
    vocab = spark.createDataFrame([(t, i) for i, t in enumerate(terms)], "term string, idx int")
    docs = spark.createDataFrame(docs, "review_id string, tokens array<string>")
    corpus = vocabulary.binary_vectors(docs, vocab).checkpoint()
    model = topics.fit_lda(corpus, models.TOPICS, models.TOPIC_ITERATIONS, models.TOPIC_MIXTURE)
    rows = topics.leading_topics(spark, model, corpus).collect()
    assert len(rows) == 2002
    assert {(r.review_id, r.topic, r.share) for r in rows if r.n_terms == 0} == {("none", None, None), ("null", None, None)}
    led = Counter((r.topic, r.review_id[0]) for r in rows if r.n_terms)
    assert sum(max(led[t, "a"], led[t, "b"]) for t in range(models.TOPICS)) >= 1900
    assert all(0.01 <= r.share <= 1 for r in rows if r.n_terms)


def test_word2vec_vocabulary_matches_model(spark, sf001):
    model = models._word2vec(spark, sf001)
    words = {r.word for r in text.word2vec_vocabulary(spark, sf001).collect()}
    assert words == {r.word for r in model.getVectors().select("word").collect()}


def test_sketches_within_their_error_bounds(spark, sf001):
    reviews = read_table(spark, sf001, "reviews")
    exact = {r.term: r.n for r in vocabulary.term_counts(reviews, tokens_lower("text")).collect()}
    total = sum(exact.values())
    top = models.approx_top_terms(spark, sf001).collect()
    assert [r.rank for r in top] == list(range(1, 21))
    for r in top:
        assert abs(r.n_est - exact[r.term]) <= 0.001 * total
    c20 = sorted(exact.values(), reverse=True)[19]
    must = {t for t, c in exact.items() if c > c20 + 0.002 * total}
    assert must <= {r.term for r in top}
    # A small sketch, merged from several tasks, is off by at most 3.5 tokens in its map's size.
    docs = distinct_reviews(reviews, tokens_lower("text").alias("tokens")).repartition(4)
    for r in sketches.frequent_terms(docs, "tokens", 5, capacity=384).collect():
        assert abs(exact[r.term] - r.n_est) <= 3.5 * total / 512

    approx = {r.business_id: r.approx_users for r in models.approx_distinct_reviewers_per_business(spark, sf001).collect()}
    truth = {r.business_id: r.n for r in reviews.groupBy("business_id").agg(F.countDistinct("user_id").alias("n")).collect()}
    assert approx.keys() == truth.keys()
    for b, n in truth.items():
        assert abs(approx[b] - n) <= 0.25 * n and (n > 20 or approx[b] == n)

    words = sorted(r.words for r in text_words(spark, sf001))
    for r in models.approx_review_length_quantiles(spark, sf001).collect():
        lo, hi = (r.q - 0.01) * len(words), (r.q + 0.01) * len(words)
        ranks = [i for i, w in enumerate(words) if w == r.words]
        assert ranks and ranks[0] <= hi and ranks[-1] + 1 >= lo


def text_words(spark, data_dir):
    from reviewlens.functions.text import word_count

    reviews = read_table(spark, data_dir, "reviews")
    return distinct_reviews(reviews, word_count("text").alias("words")).where("words IS NOT NULL").collect()


def test_topic_counts_follow_the_rule_of_expectation_maximisation():
    rng = np.random.default_rng(3)
    weights, sizes = rng.random((9, 4)).astype(np.float32), np.array([3, 0, 5, 3, 1])
    places = np.concatenate([rng.choice(9, n, replace=False) for n in sizes]).astype(np.int32)
    counts, mixtures = topics.expected_counts(weights, places, sizes, 0.1)
    expected = np.zeros((9, 4))
    for own, mixture in zip(np.split(places, np.cumsum(sizes)[:-1]), mixtures, strict=True):
        now = np.full(4, len(own) / 4)
        for _ in range(topics.MIXTURE_STEPS):
            parts = [weights[t] * (now + 0.1) / (weights[t] @ (now + 0.1)) for t in own]
            now = np.sum([np.zeros(4), *parts], axis=0)
        np.add.at(expected, own, np.array(parts).reshape(-1, 4) if len(own) else np.zeros((0, 4)))
        assert np.allclose(mixture, now, atol=1e-4)
    assert np.allclose(counts, expected, atol=1e-4)


def test_topic_training_leaves_one_table_of_counts(spark):
    terms = [f"t{i}" for i in range(700)]
    vocab = spark.createDataFrame([(t, i) for i, t in enumerate(terms)], "term string, idx int")
    docs = spark.createDataFrame([(f"r{i}", terms[i : i + 9]) for i in range(600)], "review_id string, tokens array<string>")
    folder = Path(checkpoint_root(spark).removeprefix("file:"), "reviewlens-tables", "topic_counts")
    before = set(folder.glob("*"))
    model = topics.fit_lda(vocabulary.binary_vectors(docs, vocab), k=5, iterations=4)
    assert len(set(folder.glob("*")) - before) == 1
    assert math.isclose(model.totals.sum(), 9 * 600, rel_tol=1e-5)


def test_heaviest_terms_of_a_topic_come_in_order_from_all_shelves(spark):
    terms = [f"t{i}" for i in range(700)]
    vocab = spark.createDataFrame([(t, i) for i, t in enumerate(terms)], "term string, idx int")
    docs = spark.createDataFrame([(f"r{i}", terms[i : i + 9]) for i in range(692)] + [("none", [])], "review_id string, tokens array<string>")
    model = topics.fit_lda(vocabulary.binary_vectors(docs, vocab), k=3, iterations=2)
    rows = sorted(topics.topic_top_terms(model, vocab, topics=3, terms=700).collect(), key=lambda r: (r.topic, r.pos))
    for topic in range(3):
        own = [r for r in rows if r.topic == topic]
        assert [r.pos for r in own] == list(range(700)) and {r.term for r in own} == set(terms)
        assert all(a.weight >= b.weight for a, b in zip(own, own[1:], strict=False))
        assert math.isclose(sum(r.weight for r in own), 1, rel_tol=1e-5)
