"""Laws of the registered model queries, checked on the sf0.01 tables."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from reviewlens.functions.text import tokens_lower
from reviewlens.plans import models, text
from reviewlens.sources.tables import distinct_reviews, read_table
from tests.oracle import duck


@pytest.fixture(scope="module")
def split(spark, sf001):
    return models.regression_split(spark, sf001)


def test_vectors_match_the_relational_bag_of_words(spark, sf001, split):
    bow = {r.review_id: r.indices for r in text.binary_bow(spark, sf001).where("label IS NOT NULL").collect()}
    vec = {r.review_id: sorted(int(i) for i in r.features.indices) for r in split.collect()}
    assert bow == vec
    assert all(set(r.features.values) <= {1.0} for r in split.limit(200).collect())


def test_split_matches_the_hash_rule(spark, sf001, split):
    want = {r[0]: r[1] for r in duck(sf001).execute(text.SPLIT_SQL).fetchall()}
    assert all(want[r.review_id] == r.split for r in split.select("review_id", "split").collect())


def test_compare_regressors_is_consistent(spark, sf001):
    rows = {r.model: r for r in models.compare_regressors(spark, sf001).collect()}
    assert set(rows) == {"constant", "tree", "forest", "boosted"}
    assert len({r.n for r in rows.values()}) == 1
    for r in rows.values():
        assert math.isclose(r.rmse * r.rmse, r.mse, rel_tol=1e-9)
    base = models.constant_baseline(spark, sf001).first()
    assert base.n == rows["constant"].n and math.isclose(base.mse, rows["constant"].mse, rel_tol=1e-12)


def test_tree_predictions_stay_in_the_label_range(spark, sf001, split):
    train = split.where("split = 'train'").agg(F.min("label"), F.max("label")).first()
    scored = models.decision_tree_votes(spark, sf001)
    stats = scored.agg(F.min("prediction"), F.max("prediction"), F.countDistinct("prediction"), F.count("*")).first()
    assert train[0] <= stats[0] and stats[1] <= train[1] and stats[2] <= 32
    assert stats[3] == split.where("split = 'val'").count()


def test_rank_sweep_counts_are_exact(spark, sf001):
    rows = models.als_rank_sweep(spark, sf001, ranks=(1, 2)).collect()
    sql = f"""
    WITH r AS (SELECT DISTINCT review_id, user_id, business_id, stars FROM reviews WHERE stars IS NOT NULL),
    s AS (SELECT r.*, t.split FROM r JOIN ({text.SPLIT_SQL}) t USING (review_id)),
    tr AS (SELECT * FROM s WHERE split = 'train'), va AS (SELECT * FROM s WHERE split = 'val')
    SELECT count(*) FILTER (WHERE user_id IN (SELECT user_id FROM tr) AND business_id IN (SELECT business_id FROM tr)),
           count(*) FROM va
    """
    scored, total = duck(sf001).execute(sql).fetchall()[0]
    for r in rows:
        assert (r.n_scored, r.n_dropped) == (scored, total - scored)
        assert math.isfinite(r.train_rmse) and math.isfinite(r.val_rmse)


def test_topic_queries_obey_their_laws(spark, tiny):
    vocab = {r.idx: r.term for r in text.vocab_drop_top(spark, tiny).collect()}
    top = models.topic_top_terms(spark, tiny).collect()
    assert len(top) == 5 * min(100, len(vocab))
    for t in range(5):
        rows = sorted((r.pos, r.weight, r.term) for r in top if r.topic == t)
        weights = [w for _, w, _ in rows]
        assert [p for p, _, _ in rows] == list(range(len(rows)))
        assert all(w >= 0 for w in weights) and weights == sorted(weights, reverse=True)
        assert sum(weights) <= 1 + 1e-9 and len({x for _, _, x in rows}) == len(rows)
        assert {x for _, _, x in rows} <= set(vocab.values())
    raw = models.topic_term_weights(spark, tiny).collect()
    assert len(raw) == 5 * min(100, len(vocab))
    assert all(r.weight >= 0 and math.isfinite(r.weight) and vocab[r.idx] == r.term for r in raw)


def test_every_review_has_a_topic_if_it_has_terms(spark, odd):
    rows = models.review_topics(spark, odd).collect()
    vocab = {r.term for r in text.vocab_drop_top(spark, odd).collect()}
    want = {
        r.review_id: len(set(r.tokens or []) & vocab)
        for r in distinct_reviews(read_table(spark, odd, "reviews"), "text").select("review_id", tokens_lower("text").alias("tokens")).collect()
    }
    assert len(rows) == len(want) and {r.review_id: r.n_terms for r in rows} == want
    for r in rows:
        assert (0 <= r.topic < 100 and 0.01 <= r.share <= 1) if r.n_terms else (r.topic is None and r.share is None)


def test_training_only_vocabulary_sees_no_validation_text(spark, tiny):
    from reviewlens.functions.text import tokens_space
    from reviewlens.operators import vocabulary
    from reviewlens.operators.indexing import train_val_split
    from reviewlens.sources.tables import read_table

    rows = models.regression_split(spark, tiny, vocabulary_from="train")
    reviews = train_val_split(read_table(spark, tiny, "reviews"))
    train_terms = {r.term for r in vocabulary.term_counts(reviews.where("split = 'train'"), tokens_space("text")).collect()}
    all_terms = {r.term for r in text.vocab_top(spark, tiny).collect()}
    width = rows.first().features.size
    assert width == len(train_terms) < len(all_terms)


def test_word2vec_can_drop_empty_tokens(spark, sf001):
    frequent = {r.word for r in text.word2vec_vocabulary(spark, sf001).collect()}
    with_empty = {r.word for r in models._word2vec(spark, sf001).getVectors().collect()}
    without = {r.word for r in models._word2vec(spark, sf001, drop_empty=True).getVectors().collect()}
    assert ("" in with_empty) == ("" in frequent)
    assert "" not in without and without == with_empty - {""}


def test_embeddings_and_topics_do_not_follow_the_shuffle_setting(spark, tiny):
    before, found = spark.conf.get("spark.sql.shuffle.partitions"), []
    try:
        for partitions in ("3", "11"):
            spark.conf.set("spark.sql.shuffle.partitions", partitions)
            vectors = {r.word: r.vector.toArray() for r in models._word2vec(spark, tiny, num_partitions=1).getVectors().collect()}
            weights = models.topic_term_weights(spark, tiny).orderBy("topic", "idx").collect()
            found.append((vectors, [(r.topic, r.idx, r.term, round(r.weight, 6)) for r in weights]))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    (one, weights), (two, others) = found
    assert weights == others and one.keys() == two.keys()
    assert all((one[w] == two[w]).all() for w in one)
