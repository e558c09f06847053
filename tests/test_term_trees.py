"""Regression trees over term vectors, on made-up rows."""

from __future__ import annotations

import random

import pytest
from pyspark.ml.linalg import Vectors
from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.sql import functions as F

from reviewlens.operators import regression, term_trees
from reviewlens.operators.term_trees import TreesRegressor


def _rows(spark, labelled, size):
    rows = [(f"r{i:05d}", float(label), Vectors.sparse(size, sorted(terms), [1.0] * len(terms))) for i, (label, terms) in enumerate(labelled)]
    return spark.createDataFrame(rows, ["review_id", "label", "features"])


RARE = {100 + i: 10.0 ** (i + 1) for i in range(5)}


@pytest.fixture(scope="module")
def rare_rows(spark):
    """25,005 rows, of which five with a term of their own have labels above 0."""
    return _rows(spark, [(worth, {term, 0}) for term, worth in RARE.items()] + [(0, {i % 50}) for i in range(25_000)], 200).cache()


@pytest.fixture(scope="module")
def tree(rare_rows):
    return regression.tree_regressor().fit(rare_rows)


def test_terms_of_a_single_row_can_split_a_large_table(rare_rows, tree):
    assert {int(t) for t in tree.trees[0].term if t >= 0} == set(RARE)
    assert tree.predict(rare_rows).where("abs(label - prediction) > 1e-6").count() == 0


def test_a_tree_equals_one_trained_on_a_column_for_each_term(spark):
    rnd = random.Random(5)
    made = [set(rnd.sample(range(30), rnd.randint(0, 8))) for _ in range(400)]
    rows = _rows(spark, [(len(terms & {1, 2, 3}) * 2 + (4 in terms) + rnd.randint(0, 2), terms) for terms in made], 30)
    expected = {r.review_id: r.prediction for r in DecisionTreeRegressor(maxDepth=5).fit(rows).transform(rows).collect()}
    assert {r.review_id: r.prediction for r in TreesRegressor().fit(rows).predict(rows).collect()} == pytest.approx(expected)


def test_a_forest_does_not_follow_partitions(spark):
    rnd = random.Random(6)
    made = [set(rnd.sample(range(30), rnd.randint(1, 8))) for _ in range(300)]
    rows = _rows(spark, [(len(terms & {1, 2, 3}), terms) for terms in made], 30)
    one, other = (regression.forest_regressor(3).fit(rows.repartition(n)) for n in (2, 5))
    assert [list(t.term) for t in one.trees] == [list(t.term) for t in other.trees]
    assert len({tuple(t.term) for t in one.trees}) == 3


def test_boosting_corrects_the_largest_errors_in_turn(rare_rows):
    model = regression.boosted_regressor(iterations=5, max_depth=1, step=0.5).fit(rare_rows)
    assert [int(t.term[1]) for t in model.trees] == sorted(RARE, reverse=True)


def test_a_tree_that_fits_all_rows_has_no_error(rare_rows, tree):
    error = regression.regression_error(regression.predict(tree, rare_rows)).first()
    assert error.n == 25_005 and error.rmse < 1e-6


def test_rules_name_terms_of_single_rows(spark, tree):
    vocab = spark.createDataFrame([(f"word{i}", i) for i in range(200)], "term string, idx int")
    rules = regression.describe_tree_rules(spark, {"tree": tree}, vocab).first().rules
    assert all(f"If ('word{term}' absent)" in rules and f"Else ('word{term}' present)" in rules for term in RARE)


def test_shape_of_a_tree_that_splits_off_single_rows(spark, tree):
    assert tuple(regression.describe_trees(spark, {"tree": tree}).first()) == ("tree", 0, 5, 11, 1.0)


def test_training_reads_its_rows_once(spark):
    read = spark.sparkContext.accumulator(0)

    def seen(label):
        read.add(1)
        return label

    rows = _rows(spark, [(i % 7, {i % 5, 5 + i % 3}) for i in range(100)], 8)
    regression.boosted_regressor(iterations=3).fit(rows.withColumn("label", F.udf(seen, "double")("label")))
    assert read.value == 100


def test_models_fitted_together_read_the_rows_once_and_equal_single_fits(spark):
    read = spark.sparkContext.accumulator(0)

    def seen(label):
        read.add(1)
        return label

    rnd = random.Random(7)
    made = [set(rnd.sample(range(30), rnd.randint(1, 8))) for _ in range(300)]
    rows = _rows(spark, [(len(terms & {1, 2, 3}), terms) for terms in made], 30)
    models = regression.fit_all(rows.withColumn("label", F.udf(seen, "double")("label")))
    assert read.value == 300
    for name, make in regression.MODELS.items():
        alone = make().fit(rows)
        assert [list(t.term) for t in models[name].trees] == [list(t.term) for t in alone.trees]
        assert models[name].weights == alone.weights


def test_a_small_table_is_counted_in_one_task(spark):
    rows = _rows(spark, [(i % 7, {i % 5, 5 + i % 3}) for i in range(100)], 8)
    assert term_trees.batches_of(rows.repartition(8), []).rdd.getNumPartitions() == 1
