"""Edge cases of inputs: odd slot keys, tables without categories, reviews without stars."""

from __future__ import annotations

from pyspark.sql import functions as F

from reviewlens.functions.checkins import SLOT_PATTERN
from reviewlens.operators.itemsets import fit_fpgrowth, frequent_itemsets
from reviewlens.plans import models


def test_slot_key_with_newline_is_no_slot(spark):
    keys = spark.createDataFrame([("3-5",), ("3-5\n",)], "k string")
    assert [r.k for r in keys.where(F.col("k").rlike(SLOT_PATTERN)).collect()] == ["3-5"]


def test_no_baskets_give_no_itemsets(spark):
    model, n = fit_fpgrowth(spark.createDataFrame([], "items array<string>"), 0.01)
    assert n == 0 and frequent_itemsets(model).count() == 0


def test_no_reviewed_business_is_recommended(spark, odd):
    top = models.als_top_n_recommendations(spark, odd)
    reviews = spark.read.parquet(f"{odd}/reviews.parquet")
    assert top.join(reviews, ["user_id", "business_id"], "left_semi").count() == 0


def test_baseline_reads_no_text(spark, tiny):
    plan = models.constant_baseline(spark, tiny)._jdf.queryExecution().toString()
    assert "text:string" not in plan.split("== Physical Plan ==")[1]
