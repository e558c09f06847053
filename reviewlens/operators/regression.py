"""Funny-vote regression on binary bag-of-words vectors: a constant baseline and three tree models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.operators.term_trees import TreesModel, TreesRegressor, fit_together

SEED = 123


def tree_regressor(max_depth: int = 5) -> TreesRegressor:
    return TreesRegressor(max_depth)


def forest_regressor(num_trees: int = 10, max_depth: int = 5) -> TreesRegressor:
    return TreesRegressor(max_depth, samples=num_trees, seed=SEED)


def boosted_regressor(iterations: int = 10, max_depth: int = 3, step: float = 0.1) -> TreesRegressor:
    return TreesRegressor(max_depth, rounds=iterations, step=step)


MODELS = {"tree": tree_regressor, "forest": forest_regressor, "boosted": boosted_regressor}


def fit_all(train: DataFrame) -> dict[str, TreesModel]:
    """Every tree model, fitted to the same rows."""
    return dict(zip(MODELS, fit_together([make() for make in MODELS.values()], train), strict=True))


def most_common_label(train: DataFrame, pick: str = "most") -> DataFrame:
    """One row ``(prediction)``: the most (or, with ``pick="least"``, the least) frequent
    training label, ties to the smaller value."""
    by_count = F.col("c").desc() if pick == "most" else F.col("c").asc()
    return (
        train.groupBy("label")
        .agg(F.count(F.lit(1)).alias("c"))
        .orderBy(by_count, F.col("label").asc())
        .limit(1)
        .select(F.col("label").alias("prediction"))
    )


def constant_predictions(train: DataFrame, val: DataFrame, pick: str = "most") -> DataFrame:
    """Validation rows scored with the most (or least) common training label."""
    mode = most_common_label(train, pick).scalar()
    return val.select("review_id", "label", mode.alias("prediction"))


def regression_error(scored: DataFrame) -> DataFrame:
    """``(n, mse, rmse)`` of scored rows ``(label, prediction)``."""
    sq = F.pow(F.col("label") - F.col("prediction"), 2)
    return scored.agg(F.count(F.lit(1)).alias("n"), F.avg(sq).alias("mse")).select(
        "n", "mse", F.sqrt("mse").alias("rmse")
    )


def predict(model: TreesModel, val: DataFrame) -> DataFrame:
    """``(review_id, label, prediction)``: scores and labels stay on one row, no positional pairing."""
    return model.predict(val)


def describe_trees(spark: SparkSession, models: dict[str, TreesModel]) -> DataFrame:
    """``(model, tree, depth, num_nodes, weight)`` for every tree of each fitted model."""
    rows = [
        (name, i, t.depth, t.num_nodes, w)
        for name, m in models.items()
        for i, (t, w) in enumerate(zip(m.trees, m.weights, strict=True))
    ]
    return spark.createDataFrame(rows, "model string, tree int, depth int, num_nodes int, weight double")


def describe_tree_rules(spark: SparkSession, models: dict[str, TreesModel], vocab: DataFrame) -> DataFrame:
    """``(model, tree, weight, rules)``: each tree's split rules with feature numbers shown as terms.

    Only the terms a tree actually splits on are looked up (at most one per internal node).
    """
    used = sorted({int(i) for m in models.values() for t in m.trees for i in t.term if i >= 0})
    terms = {r["idx"]: r["term"] for r in vocab.where(F.col("idx").isin(used)).collect()} if used else {}
    rows = [
        (name, i, w, f"Regression tree: depth={t.depth}, numNodes={t.num_nodes}, numFeatures={m.num_features}\n" + t.rules(terms))
        for name, m in models.items()
        for i, (t, w) in enumerate(zip(m.trees, m.weights, strict=True))
    ]
    return spark.createDataFrame(rows, "model string, tree int, weight double, rules string")
