"""Telling satisfied from dissatisfied reviews by their words, with logistic regression."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SATISFIED_STARS = 4
PENALTY = 1e-2
ITERATIONS = 100


def score_sentiment(rows: DataFrame, penalty: float = PENALTY, iterations: int = ITERATIONS) -> DataFrame:
    """``(review_id, split, label, probability, prediction)`` for rows (review_id, split, label, features).

    The model learns from the 'train' rows. Word weights are penalised, so a rare word weighs little; the
    intercept isn't, so probabilities are right on average. Without training rows nothing is known, and every
    probability is 0.5.
    """
    train = rows.where(F.col("split") == "train")
    if train.isEmpty():
        probability = F.lit(0.5)
        scored = rows
    else:
        model = LogisticRegression(
            maxIter=iterations, regParam=penalty, elasticNetParam=0.0, standardization=False, tol=1e-7, family="binomial"
        ).fit(train)
        probability = vector_to_array("p")[1]
        scored = model.setProbabilityCol("p").setPredictionCol("").setRawPredictionCol("").transform(rows)
    scored = scored.select("review_id", "split", "label", probability.alias("probability"))
    return scored.withColumn("prediction", (F.col("probability") > 0.5).cast("int"))


def sentiment_accuracy(scored: DataFrame) -> DataFrame:
    """One row ``(n, accuracy, baseline)``: over the validation rows, the share of right predictions, and of
    right guesses when always guessing the commoner training label (ties: 0)."""
    common = scored.where(F.col("split") == "train").agg((F.avg("label") > 0.5).cast("int")).scalar()
    return scored.where(F.col("split") == "val").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg((F.col("prediction") == F.col("label")).cast("int")).alias("accuracy"),
        F.avg((F.coalesce(common, F.lit(0)) == F.col("label")).cast("int")).alias("baseline"),
    )
