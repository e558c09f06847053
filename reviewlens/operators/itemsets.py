"""Frequent category sets and the rules derived from them (FP-Growth)."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.ml.fpm import FPGrowth, FPGrowthModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def baskets(df: DataFrame, col: str = "categories") -> DataFrame:
    """One basket per row with a non-null list: its distinct non-null items (empty lists stay)."""
    return df.where(F.col(col).isNotNull()).select(F.array_compact(F.array_distinct(col)).alias("items"))


def support_threshold(n_baskets: int, support: float) -> int:
    """``ceil(support * n_baskets)`` computed exactly (0.01 * 700 is 7, not 8)."""
    return math.ceil(Fraction(str(support)) * n_baskets)


def fit_fpgrowth(baskets_df: DataFrame, support: float, num_partitions: int | None = None) -> tuple[FPGrowthModel, int]:
    """Fit FP-Growth so that an itemset is frequent iff at least the exact threshold of baskets hold it.

    Spark derives its count threshold as ``ceil(minSupport * n)`` in floating point; passing the
    midpoint ``(threshold - 0.5) / n`` makes that land on the exact integer threshold.
    Returns the model and the basket count.
    """
    n = baskets_df.count()
    threshold = max(1, support_threshold(n, support))
    fp = FPGrowth(itemsCol="items", minSupport=(threshold - 0.5) / max(n, 1), minConfidence=0.0)
    if num_partitions:
        fp = fp.setNumPartitions(num_partitions)
    return fp.fit(baskets_df), n


def frequent_itemsets(model: FPGrowthModel, min_size: int = 1) -> DataFrame:
    """``(items, size, freq)`` with items sorted, of at least ``min_size`` items."""
    return (
        model.freqItemsets.select(F.array_sort("items").alias("items"), F.col("freq"))
        .withColumn("size", F.size("items"))
        .where(F.col("size") >= min_size)
        .select("items", "size", "freq")
    )


def association_rules(model: FPGrowthModel) -> DataFrame:
    """Every rule 'S without y implies y' for frequent S of size >= 2, with support, confidence, lift."""
    return model.associationRules.select(
        F.array_sort("antecedent").alias("antecedent"),
        F.col("consequent")[0].alias("consequent"),
        "support",
        "confidence",
        "lift",
    )
