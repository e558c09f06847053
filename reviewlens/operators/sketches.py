"""Approximate aggregates: distinct counts, quantiles and frequent terms.

Each keeps a small mergeable summary per task, so only summaries are shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def approx_distinct(df: DataFrame, group: str, value: str, lg_k: int = 12, name: str = "approx") -> DataFrame:
    """HyperLogLog estimate of distinct ``value`` per ``group``.

    The sketch keeps exact coupon lists while a group is small, so small counts come out exact;
    repeated rows add nothing, so no de-duplication pass is needed.
    """
    return df.groupBy(group).agg(F.hll_sketch_estimate(F.hll_sketch_agg(value, lg_k)).alias(name))


def approx_quantiles(values: DataFrame, value: str | Column, qs: Sequence[float], accuracy: int = 10_000) -> DataFrame:
    """``(q, value)`` rows from Spark's mergeable quantile summary (rank error 1/accuracy)."""
    v = F.col(value) if isinstance(value, str) else value
    est = values.agg(F.percentile_approx(v, list(qs), accuracy).alias("est"))
    return est.select(F.posexplode("est").alias("i", "value")).select(
        F.element_at(F.array(*[F.lit(float(q)) for q in qs]), F.col("i") + 1).alias("q"), "value"
    )


def frequent_terms(tokens: DataFrame, col: str, k: int, capacity: int = 10_000) -> DataFrame:
    """Approximate k most frequent tokens ``(rank, term, n_est)`` of an array column.

    Spark's frequent-items sketch tracks at most ``capacity`` tokens a task; a larger capacity
    gives closer estimates.
    """
    found = tokens.select(F.explode(col).alias("term")).agg(F.expr(f"approx_top_k(term, {k}, {capacity})").alias("top"))
    ordered = F.array_sort(F.transform("top", lambda t: F.struct((-t["count"]).alias("n"), t["item"].alias("term"))))
    return found.select(F.posexplode(ordered).alias("pos", "t")).select(
        (F.col("pos") + 1).alias("rank"), "t.term", (-F.col("t.n")).alias("n_est")
    )
