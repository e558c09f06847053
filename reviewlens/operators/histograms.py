"""Histograms and the shape checks built on them.

Every histogram is a single partial/final aggregation keyed by the bin number, so its shuffle
carries at most ``bins`` rows per task however large and skewed the input is. The grid of all
bins is generated with ``spark.range`` and joined to the (at most ``bins``-row) counts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def bin_of(value: Column, lo: float, hi: float, bins: int) -> Column:
    """Bin number of ``value`` in ``bins`` equal-width bins over [lo, hi]; the top bin is closed.

    Null outside [lo, hi] and for null values.
    """
    width = (hi - lo) / bins
    v = value.cast("double")
    b = F.least(F.floor((v - F.lit(float(lo))) / F.lit(width)), F.lit(bins - 1)).cast("int")
    return F.when(v.between(float(lo), float(hi)), F.when(v == F.lit(float(hi)), bins - 1).otherwise(b))


def histogram(values: DataFrame, value: str | Column, lo: float, hi: float, bins: int) -> DataFrame:
    """Equal-width histogram ``(bin, bin_lo, bin_hi, n)`` with every bin, empty ones as n = 0.

    Values below ``lo`` or above ``hi`` and nulls are dropped; ``v == hi`` goes to the last bin.
    """
    v = F.col(value) if isinstance(value, str) else value
    width = (hi - lo) / bins
    counts = (
        values.select(bin_of(v, lo, hi, bins).alias("bin"))
        .where(F.col("bin").isNotNull())
        .groupBy("bin")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    grid = values.sparkSession.range(bins).select(F.col("id").cast("int").alias("bin"))
    b = F.col("bin")
    return (
        grid.join(F.broadcast(counts), "bin", "left")
        .select(
            b,
            (F.lit(float(lo)) + b * F.lit(width)).alias("bin_lo"),
            (F.lit(float(lo)) + (b + 1) * F.lit(width)).alias("bin_hi"),
            F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"),
        )
        .orderBy("bin")
    )


def loglog(hist: DataFrame) -> DataFrame:
    """Non-empty bins of a histogram with base-10 logarithms of bin start and count."""
    return hist.where(F.col("n") > 0).select(
        "bin",
        "bin_lo",
        "bin_hi",
        "n",
        F.log10("bin_lo").alias("log_x"),
        F.log10(F.col("n").cast("double")).alias("log_n"),
    )


def loglog_linearity(series: Sequence[tuple[str, DataFrame]]) -> DataFrame:
    """Least-squares line through each log-log histogram: ``(series, n_points, slope, intercept, r2)``.

    Descriptive only: a straight log-log curve is consistent with, not proof of, a power law.
    With fewer than two points, or a single distinct ``log_x``, the fit is null.
    """
    fits = []
    for name, points in series:
        x, y = F.col("log_x"), F.col("log_n")
        ok = (F.count(F.lit(1)) >= 2) & (F.var_pop(x) > 0)
        fits.append(
            points.agg(
                F.lit(name).alias("series"),
                F.count(F.lit(1)).alias("n_points"),
                F.when(ok, F.regr_slope(y, x)).alias("slope"),
                F.when(ok, F.regr_intercept(y, x)).alias("intercept"),
                F.when(ok, F.regr_r2(y, x)).alias("r2"),
            )
        )
    out = fits[0]
    for f in fits[1:]:
        out = out.unionByName(f)
    return out


def pair_grid(metrics: DataFrame, cols: Sequence[str], bins: int = 10, bounds: DataFrame | None = None) -> DataFrame:
    """Joint (x before y) and marginal (x == y) cell counts of ``cols`` on a ``bins`` x ``bins`` grid.

    Each column is cut into equal-width bins between its non-null minimum and maximum (the
    maximum in the last bin, a constant column in bin 0). All minima and maxima come from one
    aggregation over ``bounds`` (default: ``metrics``), fetched as a single row of numbers;
    pass rows that may hold repeats of ``metrics`` rows to skip de-duplicating for the bounds.
    Each row then fans out into at most ``len(cols) * (len(cols) + 1) / 2`` cells before a
    partial aggregation.
    """
    source = metrics if bounds is None else bounds
    stats = source.agg(
        *[F.min(c).cast("double").alias(f"lo_{c}") for c in cols],
        *[F.max(c).cast("double").alias(f"hi_{c}") for c in cols],
    ).first()
    binned = {}
    for c in cols:
        v = F.col(c).cast("double")
        lo, hi = stats[f"lo_{c}"], stats[f"hi_{c}"]
        if lo is None:
            binned[c] = F.lit(None).cast("int")
        elif hi == lo:
            binned[c] = F.when(v.isNotNull(), F.lit(0))
        else:
            b = F.least(F.floor(F.lit(bins) * (v - F.lit(lo)) / F.lit(hi - lo)), F.lit(bins - 1)).cast("int")
            binned[c] = F.when(v.isNotNull(), b)
    cells = []
    for i, x in enumerate(cols):
        for y in cols[i:]:
            cells.append(
                F.struct(
                    F.lit(x).alias("x_col"),
                    F.lit(y).alias("y_col"),
                    binned[x].alias("x_bin"),
                    binned[y].alias("y_bin"),
                )
            )
    return (
        metrics.select(F.inline(F.array(*cells)))
        .where(F.col("x_bin").isNotNull() & F.col("y_bin").isNotNull())
        .groupBy("x_col", "y_col", "x_bin", "y_bin")
        .agg(F.count(F.lit(1)).alias("n"))
    )
