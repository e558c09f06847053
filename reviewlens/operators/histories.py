"""Reviews along time: what a reviewer found, who stays, and bursts of reviews."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewlens.sources.tables import distinct_reviews


def stars_when_reviewed(reviews: DataFrame) -> DataFrame:
    """Every review with the number and mean of its business's stars from earlier days.

    Stars are summed by business and day first, and running totals taken over the days. So even the
    busiest business has no more rows in a window than its history has days.
    """
    rows = distinct_reviews(reviews, "business_id", "date", "stars")
    days = rows.groupBy("business_id", "date").agg(F.count("stars").alias("n"), F.sum("stars").alias("total"))
    before = Window.partitionBy("business_id").orderBy("date").rowsBetween(Window.unboundedPreceding, -1)
    found = days.select(
        "business_id", "date", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("n_before"), F.sum("total").over(before).alias("total")
    )
    return rows.join(found, ["business_id", "date"]).select(
        "review_id", "business_id", "date", "stars", "n_before", F.when(F.col("n_before") > 0, F.col("total") / F.col("n_before")).alias("mean_before")
    )


def reviewer_retention(reviewers: DataFrame, reviews: DataFrame) -> DataFrame:
    """``(join_year, year, n_users, n_active, share)``: who of a joining year still writes in each later year."""
    joined = reviewers.select("user_id", F.year("member_since").alias("join_year"))
    written = reviews.select("user_id", F.year("date").alias("year"))
    active = written.distinct().join(joined, "user_id").where("year >= join_year").groupBy("join_year", "year").agg(F.count(F.lit(1)).alias("n_active"))
    latest = written.agg(F.max("year")).scalar()
    years = joined.groupBy("join_year").agg(F.count(F.lit(1)).alias("n_users")).where(F.col("join_year") <= latest)
    grid = years.select("join_year", "n_users", F.explode(F.sequence("join_year", latest)).alias("year"))
    n_active = F.coalesce("n_active", F.lit(0))
    return grid.join(active, ["join_year", "year"], "left").select(
        "join_year", "year", "n_users", n_active.alias("n_active"), (n_active / F.col("n_users")).alias("share")
    )


def bursts(days: DataFrame, least: int = 3) -> DataFrame:
    """Runs of consecutive days with reviews of a business, if they have ``least`` reviews or more.

    ``days`` has one row for each business and day with reviews: their number ``n``, and the number and
    sum of their stars, ``n_stars`` and ``total``.
    """
    place = F.row_number().over(Window.partitionBy("business_id").orderBy("date"))
    runs = days.withColumn("run", F.date_sub("date", place)).groupBy("business_id", "run").agg(
        F.min("date").alias("first_date"), F.max("date").alias("last_date"), F.sum("n").alias("n_reviews"),
        F.sum("n_stars").alias("n_stars"), F.sum("total").alias("total"),
    )
    mean = F.when(F.col("n_stars") > 0, F.col("total") / F.col("n_stars")).alias("mean_stars")
    return runs.where(F.col("n_reviews") >= least).select("business_id", "first_date", "last_date", "n_reviews", mean)
