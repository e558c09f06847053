"""Listed figures against what the reviews show.

Reviews are aggregated per entity first (a two-level distinct count, skew-safe) and only the
aggregate meets the entity table, so the join has one row per entity on each side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.sources.tables import distinct_reviews


def business_review_gap(businesses: DataFrame, reviews: DataFrame) -> DataFrame:
    """Listed stars and review count of each business next to those of its distinct reviews."""
    agg = (
        distinct_reviews(reviews, "business_id", "stars")
        .groupBy("business_id")
        .agg(F.count(F.lit(1)).alias("n_reviews"), F.avg("stars").alias("mean_stars"))
    )
    b = businesses.select(
        "business_id", F.col("stars").alias("listed_stars"), F.col("review_count").alias("listed_reviews")
    )
    n = F.coalesce(F.col("n_reviews"), F.lit(0)).cast("bigint")
    return b.join(agg, "business_id", "left").select(
        "business_id",
        "listed_stars",
        "listed_reviews",
        n.alias("n_reviews"),
        "mean_stars",
        (F.col("listed_stars") - F.col("mean_stars")).alias("star_gap"),
        (F.col("listed_reviews") - n).alias("count_gap"),
    )


def user_review_count_audit(reviewers: DataFrame, reviews: DataFrame) -> DataFrame:
    """Listed review count of each user next to the distinct reviews present for that user."""
    agg = reviews.groupBy("user_id").agg(F.count_distinct("review_id").alias("n_reviews"))
    n = F.coalesce(F.col("n_reviews"), F.lit(0)).cast("bigint")
    return (
        reviewers.select("user_id", F.col("review_count").alias("listed_reviews"))
        .join(agg, "user_id", "left")
        .select("user_id", "listed_reviews", n.alias("n_reviews"), (F.col("listed_reviews") - n).alias("gap"))
    )


def elite_review_profile(reviewers: DataFrame, reviews: DataFrame) -> DataFrame:
    """Reviews written in one of the author's elite years against the author's other reviews.

    One row per group ('elite', 'other'): n_reviews, mean_words (non-null text), mean_stars and
    mean useful / funny / cool votes (non-null values). Only reviews by listed reviewers count.
    Reviews are summed per (user_id, year) before meeting the elite years, so a prolific user
    adds one row per year, not one per review, to the join.
    """
    words = F.length("text") - F.length(F.replace(F.col("text"), F.lit(" "), F.lit(""))) + 1
    measures = {
        "words": words,
        "stars": F.col("stars"),
        "useful": F.col("votes.useful"),
        "funny": F.col("votes.funny"),
        "cool": F.col("votes.cool"),
    }
    rows = distinct_reviews(
        reviews, "user_id", F.year("date").alias("year"), *[v.alias(k) for k, v in measures.items()]
    )
    sums = [F.count(F.lit(1)).alias("n")]
    for k in measures:
        sums += [F.sum(k).alias(f"s_{k}"), F.count(k).alias(f"c_{k}")]
    per_year = rows.groupBy("user_id", "year").agg(*sums).join(
        reviewers.select("user_id"), "user_id", "left_semi"
    )
    elite = reviewers.select("user_id", F.explode(F.array_distinct("elite").cast("array<int>")).alias("year")).withColumn(
        "is_elite", F.lit(True)
    )
    tagged = per_year.join(elite, ["user_id", "year"], "left").withColumn(
        "group", F.when(F.col("is_elite"), "elite").otherwise("other")
    )
    totals = tagged.groupBy("group").agg(
        F.sum("n").alias("n"), *[F.sum(c).alias(c) for k in measures for c in (f"s_{k}", f"c_{k}")]
    )
    groups = reviews.sparkSession.createDataFrame([("elite",), ("other",)], "group string")
    return groups.join(totals, "group", "left").select(
        "group",
        F.coalesce("n", F.lit(0)).cast("bigint").alias("n_reviews"),
        *[(F.col(f"s_{k}").cast("double") / F.col(f"c_{k}")).alias(f"mean_{k}") for k in measures],
    )


def business_monthly_stars(reviews: DataFrame) -> DataFrame:
    """``(business_id, month, n_reviews, n_rated, mean_stars)`` per business and calendar month.

    Keyed by (business, month), so even a business holding a large share of the reviews is
    spread over its months and pre-summed in every task.
    """
    return (
        distinct_reviews(reviews, "business_id", F.trunc("date", "month").alias("month"), "stars")
        .groupBy("business_id", "month")
        .agg(
            F.count(F.lit(1)).alias("n_reviews"),
            F.count("stars").alias("n_rated"),
            F.avg("stars").alias("mean_stars"),
        )
    )


def category_star_profile(businesses: DataFrame, reviews: DataFrame) -> DataFrame:
    """Per category (exact, repeats within a list counted once): businesses, their mean listed
    stars, their distinct reviews and the mean review stars.

    Reviews are aggregated per business before the categories are exploded, so a hot business
    adds one row per category, and a hot category is pre-summed in every task.
    """
    per_business = (
        distinct_reviews(reviews, "business_id", "stars")
        .groupBy("business_id")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("stars").alias("s"), F.count("stars").alias("c"))
    )
    cats = businesses.select(
        "business_id", "stars", F.explode(F.array_distinct("categories")).alias("category")
    ).where(F.col("category").isNotNull())
    return (
        cats.join(per_business, "business_id", "left")
        .groupBy("category")
        .agg(
            F.count(F.lit(1)).alias("n_businesses"),
            F.avg("stars").alias("mean_listed_stars"),
            F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("n_reviews"),
            (F.sum("s") / F.sum("c")).alias("mean_review_stars"),
        )
    )
