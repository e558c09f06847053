"""Name-list cohorts: users whose first name is on a list, and what their reviews look like.

The lists stand in for an attribute the data lacks, so a cohort is "users whose name is on
list X", not a known fact about the user. A name on both lists puts the user in both cohorts.

Review statistics are pre-aggregated per user before meeting the cohort members, so a user who
wrote a large share of all reviews adds one row, not thousands, to the join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewlens.functions.text import word_count
from reviewlens.sources.tables import distinct_reviews

COHORTS = ("male", "female")


def cohort_users(reviewers: DataFrame, names: DataFrame) -> DataFrame:
    """``(cohort, user_id)``: exact, case-sensitive match of the stored name against each list."""
    listed = names.select("cohort", "name").distinct()
    return reviewers.select("user_id", "name").join(listed, "name").select("cohort", "user_id")


def _all_cohorts(df: DataFrame, cohorts: Sequence[str]) -> DataFrame:
    spark = df.sparkSession
    return spark.createDataFrame([(c,) for c in cohorts], "cohort string")


def cohort_sizes(reviewers: DataFrame, names: DataFrame, cohorts: Sequence[str] = COHORTS) -> DataFrame:
    """``(cohort, n_users, n_total)``: members per cohort (0 when empty) next to all users."""
    sizes = cohort_users(reviewers, names).groupBy("cohort").agg(F.count(F.lit(1)).alias("n_users"))
    total = reviewers.agg(F.count(F.lit(1))).scalar()
    return (
        _all_cohorts(reviewers, cohorts)
        .join(sizes, "cohort", "left")
        .select(
            "cohort",
            F.coalesce("n_users", F.lit(0)).cast("bigint").alias("n_users"),
            total.cast("bigint").alias("n_total"),
        )
    )


def cohort_reviews(reviews: DataFrame, members: DataFrame) -> DataFrame:
    """``(cohort, review_id, user_id, text)`` for each review written by a cohort member.

    Other users' reviews leave before the texts are shuffled to find repeated rows.
    """
    written = reviews.join(members.select("user_id").distinct(), "user_id", "left_semi")
    return distinct_reviews(written, "user_id", "text").join(members, "user_id").select(
        "cohort", "review_id", "user_id", "text"
    )


def _per_user(reviews: DataFrame, value, name: str) -> DataFrame:
    """Distinct reviews counted per (user_id, value); null values left out."""
    return (
        distinct_reviews(reviews, "user_id", value.alias(name))
        .where(F.col(name).isNotNull())
        .groupBy("user_id", name)
        .agg(F.count(F.lit(1)).alias("n"))
    )


def cohort_mean_words(reviews: DataFrame, members: DataFrame, cohorts: Sequence[str] = COHORTS) -> DataFrame:
    """``(cohort, n_reviews, mean_words)`` over cohort reviews with non-null text."""
    per_user = (
        distinct_reviews(reviews, "user_id", word_count("text").alias("words"))
        .where(F.col("words").isNotNull())
        .groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("words").alias("w"))
    )
    agg = per_user.join(members, "user_id").groupBy("cohort").agg(
        F.sum("n").alias("n_reviews"), F.sum("w").alias("w")
    )
    return (
        _all_cohorts(reviews, cohorts)
        .join(agg, "cohort", "left")
        .select(
            "cohort",
            F.coalesce("n_reviews", F.lit(0)).cast("bigint").alias("n_reviews"),
            (F.col("w").cast("double") / F.col("n_reviews")).alias("mean_words"),
        )
    )


def cohort_word_distribution(reviews: DataFrame, members: DataFrame) -> DataFrame:
    """``(cohort, words, n)``: cohort reviews (non-null text) at each exact word count."""
    per_user = _per_user(reviews, word_count("text"), "words")
    return (
        per_user.join(members, "user_id")
        .groupBy("cohort", "words")
        .agg(F.sum("n").cast("bigint").alias("n"))
        .orderBy("cohort", "words")
    )


def cohort_star_distribution(reviews: DataFrame, members: DataFrame) -> DataFrame:
    """``(cohort, stars, n, share)``: cohort reviews per star value and their share of the cohort."""
    per_user = _per_user(reviews, F.col("stars"), "stars")
    counts = per_user.join(members, "user_id").groupBy("cohort", "stars").agg(
        F.sum("n").cast("bigint").alias("n")
    )
    total = F.sum("n").over(Window.partitionBy("cohort"))
    return counts.select("cohort", "stars", "n", (F.col("n") / total).alias("share"))
