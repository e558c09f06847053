"""The listed-friend graph: reciprocity, suggestions and word of mouth (lists are not symmetric in the data)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewlens.sources.tables import distinct_reviews


def friend_reciprocity(reviewers: DataFrame) -> DataFrame:
    """``(user_id, n_listed, n_mutual)`` per user: distinct listed friends, and how many list them back.

    Each listed edge is keyed by its unordered pair, so a pair is mutual when both directions
    occur under one key (a user listing themself counts as mutual). Grouping by pair needs no
    self-join, and no key holds more than two rows however long one user's list is.
    """
    edges = reviewers.select("user_id", F.explode(F.array_distinct("friends")).alias("friend_id")).where(
        F.col("friend_id").isNotNull()
    )
    u, f = F.col("user_id"), F.col("friend_id")
    mutual = (
        edges.groupBy(F.least(u, f).alias("a"), F.greatest(u, f).alias("b"))
        .agg(F.count(F.lit(1)).alias("k"))
        .where((F.col("k") == 2) | (F.col("a") == F.col("b")))
        .select(F.explode(F.array_distinct(F.array("a", "b"))).alias("user_id"))
        .groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("n_mutual"))
    )
    listed = edges.groupBy("user_id").agg(F.count(F.lit(1)).alias("n_listed"))
    return (
        reviewers.select("user_id")
        .join(listed, "user_id", "left")
        .join(mutual, "user_id", "left")
        .select(
            "user_id",
            F.coalesce("n_listed", F.lit(0)).cast("bigint").alias("n_listed"),
            F.coalesce("n_mutual", F.lit(0)).cast("bigint").alias("n_mutual"),
        )
    )


# A friend listed by more users than this is worked on in blocks of about so many.
BLOCK_USERS = 1000


def listed_friends(reviewers: DataFrame) -> DataFrame:
    """``(user_id, friend_id)``: the distinct ids that a user lists, without the own one and nulls."""
    listed = reviewers.select("user_id", F.explode(F.array_distinct("friends")).alias("friend_id"))
    return listed.where("friend_id != user_id")


def friend_suggestions(reviewers: DataFrame, k: int = 10, block_users: int = BLOCK_USERS) -> DataFrame:
    """``(user_id, rank, suggested_id, mutual)``: the users that most of a user's listed friends list.

    Users on the own list and ids without a row are left out; ties go to the smaller id. The users who list a
    popular friend are dealt out over blocks, each of which meets that friend's list under a key of its own.
    """
    listed = listed_friends(reviewers)
    popular = listed.groupBy("friend_id").agg(F.ceil(F.count(F.lit(1)) / block_users).cast("int").alias("blocks"))
    near = listed.join(popular, "friend_id").select(
        "user_id", "friend_id", F.pmod(F.xxhash64("user_id"), F.col("blocks")).cast("int").alias("block")
    )
    known = listed.join(reviewers.select(F.col("user_id").alias("friend_id")), "friend_id", "left_semi")
    known = known.select(F.col("user_id").alias("friend_id"), F.col("friend_id").alias("suggested_id"))
    far = known.join(popular, "friend_id").select(
        "friend_id", "suggested_id", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block")
    )
    met = near.join(far, ["friend_id", "block"]).where("suggested_id != user_id")
    counts = met.groupBy("user_id", "suggested_id").agg(F.count(F.lit(1)).alias("mutual"))
    new = counts.join(listed.toDF("user_id", "suggested_id"), ["user_id", "suggested_id"], "left_anti")
    order = Window.partitionBy("user_id").orderBy(F.col("mutual").desc(), F.col("suggested_id").asc())
    return new.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("user_id", "rank", "suggested_id", "mutual")


def friend_led_reviews(reviews: DataFrame, reviewers: DataFrame) -> DataFrame:
    """``(business_id, n_reviews, n_led, stars_led, stars_other)``: reviews after one by a listed friend, and the others."""
    rows = distinct_reviews(reviews, "user_id", "business_id", "date", "stars")
    first = rows.groupBy("user_id", "business_id").agg(F.min("date").alias("first"))
    asked = first.select("user_id", "business_id").join(listed_friends(reviewers), "user_id")
    led = asked.join(first.toDF("friend_id", "business_id", "friend_first"), ["friend_id", "business_id"])
    led = led.groupBy("user_id", "business_id").agg(F.min("friend_first").alias("friend_first"))
    is_led = F.coalesce(F.col("date") > F.col("friend_first"), F.lit(False))
    return rows.join(led, ["user_id", "business_id"], "left").withColumn("led", is_led).groupBy("business_id").agg(
        F.count(F.lit(1)).alias("n_reviews"), F.count_if("led").alias("n_led"),
        F.avg(F.when(F.col("led"), F.col("stars"))).alias("stars_led"), F.avg(F.when(~F.col("led"), F.col("stars"))).alias("stars_other"),
    )
