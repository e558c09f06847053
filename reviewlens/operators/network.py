"""Standing of users in the network of listed friends."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.operators.indexing import dense_index
from reviewlens.session import shuffles_released, stored

FOLLOWED = 0.85  # share of a user's standing that goes to the users listed
PRECISION = 0.004


def network_rank(reviewers: DataFrame, followed: float = FOLLOWED, precision: float = PRECISION) -> DataFrame:
    """``(user_id, listed_by, score)``: users rank high if users of high rank list them.

    Everybody has an equal base and passes ``followed`` of the own score on to the users listed, in equal
    parts, or to all users alike if none is listed; scores sum to 1. What goes to all alike only raises the
    base, so scores are proportional to the sum of what a base of 1 passes on over one step, two steps, and so on.

    A step's gains are between ``low`` and ``high`` times those of the step before, for every user. As gains only
    ever add up, the same holds for all later steps: their sum lies between two geometric series. The middle
    is taken once the series are so close that no user's sum is off by more than ``precision``.

    Every step moves all edges, so users go by numbers in them.
    """
    with shuffles_released(reviewers.sparkSession):
        known = reviewers.select("user_id").where("user_id is not null").distinct()
        ids = stored(dense_index(known, [F.col("user_id").asc()], "user"), "user_numbers")
        users = reviewers.select("user_id").join(ids, "user_id", "left").select("user")
        listed = reviewers.select("user_id", F.explode(F.array_distinct("friends")).alias("friend_id")).where("friend_id != user_id")
        edges = listed.join(ids, "user_id").join(ids.toDF("friend_id", "friend"), "friend_id").select("user", "friend")
        edges = stored(edges, "friend_edges")
        out = edges.groupBy("user").agg(F.count(F.lit(1)).alias("lists"))
        by = edges.groupBy(F.col("friend").alias("user")).agg(F.count(F.lit(1)).alias("listed_by"))
        nodes = users.join(out, "user", "left").join(by, "user", "left")
        sums = stored(nodes.select("user", "lists", F.coalesce("listed_by", F.lit(0)).alias("listed_by"), F.lit(1.0).alias("total"), F.lit(1.0).alias("gain")), "network_sums")
        later = 0.0
        while True:
            passed = edges.join(sums.where("gain > 0").select("user", (followed * F.col("gain") / F.col("lists")).alias("part")), "user")
            passed = passed.groupBy(F.col("friend").alias("user")).agg(F.sum("part").alias("new"))
            new = F.coalesce("new", F.lit(0.0))
            step = sums.join(passed, "user", "left").select(
                "user", "lists", "listed_by", (F.col("total") + new).alias("total"), new.alias("gain"), F.col("gain").alias("before")
            )
            step = stored(step, "network_sums")
            ratio = F.when(F.col("before") > 0, F.col("gain") / F.col("before")).when(F.col("gain") > 0, 1.0)
            found = step.agg(F.min(ratio).alias("low"), F.max(ratio).alias("high"), F.max(F.col("gain") / F.col("total")).alias("part"), F.max("gain").alias("gain")).first()
            sums = step.drop("before")
            if not found["gain"]:
                break
            if found["high"] < 1:
                low, high = (r / (1 - r) for r in (found["low"], found["high"]))
                if (high - low) / 2 * found["part"] <= precision:
                    later = (high + low) / 2
                    break
            if found["gain"] <= precision:
                break  # all later gains together are at most this share of every total
        sums = sums.withColumn("total", F.col("total") + later * F.col("gain"))
        whole = sums.agg(F.sum("total")).first()[0]
    return sums.join(ids, "user", "left").select("user_id", "listed_by", (F.col("total") / F.lit(whole)).alias("score"))
