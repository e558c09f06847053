"""Readers for the stored tables and the de-duplicated view of reviews."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reviewlens.sources.schemas import SCHEMAS


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``{folder}/{name}.parquet`` with the table's declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{folder}/{name}.parquet")


def distinct_reviews(reviews: DataFrame, *cols: str | Column) -> DataFrame:
    """One row per review_id carrying only ``cols``.

    The delivered table repeats some rows verbatim and never gives one review_id two different
    rows, so distinct rows of (review_id, cols) are one per review. Rows are hash-partitioned
    on review_id (ids are unique, so no partition is hot) and ``distinct`` then runs as a hash
    aggregation inside each partition; the result stays partitioned by review_id, so later
    steps keyed by review_id need no further shuffle. (Keeping the first row per key instead
    would need a sort-based aggregation over the string columns.) Deriving the needed columns
    *before* de-duplicating keeps wide columns such as the text out of the shuffle whenever a
    query only needs something computed from them.
    """
    exprs = [F.col("review_id")] + [F.col(c) if isinstance(c, str) else c for c in cols]
    return reviews.select(*exprs).repartition("review_id").distinct()


def flatten_votes(reviews: DataFrame) -> DataFrame:
    """Reviews with ``votes`` split into votes_useful, votes_funny and votes_cool."""
    return reviews.select(
        "review_id",
        "user_id",
        "business_id",
        "stars",
        "date",
        "text",
        F.col("votes.useful").alias("votes_useful"),
        F.col("votes.funny").alias("votes_funny"),
        F.col("votes.cool").alias("votes_cool"),
        "type",
    )


def read_json_lines(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read JSON Lines files (one object per line) with a declared schema.

    A malformed line fails the read instead of turning into a row of nulls; use
    ``reviewlens.sources.review_lines`` to set bad lines aside instead.
    """
    return spark.read.schema(schema).option("mode", "FAILFAST").json(path)
