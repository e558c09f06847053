"""Per-review profiles, the de-duplicated review table and delivery merges."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.functions.text import (
    NON_ALNUM_PATTERN,
    text_length,
    tokens_lower,
    tokens_space,
    tokens_whitespace,
    word_count,
)
from reviewlens.sources.review_lines import REVIEW_COLUMNS
from reviewlens.sources.tables import distinct_reviews, flatten_votes


def review_metrics(reviews: DataFrame) -> DataFrame:
    """``(review_id, useful, funny, cool, stars, length)`` per distinct review."""
    return distinct_reviews(
        reviews,
        F.col("votes.useful").alias("useful"),
        F.col("votes.funny").alias("funny"),
        F.col("votes.cool").alias("cool"),
        "stars",
        text_length("text").alias("length"),
    )


def review_text_features(reviews: DataFrame) -> DataFrame:
    """``(review_id, length, words, tokens)``: code points, space-separated words, white-space tokens."""
    return distinct_reviews(
        reviews,
        text_length("text").alias("length"),
        word_count("text").alias("words"),
        F.when(F.col("text").isNotNull(), F.size(tokens_whitespace("text"))).alias("tokens"),
    )


def review_tokens(reviews: DataFrame) -> DataFrame:
    """The four tokenisations of each distinct review's text.

    The lower-cased tokens are computed once and cleaned into the alphanumeric tokens.
    """
    lowered = distinct_reviews(reviews, "text").select("review_id", "text", tokens_lower("text").alias("tokens_lower"))
    return lowered.select(
        "review_id",
        tokens_space("text").alias("tokens_space"),
        tokens_whitespace("text").alias("tokens_whitespace"),
        "tokens_lower",
        F.transform("tokens_lower", lambda w: F.regexp_replace(w, NON_ALNUM_PATTERN, "")).alias("tokens_alnum"),
    )


def dedup_reviews(reviews: DataFrame) -> DataFrame:
    """One row per review_id with all columns and the vote struct flattened.

    Rows sharing a review_id are copies, so distinct rows are one per review (hash-based, with
    copies dropped inside each task before the shuffle).
    """
    return flatten_votes(reviews).distinct()


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet at a new ``path`` and return the table as read back.

    An existing path is an error: the writer never replaces data it did not create.
    """
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def merge_delivery(stored: DataFrame, delivered: DataFrame) -> DataFrame:
    """Upsert delivered review rows into a stored review table, one row per review_id.

    ``stored`` has the flattened review columns and optionally ``source``; ``delivered`` has
    ``line_id`` plus the review columns. For each delivered review_id the row with the largest
    line_id wins (all columns, nulls included) and is marked 'delivered'; stored ids that were
    not delivered keep their row and source ('stored' when the table has none). Merging the
    same delivery into the result again gives the same table.

    The latest delivered row per id is a ``max_by`` aggregation (partial aggregation, no
    window); the stored side is filtered with an anti join on review_id.
    """
    cols = list(REVIEW_COLUMNS)
    latest = (
        delivered.groupBy("review_id")
        .agg(F.max_by(F.struct(*[c for c in cols if c != "review_id"]), F.col("line_id")).alias("r"))
        .select("review_id", *[F.col(f"r.{c}").alias(c) for c in cols if c != "review_id"])
        .withColumn("source", F.lit("delivered"))
    )
    if "source" not in stored.columns:
        stored = stored.withColumn("source", F.lit("stored"))
    kept = stored.select(*cols, "source").join(latest.select("review_id"), "review_id", "left_anti")
    return kept.unionByName(latest.select(*cols, "source"))


def _city_key(city: Column) -> Column:
    """A folder name for any city: names may be empty, null, long, or differ in case alone."""
    return F.when(city.isNull(), "none").otherwise(F.concat(F.lit("c"), F.md5(city)))


def store_by_city(reviews: DataFrame, businesses: DataFrame, path: str) -> DataFrame:
    """Store de-duplicated reviews in folders by the city of their business, and return the table.

    Reviews that the table already has are not stored again, so the same input can be stored twice. Folders
    of large cities are written by several tasks.
    """
    spark = reviews.sparkSession
    rows = dedup_reviews(reviews).join(businesses.select("business_id", "city"), "business_id", "left")
    rows = rows.select("city", *REVIEW_COLUMNS, _city_key(F.col("city")).alias("city_key"))
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    if folder.getFileSystem(spark._jsc.hadoopConfiguration()).exists(folder):
        rows = rows.join(spark.read.schema(rows.schema).parquet(path).select("review_id"), "review_id", "left_anti").select(*rows.columns)
    rows.hint("rebalance", "city_key").write.mode("append").partitionBy("city_key").parquet(path)
    return spark.read.schema(rows.schema).parquet(path).drop("city_key")


def reviews_of_city(spark: SparkSession, path: str, city: str | None) -> DataFrame:
    """One city's reviews from a table written by ``store_by_city``; no other folder is read."""
    name = F.lit(city).cast("string")
    return spark.read.parquet(path).where((F.col("city_key") == _city_key(name)) & F.col("city").eqNullSafe(name)).drop("city_key")
