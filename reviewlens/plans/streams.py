"""Streaming queries run to completion over the stored tables.

Each call streams the table (and any later delivery files named like it, e.g.
``reviews-2019-01.parquet`` beside ``reviews.parquet``) with an available-now trigger into a fresh folder under the
session's checkpoint folder and returns the resulting table. Rerunning the same job with the
same checkpoint resumes instead of starting over.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reviewlens.plans import ingest as ingest_sql
from reviewlens.session import table_dir
from reviewlens.sources import review_lines
from reviewlens.streaming import aggregates, ingest


def stream_ingest_review_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw review-line feed continuously; valid rows form the review table."""
    base = table_dir(spark, "stream_ingest_review_lines")
    own = review_lines.accepting_repeated_names(spark)
    q = ingest.start_review_line_ingest(own, f"{data_dir}/review_lines*.parquet", f"{base}/sink", f"{base}/checkpoint")
    q.awaitTermination()
    return review_lines.ingested_reviews(spark, f"{base}/sink")


def stream_reviews_per_business(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running count of distinct reviews per business, maintained as reviews stream in."""
    base = table_dir(spark, "stream_reviews_per_business")
    q = aggregates.start_reviews_per_business(
        spark, f"{data_dir}/reviews*.parquet", f"{base}/table", f"{base}/checkpoint"
    )
    q.awaitTermination()
    return aggregates.current_values(spark, f"{base}/table", ["business_id"])


def stream_monthly_review_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews, rated reviews and mean stars per calendar month, maintained as reviews stream in."""
    base = table_dir(spark, "stream_monthly_review_volume")
    q = aggregates.start_monthly_review_volume(
        spark, f"{data_dir}/reviews*.parquet", f"{base}/table", f"{base}/checkpoint"
    )
    q.awaitTermination()
    return aggregates.current_values(spark, f"{base}/table", ["month"])


def stream_review_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bursts of reviews on consecutive days, kept right as reviews stream in late or repeated."""
    base = table_dir(spark, "stream_review_bursts")
    q = aggregates.start_daily_reviews(spark, f"{data_dir}/reviews*.parquet", f"{base}/table", f"{base}/checkpoint")
    q.awaitTermination()
    return aggregates.review_bursts(spark, f"{base}/table")


# Reference SQL: after all input has streamed through, each result equals a batch query.
STREAM_INGEST_REVIEW_LINES_SQL = ingest_sql.INGEST_REVIEW_LINES_SQL
STREAM_REVIEWS_PER_BUSINESS_SQL = (
    "SELECT business_id, count(DISTINCT review_id) AS n FROM reviews GROUP BY business_id"
)
STREAM_MONTHLY_REVIEW_VOLUME_SQL = """
SELECT CAST(date_trunc('month', date) AS DATE) AS month, count(*) AS n_reviews, count(stars) AS n_rated,
       avg(stars) AS mean_stars
FROM (SELECT DISTINCT review_id, date, stars FROM reviews) GROUP BY 1
"""
STREAM_REVIEW_BURSTS_SQL = """
WITH r AS (SELECT DISTINCT review_id, business_id, date, stars FROM reviews),
d AS (SELECT business_id, date, count(*) AS n, count(stars) AS n_stars, sum(stars) AS total FROM r GROUP BY business_id, date),
i AS (SELECT *, date - CAST(row_number() OVER (PARTITION BY business_id ORDER BY date) AS INTEGER) AS run FROM d)
SELECT business_id, min(date) AS first_date, max(date) AS last_date, CAST(sum(n) AS BIGINT) AS n_reviews,
       sum(total) / nullif(sum(n_stars), 0) AS mean_stars
FROM i GROUP BY business_id, run HAVING sum(n) >= 3
"""
