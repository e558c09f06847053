"""Raw review deliveries: validation, typed ingestion, and merging into the stored reviews."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reviewlens.operators import reviews as review_ops
from reviewlens.plans.exploration import WS_CLASS_SQL
from reviewlens.session import table_dir
from reviewlens.sources import review_lines
from reviewlens.sources.tables import read_table


def _ingest(spark: SparkSession, data_dir: str, path: str | None) -> str:
    """Store the delivery under ``path``, by default a new folder, and return the path."""
    path = path or table_dir(spark, "review_delivery")
    lines = read_table(review_lines.accepting_repeated_names(spark), data_dir, "review_lines")
    review_lines.write_review_lines(lines, path)
    return path


def ingest_review_lines(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Typed review rows of every valid raw line (written as a table, invalid lines quarantined)."""
    return review_lines.ingested_reviews(spark, _ingest(spark, data_dir, path))


def validate_review_lines(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Every non-blank raw line that cannot be loaded, with the first reason (the quarantine table)."""
    return review_lines.quarantined_lines(spark, _ingest(spark, data_dir, path))


def merge_review_delivery(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Upsert the valid delivered reviews into the de-duplicated stored reviews; write and return it."""
    delivered = ingest_review_lines(spark, data_dir)
    stored = review_ops.dedup_reviews(read_table(spark, data_dir, "reviews"))
    merged = review_ops.merge_delivery(stored, delivered)
    return review_ops.write_table(merged, path or table_dir(spark, "merged_reviews"))


_T = "json_type(j, '$.{}')"
_CLASSIFIED_SQL = rf"""
WITH l AS (SELECT line_id, line, CASE WHEN coalesce(json_valid(line), false) THEN line END AS v
           FROM review_lines WHERE NOT regexp_full_match(line, '[{WS_CLASS_SQL}]*')),
o AS (SELECT line_id, line, CASE WHEN json_type(v) = 'OBJECT' THEN v END AS j FROM l),
c AS (
  SELECT line_id, line, j,
    CASE
      WHEN j IS NULL THEN 'malformed'
      WHEN coalesce({_T.format('review_id')}, '') <> 'VARCHAR' OR coalesce({_T.format('user_id')}, '') <> 'VARCHAR'
           OR coalesce({_T.format('business_id')}, '') <> 'VARCHAR' THEN 'missing_key'
      WHEN NOT (coalesce({_T.format('stars')}, 'NULL') IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT'))
        OR NOT (coalesce({_T.format('date')}, 'NULL') = 'NULL'
                OR ({_T.format('date')} = 'VARCHAR'
                    AND regexp_full_match(json_extract_string(j, '$.date'), '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
                    AND try_strptime(json_extract_string(j, '$.date'), '%Y-%m-%d') IS NOT NULL))
        OR NOT (coalesce({_T.format('votes')}, 'NULL') = 'NULL'
                OR ({_T.format('votes')} = 'OBJECT'
                    AND coalesce({_T.format('votes.useful')}, 'NULL') IN ('NULL', 'BIGINT', 'UBIGINT')
                    AND coalesce({_T.format('votes.funny')}, 'NULL') IN ('NULL', 'BIGINT', 'UBIGINT')
                    AND coalesce({_T.format('votes.cool')}, 'NULL') IN ('NULL', 'BIGINT', 'UBIGINT')))
        THEN 'bad_type'
    END AS reason
  FROM o)
"""
INGEST_REVIEW_LINES_SQL = _CLASSIFIED_SQL + """
SELECT line_id, json_extract_string(j, '$.review_id') AS review_id,
       json_extract_string(j, '$.user_id') AS user_id,
       json_extract_string(j, '$.business_id') AS business_id,
       CAST(json_extract_string(j, '$.stars') AS DOUBLE) AS stars,
       CAST(json_extract_string(j, '$.date') AS DATE) AS date,
       json_extract_string(j, '$.text') AS text,
       CAST(json_extract_string(j, '$.votes.useful') AS BIGINT) AS votes_useful,
       CAST(json_extract_string(j, '$.votes.funny') AS BIGINT) AS votes_funny,
       CAST(json_extract_string(j, '$.votes.cool') AS BIGINT) AS votes_cool,
       json_extract_string(j, '$.type') AS type
FROM c WHERE reason IS NULL
"""
VALIDATE_REVIEW_LINES_SQL = _CLASSIFIED_SQL + "SELECT line_id, reason, line FROM c WHERE reason IS NOT NULL"
MERGE_REVIEW_DELIVERY_SQL = f"""
WITH d AS ({INGEST_REVIEW_LINES_SQL}),
latest AS (SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY review_id ORDER BY line_id DESC) AS rn FROM d) WHERE rn = 1),
s AS (SELECT DISTINCT review_id, user_id, business_id, stars, date, text, votes.useful AS votes_useful,
             votes.funny AS votes_funny, votes.cool AS votes_cool, type FROM reviews)
SELECT review_id, user_id, business_id, stars, date, text, votes_useful, votes_funny, votes_cool, type, 'delivered' AS source
FROM latest
UNION ALL
SELECT *, 'stored' FROM s WHERE review_id NOT IN (SELECT review_id FROM latest)
"""
