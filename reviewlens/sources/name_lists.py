"""First-name lists: raw lines in, ``(cohort, line_no, name)`` rows out."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Leading or trailing white space, with the same white-space class as the tokenizers.
_EDGE_SPACE = r"^[\x09-\x0d\x1c-\x1f\x{85}\p{Z}]+|[\x09-\x0d\x1c-\x1f\x{85}\p{Z}]+$"

HEADER_LINES = 6


def load_name_lists(name_lists: DataFrame, skip: int = HEADER_LINES) -> DataFrame:
    """Drop each list's first ``skip`` lines by position and trim the rest.

    Repeated names and lines that trim to "" stay as rows; one row per (cohort, line_no)
    (rows sharing both are copies, so distinct rows are enough).
    """
    return (
        name_lists.where(F.col("line_no") > skip)
        .select("cohort", "line_no", F.regexp_replace("line", _EDGE_SPACE, "").alias("name"))
        .distinct()
    )


def read_name_list_text(spark: SparkSession, path: str, cohort: str) -> DataFrame:
    """Read one raw name-list text file as ``(cohort, line_no, line)`` rows.

    A name list is one small file, read whole by one task so line numbers are exact.
    """
    raw = spark.read.text(path, wholetext=True)
    body = F.regexp_replace("value", r"\n$", "")
    return raw.select(F.posexplode(F.split(body, "\n", -1)).alias("pos", "line")).select(
        F.lit(cohort).alias("cohort"), (F.col("pos") + 1).cast("bigint").alias("line_no"), "line"
    )
