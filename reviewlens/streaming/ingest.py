"""Continuous ingestion of the raw review-line feed.

One streaming query validates each micro-batch once and writes every non-blank line to a Parquet
file sink partitioned by ``status``: 'valid' rows carry the typed review columns, 'quarantine'
rows the raw line and its reason. The file sink commits each batch in its metadata log, so the
output is exactly-once across stops, restarts and retried batches; reading the sink folder
through Spark (``sources.review_lines.ingested_reviews`` and ``quarantined_lines``) only ever sees
committed batches.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from reviewlens.sources.review_lines import by_status, classify_review_lines
from reviewlens.sources.schemas import REVIEW_LINES


def start_review_line_ingest(
    spark: SparkSession,
    source: str,
    sink: str,
    checkpoint: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
    interval: str = "30 seconds",
) -> StreamingQuery:
    """Start ingesting Parquet files of ``(line_id, line)`` rows arriving under ``source``.

    With ``available_now`` the job processes what has arrived and stops; otherwise it keeps
    running and starts a micro-batch every ``interval``.
    """
    reader = spark.readStream.schema(REVIEW_LINES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    out = by_status(classify_review_lines(reader.parquet(source)))
    writer = (
        out.writeStream.format("parquet")
        .option("path", sink)
        .option("checkpointLocation", checkpoint)
        .partitionBy("status")
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()
