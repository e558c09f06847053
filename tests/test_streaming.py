"""Streaming jobs give the batch result however often they are stopped and restarted."""

from __future__ import annotations

import tempfile

from pyspark.sql import Window
from pyspark.sql import functions as F
from reviewlens.sources import review_lines
from reviewlens.sources.tables import read_table
from reviewlens.streaming import ingest
from tests.oracle import normalise


def _deliver(df, order: str, chunks: int) -> list:
    """Split a table into ``chunks`` files by row order, as a feed that grows over time."""
    ranked = df.withColumn("_chunk", F.ntile(chunks).over(Window.orderBy(order)))
    return [ranked.where(F.col("_chunk") == c + 1).drop("_chunk") for c in range(chunks)]


def test_ingest_survives_restarts(spark, odd):
    lines = read_table(spark, odd, "review_lines")
    work = tempfile.mkdtemp(prefix="stream-ingest-")
    source, sink, ckpt = f"{work}/in", f"{work}/sink", f"{work}/ckpt"
    for i, part in enumerate(_deliver(lines, "line_id", 3)):
        part.write.parquet(f"{source}/part-{i}")
        # Each delivery is processed by a fresh run that resumes from the checkpoint.
        ingest.start_review_line_ingest(spark, f"{source}/*", sink, ckpt).awaitTermination()
    ingest.start_review_line_ingest(spark, f"{source}/*", sink, ckpt).awaitTermination()
    classified = review_lines.classify_review_lines(lines)
    want_valid = normalise(classified.where("reason IS NULL").select("line_id", *review_lines.REVIEW_COLUMNS).collect())
    want_bad = normalise(classified.where("reason IS NOT NULL").select("line_id", "reason", "line").collect())
    assert normalise(review_lines.ingested_reviews(spark, sink).collect()) == want_valid
    assert normalise(review_lines.quarantined_lines(spark, sink).collect()) == want_bad


def test_continuous_ingest_stopped_mid_feed(spark, odd):
    lines = read_table(spark, odd, "review_lines")
    work = tempfile.mkdtemp(prefix="stream-continuous-")
    source, sink, ckpt = f"{work}/in", f"{work}/sink", f"{work}/ckpt"
    first, second = _deliver(lines, "line_id", 2)
    first.write.parquet(f"{source}/part-0")
    q = ingest.start_review_line_ingest(spark, f"{source}/*", sink, ckpt, available_now=False, interval="1 second")
    q.processAllAvailable()
    q.stop()
    second.write.parquet(f"{source}/part-1")
    q = ingest.start_review_line_ingest(spark, f"{source}/*", sink, ckpt, available_now=False, interval="1 second")
    q.processAllAvailable()
    q.stop()
    classified = review_lines.classify_review_lines(lines)
    assert normalise(review_lines.ingested_reviews(spark, sink).collect()) == normalise(
        classified.where("reason IS NULL").select("line_id", *review_lines.REVIEW_COLUMNS).collect()
    )
    assert normalise(review_lines.quarantined_lines(spark, sink).collect()) == normalise(
        classified.where("reason IS NOT NULL").select("line_id", "reason", "line").collect()
    )
