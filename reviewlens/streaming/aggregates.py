"""Running aggregates over a stream of reviews.

Reviews are de-duplicated on review_id across all batches (a repeated row may arrive long after
its first copy, so the de-duplication state is kept without a watermark), then aggregated with
Spark's stateful streaming aggregation in update mode. No watermark is set: late rows are
counted, never dropped. State lives in the checkpoint; for large key sets use the RocksDB state
store (``spark.sql.streaming.stateStore.providerClass``).

Each micro-batch appends its updated rows, tagged with the batch id, to a Parquet table. The
current value of a key is its row from the latest batch. A batch replayed after a failure
produces the same rows for the same batch id, so the current values do not change.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reviewlens.operators.histories import bursts
from reviewlens.sources.schemas import REVIEWS


def review_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(REVIEWS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def _append_batches(table: str) -> Callable[[DataFrame, int], None]:
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode("append").parquet(table)

    return write


def start_running_aggregate(
    reviews: DataFrame,
    keys: list[Column],
    aggs: list[Column],
    table: str,
    checkpoint: str,
    available_now: bool = True,
    interval: str = "30 seconds",
) -> StreamingQuery:
    """De-duplicate ``reviews`` on review_id, aggregate by ``keys`` and keep the table up to date.

    With ``available_now`` the job processes what has arrived and stops; otherwise it keeps
    running and starts a micro-batch every ``interval``.
    """
    counts = reviews.dropDuplicates(["review_id"]).groupBy(*keys).agg(*aggs)
    writer = (
        counts.writeStream.outputMode("update")
        .foreachBatch(_append_batches(table))
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()


def current_values(spark: SparkSession, table: str, keys: list[str]) -> DataFrame:
    """The latest row of each key in a table written by ``start_running_aggregate``."""
    rows = spark.read.parquet(table)
    values = [c for c in rows.columns if c not in keys and c != "batch_id"]
    latest = F.max_by(F.struct(*values), F.col("batch_id")).alias("v")
    return rows.groupBy(*keys).agg(latest).select(*keys, *[F.col(f"v.{c}").alias(c) for c in values])


def compact(spark: SparkSession, table: str, keys: list[str], out: str) -> DataFrame:
    """Write the current value of every key as a new table at ``out`` (which must not exist).

    The running table keeps one set of updated rows per micro-batch; readers of a compacted copy
    no longer pay for that history. The copy keeps the latest batch id, so it can stand in for
    the history when the job continues writing to a fresh table.
    """
    rows = spark.read.parquet(table)
    values = [c for c in rows.columns if c not in keys]
    latest = F.max_by(F.struct(*values), F.col("batch_id")).alias("v")
    current = rows.groupBy(*keys).agg(latest).select(*keys, *[F.col(f"v.{c}").alias(c) for c in values])
    current.write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


def start_reviews_per_business(spark: SparkSession, source: str, table: str, checkpoint: str, **opts) -> StreamingQuery:
    """Running count of distinct reviews per business."""
    stream = review_stream(spark, source, opts.pop("max_files_per_trigger", None))
    return start_running_aggregate(
        stream, [F.col("business_id")], [F.count(F.lit(1)).alias("n")], table, checkpoint, **opts
    )


def start_monthly_review_volume(spark: SparkSession, source: str, table: str, checkpoint: str, **opts) -> StreamingQuery:
    """Running reviews, rated reviews and mean stars per calendar month of the review date."""
    stream = review_stream(spark, source, opts.pop("max_files_per_trigger", None))
    return start_running_aggregate(
        stream,
        [F.trunc("date", "month").alias("month")],
        [
            F.count(F.lit(1)).alias("n_reviews"),
            F.count("stars").alias("n_rated"),
            F.avg("stars").alias("mean_stars"),
        ],
        table,
        checkpoint,
        **opts,
    )


def start_daily_reviews(spark: SparkSession, source: str, table: str, checkpoint: str, **opts) -> StreamingQuery:
    """Running number of reviews, and number and sum of their stars, per business and day of the review."""
    stream = review_stream(spark, source, opts.pop("max_files_per_trigger", None))
    aggs = [F.count(F.lit(1)).alias("n"), F.count("stars").alias("n_stars"), F.sum("stars").alias("total")]
    return start_running_aggregate(stream, [F.col("business_id"), F.col("date")], aggs, table, checkpoint, **opts)


def review_bursts(spark: SparkSession, table: str, least: int = 3) -> DataFrame:
    """The bursts of reviews known so far, from a table written by ``start_daily_reviews``.

    A late review changes its day's row, and so creates, lengthens or joins bursts at the next reading.
    """
    return bursts(current_values(spark, table, ["business_id", "date"]), least)
