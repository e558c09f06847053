"""Dense, repeatable integer indices and the seeded train/validation split.

``dense_index`` numbers rows 0..n-1 in a total order without funnelling them through one task
(a plain ``row_number()`` over an unpartitioned window would): rows are range-partitioned on the
order, sorted within partitions and checkpointed, so partition contents and order are fixed;
the per-partition row counts (one row per partition) give each partition its starting offset,
and a row's index is that offset plus its position in the partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewlens.functions.hashing import hash_split
from reviewlens.session import checkpoint_root, shuffle_partitions

# monotonically_increasing_id() keeps the row's position in its partition in the low 33 bits.
_POSITION_BITS = 33


def dense_index(
    df: DataFrame, order: Sequence[Column], name: str = "idx", num_partitions: int | None = None
) -> DataFrame:
    """Add ``name`` = 0-based position of each row in ``order`` (which must be a total order)."""
    spark = df.sparkSession
    checkpoint_root(spark)
    parts = num_partitions or shuffle_partitions(spark)
    fixed = df.repartitionByRange(parts, *order).sortWithinPartitions(*order).checkpoint(eager=True)
    located = fixed.select(
        "*",
        F.spark_partition_id().alias("_pid"),
        F.monotonically_increasing_id().alias("_mid"),
    )
    sizes = located.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    position = F.col("_mid") - F.shiftleft(F.col("_pid").cast("bigint"), _POSITION_BITS)
    return located.join(F.broadcast(offsets), "_pid").select(
        *[F.col(c) for c in df.columns], (F.col("_off") + position).alias(name)
    )


def id_index(ids: DataFrame, group: str = "kind", key: str = "id", name: str = "idx") -> DataFrame:
    """0-based index of each ``key`` within its ``group``, in ascending key order.

    Depends only on the set of ids, so reruns and repartitioning give the same assignment.
    """
    ranked = dense_index(ids.select(group, key), [F.col(group).asc(), F.col(key).asc()], "_g")
    first = ranked.groupBy(group).agg(F.min("_g").alias("_first"))
    return ranked.join(F.broadcast(first), group).select(
        group, key, (F.col("_g") - F.col("_first")).cast("int").alias(name)
    )


def train_val_split(df: DataFrame, key: str = "review_id", seed: int = 123, train_fraction: float = 0.8) -> DataFrame:
    """Add ``split`` ('train' / 'val') from a seeded hash of ``key``."""
    return df.withColumn("split", hash_split(key, seed, train_fraction))
