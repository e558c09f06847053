"""Where the library keeps checkpoints and the tables that queries write.

Everything lands under the folder the session names in ``spark.checkpoint.dir``, which on a
cluster must be shared storage that every executor can reach. Only a local-mode session without
that setting gets a private temporary folder.
"""

from __future__ import annotations

import sys
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import cloudpickle

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, configuring it from ``spark.checkpoint.dir``."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None) or spark.conf.get(
        "spark.checkpoint.dir", None
    )
    if configured:
        sc.setCheckpointDir(configured)
    elif sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="reviewlens-checkpoints-"))
    else:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
        )
    return sc.getCheckpointDir()


def table_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for a table written by this run, under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/reviewlens-tables/{name}/{uuid.uuid4().hex}"


def stored(table: DataFrame, name: str) -> DataFrame:
    """The table as written to a folder of its own and read back, which ends its lineage.

    Takes a fraction of a checkpoint's room, since columns are compressed.
    """
    path = table_dir(table.sparkSession, name)
    table.write.parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def shuffles_released(spark: SparkSession) -> Iterator[None]:
    """Remove each query's shuffle files as it ends, for loops that store every step's result.

    Otherwise they fill the executors' disks until the driver happens to collect its garbage.
    """
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "true")
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def ship_by_value(module_name: str) -> None:
    """Pickle a module's functions by value when Spark sends them to Python workers.

    Tasks that run Python code from this library then need only numpy and pandas on the
    executors, not the library itself.
    """
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
