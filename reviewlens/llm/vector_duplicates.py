"""Near duplicates among embedding vectors, found with small-world graphs.

Vectors of equal label link if their cosine is high enough. Each label is dealt out over shards of
bounded size, every shard gets a graph (see ``vector_graph``), and every vector queries all shards of
its label. Tasks return each vector's number of links and one other vector of the set it is linked
into, so no list of pairs leaves them, however large a group of copies is.

Defined results: vectors that are null, empty or zero or hold a null or a non-finite component link with
nothing, nor do those with a null label, or of different lengths. Repeated rows and rows with equal or
null keys are vectors of their own, which link with each other; a class of null keys alone has a null
identifier. An empty table gives an empty result.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.llm.near_duplicates import components
from reviewlens.llm.vector_graph import Graph, Shard, build, links
from reviewlens.session import checkpoint_root, table_dir

MIN_COSINE = 0.93
SHARD_VALUES = 1 << 22  # components of all vectors in a shard

_SHARD = "vectors binary, rows binary, ball binary, angle binary, centres binary, levels array<binary>, width int"


def _index(part: pd.DataFrame, min_cosine: float) -> dict:
    vectors = np.stack(part["vector"].to_numpy()).astype(np.float64)
    vectors /= np.abs(vectors).max(1, keepdims=True)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    shard = build(vectors, part["row"].to_numpy(np.int64), min_cosine)
    arrays = {"vectors": shard.vectors, "rows": shard.rows, "ball": shard.ball, "angle": shard.angle, "centres": shard.centres}
    packed = {name: array.tobytes() for name, array in arrays.items()}
    return packed | {"levels": [level.tobytes() for level in shard.graph.levels], "width": shard.width}


def _shard(row: pd.Series, dimensions: int) -> Shard:
    vectors = np.frombuffer(row["vectors"]).reshape(-1, dimensions)
    centres, graph = np.frombuffer(row["centres"], np.int64), Graph(dimensions)
    graph.vectors = vectors[centres].astype(np.float32)
    graph.load(row["levels"])
    rows, ball = np.frombuffer(row["rows"], np.int64), np.frombuffer(row["ball"], np.int64)
    return Shard(vectors, rows, ball, np.frombuffer(row["angle"]), centres, graph, int(row["width"]))


def find_near_vectors(
    table: DataFrame,
    key: str = "vec_id",
    vector: str = "embedding",
    label: str = "label",
    min_cosine: float = MIN_COSINE,
    shard_values: int = SHARD_VALUES,
) -> DataFrame:
    """One row per vector: key, ``n_links``, ``component_id`` and ``kept``.

    ``n_links`` counts the other vectors that it links with, ``component_id`` is the smallest key that links
    reach, and ``kept`` is true where that is the vector's own.
    """
    spark = table.sparkSession
    checkpoint_root(spark)
    paths = [table_dir(spark, f"vector_{name}") for name in ("rows", "shards", "links")]
    rows = table.select(
        F.monotonically_increasing_id().alias("row"), F.col(key).alias("key"), F.col(label).alias("label"),
        F.col(vector).cast("array<double>").alias("vector"),
    )
    rows.write.parquet(paths[0])
    rows = spark.read.schema(rows.schema).parquet(paths[0])

    finite = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    usable = rows.where(F.col("label").isNotNull() & finite & F.exists("vector", lambda x: x != 0)).withColumn("size", F.size("vector"))
    sizes = usable.groupBy("label", "size").agg(F.ceil(F.count(F.lit(1)) * F.col("size") / shard_values).cast("int").alias("shards"))
    dealt = usable.join(sizes, ["label", "size"]).withColumn("shard", F.pmod(F.xxhash64("row"), F.col("shards")).cast("int"))

    def index(names: tuple, part: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame([{"of": part["of"].iloc[0], "size": names[1], "shards": names[2], "shard": names[3], **_index(part, min_cosine)}])

    # Labels of any type are compared by Spark; tasks only see their text.
    named = dealt.withColumn("of", F.col("label").cast("string")).select("of", "size", "shards", "shard", "row", "vector")
    schema = f"of string, size int, shards int, shard int, {_SHARD}"
    named.groupBy("of", "size", "shards", "shard").applyInPandas(index, schema).write.parquet(paths[1])
    shards = spark.read.schema(schema).parquet(paths[1])

    def compare(queries: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        query, size = queries.iloc[0], int(queries["size"].iloc[0])
        shard, vectors = _shard(asked.iloc[0], size), np.frombuffer(query["vectors"]).reshape(-1, size)
        same = query["a"] == query["b"]
        counts, root = links(shard, vectors, min_cosine, shard.ball if same else None)
        numbers = np.r_[np.frombuffer(query["rows"], np.int64), shard.rows[shard.centres]]
        counts = np.r_[counts - same, np.zeros(len(shard.centres), np.int64)]
        out = pd.DataFrame({"row": numbers, "n": counts, "root": numbers[root]})
        return out[(out["n"] > 0) | (out["row"] != out["root"])]

    every = F.explode(F.sequence(F.lit(0), F.col("shards") - 1))
    queries = shards.select("of", "size", F.col("shard").alias("a"), every.alias("b"), "rows", "vectors")
    asked = shards.select("of", "size", every.alias("a"), F.col("shard").alias("b"), *[c.split(" ")[0] for c in _SHARD.split(", ")])
    pair = ["of", "size", "a", "b"]
    found = queries.groupBy(*pair).cogroup(asked.groupBy(*pair)).applyInPandas(compare, "row bigint, n bigint, root bigint")
    found.write.parquet(paths[2])
    found = spark.read.schema("row bigint, n bigint, root bigint").parquet(paths[2])

    classes = components(found.where("row != root").select(F.col("row").alias("a"), F.col("root").alias("b"))).toDF("row", "class")
    placed = rows.select("row", "key").join(found.groupBy("row").agg(F.sum("n").alias("n")), "row", "left").join(classes, "row", "left")
    placed = placed.withColumn("class", F.coalesce("class", "row"))
    firsts = placed.groupBy("class").agg(F.min("key").alias("component_id"))
    return placed.join(firsts, "class").select(
        F.col("key").alias(key), F.coalesce("n", F.lit(0)).alias("n_links"), "component_id", F.col("key").eqNullSafe(F.col("component_id")).alias("kept")
    )
