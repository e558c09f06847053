"""From raw documents to packed training sequences.

Each stage takes the documents that the one before it kept and returns those it keeps, with the same
columns; the last returns the packed sequences. ``run`` writes every stage's result to the shared
folder and reads it back, so a lost executor never costs more than the stage at work.

All stages take documents with further columns of any name, and return an empty table for one. Texts may
be null or empty: the first stage drops them, the others keep them, and the last packs just their end id.
Repeated rows are copies, of which the second stage keeps one.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.llm.benchmark_overlap import find_overlap
from reviewlens.llm.jobs import VOCABULARY_FILE
from reviewlens.llm.near_duplicates import find_near_duplicates
from reviewlens.llm.packing import pack_documents
from reviewlens.llm.personal_data import redact
from reviewlens.llm.quality import assess
from reviewlens.session import stored, table_dir


def _row() -> Column:
    """The whole row as one column, so that none of its columns can clash with a stage's own."""
    return F.struct("*").alias("_row")


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    return assess(docs.select(_row(), "text")).where("kept").select("_row.*")


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each class of near copies."""
    # Stored, since numbers would change if the documents were read in other portions.
    numbered = stored(docs.select(_row(), F.monotonically_increasing_id().alias("_number")), "numbered_documents")
    texts = numbered.select("_number", "_row.text")
    first = find_near_duplicates(texts, key="_number").where("first_of_component").select("_number")
    return numbered.join(first, "_number", "left_semi").select("_row.*")


def drop_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    judged = find_overlap(docs.select(_row(), "doc_id", "text"), benchmark)
    return judged.where("not contaminated").select("_row.*")


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by its kind; a length column ``n_chars`` follows the text."""
    hidden = redact(docs)
    if "n_chars" not in docs.columns:
        return hidden
    return hidden.withColumn("n_chars", F.coalesce(F.length("text").cast(docs.schema["n_chars"].dataType), "n_chars"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents' token ids into sequences of at most 1024."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE), end_id=0)


STAGES = [
    ("quality", keep_good),
    ("near_duplicates", drop_copies),
    ("benchmark_overlap", drop_benchmark),
    ("personal_data", hide_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the stored documents."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        path = table_dir(spark, f"pipeline_{name}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
