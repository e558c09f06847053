"""The corpus operators applied to the stored tables, each over the whole table.

Every job is a function of the session and the folder that holds the tables. Jobs that need a
tokenizer take the folder of its vocabulary file, by default the one that TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.llm.benchmark_overlap import find_overlap
from reviewlens.llm.html_text import extract_text
from reviewlens.llm.licenses import find_licenses
from reviewlens.llm.markov_model import score_texts
from reviewlens.llm.near_duplicates import find_near_duplicates
from reviewlens.llm.packing import pack_documents
from reviewlens.llm.personal_data import BASE_KINDS, find_spans
from reviewlens.llm.quality import assess
from reviewlens.llm.token_alignment import align_tokenizers
from reviewlens.llm.token_files import token_file_digest, write_token_file
from reviewlens.llm.vector_duplicates import find_near_vectors
from reviewlens.session import table_dir

VOCABULARY_FILE = "byte_bpe_50k.json"
VOCABULARY_SIZE = 50257
OTHER_VOCABULARY_FILE = "piece_bpe_32k.model"


def _vocabulary(folder: str | None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def encode_documents(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None, path: str | None = None
) -> DataFrame:
    """Write all documents as a token file, id 2 closing each, and list what the file holds."""
    path = path or table_dir(spark, "token_file")
    write_token_file(_table(spark, data_dir, "documents"), path, _vocabulary(tokenizer_dir), 2, VOCABULARY_SIZE)
    return token_file_digest(spark, path).withColumnRenamed("key", "doc_id")


def pack_sequences(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack all documents, id 0 closing each, into sequences of at most 1024 ids."""
    return pack_documents(_table(spark, data_dir, "documents"), _vocabulary(tokenizer_dir), 0, with_ids=False)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class of near copies that each document belongs to."""
    return find_near_duplicates(_table(spark, data_dir, "documents"))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document holds personal data, with counts and a digest of the basic kinds."""

    def of(kinds: tuple[str, ...]) -> Column:
        return F.filter("_all", lambda s: F.substring_index(s, ":", 1).isin(*kinds))

    found = _table(spark, data_dir, "documents").select("doc_id", find_spans("text").alias("spans"))
    counts = [F.size(of((kind,))).cast("bigint").alias(f"n_{kind}") for kind in BASE_KINDS]
    digest = F.sha2(F.array_join(of(BASE_KINDS), ","), 256).alias("base_sha256")
    return found.withColumn("_all", F.split("spans", ",")).select("doc_id", *counts, digest, "spans")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The visible text of every web page."""
    return extract_text(_table(spark, data_dir, "pages")).drop("html")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures of each document, and whether it is worth keeping."""
    judged = assess(_table(spark, data_dir, "documents").select("doc_id", "text"))
    measures = [f"_m.{m}" for m in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")]
    return judged.select("doc_id", *measures, "base_failed", "kept", "quality")


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language-model scores of all documents; about a tenth, by key, is held out of training."""
    documents = _table(spark, data_dir, "documents")
    return score_texts(documents.withColumn("held_out", F.crc32(F.col("doc_id").cast("string")) % 10 == 0))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document is found in benchmark items."""
    judged = find_overlap(_table(spark, data_dir, "documents").select("doc_id", "text"), _table(spark, data_dir, "benchmark"))
    return judged.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated",
    )


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every license notice in the documents."""
    return find_licenses(_table(spark, data_dir, "documents"))


def vector_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near copies of every embedding vector among those of its label."""
    return find_near_vectors(_table(spark, data_dir, "embeddings"))


def token_alignment(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How the tokens of two vocabularies correspond in each document."""
    other = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], OTHER_VOCABULARY_FILE)
    aligned = align_tokenizers(_table(spark, data_dir, "documents"), _vocabulary(tokenizer_dir), other, digest=True)
    return aligned.withColumnRenamed("groups", "groups_sha256")
