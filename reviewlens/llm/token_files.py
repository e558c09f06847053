"""Token files: a corpus encoded to ids, in key order, in compressed and checksummed blocks.

A token file is a Parquet folder with one row per block. Every block holds the whole id sequences
of consecutive documents, coded by the context-mixing range coder; its row also has the
documents' keys and lengths, the block's place and the checksum of its ids. Parquet gives atomic
commits when tasks are repeated, and readers that want only the layout skip the payload.

Defined results: null texts count as empty and hold just the end id; repeated keys and repeated
rows keep a sequence each, null keys come first; an empty table gives a file without blocks, and
columns beside the key and the text are ignored.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reviewlens.llm.encoding import with_end, worker_encoder
from reviewlens.llm.range_coder import decode_block, encode_block
from reviewlens.llm.words import runs
from reviewlens.session import shuffle_partitions

# A block closes with the document that brings it to this many ids.
BLOCK_TOKENS = 1 << 20

_BLOCKS = (
    "part int, block int, first_token bigint, n_tokens bigint, ids_crc32 bigint, vocabulary int, "
    "keys array<bigint>, lengths array<bigint>, payload binary"
)


def write_token_file(
    documents: DataFrame,
    path: str,
    tokenizer_file: str,
    end_id: int,
    vocabulary: int,
    key: str = "doc_id",
    text: str = "text",
    block_tokens: int = BLOCK_TOKENS,
) -> None:
    """Encode every whole text, append ``end_id``, and write the ids to ``path`` in key order.

    One range partitioning on the key moves the texts; encoding and coding follow in its tasks.
    Equal keys are ordered by a hash of their texts. ``vocabulary`` is larger than every id.
    """

    def encode(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = worker_encoder(tokenizer_file)
        part = TaskContext.get().partitionId()
        block = first = 0
        keys, lengths, ids = [], [], []

        def close() -> pd.DataFrame:
            whole, sizes = np.concatenate(ids), np.concatenate(lengths)
            payload, check = encode_block(whole, vocabulary)
            names = [None if pd.isna(k) else int(k) for k in keys]
            row = (part, block, first, len(whole), check, vocabulary, names, sizes, payload)
            return pd.DataFrame([row])

        held = 0
        for frame in frames:
            texts = frame["text"].tolist()
            for start, end in runs(texts):
                new, sizes = with_end(*encoder.encode(texts[start:end]), end_id)
                done = at = 0
                stops = np.cumsum(sizes)
                while done < len(sizes):
                    stop = min(len(sizes), int(np.searchsorted(stops, at + block_tokens - held)) + 1)
                    keys += frame["key"].iloc[start + done : start + stop].tolist()
                    lengths.append(sizes[done:stop])
                    ids.append(new[at : stops[stop - 1]])
                    held += int(stops[stop - 1]) - at
                    at, done = int(stops[stop - 1]), stop
                    if held >= block_tokens:
                        yield close()
                        block, first, held = block + 1, first + held, 0
                        keys, lengths, ids = [], [], []
        if held:
            yield close()

    rows = documents.select(F.col(key).cast("bigint").alias("key"), F.col(text).alias("text"))
    # Partition bounds come from a sample on the driver, which should hold no texts.
    order = ["key", F.xxhash64("text"), "text"]
    ordered = rows.repartitionByRange(shuffle_partitions(documents.sparkSession), *order[:2])
    ordered.sortWithinPartitions(*order).mapInPandas(encode, _BLOCKS).write.parquet(path)


def read_token_file(spark: SparkSession, path: str) -> DataFrame:
    """Decode a token file to one row per document: key, start, and its ids as an array.

    ``start`` is the number of ids before the document in the whole file.
    """
    return _decode(spark, path, "ids array<int>", lambda ids: ids)


def token_file_digest(spark: SparkSession, path: str) -> DataFrame:
    """Decode a token file to (key, start, n_tokens, ids_crc32), one row per document.

    The checksum is the unsigned crc32 of the ids as little-endian 32-bit integers.
    """
    return _decode(spark, path, "ids_crc32 bigint", lambda ids: zlib.crc32(ids.astype("<u4").tobytes()))


def _decode(spark: SparkSession, path: str, result: str, make) -> DataFrame:
    def decode(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for row in frame.itertuples(index=False):
                ids = decode_block(row.payload, row.n_tokens, row.ids_crc32, row.vocabulary)
                sizes = np.asarray(row.lengths, np.int64)
                ends = np.cumsum(sizes)
                yield pd.DataFrame(
                    {
                        "key": pd.array([None if pd.isna(k) else int(k) for k in row.keys], "Int64"),
                        "start": row.first_token + ends - sizes,
                        "n_tokens": sizes,
                        "part": row.part,
                        "result": [make(ids[e - n : e]) for e, n in zip(ends, sizes, strict=True)],
                    }
                )

    name, kind = result.split(" ")
    blocks = spark.read.schema(_BLOCKS).parquet(path)
    # Blocks know their place in their part; parts get theirs from one row for each part.
    parts = blocks.groupBy("part").agg(F.sum("n_tokens").alias("_n"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.select("part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    decoded = blocks.select("part", "first_token", "n_tokens", "ids_crc32", "vocabulary", "keys", "lengths", "payload")
    decoded = decoded.mapInPandas(decode, f"key bigint, start bigint, n_tokens bigint, part int, result {kind}")
    return decoded.join(F.broadcast(offsets), "part").select(
        "key", (F.col("start") + F.col("_before")).alias("start"), "n_tokens", F.col("result").alias(name)
    )
