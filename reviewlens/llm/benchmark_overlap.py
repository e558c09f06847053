"""Benchmark passages in documents, by a prefix-filtered set join.

A benchmark item is cut into windows of ten words (an item of fewer words is one window). A
document can only contain a window if it contains the window's rarest word, so that word alone,
the necessary prefix of the window in order of rarity, is joined with the documents' words.
Where it meets, the window must fit between the ends of the document, and then its words are
compared one by one. Everything runs as DataFrame operations.

A word is a run of letters, digits and non-ASCII characters; A-Z count as lower case.

Defined results: null or empty documents have no words and are clean; null or empty items have no
windows; every row is judged for itself, also repeated rows and keys; empty tables give empty or
clean results. Other columns pass through; those named like an added column are replaced.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WINDOW_WORDS = 10
# Anchor words are broadcast up to this number, a few megabytes; more are joined by shuffling.
MAX_BROADCAST_WORDS = 100_000

_NO_WORD = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def _words(text: Column) -> Column:
    return F.array_remove(F.split(text, _NO_WORD), "")


def _lower(word: Column) -> Column:
    """Lower-case A-Z alone."""
    return F.translate(word, string.ascii_uppercase, string.ascii_lowercase)


def _windows(items: DataFrame, size: int) -> DataFrame:
    """Distinct windows of all items, and the items that hold them."""
    cut = items.withColumn("_n", F.size("_w")).where("_n > 0")
    starts = F.sequence(F.lit(1), F.greatest(F.col("_n") - size + 1, F.lit(1)))
    cut = cut.withColumn("_at", F.explode(starts))
    return cut.groupBy(F.slice("_w", F.col("_at"), F.lit(size)).alias("window")).agg(F.collect_set("_item").alias("items"))


def find_overlap(
    documents: DataFrame,
    benchmark: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    item: str = "item_id",
    item_text: str = "text",
    window_words: int = WINDOW_WORDS,
) -> DataFrame:
    """Add to every document what it shares with the benchmark.

    ``n_words``; ``n_hit``, its words that lie inside an occurrence of some window; ``items``, the
    sorted ids (as strings) of the items with an occurring window; ``contaminated``, if any word is hit.
    """
    spark = documents.sparkSession
    items = benchmark.select(F.col(item).cast("string").alias("_item"), _words(_lower(F.col(item_text))).alias("_w"))
    mark = F.xxhash64(text)
    words = documents.select(F.col(key).alias("_key"), mark.alias("_mark"), _words(F.col(text)).alias("_w"))

    # (The outer explode spares a filter on the array's size, which would split every text again.)
    # How often the benchmark's words occur in the documents sets the order of rarity.
    vocabulary = items.select(F.explode_outer("_w").alias("w")).select(F.lower("w").alias("word")).dropna().distinct().checkpoint()
    few = vocabulary.limit(MAX_BROADCAST_WORDS + 1).count() <= MAX_BROADCAST_WORDS
    listed = F.broadcast(vocabulary) if few else vocabulary
    seen = words.select(F.explode_outer("_w").alias("word")).select(F.lower("word").alias("word")).join(listed, "word").groupBy("word").agg(F.count(F.lit(1)).alias("n"))

    windows = _windows(items, window_words).withColumn("_id", F.xxhash64("window"))
    spread = windows.select("_id", "window", "items", F.posexplode("window").alias("offset", "word"))
    # Words meet in full lower case, which is quick; the comparison below lowers just A-Z.
    spread = spread.withColumn("word", F.lower("word"))
    rarest = F.min_by(F.struct("offset", "word", "items"), F.struct(F.coalesce("n", F.lit(0)), "word", "offset"))
    anchors = (
        spread.join(seen, "word", "left").groupBy("_id", "window").agg(rarest.alias("a"))
        .select("a.*", "window", F.size("window").alias("size"))
    ).checkpoint()

    rows = words.select("_key", "_mark", "_w", F.posexplode_outer("_w").alias("pos", "raw")).withColumn("word", F.lower("raw"))
    if few:
        rows = rows.join(F.broadcast(anchors.select("word").distinct()), "word")
    # The words around an anchor that a window could reach, and the anchor's place among them.
    reach = window_words - 1
    around = F.transform(F.slice("_w", F.col("pos") - F.col("left") + 1, F.col("left") + 1 + reach), _lower)
    near = rows.withColumn("left", F.least("pos", F.lit(reach))).select(
        "_key", "_mark", "word", "pos", "left",
        # Never null, or Spark would test it for null ahead of the join, on every word.
        F.coalesce(around, F.array().cast("array<string>")).alias("near"),
    )
    begin = F.col("left") - F.col("offset")
    fits = (begin >= 0) & (begin + F.col("size") <= F.size("near"))
    same = F.slice("near", F.greatest(begin, F.lit(0)) + 1, F.col("size")) == F.col("window")
    found = near.join(anchors, "word").where(fits & same).select(
        "_key", "_mark", (F.col("pos") - F.col("offset")).alias("start"), "size", "items"
    ).distinct().checkpoint()

    who = ["_key", "_mark"]
    hit = found.select(*who, F.explode(F.expr("sequence(start, start + size - 1)")).alias("p")).distinct()
    hit = hit.groupBy(*who).agg(F.count(F.lit(1)).alias("_hit"))
    held = found.select(*who, F.explode("items").alias("i")).distinct()
    held = held.groupBy(*who).agg(F.sort_array(F.collect_list("i")).alias("_items"))
    # Items without an id are in no list, but their words are hits all the same.
    shared = hit.alias("h").join(
        held.alias("i"), F.col("h._key").eqNullSafe(F.col("i._key")) & (F.col("h._mark") == F.col("i._mark")), "left"
    ).select(F.col("h._key").alias("_key"), F.col("h._mark").alias("_mark"), "_hit", "_items")

    added = {
        "n_words": F.coalesce(F.size(_words(F.col(text))), F.lit(0)).cast("bigint"),
        "_own": mark,
    }
    judged = documents.withColumns(added).join(
        shared, documents[key].eqNullSafe(shared["_key"]) & (F.col("_own") == F.col("_mark")), "left"
    )
    return judged.withColumns(
        {
            "n_hit": F.coalesce("_hit", F.lit(0)).cast("bigint"),
            "items": F.coalesce("_items", F.array().cast("array<string>")),
            "contaminated": F.col("_hit").isNotNull(),
        }
    ).drop("_own", "_hit", "_items", "_key", "_mark")
