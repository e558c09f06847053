"""Term counts, vocabularies and binary bag-of-words rows."""

from __future__ import annotations

from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reviewlens.operators.indexing import dense_index
from reviewlens.session import checkpoint_root, stored, table_dir
from reviewlens.sources.tables import distinct_reviews


def term_counts(reviews: DataFrame, tokens: Column, name: str = "term") -> DataFrame:
    """Total occurrences of every token over the distinct reviews (not document frequency).

    ``tokens`` is an expression over ``text``. Texts are de-duplicated first (a string shuffles
    smaller than its token array), then tokens are exploded and counted with partial
    aggregation, so frequent terms are pre-summed in each task before the shuffle.
    """
    docs = distinct_reviews(reviews, "text")
    return docs.select(F.explode(tokens).alias(name)).groupBy(name).agg(F.count(F.lit(1)).alias("n"))


def _by_frequency(name: str) -> list[Column]:
    return [F.col("n").desc(), F.col(name).asc()]


def ranked_terms(counts: DataFrame, name: str = "term") -> DataFrame:
    """``(term, n, rank)``: 0-based rank by n descending, then term, assigned without one task."""
    return dense_index(counts.select(name, "n"), _by_frequency(name), "rank")


def top_terms(counts: DataFrame, k: int, name: str = "term") -> DataFrame:
    """The k most frequent terms (ties by term).

    A vocabulary can be tens of thousands of terms; a plain ``orderBy().limit(k)`` would merge
    every task's k best rows in a single task, so the terms are ranked in a distributed way and
    filtered instead.
    """
    return ranked_terms(counts, name).where(F.col("rank") < k).select(name, "n")


def top_term_index(counts: DataFrame, k: int, name: str = "term") -> DataFrame:
    """``(term, idx)`` for the k most frequent terms: idx is the 0-based frequency rank."""
    return ranked_terms(counts, name).where(F.col("rank") < k).select(name, F.col("rank").cast("int").alias("idx"))


def drop_top_terms(counts: DataFrame, num_stop: int, name: str = "term") -> DataFrame:
    """All terms except the ``num_stop`` most frequent, with idx in frequency order.

    The kept tail is unbounded (it includes every term seen once), so it is numbered with the
    distributed ``dense_index`` rather than one global window.
    """
    ranked = ranked_terms(counts, name)
    return ranked.where(F.col("rank") >= num_stop).select(
        name, "n", (F.col("rank") - num_stop).cast("int").alias("idx")
    )


def binary_bow(reviews: DataFrame, vocab: DataFrame, tokens: Column, label: Column) -> DataFrame:
    """``(review_id, label, size, indices)``: the distinct vocabulary indices of each review's tokens.

    Reviews come out of de-duplication partitioned by review_id. Their distinct tokens are
    exploded (a review without tokens keeps one row with a null term) and looked up with a left
    broadcast join, so unknown tokens give a null index that ``collect_list`` skips; regrouping
    by review_id then needs no further shuffle and no join back to the reviews. ``vocab`` must
    be ``(term, idx)`` with a size bound that makes it safe to broadcast; it is checkpointed so
    it is computed once.
    """
    checkpoint_root(reviews.sparkSession)
    vocab = vocab.select("term", "idx").checkpoint(eager=True)
    docs = distinct_reviews(reviews, label.alias("label"), "text")
    size = vocab.agg(F.count(F.lit(1))).scalar().cast("int")
    return (
        docs.select("review_id", "label", F.explode_outer(F.array_distinct(tokens)).alias("term"))
        .join(F.broadcast(vocab), "term", "left")
        .groupBy("review_id", "label")
        .agg(F.array_sort(F.collect_list("idx")).alias("indices"))
        .select("review_id", "label", size.alias("size"), "indices")
    )


def vocabulary_list(vocab: DataFrame, name: str = "term") -> list[str]:
    """The vocabulary in idx order, for models that keep it (it is model-sized by construction)."""
    return [r[0] for r in vocab.orderBy("idx").select(name).collect()]


def vectorizer(terms: list[str], input_col: str, output_col: str = "features") -> CountVectorizerModel:
    """Binary bag-of-words vectors over a fixed vocabulary, computed in the JVM."""
    return CountVectorizerModel.from_vocabulary(terms, inputCol=input_col, outputCol=output_col, binary=True)


_VECTORS = T.StructType().add("review_id", "string").add("n_terms", "long").add("features", VectorUDT())


def binary_vectors(docs: DataFrame, vocab: DataFrame) -> DataFrame:
    """``(review_id, n_terms, features)``: sparse binary vectors of ``docs.tokens`` over a vocabulary of any size.

    Tokens meet the vocabulary (term, idx) in a join, so no task or driver holds all of it. Vectors are
    put together as their stored form and read back as vectors.
    """
    size = vocab.agg(F.coalesce(F.max("idx") + 1, F.lit(0))).first()[0]
    held = docs.select("review_id", F.explode_outer(F.array_distinct("tokens")).alias("term")).join(vocab.select("term", "idx"), "term", "left")
    rows = held.groupBy("review_id").agg(F.array_sort(F.collect_list("idx")).alias("indices"))
    vector = F.struct(
        F.lit(0).cast("tinyint").alias("type"), F.lit(size).cast("int").alias("size"), "indices",
        F.transform("indices", lambda _: F.lit(1.0)).alias("values"),
    )
    path = table_dir(docs.sparkSession, "binary_vectors")
    n_terms = F.size("indices").cast("long").alias("n_terms")
    rows.select("review_id", n_terms, vector.alias("features")).write.parquet(path)
    return docs.sparkSession.read.schema(_VECTORS).parquet(path)


def typical_words(reviews: DataFrame, businesses: DataFrame, tokens: Column, k: int) -> DataFrame:
    """``(category, rank, word, n, n_reviews, excess)``: the words most over-represented in each category's reviews.

    A word's excess is its share of the category's reviews less its share of all. In one category, shares
    have the same denominators, so the order follows whole numbers, without rounding. Words are counted by
    business before businesses are multiplied by their categories.
    """
    docs = distinct_reviews(reviews, "business_id", "text").where("text is not null")
    words = docs.select("business_id", F.explode(F.array_distinct(tokens)).alias("word")).where("word != ''")
    # Stored, since two sums follow, each of which would count the words anew.
    here = stored(words.groupBy("business_id", "word").agg(F.count(F.lit(1)).alias("n")), "words_by_business")
    # Reviews are counted without moving their texts again.
    told = distinct_reviews(reviews, "business_id", F.col("text").isNotNull().alias("told")).where("told")
    reviewed = told.groupBy("business_id").agg(F.count(F.lit(1)).alias("n"))
    kinds = businesses.select("business_id", F.explode(F.array_distinct("categories")).alias("category")).where("category is not null")
    everywhere = here.groupBy("word").agg(F.sum("n").alias("m"))
    total = reviewed.agg(F.sum("n")).scalar()
    sizes = reviewed.join(kinds, "business_id").groupBy("category").agg(F.sum("n").alias("n_reviews"))
    found = here.join(kinds, "business_id").groupBy("category", "word").agg(F.sum("n").alias("n"))
    found = found.join(everywhere, "word").join(sizes, "category").withColumn("total", total)
    exact = [F.col(c).cast("decimal(19,0)") for c in ("n", "total", "m", "n_reviews")]
    found = found.withColumn("above", exact[0] * exact[1] - exact[2] * exact[3]).where("above > 0")
    order = Window.partitionBy("category").orderBy(F.col("above").desc(), F.col("word").asc())
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "category", "rank", "word", "n", "n_reviews", (F.col("n") / F.col("n_reviews") - F.col("m") / F.col("total")).alias("excess")
    )
