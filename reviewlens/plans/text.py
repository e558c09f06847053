"""Text queries: term counts, vocabularies, bag-of-words rows, dense indices and the split."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.functions.text import tokens_alnum, tokens_lower, tokens_space, tokens_whitespace
from reviewlens.operators import indexing, vocabulary
from reviewlens.operators.counting import distinct_ids
from reviewlens.plans.exploration import WS_CLASS_SQL
from reviewlens.sources.tables import distinct_reviews, read_table

# Vocabulary sizes: the regression keeps the most frequent space-separated terms; the topic
# model drops the most frequent lower-cased terms as stop words and keeps the rest.
MAX_WORDS = 50_000
NUM_STOP_WORDS = 1_000
# Alphanumeric tokens seen at least this often enter the word-embedding model.
MIN_WORD_COUNT = 5


def _reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "reviews")


def term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of every space-separated term over all distinct reviews."""
    return vocabulary.term_counts(_reviews(spark, data_dir), tokens_space("text"))


_TERMS_SQL = """
SELECT term, count(*) AS n
FROM (SELECT unnest(string_split(text, ' ')) AS term FROM (SELECT DISTINCT review_id, text FROM reviews))
GROUP BY term
"""
TERM_COUNTS_SQL = _TERMS_SQL


def vocab_top(spark: SparkSession, data_dir: str, max_words: int = MAX_WORDS) -> DataFrame:
    """The most frequent space-separated terms: the vote-regression vocabulary."""
    return vocabulary.top_terms(term_counts(spark, data_dir), max_words)


VOCAB_TOP_SQL = f"SELECT term, n FROM ({_TERMS_SQL}) ORDER BY n DESC, term ASC LIMIT {MAX_WORDS}"


def vocab_index(spark: SparkSession, data_dir: str, max_words: int = MAX_WORDS) -> DataFrame:
    """0-based frequency-order index of each vocab_top term."""
    return vocabulary.top_term_index(term_counts(spark, data_dir), max_words)


_VOCAB_INDEX_SQL = f"""
SELECT term, CAST(row_number() OVER (ORDER BY n DESC, term ASC) - 1 AS INTEGER) AS idx
FROM ({VOCAB_TOP_SQL})
"""
VOCAB_INDEX_SQL = _VOCAB_INDEX_SQL


def lower_term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return vocabulary.term_counts(_reviews(spark, data_dir), tokens_lower("text"))


def vocab_drop_top(spark: SparkSession, data_dir: str, num_stop: int = NUM_STOP_WORDS) -> DataFrame:
    """Topic-model vocabulary: every lower-cased term except the most frequent ones."""
    return vocabulary.drop_top_terms(lower_term_counts(spark, data_dir), num_stop)


_LOWER_TERMS_SQL = f"""
SELECT term, count(*) AS n
FROM (SELECT unnest(regexp_extract_all(lower(text), '[^{WS_CLASS_SQL}]+')) AS term
      FROM (SELECT DISTINCT review_id, text FROM reviews))
GROUP BY term
"""
VOCAB_DROP_TOP_SQL = f"""
SELECT term, n, CAST(r - {NUM_STOP_WORDS} AS INTEGER) AS idx
FROM (SELECT term, n, row_number() OVER (ORDER BY n DESC, term ASC) - 1 AS r FROM ({_LOWER_TERMS_SQL}))
WHERE r >= {NUM_STOP_WORDS}
"""


def lda_vocab_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Width of the topic model's vocabulary (rows of vocab_drop_top)."""
    return vocab_drop_top(spark, data_dir).agg(F.count(F.lit(1)).alias("vocab_size"))


LDA_VOCAB_SIZE_SQL = f"SELECT count(*) AS vocab_size FROM ({VOCAB_DROP_TOP_SQL})"


def funny_label():
    return F.col("votes.funny").cast("double")


def binary_bow(spark: SparkSession, data_dir: str, max_words: int = MAX_WORDS) -> DataFrame:
    """Binary bag of words of each review over the regression vocabulary, with its funny votes."""
    return vocabulary.binary_bow(
        _reviews(spark, data_dir),
        vocab_index(spark, data_dir, max_words),
        tokens_whitespace("text"),
        funny_label(),
    )


BINARY_BOW_SQL = f"""
WITH v AS ({_VOCAB_INDEX_SQL}),
d AS (SELECT DISTINCT review_id, CAST(votes.funny AS DOUBLE) AS label,
             regexp_extract_all(text, '[^{WS_CLASS_SQL}]+') AS tokens FROM reviews),
h AS (SELECT t.review_id, list_sort(list(DISTINCT v.idx)) AS indices
      FROM (SELECT review_id, unnest(tokens) AS term FROM d) t JOIN v ON t.term = v.term GROUP BY t.review_id)
SELECT d.review_id, d.label, CAST((SELECT count(*) FROM v) AS INTEGER) AS size,
       coalesce(h.indices, CAST([] AS INTEGER[])) AS indices
FROM d LEFT JOIN h ON d.review_id = h.review_id
"""


def id_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense 0-based index of each distinct user and business of the reviews, per kind."""
    ids = distinct_ids(_reviews(spark, data_dir), {"user": "user_id", "business": "business_id"})
    return indexing.id_index(ids)


ID_INDEX_SQL = """
SELECT kind, id, CAST(row_number() OVER (PARTITION BY kind ORDER BY id) - 1 AS INTEGER) AS idx
FROM (SELECT DISTINCT 'user' AS kind, user_id AS id FROM reviews
      UNION SELECT DISTINCT 'business', business_id FROM reviews)
"""


def document_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense 0-based number of each distinct review (the topic-model document id)."""
    ids = _reviews(spark, data_dir).select("review_id").distinct()
    return indexing.dense_index(ids, [F.col("review_id").asc()], "doc_idx")


DOCUMENT_INDEX_SQL = """
SELECT review_id, row_number() OVER (ORDER BY review_id) - 1 AS doc_idx
FROM (SELECT DISTINCT review_id FROM reviews)
"""


def train_val_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded 80/20 split of the distinct reviews by a hash of review_id."""
    ids = _reviews(spark, data_dir).select("review_id").distinct()
    return indexing.train_val_split(ids)


SPLIT_SQL = """
SELECT review_id,
       CASE WHEN CAST(concat('0x', substr(md5(concat('123:', review_id)), 1, 8)) AS BIGINT) < 0.8 * 4294967296
            THEN 'train' ELSE 'val' END AS split
FROM (SELECT DISTINCT review_id FROM reviews)
"""
TRAIN_VAL_SPLIT_SQL = SPLIT_SQL


def word2vec_vocabulary(spark: SparkSession, data_dir: str, min_count: int = MIN_WORD_COUNT) -> DataFrame:
    """Alphanumeric tokens seen at least ``min_count`` times: the words the embedding model learns."""
    counts = vocabulary.term_counts(_reviews(spark, data_dir), tokens_alnum("text"), "word")
    return counts.where(F.col("n") >= min_count)


WORD2VEC_VOCABULARY_SQL = rf"""
SELECT word, count(*) AS n
FROM (SELECT unnest(list_transform(regexp_extract_all(lower(text), '[^{WS_CLASS_SQL}]+'),
                                   lambda w: regexp_replace(w, '[^\p{{L}}\p{{N}}]+', '', 'g'))) AS word
      FROM (SELECT DISTINCT review_id, text FROM reviews))
GROUP BY word HAVING count(*) >= {MIN_WORD_COUNT}
"""


def split_rows(spark: SparkSession, data_dir: str, max_words: int = MAX_WORDS) -> DataFrame:
    """binary_bow rows with a non-null label and their split: the vote-regression input."""
    rows = binary_bow(spark, data_dir, max_words).where(F.col("label").isNotNull())
    return indexing.train_val_split(rows)
