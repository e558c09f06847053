"""Model queries: funny-vote regression, star-rating factorisation, topics, embeddings, sketches.

Inputs reused by several fits (the vectorised split, the encoded ratings, the topic corpus) are
checkpointed into the session's checkpoint folder: that cuts their lineage, so a lost executor
costs a re-read rather than a recomputation, and every fit sees the same rows.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.functions.text import tokens_alnum, tokens_lower, tokens_space, tokens_whitespace, word_count
from reviewlens.operators import embeddings, recommend, regression, sentiment, sketches, topics, vocabulary
from reviewlens.operators.indexing import train_val_split
from reviewlens.plans import text
from reviewlens.session import checkpoint_root
from reviewlens.sources.tables import distinct_reviews, read_table


# Partitions of model input. Fits draw samples and starting values by partition, so the number and
# the rows' places are fixed: a fit doesn't follow the cluster's size.
MODEL_PARTITIONS = 32


def _spread(df: DataFrame) -> DataFrame:
    """Deal model input out by review_id, in order, over ``MODEL_PARTITIONS`` partitions."""
    return df.repartition(MODEL_PARTITIONS, "review_id").sortWithinPartitions("review_id")


# --- funny-vote regression -------------------------------------------------------------------


def _labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    reviews = read_table(spark, data_dir, "reviews")
    labelled = distinct_reviews(reviews, text.funny_label().alias("label"), "text").where(F.col("label").isNotNull())
    return labelled.select("review_id", "label", tokens_whitespace("text").alias("tokens"))


def regression_split(
    spark: SparkSession, data_dir: str, max_words: int = text.MAX_WORDS, vocabulary_from: str = "all"
) -> DataFrame:
    """``(review_id, label, features, split)``: binary vectors over vocab_top, checkpointed.

    ``vocabulary_from="train"`` counts terms over training reviews only, so no validation text
    shapes the features; the default counts all reviews.
    """
    checkpoint_root(spark)
    if vocabulary_from == "train":
        reviews = read_table(spark, data_dir, "reviews")
        train_reviews = train_val_split(reviews).where(F.col("split") == "train")
        counts = vocabulary.term_counts(train_reviews, tokens_space("text"))
        vocab = vocabulary.top_term_index(counts, max_words)
    else:
        vocab = text.vocab_index(spark, data_dir, max_words)
    terms = vocabulary.vocabulary_list(vocab)
    docs = _labelled(spark, data_dir).withColumn(
        "tokens", F.coalesce("tokens", F.array().cast("array<string>"))
    )
    rows = vocabulary.vectorizer(terms, "tokens").transform(docs).select("review_id", "label", "features")
    return _spread(train_val_split(rows)).checkpoint(eager=True)


def _fit(name: str, split: DataFrame):
    return regression.MODELS[name]().fit(split.where(F.col("split") == "train"))


def _val(split: DataFrame) -> DataFrame:
    return split.where(F.col("split") == "val")


def constant_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error of predicting the most common training funny-vote count for every validation review."""
    reviews = read_table(spark, data_dir, "reviews")
    rows = train_val_split(distinct_reviews(reviews, text.funny_label().alias("label")).where(F.col("label").isNotNull()))
    scored = regression.constant_predictions(rows.where(F.col("split") == "train"), _val(rows))
    err = regression.regression_error(scored)
    mode = regression.most_common_label(rows.where(F.col("split") == "train")).scalar()
    return err.select(mode.alias("prediction"), "n", "mse", "rmse")


CONSTANT_BASELINE_SQL = f"""
WITH r AS (SELECT DISTINCT review_id, CAST(votes.funny AS DOUBLE) AS label FROM reviews WHERE votes.funny IS NOT NULL),
s AS (SELECT r.*, t.split FROM r JOIN ({text.SPLIT_SQL}) t USING (review_id)),
m AS (SELECT label AS prediction FROM s WHERE split = 'train' GROUP BY label ORDER BY count(*) DESC, label ASC LIMIT 1)
SELECT m.prediction, count(*) AS n, avg(power(s.label - m.prediction, 2)) AS mse,
       sqrt(avg(power(s.label - m.prediction, 2))) AS rmse
FROM s, m WHERE s.split = 'val' GROUP BY m.prediction
"""


def _votes_model(name: str):
    def query(spark: SparkSession, data_dir: str) -> DataFrame:
        split = regression_split(spark, data_dir)
        return regression.predict(_fit(name, split), _val(split))

    return query


decision_tree_votes = _votes_model("tree")
random_forest_votes = _votes_model("forest")
boosted_trees_votes = _votes_model("boosted")


def _fit_all(spark: SparkSession, data_dir: str) -> tuple[DataFrame, dict]:
    split = regression_split(spark, data_dir)
    return split, regression.fit_all(split.where(F.col("split") == "train"))


def compare_regressors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The constant baseline and three tree models on one split, ranked by validation RMSE."""
    split, models = _fit_all(spark, data_dir)
    train, val = split.where(F.col("split") == "train"), _val(split)
    scored = {"constant": regression.constant_predictions(train, val)}
    scored.update({name: regression.predict(m, val) for name, m in models.items()})
    parts = [regression.regression_error(s).select(F.lit(name).alias("model"), "*") for name, s in scored.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.orderBy("rmse", "model")


def describe_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Depth, node count and weight of every tree in the tree, forest and boosted models."""
    _, models = _fit_all(spark, data_dir)
    return regression.describe_trees(spark, models)


def describe_tree_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """The learned split rules of every tree, with feature numbers shown as their terms."""
    _, models = _fit_all(spark, data_dir)
    return regression.describe_tree_rules(spark, models, text.vocab_index(spark, data_dir))


# --- sentiment -------------------------------------------------------------------------------


def review_sentiment(spark: SparkSession, data_dir: str, max_words: int = text.MAX_WORDS) -> DataFrame:
    """Whether each rated review's author was satisfied, told from the review's words alone."""
    checkpoint_root(spark)
    label = (F.col("stars") >= sentiment.SATISFIED_STARS).cast("int").alias("label")
    docs = distinct_reviews(read_table(spark, data_dir, "reviews"), label, "text").where("label is not null")
    docs = docs.select("review_id", "label", F.coalesce(tokens_whitespace("text"), F.array().cast("array<string>")).alias("tokens"))
    terms = vocabulary.vocabulary_list(text.vocab_index(spark, data_dir, max_words))
    rows = vocabulary.vectorizer(terms or [""], "tokens").transform(docs)
    rows = _spread(train_val_split(rows.select("review_id", "label", "features"))).checkpoint(eager=True)
    return sentiment.score_sentiment(rows)


def review_sentiment_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often review_sentiment is right on validation reviews, next to always giving the commoner label."""
    return sentiment.sentiment_accuracy(review_sentiment(spark, data_dir))


# --- star-rating factorisation ---------------------------------------------------------------

SWEEP_RANKS = tuple(range(1, 20)) + tuple(range(20, 201, 20))
RANK = 4
TOP_N = 10


def _encoded(spark: SparkSession, data_dir: str) -> DataFrame:
    checkpoint_root(spark)
    rated = recommend.ratings(read_table(spark, data_dir, "reviews"))
    return recommend.encode(rated)


def _encoded_split(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Training, validation, and validation rows whose user and business occur in training."""
    enc = _spread(train_val_split(_encoded(spark, data_dir))).checkpoint(eager=True)
    train = enc.where(F.col("split") == "train").persist(StorageLevel.MEMORY_AND_DISK)
    val = enc.where(F.col("split") == "val")
    seen = recommend.seen_in(val, train).persist(StorageLevel.MEMORY_AND_DISK)
    return train, val, seen


def als_rank_sweep(spark: SparkSession, data_dir: str, ranks=SWEEP_RANKS) -> DataFrame:
    """Training and validation RMSE of factor models over a range of ranks, on one split."""
    train, val, seen = _encoded_split(spark, data_dir)
    try:
        n_scored = seen.count()
        n_dropped = val.count() - n_scored
        rows = []
        for r in ranks:
            model = recommend.als(r).fit(train)
            rows.append((r, recommend.rmse(model, train), recommend.rmse(model, seen), n_scored, n_dropped))
    finally:
        train.unpersist()
        seen.unpersist()
    return spark.createDataFrame(
        rows, "rank int, train_rmse double, val_rmse double, n_scored bigint, n_dropped bigint"
    )


def als_predict_ratings(spark: SparkSession, data_dir: str, rank: int = RANK) -> DataFrame:
    """Predicted stars of validation reviews whose user and business were seen in training."""
    train, _, seen = _encoded_split(spark, data_dir)
    model = recommend.als(rank).fit(train)
    return model.transform(seen).select(
        "review_id", "user_id", "business_id", "rating", F.col("prediction").cast("double").alias("prediction")
    )


def als_top_n_recommendations(spark: SparkSession, data_dir: str, rank: int = RANK, n: int = TOP_N) -> DataFrame:
    """For every reviewing user, the n unreviewed businesses with the highest predicted stars."""
    enc = _spread(_encoded(spark, data_dir)).checkpoint(eager=True)
    model = recommend.als(rank).fit(enc)
    users = enc.select("user", "user_id").distinct()
    items = enc.select("item", "business_id").distinct()
    # A review without stars trains nothing, but its business isn't news to the user either.
    reviews = read_table(spark, data_dir, "reviews").select("user_id", "business_id").distinct()
    reviewed = reviews.join(users, "user_id").join(items, "business_id").select("user", "item")
    top = recommend.top_n_unrated(model, reviewed, n)
    return top.join(users, "user").join(items, "item").select("user_id", "rank", "business_id", "prediction")


LIKED_STARS = 4


def recommendation_hits(spark: SparkSession, data_dir: str, rank: int = RANK, n: int = TOP_N) -> DataFrame:
    """How many places that users went on to like the recommender finds, next to the most reviewed ones."""
    train, val, _ = _encoded_split(spark, data_dir)
    pairs = train.select("user", "item").distinct()
    liked = recommend.seen_in(val.where(F.col("rating") >= LIKED_STARS), train).select("user", "item").distinct()
    liked = liked.join(pairs, ["user", "item"], "left_anti").checkpoint()
    judged = liked.select("user").distinct()
    size = liked.agg(F.count_distinct("user").alias("n_users"), F.count(F.lit(1)).alias("n_liked"))
    hits = recommend.popular_hits(train, liked, n).select(F.lit("popular").alias("method"))
    if not judged.isEmpty():
        model = recommend.als(rank).fit(train)
        best = recommend.top_n_unrated(model, pairs.join(judged, "user", "left_semi"), n)
        hits = hits.union(best.join(liked, ["user", "item"]).select(F.lit("model").alias("method")))
    found = hits.groupBy("method").agg(F.count(F.lit(1)).alias("n_hits"))
    methods = spark.createDataFrame([("model",), ("popular",)], "method string").join(F.broadcast(found), "method", "left")
    n_hits = F.coalesce("n_hits", F.lit(0))
    return methods.crossJoin(F.broadcast(size)).select(
        "method", "n_users", "n_liked", n_hits.alias("n_hits"), F.when(F.col("n_liked") > 0, n_hits / F.col("n_liked")).alias("hit_rate")
    )


# --- topics ----------------------------------------------------------------------------------

TOPICS = 100
TOPIC_ITERATIONS = 20
# Prior on a review's mixture of topics. Spark's own choice, 1.5 for 100 topics, makes every review
# nearly an even mixture of all topics, which says nothing about it.
TOPIC_MIXTURE = 1.01
SHOWN_TOPICS = 5
SHOWN_TERMS = 100


def _topic_corpus(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """The reviews' vectors and the vocabulary behind them, both stored."""
    checkpoint_root(spark)
    vocab = text.vocab_drop_top(spark, data_dir).checkpoint(eager=True)
    docs = distinct_reviews(read_table(spark, data_dir, "reviews"), "text").select("review_id", tokens_lower("text").alias("tokens"))
    return vocabulary.binary_vectors(docs, vocab), vocab


def _topic_model(spark: SparkSession, data_dir: str):
    corpus, vocab = _topic_corpus(spark, data_dir)
    return topics.fit_lda(_spread(corpus), TOPICS, TOPIC_ITERATIONS, TOPIC_MIXTURE), vocab


def topic_top_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """The heaviest terms of the first topics of a 100-topic model of the review texts."""
    model, vocab = _topic_model(spark, data_dir)
    return topics.topic_top_terms(model, vocab, SHOWN_TOPICS, SHOWN_TERMS)


def topic_term_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw weights of the first vocabulary terms in the first topics of the topic model."""
    model, vocab = _topic_model(spark, data_dir)
    return topics.topic_term_weights(spark, model, vocab, SHOWN_TOPICS, SHOWN_TERMS)


def review_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each review is mainly about: its leading topic in the topic model, and that topic's share."""
    corpus, vocab = _topic_corpus(spark, data_dir)
    if vocab.isEmpty():
        found = corpus.select("*", F.lit(None).cast("int").alias("topic"), F.lit(None).cast("double").alias("share"))
    else:
        found = topics.leading_topics(spark, topics.fit_lda(_spread(corpus), TOPICS, TOPIC_ITERATIONS, TOPIC_MIXTURE), corpus)
    return found.select("review_id", "n_terms", "topic", "share")


# --- word embeddings -------------------------------------------------------------------------

# Probe words for the nearest-word listing: dining and place terms.
PROBE_WORDS = [
    "salt", "pepper", "restaurant", "italian", "indian", "chinese", "direction",
    "pittsburgh", "burgh", "city", "location", "cmu", "pizza",
]
NEIGHBOURS = 5


def _word2vec(
    spark: SparkSession, data_dir: str, drop_empty: bool = False, num_partitions: int = embeddings.TRAINING_PARTITIONS
):
    """Word2Vec over one sentence per review; ``drop_empty`` removes the "" tokens that remain
    where a token had no letters or digits (kept by default)."""
    docs = distinct_reviews(read_table(spark, data_dir, "reviews"), "text").where(F.col("text").isNotNull())
    tokens = tokens_alnum("text")
    if drop_empty:
        tokens = F.filter(tokens, lambda w: w != "")
    checkpoint_root(spark)
    return embeddings.fit_word2vec(_spread(docs.select("review_id", tokens.alias("tokens"))).checkpoint(eager=True), num_partitions=num_partitions)


def similar_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five nearest embedding words of each probe word found in the vocabulary."""
    model = _word2vec(spark, data_dir)
    return embeddings.nearest_words(model, embeddings.probe_words(model, PROBE_WORDS), NEIGHBOURS)


def all_word_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five nearest embedding words of every vocabulary word."""
    model = _word2vec(spark, data_dir)
    return embeddings.nearest_words(model, embeddings.vocabulary_words(model), NEIGHBOURS)


# --- sketches --------------------------------------------------------------------------------

QUANTILES = (0.01, 0.1, 0.25, 0.5, 0.75, 0.9, 0.99)


def approx_distinct_reviewers_per_business(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct reviewers of each business (HyperLogLog)."""
    return sketches.approx_distinct(read_table(spark, data_dir, "reviews"), "business_id", "user_id", name="approx_users")


def approx_review_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quantiles of review length in words."""
    words = distinct_reviews(read_table(spark, data_dir, "reviews"), word_count("text").alias("words")).where(
        F.col("words").isNotNull()
    )
    return sketches.approx_quantiles(words, "words", QUANTILES).select("q", F.col("value").cast("int").alias("words"))


def approx_top_terms(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """Approximate most frequent lower-cased terms with estimated counts (frequent-items sketch)."""
    docs = distinct_reviews(read_table(spark, data_dir, "reviews"), "text")
    tokens = docs.select(tokens_lower("text").alias("tokens"))
    return sketches.frequent_terms(tokens, "tokens", k)
