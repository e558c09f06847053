"""Histograms of the heavy-tailed counts, their log-log shape, and the review-metric pair grid."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.functions.checkins import checkin_total
from reviewlens.operators.counting import reviews_per
from reviewlens.operators.histograms import histogram, loglog, loglog_linearity, pair_grid
from reviewlens.operators.reviews import review_metrics
from reviewlens.sources.tables import distinct_reviews, read_table

# Histogram ranges: (lo, hi, bins). Integer counts use unit bins from 1, so zeros are dropped
# and the last bin holds both hi - 1 and hi.
STARS_RANGE = (0.75, 5.25, 9)
LOGLOG_RANGE = (1, 999, 998)
BUSINESS_REVIEWS_RANGE = (1, 79, 78)
USER_REVIEWS_RANGE = (1, 79, 78)
FRIENDS_RANGE = (1, 79, 78)
FANS_RANGE = (1, 29, 28)
CHECKINS_RANGE = (1, 149, 148)
REVIEWS_PER_USER_RANGE = (1, 14, 13)
REVIEWS_PER_BUSINESS_RANGE = (1, 99, 98)
VOTES_RANGE = (1, 9, 8)


def _business_stars(spark, d):
    return read_table(spark, d, "businesses").select(F.col("stars").alias("v"))


def _business_review_count(spark, d):
    return read_table(spark, d, "businesses").select(F.col("review_count").alias("v"))


def _user_review_count(spark, d):
    return read_table(spark, d, "reviewers").select(F.col("review_count").alias("v"))


def _user_friends(spark, d):
    f = F.col("friends")
    return read_table(spark, d, "reviewers").select(F.when(f.isNotNull(), F.size(f)).alias("v"))


def _user_fans(spark, d):
    return read_table(spark, d, "reviewers").select(F.col("fans").alias("v"))


def _business_checkins(spark, d):
    return read_table(spark, d, "checkins").select(checkin_total("checkin_info").alias("v"))


def _review_field(field):
    def values(spark, d):
        return distinct_reviews(read_table(spark, d, "reviews"), F.col(field).alias("v"))

    return values


def _reviews_per(key):
    def values(spark, d):
        return reviews_per(read_table(spark, d, "reviews"), key).select(F.col("n").alias("v"))

    return values


def _hist(values, rng):
    def query(spark: SparkSession, data_dir: str) -> DataFrame:
        return histogram(values(spark, data_dir), "v", *rng)

    return query


def _loglog(values, rng=LOGLOG_RANGE):
    def query(spark: SparkSession, data_dir: str) -> DataFrame:
        return loglog(histogram(values(spark, data_dir), "v", *rng))

    return query


hist_business_stars = _hist(_business_stars, STARS_RANGE)
hist_business_review_count = _hist(_business_review_count, BUSINESS_REVIEWS_RANGE)
hist_business_review_count_loglog = _loglog(_business_review_count)
hist_user_review_count = _hist(_user_review_count, USER_REVIEWS_RANGE)
hist_user_review_count_loglog = _loglog(_user_review_count)
hist_user_friends = _hist(_user_friends, FRIENDS_RANGE)
hist_user_friends_loglog = _loglog(_user_friends)
hist_user_fans = _hist(_user_fans, FANS_RANGE)
hist_user_fans_loglog = _loglog(_user_fans)
hist_business_checkins = _hist(_business_checkins, CHECKINS_RANGE)
hist_business_checkins_loglog = _loglog(_business_checkins)
hist_review_stars = _hist(_review_field("stars"), STARS_RANGE)
hist_reviews_per_user = _hist(_reviews_per("user_id"), REVIEWS_PER_USER_RANGE)
hist_reviews_per_business = _hist(_reviews_per("business_id"), REVIEWS_PER_BUSINESS_RANGE)
hist_useful_votes = _hist(_review_field("votes.useful"), VOTES_RANGE)
hist_funny_votes = _hist(_review_field("votes.funny"), VOTES_RANGE)
hist_cool_votes = _hist(_review_field("votes.cool"), VOTES_RANGE)

LOGLOG_SERIES = {
    "hist_business_review_count_loglog": hist_business_review_count_loglog,
    "hist_user_review_count_loglog": hist_user_review_count_loglog,
    "hist_user_friends_loglog": hist_user_friends_loglog,
    "hist_user_fans_loglog": hist_user_fans_loglog,
    "hist_business_checkins_loglog": hist_business_checkins_loglog,
}


def loglog_linearity_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Straight-line fit of each heavy-tailed log-log histogram."""
    return loglog_linearity([(name, q(spark, data_dir)) for name, q in LOGLOG_SERIES.items()])


PAIR_GRID_COLUMNS = ("useful", "funny", "cool", "stars", "length")


def pair_grid_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Joint and marginal distributions of the five review metrics on a 10 x 10 grid."""
    reviews = read_table(spark, data_dir, "reviews")
    raw = reviews.select(
        F.col("votes.useful").alias("useful"),
        F.col("votes.funny").alias("funny"),
        F.col("votes.cool").alias("cool"),
        "stars",
        F.length("text").alias("length"),
    )
    # Copies of a review change no minimum or maximum, so the bounds skip de-duplication.
    return pair_grid(review_metrics(reviews), PAIR_GRID_COLUMNS, 10, bounds=raw)


# ---------------------------------------------------------------------------------------------
# Reference SQL (DuckDB)


def _histogram_sql(values_sql: str, lo: float, hi: float, bins: int, loglog_only: bool = False) -> str:
    width = (hi - lo) / bins
    lo_s, hi_s, w_s = f"CAST({float(lo)!r} AS DOUBLE)", f"CAST({float(hi)!r} AS DOUBLE)", f"CAST({width!r} AS DOUBLE)"
    body = f"""
WITH vals AS (SELECT CAST(v AS DOUBLE) AS v FROM ({values_sql}) s),
binned AS (
  SELECT CASE WHEN v = {hi_s} THEN {bins - 1}
              ELSE least(CAST(floor((v - {lo_s}) / {w_s}) AS BIGINT), {bins - 1}) END AS bin
  FROM vals WHERE v BETWEEN {lo_s} AND {hi_s}),
counts AS (SELECT bin, count(*) AS n FROM binned GROUP BY bin),
grid AS (SELECT range AS bin FROM range(0, {bins})),
hist AS (
  SELECT CAST(g.bin AS INTEGER) AS bin, {lo_s} + g.bin * {w_s} AS bin_lo,
         {lo_s} + (g.bin + 1) * {w_s} AS bin_hi, CAST(coalesce(c.n, 0) AS BIGINT) AS n
  FROM grid g LEFT JOIN counts c ON g.bin = c.bin)"""
    if loglog_only:
        return body + "\nSELECT bin, bin_lo, bin_hi, n, log10(bin_lo) AS log_x, log10(n) AS log_n FROM hist WHERE n > 0 ORDER BY bin"
    return body + "\nSELECT * FROM hist ORDER BY bin"


_CHECKIN_TOTAL_SQL = (
    "SELECT CASE WHEN checkin_info IS NULL THEN NULL "
    "ELSE coalesce(list_sum(map_values(checkin_info)), 0) END AS v FROM checkins"
)
_FRIENDS_SQL = "SELECT len(friends) AS v FROM reviewers"

HIST_BUSINESS_STARS_SQL = _histogram_sql("SELECT stars AS v FROM businesses", *STARS_RANGE)
HIST_BUSINESS_REVIEW_COUNT_SQL = _histogram_sql("SELECT review_count AS v FROM businesses", *BUSINESS_REVIEWS_RANGE)
HIST_BUSINESS_REVIEW_COUNT_LOGLOG_SQL = _histogram_sql("SELECT review_count AS v FROM businesses", *LOGLOG_RANGE, True)
HIST_USER_REVIEW_COUNT_SQL = _histogram_sql("SELECT review_count AS v FROM reviewers", *USER_REVIEWS_RANGE)
HIST_USER_REVIEW_COUNT_LOGLOG_SQL = _histogram_sql("SELECT review_count AS v FROM reviewers", *LOGLOG_RANGE, True)
HIST_USER_FRIENDS_SQL = _histogram_sql(_FRIENDS_SQL, *FRIENDS_RANGE)
HIST_USER_FRIENDS_LOGLOG_SQL = _histogram_sql(_FRIENDS_SQL, *LOGLOG_RANGE, True)
HIST_USER_FANS_SQL = _histogram_sql("SELECT fans AS v FROM reviewers", *FANS_RANGE)
HIST_USER_FANS_LOGLOG_SQL = _histogram_sql("SELECT fans AS v FROM reviewers", *LOGLOG_RANGE, True)
HIST_BUSINESS_CHECKINS_SQL = _histogram_sql(_CHECKIN_TOTAL_SQL, *CHECKINS_RANGE)
HIST_BUSINESS_CHECKINS_LOGLOG_SQL = _histogram_sql(_CHECKIN_TOTAL_SQL, *LOGLOG_RANGE, True)
HIST_REVIEW_STARS_SQL = _histogram_sql("SELECT DISTINCT review_id, stars AS v FROM reviews", *STARS_RANGE)
HIST_REVIEWS_PER_USER_SQL = _histogram_sql(
    "SELECT count(DISTINCT review_id) AS v FROM reviews GROUP BY user_id", *REVIEWS_PER_USER_RANGE
)
HIST_REVIEWS_PER_BUSINESS_SQL = _histogram_sql(
    "SELECT count(DISTINCT review_id) AS v FROM reviews GROUP BY business_id", *REVIEWS_PER_BUSINESS_RANGE
)
HIST_USEFUL_VOTES_SQL = _histogram_sql("SELECT DISTINCT review_id, votes.useful AS v FROM reviews", *VOTES_RANGE)
HIST_FUNNY_VOTES_SQL = _histogram_sql("SELECT DISTINCT review_id, votes.funny AS v FROM reviews", *VOTES_RANGE)
HIST_COOL_VOTES_SQL = _histogram_sql("SELECT DISTINCT review_id, votes.cool AS v FROM reviews", *VOTES_RANGE)


def _linearity_sql() -> str:
    parts = []
    for name, sql in (
        ("hist_business_review_count_loglog", HIST_BUSINESS_REVIEW_COUNT_LOGLOG_SQL),
        ("hist_user_review_count_loglog", HIST_USER_REVIEW_COUNT_LOGLOG_SQL),
        ("hist_user_friends_loglog", HIST_USER_FRIENDS_LOGLOG_SQL),
        ("hist_user_fans_loglog", HIST_USER_FANS_LOGLOG_SQL),
        ("hist_business_checkins_loglog", HIST_BUSINESS_CHECKINS_LOGLOG_SQL),
    ):
        ok = "count(*) >= 2 AND var_pop(log_x) > 0"
        parts.append(
            f"SELECT '{name}' AS series, count(*) AS n_points, "
            f"CASE WHEN {ok} THEN regr_slope(log_n, log_x) END AS slope, "
            f"CASE WHEN {ok} THEN regr_intercept(log_n, log_x) END AS intercept, "
            f"CASE WHEN {ok} THEN regr_r2(log_n, log_x) END AS r2 FROM ({sql}) p"
        )
    return "\nUNION ALL\n".join(parts)


LOGLOG_LINEARITY_SQL = _linearity_sql()

PAIR_GRID_SQL = """
WITH m AS (
  SELECT DISTINCT review_id, votes.useful AS useful, votes.funny AS funny, votes.cool AS cool,
         stars, length(text) AS length FROM reviews),
s AS (SELECT min(useful) AS u0, max(useful) AS u1, min(funny) AS f0, max(funny) AS f1,
             min(cool) AS c0, max(cool) AS c1, min(stars) AS s0, max(stars) AS s1,
             min(length) AS l0, max(length) AS l1 FROM m),
b AS (
  SELECT
    CASE WHEN useful IS NULL THEN NULL WHEN u1 = u0 THEN 0 ELSE least(CAST(floor(10 * CAST(useful - u0 AS DOUBLE) / (u1 - u0)) AS INTEGER), 9) END AS useful,
    CASE WHEN funny IS NULL THEN NULL WHEN f1 = f0 THEN 0 ELSE least(CAST(floor(10 * CAST(funny - f0 AS DOUBLE) / (f1 - f0)) AS INTEGER), 9) END AS funny,
    CASE WHEN cool IS NULL THEN NULL WHEN c1 = c0 THEN 0 ELSE least(CAST(floor(10 * CAST(cool - c0 AS DOUBLE) / (c1 - c0)) AS INTEGER), 9) END AS cool,
    CASE WHEN stars IS NULL THEN NULL WHEN s1 = s0 THEN 0 ELSE least(CAST(floor(10 * (stars - s0) / (s1 - s0)) AS INTEGER), 9) END AS stars,
    CASE WHEN length IS NULL THEN NULL WHEN l1 = l0 THEN 0 ELSE least(CAST(floor(10 * CAST(length - l0 AS DOUBLE) / (l1 - l0)) AS INTEGER), 9) END AS length
  FROM m, s),
cells AS (
""" + "\n  UNION ALL\n".join(
    f"  SELECT '{x}' AS x_col, '{y}' AS y_col, {x} AS x_bin, {y} AS y_bin FROM b"
    for i, x in enumerate(PAIR_GRID_COLUMNS)
    for y in PAIR_GRID_COLUMNS[i:]
) + """)
SELECT x_col, y_col, x_bin, y_bin, count(*) AS n FROM cells
WHERE x_bin IS NOT NULL AND y_bin IS NOT NULL GROUP BY ALL
"""
