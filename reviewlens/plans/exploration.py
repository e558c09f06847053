"""Exploratory queries: sizes, top-k lists, per-entity counts, check-ins, cohorts and audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.operators import audits, checkins, cohorts, counting, friends, reviews as review_ops
from reviewlens.session import table_dir
from reviewlens.sources.name_lists import load_name_lists
from reviewlens.sources.tables import read_table


def _t(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


def _names(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_name_lists(_t(spark, data_dir, "name_lists"))


def _members(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohorts.cohort_users(_t(spark, data_dir, "reviewers"), _names(spark, data_dir))


# --- sizes -----------------------------------------------------------------------------------


def row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of each input table, distinct reviews, and names on each list."""
    reviews = _t(spark, data_dir, "reviews")
    names = _names(spark, data_dir)
    return counting.row_counts(
        {
            "businesses": _t(spark, data_dir, "businesses"),
            "reviewers": _t(spark, data_dir, "reviewers"),
            "checkins": _t(spark, data_dir, "checkins"),
            "reviews": reviews,
            "distinct_reviews": reviews.select("review_id").distinct(),
            "male_names": names.where(F.col("cohort") == "male"),
            "female_names": names.where(F.col("cohort") == "female"),
        }
    )


ROW_COUNTS_SQL = """
SELECT 'businesses' AS name, count(*) AS n FROM businesses
UNION ALL SELECT 'reviewers', count(*) FROM reviewers
UNION ALL SELECT 'checkins', count(*) FROM checkins
UNION ALL SELECT 'reviews', count(*) FROM reviews
UNION ALL SELECT 'distinct_reviews', count(DISTINCT review_id) FROM reviews
UNION ALL SELECT 'male_names', count(*) FROM name_lists WHERE cohort = 'male' AND line_no > 6
UNION ALL SELECT 'female_names', count(*) FROM name_lists WHERE cohort = 'female' AND line_no > 6
"""


# --- top-k -----------------------------------------------------------------------------------


def top_categories(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The k most frequent business categories (every list element counts)."""
    counts = counting.element_counts(_t(spark, data_dir, "businesses"), "categories", "category")
    return counting.top_k(counts, "category", k)


TOP_CATEGORIES_SQL = """
SELECT category, count(*) AS n
FROM (SELECT unnest(categories) AS category FROM businesses)
GROUP BY category ORDER BY n DESC, category ASC LIMIT 5
"""


def top_cities(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The k cities with most businesses, city spellings taken as stored."""
    return counting.top_k(counting.value_counts(_t(spark, data_dir, "businesses"), "city"), "city", k)


TOP_CITIES_SQL = """
SELECT city, count(*) AS n FROM businesses GROUP BY city ORDER BY n DESC, city ASC LIMIT 5
"""


def top_categories_by_city(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """The k most frequent categories of each city."""
    counts = counting.element_counts(
        _t(spark, data_dir, "businesses"), "categories", "category", by=("city",)
    )
    return counting.top_k_per_group(counts, "city", "category", k)


TOP_CATEGORIES_BY_CITY_SQL = """
WITH c AS (SELECT city, category, count(*) AS n
           FROM (SELECT city, unnest(categories) AS category FROM businesses) GROUP BY city, category)
SELECT city, CAST(rank AS INTEGER) AS rank, category, n FROM (
  SELECT city, category, n, row_number() OVER (PARTITION BY city ORDER BY n DESC, category ASC) AS rank FROM c)
WHERE rank <= 3
"""


# --- per-entity counts -----------------------------------------------------------------------


def reviews_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct reviews written by each user id that occurs in reviews."""
    return counting.reviews_per(_t(spark, data_dir, "reviews"), "user_id")


REVIEWS_PER_USER_SQL = "SELECT user_id, count(DISTINCT review_id) AS n FROM reviews GROUP BY user_id"


def reviews_per_business(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct reviews received by each business id that occurs in reviews."""
    return counting.reviews_per(_t(spark, data_dir, "reviews"), "business_id")


REVIEWS_PER_BUSINESS_SQL = (
    "SELECT business_id, count(DISTINCT review_id) AS n FROM reviews GROUP BY business_id"
)


def distinct_review_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct users and businesses occurring in reviews, as ``(kind, id)``."""
    return counting.distinct_ids(
        _t(spark, data_dir, "reviews"), {"user": "user_id", "business": "business_id"}
    )


DISTINCT_REVIEW_IDS_SQL = """
SELECT DISTINCT 'user' AS kind, user_id AS id FROM reviews
UNION ALL SELECT DISTINCT 'business', business_id FROM reviews
"""


def reviewer_friend_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listed friends of each user (null list gives null)."""
    f = F.col("friends")
    return _t(spark, data_dir, "reviewers").select(
        "user_id", F.when(f.isNotNull(), F.size(f)).alias("n_friends")
    )


REVIEWER_FRIEND_COUNTS_SQL = "SELECT user_id, CAST(len(friends) AS INTEGER) AS n_friends FROM reviewers"


# --- per-review profiles ---------------------------------------------------------------------


def review_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vote counts, stars and length in code points of each distinct review."""
    return review_ops.review_metrics(_t(spark, data_dir, "reviews"))


REVIEW_METRICS_SQL = """
SELECT DISTINCT review_id, votes.useful AS useful, votes.funny AS funny, votes.cool AS cool, stars,
       CAST(length(text) AS INTEGER) AS length FROM reviews
"""


def review_text_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Length, space-separated words and white-space tokens of each distinct review."""
    return review_ops.review_text_features(_t(spark, data_dir, "reviews"))


# White space as the tokenizers define it, in RE2 syntax.
WS_CLASS_SQL = r"\x09-\x0d\x1c-\x1f\x{85}\p{Z}"

REVIEW_TEXT_FEATURES_SQL = rf"""
SELECT DISTINCT review_id, CAST(length(text) AS INTEGER) AS length,
       CAST(length(text) - length(replace(text, ' ', '')) + 1 AS INTEGER) AS words,
       CAST(len(regexp_extract_all(text, '[^{WS_CLASS_SQL}]+')) AS INTEGER) AS tokens
FROM reviews
"""


def review_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four tokenisations of each distinct review."""
    return review_ops.review_tokens(_t(spark, data_dir, "reviews"))


REVIEW_TOKENS_SQL = rf"""
SELECT review_id, string_split(text, ' ') AS tokens_space,
       regexp_extract_all(text, '[^{WS_CLASS_SQL}]+') AS tokens_whitespace,
       regexp_extract_all(lower(text), '[^{WS_CLASS_SQL}]+') AS tokens_lower,
       list_transform(regexp_extract_all(lower(text), '[^{WS_CLASS_SQL}]+'),
                      lambda w: regexp_replace(w, '[^\p{{L}}\p{{N}}]+', '', 'g')) AS tokens_alnum
FROM (SELECT DISTINCT review_id, text FROM reviews)
"""


def dedup_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the review table with one row per review_id and return it as stored."""
    out = review_ops.dedup_reviews(_t(spark, data_dir, "reviews"))
    return review_ops.write_table(out, table_dir(spark, "dedup_reviews"))


DEDUP_REVIEWS_SQL = """
SELECT DISTINCT review_id, user_id, business_id, stars, date, text,
       votes.useful AS votes_useful, votes.funny AS votes_funny, votes.cool AS votes_cool, type
FROM reviews
"""


# --- check-ins -------------------------------------------------------------------------------


def business_checkin_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total check-ins and busiest slot of each business with check-in data."""
    return checkins.checkin_stats(_t(spark, data_dir, "checkins"))


_STATS_SQL = """
SELECT business_id,
       CASE WHEN checkin_info IS NULL THEN NULL ELSE coalesce(list_sum(map_values(checkin_info)), 0) END AS total,
       list_max(map_values(checkin_info)) AS peak
FROM checkins
"""
BUSINESS_CHECKIN_STATS_SQL = _STATS_SQL


def max_checkin(spark: SparkSession, data_dir: str) -> DataFrame:
    """The largest number of check-ins any business had in one slot."""
    return checkins.max_checkin(_t(spark, data_dir, "checkins"))


MAX_CHECKIN_SQL = f"SELECT max(peak) AS peak FROM ({_STATS_SQL})"


def peak_checkin_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every business whose busiest slot equals the global maximum."""
    return checkins.peak_checkin_ids(_t(spark, data_dir, "checkins"))


PEAK_CHECKIN_IDS_SQL = f"""
WITH s AS ({_STATS_SQL})
SELECT business_id, peak FROM s WHERE peak = (SELECT max(peak) FROM s)
"""


def peak_checkin_businesses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Name and city of the businesses with the busiest single slot."""
    return checkins.peak_checkin_businesses(_t(spark, data_dir, "businesses"), _t(spark, data_dir, "checkins"))


PEAK_CHECKIN_BUSINESSES_SQL = f"""
WITH s AS ({_STATS_SQL})
SELECT business_id, name, city FROM businesses
WHERE business_id IN (SELECT business_id FROM s WHERE peak = (SELECT max(peak) FROM s))
"""


def peak_checkin_by_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Businesses with the most check-ins over all slots, with name and city."""
    return checkins.peak_checkin_by_total(_t(spark, data_dir, "businesses"), _t(spark, data_dir, "checkins"))


PEAK_CHECKIN_BY_TOTAL_SQL = f"""
WITH s AS ({_STATS_SQL})
SELECT s.business_id, s.total, b.name, b.city
FROM s LEFT JOIN businesses b ON s.business_id = b.business_id
WHERE s.total = (SELECT max(total) FROM s)
"""


def checkin_slot_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total check-ins in each of the 168 weekday-hour slots."""
    return checkins.checkin_slot_profile(_t(spark, data_dir, "checkins"))


CHECKIN_SLOT_PROFILE_SQL = """
WITH e AS (SELECT unnest(map_keys(checkin_info)) AS k, unnest(map_values(checkin_info)) AS n FROM checkins),
s AS (SELECT CAST(split_part(k, '-', 1) AS INTEGER) AS day, CAST(split_part(k, '-', 2) AS INTEGER) AS hour,
             sum(n) AS n
      FROM e WHERE regexp_full_match(k, '[0-6]-([0-9]|1[0-9]|2[0-3])') GROUP BY 1, 2),
g AS (SELECT CAST(range // 24 AS INTEGER) AS day, CAST(range % 24 AS INTEGER) AS hour FROM range(0, 168))
SELECT g.day, g.hour, CAST(coalesce(s.n, 0) AS BIGINT) AS n FROM g LEFT JOIN s USING (day, hour) ORDER BY 1, 2
"""


# --- name lists and cohorts ------------------------------------------------------------------


def load_name_lists_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """The two first-name lists without their six header lines, names trimmed."""
    return _names(spark, data_dir)


_NAMES_SQL = rf"""
SELECT cohort, line_no, regexp_replace(line, '^[{WS_CLASS_SQL}]+|[{WS_CLASS_SQL}]+$', '', 'g') AS name
FROM name_lists WHERE line_no > 6
"""
LOAD_NAME_LISTS_SQL = _NAMES_SQL

_MEMBERS_SQL = f"""
SELECT DISTINCT n.cohort, r.user_id FROM reviewers r JOIN ({_NAMES_SQL}) n ON r.name = n.name
"""


def cohort_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users whose stored first name is on each list."""
    return _members(spark, data_dir)


COHORT_USERS_SQL = _MEMBERS_SQL


def cohort_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users per cohort next to the number of all users."""
    return cohorts.cohort_sizes(_t(spark, data_dir, "reviewers"), _names(spark, data_dir))


COHORT_SIZES_SQL = f"""
WITH m AS ({_MEMBERS_SQL}), c AS (SELECT unnest(['male', 'female']) AS cohort)
SELECT c.cohort, (SELECT count(*) FROM m WHERE m.cohort = c.cohort) AS n_users,
       (SELECT count(*) FROM reviewers) AS n_total FROM c
"""


def cohort_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews written by the users of each cohort."""
    return cohorts.cohort_reviews(_t(spark, data_dir, "reviews"), _members(spark, data_dir))


COHORT_REVIEWS_SQL = f"""
WITH m AS ({_MEMBERS_SQL})
SELECT m.cohort, r.review_id, r.user_id, r.text
FROM (SELECT DISTINCT review_id, user_id, text FROM reviews) r JOIN m ON r.user_id = m.user_id
"""


def cohort_mean_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean words per review (non-null text) for each cohort."""
    return cohorts.cohort_mean_words(_t(spark, data_dir, "reviews"), _members(spark, data_dir))


_WORDS_SQL = "length(text) - length(replace(text, ' ', '')) + 1"

COHORT_MEAN_WORDS_SQL = f"""
WITH m AS ({_MEMBERS_SQL}),
r AS (SELECT DISTINCT review_id, user_id, {_WORDS_SQL} AS words FROM reviews WHERE text IS NOT NULL),
a AS (SELECT m.cohort, count(*) AS n, sum(words) AS w FROM r JOIN m ON r.user_id = m.user_id GROUP BY m.cohort),
c AS (SELECT unnest(['male', 'female']) AS cohort)
SELECT c.cohort, coalesce(a.n, 0) AS n_reviews, CAST(a.w AS DOUBLE) / a.n AS mean_words
FROM c LEFT JOIN a ON c.cohort = a.cohort
"""


def cohort_word_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cohort reviews at each exact word count."""
    return cohorts.cohort_word_distribution(_t(spark, data_dir, "reviews"), _members(spark, data_dir))


COHORT_WORD_DISTRIBUTION_SQL = f"""
WITH m AS ({_MEMBERS_SQL}),
r AS (SELECT DISTINCT review_id, user_id, CAST({_WORDS_SQL} AS INTEGER) AS words FROM reviews WHERE text IS NOT NULL)
SELECT m.cohort, r.words, count(*) AS n FROM r JOIN m ON r.user_id = m.user_id GROUP BY 1, 2 ORDER BY 1, 2
"""


def cohort_star_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cohort reviews per star value and their share of the cohort's rated reviews."""
    return cohorts.cohort_star_distribution(_t(spark, data_dir, "reviews"), _members(spark, data_dir))


COHORT_STAR_DISTRIBUTION_SQL = f"""
WITH m AS ({_MEMBERS_SQL}),
r AS (SELECT DISTINCT review_id, user_id, stars FROM reviews WHERE stars IS NOT NULL),
c AS (SELECT m.cohort, r.stars, count(*) AS n FROM r JOIN m ON r.user_id = m.user_id GROUP BY 1, 2)
SELECT cohort, stars, n, n / sum(n) OVER (PARTITION BY cohort) AS share FROM c
"""


# --- audits ----------------------------------------------------------------------------------


def business_review_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listed stars and review count of each business against its reviews."""
    return audits.business_review_gap(_t(spark, data_dir, "businesses"), _t(spark, data_dir, "reviews"))


BUSINESS_REVIEW_GAP_SQL = """
WITH a AS (SELECT business_id, count(*) AS n_reviews, avg(stars) AS mean_stars
           FROM (SELECT DISTINCT review_id, business_id, stars FROM reviews) GROUP BY business_id)
SELECT b.business_id, b.stars AS listed_stars, b.review_count AS listed_reviews,
       coalesce(a.n_reviews, 0) AS n_reviews, a.mean_stars, b.stars - a.mean_stars AS star_gap,
       b.review_count - coalesce(a.n_reviews, 0) AS count_gap
FROM businesses b LEFT JOIN a ON b.business_id = a.business_id
"""


def user_review_count_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listed review count of each user against the reviews present."""
    return audits.user_review_count_audit(_t(spark, data_dir, "reviewers"), _t(spark, data_dir, "reviews"))


USER_REVIEW_COUNT_AUDIT_SQL = """
WITH a AS (SELECT user_id, count(DISTINCT review_id) AS n_reviews FROM reviews GROUP BY user_id)
SELECT u.user_id, u.review_count AS listed_reviews, coalesce(a.n_reviews, 0) AS n_reviews,
       u.review_count - coalesce(a.n_reviews, 0) AS gap
FROM reviewers u LEFT JOIN a ON u.user_id = a.user_id
"""


# --- friend graph ----------------------------------------------------------------------------


def friend_reciprocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user: distinct listed friends, and how many of them list the user back."""
    return friends.friend_reciprocity(_t(spark, data_dir, "reviewers"))


FRIEND_RECIPROCITY_SQL = """
WITH e AS (SELECT DISTINCT user_id AS u, f FROM (SELECT user_id, unnest(friends) AS f FROM reviewers) WHERE f IS NOT NULL),
m AS (SELECT e1.u, count(*) AS n FROM e e1 JOIN e e2 ON e1.u = e2.f AND e1.f = e2.u GROUP BY e1.u),
l AS (SELECT u, count(*) AS n FROM e GROUP BY u)
SELECT r.user_id, coalesce(l.n, 0) AS n_listed, coalesce(m.n, 0) AS n_mutual
FROM reviewers r LEFT JOIN l ON r.user_id = l.u LEFT JOIN m ON r.user_id = m.u
"""


def elite_review_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews from the author's elite years against the author's other reviews."""
    return audits.elite_review_profile(_t(spark, data_dir, "reviewers"), _t(spark, data_dir, "reviews"))


ELITE_REVIEW_PROFILE_SQL = f"""
WITH r AS (SELECT DISTINCT review_id, user_id, year(date) AS year, {_WORDS_SQL} AS words, stars,
                  votes.useful AS useful, votes.funny AS funny, votes.cool AS cool
           FROM reviews WHERE user_id IN (SELECT user_id FROM reviewers)),
e AS (SELECT DISTINCT user_id, CAST(y AS INTEGER) AS year FROM (SELECT user_id, unnest(elite) AS y FROM reviewers)),
t AS (SELECT CASE WHEN e.user_id IS NOT NULL THEN 'elite' ELSE 'other' END AS grp, r.*
      FROM r LEFT JOIN e ON r.user_id = e.user_id AND r.year = e.year),
a AS (SELECT grp, count(*) AS n, sum(words) AS sw, count(words) AS cw, sum(stars) AS ss, count(stars) AS cs,
             sum(useful) AS su, count(useful) AS cu, sum(funny) AS sf, count(funny) AS cf,
             sum(cool) AS sc, count(cool) AS cc FROM t GROUP BY grp),
g AS (SELECT unnest(['elite', 'other']) AS grp)
SELECT g.grp AS "group", coalesce(a.n, 0) AS n_reviews, CAST(sw AS DOUBLE) / cw AS mean_words,
       CAST(ss AS DOUBLE) / cs AS mean_stars, CAST(su AS DOUBLE) / cu AS mean_useful,
       CAST(sf AS DOUBLE) / cf AS mean_funny, CAST(sc AS DOUBLE) / cc AS mean_cool
FROM g LEFT JOIN a ON g.grp = a.grp
"""


def business_monthly_stars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct reviews and mean stars of each business in each calendar month of review date."""
    return audits.business_monthly_stars(_t(spark, data_dir, "reviews"))


BUSINESS_MONTHLY_STARS_SQL = """
SELECT business_id, CAST(date_trunc('month', date) AS DATE) AS month, count(*) AS n_reviews,
       count(stars) AS n_rated, avg(stars) AS mean_stars
FROM (SELECT DISTINCT review_id, business_id, date, stars FROM reviews) GROUP BY 1, 2
"""


def category_star_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listed and reviewed stars per business category."""
    return audits.category_star_profile(_t(spark, data_dir, "businesses"), _t(spark, data_dir, "reviews"))


CATEGORY_STAR_PROFILE_SQL = """
WITH p AS (SELECT business_id, count(*) AS n, sum(stars) AS s, count(stars) AS c
           FROM (SELECT DISTINCT review_id, business_id, stars FROM reviews) GROUP BY business_id),
k AS (SELECT DISTINCT business_id, stars, category
      FROM (SELECT business_id, stars, unnest(categories) AS category FROM businesses) WHERE category IS NOT NULL)
SELECT k.category, count(*) AS n_businesses, avg(k.stars) AS mean_listed_stars,
       coalesce(sum(p.n), 0) AS n_reviews, sum(p.s) / sum(p.c) AS mean_review_stars
FROM k LEFT JOIN p ON k.business_id = p.business_id GROUP BY k.category
"""


def city_checkin_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check-ins per weekday-hour slot for each city."""
    return checkins.city_checkin_profile(_t(spark, data_dir, "businesses"), _t(spark, data_dir, "checkins"))


CITY_CHECKIN_PROFILE_SQL = """
WITH e AS (SELECT business_id, unnest(map_keys(checkin_info)) AS k, unnest(map_values(checkin_info)) AS n FROM checkins)
SELECT b.city, CAST(split_part(k, '-', 1) AS INTEGER) AS day, CAST(split_part(k, '-', 2) AS INTEGER) AS hour, sum(e.n) AS n
FROM e JOIN businesses b ON e.business_id = b.business_id
WHERE regexp_full_match(k, '[0-6]-([0-9]|1[0-9]|2[0-3])') AND e.n > 0
GROUP BY 1, 2, 3
"""
