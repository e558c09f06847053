"""Spark schemas of the review-site tables.

Reading with a declared schema avoids inference, fixes the types the operators rely on, and lets
Catalyst prune every column a query does not touch.
"""

from pyspark.sql import types as T

VOTES = T.StructType(
    [
        T.StructField("useful", T.LongType()),
        T.StructField("funny", T.LongType()),
        T.StructField("cool", T.LongType()),
    ]
)

BUSINESSES = T.StructType(
    [
        T.StructField("business_id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("neighborhood", T.StringType()),
        T.StructField("address", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("postal_code", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("stars", T.DoubleType()),
        T.StructField("review_count", T.LongType()),
        T.StructField("is_open", T.LongType()),
        T.StructField("attributes", T.ArrayType(T.StringType())),
        T.StructField("categories", T.ArrayType(T.StringType())),
        T.StructField("hours", T.ArrayType(T.StringType())),
        T.StructField("type", T.StringType()),
    ]
)

COMPLIMENTS = (
    "hot", "more", "profile", "cute", "list", "note", "plain", "cool", "funny", "writer", "photos",
)

REVIEWERS = T.StructType(
    [
        T.StructField("user_id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("review_count", T.LongType()),
        T.StructField("member_since", T.DateType()),
        T.StructField("friends", T.ArrayType(T.StringType())),
        T.StructField("useful", T.LongType()),
        T.StructField("funny", T.LongType()),
        T.StructField("cool", T.LongType()),
        T.StructField("fans", T.LongType()),
        T.StructField("elite", T.ArrayType(T.LongType())),
        T.StructField("average_stars", T.DoubleType()),
    ]
    + [T.StructField(f"compliment_{c}", T.LongType()) for c in COMPLIMENTS]
    + [T.StructField("type", T.StringType())]
)

CHECKINS = T.StructType(
    [
        T.StructField("business_id", T.StringType()),
        T.StructField("checkin_info", T.MapType(T.StringType(), T.LongType())),
        T.StructField("type", T.StringType()),
    ]
)

REVIEWS = T.StructType(
    [
        T.StructField("review_id", T.StringType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("business_id", T.StringType()),
        T.StructField("stars", T.DoubleType()),
        T.StructField("date", T.DateType()),
        T.StructField("text", T.StringType()),
        T.StructField("votes", VOTES),
        T.StructField("type", T.StringType()),
    ]
)

REVIEW_LINES = T.StructType(
    [T.StructField("line_id", T.LongType()), T.StructField("line", T.StringType())]
)

NAME_LISTS = T.StructType(
    [
        T.StructField("cohort", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

# Reviews with the vote struct flattened: the shape of every stored review table we write.
FLAT_REVIEWS = T.StructType(
    [
        T.StructField("review_id", T.StringType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("business_id", T.StringType()),
        T.StructField("stars", T.DoubleType()),
        T.StructField("date", T.DateType()),
        T.StructField("text", T.StringType()),
        T.StructField("votes_useful", T.LongType()),
        T.StructField("votes_funny", T.LongType()),
        T.StructField("votes_cool", T.LongType()),
        T.StructField("type", T.StringType()),
    ]
)

SCHEMAS = {
    "businesses": BUSINESSES,
    "reviewers": REVIEWERS,
    "checkins": CHECKINS,
    "reviews": REVIEWS,
    "review_lines": REVIEW_LINES,
    "name_lists": NAME_LISTS,
}
