"""Raw JSON Lines deliveries of reviews: validate every line, type the valid ones.

A non-blank line is valid when it is exactly one complete JSON object whose review_id, user_id
and business_id are strings, whose stars (if present) is a number or null, whose date (if
present) is a real yyyy-MM-dd date, and whose votes (if present) is null or an object with
integer-or-null useful/funny/cool. Other fields are ignored. Invalid lines get the first reason
that applies: 'malformed', 'missing_key' or 'bad_type'. Blank lines are skipped.

Parsing goes through Spark's VARIANT type, which keeps each field's JSON type so that, for
example, ``"stars": "4.0"`` can be told from ``"stars": 4.0``. ``try_parse_json`` stops after
the first JSON value, so "exactly one value" is checked by parsing the line inside two
wrappers, ``[line]`` and ``{"k":line}``: trailing content after the first value breaks at
least one of them.

Spark's parser refuses objects that repeat a field name, which are valid JSON. Use a session from
``accepting_repeated_names`` to load them; the last value then counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reviewlens.functions.text import is_blank
from reviewlens.sources.schemas import FLAT_REVIEWS

KEYS = ("review_id", "user_id", "business_id")
VOTE_FIELDS = ("useful", "funny", "cool")

_INTEGER_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT")
_NUMBER_TYPES = _INTEGER_TYPES + ("DOUBLE", "FLOAT")
_DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def accepting_repeated_names(spark: SparkSession) -> SparkSession:
    """A session beside the caller's, whose own settings stay as they are, for reading deliveries."""
    own = spark.newSession()
    own.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    own.conf.set("spark.sql.session.timeZone", spark.conf.get("spark.sql.session.timeZone"))
    return own


def _type_of(v: Column, path: str) -> Column:
    """JSON type of ``path``: null when absent, 'VOID' for JSON null, else the variant type name."""
    return F.schema_of_variant(F.try_variant_get(v, path, "variant"))


def _absent_or_null(t: Column) -> Column:
    return t.isNull() | (t == "VOID")


def classify_review_lines(lines: DataFrame) -> DataFrame:
    """Non-blank lines with ``reason`` (null when valid) and the typed review fields.

    Columns: line_id, line, reason, review_id, user_id, business_id, stars, date, text,
    votes_useful, votes_funny, votes_cool, type.
    """
    line = F.col("line")
    wrapped = F.try_parse_json(F.concat(F.lit("["), line, F.lit("]")))
    keyed = F.try_parse_json(F.concat(F.lit('{"k":'), line, F.lit("}")))
    v = F.col("_v")

    single = (
        F.col("_arr").isNotNull()
        & F.col("_obj").isNotNull()
        & F.try_variant_get("_arr", "$[1]", "variant").isNull()
    )
    is_object = F.coalesce(_type_of(v, "$").startswith("OBJECT"), F.lit(False))
    malformed = ~(single & is_object)

    missing_key = F.lit(False)
    for k in KEYS:
        missing_key = missing_key | F.coalesce(_type_of(v, f"$.{k}") != "STRING", F.lit(True))

    stars_t = _type_of(v, "$.stars")
    stars_ok = _absent_or_null(stars_t) | stars_t.isin(*_NUMBER_TYPES) | stars_t.startswith("DECIMAL")
    date_t = _type_of(v, "$.date")
    date_s = F.try_variant_get(v, "$.date", "string")
    date_ok = _absent_or_null(date_t) | (
        (date_t == "STRING") & date_s.rlike(_DATE_TEXT) & F.try_to_date(date_s, "yyyy-MM-dd").isNotNull()
    )
    votes_t = _type_of(v, "$.votes")
    fields_ok = F.lit(True)
    for f in VOTE_FIELDS:
        t = _type_of(v, f"$.votes.{f}")
        fields_ok = fields_ok & (_absent_or_null(t) | t.isin(*_INTEGER_TYPES))
    votes_ok = _absent_or_null(votes_t) | (votes_t.startswith("OBJECT") & fields_ok)
    bad_type = ~(F.coalesce(stars_ok, F.lit(False)) & F.coalesce(date_ok, F.lit(False)) & F.coalesce(votes_ok, F.lit(False)))

    reason = (
        F.when(malformed, "malformed").when(missing_key, "missing_key").when(bad_type, "bad_type")
    )

    return (
        lines.where(~is_blank(line))
        .select("line_id", "line", wrapped.alias("_arr"), keyed.alias("_obj"))
        .withColumn("_v", F.try_variant_get("_arr", "$[0]", "variant"))
        .select("line_id", "line", reason.alias("reason"), *_typed_fields(v))
    )


def _json_path(field: str) -> str:
    """JSON path of a flattened review field: votes_useful lives at $.votes.useful."""
    if field.startswith("votes_"):
        return "$.votes." + field.removeprefix("votes_")
    return "$." + field


def _typed_fields(v: Column) -> list[Column]:
    """One column per field of the declared review schema, typed as the schema says."""
    out = []
    for field in FLAT_REVIEWS.fields:
        path = _json_path(field.name)
        if isinstance(field.dataType, T.DateType):
            value = F.try_to_date(F.try_variant_get(v, path, "string"), "yyyy-MM-dd")
        else:
            value = F.try_variant_get(v, path, field.dataType.simpleString())
        out.append(value.alias(field.name))
    return out


# Columns of a typed review row, in the order of the declared schema.
REVIEW_COLUMNS = tuple(f.name for f in FLAT_REVIEWS.fields)


_STORED = T.StructType(
    [T.StructField("line_id", T.LongType()), T.StructField("reason", T.StringType()), T.StructField("line", T.StringType())]
    + FLAT_REVIEWS.fields
    + [T.StructField("status", T.StringType())]
)


def by_status(classified: DataFrame) -> DataFrame:
    """Rows to store partitioned by ``status``: 'valid' ones typed, 'quarantine' ones as delivered."""
    valid = F.col("reason").isNull()
    return classified.select(
        F.when(valid, "valid").otherwise("quarantine").alias("status"),
        "line_id",
        "reason",
        F.when(~valid, F.col("line")).alias("line"),
        *REVIEW_COLUMNS,
    )


def ingested_reviews(spark: SparkSession, path: str) -> DataFrame:
    """The review table: typed rows of every valid line stored under ``path``."""
    stored = spark.read.schema(_STORED).parquet(path)
    return stored.where(F.col("status") == "valid").select("line_id", *REVIEW_COLUMNS)


def quarantined_lines(spark: SparkSession, path: str) -> DataFrame:
    """The quarantine table: ``(line_id, reason, line)`` of every invalid non-blank line under ``path``."""
    stored = spark.read.schema(_STORED).parquet(path)
    return stored.where(F.col("status") == "quarantine").select("line_id", "reason", "line")


def write_review_lines(lines: DataFrame, path: str) -> None:
    """Validate a delivery and store it in one pass; ``path`` must not exist yet."""
    by_status(classify_review_lines(lines)).write.partitionBy("status").parquet(path)
