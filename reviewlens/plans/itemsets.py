"""Frequent business-category sets, their containment check and association rules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.operators import itemsets
from reviewlens.sources.tables import read_table

HIGH_SUPPORT = 0.01
LOW_SUPPORT = 0.001


def _baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    return itemsets.baskets(read_table(spark, data_dir, "businesses"))


def category_itemsets(spark: SparkSession, data_dir: str, support: float = HIGH_SUPPORT) -> DataFrame:
    """Sets of two or more categories held together by at least ``support`` of businesses."""
    model, _ = itemsets.fit_fpgrowth(_baskets(spark, data_dir), support)
    return itemsets.frequent_itemsets(model, min_size=2).select("items", "freq")


def frequent_itemsets_low_support(spark: SparkSession, data_dir: str, support: float = LOW_SUPPORT) -> DataFrame:
    """Every category set, single items included, held by at least ``support`` of businesses."""
    model, _ = itemsets.fit_fpgrowth(_baskets(spark, data_dir), support)
    return itemsets.frequent_itemsets(model, min_size=1)


def itemset_containment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Itemsets frequent at the high support must be frequent at the low one with equal counts."""
    baskets = _baskets(spark, data_dir).persist()
    try:
        high = itemsets.frequent_itemsets(itemsets.fit_fpgrowth(baskets, HIGH_SUPPORT)[0])
        low = itemsets.frequent_itemsets(itemsets.fit_fpgrowth(baskets, LOW_SUPPORT)[0])
        missing = high.select("items", "freq").join(low.select("items", "freq"), ["items", "freq"], "left_anti")
        row = (
            high.agg(F.count(F.lit(1)).alias("n_high"))
            .select(
                "n_high",
                low.agg(F.count(F.lit(1))).scalar().alias("n_low"),
                missing.agg(F.count(F.lit(1))).scalar().alias("n_missing"),
            )
            .collect()[0]
        )
    finally:
        baskets.unpersist()
    return spark.createDataFrame([tuple(row)], "n_high bigint, n_low bigint, n_missing bigint")


def category_association_rules(spark: SparkSession, data_dir: str, support: float = HIGH_SUPPORT) -> DataFrame:
    """Rules 'these categories imply that one' from the itemsets frequent at ``support``."""
    model, _ = itemsets.fit_fpgrowth(_baskets(spark, data_dir), support)
    return itemsets.association_rules(model)


def _itemsets_sql(support: str) -> str:
    """All frequent itemsets (items sorted, freq) by enumerating every subset of every basket."""
    return f"""
WITH RECURSIVE b AS (
  SELECT business_id AS bid, list_sort(list_distinct(categories)) AS items FROM businesses
  WHERE categories IS NOT NULL),
sub(bid, items, s, last) AS (
  SELECT bid, items, CAST([] AS VARCHAR[]), 0 FROM b
  UNION ALL
  SELECT sub.bid, sub.items, list_append(sub.s, sub.items[g.j]), g.j
  FROM sub, (SELECT unnest(generate_series(1, 64)) AS j) g
  WHERE g.j > sub.last AND g.j <= len(sub.items))
SELECT s AS items, CAST(len(s) AS INTEGER) AS size, count(*) AS freq FROM sub WHERE len(s) >= 1
GROUP BY s HAVING count(*) >= (SELECT ceil({support} * count(*)) FROM b)
"""


CATEGORY_ITEMSETS_SQL = f"SELECT items, freq FROM ({_itemsets_sql('0.01')}) WHERE size >= 2"
FREQUENT_ITEMSETS_LOW_SUPPORT_SQL = _itemsets_sql("0.001")
ITEMSET_CONTAINMENT_SQL = f"""
WITH h AS ({_itemsets_sql('0.01')}), l AS ({_itemsets_sql('0.001')})
SELECT (SELECT count(*) FROM h) AS n_high, (SELECT count(*) FROM l) AS n_low,
       (SELECT count(*) FROM h WHERE NOT EXISTS (SELECT 1 FROM l WHERE l.items = h.items AND l.freq = h.freq)) AS n_missing
"""
CATEGORY_ASSOCIATION_RULES_SQL = f"""
WITH f AS ({_itemsets_sql('0.01')}),
n AS (SELECT count(*) AS n FROM businesses WHERE categories IS NOT NULL),
r AS (SELECT f.items, f.freq, unnest(f.items) AS y FROM f WHERE f.size >= 2)
SELECT list_filter(r.items, lambda x: x <> r.y) AS antecedent, r.y AS consequent,
       CAST(r.freq AS DOUBLE) / n.n AS support,
       CAST(r.freq AS DOUBLE) / a.freq AS confidence,
       (CAST(r.freq AS DOUBLE) / a.freq) / (CAST(c.freq AS DOUBLE) / n.n) AS lift
FROM r, n, f a, f c
WHERE a.items = list_filter(r.items, lambda x: x <> r.y) AND c.items = [r.y]
"""
