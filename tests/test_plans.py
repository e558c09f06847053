"""Physical plans: no Python in relational queries, pruned scans, pushed filters."""

from __future__ import annotations

import re

import pytest

from reviewlens.plans import distributions, exploration, text


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


RELATIONAL = [
    exploration.top_categories,
    exploration.top_categories_by_city,
    exploration.cohort_mean_words,
    exploration.cohort_star_distribution,
    exploration.business_review_gap,
    exploration.checkin_slot_profile,
    exploration.peak_checkin_by_total,
    exploration.review_tokens,
    distributions.pair_grid_query,
    distributions.hist_reviews_per_user,
    text.term_counts,
    text.binary_bow,
]


@pytest.mark.parametrize("query", RELATIONAL, ids=lambda q: q.__name__)
def test_relational_queries_stay_in_the_jvm(spark, sf001, query):
    plan = plan_text(query(spark, sf001))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan and "PythonUDF" not in plan


def _read_schemas(plan: str) -> list[str]:
    return re.findall(r"ReadSchema: struct<([^>]*(?:<[^>]*>)*[^>]*)>", plan)


def test_scans_read_only_needed_columns(spark, sf001):
    plan = plan_text(exploration.top_cities(spark, sf001))
    assert _read_schemas(plan) == ["city:string"]
    plan = plan_text(exploration.cohort_mean_words(spark, sf001))
    schemas = " | ".join(_read_schemas(plan))
    assert "votes" not in schemas and "business_id" not in schemas and "stars" not in schemas
    plan = plan_text(exploration.review_metrics(spark, sf001))
    assert "user_id" not in " | ".join(_read_schemas(plan))


def test_filters_reach_the_scan(spark, sf001):
    plan = plan_text(exploration.load_name_lists_query(spark, sf001))
    assert re.search(r"PushedFilters: \[[^\]]*GreaterThan\(line_no,6\)", plan)


def test_aggregations_combine_before_the_shuffle(spark, sf001):
    plan = plan_text(exploration.reviews_per_business(spark, sf001))
    assert plan.count("HashAggregate") >= 2 and "partial_count" in plan


DEDUPLICATING = [
    exploration.cohort_mean_words,
    exploration.business_review_gap,
    exploration.review_metrics,
    exploration.review_tokens,
    text.term_counts,
    text.binary_bow,
    distributions.hist_review_stars,
]


@pytest.mark.parametrize("query", DEDUPLICATING, ids=lambda q: q.__name__)
def test_review_deduplication_is_hash_based(spark, sf001, query):
    assert "SortAggregate" not in plan_text(query(spark, sf001))


def test_bag_of_words_shuffles_reviews_only_to_deduplicate(spark, sf001):
    # Regrouping the looked-up tokens by review_id reuses the de-duplication partitioning.
    plan = plan_text(text.binary_bow(spark, sf001))
    review_shuffles = re.findall(r"Exchange hashpartitioning\(review_id#\d+", plan)
    assert len(review_shuffles) == 1
