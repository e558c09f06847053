"""Declared schemas and readers for the review-site tables."""

from reviewlens.sources.schemas import SCHEMAS
from reviewlens.sources.tables import distinct_reviews, read_table

__all__ = ["SCHEMAS", "distinct_reviews", "read_table"]
