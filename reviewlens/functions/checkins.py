"""Arithmetic on check-in maps (slot "D-H" -> count)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A slot key: day 0-6, a hyphen, hour 0-23, without padding or anything after it.
SLOT_PATTERN = r"^([0-6])-([0-9]|1[0-9]|2[0-3])\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def checkin_total(info: str | Column) -> Column:
    """Sum of the map's counts: an empty map gives 0 and a null map null."""
    return F.aggregate(F.map_values(_col(info)), F.lit(0).cast("bigint"), lambda acc, x: acc + x)


def checkin_peak(info: str | Column) -> Column:
    """Largest count of the map: null for an empty or null map."""
    return F.array_max(F.map_values(_col(info)))


def slot_day(key: str | Column) -> Column:
    return F.regexp_extract(_col(key), SLOT_PATTERN, 1).cast("int")


def slot_hour(key: str | Column) -> Column:
    return F.regexp_extract(_col(key), SLOT_PATTERN, 2).cast("int")


def is_slot(key: str | Column) -> Column:
    return _col(key).rlike(SLOT_PATTERN)
