"""Check-in statistics: per-business totals and peaks, global maxima and the weekday-hour profile."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.functions.checkins import checkin_peak, checkin_total, is_slot, slot_day, slot_hour


def checkin_stats(checkins: DataFrame) -> DataFrame:
    """``(business_id, total, peak)`` per checkins row."""
    return checkins.select(
        "business_id",
        checkin_total("checkin_info").alias("total"),
        checkin_peak("checkin_info").alias("peak"),
    )


def max_checkin(checkins: DataFrame) -> DataFrame:
    """One row: the largest single-slot count over all businesses (null if none has one)."""
    return checkin_stats(checkins).agg(F.max("peak").alias("peak"))


def rows_at_max(stats: DataFrame, measure: str) -> DataFrame:
    """Rows whose ``measure`` equals its global maximum; every tie is kept.

    The maximum is a scalar subquery: one extra aggregate pass, nothing collected.
    """
    top = stats.agg(F.max(measure)).scalar()
    return stats.where(F.col(measure) == top)


def peak_checkin_ids(checkins: DataFrame, measure: str = "peak") -> DataFrame:
    """Businesses whose busiest slot (``measure="peak"``) or total (``"total"``) is the global maximum."""
    return rows_at_max(checkin_stats(checkins), measure).select("business_id", measure)


def peak_checkin_businesses(businesses: DataFrame, checkins: DataFrame) -> DataFrame:
    """Name and city of the businesses with the busiest single slot."""
    ids = peak_checkin_ids(checkins).select("business_id")
    return businesses.join(ids, "business_id", "left_semi").select("business_id", "name", "city")


def peak_checkin_by_total(businesses: DataFrame, checkins: DataFrame) -> DataFrame:
    """Businesses with the largest total, with their name and city (null when not listed)."""
    top = peak_checkin_ids(checkins, "total")
    return top.join(businesses.select("business_id", "name", "city"), "business_id", "left").select(
        "business_id", "total", "name", "city"
    )


def checkin_slot_profile(checkins: DataFrame) -> DataFrame:
    """Total check-ins per weekday-hour slot, all 168 slots present (0 when none)."""
    slots = (
        checkins.select(F.explode("checkin_info").alias("slot", "n"))
        .where(is_slot("slot"))
        .groupBy(slot_day("slot").alias("day"), slot_hour("slot").alias("hour"))
        .agg(F.sum("n").alias("n"))
    )
    spark = checkins.sparkSession
    grid = spark.range(7 * 24).select(
        (F.col("id") / 24).cast("int").alias("day"), (F.col("id") % 24).cast("int").alias("hour")
    )
    return (
        grid.join(F.broadcast(slots), ["day", "hour"], "left")
        .select("day", "hour", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"))
        .orderBy("day", "hour")
    )


def city_checkin_profile(businesses: DataFrame, checkins: DataFrame) -> DataFrame:
    """``(city, day, hour, n)``: check-ins per weekday-hour slot for each city, slots with n > 0.

    Slots are summed per business row before meeting the businesses, whose business_id is
    unique, so the join has no hot key; the city groups are pre-summed in every task.
    """
    slots = (
        checkins.select("business_id", F.explode("checkin_info").alias("slot", "n"))
        .where(is_slot("slot") & (F.col("n") > 0))
        .select("business_id", slot_day("slot").alias("day"), slot_hour("slot").alias("hour"), "n")
    )
    return (
        slots.join(businesses.select("business_id", "city"), "business_id")
        .groupBy("city", "day", "hour")
        .agg(F.sum("n").alias("n"))
    )
