"""Pairs of places within a distance of each other, by a grid over the globe.

The grid's rows are as high as the distance, and each row has as many cells as fit around its shorter
edge. A place looks for others in its own and the two rows beside it, in the cells that its reach
touches: some nine cells anywhere, across the 180-degree meridian too, and at the poles all cells of the
few there are.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EARTH_KM = 6371.0
# A cell with more places than this is dealt out over several keys.
CELL_PLACES = 500


def great_circle_km(lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column) -> Column:
    """Distance on the sphere between two points given in degrees."""
    a, b = F.radians(lat_a), F.radians(lat_b)
    h = F.pow(F.sin((a - b) / 2), 2) + F.cos(a) * F.cos(b) * F.pow(F.sin(F.radians(lon_a - lon_b) / 2), 2)
    return 2 * EARTH_KM * F.asin(F.sqrt(F.least(h, F.lit(1.0))))


def near_pairs(places: DataFrame, km: float, cell_places: int = CELL_PLACES) -> DataFrame:
    """``(one, other)`` structs of the rows of all pairs of places at most ``km`` apart, in both directions.

    ``places`` has a unique ``place_id`` beside ``latitude`` and ``longitude`` in degrees. The places of a crowded
    cell are dealt out over several keys, and those that look into the cell go to each of them.
    """
    height = math.degrees(km / EARTH_KM) * 1.001
    rows = int(180 // height)

    def cells(row: Column) -> Column:
        """Number of cells in a row, each as wide as the distance or wider."""
        edge = F.greatest(F.abs(row * height - 90), F.abs((row + 1) * height - 90))
        around = 2 * math.pi * EARTH_KM * F.cos(F.radians(F.least(edge, F.lit(90.0))))
        return F.greatest(F.lit(1), F.floor(around / (km * 1.001))).cast("int")

    row = F.least(F.floor((F.col("latitude") + 90) / height).cast("int"), F.lit(rows))
    turn = F.pmod(F.col("longitude") + 180, F.lit(360.0)) / 360
    placed = places.select(F.struct("*").alias("place"), row.alias("row"), turn.alias("turn"))
    home = placed.select("place", "row", F.least(F.floor(F.col("turn") * cells(F.col("row"))).cast("int"), cells(F.col("row")) - 1).alias("cell"))
    crowds = home.groupBy("row", "cell").agg(F.ceil(F.count(F.lit(1)) / cell_places).cast("int").alias("parts"))
    dealt = home.join(crowds, ["row", "cell"]).select(
        "row", "cell", F.pmod(F.xxhash64("place.place_id"), F.col("parts")).cast("int").alias("part"), F.col("place").alias("other")
    )
    # How far east or west a circle of this size reaches; around a pole, all the way.
    bend = math.sin(km * 1.001 / EARTH_KM) / F.cos(F.radians("place.latitude"))
    reach = F.when(bend < 1, F.degrees(F.asin(bend)) / 360).otherwise(0.5)
    seen = placed.select("place", "turn", reach.alias("reach"), F.explode(F.sequence(F.col("row") - 1, F.col("row") + 1)).alias("row"))
    seen = seen.where((F.col("row") >= 0) & (F.col("row") <= rows)).withColumn("cells", cells(F.col("row")))
    first = F.floor((F.col("turn") - F.col("reach")) * F.col("cells")).cast("int")
    last = F.least(F.floor((F.col("turn") + F.col("reach")) * F.col("cells")).cast("int"), first + F.col("cells") - 1)
    seen = seen.select("place", "row", "cells", F.explode(F.sequence(first, last)).alias("at"))
    seen = seen.select("place", "row", F.pmod("at", "cells").alias("cell")).join(crowds, ["row", "cell"])
    seen = seen.select(F.col("place").alias("one"), "row", "cell", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"))
    apart = great_circle_km(*[F.col(c) for c in ("one.latitude", "one.longitude", "other.latitude", "other.longitude")])
    met = seen.join(dealt, ["row", "cell", "part"]).where(F.col("one.place_id") != F.col("other.place_id"))
    return met.where(apart <= km).select("one", "other")


def nearby_rivals(businesses: DataFrame, km: float = 1.0) -> DataFrame:
    """Each open business with a known position against the open ones of a shared category nearby.

    ``(business_id, stars, n_rivals, mean_stars, n_better)``; (0, 0) counts as an unknown position.
    """
    lat, lon = F.col("latitude"), F.col("longitude")
    known = lat.between(-90, 90) & lon.between(-180, 180) & ~((lat == 0) & (lon == 0))
    open_ = businesses.where((F.col("is_open") == 1) & known).select(
        F.col("business_id").alias("place_id"), "latitude", "longitude", "stars", F.array_compact("categories").alias("categories")
    )
    rivals = near_pairs(open_.where(F.size("categories") > 0), km).where(F.arrays_overlap("one.categories", "other.categories"))
    summed = rivals.groupBy(F.col("one.place_id").alias("place_id")).agg(
        F.count(F.lit(1)).alias("n_rivals"), F.avg("other.stars").alias("mean_stars"),
        F.count_if(F.col("other.stars") > F.col("one.stars")).alias("n_better"),
    )
    return open_.join(summed, "place_id", "left").select(
        F.col("place_id").alias("business_id"), "stars", F.coalesce("n_rivals", F.lit(0)).alias("n_rivals"), "mean_stars",
        F.coalesce("n_better", F.lit(0)).alias("n_better"),
    )
