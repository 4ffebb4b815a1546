"""The places nearest to each place on the map, and who won them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.operators.geo import read_coordinates
from tallyspark.session import written

RADIUS_KM = 6371.0
#: First width of a cell, on a sphere of radius 1: about 25 km.
_FIRST_WIDTH = 2.0**-8


def _positions(coordinates: DataFrame) -> DataFrame:
    """Every usable position of each place, also as a point on a sphere of radius 1."""
    rows = read_coordinates(coordinates).where(
        F.col("district").isNotNull() & F.col("subdistrict").isNotNull() & F.col("lat").between(-90, 90) & F.col("lon").between(-180, 180)
    )
    lat, lon = F.radians("lat"), F.radians("lon")
    return rows.select(
        F.struct("district", "subdistrict").alias("place"),
        lat.alias("lat"),
        lon.alias("lon"),
        F.array(F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat)).alias("point"),
    ).distinct()


def _distance(lat: Column, lon: Column, lat2: Column, lon2: Column) -> Column:
    half = lambda x: F.sin(x / 2) * F.sin(x / 2)
    return 2 * RADIUS_KM * F.asin(F.least(F.lit(1.0), F.sqrt(half(lat - lat2) + F.cos(lat) * F.cos(lat2) * half(lon - lon2))))


def nearest_places(coordinates: DataFrame, k: int = 5) -> DataFrame:
    """The `k` other places nearest to each place: place, rank, near and distance_km.

    Space is cut into cubes, and a place meets only those of its own and the
    adjacent cubes. If fewer than `k` lie within a cube's width, the place meets
    cubes four times as wide, until it has its neighbours or has met all places.
    """
    positions = written(_positions(coordinates), "map-positions")
    open_, results, width = positions, [], _FIRST_WIDTH
    by_distance = Window.partitionBy("place").orderBy("distance_km", "near")
    while True:
        cell = F.transform("point", lambda x: F.floor(x / width))
        around = open_.select("place", "lat", "lon", cell.alias("c"))
        for axis in range(3):
            around = around.withColumn(f"c{axis}", F.explode(F.sequence(F.col("c")[axis] - 1, F.col("c")[axis] + 1)))
        others = positions.select(
            F.col("place").alias("near"), F.col("lat").alias("lat2"), F.col("lon").alias("lon2"), *[F.floor(F.col("point")[a] / width).alias(f"c{a}") for a in range(3)]
        )
        pairs = around.join(others, ["c0", "c1", "c2"]).where(F.col("place") != F.col("near"))
        met = pairs.groupBy("place", "near").agg(F.min(_distance(F.col("lat"), F.col("lon"), F.col("lat2"), F.col("lon2"))).alias("distance_km"))
        everything = width >= 2
        # No place nearer than a cube's width can have been missed.
        if not everything:
            met = met.where(F.col("distance_km") < RADIUS_KM * width)
        ranked = met.withColumn("rank", F.row_number().over(by_distance)).where(F.col("rank") <= k)
        found = written(ranked.withColumn("n", F.count(F.lit(1)).over(Window.partitionBy("place"))), "near-places")
        results.append(found if everything else found.where(F.col("n") == k))
        if everything:
            break
        open_ = written(open_.join(results[-1].select("place").distinct(), "place", "left_anti"), "open-places")
        if open_.isEmpty():
            break
        width *= 4
    return reduce(DataFrame.unionByName, results).drop("n")


def nearest_mapped_places(coordinates: DataFrame, winners: DataFrame, k: int = 5) -> DataFrame:
    """Each place and its `k` nearest with their winning parties; null where there are no votes."""
    won = lambda prefix, party: winners.select(F.struct("district", "subdistrict").alias(prefix), F.col("party").alias(party))
    joined = nearest_places(coordinates, k).join(won("place", "party"), "place", "left").join(won("near", "near_party"), "near", "left")
    return joined.select(
        "place.district", "place.subdistrict", "rank", F.col("near.district").alias("near_district"), F.col("near.subdistrict").alias("near_subdistrict"),
        "distance_km", "party", "near_party",
    )
