"""Each business's nearest competitor, exactly, by a grid that widens where businesses are sparse.

Points on the sphere are placed in cubes of eleven sizes, each four times the one before. In every cube,
every category has two known places, its first and its last. The nearest of these to a business, over its
categories and all cube sizes, bounds how far its nearest rival can be; the business then searches only
the eight cubes around it that are just large enough to cover this distance.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewright.plans.reviews import CATEGORY_ROWS_SQL, category_rows
from tablewright.sources.tables import read_table

#: Mean radius of the earth in kilometres.
RADIUS_KM = 6371.0088
#: Sizes of cubes, in radii: from one that holds the whole sphere down to 24 metres.
LEVELS = 11
_SIDE, _SHRINK = 4.0, 4.0


def half_chord_squared(lat: Column, lon: Column, other_lat: Column, other_lon: Column) -> Column:
    """Square of half the straight distance between two points in degrees, in radii."""
    north = F.pow(F.sin(F.radians(other_lat - lat) / 2), 2)
    east = F.pow(F.sin(F.radians(other_lon - lon) / 2), 2)
    return F.least(F.lit(1.0), north + F.cos(F.radians(lat)) * F.cos(F.radians(other_lat)) * east)


def _cube(level: Column, shift: float = 0.0) -> list[Column]:
    """Number of the cube of size ``level`` that holds the point (x, y, z), along each axis."""
    return [F.floor((F.col(axis) + 1) * F.pow(F.lit(_SHRINK), level) / _SIDE - shift) for axis in "xyz"]


def nearest_rivals(businesses: DataFrame) -> DataFrame:
    """For each open business the nearest other open one that shares a category.

    Returns business_id, stars, rival_id, distance_km and rival_stars, the last three null without a rival. Of several at
    the same distance the smallest id counts. Businesses at one place are reduced to the first two per category before
    anything is joined, so a crowded building costs no more than a lone shop.
    """
    lat, lon = F.radians("latitude"), F.radians("longitude")
    open_ = businesses.filter("is_open = 1").select(
        "business_id",
        "latitude",
        "longitude",
        (F.cos(lat) * F.cos(lon)).alias("x"),
        (F.cos(lat) * F.sin(lon)).alias("y"),
        F.sin(lat).alias("z"),
    )
    categories = category_rows(businesses.filter("is_open = 1").select("business_id", "categories"))
    members = open_.join(categories, "business_id")
    place = ["category", "latitude", "longitude"]
    first_two = F.row_number().over(Window.partitionBy(*place).orderBy("business_id"))
    places = (
        members.withColumn("turn", first_two)
        .filter("turn <= 2")
        .groupBy(*place)
        .agg(F.min("business_id").alias("first"), F.max("business_id").alias("second"), *(F.first(axis).alias(axis) for axis in "xyz"))
    )
    # Rivals at the same place.
    same = members.join(places.select(*place, "first", "second"), place)
    same = same.withColumn("rival_id", F.when(F.col("business_id") != F.col("first"), F.col("first")).otherwise(F.col("second")))
    same = same.filter("rival_id <> business_id").groupBy("business_id").agg(F.min("rival_id").alias("rival_id"))
    same = same.withColumn("distance", F.lit(0.0))
    apart = members.join(same, "business_id", "left_anti")
    # How far the nearest rival can be.
    levels = F.explode(F.sequence(F.lit(0), F.lit(LEVELS - 1))).alias("level")
    cube = F.struct(*(c.alias(axis) for axis, c in zip("xyz", _cube(F.col("level"))))).alias("cube")
    located = places.select("*", levels).select("*", cube)
    spot = F.struct("latitude", "longitude")
    known = located.groupBy("category", "level", "cube").agg(F.min(spot).alias("least"), F.max(spot).alias("most"))
    known = known.filter("least <> most")
    ends = [half_chord_squared(F.col("latitude"), F.col("longitude"), F.col(f"{e}.latitude"), F.col(f"{e}.longitude")) for e in ("least", "most")]
    here = F.struct("latitude", "longitude")
    reach = F.least(*(F.when(F.col(e) != here, d) for e, d in zip(("least", "most"), ends)))
    reaches = (
        apart.select("*", levels)
        .select("business_id", "category", "latitude", "longitude", "level", cube)
        .join(known, ["category", "level", "cube"])
        .groupBy("business_id")
        .agg(F.min(reach).alias("reach"))
    )
    # Two cubes per axis cover half a cube's side in every direction; the margin is for rounding.
    chord = 2 * F.sqrt("reach") * (1 + 1e-9) + 1e-12
    level = F.greatest(F.lit(0), F.least(F.lit(LEVELS - 1), F.floor(F.log(_SIDE / 2 / chord) / F.log(F.lit(_SHRINK))))).cast("int")
    searches = apart.join(reaches, "business_id").withColumn("level", level)
    lower = _cube(F.col("level"), 0.5)
    corners = [
        F.struct(*((c + (corner >> k & 1)).alias(axis) for k, (axis, c) in enumerate(zip("xyz", lower)))) for corner in range(8)
    ]
    searches = searches.select("business_id", "category", "level", "latitude", "longitude", F.explode(F.array(*corners)).alias("cube"))
    candidates = located.select("category", "level", "cube", F.col("first").alias("rival_id"), F.col("latitude").alias("lat"), F.col("longitude").alias("lon"))
    far = half_chord_squared(F.col("latitude"), F.col("longitude"), F.col("lat"), F.col("lon"))
    found = (
        searches.join(candidates, ["category", "level", "cube"])
        .filter("latitude <> lat or longitude <> lon")
        .groupBy("business_id")
        .agg(F.min(F.struct(far.alias("distance"), "rival_id")).alias("best"))
        .select("business_id", "best.rival_id", "best.distance")
    )
    nearest = reduce(DataFrame.unionByName, [found, same])
    stars = businesses.select(F.col("business_id").alias("rival_id"), F.col("stars").alias("rival_stars"))
    return (
        businesses.filter("is_open = 1")
        .select("business_id", "stars")
        .join(nearest, "business_id", "left")
        .join(stars, "rival_id", "left")
        .select("business_id", "stars", "rival_id", (2 * RADIUS_KM * F.asin(F.sqrt("distance"))).alias("distance_km"), "rival_stars")
    )


def business_nearest_rival(spark: SparkSession, base_dir: str) -> DataFrame:
    """The nearest rival of every open business."""
    columns = ["business_id", "is_open", "categories", "latitude", "longitude", "stars"]
    return nearest_rivals(read_table(spark, base_dir, "businesses").select(*columns))


NEAREST_RIVAL_SQL = f"""
WITH places AS (
    SELECT business_id, category, stars, latitude, longitude
    FROM businesses JOIN ({CATEGORY_ROWS_SQL}) USING (business_id) WHERE is_open = 1
),
pairs AS (
    SELECT a.business_id, b.business_id AS rival_id, b.stars AS rival_stars,
           2 * {RADIUS_KM} * asin(sqrt(least(1, pow(sin(radians(b.latitude - a.latitude) / 2), 2)
               + cos(radians(a.latitude)) * cos(radians(b.latitude)) * pow(sin(radians(b.longitude - a.longitude) / 2), 2)))) AS distance_km
    FROM places a JOIN places b ON a.category = b.category AND a.business_id <> b.business_id
),
nearest AS (SELECT *, row_number() OVER (PARTITION BY business_id ORDER BY distance_km, rival_id) AS place FROM pairs)
SELECT b.business_id, b.stars, n.rival_id, n.distance_km, n.rival_stars
FROM businesses b LEFT JOIN nearest n ON n.business_id = b.business_id AND n.place = 1 WHERE b.is_open = 1
"""
