"""Nearest station on the globe, without comparing every pair.

Stations are points on the unit sphere, put into a grid of cubes. Two points no further apart
than a cube's side lie in the same or in touching cubes, so one join on cubes finds the nearest
station within that distance. The few points that find none go on to a coarser grid. The last
grid spans the globe. Neither the poles nor the 180° meridian are borders to it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratus.plans.warehouse import fresh_dir

EARTH_RADIUS_KM = 6371.0
# Sides of the cubes, in radii of the globe: about 64, 250, 1,000 and 4,000 km, then all of it.
CUBE_SIDES = (0.01, 0.04, 0.16, 0.64, 2.01)


def is_placed() -> Column:
    """Predicate: the station's coordinates lie on the globe."""
    return F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180)


def great_circle_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Distance in km on a sphere between points given in degrees."""
    lat1, lon1, lat2, lon2 = (F.radians(c) for c in (lat1, lon1, lat2, lon2))
    h = F.pow(F.sin((lat2 - lat1) / 2), 2) + F.cos(lat1) * F.cos(lat2) * F.pow(F.sin((lon2 - lon1) / 2), 2)
    return 2 * EARTH_RADIUS_KM * F.asin(F.least(F.sqrt(h), F.lit(1.0)))


def _cube(side: float, shifts: Column | None = None) -> Column:
    lat, lon = F.radians("latitude"), F.radians("longitude")
    axes = (F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat))
    at = [F.floor(a / side) for a in axes]
    if shifts is not None:
        at = [a + shifts[i] for i, a in enumerate(at)]
    return F.struct(*[a.cast("long").alias(n) for a, n in zip(at, "xyz")])


def nearest_stations(points: DataFrame, stations: DataFrame) -> DataFrame:
    """(station_id, nearest_id, distance_km): the nearest of ``stations`` for every point.

    Both sides have ``station_id``, ``latitude`` and ``longitude``; rows that
    aren't placed take no part. On equal distance the smallest id wins. A point
    has no row only if there is no station at all."""
    columns = ["station_id", "latitude", "longitude"]
    spark = points.sparkSession
    open_points = points.where(is_placed()).select(*columns)
    targets = stations.where(is_placed()).select(*columns)
    around = F.array(*[F.array(*[F.lit(v) for v in (x, y, z)]) for x in (-1, 0, 1) for y in (-1, 0, 1) for z in (-1, 0, 1)])
    path = fresh_dir(spark, "nearest")
    schema = "station_id string, latitude double, longitude double, best struct<km: double, id: string>"
    found = []
    for side in CUBE_SIDES:
        near = open_points.withColumn("shift", F.explode(around)).withColumn("cube", _cube(side, F.col("shift")))
        held = targets.select(*[F.col(c).alias(f"t_{c}") for c in columns], _cube(side).alias("cube"))
        km = great_circle_km(F.col("latitude"), F.col("longitude"), F.col("t_latitude"), F.col("t_longitude"))
        # Beyond the chord of a cube's side, a nearer station may lie outside the touching cubes.
        reach = float("inf") if side > 2 else 0.999 * EARTH_RADIUS_KM * side
        best = F.struct(km.alias("km"), F.col("t_station_id").alias("id"))
        level = near.join(held, "cube", "left").groupBy(*columns).agg(
            F.min(F.when(F.col("t_station_id").isNotNull() & (km <= reach), best)).alias("best")
        )
        level.write.parquet(f"{path}/{side}")
        level = spark.read.schema(schema).parquet(f"{path}/{side}")
        found.append(level.where(F.col("best").isNotNull()))
        open_points = level.where(F.col("best").isNull()).select(*columns)
        if open_points.isEmpty():
            break
    out = found[0]
    for more in found[1:]:
        out = out.unionByName(more)
    return out.select("station_id", F.col("best.id").alias("nearest_id"), F.col("best.km").alias("distance_km"))
