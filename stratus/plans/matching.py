"""Air quality beside the weather of the same day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratus.operators.merge import broadcast_bounded
from stratus.plans.nearest import nearest_stations
from stratus.plans.warehouse import Warehouse
from stratus.schemas import FACT_KEY

WEATHER_COLUMNS = {"tmax_c": "TMAX", "tmin_c": "TMIN", "prcp_mm": "PRCP"}


def match_air_with_weather(wh: Warehouse) -> DataFrame:
    """Every daily air mean with the day's temperatures and precipitation at the nearest
    weather station that has any facts, and its distance.

    Means of stations without usable coordinates keep their row, without weather."""
    facts = wh.fact_rows()
    air, weather = facts.where(F.col("source") == "openaq"), facts.where(F.col("source") == "noaa")
    stations = wh.stations()
    observed = stations.where(F.col("source") == "noaa").join(weather.select("station_id").distinct(), "station_id", "left_semi")
    nearest = nearest_stations(stations.where(F.col("source") == "openaq"), observed)
    nearest = nearest.withColumnRenamed("nearest_id", "weather_station_id")

    used = broadcast_bounded(nearest.select(F.col("weather_station_id").alias("station_id")).distinct())
    measures = weather.where(F.col("common_kpi_name").isin(list(WEATHER_COLUMNS.values()))).join(used, "station_id", "left_semi")
    days = measures.groupBy(F.col("station_id").alias("weather_station_id"), "date_").agg(
        *[F.max(F.when(F.col("common_kpi_name") == kpi, F.col("data_value"))).alias(c) for c, kpi in WEATHER_COLUMNS.items()]
    )
    matched = air.join(broadcast_bounded(nearest), "station_id", "left").join(days, ["weather_station_id", "date_"], "left")
    return matched.select(*FACT_KEY, "data_value", "weather_station_id", "distance_km", *WEATHER_COLUMNS)
