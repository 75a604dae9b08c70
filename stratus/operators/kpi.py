"""Measure lookup: maps each source's measure name and unit to a common name and unit.

The lookup doubles as an allow-list: measures it does not name drop out of the
inner joins below. It is a fixed, tiny table, so it is always broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

KPI_SCHEMA = StructType(
    [
        StructField("orig_kpi_name", StringType(), False),
        StructField("orig_unit", StringType(), False),
        StructField("common_kpi_name", StringType(), False),
        StructField("common_unit", StringType(), False),
        StructField("source", StringType(), False),
        StructField("description", StringType(), True),
        StructField("factor", DoubleType(), False),
    ]
)

# Measure lookup rows: original name, original unit, common name, common unit,
# source, description, and the factor that turns the original unit into the
# common one. 'µ' is the micro sign U+00B5; ppm and µg/m³ are separate series.
KPI_ROWS = [
    ("PRCP", "1/10mm", "PRCP", "mm", "noaa", "Rain and melted snow of the day", 0.1),
    ("SNOW", "mm", "SNOW", "mm", "noaa", "New snow of the day", 1.0),
    ("SNWD", "mm", "SNWD", "mm", "noaa", "Height of lying snow", 1.0),
    ("TMAX", "1/10°C", "TMAX", "°C", "noaa", "Warmest air of the day", 0.1),
    ("TMIN", "1/10°C", "TMIN", "°C", "noaa", "Coldest air of the day", 0.1),
    ("o3", "ppm", "O3", "ppm", "openaq", "Ozone by volume", 1.0),
    ("co", "ppm", "CO", "ppm", "openaq", "Carbon monoxide by volume", 1.0),
    ("no2", "ppm", "NO2", "ppm", "openaq", "Nitrogen dioxide by volume", 1.0),
    ("so2", "ppm", "SO2", "ppm", "openaq", "Sulphur dioxide by volume", 1.0),
    ("o3", "µg/m³", "O3", "µg/m³", "openaq", "Ozone by mass", 1.0),
    ("pm25", "µg/m³", "PM25", "µg/m³", "openaq", "Fine dust by mass", 1.0),
    ("pm10", "µg/m³", "PM10", "µg/m³", "openaq", "Coarse and fine dust by mass", 1.0),
    ("co", "µg/m³", "CO", "µg/m³", "openaq", "Carbon monoxide by mass", 1.0),
    ("no2", "µg/m³", "NO2", "µg/m³", "openaq", "Nitrogen dioxide by mass", 1.0),
    ("so2", "µg/m³", "SO2", "µg/m³", "openaq", "Sulphur dioxide by mass", 1.0),
]

# Key of the lookup table.
KPI_KEY = ("orig_kpi_name", "orig_unit", "source")


def seed_kpi_lookup(spark: SparkSession, source: str | None = None) -> DataFrame:
    """The measure lookup as a DataFrame, optionally only one source's rows."""
    df = spark.createDataFrame(KPI_ROWS, KPI_SCHEMA)
    if source is not None:
        df = df.where(F.col("source") == source)
    return df


def map_kpi_by_name(raw: DataFrame, kpi: DataFrame) -> DataFrame:
    """Attach common name, unit and factor to raw weather rows by measure code.

    ``element`` must equal a noaa ``orig_kpi_name`` exactly (case-sensitive,
    untrimmed); unmapped codes drop. Raw columns are kept unchanged.
    """
    lookup = kpi.where(F.col("source") == "noaa").select(
        F.col("orig_kpi_name").alias("_kpi_name"), "common_kpi_name", "common_unit", "factor"
    )
    joined = raw.join(F.broadcast(lookup), raw["element"] == lookup["_kpi_name"], "inner")
    return joined.select(*raw.columns, "common_kpi_name", "common_unit", "factor")


def tag_mapped(flat: DataFrame, kpi: DataFrame) -> DataFrame:
    """Air readings with ``is_mapped``: whether the lookup knows their parameter and unit."""
    lookup = kpi.where(F.col("source") == "openaq").select(
        F.col("orig_kpi_name").alias("_kpi_name"), F.col("orig_unit").alias("_kpi_unit")
    )
    cond = (flat["parameter"] == lookup["_kpi_name"]) & (flat["unit"] == lookup["_kpi_unit"])
    tagged = flat.join(F.broadcast(lookup), cond, "left")
    return tagged.select(*flat.columns, F.col("_kpi_name").isNotNull().alias("is_mapped"))


def map_kpi_by_name_unit(flat: DataFrame, kpi: DataFrame, with_factor: bool = False) -> DataFrame:
    """Attach common name and unit to air readings matched on (parameter, unit).

    The match is byte for byte, so pm25 in ppm, Greek-mu units and unknown
    parameters drop. ``with_factor`` adds the factor that turns a reading into the common unit.
    """
    lookup = kpi.where(F.col("source") == "openaq").select(
        F.col("orig_kpi_name").alias("_kpi_name"),
        F.col("orig_unit").alias("_kpi_unit"),
        "common_kpi_name",
        "common_unit",
        "factor",
    )
    cond = (flat["parameter"] == lookup["_kpi_name"]) & (flat["unit"] == lookup["_kpi_unit"])
    joined = flat.join(F.broadcast(lookup), cond, "inner")
    return joined.select(*flat.columns, "common_kpi_name", "common_unit", *["factor"][: int(with_factor)])
