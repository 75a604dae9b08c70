"""Fixed schemas and fixed-width layouts of the raw feeds and warehouse tables.

Schemas are never inferred: every raw leaf is text, and typing is the work of
the conform operators.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DateType,
    DoubleType,
    IntegerType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _strings(*names: str) -> list[StructField]:
    return [StructField(n, StringType(), True) for n in names]


# Positional columns of a headerless weather year file line.
WEATHER_CSV_COLUMNS = (
    "id", "date_", "element", "data_value", "m_flag", "q_flag", "s_flag", "observ_time",
)
WEATHER_CSV_SCHEMA = StructType(_strings(*WEATHER_CSV_COLUMNS))

# Staged weather rows: the eight fields plus the year file and the append time.
WEATHER_ROWS_SCHEMA = StructType(
    _strings(*WEATHER_CSV_COLUMNS, "src_file") + [StructField("arrived_at", TimestampType(), True)]
)

# Nested air-quality record as delivered, one JSON object per line; every leaf is text.
AIR_JSON_SCHEMA = StructType(
    [
        StructField("date", StructType(_strings("utc", "local")), True),
        *_strings("parameter", "value", "unit", "location", "city", "country"),
        StructField("coordinates", StructType(_strings("latitude", "longitude")), True),
        *_strings("sourceName", "sourceType", "mobile"),
        StructField("averagingPeriod", StructType(_strings("unit", "value")), True),
    ]
)

# Air records as read from the day folders: delivery day and file, then the record.
AIR_RECORD_SCHEMA = StructType(_strings("delivery_day", "file_name") + AIR_JSON_SCHEMA.fields)

# The fifteen flattened text fields of an air reading, in staging order.
FLAT_AIR_FIELDS = (
    "date_utc", "date_local", "parameter", "value", "unit", "location", "city", "country",
    "latitude", "longitude", "source_name", "source_type", "mobile",
    "averaging_unit", "averaging_value",
)
FLAT_AIR_COLUMNS = ("delivery_day", "file_name") + FLAT_AIR_FIELDS

# Fixed-width layouts: (field, 0-based start). A field ends where the next starts;
# the last one ends at LINE_END.
LINE_END = 255
STATION_LAYOUT = (
    ("id", 0), ("latitude", 11), ("longitude", 20), ("elevation", 30), ("state", 37),
    ("name", 40), ("gsn_flag", 71), ("hcn_crn_flag", 75), ("wmo_id", 79),
)
INVENTORY_LAYOUT = (
    ("id", 0), ("latitude", 11), ("longitude", 20), ("element", 30),
    ("from_year", 35), ("until_year", 40),
)
COUNTRY_LAYOUT = (("country_id", 0), ("country", 3))

# Daily fact table of the warehouse (long format, one row per station, day and measure).
FACT_KEY = ("station_id", "date_", "common_kpi_name", "common_unit")
FACT_COLUMNS = (
    "station_id", "source", "date_", "common_kpi_name", "common_unit", "data_value", "observ_time",
)
FACT_SCHEMA = StructType(
    [
        StructField("station_id", StringType(), True),
        StructField("source", StringType(), True),
        StructField("date_", DateType(), True),
        StructField("common_kpi_name", StringType(), True),
        StructField("common_unit", StringType(), True),
        StructField("data_value", DoubleType(), True),
        StructField("observ_time", StringType(), True),
    ]
)

STATION_COLUMNS = (
    "station_id", "source", "latitude", "longitude", "elevation", "country_id", "name",
)
STATION_SCHEMA = StructType(
    [
        StructField("station_id", StringType(), True),
        StructField("source", StringType(), True),
        StructField("latitude", DoubleType(), True),
        StructField("longitude", DoubleType(), True),
        StructField("elevation", DoubleType(), True),
        StructField("country_id", StringType(), True),
        StructField("name", StringType(), True),
    ]
)

COUNTRY_COLUMNS = ("country_id", "country", "source")
COUNTRY_SCHEMA = StructType(_strings(*COUNTRY_COLUMNS))

INVENTORY_KEY = ("station_id", "common_kpi_name", "common_unit")
INVENTORY_COLUMNS = (
    "station_id", "source", "common_kpi_name", "common_unit", "from_year", "until_year",
)
INVENTORY_SCHEMA = StructType(
    _strings("station_id", "source", "common_kpi_name", "common_unit")
    + [StructField("from_year", IntegerType(), True), StructField("until_year", IntegerType(), True)]
)

REPORT_COLUMNS = (
    "station_id", "month", "max_tmax_c", "min_tmin_c", "avg_tmax_c", "avg_tmin_c", "sum_prcp",
)
