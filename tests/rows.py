"""Builders of small raw inputs for the tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from stratus.schemas import AIR_RECORD_SCHEMA, WEATHER_ROWS_SCHEMA

ARRIVED = dt.datetime(2021, 3, 1, 12, 0, 0)


def weather_rows(spark: SparkSession, lines: list[str], arrived: dt.datetime = ARRIVED) -> DataFrame:
    """Staged weather rows from comma-separated lines (an empty field is NULL)."""
    rows = []
    for i, line in enumerate(lines):
        f = [x if x != "" else None for x in line.split(",")]
        f += [None] * (8 - len(f))
        rows.append((*f, f"wx/by_year/{(f[1] or '2021')[:4]}.csv.gz", arrived + dt.timedelta(seconds=i)))
    return spark.createDataFrame(rows, WEATHER_ROWS_SCHEMA)


def air_record(
    day: str = "2021-02-01",
    utc: str = "2021-02-01T10:00:00.000Z",
    parameter: str = "pm25",
    value: str | None = "10",
    unit: str = "µg/m³",
    location: str | None = "Mitte",
    city: str | None = "Berlin",
    country: str | None = "DE",
    coords: tuple | None = ("52.52", "13.405"),
    period: tuple | None = ("hours", "1"),
    file: str | None = None,
):
    return (
        day,
        file or f"airq/{day}/part-0.ndjson.gz",
        (utc, utc),
        parameter,
        value,
        unit,
        location,
        city,
        country,
        coords,
        "Demo",
        "government",
        "false",
        period,
    )


def air_records(spark: SparkSession, records: list[tuple]) -> DataFrame:
    return spark.createDataFrame(records, AIR_RECORD_SCHEMA)
