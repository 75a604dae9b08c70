"""What happens on the next run: grown tables, repaired deliveries, new measures, and reports."""

from __future__ import annotations

import datetime as dt

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from stratus.functions.numbers import strict_double
from stratus.operators.kpi import KPI_SCHEMA
from stratus.operators.quality import Check, CheckFailed, enforce_checks, run_checks
from stratus.operators.reports import air_daily_report, monthly_climate_report
from stratus.plans.air_loads import load_air_quality
from stratus.plans.reports import materialize
from stratus.plans.warehouse import Warehouse, fresh_dir
from stratus.plans.weather_loads import load_weather_facts
from stratus.schemas import FACT_SCHEMA, STATION_SCHEMA
from stratus.sources.delimited import read_delimited
from tests.rows import air_record, air_records, weather_rows


def test_a_repaired_delivery_day_loads(spark):
    wh = Warehouse.fresh(spark, "test-repair")
    # A made-up value that is not a number fails the day; so does another day.
    load_air_quality(wh, air_records(spark, [air_record(day="2021-02-01", value="abc"), air_record(day="2021-02-02", location=None)]))
    assert wh.facts().count() == 0 and wh.failed_days().count() == 2
    load_air_quality(wh, air_records(spark, [air_record(day="2021-02-01", value="12")]))
    assert [r.data_value for r in wh.facts().collect()] == [12.0]
    assert wh.stations().count() == 1
    assert [r.delivery_day for r in wh.failed_days().collect()] == ["2021-02-02"]


def test_a_stored_lookup_row_adds_a_measure(spark):
    wh = Warehouse.fresh(spark, "test-lookup")
    wh.append("kpi_names", spark.createDataFrame([("AWND", "1/100m/s", "AWND", "m/s", "noaa", None, 0.01)], KPI_SCHEMA))
    load_weather_facts(wh, weather_rows(spark, ["GMX00000001,20210301,AWND,25", "GMX00000001,20210301,TMAX,203"]))
    assert {r.common_kpi_name: r.data_value for r in wh.facts().collect()} == {"AWND": 0.25, "TMAX": 20.3}


@pytest.mark.parametrize("text", ["NaN", "Infinity", "12d", "x"])
def test_coordinates_must_be_finite_numbers(spark, text):
    with pytest.raises(PySparkException):
        spark.createDataFrame([(text,)], "c string").select(strict_double(F.col("c"), "latitude")).collect()


def test_a_wrong_field_count_fails_even_a_count(spark):
    path = fresh_dir(spark, "test-fields")
    spark.createDataFrame([("a,b,c",), ("a,b",)], "value string").write.text(path)
    with pytest.raises((PySparkException, Py4JJavaError)):
        read_delimited(spark, path, ["x", "y", "z"]).count()


def test_monthly_report_of_hand_computed_rows(spark):
    day = lambda d: dt.date(2021, 3, d)
    facts = [("A", "noaa", day(1), "TMAX", "°C", 10.0, None), ("A", "noaa", day(2), "TMAX", "°C", 14.0, None), ("A", "noaa", day(2), "TMIN", "°C", -3.0, None), ("A", "noaa", dt.date(2021, 4, 1), "SNOW", "mm", 5.0, None), ("B", "noaa", day(1), "PRCP", "mm", 1.5, None), ("B", "noaa", day(3), "PRCP", "mm", 2.0, None), ("C", "noaa", day(1), "TMAX", "°C", 1.0, None)]
    station = lambda i, country: {f.name: {"station_id": i, "country_id": country}.get(f.name) for f in STATION_SCHEMA.fields}
    stations = spark.createDataFrame([tuple(station(i, c).values()) for i, c in (("A", "GM"), ("B", "GM"), ("C", "US"))], STATION_SCHEMA)
    report = monthly_climate_report(spark.createDataFrame(facts, FACT_SCHEMA), stations, "GM")
    assert sorted(map(tuple, report.collect())) == [
        ("A", dt.date(2021, 3, 1), 14.0, -3.0, 12.0, -3.0, 0.0),
        ("A", dt.date(2021, 4, 1), -9999.0, -9999.0, -9999.0, -9999.0, 0.0),
        ("B", dt.date(2021, 3, 1), -9999.0, -9999.0, -9999.0, -9999.0, 3.5),
    ]


def test_air_report_of_hand_computed_rows(spark):
    fact = lambda d, kpi, unit, value: ("A", "openaq", dt.date(2021, 3, d), kpi, unit, value, None)
    facts = [fact(1, "PM25", "µg/m³", 15.0), fact(2, "PM25", "µg/m³", 16.0), fact(3, "PM25", "µg/m³", None), fact(1, "O3", "ppm", 200.0), fact(1, "CO", "µg/m³", None)]
    station = {f.name: {"station_id": "A", "country_id": "GM"}.get(f.name) for f in STATION_SCHEMA.fields}
    report = air_daily_report(spark.createDataFrame(facts, FACT_SCHEMA), spark.createDataFrame([tuple(station.values())], STATION_SCHEMA))
    month = dt.date(2021, 3, 1)
    assert sorted(map(tuple, report.collect())) == [
        ("A", month, "CO", "µg/m³", None, None, 0, 0),
        ("A", month, "O3", "ppm", 200.0, 200.0, 1, None),
        ("A", month, "PM25", "µg/m³", 15.5, 16.0, 2, 1),
    ]


def test_a_crashed_first_report_is_built_again(spark):
    wh = Warehouse.fresh(spark, "test-report")
    spark.range(1).write.parquet(wh.path("reports/r/v=1"))  # written, but never committed
    assert materialize(wh, "r", spark.range(5), refresh=False).count() == 5
    assert materialize(wh, "r", spark.range(7), refresh=False).count() == 5
    assert materialize(wh, "r", spark.range(7)).count() == 7


def test_the_gate_takes_the_results_of_checks(spark):
    rows = spark.createDataFrame([(1,)], "n long")
    with pytest.raises(CheckFailed):
        enforce_checks(run_checks([Check("one", rows)]).drop("_order"))
