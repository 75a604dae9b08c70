"""Air-quality operators on hand-made records."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from stratus.functions.keys import air_station_key
from stratus.operators import air
from stratus.operators.kpi import seed_kpi_lookup
from stratus.operators.quality import failed_delivery_days, null_key_checks
from tests.rows import air_record, air_records

START = "2021-02-01"
BERLIN = "58559b9d8a40d1297344cf50e9c17b19DE"


def base_batch(spark):
    """The base reading and its variations; the values are invented for the test."""
    return air_records(
        spark,
        [
            air_record(),
            air_record(utc="2021-02-01T11:00:00.000Z", value="15"),
            air_record(utc="2021-02-01T23:30:00.000Z", value="20"),
            air_record(value="500", period=("hours", "24")),
            air_record(value="500", period=("hours", "1.0")),
            air_record(value="500", unit="ppm"),
            air_record(value="500", parameter="bc"),
            air_record(utc="2021-01-31T10:00:00.000Z", value="500"),
            air_record(parameter="o3", unit="ppm", value="0.03"),
            air_record(parameter="o3", value="60"),
            air_record(day="2021-02-02", value="100"),
        ],
    )


def flat(df):
    return air.flatten_air_records(df)


def test_station_key_matches_md5_of_joined_text(spark):
    df = spark.createDataFrame([("Mitte", "Berlin", "DE"), ("Mitte", None, "DE"), (None, "Berlin", "DE")], "l string, c string, k string")
    keys = [r[0] for r in df.select(air_station_key(F.col("l"), F.col("c"), F.col("k"))).collect()]
    assert keys[0] == BERLIN
    assert keys[1] == __import__("hashlib").md5("MitteNoneDE".encode()).hexdigest() + "DE"
    assert keys[2] is None


def test_flatten_keeps_text_and_turns_empty_into_null(spark):
    rec = air_record(city="", value="1.0", coords=None, period=None)
    row = flat(air_records(spark, [rec])).collect()[0]
    assert row.city is None and row.latitude is None and row.averaging_unit is None
    assert row.value == "1.0" and row.mobile == "false"


def test_daily_means_follow_the_filters(spark):
    kpi = seed_kpi_lookup(spark)
    batch = flat(base_batch(spark)).where(F.col("delivery_day") == "2021-02-01")
    out = {(r.station_id, r.common_kpi_name, r.common_unit): r for r in air.daily_air_means(batch, kpi, START).collect()}
    assert set(out) == {(BERLIN, "PM25", "µg/m³"), (BERLIN, "O3", "ppm"), (BERLIN, "O3", "µg/m³")}
    assert out[(BERLIN, "PM25", "µg/m³")].data_value == 15.0
    assert out[(BERLIN, "PM25", "µg/m³")].date_ == dt.date(2021, 2, 1)
    assert out[(BERLIN, "O3", "ppm")].data_value == 0.03
    assert out[(BERLIN, "O3", "µg/m³")].observ_time is None


def test_earliest_delivery_wins(spark):
    kpi = seed_kpi_lookup(spark)
    out = air.catch_up_daily_air_means(flat(base_batch(spark)), kpi, START).where(F.col("common_kpi_name") == "PM25").collect()
    assert len(out) == 1 and out[0].data_value == 15.0 and out[0].delivery_day == "2021-02-01"
    ignored = air.air_redeliveries_ignored(flat(base_batch(spark)), kpi, START).collect()
    assert [(r.first_delivery_day, r.n_deliveries, r.max_abs_diff) for r in ignored] == [("2021-02-01", 2, 85.0)]


def test_derived_station_keeps_smallest_pair_and_cuts_name(spark):
    long_name = "L" * 60
    recs = [
        air_record(location=long_name, coords=("10.5", "20.0")),
        air_record(location=long_name, coords=("10.50", "19.0")),
        air_record(location=long_name, coords=None),
    ]
    st = air.derive_air_stations(flat(air_records(spark, recs)), START).collect()
    assert len(st) == 1
    assert (st[0].latitude, st[0].longitude, st[0].elevation) == (10.5, 19.0, -99999.9)
    assert st[0].name == "L" * 50
    assert st[0].station_id.startswith(__import__("hashlib").md5((long_name + "BerlinDE").encode()).hexdigest())
    conflicts = air.station_coordinate_conflicts(flat(air_records(spark, recs)), START).collect()
    assert [(r.n_pairs, r.latitude, r.longitude) for r in conflicts] == [(2, 10.5, 19.0)]


def test_greek_mu_does_not_match(spark):
    recs = [air_record(unit="μg/m³")]  # U+03BC, not the micro sign
    assert air.daily_air_means(flat(air_records(spark, recs)), seed_kpi_lookup(spark), START).count() == 0


def test_missing_values_do_not_count(spark):
    recs = [air_record(value="abc"), air_record(value="NaN"), air_record(value=None), air_record(value="-4")]
    row = air.daily_air_min_max(flat(air_records(spark, recs)), seed_kpi_lookup(spark), START).collect()[0]
    assert (row.min_value, row.max_value, row.n_readings) == (-4.0, -4.0, 1)
    allbad = air.daily_air_means(flat(air_records(spark, recs[:3])), seed_kpi_lookup(spark), START).collect()
    assert allbad[0].data_value is None


def test_medians(spark):
    recs = [air_record(value=v) for v in ("1", "2", "3", "10", "10")]
    kpi = seed_kpi_lookup(spark)
    assert air.daily_air_median(flat(air_records(spark, recs)), kpi, START).collect()[0].median_value == 3.0
    even = [air_record(value=v) for v in ("1", "2", "3", "10")]
    assert air.daily_air_median(flat(air_records(spark, even)), kpi, START).collect()[0].median_value == 2.5
    assert air.approx_daily_air_median(flat(air_records(spark, even)), kpi, START).collect()[0].approx_median == 2.0


def test_gate_lists_failing_days_and_rules(spark):
    kpi = seed_kpi_lookup(spark)
    recs = [
        air_record(day="2021-02-03", location=None),
        air_record(day="2021-02-03", value="abc"),
        air_record(day="2021-02-04", value="NaN", city=None),
        air_record(day="2021-02-05", utc="2021-02-30T10:00:00.000Z"),
        air_record(day="2021-02-06", value=None, city=None),
    ]
    out = sorted((r.delivery_day, r.rule, r.n) for r in failed_delivery_days(flat(air_records(spark, recs)), kpi, START).collect())
    assert out == [
        ("2021-02-03", "bad_value", 1),
        ("2021-02-03", "null_location", 1),
        ("2021-02-04", "bad_value", 1),
        ("2021-02-05", "bad_date", 1),
    ]
    checks = {r.delivery_day: r.passed for r in null_key_checks(flat(air_records(spark, recs))).collect()}
    assert checks == {"2021-02-03": False, "2021-02-04": True, "2021-02-05": True, "2021-02-06": True}


def test_reject_reasons_take_the_first_failure(spark):
    recs = [
        air_record(utc="2021-01-31T10:00:00.000Z", period=None),
        air_record(period=("minutes", "10")),
        air_record(parameter="bc"),
        air_record(location=None),
        air_record(value="NaN"),
        air_record(),
    ]
    out = sorted((r.reason, r.n) for r in air.air_reject_reasons(flat(air_records(spark, recs)), seed_kpi_lookup(spark), START).collect())
    assert out == [("before_history", 1), ("missing_value", 1), ("not_hourly", 1), ("null_key", 1), ("unmapped", 1)]


@pytest.mark.parametrize("day_text, kept", [("2021-02-01T00:00:00Z", True), ("2021-01-31T23:59:59Z", False), (None, False)])
def test_history_cut_uses_the_utc_day_text(spark, day_text, kept):
    df = flat(air_records(spark, [air_record(utc=day_text)]))
    assert air.within_history(df, START).count() == (1 if kept else 0)


def test_station_texts_are_made_distinct_before_they_are_parsed(spark):
    flat = air.flatten_air_records(air_records(spark, [air_record(), air_record(value="12")]))
    stations = air.derive_air_stations_first_delivery(flat, "2021-02-01")
    assert stations.count() == 1
    plan = stations._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Aggregate") == 2 and "md5" not in plan[plan.rindex("Aggregate") :]
