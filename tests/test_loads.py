"""Warehouse loads: reruns add nothing, gates write nothing, split loads equal one load."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from stratus.operators.merge import upsert
from stratus.operators.quality import CheckFailed
from stratus.plans.air_loads import load_air_quality
from stratus.plans.warehouse import Warehouse
from stratus.plans.weather_loads import load_weather_dimensions, load_weather_facts
from stratus.schemas import INVENTORY_SCHEMA
from tests.rows import air_record, air_records, weather_rows
from tests.test_weather import LINES


def keys(df):
    return sorted((r.station_id, str(r.date_), r.common_kpi_name, r.common_unit, r.data_value) for r in df.collect())


def test_weather_load_is_idempotent_and_resumes(spark):
    wh = Warehouse.fresh(spark, "test-wx")
    first = load_weather_facts(wh, weather_rows(spark, LINES), history_start="2021-02-01")
    assert first.added.count() == 8
    again = load_weather_facts(wh, weather_rows(spark, LINES), history_start="2021-02-01")
    assert again.resume == dt.date(2021, 2, 3)
    assert again.added.count() == 0
    assert wh.fact_rows().count() == 8
    years = {r.year for r in wh.facts().select("year").distinct().collect()}
    assert years == {2021}


def test_weather_gate_failure_writes_nothing(spark):
    wh = Warehouse.fresh(spark, "test-wx-gate")
    with pytest.raises(CheckFailed):
        load_weather_facts(wh, weather_rows(spark, LINES + ["GME00000001,20210203,TMAX,12x"]))
    assert wh.fact_rows().count() == 0


def test_history_start_cuts_old_days_and_lookback_catches_late_lines(spark):
    wh = Warehouse.fresh(spark, "test-wx-late")
    load_weather_facts(wh, weather_rows(spark, LINES + ["GME00000001,20210131,TMAX,1"]), history_start="2021-02-01")
    assert wh.fact_rows().where(F.col("date_") < F.lit(dt.date(2021, 2, 1))).count() == 0
    late = weather_rows(spark, ["GME00000002,20210202,TMAX,10", "GME00000001,20210202,TMAX,1"])
    without = load_weather_facts(wh, late, history_start="2021-02-01")
    assert without.added.count() == 0  # both days are before the resume date
    with_lookback = load_weather_facts(wh, late, history_start="2021-02-01", lookback_days=7)
    assert keys(with_lookback.added) == [("GME00000002", "2021-02-02", "TMAX", "°C", 1.0)]


def _air(spark, days):
    recs = []
    for d in days:
        recs += [air_record(day=d, value="10"), air_record(day=d, value="30", utc="2021-02-01T12:00:00.000Z")]
    recs.append(air_record(day="2021-02-03", location=None))  # fails its day's gate
    return air_records(spark, recs)


def test_air_load_split_by_days_equals_one_load(spark):
    days = ["2021-02-01", "2021-02-02", "2021-02-03", "2021-02-04"]
    one = Warehouse.fresh(spark, "test-air-one")
    load_air_quality(one, _air(spark, days))
    split = Warehouse.fresh(spark, "test-air-split")
    for d in days:
        load_air_quality(split, _air(spark, days).where(F.col("delivery_day") == d))
    assert keys(one.fact_rows()) == keys(split.fact_rows())
    rerun = load_air_quality(one, _air(spark, days))
    assert rerun.added.count() == 0
    failed = {(r.delivery_day, r.rule) for r in one.failed_days().collect()}
    assert failed == {("2021-02-03", "null_location")}
    assert one.stations().count() == 1


def test_upsert_takes_new_years_even_null(spark):
    target = spark.createDataFrame([("A", "noaa", "TMAX", "°C", 1950, 2020), ("B", "noaa", "TMAX", "°C", 1960, 2020)], INVENTORY_SCHEMA)
    batch = spark.createDataFrame([("A", "noaa", "TMAX", "°C", 2000, None), ("C", "noaa", "PRCP", "mm", 1990, 2022)], INVENTORY_SCHEMA)
    out = {r.station_id: (r.from_year, r.until_year) for r in upsert(target, batch, ["station_id", "common_kpi_name", "common_unit"], ["from_year", "until_year"]).collect()}
    assert out == {"A": (2000, None), "B": (1960, 2020), "C": (1990, 2022)}


def test_upsert_with_repeated_key_fails_and_changes_nothing(spark):
    wh = Warehouse.fresh(spark, "test-upsert")
    target = spark.createDataFrame([("A", "noaa", "TMAX", "°C", 1950, 2020)], INVENTORY_SCHEMA)
    wh.replace("inventory", target)
    batch = spark.createDataFrame([("A", "noaa", "TMAX", "°C", 2000, 2021), ("A", "noaa", "TMAX", "°C", 2001, 2021)], INVENTORY_SCHEMA)
    with pytest.raises(Exception, match="repeated key"):
        wh.replace("inventory", upsert(wh.inventory(), batch, ["station_id", "common_kpi_name", "common_unit"], ["from_year", "until_year"]))
    assert [(r.from_year, r.until_year) for r in wh.inventory().collect()] == [(1950, 2020)]


def _lines(spark, rows):
    return spark.createDataFrame(rows, "line string, file_modified timestamp")


def test_dimension_versions_first_wins_and_rerun_is_noop(spark):
    v1, v2 = dt.datetime(2021, 1, 20, 3, 0), dt.datetime(2022, 9, 14, 3, 0)
    stations = _lines(
        spark,
        [
            ("GME00000001  52.5200   13.4050   34.0    NORDFELD", v1),
            ("GME00000001  52.5200   13.4050   34.0    RENAMED", v2),
            ("GME00000002  47.4200   10.9850 2960.0    BERG", v2),
        ],
    )
    inventory = _lines(
        spark,
        [
            ("GME00000001  52.5200   13.4050 TMAX 1950 2021", v1),
            ("GME00000001  52.5200   13.4050 TMAX 1950 2022", v2),
            ("GME00000001  52.5200   13.4050 PRCP 1960", v2),
        ],
    )
    countries = _lines(spark, [("GM Germany", v1), ("   Nowhere", v2)])  # second version lacks a code
    wh = Warehouse.fresh(spark, "test-dims")
    result = load_weather_dimensions(wh, stations, inventory, countries)
    names = {r.station_id: r.name for r in wh.stations().collect()}
    assert names == {"GME00000001": "NORDFELD", "GME00000002": "BERG"}
    inv = {(r.common_kpi_name, r.from_year, r.until_year) for r in wh.inventory().collect()}
    assert inv == {("TMAX", 1950, 2022), ("PRCP", 1960, None)}
    assert [r.country_id for r in wh.countries().collect()] == ["GM"]
    assert [p for p, _, _ in result.failed] == ["wx/countries.txt"]
    again = load_weather_dimensions(wh, stations, inventory, countries)
    assert again.taken == [] or all(p == "wx/countries.txt" for p, _ in again.taken)
    assert wh.stations().count() == 2


def test_faulty_dimension_version_leaves_the_others_stored(spark):
    v1, v2, v3 = (dt.datetime(2021, m, 20, 3, 0) for m in (1, 2, 3))
    stations = _lines(
        spark,
        [
            ("GME00000001  52.5200   13.4050   34.0    NORDFELD", v1),
            ("GME00000002  NaN       13.4050   34.0    NOWHERE", v2),
            ("GME00000003  47.4200   10.9850 2960.0    BERG", v3),
        ],
    )
    inventory = _lines(
        spark,
        [
            ("GME00000001  52.5200   13.4050 TMAX 1950 2021", v1),
            ("GME00000001  52.5200   13.4050 TMAX 19x0 2022", v2),
        ],
    )
    countries = _lines(spark, [("GM Germany", v1)])
    wh = Warehouse.fresh(spark, "test-dims-faulty")
    load_weather_dimensions(wh, stations, inventory, countries, run_days={("wx/stations.txt", v3): dt.date(2021, 4, 1)})
    assert {r.station_id for r in wh.stations().collect()} == {"GME00000001", "GME00000003"}
    assert [r.until_year for r in wh.inventory().collect()] == [2021]
    rejected = {(r.path, r.modified_at, r.reason) for r in wh.rejected_versions().collect()}
    assert rejected == {("wx/stations.txt", v2, "invalid latitude"), ("wx/inventory.txt", v2, "invalid from_year")}
    days = {(r.path, r.modified_at): r.run_day for r in wh.manifest().collect()}
    assert days[("wx/stations.txt", v3)] == dt.date(2021, 4, 1) and days[("wx/stations.txt", v1)] == v1.date()


def test_dimension_refresh_takes_a_late_version_one_run_later(spark):
    from stratus.plans.dimension_refresh import refresh_dimensions

    early, late = dt.datetime(2021, 2, 1, 23), dt.datetime(2021, 2, 3, 23, 0, 0, 1)
    paths = {
        "wx/stations.txt": "GME00000001  52.5200   13.4050   34.0    NORDFELD",
        "wx/inventory.txt": "GME00000001  52.5200   13.4050 TMAX 1950 2021",
        "wx/countries.txt": "GM Germany",
    }
    listing = spark.createDataFrame([(p, v, 1) for p in paths for v in (early, late)], "path string, modified_at timestamp, size_bytes long")
    lines = {p: _lines(spark, [(line, early), (line, late)]) for p, line in paths.items()}
    wh = Warehouse.fresh(spark, "test-dims-refresh")
    taken = refresh_dimensions(wh, listing, lines, dt.date(2021, 1, 1), dt.date(2021, 2, 28), dt.time(23))
    expected = {(p, v, d) for p in paths for v, d in ((early, dt.date(2021, 2, 1)), (late, dt.date(2021, 2, 4)))}
    assert {tuple(r) for r in taken.collect()} == expected
    assert {(r.path, r.modified_at, r.run_day) for r in wh.manifest().collect()} == expected


def test_failing_configured_check_stops_a_weather_load(spark):
    from stratus.operators.quality import Check, count_nulls

    wh = Warehouse.fresh(spark, "test-weather-checks")
    batch = weather_rows(spark, ["GME00000001,20210201,TMAX,5"])
    with pytest.raises(CheckFailed, match="has_s_flag"):
        load_weather_facts(wh, batch, checks=lambda rows: [Check("has_s_flag", count_nulls(rows, "s_flag"))])
    assert wh.facts().isEmpty()
    load_weather_facts(wh, batch, checks=lambda rows: [Check("has_id", count_nulls(rows, "id"))])
    assert wh.facts().count() == 1


def test_files_count_as_taken_only_after_their_load(spark):
    from stratus.plans.changed_files import take_changed_files

    wh = Warehouse.fresh(spark, "test-taken")
    listing = spark.createDataFrame([("a", dt.datetime(2021, 1, 1), 1), ("b", dt.datetime(2021, 1, 3), 1)], "path string, modified_at timestamp, size_bytes long")
    seen = []

    def fail(files):
        raise OSError("made-up fault")

    def load(files):
        seen.append(sorted(r.path for r in files.collect()))

    with pytest.raises(OSError):
        take_changed_files(wh, listing, "2021-01-02", fail)
    for day in ("2021-01-02", "2021-01-04", "2021-01-05"):
        take_changed_files(wh, listing, day, load)
    assert seen == [["a"], ["b"], []]


def test_seeding_the_lookup_twice_adds_nothing(spark):
    wh = Warehouse.fresh(spark, "test-kpi")
    wh.seed_kpi_names("noaa")
    wh.seed_kpi_names("noaa")
    wh.seed_kpi_names()
    assert wh.kpi_names().count() == 15


def _write(path: str, text: str, gz: bool = False) -> None:
    import gzip
    import os

    os.makedirs(os.path.dirname(path), exist_ok=True)
    opener = gzip.open if gz else open
    with opener(path, "wt", encoding="utf-8") as f:
        f.write(text)


def test_loads_straight_from_files(spark):
    from stratus.plans.warehouse import fresh_dir
    from stratus.plans.weather_loads import load_dimension_files, load_weather_files

    root = fresh_dir(spark, "test-files").replace("file:", "")
    _write(f"{root}/wx/stations.txt", "GME00000001  52.5200   13.4050   34.0    NORDFELD\n")
    _write(f"{root}/wx/inventory.txt", "GME00000001  52.5200   13.4050 TMAX 1950 2021\n")
    _write(f"{root}/wx/countries.txt", "GM Germany\n")
    _write(f"{root}/wx/by_year/2020.csv.gz", "GME00000001,20201231,TMAX,5,,,,\n", gz=True)
    _write(f"{root}/wx/by_year/2021.csv.gz", "\n".join(LINES) + "\n", gz=True)
    wh = Warehouse.fresh(spark, "test-files-wh")
    first = load_dimension_files(wh, root)
    assert len(first.taken) == 3 and wh.stations().count() == 1
    assert load_dimension_files(wh, root).taken == []  # unchanged files are not taken again
    load = load_weather_files(wh, root, "2021-02-10", history_start="2021-02-01")
    assert load.added.count() == 8


def test_checks_configured_as_sql(spark):
    from stratus.operators.quality import Check, enforce_checks, run_checks

    spark.createDataFrame([(1,), (None,)], "x int").createOrReplaceTempView("check_input")
    checks = [
        Check.from_sql(spark, "no_nulls", "SELECT count(*) FROM check_input WHERE x IS NULL"),
        Check.from_sql(spark, "has_rows", "SELECT count(*) FROM check_input", expected=0, must_equal=False),
    ]
    out = {r.check: r.passed for r in run_checks(checks).collect()}
    assert out == {"no_nulls": False, "has_rows": True}
    with pytest.raises(CheckFailed, match="no_nulls"):
        enforce_checks(run_checks(checks))
