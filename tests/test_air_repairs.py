"""Checked air loads, their quarantine and what readers get of them, on hand-made rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from stratus.operators.kpi import KPI_SCHEMA
from stratus.operators.quality import air_gate, has_kept_readings
from stratus.plans.air_loads import AIR_HISTORY_START, load_air_quality, release_quarantined_readings, reload_failed_days
from stratus.plans.fetches import Selection, fetch_new_measurements
from stratus.plans.inventory import widen_air_inventory
from stratus.plans.nearest import nearest_stations
from stratus.plans.warehouse import Warehouse, month_spans, stored_within
from tests.rows import air_record, air_records


def test_a_load_logs_each_day_and_its_first_failing_check(spark):
    wh = Warehouse.fresh(spark, "test-log")
    # Made-up faults: a value that is no number, a missing location, and a day of unusable readings.
    records = air_records(spark, [
        air_record(), air_record(day="2021-02-02", value="abc"), air_record(day="2021-02-02", location=None),
        air_record(day="2021-02-03", parameter="bc"), air_record(day="2021-02-04"),
    ])
    checks = [*air_gate(AIR_HISTORY_START), has_kept_readings(AIR_HISTORY_START)]
    log = load_air_quality(wh, records, checks=checks).log.drop("run_id").collect()
    assert sorted(map(tuple, log)) == [
        ("2021-02-01", 1, None, None, 1, 1),
        ("2021-02-02", 2, "null_location", 1, 0, 0),
        ("2021-02-03", 1, "kept_readings", 0, 0, 0),
        ("2021-02-04", 1, None, None, 0, 0),
    ]


def test_a_failed_day_is_repaired_once(spark):
    wh = Warehouse.fresh(spark, "test-reload")
    # Made-up faults, one of which breaks two rules; the third day has nothing sound.
    records = air_records(spark, [
        air_record(value="10"), air_record(value="20"), air_record(location=None, value="abc"),
        air_record(day="2021-02-02", value="99"), air_record(day="2021-02-03", country=None),
    ])
    assert load_air_quality(wh, records).failed_days.count() == 3
    load = reload_failed_days(wh, records)
    # The second day stored the key first, so the repaired first day can't change it.
    assert load.added.count() == 0 and load.failed_days.count() == 0
    assert [r.data_value for r in wh.facts().collect()] == [99.0]
    assert sorted(r.reasons for r in wh.quarantine().collect()) == [["null_country"], ["null_location", "bad_value"]]
    assert reload_failed_days(wh, records).log.count() == 0


def test_quarantined_readings_load_once_their_measure_is_known(spark):
    wh = Warehouse.fresh(spark, "test-release")
    load_air_quality(wh, air_records(spark, [
        air_record(), air_record(parameter="bc", value="2"), air_record(parameter="bc", value="4"),
        air_record(parameter="bc", value="abc"),  # made up: not a number
        air_record(parameter="bc", period=("hours", "24")), air_record(day="2021-02-02", parameter="bc", value="9"),
    ]))
    assert wh.quarantine().count() == 5
    assert release_quarantined_readings(wh).count() == 0
    wh.add_kpi_names(spark.createDataFrame([("bc", "µg/m³", "BC", "µg/m³", "openaq", None, 1.0)], KPI_SCHEMA))
    added = release_quarantined_readings(wh).collect()
    assert [(r.common_kpi_name, r.data_value, r.delivery_day) for r in added] == [("BC", 3.0, "2021-02-01")]
    assert sorted((r.value, r.reasons[0]) for r in wh.quarantine().collect()) == [("10", "not_hourly"), ("abc", "unmapped")]
    assert release_quarantined_readings(wh).count() == 0 and wh.facts().count() == 2


def test_loading_a_day_again_keeps_its_quarantine(spark):
    wh = Warehouse.fresh(spark, "test-again")
    records = air_records(spark, [air_record(), air_record(parameter="bc")])
    for _ in range(2):
        load_air_quality(wh, records)
    assert wh.quarantine().count() == 1 and wh.facts().count() == 1


def test_a_reader_gets_each_fact_once(spark):
    wh = Warehouse.fresh(spark, "test-fetch")
    chosen = Selection(dt.date(2021, 2, 1), ["PM25"], (50, 60), (10, 20))
    load_air_quality(wh, air_records(spark, [air_record(utc="2021-02-03T10:00:00.000Z"), air_record(location="Sydney", coords=("-33.9", "151.2"))]))
    assert [r.name for r in fetch_new_measurements(wh, "a", chosen).collect()] == ["Mitte"]
    assert fetch_new_measurements(wh, "a", chosen).count() == 0
    # A late reading of an earlier day counts as new.
    load_air_quality(wh, air_records(spark, [air_record(day="2021-02-05", utc="2021-02-01T10:00:00.000Z")]))
    assert [r.date_ for r in fetch_new_measurements(wh, "a", chosen).collect()] == [dt.date(2021, 2, 1)]
    assert fetch_new_measurements(wh, "b", chosen).count() == 2


def test_inventory_years_only_widen(spark):
    wh = Warehouse.fresh(spark, "test-inventory")
    years = []
    for year in (2022, 2023, 2021, 2022):
        utc = f"{year}-03-01T10:00:00.000Z"
        load = load_air_quality(wh, air_records(spark, [air_record(day=f"{year}-03-01", utc=utc), air_record(day=f"{year}-03-01", utc=utc, parameter="o3", value=None)]))
        years += [(r.from_year, r.until_year) for r in widen_air_inventory(wh, load.added).collect()]
    assert years == [(2022, 2022), (2022, 2023), (2021, 2023), (2021, 2023)]


def test_nearest_station_equals_comparing_all_pairs(spark):
    schema = "station_id string, latitude double, longitude double"
    points = [("date line", 10.0, 179.95), ("pole", 89.99, 0.0), ("tie", 0.0, 0.0), ("far", -60.0, -120.0), ("off", 99.0, 0.0), ("none", None, 1.0)]
    stations = [("b", 10.0, -179.95), ("c", 10.0, 178.0), ("d", 89.9, 180.0), ("f", 0.0, 1.0), ("e", 0.0, -1.0), ("x", -91.0, -120.0)]
    stations += [(f"g{i}", 40 + i * 0.01, 5 + i * 0.02) for i in range(300)]
    points += [(f"p{i}", 38 + i * 0.3, 4 + i * 0.4) for i in range(30)]
    p, s = spark.createDataFrame(points, schema), spark.createDataFrame(stations, schema)
    found = {r.station_id: (r.nearest_id, r.distance_km) for r in nearest_stations(p, s).collect()}
    assert found["date line"][0] == "b" and found["pole"][0] == "d" and found["tie"][0] == "e"
    assert "off" not in found and "none" not in found and len(found) == len(points) - 2
    import numpy as np

    def unit(rows):
        lat, lon = np.radians([r[1:] for r in rows]).T
        return np.stack([np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)], axis=1)

    placed = [r for r in stations if r[0] != "x"]
    for row in points:
        if row[0] in found:
            best = np.linalg.norm(unit(placed) - unit([row]), axis=1).min()
            assert abs(found[row[0]][1] - 2 * 6371 * np.arcsin(best / 2)) < 1e-6


def test_one_old_reading_does_not_widen_the_probe(spark):
    wh = Warehouse.fresh(spark, "test-probe")
    days = [dt.date(2021, 2, 3), dt.date(2022, 6, 1), dt.date(2023, 12, 31)]
    facts = spark.createDataFrame([("s", "openaq", d, "O3", "ppm", 1.0, None) for d in days], "station_id string, source string, date_ date, common_kpi_name string, common_unit string, data_value double, observ_time string")
    wh.append_facts(facts, "run")
    spans = month_spans([dt.date(2021, 2, 1), dt.date(2023, 12, 1)])
    probed = stored_within(wh.facts(), spans)
    assert sorted(r[0] for r in probed.select("date_").collect()) == [days[0], days[2]]
    assert probed.select(F.input_file_name()).distinct().count() == 2
