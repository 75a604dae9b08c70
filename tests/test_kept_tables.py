"""Station history and monthly statistics that several loads keep up to date, and series analyses."""

from __future__ import annotations

import datetime as dt

from stratus.operators.air import daily_air_means, derive_air_stations, flatten_air_records
from stratus.operators.kpi import KPI_SCHEMA
from stratus.operators.reports import monthly_climate_report, monthly_stats
from stratus.operators.series import seasonal_outliers, series_breaks, station_trends, weather_spells
from stratus.plans import monthly_rollup
from stratus.plans.monthly_rollup import monthly_table, stored_climate_report, update_monthly
from stratus.plans.station_history import load_station_history, station_history, with_station_details
from stratus.plans.warehouse import Warehouse
from stratus.plans.weather_loads import load_weather_facts
from tests.compare import assert_same_rows
from tests.rows import air_record, air_records, weather_rows

FACT = "station_id string, date_ date, common_kpi_name string, common_unit string, data_value double"


def day(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def versions(spark, *rows):
    """Parsed station lines: (file time, id, latitude, name)."""
    data = [(dt.datetime.fromisoformat(t), i, lat, "10.0", None, name) for t, i, lat, name in rows]
    return spark.createDataFrame(data, "file_modified timestamp, id string, latitude string, longitude string, elevation string, name string")


def periods(wh):
    rows = station_history(wh).orderBy("station_id", "valid_from").collect()
    return [(r.station_id, r.latitude, r.name, str(r.valid_from), str(r.valid_to)) for r in rows]


def test_station_history_grows_by_versions(spark):
    wh = Warehouse.fresh(spark, "history-test")
    first = [("2021-01-01 08:00:00", "A", "1.0", "old"), ("2021-01-01 08:00:00", "B", "5.0", "b")]
    moved = [("2022-01-01 08:00:00", "A", "2.0", "old"), ("2022-01-01 08:00:00", "C", "7.0", "c")]
    assert len(load_station_history(wh, versions(spark, *first, *moved))) == 2
    assert periods(wh) == [("A", 1.0, "old", "2021-01-01", "2021-12-31"), ("A", 2.0, "old", "2022-01-01", "None"), ("B", 5.0, "b", "2021-01-01", "None"), ("C", 7.0, "c", "2022-01-01", "None")]
    # A taken version changes nothing, nor does one with a missing id.
    faulty = [("2022-06-01 08:00:00", "A", "9.0", "old"), ("2022-06-01 08:00:00", None, "9.0", "x")]
    before = periods(wh)
    assert load_station_history(wh, versions(spark, *first, *moved, *faulty)) == [] and periods(wh) == before
    # A later version of the same day replaces the earlier one, though that was taken before.
    again = [("2022-01-01 20:00:00", "A", "1.0", "old"), ("2023-01-01 08:00:00", "A", "1.0", None)]
    load_station_history(wh, versions(spark, *first, *moved, *again))
    assert periods(wh) == [("A", 1.0, "old", "2021-01-01", "2022-12-31"), ("A", 1.0, None, "2023-01-01", "None"), ("B", 5.0, "b", "2021-01-01", "None")]
    facts = spark.createDataFrame([(s, day(d), "TMAX", "°C", 1.0) for s, d in (("A", "2020-05-05"), ("A", "2022-12-31"), ("A", "2023-01-01"), ("X", "2022-01-01"))], FACT)
    found = {(r.station_id, str(r.date_)): (r.name, str(r.valid_from)) for r in with_station_details(facts, station_history(wh)).collect()}
    assert found == {("A", "2020-05-05"): ("old", "2021-01-01"), ("A", "2022-12-31"): ("old", "2021-01-01"), ("A", "2023-01-01"): (None, "2023-01-01"), ("X", "2022-01-01"): (None, "None")}


def test_monthly_tables_equal_a_recomputation(spark, monkeypatch):
    monkeypatch.setattr(monthly_rollup._fold, "__defaults__", (1,))  # fold as early as possible
    wh = Warehouse.fresh(spark, "monthly-test")
    loads = [
        ["GMX00000001,20210301,TMAX,100", "GMX00000001,20210302,TMAX,200", "GMX00000001,20210401,PRCP,5", "GMX00000002,20210301,TMIN,"],
        ["GMX00000001,20210303,TMAX,300", "GMX00000001,20210302,TMAX,999"],
        ["GMX00000001,20210303,TMIN,-50", "GMX00000002,20210302,TMIN,10"],
    ]
    stations = spark.createDataFrame([("GMX00000001", "GM"), ("GMX00000002", "GM")], "station_id string, country_id string")
    runs = []
    for lines in loads:
        runs.append(load_weather_facts(wh, weather_rows(spark, lines), backfill=True).run_id)
        for _ in range(2):  # a repeated update changes nothing
            update_monthly(wh, runs[-1])
            table = monthly_table(wh)
            names = monthly_stats(wh.fact_rows()).columns
            assert_same_rows(table.select(*names).collect(), monthly_stats(wh.fact_rows()).collect())
            report = monthly_climate_report(wh.fact_rows(), stations)
            assert_same_rows(stored_climate_report(wh).select(*report.columns).collect(), report.collect())
    last = {(r.station_id, str(r.month), r.common_kpi_name): runs.index(r.run_id) for r in monthly_table(wh).collect()}
    assert last == {("GMX00000001", "2021-03-01", "TMAX"): 1, ("GMX00000001", "2021-04-01", "PRCP"): 0, ("GMX00000001", "2021-03-01", "TMIN"): 2, ("GMX00000002", "2021-03-01", "TMIN"): 2}


def series(spark, values, kpi="TMAX"):
    rows = [("S", d, kpi, "°C", v) for d, v in values]
    return spark.createDataFrame(rows, FACT)


def test_spells_cross_years_and_end_at_missing_days(spark):
    start = day("2021-12-30")
    values = [31.0, 30.0, 35.5, 32.0, None, 31.0, 31.0, 20.0]
    rows = [(start + dt.timedelta(i), v) for i, v in enumerate(values)] + [(day("2022-01-10"), 40.0)]
    found = {(r.kind, str(r.start_date), str(r.end_date), r.n_days, r.peak_c) for r in weather_spells(series(spark, rows)).collect()}
    assert found == {("heat_wave", "2021-12-30", "2022-01-02", 4, 35.5), ("gap", "2022-01-03", "2022-01-03", 1, None), ("gap", "2022-01-07", "2022-01-09", 3, None)}


def test_outliers_are_judged_by_a_season_that_crosses_the_year(spark):
    days = [day("2021-12-17") + dt.timedelta(i) for i in range(31)]
    rows = [(d, 10.0 + i % 3) for i, d in enumerate(days)]  # median 11, median difference 1
    first = next(i for i, d in enumerate(days) if d == day("2022-01-01"))
    for value, listed in ((17.0, 0), (17.1, 1)):
        rows[first] = (days[first], value)
        found = seasonal_outliers(series(spark, rows)).collect()
        assert [(str(r.date_), r.median_value, r.mad_value, r.n_values) for r in found] == [("2022-01-01", 11.0, 1.0, 31)] * listed


def months(spark, values):
    rows = [("S", dt.date(2000 + i // 12, i % 12 + 1, 1), "TMAX", "°C", float(v)) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "station_id string, month date, common_kpi_name string, common_unit string, avg_value double")


def test_breaks_and_trends_of_made_up_series(spark):
    season = [0, 2, 5, 9, 14, 18, 20, 19, 15, 10, 5, 1]
    shifted = [season[i % 12] + (3 if i >= 41 else 0) + (i * 7 % 5) / 10 for i in range(96)]
    found = series_breaks(months(spark, shifted)).collect()
    assert [str(r.break_month) for r in found] == ["2003-06-01"] and 1 < found[0].shift < 4
    assert series_breaks(months(spark, season * 8)).count() == 0
    rising = station_trends(months(spark, [season[i % 12] + i // 12 * 0.5 for i in range(60)])).first()
    assert (rising.n_pairs, round(rising.slope_per_year, 9), rising.s) == (120, 0.5, 120) and rising.z > 5
    steady = station_trends(months(spark, season * 5)).first()
    assert (steady.s, steady.z, steady.slope_per_year) == (0, 0.0, 0.0)
    assert station_trends(months(spark, season)).count() == 0


def test_air_readings_are_converted_before_averaging(spark):
    flat = flatten_air_records(air_records(spark, [air_record(parameter="o3", unit="ppb", value=v) for v in ("20", "40")]))
    lookup = spark.createDataFrame([("o3", "ppb", "O3", "ppm", "openaq", None, 0.001)], KPI_SCHEMA)
    assert [(r.common_unit, round(r.data_value, 9)) for r in daily_air_means(flat, lookup, "2021-02-01").collect()] == [("ppm", 0.03)]
    odd = flatten_air_records(air_records(spark, [air_record(coords=c) for c in (("NaN", "12d"), ("1.5", "2.5"))]))
    assert [(r.latitude, r.longitude) for r in derive_air_stations(odd, "2021-02-01").collect()] == [(1.5, 2.5)]
