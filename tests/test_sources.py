"""Readers and writers: fixed-width cuts, strict delimited reads, quoted round trips, file selection."""

from __future__ import annotations

import datetime as dt
import gzip
import json
import os

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from stratus.plans.air_files import reconcile_air_files
from stratus.plans.warehouse import fresh_dir
from stratus.sources.delimited import (
    read_quoted_delimited,
    read_weather_year_files,
    read_weather_year_range,
    write_delimited,
    write_quoted_delimited,
)
from stratus.sources.fixed_width import parse_country_lines, parse_station_lines
from stratus.sources.ndjson import read_air_day_folders, read_air_ndjson
from stratus.sources.selection import air_day_folders, backfill_year_files, changed_files, latest_versions, list_files


def local(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path


def test_fixed_width_cut_strips_blanks_and_short_lines(spark):
    lines = spark.createDataFrame(
        [
            ("GME00000001  52.5200   13.4050   34.0    NORDFELD                       GSN     10001", None),
            ("GME00000002  47.4200   10.9850 2960.0    BERG \"A\"|WEST", None),
            ("USC00000003\t 40.7800 -123.9700 -999.9 CA RIVER BEND                         HCN", None),
        ],
        "line string, file_modified timestamp",
    )
    rows = parse_station_lines(lines).collect()
    assert rows[0].name == "NORDFELD" and rows[0].wmo_id == "10001" and rows[0].state is None
    assert rows[1].name == 'BERG "A"|WEST' and rows[1].gsn_flag is None and rows[1].wmo_id is None
    assert rows[2].id == "USC00000003" and rows[2].latitude == "40.7800" and rows[2].hcn_crn_flag == "HCN"
    c = parse_country_lines(spark.createDataFrame([("GM Germany (East)  ", None)], "line string, file_modified timestamp")).collect()[0]
    assert (c.country_id, c.country) == ("GM", "Germany (East)")


def test_quoted_delimited_round_trip(spark):
    # Invented station names with quotes, pipes and edge spaces.
    df = spark.createDataFrame(
        [
            (dt.datetime(2021, 1, 20, 3, 12, 41), "A", 'BERG "A"|WEST', None),
            (dt.datetime(2022, 9, 14, 3, 40, 5, 123456), "B", "  edge  spaces ", ""),
            (None, None, '"', "|"),
        ],
        "file_modified timestamp, id string, name string, flag string",
    )
    path = fresh_dir(spark, "test-quoted")
    write_quoted_delimited(df, path)
    text = "".join(open(os.path.join(local(path), f)).read() for f in sorted(os.listdir(local(path))) if f.endswith(".csv"))
    assert '"BERG ""A""|WEST"|' in text and text.startswith("file_modified|id|name|flag\n")
    back = read_quoted_delimited(spark, path, df.schema).collect()
    assert sorted(map(tuple, back), key=str) == sorted(map(tuple, df.collect()), key=str)


def _write_gzip(path: str, text: str) -> None:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with gzip.open(path, "wt", encoding="utf-8") as f:
        f.write(text)


def test_weather_csv_reader_keeps_first_line_and_fails_on_bad_lines(spark):
    root = local(fresh_dir(spark, "test-csv"))
    _write_gzip(f"{root}/wx/by_year/2021.csv.gz", "GME00000001,20210201,TMAX,52,,,E,\nGME00000001,20210202,TMAX,71,,,E,0700\n")
    rows = read_weather_year_files(spark, f"{root}/wx/by_year/*.csv.gz").collect()
    assert len(rows) == 2 and rows[0].src_file == "wx/by_year/2021.csv.gz"
    assert {r.observ_time for r in rows} == {None, "0700"}
    # A deliberately short line (seven fields), made up for the test.
    _write_gzip(f"{root}/wx/by_year/2022.csv.gz", "GME00000001,20220201,TMAX,52,,,E\n")
    with pytest.raises((PySparkException, Py4JJavaError)):
        read_weather_year_files(spark, f"{root}/wx/by_year/*.csv.gz").collect()


def _air_line(**kw):
    obj = {"date": {"utc": "2021-02-01T10:00:00.000Z"}, "parameter": "pm25", "value": 10, "unit": "µg/m³",
           "location": "Mitte", "city": "Berlin", "country": "DE", "mobile": False,
           "averagingPeriod": {"unit": "hours", "value": 1}}
    obj.update(kw)
    return json.dumps(obj, ensure_ascii=False)


def test_ndjson_reader_keeps_text_and_paths(spark):
    root = local(fresh_dir(spark, "test-ndjson"))
    _write_gzip(f"{root}/airq/2021-02-01/a.ndjson.gz", _air_line() + "\n" + _air_line(value=1.0, coordinates=None, extra=1) + "\n")
    rows = read_air_ndjson(spark, f"{root}/airq/*/*.ndjson.gz").collect()
    assert {r.value for r in rows} == {"10", "1.0"}
    assert rows[0].delivery_day == "2021-02-01" and rows[0].file_name == "airq/2021-02-01/a.ndjson.gz"
    assert {r.mobile for r in rows} == {"false"}
    # A deliberately broken JSON line, made up for the test.
    _write_gzip(f"{root}/airq/2021-02-02/b.ndjson.gz", _air_line() + "\n{not json\n")
    with pytest.raises((PySparkException, Py4JJavaError)):
        read_air_ndjson(spark, f"{root}/airq/*/*.ndjson.gz").collect()


def test_day_folders_take_the_previous_day(spark):
    assert air_day_folders("2022-06-02", "2022-06-03") == ["airq/2022-06-01", "airq/2022-06-02"]
    root = local(fresh_dir(spark, "test-days"))
    for d in ("2022-05-31", "2022-06-01", "2022-06-02", "2022-06-03"):
        _write_gzip(f"{root}/airq/{d}/x.ndjson.gz", _air_line() + "\n")
    got = sorted(r.delivery_day for r in read_air_day_folders(spark, root, "2022-06-02", "2022-06-03").collect())
    assert got == ["2022-06-01", "2022-06-02"]

    # Only files directly under a day's folder belong to it.
    _write_gzip(f"{root}/airq/2022-06-01/kept/y.ndjson.gz", _air_line() + "\n")
    assert read_air_day_folders(spark, root, "2022-06-02", "2022-06-03").count() == 2


def test_lines_and_records_are_counted_in_one_scan(spark):
    root = local(fresh_dir(spark, "test-one-scan"))
    _write_gzip(f"{root}/airq/2021-02-01/a.ndjson.gz", _air_line() + "\n")
    plan = reconcile_air_files(spark, f"{root}/airq/*")._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("] text") == 1


def test_reconcile_counts_start_at_zero(spark):
    root = local(fresh_dir(spark, "test-reconcile"))
    _write_gzip(f"{root}/airq/2021-02-01/a.ndjson.gz", _air_line() + "\n" + _air_line() + "\n")
    _write_gzip(f"{root}/airq/2021-02-02/empty.ndjson.gz", "")
    # A deliberately broken JSON line, made up for the test, fails its own day only.
    _write_gzip(f"{root}/airq/2021-02-03/b.ndjson.gz", _air_line() + "\n{not json\n")
    out = {r.delivery_day: (r.lines, r.rows, r.passed) for r in reconcile_air_files(spark, f"{root}/airq/*/*").collect()}
    assert out == {"2021-02-01": (2, 2, True), "2021-02-02": (0, 0, True), "2021-02-03": (2, 1, False)}


def test_backfill_years_and_changed_files(spark):
    assert backfill_year_files("2022-03-15", "2023-06-30") == ["wx/by_year/2022.csv.gz", "wx/by_year/2023.csv.gz"]
    listing = spark.createDataFrame(
        [
            ("a", dt.datetime(2022, 6, 1), 1),
            ("a", dt.datetime(2022, 7, 1), 2),
            ("b", dt.datetime(2022, 6, 1), 1),
            ("c", dt.datetime(2022, 8, 1), 1),
            ("d", dt.datetime(2022, 10, 1), 1),
        ],
        "path string, modified_at timestamp, size_bytes long",
    )
    taken = latest_versions(listing, "2022-06-30 23:59:59").select("path", "modified_at")
    out = {r.path: (r.status, r.size_bytes) for r in changed_files(listing, taken, "2022-09-30 00:00:00").collect()}
    assert out == {"a": ("changed", 2), "c": ("new", 1)}


def test_listing_feeds_changed_files(spark):
    root = local(fresh_dir(spark, "test-listing"))
    _write_gzip(f"{root}/wx/stations.txt", "GME00000001  52.5200   13.4050   34.0    NORDFELD\n")
    listing = list_files(spark, f"{root}/wx/*", root=root)
    rows = listing.collect()
    assert [r.path for r in rows] == ["wx/stations.txt"] and rows[0].size_bytes > 0
    taken = spark.createDataFrame([("wx/stations.txt", rows[0].modified_at)], "path string, modified_at timestamp")
    assert changed_files(listing, taken, dt.datetime.now().strftime("%Y-%m-%d %H:%M:%S")).count() == 0


def test_year_range_reader_opens_only_the_range(spark):
    root = local(fresh_dir(spark, "test-year-range"))
    _write_gzip(f"{root}/wx/by_year/2021.csv.gz", "A0000000001,20210301,TMAX,1,,,,\n")
    _write_gzip(f"{root}/wx/by_year/2022.csv.gz", "A0000000001,20220301,TMAX,1,,,,\nA0000000001,20220316,TMAX,2,,,,\nA0000000001,20230101,TMAX,3,,,,\n")
    _write_gzip(f"{root}/wx/by_year/2023.csv.gz", "A0000000001,20230101,TMAX,4,,,,\n")
    got = sorted(r.data_value for r in read_weather_year_range(spark, root, "2022-03-15", "2023-06-30").collect())
    assert got == ["2", "3", "4"]


def test_plain_delimited_writer_quotes_only_when_needed(spark):
    df = spark.createDataFrame([("a|b", None, " x ")], "p string, q string, r string")
    path = fresh_dir(spark, "test-plain")
    write_delimited(df, path, sep="|", header=True)
    files = [open(os.path.join(local(path), f)).read().splitlines() for f in os.listdir(local(path)) if f.endswith(".csv")]
    assert all(lines[0] == "p|q|r" for lines in files)
    assert [line for lines in files for line in lines[1:]] == ['"a|b"|| x ']


def test_load_from_files_gates_on_line_counts(spark):
    from stratus.operators.quality import reconcile_counts
    from stratus.plans.air_files import load_air_files
    from stratus.plans.warehouse import Warehouse

    root = local(fresh_dir(spark, "test-air-files"))
    _write_gzip(f"{root}/airq/2021-02-01/a.ndjson.gz", _air_line() + "\n" + _air_line(value=20) + "\n")
    wh = Warehouse.fresh(spark, "test-air-files-wh")
    load_air_files(spark, wh, f"{root}/airq/*/*")
    assert [r.data_value for r in wh.fact_rows().collect()] == [15.0]
    # A load that lost one row fails its day: two lines against one row.
    lines = spark.createDataFrame([("2021-02-01", 2)], "delivery_day string, lines long")
    rows = spark.createDataFrame([("2021-02-01", 1)], "delivery_day string, rows long")
    out = reconcile_counts(lines, rows, lines.select("delivery_day")).collect()[0]
    assert (out.lines, out.rows, out.passed) == (2, 1, False)


def test_year_file_lines_are_parsed_after_they_are_spread(spark, tmp_path):
    path = tmp_path / "wx/by_year/2022.csv.gz"
    path.parent.mkdir(parents=True)
    # Made-up lines, among them a blank one and one with quotes; the file is two joined gzip parts.
    parts = ['GM1,20220101,TMAX,10,,,S,0700\n\n', '"GM ""2"", b",20220102,TMIN,-5,,, ,\n']
    path.write_bytes(b"".join(gzip.compress(p.encode()) for p in parts))
    rows = read_weather_year_files(spark, str(path))
    assert rows.rdd.getNumPartitions() == spark.sparkContext.defaultParallelism
    text = rows._jdf.queryExecution().executedPlan().toString()
    assert text.index("from_csv") < text.index("Exchange") and "RoundRobin" not in text
    assert sorted(tuple(r) for r in rows.collect()) == [
        ('GM "2", b', "20220102", "TMIN", "-5", None, None, " ", None, "wx/by_year/2022.csv.gz"),
        ("GM1", "20220101", "TMAX", "10", None, None, "S", "0700", "wx/by_year/2022.csv.gz"),
    ]
    # A count needs no field, but notices a line with too few of them all the same.
    path.write_bytes(gzip.compress(b"GM1,20220101,TMAX\n"))
    with pytest.raises(Exception, match="(?i)malformed"):
        read_weather_year_files(spark, str(path)).count()
