"""Year-file refresh against a brute-force replay of the daily runs."""

from __future__ import annotations

import datetime as dt

from stratus.plans.warehouse import Warehouse
from stratus.plans.year_file_refresh import refresh_weather_year_files
from stratus.schemas import WEATHER_ROWS_SCHEMA

T = dt.datetime
RUN = dt.time(23, 0)
FIRST, LAST = dt.date(2021, 2, 1), dt.date(2021, 2, 10)
PATH = "wx/by_year/2021.csv.gz"
OTHER = "wx/by_year/2020.csv.gz"

VERSIONS = [
    (PATH, T(2021, 1, 25, 8)),   # before the first run: taken by it
    (PATH, T(2021, 2, 1, 10)),   # superseded before the first run too
    (PATH, T(2021, 2, 2, 23, 30)),  # after the run of 2 Feb, superseded by the next
    (PATH, T(2021, 2, 3, 22)),   # taken 3 Feb
    (PATH, T(2021, 2, 6, 12)),   # taken 6 Feb
    (PATH, T(2021, 2, 12, 9)),   # after the last run: never taken
    (OTHER, T(2021, 2, 4, 1)),
]

ARRIVALS = [
    (PATH, T(2021, 1, 1), "20210101", "1"),
    (PATH, T(2021, 1, 31), "20210130", "2"),
    (PATH, T(2021, 2, 1, 10), "20210201", "3"),  # exactly at a version
    (PATH, T(2021, 2, 2, 5), "20210202", "4"),
    (PATH, T(2021, 2, 3, 21), "20210202", "9"),  # same key, later take: loses
    (PATH, T(2021, 2, 5), "20210204", "5"),
    (PATH, T(2021, 2, 7), "20210206", "6"),     # not in any taken version
    (OTHER, T(2021, 2, 3), "20201231", "7"),
]


def brute_force():
    takes, last = [], {}
    for i in range((LAST - FIRST).days + 1):
        day = FIRST + dt.timedelta(days=i)
        run_at = dt.datetime.combine(day, RUN)
        for path in sorted({p for p, _ in VERSIONS}):
            visible = [m for p, m in VERSIONS if p == path and m <= run_at]
            if visible and (path not in last or max(visible) > last[path]):
                new = max(visible)
                lines = [a for a in ARRIVALS if a[0] == path and a[1] <= new and (path not in last or a[1] > last[path])]
                takes.append((path, new, day, len(lines)))
                last[path] = new
    return sorted(takes)


def test_takes_and_lines_match_a_replay_of_daily_runs(spark):
    listing = spark.createDataFrame([(p, m, 1) for p, m in VERSIONS], "path string, modified_at timestamp, size_bytes long")
    rows = spark.createDataFrame(
        [("GME00000001", d, "TMAX", v, None, None, None, None, p, a) for p, a, d, v in ARRIVALS], WEATHER_ROWS_SCHEMA
    )
    wh = Warehouse.fresh(spark, "test-year-files")
    out = refresh_weather_year_files(wh, listing, rows, FIRST, LAST, RUN, history_start="2020-01-01").collect()
    got = sorted((r.path, r.modified_at, r.run_day, r.new_lines) for r in out)
    assert got == brute_force()
    facts = {(str(r.date_), r.data_value) for r in wh.fact_rows().collect()}
    # The 2 Feb key is formed by the earlier take (value 4 tenths), never by the later line.
    assert facts == {("2021-01-01", 0.1), ("2021-01-30", 0.2), ("2021-02-01", 0.3), ("2021-02-02", 0.4),
                     ("2021-02-04", 0.5), ("2020-12-31", 0.7)}
    assert sum(r.new_facts for r in out) == 6
    again = refresh_weather_year_files(wh, listing, rows, FIRST, LAST, RUN, history_start="2020-01-01")
    assert again.collect() == [] and wh.fact_rows().count() == 6


def test_a_later_refresh_takes_up_where_the_last_one_ended(spark):
    listing = spark.createDataFrame([(p, m, 1) for p, m in VERSIONS], "path string, modified_at timestamp, size_bytes long")
    rows = spark.createDataFrame(
        [("GME00000001", d, "TMAX", v, None, None, None, None, p, a) for p, a, d, v in ARRIVALS], WEATHER_ROWS_SCHEMA
    )
    wh = Warehouse.fresh(spark, "test-year-files-later")
    got = []
    for first, last in ((FIRST, dt.date(2021, 2, 3)), (dt.date(2021, 2, 4), LAST)):
        out = refresh_weather_year_files(wh, listing, rows, first, last, RUN, history_start="2020-01-01")
        got += [(r.path, r.modified_at, r.run_day, r.new_lines) for r in out.collect()]
    assert sorted(got) == brute_force()
