"""Weather conform, merge and report operators on hand-made rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from stratus.operators.kpi import map_kpi_by_name, seed_kpi_lookup
from stratus.operators.quality import check_constraints
from stratus.operators.reports import monthly_climate_report, moving_average_7day, resume_date
from stratus.operators.weather import conform_weather_facts, weather_key_conflicts
from stratus.schemas import STATION_SCHEMA, FACT_SCHEMA
from tests.rows import weather_rows

# A small invented sample: a duplicate key, an unmapped measure, a flagged line and a 0700 time.
LINES = [
    "GME00000001,20210201,TMAX,52,,,E,",
    "GME00000001,20210202,TMAX,71,,,E,",
    "GME00000001,20210202,TMAX,99,,,E,",
    "GME00000001,20210201,TMIN,-13,,,E,",
    "GME00000001,20210202,TMIN,4,,,E,",
    "GME00000001,20210201,PRCP,25,,,E,0700",
    "GME00000001,20210202,PRCP,8,,I,E,0700",
    "GME00000001,20210201,TAVG,20,H,,S,",
    "GME00000002,20210201,SNWD,120,,,E,",
    "USC00000003,20210201,TMAX,203,,,7,1800",
]


def stations(spark):
    return spark.createDataFrame(
        [
            ("GME00000001", "noaa", 52.52, 13.405, 34.0, "GM", "NORDFELD"),
            ("GME00000002", "noaa", 47.42, 10.985, 2960.0, "GM", 'BERG "A"|WEST'),
            ("USC00000003", "noaa", 40.78, -123.97, -999.9, "US", "RIVER BEND"),
        ],
        STATION_SCHEMA,
    )


def test_facts_keep_one_row_per_key_with_smallest_value(spark):
    kpi = seed_kpi_lookup(spark)
    facts = conform_weather_facts(weather_rows(spark, LINES), kpi)
    rows = {(r.station_id, r.date_.isoformat(), r.common_kpi_name): r for r in facts.collect()}
    assert len(rows) == 8
    assert rows[("GME00000001", "2021-02-02", "TMAX")].data_value == 7.1
    assert rows[("USC00000003", "2021-02-01", "TMAX")].data_value == 20.3
    assert rows[("GME00000002", "2021-02-01", "SNWD")].data_value == 120.0
    assert rows[("GME00000001", "2021-02-01", "PRCP")].observ_time == "0700"
    assert rows[("GME00000001", "2021-02-01", "TMAX")].common_unit == "°C"
    assert facts.columns == list(FACT_SCHEMA.fieldNames())


def test_report_for_one_country_uses_sentinels(spark):
    kpi = seed_kpi_lookup(spark)
    facts = conform_weather_facts(weather_rows(spark, LINES), kpi)
    report = {r.station_id: r for r in monthly_climate_report(facts, stations(spark), "GM").collect()}
    assert set(report) == {"GME00000001", "GME00000002"}
    a = report["GME00000001"]
    assert a.month == dt.date(2021, 2, 1)
    assert (a.max_tmax_c, a.min_tmin_c) == (7.1, -1.3)
    assert a.avg_tmax_c == pytest.approx(6.15)
    assert a.avg_tmin_c == pytest.approx(-0.45)
    assert a.sum_prcp == pytest.approx(3.3)
    b = report["GME00000002"]
    assert (b.max_tmax_c, b.min_tmin_c, b.avg_tmax_c, b.avg_tmin_c, b.sum_prcp) == (-9999, -9999, -9999, -9999, 0)


def test_resume_date_is_day_after_latest_or_history_start(spark):
    kpi = seed_kpi_lookup(spark)
    facts = conform_weather_facts(weather_rows(spark, LINES), kpi)
    assert resume_date(facts, "2021-01-01").collect()[0][0] == dt.date(2021, 2, 3)
    empty = spark.createDataFrame([], FACT_SCHEMA)
    assert resume_date(empty, "2021-02-01").collect()[0][0] == dt.date(2021, 2, 1)
    air_only = facts.withColumn("source", F.lit("openaq"))
    assert resume_date(air_only, "2021-02-01").collect()[0][0] == dt.date(2021, 2, 1)


def test_mapping_is_case_sensitive_and_untrimmed(spark):
    rows = weather_rows(spark, ["X0000000001,20210201,tmax,1", "X0000000001,20210201,TMAX ,1", "X0000000001,20210201,TMAX,1"])
    assert map_kpi_by_name(rows, seed_kpi_lookup(spark)).count() == 1


@pytest.mark.parametrize(
    "line",
    [
        "GME00000001,20210230,TMAX,1",  # no 30 February
        "GME00000001,20210201,TMAX,abc",
        "GME000000012,20210201,TMAX,1",  # twelve characters
    ],
)
def test_invalid_mapped_rows_fail_the_query(spark, line):
    with pytest.raises(PySparkException):
        conform_weather_facts(weather_rows(spark, [line]), seed_kpi_lookup(spark)).collect()


def test_invalid_unmapped_rows_are_never_cast(spark):
    rows = weather_rows(spark, ["GME00000001,20210230,TAVG,abc"])
    assert conform_weather_facts(rows, seed_kpi_lookup(spark)).count() == 0


def test_constraints_report_each_rule(spark):
    rows = weather_rows(
        spark,
        [
            "GME000000012,20210201,TMAX,1",
            "GME00000001,202102011,TMAX,1",
            "GME00000001,20210230,TMAX,123456",
            "GME00000001,20210201,TMAX,1,XX,,,07000",
            "GME00000001,20210230,TAVG,abc",
        ],
    )
    out = {r.rule: (r.violations, r.passed) for r in check_constraints(rows, seed_kpi_lookup(spark)).collect()}
    assert out["id_length"] == (1, False)
    assert out["date_length"] == (1, False)
    assert out["value_length"] == (1, False)
    assert out["flag_length"] == (1, False)
    assert out["observ_time_length"] == (1, False)
    assert out["date_invalid"] == (2, False)  # the too-long date and 30 February, both mapped
    assert out["value_invalid"] == (0, True)
    assert out["id_null"] == (0, True)


def test_key_conflicts_list_only_differing_values(spark):
    rows = weather_rows(spark, LINES + ["GME00000001,20210201,TMAX,52,,,E,"])
    out = weather_key_conflicts(rows, seed_kpi_lookup(spark)).collect()
    assert [(r.id, r.date_, r.element, r.n_rows, r.n_values, r.min_value, r.max_value) for r in out] == [
        ("GME00000001", "20210202", "TMAX", 2, 2, 71, 99)
    ]


def test_moving_average_skips_missing_days(spark):
    facts = spark.createDataFrame(
        [("S", "noaa", dt.date(2021, 2, d), "TMAX", "°C", float(d), None) for d in (1, 2, 5, 9, 10)], FACT_SCHEMA
    )
    out = {r.date_.day: (r.ma7, r.n_days) for r in moving_average_7day(facts).collect()}
    assert out[1] == (1.0, 1)
    assert out[5] == (pytest.approx(8 / 3), 3)
    assert out[9] == (7.0, 2)  # 5 and 9; day 2 is eight days back
    assert out[10] == (8.0, 3)


def test_station_version_changes_lists_changed_fields(spark):
    from stratus.operators.history import station_version_changes
    from stratus.sources.fixed_width import parse_station_lines

    v1, v2 = dt.datetime(2021, 1, 20), dt.datetime(2022, 9, 14)
    lines = spark.createDataFrame(
        [
            ("GME00000001  52.5200   13.4050   34.0    NORDFELD", v1),
            ("GME00000001  52.5200   13.4050   36.5    NORDFELD OST", v2),
            ("GME00000002  47.4200   10.9850 2960.0    BERG", v1),
            ("GME00000002  47.4200   10.9850 2960.0    BERG", v2),
            ("GME00000003  40.0000   10.0000    1.0    NEU", v2),
        ],
        "line string, file_modified timestamp",
    )
    out = sorted((r.station_id, r.field, r.old_value, r.new_value) for r in station_version_changes(parse_station_lines(lines)).collect())
    assert out == [("GME00000001", "elevation", "34.0", "36.5"), ("GME00000001", "name", "NORDFELD", "NORDFELD OST")]


def test_arrival_lag_shares_add_up(spark):
    from stratus.operators.history import weather_arrival_lag

    rows = weather_rows(spark, ["A0000000001,20210201,TMAX,1", "A0000000001,20210227,TMAX,1", "A0000000001,2021xx01,TMAX,1"])
    out = sorted((r.lag_days, r.n_lines, r.share_within) for r in weather_arrival_lag(rows).collect())
    assert out == [(2, 1, 0.5), (28, 1, 1.0)]  # both arrive on 1 March 2021


def test_key_conflicts_survive_non_integer_text(spark):
    # A made-up line with non-integer text for a mapped measure.
    rows = weather_rows(spark, ["GME00000001,20210202,TMAX,71", "GME00000001,20210202,TMAX,7x"])
    out = weather_key_conflicts(rows, seed_kpi_lookup(spark)).collect()
    assert [(r.n_rows, r.n_values, r.min_value, r.max_value) for r in out] == [(2, 2, 71, 71)]
