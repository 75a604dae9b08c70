"""The stream of air-quality files gives the daily load's result, however files arrive."""

from __future__ import annotations

import gzip
import json
import os
import uuid

from pyspark.sql import functions as F

from stratus.operators.air import flatten_air_records
from stratus.plans.air_loads import reload_failed_days
from stratus.plans.warehouse import Warehouse, fresh_dir
from stratus.sources.ndjson import read_air_lines
from stratus.streaming.air_files import ingest_new_air_files
from tests.rows import air_record, air_records


def _line(value: str, hour: int = 10) -> str:
    return json.dumps({
        "date": {"utc": f"2021-02-01T{hour}:00:00.000Z"}, "parameter": "pm25", "value": value, "unit": "µg/m³",
        "location": "Mitte", "city": "Berlin", "country": "DE", "averagingPeriod": {"unit": "hours", "value": "1"},
    })


def _deliver(spark, root: str, day: str, lines: list[str]) -> None:
    spark.createDataFrame([(x,) for x in lines], "value string").coalesce(1).write.mode("append").text(f"{root}/airq/{day}")


def test_a_day_that_lands_in_two_parts_is_merged_as_a_whole(spark):
    root, checkpoint = fresh_dir(spark, "test-files"), fresh_dir(spark, "test-checkpoint")
    wh = Warehouse.fresh(spark, "test-stream")
    _deliver(spark, root, "2021-02-01", [_line("10")])
    ingest_new_air_files(spark, root, checkpoint, wh, run_day="2021-02-01")
    assert wh.facts().count() == 0
    _deliver(spark, root, "2021-02-01", [_line("30", 11)])
    _deliver(spark, root, "2021-02-02", [_line("99"), "{ made-up broken line"])
    for _ in range(2):
        ingest_new_air_files(spark, root, checkpoint, wh, run_day="2021-02-03")
        assert [r.data_value for r in wh.facts().collect()] == [20.0]
        assert [(r.delivery_day, r.rule, r.n) for r in wh.failed_days().collect()] == [("2021-02-02", "line_count", 1)]
    assert wh.read("air_load_log", "run_id string").distinct().count() == 1


def test_a_repaired_day_stays_repaired(spark):
    root, checkpoint = fresh_dir(spark, "test-files"), fresh_dir(spark, "test-checkpoint")
    wh = Warehouse.fresh(spark, "test-stream")
    _deliver(spark, root, "2021-02-01", [_line("10"), _line("-5", 11), "{ made-up broken line"])
    ingest_new_air_files(spark, root, checkpoint, wh, run_day="2021-02-02")
    assert {r.delivery_day for r in wh.failed_days().collect()} == {"2021-02-01"} and wh.facts().count() == 0
    reload_failed_days(wh, read_air_lines(spark, f"{root}/airq/*/").where("parsed"))
    facts = wh.fact_rows().collect()
    assert len(facts) == 1
    _deliver(spark, root, "2021-02-02", [_line("30").replace("pm25", "pm10")])
    ingest_new_air_files(spark, root, checkpoint, wh, run_day="2021-02-03")
    assert wh.failed_days().count() == 0
    assert wh.facts().count() == 2 and facts[0] in wh.fact_rows().collect()
    logged = wh.read("air_load_log", "run_id string, delivery_day string").collect()
    assert sorted(r.delivery_day for r in logged) == ["2021-02-01", "2021-02-01", "2021-02-02"]


def _last_job(spark) -> int:
    """The number of a job run just now."""
    group = uuid.uuid4().hex
    spark.sparkContext.setJobGroup(group, "")
    spark.range(1).count()
    return max(spark.sparkContext.statusTracker().getJobIdsForGroup(group))


def _stages_after(spark, last_job: int) -> list[int]:
    """Numbers of tasks of all stages after a job."""
    tracker, tasks, job = spark.sparkContext.statusTracker(), [], last_job + 1
    while (info := tracker.getJobInfo(job)) is not None:
        stages = [tracker.getStageInfo(s) for s in info.stageIds]
        tasks += [s.numTasks for s in stages if s is not None]
        job += 1
    return tasks


def test_many_files_are_listed_by_a_few_tasks(spark, tmp_path):
    files = 5 * spark.sparkContext.defaultParallelism + 32
    for i in range(files):
        os.makedirs(folder := tmp_path / "airq" / f"2021-03-{i % 28 + 1:02d}", exist_ok=True)
        with gzip.open(folder / f"{i}.ndjson.gz", "wt", encoding="utf-8") as out:
            out.write(_line(str(i)))
    last = _last_job(spark)
    wh = Warehouse.fresh(spark, "test-stream")
    ingest_new_air_files(spark, f"file://{tmp_path}", fresh_dir(spark, "test-checkpoint"), wh, run_day="2021-04-01")
    tasks = _stages_after(spark, last)
    assert tasks and max(tasks) < files
    assert sum(r.readings for r in wh.read("air_load_log", "readings long").collect()) == files


def test_readings_go_to_the_quarantine_without_a_shuffle(spark):
    wh = Warehouse.fresh(spark, "test-quarantine")
    readings = flatten_air_records(air_records(spark, [air_record(), air_record(day="2022-01-01")]))
    last = _last_job(spark)
    wh.replace_quarantine(readings.withColumn("reasons", F.array(F.lit("unmapped"))), ["2021-02-01", "2022-01-01"], "run")
    # One stage writes the readings, one the list of days.
    assert len(_stages_after(spark, last)) == 2
    assert sorted(r.delivery_day for r in wh.quarantine().collect()) == ["2021-02-01", "2022-01-01"]
