"""Air-quality load: gated delivery days into daily mean facts and stations."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratus.operators.air import (
    derive_air_stations_first_delivery,
    first_delivery_wins,
    flatten_air_records,
    has_station_key,
    per_delivery_means,
    quarantine_air_readings,
)
from stratus.operators.kpi import tag_mapped
from stratus.operators.merge import new_rows
from stratus.operators.quality import DayCheck, air_gate, delivery_day_summary, gate_failures, touched_months
from stratus.plans.warehouse import AIR_LOAD_LOG_SCHEMA, Warehouse, month_spans, new_run_id, stored_within
from stratus.schemas import FACT_COLUMNS, FACT_KEY, FLAT_AIR_COLUMNS, STATION_COLUMNS

# First UTC day of the air-quality history the warehouse keeps.
AIR_HISTORY_START = "2021-02-01"


@dataclass
class AirLoad:
    """Outcome of one air load: the days that failed and were not repaired since, the facts
    it added with their delivery day, and its log, one row per delivery day."""

    run_id: str
    failed_days: DataFrame
    added: DataFrame
    log: DataFrame


def load_air_quality(
    wh: Warehouse,
    records: DataFrame,
    history_start: str = AIR_HISTORY_START,
    extra_failed: DataFrame | None = None,
    checks: Sequence[DayCheck] | None = None,
) -> AirLoad:
    """Load air-quality deliveries as if each delivery day ran on its own, in day order.

    ``records`` holds the nested records of any number of delivery days. A
    day that fails one of ``checks`` (by default
    :func:`stratus.operators.quality.air_gate`) writes nothing, and
    ``failed_days`` lists it until a later load brings the day without fault.
    For the passing days, daily means are formed per delivery, and per key the
    earliest delivery wins; keys already stored win over all of them. Stations
    are derived the same way. Processing all pending days in one job gives
    exactly the result of running them one after another, because earlier
    deliveries always win. Readings of passing days that no mean uses are kept
    in quarantine. ``extra_failed`` adds (delivery_day, rule, n) rows from
    checks made on the delivered files themselves, such as line counts.
    ``records`` is read several times, each time only the columns needed, so
    records that are costly to read are best cached by the caller.
    """
    return _load_readings(wh, flatten_air_records(records), history_start, checks, extra_failed)


def _load_readings(
    wh: Warehouse,
    readings: DataFrame,
    history_start: str,
    checks: Sequence[DayCheck] | None = None,
    extra_failed: DataFrame | None = None,
    set_aside: DataFrame | None = None,
) -> AirLoad:
    """Gate and merge flattened readings. ``set_aside`` holds readings of the same delivery
    days, with ``reasons``, that go to the quarantine without being judged."""
    spark = wh.spark
    kpi = wh.kpi_lookup("openaq")
    checks = air_gate(history_start) if checks is None else checks
    run_id = new_run_id()
    # One pass over the readings gives one row per delivery day.
    summary = delivery_day_summary(readings, kpi, history_start, checks)
    days = {r["delivery_day"]: r for r in summary.collect()}
    gate = gate_failures(spark.createDataFrame(list(days.values()), summary.schema), checks)
    if extra_failed is not None:
        gate = gate.unionByName(extra_failed.select("delivery_day", "rule", F.col("n").cast("bigint")))
    failures = gate.collect()  # a few rules for each delivery day
    failed_days = {r["delivery_day"] for r in failures}
    aside_days = set() if set_aside is None else {r[0] for r in set_aside.select("delivery_day").distinct().collect()}
    delivered = set(days) | failed_days | aside_days
    # What this load says about a day replaces what earlier loads said.
    loaded = spark.createDataFrame([(d,) for d in sorted(delivered)], "delivery_day string")
    earlier = wh.failed_days().join(F.broadcast(loaded), "delivery_day", "left_anti")
    failed = spark.createDataFrame([(d,) for d in sorted(failed_days)], "delivery_day string")
    # Rejected delivery days are bounded by the calendar: safe to broadcast.
    passing = readings.join(F.broadcast(failed), "delivery_day", "left_anti")

    stations = derive_air_stations_first_delivery(passing, history_start)
    stations = new_rows(stations, wh.stations(), ["station_id"])
    wh.append("stations", stations.select(*STATION_COLUMNS, "delivery_day", F.lit(run_id).alias("run_id")))
    months = [m for d, r in days.items() if d not in failed_days for m in r["months"]]
    added = _merge_means(wh, passing, kpi, history_start, months, run_id)

    unused = quarantine_air_readings(passing, kpi, history_start)
    unused = unused.select(*FLAT_AIR_COLUMNS, F.array("reason").alias("reasons"))
    if set_aside is not None:
        unused = unused.unionByName(set_aside.join(F.broadcast(failed), "delivery_day", "left_anti"))
    wh.replace_quarantine(unused, delivered - failed_days, run_id)
    # Days count as repaired once all of them is written.
    wh.replace("failed_days", earlier.unionByName(spark.createDataFrame(failures, gate.schema)))

    new_stations = wh.read("stations", "delivery_day string, run_id string").where(F.col("run_id") == run_id)
    counts = [dict(df.groupBy("delivery_day").count().collect()) for df in (new_stations, added)]
    first_failure = {r["delivery_day"]: (r["rule"], r["n"]) for r in reversed(failures)}
    log = [
        (run_id, d, days[d]["readings"] if d in days else 0, *first_failure.get(d, (None, None)), *(c.get(d, 0) for c in counts))
        for d in sorted(delivered)
    ]
    wh.append("air_load_log", spark.createDataFrame(log, AIR_LOAD_LOG_SCHEMA))
    log = wh.read("air_load_log", AIR_LOAD_LOG_SCHEMA).where(F.col("run_id") == run_id)
    return AirLoad(run_id, wh.failed_days(), added, log)


def _merge_means(
    wh: Warehouse, readings: DataFrame, kpi: DataFrame, history_start: str, months: Sequence[dt.date], run_id: str
) -> DataFrame:
    """Append the daily means of some readings for keys not stored yet; returns the rows added.

    Stored facts are probed only in the months the readings fall in, so year
    partitions are pruned and one late reading doesn't widen the probe."""
    means = first_delivery_wins(per_delivery_means(readings, kpi, history_start))
    facts = means.select(
        "station_id",
        F.lit("openaq").alias("source"),
        "date_",
        "common_kpi_name",
        "common_unit",
        "data_value",
        F.lit(None).cast("string").alias("observ_time"),
        "delivery_day",
    )
    spans = month_spans(months)
    stored = stored_within(wh.facts().where(F.col("source") == "openaq"), spans)
    wh.append_facts(new_rows(facts, stored, FACT_KEY), run_id)
    added = stored_within(wh.facts(), spans).where(F.col("run_id") == run_id)
    return added.select(*FACT_COLUMNS, "delivery_day")


def reload_failed_days(wh: Warehouse, records: DataFrame, history_start: str = AIR_HISTORY_START) -> AirLoad:
    """Repair the delivery days listed as failed: readings that break a rule of the gate go
    to the quarantine with every rule they break, and the rest of each day loads as usual.

    Days that loaded before are left alone, and so are stored facts. Repaired
    days leave the list, so a second call adds nothing."""
    failed = wh.failed_days().select("delivery_day").distinct()
    flat = flatten_air_records(records.join(F.broadcast(failed), "delivery_day", "left_semi"))
    rules = [F.when(c.rows, F.lit(c.name)) for c in air_gate(history_start)]
    judged = tag_mapped(flat, wh.kpi_lookup("openaq")).select(
        *FLAT_AIR_COLUMNS, F.array_compact(F.array(*rules)).alias("reasons")
    )
    sound = F.size("reasons") == 0
    return _load_readings(
        wh, judged.where(sound).drop("reasons"), history_start, set_aside=judged.where(~sound)
    )


def release_quarantined_readings(wh: Warehouse, history_start: str = AIR_HISTORY_START) -> DataFrame:
    """Load readings from the quarantine whose measure the lookup has learnt since; returns
    the facts added with their delivery day.

    Only readings held for their unknown measure are released, and only if
    they would pass the gate. They form daily means per delivery day, the
    earliest day wins, and stored means stay. Released readings leave the
    quarantine, also those whose key was stored already."""
    kpi = wh.kpi_lookup("openaq")
    broken = [F.coalesce(c.rows, F.lit(False)) for c in air_gate(history_start)]
    ready = F.col("is_mapped") & (F.col("reasons") == F.array(F.lit("unmapped"))) & has_station_key()
    for rule in broken:
        ready = ready & ~rule
    held = tag_mapped(wh.quarantine(), kpi).withColumn("ready", ready).persist()
    run_id = new_run_id()
    # One row for each delivery day with readings to release.
    days = held.where("ready").groupBy("delivery_day").agg(touched_months(F.col("ready")).alias("months")).collect()
    months = [m for r in days for m in r["months"]]
    added = _merge_means(wh, held.where("ready").select(*FLAT_AIR_COLUMNS), kpi, history_start, months, run_id)
    if days:
        released = wh.spark.createDataFrame([(r["delivery_day"],) for r in days], "delivery_day string")
        rest = held.where(~F.col("ready")).join(F.broadcast(released), "delivery_day", "left_semi")
        wh.replace_quarantine(rest, [r["delivery_day"] for r in days], run_id)
    held.unpersist()
    return added
