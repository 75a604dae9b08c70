"""Re-take the growing weather year files whenever the listing shows a newer version.

A year file grows all year: each new version holds every line of the previous
one plus the lines appended since. A daily run takes a year file's latest
visible version when it is newer than the version taken last, and loads only
the lines appended since that take. Which run takes which version follows
from the listing alone (see :func:`stratus.plans.dimension_refresh.scheduled_takes`).

A line belongs to the first taken version whose modification time is at or
after the line's arrival. That range lookup is done as an equi-join on
(path, UTC day of arrival) against the taken versions exploded over the days
their interval covers - each day bucket holds one or two candidate versions -
and a filter on the exact interval, so no line is ever paired with all
versions of its file.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stratus.functions.dates import as_date, parse_compact_date, utc_date
from stratus.operators.merge import new_rows
from stratus.operators.quality import enforce_constraints
from stratus.operators.weather import conform_weather_facts
from stratus.plans.dimension_refresh import scheduled_takes
from stratus.plans.warehouse import Warehouse, month_spans, new_run_id, stored_within
from stratus.plans.weather_loads import HISTORY_START
from stratus.schemas import FACT_KEY

YEAR_FILE_PATTERN = r"^wx/by_year/[0-9]{4}\.csv\.gz$"


def year_file_takes(
    listing: DataFrame, taken: DataFrame, first_day: dt.date, last_day: dt.date, run_time: dt.time
) -> DataFrame:
    """Year-file versions that the runs take, beyond those ``taken`` before (path,
    modified_at), with the interval of arrivals each one brings: (path, modified_at,
    run_day, taken_after) where ``taken_after`` is the previous taken version of the
    path (NULL for the first)."""
    # One row per year file.
    last = F.broadcast(taken.groupBy("path").agg(F.max("modified_at").alias("_last")))
    newer = listing.where(F.col("path").rlike(YEAR_FILE_PATTERN)).join(last, "path", "left")
    newer = newer.where(F.col("_last").isNull() | (F.col("modified_at") > F.col("_last")))
    names = [r.path for r in newer.select("path").distinct().collect()]
    takes = scheduled_takes(newer, names, first_day, last_day, run_time).join(last, "path", "left")
    w = Window.partitionBy("path").orderBy("modified_at")
    previous = F.coalesce(F.lag("modified_at").over(w), F.col("_last"))
    return takes.select("path", "modified_at", "run_day", previous.alias("taken_after"))


def assign_lines(rows: DataFrame, takes: DataFrame) -> DataFrame:
    """Each staged line with the taken version that first holds it
    (``modified_at``, ``run_day``, ``run_id``); lines no taken version holds yet drop.

    A version covers arrivals in (previous take, its modification time]. Its
    day range runs from the previous take's UTC day to its own; the first take
    of a path covers everything before it, so earlier arrivals are bucketed on
    its day. Buckets hold one or two candidate versions each.
    """
    first_day = takes.groupBy("path").agg(F.min(utc_date(F.col("modified_at"))).alias("_first_day"))
    lower = F.coalesce(utc_date(F.col("taken_after")), utc_date(F.col("modified_at")))
    days = takes.select(
        F.col("path").alias("src_file"),
        "modified_at",
        "run_day",
        "run_id",
        "taken_after",
        F.explode(F.sequence(lower, utc_date(F.col("modified_at")))).alias("_day"),
    )
    # One row per year file: bounded by the number of files, safe to broadcast.
    bucketed = rows.join(F.broadcast(first_day.withColumnRenamed("path", "src_file")), "src_file", "left").select(
        *rows.columns,
        F.greatest(utc_date(F.col("arrived_at")), F.col("_first_day")).alias("_day"),
    )
    # Day buckets of taken versions: bounded by files x calendar days, so they are
    # broadcast and the lines are never shuffled, even if one day brought most of them.
    cand = bucketed.join(F.broadcast(days), ["src_file", "_day"], "inner")
    inside = (F.col("arrived_at") <= F.col("modified_at")) & (
        F.col("taken_after").isNull() | (F.col("arrived_at") > F.col("taken_after"))
    )
    return cand.where(inside).drop("_day", "taken_after")


def refresh_weather_year_files(
    wh: Warehouse,
    listing: DataFrame,
    rows: DataFrame,
    first_day: dt.date,
    last_day: dt.date,
    run_time: dt.time,
    history_start: str = HISTORY_START,
) -> DataFrame:
    """Load the new lines of every year-file version that the runs take, first take first.

    Versions in the warehouse's manifest are not taken again, and new ones enter it
    once their facts are stored. The lines pass the same gate as any weather load.
    Returns one row per taken version: path, modified_at, run_day, new_lines (lines
    appended since the previous take) and new_facts (facts it added)."""
    spark = wh.spark
    kpi = wh.kpi_lookup("noaa")
    takes = year_file_takes(listing, wh.manifest(), first_day, last_day, run_time)
    # Each take is a run of its own; ids sort by the version's time. A few hundred rows a year.
    load_id = new_run_id()
    run_id = F.concat_ws("-", F.lit(load_id), F.unix_micros("modified_at"), "path")
    takes = takes.withColumn("run_id", run_id)
    takes = spark.createDataFrame(takes.toArrow(), takes.schema)

    date = parse_compact_date(F.col("date_"))
    lines = assign_lines(rows, takes).persist()  # read by the counts, the gate and the merge
    per_take = lines.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("new_lines"), F.collect_set(F.trunc(date, "MM")).alias("months")
    ).collect()
    batch = lines.where((date >= F.lit(as_date(history_start))) | date.isNull())
    enforce_constraints(batch, kpi)
    facts = conform_weather_facts(batch, kpi, first_by=("run_id",), keep_first_by=True)
    spans = month_spans(m for r in per_take for m in r["months"])
    stored = stored_within(wh.facts().where(F.col("source") == "noaa"), spans)
    wh.append_facts(new_rows(facts, stored, FACT_KEY), F.col("run_id"))
    lines.unpersist()
    wh.append("manifest", takes.select(F.lit("year_file").alias("kind"), "path", "modified_at", "run_day"))

    added = stored_within(wh.facts(), spans).where(F.col("run_id").startswith(load_id))
    added = added.groupBy("run_id").agg(F.count(F.lit(1)).alias("new_facts"))
    counts = spark.createDataFrame([(r["run_id"], r["new_lines"]) for r in per_take], "run_id string, new_lines long")
    out = takes.join(counts, "run_id", "left").join(added, "run_id", "left")
    return out.select(
        "path",
        "modified_at",
        "run_day",
        F.coalesce("new_lines", F.lit(0).cast("long")).alias("new_lines"),
        F.coalesce("new_facts", F.lit(0).cast("long")).alias("new_facts"),
    )
