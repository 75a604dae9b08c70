"""Keep the history of the weather stations' details.

The station dimension keeps the first version of a station. Stations move and get new
instruments, though, so this table keeps one row per station and period in which its
coordinates, elevation and name held (table ``station_history``, replaced as a whole by each
load that takes file versions)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stratus.functions.dates import utc_date
from stratus.functions.numbers import strict_double
from stratus.operators.history import TRACKED_STATION_FIELDS
from stratus.operators.merge import broadcast_bounded, pick_first
from stratus.plans.warehouse import Warehouse
from stratus.plans.weather_loads import STATIONS_FILE, utc_day_of

HISTORY_SCHEMA = (
    "station_id string, latitude double, longitude double, elevation double, name string, valid_from date, valid_to date"
)
HISTORY_KIND = "station history"


def station_history(wh: Warehouse) -> DataFrame:
    """Details of each station with the first and last day they hold (``valid_to`` is null if
    they still do)."""
    return wh.read_versioned("station_history", HISTORY_SCHEMA)


def load_station_history(wh: Warehouse, parsed: DataFrame, run_day: dt.date | None = None) -> list[dt.datetime]:
    """Take the versions of the parsed station file that are newer than the last one taken.

    A version with a NULL id counts for nothing. Of the others modified on one UTC day only the
    last counts, also if an earlier one was taken by an earlier load. Details hold until a later
    version states any of them differently, be it by a missing value; a version without a station
    changes nothing. Returns the versions taken, so a repeated load returns none and writes nothing.
    """
    manifest = wh.manifest().where(F.col("kind") == HISTORY_KIND)
    last = manifest.agg(F.max("modified_at")).first()[0]
    pending = parsed if last is None else parsed.where(F.col("file_modified") > F.lit(last))
    # One row for each file version.
    versions = pending.groupBy("file_modified").agg(F.count_if(F.col("id").isNull()).alias("nulls")).where("nulls = 0").collect()
    newest = {utc_day_of(v): v for v in sorted(r["file_modified"] for r in versions)}
    if not newest:
        return []
    typed = pending.where(F.col("file_modified").isin(list(newest.values()))).select(
        F.col("id").alias("station_id"),
        *(strict_double(F.col(c), c).alias(c) for c in ("latitude", "longitude", "elevation")),
        "name",
        utc_date(F.col("file_modified")).alias("valid_from"),
    )
    stated = pick_first(typed, ["station_id", "valid_from"], TRACKED_STATION_FIELDS)
    # What an earlier version of the first new day changed is taken back.
    first_day = F.lit(min(newest))
    stored = station_history(wh).where(F.col("valid_from") < first_day)
    closed = stored.where(F.col("valid_to") < F.date_sub(first_day, 1))
    current = stored.where(F.col("valid_to").isNull() | (F.col("valid_to") >= F.date_sub(first_day, 1)))

    # A station has one row for each new version and at most one from before.
    by_day = Window.partitionBy("station_id").orderBy("valid_from")
    details = F.struct(*TRACKED_STATION_FIELDS)
    rows = current.drop("valid_to").unionByName(stated).withColumn("_before", F.lag(details).over(by_day))
    changes = rows.where(F.col("_before").isNull() | ~details.eqNullSafe(F.col("_before"))).drop("_before")
    periods = changes.withColumn("valid_to", F.date_sub(F.lead("valid_from").over(by_day), 1))
    wh.replace("station_history", closed.unionByName(periods))
    taken = sorted(newest.values())
    rows = [(HISTORY_KIND, STATIONS_FILE, v, run_day or utc_day_of(v)) for v in taken]
    wh.append("manifest", wh.spark.createDataFrame(rows, wh.manifest().schema))
    return taken


def with_station_details(facts: DataFrame, history: DataFrame) -> DataFrame:
    """Facts beside the station details valid on their day, one row per fact.

    Facts from before a station's first version take its first details, and those of stations
    without history have nulls. Each station's periods, one for each change, travel as one
    array, so that the facts are neither shuffled nor multiplied by a join over day ranges."""
    period = F.struct("valid_from", "valid_to", *TRACKED_STATION_FIELDS)
    periods = history.groupBy("station_id").agg(F.sort_array(F.collect_list(period)).alias("_periods"))
    joined = facts.join(broadcast_bounded(periods), "station_id", "left")
    begun = F.filter("_periods", lambda p: p["valid_from"] <= F.col("date_"))
    valid = F.coalesce(F.try_element_at(begun, F.lit(-1)), F.try_element_at("_periods", F.lit(1)))
    placed = joined.withColumn("_valid", valid)
    return placed.select(*facts.columns, *(F.col(f"_valid.{c}").alias(c) for c in (*TRACKED_STATION_FIELDS, "valid_from", "valid_to")))
