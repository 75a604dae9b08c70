"""Daily refresh of the weather dimension files from the bucket listing.

A daily run at a fixed time sees every version modified at or before it and
takes a file's latest visible version when the file was never taken or that
version is strictly newer than the one taken last. Because versions only ever
get newer, the run that takes a version is the first run after it appeared -
provided no newer version appeared before that run, in which case only the
newer one is taken. That rule is evaluated for all runs at once with a window
over each file's versions, instead of replaying every day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stratus.plans.warehouse import Warehouse
from stratus.plans.weather_loads import (
    COUNTRIES_FILE,
    INVENTORY_FILE,
    STATIONS_FILE,
    load_weather_dimensions,
)


def scheduled_takes(
    listing: DataFrame, paths: list[str], first_day: dt.date, last_day: dt.date, run_time: dt.time
) -> DataFrame:
    """(path, modified_at, run_day) of the versions the daily runs take, before loading.

    Runs happen at ``run_time`` UTC each day; all arithmetic is on epoch
    microseconds, so the session time zone plays no part.
    """
    day = 86_400_000_000
    offset = ((run_time.hour * 60 + run_time.minute) * 60 + run_time.second) * 1_000_000 + run_time.microsecond
    versions = listing.where(F.col("path").isin(paths)).select("path", "modified_at").distinct()
    # Index of the first run at or after the version appeared.
    first_run = F.ceil((F.unix_micros("modified_at") - F.lit(offset)) / F.lit(day)).cast("int")
    first_run = F.greatest(first_run, F.lit((first_day - dt.date(1970, 1, 1)).days))
    w = Window.partitionBy("path").orderBy("modified_at")
    staged = versions.select(
        "path", "modified_at", first_run.alias("_run"), F.lead("modified_at").over(w).alias("_next")
    )
    run_at = F.col("_run").cast("long") * F.lit(day) + F.lit(offset)
    latest_at_run = F.col("_next").isNull() | (F.unix_micros("_next") > run_at)
    last = (last_day - dt.date(1970, 1, 1)).days
    return staged.where((F.col("_run") <= F.lit(last)) & latest_at_run).select(
        "path", "modified_at", F.date_from_unix_date("_run").alias("run_day")
    )


def refresh_dimensions(
    wh: Warehouse,
    listing: DataFrame,
    lines_by_path: dict[str, DataFrame],
    first_day: dt.date,
    last_day: dt.date,
    run_time: dt.time,
) -> DataFrame:
    """Take and load the dimension versions of daily runs from ``first_day`` to
    ``last_day``; returns one row per taken version (path, modified_at, run_day).

    The versions are loaded in time order as :func:`load_weather_dimensions`
    does; a version whose load fails its gate is never recorded as taken, and
    the manifest is written only after the tables.
    """
    takes = scheduled_takes(listing, list(lines_by_path), first_day, last_day, run_time)
    picked = {}
    for path, lines in lines_by_path.items():
        mine = takes.where(F.col("path") == path).select(F.col("modified_at").alias("file_modified"))
        picked[path] = lines.join(F.broadcast(mine), "file_modified", "left_semi")
    run_days = {(r.path, r.modified_at): r.run_day for r in takes.collect()}  # a few versions of three files
    load_weather_dimensions(wh, picked[STATIONS_FILE], picked[INVENTORY_FILE], picked[COUNTRIES_FILE], run_days=run_days)
    taken = wh.manifest().select("path", "modified_at")
    return takes.join(taken, ["path", "modified_at"], "left_semi")
