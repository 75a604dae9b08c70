"""Which raw files and rows a run takes.

Every selection is a pure function of the run's parameters, expressed either as
a list of paths (so that untouched files are never opened) or as a filter on
rows that carry their source path.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratus.functions.dates import as_date, parse_compact_date, utc_instant

WEATHER_YEAR_PREFIX = "wx/by_year"
AIR_PREFIX = "airq"


def year_file(year: int, prefix: str = WEATHER_YEAR_PREFIX) -> str:
    """Object path of one weather year file."""
    return f"{prefix.rstrip('/')}/{year}.csv.gz"


def backfill_year_files(since: str | dt.date, run_date: str | dt.date, prefix: str = WEATHER_YEAR_PREFIX) -> list[str]:
    """Year files a backfill takes: from the year of ``since`` through the year of the run."""
    first, last = as_date(since).year, as_date(run_date).year
    return [year_file(y, prefix) for y in range(first, last + 1)]


def dated_since(rows: DataFrame, since: str | dt.date) -> DataFrame:
    """Rows whose ``date_`` (``yyyyMMdd``) is on or after ``since``, compared as dates."""
    return rows.where(parse_compact_date(F.col("date_")) >= F.lit(as_date(since)))


def select_weather_since(rows: DataFrame, since: str | dt.date, src_file: str) -> DataFrame:
    """Rows of one year file dated on or after ``since``."""
    return dated_since(rows.where(F.col("src_file") == src_file), since)


def backfill_weather_years(
    rows: DataFrame, since: str | dt.date, run_date: str | dt.date, prefix: str = WEATHER_YEAR_PREFIX
) -> DataFrame:
    """Rows a backfill takes: whole year files from ``since``'s year to the run's year,
    cut at ``since`` in every file; no upper date bound."""
    files = backfill_year_files(since, run_date, prefix)
    return dated_since(rows.where(F.col("src_file").isin(files)), since)


def air_day_folders(first_run_day: str | dt.date, last_run_day: str | dt.date, prefix: str = AIR_PREFIX) -> list[str]:
    """Folders read by daily runs from ``first_run_day`` to ``last_run_day``: each run
    takes the previous day's folder, which is complete by then."""
    first, last = as_date(first_run_day), as_date(last_run_day)
    n = (last - first).days + 1
    return [f"{prefix.rstrip('/')}/{(first + dt.timedelta(days=i - 1)).isoformat()}" for i in range(n)]


def latest_versions(listing: DataFrame, at: str | dt.datetime) -> DataFrame:
    """Per path, the latest version visible at instant ``at`` (modified at or before it)."""
    visible = listing.where(F.col("modified_at") <= utc_instant(at))
    return (
        visible.groupBy("path")
        .agg(F.max_by(F.struct("modified_at", "size_bytes"), "modified_at").alias("_v"))
        .select("path", "_v.modified_at", "_v.size_bytes")
    )


def changed_files(listing: DataFrame, taken: DataFrame, run_at: str | dt.datetime) -> DataFrame:
    """Files to take at a run: each path whose latest visible version is new (path
    never taken) or strictly newer than the version taken last.

    ``taken`` is the manifest (path, modified_at) of versions already loaded.
    """
    current = latest_versions(listing, run_at)
    last = taken.groupBy("path").agg(F.max("modified_at").alias("_taken_at"))
    joined = current.join(last, "path", "left")
    status = F.when(F.col("_taken_at").isNull(), F.lit("new")).when(
        F.col("modified_at") > F.col("_taken_at"), F.lit("changed")
    )
    return joined.select("path", "modified_at", "size_bytes", status.alias("status")).where(F.col("status").isNotNull())


def list_files(spark, files_glob: str, root: str | None = None) -> DataFrame:
    """Listing of the files matching a glob: (path, modified_at, size_bytes).

    Uses the binary-file source without reading any content. With ``root``,
    paths are made relative to it, as object paths in a bucket listing are.
    """
    listing = spark.read.format("binaryFile").load(files_glob).select(
        F.col("path"), F.col("modificationTime").alias("modified_at"), F.col("length").alias("size_bytes")
    )
    if root:
        base = root.rstrip("/") + "/"
        rel = F.substring_index(F.col("path"), base, -1)
        listing = listing.select(rel.alias("path"), "modified_at", "size_bytes")
    return listing
