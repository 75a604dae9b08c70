"""Loads of source files that are new or changed, with a manifest of what was taken."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratus.functions.dates import utc_date, utc_instant
from stratus.plans.warehouse import Warehouse
from stratus.sources.selection import changed_files


def take_changed_files(
    wh: Warehouse, listing: DataFrame, run_at: str | dt.datetime, load: Callable[[DataFrame], None]
) -> None:
    """Pass the files that are new or strictly newer at a run than when last taken to
    ``load`` (path, modified_at, size_bytes, status), and note them in the manifest once it
    has succeeded. If it raises, the next run selects the same files again."""
    changed = changed_files(listing, wh.manifest().select("path", "modified_at"), run_at)
    load(changed)
    run_day = utc_date(utc_instant(run_at)).alias("run_day")
    wh.append("manifest", changed.select(F.lit("file").alias("kind"), "path", "modified_at", run_day))
