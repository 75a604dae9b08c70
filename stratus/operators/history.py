"""What first-wins merges and incremental loads leave out: version-to-version
changes of the station file, and how late weather lines arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stratus.functions.dates import parse_compact_date, utc_date
from stratus.functions.numbers import strict_double
from stratus.operators.merge import pick_first

# Station fields compared between versions, in report order.
TRACKED_STATION_FIELDS = ("latitude", "longitude", "elevation", "name")


def station_version_changes(parsed: DataFrame) -> DataFrame:
    """Stations whose coordinates, elevation or name differ between consecutive
    versions of the station file that both list them.

    One row per station, pair of versions and changed field, with the old and
    new values as text. Within a version a repeated id keeps its smallest row,
    as the conform step does. The window runs over one station's versions,
    which are few.
    """
    typed = parsed.where(F.col("id").isNotNull()).select(
        "file_modified",
        F.col("id").alias("station_id"),
        strict_double(F.col("latitude"), "latitude").alias("latitude"),
        strict_double(F.col("longitude"), "longitude").alias("longitude"),
        strict_double(F.col("elevation"), "elevation").alias("elevation"),
        "name",
    )
    per_version = pick_first(typed, ["file_modified", "station_id"], TRACKED_STATION_FIELDS)
    w = Window.partitionBy("station_id").orderBy("file_modified")
    prev = per_version.select(
        "*",
        F.lag("file_modified").over(w).alias("from_version"),
        *[F.lag(c).over(w).alias(f"_old_{c}") for c in TRACKED_STATION_FIELDS],
    ).where(F.col("from_version").isNotNull())
    changes = F.array(
        *[
            F.when(
                ~F.col(c).eqNullSafe(F.col(f"_old_{c}")),
                F.struct(
                    F.lit(c).alias("field"),
                    F.col(f"_old_{c}").cast("string").alias("old_value"),
                    F.col(c).cast("string").alias("new_value"),
                ),
            )
            for c in TRACKED_STATION_FIELDS
        ]
    )
    out = prev.select(
        "station_id", "from_version", F.col("file_modified").alias("to_version"), F.explode(F.array_compact(changes)).alias("_c")
    )
    return out.select("station_id", "from_version", "to_version", "_c.field", "_c.old_value", "_c.new_value")


def weather_arrival_lag(raw: DataFrame) -> DataFrame:
    """Per year file and lag in days between a line's measurement day and the UTC
    day it arrived: the lines with that lag and the share of the file's lines
    that arrived within it. Lines with an unreadable date are left out.

    The aggregate leaves one row per file and lag (a few hundred per file), so
    the running share is a window over a small table.
    """
    day = parse_compact_date(F.col("date_"))
    lag = F.datediff(utc_date(F.col("arrived_at")), day)
    counts = raw.where(day.isNotNull()).groupBy("src_file", lag.alias("lag_days")).agg(F.count(F.lit(1)).alias("n_lines"))
    running = Window.partitionBy("src_file").orderBy("lag_days").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy("src_file")
    return counts.select(
        "src_file",
        "lag_days",
        "n_lines",
        (F.sum("n_lines").over(running) / F.sum("n_lines").over(whole)).alias("share_within"),
    )
