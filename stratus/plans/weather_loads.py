"""Weather loads: daily facts from the year files and the three dimension files."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratus.functions.dates import as_date, parse_compact_date, utc_instant
from stratus.functions.numbers import no_integer, no_number
from stratus.operators.kpi import map_kpi_by_name
from stratus.operators.merge import new_rows, pick_first, upsert
from stratus.operators.quality import Check, enforce_checks, enforce_constraints, run_checks
from stratus.operators.reports import resume_date
from stratus.operators.weather import (
    conform_countries,
    conform_inventory,
    conform_weather_facts,
    conform_weather_stations,
)
from stratus.plans.warehouse import REJECTED_VERSIONS_SCHEMA, Warehouse, new_run_id
from stratus.schemas import FACT_COLUMNS, FACT_KEY, INVENTORY_COLUMNS, INVENTORY_KEY, STATION_COLUMNS
from stratus.sources.fixed_width import parse_country_lines, parse_inventory_lines, parse_station_lines

# First day of the weather history the warehouse keeps.
HISTORY_START = "2021-02-01"


@dataclass
class FactLoad:
    """Outcome of one fact load run."""

    run_id: str
    resume: dt.date
    since: dt.date
    added: DataFrame


def newest_weather_facts(wh: Warehouse) -> DataFrame:
    """Stored weather facts of the latest year that has any.

    The years are partition values, so listing them reads no column."""
    facts = wh.facts().where(F.col("source") == "noaa")
    for (year,) in sorted(wh.facts().select("year").distinct().collect(), reverse=True):
        newest = facts.where(F.col("year") == year)
        if not newest.isEmpty():
            return newest
    return facts


def stored_resume_date(wh: Warehouse, history_start: str | dt.date = HISTORY_START) -> dt.date:
    """Latest stored weather date plus one day, or the history start (one scalar)."""
    return resume_date(newest_weather_facts(wh), history_start, "noaa").collect()[0]["resume_date"]


def _dated_since(raw: DataFrame, since: dt.date) -> DataFrame:
    """Raw rows dated on or after ``since``, and those with an unreadable date."""
    return raw.where(F.coalesce(parse_compact_date(F.col("date_")) >= F.lit(since), F.lit(True)))


def load_weather_facts(
    wh: Warehouse,
    raw: DataFrame,
    history_start: str | dt.date = HISTORY_START,
    lookback_days: int = 0,
    backfill: bool = False,
    checks: Callable[[DataFrame], Sequence[Check]] | None = None,
    resume: dt.date | None = None,
) -> FactLoad:
    """One incremental weather fact load.

    Resumes at the day after the latest stored weather fact (or the history
    start), optionally looking back ``lookback_days`` to pick up late lines.
    ``backfill`` takes all rows from the history start instead, for example
    once the stored lookup has gained measures.
    The selected rows are gated (no null id, all staging constraints) before
    anything is written; then conformed and appended for keys not stored yet,
    so stored rows are never replaced and a rerun adds nothing. Rows with an
    unreadable date stay in the batch so that the gate sees them. ``checks``
    makes further checks from the selected rows; the first that fails stops the
    load. ``resume`` is the resume date, if the caller has looked it up already.
    ``raw`` is read once by the gate and once by the merge, so rows that are
    costly to read are best cached by the caller.
    """
    spark = raw.sparkSession
    kpi = wh.kpi_lookup("noaa")
    start = as_date(history_start)
    resume = start if backfill else resume or stored_resume_date(wh, start)
    since = max(start, resume - dt.timedelta(days=lookback_days))
    batch = _dated_since(raw, since)
    enforce_constraints(batch, kpi)
    if checks is not None:
        enforce_checks(run_checks(checks(batch)))
    facts = conform_weather_facts(batch, kpi)
    stored = wh.facts().where((F.col("source") == "noaa") & (F.col("year") >= since.year) & (F.col("date_") >= F.lit(since)))
    added = new_rows(facts, stored, FACT_KEY)
    run_id = new_run_id()
    wh.append_facts(added, run_id)
    return FactLoad(run_id, resume, since, wh.facts().where(F.col("run_id") == run_id).select(*FACT_COLUMNS))


# ---------------------------------------------------------------- dimensions

STATIONS_FILE = "wx/stations.txt"
INVENTORY_FILE = "wx/inventory.txt"
COUNTRIES_FILE = "wx/countries.txt"


@dataclass
class DimensionLoad:
    """Versions taken and versions rejected by a dimension load."""

    taken: list[tuple[str, dt.datetime]] = field(default_factory=list)
    failed: list[tuple[str, dt.datetime, str]] = field(default_factory=list)

    def gate(self, path: str, parsed: DataFrame, rules: dict[str, Column], repeated: Sequence[dt.datetime] = ()) -> DataFrame:
        """The parsed lines of those file versions in which no line breaks a rule; notes
        every version as taken or, with the first rule broken, as failed."""
        counts = parsed.groupBy("file_modified").agg(*[F.count_if(r).alias(n) for n, r in rules.items()])
        bad = []
        for r in sorted(counts.collect(), key=lambda r: r["file_modified"]):  # one row for each file version
            version = r["file_modified"]
            broken = [n for n in rules if r[n]] + ["repeated key"] * (version in repeated)
            if broken:
                bad.append(version)
                self.failed.append((path, version, broken[0]))
            else:
                self.taken.append((path, version))
        return parsed.where(~F.col("file_modified").isin(bad)) if bad else parsed


def _pending(lines: DataFrame, wh: Warehouse, path: str) -> DataFrame:
    """Lines of file versions not taken yet (newer than the last taken version)."""
    last = wh.manifest().where(F.col("path") == path).agg(F.max("modified_at")).collect()[0][0]
    return lines if last is None else lines.where(F.col("file_modified") > F.lit(last))


def load_weather_dimensions(
    wh: Warehouse,
    station_lines: DataFrame,
    inventory_lines: DataFrame,
    country_lines: DataFrame,
    run_day: dt.date | None = None,
    run_days: Mapping[tuple[str, dt.datetime], dt.date] | None = None,
) -> DimensionLoad:
    """Load pending versions of the three fixed-width dimension files.

    Each file version not taken yet is one run, in time order. A version with
    a NULL id (or country code), or with text where a number belongs, fails and
    writes nothing; so does an inventory version that repeats a key. Other
    versions load all the same. Stations and countries merge first-wins (the
    earliest version holding a key wins, a stored key never changes);
    inventory upserts (the latest version holding a key sets its years, even to
    NULL or a narrower range). All pending versions are handled in one job per
    table; the versions themselves are few, one per file delivery. Taken
    versions are recorded in the manifest only after their table is written,
    with the day of their run: that of ``run_days`` by path and version, else
    ``run_day``, else the day they were modified. Failed versions are kept
    with the reason in ``rejected_versions``.
    """
    spark = station_lines.sparkSession
    kpi = wh.kpi_lookup("noaa")
    result = DimensionLoad()
    version = ("file_modified",)

    stations = parse_station_lines(_pending(station_lines, wh, STATIONS_FILE))
    numbers = {f"invalid {c}": no_number(F.col(c)) for c in ("latitude", "longitude", "elevation")}
    stations = result.gate(STATIONS_FILE, stations, {"null id": F.col("id").isNull()} | numbers)
    first = conform_weather_stations(stations, first_by=version).select(*STATION_COLUMNS)
    wh.append("stations", new_rows(first, wh.stations(), ["station_id"]))

    countries = parse_country_lines(_pending(country_lines, wh, COUNTRIES_FILE))
    countries = result.gate(COUNTRIES_FILE, countries, {"null country_id": F.col("country_id").isNull()})
    first = conform_countries(countries, first_by=version)
    wh.append("countries", new_rows(first, wh.countries(), ["country_id"]))

    inventory = parse_inventory_lines(_pending(inventory_lines, wh, INVENTORY_FILE))
    mapped = map_kpi_by_name(inventory, kpi)
    repeats = mapped.groupBy("file_modified", "id", "common_kpi_name", "common_unit").count().where("count > 1")
    repeated = [r[0] for r in repeats.select("file_modified").distinct().collect()]
    is_mapped = F.col("element").isin([r[0] for r in kpi.select("orig_kpi_name").distinct().collect()])
    years = {f"invalid {c}": is_mapped & no_integer(F.col(c)) for c in ("from_year", "until_year")}
    inventory = result.gate(INVENTORY_FILE, inventory, {"null id": F.col("id").isNull()} | years, repeated)
    if any(path == INVENTORY_FILE for path, _ in result.taken):
        typed = conform_inventory(inventory, kpi, version=version)
        newest = pick_first(typed, INVENTORY_KEY, [-F.unix_micros("file_modified")]).select(*INVENTORY_COLUMNS)
        merged = upsert(wh.inventory(), newest, INVENTORY_KEY, ["from_year", "until_year"])
        wh.replace("inventory", merged.select(*INVENTORY_COLUMNS))

    if result.taken:
        days = run_days or {}
        rows = [("dimension", p, v, days.get((p, v)) or run_day or utc_day_of(v)) for p, v in result.taken]
        wh.append("manifest", spark.createDataFrame(rows, wh.manifest().schema))
    if result.failed:
        rejected = spark.createDataFrame(result.failed, REJECTED_VERSIONS_SCHEMA)
        wh.append("rejected_versions", new_rows(rejected, wh.rejected_versions(), ["path", "modified_at"]))
    return result


def utc_day_of(ts: dt.datetime) -> dt.date:
    """UTC calendar day of a timestamp returned by Spark (naive values are local time)."""
    if ts.tzinfo is None:
        ts = ts.astimezone()
    return ts.astimezone(dt.timezone.utc).date()


def arrived_before(raw: DataFrame, instant: str | dt.datetime) -> DataFrame:
    """Staged rows whose ``arrived_at`` is before a UTC instant."""
    return raw.where(F.col("arrived_at") < utc_instant(instant))


def arrived_from(raw: DataFrame, instant: str | dt.datetime) -> DataFrame:
    """Staged rows whose ``arrived_at`` is at or after a UTC instant."""
    return raw.where(F.col("arrived_at") >= utc_instant(instant))


def load_weather_files(
    wh: Warehouse,
    root: str,
    run_date: str | dt.date,
    history_start: str | dt.date = HISTORY_START,
    lookback_days: int = 0,
    prefix: str = "wx/by_year",
    checks: Callable[[DataFrame], Sequence[Check]] | None = None,
) -> FactLoad:
    """Incremental load straight from the year files under ``root``: only the files
    from the resume date's year to the run's year are opened, then the rows go
    through the same gate and first-wins merge as :func:`load_weather_facts`."""
    from stratus.sources.delimited import read_weather_year_files
    from stratus.sources.selection import backfill_year_files

    start = as_date(history_start)
    resume = stored_resume_date(wh, start)
    since = max(start, resume - dt.timedelta(days=lookback_days))
    paths = [f"{root.rstrip('/')}/{p}" for p in backfill_year_files(since, run_date, prefix)]
    # Compressed files are slow to read, and gate and merge both need their rows.
    rows = _dated_since(read_weather_year_files(wh.spark, paths, prefix), since).persist()
    try:
        return load_weather_facts(wh, rows, history_start, lookback_days, checks=checks, resume=resume)
    finally:
        rows.unpersist()


def load_dimension_files(wh: Warehouse, root: str, run_day: dt.date | None = None) -> DimensionLoad:
    """Load the three fixed-width dimension files under ``root`` (``wx/stations.txt``,
    ``wx/inventory.txt``, ``wx/countries.txt``); each file's modification time is
    its version, so a file that has not changed since it was last taken is skipped."""
    spark = wh.spark

    def lines(name: str) -> DataFrame:
        return spark.read.text(f"{root.rstrip('/')}/{name}").select(
            F.col("value").alias("line"), F.col("_metadata.file_modification_time").alias("file_modified")
        )

    return load_weather_dimensions(wh, lines(STATIONS_FILE), lines(INVENTORY_FILE), lines(COUNTRIES_FILE), run_day)
