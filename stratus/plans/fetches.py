"""Hand out stored facts to readers who come back for what is new."""

from __future__ import annotations

import datetime as dt
from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratus.operators.merge import broadcast_bounded
from stratus.plans.warehouse import Warehouse, new_run_id
from stratus.schemas import FACT_COLUMNS

FETCHED_RUNS_SCHEMA = "reader string, run_id string"


@dataclass(frozen=True)
class Selection:
    """An area (bounds included), a first day and a choice of measures in any unit."""

    since: dt.date
    measures: Collection[str]
    latitude: tuple[float, float]
    longitude: tuple[float, float]


def fetch_new_measurements(wh: Warehouse, reader: str, chosen: Selection) -> DataFrame:
    """The chosen facts stored since the reader's previous fetch, with station details.

    What was fetched is remembered by load run, not by date, so late facts of
    old days are handed out too. Runs count as fetched once the result is
    stored. Facts of unknown stations or stations without coordinates are left
    out. Only weather stations get a country name, since the codes of air
    stations may mean other countries."""
    fetched = wh.read("fetched_runs", FETCHED_RUNS_SCHEMA).where(F.col("reader") == reader).select("run_id")
    # One row for each load since the last fetch.
    runs = [r[0] for r in wh.facts().select("run_id").distinct().join(F.broadcast(fetched), "run_id", "left_anti").collect()]
    facts = wh.facts().where(
        F.col("run_id").isin(runs)
        & (F.col("year") >= chosen.since.year)
        & (F.col("date_") >= F.lit(chosen.since))
        & F.col("common_kpi_name").isin(list(chosen.measures))
    )
    stations = wh.stations().where(
        F.col("latitude").between(*chosen.latitude) & F.col("longitude").between(*chosen.longitude)
    ).select("station_id", "name", "latitude", "longitude", "country_id")
    countries = wh.countries().where(F.col("source") == "noaa").select("country_id", "country", "source")
    found = facts.select(*FACT_COLUMNS).join(broadcast_bounded(stations), "station_id")
    found = found.join(broadcast_bounded(countries), ["country_id", "source"], "left")
    result = found.select(*FACT_COLUMNS, "name", "latitude", "longitude", "country_id", "country")
    table = f"fetches/{new_run_id()}"
    wh.append(table, result)
    if runs:
        wh.append("fetched_runs", wh.spark.createDataFrame([(reader, r) for r in runs], FETCHED_RUNS_SCHEMA))
    return wh.read(table, result.schema)
