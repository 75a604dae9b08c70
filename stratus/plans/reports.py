"""Materialised reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratus.operators.reports import combine_sources, monthly_climate_report
from stratus.plans.warehouse import Warehouse


def materialize(wh: Warehouse, name: str, df: DataFrame, refresh: bool = True) -> DataFrame:
    """Store a query result as the report ``name`` and return the stored table.

    ``refresh`` replaces an existing report, otherwise it is left as it is. Readers see a
    report only once it is complete, so a crashed first write counts as none, and a crashed
    refresh leaves the old one."""
    table = f"reports/{name}"
    if refresh or not wh.has_version(table):
        wh.replace(table, df)
    return wh.read_versioned(table, df.schema)


def build_monthly_report(wh: Warehouse, country_id: str = "GM", refresh: bool = True) -> DataFrame:
    """Build and store the monthly climate report of one country from the whole
    warehouse (facts and stations of every source); returns the stored table."""
    facts = combine_sources(wh.fact_rows())
    return materialize(wh, f"monthly_{country_id}", monthly_climate_report(facts, wh.stations(), country_id), refresh)


def weather_facts(wh: Warehouse) -> DataFrame:
    return wh.fact_rows().where(F.col("source") == "noaa")


def air_facts(wh: Warehouse) -> DataFrame:
    return wh.fact_rows().where(F.col("source") == "openaq")
