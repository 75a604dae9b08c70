"""Percentiles of daily values for any span of months, from small stored summaries.

Each load leaves one quantile sketch per station, month, measure and unit of the facts it
added. Sketches can be merged, so a period is answered from those of its months and the facts
aren't read again."""

from __future__ import annotations

import datetime as dt
from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratus.operators.reports import month_of
from stratus.plans.warehouse import Warehouse

SUMMARY_SCHEMA = (
    "source string, station_id string, month date, common_kpi_name string, common_unit string, n_facts long, "
    "sketch binary, run_id string, year int"
)
#: Size of a sketch. Ranks are off by about 0.3 % of the values; a station's month fits in exactly.
SKETCH_SIZE = 1000


def summarise_loads(wh: Warehouse, run_ids: Collection[str]) -> None:
    """Store the summaries of the facts that some loads added. Loads that were summarised
    before are left out, so a run that broke off can be repeated. Facts without a value don't
    count."""
    taken = {r[0] for r in wh.read("value_summaries", SUMMARY_SCHEMA).select("run_id").distinct().collect()}
    missing = sorted(set(run_ids) - taken)
    if not missing:
        return
    facts = wh.facts().where(F.col("run_id").isin(missing) & F.col("data_value").isNotNull())
    month = month_of().alias("month")
    summaries = facts.groupBy("source", "station_id", month, "common_kpi_name", "common_unit", "run_id").agg(
        F.count("*").alias("n_facts"), F.kll_sketch_agg_double("data_value", SKETCH_SIZE).alias("sketch")
    )
    out = summaries.withColumn("year", F.year("month")).hint("rebalance", "year").sortWithinPartitions("year", "month")
    wh.append("value_summaries", out, partition_by=("year",))


def percentiles_for_period(wh: Warehouse, first: dt.date, last: dt.date, shares: Sequence[float] = (0.05, 0.5, 0.95)) -> DataFrame:
    """Percentiles of the daily values per source, country, measure and unit, over the months
    from that of ``first`` to that of ``last``: one column for each share (``p05`` for 0.05) and
    the exact number of values. Facts of unknown stations don't count."""
    within = F.col("year").between(first.year, last.year) & F.col("month").between(F.lit(first.replace(day=1)), F.lit(last))
    summaries = wh.read("value_summaries", SUMMARY_SCHEMA).where(within)
    merged = (
        summaries.join(wh.stations().select("station_id", "country_id"), "station_id")
        .groupBy("source", "country_id", "common_kpi_name", "common_unit")
        .agg(F.sum("n_facts").alias("n_facts"), F.kll_merge_agg_double("sketch", SKETCH_SIZE).alias("sketch"))
    )
    percentiles = [F.kll_sketch_get_quantile_double("sketch", F.lit(float(p))).alias(f"p{round(100 * p):02d}") for p in shares]
    return merged.select("source", "country_id", "common_kpi_name", "common_unit", "n_facts", *percentiles)
