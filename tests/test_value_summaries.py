"""Percentiles from stored summaries against the ranks of all values."""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import functions as F
from stratus.plans.value_summaries import percentiles_for_period, summarise_loads
from stratus.plans.warehouse import Warehouse
from stratus.schemas import FACT_SCHEMA, STATION_SCHEMA

KEY = ("source", "country_id", "common_kpi_name", "common_unit")


def assert_right_ranks(found, facts, stations, first, last):
    known = facts.where(F.col("data_value").isNotNull() & F.col("date_").between(F.lit(first), F.lit(last)))
    rows = known.join(stations.select("station_id", "country_id"), "station_id").groupBy(*KEY).agg(F.collect_list("data_value").alias("values")).collect()
    expected = {tuple(r[c] for c in KEY): np.array(r["values"]) for r in rows}
    assert len(found) == len(expected)
    for row in found:
        values = expected[tuple(row[c] for c in KEY)]
        assert row.n_facts == len(values)
        for share, value in ((0.05, row.p05), (0.5, row.p50), (0.95, row.p95)):
            assert (values <= value).mean() >= share - 0.01 and (values < value).mean() <= share + 0.01


def test_each_load_is_summarised_once(spark):
    """Made-up facts of two loads; one has no value and one no known station."""
    wh = Warehouse.fresh(spark, "summaries-test")
    station = {f.name: None for f in STATION_SCHEMA} | {"station_id": "A", "source": "noaa", "country_id": "GM"}
    wh.append("stations", spark.createDataFrame([tuple(station.values())], STATION_SCHEMA))

    def add(run_id, rows):
        facts = [{f.name: None for f in FACT_SCHEMA} | {"station_id": s, "source": "noaa", "date_": dt.date(2022, 1, d), "common_kpi_name": "TMAX", "data_value": v} for s, d, v in rows]
        wh.append_facts(spark.createDataFrame([tuple(f.values()) for f in facts], FACT_SCHEMA), run_id)

    add("1", [("A", d, float(d)) for d in range(1, 11)] + [("A", 11, None), ("B", 1, 99.0)])
    summarise_loads(wh, ["1"])
    add("2", [("A", d, float(d)) for d in range(12, 22)])
    for _ in range(2):
        summarise_loads(wh, ["1", "2"])
        row = percentiles_for_period(wh, dt.date(2022, 1, 1), dt.date(2022, 1, 31), (0.5, 1.0)).collect()
        assert [(r.country_id, r.n_facts, r.p50, r.p100) for r in row] == [("GM", 20, 10.0, 21.0)]
    assert percentiles_for_period(wh, dt.date(2022, 2, 1), dt.date(2022, 2, 28)).count() == 0
