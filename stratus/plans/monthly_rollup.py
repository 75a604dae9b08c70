"""Monthly statistics and the monthly climate report, kept up to date load by load.

Facts are only ever added, so each load's facts are summed on their own and the sums are
added to the table ``monthly_parts``. A month's statistics are the combined parts of the loads
that touched it. A load thus reads its own facts only and leaves other months as they are."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratus.operators.reports import MISSING_PRECIPITATION, MISSING_TEMPERATURE, month_of
from stratus.plans.warehouse import Warehouse

MONTH_KEY = ("station_id", "month", "common_kpi_name", "common_unit")
PARTS_SCHEMA = (
    "station_id string, month date, common_kpi_name string, common_unit string, n_facts long, n_values long, "
    "sum_value double, min_value double, max_value double, run_id string"
)
REPORT_SCHEMA = (
    "station_id string, month date, max_tmax_c double, min_tmin_c double, avg_tmax_c double, avg_tmin_c double, "
    "sum_prcp double, run_id string"
)
#: Loads whose parts may lie side by side before they are folded into one.
UNFOLDED_LOADS = 50


def _parts(wh: Warehouse) -> tuple[DataFrame, DataFrame]:
    """The folded parts and those of later loads."""
    folded = wh.read_versioned("monthly_parts_folded", PARTS_SCHEMA)
    last = folded.agg(F.max("run_id")).first()[0]
    later = wh.read("monthly_parts", PARTS_SCHEMA)
    return folded, later if last is None else later.where(F.col("run_id") > last)


def _combined(parts: DataFrame) -> DataFrame:
    sums = [F.sum(c).alias(c) for c in ("n_facts", "n_values", "sum_value")]
    return parts.groupBy(*MONTH_KEY).agg(
        *sums, F.min("min_value").alias("min_value"), F.max("max_value").alias("max_value"), F.max("run_id").alias("run_id")
    )


def monthly_table(wh: Warehouse) -> DataFrame:
    """Statistics per station, month, measure and unit over all facts added so far, with the
    ``run_id`` of the last load that added one. Facts without a value count in ``n_facts`` only."""
    folded, later = _parts(wh)
    table = _combined(folded.unionByName(later))
    return table.select(
        *MONTH_KEY,
        F.try_divide("sum_value", "n_values").alias("avg_value"),
        "min_value",
        "max_value",
        "sum_value",
        "n_facts",
        "run_id",
    )


def stored_climate_report(wh: Warehouse) -> DataFrame:
    """The climate report of all stations: per station and month the row written last."""
    measures = F.struct("max_tmax_c", "min_tmin_c", "avg_tmax_c", "avg_tmin_c", "sum_prcp")
    newest = wh.read("reports/climate_by_load", REPORT_SCHEMA).groupBy("station_id", "month").agg(F.max_by(measures, "run_id").alias("_m"))
    return newest.select("station_id", "month", "_m.*")


def update_monthly(wh: Warehouse, run_id: str) -> None:
    """Bring the monthly table and the climate report up to date with the facts of one load.

    Loads are to be taken in their order. One that was taken already changes nothing, so a run
    that broke off can be repeated. Only station-months that gained facts get new rows."""
    facts = wh.facts().where(F.col("run_id") == run_id)
    own = wh.read("monthly_parts", PARTS_SCHEMA).where(F.col("run_id") == run_id)
    if own.isEmpty():
        value = F.col("data_value")
        wh.append(
            "monthly_parts",
            facts.groupBy("station_id", month_of().alias("month"), "common_kpi_name", "common_unit").agg(
                F.count("*").alias("n_facts"),
                F.count(value).alias("n_values"),
                F.sum(value).alias("sum_value"),
                F.min(value).alias("min_value"),
                F.max(value).alias("max_value"),
                F.lit(run_id).alias("run_id"),
            ),
        )
        own = wh.read("monthly_parts", PARTS_SCHEMA).where(F.col("run_id") == run_id)
    reported = wh.read("reports/climate_by_load", REPORT_SCHEMA).where(F.col("run_id") == run_id)
    if reported.isEmpty():
        touched = own.select("station_id", "month").distinct()
        months = monthly_table(wh).join(touched.hint("merge"), ["station_id", "month"], "left_semi")
        wh.append("reports/climate_by_load", _climate(months).withColumn("run_id", F.lit(run_id)))
    _fold(wh)


def _climate(months: DataFrame) -> DataFrame:
    """The climate report of some rows of the monthly table."""

    def measure(name: str, column: str, missing: float) -> Column:
        return F.coalesce(F.max(F.when(F.col("common_kpi_name") == name, F.col(column))), F.lit(missing))

    return months.groupBy("station_id", "month").agg(
        measure("TMAX", "max_value", MISSING_TEMPERATURE).alias("max_tmax_c"),
        measure("TMIN", "min_value", MISSING_TEMPERATURE).alias("min_tmin_c"),
        measure("TMAX", "avg_value", MISSING_TEMPERATURE).alias("avg_tmax_c"),
        measure("TMIN", "avg_value", MISSING_TEMPERATURE).alias("avg_tmin_c"),
        measure("PRCP", "sum_value", MISSING_PRECIPITATION).alias("sum_prcp"),
    )


def _fold(wh: Warehouse, most: int = UNFOLDED_LOADS) -> None:
    """Combine all parts once many loads have left theirs, so that reading stays cheap. The
    newest run among the folded rows tells which loads they hold."""
    folded, later = _parts(wh)
    if later.select("run_id").distinct().count() > most:
        wh.replace("monthly_parts_folded", _combined(folded.unionByName(later)))
