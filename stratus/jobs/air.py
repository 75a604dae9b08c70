"""Air-quality jobs: flatten, filter, key, aggregate, gate and load the deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.jobs.common import read_table
from stratus.operators import air as air_ops
from stratus.operators import kpi as kpi_ops
from stratus.operators import quality as quality_ops
from stratus.plans.air_loads import AIR_HISTORY_START, load_air_quality as load_air_plan, reload_failed_days
from stratus.plans.air_loads import release_quarantined_readings as release_plan
from stratus.plans.warehouse import Warehouse, fresh_dir
from stratus.schemas import FACT_COLUMNS
from stratus.sources.staging import read_staging, stage_raw_batch as stage_batch

# Delivery days staged by the staging example: (day, truncate first).
STAGING_RUNS = (("2022-06-01", True), ("2022-06-02", True), ("2022-06-03", False))


def _flat(spark: SparkSession, tables_dir: str) -> DataFrame:
    return air_ops.flatten_air_records(read_table(spark, tables_dir, "air_records"))


def _kpi(spark: SparkSession) -> DataFrame:
    return kpi_ops.seed_kpi_lookup(spark, "openaq")


def flatten_air_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every air record as fifteen text columns plus its delivery day and file."""
    return _flat(spark, tables_dir)


def within_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flattened readings dated at or after the history start."""
    return air_ops.within_history(_flat(spark, tables_dir), AIR_HISTORY_START)


def hourly_only(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flattened readings averaged over exactly one hour."""
    return air_ops.hourly_only(_flat(spark, tables_dir))


def map_kpi_by_name_unit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flattened readings with the common measure name and unit; unmapped pairs drop."""
    return kpi_ops.map_kpi_by_name_unit(_flat(spark, tables_dir), _kpi(spark))


def air_station_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The station id of every distinct (location, city, country) with a location and country."""
    flat = _flat(spark, tables_dir).where(air_ops.has_station_key())
    triples = flat.select("location", "city", "country").distinct()
    return triples.select(
        "location", "city", "country", air_ops.air_station_key(F.col("location"), F.col("city"), F.col("country")).alias("station_id")
    )


def daily_air_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily mean per station, UTC day, measure and unit over all deliveries as one batch."""
    return air_ops.daily_air_means(_flat(spark, tables_dir), _kpi(spark), AIR_HISTORY_START)


def daily_air_min_max(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily minimum, maximum and reading count per station, day, measure and unit."""
    return air_ops.daily_air_min_max(_flat(spark, tables_dir), _kpi(spark), AIR_HISTORY_START)


def daily_air_median(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact daily median per station, day, measure and unit."""
    return air_ops.daily_air_median(_flat(spark, tables_dir), _kpi(spark), AIR_HISTORY_START)


def approx_daily_air_median(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate daily median per station, day, measure and unit."""
    return air_ops.approx_daily_air_median(_flat(spark, tables_dir), _kpi(spark), AIR_HISTORY_START)


def derive_air_stations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Air station dimension derived from the readings, one row per station id."""
    return air_ops.derive_air_stations(_flat(spark, tables_dir), AIR_HISTORY_START)


def catch_up_daily_air_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily means with the earliest delivery of each key winning."""
    return air_ops.catch_up_daily_air_means(_flat(spark, tables_dir), _kpi(spark), AIR_HISTORY_START)


def air_redeliveries_ignored(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily means that later deliveries would have changed."""
    return air_ops.air_redeliveries_ignored(_flat(spark, tables_dir), _kpi(spark), AIR_HISTORY_START)


def station_coordinate_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Air stations seen with more than one coordinate pair, and the pair kept."""
    return air_ops.station_coordinate_conflicts(_flat(spark, tables_dir), AIR_HISTORY_START)


def air_reject_reasons(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings that miss the daily means, counted per delivery day and first reason."""
    return air_ops.air_reject_reasons(_flat(spark, tables_dir), _kpi(spark), AIR_HISTORY_START)


def null_key_checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows without location or country per delivery day."""
    return quality_ops.null_key_checks(_flat(spark, tables_dir))


def failed_delivery_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivery days the air load rejects, with the rules they break (as written by the load)."""
    wh = Warehouse.fresh(spark, "air-load")
    return load_air_plan(wh, read_table(spark, tables_dir, "air_records"), AIR_HISTORY_START).failed_days


def load_air_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The air-quality fact table after loading every delivery day in order."""
    wh = Warehouse.fresh(spark, "air-load")
    load_air_plan(wh, read_table(spark, tables_dir, "air_records"), AIR_HISTORY_START)
    return wh.fact_rows().where(F.col("source") == "openaq").select(*FACT_COLUMNS)


def stage_raw_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staging contents after staging three delivery days: truncate, truncate, append."""
    flat = _flat(spark, tables_dir)
    path = fresh_dir(spark, "staging") + "/air_raw"
    for day, truncate in STAGING_RUNS:
        stage_batch(flat.where(F.col("delivery_day") == day), path, truncate)
    return read_staging(spark, path)


def load_air_with_checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The log of a load whose checks also ask every delivery day for readings that can be used."""
    wh = Warehouse.fresh(spark, "air-load")
    checks = [*quality_ops.air_gate(AIR_HISTORY_START), quality_ops.has_kept_readings(AIR_HISTORY_START)]
    return load_air_plan(wh, read_table(spark, tables_dir, "air_records"), checks=checks).log.drop("run_id")


def reload_failed_air_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Facts added by repairing the delivery days that a first load rejected."""
    wh = Warehouse.fresh(spark, "air-reload")
    records = read_table(spark, tables_dir, "air_records")
    load_air_plan(wh, records)
    return reload_failed_days(wh, records).added


# Measures that stations report beside the usual ones, and units spelt with a Greek mu (U+03BC).
ADDED_AIR_MEASURES = [
    *[(name, "µg/m³", name.upper(), "µg/m³", "openaq", None, 1.0) for name in ("pm1", "bc")],
    *[(name, "μg/m³", name.upper(), "µg/m³", "openaq", None, 1.0) for name in ("o3", "co", "no2", "so2", "pm25", "pm10")],
]


def release_quarantined_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Facts added from the quarantine once the lookup knows more measures and spellings."""
    wh = Warehouse.fresh(spark, "air-release")
    load_air_plan(wh, read_table(spark, tables_dir, "air_records"))
    wh.add_kpi_names(spark.createDataFrame(ADDED_AIR_MEASURES, kpi_ops.KPI_SCHEMA))
    return release_plan(wh)


# Measures that need a conversion, each under both spellings of its unit (U+00B5 and U+03BC).
CONVERTED_AIR_MEASURES = [
    (name, unit, name.upper(), common_unit, "openaq", None, factor)
    for name, common_unit, factor in (("bc", "ng/m³", 1000.0), ("pm1", "µg/m³", 1.0))
    for unit in ("µg/m³", "μg/m³")
]


def backfill_added_air_measures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Facts added by loading all deliveries again after the stored lookup has gained two
    measures, one of which is stored in another unit than it is delivered in."""
    wh = Warehouse.fresh(spark, "added-air-measures")
    records = read_table(spark, tables_dir, "air_records")
    load_air_plan(wh, records)
    wh.add_kpi_names(spark.createDataFrame(CONVERTED_AIR_MEASURES, kpi_ops.KPI_SCHEMA))
    return load_air_plan(wh, records).added.select(*FACT_COLUMNS)
