"""Air-quality readings: flatten, filter, key and aggregate to daily values.

The readings arrive as nested records in daily delivery folders. They are
flattened once into fifteen text columns; every later step works on those.
Aggregates run as Spark's partial/final hash or sort aggregates, so a hot
station is pre-aggregated on the map side before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stratus.functions.dates import parse_iso_day
from stratus.functions.keys import air_station_key
from stratus.functions.numbers import finite_decimal
from stratus.functions.text import empty_to_null
from stratus.operators.kpi import map_kpi_by_name_unit, tag_mapped
from stratus.operators.merge import pick_first
from stratus.schemas import FACT_KEY, FLAT_AIR_COLUMNS

AIR_SOURCE = "openaq"
# Elevation recorded for air stations, which the feed does not provide.
AIR_ELEVATION = -99999.9
# Characters of the location kept as the station name.
AIR_NAME_LENGTH = 50
# Approximate medians use this accuracy: rank error at most n / 1000.
APPROX_MEDIAN_ACCURACY = 1000


def flatten_air_records(records: DataFrame) -> DataFrame:
    """Fifteen named text columns plus delivery day and file, one row per record.

    A NULL struct gives NULL leaves; an empty string becomes NULL; all other
    text is kept byte for byte ('1.0' stays '1.0', booleans stay 'true'/'false').
    """
    leaves = {
        "delivery_day": F.col("delivery_day"),
        "file_name": F.col("file_name"),
        "date_utc": F.col("date.utc"),
        "date_local": F.col("date.local"),
        "parameter": F.col("parameter"),
        "value": F.col("value"),
        "unit": F.col("unit"),
        "location": F.col("location"),
        "city": F.col("city"),
        "country": F.col("country"),
        "latitude": F.col("coordinates.latitude"),
        "longitude": F.col("coordinates.longitude"),
        "source_name": F.col("sourceName"),
        "source_type": F.col("sourceType"),
        "mobile": F.col("mobile"),
        "averaging_unit": F.col("averagingPeriod.unit"),
        "averaging_value": F.col("averagingPeriod.value"),
    }
    return records.select(*[empty_to_null(leaves[c].cast("string")).alias(c) for c in FLAT_AIR_COLUMNS])


def in_history(start: str) -> Column:
    """Predicate: the UTC day text (first 10 characters of date_utc) is at or after ``start``."""
    return F.substring(F.col("date_utc"), 1, 10) >= F.lit(start)


def is_hourly() -> Column:
    """Predicate: averaged over exactly one hour, compared as text ('1.0' fails)."""
    return (F.col("averaging_unit") == F.lit("hours")) & (F.col("averaging_value") == F.lit("1"))


def has_station_key() -> Column:
    return F.col("location").isNotNull() & F.col("country").isNotNull()


def within_history(flat: DataFrame, start: str) -> DataFrame:
    """Keep readings dated at or after the history start (by UTC day text)."""
    return flat.where(in_history(start))


def hourly_only(flat: DataFrame) -> DataFrame:
    """Keep readings averaged over exactly one hour."""
    return flat.where(is_hourly())


def kept_air_readings(flat: DataFrame, kpi: DataFrame, start: str) -> DataFrame:
    """Readings that feed the daily values: in history, hourly, mapped, with a station key.

    Adds ``station_id``, ``date_`` (the UTC day) and ``reading`` (the value in the
    common unit as a double, NULL when it is not a finite decimal number).
    """
    mapped = map_kpi_by_name_unit(hourly_only(within_history(flat, start)), kpi, with_factor=True)
    return mapped.where(has_station_key()).select(
        "*",
        air_station_key(F.col("location"), F.col("city"), F.col("country")).alias("station_id"),
        parse_iso_day(F.col("date_utc")).alias("date_"),
        (finite_decimal(F.col("value")) * F.col("factor")).alias("reading"),
    ).drop("factor")


def _as_facts(daily: DataFrame, value: Column) -> DataFrame:
    return daily.select(
        "station_id",
        F.lit(AIR_SOURCE).alias("source"),
        "date_",
        "common_kpi_name",
        "common_unit",
        value.alias("data_value"),
        F.lit(None).cast("string").alias("observ_time"),
    )


def daily_air_means(flat: DataFrame, kpi: DataFrame, start: str) -> DataFrame:
    """Arithmetic mean per station, UTC day, measure and unit over one batch.

    Negative and repeated readings count; missing values do not; a group with
    only missing values has a NULL mean. ppm and µg/m³ stay separate series.
    """
    kept = kept_air_readings(flat, kpi, start)
    daily = kept.groupBy(*FACT_KEY).agg(F.avg("reading").alias("mean"))
    return _as_facts(daily, F.col("mean"))


def daily_air_min_max(flat: DataFrame, kpi: DataFrame, start: str) -> DataFrame:
    """Daily minimum, maximum and number of non-missing readings per station, day, measure and unit."""
    kept = kept_air_readings(flat, kpi, start)
    return kept.groupBy(*FACT_KEY).agg(
        F.min("reading").alias("min_value"),
        F.max("reading").alias("max_value"),
        F.count("reading").alias("n_readings"),
    )


def daily_air_median(flat: DataFrame, kpi: DataFrame, start: str) -> DataFrame:
    """Exact daily median (mean of the two middle values for an even count).

    Spark's ``median`` keeps a value-to-count map per group, so repeated
    readings cost one entry and the map is merged across partitions.
    """
    kept = kept_air_readings(flat, kpi, start)
    return kept.groupBy(*FACT_KEY).agg(F.median("reading").alias("median_value"))


def approx_daily_air_median(flat: DataFrame, kpi: DataFrame, start: str, accuracy: int = APPROX_MEDIAN_ACCURACY) -> DataFrame:
    """Approximate daily median: a value of the group whose rank is within n/accuracy
    of the lower median; exact for groups smaller than ``accuracy``."""
    kept = kept_air_readings(flat, kpi, start)
    return kept.groupBy(*FACT_KEY).agg(F.percentile_approx("reading", 0.5, accuracy).alias("approx_median"))


def per_delivery_means(flat: DataFrame, kpi: DataFrame, start: str) -> DataFrame:
    """Daily means formed separately for each delivery day, with ``delivery_day`` kept."""
    kept = kept_air_readings(flat, kpi, start)
    return kept.groupBy("delivery_day", *FACT_KEY).agg(F.avg("reading").alias("data_value"))


def first_delivery_wins(per_delivery: DataFrame) -> DataFrame:
    """Per fact key, the mean of the earliest delivery day holding the key."""
    return pick_first(per_delivery, FACT_KEY, ["delivery_day"])


def catch_up_daily_air_means(flat: DataFrame, kpi: DataFrame, start: str) -> DataFrame:
    """Average each delivery on its own and keep, per key, the earliest delivery's mean.

    Later deliveries never change a day that an earlier delivery formed, even
    when they add readings to it. Readings before ``start`` drop however late
    they arrive. ``delivery_day`` names the winning delivery.
    """
    first = first_delivery_wins(per_delivery_means(flat, kpi, start))
    return first.select(
        "station_id",
        F.lit(AIR_SOURCE).alias("source"),
        "date_",
        "common_kpi_name",
        "common_unit",
        "data_value",
        F.lit(None).cast("string").alias("observ_time"),
        "delivery_day",
    )


def air_redeliveries_ignored(flat: DataFrame, kpi: DataFrame, start: str) -> DataFrame:
    """Keys formed in more than one delivery: the first delivery day, the number of
    deliveries and the largest absolute change a later delivery would have made."""
    per = per_delivery_means(flat, kpi, start)
    w = Window.partitionBy(*FACT_KEY).orderBy("delivery_day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = per.select(
        "*",
        F.first("data_value").over(w).alias("_first_mean"),
        F.first("delivery_day").over(w).alias("_first_day"),
    )
    later = F.col("delivery_day") > F.col("_first_day")
    diff = F.when(later, F.abs(F.col("data_value") - F.col("_first_mean")))
    return (
        ranked.groupBy(*FACT_KEY)
        .agg(
            F.min("delivery_day").alias("first_delivery_day"),
            F.count(F.lit(1)).alias("n_deliveries"),
            F.max(diff).alias("max_abs_diff"),
        )
        .where(F.col("n_deliveries") > 1)
    )


def _air_station_rows(flat: DataFrame, start: str) -> DataFrame:
    """The stations named by each delivery day's readings. A station's readings repeat the
    same few texts, so they are made distinct before any is parsed or hashed. They are also
    dealt out again, since Spark drops a distinct whose rows go straight into a minimum."""
    texts = within_history(flat, start).where(has_station_key())
    texts = texts.select("delivery_day", "location", "city", "country", "latitude", "longitude").distinct().hint("rebalance")
    return texts.select(
        "delivery_day",
        air_station_key(F.col("location"), F.col("city"), F.col("country")).alias("station_id"),
        F.lit(AIR_SOURCE).alias("source"),
        finite_decimal(F.col("latitude")).alias("latitude"),
        finite_decimal(F.col("longitude")).alias("longitude"),
        F.lit(AIR_ELEVATION).alias("elevation"),
        F.col("country").alias("country_id"),
        F.substring("location", 1, AIR_NAME_LENGTH).alias("name"),
    )


def derive_air_stations(flat: DataFrame, start: str) -> DataFrame:
    """Station dimension rows derived from the readings, one per station id.

    Uses readings in history with a location and country (no hourly or lookup
    filter, so a station may have no facts). Several coordinate pairs keep the
    smallest (latitude, longitude), NULLs last.
    """
    rows = _air_station_rows(flat, start).drop("delivery_day")
    return pick_first(rows, ["station_id"], ["latitude", "longitude"])


def derive_air_stations_first_delivery(flat: DataFrame, start: str) -> DataFrame:
    """As :func:`derive_air_stations` per delivery day, with the earliest delivery
    holding a station winning: the result of loading the days one after another.
    ``delivery_day`` names that delivery."""
    rows = _air_station_rows(flat, start)
    return pick_first(rows, ["station_id"], ["delivery_day", "latitude", "longitude"])


def station_coordinate_conflicts(flat: DataFrame, start: str) -> DataFrame:
    """Air stations reported with more than one numeric coordinate pair, with the kept pair."""
    rows = _air_station_rows(flat, start)
    both = F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    pair = F.when(both, F.struct(F.col("latitude").alias("lat"), F.col("longitude").alias("lon")))
    counts = rows.groupBy("station_id").agg(F.count_distinct(pair).alias("n_pairs")).where(F.col("n_pairs") > 1)
    kept = derive_air_stations(flat, start).select("station_id", "latitude", "longitude")
    return counts.join(kept, "station_id", "inner").select("station_id", "n_pairs", "latitude", "longitude")


# Reasons a reading does not reach the daily means, in the order they are tested.
REJECT_REASONS = ("before_history", "not_hourly", "unmapped", "null_key", "missing_value")


def quarantine_air_readings(flat: DataFrame, kpi: DataFrame, start: str) -> DataFrame:
    """Rejected readings with the first reason they fail; accepted readings are left out."""
    reason = (
        F.when(~F.coalesce(in_history(start), F.lit(False)), F.lit(REJECT_REASONS[0]))
        .when(~F.coalesce(is_hourly(), F.lit(False)), F.lit(REJECT_REASONS[1]))
        .when(~F.col("is_mapped"), F.lit(REJECT_REASONS[2]))
        .when(~has_station_key(), F.lit(REJECT_REASONS[3]))
        .when(finite_decimal(F.col("value")).isNull(), F.lit(REJECT_REASONS[4]))
    )
    return tag_mapped(flat, kpi).select(*flat.columns, reason.alias("reason")).where(F.col("reason").isNotNull())


def air_reject_reasons(flat: DataFrame, kpi: DataFrame, start: str) -> DataFrame:
    """Quarantine counts per delivery day and first failing reason."""
    return quarantine_air_readings(flat, kpi, start).groupBy("delivery_day", "reason").agg(F.count(F.lit(1)).alias("n"))
