"""Reports over the daily fact table: monthly statistics, the monthly climate
report, moving averages, coverage and cross-source comparisons."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stratus.functions.dates import as_date
from stratus.operators.merge import broadcast_bounded
from stratus.schemas import FACT_COLUMNS

# Sentinels of the monthly report: a temperature with no fact in the month, and
# precipitation with no fact in the month.
MISSING_TEMPERATURE = -9999.0
MISSING_PRECIPITATION = 0.0


def combine_sources(*facts: DataFrame) -> DataFrame:
    """Union of fact tables of several sources, told apart by ``source``."""
    out = facts[0].select(*FACT_COLUMNS)
    for f in facts[1:]:
        out = out.unionByName(f.select(*FACT_COLUMNS))
    return out


def month_of(date_col: str = "date_") -> Column:
    """First day of the month of a date, as a date."""
    return F.trunc(F.col(date_col), "month")


def restrict_to_country(facts: DataFrame, stations: DataFrame, country_id: str) -> DataFrame:
    """Facts of stations whose ``country_id`` equals ``country_id`` exactly.

    A semi-join: facts of unknown stations drop and no fact is repeated. The
    country's station ids are broadcast after a size check, so the facts are
    never shuffled by station (one station may hold a large share of them).
    """
    ids = stations.where(F.col("country_id") == F.lit(country_id)).select("station_id")
    return facts.join(broadcast_bounded(ids), "station_id", "left_semi")


def monthly_stats(facts: DataFrame) -> DataFrame:
    """Mean, minimum, maximum, total and count per station, month, measure and unit."""
    return facts.groupBy("station_id", month_of().alias("month"), "common_kpi_name", "common_unit").agg(
        F.avg("data_value").alias("avg_value"),
        F.min("data_value").alias("min_value"),
        F.max("data_value").alias("max_value"),
        F.sum("data_value").alias("sum_value"),
        F.count(F.lit(1)).alias("n_facts"),
    )


def _report_measures() -> list[Column]:
    kpi = F.col("common_kpi_name")
    value = F.col("data_value")
    tmax = F.when(kpi == "TMAX", value)
    tmin = F.when(kpi == "TMIN", value)
    prcp = F.when(kpi == "PRCP", value)
    temp = F.lit(MISSING_TEMPERATURE)
    return [
        F.coalesce(F.max(tmax), temp).alias("max_tmax_c"),
        F.coalesce(F.min(tmin), temp).alias("min_tmin_c"),
        F.coalesce(F.avg(tmax), temp).alias("avg_tmax_c"),
        F.coalesce(F.avg(tmin), temp).alias("avg_tmin_c"),
        F.coalesce(F.sum(prcp), F.lit(MISSING_PRECIPITATION)).alias("sum_prcp"),
    ]


def monthly_climate_report(facts: DataFrame, stations: DataFrame, country_id: str = "GM") -> DataFrame:
    """Monthly temperature and precipitation per station of one country.

    A station-month appears when it has any fact. Maximum and mean TMAX,
    minimum and mean TMIN are -9999 when the month has no such fact; total PRCP
    is 0 then. The country filter runs before the aggregate, and the pivot is a
    single conditional aggregate, so the facts are shuffled once.
    """
    kept = restrict_to_country(facts, stations, country_id)
    return kept.groupBy("station_id", month_of().alias("month")).agg(*_report_measures())


def monthly_report_all_countries(facts: DataFrame, stations: DataFrame) -> DataFrame:
    """The monthly climate report for every country at once, tagged with the
    station's country; stations without a country and unknown stations drop."""
    countries = stations.where(F.col("country_id").isNotNull()).select("station_id", "country_id")
    tagged = facts.join(broadcast_bounded(countries), "station_id", "inner")
    return tagged.groupBy("country_id", "station_id", month_of().alias("month")).agg(*_report_measures())


# Daily means in µg/m³ above which a day counts as polluted.
AIR_LIMITS = {"PM25": 15.0, "PM10": 45.0, "NO2": 25.0, "SO2": 40.0, "O3": 100.0, "CO": 4000.0}


def air_daily_report(facts: DataFrame, stations: DataFrame, country_id: str = "GM") -> DataFrame:
    """Monthly air quality per station, measure and unit of one country: mean and largest
    daily mean, days with a value, and days above the measure's limit.

    NULL means are ignored. Series in ppm have no limit, so their ``days_over`` is
    NULL. The country filter runs before the aggregate.
    """
    limit = F.lit(None).cast("double")
    for measure, most in AIR_LIMITS.items():
        limit = F.when((F.col("common_kpi_name") == measure) & (F.col("common_unit") == "µg/m³"), F.lit(most)).otherwise(limit)
    kept = restrict_to_country(facts, stations, country_id).withColumn("_limit", limit)
    return kept.groupBy("station_id", month_of().alias("month"), "common_kpi_name", "common_unit").agg(
        F.avg("data_value").alias("avg_value"),
        F.max("data_value").alias("max_value"),
        F.count("data_value").alias("n_days"),
        F.when(F.max("_limit").isNotNull(), F.count_if(F.col("data_value") > F.col("_limit"))).alias("days_over"),
    )


def moving_average_7day(facts: DataFrame) -> DataFrame:
    """Trailing seven-day mean per station, measure and unit, one row per fact.

    The frame spans ``date_ - 6`` to ``date_`` by calendar day; days without a
    fact are skipped. A series is bounded by the calendar (one fact per day),
    so window partitions stay small however large the table grows.
    """
    day = F.unix_date(F.col("date_"))
    w = Window.partitionBy("station_id", "common_kpi_name", "common_unit").orderBy(day).rangeBetween(-6, 0)
    return facts.select(
        "station_id",
        "date_",
        "common_kpi_name",
        "common_unit",
        F.avg("data_value").over(w).alias("ma7"),
        F.count("date_").over(w).cast("int").alias("n_days"),
    )


def resume_date(facts: DataFrame, history_start: str | dt.date, source: str = "noaa") -> DataFrame:
    """High-water mark: the day after the latest stored fact of ``source``, or the
    history start when there is none. One row, one column ``resume_date``."""
    start = F.lit(as_date(history_start))
    return facts.where(F.col("source") == source).agg(
        F.coalesce(F.date_add(F.max("date_"), 1), start).alias("resume_date")
    )


def inventory_fact_coverage(facts: DataFrame, inventory: DataFrame) -> DataFrame:
    """Years with facts per station, measure and unit against the inventory's declared years."""
    key = ["station_id", "common_kpi_name", "common_unit"]
    years = facts.groupBy(*key).agg(
        F.min(F.year("date_")).alias("first_year"), F.max(F.year("date_")).alias("last_year")
    )
    inv = inventory.select(*key, "from_year", "until_year", F.lit(True).alias("_declared"))
    joined = years.join(inv, key, "left")
    covered = (
        F.col("_declared").isNotNull()
        & F.col("from_year").isNotNull()
        & F.col("until_year").isNotNull()
        & (F.col("from_year") <= F.col("first_year"))
        & (F.col("last_year") <= F.col("until_year"))
    )
    return joined.select(
        *key, "first_year", "last_year", "from_year", "until_year", F.coalesce(covered, F.lit(False)).alias("covered")
    )


def shared_country_codes(weather_stations: DataFrame, air_stations: DataFrame) -> DataFrame:
    """Country codes held by stations of both sources, with each source's station count."""
    w = weather_stations.where(F.col("country_id").isNotNull()).groupBy("country_id").agg(
        F.count(F.lit(1)).alias("noaa_stations")
    )
    a = air_stations.where(F.col("country_id").isNotNull()).groupBy("country_id").agg(
        F.count(F.lit(1)).alias("openaq_stations")
    )
    return w.join(a, "country_id", "inner")


def climate_totals(facts: DataFrame, stations: DataFrame) -> DataFrame:
    """Number, mean, smallest and largest daily value per measure at four levels: by station and
    by country, each per month and per year. NULL values don't count.

    ``level`` tells the levels apart, since a country may be NULL too: facts of unknown stations
    form a group of their own in each source. The facts are shuffled once, into station-months,
    from which all levels are summed."""
    countries = broadcast_bounded(stations.select("station_id", "country_id"))
    known = facts.where(F.col("data_value").isNotNull()).join(countries, "station_id", "left")
    measure = ["common_kpi_name", "common_unit"]
    months = known.groupBy("source", "country_id", "station_id", month_of().alias("_month"), *measure).agg(
        F.count("*").alias("n"), F.sum("data_value").alias("total"), F.min("data_value").alias("least"), F.max("data_value").alias("most")
    ).withColumn("_year", F.trunc("_month", "year"))
    columns = ["source", "country_id", "station_id", "_month", "_year", *measure]
    by_country = ["source", "country_id", *measure]
    sets = [[F.col(c) for c in (*by_country, *more)] for more in (["station_id", "_month"], ["station_id", "_year"], ["_month"], ["_year"])]
    totals = months.groupingSets(sets, *columns).agg(
        F.concat(
            F.when(F.grouping("station_id") == 0, "station_").otherwise("country_"),
            F.when(F.grouping("_month") == 0, "month").otherwise("year"),
        ).alias("level"),
        F.sum("n").alias("n_facts"),
        (F.sum("total") / F.sum("n")).alias("avg_value"),
        F.min("least").alias("min_value"),
        F.max("most").alias("max_value"),
    )
    period = F.coalesce("_month", "_year").alias("period")
    return totals.select("level", "source", "country_id", "station_id", period, *measure, "n_facts", "avg_value", "min_value", "max_value")
