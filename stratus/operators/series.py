"""Analyses of single stations' series: spells, outliers, breaks and trends.

A series is bounded by the calendar (one fact a day), so windows and groups over one series
stay small however many stations there are, and the facts are shuffled once, by series."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stratus.schemas import FACT_KEY

SERIES = ("station_id", "common_kpi_name", "common_unit")


def weather_spells(facts: DataFrame, hot: float = 30.0, least_days: int = 3) -> DataFrame:
    """Heat waves and gaps in each station's daily maxima: kind, first and last day, length, and
    the largest maximum of a heat wave.

    A heat wave is at least ``least_days`` days in a row of ``hot`` °C or more; a day without a
    value ends it. A gap is a run of days without a value between the first and last day with one."""
    days = facts.where((F.col("common_kpi_name") == "TMAX") & F.col("data_value").isNotNull()).select("station_id", "date_", "data_value")
    by_day = Window.partitionBy("station_id").orderBy("date_")
    before = F.lag("date_").over(by_day)
    gaps = days.select("station_id", before.alias("_before"), "date_").where(F.datediff("date_", "_before") > 1).select(
        "station_id",
        F.lit("gap").alias("kind"),
        F.date_add("_before", 1).alias("start_date"),
        F.date_sub("date_", 1).alias("end_date"),
        (F.datediff("date_", "_before") - 1).alias("n_days"),
        F.lit(None).cast("double").alias("peak_c"),
    )
    # Days in a row differ from their number in the series by the same amount.
    run = F.date_sub("date_", F.row_number().over(by_day)).alias("_run")
    waves = days.where(F.col("data_value") >= hot).select("*", run).groupBy("station_id", "_run").agg(
        F.lit("heat_wave").alias("kind"),
        F.min("date_").alias("start_date"),
        F.max("date_").alias("end_date"),
        F.count("*").cast("int").alias("n_days"),
        F.max("data_value").alias("peak_c"),
    )
    return waves.drop("_run").where(F.col("n_days") >= least_days).unionByName(gaps)


def _season_outliers(reach: int, times: int, least: int):
    def find(series: pd.DataFrame) -> pd.DataFrame:
        date = pd.DatetimeIndex(series["date_"])
        day = date.dayofyear.to_numpy() - 1
        day = day - (date.is_leap_year & (day >= 59))  # 29 February counts as the 28th
        # Whole numbers of millionths, times two for each median of an even number.
        value = np.rint(series["data_value"].to_numpy() * 1e6).astype(np.int64)
        order = np.argsort(day, kind="stable")
        held = np.bincount(day, minlength=365)
        # One row for each day of the year with its values of all years; free places sort last.
        free = np.iinfo(np.int64).max
        by_day = np.full((365, held.max()), free)
        by_day[day[order], np.arange(len(day)) - np.repeat(np.cumsum(held) - held, held)] = value[order]
        days = np.unique(day)
        near = (days[:, None] + np.arange(-reach, reach + 1)) % 365
        windows, sizes = by_day[near].reshape(len(days), -1), held[near].sum(axis=1)

        def doubled_medians(x: np.ndarray) -> np.ndarray:
            x, row = np.sort(x, axis=1), np.arange(len(x))
            return x[row, (sizes - 1) // 2] + x[row, sizes // 2]

        middles = doubled_medians(windows)
        spreads = doubled_medians(np.where(windows == free, free, np.abs(2 * windows - middles[:, None])))
        middle, spread, n = np.stack([middles, spreads, sizes])[:, np.searchsorted(days, day)]
        far = (2 * np.abs(2 * value - middle) > times * spread) & (n >= least)
        kept = series[far].copy()
        return kept.assign(median_value=middle[far] / 2e6, mad_value=spread[far] / 4e6, n_values=n[far])

    return find


def seasonal_outliers(facts: DataFrame, measures: tuple[str, ...] = ("TMAX", "TMIN"), reach: int = 15, times: int = 6, least: int = 30) -> DataFrame:
    """Facts that differ from the median of their season by more than ``times`` the median
    absolute difference from it.

    The season holds the station's facts of all years whose day of the year is at most ``reach``
    days away, on a circle of 365 days, and must hold at least ``least``. Values count as exact
    decimals, so one right at the limit isn't listed."""
    values = facts.where(F.col("common_kpi_name").isin(list(measures)) & F.col("data_value").isNotNull()).select(*FACT_KEY, "data_value")
    schema = "station_id string, date_ date, common_kpi_name string, common_unit string, data_value double, median_value double, mad_value double, n_values long"
    return values.groupBy(*SERIES).applyInPandas(_season_outliers(reach, times, least), schema)


#: Monthly means that differ by less count as equal.
EQUAL = 1e-6


def series_breaks(monthly: DataFrame, measures: tuple[str, ...] = ("TMAX", "TMIN"), margin: int = 6, least_months: int = 24, limit: float = 9.0) -> DataFrame:
    """The month in which each station's monthly means (``avg_value``) shift, if one stands out.

    Means are compared with those of the same calendar month. A break is where the standardised
    differences before and after it are furthest from zero (T above ``limit``), at least
    ``margin`` months from both ends of a series of at least ``least_months``. All sums come from
    running totals, so a series is passed once."""
    values = monthly.where(F.col("common_kpi_name").isin(list(measures)) & F.col("avg_value").isNotNull())
    whole = Window.partitionBy(*SERIES)
    so_far = whole.orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    usual = F.avg("avg_value").over(Window.partitionBy(*SERIES, F.month("month")))
    differences = values.select(*SERIES, "month", (F.col("avg_value") - usual).alias("_d"))
    sums = differences.select(
        *SERIES,
        F.lead("month").over(whole.orderBy("month")).alias("break_month"),
        F.count("*").over(so_far).alias("_k"),
        F.count("*").over(whole).alias("n_months"),
        F.sum("_d").over(so_far).alias("_sum"),
        F.sum("_d").over(whole).alias("_total"),
        F.stddev_pop("_d").over(whole).alias("_spread"),
        F.max(F.abs("_d")).over(whole).alias("_most"),
    ).where((F.col("n_months") >= least_months) & (F.col("_most") > EQUAL) & F.col("_k").between(margin, F.col("n_months") - margin))
    k, n, mean = F.col("_k"), F.col("n_months"), F.col("_total") / F.col("n_months")
    before, after = F.col("_sum") / k - mean, (F.col("_total") - F.col("_sum")) / (n - k) - mean
    tested = sums.select(*SERIES, "break_month", ((k * before**2 + (n - k) * after**2) / F.col("_spread") ** 2).alias("t_value"), (after - before).alias("shift"), "n_months")
    # Rounded, so that equal values tie whatever the order of their sums.
    best = F.min_by(F.struct("break_month", "t_value", "shift", "n_months"), F.struct(-F.round("t_value", 9), F.col("break_month"))).alias("_b")
    return tested.groupBy(*SERIES).agg(best).where(F.col("_b.t_value") > limit).select(*SERIES, "_b.*")


def station_trends(monthly: DataFrame, measures: tuple[str, ...] = ("TMAX", "TMIN", "PRCP")) -> DataFrame:
    """Seasonal trend test of each station's monthly means (``avg_value``).

    Each month is compared with the same calendar month of every other year: ``s`` counts rises
    minus falls, ``z`` scales it by its spread without a trend, and the slope is the median of all
    changes per year. Missing months are skipped."""
    season = [*SERIES, "_season"]
    values = monthly.where(F.col("common_kpi_name").isin(list(measures)) & F.col("avg_value").isNotNull())
    values = values.select(*SERIES, F.month("month").alias("_season"), F.year("month").alias("_year"), F.col("avg_value").alias("_value"))
    # One row for each season of a series, with its years in order.
    years = values.groupBy(*season).agg(F.sort_array(F.collect_list(F.struct("_year", "_value"))).alias("_years"))
    later = F.explode(F.expr("flatten(transform(_years, (a, i) -> transform(slice(_years, i + 2, size(_years)), b -> struct(b._year - a._year AS years, b._value - a._value AS change))))")).alias("_p")
    change = F.col("_p.change")
    pairs = years.select(*SERIES, later).groupBy(*SERIES).agg(
        F.count("*").alias("n_pairs"),
        F.median(change / F.col("_p.years")).alias("slope_per_year"),
        F.sum(F.when(F.abs(change) < EQUAL, 0).otherwise(F.signum(change))).cast("long").alias("s"),
    )
    by_value = Window.partitionBy(*season).orderBy("_value")
    starts = values.withColumn("_new", F.coalesce(F.col("_value") - F.lag("_value").over(by_value) >= EQUAL, F.lit(True)).cast("int"))
    tied = starts.withColumn("_tie", F.sum("_new").over(by_value.rowsBetween(Window.unboundedPreceding, 0))).groupBy(*season, "_tie").agg(F.count("*").alias("_t"))
    weight = lambda t: t * (t - 1) * (2 * t + 5)
    spread = tied.groupBy(*season).agg(F.sum("_t").alias("_n"), F.sum(weight(F.col("_t"))).alias("_ties"))
    spread = spread.groupBy(*SERIES).agg((F.sum(weight(F.col("_n")) - F.col("_ties")) / 18).alias("_v"))
    z = F.when(F.col("s") == 0, 0.0).otherwise((F.col("s") - F.signum("s")) / F.sqrt("_v"))
    return pairs.join(spread, list(SERIES)).select(*SERIES, "n_pairs", "slope_per_year", "s", z.alias("z"))
