"""Data-quality checks and load gates.

Checks return small DataFrames of counts; only those few numbers ever reach
the driver, when a gate decides whether a load may write.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratus.functions.dates import parse_compact_date, parse_iso_day
from stratus.functions.numbers import finite_decimal, is_integer_text
from stratus.operators.air import in_history, is_hourly
from stratus.operators.kpi import tag_mapped
from stratus.operators.merge import broadcast_bounded


class CheckFailed(ValueError):
    """Raised by a gate when a data-quality check fails; nothing is written."""


def _unpivot(df: DataFrame, names: Sequence[str], name_col: str, value_col: str, keep: Sequence[str] = ()) -> DataFrame:
    pairs = ", ".join(f"'{n}', `{n}`" for n in names)
    return df.selectExpr(*[f"`{k}`" for k in keep], f"stack({len(names)}, {pairs}) as (`{name_col}`, `{value_col}`)")


# ---------------------------------------------------------------- configured checks


@dataclass(frozen=True)
class Check:
    """A check: a one-row DataFrame whose first column is the observed number, the
    expected value, and whether they must be equal (or must differ)."""

    name: str
    value: DataFrame
    expected: int | None = 0
    must_equal: bool = True

    @classmethod
    def from_sql(cls, spark, name: str, sql: str, expected: int | None = 0, must_equal: bool = True) -> "Check":
        """A check whose number is the first cell of a Spark SQL query."""
        return cls(name, spark.sql(sql), expected, must_equal)


def count_nulls(df: DataFrame, column: str) -> DataFrame:
    """One row: the number of rows whose ``column`` is NULL."""
    return df.agg(F.count_if(F.col(column).isNull()).alias("n"))


def run_checks(checks: Sequence[Check]) -> DataFrame:
    """Evaluate checks into rows of (check, observed, expected_value, must_equal, passed).

    NULLs compare as values. All checks run in one Spark job (a union of
    one-row aggregates).
    """
    parts = []
    for i, c in enumerate(checks):
        observed = F.col(c.value.columns[0]).cast("bigint")
        expected = F.lit(c.expected).cast("bigint")
        same = observed.eqNullSafe(expected)
        parts.append(
            c.value.limit(1).select(
                F.lit(i).alias("_order"),
                F.lit(c.name).alias("check"),
                observed.alias("observed"),
                expected.alias("expected_value"),
                F.lit(c.must_equal).alias("must_equal"),
                (same if c.must_equal else ~same).alias("passed"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def enforce_checks(results: DataFrame) -> None:
    """Raise :class:`CheckFailed` at the first failing check, in configured order."""
    rows = results.collect()  # one row for each configured check
    if "_order" in results.columns:
        rows.sort(key=lambda r: r["_order"])
    for r in rows:
        if not r["passed"]:
            raise CheckFailed(f"check {r['check']} failed: observed {r['observed']}, expected {r['expected_value']}")


# ---------------------------------------------------------------- air-quality gates


def null_key_checks(flat: DataFrame) -> DataFrame:
    """Per delivery day: rows, rows without location, rows without country, and whether both are 0."""
    return flat.groupBy("delivery_day").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("location").isNull()).alias("null_location"),
        F.count_if(F.col("country").isNull()).alias("null_country"),
    ).withColumn("passed", (F.col("null_location") == 0) & (F.col("null_country") == 0))


@dataclass(frozen=True)
class DayCheck:
    """A check on every delivery day: the number of its readings for which ``rows`` holds,
    the expected number, and whether they must be equal (or must differ).

    ``rows`` may use the flattened columns and ``is_mapped``."""

    name: str
    rows: Column
    expected: int = 0
    must_equal: bool = True

    def broken(self) -> Column:
        """Whether a day summary with this check's number in the column ``name`` fails it."""
        same = F.col(self.name) == F.lit(self.expected)
        return ~same if self.must_equal else same


def is_kept(start: str) -> Column:
    """Predicate: in history, hourly and mapped."""
    return F.col("is_mapped") & in_history(start) & is_hourly()


def air_gate(start: str) -> list[DayCheck]:
    """The checks an air-quality day has to pass: no reading lacks its location or country,
    and no kept reading has a value that is not a finite decimal number or an invalid day."""
    bad_value = F.col("value").isNotNull() & finite_decimal(F.col("value")).isNull()
    return [
        DayCheck("null_location", F.col("location").isNull()),
        DayCheck("null_country", F.col("country").isNull()),
        DayCheck("bad_value", is_kept(start) & bad_value),
        DayCheck("bad_date", is_kept(start) & parse_iso_day(F.col("date_utc")).isNull()),
    ]


def has_kept_readings(start: str) -> DayCheck:
    """A check that a delivery day holds at least one kept reading."""
    return DayCheck("kept_readings", is_kept(start), must_equal=False)


def touched_months(rows: Column) -> Column:
    """The months of the UTC days of some readings; they bound the stored facts a merge has to probe."""
    return F.collect_set(F.when(rows, F.trunc(parse_iso_day(F.col("date_utc")), "MM")))


def delivery_day_summary(flat: DataFrame, kpi: DataFrame, start: str, checks: Sequence[DayCheck]) -> DataFrame:
    """One row per delivery day, in a single pass: its ``readings``, the number of every
    check, and the ``months`` its kept readings fall in."""
    return tag_mapped(flat, kpi).groupBy("delivery_day").agg(
        F.count(F.lit(1)).alias("readings"),
        *[F.count_if(c.rows).alias(c.name) for c in checks],
        touched_months(is_kept(start)).alias("months"),
    )


def gate_failures(summary: DataFrame, checks: Sequence[DayCheck]) -> DataFrame:
    """(delivery_day, rule, n) for every failed check of a day summary."""
    failed = [F.when(c.broken(), F.struct(F.lit(c.name).alias("rule"), F.col(c.name).alias("n"))) for c in checks]
    return summary.select("delivery_day", F.inline(F.array_compact(F.array(*failed))))


def failed_delivery_days(flat: DataFrame, kpi: DataFrame, start: str) -> DataFrame:
    """Delivery days whose batch fails the load gate, one row per broken rule with its count."""
    checks = air_gate(start)
    return gate_failures(delivery_day_summary(flat, kpi, start, checks), checks)


# ---------------------------------------------------------------- weather constraints

CONSTRAINT_RULES = (
    "id_length", "date_length", "element_length", "value_length", "flag_length",
    "observ_time_length", "id_null", "date_invalid", "value_invalid",
)


def constraint_counts(raw: DataFrame, kpi: DataFrame) -> DataFrame:
    """One row with the violation count of every staging constraint (see :func:`check_constraints`)."""
    names = kpi.where(F.col("source") == "noaa").select(F.col("orig_kpi_name").alias("_kpi_name")).distinct()
    flagged = raw.join(F.broadcast(names), raw["element"] == names["_kpi_name"], "left")
    mapped = F.col("_kpi_name").isNotNull()

    def longer(c: str, n: int) -> Column:
        return F.length(F.col(c)) > n

    rules = {
        "id_length": longer("id", 11),
        "date_length": longer("date_", 8),
        "element_length": longer("element", 4),
        "value_length": longer("data_value", 5),
        "flag_length": longer("m_flag", 1) | longer("q_flag", 1) | longer("s_flag", 1),
        "observ_time_length": longer("observ_time", 4),
        "id_null": F.col("id").isNull(),
        "date_invalid": mapped & F.col("date_").isNotNull() & parse_compact_date(F.col("date_")).isNull(),
        "value_invalid": mapped & F.col("data_value").isNotNull() & ~is_integer_text(F.col("data_value")),
    }
    return flagged.agg(*[F.count_if(rules[r]).alias(r) for r in CONSTRAINT_RULES])


def check_constraints(raw: DataFrame, kpi: DataFrame) -> DataFrame:
    """Declared lengths, non-null id and valid casts of staged weather rows.

    One row per rule: ``violations`` and ``passed``. Date and value casts are
    checked only for rows of mapped measures, the only ones ever cast. NULLs
    break only ``id_null``.
    """
    counts = constraint_counts(raw, kpi)
    return _unpivot(counts, CONSTRAINT_RULES, "rule", "violations").withColumn("passed", F.col("violations") == 0)


def enforce_constraints(raw: DataFrame, kpi: DataFrame) -> None:
    """Gate: raise :class:`CheckFailed` if any staging constraint is violated."""
    row = constraint_counts(raw, kpi).collect()[0]
    broken = [f"{r}={row[r]}" for r in CONSTRAINT_RULES if row[r]]
    if broken:
        raise CheckFailed("weather batch violates constraints: " + ", ".join(broken))


# ---------------------------------------------------------------- warehouse checks


def dictionary_range_checks(stations: DataFrame) -> DataFrame:
    """Stations whose latitude is outside [-90, 90] or longitude outside [-180, 180]."""
    lat, lon = F.col("latitude"), F.col("longitude")
    rules = F.array(
        F.when((lat < -90) | (lat > 90), F.struct(F.lit("latitude_range").alias("rule"), lat.alias("value"))),
        F.when((lon < -180) | (lon > 180), F.struct(F.lit("longitude_range").alias("rule"), lon.alias("value"))),
    )
    broken = stations.select("station_id", F.explode(F.array_compact(rules)).alias("_r"))
    return broken.select("station_id", "_r.rule", "_r.value")


LINK_RULES = ("fact_station", "fact_kpi", "station_country", "inventory_station")


def link_checks(
    facts: DataFrame, stations: DataFrame, countries: DataFrame, inventory: DataFrame, kpi: DataFrame
) -> DataFrame:
    """Counts of references that point nowhere, one row per rule."""
    pairs = kpi.select("common_kpi_name", "common_unit").distinct()
    weather_stations = stations.where(F.col("source") == "noaa")
    counts = [
        facts.join(broadcast_bounded(stations.select("station_id")), "station_id", "left_anti"),
        facts.join(F.broadcast(pairs), ["common_kpi_name", "common_unit"], "left_anti"),
        weather_stations.join(countries.select("country_id"), "country_id", "left_anti"),
        inventory.join(weather_stations.select("station_id"), "station_id", "left_anti"),
    ]
    parts = [c.agg(F.count(F.lit(1)).alias("orphans")).select(F.lit(r).alias("rule"), "orphans") for r, c in zip(LINK_RULES, counts)]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def reconcile_counts(lines_by_file: DataFrame, rows_by_file: DataFrame, files: DataFrame) -> DataFrame:
    """Lines delivered against rows loaded, per delivery day.

    ``files`` lists every delivered file with its ``delivery_day`` (so that a
    day of empty files still appears with 0 lines); ``lines_by_file`` and
    ``rows_by_file`` carry ``delivery_day`` and counts ``lines`` and ``rows``.
    One table may carry both, which then is read only once.
    Counting starts at zero and no line is taken as a header.
    """
    out = files.select("delivery_day").distinct()
    if rows_by_file is lines_by_file:
        sums = [lines_by_file.groupBy("delivery_day").agg(F.sum("lines").alias("lines"), F.sum("rows").alias("rows"))]
    else:
        sums = [df.groupBy("delivery_day").agg(F.sum(n).alias(n)) for df, n in ((lines_by_file, "lines"), (rows_by_file, "rows"))]
    for counts in sums:
        out = out.join(counts, "delivery_day", "left")
    out = out.select(
        "delivery_day",
        F.coalesce(F.col("lines"), F.lit(0)).cast("bigint").alias("lines"),
        F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows"),
    )
    return out.withColumn("passed", F.col("lines") == F.col("rows"))
