"""Shared pieces of the SQL that states what the jobs return.

The statements run on DuckDB over the raw tables registered as views under
their own names (``weather_rows``, ``air_records``, ``station_lines``,
``inventory_lines``, ``country_lines``, ``file_listing``). They are written
independently of the Spark code, row by row in plain SQL, so that the tests
compare two separate formulations of each job.
"""

from __future__ import annotations

from stratus.operators.kpi import KPI_ROWS


def _text(v: str) -> str:
    return "'" + v.replace("'", "''") + "'"


# The measure lookup as a VALUES relation, from the same rows the jobs use.
def lookup_cte(name: str, rows: list[tuple]) -> str:
    """Measure lookup rows as a named table."""
    values = ", ".join(
        f"({_text(r[0])}, {_text(r[1])}, {_text(r[2])}, {_text(r[3])}, {_text(r[4])}, CAST({r[6]} AS DECIMAL(9,4)))" for r in rows
    )
    return f"{name}(orig_kpi_name, orig_unit, common_kpi_name, common_unit, source, factor) AS (VALUES {values})"


KPI_CTE = lookup_cte("kpi", KPI_ROWS)

HISTORY = "'2021-02-01'"

# Air records flattened to text columns; empty strings become NULL.
FLAT_CTE = """flat AS (
  SELECT
    nullif(delivery_day, '') AS delivery_day,
    nullif(file_name, '') AS file_name,
    nullif(struct_extract("date", 'utc'), '') AS date_utc,
    nullif(struct_extract("date", 'local'), '') AS date_local,
    nullif(parameter, '') AS parameter,
    nullif("value", '') AS "value",
    nullif(unit, '') AS unit,
    nullif("location", '') AS "location",
    nullif(city, '') AS city,
    nullif(country, '') AS country,
    nullif(struct_extract(coordinates, 'latitude'), '') AS latitude,
    nullif(struct_extract(coordinates, 'longitude'), '') AS longitude,
    nullif(sourceName, '') AS source_name,
    nullif(sourceType, '') AS source_type,
    nullif(mobile, '') AS mobile,
    nullif(struct_extract(averagingPeriod, 'unit'), '') AS averaging_unit,
    nullif(struct_extract(averagingPeriod, 'value'), '') AS averaging_value
  FROM air_records
)"""

STATION_KEY = "md5(f.\"location\" || coalesce(f.city, 'None') || f.country) || f.country"

UTC_DAY = (
    "CASE WHEN regexp_full_match(substring(f.date_utc, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}') "
    "THEN CAST(try_strptime(substring(f.date_utc, 1, 10), '%Y-%m-%d') AS DATE) END"
)

READING = "CASE WHEN isfinite(try_cast(f.\"value\" AS DOUBLE)) THEN try_cast(f.\"value\" AS DOUBLE) END"

def readings_cte(name: str, lookup: str) -> str:
    """Readings a lookup maps, in history and hourly, with station id, UTC day and numeric reading."""
    return f"""{name} AS (
  SELECT f.*, k.common_kpi_name, k.common_unit, {STATION_KEY} AS station_id, {UTC_DAY} AS date_, {READING} AS reading
  FROM flat f
  JOIN {lookup} k ON k.source = 'openaq' AND f.parameter = k.orig_kpi_name AND f.unit = k.orig_unit
  WHERE substring(f.date_utc, 1, 10) >= {HISTORY}
    AND f.averaging_unit = 'hours' AND f.averaging_value = '1'
    AND f."location" IS NOT NULL AND f.country IS NOT NULL
)"""


KEPT_CTE = readings_cte("kept", "kpi")

# Per-delivery daily means, then the earliest delivery per key.
PER_DELIVERY_CTE = """per_delivery AS (
  SELECT delivery_day, station_id, date_, common_kpi_name, common_unit, avg(reading) AS data_value
  FROM kept GROUP BY ALL
)"""

# Delivery days failing the load gate, which also judges readings without a location or country.
FAILED_CTE = f"""judged AS (
  SELECT f.*, {UTC_DAY} AS day, {READING} AS reading,
    coalesce(substring(f.date_utc, 1, 10) >= {HISTORY} AND f.averaging_unit = 'hours' AND f.averaging_value = '1', false)
      AND EXISTS (SELECT 1 FROM kpi k WHERE k.source = 'openaq' AND k.orig_kpi_name = f.parameter AND k.orig_unit = f.unit) AS used
  FROM flat f
),
broken AS (
  SELECT delivery_day, unnest(list_filter([
    CASE WHEN "location" IS NULL THEN 'null_location' END,
    CASE WHEN country IS NULL THEN 'null_country' END,
    CASE WHEN used AND "value" IS NOT NULL AND reading IS NULL THEN 'bad_value' END,
    CASE WHEN used AND day IS NULL THEN 'bad_date' END], lambda r: r IS NOT NULL)) AS rule
  FROM judged
),
failed AS (SELECT delivery_day, rule, count(*) AS n FROM broken GROUP BY ALL)"""


def cut(line: str, start: int, end: int) -> str:
    """SQL for a stripped fixed-width field, NULL when blank."""
    return f"nullif(regexp_replace(substring({line}, {start + 1}, {end - start}), '^[ \\t]+|[ \\t]+$', '', 'g'), '')"


def parsed_cte(name: str, table: str, layout) -> str:
    bounds = [s for _, s in layout[1:]] + [255]
    cols = ",\n    ".join(f"{cut('line', s, e)} AS {n}" for (n, s), e in zip(layout, bounds))
    return f"{name} AS (\n  SELECT file_modified,\n    {cols}\n  FROM {table}\n)"


# Weather rows mapped and typed, then one row per key (smallest value, then observation time).
WEATHER_FACTS_CTE = """w_mapped AS (
  SELECT r.*, k.common_kpi_name, k.common_unit, k.factor
  FROM weather_rows r JOIN kpi k ON k.source = 'noaa' AND r.element = k.orig_kpi_name
),
w_typed AS (
  SELECT id AS station_id, 'noaa' AS source, CAST(strptime(date_, '%Y%m%d') AS DATE) AS date_,
    common_kpi_name, common_unit,
    CAST(CAST(data_value AS DECIMAL(18,0)) * factor AS DOUBLE) AS data_value, observ_time, arrived_at
  FROM w_mapped
)"""


def first_fact_per_key(src: str, name: str) -> str:
    return f"""{name} AS (
  SELECT station_id, source, date_, common_kpi_name, common_unit, data_value, observ_time FROM (
    SELECT *, row_number() OVER (PARTITION BY station_id, date_, common_kpi_name, common_unit
                                 ORDER BY data_value NULLS LAST, observ_time NULLS LAST) AS rn
    FROM {src}) WHERE rn = 1
)"""

# Temperatures and precipitation of the facts of one month: the value that stands for a
# missing measure is -9999 for temperatures and 0 for precipitation.
CLIMATE_BY_MONTH = ", ".join(
    ["CAST(date_trunc('month', date_) AS DATE) AS month"]
    + [
        f"ifnull({measure}(data_value) FILTER (common_kpi_name = '{kpi}'), {missing}) AS {name}"
        for name, measure, kpi, missing in (
            ("max_tmax_c", "max", "TMAX", -9999),
            ("min_tmin_c", "min", "TMIN", -9999),
            ("avg_tmax_c", "avg", "TMAX", -9999),
            ("avg_tmin_c", "avg", "TMIN", -9999),
            ("sum_prcp", "sum", "PRCP", 0),
        )
    ]
)
