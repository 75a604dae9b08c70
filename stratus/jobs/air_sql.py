"""SQL (DuckDB) stating what the air-quality jobs in :mod:`stratus.jobs.air` return."""

from __future__ import annotations

from stratus.jobs.air import ADDED_AIR_MEASURES, CONVERTED_AIR_MEASURES
from stratus.jobs.sql_parts import (
    FAILED_CTE,
    FLAT_CTE,
    HISTORY,
    KEPT_CTE,
    KPI_CTE,
    PER_DELIVERY_CTE,
    STATION_KEY,
    lookup_cte,
    readings_cte,
)
from stratus.operators.kpi import KPI_ROWS

FLAT_COLUMNS_SQL = (
    'delivery_day, file_name, date_utc, date_local, parameter, "value", unit, "location", city, country, '
    "latitude, longitude, source_name, source_type, mobile, averaging_unit, averaging_value"
)

FLATTEN_AIR_RECORDS_SQL = f"WITH {FLAT_CTE} SELECT {FLAT_COLUMNS_SQL} FROM flat"

WITHIN_HISTORY_SQL = f"WITH {FLAT_CTE} SELECT {FLAT_COLUMNS_SQL} FROM flat WHERE substring(date_utc, 1, 10) >= {HISTORY}"

HOURLY_ONLY_SQL = (
    f"WITH {FLAT_CTE} SELECT {FLAT_COLUMNS_SQL} FROM flat WHERE averaging_unit = 'hours' AND averaging_value = '1'"
)

MAP_KPI_BY_NAME_UNIT_SQL = f"""WITH {KPI_CTE}, {FLAT_CTE}
SELECT f.*, k.common_kpi_name, k.common_unit
FROM flat f JOIN kpi k ON k.source = 'openaq' AND f.parameter = k.orig_kpi_name AND f.unit = k.orig_unit"""

AIR_STATION_KEY_SQL = f"""WITH {FLAT_CTE}
SELECT DISTINCT f."location", f.city, f.country, {STATION_KEY} AS station_id
FROM flat f WHERE f."location" IS NOT NULL AND f.country IS NOT NULL"""

DAILY_AIR_MEANS_SQL = f"""WITH {KPI_CTE}, {FLAT_CTE}, {KEPT_CTE}
SELECT station_id, 'openaq' AS source, date_, common_kpi_name, common_unit,
  avg(reading) AS data_value, CAST(NULL AS VARCHAR) AS observ_time
FROM kept GROUP BY station_id, date_, common_kpi_name, common_unit"""

DAILY_AIR_MIN_MAX_SQL = f"""WITH {KPI_CTE}, {FLAT_CTE}, {KEPT_CTE}
SELECT station_id, date_, common_kpi_name, common_unit,
  min(reading) AS min_value, max(reading) AS max_value, count(reading) AS n_readings
FROM kept GROUP BY station_id, date_, common_kpi_name, common_unit"""

DAILY_AIR_MEDIAN_SQL = f"""WITH {KPI_CTE}, {FLAT_CTE}, {KEPT_CTE}
SELECT station_id, date_, common_kpi_name, common_unit, median(reading) AS median_value
FROM kept GROUP BY station_id, date_, common_kpi_name, common_unit"""

# Exact lower median: every group here is far below the approximation's exact range.
APPROX_DAILY_AIR_MEDIAN_SQL = f"""WITH {KPI_CTE}, {FLAT_CTE}, {KEPT_CTE}
SELECT station_id, date_, common_kpi_name, common_unit, quantile_disc(reading, 0.5) AS approx_median
FROM kept GROUP BY station_id, date_, common_kpi_name, common_unit"""

CATCH_UP_DAILY_AIR_MEANS_SQL = f"""WITH {KPI_CTE}, {FLAT_CTE}, {KEPT_CTE}, {PER_DELIVERY_CTE}
SELECT station_id, 'openaq' AS source, date_, common_kpi_name, common_unit, data_value,
  CAST(NULL AS VARCHAR) AS observ_time, delivery_day
FROM (SELECT *, row_number() OVER (PARTITION BY station_id, date_, common_kpi_name, common_unit ORDER BY delivery_day) AS rn
      FROM per_delivery) WHERE rn = 1"""

AIR_REDELIVERIES_IGNORED_SQL = f"""WITH {KPI_CTE}, {FLAT_CTE}, {KEPT_CTE}, {PER_DELIVERY_CTE},
firsts AS (
  SELECT station_id, date_, common_kpi_name, common_unit, min(delivery_day) AS first_day
  FROM per_delivery GROUP BY ALL
),
with_first AS (
  SELECT p.*, f.first_day, fp.data_value AS first_mean
  FROM per_delivery p
  JOIN firsts f USING (station_id, date_, common_kpi_name, common_unit)
  JOIN per_delivery fp ON fp.station_id = p.station_id AND fp.date_ IS NOT DISTINCT FROM p.date_
    AND fp.common_kpi_name = p.common_kpi_name AND fp.common_unit = p.common_unit AND fp.delivery_day = f.first_day
)
SELECT station_id, date_, common_kpi_name, common_unit, min(delivery_day) AS first_delivery_day,
  count(*) AS n_deliveries,
  max(CASE WHEN delivery_day > first_day THEN abs(data_value - first_mean) END) AS max_abs_diff
FROM with_first GROUP BY station_id, date_, common_kpi_name, common_unit HAVING count(*) > 1"""

STATION_ROWS = f"""st_rows AS (
  SELECT f.delivery_day, {STATION_KEY} AS station_id, 'openaq' AS source,
    try_cast(f.latitude AS DOUBLE) AS latitude, try_cast(f.longitude AS DOUBLE) AS longitude,
    -99999.9 AS elevation, f.country AS country_id, substring(f."location", 1, 50) AS name
  FROM flat f
  WHERE substring(f.date_utc, 1, 10) >= {HISTORY} AND f."location" IS NOT NULL AND f.country IS NOT NULL
)"""

DERIVE_AIR_STATIONS_SQL = f"""WITH {FLAT_CTE}, {STATION_ROWS}
SELECT station_id, source, latitude, longitude, elevation, country_id, name FROM (
  SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY latitude NULLS LAST, longitude NULLS LAST, name) AS rn
  FROM st_rows) WHERE rn = 1"""

STATION_COORDINATE_CONFLICTS_SQL = f"""WITH {FLAT_CTE}, {STATION_ROWS},
kept AS (
  SELECT station_id, latitude, longitude FROM (
    SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY latitude NULLS LAST, longitude NULLS LAST) AS rn
    FROM st_rows) WHERE rn = 1
),
pairs AS (
  SELECT station_id, count(DISTINCT (latitude, longitude)) AS n_pairs
  FROM st_rows WHERE latitude IS NOT NULL AND longitude IS NOT NULL GROUP BY station_id
)
SELECT p.station_id, p.n_pairs, k.latitude, k.longitude FROM pairs p JOIN kept k USING (station_id) WHERE p.n_pairs > 1"""

AIR_REJECT_REASONS_SQL = f"""WITH {KPI_CTE}, {FLAT_CTE},
tagged AS (
  SELECT f.delivery_day,
    CASE
      WHEN NOT coalesce(substring(f.date_utc, 1, 10) >= {HISTORY}, false) THEN 'before_history'
      WHEN NOT coalesce(f.averaging_unit = 'hours' AND f.averaging_value = '1', false) THEN 'not_hourly'
      WHEN NOT EXISTS (SELECT 1 FROM kpi k WHERE k.source = 'openaq' AND k.orig_kpi_name = f.parameter AND k.orig_unit = f.unit)
        THEN 'unmapped'
      WHEN f."location" IS NULL OR f.country IS NULL THEN 'null_key'
      WHEN NOT coalesce(isfinite(try_cast(f."value" AS DOUBLE)), false) THEN 'missing_value'
    END AS reason
  FROM flat f
)
SELECT delivery_day, reason, count(*) AS n FROM tagged WHERE reason IS NOT NULL GROUP BY delivery_day, reason"""

NULL_KEY_CHECKS_SQL = f"""WITH {FLAT_CTE}
SELECT delivery_day, count(*) AS n_rows,
  count(*) FILTER (WHERE "location" IS NULL) AS null_location,
  count(*) FILTER (WHERE country IS NULL) AS null_country,
  count(*) FILTER (WHERE "location" IS NULL) = 0 AND count(*) FILTER (WHERE country IS NULL) = 0 AS passed
FROM flat GROUP BY delivery_day"""

FAILED_DELIVERY_DAYS_SQL = f"WITH {KPI_CTE}, {FLAT_CTE}, {KEPT_CTE}, {FAILED_CTE} SELECT delivery_day, rule, n FROM failed"

LOAD_AIR_QUALITY_SQL = f"""WITH {KPI_CTE}, {FLAT_CTE}, {KEPT_CTE}, {FAILED_CTE},
passing AS (SELECT * FROM kept WHERE delivery_day NOT IN (SELECT delivery_day FROM failed)),
per_delivery AS (
  SELECT delivery_day, station_id, date_, common_kpi_name, common_unit, avg(reading) AS data_value
  FROM passing GROUP BY ALL
)
SELECT station_id, 'openaq' AS source, date_, common_kpi_name, common_unit, data_value, CAST(NULL AS VARCHAR) AS observ_time
FROM (SELECT *, row_number() OVER (PARTITION BY station_id, date_, common_kpi_name, common_unit ORDER BY delivery_day) AS rn
      FROM per_delivery) WHERE rn = 1"""

STAGE_RAW_BATCH_SQL = (
    f"WITH {FLAT_CTE} SELECT {FLAT_COLUMNS_SQL} FROM flat WHERE delivery_day IN ('2022-06-02', '2022-06-03')"
)

LOAD_AIR_WITH_CHECKS_SQL = f"""WITH {KPI_CTE}, {FLAT_CTE}, {KEPT_CTE}, {FAILED_CTE}, {STATION_ROWS},
days AS (
  SELECT delivery_day, count(*) AS readings, count(*) FILTER (WHERE used) AS kept_readings FROM judged GROUP BY delivery_day
),
outcomes AS (
  SELECT delivery_day, rule, n,
    CASE rule WHEN 'null_location' THEN 1 WHEN 'null_country' THEN 2 WHEN 'bad_value' THEN 3 ELSE 4 END AS place FROM failed
  UNION ALL SELECT delivery_day, 'kept_readings', 0, 5 FROM days WHERE kept_readings = 0
),
first_failed AS (SELECT delivery_day, arg_min(rule, place) AS failed_check, arg_min(n, place) AS observed FROM outcomes GROUP BY ALL),
added AS (
  SELECT min(delivery_day) AS delivery_day, 1 AS fact, 0 AS station FROM kept
  WHERE delivery_day NOT IN (SELECT delivery_day FROM first_failed) GROUP BY station_id, date_, common_kpi_name, common_unit
  UNION ALL
  SELECT min(delivery_day), 0, 1 FROM st_rows
  WHERE delivery_day NOT IN (SELECT delivery_day FROM first_failed) GROUP BY station_id
),
totals AS (SELECT delivery_day, sum(station) AS new_stations, sum(fact) AS new_facts FROM added GROUP BY delivery_day)
SELECT delivery_day, readings, failed_check, observed, coalesce(new_stations, 0) AS new_stations, coalesce(new_facts, 0) AS new_facts
FROM days LEFT JOIN first_failed USING (delivery_day) LEFT JOIN totals USING (delivery_day)"""


def _added_later(readings: str) -> str:
    """Means of later readings, the earliest delivery first, for keys the first load did not store."""
    return f"""SELECT station_id, 'openaq' AS source, date_, common_kpi_name, common_unit,
  arg_min_null(data_value, delivery_day) AS data_value, CAST(NULL AS VARCHAR) AS observ_time, min(delivery_day) AS delivery_day
FROM (
  SELECT delivery_day, station_id, date_, common_kpi_name, common_unit, avg(reading) AS data_value FROM {readings}
  WHERE ("value" IS NULL OR reading IS NOT NULL) AND date_ IS NOT NULL GROUP BY ALL
) ANTI JOIN (SELECT * FROM kept WHERE delivery_day NOT IN (SELECT delivery_day FROM failed)) USING (station_id, date_, common_kpi_name, common_unit)
GROUP BY station_id, date_, common_kpi_name, common_unit"""


RELOAD_FAILED_AIR_DAYS_SQL = f"""WITH {KPI_CTE}, {FLAT_CTE}, {KEPT_CTE}, {FAILED_CTE},
repaired AS (SELECT * FROM kept WHERE delivery_day IN (SELECT delivery_day FROM failed))
{_added_later('repaired')}"""

RELEASE_QUARANTINED_READINGS_SQL = f"""WITH {KPI_CTE}, {FLAT_CTE}, {KEPT_CTE}, {FAILED_CTE},
{lookup_cte('learnt', ADDED_AIR_MEASURES)}, {readings_cte('mapped', 'learnt')},
released AS (SELECT * FROM mapped WHERE delivery_day NOT IN (SELECT delivery_day FROM failed))
{_added_later('released')}"""

# All days are judged and averaged again by the wider lookup; only its new measures are new facts.
BACKFILL_ADDED_AIR_MEASURES_SQL = f"""WITH {lookup_cte('kpi', [*KPI_ROWS, *CONVERTED_AIR_MEASURES])}, {FLAT_CTE}, {KEPT_CTE}, {FAILED_CTE},
means AS (
  SELECT delivery_day, station_id, date_, common_kpi_name, common_unit,
    avg(reading * CASE common_kpi_name WHEN 'BC' THEN 1000 ELSE 1 END) AS data_value
  FROM kept WHERE common_kpi_name IN ('BC', 'PM1') AND delivery_day NOT IN (SELECT delivery_day FROM failed) GROUP BY ALL
)
SELECT station_id, 'openaq', date_, common_kpi_name, common_unit, data_value, NULL FROM means
QUALIFY row_number() OVER (PARTITION BY station_id, date_, common_kpi_name, common_unit ORDER BY delivery_day) = 1"""
