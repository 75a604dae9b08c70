"""SQL (DuckDB) stating what the cross-source jobs in :mod:`stratus.jobs.warehouse` return."""

from __future__ import annotations

from stratus.jobs.air_sql import LOAD_AIR_QUALITY_SQL, STATION_ROWS
from stratus.jobs.sql_parts import (
    CLIMATE_BY_MONTH,
    FAILED_CTE,
    FLAT_CTE,
    HISTORY,
    KEPT_CTE,
    KPI_CTE,
    STATION_KEY,
    WEATHER_FACTS_CTE,
    first_fact_per_key,
    parsed_cte,
)
from stratus.jobs.weather_sql import LOAD_WEATHER_FACTS_SQL, NEW_ROWS_SQL, STATIONS_CTE
from stratus.schemas import COUNTRY_LAYOUT, INVENTORY_LAYOUT, STATION_LAYOUT

COMBINE_SOURCES_SQL = f"({LOAD_WEATHER_FACTS_SQL})\nUNION ALL\n({LOAD_AIR_QUALITY_SQL})"

# Every fact and every station of the warehouse, both sources.
_WAREHOUSE = f"""{KPI_CTE}, {WEATHER_FACTS_CTE}, {first_fact_per_key('w_typed', 'w_all')},
{FLAT_CTE}, {KEPT_CTE}, {FAILED_CTE},
passing AS (SELECT * FROM kept WHERE delivery_day NOT IN (SELECT delivery_day FROM failed)),
air_facts AS (
  SELECT DISTINCT station_id, date_, common_kpi_name, common_unit FROM passing
),
facts AS (
  SELECT station_id, date_, common_kpi_name, common_unit, data_value FROM w_all WHERE date_ >= DATE {HISTORY}
  UNION ALL
  SELECT p.station_id, p.date_, p.common_kpi_name, p.common_unit, d.data_value
  FROM air_facts p JOIN (
    SELECT * FROM (
      SELECT station_id, date_, common_kpi_name, common_unit, data_value,
        row_number() OVER (PARTITION BY station_id, date_, common_kpi_name, common_unit ORDER BY delivery_day) AS rn
      FROM (SELECT delivery_day, station_id, date_, common_kpi_name, common_unit, avg(reading) AS data_value
            FROM passing GROUP BY ALL)) WHERE rn = 1
  ) d USING (station_id, date_, common_kpi_name, common_unit)
),
{STATIONS_CTE},
air_stations AS (
  SELECT DISTINCT {STATION_KEY} AS station_id, f.country AS country_id
  FROM flat f
  WHERE substring(f.date_utc, 1, 10) >= {HISTORY} AND f."location" IS NOT NULL AND f.country IS NOT NULL
    AND f.delivery_day NOT IN (SELECT delivery_day FROM failed)
),
all_stations AS (
  SELECT station_id, country_id FROM stations UNION ALL SELECT station_id, country_id FROM air_stations
)"""

BUILD_MONTHLY_REPORT_SQL = f"""WITH {_WAREHOUSE}
SELECT station_id, {CLIMATE_BY_MONTH}
FROM facts JOIN all_stations USING (station_id) WHERE country_id = 'GM' GROUP BY station_id, month"""

LINK_CHECKS_SQL = f"""WITH {_WAREHOUSE},
{parsed_cte('cp', 'country_lines', COUNTRY_LAYOUT)},
countries AS (
  SELECT DISTINCT country_id FROM cp WHERE file_modified NOT IN (SELECT file_modified FROM cp WHERE country_id IS NULL)
),
{parsed_cte('ip', 'inventory_lines', INVENTORY_LAYOUT)},
inv_typed AS (
  SELECT i.file_modified, i.id AS station_id, k.common_kpi_name, k.common_unit
  FROM ip i JOIN kpi k ON k.source = 'noaa' AND i.element = k.orig_kpi_name
),
bad_inv AS (
  SELECT file_modified FROM ip WHERE id IS NULL
  UNION SELECT file_modified FROM inv_typed GROUP BY file_modified, station_id, common_kpi_name, common_unit HAVING count(*) > 1
),
inventory AS (
  SELECT DISTINCT station_id, common_kpi_name, common_unit FROM inv_typed
  WHERE file_modified NOT IN (SELECT file_modified FROM bad_inv)
)
SELECT 'fact_station' AS rule, count(*) AS orphans FROM facts WHERE station_id NOT IN (SELECT station_id FROM all_stations)
UNION ALL
SELECT 'fact_kpi', count(*) FROM facts f WHERE NOT EXISTS (
  SELECT 1 FROM kpi k WHERE k.common_kpi_name = f.common_kpi_name AND k.common_unit = f.common_unit)
UNION ALL
SELECT 'station_country', count(*) FROM stations s WHERE s.country_id IS NULL
  OR s.country_id NOT IN (SELECT country_id FROM countries)
UNION ALL
SELECT 'inventory_station', count(*) FROM inventory WHERE station_id NOT IN (SELECT station_id FROM stations)"""

SHARED_COUNTRY_CODES_SQL = f"""WITH {FLAT_CTE}, {STATIONS_CTE},
air AS (
  SELECT DISTINCT {STATION_KEY} AS station_id, f.country AS country_id FROM flat f
  WHERE substring(f.date_utc, 1, 10) >= {HISTORY} AND f."location" IS NOT NULL AND f.country IS NOT NULL
),
w AS (SELECT country_id, count(*) AS noaa_stations FROM stations WHERE country_id IS NOT NULL GROUP BY country_id),
a AS (SELECT country_id, count(*) AS openaq_stations FROM air GROUP BY country_id)
SELECT country_id, noaa_stations, openaq_stations FROM w JOIN a USING (country_id)"""

RUN_CHECKS_SQL = f"""WITH {parsed_cte('sp', 'station_lines', STATION_LAYOUT)},
{parsed_cte('cp', 'country_lines', COUNTRY_LAYOUT)},
{parsed_cte('ip', 'inventory_lines', INVENTORY_LAYOUT)},
{FLAT_CTE},
c AS (
  SELECT 'stations_id_null' AS "check", (SELECT count(*) FROM sp WHERE id IS NULL) AS observed
  UNION ALL SELECT 'countries_id_null', (SELECT count(*) FROM cp WHERE country_id IS NULL)
  UNION ALL SELECT 'inventory_id_null', (SELECT count(*) FROM ip WHERE id IS NULL)
  UNION ALL SELECT 'weather_id_null', (SELECT count(*) FROM weather_rows WHERE id IS NULL)
  UNION ALL SELECT 'air_location_null', (SELECT count(*) FROM flat WHERE "location" IS NULL)
)
SELECT "check", observed, CAST(0 AS BIGINT) AS expected_value, true AS must_equal, observed = 0 AS passed FROM c"""

# File versions with a missing id or a repeated key are left out; of the others, the latest one
# that holds a key sets its years.
COMPLETE_INVENTORY_SQL = f"""WITH {KPI_CTE}, {parsed_cte('ip', 'inventory_lines', INVENTORY_LAYOUT)},
typed AS (
  SELECT i.file_modified, i.id AS station_id, k.common_kpi_name, k.common_unit,
    CAST(i.from_year AS INTEGER) AS from_year, CAST(i.until_year AS INTEGER) AS until_year
  FROM ip i JOIN kpi k ON k.source = 'noaa' AND i.element = k.orig_kpi_name
),
failed AS (
  SELECT file_modified FROM ip WHERE id IS NULL
  UNION SELECT file_modified FROM typed GROUP BY file_modified, station_id, common_kpi_name, common_unit HAVING count(*) > 1
)
SELECT station_id, 'noaa', common_kpi_name, common_unit, from_year, until_year FROM typed
WHERE file_modified NOT IN (SELECT file_modified FROM failed)
QUALIFY row_number() OVER (PARTITION BY station_id, common_kpi_name, common_unit ORDER BY file_modified DESC) = 1
UNION ALL
SELECT station_id, source, common_kpi_name, common_unit, min(year(date_)), max(year(date_))
FROM ({LOAD_AIR_QUALITY_SQL}) WHERE data_value IS NOT NULL GROUP BY ALL"""

# Air stations with the coordinates of the first delivery day that loaded them.
_AIR_STATIONS = f"""SELECT * EXCLUDE (place) FROM (
  WITH {KPI_CTE}, {FLAT_CTE}, {KEPT_CTE}, {FAILED_CTE}, {STATION_ROWS}
  SELECT station_id, source, latitude, longitude, elevation, country_id, name,
    row_number() OVER (PARTITION BY station_id ORDER BY delivery_day, latitude NULLS LAST, longitude NULLS LAST, name) AS place
  FROM st_rows WHERE delivery_day NOT IN (SELECT delivery_day FROM failed)) WHERE place = 1"""

MATCH_AIR_WITH_WEATHER_SQL = f"""WITH weather AS MATERIALIZED ({LOAD_WEATHER_FACTS_SQL}), {STATIONS_CTE},
pairs AS (
  SELECT a.station_id, w.station_id AS weather_station_id,
    12742 * asin(least(1, sqrt(sin(radians(w.latitude - a.latitude) / 2) ^ 2
      + cos(radians(a.latitude)) * cos(radians(w.latitude)) * sin(radians(w.longitude - a.longitude) / 2) ^ 2))) AS distance_km
  FROM ({_AIR_STATIONS}) a, stations w
  WHERE abs(a.latitude) <= 90 AND abs(a.longitude) <= 180 AND abs(w.latitude) <= 90 AND abs(w.longitude) <= 180
    AND w.station_id IN (SELECT station_id FROM weather)
),
nearest AS (
  SELECT * FROM pairs QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY distance_km, weather_station_id) = 1
),
days AS (PIVOT (SELECT station_id, date_, common_kpi_name, data_value FROM weather)
  ON common_kpi_name IN ('TMAX', 'TMIN', 'PRCP') USING max(data_value) GROUP BY station_id, date_)
SELECT f.station_id, f.date_, f.common_kpi_name, f.common_unit, f.data_value, weather_station_id, distance_km, "TMAX", "TMIN", "PRCP"
FROM ({LOAD_AIR_QUALITY_SQL}) f LEFT JOIN nearest n USING (station_id)
LEFT JOIN days d ON d.station_id = n.weather_station_id AND d.date_ = f.date_"""

FETCH_NEW_MEASUREMENTS_SQL = f"""WITH {KPI_CTE}, {FLAT_CTE}, {KEPT_CTE}, {FAILED_CTE}, {STATIONS_CTE},
{parsed_cte('names', 'country_lines', COUNTRY_LAYOUT)},
known AS (SELECT country_id, min_by(country, (file_modified, country)) AS country FROM names GROUP BY country_id),
later AS (
  SELECT station_id, date_, common_kpi_name, common_unit FROM kept
  WHERE delivery_day NOT IN (SELECT delivery_day FROM failed) GROUP BY ALL HAVING min(delivery_day) >= '2023-01-01'
),
new_facts AS (
  SELECT * FROM ({NEW_ROWS_SQL})
  UNION ALL SELECT * FROM ({LOAD_AIR_QUALITY_SQL}) SEMI JOIN later USING (station_id, date_, common_kpi_name, common_unit)
)
SELECT f.station_id, f.source, f.date_, f.common_kpi_name, f.common_unit, f.data_value, f.observ_time,
  s.name, s.latitude, s.longitude, s.country_id, CASE WHEN f.source = 'noaa' THEN k.country END AS country
FROM new_facts f JOIN (SELECT * FROM stations UNION ALL {_AIR_STATIONS}) s USING (station_id) LEFT JOIN known k USING (country_id)
WHERE f.date_ >= DATE '2022-07-01' AND f.common_kpi_name IN ('TMAX', 'TMIN', 'PRCP', 'PM25', 'PM10', 'O3')
  AND s.latitude BETWEEN 30 AND 60 AND s.longitude BETWEEN -15 AND 40"""

_TOTALS = "common_kpi_name, common_unit, count(*), avg(data_value), min(data_value), max(data_value) FROM known GROUP BY ALL"
CLIMATE_TOTALS_SQL = f"""WITH {STATIONS_CTE},
places AS (SELECT station_id, country_id FROM stations UNION ALL SELECT station_id, country_id FROM ({_AIR_STATIONS})),
known AS (SELECT f.*, country_id FROM ({COMBINE_SOURCES_SQL}) f LEFT JOIN places USING (station_id) WHERE data_value IS NOT NULL)
SELECT 'station_month', source, country_id, station_id, CAST(date_trunc('month', date_) AS DATE) AS period, {_TOTALS}
UNION ALL SELECT 'station_year', source, country_id, station_id, CAST(date_trunc('year', date_) AS DATE) AS period, {_TOTALS}
UNION ALL SELECT 'country_month', source, country_id, NULL, CAST(date_trunc('month', date_) AS DATE) AS period, {_TOTALS}
UNION ALL SELECT 'country_year', source, country_id, NULL, CAST(date_trunc('year', date_) AS DATE) AS period, {_TOTALS}"""
