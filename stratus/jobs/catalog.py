"""Index of the jobs that have result SQL: job name -> (job, SQL)."""

from __future__ import annotations

from stratus.jobs import air, air_sql, warehouse, warehouse_sql, weather, weather_sql

RESULT_SQL = {
    "flatten_air_records": (air.flatten_air_records, air_sql.FLATTEN_AIR_RECORDS_SQL),
    "within_history": (air.within_history, air_sql.WITHIN_HISTORY_SQL),
    "hourly_only": (air.hourly_only, air_sql.HOURLY_ONLY_SQL),
    "map_kpi_by_name_unit": (air.map_kpi_by_name_unit, air_sql.MAP_KPI_BY_NAME_UNIT_SQL),
    "air_station_key": (air.air_station_key, air_sql.AIR_STATION_KEY_SQL),
    "daily_air_means": (air.daily_air_means, air_sql.DAILY_AIR_MEANS_SQL),
    "daily_air_min_max": (air.daily_air_min_max, air_sql.DAILY_AIR_MIN_MAX_SQL),
    "daily_air_median": (air.daily_air_median, air_sql.DAILY_AIR_MEDIAN_SQL),
    "approx_daily_air_median": (air.approx_daily_air_median, air_sql.APPROX_DAILY_AIR_MEDIAN_SQL),
    "catch_up_daily_air_means": (air.catch_up_daily_air_means, air_sql.CATCH_UP_DAILY_AIR_MEANS_SQL),
    "air_redeliveries_ignored": (air.air_redeliveries_ignored, air_sql.AIR_REDELIVERIES_IGNORED_SQL),
    "derive_air_stations": (air.derive_air_stations, air_sql.DERIVE_AIR_STATIONS_SQL),
    "station_coordinate_conflicts": (air.station_coordinate_conflicts, air_sql.STATION_COORDINATE_CONFLICTS_SQL),
    "air_reject_reasons": (air.air_reject_reasons, air_sql.AIR_REJECT_REASONS_SQL),
    "null_key_checks": (air.null_key_checks, air_sql.NULL_KEY_CHECKS_SQL),
    "failed_delivery_days": (air.failed_delivery_days, air_sql.FAILED_DELIVERY_DAYS_SQL),
    "load_air_quality": (air.load_air_quality, air_sql.LOAD_AIR_QUALITY_SQL),
    "stage_raw_batch": (air.stage_raw_batch, air_sql.STAGE_RAW_BATCH_SQL),
    "parse_station_lines": (weather.parse_station_lines, weather_sql.PARSE_STATION_LINES_SQL),
    "parse_inventory_lines": (weather.parse_inventory_lines, weather_sql.PARSE_INVENTORY_LINES_SQL),
    "parse_country_lines": (weather.parse_country_lines, weather_sql.PARSE_COUNTRY_LINES_SQL),
    "write_quoted_delimited": (weather.write_quoted_delimited_stations, weather_sql.WRITE_QUOTED_DELIMITED_SQL),
    "conform_weather_stations": (weather.conform_weather_stations, weather_sql.CONFORM_WEATHER_STATIONS_SQL),
    "conform_countries": (weather.conform_countries, weather_sql.CONFORM_COUNTRIES_SQL),
    "conform_inventory": (weather.conform_inventory, weather_sql.CONFORM_INVENTORY_SQL),
    "upsert_inventory": (weather.upsert_inventory, weather_sql.UPSERT_INVENTORY_SQL),
    "map_kpi_by_name": (weather.map_kpi_by_name, weather_sql.MAP_KPI_BY_NAME_SQL),
    "conform_weather_facts": (weather.conform_weather_facts, weather_sql.CONFORM_WEATHER_FACTS_SQL),
    "load_weather_facts": (weather.load_weather_facts, weather_sql.LOAD_WEATHER_FACTS_SQL),
    "resume_date": (weather.resume_date, weather_sql.RESUME_DATE_SQL),
    "late_weather_catch_up": (weather.late_weather_catch_up, weather_sql.LATE_WEATHER_CATCH_UP_SQL),
    "new_rows": (weather.new_rows, weather_sql.NEW_ROWS_SQL),
    "insert_missing_facts": (weather.insert_missing_facts, weather_sql.INSERT_MISSING_FACTS_SQL),
    "check_constraints": (weather.check_constraints, weather_sql.CHECK_CONSTRAINTS_SQL),
    "weather_key_conflicts": (weather.weather_key_conflicts, weather_sql.WEATHER_KEY_CONFLICTS_SQL),
    "backfill_weather_years": (weather.backfill_weather_years, weather_sql.BACKFILL_WEATHER_YEARS_SQL),
    "select_weather_since": (weather.select_weather_since, weather_sql.SELECT_WEATHER_SINCE_SQL),
    "changed_files": (weather.changed_files, weather_sql.CHANGED_FILES_SQL),
    "load_weather_dimensions": (weather.load_weather_dimensions, weather_sql.LOAD_WEATHER_DIMENSIONS_SQL),
    "dictionary_range_checks": (weather.dictionary_range_checks, weather_sql.DICTIONARY_RANGE_CHECKS_SQL),
    "monthly_stats": (weather.monthly_stats, weather_sql.MONTHLY_STATS_SQL),
    "monthly_climate_report": (weather.monthly_climate_report, weather_sql.MONTHLY_CLIMATE_REPORT_SQL),
    "monthly_report_all_countries": (weather.monthly_report_all_countries, weather_sql.MONTHLY_REPORT_ALL_COUNTRIES_SQL),
    "restrict_to_country": (weather.restrict_to_country, weather_sql.RESTRICT_TO_COUNTRY_SQL),
    "moving_average_7day": (weather.moving_average_7day, weather_sql.MOVING_AVERAGE_7DAY_SQL),
    "write_facts_by_year": (weather.write_facts_by_year, weather_sql.WRITE_FACTS_BY_YEAR_SQL),
    "inventory_fact_coverage": (weather.inventory_fact_coverage, weather_sql.INVENTORY_FACT_COVERAGE_SQL),
    "materialize_report": (weather.materialize_report, weather_sql.MATERIALIZE_REPORT_SQL),
    "station_version_changes": (weather.station_version_changes, weather_sql.STATION_VERSION_CHANGES_SQL),
    "weather_arrival_lag": (weather.weather_arrival_lag, weather_sql.WEATHER_ARRIVAL_LAG_SQL),
    "combine_sources": (warehouse.combine_sources, warehouse_sql.COMBINE_SOURCES_SQL),
    "build_monthly_report": (warehouse.build_monthly_report, warehouse_sql.BUILD_MONTHLY_REPORT_SQL),
    "link_checks": (warehouse.link_checks, warehouse_sql.LINK_CHECKS_SQL),
    "shared_country_codes": (warehouse.shared_country_codes, warehouse_sql.SHARED_COUNTRY_CODES_SQL),
    "run_checks": (warehouse.run_checks, warehouse_sql.RUN_CHECKS_SQL),
    "load_air_with_checks": (air.load_air_with_checks, air_sql.LOAD_AIR_WITH_CHECKS_SQL),
    "reload_failed_air_days": (air.reload_failed_air_days, air_sql.RELOAD_FAILED_AIR_DAYS_SQL),
    "release_quarantined_readings": (air.release_quarantined_readings, air_sql.RELEASE_QUARANTINED_READINGS_SQL),
    "backfill_added_measures": (weather.backfill_added_measures, weather_sql.BACKFILL_ADDED_MEASURES_SQL),
    "complete_inventory": (warehouse.complete_inventory, warehouse_sql.COMPLETE_INVENTORY_SQL),
    "match_air_with_weather": (warehouse.match_air_with_weather, warehouse_sql.MATCH_AIR_WITH_WEATHER_SQL),
    "fetch_new_measurements": (warehouse.fetch_new_measurements, warehouse_sql.FETCH_NEW_MEASUREMENTS_SQL),
    "facts_with_station_history": (weather.facts_with_station_history, weather_sql.FACTS_WITH_STATION_HISTORY_SQL),
    "update_monthly_stats": (weather.update_monthly_stats, weather_sql.UPDATE_MONTHLY_STATS_SQL),
    "find_weather_spells": (weather.find_weather_spells, weather_sql.FIND_WEATHER_SPELLS_SQL),
    "flag_seasonal_outliers": (weather.flag_seasonal_outliers, weather_sql.FLAG_SEASONAL_OUTLIERS_SQL),
    "find_series_breaks": (weather.find_series_breaks, weather_sql.FIND_SERIES_BREAKS_SQL),
    "station_trends": (weather.station_trends, weather_sql.STATION_TRENDS_SQL),
    "climate_totals": (warehouse.climate_totals, warehouse_sql.CLIMATE_TOTALS_SQL),
    "backfill_added_air_measures": (air.backfill_added_air_measures, air_sql.BACKFILL_ADDED_AIR_MEASURES_SQL),
}
