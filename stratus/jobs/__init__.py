"""Ready-made jobs. Each takes a Spark session and a folder of raw tables
(``<name>.parquet``: weather_rows, air_records, station_lines, inventory_lines,
country_lines, file_listing) and returns a DataFrame."""
