"""Spark-native loads and reports for a daily weather and air-quality warehouse.

The package reads raw weather year files, fixed-width dimension files and
nested air-quality NDJSON deliveries, gates each batch on data-quality rules,
harmonises keys, measure names and units, averages hourly readings to days,
merges the results idempotently into year-partitioned Parquet tables and builds
monthly climate reports.

Layout:

* ``functions`` - column expressions (fixed-width cuts, station keys, strict casts, UTC days)
* ``sources``   - readers and writers for the raw feeds and the warehouse tables
* ``operators`` - DataFrame -> DataFrame transformations (conform, merge, aggregate, check)
* ``plans``     - end-to-end loads over a warehouse folder
* ``streaming`` - Structured Streaming variants of the incremental loads
* ``jobs``      - ready-made jobs that take a folder of raw tables and return a DataFrame
"""

__version__ = "0.1.0"
