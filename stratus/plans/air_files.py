"""Checks on delivered air-quality files: lines delivered against rows parsed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.operators.quality import reconcile_counts
from stratus.plans.air_loads import AIR_HISTORY_START, AirLoad, load_air_quality
from stratus.plans.warehouse import Warehouse
from stratus.schemas import AIR_RECORD_SCHEMA
from stratus.sources.ndjson import delivery_columns, read_air_lines


def reconcile_air_files(
    spark: SparkSession,
    files_glob: str | list[str],
    prefix: str = "airq",
    lines: DataFrame | None = None,
) -> DataFrame:
    """Per delivery day: non-empty text lines in its files, records parsed from them,
    and whether the two agree.

    A listing makes days of empty files appear. Lines and records come from one
    scan (:func:`stratus.sources.ndjson.read_air_lines`), or from ``lines`` if the
    caller has made it; no line is taken as a header.
    """
    files = spark.read.format("binaryFile").load(files_glob).select(*delivery_columns(F.col("path"), prefix))
    lines = read_air_lines(spark, files_glob, prefix) if lines is None else lines
    counts = lines.groupBy("delivery_day").agg(F.count("*").alias("lines"), F.count_if("parsed").alias("rows"))
    return reconcile_counts(counts, counts, files)


def line_count_failures(counts: DataFrame) -> DataFrame:
    """Gate rows (delivery_day, rule, n) for days whose lines and parsed rows differ."""
    return counts.where(~F.col("passed")).select(
        "delivery_day", F.lit("line_count").alias("rule"), F.abs(F.col("lines") - F.col("rows")).alias("n")
    )


def load_air_files(
    spark: SparkSession,
    wh: Warehouse,
    files_glob: str | list[str],
    prefix: str = "airq",
    history_start: str = AIR_HISTORY_START,
) -> AirLoad:
    """Load delivered NDJSON files: read them with the fixed schema, add the
    line-count check of each day to the gate, and load as
    :func:`stratus.plans.air_loads.load_air_quality` does. A line that can't be
    parsed fails its delivery day, not the others."""
    # Compressed JSON is slow to read, and the load passes over it several times.
    lines = read_air_lines(spark, files_glob, prefix).persist()
    try:
        failed = line_count_failures(reconcile_air_files(spark, files_glob, prefix, lines))
        return load_air_quality(wh, lines.where("parsed").select(*AIR_RECORD_SCHEMA.fieldNames()), history_start, failed)
    finally:
        lines.unpersist()


def load_air_day_folders(
    spark: SparkSession,
    wh: Warehouse,
    root: str,
    first_run_day,
    last_run_day,
    prefix: str = "airq",
    history_start: str = AIR_HISTORY_START,
) -> AirLoad:
    """Daily air-quality runs from ``first_run_day`` to ``last_run_day`` in one job:
    each run's previous-day folder is read, line counts are checked per day,
    and the days are gated and merged first-delivery-wins."""
    from stratus.sources.ndjson import day_folders_glob
    from stratus.sources.selection import air_day_folders

    glob = day_folders_glob(root, air_day_folders(first_run_day, last_run_day, prefix))
    return load_air_files(spark, wh, glob, prefix, history_start)
