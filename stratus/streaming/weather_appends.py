"""Stream lines appended to the weather year files into the fact table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.functions.dates import as_date, parse_compact_date
from stratus.operators.merge import new_rows
from stratus.operators.quality import enforce_constraints
from stratus.operators.weather import conform_weather_facts
from stratus.plans.warehouse import Warehouse, new_run_id, stored_within
from stratus.plans.weather_loads import HISTORY_START
from stratus.schemas import FACT_KEY, WEATHER_ROWS_SCHEMA


def weather_append_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Staged weather lines (the eight fields, year file and arrival time) as they land."""
    reader = spark.readStream.schema(WEATHER_ROWS_SCHEMA).option("maxFileAge", "36500d")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def merge_weather_batch(wh: Warehouse, batch: DataFrame, epoch_id: int, history_start: str = HISTORY_START) -> None:
    """Gate one micro-batch, conform it and append the keys not stored yet.

    Within the batch the earliest arrival wins, then the smallest value, then
    the smallest observation time; across batches the stored row wins, and
    batches arrive in arrival order, so the result is the first row of the
    whole stream in that order whatever the batch boundaries. A gate failure
    raises and stops the stream before anything of the batch is written.
    """
    kpi = wh.kpi_lookup("noaa")
    enforce_constraints(batch, kpi)
    start = as_date(history_start)
    facts = conform_weather_facts(batch, kpi, first_by=("arrived_at",))
    facts = facts.where(F.col("date_") >= F.lit(start))
    # The batch's span of days bounds the stored facts the merge probes.
    day = parse_compact_date(F.col("date_"))
    first, last = batch.where(day >= F.lit(start)).agg(F.min(day), F.max(day)).collect()[0]
    spans = [(first, last)] if first else []
    wh.append_facts(new_rows(facts, stored_within(wh.facts(), spans), FACT_KEY), new_run_id())


def stream_weather_appends(
    spark: SparkSession,
    source: str,
    checkpoint: str,
    wh: Warehouse,
    history_start: str = HISTORY_START,
    max_files_per_trigger: int | None = None,
) -> None:
    """Merge every staged weather line not processed before into the fact table, then stop."""

    def merge(batch: DataFrame, epoch_id: int) -> None:
        merge_weather_batch(wh, batch, epoch_id, history_start)

    query = (
        weather_append_stream(spark, source, max_files_per_trigger)
        .writeStream.foreachBatch(merge)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
