"""Stream new air-quality day files into the warehouse exactly once."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StructField, StructType

from stratus.functions.dates import as_date
from stratus.plans.air_loads import AIR_HISTORY_START, load_air_quality
from stratus.plans.warehouse import Warehouse
from stratus.schemas import AIR_RECORD_SCHEMA
from stratus.sources.ndjson import parse_air_lines
from stratus.sources.parallelism import few_listing_tasks

LANDED_SCHEMA = StructType([*AIR_RECORD_SCHEMA.fields, StructField("parsed", BooleanType()), StructField("batch", LongType())])
# What each landed batch holds of each delivery day, and what of it a warehouse has merged.
LANDED_DAYS_SCHEMA = "delivery_day string, lines long, rows long, batch long"
MERGED_BATCHES_SCHEMA = "landed string, delivery_day string, batch long"


def air_line_stream(spark: SparkSession, root: str, prefix: str = "airq") -> DataFrame:
    """Lines of new files under ``<root>/<prefix>/<day>/``, parsed with the fixed schema.

    The file age limit is lifted so that late folders are never skipped."""
    text = spark.readStream.format("text").option("maxFileAge", "36500d").load(f"{root.rstrip('/')}/{prefix}/*/")
    return parse_air_lines(text, prefix)


def ingest_new_air_files(
    spark: SparkSession,
    root: str,
    checkpoint: str,
    wh: Warehouse,
    prefix: str = "airq",
    history_start: str = AIR_HISTORY_START,
    run_day: str | dt.date | None = None,
) -> None:
    """Process every file not processed before, then stop.

    New files first go to a landing table beside the checkpoint. Then each
    delivery day before ``run_day`` (today in UTC by default), whose folder is
    complete by then, is gated and merged as a whole, exactly as
    :func:`stratus.plans.air_loads.load_air_quality` does, however many runs
    its files took to arrive. A line that can't be parsed fails its day. There
    is no event-time watermark: old reading dates are accepted, subject only to
    the history start. A day is merged again only if more of its files land, so
    repaired days stay repaired. Run it again after new files land (or after a crash)
    and it resumes where it stopped.
    """
    landed = f"{checkpoint.rstrip('/')}-landed"

    def land(batch: DataFrame, epoch_id: int) -> None:
        # A repeated micro-batch has the same number and replaces its own folder.
        batch.write.mode("overwrite").parquet(f"{landed}/batch={epoch_id}")
        stored = batch.sparkSession.read.schema(LANDED_SCHEMA).parquet(f"{landed}/batch={epoch_id}")
        days = stored.groupBy("delivery_day").agg(F.count("*").alias("lines"), F.count_if("parsed").alias("rows"))
        days.write.mode("overwrite").parquet(f"{landed}-days/batch={epoch_id}")

    with few_listing_tasks(spark):
        query = (
            air_line_stream(spark, root, prefix)
            .writeStream.foreachBatch(land)
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()
    merge_complete_days(wh, landed, as_date(run_day) if run_day else dt.datetime.now(dt.timezone.utc).date(), history_start)


def merge_complete_days(wh: Warehouse, landed: str, run_day: dt.date, history_start: str = AIR_HISTORY_START) -> None:
    """Load the landed days before ``run_day`` of which a batch has not been merged yet.

    The small table of landed days tells which batches to read; the others are not opened."""
    if not wh.exists(f"{landed}-days"):
        return
    parts = wh.spark.read.schema(LANDED_DAYS_SCHEMA).parquet(f"{landed}-days").where(F.col("delivery_day") < F.lit(run_day.isoformat()))
    merged = wh.read("merged_air_batches", MERGED_BATCHES_SCHEMA).where(F.col("landed") == landed)
    fresh = parts.join(merged, ["delivery_day", "batch"], "left_anti").select("delivery_day").distinct()
    days = parts.join(fresh, "delivery_day", "left_semi").groupBy("delivery_day")
    # One row for each delivery day to merge.
    days = days.agg(F.sum("lines").alias("lines"), F.sum("rows").alias("rows"), F.collect_set("batch").alias("batches")).collect()
    if not days:
        return
    pending = wh.spark.createDataFrame(days, "delivery_day string, lines long, rows long, batches array<long>")
    unparsed = pending.where("lines <> rows").select("delivery_day", F.lit("line_count").alias("rule"), F.expr("lines - rows").alias("n"))
    lines = wh.spark.read.schema(LANDED_SCHEMA).parquet(landed).where(F.col("batch").isin(sorted({b for d in days for b in d["batches"]})))
    records = lines.where("parsed").join(F.broadcast(pending.select("delivery_day")), "delivery_day", "left_semi")
    load_air_quality(wh, records.select(*AIR_RECORD_SCHEMA.fieldNames()), history_start, unparsed)
    wh.append("merged_air_batches", pending.select(F.lit(landed).alias("landed"), "delivery_day", F.explode("batches").alias("batch")))
