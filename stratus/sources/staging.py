"""Staging tables: raw batches written as Parquet, replaced or appended."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def stage_raw_batch(batch: DataFrame, path: str, truncate: bool) -> None:
    """Write a raw batch to the staging table at ``path``: ``truncate`` replaces its
    contents, otherwise the batch is appended."""
    batch.write.mode("overwrite" if truncate else "append").parquet(path)


def read_staging(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)
