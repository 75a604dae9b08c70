"""Spread rows of poorly splittable inputs over the cluster, and list many files at once."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def spread(df: DataFrame) -> DataFrame:
    """Deal out the rows of ``df`` evenly when its scan yields fewer partitions than the
    cluster can run at once, and leave it alone otherwise.

    A gzip file, or a Parquet file written as one row group, is read by a single
    task however large it is; everything up to the first shuffle (parsing,
    lookups, map-side aggregation) would then run on one core. Large inputs made
    of many splittable files already yield enough partitions and are untouched,
    so no extra shuffle is added where it is not needed. Rows are dealt out by their
    number, which unlike a plain ``repartition(n)`` needs no sort in the few tasks
    that read them.
    """
    target = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < target:
        return df.withColumn("_row", F.monotonically_increasing_id()).repartition(target, "_row").drop("_row")
    return df


@contextmanager
def few_listing_tasks(spark: SparkSession) -> Iterator[None]:
    """Have Spark list files with a few tasks for each core. By default each folder or file gets
    a task of its own, which takes much longer to start than to run."""
    key = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    usual = spark.conf.get(key)
    spark.conf.set(key, 4 * spark.sparkContext.defaultParallelism)
    try:
        yield
    finally:
        spark.conf.set(key, usual)
