"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratus.plans.warehouse import fresh_dir


def stored(df: DataFrame, label: str) -> DataFrame:
    """The rows of `df`, written once to a new folder under `spark.checkpoint.dir` and read
    from there: later steps neither compute them again nor depend on an executor's disk."""
    path = fresh_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


#: Rows of keys that may be sent to every executor.
BROADCAST_KEYS = 200_000


def key_side(keys: DataFrame, label: str) -> DataFrame:
    """A table of narrow keys to join whole texts with: stored, counted, and then broadcast up
    to BROADCAST_KEYS rows. A larger one is hashed partition by partition, since sorting the
    texts would cost more."""
    keys = stored(keys, label)
    return F.broadcast(keys) if keys.count() <= BROADCAST_KEYS else keys.hint("shuffle_hash")
