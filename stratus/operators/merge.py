"""Keyed merges without a database: deterministic first-row-per-key, anti-join
probes for new keys, and upserts.

Every winner is chosen by a total order, so results do not depend on how the
data is partitioned or how often a job is retried.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def pick_first(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]) -> DataFrame:
    """One row per key: the row that sorts first by ``order`` (ascending, NULLs last).

    ``order`` holds expressions or, which shuffles less, names of columns. Ties
    on it are broken by the remaining columns, so the winner is fully deterministic. Implemented as one ``min`` over a struct, which Spark
    pre-aggregates on the map side: a hot key with millions of repeats is
    collapsed before the shuffle, never gathered into one task.
    """
    keys = list(keys)
    # A column that is named in the order is carried once, as part of it.
    place = {o: f"_ord{i}" for i, o in enumerate(order) if isinstance(o, str)}
    payload = [c for c in df.columns if c not in keys and c not in place]
    parts: list[Column] = []
    for i, o in enumerate(order):
        value = F.col(o) if isinstance(o, str) else o
        parts += [value.isNull().alias(f"_null{i}"), value.alias(f"_ord{i}")]
    winner = F.min(F.struct(*parts, *[F.col(c) for c in payload])).alias("_first")
    out = [F.col(c) if c in keys else F.col(f"_first.{place.get(c, c)}").alias(c) for c in df.columns]
    return df.groupBy(*keys).agg(winner).select(*out)


def new_rows(batch: DataFrame, target: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Batch rows whose key is not stored in ``target`` yet; values are not compared.

    The stored keys are never broadcast: sorted keys take so little room in files that
    millions of them look small enough for it, and then fill the driver's memory."""
    keys = list(keys)
    return batch.join(target.select(*keys).hint("merge"), keys, "left_anti").select(*batch.columns)


def fail_on_repeated_keys(df: DataFrame, keys: Sequence[str], what: str) -> DataFrame:
    """One row per key, failing the query if any key occurs more than once.

    An aggregate rather than a window: the count is pre-aggregated on the map
    side, so even a key repeated millions of times costs one row per task.
    """
    keys = list(keys)
    payload = [c for c in df.columns if c not in keys]
    grouped = df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_n"), F.first(F.struct(*[F.col(c) for c in payload])).alias("_row")
    )
    flag = F.when(F.col("_n") > 1, F.raise_error(F.lit(f"repeated key in {what}"))).otherwise(F.lit(True))
    out = [F.col(c) if c in keys else F.col(f"_row.{c}").alias(c) for c in df.columns]
    return grouped.where(flag).select(*out)


def broadcast_bounded(df: DataFrame, max_rows: int = 2_000_000) -> DataFrame:
    """Broadcast a dimension after checking that it holds at most ``max_rows`` rows.

    Joining facts to a broadcast dimension needs no shuffle of the facts, so a
    station holding a third of all facts cannot pile up in one task. Beyond
    the bound the join is left to Spark (sort-merge with adaptive skew
    splitting).
    """
    return F.broadcast(df) if df.count() <= max_rows else df


def upsert(target: DataFrame, batch: DataFrame, keys: Sequence[str], update_cols: Sequence[str]) -> DataFrame:
    """Merge ``batch`` into ``target``: new keys are inserted; a matched key takes the
    batch's ``update_cols`` even when they are NULL or a narrower range; keys only
    in ``target`` keep their row. A key repeated within the batch fails the merge.
    """
    keys = list(keys)
    checked = fail_on_repeated_keys(batch, keys, "upsert batch").withColumn("_in_batch", F.lit(True))
    b = checked.alias("b")
    t = target.alias("t")
    joined = t.join(b, keys, "full_outer")
    in_batch = F.col("b._in_batch").isNotNull()
    out = []
    for c in target.columns:
        if c in keys:
            out.append(F.col(c))
        elif c in update_cols:
            out.append(F.when(in_batch, F.col(f"b.{c}")).otherwise(F.col(f"t.{c}")).alias(c))
        else:
            out.append(F.coalesce(F.col(f"t.{c}"), F.col(f"b.{c}")).alias(c))
    return joined.select(*out)
