"""Spread documents over shards of equal bytes, tokens and rows, copies kept together.

Groups of equal texts are gathered into parcels whose number does not grow with the corpus.
From the largest parcel to the smallest, each goes to the shard whose remaining capacity
(bytes, tokens, rows) has the largest dot product with it. Parcels come in sizes that halve
from level to level, so the last ones are small enough to even out what is left. A large
group is a parcel of its own, and is cut only if it would fill much of a shard."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stratus.llm.storage import stored

#: Levels of parcels, parcels of each level, and the share of all bytes, tokens or rows
#: (1 / LARGE) from which a group is a parcel of its own. A group over 1 / CUT of a shard's
#: bytes, tokens or rows is cut.
LEVELS, PARCELS, LARGE, CUT = 10, 512, 4096, 16


def place(parcels: np.ndarray, shards: int, weights: tuple[float, ...]) -> np.ndarray:
    """The shard of each parcel (a row of bytes, tokens and rows)."""
    share = parcels / np.maximum(parcels.sum(axis=0), 1) * shards * np.array(weights)
    left = np.tile(np.array(weights, float), (shards, 1))
    chosen = np.zeros(len(parcels), np.int64)
    for i in np.argsort(-share.max(axis=1), kind="stable"):
        chosen[i] = int((left @ share[i]).argmax())
        left[chosen[i]] -= share[i]
    return chosen


def shard(docs: DataFrame, shards: int = 16, weights: tuple[float, float, float] = (1.0, 0.3, 0.3)) -> DataFrame:
    """One row per row of `docs` (doc_id, text): doc_id, text_hash, text_crc32, size (UTF-8
    bytes and one for the row's end), shard (0 to shards - 1) and slot (place in its shard,
    from 0 without gaps).

    Shards are near equal in size, and as far as that allows in tokens (counted as blanks and
    line ends plus one) and rows; `weights` says how much each counts. Equal texts share a
    shard unless together they are more than 1/CUT of one's bytes, tokens or rows. A null text is stored like an
    empty one. Rows that repeat a doc_id get slots of their own."""
    text = F.coalesce("text", F.lit(""))
    blanks = F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit("")))
    rows = stored(docs.select("doc_id", F.xxhash64(text).alias("text_hash"), F.crc32(text).alias("text_crc32"), (F.octet_length(text) + 1).cast("long").alias("size"), (blanks + 1).cast("long").alias("tokens"), F.monotonically_increasing_id().alias("_row")), "sizes")
    sums = [F.sum("size"), F.sum("tokens"), F.count("*")]
    share = F.greatest(*(part / F.lit(total or 1) for part, total in zip(sums, rows.agg(*sums).first())))
    large = rows.groupBy("text_hash").agg(share.alias("_share")).filter(F.col("_share") * LARGE > 1)
    large = large.select("text_hash", F.ceil(F.col("_share") * CUT * shards).alias("_cuts"))  # 3 * LARGE rows at most

    def level(spread: Column) -> Column:
        return F.least(F.lit(LEVELS - 1), F.length(F.regexp_extract(F.lpad(F.bin(F.pmod(spread, F.lit(1 << LEVELS))), LEVELS, "0"), "^0*", 0)))

    cut = F.pmod(F.xxhash64("_row"), F.col("_cuts"))
    # The first cut of a group comes in sizes that halve, to even out the others.
    own = F.concat_ws("-", "text_hash", cut, F.when((F.col("_cuts") > 1) & (cut == 0), level(F.xxhash64("_row", F.lit(1)))))
    common = F.concat_ws("-", F.lit("level"), level(F.xxhash64("text_hash", F.lit(1))), F.pmod(F.xxhash64("text_hash", F.lit(2)), F.lit(PARCELS)))
    rows = rows.join(F.broadcast(large), "text_hash", "left").withColumn("parcel", F.when(F.col("_cuts").isNotNull(), own).otherwise(common))
    sums = rows.groupBy("parcel").agg(*sums).orderBy("parcel").collect()  # LEVELS * (PARCELS + 3 * CUT * shards) + 3 * (LARGE + CUT * shards) rows at most
    sizes = np.array([r[1:] for r in sums], float).reshape(-1, 3)
    chosen = place(sizes, shards, weights)
    before = np.zeros(shards, np.int64)
    placed = []
    for r, s in zip(sums, chosen.tolist()):
        placed.append((r[0], s, int(before[s])))
        before[s] += r[3]
    placed = docs.sparkSession.createDataFrame(placed, "parcel string, shard int, _before long")
    order = Window.partitionBy("parcel").orderBy("doc_id", "text_hash")
    slot = (F.col("_before") + F.row_number().over(order) - 1).alias("slot")
    return rows.join(F.broadcast(placed), "parcel").select("doc_id", "text_hash", "text_crc32", "size", "shard", slot)
