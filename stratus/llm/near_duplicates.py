"""Near-duplicate documents by HyperMinHash sketches, confirmed on whole shingle sets.

1. Each text becomes a set of word shingles. Its 128 registers each hold the leading-zero
   count and ten mantissa bits of the smallest hash in their part of the hash range.
2. Texts with equal sets fold into one before anything is compared.
3. Bands of four registers bring similar sets together; sets whose registers agree often
   enough (corrected for registers that agree by chance) form candidate groups.
4. Within candidate groups, intersections of the whole sets decide which pairs are linked,
   and linked sets form components.

Large buckets and groups are cut into blocks that meet pairwise, so no task holds more than
two blocks, and only one edge per member leaves a task, never all pairs."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratus.llm.components import connected_components, local_components
from stratus.llm.storage import key_side, stored
from stratus.llm.words import SET_ROWS, chunks, mix, shingle_sets

REGISTERS = 128
BAND = 4
MANTISSA = 10
#: Standard errors of the estimate by which a candidate may fall short of the threshold.
SLACK = 5
#: Members and bytes of text in one block of a bucket or group.
BLOCK_ROWS, BLOCK_BYTES = 1024, 8 << 20

_RANGE_BITS = 56 - 7  # 128 registers take the top seven bits of a 56-bit hash
_BORROW = np.stack([np.random.default_rng(b).permutation(REGISTERS) for b in range(REGISTERS)], axis=1)


def _chance() -> float:
    """Share of registers of two disjoint, equally large sets that agree: both minima must
    have the same leading-zero count and then the same mantissa bits."""
    edges = np.exp(-64 * 2.0 ** -np.arange(0, 40))
    return float((np.diff(edges) ** 2).sum() / 2**MANTISSA)


CHANCE = _chance()


def registers(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """HyperMinHash registers (texts x REGISTERS) of sorted sets of 56-bit hashes. A register
    without a hash copies the first filled one in an order fixed for that register, so sets
    that are smaller than the sketch keep comparable registers. Empty sets give zeros."""
    n = len(first) - 1
    row = np.repeat(np.arange(n), np.diff(first))
    part = row * REGISTERS + (hashes >> np.uint64(_RANGE_BITS)).astype(np.int64)
    least = np.flatnonzero(np.r_[True, part[1:] != part[:-1]]) if len(part) else np.zeros(0, np.int64)
    # The low bits of a 49-bit remainder, as a float, carry exponent and mantissa exactly.
    value = (hashes[least] & np.uint64((1 << _RANGE_BITS) - 1)).astype(np.float64) + 1
    fraction, exponent = np.frexp(value)
    zeros = _RANGE_BITS + 1 - exponent
    mantissa = ((fraction - 0.5) * 2 ** (MANTISSA + 1)).astype(np.int64)
    out = np.zeros(n * REGISTERS, np.uint16)
    out[part[least]] = (zeros << MANTISSA | mantissa) + 1
    filled = out != 0
    empty = np.flatnonzero(~filled & np.repeat(np.diff(first) > 0, REGISTERS))
    for order in _BORROW:
        if not len(empty):
            break
        source = empty // REGISTERS * REGISTERS + order[empty % REGISTERS]
        found = filled[source]
        out[empty[found]] = out[source[found]]
        empty = empty[~found]
    return out.reshape(n, REGISTERS)


def _digests(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """A 128-bit digest of each set, as 16 bytes."""
    with np.errstate(over="ignore"):
        sums = [np.r_[np.uint64(0), np.cumsum(mix(hashes ^ np.uint64(salt)))] for salt in (0x5851F42D4C957F2D, 0x14057B7EF767814F)]
        return np.stack([s[first[1:]] - s[first[:-1]] for s in sums], axis=1)


def _fixed_binary(values: np.ndarray) -> pa.Array:
    """Rows of a 2-D array as binary values."""
    width = values.shape[1] * values.itemsize
    offsets = np.arange(len(values) + 1, dtype=np.int32) * width
    return pa.Array.from_buffers(pa.binary(), len(values), [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(values))])


def _sketcher(width: int):
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch, "text", 1 << 19, SET_ROWS):
                hashes, first = shingle_sets(part.column("text"), width)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), part.column("text_hash"), pa.array(np.diff(first)), _fixed_binary(_digests(hashes, first)), _fixed_binary(registers(hashes, first))],
                    ["doc_id", "text_hash", "n_shingles", "set_id", "sketch"],
                )

    return sketch


def in_blocks(members: DataFrame, key: str, blocks: Column) -> DataFrame:
    """`members` with a column `cell`: all members of a key if it has one block; otherwise
    one cell for each two of its blocks, so that any two members meet in some cell."""
    own = F.pmod(F.xxhash64("set_id"), F.col("_blocks"))
    other = F.explode(F.when(F.col("_blocks") > 1, F.sequence(F.lit(0).cast("long"), F.col("_blocks") - 1)).otherwise(F.array(F.lit(0).cast("long"))))
    return (
        members.withColumn("_blocks", blocks.cast("long"))
        .withColumn("_own", own)
        .withColumn("_other", other)
        .filter("_blocks = 1 or _own <> _other")
        .withColumn("cell", F.struct(key, F.least("_own", "_other").alias("low"), F.greatest("_own", "_other").alias("high")))
        .drop("_blocks", "_own", "_other")
    )


def _stars(ids: pa.Array, label: np.ndarray) -> pa.RecordBatch:
    """Edges from each member to the first member of its component."""
    node = np.flatnonzero(label != np.arange(len(label)))
    return pa.RecordBatch.from_arrays([ids.take(pa.array(node)), ids.take(pa.array(label[node]))], ["a", "b"])


def _similar_sketches(threshold: float):
    """Joins the members of each cell whose estimated similarity may reach the threshold."""
    least = threshold - SLACK * (threshold * (1 - threshold) / REGISTERS) ** 0.5

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            members = batch.column("members")
            offsets, flat = np.asarray(members.offsets) - members.offsets[0].as_py(), members.flatten()
            ids, sketch = flat.field("set_id"), flat.field("sketch")
            data = np.frombuffer(b"".join(sketch.to_pylist()), np.uint16).reshape(-1, REGISTERS)
            end = np.repeat(offsets[1:], np.diff(offsets))
            a, b, at = [], [], np.arange(len(data))
            for step in range(1, int(np.diff(offsets).max(initial=1))):
                at = at[at + step < end[at]]
                for some in np.array_split(at, len(at) // 65536 + 1):
                    same = (data[some] == data[some + step]).sum(axis=1) / REGISTERS
                    near = some[(same - CHANCE) / (1 - CHANCE) >= least]
                    a.append(near)
                    b.append(near + step)
            if a:
                yield _stars(ids, local_components(len(data), np.concatenate(a), np.concatenate(b)))

    return join


def linked_pairs(sets: list[np.ndarray], percent: int) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of sets whose intersection is at least `percent` % of their union."""
    size = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), size)
    values = np.concatenate(sets)
    order = np.argsort(values, kind="stable")
    values, owner = values[order], owner[order]
    new = np.r_[True, values[1:] != values[:-1]]
    column = np.cumsum(new) - 1
    shared = np.bincount(column)[column] > 1
    owner, column = owner[shared], column[shared]
    column = np.cumsum(np.r_[True, column[1:] != column[:-1]]) - 1 if len(column) else column
    common = np.zeros((len(sets), len(sets)), np.float32)
    block = max(256, (8 << 20) // len(sets))
    for low in range(0, int(column[-1]) + 1 if len(column) else 0, block):
        i, j = np.searchsorted(column, [low, low + block])
        present = np.zeros((len(sets), min(block, int(column[-1]) + 1 - low)), np.float32)
        present[owner[i:j], column[i:j] - low] = 1
        common += present @ present.T
    common = common.astype(np.int64)
    a, b = np.nonzero(np.triu(100 * common >= percent * (size[:, None] + size[None, :] - common), 1))
    return a, b


def _linked_texts(width: int, percent: int):
    """Joins the members of each cell that are linked, by their whole shingle sets."""

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for cell in range(len(batch)):
                members = batch.column("members").slice(cell, 1).flatten()
                texts, sets = members.field("text"), []
                for low in range(0, len(texts), SET_ROWS):
                    hashes, first = shingle_sets(texts.slice(low, SET_ROWS), width)
                    sets += np.split(hashes, first[1:-1])
                yield _stars(members.field("set_id"), local_components(len(sets), *linked_pairs(sets, percent)))

    return join


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """One row per row of `docs` (doc_id, text): doc_id, text_hash (xxhash64 of the text),
    n_shingles (distinct runs of `width` blank-separated words, A-Z lower-cased), component_id
    (the smallest doc_id that links lead to, itself included), component_hash (the smallest
    text_hash of that doc_id in the component) and kept (doc_id is component_id).

    Two texts are linked if 100 * intersection >= percent * union of their shingle sets. A
    text with fewer than `width` words is one shingle; a null, empty or blank text has none
    and is linked with nothing. Rows that repeat a doc_id are separate rows. A null doc_id
    never names a component unless all its doc_ids are null; it is then kept."""
    docs = docs.select("doc_id", "text")
    hashed = docs.withColumn("text_hash", F.xxhash64(F.coalesce("text", F.lit(""))))
    rows = stored(hashed.mapInArrow(_sketcher(width), "doc_id long, text_hash long, n_shingles long, set_id binary, sketch binary"), "sketches")
    filled = rows.filter("n_shingles > 0")
    sketches = stored(filled.select("set_id", "sketch").dropDuplicates(["set_id"]), "sets")

    band = F.explode(F.transform(F.sequence(F.lit(0), F.lit(REGISTERS // BAND - 1)), lambda i: F.xxhash64(i, F.substring("sketch", i * (2 * BAND) + 1, F.lit(2 * BAND)))))
    bands = sketches.select("set_id", band.alias("band"))
    shared = bands.groupBy("band").count().filter("count > 1")
    cells = in_blocks(bands.join(shared, "band"), "band", F.ceil(F.col("count") / BLOCK_ROWS)).select("cell", "set_id")
    meeting = cells.join(sketches, "set_id").groupBy("cell").agg(F.collect_list(F.struct("set_id", "sketch")).alias("members")).select("members")
    groups = connected_components(meeting.mapInArrow(_similar_sketches(percent / 100), "a binary, b binary"))

    # One text for each set of a group; the document table is read a second time for it.
    sources = filled.groupBy("set_id").agg(F.min(F.struct("doc_id", "text_hash")).alias("row")).join(groups.withColumnRenamed("node", "set_id"), "set_id")
    sources = sources.select(F.col("row.doc_id").alias("doc_id"), F.col("row.text_hash").alias("text_hash"), "set_id", "component")
    sources = key_side(sources, "sources")
    same_row = hashed["doc_id"].eqNullSafe(sources["doc_id"]) & (hashed["text_hash"] == sources["text_hash"])
    texts = hashed.join(sources, same_row).groupBy("component", "set_id").agg(F.first("text").alias("text"))
    texts = stored(texts, "candidates")
    sizes = texts.groupBy("component").agg(F.greatest(F.ceil(F.count("*") / BLOCK_ROWS), F.ceil(F.sum(F.octet_length("text")) / BLOCK_BYTES)).alias("blocks"))
    cells = in_blocks(texts.join(sizes, "component"), "component", F.col("blocks")).groupBy("cell").agg(F.collect_list(F.struct("set_id", "text")).alias("members")).select("members")
    linked = connected_components(cells.mapInArrow(_linked_texts(width, percent), "a binary, b binary"))

    row = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_hash")
    least = filled.groupBy("set_id").agg(F.min(row).alias("least")).join(linked.withColumnRenamed("node", "set_id"), "set_id", "left").withColumn("component", F.coalesce("component", "set_id"))
    components = least.groupBy("component").agg(F.min("least").alias("first"))
    ids = least.join(components, "component").select("set_id", F.col("first.doc_id").alias("component_id"), F.col("first.text_hash").alias("component_hash"))
    result = filled.join(ids, "set_id").unionByName(rows.filter("n_shingles = 0").withColumn("component_id", F.col("doc_id")).withColumn("component_hash", F.col("text_hash")))
    return result.select("doc_id", "text_hash", "n_shingles", "component_id", "component_hash", F.coalesce(F.col("doc_id") == F.col("component_id"), F.col("component_id").isNull()).alias("kept"))
