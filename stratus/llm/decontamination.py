"""Find documents that hold passages of benchmark items, by greedy string tiling.

Runs of five words that a document shares with an item are seeds. Per document and item, the
longest common passage is marked again and again, each word at most once on either side, so
an item is found even if its sentences come in another order. A document is contaminated if
the marked passages cover enough of an item. Passages of one length are found by their running
hashes, so a text that repeats a word many times takes no more room than any other.

A bit map of fixed size, made from all items, tells each task which runs of a document may be
seeds; only those are joined with the items."""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratus.llm.storage import stored
from stratus.llm.words import ALPHANUMERIC, chunks, shingle_hashes, text_bytes, window_hashes, word_hashes, word_spans

#: Bits of the map of possible seeds (4 MB).
MAP_BITS = 1 << 25


def _seeds(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(hash, row, position) of each run of `width` words, and the word count of each row.
    Rows with fewer words have no run."""
    data, offsets = text_bytes(texts)
    start, end, first = word_spans(data, offsets, ALPHANUMERIC)
    hashes, rows = shingle_hashes(word_hashes(data, start, end, ALPHANUMERIC), first, width)
    words = np.diff(first)
    whole = words[rows] >= width
    hashes, rows = hashes[whole], rows[whole]
    return hashes, rows, np.arange(len(rows)) - np.searchsorted(rows, np.arange(len(words)))[rows], words


def _item_seeds(width: int):
    def seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch, "text"):
                hashes, rows, at, words = _seeds(part.column("text"), width)
                take = pa.array(rows)
                yield pa.RecordBatch.from_arrays([pa.array(hashes.view(np.int64)), part.column("item").take(take), part.column("item_id").take(take), pa.array(at), pa.array(words[rows])], ["seed", "item", "item_id", "at", "item_words"])

    return seeds


def _document_seeds(width: int, bits):
    def seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = bits.value
        for batch in batches:
            for part in chunks(batch, "text", 1 << 20):
                hashes, rows, at, _ = _seeds(part.column("text"), width)
                bit = hashes & np.uint64(MAP_BITS - 1)
                hit = (known[(bit >> np.uint64(6)).astype(np.int64)] >> (bit & np.uint64(63)) & np.uint64(1)).astype(bool)
                take = pa.array(rows[hit])
                yield pa.RecordBatch.from_arrays([part.column("doc_id").take(take), part.column("text_hash").take(take), pa.array(hashes[hit].view(np.int64)), pa.array(at[hit])], ["doc_id", "text_hash", "seed", "at"])

    return seeds


class _Side:
    """Seeds of a document or an item in the order of their positions; those that reach into a
    marked passage aren't free."""

    def __init__(self, at: np.ndarray, seed: np.ndarray, width: int):
        order = np.argsort(at)
        self.at, self.seed, self.width = at[order], seed[order].view(np.uint64), width
        self.free = np.ones(len(at), bool)
        self.gap = np.r_[np.diff(self.at) != 1, True]

    def free_runs(self) -> np.ndarray:
        """For each seed, how many free seeds follow one another from there."""
        stops = np.flatnonzero(~self.free | self.gap)
        place = np.arange(len(self.at))
        stop = stops[np.searchsorted(stops, place)]
        return stop - place + self.free[stop]

    def passages(self, runs: np.ndarray, seeds: int) -> tuple[np.ndarray, np.ndarray]:
        """(first seed, hash) of each free passage of that many seeds."""
        begin = np.flatnonzero(runs >= seeds)
        return begin, window_hashes(self.seed, seeds)[begin]

    def mark(self, at: int, words: int) -> None:
        self.free[np.searchsorted(self.at, at - self.width + 1) : np.searchsorted(self.at, at + words)] = False


def tiles(doc_at: np.ndarray, doc_seed: np.ndarray, item_at: np.ndarray, item_seed: np.ndarray, width: int) -> list[tuple[int, int, int]]:
    """(document position, item position, words) of the tiles that greedy tiling marks, longest
    first, ties by position. Arguments are the positions and hashes of the runs of `width`
    words that a document and an item share."""
    doc, item, found = _Side(doc_at, doc_seed, width), _Side(item_at, item_seed, width), []
    longest = len(item_at)
    while longest:
        doc_runs, item_runs = doc.free_runs(), item.free_runs()

        def common(seeds: int) -> tuple[np.ndarray, ...] | None:
            (places, hashes), (targets, wanted) = doc.passages(doc_runs, seeds), item.passages(item_runs, seeds)
            same = np.isin(hashes, wanted)
            return (places[same], hashes[same], targets, wanted) if same.any() else None

        # If a common passage exists, so do all shorter ones: search the greatest length.
        low, high = 0, min(longest, int(doc_runs.max(initial=0)), int(item_runs.max(initial=0)))
        best, tried = None, high
        while low < high:
            shared = common(tried)
            if shared:
                low, best = tried, shared
            else:
                high = tried - 1
            tried = (low + high + 1) // 2
        if best is None:
            break
        words, starts = low + width - 1, {}
        for target, passage in zip(best[2].tolist(), best[3].tolist()):
            starts.setdefault(passage, deque()).append(target)
        end = -1
        for place, passage in zip(best[0].tolist(), best[1].tolist()):
            at, targets = int(doc.at[place]), starts[passage]
            if at < end:
                continue
            while targets and not (item.free[targets[0]] and item.free[targets[0] + low - 1]):
                targets.popleft()
            if targets:
                begin, end = int(item.at[targets.popleft()]), at + words
                found.append((at, begin, words))
                doc.mark(at, words)
                item.mark(begin, words)
        longest = low - 1
    return found


def _matched_words(doc: pa.StructArray, item: pa.StructArray, width: int, needed: float) -> int:
    """Words of an item that tiles cover, or 0 if all common runs together cover too few."""
    doc_at, doc_seed, item_at, item_seed = (np.asarray(side.field(name)) for side in (doc, item) for name in ("at", "seed"))
    shared = np.isin(item_seed, doc_seed)
    item_at, item_seed = item_at[shared], item_seed[shared]
    covered = np.minimum(np.diff(np.sort(item_at)), width).sum() + width
    if covered < needed:
        return 0
    return sum(n for _, _, n in tiles(doc_at, doc_seed, item_at, item_seed, width))


def _tiler(width: int, coverage: float):
    def tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sides = zip(batch.column("doc_seeds"), batch.column("item_seeds"), batch.column("item_words").to_pylist())
            matched = [_matched_words(doc.values, item.values, width, coverage * words) for doc, item, words in sides]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("doc_id", "text_hash", "item_id", "item_words")), pa.array(matched, pa.int64())], ["doc_id", "text_hash", "item_id", "item_words", "matched_words"])

    return tile


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame, width: int = 5, coverage: float = 0.5) -> DataFrame:
    """One row for each document of `docs` (doc_id, text) and item of `benchmark` (item_id,
    text) such that common passages of at least `width` words cover at least `coverage` of the
    item's words: doc_id, text_hash (xxhash64 of the text), item_id, item_words,
    matched_words and coverage.

    Words are runs of letters and digits, A-Z lower-cased. Null or shorter texts, on either
    side, match nothing. Items with equal texts count once, under their smallest item_id, and
    equal rows of `docs` give one row."""
    spark = docs.sparkSession
    items = benchmark.filter("text is not null").groupBy("text").agg(F.min("item_id").alias("item_id")).withColumn("item", F.xxhash64("text"))
    items = stored(items.mapInArrow(_item_seeds(width), "seed long, item long, item_id long, at long, item_words long"), "items")
    bit = F.col("seed").bitwiseAND(F.lit(MAP_BITS - 1))
    words = items.select((bit / 64).cast("long").alias("word"), F.expr(f"shiftleft(1L, cast((seed & {MAP_BITS - 1}) % 64 as int))").alias("bit")).groupBy("word").agg(F.bit_or("bit").alias("bits"))
    known = np.zeros(MAP_BITS // 64, np.int64)
    for word, bits in words.collect():  # MAP_BITS / 64 rows at most
        known[word] = bits
    known = spark.sparkContext.broadcast(known.view(np.uint64))
    hashed = docs.select("doc_id", "text", F.xxhash64(F.coalesce("text", F.lit(""))).alias("text_hash"))
    found = hashed.mapInArrow(_document_seeds(width, known), "doc_id long, text_hash long, seed long, at long")
    seeds = F.collect_set(F.struct("at", "seed"))
    shared = found.join(items.select("seed", "item").distinct(), "seed").groupBy("doc_id", "text_hash", "item").agg(seeds.alias("doc_seeds"))
    pairs = shared.join(items.groupBy("item", "item_id", "item_words").agg(seeds.alias("item_seeds")), "item")
    tiled = pairs.mapInArrow(_tiler(width, coverage), "doc_id long, text_hash long, item_id long, item_words long, matched_words long")
    return tiled.withColumn("coverage", F.col("matched_words") / F.col("item_words")).filter(F.col("coverage") >= coverage)
