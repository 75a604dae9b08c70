"""Pack documents into fixed windows of tokens, next to documents on the same subject.

Whole windows of a long document stand alone. The rest of each document goes to the shard of
its subject: a tree of directions in the space of BM25 weights, learned from a sample, halves
the corpus until each shard is small enough for an inverted index of its own. There, the
document that opens a window is the query of a BM25 search, and its best unused neighbours fill
the window; the one that does not fit is cut and opens the next window. Inverse document
frequencies come from the whole corpus."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratus.llm.storage import stored
from stratus.llm.tokens import encoder
from stratus.llm.words import chunks, mix

#: Tokens and documents of one shard's index, on average.
SHARD_TOKENS, SHARD_DOCUMENTS = 1 << 20, 1 << 11
K1, B = 1.2, 0.75
#: Dimensions that BM25 weights are projected to, and sampled documents of each shard.
DIMENSIONS, SAMPLE = 128, 48
#: Range of the noise that tells equal documents apart, so that many of them can be halved too.
NOISE = 1e-3
PIECE = "doc_id long, start long, length long, doc_tokens long, ids binary, "


def _pieces(ids: np.ndarray, cuts: np.ndarray) -> pa.Array:
    """Runs of ids between cuts, as binary values of little-endian 32-bit integers."""
    data = np.ascontiguousarray(ids[cuts[0] : cuts[-1]], "<u4")
    offsets = ((cuts - cuts[0]) * 4).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(cuts) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(data)])


def _cutter(tokenizer: str, end_id: int, window: int):
    """Encodes documents and cuts each into whole windows and a rest."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slot = TaskContext.get().partitionId() << 33
        for batch in batches:
            for part in chunks(batch, "text"):
                ids, first = encoder(tokenizer).encode(part.column("text"))
                ids = np.insert(ids, first[1:], end_id)
                first = first + np.arange(len(first))
                total = np.diff(first)
                n = -(-total // window)
                doc = np.repeat(np.arange(len(total)), n)
                start = (np.arange(len(doc)) - np.repeat(np.cumsum(n) - n, n)) * window
                cuts = np.r_[first[doc] + start, first[-1]]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id").take(pa.array(doc)), pa.array(start), pa.array(np.diff(cuts)), pa.array(total[doc]), _pieces(ids, cuts), pa.array(slot + np.arange(len(doc)))],
                    ["doc_id", "start", "length", "doc_tokens", "ids", "slot"],
                )
                slot += len(doc)

    return cut


def _ids(pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The ids of binary pieces and the number before each of them."""
    values = [np.frombuffer(p, "<u4") for p in pieces.to_pylist()]
    return np.concatenate(values), np.cumsum([0, *map(len, values)])


def _terms(ids: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(document, term, frequency) of each distinct id of each document, by document."""
    keys = np.sort(np.repeat(np.arange(len(first) - 1), np.diff(first)) * size + ids)
    at = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
    return keys[at] // size, keys[at] % size, np.diff(np.r_[at, len(keys)])


def _document_frequencies(size: int):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(size, np.int64)
        for batch in batches:
            for part in chunks(batch, "ids"):
                found += np.bincount(_terms(*_ids(part.column("ids")), size)[1], minlength=size)
        term = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(term), pa.array(found[term])], ["term", "n"])

    return count


def _weights(idf: np.ndarray, term: np.ndarray, frequency: np.ndarray, length: np.ndarray, average: float) -> np.ndarray:
    """BM25 weights of terms in documents of the given lengths."""
    return (idf[term] * frequency * (K1 + 1) / (frequency + K1 * (1 - B + B * length / average))).astype(np.float32)


def subjects(ids: np.ndarray, first: np.ndarray, slot: np.ndarray, idf: np.ndarray, average: float) -> np.ndarray:
    """A point for each document: its BM25 weights, projected at random and scaled to length 1.
    `slot` is a number that tells equal documents apart."""
    axes = _axes(len(idf))
    noise = mix(slot.astype(np.uint64)[:, None] * np.uint64(DIMENSIONS) + np.arange(DIMENSIONS, dtype=np.uint64))
    points = ((noise / 2.0**64 - 0.5) * NOISE).astype(np.float32)
    doc, term, frequency = _terms(ids, first, len(idf))
    weight = _weights(idf, term, frequency, np.diff(first)[doc], average)
    bounds = np.searchsorted(doc, np.arange(len(first)))
    for i, (a, b) in enumerate(zip(bounds[:-1], bounds[1:])):
        point = weight[a:b] @ axes[term[a:b]]
        points[i] += point / max(float(np.linalg.norm(point)), 1e-6)
    return points


@lru_cache(1)
def _axes(size: int) -> np.ndarray:
    return np.random.default_rng(7).standard_normal((size, DIMENSIONS), np.float32) / np.float32(DIMENSIONS**0.5)


def subject_tree(points: np.ndarray, load: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """(directions, thresholds) of a complete binary tree, in level order. Each node cuts its
    points across the direction in which they differ most, into halves of equal load."""
    directions, thresholds = np.zeros((2**depth - 1, DIMENSIONS), np.float32), np.zeros(2**depth - 1, np.float32)
    members = [np.arange(len(points))]
    for node in range(2**depth - 1):
        own = members[node]
        if len(own) > 1:
            centred = points[own] - points[own].mean(axis=0)
            direction = centred[np.argmax((centred**2).sum(axis=1))]
            for _ in range(10):
                direction = (centred @ direction) @ centred
                direction /= max(float(np.linalg.norm(direction)), 1e-30)
            along = points[own] @ direction
            order = np.argsort(along, kind="stable")
            sums = np.cumsum(load[own][order])
            half = min(int(np.searchsorted(sums, sums[-1] / 2)), len(own) - 2)
            directions[node], thresholds[node] = direction, (along[order[half]] + along[order[half + 1]]) / 2
            right = along > thresholds[node]
            members += [own[~right], own[right]]
        else:
            members += [own, own[:0]]
        members[node] = own[:0]
    return directions, thresholds


def subject_shards(points: np.ndarray, directions: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
    """The leaf of the tree that each point falls into."""
    node = np.zeros(len(points), np.int64)
    for _ in range((len(thresholds) + 1).bit_length() - 1):
        node = 2 * node + 1 + (np.einsum("ij,ij->i", points, directions[node]) > thresholds[node])
    return node - len(thresholds)


def _points(idf: np.ndarray, average: float):
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch, "ids"):
                points = subjects(*_ids(part.column("ids")), np.asarray(part.column("slot")), idf, average)
                yield pa.RecordBatch.from_arrays([part.column("slot"), part.column("length"), pa.array([p.tobytes() for p in points], pa.binary())], ["slot", "length", "point"])

    return place


def _sharder(idf: np.ndarray, average: float, tree: tuple[np.ndarray, np.ndarray]):
    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch, "ids"):
                points = subjects(*_ids(part.column("ids")), np.asarray(part.column("slot")), idf, average)
                yield part.append_column("shard", pa.array(subject_shards(points, *tree)))

    return assign


def neighbour_order(ids: np.ndarray, first: np.ndarray, idf: np.ndarray, average: float, window: int) -> np.ndarray:
    """The order in which a shard's documents fill its windows."""
    length = np.diff(first)
    doc, term, frequency = _terms(ids, first, len(idf))
    useful = idf[term] > 0
    doc, term, frequency = doc[useful], term[useful], frequency[useful]
    weight = _weights(idf, term, frequency, length[doc], average)
    by_doc = np.searchsorted(doc, np.arange(len(length) + 1))
    posting = np.argsort(term, kind="stable")
    posting_doc, posting_weight = doc[posting], weight[posting]
    by_term = np.searchsorted(term[posting], np.arange(len(idf) + 1))
    unused, order, filled, next_unused = np.ones(len(length), bool), [], 0, 0
    while len(order) < len(length):
        if filled % window == 0 or not order:
            while not unused[next_unused]:
                next_unused += 1
            seed = next_unused
            unused[seed] = False
            order.append(seed)
            filled += length[seed]
        else:
            seed = order[-1]
        terms = term[by_doc[seed] : by_doc[seed + 1]]
        low, n = by_term[terms], by_term[terms + 1] - by_term[terms]
        at = np.repeat(low - (np.cumsum(n) - n), n) + np.arange(n.sum())
        score = np.bincount(posting_doc[at], posting_weight[at], len(length))
        score[~unused] = -1
        end = (filled // window + 1) * window
        while filled < end and len(order) < len(length):
            best = int(score.argmax())
            score[best], unused[best] = -1, False
            order.append(best)
            filled += length[best]
    return np.array(order)


def _packer(idf: np.ndarray, average: float, window: int):
    def pack(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("slot").combine_chunks()
        ids, first = _ids(shard.column("ids"))
        order = neighbour_order(ids, first, idf, average, window)
        length = np.diff(first)[order]
        ends = np.cumsum(length)
        # Windows, and at the end sequences of 2^k tokens, which need no padding.
        rest = int(ends[-1]) % window
        tail = [1 << k for k in reversed(range(rest.bit_length())) if rest >> k & 1]
        sequences = np.r_[np.arange(0, ends[-1] - rest + 1, window), ends[-1] - rest + np.cumsum(tail, dtype=np.int64)]
        cuts = np.unique(np.r_[0, ends, sequences])
        begin, doc, sequence = cuts[:-1], np.searchsorted(ends, cuts[:-1], "right"), np.searchsorted(sequences, cuts[:-1], "right") - 1
        inside = begin - (ends - length)[doc]
        packed = np.concatenate([ids[first[i] : first[i + 1]] for i in order])
        rows = pa.array(order[doc])
        return pa.table(
            {
                "doc_id": shard.column("doc_id").take(rows),
                "start": pa.array(np.asarray(shard.column("start"))[order[doc]] + inside),
                "length": pa.array(np.diff(cuts)),
                "doc_tokens": shard.column("doc_tokens").take(rows),
                "ids": _pieces(packed, cuts),
                "sequence_id": pa.array((1 << 62) + (shard.column("shard")[0].as_py() << 32) + sequence),
                "offset": pa.array(begin - sequences[sequence]),
            }
        )

    return pack


def pack(docs: DataFrame, tokenizer: str, window: int = 2048, end_id: int = 1) -> DataFrame:
    """One row per piece of a document of `docs` (doc_id, text): doc_id, start (ids of the
    document before the piece), length, doc_tokens, ids (little-endian 32-bit integers),
    sequence_id and offset (place in that sequence).

    Each document's ids are followed by `end_id`, so a null or empty text has that one id.
    Each id lies in exactly one piece. Sequences hold `window` tokens; the last ones of a
    shard hold a smaller power of two. `tokenizer` is a file that every worker can read."""
    size = encoder(tokenizer).vocabulary_size
    pieces = stored(docs.select("doc_id", "text").mapInArrow(_cutter(tokenizer, end_id, window), PIECE + "slot long"), "pieces")
    rests = pieces.filter(F.col("length") < window)
    n, tokens = rests.agg(F.count("*"), F.coalesce(F.sum("length"), F.lit(0))).first()
    found = rests.select("ids").mapInArrow(_document_frequencies(size), "term long, n long").groupBy("term").agg(F.sum("n").alias("n"))
    frequency = np.zeros(size)
    for term, count in found.collect():  # one row per token of the vocabulary at most
        frequency[term] = count
    # A term of more than half of all documents says nothing about a subject.
    idf = np.maximum(0, np.log((n - frequency + 0.5) / (frequency + 0.5))).astype(np.float32)
    average = tokens / max(n, 1)
    depth = (max(1, -(-tokens // SHARD_TOKENS), -(-n // SHARD_DOCUMENTS)) - 1).bit_length()
    sharded = rests.withColumn("shard", F.lit(0).cast("long"))
    if depth:
        drawn = F.pmod(F.xxhash64("slot"), F.lit(n)) < (SAMPLE << depth)
        sample = rests.filter(drawn).select("slot", "length", "ids").mapInArrow(_points(idf, average), "slot long, length long, point binary").toArrow().sort_by("slot")
        points = np.frombuffer(b"".join(sample.column("point").to_pylist()), np.float32).reshape(-1, DIMENSIONS)
        tree = subject_tree(points, np.asarray(sample.column("length")) / SHARD_TOKENS + 1 / SHARD_DOCUMENTS, depth)
        sharded = rests.mapInArrow(_sharder(idf, average, tree), PIECE + "slot long, shard long")
    packed = sharded.groupBy("shard").applyInArrow(_packer(idf, average, window), PIECE + "sequence_id long, offset long")
    whole = pieces.filter(F.col("length") == window).select("doc_id", "start", "length", "doc_tokens", "ids", F.col("slot").alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    return whole.unionByName(packed)
