"""Draw documents that resemble a target: importance resampling over hashed word runs.

A document's features are its runs of one to three words, each hashed by CRC-32 to a bucket.
Buckets that are more frequent in the target than in the corpus weigh in a document's favour,
and documents are drawn without replacement in proportion to their weight.

Words are looked up with an Aho-Corasick automaton over the distinct words of a stretch of
text, each between delimiters, so that a word never matches inside another. A match yields the
word's checksum and length. Checksums of neighbouring words combine into those of their runs,
so no run is ever put together as text."""

from __future__ import annotations

import math
import re
import zlib
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StructField, StructType

from stratus.llm.storage import stored
from stratus.llm.words import ALPHANUMERIC, chunks

#: Words of a run at most.
RUN = 3
#: Bytes of text that one automaton covers, unless a single text is longer.
STRETCH = 1 << 20
#: Longer words enter the automaton under a short stand-in.
LONG_WORD = 64
_DELIMITER, _END = b"\0", b"\n"  # neither is part of a word; _END stands after each text
_SYMBOLS = ALPHANUMERIC.tobytes()


def _zero_bytes(most: int) -> np.ndarray:
    """[n, i, b]: what a checksum whose i-th byte is b, and the rest 0, becomes by n more zero bytes."""
    step = np.array([zlib.crc32(bytes([b])) ^ zlib.crc32(b"\0") for b in range(256)], np.uint32)
    state = np.arange(256, dtype=np.uint32) << np.arange(0, 32, 8, dtype=np.uint32)[:, None]
    rows = [state]
    for _ in range(most):
        state = (state >> np.uint32(8)) ^ step[state & np.uint32(255)]
        rows.append(state)
    return np.stack(rows)


_SHIFTED = _zero_bytes(LONG_WORD + 1)


def joined_crc(before: np.ndarray, after: np.ndarray, length: np.ndarray) -> np.ndarray:
    """CRC-32 of joined strings, by the checksums of both parts and the length of the second."""
    crc, left = before.copy(), length.copy()
    rows = np.arange(len(crc))
    while len(rows):
        c, n = crc[rows], np.minimum(left[rows], len(_SHIFTED) - 1)
        crc[rows] = _SHIFTED[n, 0, c & 255] ^ _SHIFTED[n, 1, c >> 8 & 255] ^ _SHIFTED[n, 2, c >> 16 & 255] ^ _SHIFTED[n, 3, c >> 24]
        left[rows] -= n
        rows = rows[left[rows] > 0]
    return crc ^ after


def payloads(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(crc, spaced, length, first): for all words of some texts in order, the checksums of the
    word and of a space and the word, and the length of the latter; and for each text the number
    of words before it (one entry more than texts)."""
    data = b"".join(_DELIMITER + t.translate(_SYMBOLS) + _DELIMITER + _END for t in texts) + _DELIMITER
    words = list(set(data.split(_DELIMITER)) - {b"", _END})
    names = words
    if max(map(len, words), default=0) > LONG_WORD:
        names = [w if len(w) <= LONG_WORD else b"\x01%d" % i for i, w in enumerate(words)]
        stand_in = dict(zip(words, names))
        data = re.sub(rb"[^\0]{%d,}" % (LONG_WORD + 1), lambda m: stand_in[m[0]], data)
    automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
    for i, name in enumerate([*names, _END]):
        automaton.add_word((_DELIMITER + name + _DELIMITER).decode("latin-1"), i)
    automaton.make_automaton()
    found = np.fromiter((i for _, i in automaton.iter(data.decode("latin-1"))), np.int64)
    ends = np.flatnonzero(found == len(words))
    found = found[found < len(words)]
    crc = np.array([zlib.crc32(w) for w in words], np.uint32)[found]
    spaced = np.array([zlib.crc32(b" " + w) for w in words], np.uint32)[found]
    return crc, spaced, np.array([len(w) + 1 for w in words], np.int64)[found], np.r_[0, ends - np.arange(len(ends))]


def run_buckets(texts: list[bytes], buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(bucket, first, words): the bucket of every run of each text, the number of runs before
    it (one entry more than texts), and the number of its words."""
    crc, spaced, length, starts = payloads(texts)
    words = np.diff(starts)
    row = np.repeat(np.arange(len(texts)), words)
    counts = np.maximum(words - np.arange(RUN)[:, None], 0)
    first = np.r_[0, np.cumsum(counts.sum(axis=0))]
    bucket, free, run = np.empty(first[-1], np.int32), first[:-1].copy(), crc
    for width in range(1, RUN + 1):
        if width > 1:
            run = joined_crc(run[:-1], spaced[width - 1 :], length[width - 1 :])
        inside = row[: len(run)] == row[width - 1 :]
        rows = row[: len(run)][inside]
        own = np.cumsum(counts[width - 1]) - counts[width - 1]
        bucket[free[rows] + np.arange(len(rows)) - own[rows]] = run[inside] % np.uint32(buckets)
        free += counts[width - 1]
    return bucket, first, words


def run_features(docs: DataFrame, buckets: int) -> DataFrame:
    """One row per row of `docs` (doc_id, text): doc_id, n_words and features, the bucket of
    each run of its words. A null text counts as empty."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch, "text", STRETCH):
                texts = [t or b"" for t in part.column("text").cast(pa.large_binary()).to_pylist()]
                bucket, first, words = run_buckets(texts, buckets)
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(words), pa.ListArray.from_arrays(first.astype(np.int32), bucket)], ["doc_id", "n_words", "features"])

    schema = StructType([docs.schema["doc_id"], StructField("n_words", LongType()), StructField("features", ArrayType(IntegerType()))])
    return docs.select("doc_id", "text").mapInArrow(find, schema)


def bucket_counts(features: DataFrame, buckets: int) -> np.ndarray:
    """How many features of all rows fall into each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            total += np.bincount(batch.column("features").flatten(), minlength=buckets)
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], ["bucket", "n"])

    result = np.zeros(buckets, np.int64)
    rows = features.select("features").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    for bucket, n in rows.collect():  # one row for each bucket
        result[bucket] = n
    return result


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """What a feature of each bucket adds to a document's weight, in thousandths: the logarithm
    of its share in the target over its share in the corpus, each count raised by one."""
    s, t = int(corpus.sum()) + len(corpus), int(target.sum()) + len(target)
    return np.array([math.floor(1000 * math.log((float(b + 1) * s) / (float(a + 1) * t))) for a, b in zip(corpus.tolist(), target.tolist())], np.int64)


def weight(features: Column, gain: np.ndarray) -> Column:
    """The sum of the gains of all features of a document."""

    @F.arrow_udf("long")
    def total(lists: pa.Array) -> pa.Array:
        sums = np.r_[0, np.cumsum(gain[lists.flatten().to_numpy()])]
        return pa.array(np.diff(sums[np.r_[0, np.cumsum(pa.compute.list_value_length(lists).to_numpy())]]))

    return total(features)


def draw(docs: DataFrame, target: DataFrame, percent: int = 5, min_words: int = 20, buckets: int = 10_000, seed: int = 42) -> DataFrame:
    """Importance resampling of `docs` (doc_id, text) towards `target` (text).

    One row per row of `docs`: doc_id, n_words, n_features, weight, score and rank. The score is
    the weight and a Gumbel-distributed part that depends on `seed` and doc_id alone, both in
    thousandths. `percent` per cent (rounded down) of the documents with at least `min_words`
    words are drawn; `rank` numbers them from the highest score, from 1, ties by doc_id, and is
    null for all others. A null text has no words; a row without doc_id has no score and isn't
    drawn. Rows that repeat a doc_id are drawn independently."""
    target = run_features(target.select(F.lit(0).alias("doc_id"), "text"), buckets)
    # Both the counts and the weights need the features, which cost more to find than to store.
    features = stored(run_features(docs, buckets), "features")
    gain = gains(bucket_counts(features, buckets), bucket_counts(target, buckets))
    h = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256), 1, 8), 16, 10).cast("long")
    noise = F.floor(F.lit(-1000) * F.log(-F.log((h + F.lit(0.5)) / F.lit(4294967296.0))))
    scored = features.select("doc_id", "n_words", F.size("features").cast("long").alias("n_features"), weight(F.col("features"), gain).alias("weight"))
    scored = stored(scored.withColumn("score", F.col("weight") + noise), "scores")
    # Rows are ordered over all partitions; each one's place is its place in its partition after
    # all rows of earlier ones.
    enters = (F.col("n_words") >= min_words) & F.col("score").isNotNull()
    order = [enters.desc(), F.desc("score"), F.asc("doc_id")]
    ordered = stored(scored.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_at", F.monotonically_increasing_id()), "ranking")
    part, place = F.shiftright("_at", 33), F.col("_at").bitwiseAND((1 << 33) - 1)
    sizes = sorted(ordered.groupBy(part.alias("part")).agg(F.count("*"), F.count_if(enters)).collect())  # one row for each partition
    starts = np.cumsum([0, *(n for _, n, _ in sizes)]).tolist()
    before = docs.sparkSession.createDataFrame([(p, start) for (p, _, _), start in zip(sizes, starts)], "_part long, _before long")
    drawn = sum(n for _, _, n in sizes) * percent // 100
    rank = F.col("_before") + place + 1
    ranked = ordered.withColumn("_part", part).join(F.broadcast(before), "_part")
    return ranked.select("doc_id", "n_words", "n_features", "weight", "score", F.when(rank <= drawn, rank).alias("rank"))
