"""Align the tokens of two tokenizers over the same texts.

Both tokenizers cut a text's bytes into tokens. Where a token of each ends at the same byte,
the text falls apart into groups that hold the same bytes, and the two tokens that end there
are linked. Counted over a corpus, links show which token of one vocabulary stands for which
of the other.

A very long text is cut into ranges of bytes that several tasks align. A range may begin or
end inside a group, so what a task finds is a fragment: the tokens up to the first common end,
the closed groups after it, and the tokens after the last one. Fragments that follow each other
join to a fragment, and the order of joining doesn't matter, so a tree of small joins yields
the whole text."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratus.llm.storage import stored
from stratus.llm.tokens import PieceCache, PieceEncoder, byte_vocabulary
from stratus.llm.words import chunks, text_bytes

#: Texts of more bytes than this are aligned in ranges of about RANGE characters. A range's
#: border needs a place within REACH characters at which both tokenizers start anew.
LONG_TEXT, RANGE, REACH = 1 << 16, 1 << 14, 1 << 10
#: Fragments that one step joins.
FAN = 8
#: A space between two visible characters: both tokenizers start a token there.
CUT = re.compile(r" (?<=\S )(?=\S)")


class ByteTable:
    """The byte strings of a list, to be joined by index."""

    def __init__(self, strings: list[bytes]):
        self.length = np.fromiter(map(len, strings), np.int64, len(strings))
        self._start = np.cumsum(self.length) - self.length
        self._bytes = np.frombuffer(b"".join(strings), np.uint8)

    def join(self, index: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The strings in a row, and the number of bytes before each (one entry more)."""
        n = self.length[index]
        first = np.r_[0, np.cumsum(n)]
        return self._bytes[np.repeat(self._start[index] - first[:-1], n) + np.arange(first[-1])], first


class PieceModel(PieceCache):
    """The ids of a sentencepiece model for texts that begin with the space which it adds."""

    def __init__(self, path: str):
        import sentencepiece

        super().__init__()
        self._model = sentencepiece.SentencePieceProcessor(model_file=path)
        names = [self._model.id_to_piece(i) for i in range(self._model.vocab_size())]
        if any("▁" in name.lstrip("▁") for name in names):
            raise ValueError(f"{path} has pieces that reach over a space")
        self.tokens = [bytes([int(n[3:5], 16)]) if self._model.is_byte(i) else n.replace("▁", " ").encode() for i, n in enumerate(names)]

    def encode_pieces(self, pieces: list[bytes], alone: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        ids = self._model.encode([p[1:].decode("utf-8", "replace") for p in pieces], num_threads=1)
        n = np.fromiter(map(len, ids), np.int64, len(ids))
        return np.array([i for x in ids for i in x], np.uint32), np.cumsum(n) - n, n


@dataclass
class Fragment:
    """What is known of a stretch of text: the tokens of both tokenizers up to the first common
    end (`head`), the closed groups after it as text, the links of all common ends, and the
    tokens after the last one (`tail`). Without a common end, all tokens are in the tail."""

    head_a: np.ndarray
    head_b: np.ndarray
    groups: str
    links: np.ndarray
    tail_a: np.ndarray
    tail_b: np.ndarray
    n_a: int
    n_b: int

    def __add__(self, other: Fragment) -> Fragment:
        """The fragment of this stretch and the one that follows it."""
        closed = len(other.links) > 0
        a, b = (np.concatenate(x) for x in ((self.tail_a, other.head_a if closed else other.tail_a), (self.tail_b, other.head_b if closed else other.tail_b)))
        links, n_a, n_b = np.concatenate([self.links, other.links]), self.n_a + other.n_a, self.n_b + other.n_b
        if not closed:
            return Fragment(self.head_a, self.head_b, self.groups, links, a, b, n_a, n_b)
        if not len(self.links):
            return Fragment(a, b, other.groups, links, other.tail_a, other.tail_b, n_a, n_b)
        between = f"{','.join(map(str, a))}|{','.join(map(str, b))};"
        return Fragment(self.head_a, self.head_b, self.groups + between + other.groups, links, other.tail_a, other.tail_b, n_a, n_b)


FRAGMENT = "struct<head_a: array<int>, head_b: array<int>, groups: string, links: array<long>, tail_a: array<int>, tail_b: array<int>, n_a: long, n_b: long>"


class Alignment:
    """The vocabularies of a byte-level BPE file and a sentencepiece model."""

    def __init__(self, a: str, b: str):
        found = byte_vocabulary(a)
        if not found or not b.endswith(".model"):
            raise ValueError("needs a byte-level BPE file and a sentencepiece model")
        vocabulary, _ = found
        self.a, self.b = PieceEncoder(vocabulary, {}, a), PieceModel(b)
        self.a.kept = self.b.kept = 1 << 17
        tokens = [b""] * self.a.vocabulary_size
        for token, i in vocabulary.items():
            tokens[i] = token
        self._bytes = ByteTable(tokens), ByteTable(self.b.tokens)
        self._digits = ByteTable([b"%d," % i for i in range(max(len(tokens), len(self.b.tokens)))])

    def link(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return (a.astype(np.int64) << 32) + b

    def tokens(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """(a, first_a, b, first_b): the ids of both tokenizers for a space and each text, and
        the number of ids before each text. A text that is null or empty, or whose bytes the
        tokens of either don't give back, has none."""
        texts = pa.compute.if_else(pa.compute.equal(texts.fill_null(""), ""), "", pa.compute.binary_join_element_wise("", texts.fill_null(""), " "))
        data, offsets = text_bytes(texts)
        found = [[*coder.encode(texts)] for coder in (self.a, self.b)]

        def drop(rows: np.ndarray) -> None:
            nonlocal data, offsets
            data = data[np.repeat(~rows, np.diff(offsets))]
            offsets = np.r_[0, np.cumsum(np.where(rows, 0, np.diff(offsets)))]
            for side in found:
                n = np.diff(side[1])
                side[:] = side[0][np.repeat(~rows, n)], np.r_[0, np.cumsum(np.where(rows, 0, n))]

        sizes = [np.r_[0, np.cumsum(table.length[ids])][first] for table, (ids, first) in zip(self._bytes, found)]
        drop((np.diff(sizes[0]) != np.diff(offsets)) | (np.diff(sizes[1]) != np.diff(offsets)))
        other = np.flatnonzero(sum(table.join(ids)[0] != data for table, (ids, _) in zip(self._bytes, found)))
        if len(other):
            rows = np.zeros(len(texts), bool)
            rows[np.searchsorted(offsets, other, "right") - 1] = True
            drop(rows)
        return *found[0], *found[1]

    def common_ends(self, a: np.ndarray, b: np.ndarray, skip_a: int = 0, skip_b: int = 0) -> tuple[np.ndarray, np.ndarray]:
        """Which tokens of each side end together with one of the other. The sides begin
        `skip_a` and `skip_b` bytes after the same byte."""
        end_a, end_b = skip_a + np.cumsum(self._bytes[0].length[a]), skip_b + np.cumsum(self._bytes[1].length[b])
        return np.isin(end_a, end_b, assume_unique=True), np.isin(end_b, end_a, assume_unique=True)

    def spell(self, a: np.ndarray, last_a: np.ndarray, b: np.ndarray, last_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Closed groups as text, `a1,a2|b1;a3|b2,b3;`, and the number of characters before each
        token. The sides' `last` tokens end the groups."""
        place_a = np.arange(len(a)) + np.r_[0, np.flatnonzero(last_b) + 1][np.cumsum(last_a) - last_a]
        place_b = np.arange(len(b)) + (np.flatnonzero(last_a) + 1)[np.cumsum(last_b) - last_b]
        order, sign = np.empty(len(a) + len(b), np.int64), np.empty(len(a) + len(b), np.uint8)
        order[place_a], order[place_b] = a, b
        sign[place_a], sign[place_b] = np.where(last_a, ord("|"), ord(",")), np.where(last_b, ord(";"), ord(","))
        text, first = self._digits.join(order)
        text[first[1:] - 1] = sign
        return text, first

    def texts(self, part: pa.RecordBatch) -> pa.RecordBatch:
        """Whole texts: the columns of `aligned_tokens`."""
        a, first_a, b, first_b = self.tokens(part.column("text"))
        last_a, last_b = self.common_ends(a, b)
        text, first = self.spell(a, last_a, b, last_b)
        text, bounds = text.tobytes().decode("ascii"), first[first_a + first_b].tolist()
        groups = [text[i : max(i, j - 1)] for i, j in zip(bounds, bounds[1:])]
        ends = np.r_[0, np.cumsum(last_a)][first_a]
        links = pa.ListArray.from_arrays(ends.astype(np.int32), self.link(a[last_a], b[last_b]))
        return pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(np.diff(first_a)), pa.array(np.diff(first_b)), pa.array(groups, pa.string()), links], COLUMNS)

    def fragment(self, text: str, skip: int, keep: int) -> Fragment | None:
        """The tokens of a space and a text that end after byte `skip` and up to byte `keep`;
        None if the tokens don't give back the text."""
        sides, before = [], []
        found = self.tokens(pa.array([text]))
        for table, ids in zip(self._bytes, found[::2]):
            ends = np.cumsum(table.length[ids])
            inside = (ends > skip) & (ends <= keep)
            sides.append(ids[inside].astype(np.int64))
            before.append(int((ends - table.length[ids])[inside][:1].sum()))
        if not len(found[0]):
            return None
        a, b = sides
        last_a, last_b = self.common_ends(a, b, *before) if len(a) and len(b) else (np.zeros(len(a), bool), np.zeros(len(b), bool))
        none = np.zeros(0, np.int64)
        if not last_a.any():
            return Fragment(none, none, "", none, a, b, len(a), len(b))
        start_a, start_b = last_a.argmax() + 1, last_b.argmax() + 1
        end_a, end_b = len(a) - last_a[::-1].argmax(), len(b) - last_b[::-1].argmax()
        inner = a[start_a:end_a], last_a[start_a:end_a], b[start_b:end_b], last_b[start_b:end_b]
        groups = self.spell(*inner)[0].tobytes().decode("ascii") if len(inner[0]) else ""
        return Fragment(a[:start_a], b[:start_b], groups, self.link(a[last_a], b[last_b]), a[end_a:], b[end_b:], len(a), len(b))


@lru_cache(maxsize=1)
def alignment(a: str, b: str) -> Alignment:
    return Alignment(a, b)


COLUMNS = ["doc_id", "n_a", "n_b", "groups", "links"]


def ranges(text: str) -> Iterator[tuple[str, int, int]]:
    """(window, skip, keep): stretches of a long text whose borders lie anywhere, also within a
    word. A window reaches from a place where both tokenizers start anew to another, and the
    tokens of its own range end after byte `skip` and up to byte `keep` of a space and it."""
    begin, border, at = 0, 0, RANGE
    size = lambda i, j: len(text[i:j].encode()) + 1
    while at < len(text):
        left = [m.end() for m in CUT.finditer(text, at - REACH, at)]
        right = CUT.search(text, at, at + REACH)
        if left and right:
            yield text[begin : right.start()], size(begin, border) if border else 0, size(begin, at)
            begin, border = left[-1], at
        at += RANGE
    yield text[begin:], size(begin, border) if border else 0, size(begin, len(text))


def _align_long(docs: DataFrame, a: str, b: str) -> DataFrame:
    """`aligned_tokens` of long texts: their ranges spread over tasks, and joined by trees."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, text in enumerate(batch.column("text")):
                found = list(ranges(text.as_py()))
                keys = [pa.repeat(batch.column(c)[i], len(found)) for c in ("_row", "doc_id")]
                yield pa.RecordBatch.from_arrays([*keys, pa.array(range(len(found))), *map(pa.array, zip(*found))], ["_row", "doc_id", "no", "window", "skip", "keep"])

    def align(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [alignment(a, b).fragment(*r) for r in zip(batch["window"], batch["skip"], batch["keep"])]
            yield batch[["_row", "no"]].assign(fragment=[None if f is None else vars(f) for f in found])

    def joined(rows: pd.DataFrame) -> pd.DataFrame:
        found = [None if f is None else Fragment(**f) for f in rows.sort_values("no")["fragment"]]
        whole = None if None in found else vars(sum(found[1:], found[0]))
        return rows[["_row", "no"]].iloc[:1].assign(no=rows["no"].min() // FAN, fragment=[whole])

    columns = f"_row long, doc_id {docs.schema['doc_id'].dataType.simpleString()}, no long, window string, skip long, keep long"
    windows = stored(docs.withColumn("_row", F.monotonically_increasing_id()).mapInArrow(cut, columns), "ranges")
    schema = f"_row long, no long, fragment {FRAGMENT}"
    fragments = windows.drop("doc_id").repartition("_row", "no").mapInPandas(align, schema)
    last = windows.agg(F.max("no")).first()[0] or 0
    while last:
        fragments = fragments.groupBy("_row", F.floor(F.col("no") / FAN).alias("_step")).applyInPandas(joined, schema)
        last //= FAN
    part = {name: F.col(f"fragment.{name}") for name in Fragment.__annotations__}
    spelled = [F.concat_ws(",", part[side].cast("array<string>")) for side in ("head_a", "head_b")]
    text = F.concat(spelled[0], F.lit("|"), spelled[1], F.lit(";"), part["groups"])
    found = F.col("fragment").isNotNull()
    whole = fragments.select(
        "_row",
        *(F.when(found, part[n]).otherwise(0).alias(n) for n in ("n_a", "n_b")),
        F.when(found, F.substring(text, F.lit(1), F.length(text) - 1)).otherwise("").alias("groups"),
        F.when(found, part["links"]).otherwise(F.array().cast("array<long>")).alias("links"),
    )
    return windows.filter("no = 0").select("_row", "doc_id").join(whole, "_row").select(*COLUMNS)


def aligned_tokens(docs: DataFrame, a: str, b: str) -> DataFrame:
    """One row per row of `docs` (doc_id, text): doc_id, the number of tokens of each tokenizer
    (n_a, n_b), groups (ids of both in text order, `a1,a2|b1;a3|b2,b3`) and links, one for each
    group: the ids of the two tokens that end it, as in `token_pairs`.

    `a` is the path of a byte-level BPE file (.json), which encodes a space and the text, `b` that
    of a sentencepiece model that adds the space itself. No special tokens are added, and their
    strings are ordinary text. A text that is null or empty, or that the tokens of either don't
    give back, has no tokens and no groups."""
    size = F.coalesce(F.octet_length("text"), F.lit(0))
    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_a long, n_b long, groups string, links array<long>"

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch, "text", 1 << 18):
                yield alignment(a, b).texts(part)

    docs = docs.select("doc_id", "text")
    return docs.filter(size <= LONG_TEXT).mapInArrow(align, schema).unionByName(_align_long(docs.filter(size > LONG_TEXT), a, b))


def token_pairs(aligned: DataFrame) -> DataFrame:
    """How often each pair of tokens is linked: link (a_id * 2**32 + b_id), a_id, b_id and n.

    Of two tokens that end together, one ends with all bytes of the other. So the number of
    pairs is bounded by the lengths of all tokens of both vocabularies, whatever the corpus."""
    counts = aligned.select(F.explode("links").alias("link")).groupBy("link").agg(F.count("*").alias("n"))
    return counts.select("link", F.shiftright("link", 32).alias("a_id"), F.col("link").bitwiseAND((1 << 32) - 1).alias("b_id"), "n")


def link_support(links: Column, pairs: DataFrame) -> Column:
    """A struct of n_best, the links whose pair is the most frequent one of its token of B, and
    count_sum, the sum of the frequencies of all links' pairs.

    `pairs` are those of `token_pairs`, few enough to be sent to every worker."""
    rows = pairs.toPandas().sort_values("link")
    best = rows["n"] == rows.groupby("b_id")["n"].transform("max")
    known = [rows["link"].to_numpy(np.int64), best.to_numpy(np.int64), rows["n"].to_numpy(np.int64)]
    shared = pairs.sparkSession.sparkContext.broadcast(known)

    @F.arrow_udf("n_best long, count_sum long")
    def support(lists: pa.Array) -> pa.Array:
        links, *counts = shared.value
        sums = [np.zeros((2, 0), np.int64)]
        for start in range(0, len(lists), 500):
            part = lists.slice(start, 500)
            ends = np.append(0, np.cumsum(pa.compute.list_value_length(part).to_numpy()))
            found = np.searchsorted(links, part.flatten().to_numpy())
            sums.append(np.array([np.diff(np.append(0, np.cumsum(x[found]))[ends]) for x in counts]))
        return pa.StructArray.from_arrays([*map(pa.array, np.concatenate(sums, axis=1))], ["n_best", "count_sum"])

    return support(links)
