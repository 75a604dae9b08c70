"""Language of documents by unigram pieces summed over all segmentations.

Each language has a probability for every piece of a fixed public vocabulary. A word's
probability is the sum over all ways to cut it into pieces, which a forward pass gives; a
text's is the product over its words. The piece probabilities are fitted by expectation
maximisation on the words of a bounded sample of documents. Each distinct word of a chunk of
text is scored once."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stratus.llm.tokens import encoder
from stratus.llm.words import LETTERS, chunks, text_bytes, word_hashes, word_spans

#: Documents and distinct words of each language to learn from, at most (the documents on
#: average); the most frequent words are taken.
SAMPLE_DOCUMENTS, SAMPLE_WORDS = 2000, 40_000
#: Longer words are scored in parts of this many bytes; longer pieces are not used.
WORD_BYTES, PIECE_BYTES = 24, 8
ROUNDS = 4
#: How far below a language's median likelihood a text may lie: SPREAD times as far as the
#: lowest hundredth of its own texts, but at least NEAR, and SHORT / sqrt(symbols) more, since
#: a few words say little.
SPREAD, NEAR, SHORT = 2.0, 0.25, 5.0
UNDETERMINED = "und"


def _distinct_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(words, place, first): distinct words as rows of symbols (a blank, then lower-case
    letters, zeros to the end), the row of each word of the texts, and the words before each
    text."""
    data, offsets = text_bytes(texts)
    start, end, _ = word_spans(data, offsets, LETTERS)
    long = np.flatnonzero(end - start > WORD_BYTES)
    if len(long):
        parts = [np.arange(start[i], end[i], WORD_BYTES) for i in long]
        start = np.sort(np.concatenate([np.delete(start, long), *parts]))
        end = np.minimum(start + WORD_BYTES, np.sort(np.concatenate([np.delete(end, long), *(np.r_[p[1:], end[i]] for p, i in zip(parts, long))])))
    hashes = word_hashes(data, start, end, LETTERS)
    order = np.argsort(hashes)
    new = np.r_[True, hashes[order[1:]] != hashes[order[:-1]]] if len(order) else np.zeros(0, bool)
    place = np.empty(len(order), np.int64)
    place[order] = np.cumsum(new) - 1
    index = order[new]
    at = start[index][:, None] + np.arange(WORD_BYTES)
    symbols = LETTERS[data[np.minimum(at, max(len(data) - 1, 0))]] * (at < end[index][:, None]) if len(index) else np.zeros((0, WORD_BYTES), np.uint8)
    return np.pad(symbols, ((0, 0), (1, 1)))[:, : WORD_BYTES + 1] + np.eye(1, WORD_BYTES + 1, dtype=np.uint8) * np.uint8(32), place, np.searchsorted(start, offsets)


def _pieces(tokenizer: str) -> list[bytes]:
    """Lower-case pieces of letters, at most PIECE_BYTES long, that may start with a blank,
    and all single symbols."""
    wanted = set()
    for piece in encoder(tokenizer).vocabulary:
        body = piece[1:] if piece[:1] == b" " else piece
        if body and len(piece) <= PIECE_BYTES and all(LETTERS[b] == b for b in body):
            wanted.add(piece)
    return sorted(wanted | {bytes([b]) for b in range(256) if b == 32 or LETTERS[b] == b and b})


class _Trie:
    """Finds the pieces that start at a place of many words at once."""

    def __init__(self, pieces: list[bytes]):
        self.code = np.zeros(256, np.int32)
        used = sorted({b for p in pieces for b in p})
        self.code[used] = np.arange(1, len(used) + 1)
        nodes: list[dict[int, int]] = [{}, {}]  # 0: no piece starts so, 1: the root
        end = {}
        for i, piece in enumerate(pieces):
            node = 1
            for b in piece:
                if b not in nodes[node]:
                    nodes[node][b] = len(nodes)
                    nodes.append({})
                node = nodes[node][b]
            end[node] = i
        self.next = np.zeros((len(nodes), len(used) + 1), np.int32)
        for node, after in enumerate(nodes):
            for b, to in after.items():
                self.next[node, self.code[b]] = to
        self.piece = np.full(len(nodes), -1, np.int32)
        self.piece[list(end)] = list(end.values())

    def matches(self, words: np.ndarray, start: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """(end, words, pieces) for all pieces that start at `start`, by length."""
        row, node = np.flatnonzero(words[:, start]), None
        node = np.ones(len(row), np.int32)
        for end in range(start + 1, min(start + PIECE_BYTES, words.shape[1]) + 1):
            node = self.next[node, self.code[words[row, end - 1]]]
            row, node = row[node > 0], node[node > 0]
            if not len(row):
                return
            piece = self.piece[node]
            yield end, row[piece >= 0], piece[piece >= 0]


@dataclass
class LanguageModel:
    languages: list[str]
    trie: _Trie
    probability: np.ndarray  # pieces x languages

    def word_scores(self, words: np.ndarray) -> np.ndarray:
        """Log-probability of each word in each language."""
        forward = np.zeros((words.shape[1] + 1, len(words), len(self.languages)))
        forward[0] = 1
        for start in range(words.shape[1]):
            for end, row, piece in self.trie.matches(words, start):
                forward[end, row] += forward[start, row] * self.probability[piece]
        length = (words != 0).sum(axis=1)
        return np.log(forward[length, np.arange(len(words))])

    def text_scores(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """(log-probability in each language, symbols) of each text."""
        words, place, first = _distinct_words(texts)
        each = np.column_stack([self.word_scores(words), (words != 0).sum(axis=1)])
        sums = np.zeros((len(place) + 1, each.shape[1]))
        np.cumsum(each[place], axis=0, out=sums[1:])
        sums = sums[first[1:]] - sums[first[:-1]]
        return sums[:, :-1], sums[:, -1]


def fit_pieces(trie: _Trie, n_pieces: int, words: np.ndarray, count: np.ndarray) -> np.ndarray:
    """Piece probabilities of one language by expectation maximisation over its words."""
    found = [(start, *m) for start in range(words.shape[1]) for m in trie.matches(words, start)]
    length = (words != 0).sum(axis=1)
    each = np.arange(len(words))
    probability = np.full(n_pieces, 1.0)
    for _, _, row, piece in found:
        probability += np.bincount(piece, count[row], n_pieces)
    probability /= probability.sum()
    for _ in range(ROUNDS):
        forward = np.zeros((words.shape[1] + 1, len(words)))
        backward = np.zeros_like(forward)
        forward[0] = 1
        backward[length, each] = 1
        for start, end, row, piece in found:
            forward[end, row] += forward[start, row] * probability[piece]
        for start, end, row, piece in reversed(found):
            backward[start, row] += probability[piece] * backward[end, row]
        expected = np.full(n_pieces, 0.01)
        for start, end, row, piece in found:
            expected += np.bincount(piece, count[row] * forward[start, row] * probability[piece] * backward[end, row] / backward[0, row], n_pieces)
        probability = expected / expected.sum()
    return probability


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in chunks(batch, "text"):
            words, place, first = _distinct_words(part.column("text"))
            langs, lang = np.unique(part.column("lang").to_pylist(), return_inverse=True)
            keys, n = np.unique(np.repeat(lang, np.diff(first)) * len(words) + place, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(langs[keys // max(len(words), 1)].tolist(), pa.string()), pa.array([words[k].tobytes() for k in keys % max(len(words), 1)], pa.binary()), pa.array(n)], ["lang", "word", "n"])


def _sample(docs: DataFrame) -> DataFrame:
    """Distinct texts with their lang, about SAMPLE_DOCUMENTS of each language."""
    labelled = docs.filter("text is not null and lang is not null").select("text", "lang")
    sizes = labelled.groupBy("lang").agg(F.count("*").alias("_n"))
    draw = F.pmod(F.xxhash64("text"), F.lit(1 << 30)) * F.col("_n") < F.lit(SAMPLE_DOCUMENTS << 30)
    return labelled.join(F.broadcast(sizes), "lang").filter(draw).select("text", "lang").distinct()


def learn_languages(docs: DataFrame, tokenizer: str) -> LanguageModel:
    """Fit a model on `docs` (text, lang). Rows without text or lang teach nothing; copies
    count once. `tokenizer` is a byte-level BPE file, of which only the vocabulary is used."""
    words = _sample(docs).mapInArrow(_count_words, "lang string, word binary, n long").groupBy("lang", "word").agg(F.sum("n").alias("n"))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "word"))
    rows = words.withColumn("_rank", rank).filter(F.col("_rank") <= SAMPLE_WORDS).select("lang", "word", "n").toArrow()
    languages = sorted(set(rows.column("lang").to_pylist()))
    if not languages:
        return LanguageModel([], _Trie([]), np.zeros((0, 0)))
    pieces = _pieces(tokenizer)
    trie, fitted = _Trie(pieces), []
    for language in languages:
        own = rows.filter(pa.compute.equal(rows.column("lang"), language))
        symbols = np.frombuffer(b"".join(own.column("word").to_pylist()), np.uint8).reshape(-1, WORD_BYTES + 1)
        fitted.append(fit_pieces(trie, len(pieces), symbols, np.asarray(own.column("n"), float)))
    return LanguageModel(languages, trie, np.stack(fitted, axis=1))


def least_likelihoods(docs: DataFrame, model: LanguageModel) -> dict[str, float]:
    """The likelihood per symbol that a long text of each language has at least, by those
    documents of `docs` (text, lang) that the model was learned from."""
    found = _sample(docs).select("lang", language(F.col("text"), model).alias("found")).filter("found.lang_pred = lang")
    rows = found.groupBy("lang").agg(F.percentile("found.likelihood", F.array(F.lit(0.01), F.lit(0.5))).alias("part")).collect()
    return {r.lang: r.part[1] - max(NEAR, SPREAD * (r.part[1] - r.part[0])) for r in rows}


def is_likely(found: Column, least: dict[str, float]) -> Column:
    """Whether a text that `language` gave `found` for is as likely as texts of that language are."""
    limit = F.coalesce(*(F.when(found["lang_pred"] == name, F.lit(value)) for name, value in least.items()), F.lit(0.0))
    return found["likelihood"] >= limit - SHORT / F.sqrt(F.greatest(found["symbols"], F.lit(1.0)))


def language(text: Column, model: LanguageModel) -> Column:
    """A struct of lang_pred (a language of the model), score (its share of the probability
    of all languages), likelihood (log-probability in it per symbol, a letter's byte or a
    word's start) and symbols. A text that is null or has no letter, and every text if nothing
    was learned, is `und` with score 0."""
    zero = F.lit(0.0)
    undetermined = F.struct(F.lit(UNDETERMINED).alias("lang_pred"), zero.alias("score"), zero.alias("likelihood"), zero.alias("symbols"))
    if not model.languages:
        return undetermined
    shared = SparkSession.active().sparkContext.broadcast(model)

    @F.arrow_udf("lang_pred string, score double, likelihood double, symbols double")
    def predict(texts: pa.Array) -> pa.Array:
        known, names, numbers = shared.value, [], [np.zeros((0, 3))]
        for part in chunks(pa.RecordBatch.from_arrays([texts], ["text"]), "text", 1 << 19):
            scores, symbols = known.text_scores(part.column("text"))
            names += [known.languages[i] for i in scores.argmax(axis=1)]
            best = scores.max(axis=1)
            numbers.append(np.column_stack([1 / np.exp(scores - best[:, None]).sum(axis=1), best / np.maximum(symbols, 1), symbols]))
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), *map(pa.array, np.concatenate(numbers).T.copy())], ["lang_pred", "score", "likelihood", "symbols"])

    has_letter = F.coalesce(F.regexp_like(text, F.lit(r"\p{L}")), F.lit(False))
    return F.when(has_letter, predict(text)).otherwise(undetermined)
