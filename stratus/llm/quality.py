"""Document quality from a conditional random field over lines.

A linear-chain field labels every line good or bad from measures of the line and of its two
neighbours. Forward-backward gives each line's probability of being good; their mean, weighted
by length, becomes the document's score. Only documents carry labels, so lines of bad
documents start as bad, and those that the fitted field finds good are relabelled."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.llm.words import BLANK_SEPARATED, chunks, text_bytes, word_hashes, word_spans

#: Labelled documents to learn from, at most.
SAMPLE_DOCUMENTS = 4000
#: Lines of a chain that are passed one after another; longer chains are cut into such
#: blocks, which run side by side and hand their messages on.
BLOCK = 1024
RELABELLINGS, STEPS, PENALTY = 3, 150, 1e-3

_CLASSES = (
    [b for b in range(128) if chr(b).isupper()],
    [b for b in range(128) if chr(b).isdigit()],
    [*b" \t\r\v\f"],
    [*b".,;:'\"-()?"],
    [*b"!"],
    [*b"#$%&*+/<=>@[\\]^_`{|}~"],
)
# Three counters of 21 bits in each 64-bit sum; lines are cut at 2^20 bytes.
_COUNTERS = np.zeros((2, 256), np.uint64)
for _i, _class in enumerate(_CLASSES):
    _COUNTERS[_i // 3, _class] += np.uint64(1 << 21 * (_i % 3))
MEASURES = len(_CLASSES) + 3
#: A word repeats if it equals the word one place or two places before it.
LAGS = (1, 2)


def line_measures(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(measures, bytes, first): shares of repeated words and of byte classes and mean
    word length of each line that isn't empty, its bytes, and the lines before each text."""
    data, offsets = text_bytes(texts)
    ends = np.flatnonzero(data == 10)
    edges = np.unique(np.concatenate([[0], offsets, ends, ends + 1, np.arange(0, len(data), 1 << 20)]))
    start, size = edges[:-1], np.diff(edges)
    kept = (data[start] != 10) if len(start) else np.zeros(0, bool)
    sums = [np.add.reduceat(counters[data], start) if len(start) else np.zeros(0, np.uint64) for counters in _COUNTERS]
    counts = np.stack([(sums[i // 3] >> np.uint64(21 * (i % 3)) & np.uint64((1 << 21) - 1)).astype(float) for i in range(len(_CLASSES))], axis=1)
    begin, end, words = word_spans(data, offsets, BLANK_SEPARATED)
    hashes = word_hashes(data, begin, end, BLANK_SEPARATED)
    line = np.searchsorted(start, begin, "right") - 1
    place = np.arange(len(hashes)) - np.repeat(words[:-1], np.diff(words))
    again = [np.flatnonzero((hashes[lag:] == hashes[:-lag]) & (place[lag:] >= lag)) + lag for lag in LAGS]
    repeats = np.stack([np.bincount(line[i], minlength=len(start))[kept] for i in again], axis=1)
    start, size, counts = start[kept], size[kept], counts[kept]
    words = counts[:, 2] + 1
    measures = np.column_stack([repeats / words[:, None], counts[:, [0, 1, 2]] / size[:, None], counts[:, 3:] / words[:, None], np.minimum((size - words + 1) / words, 30) / 10])
    return measures, size, np.searchsorted(start, offsets)


def with_neighbours(measures: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Each line's measures, those of the lines before and after it in its text (or its own,
    at either end), and a constant."""
    before, after = measures.copy(), measures.copy()
    before[1:], after[:-1] = measures[:-1], measures[1:]
    begin, end = first[:-1][np.diff(first) > 0], first[1:][np.diff(first) > 0] - 1
    before[begin], after[end] = measures[begin], measures[end]
    return np.column_stack([measures, before, after, np.ones(len(measures))])


def _block_messages(emission: np.ndarray, weight: np.ndarray, first: np.ndarray, begin: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """What the lines before and after each block of a chain say about its first and last
    line. Each block is one 2x2 matrix, from its first line's label to its last one's."""
    before, after = np.ones((len(begin), 2)), np.ones((len(begin), 2))
    cut = ~np.isin(begin, first)  # blocks that continue a chain
    inner = np.flatnonzero(cut | np.r_[cut[1:], False])
    if not len(inner):
        return before, after
    through = np.eye(2) * emission[begin[inner]][:, None, :]
    for i in range(1, int((end - begin)[inner].max())):
        on = np.flatnonzero(begin[inner] + i < end[inner])
        step = (through[on] @ weight) * emission[begin[inner[on]] + i][:, None, :]
        through[on] = step / step.sum(axis=(1, 2), keepdims=True)
    place = dict(zip(inner.tolist(), through))
    for k in np.flatnonzero(cut):
        message = before[k - 1] @ place[k - 1] @ weight
        before[k] = message / message.sum()
    for k in np.flatnonzero(cut)[::-1]:
        message = weight @ place[k] @ after[k]
        after[k - 1] = message / message.sum()
    return before, after


def marginals(good: np.ndarray, step: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(probability that each line is good, expected steps between labels) for all chains at
    once. `good` is each line's log-odds, `step` the log-weights from label to label."""
    emission = np.column_stack([1 / (1 + np.exp(np.clip(good, -30, 30))), 1 / (1 + np.exp(-np.clip(good, -30, 30)))])
    weight = np.exp(step)
    edges = np.unique(np.concatenate([first, *(np.arange(a, b, BLOCK) for a, b in zip(first[:-1], first[1:]) if b - a > BLOCK)]))
    before, after = _block_messages(emission, weight, first, edges[:-1], edges[1:])
    size = np.diff(edges)
    order = np.argsort(-size, kind="stable")
    begin, size = edges[:-1][order], size[order]
    forward, backward = emission.copy(), np.ones_like(emission)
    forward[begin] *= before[order]
    backward[begin + size - 1] = after[order]
    longest = int(size.max(initial=0))
    active = np.searchsorted(-size, -np.arange(longest + 1), "left")  # blocks longer than i
    for i in range(longest):
        at = begin[: active[i]] + i
        if i:
            forward[at] *= forward[at - 1] @ weight
        forward[at] /= forward[at].sum(axis=1, keepdims=True)
    for i in range(longest - 1, 0, -1):
        at = begin[: active[i]] + i
        message = (backward[at] * emission[at]) @ weight.T
        backward[at - 1] = message / message.sum(axis=1, keepdims=True)
    both = forward * backward
    both /= both.sum(axis=1, keepdims=True)
    later = np.ones(len(good), bool)
    later[first[:-1][np.diff(first) > 0]] = False
    later = np.flatnonzero(later)
    pairs = forward[later - 1][:, :, None] * weight * (emission[later] * backward[later])[:, None, :]
    return both[:, 1], (pairs / pairs.sum(axis=(1, 2), keepdims=True)).sum(axis=0)


def fit_field(features: np.ndarray, label: np.ndarray, first: np.ndarray, weights: np.ndarray, step: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Raise the likelihood of line labels by Adam steps from the given weights."""
    later = np.ones(len(label), bool)
    later[first[:-1][np.diff(first) > 0]] = False
    later = np.flatnonzero(later)
    seen = np.zeros((2, 2))
    np.add.at(seen, (label[later - 1], label[later]), 1)
    value = np.r_[weights, step.ravel()]
    mean, square = np.zeros_like(value), np.zeros_like(value)
    for t in range(1, STEPS + 1):
        weights, step = value[:-4], value[-4:].reshape(2, 2)
        good, pairs = marginals(features @ weights, step, first)
        slope = np.r_[features.T @ (label - good), (seen - pairs).ravel()] / len(label) - PENALTY * value
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        value = value + 0.2 * (mean / (1 - 0.9**t)) / (np.sqrt(square / (1 - 0.99**t)) + 1e-8)
    return value[:-4], value[-4:].reshape(2, 2)


@dataclass
class QualityModel:
    weights: np.ndarray
    step: np.ndarray
    slope: float
    centre: float

    def good_share(self, measures: np.ndarray, size: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Mean probability of a text's lines to be good, weighted by length; 0 without lines."""
        good, _ = marginals(with_neighbours(measures, first) @ self.weights, self.step, first)
        sums = np.r_[0, np.cumsum(good * size)]
        lengths = np.r_[0, np.cumsum(size)]
        return (sums[first[1:]] - sums[first[:-1]]) / np.maximum(lengths[first[1:]] - lengths[first[:-1]], 1)

    def score(self, texts: pa.Array) -> np.ndarray:
        """Probability that each text is good; 0 for one without any line."""
        measures, size, first = line_measures(texts)
        share = self.good_share(measures, size, first)
        return np.where(np.diff(first) > 0, 1 / (1 + np.exp(-self.slope * (share - self.centre))), 0.0)


def _best_cut(share: np.ndarray, good: np.ndarray) -> float:
    """The share of good text that best tells good documents from bad ones, each kind with
    the same weight."""
    order = np.argsort(share, kind="stable")
    share, good = share[order], good[order]
    right = np.r_[0, np.cumsum(~good)] / max((~good).sum(), 1) + 1 - np.r_[0, np.cumsum(good)] / max(good.sum(), 1)
    edges = np.r_[0, (share[1:] + share[:-1]) / 2, 1]
    best = np.flatnonzero(right >= right.max() - 1e-12)
    return float(edges[best].mean())


def learn_quality(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Fit a model on `docs` (doc_id, text) and `labels` (doc_id, quality: 1 good, 0 bad).
    Rows without label or text teach nothing; without labels, every text is good."""
    chosen = labels.filter("quality is not null and doc_id is not null").groupBy("doc_id").agg(F.min("quality").alias("quality")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_DOCUMENTS)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch, "text"):
                measures, size, first = line_measures(part.column("text"))
                measures = np.column_stack([measures, size])
                lines = [measures[a:b].tobytes() for a, b in zip(first[:-1], first[1:])]
                yield pa.RecordBatch.from_arrays([part.column("quality"), pa.array(lines, pa.binary())], ["quality", "lines"])

    sample = docs.select("doc_id", "text").filter("text is not null").join(F.broadcast(chosen), "doc_id").dropDuplicates(["doc_id"])
    rows = sample.select(F.col("quality").cast("int").alias("quality"), "text").mapInArrow(measure, "quality int, lines binary").collect()
    rows = sorted((r.quality, r.lines) for r in rows if r.lines)
    weights, step = np.zeros(3 * MEASURES + 1), np.zeros((2, 2))
    if len({quality for quality, _ in rows}) < 2:
        return QualityModel(weights, step, 1.0, -10.0)
    lines = [np.frombuffer(m).reshape(-1, MEASURES + 1) for _, m in rows]
    good = np.array([quality == 1 for quality, _ in rows])
    first = np.cumsum([0, *map(len, lines)])
    measures, length = np.split(np.concatenate(lines), [MEASURES], axis=1)
    features = with_neighbours(measures, first)
    owner = np.repeat(np.arange(len(rows)), np.diff(first))
    label = good[owner].astype(np.int64)
    for _ in range(RELABELLINGS):
        weights, step = fit_field(features, label, first, weights, step)
        found, _ = marginals(features @ weights, step, first)
        worst = np.minimum.reduceat(found, first[:-1])[owner]
        label = (good[owner] | ((found > 0.5) & (found > worst))).astype(np.int64)
    model = QualityModel(*fit_field(features, label, first, weights, step), 1.0, 0.5)
    share = model.good_share(measures, length[:, 0], first)
    model.centre, model.slope = _best_cut(share, good), 12.0
    return model


def quality_score(text: Column, model: QualityModel) -> Column:
    """The probability that a text is good; 0 for a null or empty one."""
    shared = SparkSession.active().sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        parts = chunks(pa.RecordBatch.from_arrays([texts], ["text"]), "text")
        return pa.array(np.concatenate([shared.value.score(p.column("text")) for p in parts] or [np.zeros(0)]))

    return score(text)
