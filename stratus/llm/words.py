"""Hashed words and shingles of whole Arrow text columns, without a Python loop over
texts: every step is one numpy operation over the bytes of many documents.

A word is a run of bytes that a 256-entry table maps to a non-zero symbol; its hash is a
polynomial over those symbols, read off prefix sums. Memory is about 50 bytes per byte of
text, so callers take documents in chunks (`chunks`)."""

from __future__ import annotations

import ctypes
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 20
_BASE = np.uint64(0x9E3779B97F4A7C13)
_POWERS = {}
_SYMBOLS = np.random.default_rng(20240501).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _table(separators, lower: bool = True) -> np.ndarray:
    table = np.arange(256, dtype=np.uint8)
    if lower:
        table[65:91] += 32
    table[list(separators)] = 0
    return table


#: Words between ASCII white space, A-Z lower-cased.
BLANK_SEPARATED = _table([0x20, *range(0x09, 0x0E)])
#: Runs of ASCII letters, digits and non-ASCII characters, A-Z lower-cased.
ALPHANUMERIC = _table([b for b in range(128) if not chr(b).isalnum()])
#: Runs of ASCII letters and non-ASCII characters, A-Z lower-cased.
LETTERS = _table([b for b in range(128) if not chr(b).isalpha()])


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (each bit of the result depends on all bits of x)."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash's base and of its inverse, kept for texts up to the usual size."""
    if len(_POWERS.get("base", ())) < n:
        size = max(n, CHUNK_BYTES // 2)
        made = []
        for base in (int(_BASE), pow(int(_BASE), -1, 1 << 64)):
            powers = np.full(size, base, np.uint64)
            powers[0] = 1
            made.append(np.multiply.accumulate(powers, out=powers))
        if size > 2 * CHUNK_BYTES:
            return made[0], made[1]
        _POWERS["base"], _POWERS["inverse"] = made
    return _POWERS["base"], _POWERS["inverse"]


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and the offsets of its rows; null is empty."""
    texts = texts.cast(pa.large_string())
    if texts.null_count:
        texts = texts.fill_null("")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if data is not None else np.zeros(0, np.uint8)
    return data, offsets - offsets[0]


@lru_cache
def return_freed_memory() -> None:
    """Have the C library give large freed arrays back at once, those of Arrow too. Both otherwise
    keep more and more of them, and Spark uses a Python worker for one stage after another."""
    try:
        ctypes.CDLL(None).mallopt(-3, 1 << 20)  # M_MMAP_THRESHOLD
    except (AttributeError, OSError):
        return  # another C library
    pa.set_memory_pool(pa.system_memory_pool())


def chunks(batch: pa.RecordBatch, column: str, size: int = CHUNK_BYTES, rows: int = 1 << 30) -> Iterator[pa.RecordBatch]:
    """Slices of a batch with at most `rows` rows and `size` bytes of a text or binary column
    each; a longer value stands alone."""
    return_freed_memory()
    offsets = np.cumsum(np.r_[0, np.asarray(pc.binary_length(batch.column(column)).fill_null(0), np.int64)])
    start = 0
    while start < len(batch):
        end = max(start + 1, int(np.searchsorted(offsets, offsets[start] + size, "right")) - 1)
        end = min(end, start + rows)
        yield batch.slice(start, end - start)
        start = end


def word_spans(data: np.ndarray, offsets: np.ndarray, table: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(start, end, first): byte spans of all words in order, and for each row the number
    of words before it (one entry more than rows). No word reaches over a row's end."""
    inside = np.zeros(len(data) + 1, bool)
    inside[:-1] = table[data] != 0
    cut = np.zeros(len(data) + 1, bool)
    cut[offsets] = True
    before = np.empty_like(inside)
    before[0] = False
    before[1:] = inside[:-1]
    start = np.flatnonzero(inside & (~before | cut))
    end = np.flatnonzero(before & (~inside | cut))
    return start, end, np.searchsorted(start, offsets)


def word_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray, table: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word's symbols."""
    with np.errstate(over="ignore"):
        powers, inverse = _powers(len(data) + 1)
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_SYMBOLS[table][data] * powers[: len(data)], out=sums[1:])
        return mix((sums[end] - sums[start]) * inverse[start] + (end - start).astype(np.uint64))


def shingle_hashes(words: np.ndarray, first: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """(hashes, rows): every run of `width` words of each row. A row with fewer words, but
    at least one, gives the run of all its words."""
    counts = np.diff(first)
    row = np.repeat(np.arange(len(counts)), counts)
    with np.errstate(over="ignore"):
        weights = np.multiply.accumulate(np.full(width, _BASE, np.uint64))
        runs = np.zeros(len(words), np.uint64)
        for k in range(min(width, len(words))):
            runs[: len(words) - k] += words[k:] * weights[k]
        keep = np.arange(len(words)) + width <= np.repeat(first[1:], counts)
        for i in np.flatnonzero((counts > 0) & (counts < width)):
            start = first[i]
            runs[start] = (words[start : first[i + 1]] * weights[: counts[i]]).sum()
            keep[start] = True
        return mix(runs[keep]), row[keep]


def window_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """The hash of every run of `width` values, in time that doesn't depend on the width."""
    with np.errstate(over="ignore"):
        powers, inverse = _powers(len(values) + 1)
        sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * powers[: len(values)], out=sums[1:])
        return mix((sums[width:] - sums[: len(sums) - width]) * inverse[: len(sums) - width])


#: Rows of one `shingle_sets` call at most, since a key holds the row in its top byte.
SET_ROWS = 256


def shingle_sets(texts: pa.Array, width: int, table: np.ndarray = BLANK_SEPARATED) -> tuple[np.ndarray, np.ndarray]:
    """(hashes, first): the sorted distinct 56-bit shingle hashes of up to SET_ROWS texts,
    and for each text the number of hashes before it (one entry more than texts)."""
    data, offsets = text_bytes(texts)
    start, end, first = word_spans(data, offsets, table)
    runs, rows = shingle_hashes(word_hashes(data, start, end, table), first, width)
    keys = np.sort((rows.astype(np.uint64) << np.uint64(56)) | (runs >> np.uint64(8)))
    if len(keys):
        keys = keys[np.r_[True, keys[1:] != keys[:-1]]]
    bounds = np.searchsorted(keys, np.arange(len(texts), dtype=np.uint64) << np.uint64(56))
    return keys & np.uint64((1 << 56) - 1), np.r_[bounds, len(keys)]
