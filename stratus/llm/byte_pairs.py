"""Byte-level BPE, encoded and decoded from a file of merge ranks alone.

A text is split by the tokenizer's pattern, and each match (a pre-token) is merged on its own:
of all neighbouring parts whose joined bytes are in the vocabulary, the pair with the lowest
rank merges first, the leftmost one on a tie. Pre-tokens can be as long as a whole text, such
as a run of a million letters, so pairs wait in a queue by rank and no step looks at all of
them. Many pre-tokens share one queue: a rank's turn merges its pairs in all of them at once."""

from __future__ import annotations

import base64
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from stratus.llm.tokens import SPLIT, PieceCache
from stratus.llm.words import chunks


#: Bytes of text whose new pieces share one queue.
STRETCH = 4 << 20
# Signs after a letter begin a pre-token.
_LETTER, _SIGN = np.zeros((2, 256), bool)
_LETTER[[b for b in range(128) if chr(b).isalpha()]] = True
_SIGN[[b for b in range(0x21, 0x7F) if not chr(b).isalnum()]] = True


class RankQueue:
    """Positions waiting under their merge rank.

    Each rank has a bit, and each group of 64 bits has a bit one level up that tells whether any
    of them is set. The lowest rank is found by the lowest set bit of one word on each level."""

    def __init__(self, ranks: int):
        self._levels = [[0] * (ranks + 63 >> 6)]
        while len(self._levels[0]) > 1:
            self._levels.insert(0, [0] * (len(self._levels[0]) + 63 >> 6))
        self._buckets: dict[int, list[np.ndarray]] = {}

    def push(self, ranks: np.ndarray, positions: np.ndarray) -> None:
        """Add positions, each under its own rank."""
        order = ranks.argsort()
        ranks, positions = ranks[order], positions[order]
        first = [0, *((ranks[1:] != ranks[:-1]).nonzero()[0] + 1).tolist()] if len(ranks) else []
        for rank, start, end in zip(ranks[first].tolist(), first, [*first[1:], len(ranks)]):
            bucket = self._buckets.get(rank)
            if bucket is not None:
                bucket.append(positions[start:end])
                continue
            self._buckets[rank] = [positions[start:end]]
            for words in reversed(self._levels):
                word, bit = rank >> 6, 1 << (rank & 63)
                words[word] |= bit
                rank = word

    def pop(self) -> tuple[int, np.ndarray] | None:
        """The lowest rank and its positions in ascending order, or None if nothing waits."""
        if not self._buckets:
            return None
        rank = 0
        for words in self._levels:
            word = words[rank]
            rank = rank << 6 | (word & -word).bit_length() - 1
        place = rank
        for words in reversed(self._levels):
            words[place >> 6] &= ~(1 << (place & 63))
            place >>= 6
            if words[place]:
                break
        bucket = self._buckets.pop(rank)
        return rank, np.sort(np.concatenate(bucket))


class BytePairs(PieceCache):
    """The vocabulary of a rank file: lines of a base64 token and its rank, which is its id."""

    # Merging costs more than keeping.
    kept = 1 << 20

    def __init__(self, path: str, pattern: str):
        from tokenizers import Regex
        from tokenizers.pre_tokenizers import Split

        super().__init__()
        with open(path, "rb") as f:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}
        self.vocabulary_size = max(ranks.values()) + 1
        self.ranks, self.tokens = ranks, {rank: token for token, rank in ranks.items()}
        self._split = Split(Regex(pattern), "isolated")
        self._bytes = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        # Every way to make a token of two others. The end of a pre-token has an id beyond all.
        self._base = self.vocabulary_size + 1
        pairs = {ranks[t[:i]] * self._base + ranks[t[i:]]: rank for t, rank in ranks.items() for i in range(1, len(t)) if t[:i] in ranks and t[i:] in ranks}
        pairs[self._base**2] = -1
        self._pairs = np.array(sorted(pairs), np.int64)
        self._merged = np.array([pairs[p] for p in self._pairs.tolist()], np.int32)

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair of ids, or -1."""
        pair = left.astype(np.int64) * self._base + right
        place = self._pairs.searchsorted(pair)
        return np.where(self._pairs[place] == pair, self._merged[place], -1)

    def merge(self, data: np.ndarray, first: np.ndarray, one_by_one: bool = False) -> tuple[np.ndarray, np.ndarray]:
        """(ids, at): the ids of pre-tokens and for each the number of ids before it (one entry
        more than pre-tokens). `data` holds their bytes and `first` where each begins.

        The parts of a pre-token form a linked list: `after` and `before` lead to a part's
        neighbours, and `waiting` holds the rank under which it waits to be joined with the next
        one. An entry of the queue is stale if its part waits under another rank by now.

        A merge may make a pair of a lower rank, which then goes before other pairs of the rank
        at hand. That is rare, so such pre-tokens are merged again, `one_by_one`."""
        n = len(data)
        token = np.append(self._bytes[data], self._base - 1).astype(np.int32)
        after, before = np.arange(1, n + 2, dtype=np.int32), np.arange(-1, n, dtype=np.int32)
        after[first[1:] - 1] = after[n] = before[first[:-1]] = before[n] = n
        waiting, alive, again = self._rank(token, token[after]), np.ones(n, bool), [np.zeros(0, np.int64)]
        queue = RankQueue(self.vocabulary_size)
        ready = np.flatnonzero(waiting >= 0).astype(np.int32)
        queue.push(waiting[ready], ready)
        while (lowest := queue.pop()) is not None:
            rank, at = lowest
            at = at[waiting[at] == rank]
            if not len(at):
                continue
            if one_by_one and len(at) > 1:
                queue.push(np.full(len(at) - 1, rank), at[1:])
                at = at[:1]
            follows = at[1:] == after[at[:-1]]
            if follows.any():  # of pairs that overlap, every second one merges
                place = np.arange(len(at))
                start = np.maximum.accumulate(np.where(np.append(False, follows), 0, place))
                at = at[(place - start) % 2 == 0]
            joined = after[at]
            end = after[joined]
            left = before[at]
            adjoin = at[1:] == end[:-1]
            if adjoin.any():
                # The left one of two merged pairs meets the first part of the right one at first.
                meets = at[1:][adjoin]
                between = self._rank(np.full(len(meets), rank), token[meets])
                again.append(meets[(between >= 0) & (between < rank)])
                left[1:][adjoin] = n
            after[at], before[end], before[n], token[at], waiting[joined], alive[joined] = end, at, n, rank, -1, False
            changed = np.concatenate([left[left != n], at])
            new = self._rank(token[changed], token[after[changed]])
            waiting[changed] = new
            some = new >= 0
            new, changed = new[some], changed[some]
            lower = new < rank
            if lower.any():
                again.append(changed[lower])
            queue.push(new, changed)
        ids, at = token[:n][alive], np.r_[0, np.cumsum(alive)][first]
        again = np.unique(np.searchsorted(first, np.concatenate(again), "right") - 1)
        if len(again) and not one_by_one:
            parts = np.split(ids, at[1:-1])
            for i in again:
                parts[i] = self.merge(data[first[i] : first[i + 1]], np.array([0, first[i + 1] - first[i]]), True)[0]
            ids, at = np.concatenate(parts), np.cumsum([0, *map(len, parts)])
        return ids, at

    def cuts(self, data: np.ndarray) -> np.ndarray:
        return np.flatnonzero(_LETTER[data[:-1]] & _SIGN[data[1:]]) + 1

    def _pre_tokens(self, piece: bytes) -> list[bytes]:
        text = piece.decode("utf-8", "replace")
        if text[1:].isalpha() and (text[0] == " " or text[0].isalpha()):
            return [piece]
        return [t.encode() for t, _ in self._split.pre_tokenize_str(text)]

    def encode_pieces(self, pieces: list[bytes], alone: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        found = [self._pre_tokens(p) for p in pieces]
        parts = [p for some in found for p in some]
        # A pre-token that is a token as a whole needs no merges.
        whole = np.fromiter((self.ranks.get(p, -1) for p in parts), np.int64, len(parts))
        rest = [parts[i] for i in np.flatnonzero(whole < 0)]
        merged, at = self.merge(np.frombuffer(b"".join(rest), np.uint8), np.cumsum([0, *map(len, rest)]))
        n = np.ones(len(parts), np.int64)
        n[whole < 0] = np.diff(at)
        ids = np.repeat(whole, n)
        ids[ids < 0] = merged
        first = np.r_[0, np.cumsum(n)][np.cumsum([0, *map(len, found)])]
        return ids.astype(np.uint32), first[:-1], np.diff(first)

    def decode(self, ids: list[int]) -> bytes:
        """The bytes that ids stand for. They need not be valid UTF-8."""
        return b"".join(map(self.tokens.__getitem__, ids))


@lru_cache(maxsize=2)
def byte_pairs(path: str, pattern: str = SPLIT) -> BytePairs:
    return BytePairs(path, pattern)


def token_ids(text: Column, ranks: str) -> Column:
    """The token ids of a text, an array of integers; empty for a null or empty text.

    `ranks` is the path of a rank file that every worker can read. No special tokens are added,
    and their strings are ordinary text."""

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        found = [pa.array([], pa.list_(pa.int32()))]
        for part in chunks(pa.RecordBatch.from_arrays([texts], ["text"]), "text", STRETCH):
            ids, first = byte_pairs(ranks).encode(part.column("text"))
            found.append(pa.ListArray.from_arrays(first.astype(np.int32), ids.astype(np.int32)))
        return pa.concat_arrays(found)

    return encode(text)


def token_bytes(ids: Column, ranks: str) -> Column:
    """The bytes that an array of token ids stands for; empty for a null or empty array. An id
    that the vocabulary lacks fails the query."""

    @F.arrow_udf("binary")
    def decode(lists: pa.Array) -> pa.Array:
        vocabulary = byte_pairs(ranks)
        return pa.array([vocabulary.decode(x.as_py() or ()) for x in lists], pa.binary())

    return decode(ids)
