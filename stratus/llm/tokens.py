"""Token ids of whole Arrow text columns.

Most words of a corpus repeat, so texts are cut before single spaces, where a byte-level
tokenizer always starts a new token, and each distinct piece is encoded once per worker.
The ids equal those of encoding each text on its own."""

from __future__ import annotations

import hashlib
import json
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa

from stratus.llm.words import text_bytes, word_hashes

#: The split of byte-level BPE vocabularies before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Distinct pieces that a worker keeps; beyond that it drops those it hasn't met lately.
KEPT_PIECES = 1 << 18
#: White space from which a run counts as very long.
LONG_RUN = 100_000
LONG_BLANK = re.compile(r"\s{%d}" % LONG_RUN)

_AS_IS = np.arange(256, dtype=np.uint8)
# A space is a safe cut if the characters around it are surely not white space: printable
# ASCII, or two-byte characters from U+00C0 on.
_ASCII = np.zeros(256, bool)
_ASCII[0x21:0x7F] = True
_LEAD = np.zeros(256, bool)
_LEAD[0xC3:0xE0] = True


def tokenizer_version(path: str) -> str:
    """A digest of a tokenizer file."""
    with open(path, "rb") as f:
        return hashlib.sha256(f.read()).hexdigest()


class TextEncoder:
    """Encodes each text on its own, by the `tokenizers` or `sentencepiece` library."""

    vocabulary_size: int

    def __init__(self, path: str, plain: bool = False):
        """`plain` takes the strings of special tokens in a text as ordinary text."""
        if path.endswith(".model"):
            import sentencepiece

            model = sentencepiece.SentencePieceProcessor(model_file=path)
            self.vocabulary_size = model.vocab_size()
            self._encode = lambda texts: model.encode(texts, num_threads=1)
        else:
            from tokenizers import Tokenizer

            tokenizer = Tokenizer.from_file(path)
            tokenizer.no_padding()
            tokenizer.no_truncation()
            tokenizer.encode_special_tokens = plain
            self.vocabulary_size = tokenizer.get_vocab_size()
            self._encode = lambda texts: [tokenizer.encode(t, add_special_tokens=False).ids for t in texts]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """(ids, first): the ids of all texts in order, and for each text the number of ids
        before it (one entry more than texts). Null counts as an empty text."""
        ids = self._encode([t or "" for t in texts.to_pylist()])
        return np.array([i for x in ids for i in x], np.uint32), np.cumsum([0, *map(len, ids)])


class PieceCache(TextEncoder):
    """Encodes each distinct piece of many texts once. Subclasses encode lists of pieces."""

    kept = KEPT_PIECES

    def __init__(self):
        self._forget()

    def _forget(self) -> None:
        self._known, self._at, self._n, self._ids = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint32)
        self._turn, self._met = 0, np.zeros(0, np.int32)

    def _forget_old(self) -> None:
        """Drop at least half of all pieces, those met longest ago."""
        keep = self._met > np.partition(self._met, len(self._met) // 2)[len(self._met) // 2] if len(self._met) else slice(0)
        self._known, self._met, at, self._n = self._known[keep], self._met[keep], self._at[keep], self._n[keep]
        self._at = np.cumsum(self._n) - self._n
        self._ids = self._ids[np.repeat(at - self._at, self._n) + np.arange(self._n.sum())]

    def cuts(self, data: np.ndarray) -> np.ndarray:
        """Where else than before spaces a new piece may begin. Such pieces are never joined."""
        return np.zeros(0, np.int64)

    def encode_pieces(self, pieces: list[bytes], alone: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(ids, at, n): ids of all pieces, in any order, and where those of each piece begin
        and how many they are. Pieces that are not `alone` begin with a space and a visible
        character and end with one, so they may be joined."""
        raise NotImplementedError

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, offsets = text_bytes(texts)
        rows = np.flatnonzero(np.diff(offsets))
        if not len(rows):
            return np.zeros(0, np.uint32), np.zeros(len(texts) + 1, np.int64)
        space = np.flatnonzero(data[1:-1] == 0x20) + 1
        before, after = data[space - 1], data[space + 1]
        space = space[(_ASCII[before] | ((before >= 0x80) & _LEAD[data[space - 2]])) & (_ASCII[after] | _LEAD[after])]
        edges = np.sort(np.concatenate([space, self.cuts(data), offsets]))
        edges = edges[np.r_[True, edges[1:] != edges[:-1]]]
        start, end = edges[:-1], edges[1:]
        # A text's first and last piece may touch white space or nothing; they stand alone.
        alone = np.zeros(len(start), bool)
        alone[np.searchsorted(start, offsets[rows])] = True
        alone[np.searchsorted(end, offsets[rows + 1])] = True
        hashes = word_hashes(data, start, end, _AS_IS) ^ alone.astype(np.uint64)
        order = np.argsort(hashes)
        distinct = np.r_[True, hashes[order[1:]] != hashes[order[:-1]]]
        index = order[distinct]
        pieces = hashes[index]
        place = np.empty(len(order), np.int64)
        place[order] = np.cumsum(distinct) - 1
        new = ~np.isin(pieces, self._known, assume_unique=True)
        if len(self._known) + new.sum() > self.kept:
            self._forget_old()
            new = ~np.isin(pieces, self._known, assume_unique=True)
        if new.any():
            self._learn(data, pieces[new], start[index[new]], end[index[new]], alone[index[new]])
        known = np.searchsorted(self._known, pieces)
        self._turn += 1
        self._met[known] = self._turn
        at, n = self._at[known][place], self._n[known][place]
        first = np.r_[0, np.cumsum(n)]
        ids = self._ids[np.repeat(at - first[:-1], n) + np.arange(first[-1])]
        return ids, first[np.searchsorted(start, offsets)]

    def _learn(self, data: np.ndarray, pieces: np.ndarray, start: np.ndarray, end: np.ndarray, alone: np.ndarray) -> None:
        raw = data.tobytes()
        ids, at, n = self.encode_pieces([raw[i:j] for i, j in zip(start, end)], alone)
        at = at + len(self._ids)
        self._ids = np.concatenate([self._ids, ids])
        order = np.argsort(np.concatenate([self._known, pieces]), kind="stable")
        met = np.full(len(pieces), self._turn, np.int32)
        self._known, self._at, self._n, self._met = (np.concatenate(x)[order] for x in ((self._known, pieces), (self._at, at), (self._n, n), (self._met, met)))


class PieceEncoder(PieceCache):
    """The ids of a byte-level BPE file, by the `tiktoken` library."""

    def __init__(self, vocabulary: dict[bytes, int], special: dict[str, int], path: str):
        import tiktoken

        super().__init__()
        self.vocabulary, self._path = vocabulary, path
        self._bpe = tiktoken.Encoding("pieces", pat_str=SPLIT, mergeable_ranks=vocabulary, special_tokens=special)
        self.vocabulary_size = max([*vocabulary.values(), *special.values()]) + 1
        self._length = np.zeros(self.vocabulary_size, np.int64)
        for token, i in [*vocabulary.items(), *((s.encode(), i) for s, i in special.items())]:
            self._length[i] = len(token)

    def _tokens(self, piece: bytes) -> np.ndarray:
        text = piece.decode("utf-8", "replace")
        # The split of `tiktoken` has no room for very long runs of white space.
        if len(text) > LONG_RUN and LONG_BLANK.search(text):
            return TextEncoder(self._path, plain=not self._bpe.special_tokens_set).encode(pa.array([text]))[0]
        return np.asarray(self._bpe.encode_to_numpy(text, allowed_special="all"), np.uint32)

    def encode_pieces(self, pieces: list[bytes], alone: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        inner = np.flatnonzero(~alone)
        joined = self._tokens(b"".join([pieces[i] for i in inner])) if len(inner) else np.zeros(0, np.uint32)
        bounds = np.searchsorted(np.cumsum(self._length[joined]), np.cumsum([len(pieces[i]) for i in inner])) + 1
        n = np.zeros(len(pieces), np.int64)
        n[inner] = np.diff(np.r_[0, bounds]) if len(inner) else 0
        single = [self._tokens(pieces[i]) for i in np.flatnonzero(alone)]
        n[alone] = [len(x) for x in single]
        at = np.zeros(len(pieces), np.int64)
        at[inner] = np.r_[0, np.cumsum(n[inner])][:-1]
        at[alone] = len(joined) + np.r_[0, np.cumsum(n[alone])][:-1]
        return np.concatenate([joined, *single]), at, n


def byte_vocabulary(path: str) -> tuple[dict[bytes, int], dict[str, int]] | None:
    """(tokens, special tokens) of a byte-level BPE file whose merges are numbered in their
    order and which adds no other step; None for other tokenizers."""
    if not path.endswith(".json"):
        return None
    with open(path, encoding="utf-8") as f:
        spec = json.load(f)
    model, before = spec["model"], spec.get("pre_tokenizer") or {}
    plain = before.get("type") == "ByteLevel" and before.get("use_regex", True) and not before.get("add_prefix_space") and not spec.get("normalizer") and not model.get("unk_token") and not model.get("dropout")
    added = spec.get("added_tokens", [])
    if not plain or any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in added):
        return None
    special = {t["content"]: t["id"] for t in added}
    vocabulary = {t: i for t, i in model["vocab"].items() if t not in special}
    merges = [vocabulary["".join(m) if isinstance(m, list) else m.replace(" ", "")] for m in model["merges"]]
    if merges != sorted(merges):
        return None
    shown = [b for b in range(256) if 0x21 <= b < 0x7F or 0xA1 <= b < 0xAD or 0xAE <= b]
    byte = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in shown)}
    return {bytes(byte[c] for c in t): i for t, i in vocabulary.items()}, special


@lru_cache(maxsize=2)
def encoder(path: str) -> TextEncoder:
    """The encoder of a tokenizer file: by pieces where that gives the same ids, else text by text."""
    found = byte_vocabulary(path)
    return PieceEncoder(*found, path) if found else TextEncoder(path)
