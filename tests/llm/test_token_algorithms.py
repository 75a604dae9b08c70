"""Byte-pair encoding, token alignment and importance resampling against plain versions."""

from __future__ import annotations

import base64
import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from stratus.llm import alignment, importance
from stratus.llm.alignment import aligned_tokens, link_support, token_pairs
from stratus.llm.byte_pairs import BytePairs, RankQueue, byte_pairs, token_bytes, token_ids
from stratus.llm.importance import draw
from stratus.llm.tokens import SPLIT

FOLDER = os.environ["TOKENIZER_DIR"]
RANKS, BYTES, PIECES = (os.path.join(FOLDER, n) for n in ("byte_bpe_multi_50k.tiktoken", "byte_bpe_50k.json", "piece_bpe_32k.model"))
#: Made-up texts: scripts, special strings, white space and long runs that are hard to cut.
ODD = ["", None, " ", "  a  b ", "a\x1cb \x1c c", "x   y", "it's we'll 's", "<|endoftext|> </s> <s> <unk>", "tab\t x\n\n y \r\n", "日本 語 テキスト", "▁ x", "a" * 3000, " " * 3000, "\0 \0a", "😀 😀a", "1 22 333", "é é", "abcabc" * 300, "the end " * 12_000]


def odd_texts(seed: int, parts: list[str], n: int = 400) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices(parts, k=rng.randrange(60))) for _ in range(n)]


def frame(spark, texts: list[str | None]):
    """Texts under running numbers, the first twice, one without number, and a clashing column."""
    rows = [(i, t, 0) for i, t in enumerate(texts)] + [(0, texts[0], 0), (None, "no id", 0)]
    return spark.createDataFrame(rows, "doc_id long, text string, ids int")


def test_rank_queue_gives_the_lowest_rank_first():
    queue, rng, held = RankQueue(300_000), random.Random(1), {}
    for _ in range(300):
        ranks = [rng.choice([3, 64, 4095, 4096, 299_999, rng.randrange(300_000)]) for _ in range(rng.randrange(4))]
        places = [rng.randrange(1000) for _ in ranks]
        queue.push(np.array(ranks, int), np.array(places, int))
        for r, p in zip(ranks, places):
            held.setdefault(r, []).append(p)
        if held:
            rank, at = queue.pop()
            assert rank == min(held) and at.tolist() == sorted(held.pop(rank))
    while held:
        rank, at = queue.pop()
        assert rank == min(held) and at.tolist() == sorted(held.pop(rank))
    assert queue.pop() is None


def merged_one_pair_at_a_time(ranks: dict[bytes, int], piece: bytes) -> list[int]:
    parts = [piece[i : i + 1] for i in range(len(piece))]
    while len(parts) > 1:
        rank, i = min((ranks.get(a + b, math.inf), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
        if rank == math.inf:
            break
        parts[i : i + 2] = [parts[i] + parts[i + 1]]
    return [ranks[p] for p in parts]


def test_any_order_of_ranks_merges_right(tmp_path):
    """Also vocabularies in which a merge makes a pair of a lower rank."""
    for seed in range(30):
        rng = random.Random(seed)
        tokens = list({"".join(rng.choices("abc", k=rng.randrange(2, 5))).encode() for _ in range(25)})
        ranks = {t: i for i, t in enumerate([bytes([b]) for b in range(256)] + tokens)}
        path = tmp_path / f"{seed}.ranks"
        path.write_bytes(b"".join(base64.b64encode(t) + b" %d\n" % i for t, i in ranks.items()))
        words = ["".join(rng.choices("abc", k=rng.randrange(1, 30))) for _ in range(200)]
        ids, first = BytePairs(str(path), SPLIT).encode(pa.array(words))
        for word, i, j in zip(words, first, first[1:]):
            word = word.encode()
            assert ids[i:j].tolist() == ([ranks[word]] if word in ranks else merged_one_pair_at_a_time(ranks, word))


def test_token_ids_equal_the_library_and_decode(spark):
    ranks = {base64.b64decode(t): int(r) for t, r in map(bytes.split, open(RANKS, "rb"))}
    library = tiktoken.Encoding("library", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    texts = ODD + odd_texts(1, ["aa", "a", "==", "=", "é", "日", "1", " ", " ", "\n", "'s"]) + odd_texts(2, list("abeinorst"))
    docs = frame(spark, texts)
    found = docs.select("doc_id", "text", token_ids(F.col("text"), RANKS).alias("found")).select("*", token_bytes(F.col("found"), RANKS).alias("back"))
    for r in found.collect():
        assert r.found == library.encode_ordinary(r.text or "") and bytes(r.back) == (r.text or "").encode()
    assert docs.limit(0).select(token_ids(F.col("text"), RANKS)).count() == 0


@pytest.mark.parametrize("character", [" ", "\n", "q", "日"])
def test_very_long_pre_tokens(character):
    text = character * 1_500_000
    vocabulary = byte_pairs(RANKS)
    ids, _ = vocabulary.encode(pa.array([text]))
    assert vocabulary.decode(ids.tolist()) == text.encode()


def aligned_plainly(texts: list[str | None]) -> list[tuple]:
    """(n_a, n_b, groups, links) by the libraries on whole texts and a loop over common ends."""
    a_model, b_model = Tokenizer.from_file(BYTES), sentencepiece.SentencePieceProcessor(model_file=PIECES)
    a_model.encode_special_tokens = True
    shown = [b for b in range(256) if chr(b).isprintable() and not chr(b).isspace()]
    byte = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in shown)}
    out = []
    for text in texts:
        whole = f" {text}".encode()
        a, b = (a_model.encode(f" {text}", add_special_tokens=False).ids, b_model.encode(text)) if text else ([], [])
        in_a = [bytes(byte[c] for c in a_model.id_to_token(i)) for i in a]
        in_b = [bytes([int(b_model.id_to_piece(i)[3:5], 16)]) if b_model.is_byte(i) else b_model.id_to_piece(i).replace("▁", " ").encode() for i in b]
        if b"".join(in_a) != whole or b"".join(in_b) != whole:
            out.append((0, 0, "", []))
            continue
        ends_a, ends_b = np.cumsum([*map(len, in_a)]).tolist(), np.cumsum([*map(len, in_b)]).tolist()
        groups, links, i, j = [], [], 0, 0
        for end in sorted({*ends_a} & {*ends_b}):
            k, m = ends_a.index(end, i) + 1, ends_b.index(end, j) + 1
            groups.append(f"{','.join(map(str, a[i:k]))}|{','.join(map(str, b[j:m]))}")
            links.append((a[k - 1], b[m - 1]))
            i, j = k, m
        out.append((len(a), len(b), ";".join(groups), links))
    return out


def test_alignment_equals_a_plain_loop(spark):
    texts = ODD + odd_texts(3, ["the", "ing", " ", "  ", "\n", "日", "é", "1", "Ab", "'s", " of", " re"])
    docs = frame(spark, texts)
    aligned = aligned_tokens(docs, BYTES, PIECES).cache()
    pairs = token_pairs(aligned).cache()
    expected = aligned_plainly([r.text for r in docs.collect()])
    names = {r.link: (r.a_id, r.b_id) for r in pairs.collect()}
    found = Counter((r.n_a, r.n_b, r.groups, *(names[i] for i in r.links)) for r in aligned.collect())
    assert found == Counter((*e[:3], *e[3]) for e in expected)
    count = Counter(link for e in expected for link in e[3])
    best = {}
    for (_, b), n in count.items():
        best[b] = max(best.get(b, 0), n)
    assert {names[r.link]: r.n for r in pairs.collect()} == count
    support = aligned.select(link_support(F.col("links"), pairs).alias("s")).select("s.*").collect()
    assert Counter(map(tuple, support)) == Counter((sum(count[x] == best[x[1]] for x in e[3]), sum(count[x] for x in e[3])) for e in expected)
    assert aligned_tokens(docs.limit(0), BYTES, PIECES).count() == 0


def test_fragments_join_in_any_order(monkeypatch):
    monkeypatch.setattr(alignment, "RANGE", 50)
    monkeypatch.setattr(alignment, "REACH", 30)
    rng, model = random.Random(4), alignment.alignment(BYTES, PIECES)
    texts = [" ".join(rng.choices(["understanding", "of", "ocean-going", "日本語", "vessels,", "1234"], k=80)) for _ in range(40)]
    for text, expected in zip(texts, aligned_plainly(texts)):
        found = [model.fragment(*r) for r in alignment.ranges(text)]
        assert len(found) > 3
        while len(found) > 1:
            i = rng.randrange(len(found) - 1)
            found[i : i + 2] = [found[i] + found[i + 1]]
        whole = found[0]
        groups = f"{','.join(map(str, whole.head_a))}|{','.join(map(str, whole.head_b))};{whole.groups}"
        assert (whole.n_a, whole.n_b, groups[:-1]) == expected[:3]
        assert [(link >> 32, link % (1 << 32)) for link in whole.links.tolist()] == expected[3]


WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def drawn_plainly(docs: list[tuple], target: list[str], percent: int, min_words: int) -> set[tuple]:
    def runs(text: str | None) -> tuple[int, list[int]]:
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        return len(words), [zlib.crc32(" ".join(words[i : i + n]).encode()) % 10_000 for n in (1, 2, 3) for i in range(len(words) - n + 1)]

    features = [(doc_id, *runs(text)) for doc_id, text in docs]
    s, t = Counter(b for _, _, f in features for b in f), Counter(b for text in target for b in runs(text)[1])
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (s.total() + 10_000) / ((s[b] + 1) * (t.total() + 10_000))))
    rows = []
    for doc_id, n, found in features:
        h = int(hashlib.sha256(f"42:{doc_id}".encode()).hexdigest()[:8], 16)
        weight = sum(map(gain, found))
        score = None if doc_id is None else weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        rows.append([doc_id, n, len(found), weight, score])
    enters = sorted((r for r in rows if r[1] >= min_words and r[4] is not None), key=lambda r: (-r[4], r[0]))
    ranks = {r[0]: i + 1 for i, r in enumerate(enters[: len(enters) * percent // 100])}
    return {(*r, ranks.get(r[0])) for r in rows}


def test_draw_equals_a_plain_version(spark):
    rng = random.Random(5)
    words = ["sea", "Wind", "tide", "x1", "été", "日本", "of", "the", "q" * 100, "Z" * 3000]
    docs = [(i, "-".join(rng.choices(words, k=rng.randrange(60)))) for i in range(900)] + [(1000, None), (1001, ""), (1002, " \0\n\x01 "), (None, "tide " * 40), (1003, "tide " * 300_000)]
    target = ["the tide of the sea", "wind Wind wind", ""]
    found = draw(spark.createDataFrame(docs, "doc_id long, text string").withColumn("rank", F.lit("caller's")), spark.createDataFrame([(t,) for t in target], "text string"), percent=10, min_words=20)
    assert found.columns == ["doc_id", "n_words", "n_features", "weight", "score", "rank"]
    assert set(map(tuple, found.collect())) == drawn_plainly(docs, target, 10, 20)


def test_draw_from_nothing(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert draw(none, none).count() == 0
    assert draw(spark.createDataFrame([(1, "few words")], "doc_id long, text string"), none).first()["rank"] is None


def test_checksums_combine():
    before, after = [b"", b"a", b"x" * 500], [b"b" * 300, b"", b"yz"]
    crc = lambda parts: np.array([zlib.crc32(p) for p in parts], np.uint32)
    joined = importance.joined_crc(crc(before), crc(after), np.array([*map(len, after)]))
    assert joined.tolist() == [zlib.crc32(a + b) for a, b in zip(before, after)]
