"""Small rows with odd cases through each operator, against brute force or a round trip."""

from __future__ import annotations

import itertools
import os
import random
import tracemalloc
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from stratus.llm import packing, quality
from stratus.llm.decontamination import benchmark_leaks, tiles
from stratus.llm.exact_search import largest_products
from stratus.llm.language import language, learn_languages
from stratus.llm.packing import pack
from stratus.llm.page_text import main_text, page_text
from stratus.llm.quality import learn_quality, quality_score
from stratus.llm.sharding import shard
from stratus.llm.token_counts import token_counts
from stratus.llm.tokens import encoder
from stratus.llm.url_rules import host_word_rule, judge_urls, path_rule
from stratus.plans.warehouse import fresh_dir
from tests.conftest import tables

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
#: Made-up texts: null, empty, blank, repeated, very long, and one id twice. `text_hash` stands
#: for a column of the caller whose name an operator uses too.
ODD = [(1, None, 0), (2, "", 0), (3, " \n ", 0), (4, "the same words", 0), (5, "the same words", 0), (5, "the same words", 0), (None, "no id", 0), (6, "long words " * 30_000, 0), (7, "ünï cödé 😀", 0)]
ODD_SCHEMA = "doc_id long, text string, text_hash int"


def test_token_counts_use_the_cache(spark):
    docs, cache = spark.createDataFrame(ODD, ODD_SCHEMA), fresh_dir(spark, "test-cache")
    ids, first = encoder(TOKENIZER).encode(pa.array([t for _, t, _ in ODD]))
    expected = sorted((str(d), len((t or "").encode()), int(n), bool(n > 1024)) for (d, t, _), n in zip(ODD, np.diff(first)))
    for _ in range(2):
        assert sorted((str(r[0]), *r[1:]) for r in token_counts(docs, TOKENIZER, cache).collect()) == expected
        assert spark.read.parquet(f"{cache}/counts").count() == len({t or "" for _, t, _ in ODD})
    assert token_counts(docs.limit(0), TOKENIZER, cache).count() == 0


def test_packing_is_a_round_trip(spark):
    rows = ODD + [(100 + i, " ".join(random.Random(i).choices(["red", "green", "blue", "sea", "sky"], k=i * 7)), 0) for i in range(80)]
    pieces = pack(spark.createDataFrame(rows, ODD_SCHEMA), TOKENIZER, window=256).collect()
    ids, first = encoder(TOKENIZER).encode(pa.array([t for _, t, _ in rows]))
    whole = sorted(zlib.crc32(np.r_[ids[a:b], 1].astype("<u4").tobytes()) for a, b in zip(first[:-1], first[1:]))
    sequences, texts = {}, {}
    for p in pieces:
        assert len(p.ids) == 4 * p.length
        sequences.setdefault(p.sequence_id, []).append((p.offset, p.length))
        if p.doc_id != 5:
            texts.setdefault(p.doc_id, []).append((p.start, bytes(p.ids)))
    for spans in sequences.values():
        end = 0
        for offset, length in sorted(spans):
            assert offset == end
            end += length
        assert end <= 256 and end & (end - 1) == 0
    assert {zlib.crc32(b"".join(ids for _, ids in sorted(x))) for x in texts.values()} <= set(whole)
    assert sum(p.length for p in pieces) == len(ids) + len(rows)
    assert pack(spark.createDataFrame([], ODD_SCHEMA), TOKENIZER).count() == 0


def test_packing_finds_neighbours_in_a_corpus_of_many_shards(spark, monkeypatch):
    """Made-up texts on 100 subjects of eight documents each, too many for one shard."""
    monkeypatch.setattr(packing, "SHARD_DOCUMENTS", 64)
    words = [[f"{a}{b}{s}" for a in "bdfgk" for b in "aeiou"] for s in (f"{chr(97 + i // 10)}{chr(107 + i % 10)}" for i in range(100))]
    rows = [(i, " ".join(random.Random(i).choices(words[i % 100], k=40))) for i in range(800)]
    sequences = {}
    for p in pack(spark.createDataFrame(rows, "doc_id long, text string").repartition(4), TOKENIZER, window=512).collect():
        sequences.setdefault(p.sequence_id, []).append((p.offset, p.doc_id % 100))
    pairs = [(a[1], b[1]) for s in sequences.values() for a, b in zip(sorted(s), sorted(s)[1:])]
    assert len(pairs) > 400 and np.mean([a == b for a, b in pairs]) > 0.6


def test_terms_of_many_documents_are_counted_in_little_memory():
    ids = np.arange(1000, dtype="<u4").tobytes()
    batch = pa.RecordBatch.from_arrays([pa.array([ids] * 4000, pa.binary())], ["ids"])
    tracemalloc.start()
    (found,) = packing._document_frequencies(1000)(iter([batch]))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert found.column("n").to_pylist() == [4000] * 1000
    assert peak < 2 * batch.nbytes


def test_equal_documents_fill_shards_evenly():
    ids, first = np.tile(np.arange(5), 2000), np.arange(0, 10_001, 5)
    points = packing.subjects(ids, first, np.arange(2000), np.ones(10, np.float32), 5.0)
    tree = packing.subject_tree(points[::4], np.ones(500), 3)
    assert np.bincount(packing.subject_shards(points, *tree), minlength=8).max() < 400


def test_shards_are_even_and_gapless(spark):
    rows = ODD[:-2] + [(i, "word " * (i % 37), 0) for i in range(1000, 3000)]
    placed = shard(spark.createDataFrame(rows, ODD_SCHEMA), 4).toPandas()
    assert len(placed) == len(rows)
    sizes = placed.groupby("shard")["size"].sum()
    assert sizes.max() < 1.02 * sizes.min()
    for _, part in placed.groupby("shard"):
        assert sorted(part["slot"]) == list(range(len(part)))
    assert shard(spark.createDataFrame([], ODD_SCHEMA)).count() == 0


def test_many_short_texts_are_spread_too(spark):
    """A third of all rows have no text, and half of those no id."""
    rows = [(i, f"{i} " + "word " * (200 + i % 37)) for i in range(4000)] + [(i if i % 2 else None, None) for i in range(2000)]
    placed = shard(spark.createDataFrame(rows, "doc_id long, text string"), 4).toPandas()
    assert placed.groupby("shard").size().max() < 1.1 * len(rows) / 4
    assert placed.groupby("shard")["size"].sum().max() < 1.02 * placed["size"].sum() / 4
    for _, part in placed.groupby("shard"):
        assert sorted(part["slot"]) == list(range(len(part)))


def test_leaks_are_found_in_any_order(spark):
    item = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu"
    words = item.split()
    docs = [(1, f"Intro: {item.upper()}!", 0), (2, " ".join(words[6:] + ["x"] + words[:6]), 0), (3, " ".join(words[:5]), 0), *ODD]
    bench = spark.createDataFrame([(7, item), (8, item), (9, None), (10, "too short")], "item_id long, text string")
    found = benchmark_leaks(spark.createDataFrame(docs, ODD_SCHEMA), bench).collect()
    assert {(r.doc_id, r.item_id, r.matched_words) for r in found} == {(1, 7, 12), (2, 7, 12)}
    assert benchmark_leaks(spark.createDataFrame(docs, ODD_SCHEMA), bench.limit(0)).count() == 0


def test_tiles_mark_each_word_once():
    # The item's words 0-5 stand twice in the document; the longer match wins.
    doc, item = np.r_[0:4, 10:12], np.r_[0:4]
    assert tiles(doc, np.r_[0:4, 0:2], item, item, 3) == [(0, 0, 6)]


def _plain_tiles(doc: list[int], item: list[int], width: int) -> list[tuple[int, int, int]]:
    """Mark the longest common passage of unmarked words until none of `width` words is left."""
    marked_doc, marked_item, found = set(), set(), []
    while True:
        best = (width - 1, 0, 0)
        for d in range(len(doc)):
            for i in range(len(item)):
                n = 0
                while d + n < len(doc) and i + n < len(item) and doc[d + n] == item[i + n] and d + n not in marked_doc and i + n not in marked_item:
                    n += 1
                if n > best[0]:
                    best = (n, d, i)
        if best[0] < width:
            return found
        n, d, i = best
        found.append((d, i, n))
        marked_doc.update(range(d, d + n))
        marked_item.update(range(i, i + n))


def test_tiles_equal_plain_greedy_tiling():
    draw = np.random.default_rng(4)
    for _ in range(300):
        words, width = int(draw.integers(1, 5)), int(draw.integers(2, 5))
        doc, item = (draw.integers(0, words, draw.integers(width, 40)).tolist() for _ in range(2))
        runs = [np.array([sum((w + 1) * 7**k for k, w in enumerate(side[at : at + width])) for at in range(len(side) - width + 1)]) for side in (doc, item)]
        assert tiles(np.arange(len(runs[0])), runs[0], np.arange(len(runs[1])), runs[1], width) == _plain_tiles(doc, item, width)


def test_leaks_in_a_text_of_one_repeated_word(spark):
    docs = spark.createDataFrame([(1, "no " * 200_000), (2, "no " * 150)], "doc_id long, text string")
    bench = spark.createDataFrame([(7, "no " * 400), (7, "yes and " * 200), (None, "no " * 300)], "item_id long, text string")
    found = benchmark_leaks(docs, bench).collect()
    assert sorted((r.doc_id, r.item_words, r.matched_words) for r in found) == [(1, 300, 300), (1, 400, 400), (2, 300, 150)]


def test_line_labels_equal_a_sum_over_all_labellings(monkeypatch):
    monkeypatch.setattr(quality, "BLOCK", 3)
    draw = np.random.default_rng(5)
    first = np.array([0, 8, 8, 9, 13])
    good, step = draw.normal(0, 2, 13), draw.normal(0, 1, (2, 2))
    expected, steps = np.zeros(13), np.zeros((2, 2))
    for a, b in zip(first[:-1], first[1:]):
        labellings = list(itertools.product((0, 1), repeat=b - a))
        weights = np.exp([sum(good[a + i] * y for i, y in enumerate(ys)) + sum(step[pair] for pair in zip(ys, ys[1:])) for ys in labellings])
        for ys, share in zip(labellings, weights / weights.sum()):
            expected[a:b] += share * np.array(ys)
            for pair in zip(ys, ys[1:]):
                steps[pair] += share
    found, found_steps = quality.marginals(good, step, first)
    assert np.allclose(found, expected) and np.allclose(found_steps, steps)


def test_url_rules(spark):
    rules = [path_rule("allow", "org/"), path_rule("block", "example.org/es/"), path_rule("block", "example.org/en/1"), host_word_rule("pills")]
    expected = {
        "http://a.example.org/es/x?y": ("example.org/es/", "block"),
        "HTTP://EXAMPLE.ORG/en/17#z": ("example.org/en/1", "block"),
        "http://notexample.org/es/": ("org/", "allow"),
        "http://example.org": (None, "allow"),
        "http://cheap-pills.com/": ("host:pills", "block"),
        "http://spills.com/pills": (None, "allow"),
        "no address": (None, "allow"),
        None: (None, "allow"),
    }
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate([*expected, *expected])], "page_id long, url string, rule string")
    judged = judge_urls(pages, rules).collect()
    assert len(judged) == 2 * len(expected)
    assert {r.url: (r.rule, r.verdict) for r in judged} == expected


def test_page_text_keeps_the_article(spark):
    html = """<html><head><title>T</title><script>var x = "<p>";</script></head><body><header>Site</header>
    <nav><ul><li><a href=/>Home</a><li>News</ul></nav><div class="cookie-notice">We use cookies</div><main><article><h1>Head&amp;line</h1>
    <p>First  <b>bo</b>ld part that runs on for quite some words.<p>Short.<div class=ad>Buy now</div><form>Name <input></form>
    <p>Last part, which is also long enough to be text.</article><section id="comments"><p>Nice reading, thanks to all who wrote it!</section></main>
    <aside>More</aside><footer>&copy; all</footer></body></html>"""
    assert main_text(html) == "Head&line First bold part that runs on for quite some words. Short. Last part, which is also long enough to be text."
    assert [main_text(x) for x in (None, "", "<", "<p>cut <a hre", "plain")] == ["", "", "<", "cut", "plain"]
    pages = spark.createDataFrame([(1, None, None), (None, "u", "<p>é 😀</p>")], "page_id long, url string, html string")
    assert sorted((r.text, r.n_chars) for r in page_text(pages).collect()) == [("", 0), ("é 😀", 3)]


def test_page_text_keeps_title_and_lead_beside_a_long_part():
    long = "".join(f"<p>Paragraph {i} of the long part, which has many words in it.</p>" for i in range(30))
    parts = "<h1>Title</h1><p>A lead of a few words, long enough to be text.</p>", f'<div class="body">{long}</div>', "<section><p>A short section after it, in words as well.</p></section>"
    expected = main_text("<article>" + "".join(parts).replace("div", "p") + "</article>")
    assert expected.startswith("Title A lead") and expected.endswith("as well.")
    for tag in ("article", "main", "div"):
        page = f"<body><nav><a href=/>Home</a></nav><{tag}>{''.join(parts)}</{tag}><footer>End</footer></body>"
        assert main_text(page) == expected
    assert main_text(f"<main><article><h1>Title</h1><article>{long}</article></article><article><p>Other</article></main>").startswith("Title Paragraph 0")


def test_search_equals_brute_force(spark):
    """Random vectors with many equal ones, ties, nulls and one of another length."""
    rng = np.random.default_rng(5)
    rows = [(i, [int(x) for x in rng.integers(-3, 4, 3)]) for i in range(400)] + [(400 + i, [1, 1, 1]) for i in range(60)] + [(1000, None), (None, [1, 1, 1]), (1010, [5])]
    found = {}
    for r in largest_products(spark.createDataFrame(rows, "vec_id long, vector array<long>"), "vec_id % 10 = 0", 5).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    valid = [(i, v) for i, v in rows if i is not None and v and len(v) == 3]
    expected = {q: sorted(((i, int(np.dot(v, w))) for i, v in valid if i != q), key=lambda x: (-x[1], x[0]))[:5] for q, w in valid if q % 10 == 0}
    assert found == expected


def test_learned_scores_on_held_out_documents(spark):
    docs = spark.read.parquet(f"{tables('0.01')}/documents.parquet")
    labels = spark.read.parquet(f"{tables('0.01')}/labels.parquet")
    held_out = F.pmod("doc_id", F.lit(3)) == 0
    good_lines, languages = learn_quality(docs.filter(~held_out), labels), learn_languages(docs.filter(~held_out), TOKENIZER)
    scored = docs.filter(held_out).join(labels, "doc_id").select("lang", "quality", quality_score(F.col("text"), good_lines).alias("score"), language(F.col("text"), languages).alias("found")).collect()
    assert np.mean([(r.score >= 0.5) == (r.quality == 1) for r in scored]) > 0.93
    assert np.mean([r.found.lang_pred == r.lang for r in scored]) > 0.98
    odd = spark.createDataFrame([*ODD, (8, "123 ...", 0)], ODD_SCHEMA).select("doc_id", quality_score(F.col("text"), good_lines).alias("score"), language(F.col("text"), languages).alias("found")).collect()
    assert {r.doc_id for r in odd if r.found.lang_pred == "und"} == {1, 2, 3, 8}
    assert all(0 <= r.score <= 1 and 0 <= r.found.score <= 1 for r in odd)
    assert learn_languages(docs.limit(0), TOKENIZER).languages == []


ARTICLE = "".join(f"<p>Paragraph {i} of the article, which has quite some words in it.</p>" for i in range(8))


def test_page_text_doesnt_judge_wrappers_by_their_class():
    expected = main_text(f"<article>{ARTICLE}</article>")
    for name in ("page has-sidebar", "no-sidebar", "ad-free", "comments-off widget", "related"):
        for tag in ("article", "div"):
            assert main_text(f'<body><nav><a href=/>Home</a></nav><div class="{name}"><{tag}>{ARTICLE}</{tag}></div></body>') == expected


def test_page_text_inside_an_article_drops_only_what_is_no_text():
    for name in ("share-price", "notice", "related work"):
        assert "fell by a tenth" in main_text(f'<article>{ARTICLE}<div class="{name}">The price fell by a tenth.</div></article>')
    for block in ('<div class="ad">Buy now</div>', '<div class="newsletter-signup">Buy now</div>', '<ul class="share"><li><a href=/>Buy now</a></ul>'):
        assert "Buy now" not in main_text(f"<article>{ARTICLE}{block}{ARTICLE}</article>")


def test_page_text_leaves_an_advert_longer_than_the_article():
    assert main_text(f'<body><div class="ad">{ARTICLE}</div><article><h1>Title</h1><p>Few words.</article></body>') == "Title Few words."


def test_page_text_without_article_leaves_a_second_column():
    column = "".join(f"<div><h4><a href=/{i}>Item {i}</a></h4><span>{i} min</span></div>" for i in range(9))
    assert main_text(f"<body><div><div><h1>A title of some words</h1>{ARTICLE}</div><div>{column}</div></div></body>") == "A title of some words " + main_text(f"<article>{ARTICLE}</article>")


def test_page_text_takes_unclosed_tags_in_linear_time():
    import time

    start = time.process_time()
    for tags in ("<div>x", "<b>x", "<b>x<br>", "<b></i>x", "<div></section>x", "<li><p>x"):
        assert main_text(tags * 50_000).startswith("x")
    assert time.process_time() - start < 30
