"""Near-duplicate components against a brute-force comparison of whole shingle sets."""

from __future__ import annotations

import random
import re
from collections import defaultdict

from stratus.llm.near_duplicates import near_duplicates


def brute_force(rows, width, percent=80):
    """The expected (n_shingles, component_id) of each row, by comparing every pair that
    shares a shingle."""
    sets = []
    for _, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))} if words else set())
    where = defaultdict(set)
    for i, s in enumerate(sets):
        for x in s:
            where[x].add(i)
    parent = list(range(len(rows)))

    def top(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i, s in enumerate(sets):
        for j in set().union(*(where[x] for x in s)) if s else ():
            if j > i and 100 * len(s & sets[j]) >= percent * len(s | sets[j]):
                parent[top(j)] = top(i)
    least = defaultdict(list)
    for i, (doc_id, _) in enumerate(rows):
        if doc_id is not None:
            least[top(i)].append(doc_id)
    return [(doc_id, len(sets[i]), min(least[top(i)], default=None)) for i, (doc_id, _) in enumerate(rows)]


def compare(spark, rows, width):
    got = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), width).collect()
    key = lambda r: tuple((x is None, x) for x in r)
    assert sorted(((r.doc_id, r.n_shingles, r.component_id) for r in got), key=key) == sorted(brute_force(rows, width), key=key)
    return got


def test_components_match_brute_force(spark):
    """Made-up texts: chains of edited copies, short texts, and passages shared by many."""
    rng = random.Random(7)
    words = [f"w{i}" for i in range(400)]
    passage = rng.choices(words, k=40)
    rows = []
    for _ in range(12):
        text = rng.choices(words, k=rng.choice([3, 6, 12, 60, 300]))
        for _ in range(rng.choice([1, 3, 12])):
            rows.append((len(rows), " ".join(text)))
            text = list(text)
            text[rng.randrange(len(text))] = rng.choice(words)
    rows += [(len(rows) + i, " ".join(passage + rng.choices(words, k=30))) for i in range(20)]
    rng.shuffle(rows)
    compare(spark, rows, 4)


def test_odd_rows(spark):
    """Null and empty texts, null and repeated ids, repeated rows, case and white space."""
    same = "The quick  brown\tfox jumps over the lazy dog"
    rows = [(1, None), (2, ""), (3, " \n"), (4, "one"), (5, "ONE"), (6, same), (7, same.lower()), (7, same), (7, "something else entirely here today"), (None, same), (None, "nobody shares this text at all"), (9, "x " * 50000)]
    got = compare(spark, rows, 4)
    assert {r.doc_id for r in got if not r.kept} == {None, 5, 7}
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0
