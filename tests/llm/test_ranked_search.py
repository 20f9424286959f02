"""Ranked search against a plain version that scores every document."""

import random
import re
from collections import Counter
from math import floor, log

from orderstar.llm import ranked_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _words(text):
    return [w.translate(LOWER) for w in TERM.findall(text or "")]


def _plain(documents, queries, k):
    counted = [(i, Counter(_words(t))) for i, t in documents]
    counted = [(i, c) for i, c in counted if c]
    n, everything = len(counted), sum(sum(c.values()) for _, c in counted)
    holding = Counter(t for _, c in counted for t in c)
    wanted = {}
    for i, text in queries:
        wanted.setdefault(i, set()).update(_words(text))
    rows = []
    for item, terms in wanted.items():
        scored = []
        for i, c in counted:
            m = 50 + 50 * sum(c.values()) * n // everything
            score = sum(floor(1000 * log((2.0 * n + 2) / (2.0 * holding[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 20 * m)) for t in terms if t in c)
            scored += [(-score, i is None, i)] if score > 0 else []
        scored.sort(key=lambda s: (s[0], s[1], s[2] or 0))
        rows += [(item, r, i, -s) for r, (s, _, i) in enumerate(scored[:k], 1)]
    return rows


def _sorted(rows):
    return sorted(map(tuple, rows), key=repr)


# Texts made up for this test.
def _texts(rng, n, longest):
    return [" ".join(f"t{int(rng.paretovariate(0.7)) % 500}" for _ in range(rng.randrange(longest))) for _ in range(n)]


def test_equals_plain_version(spark, monkeypatch):
    rng = random.Random(5)
    documents = list(enumerate(_texts(rng, 900, 40)))
    documents += [(i + 1000, t) for i, t in documents[:200]]  # copies: equal scores
    documents += [(2000, None), (2001, ""), (None, "T1 t2"), (None, "t1 t2"), (2002, "t1 " * 5000), (2003, "Émile东京 É")]
    queries = [*enumerate(_texts(rng, 70, 12)), (70, None), (71, "!"), (72, "unheard"), (None, "t3 t4"), (3, "t9"), (73, "Émile东京")]
    docs = spark.createDataFrame([(i, t, 1) for i, t in documents], "doc_id long, text string, score int").repartition(3)
    items = spark.createDataFrame(queries, "item_id long, text string")
    expected = _sorted(_plain(documents, queries, 20))
    assert _sorted(ranked_search.search(docs, items, k=20).collect()) == expected
    monkeypatch.setattr(ranked_search, "TERMS_AT_ONCE", 100)  # several blocks of queries
    assert _sorted(ranked_search.search(docs, items, k=20).collect()) == expected


def test_empty_tables(spark):
    empty = spark.createDataFrame([], "doc_id long, item_id long, text string")
    one = spark.createDataFrame([(1, 1, "a b c")], "doc_id long, item_id long, text string")
    assert ranked_search.search(empty, one).collect() == []
    assert ranked_search.search(one, empty).collect() == []
