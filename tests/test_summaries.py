"""Frequent values and label pairs checked against brute force on small rows (including odd ones)."""

import itertools
import random
from collections import Counter

from orderstar.operators.summaries import cooccurrence, frequent_items


def test_cooccurrence_matches_brute_force(spark):
    rng = random.Random(3)
    labels = ["a", "b", "c", "d", "é", "Z", "a b"]
    rows = []
    for g in range(300):
        for _ in range(rng.randint(1, 6)):
            rows.append((f"g{g}", rng.choice(labels)))
    rows += [("g0", "a")] * 5 + [("g_null", None)]  # repeated rows and a NULL label
    df = spark.createDataFrame(rows, "g string, label string").repartition(5)
    got = {(r.label_a, r.label_b): (r.orders, r.groups) for r in cooccurrence(df, "g", "label").collect()}
    sets = {}
    for g, l in rows:
        if l is not None:
            sets.setdefault(g, set()).add(l)
    expected = Counter()
    for s in sets.values():
        for a, b in itertools.combinations(sorted(s), 2):
            expected[(a, b)] += 1
    assert {k: v[0] for k, v in got.items()} == dict(expected)
    assert {v[1] for v in got.values()} == {len(sets)}


def test_frequent_items_bounds(spark):
    rng = random.Random(5)
    rows = [("hot",)] * 3000 + [("warm",)] * 400 + [(None,)] * 50
    rows += [(f"s{rng.randint(0, 5000)}",) for _ in range(6000)]
    df = spark.createDataFrame(rows, "s string").repartition(7)
    n = len(rows)
    truth = Counter(r[0] for r in rows)
    got = {r.item: r.approx_count for r in frequent_items(df, "s", 0.02, tracked=1500).collect()}
    for item, c in truth.items():
        if item is not None and c >= 0.02 * n:
            assert item in got
    for item, est in got.items():
        assert truth[item] >= 0.015 * n
        assert abs(truth[item] - est) <= 0.005 * n
