"""Vector near-duplicates against the cosine of every pair."""

import numpy as np
from pyspark.sql import functions as F

from orderstar.llm.vector_links import links_among, near_duplicate_vectors
from tests.llm.test_simhash import smallest_reachable


def near(rng, x, cosine):
    other = rng.standard_normal(len(x))
    other -= other @ x / (x @ x) * x
    return cosine * x / np.linalg.norm(x) + np.sqrt(1 - cosine**2) * other / np.linalg.norm(other)


def test_every_pair_and_odd_vectors(spark):
    rng = np.random.default_rng(6)
    x = [rng.standard_normal(32) for _ in range(300)]
    x += [near(rng, x[i % 60], rng.uniform(0.93, 1)) for i in range(400)]
    x += [near(rng, x[0], 0.995) * 10.0 ** rng.integers(-200, 200) for _ in range(150)] + [x[1], x[1]]
    unit = np.array([v / np.linalg.norm(v / np.abs(v).max()) / np.abs(v).max() for v in x])
    a, b = np.nonzero(np.triu(unit @ unit.T >= 0.95, 1))
    counts = np.bincount(np.concatenate((a, b)), minlength=len(x))
    root = smallest_reachable(range(len(x)), list(zip(a.tolist(), b.tolist())))
    odd = [None, [], [0.0] * 32, [1.0] * 31 + [None], [1.0] * 31 + [float("nan")], [float("inf")] * 32, [1.0] * 16]
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(1000 + i, v) for i, v in enumerate(odd)] + [(None, x[1].tolist()), (0, x[0].tolist())]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>").withColumn("links", F.lit("x"))
    want = {i: (int(counts[i]), root[i], root[i] == i) for i in range(len(x))} | {1000 + i: (0, 1000 + i, True) for i in range(len(odd))}
    want[None] = (0, None, True)
    for options in ({}, {"block_rows": 40}, {"missed": 0, "block_rows": 200}):
        got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in near_duplicate_vectors(df, **options).collect()}
        assert got == want


def test_pairs_at_the_threshold_are_found(spark):
    rng = np.random.default_rng(9)
    x = [rng.standard_normal(48) for _ in range(3000)]
    x += [near(rng, v, 0.9502) for v in x]
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    assert near_duplicate_vectors(df).where("n_links = 1").count() == len(x)


def test_bound_loses_no_pair():
    rng = np.random.default_rng(1)
    x = [rng.standard_normal(64) for _ in range(500)]
    x = np.array(x + [near(rng, v, 0.951) for v in x])
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    a, b = np.triu_indices(len(x), 1)
    got = sum(len(p) for p, _ in links_among(x, iter([(a, b)]), 0.95))
    assert got == ((x @ x.T)[a, b] >= 0.95).sum()


def test_no_vectors(spark):
    assert near_duplicate_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).collect() == []
