"""The quality classifier on texts made up for this test: held-out accuracy and odd rows."""

import math
import random

import numpy as np

from orderstar.llm import quality_classifier as qc

SCHEMA = "doc_id long, text string, label int, feature_0 string"


def _texts(rng, n):
    words = ["".join(rng.choice("abcdefghij") for _ in range(rng.randrange(2, 9))) for _ in range(400)]
    for i in range(n):
        text = " ".join(rng.choice(words) for _ in range(rng.randrange(20, 90)))
        yield (i, text, 1, "x") if i % 2 else (i, text.replace("a", "#").upper(), 0, "x")


def _scores(spark, rows, model):
    measures, names = qc.measured(spark.createDataFrame(rows, SCHEMA))
    return [(r.doc_id, r.score) for r in measures.select("doc_id", model.score([measures[n] for n in names]).alias("score")).collect()]


def _fitted(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA)
    return qc.fit_on_labels(*qc.measured(docs), docs.select("doc_id", "label", "text"), "label")


def test_held_out_documents_are_told_apart(spark):
    rows = list(_texts(random.Random(3), 400))
    model = _fitted(spark, rows[:300])
    right = [(score >= 0.5) == bool(rows[i][2]) for i, score in _scores(spark, rows[300:], model)]
    assert len(right) == 100 and np.mean(right) > 0.95


def test_score_is_the_difference_of_two_normal_log_densities():
    rng = np.random.default_rng(1)
    covs = [np.array([[2.0, 0.3], [0.3, 1.0]]), np.array([[1.0, -0.2], [-0.2, 0.5]])]
    factors = [np.linalg.cholesky(c) for c in covs]
    means = np.array([[0.0, 1.0], [1.0, -1.0]])
    weights = np.array([math.log(30) - np.log(np.diag(factors[0])).sum(), math.log(70) - np.log(np.diag(factors[1])).sum()])
    x = rng.normal(size=(20, 2))
    density = lambda v, m, c: math.exp(-0.5 * (v - m) @ np.linalg.solve(c, v - m)) / math.sqrt(np.linalg.det(c))
    expected = [70 * density(v, means[1], covs[1]) / (30 * density(v, means[0], covs[0]) + 70 * density(v, means[1], covs[1])) for v in x]
    got = qc.QuadraticDiscriminant(means, np.array([np.linalg.inv(f) for f in factors]), weights).scores(x)
    assert np.allclose(got, expected)


def test_odd_rows_and_missing_labels(spark):
    rows = list(_texts(random.Random(4), 60))
    odd = [(None, "words of a document", None, None), (1, None, 1, None), (1, None, 1, None), (2, "", 0, None), (3, "word " * 200_000, 7, None)]
    for model in (_fitted(spark, rows + odd), _fitted(spark, []), _fitted(spark, [r for r in rows if r[2]])):
        scores = _scores(spark, odd, model)
        assert len(scores) == len(odd) and all(0 <= s <= 1 for _, s in scores)
        assert _scores(spark, [], model) == []
    assert {s for _, s in _scores(spark, odd, _fitted(spark, []))} == {0.5}
