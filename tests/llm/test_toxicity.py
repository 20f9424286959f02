"""The toxicity model on texts made up for this test: updates, held-out accuracy and odd rows."""

import math
import random
from zlib import crc32

import numpy as np
import pytest

from orderstar.llm.toxicity import FtrlProximal, hashed_features, train, train_on_labels


def _texts(rng, n):
    words = ["".join(rng.choice("abcdefghij") for _ in range(rng.randrange(2, 9))) for _ in range(300)]
    for i in range(n):
        text = [rng.choice(words) for _ in range(rng.randrange(20, 90))]
        toxic = i % 7 == 0
        if toxic:
            for _ in range(3):
                text.insert(rng.randrange(len(text)), rng.choice(["Rotten", "vile", "nasty"]))
        yield i, " ".join(text), int(toxic)


def test_updates_equal_plain_version():
    examples = [([0, 1], 1), ([0, 2], 0), ([0, 1, 2], 1), ([0], 0), ([0, 1], 1)]
    learner = FtrlProximal(alpha=0.5, beta=1.0, l1=0.1, l2=0.2, passes=3)
    z, n = [0.0] * 3, [0.0] * 3

    def weight(i):
        if abs(z[i]) <= learner.l1:
            return 0.0
        return -(z[i] - math.copysign(learner.l1, z[i])) / ((learner.beta + math.sqrt(n[i])) / learner.alpha + learner.l2)

    for _ in range(learner.passes):
        for features, label in examples:
            w = {i: weight(i) for i in features}
            g = 1 / (1 + math.exp(-sum(w.values()))) - label
            for i in features:
                rate = (math.sqrt(n[i] + g * g) - math.sqrt(n[i])) / learner.alpha
                z[i] += g - rate * w[i]
                n[i] += g * g
    flat = np.array([i for f, _ in examples for i in f])
    starts = np.append(0, np.cumsum([len(f) for f, _ in examples]))
    got = learner.fit(flat, starts, np.array([y for _, y in examples], float), 3)
    assert got == pytest.approx([weight(i) for i in range(3)])


def test_features_are_terms_pairs_and_pairs_around_a_term():
    feature, owner = hashed_features([b"a b c", None, b"A b"])
    assert np.bincount(owner).tolist() == [1 + 3 + 2 + 1, 1, 1 + 2 + 1]
    mine = [set(feature[owner == i].tolist()) for i in range(3)]
    assert crc32(b"a") in mine[0] & mine[2]
    assert len(mine[0] & mine[2]) == 4  # bias, a, b and the pair


def test_held_out_accuracy_and_odd_texts(spark):
    rows = list(_texts(random.Random(3), 1500))
    docs = spark.createDataFrame([(i, t, "x") for i, t, _ in rows], "doc_id long, text string, label string")
    labels = spark.createDataFrame([(i, y) for i, _, y in rows] + [(None, 1), (1, None)], "doc_id long, toxic int")
    model = train_on_labels(docs.where("doc_id % 3 > 0"), labels)
    assert len(model.features) < 200  # the L1 penalty leaves few weights
    scored = docs.where("doc_id % 3 = 0").select("doc_id", model.score(docs["text"]).alias("score")).collect()
    truth = {i: y for i, _, y in rows}
    assert np.mean([(r.score >= 0.5) == truth[r.doc_id] for r in scored]) > 0.98
    again = train_on_labels(docs.where("doc_id % 3 > 0").repartition(5), labels)
    assert np.array_equal(model.features, again.features) and np.allclose(model.weights, again.weights)
    odd = spark.createDataFrame([(None,), ("",), ("?!",), ("vile " * 100000,)], "text string")
    null, empty, marks, long = [r.s for r in odd.select(model.score(odd["text"]).alias("s")).collect()]
    assert null == empty == marks < 0.5 < long <= 1


def test_without_examples_every_score_is_one_half(spark):
    none = spark.createDataFrame([], "doc_id long, text string, label int")
    one = spark.createDataFrame([("some text",)], "text string")
    assert one.select(train(none).score(one["text"]).alias("s")).first().s == 0.5
