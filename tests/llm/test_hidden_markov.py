"""The language model: exact likelihoods, rising likelihood, normalised base and odd rows."""

import itertools
import math
import random

import numpy as np
import pyarrow as pa

from orderstar.llm import hidden_markov as hm


def model(rng, states, classes):
    share = lambda *shape: (x := rng.random(shape) + 0.01) / x.sum(-1, keepdims=True)
    return hm.HiddenMarkov(share(states), share(states, states), share(states, classes))


def packed(sequences, window=None):
    return hm._packed(pa.table({"classes": pa.array(sequences, pa.list_(pa.int32()))}), window)


def paths(m, sequence):
    """Weight of every path of states through a sequence."""
    for path in itertools.product(range(len(m.start)), repeat=len(sequence)):
        steps = np.prod([m.step[a, b] for a, b in zip(path, path[1:])])
        yield path, m.start[path[0]] * steps * np.prod([m.emit[k, c] for k, c in zip(path, sequence)])


def test_likelihood_and_counts_equal_sums_over_all_paths():
    rng = np.random.default_rng(3)
    m = model(rng, 3, 5)
    sequences = [rng.integers(0, 5, n).tolist() for n in (1, 4, 6, 2, 6)]
    p = packed(sequences)
    got = np.empty(5)
    got[p.order] = m.likelihoods(p)
    assert np.allclose(got, [math.log(sum(w for _, w in paths(m, s))) for s in sequences])
    starts, steps, emissions = np.zeros(3), np.zeros((3, 3)), np.zeros((3, 5))
    for s in sequences:
        total = sum(w for _, w in paths(m, s))
        for path, w in paths(m, s):
            starts[path[0]] += w / total
            for a, b in zip(path, path[1:]):
                steps[a, b] += w / total
            for k, c in zip(path, s):
                emissions[k, c] += w / total
    for a, b in zip(m.expected(p), (starts, steps, emissions)):
        assert np.allclose(a, b)


def test_windows_cover_every_token_once():
    p = packed([[1] * 10, [2] * 3, [3] * 4], 4)
    assert np.bincount(p.classes).tolist() == [0, 10, 3, 4] and p.first.sum() == 3 and len(p.order) == 5


def test_scores_of_documents(spark):
    rng = random.Random(8)
    kinds = [["tree", "leaf", "root", "moss"], ["iron", "bolt", "gear", "weld"]]
    texts = [" ".join(rng.choice(kinds[i % 2]) for _ in range(rng.randrange(5, 60))) for i in range(400)]
    texts += [None, "", " \t ", "New WORD\x0bIron é\x1cx", "iron " * 20000, texts[0], texts[0]]
    rows = [(None if i == 3 else i, t, i % 7 == 2, 0) for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "doc_id long, text string, out boolean, `row` int")
    split = lambda t: "".join(c.lower() if c.isascii() else c for c in t or "").encode().split() + [b""]
    counts = {}
    for _, t, out, _ in rows:
        for w in [] if out else split(t):
            counts[w] = counts.get(w, 0) + 1
    total = sum(counts.values())
    got = {r.doc_id: r for r in hm.score(df, "out").collect()}
    assert len(got) == len(rows)
    gain = 0
    for i, t, out, _ in rows:
        r, words = got[i], split(t)
        base = sum(math.log10((counts.get(w, 0) + 1) / (total + len(counts) + 1)) for w in words)
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (out, len(words), sum(w in counts for w in words), total)
        assert abs(r.base_score - base) < 1e-6 * max(1, -base) and math.isfinite(r.score) and r.score < 0
        gain += (r.score - base) * out
    assert gain > 0
    one = hm.score(df.where("doc_id = 5").selectExpr("*", "true as all_out"), "all_out").first()
    assert one.n_known == 0 and one.train_tokens == 0 and math.isfinite(one.score)
    assert hm.score(df.limit(0), "out").collect() == []


def test_frequent_and_shuffled_counts_agree(spark, monkeypatch):
    rows = [(i, " ".join(f"w{(i * j) % 50}" for j in range(30)), i % 5 == 0) for i in range(60)]
    df = spark.createDataFrame(rows, "doc_id long, text string, out boolean")
    whole = sorted(hm.score(df, "out").select("doc_id", "n_known", "base_score").collect())
    monkeypatch.setattr(hm, "SENT_SHARE", 20)
    few = sorted(hm.score(df, "out").select("doc_id", "n_known", "base_score").collect())
    assert [r[:2] for r in whole] == [r[:2] for r in few]
    assert all(abs(a[2] - b[2]) < 1e-6 for a, b in zip(whole, few))
