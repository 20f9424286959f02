"""Text counts against plain loops, exact bounds, and cutoffs on texts made up for this test."""

import math
import random
import re

import numpy as np

from orderstar.llm import quality_rules as qr
from orderstar.llm.text_statistics import text_counts

DOCS = "doc_id long, text string, lang string, quality string, cutoffs string"
LABELS = "doc_id long, quality int, lang string"


def plain_counts(text):
    """n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words, one by one."""
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    runs = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    covered = {i + k for i, r in enumerate(runs) if runs.count(r) > 1 for k in range(5)}
    repeated_lines = sum(line in lines[:i] for i, line in enumerate(lines))
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), repeated_lines, len(covered)


def test_counts_equal_plain_loops():
    rng = random.Random(2)
    texts = ["", None, " \n\t", "a", "a b c d e a b c d e", "a a a a a a", "x\n\nx\r\nx\n", "é#    ü\x1c\x85 z", "a b c d e f a b c d"]
    texts += ["".join(rng.choice(["a ", "b ", "é ", "\n", "#", "cd ", "\x0b"]) for _ in range(rng.randrange(120))) for _ in range(300)]
    for text in texts:
        assert text_counts(None if text is None else text.encode())[:5] == plain_counts(text), repr(text)


def test_binomial_tail_is_exact():
    for rejected, examples, risk in ((0, 10, 0.1), (3, 40, 0.05), (12, 12, 0.3), (0, 0, 0.5)):
        exact = sum(math.comb(examples, k) * risk**k * (1 - risk) ** (examples - k) for k in range(rejected + 1))
        assert math.isclose(qr.binomial_tail(rejected, examples, risk), exact)


def test_binomial_tail_of_many_examples():
    assert math.isclose(qr.binomial_tail(9800, 1_000_000, 0.01), 0.0224, rel_tol=0.02)  # normal approximation
    assert qr.binomial_tail(999, 10**9, 0.01) == 0.0


def plain_cutoffs(path, held_out, risk, level):
    """Cutoffs of one stratum from (steps, quality) rows, trying every step of the path."""
    share = lambda rows, rule, step, quality: sum(s[rule] >= step for s, q in rows if q == quality) / max(sum(q == quality for _, q in rows), 1)
    allowed = []
    for rule in range(len(qr.RULES)):
        shares = [(share(path, rule, step, 1), share(path, rule, step, 0)) for step in range(qr.STEPS + 1)]
        allowed.append([math.ceil(good / qr.PATH_STEP) if bad > good else math.inf for good, bad in shares])
    best, gain = [qr.STEPS + 1] * len(qr.RULES), 0.0
    good, bad = ([s for s, q in held_out if q == quality] for quality in (1, 0))
    for position in range(qr.PATH_STEPS):
        cutoffs = [next((step for step, p in enumerate(a) if p <= position), qr.STEPS + 1) for a in allowed]
        rejected = lambda rows: sum(any(s >= c for s, c in zip(steps, cutoffs)) for steps in rows)
        if not good or qr.binomial_tail(rejected(good), len(good), risk) > level:
            break
        separates = rejected(bad) / max(len(bad), 1) - rejected(good) / len(good)
        if separates > gain:
            best, gain = cutoffs, separates
    return best


def test_cutoffs_equal_plain_version(spark):
    rng = np.random.default_rng(8)
    rows = []
    for i in range(3000):
        quality = int(rng.random() < 0.7)
        steps = np.minimum(rng.gamma(1.0, 4.0 if quality else 14.0, 5).astype(int), qr.STEPS).tolist()
        rows.append((i, "=en" if i % 3 else "=de", steps, quality))
    measured = spark.createDataFrame([r[:3] for r in rows], "doc_id long, stratum string, steps array<int>")
    labels = spark.createDataFrame([(r[0], r[3]) for r in rows], "doc_id long, quality int")
    lays = {r.doc_id for r in measured.where(f"pmod(xxhash64('path', doc_id), 100) < {qr.PATH_PERCENT}").collect()}
    got = {r.stratum: r.cutoffs for r in qr.learn_cutoffs(measured, labels, 0.05, 0.05).collect()}
    for stratum in ("=en", "=de"):
        parts = [[(s, q) for i, t, s, q in rows if t == stratum and (i in lays) == part] for part in (True, False)]
        assert got[stratum] == plain_cutoffs(*parts, 0.05, 0.025)
        assert min(got[stratum]) <= qr.STEPS


def test_rules_together_seldom_reject_more_good_documents_than_allowed():
    # Every rule would reject other good documents, and the true risk of a path step is known.
    rng, broken, learnt = np.random.default_rng(5), 0, 0
    for _ in range(300):
        edges = np.linspace(0, 0.05, qr.PATH_STEPS + 1)[1:]  # five rules side by side
        first = np.minimum(np.searchsorted(edges, rng.random(4000)), qr.PATH_STEPS)
        good = np.bincount(first, minlength=qr.PATH_STEPS + 1)
        bad = np.bincount(rng.integers(0, qr.PATH_STEPS + 1, 500), minlength=qr.PATH_STEPS + 1)
        step = qr.certified_position(good, bad, 0.01, 0.05)
        learnt += step >= 0
        broken += step >= 0 and edges[step] > 0.01
    assert learnt > 250 and broken <= 0.08 * 300
    few = np.array([3, 0])
    assert qr.certified_position(few, few[::-1], 0.01, 0.05) == -1


def _verdicts(spark, docs, labels):
    judged = qr.judged(qr.measured(spark.createDataFrame(docs, DOCS)), spark.createDataFrame(labels, LABELS))
    return [(r.document.doc_id, r.base_failed, r.kept) for r in judged.collect()]


def test_learnt_rules_reject_marked_texts_and_keep_good_ones(spark):
    rng = random.Random(6)
    text = lambda: " ".join("".join(rng.choice("abcdefgh") for _ in range(5)) for _ in range(30))
    docs = [(i, text() if i < 2000 else text().replace("a", "#"), "en", "x", "x") for i in range(2400)]
    odd = [(5000, None, None, None, None), (5001, "", "en", None, None), (None, text(), None, None, None),
           (5002, "one two three", "en", None, None), (5002, "one two three", "en", None, None)]
    labels = [(i, int(i < 2000), None) for i in range(2400)] + [(7, None, None), (None, 1, None)]
    verdicts = _verdicts(spark, docs + odd, labels)
    assert len(verdicts) == len(docs) + len(odd)
    kept = {i for i, _, k in verdicts if k}
    assert len(kept & set(range(2000))) >= 0.98 * 2000
    assert len(kept & set(range(2000, 2400))) < 0.1 * 400
    assert None in kept and not kept & {5000, 5001, 5002}
    assert all(not k for _, failed, k in verdicts if failed)


def test_without_labels_only_the_fixed_rules_apply(spark):
    docs = [(1, "#### " * 3 + " ".join(map(str, range(20))), "en", None, None), (2, "a b c d e " * 4, "en", None, None)]
    assert sorted(_verdicts(spark, docs, [])) == [(1, False, True), (2, True, False)]
    assert _verdicts(spark, [], []) == []
