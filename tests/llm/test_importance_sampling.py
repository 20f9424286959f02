"""Resampling against a plain version that hashes every run of terms by itself."""

import hashlib
import math
import re
from collections import Counter
from zlib import crc32

import pytest

from orderstar.llm.importance_sampling import resample, run_crcs

TERM = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _runs(text, longest):
    words = TERM.findall((text or "").translate(LOWER))
    return len(words), [" ".join(words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]


def _plain(documents, target, percent, longest, buckets, least, seed):
    bucket = lambda run: crc32(run.encode()) % buckets
    made = [(i, *_runs(t, longest)) for i, t in documents]
    s = Counter(bucket(r) for _, _, runs in made for r in runs)
    t = Counter(bucket(r) for text in target for r in _runs(text, longest)[1])
    sums = sum(s.values()) + buckets, sum(t.values()) + buckets
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1.0) * sums[0] / ((s[b] + 1.0) * sums[1])))
    rows = []
    for i, n, runs in made:
        weight = sum(gain(bucket(r)) for r in runs) // max(len(runs), 1)
        h = int(hashlib.sha256(f"{seed}:{'' if i is None else i}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        rows.append((i, n, len(runs), weight, score))
    able = sorted((r for r in rows if r[1] >= least), key=lambda r: (-r[4], r[0] is None, r[0] or 0))
    drawn = len(able) * percent // 100
    ranked = [(r[0], *r[2:], k if k <= drawn else None) for k, r in enumerate(able, 1)]
    return ranked + [(r[0], *r[2:], None) for r in rows if r[1] < least]


def _sorted(rows):
    return sorted(map(tuple, rows), key=repr)


# Texts made up for this test.
ODD = ["", None, " .,! ", "Émile ÉMILE 东京 x\x7fy z", "A" * 3000 + " b" * 2000, "one TWO three", "one two three"]


def test_run_crcs_equal_the_crc_of_each_run():
    documents = [[b"ab", b"c", b"defg" * 90], [], [b"x"], [b"hello", b"world", b"hello", b"world"]]
    crc, owner = run_crcs(documents, 3)
    expected = [(crc32(b" ".join(d[i : i + n])), k) for n in (1, 2, 3) for k, d in enumerate(documents) for i in range(len(d) - n + 1)]
    assert list(zip(crc.tolist(), owner.tolist())) == expected


@pytest.mark.parametrize("longest", [1, 3])
def test_equals_plain_version(spark, longest):
    texts = ODD + [" ".join(f"w{i * k % 17}" for k in range(i)) for i in range(1, 60)]
    documents = [*enumerate(texts), (None, "w1 w2 w3 w4 w5"), (7, texts[7])]
    target = ["w1 w2 w3 w5", "w2 w4 w6 w8 w10", None, ""]
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in documents], "doc_id long, text string, score int, made string")
    wanted = spark.createDataFrame([(t,) for t in target], "text string")
    got = resample(docs, wanted, percent=40, longest=longest, buckets=300, least_terms=3)
    assert got.columns == ["doc_id", "n_features", "weight", "score", "rank"]
    assert _sorted(got.collect()) == _sorted(_plain(documents, target, 40, longest, 300, 3, 2024))


def test_empty_tables(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    one = spark.createDataFrame([(1, "a b c")], "doc_id long, text string")
    assert resample(empty, one).collect() == []
    assert [r.rank for r in resample(one, empty, percent=100, least_terms=1).collect()] == [1]
