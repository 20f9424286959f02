import datetime as dt

import pytest
from pyspark.sql import functions as F

from orderstar.operators.history import apply_extract, hard_deletes

T1, T2, T3 = dt.datetime(2024, 1, 1), dt.datetime(2024, 2, 1), dt.datetime(2024, 3, 1)


def _extract(spark, rows):
    return spark.createDataFrame(rows, "k string, v string")


def _runs(spark):
    h = apply_extract(None, _extract(spark, [("a", "x"), ("b", "x"), ("c", None), ("e", None)]), "k", ["v"], T1)
    h = spark.createDataFrame(h.collect(), h.schema)
    h2 = apply_extract(h, _extract(spark, [("a", "y"), ("c", "x"), ("d", "x"), ("e", None)]), "k", ["v"], T2)
    h2 = spark.createDataFrame(h2.collect(), h2.schema)
    h3 = apply_extract(
        h2, _extract(spark, [("a", "x"), ("b", "x"), ("c", "x"), ("d", "x"), ("e", None)]), "k", ["v"], T3
    )
    return h, h2, spark.createDataFrame(h3.collect(), h3.schema)


def test_three_runs_give_the_expected_versions(spark):
    _, _, h3 = _runs(spark)
    got = [(r.k, r.v, r.valid_from, r.valid_to) for r in h3.collect()]
    assert len(got) == 9
    assert set(got) == set([
        ("a", "x", T1, T2), ("a", "y", T2, T3), ("a", "x", T3, None),
        ("b", "x", T1, T2), ("b", "x", T3, None),
        ("c", None, T1, T2), ("c", "x", T2, None),
        ("d", "x", T2, None),
        ("e", None, T1, None),
    ])


def test_history_laws(spark):
    for h in _runs(spark):
        rows = h.collect()
        by_key = {}
        for r in rows:
            by_key.setdefault(r.k, []).append(r)
        for versions in by_key.values():
            assert sum(v.valid_to is None for v in versions) <= 1
            spans = sorted((v.valid_from, v.valid_to or dt.datetime.max) for v in versions)
            for (s1, e1), (s2, _) in zip(spans, spans[1:]):
                assert e1 <= s2


def test_hard_deletes_lists_only_vanished_keys(spark):
    _, _, h3 = _runs(spark)
    got = sorted((r.k, r.valid_from, r.valid_to) for r in hard_deletes(h3, "k").collect())
    assert got == [("b", T1, T2)]


def test_same_extract_again_changes_nothing(spark):
    h, _, _ = _runs(spark)
    again = apply_extract(h, _extract(spark, [("a", "x"), ("b", "x"), ("c", None), ("e", None)]), "k", ["v"], T2)
    assert sorted(map(repr, again.collect())) == sorted(map(repr, h.collect()))


def test_two_different_rows_for_a_key_fail(spark):
    with pytest.raises(Exception, match="two different rows"):
        apply_extract(None, _extract(spark, [("a", "x"), ("a", "y")]), "k", ["v"], T1).collect()


def test_run_time_must_be_later(spark):
    h, _, _ = _runs(spark)
    with pytest.raises(ValueError, match="not later"):
        apply_extract(h, _extract(spark, [("a", "x")]), "k", ["v"], T1)


def test_empty_extract_closes_everything(spark):
    h, _, _ = _runs(spark)
    out = apply_extract(h, _extract(spark, []), "k", ["v"], T2)
    assert out.where(F.col("valid_to").isNull()).count() == 0
    assert out.count() == h.count()
