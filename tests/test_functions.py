import datetime as dt

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from orderstar.functions.casts import strict_cast
from orderstar.functions.keys import composite_key, descending_text, surrogate_key
from orderstar.functions.text import lower_text, trim_spaces, upper_text
from pyspark.sql import types as T


def test_trim_removes_unicode_spaces_and_keeps_tabs(spark):
    df = spark.createDataFrame(
        [(" a ",), ("\ta\t",), ("   ",), (None,), ("  São Paulo  ",)], "s string"
    )
    out = [r[0] for r in df.select(trim_spaces(F.col("s"))).collect()]
    assert out == ["a", "\ta\t", "", None, "São Paulo"]


def test_case_rules_trim_first(spark):
    df = spark.createDataFrame([(" São Paulo ", " sp ")], "c string, s string")
    r = df.select(lower_text(F.col("c")), upper_text(F.col("s"))).first()
    assert tuple(r) == ("são paulo", "SP")


def test_composite_key_is_null_when_a_part_is_null(spark):
    df = spark.createDataFrame([("o1", 2), ("o1", None)], "o string, n int")
    assert [r[0] for r in df.select(composite_key(F.col("o"), F.col("n"))).collect()] == ["o1-2", None]


def test_surrogate_key_hashes_key_and_microsecond_time(spark):
    import hashlib

    t = dt.datetime(2019, 11, 1, 0, 0, 0)
    df = spark.createDataFrame([("c1", t)], "k string, t timestamp_ntz")
    got = df.select(surrogate_key(F.col("k"), F.col("t"))).first()[0]
    assert got == hashlib.md5("c1-2019-11-01 00:00:00.000000".encode()).hexdigest()


@settings(max_examples=5, deadline=None)
@given(st.lists(st.one_of(st.none(), st.text(max_size=6)), min_size=2, max_size=30))
def test_descending_text_reverses_order(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    rows = df.select("s", descending_text(F.col("s")).alias("d")).collect()
    for a in rows:
        for b in rows:
            if a.s is None or b.s is None:
                # NULL is the lowest text, so its key is the greatest.
                if a.s is None and b.s is not None:
                    assert a.d > b.d
                continue
            ka, kb = a.s.encode("utf-8"), b.s.encode("utf-8")
            assert (ka < kb) == (a.d > b.d) or ka == kb


def test_strict_cast_text_to_int(spark):
    df = spark.createDataFrame([("40",), ("40.0",), ("",), (None,)], "v string")
    got = [r[0] for r in df.select(strict_cast(F.col("v"), T.StringType(), "int", "v")).collect()]
    assert got == [40, 40, None, None]


def test_strict_cast_fails_on_bad_value(spark):
    df = spark.createDataFrame([("abc",)], "v string")
    with pytest.raises(Exception, match="cannot cast column v"):
        df.select(strict_cast(F.col("v"), T.StringType(), "int", "v")).collect()
