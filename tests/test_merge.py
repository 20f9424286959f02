import datetime as dt

import pytest
from pyspark.sql import functions as F

from orderstar.operators import merge
from orderstar.operators.history import record_extract
from orderstar.operators.merge import keyed_rows, merge_by_key, upsert_table
from orderstar.sources.store import TableStore, month_part


def test_merge_replaces_inserts_and_never_deletes(spark):
    target = spark.createDataFrame([("k1", 1), ("k2", 2)], "k string, v int")
    source = spark.createDataFrame([("k2", None), ("k3", 3), (None, 9)], "k string, v int")
    once = merge_by_key(target, source, "k")
    expected = [("k1", 1), ("k2", None), ("k3", 3)]
    assert sorted(map(tuple, once.collect()), key=str) == sorted(expected, key=str)
    twice = merge_by_key(spark.createDataFrame(once.collect(), once.schema), source, "k")
    assert sorted(map(tuple, twice.collect()), key=str) == sorted(expected, key=str)


def test_duplicate_source_key_fails(spark):
    source = spark.createDataFrame([("k1", 1), ("k1", 1)], "k string, v int")
    with pytest.raises(Exception, match="two rows with key k1"):
        merge_by_key(None, source, "k").collect()


def test_failed_write_keeps_previous_version(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "store"))
    upsert_table(store, "t", spark.createDataFrame([("k1", 1)], "k string, v int"), "k")
    bad = spark.createDataFrame([("k2", 2)], "k string, v int").select(
        "k", F.when(F.col("v") > 0, F.raise_error(F.lit("write interrupted"))).otherwise(F.col("v")).cast("int").alias("v")
    )
    with pytest.raises(Exception, match="write interrupted"):
        upsert_table(store, "t", bad, "k")
    assert [tuple(r) for r in store.read("t").collect()] == [("k1", 1)]


def _files(df, part):
    return {f for f in df.inputFiles() if f"stored_part={part}/" in f}


def test_merge_rewrites_only_the_months_that_change(spark, tmp_path):
    store, schema, month = TableStore(spark, str(tmp_path / "store")), "k string, v int, day date", month_part("day", "none")
    jan, feb, mar = dt.date(2018, 1, 5), dt.date(2018, 2, 5), dt.date(2018, 3, 5)
    load = lambda rows: upsert_table(store, "t", spark.createDataFrame(rows, schema), "k", month)
    first = load([("a", 1, jan), ("b", 2, feb), ("c", 3, mar), ("d", None, None), ("e", 5, feb)])
    # b moves from February to March, f is new, a and d come again unchanged
    second = load([("a", 1, jan), ("b", 2, mar), ("d", None, None), ("f", 6, mar)])
    expected = {("a", 1, jan), ("b", 2, mar), ("c", 3, mar), ("d", None, None), ("e", 5, feb), ("f", 6, mar)}
    assert second.count() == len(expected) and {tuple(r) for r in second.collect()} == expected
    for part, same in (("2018-01", True), ("none", True), ("2018-02", False), ("2018-03", False)):
        assert _files(first, part) and (_files(first, part) == _files(second, part)) == same
    version = store.current_path("t")
    assert {tuple(r) for r in load([("b", 2, mar), ("e", 5, feb)]).collect()} == expected
    assert store.current_path("t") == version
    assert {tuple(r) for r in load([("e", 5, mar)]).collect()} == expected - {("e", 5, feb)} | {("e", 5, mar)}
    assert not _files(store.read("t"), "2018-02")


def test_merge_of_packed_ids_keeps_their_text(spark, tmp_path):
    store, schema = TableStore(spark, str(tmp_path / "store")), "row_pk string, order_id string, v int"
    a, b = "0123456789abcdef" * 2, "0123456789ABCDEF" * 2
    load = lambda rows: upsert_table(store, "t", spark.createDataFrame(rows, schema), "row_pk")
    load([(f"{a}-1", a, 1), (f"{b}-1", b, 1), ("é", None, 1)])
    merged = load([(f"{a}-1", b, 1), (f"{b}-1", b, 1), ("", "x", 2), (None, a, 3)])
    assert {tuple(r) for r in merged.collect()} == {(f"{a}-1", b, 1), (f"{b}-1", b, 1), ("é", None, 1), ("", "x", 2)}
    changes = store.read("t_changes")
    assert {tuple(r) for r in changes.select("row_pk", "order_id").collect()} == {(f"{a}-1", b), ("", "x")}


def test_merge_of_empty_tables(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "store"))
    nothing = spark.createDataFrame([], "k string, v int")
    assert upsert_table(store, "t", nothing, "k").collect() == []
    assert upsert_table(store, "t", nothing, "k").collect() == []
    assert [tuple(r) for r in upsert_table(store, "t", spark.createDataFrame([("a", 1)], "k string, v int"), "k").collect()] == [("a", 1)]


def test_stored_history_keeps_the_files_of_closed_versions(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "store"))
    days = [dt.datetime(2018, m, 1) for m in (1, 2, 3, 4)]
    extracts = [[("a", "x"), ("b", "x")], [("a", "y"), ("b", "x")], [("a", "y")], [("a", "z"), ("b", "x")]]
    closed = set()
    for day, rows in zip(days, extracts):
        history = record_extract(store, "h", spark.createDataFrame(rows, "k string, v string"), "k", ["v"], day)
        now = set(history.inputFiles()) - _files(history, "open")
        assert closed <= now
        closed = now
    jan, feb, mar, apr = days
    assert {tuple(r) for r in history.collect()} == {
        ("a", "x", jan, feb), ("b", "x", jan, mar), ("a", "y", feb, apr), ("a", "z", apr, None), ("b", "x", apr, None)
    }


def test_creating_a_table_checks_keys_and_shuffles_rows_only_once(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "store"))
    with pytest.raises(ValueError, match="two rows with key a-1"):
        upsert_table(store, "t", spark.createDataFrame([("a", 1, 1), ("a", 1, 2), ("a", 2, 1)], "k string, n int, v int"), ["k", "n"])
    assert not store.exists("t")
    rows = spark.createDataFrame([("a", 1), (None, 2), (None, 3)], "k string, v int")
    planned = keyed_rows(rows, ["k"])
    assert "Exchange" not in planned._jdf.queryExecution().executedPlan().toString()
    assert [tuple(r) for r in upsert_table(store, "t", rows, "k").collect()] == [("a", 1)]


@pytest.mark.parametrize("most", [0, 1_000_000])
def test_merge_finds_small_changes_in_any_number(spark, tmp_path, monkeypatch, most):
    monkeypatch.setattr(merge, "MOST_CHANGES", most)
    store, t = TableStore(spark, str(tmp_path / "store")), dt.datetime(2019, 1, 1)
    load = lambda *rows: upsert_table(store, "t", spark.createDataFrame(rows, "v string, row_pk string, t timestamp_ntz"), "row_pk")
    load(("", "a", t), (None, "b", t), ("x", "c", t), ("y", "d", t))
    later = t + dt.timedelta(microseconds=1)
    merged = load((None, "a", t), ("", "b", t), ("x", "c", later), ("y", "d", t))
    assert {tuple(r) for r in merged.collect()} == {(None, "a", t), ("", "b", t), ("x", "c", later), ("y", "d", t)}
    assert {r.row_pk for r in store.read("t_changes").collect()} == {"a", "b", "c"}
