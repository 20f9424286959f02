from orderstar.operators import repeats
from orderstar.sources.store import TableStore


def test_distinct_rows_shuffles_only_repeated_rows(spark, tmp_path, monkeypatch):
    data = [("a", 1), ("a", 1), ("a", 2), (None, 1), (None, 1), (None, None), ("b", None)]
    store = TableStore(spark, str(tmp_path))
    rows = store.write("rows", spark.createDataFrame(data, "k string, v int"))
    found = repeats.distinct_rows(store, "rows", rows)
    assert sorted(map(str, found.collect())) == sorted(map(str, rows.distinct().collect()))
    alone, others = repeats.split_repeated(store, "rows", rows, rows.columns)
    assert (alone.count(), others.count()) == (3, 4)
    assert "Exchange hashpartitioning" not in alone._jdf.queryExecution().executedPlan().toString()

    monkeypatch.setattr(repeats, "MOST_HASHES", 1)
    assert repeats.distinct_rows(store, "rows", rows).count() == 5
