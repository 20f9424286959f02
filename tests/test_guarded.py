"""Incomplete extracts are held back, and different rows for one key set aside."""

import datetime as dt

from pyspark.sql import functions as F

from orderstar.entities import SELLERS
from orderstar.operators.ranking import conflicting_rows, without_conflicts
from orderstar.plans import jobs
from orderstar.plans.guarded import offer_extracts
from orderstar.plans.warehouse import STORED_TABLES, Warehouse, WarehouseConfig
from orderstar.sources.store import TableStore

TIMES = [dt.datetime(2024, m, 1) for m in range(1, 6)]


def _sellers(spark, ids, city="x"):
    return spark.createDataFrame([(i, "01001", city, "SP") for i in ids], SELLERS.ddl)


def test_incomplete_extracts_change_nothing(spark, tmp_path):
    store, ids = TableStore(spark, str(tmp_path)), [f"s{i}" for i in range(10)]
    offers = [ids, ids[:7] + ["new", None], ids[:8], [], ids[:8] + ["new"]]
    got = offer_extracts(store, "sellers", [(t, _sellers(spark, o)) for t, o in zip(TIMES, offers)])
    assert [tuple(r) for r in got.orderBy("extracted_at").collect()] == [
        ("seller", TIMES[0], 10, 0, 0, None, True),
        ("seller", TIMES[1], 8, 10, 3, 0.3, False),
        ("seller", TIMES[2], 8, 10, 2, 0.2, True),  # exactly the limit
        ("seller", TIMES[3], 0, 8, 8, 1.0, False),
        ("seller", TIMES[4], 9, 8, 0, 0.0, True),
    ]
    history = {(r.seller_id, r.valid_from, r.valid_to) for r in store.read("history_sellers").collect()}
    assert history == {(i, TIMES[0], None) for i in ids[:8]} | {(i, TIMES[0], TIMES[2]) for i in ids[8:]} | {("new", TIMES[4], None)}
    held = store.read("held_back_sellers")
    assert {(r.seller_id, r.extracted_at) for r in held.collect()} == {(i, TIMES[1]) for i in offers[1]}


def test_greatest_of_conflicting_rows_counts(spark):
    nan = float("nan")
    rows = [("a", 1, 2.0, "x"), ("a", 1, nan, None), ("a", 2, None, "x"), ("b", 1, 1.0, "Z"), ("b", 1, 1.0, "a"), (None, 1, 1.0, "x"), (None, 1, 2.0, "x")]
    df = spark.createDataFrame(rows, "k string, n int, v double, t string")
    kept = without_conflicts(df, ["k", "n"])
    assert {str(tuple(r)) for r in kept.collect()} == {str(rows[i]) for i in (1, 2, 4, 5, 6)}
    assert {tuple(r) for r in conflicting_rows(df, kept, ["k", "n"]).collect()} == {rows[0], rows[3]}


def test_tolerant_build(spark, data_dir, tmp_path):
    # Without conflicts every table is the same.
    folder = f"{data_dir}/sf0.001"
    tolerant = Warehouse(spark, folder, str(tmp_path), WarehouseConfig(tolerate_conflicts=True))
    tolerant.build()
    for name in STORED_TABLES:
        a, b = (w.table(name).drop("run_time") for w in (tolerant, jobs.warehouse_for(spark, folder)))
        assert a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty(), name
    # The odd tables hold conflicting customers.
    folder = f"{data_dir}/odd"
    rows = jobs.conflict_tolerant_build(spark, folder)
    assert rows.count() == rows.select("fact", "fact_pk").distinct().count() > 0
    store = TableStore(spark, jobs.folder_root(spark, "tolerant_warehouse", folder))
    aside = store.read("set_aside_customers")
    customers = jobs.warehouse_for(spark, folder).processed("customers").where("customer_id is not null")
    assert aside.count() == customers.count() - customers.select("customer_id").distinct().count() > 0
    assert aside.where(F.col("record.customer_id") != F.col("source_key")).isEmpty()
    assert store.read("cleaned_customers").count() < customers.count()  # only rows that may conflict are compared
