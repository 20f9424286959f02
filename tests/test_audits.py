"""Slices and audits on small hand-made rows with results worked out by hand."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from orderstar.plans import audits
from orderstar.sources.store import TableStore

DAY = dt.date


def _history(spark):
    t = [dt.datetime(2020, m, 1) for m in range(1, 6)]
    rows = [
        ("a", "x", 1, t[0], t[1]), ("a", "y", None, t[1], None),      # both columns change
        ("b", None, 2, t[0], t[1]), ("b", None, 2, t[2], t[3]),      # vanishes twice, back once
        ("c", "z", 3, t[4], None),
    ]
    return spark.createDataFrame(rows, "id string, name string, size int, valid_from timestamp_ntz, valid_to timestamp_ntz"), t


def test_change_log(spark):
    history, t = _history(spark)
    got = {tuple(r)[1:] for r in audits.change_log(history, "thing", "id", ["name", "size"]).collect()}
    assert got == {
        ("a", t[0], "added", None, None, None), ("a", t[1], "changed", "name", "x", "y"), ("a", t[1], "changed", "size", "1", None),
        ("b", t[0], "added", None, None, None), ("b", t[1], "removed", None, None, None), ("b", t[2], "restored", None, None, None),
        ("b", t[3], "removed", None, None, None), ("c", t[4], "added", None, None, None),
    }


def test_slices_recount_distinct_values_and_keep_missing_ones_apart(spark):
    rows = [("o1", "u1", 1.1, "A", "x"), ("o1", "u1", 2.2, "B", "x"), ("o2", "u1", None, "A", None), ("o3", None, 4.0, None, "x"), ("o4", "u2", 9.0, "A", "no")]
    df = spark.createDataFrame(rows, "order_id string, customer_unique_id string, price double, state string, label string")
    by = {"state": "all_states", "label": "all_labels"}
    got = {(r.state, r.label, r.all_states, r.all_labels): r for r in audits.slice_and_dice(df, by, F.coalesce(F.col("label"), F.lit("")) != "no").collect()}
    total = got[None, None, True, True]
    assert (total.orders, total.persons, total.lines, total.revenue) == (3, 1, 4, 7.3)
    assert got["A", None, False, True].orders == 2 and got["A", None, False, False].lines == 1
    assert got[None, None, False, True].orders_per_person is None and got[None, "x", True, False].average_order_value == pytest.approx(3.65)
    assert len(got) == 1 + 3 + 2 + 4
    assert audits.slice_and_dice(df.limit(0), by).collect() == []


def test_reconciliation_covers_every_source_row(spark):
    schema = "order_purchase_date date, reason string, price double"
    items = spark.createDataFrame([(DAY(2018, 5, 3), None, 3.0), (DAY(2018, 5, 9), "no_seller", 1.0), (None, "no_order", None)], schema)
    got = {tuple(r) for r in audits.reconcile({"order_items": (items, "price")}).collect()}
    assert got == {
        ("order_items", DAY(2018, 5, 1), "loaded", 1, 3.0, 0.75), ("order_items", DAY(2018, 5, 1), "no_seller", 1, 1.0, 0.25),
        ("order_items", None, "no_order", 1, 0.0, None),
    }


def test_delivery_time_spikes(spark):
    monday = DAY(2018, 1, 1)
    deliveries = [(0, 4), (0, 4), (7, 5), (14, 6), (70, 9), (77, 11)]  # day of delivery, days it took
    rows = [(f"o{i}", s, monday + dt.timedelta(days=d - n), monday + dt.timedelta(days=d), None, 1.0)
            for i, (d, n) in enumerate(deliveries) for s in ("s1", "s1", "s2")]
    lines = spark.createDataFrame(rows, "order_id string, seller_fk string, order_purchase_date date, delivered_customer_date date, estimated_delivery_date date, price double")
    sellers = spark.createDataFrame([("s1", "s1", "A"), ("s2", "s2", "A")], "seller_pk string, seller_id string, seller_state string")
    got = {(r.delivery_week - monday).days: tuple(r)[2:] for r in audits.delivery_time_spikes(lines, sellers).collect()}
    assert got[0] == (2, 4.0, None, None)
    assert got[7] == (1, 5.0, 4.0, False)  # exactly 1.25 times the level is no spike
    assert got[14][0] == 1 and got[14][2] == pytest.approx(13 / 3) and got[14][3]
    assert got[70] == (1, 9.0, 6.0, True) if 14 >= 70 - 56 else got[70][2] is None
    assert got[77] == (1, 11.0, 9.0, False)


def test_slices_equal_a_count_over_copied_rows(spark, tmp_path):
    rng = random.Random(5)
    rows = [(f"o{rng.randrange(60)}", rng.choice([None, *(f"u{i}" for i in range(25))]), rng.choice([None, 0.1, 2.25]),
             rng.choice([None, "A", "B"]), rng.choice([None, "x", "y", "z"]), rng.choice([None, 1, 2])) for _ in range(300)]
    df = spark.createDataFrame(rows, "order_id string, customer_unique_id string, price double, state string, label string, size int")
    by = {"state": "all_states", "label": "all_labels", "size": "all_sizes"}
    want = df.cube(*by).agg(*[(F.grouping(c) == 1).alias(f) for c, f in by.items()], F.count_distinct("order_id").alias("orders"),
                            F.count_distinct("customer_unique_id").alias("persons"), F.count(F.lit(1)).alias("lines"))
    for store in (None, TableStore(spark, str(tmp_path))):
        got = audits.slice_and_dice(df, by, store=store)
        assert sorted(map(repr, got.select(*want.columns).collect())) == sorted(map(repr, want.collect()))


def test_reclassified_products_restate_sales(spark):
    t = [dt.datetime(2020, m, 1) for m in range(1, 4)]
    history = spark.createDataFrame(
        [("p1", "a", t[0], t[1]), ("p1", "b", t[1], None), ("p2", "a", t[1], t[2]), ("p3", None, t[0], None)],
        "product_id string, product_category_name string, valid_from timestamp_ntz, valid_to timestamp_ntz")
    products = history.withColumn("product_pk", F.concat("product_id", F.month("valid_from")))
    lines = spark.createDataFrame([("p12", 1.1), ("p11", 2.2), ("p22", 4.0), ("p31", None)], "product_fk string, price double")
    translation = spark.createDataFrame([("a", "A")], "product_category_name string, product_category_name_english string")
    got = {tuple(r) for r in audits.restated_revenue(lines, products, history, translation, t).collect()}
    assert got == {
        (t[1], "A", "b", 2, 3.3), (t[1], None, "A", 1, 4.0), (t[1], "unknown", "unknown", 1, 0.0),
        (t[2], "b", "b", 2, 3.3), (t[2], "A", None, 1, 4.0), (t[2], "unknown", "unknown", 1, 0.0),
    }
    assert audits.restated_revenue(lines, products, history, translation, t[:1]).collect() == []
