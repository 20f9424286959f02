"""Dimensions, calendar, facts and rejects on small hand-built rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from orderstar.entities import ORDERS, ORDER_ITEMS, ORDER_PAYMENTS, ORDER_REVIEWS
from orderstar.operators.history import apply_extract
from orderstar.plans import calendar, dimensions, facts
from orderstar.sources.store import TableStore

D = dt.datetime


def _dims(spark):
    t = D(2019, 11, 1)
    cust = spark.createDataFrame([("c1", "u1", "1", "x", "A", t, None)],
                                 "customer_id string, customer_unique_id string, customer_zip_code_prefix string, "
                                 "customer_city string, customer_state string, valid_from timestamp_ntz, valid_to timestamp_ntz")
    prod = spark.createDataFrame([("p1", "cat", 1, 1, 1, 1, 1, 1, 1, t, None)],
                                 "product_id string, product_category_name string, product_name_length int, "
                                 "product_description_length int, product_photos_qty int, product_weight_g int, "
                                 "product_length_cm int, product_height_cm int, product_width_cm int, "
                                 "valid_from timestamp_ntz, valid_to timestamp_ntz")
    sell = spark.createDataFrame([("s1", "1", "x", "B", t, None)],
                                 "seller_id string, seller_zip_code_prefix string, seller_city string, "
                                 "seller_state string, valid_from timestamp_ntz, valid_to timestamp_ntz")
    return (dimensions.dimension_rows(cust, "customers"), dimensions.dimension_rows(prod, "products"),
            dimensions.dimension_rows(sell, "sellers"))


def _orders(spark):
    return spark.createDataFrame([
        ("o1", "c1", "delivered", D(2017, 3, 31, 10), None, None, D(2017, 4, 2), D(2017, 4, 10)),
        ("o2", "c1", "delivered", D(2021, 1, 1), None, None, None, None),
        ("o3", "c_unknown", "shipped", D(2017, 3, 1), None, None, None, None),
        # An older export of o1: ranked lower (no delivery date), so never chosen.
        ("o1", "c1", "shipped", D(2017, 3, 31, 10), None, None, None, D(2017, 4, 10)),
    ], ORDERS.ddl)


def test_calendar_weeks_and_quarters(spark):
    dates = calendar.dim_dates(spark, dt.date(2016, 1, 1), dt.date(2019, 12, 31))
    assert dates.count() == 1461
    first = dates.orderBy("date").first()
    assert first.calendar_week == 53 and first.calendar_week_start_date == dt.date(2015, 12, 28)
    assert first.calendar_week_end_date == dt.date(2016, 1, 3)
    q = {r.date: r.calendar_quarter for r in dates.where(F.col("date").isin(dt.date(2017, 3, 31), dt.date(2017, 4, 2))).collect()}
    assert q == {dt.date(2017, 3, 31): 1, dt.date(2017, 4, 2): 2}
    row = dates.where(F.col("date") == dt.date(2017, 5, 17)).first()
    assert row.calendar_quarter_end_date == dt.date(2017, 6, 30) and row.calendar_month_end_date == dt.date(2017, 5, 31)


def test_item_fact_keeps_valid_lines_and_rejects_the_rest(spark):
    cust, prod, sell = _dims(spark)
    items = spark.createDataFrame([
        ("o1", 1, "p1", "s1", D(2017, 4, 1), 10.0, 1.0),   # kept
        ("o2", 1, "p1", "s1", D(2021, 1, 2), 20.0, 1.0),   # kept, outside the calendar
        ("o9", 1, "p1", "s1", None, 1.0, 1.0),             # unknown order
        ("o3", 1, "p1", "s1", None, 1.0, 1.0),             # unknown customer
        ("o1", 2, "p9", "s1", None, 1.0, 1.0),             # unknown product
        ("o1", 3, "p1", "s9", None, 1.0, 1.0),             # unknown seller
        ("o1", None, "p1", "s1", None, 1.0, 1.0),          # NULL item number
    ], ORDER_ITEMS.ddl)
    dates = calendar.dim_dates(spark)
    c = facts.order_item_candidates(items, facts.order_header(_orders(spark)), cust, prod, sell, dates)
    kept = {r.order_item_pk: r for r in facts.kept(c, "order_items").collect()}
    assert set(kept) == {"o1-1", "o2-1"}
    assert kept["o1-1"].calendar_quarter == 1 and kept["o1-1"].order_status == "delivered"
    assert kept["o1-1"].delivered_customer_date == dt.date(2017, 4, 2)
    assert kept["o2-1"].calendar_week is None
    rejects = sorted((r.source_key, r.reason) for r in facts.rejected(c).collect() if r.source_key)
    assert rejects == [("o1-2", "no_product"), ("o1-3", "no_seller"), ("o3-1", "no_customer"), ("o9-1", "no_order")]
    assert facts.rejected(c).where(F.col("reason") == "null_key").count() == 1
    assert facts.kept(c, "order_items").columns == facts.ITEM_FACT_COLUMNS


def test_a_stored_order_header_spares_the_facts_the_customer_join(spark, tmp_path):
    cust, _, _ = _dims(spark)
    header = TableStore(spark, str(tmp_path)).write("header", facts.with_customer(facts.order_header(_orders(spark)), cust))
    payments = spark.createDataFrame([("o1", 1, "boleto", 1, 5.0), ("o3", 1, "boleto", 1, 6.0), ("o9", 1, "boleto", 1, 7.0)], ORDER_PAYMENTS.ddl)
    c = facts.order_payment_candidates(payments, header, cust, calendar.dim_dates(spark))
    assert c._jdf.queryExecution().optimizedPlan().toString().count("Join") == 2  # order and calendar
    assert {r.source_key: r.reason for r in c.collect()} == {"o1-1": None, "o3-1": "no_customer", "o9-1": "no_order"}


def test_lines_are_not_shuffled_to_meet_few_sellers(spark):
    cust, prod, sell = _dims(spark)
    items = spark.createDataFrame([("o1", 1, "p1", "s1", D(2017, 4, 1), 10.0, 1.0)], ORDER_ITEMS.ddl)
    c = facts.order_item_candidates(items, facts.order_header(_orders(spark)), cust, prod, sell, calendar.dim_dates(spark))
    joins = [x for x in c._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Join" in x and "_sell_key" in x]
    assert len(joins) == 1 and "strategy=broadcast" in joins[0]


def test_stored_header_has_the_latest_row_of_each_order(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    header = facts.stored_header(store, _orders(spark), _dims(spark)[0])
    assert {r.order_id: (r.order_status, r._cust_pk is not None) for r in header.collect()} == {
        "o1": ("delivered", True), "o2": ("delivered", True), "o3": ("shipped", False)}
    assert header.count() == 3 and store.read("order_header").count() == 3


def test_review_tie_break_and_null_ids(spark):
    cust, _, _ = _dims(spark)
    orders = _orders(spark).union(spark.createDataFrame(
        [("o0", "c1", "delivered", D(2017, 3, 1), None, None, None, None)], ORDERS.ddl))
    a = D(2017, 4, 5)
    reviews = spark.createDataFrame([
        ("r1", "o1", 5, None, None, D(2017, 4, 2), a),
        ("r1", "o0", 4, None, None, D(2017, 4, 2), a),      # same answer time, lower order id: wins
        (None, "o1", 3, None, None, D(2017, 4, 2), a),
    ], ORDER_REVIEWS.ddl)
    joined = facts.reviews_with_orders(reviews, facts.order_header(orders), cust)
    c = facts.order_review_candidates(joined, facts.winning_reviews(joined, reviews.columns), calendar.dim_dates(spark))
    kept = facts.kept(c, "order_reviews").collect()
    assert [(r.review_pk, r.order_id, r.review_score) for r in kept] == [("r1", "o0", 4)]
    assert kept[0].calendar_quarter == 2
    reasons = sorted(r.reason for r in facts.rejected(c).collect())
    assert reasons == ["duplicate_key", "null_key"]


def test_frequent_and_missing_review_ids_are_spread_over_tasks(spark, tmp_path):
    cust, _, _ = _dims(spark)
    n, answered = 30_000, D(2017, 4, 5)
    # Made-up reviews: one id holds a third of all rows, and another third has none.
    review_id = F.when(F.col("id") < n, "r1").when(F.col("id") < 2 * n, F.concat(F.lit("r"), "id"))
    reviews = spark.range(3 * n).select(
        review_id.alias("review_id"), F.lit("o1").alias("order_id"), F.col("id").cast("int").alias("review_score"),
        F.lit(None).cast("string").alias("review_comment_title"), F.sha2(F.col("id").cast("string"), 512).alias("review_comment_message"),
        F.lit(D(2017, 4, 2)).cast("timestamp_ntz").alias("review_creation_date"), F.lit(answered).cast("timestamp_ntz").alias("review_answer_timestamp"),
    )
    store = TableStore(spark, str(tmp_path))
    joined = store.write("joined", facts.reviews_with_orders(reviews, facts.order_header(_orders(spark)), cust).repartition(8))
    winners = store.write("winners", facts.winning_reviews(joined, reviews.columns))
    small = {
        "spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
    }
    before = {k: spark.conf.get(k, None) for k in small}
    try:
        for k, v in small.items():
            spark.conf.set(k, v)
        c = facts.order_review_candidates(joined, winners, calendar.dim_dates(spark))
        counts = {r.reason: r["count"] for r in c.groupBy("reason").count().collect()}
        eligible = joined.where(F.col("_pre").isNull()).join(winners, F.col("review_id") == F.col("_w_id"), "left")
        eligible.collect()
        plan = eligible._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)
    assert counts == {None: n + 1, "duplicate_key": n - 1, "null_key": n}
    assert "skew=true" in plan


def test_incremental_dimension_equals_rebuild(spark, tmp_path):
    times = [D(2024, 1, 1), D(2024, 2, 1), D(2024, 3, 1), D(2024, 4, 1)]
    extracts = [
        [("a", "x"), ("b", "x"), ("c", None), ("e", None)],
        [("a", "y"), ("c", "x"), ("d", "x"), ("e", None)],
        [("a", "x"), ("b", "x"), ("c", "x"), ("d", "x"), ("e", None)],
        [("a", "x"), ("b", "x"), ("c", "x"), ("e", None)],          # only d disappears
    ]
    cols = "customer_id string, customer_unique_id string"
    history, store = None, TableStore(spark, str(tmp_path))
    check = ["customer_unique_id"]
    for t, rows in zip(times, extracts):
        ex = spark.createDataFrame(rows, cols)
        history = apply_extract(history, ex, "customer_id", check, t)
        history = spark.createDataFrame(history.collect(), history.schema)
        hist_full = history.select(
            "customer_id", "customer_unique_id", F.lit(None).cast("string").alias("customer_zip_code_prefix"),
            F.lit(None).cast("string").alias("customer_city"), F.lit(None).cast("string").alias("customer_state"),
            "valid_from", "valid_to",
        )
        dim = dimensions.update_dimension(store, "dim_customers", hist_full, "customers")
        rebuilt = dimensions.dimension_rows(hist_full, "customers")
        assert sorted(map(repr, dim.collect())) == sorted(map(repr, rebuilt.collect()))
        open_keys = [r.customer_id for r in dim.where(F.col("valid_to").isNull()).collect()]
        assert len(open_keys) == len(set(open_keys))
    assert dim.where(F.col("customer_id") == "d").where(F.col("valid_to").isNull()).count() == 0


def test_translation_label_prefers_smallest_english_name(spark):
    t = D(2019, 11, 1)
    prod = spark.createDataFrame(
        [("p1", "a", t, None), ("p2", "b", t, None), ("p3", None, t, None), ("p4", "a", D(2019, 1, 1), t)],
        "product_id string, product_category_name string, valid_from timestamp_ntz, valid_to timestamp_ntz",
    ).withColumn("product_pk", F.col("product_id"))
    tr = spark.createDataFrame([("a", "z_name"), ("a", "a_name"), ("a", None), (None, "x")],
                               "product_category_name string, product_category_name_english string")
    got = {r.product_id: (r.category_english, r.label) for r in dimensions.translate_products(prod, tr).collect()}
    assert got == {"p1": ("a_name", "a_name"), "p2": (None, "b"), "p3": (None, "unknown")}
