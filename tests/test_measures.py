"""Report measures on a hand-built item fact: one person, three orders."""

import datetime as dt

import pytest

from orderstar.plans import measures, models

d = dt.date


@pytest.fixture
def lines(spark):
    rows = [
        # order, item, price, freight, purchase, delivered, estimate
        ("A", 1, 10.0, 1.0, d(2017, 12, 30), d(2018, 1, 1), d(2018, 1, 5)),
        ("A", 2, 20.0, 1.0, d(2017, 12, 30), d(2018, 1, 1), d(2018, 1, 5)),
        ("B", 1, 30.0, 2.0, d(2017, 12, 31), d(2018, 1, 8), d(2018, 1, 5)),
        ("C", 1, 60.0, None, d(2018, 1, 1), None, d(2018, 1, 9)),
    ]
    df = spark.createDataFrame(
        rows, "order_id string, order_item_id int, price double, freight_value double, order_purchase_date date, "
              "delivered_customer_date date, estimated_delivery_date date")
    from pyspark.sql import functions as F
    return df.select("*", F.lit("pk1").alias("customer_fk"), F.lit("prod").alias("product_fk"),
                     F.lit("sell").alias("seller_fk"))


@pytest.fixture
def customers(spark):
    return spark.createDataFrame([("pk1", "c1", "u1", "SP")],
                                 "customer_pk string, customer_id string, customer_unique_id string, customer_state string")


def test_headline_figures(lines, customers):
    assert measures.total_orders(lines).first()[0] == 3
    rev = measures.total_revenue(lines).first()
    assert (rev.revenue, rev.revenue_with_freight) == (120.0, 124.0)
    aov = measures.average_order_value(lines).first()
    assert aov.average_order_value == 40.0
    opc = measures.orders_per_customer(lines, customers).first()
    assert (opc.orders_per_person, opc.lines_per_person) == (3.0, 4.0)


def test_monthly_delivery_counts_each_order_once(lines):
    rows = measures.monthly_delivery_time(lines).collect()
    assert [(r.purchase_month, r.delivered_orders, r.mean_delivery_days) for r in rows] == [(d(2017, 12, 1), 2, 5.0)]


def test_year_to_date_restarts(lines):
    rows = sorted(measures.revenue_ytd(lines).collect())
    assert [r.ytd_revenue for r in rows] == [30.0, 60.0, 60.0]


def test_kpis_and_lateness(lines, customers):
    k = measures.overview_kpis(lines, customers).first()
    assert k.total_orders == 3 and k.mean_delivery_days == 5.0 and k.late_share == 0.5
    late = measures.late_delivery_rate(lines).first()
    assert (late.orders_with_estimate, late.late_orders, late.mean_days_late) == (2, 1, 3.0)


def test_exact_percentiles_use_nearest_rank(spark):
    from pyspark.sql import functions as F

    days = [1, 2, 3, 4, 5, 6, 7, 8, 9, 10]
    df = spark.createDataFrame([(f"o{i}", d(2018, 1, 1), x) for i, x in enumerate(days)],
                               "order_id string, order_purchase_date date, n int")
    lines = df.select("order_id", F.lit(1.0).alias("price"), "order_purchase_date",
                      F.date_add("order_purchase_date", F.col("n")).alias("delivered_customer_date"),
                      F.lit(None).cast("date").alias("estimated_delivery_date"))
    r = measures.delivery_percentiles(lines).first()
    assert (r.delivered_orders, r.median_days, r.p90_days) == (10, 5, 9)


def test_moving_average_fills_missing_days(spark):
    df = spark.createDataFrame([("a", 7.0, d(2018, 1, 1)), ("b", 14.0, d(2018, 1, 3))],
                               "order_id string, price double, order_purchase_date date")
    rows = sorted(measures.revenue_moving_average(df).collect())
    assert [(r.daily_revenue, r.trailing_7d_mean) for r in rows] == [(7.0, 7.0), (0.0, 3.5), (14.0, 7.0)]


def test_seller_delivery_sla_counts_lines_and_orders(spark):
    rows = [
        # order, seller version, purchase, shipping limit, carrier, delivered, estimate
        ("A", "s1", d(2018, 1, 3), d(2018, 1, 5), d(2018, 1, 6), d(2018, 1, 9), d(2018, 1, 8)),
        ("A", "s1", d(2018, 1, 3), d(2018, 1, 5), d(2018, 1, 6), d(2018, 1, 9), d(2018, 1, 8)),
        ("A", "s2", d(2018, 1, 3), d(2018, 1, 7), d(2018, 1, 6), d(2018, 1, 9), d(2018, 1, 8)),
        ("B", "s1", d(2018, 1, 20), None, d(2018, 1, 21), d(2018, 1, 25), d(2018, 1, 30)),
        ("C", "s1", d(2018, 2, 1), d(2018, 2, 2), None, None, d(2018, 2, 9)),
        ("D", "gone", d(2018, 2, 1), d(2018, 2, 2), d(2018, 2, 3), d(2018, 2, 4), d(2018, 2, 9)),
    ]
    lines = spark.createDataFrame(
        rows, "order_id string, seller_fk string, order_purchase_date date, shipping_limit_date date, "
              "delivered_carrier_date date, delivered_customer_date date, estimated_delivery_date date")
    sellers = spark.createDataFrame(
        [("s1", "x", "SP"), ("s2", "y", "RJ")], "seller_pk string, seller_id string, seller_state string")
    got = {(r.seller_id, r.purchase_month): r for r in measures.seller_delivery_sla(lines, sellers).collect()}
    x_jan = got[("x", d(2018, 1, 1))]
    assert (x_jan.lines, x_jan.checked_lines, x_jan.breached_lines, x_jan.breach_share) == (3, 2, 2, 1.0)
    assert (x_jan.orders, x_jan.orders_with_estimate, x_jan.late_orders, x_jan.late_share) == (2, 2, 1, 0.5)
    x_feb = got[("x", d(2018, 2, 1))]
    assert (x_feb.lines, x_feb.checked_lines, x_feb.breach_share, x_feb.orders_with_estimate, x_feb.late_share) == (
        1, 0, None, 0, None)
    y_jan = got[("y", d(2018, 1, 1))]
    assert (y_jan.breached_lines, y_jan.orders, y_jan.late_orders) == (0, 1, 1)
    # A line whose seller version is not in the dimension stays, under a NULL seller.
    assert got[(None, d(2018, 2, 1))].lines == 1
    assert sum(r.lines for r in got.values()) == len(rows)


def test_customer_lifetime_value_windows(spark):
    start = d(2018, 1, 10)
    rows = [
        # order, customer version, purchase day, price
        ("A", "pk1", start, 10.0),
        ("A", "pk1", start, 5.0),
        ("B", "pk2", start + dt.timedelta(days=89), 20.0),
        ("C", "pk1", start + dt.timedelta(days=90), 40.0),
        ("D", "pk2", start + dt.timedelta(days=364), 80.0),
        ("E", "pk1", start + dt.timedelta(days=365), 160.0),
        ("F", "pk3", d(2018, 3, 1), 7.0),
        ("G", "missing", d(2018, 3, 1), 1.0),
        ("H", "pk3", None, 2.0),
    ]
    lines = spark.createDataFrame(rows, "order_id string, customer_fk string, order_purchase_date date, price double")
    customers = spark.createDataFrame(
        [("pk1", "c1", "u1", "SP"), ("pk2", "c2", "u1", "SP"), ("pk3", "c3", "u2", "RJ")],
        "customer_pk string, customer_id string, customer_unique_id string, customer_state string")
    got = {r.customer_unique_id: r for r in measures.customer_lifetime_value(lines, customers).collect()}
    assert set(got) == {"u1", "u2"}
    u1 = got["u1"]
    assert (u1.cohort_month, u1.first_purchase_date, u1.orders) == (d(2018, 1, 1), start, 5)
    assert (u1.revenue_90d, u1.revenue_365d, u1.revenue_total, u1.complete_365d) == (35.0, 155.0, 315.0, True)
    u2 = got["u2"]
    assert (u2.orders, u2.revenue_90d, u2.revenue_365d, u2.complete_365d) == (1, 7.0, 7.0, False)


def test_segments_hold_every_buying_person(spark):
    bought = [(f"o{i}", f"pk{i}", 10.0 * i, d(2019, 1, i)) for i in range(1, 9)]
    bought += [("o9", "pk9", 75.0, None), ("o10", "pk10", None, d(2019, 1, 8))]
    lines = spark.createDataFrame(bought, "order_id string, customer_fk string, price double, order_purchase_date date")
    people = spark.createDataFrame([(f"pk{i}", f"c{i}", f"u{i}", "SP") for i in range(1, 11)],
                                   "customer_pk string, customer_id string, customer_unique_id string, customer_state string")
    got = {r.customer_unique_id: r for r in models.segment_customers(lines, people).collect()}
    assert got.keys() == {f"u{i}" for i in range(1, 11)}
    assert (got["u9"].segment, got["u9"].recency_days, got["u9"].recency_score, got["u9"].monetary_score) == ("undated", None, None, 4)
    assert (got["u8"].segment, got["u8"].recency_score, got["u8"].monetary_score) == ("promising_high_value", 4, 4)
    assert (got["u1"].segment, got["u10"].segment, got["u10"].monetary_score) == ("lapsed_low_value", "recent_one_time", 1)
