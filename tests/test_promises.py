"""Promised delivery dates: against a plain version, and on the stored orders."""

import datetime as dt
import random

from pyspark.sql import functions as F

from orderstar.plans import jobs
from orderstar.plans.measures import order_outcomes
from orderstar.plans.promises import delivery_allowances, promise_delivery_dates

START = dt.date(2019, 1, 1)
LINES = "order_id string, order_purchase_date date, delivered_customer_date date, estimated_delivery_date date, price double"


def _orders(seed=3):
    """Made-up orders of 50 days; a tenth never arrives."""
    rng = random.Random(seed)
    out = []
    for i in range(400):
        bought = START + dt.timedelta(days=rng.randrange(50))
        arrives = bought + dt.timedelta(days=rng.randrange(12)) if rng.random() < 0.9 else None
        out.append((f"o{i}", bought, arrives, bought + dt.timedelta(days=9), 1.0))
    return out


def _allowance(orders, day, recent, kept):
    """The estimate step by step: the share not yet delivered after each number of days."""
    seen = []
    for _, bought, arrives, _, _ in orders:
        if 1 <= (day - bought).days <= recent:
            known = arrives is not None and arrives < day
            seen.append(((arrives - bought).days if known else (day - bought).days - 1, known))
    remaining, curve = 1.0, []
    for after in sorted({a for a, _ in seen}):
        remaining *= 1 - sum(k for a, k in seen if a == after) / sum(a >= after for a, _ in seen)
        curve.append((after, remaining))
    if not curve or curve[-1][1] == 1:
        return None
    return next(a for a, r in curve if r < 1 and 1 - r >= kept * (1 - curve[-1][1]) - 1e-9)


def test_allowances_equal_a_plain_version(spark):
    orders = _orders()
    df = spark.createDataFrame(orders, LINES)
    days = [START + dt.timedelta(days=n) for n in range(51)]
    got = {r.order_purchase_date: r.allowance for r in delivery_allowances(df, spark.createDataFrame([(d,) for d in days], "order_purchase_date date"), 20, 0.85).collect()}
    want = {d: _allowance(orders, d, 20, 0.85) for d in days}
    assert got == {d: a for d, a in want.items() if a is not None} and len(got) > 40


def test_promises_use_nothing_later(spark):
    orders, day = _orders(), START + dt.timedelta(days=30)
    unknown = [(o, p, None if a and a >= day else a, e, v) for o, p, a, e, v in orders if p <= day]
    full, cut = ({r.order_id: r.promised_date for r in promise_delivery_dates(spark.createDataFrame(x, LINES), START).collect()} for x in (orders, unknown))
    assert len(full) == 400 and None not in full.values()
    assert {o: d for o, d in full.items() if o in cut} == cut
    first = [o for o in orders if o[1] == START]
    assert first and all(full[o[0]] == o[3] for o in first)  # nothing known yet: the estimate


def test_promises_are_kept_and_earlier_than_estimates(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    promised = jobs.promise_delivery_dates(spark, folder)
    orders = order_outcomes(jobs.warehouse_for(spark, folder).table("fact_order_items")).join(promised, "order_id").where("with_estimate")
    days = lambda c: F.avg(F.datediff(c, "order_purchase_date"))
    kept, shorter = orders.agg(F.avg((F.col("delivered_customer_date") <= F.col("promised_date")).cast("int")), days("promised_date") / days("estimated_delivery_date")).first()
    assert kept >= 0.9 and shorter <= 0.9
