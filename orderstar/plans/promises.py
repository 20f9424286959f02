"""Delivery dates that can be promised at purchase time, learned from earlier deliveries."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderstar.plans.measures import order_outcomes

FIRST_PROMISE = dt.date(2019, 1, 1)
RECENT_DAYS = 40
KEPT_SHARE = 0.9


def delivery_allowances(orders: DataFrame, days: DataFrame, recent: int = RECENT_DAYS, kept: float = KEPT_SHARE) -> DataFrame:
    """For each purchase day in ``days``, the days within which a share ``kept`` of the orders that
    arrive at all has arrived: order_purchase_date, allowance.  Days without earlier deliveries are left out.

    It is estimated from the orders of the ``recent`` days before, as they stood that morning.
    Orders still under way count for as long as they have been followed (the Kaplan-Meier
    estimate), so slow deliveries aren't overlooked because they are not in yet.

    Orders are first counted by purchase day and duration.  All later steps work on these counts,
    whose number depends on the calendar and not on the number of orders."""
    took = F.greatest(F.lit(0), F.datediff("delivered_customer_date", "order_purchase_date"))
    counts = orders.groupBy(F.col("order_purchase_date").alias("bought"), "delivered_customer_date", took.alias("took")).agg(F.count(F.lit(1)).alias("n"))
    later = F.explode(F.sequence(F.date_add("bought", 1), F.date_add("bought", recent)))
    seen = counts.select("*", later.alias("day")).join(days.select(F.col("order_purchase_date").alias("day")), "day", "left_semi")
    arrived = F.coalesce(F.col("delivered_customer_date") < F.col("day"), F.lit(False))
    # An order under way was followed up to the day before.
    followed = F.when(arrived, F.col("took")).otherwise(F.datediff("day", "bought") - 1)
    steps = seen.groupBy("day", followed.alias("after")).agg(
        F.sum("n").alias("followed"), F.sum(F.when(arrived, F.col("n")).otherwise(0)).alias("arrived")
    )
    at_risk = F.sum("followed").over(Window.partitionBy("day").orderBy(F.desc("after")))
    steps = steps.select("day", "after", (1 - F.col("arrived") / at_risk).alias("remain"))
    so_far = Window.partitionBy("day").orderBy("after")
    # ln(0) is NULL in Spark: once nobody remains, the product is zero.
    open_share = F.when(F.min("remain").over(so_far) <= 0, 0.0).otherwise(F.exp(F.sum(F.ln("remain")).over(so_far)))
    steps = steps.select("day", "after", open_share.alias("open_share"))
    # Some orders never arrive: the share refers to those that do.
    arriving = 1 - F.min("open_share").over(Window.partitionBy("day"))
    enough = (F.col("open_share") < 1) & (1 - F.col("open_share") >= kept * arriving)
    return steps.withColumn("enough", enough).where("enough").groupBy(F.col("day").alias("order_purchase_date")).agg(F.min("after").alias("allowance"))


def promise_delivery_dates(lines: DataFrame, first: dt.date = FIRST_PROMISE, recent: int = RECENT_DAYS, kept: float = KEPT_SHARE) -> DataFrame:
    """A delivery date for each order purchased from ``first`` on: order_id, promised_date.

    The date depends only on what was known before the purchase day.  Without earlier orders it
    is the order's own estimate, or else the purchase day."""
    orders = order_outcomes(lines).where(F.col("order_purchase_date").isNotNull())
    promised = orders.where(F.col("order_purchase_date") >= F.lit(first))
    allowances = delivery_allowances(orders, promised.select("order_purchase_date").distinct(), recent, kept)
    by_record = F.date_add("order_purchase_date", F.col("allowance").cast("int"))
    estimate = F.greatest("order_purchase_date", "estimated_delivery_date")
    return promised.join(allowances, "order_purchase_date", "left").select("order_id", F.coalesce(by_record, estimate).alias("promised_date"))
