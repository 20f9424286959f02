"""Report measures over the star schema.

Every measure is a function of DataFrames (facts and dimensions) returning a small table.
Distinct counts are recomputed per group, money is summed exactly (see ``money_sum``), and
windows run only over already aggregated rows (per day, month, label or seller), never over
raw fact rows.  Per-order figures are first reduced to one row per order by an aggregate,
so an order with many lines counts once.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderstar.functions.keys import pack_ids, unpack_ids
from orderstar.functions.money import MONEY, money, money_sum, ratio
from orderstar.operators.clean import CLEAN_ORDERS_SQL as _CLEAN_ORDERS_SQL
from orderstar.operators.ranking import latest_orders
from orderstar.plans.dimensions import category_labels, label_column


def _double(c: Column) -> Column:
    return c.cast("double")


def _month(c: str | Column) -> Column:
    return F.trunc(F.col(c) if isinstance(c, str) else c, "month")


# -- line enrichment ---------------------------------------------------------------------
def with_person(lines: DataFrame, customers: DataFrame) -> DataFrame:
    """Lines with the person, account and state of the customer version they name."""
    c = customers.select(
        F.col("customer_pk").alias("customer_fk"), "customer_unique_id", "customer_id", "customer_state"
    )
    return lines.join(c, "customer_fk", "left")


def with_seller(lines: DataFrame, sellers: DataFrame) -> DataFrame:
    s = sellers.select(F.col("seller_pk").alias("seller_fk"), "seller_id", "seller_state")
    return lines.join(s, "seller_fk", "left")


def with_product(lines: DataFrame, products: DataFrame) -> DataFrame:
    p = products.select(F.col("product_pk").alias("product_fk"), "product_id", "product_category_name")
    return lines.join(p, "product_fk", "left")


def with_label(lines: DataFrame, products: DataFrame, translation: DataFrame, current_only: bool = False) -> DataFrame:
    """Lines with their product's display label (English name, name, or 'unknown')."""
    p = products.where(F.col("valid_to").isNull()) if current_only else products
    p = p.select(F.col("product_pk").alias("product_fk"), "product_category_name")
    named = p.join(category_labels(translation), "product_category_name", "left").select(
        "product_fk", label_column().alias("label")
    )
    return lines.join(named, "product_fk", "inner")


def order_outcomes(lines: DataFrame, *extra: str) -> DataFrame:
    """One row per order: dates, delivery days, lateness flags and order revenue.

    Order header values are the same on every line of an order, so ``max`` just picks them.
    """
    aggs = [
        F.max("order_purchase_date").alias("order_purchase_date"),
        F.max("delivered_customer_date").alias("delivered_customer_date"),
        F.max("estimated_delivery_date").alias("estimated_delivery_date"),
        money_sum(F.col("price")).alias("order_revenue"),
        *[F.max(c).alias(c) for c in extra],
    ]
    o = lines.groupBy("order_id").agg(*aggs)
    delivered = F.col("order_purchase_date").isNotNull() & F.col("delivered_customer_date").isNotNull()
    with_estimate = delivered & F.col("estimated_delivery_date").isNotNull()
    late = with_estimate & (F.col("delivered_customer_date") > F.col("estimated_delivery_date"))
    return o.select(
        "*",
        delivered.alias("delivered"),
        with_estimate.alias("with_estimate"),
        late.alias("late"),
        F.when(delivered, F.datediff("delivered_customer_date", "order_purchase_date")).alias("delivery_days"),
    )


# -- headline figures ----------------------------------------------------------------------
def total_orders(lines: DataFrame) -> DataFrame:
    return lines.agg(F.count_distinct("order_id").cast("bigint").alias("total_orders"))


def total_revenue(lines: DataFrame) -> DataFrame:
    return lines.agg(
        _double(F.coalesce(money_sum(F.col("price")), F.lit(0))).alias("revenue"),
        _double(F.coalesce(F.sum(money(F.col("price")) + money(F.col("freight_value"))), F.lit(0))).alias("revenue_with_freight"),
    )


def average_order_value(lines: DataFrame) -> DataFrame:
    a = lines.agg(
        F.count_distinct("order_id").cast("bigint").alias("total_orders"),
        F.coalesce(money_sum(F.col("price")), F.lit(0)).alias("_rev"),
    )
    return a.select(
        "total_orders",
        _double(F.col("_rev")).alias("revenue"),
        ratio(F.col("_rev"), F.col("total_orders")).alias("average_order_value"),
    )


def orders_per_customer(lines: DataFrame, customers: DataFrame) -> DataFrame:
    a = with_person(lines, customers).agg(
        F.count_distinct("order_id").cast("bigint").alias("total_orders"),
        F.count_distinct("customer_unique_id").cast("bigint").alias("buying_persons"),
        F.count_distinct("customer_id").cast("bigint").alias("buying_accounts"),
        F.count(F.lit(1)).cast("bigint").alias("total_lines"),
    )
    return a.select(
        "*",
        ratio(F.col("total_orders"), F.col("buying_persons")).alias("orders_per_person"),
        ratio(F.col("total_orders"), F.col("buying_accounts")).alias("orders_per_account"),
        ratio(F.col("total_lines"), F.col("buying_persons")).alias("lines_per_person"),
    )


def overview_kpis(lines: DataFrame, customers: DataFrame) -> DataFrame:
    orders = order_outcomes(with_person(lines, customers), "customer_unique_id")
    a = orders.agg(
        F.count(F.lit(1)).cast("bigint").alias("total_orders"),
        F.sum("order_revenue").alias("_rev"),
        F.count_distinct("customer_unique_id").alias("_persons"),
        F.avg("delivery_days").alias("mean_delivery_days"),
        F.count_if("late").alias("_late"),
        F.count_if("with_estimate").alias("_est"),
    )
    return a.select(
        "total_orders",
        _double(F.coalesce(F.col("_rev"), F.lit(0).cast(MONEY))).alias("revenue"),
        ratio(F.col("_rev"), F.col("total_orders")).alias("average_order_value"),
        ratio(F.col("total_orders"), F.col("_persons")).alias("orders_per_person"),
        _double(F.col("mean_delivery_days")).alias("mean_delivery_days"),
        ratio(F.col("_late"), F.col("_est")).alias("late_share"),
    )


def slice_revenue_by_state(lines: DataFrame, customers: DataFrame) -> DataFrame:
    g = with_person(lines, customers).groupBy(
        "customer_state", F.year("order_purchase_date").alias("purchase_year")
    )
    a = g.agg(
        F.count_distinct("order_id").cast("bigint").alias("orders"),
        F.count_distinct("customer_unique_id").cast("bigint").alias("persons"),
        money_sum(F.col("price")).alias("_rev"),
    )
    return a.select(
        "customer_state", "purchase_year", "orders", "persons",
        _double(F.col("_rev")).alias("revenue"),
        ratio(F.col("_rev"), F.col("orders")).alias("average_order_value"),
    )


def distinct_counts(lines: DataFrame, customers: DataFrame, products: DataFrame, sellers: DataFrame) -> DataFrame:
    enriched = with_product(with_seller(with_person(lines, customers), sellers), products)
    return enriched.groupBy(_month("order_purchase_date").alias("purchase_month")).agg(
        F.count_distinct("order_id").cast("bigint").alias("orders"),
        F.count_distinct("customer_unique_id").cast("bigint").alias("persons"),
        F.count_distinct("product_id").cast("bigint").alias("products"),
        F.count_distinct("seller_id").cast("bigint").alias("sellers"),
    )


# -- delivery ----------------------------------------------------------------------------
def monthly_delivery_time(lines: DataFrame) -> DataFrame:
    o = order_outcomes(lines).where("delivered")
    return (
        o.groupBy(_month("order_purchase_date").alias("purchase_month"))
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("delivered_orders"),
            _double(F.avg("delivery_days")).alias("mean_delivery_days"),
        )
        .orderBy("purchase_month")
    )


def late_delivery_rate(lines: DataFrame) -> DataFrame:
    o = order_outcomes(lines).where("with_estimate")
    days_late = F.when(F.col("late"), F.datediff("delivered_customer_date", "estimated_delivery_date"))
    a = o.groupBy(_month("order_purchase_date").alias("purchase_month")).agg(
        F.count(F.lit(1)).cast("bigint").alias("orders_with_estimate"),
        F.count_if("late").cast("bigint").alias("late_orders"),
        _double(F.avg(days_late)).alias("mean_days_late"),
    )
    return a.select(
        "purchase_month", "orders_with_estimate", "late_orders",
        ratio(F.col("late_orders"), F.col("orders_with_estimate")).alias("late_share"),
        "mean_days_late",
    )


def delivery_performance_by_state(lines: DataFrame, customers: DataFrame) -> DataFrame:
    o = order_outcomes(with_person(lines, customers), "customer_state").where("delivered")
    a = o.groupBy("customer_state").agg(
        F.count(F.lit(1)).cast("bigint").alias("delivered_orders"),
        _double(F.avg("delivery_days")).alias("mean_delivery_days"),
        F.count_if("late").cast("bigint").alias("late_orders"),
        F.count_if("with_estimate").alias("_est"),
    )
    return a.select(
        "customer_state", "delivered_orders", "mean_delivery_days", "late_orders",
        ratio(F.col("late_orders"), F.col("_est")).alias("late_share"),
    )


def _nearest_rank(value: str, p_num: int, p_den: int) -> Column:
    """Smallest value whose cumulative count reaches p·n, with p = p_num / p_den (integers,
    so no rounding error decides the rank)."""
    return F.min(F.when(F.col("_cum") * p_den >= F.col("_n") * p_num, F.col(value)))


def delivery_percentiles(lines: DataFrame) -> DataFrame:
    """Exact nearest-rank median and 90th percentile per purchase quarter.

    The delivery days of a quarter are first counted per distinct value, so the running
    totals are computed over a small distribution, not over the orders themselves."""
    o = order_outcomes(lines).where("delivered")
    dist = o.groupBy(F.trunc("order_purchase_date", "quarter").alias("purchase_quarter"), "delivery_days").agg(
        F.count(F.lit(1)).alias("_k")
    )
    w = Window.partitionBy("purchase_quarter").orderBy("delivery_days").rowsBetween(Window.unboundedPreceding, 0)
    dist = dist.select(
        "*",
        F.sum("_k").over(w).alias("_cum"),
        F.sum("_k").over(Window.partitionBy("purchase_quarter")).alias("_n"),
    )
    return dist.groupBy("purchase_quarter").agg(
        F.max("_n").cast("bigint").alias("delivered_orders"),
        _nearest_rank("delivery_days", 1, 2).cast("int").alias("median_days"),
        _nearest_rank("delivery_days", 9, 10).cast("int").alias("p90_days"),
    )


def approx_delivery_percentiles(lines: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Approximate median and 90th percentile per month (rank error at most 1/accuracy)."""
    o = order_outcomes(pack_ids(lines)).where("delivered")
    q = F.percentile_approx("delivery_days", [0.5, 0.9], accuracy)
    a = o.groupBy(_month("order_purchase_date").alias("purchase_month")).agg(
        F.count(F.lit(1)).cast("bigint").alias("delivered_orders"), q.alias("_q")
    )
    return a.select(
        "purchase_month", "delivered_orders",
        F.col("_q")[0].cast("int").alias("approx_median_days"),
        F.col("_q")[1].cast("int").alias("approx_p90_days"),
    )


# -- categories ----------------------------------------------------------------------------
def top_categories(lines: DataFrame, products: DataFrame, translation: DataFrame, k: int = 10) -> DataFrame:
    rev = with_label(lines, products, translation, current_only=True).groupBy("label").agg(
        money_sum(F.col("price")).alias("_rev")
    )
    top = rev.orderBy(F.desc("_rev"), F.asc("label")).limit(k)
    w = Window.orderBy(F.desc("_rev"), F.asc("label"))
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"), "label", _double(F.col("_rev")).alias("revenue")
    )


def category_monthly_rank(lines: DataFrame, products: DataFrame, translation: DataFrame, k: int = 3) -> DataFrame:
    l = with_label(lines.where(F.col("order_purchase_date").isNotNull()), products, translation)
    rev = l.groupBy(_month("order_purchase_date").alias("purchase_month"), "label").agg(
        money_sum(F.col("price")).alias("_rev")
    )
    w = Window.partitionBy("purchase_month").orderBy(F.desc("_rev"), F.asc("label"))
    ranked = rev.select(
        "*",
        F.row_number().over(w).alias("rank"),
        F.sum("_rev").over(Window.partitionBy("purchase_month")).alias("_total"),
    )
    return ranked.where(F.col("rank") <= k).select(
        "purchase_month", F.col("rank").cast("int"), "label",
        _double(F.col("_rev")).alias("revenue"), ratio(F.col("_rev"), F.col("_total")).alias("month_share"),
    )


def review_score_by_category(lines: DataFrame, reviews: DataFrame, products: DataFrame, translation: DataFrame) -> DataFrame:
    sold = pack_ids(lines.select("order_id", "product_fk"))
    order_labels = with_label(sold, pack_ids(products), translation).select("order_id", "label").distinct()
    r = pack_ids(reviews.where(F.col("review_score").isNotNull()).select("order_id", "review_score"))
    j = r.join(order_labels, "order_id")
    a = j.groupBy("label").agg(
        F.count(F.lit(1)).cast("bigint").alias("reviews"),
        _double(F.avg("review_score")).alias("mean_score"),
        F.count_if(F.col("review_score") <= 2).alias("_low"),
    )
    return a.select("label", "reviews", "mean_score", ratio(F.col("_low"), F.col("reviews")).alias("low_share"))


# -- time series -------------------------------------------------------------------------------
def revenue_ytd(lines: DataFrame) -> DataFrame:
    daily = (
        lines.where(F.col("order_purchase_date").isNotNull())
        .groupBy(F.col("order_purchase_date").alias("day"))
        .agg(money_sum(F.col("price")).alias("_rev"))
    )
    w = Window.partitionBy(F.year("day")).orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return daily.select(
        "day", _double(F.col("_rev")).alias("daily_revenue"), _double(F.sum("_rev").over(w)).alias("ytd_revenue")
    )


def revenue_moving_average(lines: DataFrame, days: int = 7) -> DataFrame:
    """Daily revenue on every day of the sales period and its trailing ``days``-day mean.

    Each day's revenue is added to the ``days`` days it belongs to (its own and the next
    ones) and summed per target day, so no window has to see all days in one task."""
    dated = lines.where(F.col("order_purchase_date").isNotNull())
    daily = dated.groupBy(F.col("order_purchase_date").alias("day")).agg(money_sum(F.col("price")).alias("_rev"))
    span = daily.agg(F.min("day").alias("_first"), F.max("day").alias("_last"))
    spine = span.select("_first", F.explode(F.sequence("_first", "_last")).alias("day"))
    spread = daily.select(
        F.explode(F.sequence(F.col("day"), F.date_add("day", days - 1))).alias("day"), "_rev"
    ).groupBy("day").agg(F.sum("_rev").alias("_window_rev"))
    j = spine.join(daily, "day", "left").join(spread, "day", "left")
    n_days = F.least(F.lit(days), F.datediff("day", "_first") + 1)
    return j.select(
        "day",
        _double(F.coalesce(F.col("_rev"), F.lit(0).cast(MONEY))).alias("daily_revenue"),
        (_double(F.coalesce(F.col("_window_rev"), F.lit(0).cast(MONEY))) / n_days).alias("trailing_7d_mean"),
    )


# -- persons -----------------------------------------------------------------------------------
def customer_rfm(lines: DataFrame, customers: DataFrame, as_of: dt.date = dt.date(2019, 9, 1)) -> DataFrame:
    p = with_person(lines, customers).where(F.col("customer_unique_id").isNotNull())
    a = p.groupBy("customer_unique_id").agg(
        F.max("order_purchase_date").alias("last_purchase_date"),
        F.count_distinct("order_id").cast("bigint").alias("frequency"),
        money_sum(F.col("price")).alias("_m"),
    )
    return a.select(
        "customer_unique_id", "last_purchase_date",
        F.datediff(F.lit(as_of), F.col("last_purchase_date")).cast("int").alias("recency_days"),
        "frequency", _double(F.col("_m")).alias("monetary"),
    )


def repeat_purchase_cohorts(lines: DataFrame, customers: DataFrame) -> DataFrame:
    p = with_person(lines, customers).where(
        F.col("customer_unique_id").isNotNull() & F.col("order_purchase_date").isNotNull()
    )
    active = p.select("customer_unique_id", _month("order_purchase_date").alias("month")).distinct()
    cohort = active.groupBy("customer_unique_id").agg(F.min("month").alias("cohort_month"))
    sizes = cohort.groupBy("cohort_month").agg(F.count(F.lit(1)).cast("bigint").alias("cohort_size"))
    j = active.join(cohort, "customer_unique_id")
    offset = F.months_between("month", "cohort_month").cast("int")
    act = j.groupBy("cohort_month", offset.alias("month_offset")).agg(
        F.count(F.lit(1)).cast("bigint").alias("active_persons")
    )
    return act.join(sizes, "cohort_month").select("cohort_month", "month_offset", "active_persons", "cohort_size")


def customer_lifetime_value(lines: DataFrame, customers: DataFrame, as_of: dt.date | None = None) -> DataFrame:
    """Per person: item revenue in the first 90 and 365 days from the first purchase (day 0
    is the first purchase day), total revenue, and whether the data reach the end of the
    365-day window (``as_of``, by default the last purchase day in the data).

    Lines are first reduced to one row per (person, purchase day), so the join with each
    person's first day and the per-person sums see at most one row per day of a person, however
    many lines a heavy buyer has; the join and the final aggregation share one partitioning.  Ids are
    packed until then.
    """
    p = with_person(pack_ids(lines), pack_ids(customers)).where(
        F.col("customer_unique_id").isNotNull() & F.col("order_purchase_date").isNotNull()
    )
    days = p.groupBy("customer_unique_id", "order_purchase_date").agg(
        F.count_distinct("order_id").alias("_orders"), money_sum(F.col("price")).alias("_rev")
    )
    first = days.groupBy("customer_unique_id").agg(F.min("order_purchase_date").alias("first_purchase_date"))
    offset = F.datediff("order_purchase_date", "first_purchase_date")
    zero = F.lit(0).cast(MONEY)
    a = days.join(first, "customer_unique_id").groupBy("customer_unique_id", "first_purchase_date").agg(
        F.sum("_orders").cast("bigint").alias("orders"),
        F.sum(F.when(offset < 90, F.col("_rev")).otherwise(zero)).alias("_r90"),
        F.sum(F.when(offset < 365, F.col("_rev")).otherwise(zero)).alias("_r365"),
        F.sum("_rev").alias("_all"),
    )
    end = F.lit(as_of) if as_of is not None else F.lit(p.agg(F.max("order_purchase_date")).first()[0])
    return unpack_ids(a).select(
        "customer_unique_id", _month("first_purchase_date").alias("cohort_month"), "first_purchase_date", "orders",
        _double(F.col("_r90")).alias("revenue_90d"), _double(F.col("_r365")).alias("revenue_365d"),
        _double(F.col("_all")).alias("revenue_total"),
        (F.date_add("first_purchase_date", 364) <= end).alias("complete_365d"),
    )


def new_vs_returning_revenue(lines: DataFrame, customers: DataFrame) -> DataFrame:
    """Orders and revenue per month of persons on their first purchase day and of all others.

    Lines are first reduced to one row per person and day, so heavy buyers cost no more."""
    p = with_person(lines, customers).where(
        F.col("customer_unique_id").isNotNull() & F.col("order_purchase_date").isNotNull()
    )
    days = p.groupBy("customer_unique_id", "order_purchase_date").agg(
        F.count_distinct("order_id").alias("_orders"), money_sum(F.col("price")).alias("_rev")
    )
    first = F.min("order_purchase_date").over(Window.partitionBy("customer_unique_id"))
    days = days.withColumn("_new_buyer", F.col("order_purchase_date") == first)

    def total(value: str, new: bool) -> Column:
        return F.coalesce(F.sum(F.when(F.col("_new_buyer") == new, F.col(value))), F.lit(0))

    return days.groupBy(_month("order_purchase_date").alias("purchase_month")).agg(
        total("_orders", True).alias("new_orders"), total("_orders", False).alias("returning_orders"),
        _double(total("_rev", True)).alias("new_revenue"), _double(total("_rev", False)).alias("returning_revenue"),
    )


def approx_distinct_buyers(lines: DataFrame, customers: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Distinct persons per month from mergeable HLL sketches (about 0.8% error at lgK 14;
    small groups are counted in the sketch's exact list mode)."""
    p = with_person(lines, customers).where(
        F.col("customer_unique_id").isNotNull() & F.col("order_purchase_date").isNotNull()
    )
    a = p.groupBy(_month("order_purchase_date").alias("purchase_month")).agg(
        F.hll_sketch_agg("customer_unique_id", lg_config_k).alias("_sketch")
    )
    return a.select("purchase_month", F.hll_sketch_estimate("_sketch").cast("bigint").alias("approx_persons"))


def sample_orders_by_state(lines: DataFrame, customers: DataFrame, fraction: float = 0.1, seed: int = 42) -> DataFrame:
    """Each order kept independently with probability ``fraction`` within its state.

    The draw is a hash of the order id and the seed mapped to [0, 1), so the sample does
    not depend on partitioning or task retries and the same seed gives the same sample."""
    orders = with_person(lines, customers).groupBy("order_id").agg(F.max("customer_state").alias("customer_state"))
    u = (F.xxhash64(F.col("order_id"), F.lit(seed)).bitwiseAND(F.lit((1 << 53) - 1))).cast("double") / float(1 << 53)
    return orders.where(u < fraction).select("order_id", "customer_state")


# -- sellers --------------------------------------------------------------------------------------
def seller_scorecard(lines: DataFrame, sellers: DataFrame, reviews: DataFrame) -> DataFrame:
    """Sales, review scores and lateness per seller.

    Lines are reduced once to one row per seller and order; all figures come from these rows."""
    with_estimate = (
        F.col("order_purchase_date").isNotNull() & F.col("delivered_customer_date").isNotNull() & F.col("estimated_delivery_date").isNotNull()
    )
    late = with_estimate & (F.col("delivered_customer_date") > F.col("estimated_delivery_date"))
    orders = with_seller(lines, sellers).groupBy("seller_id", "order_id").agg(
        F.count(F.lit(1)).alias("_lines"), money_sum(F.col("price")).alias("_rev"), money_sum(F.col("freight_value")).alias("_freight"),
        F.bool_or(with_estimate).alias("_with_estimate"), F.bool_or(late).alias("_late"),
    )
    scores = reviews.groupBy("order_id").agg(F.sum("review_score").alias("_score"), F.count("review_score").alias("_scored"))
    return orders.join(scores, "order_id", "left").groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("_lines").alias("lines"),
        _double(F.sum("_rev")).alias("revenue"),
        _double(F.sum("_freight")).alias("freight"),
        ratio(F.sum("_score"), F.sum("_scored")).alias("mean_review_score"),
        ratio(F.count_if("_late"), F.count_if("_with_estimate")).alias("late_share"),
    )


def top_sellers_per_state(lines: DataFrame, sellers: DataFrame, k: int = 5) -> DataFrame:
    rev = with_seller(lines, sellers).groupBy("seller_state", "seller_id").agg(money_sum(F.col("price")).alias("_rev"))
    w = Window.partitionBy("seller_state").orderBy(F.desc("_rev"), F.asc("seller_id"))
    ranked = rev.select("*", F.row_number().over(w).alias("rank"))
    return ranked.where(F.col("rank") <= k).select(
        "seller_state", F.col("rank").cast("int"), "seller_id", _double(F.col("_rev")).alias("revenue")
    )


def shipping_limit_breaches(lines: DataFrame, sellers: DataFrame) -> DataFrame:
    s = with_seller(lines, sellers).where(
        F.col("shipping_limit_date").isNotNull() & F.col("delivered_carrier_date").isNotNull()
    )
    a = s.groupBy("seller_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("checked_lines"),
        F.count_if(F.col("delivered_carrier_date") > F.col("shipping_limit_date")).cast("bigint").alias("breached_lines"),
    )
    return a.select("*", ratio(F.col("breached_lines"), F.col("checked_lines")).alias("breach_share"))


def seller_delivery_sla(lines: DataFrame, sellers: DataFrame) -> DataFrame:
    """Per seller and purchase month: lines handed to the carrier after the shipping limit and
    orders delivered after the estimate, to rank sellers for logistics follow-up.

    Two aggregations: first one row per (seller, month, order) carrying the order's line
    counts and lateness flags, then one row per (seller, month).  Both combine map-side, so a
    seller holding a large share of lines is summed in many tasks, never in one; an order with
    many lines from the same seller counts once in the order figures.
    """
    checked = F.col("shipping_limit_date").isNotNull() & F.col("delivered_carrier_date").isNotNull()
    breached = checked & (F.col("delivered_carrier_date") > F.col("shipping_limit_date"))
    with_estimate = (
        F.col("order_purchase_date").isNotNull()
        & F.col("delivered_customer_date").isNotNull()
        & F.col("estimated_delivery_date").isNotNull()
    )
    late = with_estimate & (F.col("delivered_customer_date") > F.col("estimated_delivery_date"))
    per_order = with_seller(lines, sellers).groupBy(
        "seller_id", _month("order_purchase_date").alias("purchase_month"), "order_id"
    ).agg(
        F.count(F.lit(1)).alias("_lines"),
        F.count_if(checked).alias("_checked"),
        F.count_if(breached).alias("_breached"),
        F.bool_or(with_estimate).alias("_with_estimate"),
        F.bool_or(late).alias("_late"),
    )
    a = per_order.groupBy("seller_id", "purchase_month").agg(
        F.sum("_lines").cast("bigint").alias("lines"),
        F.sum("_checked").cast("bigint").alias("checked_lines"),
        F.sum("_breached").cast("bigint").alias("breached_lines"),
        F.count(F.lit(1)).cast("bigint").alias("orders"),
        F.count_if("_with_estimate").cast("bigint").alias("orders_with_estimate"),
        F.count_if("_late").cast("bigint").alias("late_orders"),
    )
    return a.select(
        "seller_id", "purchase_month", "lines", "checked_lines", "breached_lines",
        ratio(F.col("breached_lines"), F.col("checked_lines")).alias("breach_share"),
        "orders", "orders_with_estimate", "late_orders",
        ratio(F.col("late_orders"), F.col("orders_with_estimate")).alias("late_share"),
    )


def seller_revenue_growth(lines: DataFrame, sellers: DataFrame) -> DataFrame:
    s = with_seller(lines.where(F.col("order_purchase_date").isNotNull()), sellers)
    m = s.groupBy("seller_id", _month("order_purchase_date").alias("purchase_month")).agg(
        money_sum(F.col("price")).alias("_rev")
    )
    w = Window.partitionBy("seller_id").orderBy("purchase_month")
    prev = m.select(
        "*",
        F.lag("purchase_month").over(w).alias("previous_month"),
        F.lag("_rev").over(w).alias("_prev"),
    )
    growth = F.when(F.col("_prev") != 0, (F.col("_rev") - F.col("_prev")).cast("double") / F.col("_prev").cast("double"))
    return prev.select(
        "seller_id", "purchase_month", _double(F.col("_rev")).alias("revenue"), "previous_month",
        _double(F.col("_prev")).alias("previous_revenue"), growth.alias("growth"),
    )


def freight_by_route(lines: DataFrame, sellers: DataFrame, customers: DataFrame) -> DataFrame:
    j = with_person(with_seller(lines, sellers), customers)
    a = j.groupBy("seller_state", "customer_state").agg(
        F.count(F.lit(1)).cast("bigint").alias("lines"),
        _double(F.avg("freight_value")).alias("mean_freight"),
        money_sum(F.col("freight_value")).alias("_f"),
        money_sum(F.col("price")).alias("_p"),
    )
    return a.select("seller_state", "customer_state", "lines", "mean_freight", ratio(F.col("_f"), F.col("_p")).alias("freight_to_price"))


# -- payments ----------------------------------------------------------------------------------------
def payment_mix_monthly(payments: DataFrame) -> DataFrame:
    a = payments.groupBy(_month("order_purchase_date").alias("purchase_month"), "payment_type").agg(
        F.count(F.lit(1)).cast("bigint").alias("payments"), money_sum(F.col("payment_value")).alias("_v")
    )
    total = F.sum("_v").over(Window.partitionBy("purchase_month"))
    return a.select(
        "purchase_month", "payment_type", "payments", _double(F.col("_v")).alias("total_value"),
        ratio(F.col("_v"), total).alias("value_share"),
    )


def installment_profile(payments: DataFrame) -> DataFrame:
    return payments.groupBy("payment_type", "payment_installments").agg(
        F.count(F.lit(1)).cast("bigint").alias("payments"),
        _double(money_sum(F.col("payment_value"))).alias("total_value"),
        _double(F.avg("payment_value")).alias("mean_value"),
    )


def payment_reconciliation(items: DataFrame, payments: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Orders whose payments differ from price plus freight by more than ``tolerance``, or
    that have rows on one side only.  Inputs are the processed (cleaned) tables."""
    i = items.where(F.col("order_id").isNotNull()).groupBy("order_id").agg(
        F.sum(money(F.col("price")) + money(F.col("freight_value"))).alias("_i")
    )
    p = payments.where(F.col("order_id").isNotNull()).groupBy("order_id").agg(money_sum(F.col("payment_value")).alias("_p"))
    j = i.join(p, "order_id", "full_outer")
    diff = F.col("_p") - F.col("_i")
    return j.where(F.col("_i").isNull() | F.col("_p").isNull() | (F.abs(diff) > F.lit(tolerance))).select(
        "order_id", _double(F.col("_i")).alias("items_total"), _double(F.col("_p")).alias("paid_total"),
        _double(diff).alias("difference"),
    )


# -- orders (processed layer) ----------------------------------------------------------------------
def cancellation_rate(orders: DataFrame) -> DataFrame:
    o = latest_orders(orders).where(F.col("order_purchase_timestamp").isNotNull())
    canceled = F.col("order_status").isin("canceled", "unavailable")
    a = o.groupBy(_month(F.to_date("order_purchase_timestamp")).alias("purchase_month")).agg(
        F.count(F.lit(1)).cast("bigint").alias("orders"), F.count_if(canceled).cast("bigint").alias("canceled_orders")
    )
    return a.select("*", ratio(F.col("canceled_orders"), F.col("orders")).alias("cancel_share"))


def order_status_funnel(orders: DataFrame) -> DataFrame:
    a = latest_orders(orders).groupBy("order_status").agg(F.count(F.lit(1)).cast("bigint").alias("orders"))
    # The window runs over one row per status value, a handful of rows.
    return a.select("order_status", "orders", ratio(F.col("orders"), F.sum("orders").over(Window.partitionBy())).alias("share"))


def filter_order_status(orders: DataFrame, status: str = "canceled") -> DataFrame:
    """Cleaned orders whose status equals ``status`` exactly; NULL never matches."""
    return orders.where(F.col("order_status") == F.lit(status))


def review_response_time(reviews: DataFrame) -> DataFrame:
    r = reviews.where(F.col("review_creation_date").isNotNull())
    hours = F.timestamp_diff("MICROSECOND", F.col("review_creation_date"), F.col("review_answer_timestamp")) / 3.6e9
    a = r.groupBy(_month(F.to_date("review_creation_date")).alias("creation_month")).agg(
        F.count(F.lit(1)).cast("bigint").alias("reviews"),
        F.count("review_answer_timestamp").cast("bigint").alias("answered"),
        _double(F.avg(hours)).alias("mean_response_hours"),
        _double(F.max(hours)).alias("max_response_hours"),
    )
    return a


def order_summary(orders: DataFrame, items: DataFrame, payments: DataFrame, reviews: DataFrame) -> DataFrame:
    """One row per order with its line, payment and review totals (processed tables).

    Each child table is aggregated by order id before the joins, so every join is one to one."""
    o = latest_orders(orders)
    li = items.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("_lines"), money_sum(F.col("price")).alias("_iv"), money_sum(F.col("freight_value")).alias("_fr")
    )
    pa = payments.groupBy("order_id").agg(F.count(F.lit(1)).alias("_pays"), money_sum(F.col("payment_value")).alias("_pv"))
    re = reviews.groupBy("order_id").agg(F.count(F.lit(1)).alias("_revs"), F.min("review_score").alias("min_review_score"))
    j = o.join(li, "order_id", "left").join(pa, "order_id", "left").join(re, "order_id", "left")
    zero = F.lit(0).cast(MONEY)
    return j.select(
        "order_id", "order_status", "order_purchase_timestamp",
        F.coalesce(F.col("_lines"), F.lit(0)).cast("bigint").alias("lines"),
        _double(F.coalesce(F.col("_iv"), zero)).alias("items_value"),
        _double(F.coalesce(F.col("_fr"), zero)).alias("freight"),
        F.coalesce(F.col("_pays"), F.lit(0)).cast("bigint").alias("payments"),
        _double(F.coalesce(F.col("_pv"), zero)).alias("paid_value"),
        F.coalesce(F.col("_revs"), F.lit(0)).cast("bigint").alias("reviews"),
        F.col("min_review_score").cast("int"),
        F.datediff(F.to_date("order_delivered_customer_date"), F.to_date("order_purchase_timestamp")).cast("int").alias("delivery_days"),
    )


# -- co-occurrence and heavy hitters ----------------------------------------------------------
def category_pairs(lines: DataFrame, products: DataFrame, translation: DataFrame) -> DataFrame:
    """Orders holding both labels of each unordered label pair, and that count's share of
    all orders with lines."""
    from orderstar.operators.summaries import cooccurrence

    order_labels = with_label(lines, products, translation).select("order_id", "label")
    # ``groups`` counts orders with a labelled line; every fact line names a product
    # version, so that equals the number of orders among lines.
    pairs = cooccurrence(order_labels, "order_id", "label")
    return pairs.select(
        "label_a", "label_b", F.col("orders").cast("bigint"), ratio(F.col("orders"), F.col("groups")).alias("support")
    )


def approx_heavy_sellers(lines: DataFrame, sellers: DataFrame, support: float = 0.02) -> DataFrame:
    from orderstar.operators.summaries import frequent_items

    s = with_seller(lines, sellers).select("seller_id")
    heavy = frequent_items(s, "seller_id", support)
    return heavy.select(
        F.col("item").alias("seller_id"), F.col("approx_count").cast("bigint").alias("approx_lines"),
        F.col("approx_share").cast("double"),
    )


# -- reference SQL -------------------------------------------------------------------------------
# Independent DuckDB statements over the export tables (registered as views under their
# names) that state what the report jobs return; the tests compare the jobs with them.
# Current dimension versions are taken directly from the last extract (products, sellers)
# or the customer export, and the latest order row by a window ranking, so the statements
# share no logic with the Spark jobs.
STAR_LINES_SQL = r"""
WITH cust AS (
  SELECT DISTINCT customer_id, customer_unique_id,
         upper(regexp_replace(customer_state, '^\p{Zs}+|\p{Zs}+$', '', 'g')) AS customer_state
  FROM raw_customers WHERE customer_id IS NOT NULL
), orders_clean AS (
  SELECT DISTINCT order_id, customer_id,
         lower(regexp_replace(order_status, '^\p{Zs}+|\p{Zs}+$', '', 'g')) AS order_status,
         order_purchase_timestamp, order_approved_at, order_delivered_carrier_date,
         order_delivered_customer_date, order_estimated_delivery_date
  FROM raw_orders
), ord AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY
      order_delivered_customer_date DESC NULLS LAST, order_delivered_carrier_date DESC NULLS LAST,
      order_approved_at DESC NULLS LAST, order_purchase_timestamp DESC NULLS LAST,
      order_estimated_delivery_date DESC NULLS LAST, order_status DESC NULLS LAST,
      customer_id DESC NULLS LAST) AS rn
    FROM orders_clean WHERE order_id IS NOT NULL) WHERE rn = 1
), products_now AS (
  SELECT DISTINCT product_id,
         regexp_replace(product_category_name, '^\p{Zs}+|\p{Zs}+$', '', 'g') AS product_category_name
  FROM product_extracts
  WHERE extracted_at = (SELECT max(extracted_at) FROM product_extracts) AND product_id IS NOT NULL
), sellers_now AS (
  SELECT DISTINCT seller_id, upper(regexp_replace(seller_state, '^\p{Zs}+|\p{Zs}+$', '', 'g')) AS seller_state
  FROM seller_extracts
  WHERE extracted_at = (SELECT max(extracted_at) FROM seller_extracts) AND seller_id IS NOT NULL
), names AS (
  SELECT product_category_name, min(product_category_name_english) AS english FROM (
    SELECT DISTINCT regexp_replace(product_category_name, '^\p{Zs}+|\p{Zs}+$', '', 'g') AS product_category_name,
           regexp_replace(product_category_name_english, '^\p{Zs}+|\p{Zs}+$', '', 'g') AS product_category_name_english
    FROM raw_category_translation) WHERE product_category_name IS NOT NULL GROUP BY 1
), items AS (
  SELECT DISTINCT order_id, order_item_id, product_id, seller_id, shipping_limit_date, price, freight_value
  FROM raw_order_items
), lines AS (
  SELECT i.order_id, i.order_item_id, i.price, i.freight_value,
         CAST(i.shipping_limit_date AS DATE) AS shipping_limit_date, o.order_status,
         CAST(o.order_purchase_timestamp AS DATE) AS order_purchase_date,
         CAST(o.order_delivered_carrier_date AS DATE) AS delivered_carrier_date,
         CAST(o.order_delivered_customer_date AS DATE) AS delivered_customer_date,
         CAST(o.order_estimated_delivery_date AS DATE) AS estimated_delivery_date,
         c.customer_id, c.customer_unique_id, c.customer_state, i.product_id, p.product_category_name,
         coalesce(n.english, p.product_category_name, 'unknown') AS label, i.seller_id, s.seller_state
  FROM items i JOIN ord o ON i.order_id = o.order_id
  JOIN cust c ON o.customer_id = c.customer_id
  JOIN products_now p ON i.product_id = p.product_id
  JOIN sellers_now s ON i.seller_id = s.seller_id
  LEFT JOIN names n ON p.product_category_name = n.product_category_name
  WHERE i.order_item_id IS NOT NULL
), order_rows AS (
  SELECT order_id, max(order_purchase_date) AS p, max(delivered_customer_date) AS d,
         max(estimated_delivery_date) AS e, max(customer_state) AS customer_state,
         max(customer_unique_id) AS person
  FROM lines GROUP BY order_id
), reviews_fact AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT r.*, row_number() OVER (PARTITION BY r.review_id ORDER BY r.review_answer_timestamp DESC NULLS LAST,
        r.order_id ASC NULLS FIRST, r.review_score DESC NULLS LAST, r.review_comment_title DESC NULLS LAST,
        r.review_comment_message DESC NULLS LAST, r.review_creation_date DESC NULLS LAST) AS rn
    FROM (SELECT DISTINCT review_id, order_id, review_score,
            regexp_replace(review_comment_title, '^\p{Zs}+|\p{Zs}+$', '', 'g') AS review_comment_title,
            regexp_replace(review_comment_message, '^\p{Zs}+|\p{Zs}+$', '', 'g') AS review_comment_message,
            review_creation_date, review_answer_timestamp FROM raw_order_reviews) r
    JOIN ord o ON r.order_id = o.order_id JOIN cust c ON o.customer_id = c.customer_id
    WHERE r.review_id IS NOT NULL) WHERE rn = 1
), payments_fact AS (
  SELECT p.order_id, p.payment_sequential, p.payment_type, p.payment_installments, p.payment_value,
         CAST(o.order_purchase_timestamp AS DATE) AS order_purchase_date
  FROM (SELECT DISTINCT order_id, payment_sequential,
          lower(regexp_replace(payment_type, '^\p{Zs}+|\p{Zs}+$', '', 'g')) AS payment_type,
          payment_installments, payment_value FROM raw_order_payments) p
  JOIN ord o ON p.order_id = o.order_id JOIN cust c ON o.customer_id = c.customer_id
  WHERE p.payment_sequential IS NOT NULL
)
"""

_MONEY = "CAST(sum(CAST(coalesce({0}, 0) AS DECIMAL(18,2))) AS DOUBLE)"

TOTAL_ORDERS_SQL = STAR_LINES_SQL + "SELECT CAST(count(DISTINCT order_id) AS BIGINT) AS total_orders FROM lines"

TOTAL_REVENUE_SQL = STAR_LINES_SQL + f"""
SELECT {_MONEY.format('price')} AS revenue,
       CAST(sum(CAST(coalesce(price, 0) AS DECIMAL(18,2)) + CAST(coalesce(freight_value, 0) AS DECIMAL(18,2)))
            AS DOUBLE) AS revenue_with_freight
FROM lines"""

AVERAGE_ORDER_VALUE_SQL = STAR_LINES_SQL + f"""
SELECT CAST(count(DISTINCT order_id) AS BIGINT) AS total_orders, {_MONEY.format('price')} AS revenue,
       {_MONEY.format('price')} / NULLIF(count(DISTINCT order_id), 0) AS average_order_value
FROM lines"""

ORDERS_PER_CUSTOMER_SQL = STAR_LINES_SQL + """
SELECT CAST(count(DISTINCT order_id) AS BIGINT) AS total_orders,
       CAST(count(DISTINCT customer_unique_id) AS BIGINT) AS buying_persons,
       CAST(count(DISTINCT customer_id) AS BIGINT) AS buying_accounts,
       CAST(count(*) AS BIGINT) AS total_lines,
       count(DISTINCT order_id) / NULLIF(count(DISTINCT customer_unique_id), 0) AS orders_per_person,
       count(DISTINCT order_id) / NULLIF(count(DISTINCT customer_id), 0) AS orders_per_account,
       count(*) / NULLIF(count(DISTINCT customer_unique_id), 0) AS lines_per_person
FROM lines"""

MONTHLY_DELIVERY_TIME_SQL = STAR_LINES_SQL + """
SELECT CAST(date_trunc('month', p) AS DATE) AS purchase_month, CAST(count(*) AS BIGINT) AS delivered_orders,
       avg(date_diff('day', p, d)) AS mean_delivery_days
FROM order_rows WHERE p IS NOT NULL AND d IS NOT NULL GROUP BY 1 ORDER BY 1"""

TOP_CATEGORIES_SQL = STAR_LINES_SQL + """
SELECT CAST(row_number() OVER (ORDER BY rev DESC, label) AS INTEGER) AS rank, label, CAST(rev AS DOUBLE) AS revenue
FROM (SELECT label, sum(CAST(coalesce(price, 0) AS DECIMAL(18,2))) AS rev FROM lines GROUP BY label)
ORDER BY rev DESC, label LIMIT 10"""

REVENUE_YTD_SQL = STAR_LINES_SQL + """
SELECT day, CAST(rev AS DOUBLE) AS daily_revenue,
       CAST(sum(rev) OVER (PARTITION BY year(day) ORDER BY day) AS DOUBLE) AS ytd_revenue
FROM (SELECT order_purchase_date AS day, sum(CAST(coalesce(price, 0) AS DECIMAL(18,2))) AS rev
      FROM lines WHERE order_purchase_date IS NOT NULL GROUP BY 1)"""

DISTINCT_COUNTS_SQL = STAR_LINES_SQL + """
SELECT CAST(date_trunc('month', order_purchase_date) AS DATE) AS purchase_month,
       CAST(count(DISTINCT order_id) AS BIGINT) AS orders,
       CAST(count(DISTINCT customer_unique_id) AS BIGINT) AS persons,
       CAST(count(DISTINCT product_id) AS BIGINT) AS products, CAST(count(DISTINCT seller_id) AS BIGINT) AS sellers
FROM lines GROUP BY 1"""

SLICE_REVENUE_BY_STATE_SQL = STAR_LINES_SQL + f"""
SELECT customer_state, CAST(year(order_purchase_date) AS INTEGER) AS purchase_year,
       CAST(count(DISTINCT order_id) AS BIGINT) AS orders,
       CAST(count(DISTINCT customer_unique_id) AS BIGINT) AS persons,
       {_MONEY.format('price')} AS revenue,
       {_MONEY.format('price')} / NULLIF(count(DISTINCT order_id), 0) AS average_order_value
FROM lines GROUP BY 1, 2"""

OVERVIEW_KPIS_SQL = STAR_LINES_SQL + f"""
SELECT (SELECT CAST(count(*) AS BIGINT) FROM order_rows) AS total_orders,
       (SELECT {_MONEY.format('price')} FROM lines) AS revenue,
       (SELECT {_MONEY.format('price')} FROM lines) / NULLIF((SELECT count(*) FROM order_rows), 0)
         AS average_order_value,
       (SELECT count(*) FROM order_rows) / NULLIF((SELECT count(DISTINCT person) FROM order_rows), 0)
         AS orders_per_person,
       (SELECT avg(date_diff('day', p, d)) FROM order_rows WHERE p IS NOT NULL AND d IS NOT NULL)
         AS mean_delivery_days,
       (SELECT count(*) FILTER (WHERE d > e) / NULLIF(count(*), 0) FROM order_rows
         WHERE p IS NOT NULL AND d IS NOT NULL AND e IS NOT NULL) AS late_share"""

DELIVERY_PERFORMANCE_BY_STATE_SQL = STAR_LINES_SQL + """
SELECT customer_state, CAST(count(*) AS BIGINT) AS delivered_orders,
       avg(date_diff('day', p, d)) AS mean_delivery_days,
       CAST(count(*) FILTER (WHERE e IS NOT NULL AND d > e) AS BIGINT) AS late_orders,
       count(*) FILTER (WHERE e IS NOT NULL AND d > e) / NULLIF(count(*) FILTER (WHERE e IS NOT NULL), 0)
         AS late_share
FROM order_rows WHERE p IS NOT NULL AND d IS NOT NULL GROUP BY 1"""

LATE_DELIVERY_RATE_SQL = STAR_LINES_SQL + """
SELECT CAST(date_trunc('month', p) AS DATE) AS purchase_month, CAST(count(*) AS BIGINT) AS orders_with_estimate,
       CAST(count(*) FILTER (WHERE d > e) AS BIGINT) AS late_orders,
       count(*) FILTER (WHERE d > e) / count(*) AS late_share,
       avg(date_diff('day', e, d)) FILTER (WHERE d > e) AS mean_days_late
FROM order_rows WHERE p IS NOT NULL AND d IS NOT NULL AND e IS NOT NULL GROUP BY 1"""

TOP_SELLERS_PER_STATE_SQL = STAR_LINES_SQL + """
SELECT seller_state, CAST(rank AS INTEGER) AS rank, seller_id, CAST(rev AS DOUBLE) AS revenue FROM (
  SELECT seller_state, seller_id, rev,
         row_number() OVER (PARTITION BY seller_state ORDER BY rev DESC, seller_id) AS rank
  FROM (SELECT seller_state, seller_id, sum(CAST(coalesce(price, 0) AS DECIMAL(18,2))) AS rev
        FROM lines GROUP BY 1, 2))
WHERE rank <= 5"""

SHIPPING_LIMIT_BREACHES_SQL = STAR_LINES_SQL + """
SELECT seller_id, CAST(count(*) AS BIGINT) AS checked_lines,
       CAST(count(*) FILTER (WHERE delivered_carrier_date > shipping_limit_date) AS BIGINT) AS breached_lines,
       count(*) FILTER (WHERE delivered_carrier_date > shipping_limit_date) / count(*) AS breach_share
FROM lines WHERE shipping_limit_date IS NOT NULL AND delivered_carrier_date IS NOT NULL GROUP BY 1"""

SELLER_DELIVERY_SLA_SQL = STAR_LINES_SQL + """
, so AS (
  SELECT seller_id, CAST(date_trunc('month', order_purchase_date) AS DATE) AS purchase_month, order_id,
         count(*) AS n,
         count(*) FILTER (WHERE shipping_limit_date IS NOT NULL AND delivered_carrier_date IS NOT NULL) AS c,
         count(*) FILTER (WHERE delivered_carrier_date > shipping_limit_date) AS b,
         bool_or(order_purchase_date IS NOT NULL AND delivered_customer_date IS NOT NULL
                 AND estimated_delivery_date IS NOT NULL) AS est,
         bool_or(order_purchase_date IS NOT NULL AND delivered_customer_date > estimated_delivery_date) AS late
  FROM lines GROUP BY 1, 2, 3)
SELECT seller_id, purchase_month, CAST(sum(n) AS BIGINT) AS lines, CAST(sum(c) AS BIGINT) AS checked_lines,
       CAST(sum(b) AS BIGINT) AS breached_lines, CASE WHEN sum(c) > 0 THEN sum(b) / sum(c) END AS breach_share,
       CAST(count(*) AS BIGINT) AS orders, CAST(count(*) FILTER (WHERE est) AS BIGINT) AS orders_with_estimate,
       CAST(count(*) FILTER (WHERE late) AS BIGINT) AS late_orders,
       CASE WHEN count(*) FILTER (WHERE est) > 0
            THEN count(*) FILTER (WHERE late) / count(*) FILTER (WHERE est) END AS late_share
FROM so GROUP BY 1, 2"""

FREIGHT_BY_ROUTE_SQL = STAR_LINES_SQL + f"""
SELECT seller_state, customer_state, CAST(count(*) AS BIGINT) AS lines, avg(freight_value) AS mean_freight,
       {_MONEY.format('freight_value')} / NULLIF({_MONEY.format('price')}, 0) AS freight_to_price
FROM lines GROUP BY 1, 2"""

SELLER_REVENUE_GROWTH_SQL = STAR_LINES_SQL + """
SELECT seller_id, purchase_month, CAST(rev AS DOUBLE) AS revenue,
       lag(purchase_month) OVER w AS previous_month, CAST(lag(rev) OVER w AS DOUBLE) AS previous_revenue,
       CAST(rev - lag(rev) OVER w AS DOUBLE) / CAST(NULLIF(lag(rev) OVER w, 0) AS DOUBLE) AS growth
FROM (SELECT seller_id, CAST(date_trunc('month', order_purchase_date) AS DATE) AS purchase_month,
             sum(CAST(coalesce(price, 0) AS DECIMAL(18,2))) AS rev
      FROM lines WHERE order_purchase_date IS NOT NULL GROUP BY 1, 2)
WINDOW w AS (PARTITION BY seller_id ORDER BY purchase_month)"""

NEW_VS_RETURNING_REVENUE_SQL = STAR_LINES_SQL + """
SELECT CAST(date_trunc('month', l.order_purchase_date) AS DATE) AS purchase_month,
       CAST(count(DISTINCT l.order_id) FILTER (WHERE l.order_purchase_date = f.first_day) AS BIGINT) AS new_orders,
       CAST(count(DISTINCT l.order_id) FILTER (WHERE l.order_purchase_date <> f.first_day) AS BIGINT)
         AS returning_orders,
       CAST(coalesce(sum(CAST(coalesce(price, 0) AS DECIMAL(18,2)))
            FILTER (WHERE l.order_purchase_date = f.first_day), 0) AS DOUBLE) AS new_revenue,
       CAST(coalesce(sum(CAST(coalesce(price, 0) AS DECIMAL(18,2)))
            FILTER (WHERE l.order_purchase_date <> f.first_day), 0) AS DOUBLE) AS returning_revenue
FROM lines l JOIN (SELECT customer_unique_id, min(order_purchase_date) AS first_day FROM lines
                   WHERE customer_unique_id IS NOT NULL AND order_purchase_date IS NOT NULL GROUP BY 1) f
  ON l.customer_unique_id = f.customer_unique_id
WHERE l.order_purchase_date IS NOT NULL GROUP BY 1"""

CUSTOMER_RFM_SQL = STAR_LINES_SQL + f"""
SELECT customer_unique_id, max(order_purchase_date) AS last_purchase_date,
       CAST(date_diff('day', max(order_purchase_date), DATE '2019-09-01') AS INTEGER) AS recency_days,
       CAST(count(DISTINCT order_id) AS BIGINT) AS frequency, {_MONEY.format('price')} AS monetary
FROM lines WHERE customer_unique_id IS NOT NULL GROUP BY 1"""

REPEAT_PURCHASE_COHORTS_SQL = STAR_LINES_SQL + """
, active AS (SELECT DISTINCT customer_unique_id, CAST(date_trunc('month', order_purchase_date) AS DATE) AS month
             FROM lines WHERE customer_unique_id IS NOT NULL AND order_purchase_date IS NOT NULL)
, cohort AS (SELECT customer_unique_id, min(month) AS cohort_month FROM active GROUP BY 1)
, sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM cohort GROUP BY 1)
SELECT c.cohort_month, CAST(date_diff('month', c.cohort_month, a.month) AS INTEGER) AS month_offset,
       CAST(count(*) AS BIGINT) AS active_persons, CAST(max(s.cohort_size) AS BIGINT) AS cohort_size
FROM active a JOIN cohort c USING (customer_unique_id) JOIN sizes s ON s.cohort_month = c.cohort_month
GROUP BY 1, 2"""

CUSTOMER_LIFETIME_VALUE_SQL = STAR_LINES_SQL + f"""
, pl AS (SELECT customer_unique_id, order_purchase_date AS day, order_id, price FROM lines
         WHERE customer_unique_id IS NOT NULL AND order_purchase_date IS NOT NULL)
, firsts AS (SELECT customer_unique_id, min(day) AS first_day FROM pl GROUP BY 1)
SELECT f.customer_unique_id, CAST(date_trunc('month', f.first_day) AS DATE) AS cohort_month,
       f.first_day AS first_purchase_date, CAST(count(DISTINCT pl.order_id) AS BIGINT) AS orders,
       {_MONEY.format("CASE WHEN date_diff('day', f.first_day, pl.day) < 90 THEN price END")} AS revenue_90d,
       {_MONEY.format("CASE WHEN date_diff('day', f.first_day, pl.day) < 365 THEN price END")} AS revenue_365d,
       {_MONEY.format('price')} AS revenue_total,
       f.first_day + INTERVAL 364 DAY <= (SELECT max(day) FROM pl) AS complete_365d
FROM pl JOIN firsts f USING (customer_unique_id) GROUP BY f.customer_unique_id, f.first_day"""

DELIVERY_PERCENTILES_SQL = STAR_LINES_SQL + """
, days AS (SELECT CAST(date_trunc('quarter', p) AS DATE) AS q, date_diff('day', p, d) AS x
           FROM order_rows WHERE p IS NOT NULL AND d IS NOT NULL)
, ranked AS (SELECT q, x, count(*) OVER (PARTITION BY q) AS n,
                    count(*) OVER (PARTITION BY q ORDER BY x RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS le
             FROM days)
SELECT q AS purchase_quarter, CAST(max(n) AS BIGINT) AS delivered_orders,
       CAST(min(x) FILTER (WHERE le * 2 >= n) AS INTEGER) AS median_days,
       CAST(min(x) FILTER (WHERE le * 10 >= n * 9) AS INTEGER) AS p90_days
FROM ranked GROUP BY q"""

CATEGORY_MONTHLY_RANK_SQL = STAR_LINES_SQL + """
SELECT purchase_month, CAST(rank AS INTEGER) AS rank, label, CAST(rev AS DOUBLE) AS revenue,
       CAST(rev AS DOUBLE) / NULLIF(CAST(total AS DOUBLE), 0) AS month_share
FROM (SELECT *, row_number() OVER (PARTITION BY purchase_month ORDER BY rev DESC, label) AS rank,
             sum(rev) OVER (PARTITION BY purchase_month) AS total
      FROM (SELECT CAST(date_trunc('month', order_purchase_date) AS DATE) AS purchase_month, label,
                   sum(CAST(coalesce(price, 0) AS DECIMAL(18,2))) AS rev
            FROM lines WHERE order_purchase_date IS NOT NULL GROUP BY 1, 2))
WHERE rank <= 3"""

REVENUE_MOVING_AVERAGE_SQL = STAR_LINES_SQL + """
, daily AS (SELECT order_purchase_date AS day, sum(CAST(coalesce(price, 0) AS DECIMAL(18,2))) AS rev
            FROM lines WHERE order_purchase_date IS NOT NULL GROUP BY 1)
, span AS (SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM daily)
SELECT s.day, CAST(coalesce(d.rev, 0) AS DOUBLE) AS daily_revenue,
       avg(CAST(coalesce(d.rev, 0) AS DOUBLE)) OVER (ORDER BY s.day ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
         AS trailing_7d_mean
FROM span s LEFT JOIN daily d ON s.day = d.day"""

CATEGORY_PAIRS_SQL = STAR_LINES_SQL + """
, ol AS (SELECT DISTINCT order_id, label FROM lines)
SELECT a.label AS label_a, b.label AS label_b, CAST(count(*) AS BIGINT) AS orders,
       count(*) / (SELECT count(DISTINCT order_id) FROM lines) AS support
FROM ol a JOIN ol b ON a.order_id = b.order_id AND a.label < b.label GROUP BY 1, 2"""

SELLER_SCORECARD_SQL = STAR_LINES_SQL + f"""
, so AS (SELECT DISTINCT seller_id, order_id FROM lines)
, scores AS (SELECT so.seller_id, avg(r.review_score) AS mean_review_score
             FROM so JOIN reviews_fact r ON so.order_id = r.order_id GROUP BY 1)
, late AS (SELECT so.seller_id, count(*) FILTER (WHERE o.d > o.e) / count(*) AS late_share
           FROM so JOIN order_rows o ON so.order_id = o.order_id
           WHERE o.p IS NOT NULL AND o.d IS NOT NULL AND o.e IS NOT NULL GROUP BY 1)
SELECT b.seller_id, b.orders, b.lines, b.revenue, b.freight, s.mean_review_score, l.late_share
FROM (SELECT seller_id, CAST(count(DISTINCT order_id) AS BIGINT) AS orders, CAST(count(*) AS BIGINT) AS lines,
             {_MONEY.format('price')} AS revenue, {_MONEY.format('freight_value')} AS freight
      FROM lines GROUP BY 1) b
LEFT JOIN scores s ON b.seller_id = s.seller_id LEFT JOIN late l ON b.seller_id = l.seller_id"""

REVIEW_SCORE_BY_CATEGORY_SQL = STAR_LINES_SQL + """
, ol AS (SELECT DISTINCT order_id, label FROM lines)
SELECT ol.label, CAST(count(*) AS BIGINT) AS reviews, avg(r.review_score) AS mean_score,
       count(*) FILTER (WHERE r.review_score <= 2) / count(*) AS low_share
FROM reviews_fact r JOIN ol ON r.order_id = ol.order_id WHERE r.review_score IS NOT NULL GROUP BY 1"""

PAYMENT_MIX_MONTHLY_SQL = STAR_LINES_SQL + """
SELECT purchase_month, payment_type, payments, CAST(v AS DOUBLE) AS total_value,
       CAST(v AS DOUBLE) / NULLIF(CAST(sum(v) OVER (PARTITION BY purchase_month) AS DOUBLE), 0) AS value_share
FROM (SELECT CAST(date_trunc('month', order_purchase_date) AS DATE) AS purchase_month, payment_type,
             CAST(count(*) AS BIGINT) AS payments, sum(CAST(coalesce(payment_value, 0) AS DECIMAL(18,2))) AS v
      FROM payments_fact GROUP BY 1, 2)"""

INSTALLMENT_PROFILE_SQL = STAR_LINES_SQL + f"""
SELECT payment_type, payment_installments, CAST(count(*) AS BIGINT) AS payments,
       {_MONEY.format('payment_value')} AS total_value, avg(payment_value) AS mean_value
FROM payments_fact GROUP BY 1, 2"""

# Reports over the processed (cleaned) layer.
CANCELLATION_RATE_SQL = STAR_LINES_SQL + """
SELECT CAST(date_trunc('month', order_purchase_timestamp) AS DATE) AS purchase_month,
       CAST(count(*) AS BIGINT) AS orders,
       CAST(count(*) FILTER (WHERE order_status IN ('canceled', 'unavailable')) AS BIGINT) AS canceled_orders,
       count(*) FILTER (WHERE order_status IN ('canceled', 'unavailable')) / count(*) AS cancel_share
FROM ord WHERE order_purchase_timestamp IS NOT NULL GROUP BY 1"""

ORDER_STATUS_FUNNEL_SQL = STAR_LINES_SQL + """
SELECT order_status, CAST(count(*) AS BIGINT) AS orders, count(*) / (SELECT count(*) FROM ord) AS share
FROM ord GROUP BY 1"""

PAYMENT_RECONCILIATION_SQL = r"""
WITH i AS (
  SELECT order_id, sum(CAST(coalesce(price, 0) AS DECIMAL(18,2)) + CAST(coalesce(freight_value, 0) AS DECIMAL(18,2))) AS t
  FROM (SELECT DISTINCT * FROM raw_order_items) WHERE order_id IS NOT NULL GROUP BY 1
), p AS (
  SELECT order_id, sum(CAST(coalesce(payment_value, 0) AS DECIMAL(18,2))) AS t
  FROM (SELECT DISTINCT order_id, payment_sequential,
          lower(regexp_replace(payment_type, '^\p{Zs}+|\p{Zs}+$', '', 'g')), payment_installments, payment_value
        FROM raw_order_payments) x
  WHERE order_id IS NOT NULL GROUP BY 1
)
SELECT coalesce(i.order_id, p.order_id) AS order_id, CAST(i.t AS DOUBLE) AS items_total,
       CAST(p.t AS DOUBLE) AS paid_total, CAST(p.t - i.t AS DOUBLE) AS difference
FROM i FULL OUTER JOIN p ON i.order_id = p.order_id
WHERE i.t IS NULL OR p.t IS NULL OR abs(p.t - i.t) > 0.01"""

REVIEW_RESPONSE_TIME_SQL = r"""
SELECT CAST(date_trunc('month', review_creation_date) AS DATE) AS creation_month,
       CAST(count(*) AS BIGINT) AS reviews, CAST(count(review_answer_timestamp) AS BIGINT) AS answered,
       avg(epoch_us(review_answer_timestamp) - epoch_us(review_creation_date)) / 3.6e9 AS mean_response_hours,
       max(epoch_us(review_answer_timestamp) - epoch_us(review_creation_date)) / 3.6e9 AS max_response_hours
FROM (SELECT DISTINCT review_id, order_id, review_score,
        regexp_replace(review_comment_title, '^\p{Zs}+|\p{Zs}+$', '', 'g'),
        regexp_replace(review_comment_message, '^\p{Zs}+|\p{Zs}+$', '', 'g'),
        review_creation_date, review_answer_timestamp FROM raw_order_reviews)
WHERE review_creation_date IS NOT NULL GROUP BY 1"""

# Cleaned orders with one status, here 'canceled'.

FILTER_ORDER_STATUS_SQL = "SELECT * FROM (" + _CLEAN_ORDERS_SQL + ") WHERE order_status = 'canceled'"
