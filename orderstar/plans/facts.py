"""The three facts (order lines, payments, reviews) and the rows kept out of them.

Each fact is computed once as a *candidate* table: every cleaned source row with its
order, current dimension keys, calendar columns and, for rows that cannot enter the fact,
the first reason that applies.  Kept rows (reason NULL) are merged into the stored fact by
key; the others form the rejects table.  Kept plus rejected rows equal the cleaned source.

Joins: the stored order header is about as large as the facts and is shuffled on its key.  It
already holds each order's current customer key, so that the facts don't repeat that join.  Up to a
million sellers are sent to every executor, so that lines aren't shuffled to meet them.  Otherwise sellers,
products and the calendar are left to adaptive execution, which broadcasts them when their measured
size is small and splits skewed partitions otherwise.  Lines meet
them before the order, while their rows are still narrow.  Ids are packed while rows are joined.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderstar.functions.keys import composite_key, pack_ids, unpack_ids
from orderstar.functions.text import lower_text
from orderstar.operators.ranking import first_per_key, latest_orders, review_ranking
from orderstar.operators.repeats import split_by_hashes, split_repeated
from orderstar.plans.calendar import CALENDAR_COLUMNS, attach_calendar
from orderstar.plans.dimensions import current_versions
from orderstar.sources.store import TableStore

ITEM_FACT_COLUMNS = [
    "order_item_pk", "customer_fk", "product_fk", "seller_fk", "order_id", "order_item_id",
    "price", "freight_value", "shipping_limit_date", "order_status", "order_purchase_date",
    "order_approved_date", "delivered_carrier_date", "delivered_customer_date",
    "estimated_delivery_date", *CALENDAR_COLUMNS,
]
PAYMENT_FACT_COLUMNS = [
    "payment_pk", "customer_fk", "payment_sequential", "payment_type", "payment_installments",
    "payment_value", "order_status", "order_purchase_date", *CALENDAR_COLUMNS,
]
REVIEW_FACT_COLUMNS = [
    "review_pk", "customer_fk", "review_score", "review_comment_title", "review_comment_message",
    "review_creation_date", "review_answer_date", "order_id", "order_status",
    "order_purchase_date", *CALENDAR_COLUMNS,
]
FACT_KEYS = {"order_items": "order_item_pk", "order_payments": "payment_pk", "order_reviews": "review_pk"}
FACT_COLUMNS = {"order_items": ITEM_FACT_COLUMNS, "order_payments": PAYMENT_FACT_COLUMNS, "order_reviews": REVIEW_FACT_COLUMNS}
PURCHASE_DATE = "order_purchase_date"  # facts are stored by the month of this column
MOST_SELLERS = 1_000_000  # sent to every executor (some 100 MB)
REJECT_COLUMNS = ["fact", "source_key", "reason"]


def order_header(orders: DataFrame) -> DataFrame:
    """One row per order id with a presence marker for the reject reasons.

    Store it before joining: adaptive execution splits frequent keys of a stored table, but
    not those of an aggregate."""
    return header_columns(latest_orders(orders))


def stored_header(store: TableStore, orders: DataFrame, customers: DataFrame, repeated: DataFrame | None = None) -> DataFrame:
    """The order header with customer keys, stored as ``order_header``.  Only orders that may have several
    rows are shuffled to find the latest one, so give a stored table, and the ``repeated`` hashes of its ids if they were counted before."""
    known = orders.where(F.col("order_id").isNotNull())
    alone, others = split_repeated(store, "orders", known, ["order_id"]) if repeated is None else split_by_hashes(repeated, known, ["order_id"])
    header = header_columns(alone.unionByName(latest_orders(others)))
    return store.write("order_header", with_customer(header, customers))


def header_columns(latest: DataFrame) -> DataFrame:
    """The order header from one row per order id."""
    return latest.select(
        "order_id",
        F.lit(True).alias("_has_order"),
        F.col("customer_id").alias("_order_customer_id"),
        "order_status",
        F.to_date("order_purchase_timestamp").alias("order_purchase_date"),
        F.to_date("order_approved_at").alias("order_approved_date"),
        F.to_date("order_delivered_carrier_date").alias("delivered_carrier_date"),
        F.to_date("order_delivered_customer_date").alias("delivered_customer_date"),
        F.to_date("order_estimated_delivery_date").alias("estimated_delivery_date"),
    )


def _current_keys(dimension: DataFrame, key: str, pk: str, alias: str) -> DataFrame:
    return pack_ids(current_versions(dimension).select(F.col(key).alias(f"_{alias}_key"), F.col(pk).alias(f"_{alias}_pk")))


def _reason(*checks: tuple[Column, str]) -> Column:
    out = None
    for cond, name in checks:
        out = F.when(cond, F.lit(name)) if out is None else out.when(cond, F.lit(name))
    return out


def with_customer(header: DataFrame, customers: DataFrame) -> DataFrame:
    """The order header with the current key of each order's customer; one that has it stays as it is."""
    if "_cust_pk" in header.columns:
        return header
    cust = _current_keys(customers, "customer_id", "customer_pk", "cust")
    found = pack_ids(header).join(cust, F.col("_order_customer_id") == F.col("_cust_key"), "left")
    return unpack_ids(found.drop("_order_customer_id", "_cust_key"))


def _with_order(packed: DataFrame, header: DataFrame, customers: DataFrame) -> DataFrame:
    """Rows with packed ids and the columns of their order, all ids unpacked."""
    return unpack_ids(packed.join(pack_ids(with_customer(header, customers)), "order_id", "left"))


def order_item_candidates(
    items: DataFrame,
    header: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    sellers: DataFrame,
    dates: DataFrame,
) -> DataFrame:
    """Every cleaned line with its fact columns, a reject reason (NULL when kept) and the
    composite key text."""
    j = pack_ids(items).join(_current_keys(products, "product_id", "product_pk", "prod"), F.col("product_id") == F.col("_prod_key"), "left")
    sell = _current_keys(sellers, "seller_id", "seller_pk", "sell")
    if sell.count() <= MOST_SELLERS:
        sell = F.broadcast(sell)
    j = j.join(sell, F.col("seller_id") == F.col("_sell_key"), "left")
    j = _with_order(j.drop("product_id", "_prod_key", "seller_id", "_sell_key"), header, customers)
    j = attach_calendar(j, dates, "order_purchase_date")
    reason = _reason(
        (F.col("order_id").isNull() | F.col("order_item_id").isNull(), "null_key"),
        (F.col("_has_order").isNull(), "no_order"),
        (F.col("_cust_pk").isNull(), "no_customer"),
        (F.col("_prod_pk").isNull(), "no_product"),
        (F.col("_sell_pk").isNull(), "no_seller"),
    )
    return j.select(
        composite_key(F.col("order_id"), F.col("order_item_id")).alias("order_item_pk"),
        F.col("_cust_pk").alias("customer_fk"),
        F.col("_prod_pk").alias("product_fk"),
        F.col("_sell_pk").alias("seller_fk"),
        "order_id",
        "order_item_id",
        "price",
        "freight_value",
        F.to_date("shipping_limit_date").alias("shipping_limit_date"),
        "order_status",
        "order_purchase_date",
        "order_approved_date",
        "delivered_carrier_date",
        "delivered_customer_date",
        "estimated_delivery_date",
        *CALENDAR_COLUMNS,
        F.lit("order_items").alias("fact"),
        composite_key(F.col("order_id"), F.col("order_item_id")).alias("source_key"),
        reason.alias("reason"),
    )


def order_payment_candidates(
    payments: DataFrame,
    header: DataFrame,
    customers: DataFrame,
    dates: DataFrame,
) -> DataFrame:
    j = _with_order(pack_ids(payments), header, customers)
    j = attach_calendar(j, dates, "order_purchase_date")
    reason = _reason(
        (F.col("order_id").isNull() | F.col("payment_sequential").isNull(), "null_key"),
        (F.col("_has_order").isNull(), "no_order"),
        (F.col("_cust_pk").isNull(), "no_customer"),
    )
    key = composite_key(F.col("order_id"), F.col("payment_sequential"))
    return j.select(
        key.alias("payment_pk"),
        F.col("_cust_pk").alias("customer_fk"),
        "payment_sequential",
        lower_text(F.col("payment_type")).alias("payment_type"),
        "payment_installments",
        "payment_value",
        "order_status",
        "order_purchase_date",
        *CALENDAR_COLUMNS,
        F.lit("order_payments").alias("fact"),
        key.alias("source_key"),
        reason.alias("reason"),
    )


def reviews_with_orders(reviews: DataFrame, header: DataFrame, customers: DataFrame) -> DataFrame:
    """Cleaned reviews with their order, their current customer and the reason that already keeps
    them out.  Store it: the winning rows are chosen from it and joined with it."""
    j = _with_order(pack_ids(reviews), header, customers)
    reason = _reason(
        (F.col("review_id").isNull(), "null_key"),
        (F.col("_has_order").isNull(), "no_order"),
        (F.col("_cust_pk").isNull(), "no_customer"),
    )
    return j.select(*reviews.columns, "_cust_pk", "order_status", "order_purchase_date", reason.alias("_pre"))


def winning_reviews(joined: DataFrame, columns: Sequence[str]) -> DataFrame:
    """The row that enters the fact for each review id that several rows hold: the latest answer
    wins, then the lowest order id, then the greatest remaining columns."""
    eligible = joined.where(F.col("_pre").isNull()).select(*columns)
    best = first_per_key(eligible, "review_id", review_ranking(), repeated_only=True)
    return best.select(F.col("review_id").alias("_w_id"), F.struct(*columns).alias("_w_row"))


def order_review_candidates(joined: DataFrame, winners: DataFrame, dates: DataFrame) -> DataFrame:
    """Reviews: one fact row per review id among rows with an order and a customer, the others are
    'duplicate_key' rejects.

    An id without a winner has one row only, which is kept.  Only rows that could enter the fact meet
    the winners, so reviews without an id don't gather in one task, and a frequent id can be split
    when both inputs are stored tables."""
    eligible = joined.where(F.col("_pre").isNull()).join(winners, F.col("review_id") == F.col("_w_id"), "left")
    is_winner = F.struct(*winners.schema["_w_row"].dataType.names).eqNullSafe(F.col("_w_row"))
    judged = eligible.withColumn("reason", F.when(F.col("_w_id").isNotNull() & ~is_winner, F.lit("duplicate_key"))).drop("_w_id", "_w_row")
    j = judged.unionByName(joined.where(F.col("_pre").isNotNull()).withColumn("reason", F.col("_pre")))
    j = attach_calendar(j.withColumn("review_creation_day", F.to_date("review_creation_date")), dates, "review_creation_day")
    return j.select(
        F.col("review_id").alias("review_pk"),
        F.col("_cust_pk").alias("customer_fk"),
        "review_score",
        "review_comment_title",
        "review_comment_message",
        F.col("review_creation_day").alias("review_creation_date"),
        F.to_date("review_answer_timestamp").alias("review_answer_date"),
        "order_id",
        "order_status",
        "order_purchase_date",
        *CALENDAR_COLUMNS,
        F.lit("order_reviews").alias("fact"),
        F.col("review_id").alias("source_key"),
        "reason",
    )


def kept(candidates: DataFrame, fact: str) -> DataFrame:
    return candidates.where(F.col("reason").isNull()).select(*FACT_COLUMNS[fact])


def rejected(candidates: DataFrame) -> DataFrame:
    return candidates.where(F.col("reason").isNotNull()).select(*REJECT_COLUMNS)
