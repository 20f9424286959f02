"""Slices of the sales figures, and audits of the warehouse's histories, facts and deliveries."""

from __future__ import annotations

import datetime as dt
from collections.abc import Collection, Mapping, Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderstar.functions.keys import pack_ids, unpack_ids
from orderstar.functions.money import money_sum, ratio
from orderstar.operators.history import VALID_FROM, VALID_TO
from orderstar.plans.dimensions import category_labels, label_column
from orderstar.plans.measures import order_outcomes, with_product, with_seller
from orderstar.sources.store import TableStore

SPIKE_WEEKS = 8
SPIKE_PERCENT = 125


def sales_attributes(lines: DataFrame, customers: DataFrame, products: DataFrame, sellers: DataFrame, translation: DataFrame) -> DataFrame:
    """Fact lines with every column of the dimension versions they name, and the label."""
    out = lines
    named = products.join(category_labels(translation), "product_category_name", "left").withColumn("label", label_column())
    for dimension, pk, fk in ((customers, "customer_pk", "customer_fk"), (named, "product_pk", "product_fk"), (sellers, "seller_pk", "seller_fk")):
        out = out.join(dimension.drop(VALID_FROM, VALID_TO).withColumnRenamed(pk, fk), fk, "left")
    return out


def slice_and_dice(attributes: DataFrame, by: Mapping[str, str], where: Column | None = None, store: TableStore | None = None) -> DataFrame:
    """Sales measures for every subset of the attributes in ``by``, the grand total included.

    ``by`` maps each attribute to the name of its flag, true where the attribute is summed
    over; a missing value is a group of its own.  Distinct counts are taken anew per group.

    No row is copied per subset.  Orders (and persons) that sell under the same set of attribute
    values count alike in every subset, so these sets are counted first, and only they are spread
    over the subsets.  With a ``store``, the summed-up lines are kept there and read three times;
    otherwise they are computed three times."""
    chosen = attributes if where is None else attributes.where(where)
    cells = chosen.groupBy(*by, "order_id", "customer_unique_id").agg(F.count(F.lit(1)).alias("lines"), money_sum(F.col("price")).alias("amount"))
    if store is not None:
        cells = store.write("sales_cells", cells)
    cell = F.struct(*by)

    def distinct(key: str, name: str) -> DataFrame:
        sets = cells.where(F.col(key).isNotNull()).groupBy(key).agg(F.sort_array(F.collect_set(cell)).alias("cells"))
        return sets.groupBy("cells").agg(F.count(F.lit(1)).alias(name))

    sums = cells.groupBy(*by).agg(F.sum("lines").alias("lines"), F.sum("amount").alias("amount")).select(F.array(cell).alias("cells"), "lines", "amount")
    parts = sums.unionByName(distinct("order_id", "orders"), allowMissingColumns=True).unionByName(distinct("customer_unique_id", "persons"), allowMissingColumns=True)

    def summed_over(dropped: Collection[str]) -> Column:
        def group(c: Column) -> Column:
            values = [F.when(F.lit(a not in dropped), c[a]).alias(a) for a in by]
            return F.struct(*values, *[F.lit(a in dropped).alias(flag) for a, flag in by.items()])

        return F.array_distinct(F.transform("cells", group))

    subsets = [summed_over(dropped) for n in range(len(by) + 1) for dropped in combinations(by, n)]
    spread = parts.select("orders", "persons", "lines", "amount", F.inline(F.flatten(F.array(*subsets))))
    groups = spread.groupBy(*by, *by.values()).agg(*[F.coalesce(F.sum(m), F.lit(0)).alias(m) for m in ("orders", "persons", "lines", "amount")])
    return groups.select(
        *by, *by.values(), "orders", "persons", "lines", F.col("amount").cast("double").alias("revenue"),
        ratio(F.col("amount"), F.col("orders")).alias("average_order_value"),
        ratio(F.col("orders"), F.col("persons")).alias("orders_per_person"),
    )


def change_log(history: DataFrame, entity: str, key: str, columns: Sequence[str]) -> DataFrame:
    """What happened to each record of a type-2 history, and when.

    Rows say added, removed, restored, or changed with the column and both values as text."""
    versions = Window.partitionBy(key).orderBy(VALID_FROM)
    values = F.struct(*[F.col(c).cast("string").alias(c) for c in columns])
    v = history.select(F.col(key).alias("natural_key"), key, VALID_FROM, VALID_TO, values.alias("now"))
    v = v.select(
        "natural_key", VALID_FROM, VALID_TO, "now",
        F.lag("now").over(versions).alias("before"),
        F.lag(VALID_TO).over(versions).alias("ended"),
        F.row_number().over(versions).alias("number"),
        F.lead(VALID_FROM).over(versions).alias("next_from"),
    )
    no_text = F.lit(None).cast("string")

    def event(change: str, at: str, column: Column = no_text, old: Column = no_text, new: Column = no_text) -> Column:
        return F.struct(F.col(at).alias("changed_at"), F.lit(change).alias("change"), column.alias("column_name"), old.alias("old_value"), new.alias("new_value"))

    follows = F.col("ended").eqNullSafe(F.col(VALID_FROM))
    events = [
        F.when(F.col("number") == 1, event("added", VALID_FROM)),
        F.when((F.col("number") > 1) & ~follows, event("restored", VALID_FROM)),
        F.when(F.col(VALID_TO).isNotNull() & ~F.col(VALID_TO).eqNullSafe(F.col("next_from")), event("removed", VALID_TO)),
    ]
    for c in columns:
        old, new = F.col("before").getField(c), F.col("now").getField(c)
        events.append(F.when((F.col("number") > 1) & follows & ~old.eqNullSafe(new), event("changed", VALID_FROM, F.lit(c), old, new)))
    return v.select(F.lit(entity).alias("entity"), "natural_key", F.inline(F.array_compact(F.array(*events))))


def restated_revenue(lines: DataFrame, products: DataFrame, history: DataFrame, translation: DataFrame, times: Sequence[dt.datetime]) -> DataFrame:
    """What revenue moves from which category label to which between successive extract ``times``.

    Each time but the first has one row per pair of labels: ``old_label`` at the time before and
    ``new_label`` at this one, NULL where the product was not listed then.  Sales are first summed
    per product, so frequent products cost no more than others."""
    if len(times) < 2:
        times = []
    sold = with_product(lines, products).groupBy("product_id").agg(F.count(F.lit(1)).alias("lines"), money_sum(F.col("price")).alias("amount"))
    named = history.join(category_labels(translation), "product_category_name", "left")
    listed = named.groupBy("product_id").agg(F.collect_list(F.struct(VALID_FROM, VALID_TO, label_column().alias("label"))).alias("versions"))

    def label_at(time: dt.datetime) -> Column:
        t = F.lit(time).cast("timestamp_ntz")
        valid = F.filter("versions", lambda v: (v[VALID_FROM] <= t) & (v[VALID_TO].isNull() | (v[VALID_TO] > t)))
        return F.get(valid, F.lit(0))["label"]

    moves = [
        F.struct(F.lit(now).cast("timestamp_ntz").alias("restated_at"), label_at(before).alias("old_label"), label_at(now).alias("new_label"))
        for before, now in zip(times, times[1:])
    ]
    none = F.array().cast("array<struct<restated_at:timestamp_ntz,old_label:string,new_label:string>>")
    each = sold.join(listed, "product_id", "left").select("lines", "amount", F.inline(F.array(*moves) if moves else none))
    sums = each.groupBy("restated_at", "old_label", "new_label").agg(F.sum("lines").alias("lines"), F.sum("amount").alias("exact"))
    return sums.select("restated_at", "old_label", "new_label", "lines", F.col("exact").cast("double").alias("revenue"))


def fact_amounts(items: DataFrame, payments: DataFrame, customers: DataFrame, products: DataFrame, sellers: DataFrame) -> DataFrame:
    """The money of every line and payment, with the person, places and category it is booked on."""
    items, payments, customers, products, sellers = map(pack_ids, (items, payments, customers, products, sellers))
    buyer = customers.select(F.col("customer_pk").alias("customer_fk"), "customer_unique_id", "customer_city")
    product = products.select(F.col("product_pk").alias("product_fk"), "product_category_name")
    seller = sellers.select(F.col("seller_pk").alias("seller_fk"), "seller_city")
    sold = items.join(product, "product_fk", "left").join(seller, "seller_fk", "left").select(
        F.lit("order_items").alias("fact"), F.col("order_item_pk").alias("fact_pk"), F.col("price").alias("amount"), "customer_fk", "product_category_name", "seller_city"
    )
    paid = payments.select(F.lit("order_payments").alias("fact"), F.col("payment_pk").alias("fact_pk"), F.col("payment_value").alias("amount"), "customer_fk")
    every = sold.unionByName(paid, allowMissingColumns=True).join(buyer, "customer_fk", "left")
    return unpack_ids(every).select("fact", "fact_pk", "amount", "customer_unique_id", "customer_city", "product_category_name", "seller_city")


def reconcile(candidates: Mapping[str, tuple[DataFrame, str]]) -> DataFrame:
    """Rows and money of the cleaned sources by fact, purchase month and outcome.

    ``candidates`` maps a fact to its candidate rows (every cleaned source row with its
    reject reason, null when loaded) and the column with the amount."""
    parts = [
        rows.select(
            F.lit(fact).alias("fact"), F.trunc("order_purchase_date", "month").alias("purchase_month"),
            F.coalesce("reason", F.lit("loaded")).alias("outcome"), F.col(amount).alias("value"),
        )
        for fact, (rows, amount) in candidates.items()
    ]
    every = parts[0]
    for p in parts[1:]:
        every = every.unionByName(p)
    sums = every.groupBy("fact", "purchase_month", "outcome").agg(F.count(F.lit(1)).alias("source_rows"), money_sum(F.col("value")).alias("exact"))
    month = F.sum("exact").over(Window.partitionBy("fact", "purchase_month"))
    return sums.select("fact", "purchase_month", "outcome", "source_rows", F.col("exact").cast("double").alias("amount"), ratio(F.col("exact"), month).alias("share"))


def delivery_time_spikes(lines: DataFrame, sellers: DataFrame, weeks: int = SPIKE_WEEKS, percent: int = SPIKE_PERCENT) -> DataFrame:
    """Mean delivery days per seller state and week, and whether they jump above the mean of
    the ``weeks`` calendar weeks before.  An order counts once in each state it was sold from."""
    states = with_seller(lines, sellers).select("order_id", "seller_state").distinct()
    delivered = order_outcomes(lines).where("delivered").select("order_id", "delivery_days", F.date_trunc("week", "delivered_customer_date").cast("date").alias("delivery_week"))
    weekly = states.join(delivered, "order_id").groupBy("seller_state", "delivery_week").agg(
        F.count(F.lit(1)).alias("delivered_orders"), F.sum("delivery_days").alias("days")
    )
    number = F.expr("unix_date(delivery_week) div 7")
    recent = Window.partitionBy("seller_state").orderBy(number).rangeBetween(-weeks, -1)
    weekly = weekly.select("*", F.sum("days").over(recent).alias("past_days"), F.sum("delivered_orders").over(recent).alias("past_orders"))
    above = 100 * F.col("days") * F.col("past_orders") > percent * F.col("past_days") * F.col("delivered_orders")
    return weekly.select(
        "seller_state", "delivery_week", "delivered_orders",
        ratio(F.col("days"), F.col("delivered_orders")).alias("mean_delivery_days"),
        ratio(F.col("past_days"), F.col("past_orders")).alias("baseline_days"), above.alias("spike"),
    )
