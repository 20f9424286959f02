"""Keep one row per key by a ranking, as a single partial aggregation.

``max(struct(rank fields..., payload...))`` picks the first-ranked row per key: structs
compare field by field and NULL sorts lowest, which is exactly "latest, NULL lowest".  Being
an aggregate, it combines map-side before the shuffle, so a key holding a large share of
the rows costs one small buffer per task instead of a sort of all its rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderstar.functions.keys import descending_text

# Order rows of one order_id (an older export may repeat an order with other values):
# latest delivery, carrier, approval, purchase and estimate times, then greatest status and
# customer id.
ORDER_RANKING = (
    "order_delivered_customer_date",
    "order_delivered_carrier_date",
    "order_approved_at",
    "order_purchase_timestamp",
    "order_estimated_delivery_date",
    "order_status",
    "customer_id",
)


def first_per_key(
    df: DataFrame, key: str | Sequence[str], ranking: Sequence[Column | str], repeated_only: bool = False
) -> DataFrame:
    """One row per non-NULL key: the row with the greatest ``ranking`` tuple, ties broken by
    the greatest remaining columns in column order.  Output keeps ``df``'s columns.  With
    ``repeated_only`` keys that only one row holds are left out."""
    keys = [key] if isinstance(key, str) else list(key)
    rank_cols = [F.col(r) if isinstance(r, str) else r for r in ranking]
    rank_fields = [c.alias(f"_r{i}") for i, c in enumerate(rank_cols)]
    payload = [c for c in df.columns if c not in keys]
    best = F.max(F.struct(*rank_fields, *[F.col(f"`{c}`") for c in payload])).alias("_best")
    not_null = None
    for k in keys:
        cond = F.col(k).isNotNull()
        not_null = cond if not_null is None else not_null & cond
    if repeated_only:
        out = df.where(not_null).groupBy(*keys).agg(best, F.count(F.lit(1)).alias("_rows")).where(F.col("_rows") > 1)
    else:
        out = df.where(not_null).groupBy(*keys).agg(best)
    return out.select(*keys, *[F.col(f"_best.`{c}`").alias(c) for c in payload]).select(*df.columns)


def latest_orders(orders: DataFrame) -> DataFrame:
    """One cleaned order row per order_id by the order ranking."""
    return first_per_key(orders, "order_id", ORDER_RANKING)


def review_ranking() -> list[Column]:
    """Review rows of one review_id: latest answer (NULL lowest), then lowest order_id."""
    return [F.col("review_answer_timestamp"), descending_text(F.col("order_id"))]


def without_conflicts(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Distinct rows with one row per key: of rows that share a key but differ, the greatest one,
    compared column by column.  Rows with a NULL in the key all stay."""
    no_key = F.lit(False)
    for k in key:
        no_key = no_key | F.col(k).isNull()
    return first_per_key(df, key, []).unionByName(df.where(no_key))


def conflicting_rows(df: DataFrame, kept: DataFrame, key: Sequence[str]) -> DataFrame:
    """The rows of ``df`` that ``without_conflicts`` left out of ``kept``.  Give stored tables, so
    that adaptive execution can split frequent keys."""
    values = [c for c in df.columns if c not in key]
    winners = kept.select(*key, F.struct(*values).alias("kept_values"))
    return df.join(winners, list(key)).where(~F.struct(*values).eqNullSafe(F.col("kept_values"))).select(*df.columns)
