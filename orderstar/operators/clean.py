"""Rule-driven cleaning of an export into its processed (typed, distinct) form.

One operator serves all eight entities: each column is bound by header name (accepting the
declared misspellings), converted by its rule, and the whole row set is made distinct.  Rows
that share a key but differ elsewhere all stay; only rows made identical by cleaning merge.
``distinct`` aggregates map-side first, so heavily repeated rows collapse before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderstar.entities import KEEP, LOWER, TRIM, UPPER, Entity
from orderstar.functions.casts import strict_cast
from orderstar.functions.text import lower_text, trim_spaces, upper_text

_TEXT_RULES = {KEEP: lambda c: c, TRIM: trim_spaces, LOWER: lower_text, UPPER: upper_text}


def resolve_column(df: DataFrame, name: str, aliases: tuple[str, ...] = ()) -> str:
    """The header of ``df`` that holds column ``name`` (exact, case-sensitive)."""
    present = df.columns
    for candidate in (name, *aliases):
        if candidate in present:
            return candidate
    raise ValueError(f"column {name} is missing; found {present}")


def typed_columns(df: DataFrame, entity: Entity) -> list:
    """Expressions that bind, convert and normalise every declared column of ``entity``."""
    fields = {f.name: f.dataType for f in df.schema.fields}
    exprs = []
    for col in entity.columns:
        src = resolve_column(df, col.name, col.aliases)
        value = strict_cast(F.col(f"`{src}`"), fields[src], col.spark_type, col.name)
        if col.rule in _TEXT_RULES:
            value = _TEXT_RULES[col.rule](value)
        exprs.append(value.alias(col.name))
    return exprs


def typed(df: DataFrame, entity: Entity) -> DataFrame:
    """Typed and normalised rows of an export, repeated ones included."""
    return df.select(*typed_columns(df, entity))


def clean(df: DataFrame, entity: Entity) -> DataFrame:
    """Processed form of an export: typed, normalised, distinct rows (NULL equals NULL)."""
    return typed(df, entity).distinct()


def clean_rows(df: DataFrame, entity: Entity) -> DataFrame:
    """Typed and normalised rows without removing repeats (for streams and row counts)."""
    return df.select(*typed_columns(df, entity))


# -- reference SQL -------------------------------------------------------------------------------
# DuckDB statements over the raw exports (registered as views under their names) that state
# what each processed table holds; the tests compare the cleaning jobs with them.
_T = r"regexp_replace({0}, '^\p{{Zs}}+|\p{{Zs}}+$', '', 'g')"

CLEAN_CUSTOMERS_SQL = (
    "SELECT DISTINCT customer_id, customer_unique_id, customer_zip_code_prefix, "
    f"lower({_T.format('customer_city')}) AS customer_city, upper({_T.format('customer_state')}) AS customer_state "
    "FROM raw_customers"
)

CLEAN_ORDERS_SQL = (
    "SELECT DISTINCT order_id, customer_id, "
    f"lower({_T.format('order_status')}) AS order_status, order_purchase_timestamp, order_approved_at, "
    "order_delivered_carrier_date, order_delivered_customer_date, order_estimated_delivery_date FROM raw_orders"
)

CLEAN_ORDER_ITEMS_SQL = (
    "SELECT DISTINCT order_id, order_item_id, product_id, seller_id, shipping_limit_date, price, freight_value "
    "FROM raw_order_items"
)

CLEAN_ORDER_PAYMENTS_SQL = (
    f"SELECT DISTINCT order_id, payment_sequential, lower({_T.format('payment_type')}) AS payment_type, "
    "payment_installments, payment_value FROM raw_order_payments"
)

CLEAN_ORDER_REVIEWS_SQL = (
    "SELECT DISTINCT review_id, order_id, review_score, "
    f"{_T.format('review_comment_title')} AS review_comment_title, "
    f"{_T.format('review_comment_message')} AS review_comment_message, "
    "review_creation_date, review_answer_timestamp FROM raw_order_reviews"
)

CLEAN_PRODUCTS_SQL = (
    f"SELECT DISTINCT product_id, {_T.format('product_category_name')} AS product_category_name, "
    "product_name_lenght AS product_name_length, product_description_lenght AS product_description_length, "
    "product_photos_qty, product_weight_g, product_length_cm, product_height_cm, product_width_cm FROM raw_products"
)

CLEAN_SELLERS_SQL = (
    "SELECT DISTINCT seller_id, seller_zip_code_prefix, "
    f"lower({_T.format('seller_city')}) AS seller_city, upper({_T.format('seller_state')}) AS seller_state "
    "FROM raw_sellers"
)

CLEAN_CATEGORY_TRANSLATION_SQL = (
    f"SELECT DISTINCT {_T.format('product_category_name')} AS product_category_name, "
    f"{_T.format('product_category_name_english')} AS product_category_name_english FROM raw_category_translation"
)
