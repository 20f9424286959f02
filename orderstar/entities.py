"""Declarations of the eight export entities.

Each entity lists its output columns in order, with the Spark type and the cleaning rule of
each column, its natural key, and raw header spellings accepted on input.  The cleaning
operator, the router and the quality checks are all driven by these declarations.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# Cleaning rules: "keep" leaves text as is, "trim" strips Unicode space separators at both
# ends, "lower"/"upper" trim and then change case; typed rules cast strictly.
KEEP, TRIM, LOWER, UPPER = "keep", "trim", "lower", "upper"
INT, DOUBLE, TIMESTAMP = "int", "double", "timestamp"

SPARK_TYPES = {
    KEEP: "string",
    TRIM: "string",
    LOWER: "string",
    UPPER: "string",
    INT: "int",
    DOUBLE: "double",
    TIMESTAMP: "timestamp_ntz",
}


@dataclass(frozen=True)
class Column:
    name: str
    rule: str
    aliases: tuple[str, ...] = ()

    @property
    def spark_type(self) -> str:
        return SPARK_TYPES[self.rule]


@dataclass(frozen=True)
class Entity:
    name: str
    columns: tuple[Column, ...]
    key: tuple[str, ...]
    ranking: tuple[str, ...] = field(default=())

    @property
    def column_names(self) -> list[str]:
        return [c.name for c in self.columns]

    @property
    def ddl(self) -> str:
        return ", ".join(f"{c.name} {c.spark_type}" for c in self.columns)

    def column(self, name: str) -> Column:
        for c in self.columns:
            if c.name == name:
                return c
        raise KeyError(name)


def _cols(*specs) -> tuple[Column, ...]:
    return tuple(Column(*s) if isinstance(s, tuple) else s for s in specs)


CUSTOMERS = Entity(
    "customers",
    _cols(
        ("customer_id", KEEP),
        ("customer_unique_id", KEEP),
        ("customer_zip_code_prefix", KEEP),
        ("customer_city", LOWER),
        ("customer_state", UPPER),
    ),
    key=("customer_id",),
)

ORDERS = Entity(
    "orders",
    _cols(
        ("order_id", KEEP),
        ("customer_id", KEEP),
        ("order_status", LOWER),
        ("order_purchase_timestamp", TIMESTAMP),
        ("order_approved_at", TIMESTAMP),
        ("order_delivered_carrier_date", TIMESTAMP),
        ("order_delivered_customer_date", TIMESTAMP),
        ("order_estimated_delivery_date", TIMESTAMP),
    ),
    key=("order_id",),
)

ORDER_ITEMS = Entity(
    "order_items",
    _cols(
        ("order_id", KEEP),
        ("order_item_id", INT),
        ("product_id", KEEP),
        ("seller_id", KEEP),
        ("shipping_limit_date", TIMESTAMP),
        ("price", DOUBLE),
        ("freight_value", DOUBLE),
    ),
    key=("order_id", "order_item_id"),
)

ORDER_PAYMENTS = Entity(
    "order_payments",
    _cols(
        ("order_id", KEEP),
        ("payment_sequential", INT),
        ("payment_type", LOWER),
        ("payment_installments", INT),
        ("payment_value", DOUBLE),
    ),
    key=("order_id", "payment_sequential"),
)

ORDER_REVIEWS = Entity(
    "order_reviews",
    _cols(
        ("review_id", KEEP),
        ("order_id", KEEP),
        ("review_score", INT),
        ("review_comment_title", TRIM),
        ("review_comment_message", TRIM),
        ("review_creation_date", TIMESTAMP),
        ("review_answer_timestamp", TIMESTAMP),
    ),
    key=("review_id",),
)

PRODUCTS = Entity(
    "products",
    _cols(
        ("product_id", KEEP),
        ("product_category_name", TRIM),
        ("product_name_length", INT, ("product_name_lenght",)),
        ("product_description_length", INT, ("product_description_lenght",)),
        ("product_photos_qty", INT),
        ("product_weight_g", INT),
        ("product_length_cm", INT),
        ("product_height_cm", INT),
        ("product_width_cm", INT),
    ),
    key=("product_id",),
)

SELLERS = Entity(
    "sellers",
    _cols(
        ("seller_id", KEEP),
        ("seller_zip_code_prefix", KEEP),
        ("seller_city", LOWER),
        ("seller_state", UPPER),
    ),
    key=("seller_id",),
)

CATEGORY_TRANSLATION = Entity(
    "product_category_name_translation",
    _cols(
        ("product_category_name", TRIM),
        ("product_category_name_english", TRIM),
    ),
    key=("product_category_name",),
)

ENTITIES: dict[str, Entity] = {
    e.name: e
    for e in (
        CUSTOMERS,
        ORDERS,
        ORDER_ITEMS,
        ORDER_PAYMENTS,
        ORDER_REVIEWS,
        PRODUCTS,
        SELLERS,
        CATEGORY_TRANSLATION,
    )
}

# Export tables as delivered: raw_<entity>, the translation export shortened.
RAW_TABLES: dict[str, str] = {
    "customers": "raw_customers",
    "orders": "raw_orders",
    "order_items": "raw_order_items",
    "order_payments": "raw_order_payments",
    "order_reviews": "raw_order_reviews",
    "products": "raw_products",
    "sellers": "raw_sellers",
    "product_category_name_translation": "raw_category_translation",
}

# The short export name that stands for the translation entity.
ENTITY_ALIASES = {"category_translation": "product_category_name_translation"}

# Successive full extracts of products and sellers, one extract per distinct extracted_at.
EXTRACT_TABLES = {"products": "product_extracts", "sellers": "seller_extracts"}
EXTRACT_TIME = "extracted_at"
