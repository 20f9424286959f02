"""Versioned dimensions built from type-2 histories, and the translation dimension.

A dimension row is a history version keyed by the MD5 surrogate of its natural key and
start time.  The incremental update takes every version opened *or closed* after the
newest start already stored and merges it by surrogate key, so an incremental dimension
always equals a rebuild (closing a version changes only its end time).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderstar.entities import CATEGORY_TRANSLATION, CUSTOMERS, PRODUCTS, SELLERS, Entity
from orderstar.functions.keys import surrogate_key
from orderstar.functions.text import trim_spaces
from orderstar.operators.history import VALID_FROM, VALID_TO, version_part
from orderstar.operators.merge import upsert_table
from orderstar.sources.store import TableStore

DIMENSION_ENTITIES = {"customers": CUSTOMERS, "products": PRODUCTS, "sellers": SELLERS}
PK = {"customers": "customer_pk", "products": "product_pk", "sellers": "seller_pk"}


def natural_key(entity: Entity) -> str:
    return entity.key[0]


def check_columns(entity: Entity) -> list[str]:
    return [c for c in entity.column_names if c not in entity.key]


def dimension_rows(history: DataFrame, entity_name: str) -> DataFrame:
    """Every version of a history with its surrogate key, NULL natural keys excluded."""
    entity = DIMENSION_ENTITIES[entity_name]
    key = natural_key(entity)
    return history.where(F.col(key).isNotNull()).select(
        surrogate_key(F.col(key), F.col(VALID_FROM)).alias(PK[entity_name]),
        *entity.column_names,
        VALID_FROM,
        VALID_TO,
    )


def changed_since_last_build(dimension: DataFrame | None, rows: DataFrame) -> DataFrame:
    """Versions opened or closed after the newest valid_from of the stored dimension.

    An empty or missing dimension loads everything (its mark is NULL)."""
    if dimension is None:
        return rows
    mark = dimension.agg(F.max(VALID_FROM)).first()[0]
    if mark is None:
        return rows
    m = F.lit(mark).cast("timestamp_ntz")
    return rows.where((F.col(VALID_FROM) > m) | (F.col(VALID_TO) > m))


def update_dimension(store: TableStore, table: str, history: DataFrame, entity_name: str) -> DataFrame:
    """Merge the history's new and newly closed versions into the stored dimension by key."""
    rows = changed_since_last_build(store.read_or_none(table), dimension_rows(history, entity_name))
    return upsert_table(store, table, rows, PK[entity_name], version_part(), rebalance=False)


def current_versions(dimension: DataFrame) -> DataFrame:
    return dimension.where(F.col(VALID_TO).isNull())


def dim_category_translation(clean_translation: DataFrame) -> DataFrame:
    """Distinct trimmed name pairs; pairs with a NULL side stay, no history is kept."""
    return clean_translation.select(
        trim_spaces(F.col("product_category_name")).alias("product_category_name"),
        trim_spaces(F.col("product_category_name_english")).alias("product_category_name_english"),
    ).distinct()


def category_labels(translation: DataFrame) -> DataFrame:
    """One English name per category: the smallest non-NULL one (NULL names skipped)."""
    return (
        translation.where(F.col("product_category_name").isNotNull())
        .groupBy("product_category_name")
        .agg(F.min("product_category_name_english").alias("category_english"))
    )


def label_column(category: str = "product_category_name", english: str = "category_english"):
    """Display label: English name, else the original category name, else 'unknown'."""
    return F.coalesce(F.col(english), F.col(category), F.lit("unknown"))


def translate_products(products: DataFrame, translation: DataFrame) -> DataFrame:
    """Current products with their English category name and display label.

    The translation table is a small, fixed list of category names, but its size is not
    checked here, so the join is left to the planner (adaptive execution broadcasts it
    when its measured size is small)."""
    names = category_labels(translation)
    cur = current_versions(products).select("product_pk", "product_id", "product_category_name")
    j = cur.join(names, "product_category_name", "left")
    return j.select("product_pk", "product_id", "product_category_name", "category_english", label_column().alias("label"))


# -- reference SQL -------------------------------------------------------------------------------
# Independent DuckDB statements for the histories and dimensions.  Instead of applying the
# extracts one by one, they stack all extracts, find runs of consecutive extracts in which a
# key keeps the same values, and turn each run into one version: it starts at the run's
# first extract and ends at the extract after its last one (open when that is the last).
_TRIM = r"regexp_replace({0}, '^\p{{Zs}}+|\p{{Zs}}+$', '', 'g')"

_VERSIONS_SQL = r"""
WITH ex AS (
  SELECT DISTINCT extracted_at AS t, {key}, {values}
  FROM {table} WHERE {key} IS NOT NULL
), times AS (
  SELECT t, row_number() OVER (ORDER BY t) AS i, lead(t) OVER (ORDER BY t) AS next_t
  FROM (SELECT DISTINCT extracted_at AS t FROM {table})
), x AS (
  SELECT ex.*, times.i, struct_pack({struct}) AS vals FROM ex JOIN times USING (t)
), g AS (
  SELECT *, CASE WHEN lag(i) OVER w = i - 1 AND lag(vals) OVER w IS NOT DISTINCT FROM vals THEN 0 ELSE 1 END AS brk
  FROM x WINDOW w AS (PARTITION BY {key} ORDER BY i)
), r AS (
  SELECT *, sum(brk) OVER (PARTITION BY {key} ORDER BY i) AS grp FROM g
), v AS (
  SELECT {key}, grp, min(i) AS i0, max(i) AS i1, any_value(vals) AS vals FROM r GROUP BY 1, 2
)
SELECT v.{key}, {unpack}, t0.t AS valid_from, t1.next_t AS valid_to
FROM v JOIN times t0 ON t0.i = v.i0 JOIN times t1 ON t1.i = v.i1
"""


def _versions_sql(table: str, key: str, columns: list[tuple[str, str]]) -> str:
    """columns: (output name, expression over the raw extract)."""
    values = ", ".join(f"{expr} AS {name}" for name, expr in columns)
    struct = ", ".join(f"{name} := {name}" for name, _ in columns)
    unpack = ", ".join(f"v.vals.{name} AS {name}" for name, _ in columns)
    return _VERSIONS_SQL.format(table=table, key=key, values=values, struct=struct, unpack=unpack)


SCD2_PRODUCTS_SQL = _versions_sql("product_extracts", "product_id", [
    ("product_category_name", _TRIM.format("product_category_name")),
    ("product_name_length", "product_name_lenght"),
    ("product_description_length", "product_description_lenght"),
    ("product_photos_qty", "product_photos_qty"),
    ("product_weight_g", "product_weight_g"),
    ("product_length_cm", "product_length_cm"),
    ("product_height_cm", "product_height_cm"),
    ("product_width_cm", "product_width_cm"),
])

SCD2_SELLERS_SQL = _versions_sql("seller_extracts", "seller_id", [
    ("seller_zip_code_prefix", "seller_zip_code_prefix"),
    ("seller_city", "lower(" + _TRIM.format("seller_city") + ")"),
    ("seller_state", "upper(" + _TRIM.format("seller_state") + ")"),
])

DIM_PRODUCTS_SQL = (
    "SELECT md5(product_id || '-' || strftime(valid_from, '%Y-%m-%d %H:%M:%S.%f')) AS product_pk, * FROM ("
    + SCD2_PRODUCTS_SQL + ")"
)

DIM_SELLERS_SQL = (
    "SELECT md5(seller_id || '-' || strftime(valid_from, '%Y-%m-%d %H:%M:%S.%f')) AS seller_pk, * FROM ("
    + SCD2_SELLERS_SQL + ")"
)

INCREMENTAL_DIMENSION_PRODUCTS_SQL = DIM_PRODUCTS_SQL

SCD2_HARD_DELETES_SQL = (
    "WITH p AS (" + SCD2_PRODUCTS_SQL + "), s AS (" + SCD2_SELLERS_SQL + ")\n"
    "SELECT 'product' AS entity, a.product_id AS natural_key, a.valid_from, a.valid_to FROM p a\n"
    "WHERE a.valid_to IS NOT NULL AND NOT EXISTS (\n"
    "  SELECT 1 FROM p b WHERE b.product_id = a.product_id AND b.valid_from = a.valid_to)\n"
    "UNION ALL\n"
    "SELECT 'seller', a.seller_id, a.valid_from, a.valid_to FROM s a\n"
    "WHERE a.valid_to IS NOT NULL AND NOT EXISTS (\n"
    "  SELECT 1 FROM s b WHERE b.seller_id = a.seller_id AND b.valid_from = a.valid_to)"
)

SCD2_CUSTOMERS_FIRST_LOAD_SQL = (
    "SELECT DISTINCT customer_id, customer_unique_id, customer_zip_code_prefix, "
    "lower(" + _TRIM.format("customer_city") + ") AS customer_city, "
    "upper(" + _TRIM.format("customer_state") + ") AS customer_state, "
    "TIMESTAMP '2019-11-01 00:00:00' AS valid_from, CAST(NULL AS TIMESTAMP) AS valid_to "
    "FROM raw_customers WHERE customer_id IS NOT NULL"
)

DIM_CUSTOMERS_SQL = (
    "SELECT md5(customer_id || '-' || strftime(valid_from, '%Y-%m-%d %H:%M:%S.%f')) AS customer_pk, * FROM ("
    + SCD2_CUSTOMERS_FIRST_LOAD_SQL + ")"
)
