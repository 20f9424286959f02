"""Runnable jobs: each takes a session and the folder of exports and returns a DataFrame.

Report jobs read the star schema of the warehouse that belongs to that folder.  It is stored
under the session's shared checkpoint folder; a job runs the build steps its tables need
and are not done yet, and later jobs read the stored tables.  When the exports in the folder
change, the next job loads them into the same warehouse.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderstar.entities import ENTITIES, EXTRACT_TABLES, EXTRACT_TIME, RAW_TABLES
from orderstar.operators.clean import clean
from orderstar.operators.history import extract_times, hard_deletes
from orderstar.plans import audits, calendar, dimensions, measures, promises, quality, wording
from orderstar.plans.warehouse import STORED_TABLES, Warehouse, WarehouseConfig
from orderstar.sources.exports import csv_exports, file_manifest as list_export_files, read_raw, read_table, table_path
from orderstar.sources.store import TableStore
from orderstar.workspace import folder_root, new_run_folder


def warehouse_for(spark: SparkSession, folder: str, config: WarehouseConfig | None = None) -> Warehouse:
    """The warehouse of ``folder`` at its current exports; tables are built when first read."""
    return Warehouse(spark, folder, folder_root(spark, "warehouse", folder), config or WarehouseConfig())


# -- build entry points ----------------------------------------------------------------------
def build_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Build the whole star schema from the current exports; rows per stored table.

    A repeated call finds the load complete and only reports its row counts, and a call after
    an interrupted build finishes it."""
    return warehouse_for(spark, folder).build()


def resume_interrupted_build(spark: SparkSession, folder: str, stop_after: str = "dim_sellers") -> DataFrame:
    """Stop a fresh build after ``stop_after``, start it again, and return its row counts;
    the restarted build skips the finished steps and ends with the same tables."""
    root = new_run_folder(spark, "resumed_build")
    Warehouse(spark, folder, root).build(until=stop_after)
    return Warehouse(spark, folder, root).build()


def build_from_csv(spark: SparkSession, folder: str, delimiter: str = ",") -> DataFrame:
    """Build the warehouse from a folder of CSV exports (see ``csv_exports``) and profile every
    column of its stored tables: rows, NULLs and distinct values."""
    warehouse = Warehouse(spark, csv_exports(spark, folder, delimiter), folder_root(spark, "warehouse", folder))
    warehouse.build()
    return quality.column_profile({name: warehouse.table(name) for name in STORED_TABLES})


def conflict_tolerant_build(spark: SparkSession, folder: str) -> DataFrame:
    """Build the warehouse although exports hold different rows for one key, and list the money of
    its lines and payments with what it is booked on.

    The rows left out are in the tables ``set_aside_<entity>`` of this warehouse."""
    root = folder_root(spark, "tolerant_warehouse", folder)
    wh = Warehouse(spark, folder, root, WarehouseConfig(tolerate_conflicts=True))
    wh.build()
    return audits.fact_amounts(*[wh.table(t) for t in ("fact_order_items", "fact_order_payments", "dim_customers", "dim_products", "dim_sellers")])


# -- processed layer ----------------------------------------------------------------------------
def _clean_and_store(spark: SparkSession, folder: str, entity: str) -> DataFrame:
    """Clean an export into the folder's processed table, replacing the earlier version."""
    store = TableStore(spark, folder_root(spark, "processed", folder))
    return store.write(f"processed_{entity}", clean(read_raw(spark, folder, entity), ENTITIES[entity]))


def clean_customers(spark, folder):
    return _clean_and_store(spark, folder, "customers")


def clean_orders(spark, folder):
    return _clean_and_store(spark, folder, "orders")


def clean_order_items(spark, folder):
    return _clean_and_store(spark, folder, "order_items")


def clean_order_payments(spark, folder):
    return _clean_and_store(spark, folder, "order_payments")


def clean_order_reviews(spark, folder):
    return _clean_and_store(spark, folder, "order_reviews")


def clean_products(spark, folder):
    return _clean_and_store(spark, folder, "products")


def clean_sellers(spark, folder):
    return _clean_and_store(spark, folder, "sellers")


def clean_category_translation(spark, folder):
    return _clean_and_store(spark, folder, "product_category_name_translation")


def load_raw_exports(spark: SparkSession, folder: str) -> DataFrame:
    from orderstar.sources.landing import load_exports
    store = TableStore(spark, folder_root(spark, "processed", folder))
    return load_exports(spark, [table_path(folder, t) for t in RAW_TABLES.values()], store)


def landing_load(spark: SparkSession, folder: str) -> DataFrame:
    from orderstar.sources.landing import land_tables, load_exports
    store = TableStore(spark, new_run_folder(spark, "landing_load"))
    load_exports(spark, [table_path(folder, t) for t in RAW_TABLES.values()], store).collect()
    return land_tables(spark, store)


def file_manifest(spark: SparkSession, folder: str) -> DataFrame:
    return list_export_files(spark, folder)


def union_exports(spark: SparkSession, folder: str) -> DataFrame:
    """The current seller export followed by every seller extract, uncleaned."""
    cols = ENTITIES["sellers"].column_names
    current = read_raw(spark, folder, "sellers").select(*cols, F.lit("export").alias("source"))
    extracts = read_table(spark, folder, EXTRACT_TABLES["sellers"]).select(
        *cols, F.date_format("extracted_at", "yyyy-MM-dd").alias("source")
    )
    return current.unionByName(extracts)


# Reference SQL: the seller export stacked on all seller extracts, uncleaned.
UNION_EXPORTS_SQL = (
    "SELECT seller_id, seller_zip_code_prefix, seller_city, seller_state, 'export' AS source FROM raw_sellers "
    "UNION ALL SELECT seller_id, seller_zip_code_prefix, seller_city, seller_state, "
    "strftime(extracted_at, '%Y-%m-%d') FROM seller_extracts"
)


def filter_order_status(spark: SparkSession, folder: str, status: str = "canceled") -> DataFrame:
    return measures.filter_order_status(warehouse_for(spark, folder).processed("orders"), status)


# -- history and dimensions ---------------------------------------------------------------------
def scd2_customers_first_load(spark, folder):
    return warehouse_for(spark, folder).history("customers")


def scd2_products(spark, folder):
    return warehouse_for(spark, folder).history("products")


def scd2_sellers(spark, folder):
    return warehouse_for(spark, folder).history("sellers")


def scd2_hard_deletes(spark: SparkSession, folder: str) -> DataFrame:
    wh = warehouse_for(spark, folder)
    parts = []
    for entity, key in (("products", "product_id"), ("sellers", "seller_id")):
        parts.append(
            hard_deletes(wh.history(entity), key).select(
                F.lit(entity[:-1]).alias("entity"), F.col(key).alias("natural_key"), "valid_from", "valid_to"
            )
        )
    return parts[0].unionByName(parts[1])


def incremental_dimension_products(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the product extracts one by one, updating the stored dimension after each run
    from the versions opened or closed since its last build."""
    from orderstar.operators.history import record_extract
    store = TableStore(spark, new_run_folder(spark, "incremental_dimension_products"))
    entity = ENTITIES["products"]
    extracts = read_table(spark, folder, EXTRACT_TABLES["products"])
    for t in extract_times(extracts, EXTRACT_TIME):
        one = clean(extracts.where(F.col(EXTRACT_TIME) == F.lit(t).cast("timestamp_ntz")), entity)
        history = record_extract(store, "history", one, "product_id", dimensions.check_columns(entity), t)
        dimensions.update_dimension(store, "dim_products", history, "products")
    return store.read("dim_products")


def dim_customers(spark, folder):
    return warehouse_for(spark, folder).table("dim_customers")


def dim_products(spark, folder):
    return warehouse_for(spark, folder).table("dim_products")


def dim_sellers(spark, folder):
    return warehouse_for(spark, folder).table("dim_sellers")


def dim_category_translation(spark, folder):
    return warehouse_for(spark, folder).table("dim_category_translation")


def translate_category(spark: SparkSession, folder: str) -> DataFrame:
    wh = warehouse_for(spark, folder)
    t = dimensions.translate_products(wh.table("dim_products"), wh.table("dim_category_translation"))
    return t.select("product_id", "product_category_name", "category_english", "label")


# -- facts --------------------------------------------------------------------------------------------
def fact_order_items(spark, folder):
    return warehouse_for(spark, folder).table("fact_order_items")


def fact_order_payments(spark, folder):
    return warehouse_for(spark, folder).table("fact_order_payments")


def fact_order_reviews(spark, folder):
    return warehouse_for(spark, folder).table("fact_order_reviews")


def fact_rejects(spark, folder):
    return warehouse_for(spark, folder).table("fact_rejects")


# -- quality ---------------------------------------------------------------------------------------------
def check_unique_keys(spark, folder):
    wh = warehouse_for(spark, folder)
    return quality.check_unique_keys(wh.processed, wh.repeated_keys)


def check_not_null(spark, folder):
    return quality.check_not_null(quality.raw_tables(spark, folder))


def check_relationships(spark, folder):
    return quality.check_relationships(warehouse_for(spark, folder).processed)


def check_schema(spark, folder):
    return quality.check_schema(quality.raw_tables(spark, folder))


def quality_report(spark, folder):
    return warehouse_for(spark, folder).table("quality_report").drop("run_time")


def duplicate_rows_report(spark, folder):
    return quality.duplicate_rows_report(quality.raw_tables(spark, folder))


# -- measures over the item fact ---------------------------------------------------------------------
def _star(spark: SparkSession, folder: str):
    wh = warehouse_for(spark, folder)
    return wh, wh.table("fact_order_items")


def total_orders(spark, folder):
    return measures.total_orders(_star(spark, folder)[1])


def total_revenue(spark, folder):
    return measures.total_revenue(_star(spark, folder)[1])


def average_order_value(spark, folder):
    return measures.average_order_value(_star(spark, folder)[1])


def orders_per_customer(spark, folder):
    wh, lines = _star(spark, folder)
    return measures.orders_per_customer(lines, wh.table("dim_customers"))


def monthly_delivery_time(spark, folder):
    return measures.monthly_delivery_time(_star(spark, folder)[1])


def top_categories(spark, folder):
    wh, lines = _star(spark, folder)
    return measures.top_categories(lines, wh.table("dim_products"), wh.table("dim_category_translation"))


def revenue_ytd(spark, folder):
    return measures.revenue_ytd(_star(spark, folder)[1])


def distinct_counts(spark, folder):
    wh, lines = _star(spark, folder)
    return measures.distinct_counts(lines, wh.table("dim_customers"), wh.table("dim_products"), wh.table("dim_sellers"))


def slice_revenue_by_state(spark, folder):
    wh, lines = _star(spark, folder)
    return measures.slice_revenue_by_state(lines, wh.table("dim_customers"))


def overview_kpis(spark, folder):
    wh, lines = _star(spark, folder)
    return measures.overview_kpis(lines, wh.table("dim_customers"))


def delivery_performance_by_state(spark, folder):
    wh, lines = _star(spark, folder)
    return measures.delivery_performance_by_state(lines, wh.table("dim_customers"))


def late_delivery_rate(spark, folder):
    return measures.late_delivery_rate(_star(spark, folder)[1])


def seller_scorecard(spark, folder):
    wh, lines = _star(spark, folder)
    return measures.seller_scorecard(lines, wh.table("dim_sellers"), wh.table("fact_order_reviews"))


def review_score_by_category(spark, folder):
    wh, lines = _star(spark, folder)
    return measures.review_score_by_category(
        lines, wh.table("fact_order_reviews"), wh.table("dim_products"), wh.table("dim_category_translation")
    )


def payment_mix_monthly(spark, folder):
    return measures.payment_mix_monthly(warehouse_for(spark, folder).table("fact_order_payments"))


def installment_profile(spark, folder):
    return measures.installment_profile(warehouse_for(spark, folder).table("fact_order_payments"))


def customer_lifetime_value(spark, folder):
    wh, lines = _star(spark, folder)
    return measures.customer_lifetime_value(lines, wh.table("dim_customers"))


def repeat_purchase_cohorts(spark, folder):
    wh, lines = _star(spark, folder)
    return measures.repeat_purchase_cohorts(lines, wh.table("dim_customers"))


def customer_rfm(spark, folder, as_of: dt.date = dt.date(2019, 9, 1)):
    wh, lines = _star(spark, folder)
    return measures.customer_rfm(lines, wh.table("dim_customers"), as_of)


def category_monthly_rank(spark, folder):
    wh, lines = _star(spark, folder)
    return measures.category_monthly_rank(lines, wh.table("dim_products"), wh.table("dim_category_translation"))


def revenue_moving_average(spark, folder):
    return measures.revenue_moving_average(_star(spark, folder)[1])


def payment_reconciliation(spark, folder):
    wh = warehouse_for(spark, folder)
    return measures.payment_reconciliation(wh.processed("order_items"), wh.processed("order_payments"))


def freight_by_route(spark, folder):
    wh, lines = _star(spark, folder)
    return measures.freight_by_route(lines, wh.table("dim_sellers"), wh.table("dim_customers"))


def category_pairs(spark, folder):
    wh, lines = _star(spark, folder)
    return measures.category_pairs(lines, wh.table("dim_products"), wh.table("dim_category_translation"))


def review_response_time(spark, folder):
    return measures.review_response_time(warehouse_for(spark, folder).processed("order_reviews"))


def cancellation_rate(spark, folder):
    return measures.cancellation_rate(warehouse_for(spark, folder).processed("orders"))


def order_status_funnel(spark, folder):
    return measures.order_status_funnel(warehouse_for(spark, folder).processed("orders"))


def top_sellers_per_state(spark, folder):
    wh, lines = _star(spark, folder)
    return measures.top_sellers_per_state(lines, wh.table("dim_sellers"))


def shipping_limit_breaches(spark, folder):
    wh, lines = _star(spark, folder)
    return measures.shipping_limit_breaches(lines, wh.table("dim_sellers"))


def order_summary(spark, folder):
    wh = warehouse_for(spark, folder)
    return measures.order_summary(
        wh.processed("orders"), wh.processed("order_items"), wh.processed("order_payments"), wh.processed("order_reviews")
    )


def seller_delivery_sla(spark, folder):
    wh, lines = _star(spark, folder)
    return measures.seller_delivery_sla(lines, wh.table("dim_sellers"))


def seller_revenue_growth(spark, folder):
    wh, lines = _star(spark, folder)
    return measures.seller_revenue_growth(lines, wh.table("dim_sellers"))


def new_vs_returning_revenue(spark, folder):
    wh, lines = _star(spark, folder)
    return measures.new_vs_returning_revenue(lines, wh.table("dim_customers"))


def sample_orders_by_state(spark, folder, seed: int = 42):
    wh, lines = _star(spark, folder)
    return measures.sample_orders_by_state(lines, wh.table("dim_customers"), 0.1, seed)


def delivery_percentiles(spark, folder):
    return measures.delivery_percentiles(_star(spark, folder)[1])


def approx_delivery_percentiles(spark, folder):
    return measures.approx_delivery_percentiles(_star(spark, folder)[1])


def approx_distinct_buyers(spark, folder):
    wh, lines = _star(spark, folder)
    return measures.approx_distinct_buyers(lines, wh.table("dim_customers"))


def approx_heavy_sellers(spark, folder):
    wh, lines = _star(spark, folder)
    return measures.approx_heavy_sellers(lines, wh.table("dim_sellers"))


# -- slices and audits ------------------------------------------------------------------------------
def dim_dates(spark, folder, start: dt.date = calendar.CALENDAR_START, end: dt.date = calendar.CALENDAR_END):
    """The calendar of the warehouse for ``folder``, over a range of days."""
    config = WarehouseConfig(calendar_start=start, calendar_end=end)
    return warehouse_for(spark, folder, config).table("dim_dates")


def slice_and_dice(spark, folder):
    """Delivered sales by quarter, seller state and category label, with all subtotals."""
    wh, lines = _star(spark, folder)
    attributes = audits.sales_attributes(
        lines, wh.table("dim_customers"), wh.table("dim_products"), wh.table("dim_sellers"), wh.table("dim_category_translation")
    )
    by = {"calendar_quarter_start_date": "all_quarters", "seller_state": "all_states", "label": "all_labels"}
    store = TableStore(spark, new_run_folder(spark, "slice_and_dice"))
    return audits.slice_and_dice(attributes, by, F.col("order_status") == "delivered", store)


def dimension_change_log(spark, folder):
    """What was added, changed, removed or restored among products and sellers."""
    wh = warehouse_for(spark, folder)
    parts = [
        audits.change_log(wh.history(f"{name}s"), name, f"{name}_id", dimensions.check_columns(ENTITIES[f"{name}s"]))
        for name in ("product", "seller")
    ]
    return parts[0].unionByName(parts[1])


def reconcile_facts_with_exports(spark, folder):
    """How much of each month's sales and payments the facts hold, and why the rest is missing."""
    wh = warehouse_for(spark, folder)
    return audits.reconcile({
        "order_items": (wh.table("candidates_order_items"), "price"),
        "order_payments": (wh.table("candidates_order_payments"), "payment_value"),
    })


def restate_category_revenue(spark, folder):
    """What revenue moved between categories because products were reclassified."""
    wh, lines = _star(spark, folder)
    times = extract_times(read_table(spark, folder, EXTRACT_TABLES["products"]), EXTRACT_TIME)
    return audits.restated_revenue(lines, wh.table("dim_products"), wh.history("products"), wh.table("dim_category_translation"), times)


def promise_delivery_dates(spark, folder):
    return promises.promise_delivery_dates(_star(spark, folder)[1])


def delivery_time_spikes(spark, folder):
    wh, lines = _star(spark, folder)
    return audits.delivery_time_spikes(lines, wh.table("dim_sellers"))


# -- models -----------------------------------------------------------------------------------------
def predict_delivery_days(spark, folder):
    from orderstar.plans import models

    wh, lines = _star(spark, folder)
    store = TableStore(spark, new_run_folder(spark, "delivery_days_model"))
    return models.predict_delivery_days(
        lines, wh.table("dim_products"), wh.table("dim_customers"), wh.table("dim_sellers"), store
    )


def predict_review_score(spark, folder):
    """Score later reviews for a low rating; the model and the scored rows are stored."""
    from orderstar.plans import models
    wh, lines = _star(spark, folder)
    store = TableStore(spark, new_run_folder(spark, "low_review_model"))
    scores = models.predict_low_review(
        wh.table("fact_order_reviews"), lines, wh.table("dim_products"), wh.table("dim_customers"),
        wh.table("dim_sellers"), store,
    )
    return store.write("scores", scores)


def segment_customers(spark, folder):
    from orderstar.plans import models

    wh, lines = _star(spark, folder)
    return models.segment_customers(lines, wh.table("dim_customers"), store=TableStore(spark, new_run_folder(spark, "segments")))


def forecast_seller_sales(spark, folder):
    from orderstar.plans import models

    wh, lines = _star(spark, folder)
    return models.forecast_seller_sales(lines, wh.table("dim_sellers"))


# -- free text ------------------------------------------------------------------------------------
def conform_cities(spark, folder):
    wh = warehouse_for(spark, folder)
    return wording.conform_cities(wh.processed("customers"), wh.processed("sellers"))


def review_complaint_words(spark, folder):
    store = TableStore(spark, new_run_folder(spark, "complaint_words"))
    return wording.complaint_words(warehouse_for(spark, folder).processed("order_reviews"), store)


# -- streams ----------------------------------------------------------------------------------------
def _stream_folders(spark: SparkSession, job: str) -> tuple[str, str]:
    root = new_run_folder(spark, job)
    return f"{root}/output", f"{root}/checkpoint"


def stream_land_orders(spark, folder):
    from orderstar.streaming.exports import land_orders

    out, ckpt = _stream_folders(spark, "stream_land_orders")
    return land_orders(spark, table_path(folder, RAW_TABLES["orders"]), out, ckpt)


def stream_order_status_latest(spark, folder):
    from orderstar.streaming.exports import latest_order_rows

    out, ckpt = _stream_folders(spark, "stream_order_status_latest")
    return latest_order_rows(spark, table_path(folder, RAW_TABLES["orders"]), out, ckpt)


def stream_daily_revenue(spark, folder):
    from orderstar.streaming.exports import daily_revenue

    out, ckpt = _stream_folders(spark, "stream_daily_revenue")
    orders = clean(read_raw(spark, folder, "orders"), ENTITIES["orders"])
    return daily_revenue(spark, table_path(folder, RAW_TABLES["order_items"]), orders, out, ckpt)


def stream_review_dedup(spark, folder):
    from orderstar.streaming.exports import current_reviews

    out, ckpt = _stream_folders(spark, "stream_review_dedup")
    return current_reviews(spark, table_path(folder, RAW_TABLES["order_reviews"]), out, ckpt)


def stream_hourly_orders_watermark(spark, folder, lateness: str = "6 hours"):
    from orderstar.streaming.exports import hourly_orders

    out, ckpt = _stream_folders(spark, "stream_hourly_orders_watermark")
    return hourly_orders(spark, table_path(folder, RAW_TABLES["orders"]), out, ckpt, lateness)
