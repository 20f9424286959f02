"""End-to-end laws of the warehouse build on the small test tables."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from orderstar.entities import ENTITIES, EXTRACT_TABLES, RAW_TABLES
from orderstar.operators.clean import clean
from orderstar.plans import facts, jobs, quality
from orderstar.plans.warehouse import STORED_TABLES, BuildStepError, Warehouse, WarehouseConfig
from orderstar.sources.exports import read_raw


@pytest.fixture(scope="module")
def built(spark, data_dir, tmp_path_factory):
    wh = Warehouse(spark, f"{data_dir}/sf0.001", str(tmp_path_factory.mktemp("wh")))
    counts = {r.table_name: r.row_count for r in wh.build().collect()}
    return wh, counts


def test_row_counts_cover_stored_tables(built):
    wh, counts = built
    assert set(counts) == set(STORED_TABLES)
    for name in STORED_TABLES:
        assert counts[name] == wh.table(name).count()


def test_kept_plus_rejected_equals_cleaned(built):
    wh, _ = built
    rejects = wh.table("fact_rejects")
    for fact, entity in (("order_items", "order_items"), ("order_payments", "order_payments"), ("order_reviews", "order_reviews")):
        kept = wh.table(f"fact_{fact}").count()
        rejected = rejects.where(F.col("fact") == fact).count()
        assert kept + rejected == wh.processed(entity).count()


def test_fact_keys_unique_and_dimension_keys_resolve(built):
    wh, _ = built
    items = wh.table("fact_order_items")
    assert items.select("order_item_pk").distinct().count() == items.count()
    for fk, dim, pk in (("customer_fk", "dim_customers", "customer_pk"), ("product_fk", "dim_products", "product_pk"),
                        ("seller_fk", "dim_sellers", "seller_pk")):
        current = wh.table(dim).where(F.col("valid_to").isNull()).select(F.col(pk).alias(fk))
        assert items.join(current, fk, "left_anti").count() == 0
    assert items.columns == facts.ITEM_FACT_COLUMNS


def test_fact_rows_of_a_first_load_are_written_once(built):
    wh, _ = built
    for fact in facts.FACT_KEYS:
        written = set(wh.table(f"fact_{fact}").inputFiles())
        assert written and written <= set(wh.table(f"candidates_{fact}").inputFiles())


def test_keys_counted_while_cleaning_find_all_repeated_keys(built):
    wh, _ = built
    known, every = quality.check_unique_keys(wh.processed, wh.repeated_keys), quality.check_unique_keys(wh.processed)
    assert sorted(known.collect()) == sorted(every.collect())


def test_history_laws_on_products(built):
    wh, _ = built
    h = wh.history("products")
    assert h.where(F.col("valid_to").isNull()).groupBy("product_id").count().where("count > 1").count() == 0
    a, b = h.alias("a"), h.alias("b")
    overlap = a.join(b, (F.col("a.product_id") == F.col("b.product_id")) & (F.col("a.valid_from") < F.col("b.valid_from"))
                     & (F.coalesce(F.col("a.valid_to"), F.lit("9999-12-31").cast("timestamp_ntz")) > F.col("b.valid_from")))
    assert overlap.count() == 0


def test_restarted_build_equals_uninterrupted(spark, data_dir, built, tmp_path):
    wh, counts = built
    root = str(tmp_path / "resumed")
    Warehouse(spark, f"{data_dir}/sf0.001", root).build(until="snapshot_products")
    resumed = Warehouse(spark, f"{data_dir}/sf0.001", root)
    got = {r.table_name: r.row_count for r in resumed.build().collect()}
    assert got == counts
    for name in ("dim_products", "fact_order_items"):
        a, b = resumed.table(name), wh.table(name)
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_build_stops_naming_the_step_on_conflicting_customer_rows(spark, data_dir, tmp_path):
    # The odd tables hold accounts with two different cleaned rows, which a snapshot refuses.
    wh = Warehouse(spark, f"{data_dir}/odd", str(tmp_path / "odd"))
    with pytest.raises(BuildStepError, match="snapshot_customers"):
        wh.build()


def test_reports_that_need_no_customer_history_work_on_conflicting_rows(spark, data_dir):
    folder = f"{data_dir}/odd"
    for job in (
        jobs.payment_reconciliation, jobs.order_summary, jobs.order_status_funnel, jobs.cancellation_rate, jobs.review_response_time,
        jobs.filter_order_status, jobs.check_unique_keys, jobs.check_relationships, jobs.quality_report, jobs.scd2_sellers,
        jobs.dim_sellers, jobs.dim_category_translation,
    ):
        assert job(spark, folder).count() > 0
    with pytest.raises(BuildStepError, match="snapshot_customers"):
        jobs.scd2_customers_first_load(spark, folder)


def _exports(spark, data_dir, folder, orders, customers, items):
    """Small exports made for this test, with products and sellers of one extract."""
    t = dt.datetime(2019, 11, 1)
    bought = dt.datetime(2018, 5, 1)
    rows = {
        "customers": [(c, c, "1", city, "A") for c, city in customers],
        "orders": [(o, c, status, bought, None, None, None, None) for o, c, status in orders],
        "order_items": [(o, 1, "p", "s", None, price, 0.0) for o, price in items],
        "products": [("p", "toys", 1, 1, 1, 1, 1, 1, 1)],
        "sellers": [("s", "1", "x", "B")],
    }
    for entity, table in RAW_TABLES.items():
        df = spark.createDataFrame(rows.get(entity, []), ENTITIES[entity].ddl)
        df.write.parquet(f"{folder}/{table}.parquet")
        if entity in EXTRACT_TABLES:
            df.select(F.lit(t).cast("timestamp_ntz").alias("extracted_at"), "*").write.parquet(f"{folder}/{EXTRACT_TABLES[entity]}.parquet")
    return folder


def test_later_loads_extend_one_warehouse(spark, data_dir, tmp_path):
    root, day = str(tmp_path / "warehouse"), lambda n: WarehouseConfig(customer_snapshot_time=dt.datetime(2019, 11, n))
    first = _exports(spark, data_dir, str(tmp_path / "first"), [("o1", "c1", "shipped"), ("o2", "c2", "shipped")],
                     [("c1", "rome"), ("c2", "oslo")], [("o1", 1.0), ("o2", 2.0)])
    second = _exports(spark, data_dir, str(tmp_path / "second"), [("o1", "c1", "delivered"), ("o3", "c3", "shipped")],
                      [("c1", "bern"), ("c3", "cork")], [("o1", 1.5), ("o3", 3.0)])
    Warehouse(spark, first, root, day(1)).build()
    Warehouse(spark, second, root, day(5)).build(until="fact_order_items")  # stopped part-way
    done = Warehouse(spark, second, root, day(5))
    done.build()
    versions = {(r.customer_id, r.customer_city, r.valid_to is None) for r in done.history("customers").collect()}
    assert versions == {("c1", "rome", False), ("c1", "bern", True), ("c2", "oslo", False), ("c3", "cork", True)}
    facts_now = {(r.order_id, r.price, r.order_status) for r in done.table("fact_order_items").collect()}
    assert facts_now == {("o1", 1.5, "delivered"), ("o2", 2.0, "shipped"), ("o3", 3.0, "shipped")}
    stored = done.store.current_path("fact_order_items")
    again = Warehouse(spark, second, root, day(5))
    again.build()
    assert again.store.current_path("fact_order_items") == stored
    with pytest.raises(BuildStepError, match="older than the latest change"):
        Warehouse(spark, first, root, day(3)).build()


def test_changed_exports_of_a_folder_reach_history_and_facts(spark, data_dir, tmp_path):
    folder = str(tmp_path / "exports")
    _exports(spark, data_dir, folder, [("o1", "c1", "shipped")], [("c1", "rome")], [("o1", 1.0)])
    assert jobs.fact_order_items(spark, folder).count() == 1
    new = _exports(spark, data_dir, str(tmp_path / "new"), [("o1", "c1", "shipped"), ("o2", "c2", "shipped")],
                   [("c1", "bern"), ("c2", "cork")], [("o1", 1.0), ("o2", 2.0)])
    for table in ("customers", "orders", "order_items"):
        name = f"{RAW_TABLES[table]}.parquet"
        spark.read.parquet(f"{new}/{name}").write.mode("overwrite").parquet(f"{folder}/{name}")
    assert {r.order_id for r in jobs.fact_order_items(spark, folder).collect()} == {"o1", "o2"}
    cities = {(r.customer_id, r.customer_city, r.valid_to is None) for r in jobs.dim_customers(spark, folder).collect()}
    assert cities == {("c1", "rome", False), ("c1", "bern", True), ("c2", "cork", True)}


def test_other_customers_of_a_recorded_time_are_refused(spark, data_dir, tmp_path):
    root, config = str(tmp_path / "warehouse"), WarehouseConfig(customer_snapshot_time=dt.datetime(2019, 11, 1))
    for name, city in (("first", "rome"), ("same", "rome"), ("other", "bern")):
        exports = _exports(spark, data_dir, str(tmp_path / name), [("o1", "c1", "shipped")], [("c1", city)], [("o1", 1.0)])
        load = Warehouse(spark, exports, root, config)
        if name == "other":
            with pytest.raises(BuildStepError, match="need a later time"):
                load.history("customers")
        else:
            assert load.history("customers").count() == 1
