"""Landing tables, staging views and published warehouses, as other sessions read them."""

import datetime as dt

import pytest

from orderstar.entities import ENTITIES, RAW_TABLES
from orderstar.operators.clean import clean
from orderstar.plans.warehouse import STORED_TABLES, Warehouse
from orderstar.sources.exports import read_raw, table_path
from orderstar.sources.landing import land_tables, load_exports
from orderstar.sources.store import TableStore, month_part


def _same(a, b):
    assert a.columns == b.columns
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_landing_tables_and_staging_views_hold_the_cleaned_rows(spark, data_dir, tmp_path):
    folder, store = f"{data_dir}/odd", TableStore(spark, str(tmp_path))
    load_exports(spark, [table_path(folder, t) for t in RAW_TABLES.values()], store).collect()
    reader = spark.newSession()
    counts = {r.table_name: r.row_count for r in land_tables(spark, store).collect()}
    for name, entity in ENTITIES.items():
        expected = clean(read_raw(spark, folder, name), entity)
        for table in (f"lnd_{name}", f"stg_{name}"):
            got = reader.table(table)
            assert got.columns == entity.column_names
            assert _same(spark.createDataFrame(got.collect(), expected.schema), expected)
        assert counts[f"lnd_{name}"] == expected.count()
    # A load that fails part-way leaves every landing table as it was.
    with pytest.raises(Exception):
        load_exports(spark, [table_path(folder, "raw_sellers"), str(tmp_path / "orders.parquet")], store)
    assert reader.table("stg_orders").count() == counts["lnd_orders"]


def test_parts_are_published_together(spark, tmp_path):
    store, reader = TableStore(spark, str(tmp_path)), spark.newSession()
    rows = lambda *r: spark.createDataFrame(r, "k int, day date").selectExpr("k", "cast(day as date) day")
    part = month_part("day", "none")
    store.write_parts("t", rows().limit(0), part)
    store.publish("t", "published_parts")
    assert reader.table("published_parts").columns == ["k", "day"] and reader.table("published_parts").count() == 0
    store.write_parts("t", rows((1, dt.date(2019, 1, 2)), (2, None)), part)
    store.publish("t", "published_parts")
    store.write_parts("t", rows((3, dt.date(2019, 2, 2))), part)
    assert {r.k for r in reader.table("published_parts").collect()} == {1, 2}
    store.publish("t", "published_parts", ["k"])
    assert {tuple(r) for r in reader.table("published_parts").collect()} == {(1,), (2,), (3,)}


def test_only_complete_loads_are_published(spark, data_dir, tmp_path):
    warehouse = Warehouse(spark, f"{data_dir}/sf0.001", str(tmp_path))
    warehouse.build(until="dim_products")
    with pytest.raises(RuntimeError, match="fact_order_items"):
        warehouse.publish()
    warehouse.build()
    names, reader = warehouse.publish(), spark.newSession()
    assert len(names) == len(STORED_TABLES) + len(ENTITIES)
    for name in STORED_TABLES:
        assert reader.table(name).count() == warehouse.table(name).count()
