from pyspark.sql import functions as F

from orderstar.entities import ENTITIES
from orderstar.plans import quality


def test_single_column_checks(spark):
    df = spark.createDataFrame([(1,), (None,)], "id int")
    nulls = quality.check_not_null({"t": df}).first()
    assert (nulls.null_rows, nulls.total_rows) == (1, 2)
    kept = df.where(F.col("id") == 1)
    assert quality.check_not_null({"t": kept}).first().null_rows == 0


def test_duplicate_rows_report_counts_null_equal(spark):
    df = spark.createDataFrame([(1, None), (1, None), (2, 0.0), (2, -0.0)], "a int, b double")
    r = quality.duplicate_rows_report({"t": df}).first()
    assert (r.total_rows, r.distinct_rows, r.repeated_rows) == (4, 2, 2)


def test_schema_check_reports_missing_extra_and_lossy_values(spark):
    df = spark.createDataFrame([("s1", "1", "x", "y", "extra")],
                               "seller_id string, seller_zip_code_prefix string, seller_city string, "
                               "seller_state string, surprise string")
    r = quality.check_schema({"raw_sellers": df}).first()
    assert (r.missing_columns, r.extra_columns, r.uncastable_values) == ([], ["surprise"], 0)
    items = spark.createDataFrame([("o1", "x1", "p", "s", None, 1.0, 1.0)],
                                  "order_id string, order_item_id string, product_id string, seller_id string, "
                                  "shipping_limit_date timestamp_ntz, price double, freight_value double")
    r = quality.check_schema({"raw_order_items": items}).first()
    assert r.uncastable_values == 1


def test_column_profile_counts_rows_nulls_and_distinct_values(spark):
    df = spark.createDataFrame([(1, 0.0, "a"), (2, -0.0, ""), (2, None, None), (2, 1.5, "a")], "n int, x double, t string")
    got = {tuple(r) for r in quality.column_profile({"some": df, "none": df.limit(0)}).collect()}
    assert got == {("some", "n", 4, 0, 2), ("some", "x", 4, 1, 2), ("some", "t", 4, 1, 2), *(("none", c, 0, 0, 0) for c in "nxt")}


def _made_up(spark, **rows):
    """Processed tables with the given rows as (column values by name); all other columns are NULL."""

    def table(name):
        entity = ENTITIES[name]
        return spark.createDataFrame([tuple(r.get(c) for c in entity.column_names) for r in rows.get(name, [])], entity.ddl)

    return table


def test_repeated_keys_are_found(spark):
    tables = _made_up(
        spark,
        orders=[{"order_id": "a"}, {"order_id": "a", "customer_id": "c"}, {"order_id": "b"}, {}, {}],
        order_items=[{"order_id": "a", "order_item_id": 1, "price": p} for p in (1.0, 2.0, 3.0)] + [{"order_id": "a", "order_item_id": 2}],
    )
    found = quality.check_unique_keys(tables).collect()
    assert sorted((r.entity, r.row_count) for r in found) == [("order_items", 3), ("orders", 2)]


def test_rows_without_parent_are_counted(spark):
    tables = _made_up(
        spark,
        customers=[{"customer_id": "c"}],
        orders=[{"order_id": "a", "customer_id": "c"}, {"order_id": "b", "customer_id": "x"}, {"order_id": "d", "customer_id": "x"}, {"order_id": "e"}],
        order_items=[{"order_id": "a", "order_item_id": 1}, {"order_id": "z", "order_item_id": 1}],
    )
    found = {(r.child, r.parent): (r.orphan_rows, r.orphan_keys) for r in quality.check_relationships(tables).collect()}
    assert found["orders.customer_id", "customers.customer_id"] == (2, 1)
    assert found["order_items.order_id", "orders.order_id"] == (1, 1)
    assert all(n == (0, 0) for link, n in found.items() if link[0] not in ("orders.customer_id", "order_items.order_id"))
