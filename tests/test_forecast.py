"""The sales forecast on the exports: error against repeating the last month, and no look ahead."""

import datetime as dt
from collections import Counter

from pyspark.sql import functions as F

from orderstar.plans.models import forecast_seller_sales
from orderstar.plans.warehouse import Warehouse

START = dt.date(2019, 6, 1)
MONTHS = [dt.date(2019, m, 1) for m in (6, 7, 8)]


def test_forecast_beats_repeating_the_last_month(spark, data_dir, tmp_path):
    warehouse = Warehouse(spark, f"{data_dir}/sf0.01", str(tmp_path / "warehouse"))
    lines, sellers = warehouse.table("fact_order_items"), warehouse.table("dim_sellers")
    expected = {(r.seller_id, r.purchase_month): r.expected_lines for r in forecast_seller_sales(lines, sellers).collect()}
    sold = lines.where("order_purchase_date is not null").join(sellers, lines.seller_fk == sellers.seller_pk)
    counts = Counter((r.seller_id, r.order_purchase_date.replace(day=1)) for r in sold.select("seller_id", "order_purchase_date").collect())
    known = {s for s, month in counts if month < START}
    assert expected.keys() == {(s, m) for s in known for m in MONTHS}
    assert all(0 <= v < float("inf") for v in expected.values())
    error = sum(abs(v - counts[k]) for k, v in expected.items())
    repeated = sum(abs(counts[s, dt.date(2019, 5, 1)] - counts[s, m]) for s in known for m in MONTHS)
    assert error <= 0.85 * repeated
    earlier = forecast_seller_sales(lines.where(F.col("order_purchase_date") < START), sellers).collect()
    assert {(r.seller_id, r.purchase_month): r.expected_lines for r in earlier} == expected


def test_forecast_without_sales(spark):
    lines = spark.createDataFrame([("f", dt.date(2019, 7, 1)), ("f", None)], "seller_fk string, order_purchase_date date")
    sellers = spark.createDataFrame([("f", "s")], "seller_pk string, seller_id string")
    assert forecast_seller_sales(lines, sellers).collect() == []
