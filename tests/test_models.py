"""What the models read, on small hand-built rows."""

import datetime as dt

import pytest

from orderstar.plans import measures, models
from orderstar.sources.store import TableStore

DAY = dt.date(2018, 3, 1)
ID = "0123456789abcdef" * 2


class Fitted(Exception):
    """Ends a job where it would fit its model."""


class Recorder:
    seen: list = []

    def __init__(self, stages):
        pass

    def fit(self, rows):
        Recorder.seen = rows.inputFiles()
        raise Fitted


def _star(spark):
    lines = spark.createDataFrame(
        [(ID, "p", "c", "s", DAY, DAY, DAY, DAY, "delivered", 5.0, 1.0, DAY)],
        "order_id string, product_fk string, customer_fk string, seller_fk string, order_purchase_date date, estimated_delivery_date date, "
        "delivered_customer_date date, delivered_carrier_date date, order_status string, price double, freight_value double, shipping_limit_date date",
    )
    products = spark.createDataFrame([("p", 100, 2)], "product_pk string, product_weight_g int, product_photos_qty int")
    customers = spark.createDataFrame([("c", ID, "k", "SP")], "customer_pk string, customer_unique_id string, customer_id string, customer_state string")
    return lines, products, customers, spark.createDataFrame([("s", "SP")], "seller_pk string, seller_state string")


def test_models_are_fitted_on_stored_features(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(models, "Pipeline", Recorder)
    star = _star(spark)
    reviews = spark.createDataFrame([("r", ID, DAY, "delivered", 1)], "review_pk string, order_id string, order_purchase_date date, order_status string, review_score int")
    for name, job, key in (("days", models.predict_delivery_days, ("order_id", ID)), ("low", lambda *a: models.predict_low_review(reviews, *a), ("review_pk", "r"))):
        store = TableStore(spark, str(tmp_path / name))
        with pytest.raises(Fitted):
            job(*star, store)
        assert Recorder.seen and all(f"/{name}/features/" in f for f in Recorder.seen)
        row = store.read("features").first()
        assert row[key[0]] == key[1] and row.f_lines == 1 and row.f_same_state == 1 and row.f_weight == 100


def test_lifetime_value_packs_ids_while_it_shuffles(spark):
    lines, _, customers, _ = _star(spark)
    value = measures.customer_lifetime_value(lines, customers)
    assert [(r.customer_unique_id, r.orders, r.revenue_total) for r in value.collect()] == [(ID, 1, 5.0)]
    assert "unhex" in value._jdf.queryExecution().analyzed().toString()
