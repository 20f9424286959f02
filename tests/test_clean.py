import pytest

from orderstar.entities import CUSTOMERS, PRODUCTS
from orderstar.operators.clean import clean


def test_customers_rows_made_identical_merge(spark):
    rows = [
        ("c1", "u1", "01037", " São Paulo ", "sp"),
        ("c1", "u1", "01037", " São Paulo ", "sp"),
        ("c1", "u1", "01037", "SÃO PAULO", "SP"),
        ("c1", "u1", "01037", "Rio", "rj"),
        (None, None, None, None, None),
        (None, None, None, None, None),
    ]
    df = spark.createDataFrame(rows, CUSTOMERS.ddl)
    out = [tuple(r) for r in clean(df, CUSTOMERS).collect()]
    assert len(out) == 3
    assert set(out) == {
        (None, None, None, None, None),
        ("c1", "u1", "01037", "rio", "RJ"),
        ("c1", "u1", "01037", "são paulo", "SP"),
    }


def test_products_accept_misspelt_headers_and_text_numbers(spark):
    cols = "product_id string, product_category_name string, product_name_lenght string, " \
        "product_description_lenght string, product_photos_qty string, product_weight_g string, " \
        "product_length_cm string, product_height_cm string, product_width_cm string"
    df = spark.createDataFrame(
        [("p1", " cat ", "40", "1", "1", "1", "1", "1", "1"), ("p2", None, "40.0", "", "1", None, "1", "1", "1")], cols
    )
    out = {r.product_id: r for r in clean(df, PRODUCTS).collect()}
    assert out["p1"].product_name_length == 40 and out["p1"].product_category_name == "cat"
    assert out["p2"].product_name_length == 40 and out["p2"].product_description_length is None
    assert clean(df, PRODUCTS).columns == PRODUCTS.column_names


def test_uncastable_value_fails(spark):
    cols = "product_id string, product_category_name string, product_name_length string, " \
        "product_description_length string, product_photos_qty string, product_weight_g string, " \
        "product_length_cm string, product_height_cm string, product_width_cm string"
    df = spark.createDataFrame([("p1", "c", "abc", "1", "1", "1", "1", "1", "1")], cols)
    with pytest.raises(Exception, match="product_name_length"):
        clean(df, PRODUCTS).collect()


def test_cleaning_is_idempotent(spark):
    df = spark.createDataFrame([("c1", "u1", "0", " Rio ", " rj")], CUSTOMERS.ddl)
    once = clean(df, CUSTOMERS)
    assert sorted(clean(once, CUSTOMERS).collect()) == sorted(once.collect())
