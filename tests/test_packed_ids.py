from pyspark.sql import functions as F

from orderstar.functions.keys import pack_ids, unpack_ids
from orderstar.plans import measures, quality

HEX = "0123456789abcdef0123456789abcdef"


def test_packed_ids_keep_every_text_and_shrink_hexadecimal_ones(spark):
    texts = [HEX, f"{HEX}-12", f"{HEX}é", HEX.upper(), HEX[:31], HEX[:31] + "g", "", " ", "é" * 40, "\x01abc", None]
    rows = spark.createDataFrame([(t, i) for i, t in enumerate(texts)], "order_id string, order_item_id int")
    packed = pack_ids(rows)
    assert [r.order_id for r in unpack_ids(packed).orderBy("order_item_id").collect()] == texts
    sizes = [r[0] for r in packed.orderBy("order_item_id").select(F.length("order_id")).collect()]
    assert sizes[:2] == [17, 20] and packed.select("order_id").distinct().count() == len(texts)


def _plan(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_reports_shuffle_packed_ids(spark):
    day = "date'2019-01-02'"
    lines = spark.range(1).selectExpr(
        "string(id) order_id", "string(id) product_fk", "1.5D price",
        f"{day} order_purchase_date", f"{day} delivered_customer_date", f"{day} estimated_delivery_date",
    )
    reviews = spark.range(1).selectExpr("string(id) order_id", "string(id) review_pk", "5 review_score")
    products = spark.range(1).selectExpr("string(id) product_pk", "'toys' product_category_name")
    names = spark.range(1).selectExpr("'toys' product_category_name", "'games' product_category_name_english")
    scores = measures.review_score_by_category(lines, reviews, products, names)
    assert "unhex" in _plan(scores) and [(r.label, r.reviews) for r in scores.collect()] == [("games", 1)]
    assert "unhex" in _plan(measures.approx_delivery_percentiles(lines))


def test_profile_shuffles_packed_values(spark):
    values = quality.column_profile({"lines": spark.range(1).selectExpr("string(id) order_id")})
    assert "unhex" in _plan(values) and [(r.row_count, r.distinct_count) for r in values.collect()] == [(1, 1)]
