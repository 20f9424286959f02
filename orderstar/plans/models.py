"""Predictive and segmentation jobs on the star schema, with Spark ML.

Features are built with DataFrame aggregates (one row per order or review), assembled into
vectors and fitted with Spark ML estimators, so training and scoring are distributed like
any other job.  Only values known at the relevant moment are used as features, and the
split into training and scored rows is by purchase date, never random, so a model is always
judged on later orders than it learned from.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderstar.functions.keys import pack_ids, unpack_ids
from orderstar.functions.money import money_sum
from orderstar.plans.measures import customer_rfm
from orderstar.sources.store import TableStore

SPLIT_DATE = dt.date(2019, 1, 1)
_MISSING = -1.0


def _num(c: Column) -> Column:
    """A numeric feature with NULL replaced by a sentinel (trees then split it apart)."""
    return F.coalesce(c.cast("double"), F.lit(_MISSING))


def order_features(lines: DataFrame, products: DataFrame, customers: DataFrame, sellers: DataFrame) -> DataFrame:
    """One row per order, its id packed, with values known at purchase time."""
    p = products.select(F.col("product_pk").alias("product_fk"), "product_weight_g", "product_photos_qty")
    c = customers.select(F.col("customer_pk").alias("customer_fk"), "customer_state")
    s = sellers.select(F.col("seller_pk").alias("seller_fk"), "seller_state")
    j = pack_ids(lines).join(pack_ids(p), "product_fk", "left").join(pack_ids(c), "customer_fk", "left").join(pack_ids(s), "seller_fk", "left")
    same_state = F.when(F.col("seller_state") == F.col("customer_state"), 1).otherwise(0)
    return j.groupBy("order_id").agg(
        F.max("order_purchase_date").alias("order_purchase_date"),
        F.max("estimated_delivery_date").alias("estimated_delivery_date"),
        F.max("delivered_customer_date").alias("delivered_customer_date"),
        F.max("delivered_carrier_date").alias("delivered_carrier_date"),
        F.max("order_status").alias("order_status"),
        F.count(F.lit(1)).alias("n_lines"),
        F.count_distinct("seller_fk").alias("n_sellers"),
        money_sum(F.col("price")).cast("double").alias("items_value"),
        money_sum(F.col("freight_value")).cast("double").alias("freight"),
        F.sum("product_weight_g").alias("weight_g"),
        F.avg("product_photos_qty").alias("photos"),
        F.min(same_state).alias("all_same_state"),
        F.max("shipping_limit_date").alias("shipping_limit_date"),
    )


def _purchase_features(o: DataFrame) -> list[Column]:
    purchase = F.col("order_purchase_date")
    return [
        _num(F.datediff("estimated_delivery_date", purchase)).alias("f_estimated_days"),
        _num(F.months_between(purchase, F.lit(dt.date(2016, 1, 1)))).alias("f_month_index"),
        _num(F.dayofweek(purchase)).alias("f_weekday"),
        _num(F.month(purchase)).alias("f_month"),
        _num(F.col("n_lines")).alias("f_lines"),
        _num(F.col("n_sellers")).alias("f_sellers"),
        _num(F.col("items_value")).alias("f_value"),
        _num(F.col("freight")).alias("f_freight"),
        _num(F.col("weight_g")).alias("f_weight"),
        _num(F.col("photos")).alias("f_photos"),
        _num(F.col("all_same_state")).alias("f_same_state"),
        _num(F.datediff("shipping_limit_date", purchase)).alias("f_ship_limit_days"),
    ]


def predict_delivery_days(
    lines: DataFrame,
    products: DataFrame,
    customers: DataFrame,
    sellers: DataFrame,
    store: TableStore,
    split: dt.date = SPLIT_DATE,
) -> DataFrame:
    """Predicted days from purchase to delivery for orders purchased on or after ``split``,
    learned from delivered orders purchased before it.

    The features are stored, because fitting and scoring read them several times, and so is the model."""
    o = order_features(lines, products, customers, sellers).where(
        F.col("order_purchase_date").isNotNull() & F.col("delivered_customer_date").isNotNull()
    )
    feats = _purchase_features(o)
    rows = store.write("features", unpack_ids(o).select(
        "order_id", "order_purchase_date",
        F.datediff("delivered_customer_date", "order_purchase_date").cast("double").alias("label"), *feats,
    ))
    names = [c for c in rows.columns if c.startswith("f_")]
    pipe = Pipeline(stages=[
        VectorAssembler(inputCols=names, outputCol="features"),
        GBTRegressor(featuresCol="features", labelCol="label", maxIter=60, maxDepth=5, lossType="absolute", seed=7),
    ])
    model = pipe.fit(rows.where(F.col("order_purchase_date") < F.lit(split)))
    model.write().save(store.path("model"))
    scored = model.transform(rows.where(F.col("order_purchase_date") >= F.lit(split)))
    return scored.select("order_id", F.col("prediction").cast("double").alias("predicted_days"))


def predict_low_review(
    reviews: DataFrame,
    lines: DataFrame,
    products: DataFrame,
    customers: DataFrame,
    sellers: DataFrame,
    store: TableStore,
    split: dt.date = SPLIT_DATE,
) -> DataFrame:
    """Probability that a review scores 1 or 2, from order and delivery facts only (never
    the review's own text, score or answer).  Trained on orders purchased before ``split``;
    returns review_pk and p_low for reviews of later orders.  Features and model are stored."""
    o = order_features(lines, products, customers, sellers)
    r = reviews.where(F.col("review_score").isNotNull() & F.col("order_purchase_date").isNotNull()).select(
        "review_pk", "order_id", F.col("order_purchase_date").alias("_purchase"),
        F.col("order_status").alias("_status"), "review_score",
    )
    j = pack_ids(r).join(o.drop("order_purchase_date", "order_status"), "order_id", "left").withColumnRenamed(
        "_purchase", "order_purchase_date"
    )
    delivered = F.col("delivered_customer_date")
    estimate = F.col("estimated_delivery_date")
    status = F.col("_status")
    feats = [
        *_purchase_features(j),
        _num(F.datediff(delivered, "order_purchase_date")).alias("f_delivery_days"),
        _num(F.datediff(delivered, estimate)).alias("f_days_vs_estimate"),
        F.when(delivered.isNull(), 1.0).otherwise(0.0).alias("f_undelivered"),
        F.when(status.isin("canceled", "unavailable"), 1.0).otherwise(0.0).alias("f_canceled"),
        F.when(status == "delivered", 1.0).otherwise(0.0).alias("f_status_delivered"),
        _num(F.datediff("delivered_carrier_date", "order_purchase_date")).alias("f_carrier_days"),
        F.when(F.col("n_lines").isNull(), 1.0).otherwise(0.0).alias("f_no_lines"),
    ]
    rows = store.write("features", unpack_ids(j).select(
        "review_pk", "order_purchase_date",
        F.when(F.col("review_score") <= 2, 1.0).otherwise(0.0).alias("label"), *feats,
    ))
    names = [c for c in rows.columns if c.startswith("f_")]
    pipe = Pipeline(stages=[
        VectorAssembler(inputCols=names, outputCol="features"),
        GBTClassifier(featuresCol="features", labelCol="label", maxIter=40, maxDepth=4, seed=7),
    ])
    model = pipe.fit(rows.where(F.col("order_purchase_date") < F.lit(split)))
    model.write().save(store.path("model"))
    scored = model.transform(rows.where(F.col("order_purchase_date") >= F.lit(split)))
    return scored.select("review_pk", vector_to_array("probability")[1].cast("double").alias("p_low"))


# Segments from recency score (1-4, 4 = most recent; null without a dated purchase), spend score
# (1-4) and order count.
def _segment(r: Column, m: Column, f: Column) -> Column:
    return (
        F.when(r.isNull(), "undated")
        .when((f >= 2) & (r >= 3), "loyal")
        .when(f >= 2, "loyal_at_risk")
        .when((r >= 3) & (m >= 3), "promising_high_value")
        .when(r >= 3, "recent_one_time")
        .when(m >= 3, "lapsed_high_value")
        .otherwise("lapsed_low_value")
    )


def _score(value: Column, cuts: list[float]) -> Column:
    """1 plus the number of distinct cuts that a value reaches; null for null."""
    score = F.when(value.isNotNull(), 1)
    for cut in sorted(set(cuts)):
        score = score + (value >= cut).cast("int")
    return score


def segment_customers(lines: DataFrame, customers: DataFrame, as_of: dt.date = dt.date(2019, 9, 1), store: TableStore | None = None) -> DataFrame:
    """Every buying person with recency and spend quartile scores and a campaign segment.

    Quartile boundaries are approximate quantiles over the persons with a dated purchase, so
    scoring is a per-row comparison without any global sort.  Persons without one have no
    recency score and form the segment ``undated``.  With a ``store``, the persons are kept there
    instead of being computed for the boundaries and again for the result."""
    rfm = customer_rfm(lines, customers, as_of).withColumn("_neg_recency", -F.col("recency_days").cast("double"))
    if store is not None:
        rfm = store.write("persons", rfm)
    dated = rfm.where(F.col("recency_days").isNotNull())
    cuts = dated.approxQuantile(["_neg_recency", "monetary"], [0.25, 0.5, 0.75], 0.001)
    r, m = (_score(F.col(c), q) for c, q in zip(("_neg_recency", "monetary"), cuts))
    return rfm.select(
        "customer_unique_id", "recency_days", "frequency", "monetary",
        r.alias("recency_score"), m.alias("monetary_score"),
        _segment(r, m, F.col("frequency")).alias("segment"),
    )


# Sales forecast: how much less each earlier month counts, and how many months of average sales
# a seller's own record is mixed with.
SALES_DECAY = 0.9
PRIOR_MONTHS = 1.0


def forecast_seller_sales(lines: DataFrame, sellers: DataFrame, start: dt.date = dt.date(2019, 6, 1), months: int = 3) -> DataFrame:
    """Lines expected per seller in each of the ``months`` from ``start``: seller_id,
    purchase_month, expected_lines.

    Only lines purchased before ``start`` count.  A seller's monthly rate is the weighted mean
    since its first sale, with recent months weighing more, drawn towards the rate of all
    sellers the shorter its record is.  The forecast is the median of the Poisson distribution
    with that rate, which keeps the absolute error small where most months have no sale."""
    first_day = F.lit(start)
    month = F.trunc("order_purchase_date", "month")
    sold = lines.where(F.col("order_purchase_date") < first_day).groupBy("seller_fk", month.alias("month")).agg(F.count(F.lit(1)).alias("lines"))
    ids = sellers.select(F.col("seller_pk").alias("seller_fk"), "seller_id")
    ago = F.months_between(first_day, F.col("month"))
    record = sold.join(ids, "seller_fk").groupBy("seller_id").agg(
        F.sum(F.col("lines") * F.pow(F.lit(SALES_DECAY), ago - 1)).alias("weighted_lines"),
        ((1 - F.pow(F.lit(SALES_DECAY), F.max(ago))) / (1 - SALES_DECAY)).alias("weighted_months"),
    )
    sums = record.agg(F.sum("weighted_lines").alias("lines"), F.sum("weighted_months").alias("months")).first()
    usual = sums.lines / sums.months if sums.months else 0.0
    rate = (F.col("weighted_lines") + usual * PRIOR_MONTHS) / (F.col("weighted_months") + PRIOR_MONTHS)
    median = F.greatest(F.lit(0.0), F.floor(rate + 1 / 3 - 0.02 / rate).cast("double"))
    ahead = F.sequence(first_day, F.add_months(first_day, months - 1), F.expr("interval 1 month"))
    return record.select("seller_id", F.explode(ahead).alias("purchase_month"), median.alias("expected_lines"))
