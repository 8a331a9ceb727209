"""The chance that a delivered order ends in a bad review.

A logistic regression learns from past deliveries how delays, the time in
transit and the order's size and price go with reviews of one or two stars.
Its penalty sets the weights of features without influence to zero, so they
don't blur the order of the ratings.
"""

from __future__ import annotations

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.session import stored

PENALTY = 0.005
DAY_SECONDS = 86400.0


def _limited(value: Column, low: float, high: float) -> Column:
    """``value`` between two ends, so that single extreme orders can't bend the
    model; unknown values count as 0."""
    return F.coalesce(F.greatest(F.lit(low), F.least(F.lit(high), value.cast("double"))), F.lit(0.0))


def _days(start: str, end: str) -> Column:
    return (F.unix_timestamp(end) - F.unix_timestamp(start)) / DAY_SECONDS


def delivery_features(orders: DataFrame, items: DataFrame) -> DataFrame:
    """One row per delivered order with what is known of it on delivery."""
    contents = items.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("items"), F.sum("total_item_value").alias("value"), F.sum("freight_value").alias("freight"),
        F.max("shipping_limit_date").alias("shipping_limit_date"))
    past_due = _days("order_estimated_delivery_date", "order_delivered_customer_date")
    return orders.where(F.col("order_delivered_customer_date").isNotNull()).join(contents, "order_id", "left").select(
        "order_id", "order_purchase_timestamp",
        F.when(F.col("delivered_on_time"), 0.0).otherwise(1.0).alias("is_late"),
        _limited(past_due, 0, 30).alias("days_late"),
        _limited(F.col("days_to_deliver"), 0, 60).alias("days_to_deliver"),
        _limited(_days("shipping_limit_date", "order_delivered_carrier_date"), 0, 30).alias("days_handed_over_late"),
        _limited(F.col("items"), 0, 20).alias("items"),
        _limited(F.log1p("value"), 0, 20).alias("value"),
        _limited(F.try_divide("freight", "value"), 0, 1).alias("freight_share"))


FEATURES = ["is_late", "days_late", "days_to_deliver", "days_handed_over_late", "items", "value", "freight_share"]


def low_review_risk(orders: DataFrame, items: DataFrame, reviews: DataFrame, rated_from: date) -> DataFrame:
    """Rate every delivered order purchased on ``rated_from`` or later by the
    chance of a review with one or two stars.  The model learns from reviewed
    orders purchased before that day only.  If those were all good, all bad or
    there are none, every order gets their share of bad ones, counted with one
    more order of each kind."""
    delivered = stored(delivery_features(orders, items), "deliveries")
    start = F.lit(rated_from).cast("timestamp")
    scores = reviews.groupBy("order_id").agg(F.max((F.col("review_score") <= 2).cast("double")).alias("label"))
    past = stored(delivered.where(F.col("order_purchase_timestamp") < start).join(scores, "order_id").where("label is not null"), "reviewed-deliveries")
    rated = delivered.where(F.col("order_purchase_timestamp") >= start)
    seen, low = past.agg(F.count("label"), F.coalesce(F.sum("label"), F.lit(0.0))).first()
    if low in (0, seen):
        return rated.select("order_id", F.lit((low + 1) / (seen + 2)).alias("low_review_probability"))
    features = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(past)
    model = LogisticRegression(regParam=PENALTY, elasticNetParam=1.0, maxIter=50).fit(features)
    evidence = F.lit(float(model.intercept))
    for name, weight in zip(FEATURES, model.coefficients.toArray(), strict=True):
        evidence += F.col(name) * float(weight)
    return rated.select("order_id", (1 / (1 + F.exp(-evidence))).alias("low_review_probability"))
