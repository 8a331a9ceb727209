"""Words of bad reviews and the risk of a bad review."""

import os
from datetime import date, datetime, timedelta

import pandas as pd
import pytest

from marketlake import catalog
from marketlake.plans import insights, review_risk

REVIEW = "review_score int, review_comment_title string, review_comment_message string"


def test_words_of_any_script_end_with_the_title(spark):
    reviews = spark.createDataFrame([
        (1, "Não", "NÃO chegou! 2x"), (5, None, "chegou bem"), (2, "ab", "cd"), (5, "плохо-Плохо", None), (4, None, None)], REVIEW)
    got = {row.word: (row.review_count, row.low_review_count, row.avg_review_score, row.lift) for row in insights.complaint_terms(reviews).collect()}
    assert got == {"não": (1, 1, 1.0, 2.0), "chegou": (2, 1, 3.0, 1.0), "x": (1, 1, 1.0, 2.0), "bem": (1, 0, 5.0, 0.0),
                   "ab": (1, 1, 2.0, 2.0), "cd": (1, 1, 2.0, 2.0), "плохо": (1, 0, 5.0, 0.0)}


def test_lift_is_unknown_without_bad_reviews(spark):
    assert [row.lift for row in insights.complaint_terms(spark.createDataFrame([(5, "good", None)], REVIEW)).collect()] == [None]
    assert insights.complaint_terms(spark.createDataFrame([], REVIEW)).count() == 0


def _better(scores: pd.Series, low: pd.Series) -> float:
    """The share of pairs in which the low order has the higher score; ties count half."""
    ranks = scores.rank()
    n = low.sum()
    return (ranks[low].sum() - n * (n + 1) / 2) / (n * (len(low) - n))


def test_risk_ranks_orders_it_has_not_seen(spark, data_dir):
    raw_dir = os.path.join(data_dir, "sf0.01")
    risk = catalog.low_review_risk(spark, raw_dir).toPandas().set_index("order_id")["low_review_probability"]
    orders = catalog.clean_orders(spark, raw_dir).where("order_delivered_customer_date is not null and order_purchase_timestamp >= '2022-01-01'").toPandas()
    assert risk.index.is_unique and set(risk.index) == set(orders["order_id"]) and risk.between(0, 1).all()
    worst = catalog.clean_reviews(spark, raw_dir).groupBy("order_id").min("review_score").toPandas().set_index("order_id").iloc[:, 0]
    rated = orders[orders["order_id"].isin(worst.index)].set_index("order_id")
    low = worst[rated.index] <= 2
    assert _better(risk[rated.index], low) >= _better((~rated["delivered_on_time"]).astype(float), low) - 0.02
    assert abs(risk[rated.index].mean() - low.mean()) <= 0.05


@pytest.fixture()
def deliveries(spark):
    def rows(n, bought):
        return [(f"{bought:%Y}-{i}", bought, bought + timedelta(1), bought + timedelta(2 + i), bought + timedelta(9), i <= 7, 2.0 + i) for i in range(n)]

    orders = spark.createDataFrame(rows(4, datetime(2021, 5, 1)) + rows(3, datetime(2022, 5, 1)), (
        "order_id string, order_purchase_timestamp timestamp, order_delivered_carrier_date timestamp, order_delivered_customer_date timestamp, "
        "order_estimated_delivery_date timestamp, delivered_on_time boolean, days_to_deliver double"))
    items = spark.createDataFrame([], "order_id string, total_item_value double, freight_value double, shipping_limit_date timestamp")
    return orders, items


@pytest.mark.parametrize("scores, expected", [([], 1 / 2), ([5, 4, 3], 1 / 5), ([1, 2], 3 / 4)])
def test_risk_without_both_kinds_of_reviews(spark, deliveries, scores, expected):
    reviews = spark.createDataFrame([(f"2021-{i}", score) for i, score in enumerate(scores)] + [("2022-0", 1)], "order_id string, review_score int")
    got = {row.order_id: row.low_review_probability for row in review_risk.low_review_risk(*deliveries, reviews, date(2022, 1, 1)).collect()}
    assert got == pytest.approx({f"2022-{i}": expected for i in range(3)})
