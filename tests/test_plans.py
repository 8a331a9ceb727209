"""The physical plans keep the work distributed and the scans narrow."""

import os

import pytest
from pyspark.sql import functions as F

from marketlake import catalog
from marketlake.operators.dedup import keep_first
from marketlake.plans import reports as R
from marketlake.plans import warehouse
from marketlake.plans.increments import merged_dimension


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def jobs(spark, data_dir):
    return catalog.refreshed(spark, os.path.join(data_dir, "sf0.001"))


def test_keep_first_limits_rows_before_the_shuffle(spark):
    df = spark.range(100).select((F.col("id") % 3).alias("k"), F.col("id").alias("pos"))
    plan = keep_first(df, ["k"], ["pos"])._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan
    assert plan.rindex("WindowGroupLimit") > plan.index("Exchange")


def test_slice_filters_reach_the_scans(jobs):
    view = jobs.sales_view(jobs.layout_fact())
    sliced = R.sales_slice(view, catalog.EXAMPLE_SLICE)
    text = sliced._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in text
    assert "IsNotNull(product_category_name_english)" in text or "In(product_category_name_english" in text


def test_month_filter_prunes_the_fact_layout(jobs, spark):
    fact = jobs.layout_fact()
    one = fact.where(F.col("purchase_month") == 202001)
    text = one._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in text and "purchase_month" in text
    assert one.count() == jobs.warehouse("fact_order_items").where(
        (F.col("purchase_date_key") / 100).cast("int") == 202001).count()


def test_reports_use_no_python(jobs):
    view = jobs.sales_view()
    for df in (R.monthly_revenue(view), R.executive_kpis(view), R.top_categories(view), R.daily_revenue(view)):
        text = df._jdf.queryExecution().executedPlan().toString()
        assert "Python" not in text and "ArrowEval" not in text


def test_projection_reads_only_needed_columns(jobs):
    plan = R.monthly_revenue(jobs.sales_view())._jdf.queryExecution().executedPlan().toString()
    read = [part.split("]")[0] for part in plan.split("FileScan parquet [")[1:]]
    assert len(read) == 5 and any("total_item_value" in columns for columns in read)
    assert not any("price" in columns or "freight_value" in columns for columns in read)


def test_filter_options_read_the_fact_once(jobs):
    plan = R.filter_options(jobs.sales_view(), catalog.EXAMPLE_OPTIONS)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("purchase_date_key:int") == 1


def test_date_slice_prunes_fact_months(jobs):
    sliced = jobs.sliced_view(catalog.EXAMPLE_SLICE)
    text = sliced._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(purchase_month" in text
    full = R.sales_slice(jobs.sales_view(), catalog.EXAMPLE_SLICE)
    assert sorted(map(tuple, sliced.collect())) == sorted(map(tuple, full.collect()))


def test_fact_looks_up_keys_before_items_meet_their_orders(spark):
    items = spark.createDataFrame([], "order_id string, order_item_id int, product_id string, seller_id string, price double, freight_value double, total_item_value double")
    orders = spark.createDataFrame([], "order_id string, customer_id string, order_purchase_timestamp timestamp_ntz, order_delivered_customer_date timestamp_ntz, "
                                       "days_to_deliver double, delivered_on_time boolean, has_timeline_issue boolean")
    keys = [spark.createDataFrame([], f"{name}_id string, {name}_key bigint") for name in ("customer", "product", "seller")]
    plan = warehouse.fact_rows(items, orders, *keys)._jdf.queryExecution().analyzed().toString()
    joins = [line for line in plan.splitlines() if "Join " in line]
    assert len(joins) == 4 and "order_id" in joins[0]
    assert plan.count("strategy=broadcast") == 1  # the sellers


def test_a_delivery_updates_a_dimension_in_one_join(spark):
    known = spark.createDataFrame([(1, "a", "old"), (2, "b", "old")], "k bigint, id string, city string")
    delivered = spark.createDataFrame([("b", "new"), ("b", "new"), ("d", "new"), ("c", None), ("c", None)], "id string, city string")
    merged = merged_dimension(known, delivered, "id", "k")
    assert sorted(map(tuple, merged.select("k", "id", "city").collect())) == [(1, "a", "old"), (2, "b", "new"), (3, "c", None), (4, "d", "new")]
    assert "Join FullOuter" not in merged._jdf.queryExecution().optimizedPlan().toString()  # done once and stored
