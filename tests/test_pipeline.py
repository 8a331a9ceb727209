import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from marketlake.operators.validate import ValidationError
from marketlake.plans import reports as R
from marketlake.plans.jobs import CLEAN_TABLES, LakeJobs
from marketlake.sources.lake import Lake
from marketlake.sources.raw import MissingInputError, RawSource
from tests import fixtures as FX


@pytest.fixture(scope="module")
def refreshed(spark):
    import tempfile

    root = tempfile.mkdtemp(prefix="/tmp/run-")
    raw_dir = FX.write_fixture(spark, os.path.join(root, "raw"))
    jobs = LakeJobs(spark, RawSource(raw_dir), Lake(os.path.join(root, "lake")))
    counts = {(r["layer"], r["table_name"]): r["row_count"] for r in jobs.refresh().collect()}
    return jobs, counts


def by(df, key):
    return {r[key]: r.asDict() for r in df.collect()}


def test_customers_are_standardised_and_deduplicated(refreshed):
    jobs, _ = refreshed
    got = by(jobs.clean("customers"), "customer_id")
    assert set(got) == {"c1", "c2", "c3"}
    assert got["c1"]["customer_city_state"] == "São Paulo, SP" and got["c1"]["customer_zip_code_prefix"] == 1037
    assert got["c2"]["customer_city_state"] == "Santa Barbara D'Oeste, SP"
    assert got["c3"]["customer_city_state"] == "Mogi-Guacu, SP"
    assert jobs.clean("customers").columns[-2:] == ["_loaded_at", "customer_city_state"]


def test_orders_flags_and_durations(refreshed):
    jobs, _ = refreshed
    o = by(jobs.clean("orders"), "order_id")
    assert [o["o1"][c] for c in ("days_to_approve", "days_to_carrier", "days_to_deliver",
                                 "days_carrier_to_customer")] == [0.2, 2.0, 8.5, 6.5]
    assert o["o1"]["delivered_on_time"] and not o["o1"]["has_timeline_issue"]
    assert o["o2"]["days_to_deliver"] is None and not o["o2"]["delivered_on_time"]
    assert not any(o["o2"][c] for c in ("approved_before_purchase", "carrier_before_purchase", "has_timeline_issue"))
    assert o["o3"]["days_to_approve"] is None and o["o3"]["order_approved_at"] is None
    assert [o["o3"][c] for c in ("days_to_carrier", "days_to_deliver", "days_carrier_to_customer")] == [-0.5, 9.0, 9.5]
    assert not o["o3"]["delivered_on_time"] and o["o3"]["carrier_before_purchase"] and o["o3"]["has_timeline_issue"]


def test_order_items_filter_before_dedup(refreshed):
    jobs, _ = refreshed
    items = {(r["order_id"], r["order_item_id"]): r["total_item_value"] for r in jobs.clean("order_items").collect()}
    assert items == {("o1", 1): 110.0, ("o1", 2): 50.0, ("o2", 1): 25.5, ("o3", 1): 34.5, ("o9", 1): 6.0}


def test_payments_features(refreshed):
    jobs, _ = refreshed
    p = {(r["order_id"], r["payment_sequential"]): r.asDict() for r in jobs.clean("payments").collect()}
    assert set(p) == {("o1", 1), ("o1", 2), ("o2", 1)}
    assert p[("o1", 1)]["payment_type"] == "credit_card" and p[("o1", 1)]["is_installment_payment"]
    assert p[("o1", 1)]["payment_value_per_installment"] == 2.67
    assert p[("o1", 2)]["payment_value_per_installment"] is None
    assert p[("o2", 1)]["payment_type"] == "unknown" and not p[("o2", 1)]["is_installment_payment"]


def test_products_translation_and_imputation(refreshed):
    jobs, _ = refreshed
    p = by(jobs.clean("products"), "product_id")
    assert p["p1"]["product_category_name_english"] == "toys" and p["p2"]["product_category_name_english"] == "toys"
    assert p["p3"]["product_category_name"] == "unknown" and p["p3"]["product_weight_g"] == 300.0
    assert p["p3"]["is_product_category_missing"] and p["p3"]["had_missing_physical_dimension"]
    assert p["p3"]["product_name_lenght"] == 0.0 and not p["p3"]["has_product_metadata"]
    assert p["p4"]["product_weight_g"] == 200.0 and not p["p4"]["had_missing_physical_dimension"]
    assert p["p5"]["product_category_name_english"] == "unknown" and not p["p5"]["is_product_category_missing"]


def test_reviews_normalise_then_drop_exact_repeats(refreshed):
    jobs, _ = refreshed
    r = {r["order_id"]: r.asDict() for r in jobs.clean("reviews").collect()}
    assert set(r) == {"o1", "o3"}
    assert r["o1"]["review_comment_title"] is None and r["o1"]["review_comment_message"] == "bom"
    assert r["o1"]["response_time_days"] == 1.5
    assert r["o3"]["answer_before_review_creation"] and r["o3"]["response_time_days"] == -1.0


def test_end_to_end_figures(refreshed):
    jobs, counts = refreshed
    assert counts[("warehouse", "fact_order_items")] == 4
    view = jobs.sales_view()
    k = R.executive_kpis(view).first()
    assert k["total_revenue"] == Decimal("220.00") and k["total_orders"] == 3
    assert round(k["avg_order_value"], 2) == 73.33
    assert (k["delivered_items"], k["undelivered_items"]) == (3, 1)
    assert round(k["avg_days_to_deliver"], 2) == 8.67 and round(k["on_time_rate"], 2) == 66.67
    months = {r["month_label"]: (r["monthly_revenue"], r["order_count"]) for r in R.monthly_revenue(view).collect()}
    assert months == {"Oct 2017": (Decimal("185.50"), 2), "Nov 2017": (Decimal("34.50"), 1)}
    assert R.slowest_categories(view).count() == 0


def test_keys_are_dense_in_natural_order(refreshed):
    jobs, _ = refreshed
    cust = [(r["customer_key"], r["customer_id"]) for r in jobs.warehouse("dim_customer").orderBy("customer_key").collect()]
    assert cust == [(1, "c1"), (2, "c2"), (3, "c3")]
    sk = sorted(r[0] for r in jobs.warehouse("fact_order_items").select("order_item_sk").collect())
    assert sk == [1, 2, 3, 4]


def test_revenue_splits_add_up_to_the_total(refreshed):
    jobs, _ = refreshed
    view = jobs.sales_view()
    total = R.executive_kpis(view).first()["total_revenue"]
    for df, col in ((R.monthly_revenue(view), "monthly_revenue"), (R.category_performance(view), "total_revenue"),
                    (R.state_revenue(view, "customer_state"), "total_revenue"),
                    (R.state_revenue(view, "seller_state"), "total_revenue")):
        assert df.agg(F.sum(col)).first()[0] == total


def test_audit_counts(spark, refreshed):
    from marketlake.plans import quality as Q
    from marketlake.plans.jobs import clean_frame

    jobs, _ = refreshed
    staged = {t: jobs.staging(t) for t in CLEAN_TABLES + ["categories"]}
    clean = {t: clean_frame(t, staged) for t in CLEAN_TABLES}
    audit = {(r["table_name"], r["step"]): r["rows"] for r in Q.cleaning_audit(spark, staged, clean).collect()}
    assert [audit[("order_items", s)] for s in ("rows_in", "bad_price", "bad_freight", "duplicates", "rows_out")] \
        == [8, 1, 1, 1, 5]
    assert [audit[("payments", s)] for s in ("rows_in", "missing_number", "bad_sequence", "bad_installments",
                                             "bad_value", "duplicates", "rows_out")] == [8, 1, 1, 1, 1, 1, 3]


def test_rerun_gives_the_same_tables(spark, refreshed, tmp_root):
    jobs, _ = refreshed
    again = LakeJobs(spark, jobs.raw, Lake(os.path.join(tmp_root, "lake")))
    again.refresh()
    for layer, table in (("clean", "orders"), ("warehouse", "dim_product"), ("warehouse", "fact_order_items")):
        a = jobs.lake.read(spark, layer, table).drop("_loaded_at")
        b = again.lake.read(spark, layer, table).drop("_loaded_at")
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def _jobs_with(spark, root, **overrides):
    raw_dir = FX.write_fixture(spark, os.path.join(root, "raw"), **overrides)
    return LakeJobs(spark, RawSource(raw_dir), Lake(os.path.join(root, "lake")))


# The failing inputs below are made-up rows that break one rule each.

def test_null_city_fails_the_customer_job(spark, tmp_root):
    jobs = _jobs_with(spark, tmp_root, raw_customers=FX.CUSTOMERS + [("c4", "u4", 1, None, "sp")])
    jobs.ingest()
    with pytest.raises(ValidationError):
        jobs.clean_job("customers")
    assert not jobs.lake.exists(spark, "clean", "customers")


def test_delivery_before_purchase_fails_the_order_job(spark, tmp_root):
    bad = ("o4", "c1", "delivered", "2017-10-02 10:00:00", None, None, "2017-10-01 10:00:00", "2017-10-18 00:00:00")
    jobs = _jobs_with(spark, tmp_root, raw_orders=FX.ORDERS + [bad])
    jobs.ingest()
    with pytest.raises(ValidationError):
        jobs.clean_job("orders")


def test_score_out_of_range_fails_the_review_job(spark, tmp_root):
    jobs = _jobs_with(spark, tmp_root, raw_reviews=FX.REVIEWS + [("r9", "o2", 6, None, None, FX.CREATED, None)])
    jobs.ingest()
    with pytest.raises(ValidationError):
        jobs.clean_job("reviews")


def test_repeated_translation_fails_the_product_job(spark, tmp_root):
    jobs = _jobs_with(spark, tmp_root, raw_categories=FX.CATEGORIES + [(" Brinquedos", "toys")])
    jobs.ingest()
    with pytest.raises(ValidationError):
        jobs.clean_job("products")


def test_missing_raw_table_stops_the_load_at_that_table(spark, tmp_root):
    jobs = _jobs_with(spark, tmp_root, raw_reviews=None)
    with pytest.raises(MissingInputError):
        jobs.ingest()
    assert jobs.lake.exists(spark, "staging", "payments")
    assert not jobs.lake.exists(spark, "staging", "orders")


def _cleaned_lake(spark, root, **overrides):
    jobs = _jobs_with(spark, root, **overrides)
    jobs.ingest()
    for t in CLEAN_TABLES:
        jobs.clean_job(t)
    return jobs


def test_unknown_product_fails_the_warehouse_and_keeps_the_old_one(spark, tmp_root):
    jobs = _cleaned_lake(spark, tmp_root)
    jobs.calendar_job()
    jobs.load_warehouse()
    before = jobs.warehouse("fact_order_items").count()
    bad = _cleaned_lake(spark, tmp_root, raw_order_items=FX.ORDER_ITEMS + [("o2", 2, "p404", "s2", FX.LIMIT, 1.0, 1.0)])
    with pytest.raises(ValidationError):
        bad.load_warehouse()
    assert bad.warehouse("fact_order_items").count() == before


def test_empty_or_short_calendar_fails_the_warehouse(spark, tmp_root):
    from datetime import date

    from marketlake.plans import warehouse as W

    jobs = _cleaned_lake(spark, tmp_root)
    jobs.lake.overwrite(W.dim_date(spark, date(2017, 1, 1), date(2016, 1, 1)), "warehouse", "dim_date")
    with pytest.raises(ValidationError):
        jobs.load_warehouse()
    jobs.lake.overwrite(W.dim_date(spark, date(2017, 10, 1), date(2017, 10, 31)), "warehouse", "dim_date")
    with pytest.raises(ValidationError):
        jobs.load_warehouse()


def test_refresh_after_a_stop_repairs_the_store(spark, refreshed, tmp_root):
    jobs, _ = refreshed
    stopped = LakeJobs(spark, jobs.raw, Lake(os.path.join(tmp_root, "lake")))
    stopped.ingest()
    stopped.clean_job("orders")            # the run stopped here
    stopped.refresh()
    for layer, table in (("clean", "order_items"), ("warehouse", "dim_customer"), ("warehouse", "fact_order_items")):
        a = jobs.lake.read(spark, layer, table).drop("_loaded_at")
        b = stopped.lake.read(spark, layer, table).drop("_loaded_at")
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_table_versions_replace_atomically(spark, tmp_root):
    lake = Lake(os.path.join(tmp_root, "store"))
    assert not lake.exists(spark, "clean", "t")
    lake.overwrite(spark.range(3), "clean", "t")
    first = lake.path(spark, "clean", "t")
    lake.overwrite(spark.range(5), "clean", "t")
    assert lake.read(spark, "clean", "t").count() == 5
    assert lake.path(spark, "clean", "t") != first and os.path.isdir(first)
    # A version written without its commit marker (a stopped write) is never read.
    spark.range(7).write.parquet(os.path.join(lake.table_dir("clean", "t"), "vz-uncommitted"))
    assert lake.read(spark, "clean", "t").count() == 5


def test_an_empty_slice_is_reported(refreshed):
    from datetime import date

    jobs, _ = refreshed
    view = jobs.sales_view()
    assert R.require_rows(R.sales_slice(view, R.SalesFilters(customer_states=["SP"]))).count() == 4
    with pytest.raises(R.EmptySliceError):
        R.require_rows(R.sales_slice(view, R.SalesFilters(start=date(2030, 1, 1), end=date(2030, 12, 31))))
    k = R.executive_kpis(R.sales_slice(view, R.SalesFilters(seller_states=["XX"]))).first()
    assert k["total_orders"] == 0 and k["avg_order_value"] == 0.0 and k["on_time_rate"] == 0.0
    assert k["avg_days_to_deliver"] is None
