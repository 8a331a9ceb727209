"""Jobs against the reference SQL over the small and the odd tables (nulls,
repeated rows and repeated keys)."""

import os

import pytest

from marketlake.operators.validate import ValidationError

from marketlake import catalog
from marketlake.plans import analysis_sql, cleaning_sql, insights_sql, profiling_sql, quality_sql, reports_sql, warehouse_sql
from tests.helpers import assert_same, duck

CASES = {
    "clean_customers": (catalog.clean_customers, cleaning_sql.clean_table_sql("customers")),
    "clean_sellers": (catalog.clean_sellers, cleaning_sql.clean_table_sql("sellers")),
    "clean_orders": (catalog.clean_orders, cleaning_sql.clean_table_sql("orders")),
    "clean_order_items": (catalog.clean_order_items, cleaning_sql.clean_table_sql("order_items")),
    "clean_payments": (catalog.clean_payments, cleaning_sql.clean_table_sql("payments")),
    "clean_products": (catalog.clean_products, cleaning_sql.clean_table_sql("products")),
    "clean_reviews": (catalog.clean_reviews, cleaning_sql.clean_table_sql("reviews")),
    "dim_product": (catalog.dim_product, warehouse_sql.DIM_PRODUCT_SQL),
    "fact_order_items": (catalog.fact_order_items, warehouse_sql.FACT_ORDER_ITEMS_SQL),
    "sales_view": (catalog.sales_view, warehouse_sql.SALES_VIEW_SQL),
    "executive_kpis": (catalog.executive_kpis, reports_sql.EXECUTIVE_KPIS_SQL),
    "monthly_revenue": (catalog.monthly_revenue, reports_sql.MONTHLY_REVENUE_SQL),
    "top_categories_15": (catalog.top_categories_15, reports_sql.TOP_CATEGORIES_15_SQL),
    "payment_summary": (catalog.payment_summary, reports_sql.PAYMENT_SUMMARY_SQL),
    "daily_revenue_by_state": (catalog.daily_revenue_by_state, reports_sql.DAILY_REVENUE_BY_STATE_SQL),
    "filter_options": (catalog.filter_options, reports_sql.FILTER_OPTIONS_SQL),
    "profile_types": (catalog.profile_types, profiling_sql.PROFILE_TYPES_SQL),
    "profile_numeric": (catalog.profile_numeric, profiling_sql.PROFILE_NUMERIC_SQL),
    "profile_cardinality": (catalog.profile_cardinality, profiling_sql.PROFILE_CARDINALITY_SQL),
    "profile_histogram": (catalog.profile_histogram, profiling_sql.PROFILE_HISTOGRAM_SQL),
    "profile_correlation": (catalog.profile_correlation, profiling_sql.PROFILE_CORRELATION_SQL),
    "cleaning_audit": (catalog.cleaning_audit, quality_sql.CLEANING_AUDIT_SQL),
    "quality_rules_catalog": (catalog.quality_rules_catalog, quality_sql.QUALITY_RULES_CATALOG_SQL),
    "raw_key_duplicates": (catalog.raw_key_duplicates, quality_sql.RAW_KEY_DUPLICATES_SQL),
    "rfm_segments": (catalog.rfm_segments, analysis_sql.RFM_SEGMENTS_SQL),
    "category_revenue_forecast": (catalog.category_revenue_forecast, analysis_sql.CATEGORY_REVENUE_FORECAST_SQL),
    "forecast_accuracy": (catalog.forecast_accuracy, analysis_sql.FORECAST_ACCURACY_SQL),
    "customer_address_history": (catalog.customer_address_history, insights_sql.ADDRESS_HISTORY_SQL),
    "customer_cohort_retention": (catalog.customer_cohort_retention, insights_sql.COHORT_RETENTION_SQL),
    "seller_scorecard": (catalog.seller_scorecard, insights_sql.SELLER_SCORECARD_SQL),
    "shipping_lane_performance": (catalog.shipping_lane_performance, insights_sql.SHIPPING_LANES_SQL),
    "category_affinity": (catalog.category_affinity, insights_sql.CATEGORY_AFFINITY_SQL),
    "order_payment_reconciliation": (catalog.order_payment_reconciliation, insights_sql.PAYMENT_RECONCILIATION_SQL),
    "payment_item_allocation": (catalog.payment_item_allocation, insights_sql.PAYMENT_ALLOCATION_SQL),
    "order_backlog": (catalog.order_backlog, insights_sql.ORDER_BACKLOG_SQL),
    "review_complaint_terms": (catalog.review_complaint_terms, insights_sql.COMPLAINT_TERMS_SQL),
    "dashboard_cube": (catalog.dashboard_cube, reports_sql.SALES_CUBE_SQL),
    "product_size_repairs": (catalog.product_size_repairs, insights_sql.SIZE_REPAIRS_SQL),
}


# The odd tables repeat two names in the translation lookup, so the product
# job -- and everything built on clean products -- must refuse to run there.
NEEDS_PRODUCTS = {"clean_products", "dim_product", "fact_order_items", "sales_view", "executive_kpis",
                  "monthly_revenue", "top_categories_15", "daily_revenue_by_state", "filter_options", "rfm_segments",
                  "category_revenue_forecast", "forecast_accuracy", "customer_cohort_retention", "shipping_lane_performance",
                  "category_affinity", "dashboard_cube"}


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, data_dir, folder, name):
    raw_dir = os.path.join(data_dir, folder)
    job, sql = CASES[name]
    if folder == "odd" and name in NEEDS_PRODUCTS:
        with pytest.raises(ValidationError):
            job(spark, raw_dir).collect()
        return
    got = job(spark, raw_dir).toPandas()
    want = duck(raw_dir).execute(sql).fetchdf()
    assert_same(got, want, ignore=("_loaded_at",))
