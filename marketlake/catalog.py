"""Every job and report as a function of ``(spark, raw_dir)``.

``raw_dir`` is the folder holding the raw feed, one ``<table>.parquet`` per
raw table.  Reports read a warehouse loaded from that feed: the first call for
a feed in a session stages, cleans and loads the star into a fresh folder
below the checkpoint root, later calls in the same session reuse it, as
reports read a stored warehouse.  Jobs that exist to write tables (staging load, warehouse
load, full refresh) run into a fresh folder of their own every time.
"""

from __future__ import annotations

import hashlib
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from marketlake.plans import analysis as A
from marketlake.plans import cleaning as C
from marketlake.plans import insights as IN
from marketlake.plans import profiling as PR
from marketlake.plans import quality as Q
from marketlake.plans import reports as R
from marketlake.plans import review_risk
from marketlake.plans import warehouse as W
from marketlake.plans.jobs import LakeJobs, clean_frame
from marketlake.schemas import LOADED_AT, RAW_NAME, raw_columns
from marketlake.session import checkpoint_root, new_work_dir
from marketlake.streaming import jobs as ST
from marketlake.sources.lake import Lake
from marketlake.sources.raw import RawSource
from marketlake.sources.staging import run_concurrently

_REFRESHED: dict[tuple, LakeJobs] = {}

# The slice of the sales filters' worked example: purchases in 2021 of three
# categories by customers in two states.
EXAMPLE_SLICE = R.SalesFilters(start=date(2021, 1, 1), end=date(2021, 12, 31),
                               categories=("kitchenware", "bedding", "unknown"), customer_states=("VN", "QR"))
# The selections behind the example filter options: the first half of 2021,
# every offered year, two categories, every offered state.
EXAMPLE_OPTIONS = R.SalesFilters(start=date(2021, 1, 1), end=date(2021, 6, 30),
                                 categories=("kitchenware", "bedding"))


def fresh_jobs(spark: SparkSession, raw_dir: str, purpose: str) -> LakeJobs:
    return LakeJobs(spark, RawSource(raw_dir), Lake(new_work_dir(spark, purpose)))


STAR_INPUTS = ["customers", "sellers", "orders", "order_items", "products"]


def prepare_star(jobs: LakeJobs) -> LakeJobs:
    """Stage and clean what the star needs and build the calendar (payments,
    reviews and geolocation are not involved)."""
    jobs.ingest(tables=STAR_INPUTS + ["categories"])
    run_concurrently([lambda t=t: jobs.clean_job(t) for t in STAR_INPUTS], jobs.parallelism)
    jobs.calendar_job()
    return jobs


def build_star(jobs: LakeJobs) -> LakeJobs:
    """Prepare the star's inputs and load the warehouse."""
    prepare_star(jobs).load_warehouse()
    return jobs


def _feed(spark: SparkSession, raw_dir: str) -> tuple:
    return spark.sparkContext.applicationId, raw_dir, RawSource(raw_dir).state(spark, [RAW_NAME[t] for t in STAR_INPUTS + ["categories"]])


def refreshed(spark: SparkSession, raw_dir: str) -> LakeJobs:
    """The jobs over a warehouse loaded from ``raw_dir`` in this session.  The
    first call builds it, and so does the first one after a raw file changed."""
    key = _feed(spark, raw_dir)
    jobs = _REFRESHED.get(key)
    if jobs is None:
        jobs = build_star(fresh_jobs(spark, raw_dir, "lake"))
        _REFRESHED[key] = jobs
    return jobs


def view(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The sales view of the refreshed warehouse."""
    return refreshed(spark, raw_dir).dashboard_view()


# --------------------------------------------------------------------------- loading and cleaning

def ingest_staging(spark, raw_dir):
    """Load the nine raw tables into staging; ``(table_name, row_count)``."""
    return fresh_jobs(spark, raw_dir, "staging").ingest()


def load_csv_feed(spark, csv_dir):
    """Load the nine raw tables from ``<table>.csv`` files into staging, columns
    taken by their names in the header, and report what each column holds."""
    jobs = LakeJobs(spark, RawSource(csv_dir, "csv"), Lake(new_work_dir(spark, "csv-feed")))
    jobs.ingest()
    return PR.column_contents({name: jobs.staging(name).select(*raw_columns(raw)) for name, raw in RAW_NAME.items()})


def end_to_end_refresh(spark, raw_dir):
    """Rebuild staging, clean and warehouse; ``(layer, table_name, row_count)``."""
    feed, jobs = _feed(spark, raw_dir), fresh_jobs(spark, raw_dir, "refresh")
    out = jobs.refresh()
    _REFRESHED.setdefault(feed, jobs)
    return out


def clean_job(spark: SparkSession, raw_dir: str, table: str) -> DataFrame:
    """Stage the raw tables one cleaning job needs into a fresh store, run the
    job (validated before it writes) and return the written table."""
    jobs = fresh_jobs(spark, raw_dir, f"clean-{table}")
    jobs.ingest(tables=[table, "categories"] if table == "products" else [table])
    jobs.clean_job(table)
    return jobs.clean(table)


def clean_customers(spark, raw_dir):
    return clean_job(spark, raw_dir, "customers")


def clean_sellers(spark, raw_dir):
    return clean_job(spark, raw_dir, "sellers")


def clean_orders(spark, raw_dir):
    return clean_job(spark, raw_dir, "orders")


def clean_order_items(spark, raw_dir):
    return clean_job(spark, raw_dir, "order_items")


def clean_payments(spark, raw_dir):
    return clean_job(spark, raw_dir, "payments")


def clean_products(spark, raw_dir):
    return clean_job(spark, raw_dir, "products")


def clean_reviews(spark, raw_dir):
    return clean_job(spark, raw_dir, "reviews")


# --------------------------------------------------------------------------- warehouse

def dim_date(spark, raw_dir):
    return refreshed(spark, raw_dir).warehouse("dim_date")


def dim_customer(spark, raw_dir):
    return refreshed(spark, raw_dir).warehouse("dim_customer")


def dim_seller(spark, raw_dir):
    return refreshed(spark, raw_dir).warehouse("dim_seller")


def dim_product(spark, raw_dir):
    return refreshed(spark, raw_dir).warehouse("dim_product")


def fact_order_items(spark, raw_dir):
    return refreshed(spark, raw_dir).warehouse("fact_order_items")


def load_warehouse(spark, raw_dir):
    """Stage and clean into a fresh store, build the calendar, then run the
    warehouse load; ``(table_name, row_count)``."""
    jobs = fresh_jobs(spark, raw_dir, "warehouse")
    jobs.ingest(tables=STAR_INPUTS + ["categories"])
    run_concurrently([lambda t=t: jobs.clean_job(t) for t in STAR_INPUTS], jobs.parallelism)
    jobs.calendar_job()
    return jobs.load_warehouse()


def fact_layout(spark, raw_dir):
    return refreshed(spark, raw_dir).layout_fact()


def sales_view(spark, raw_dir):
    return refreshed(spark, raw_dir).sales_view()


# --------------------------------------------------------------------------- reports

def sales_slice(spark, raw_dir):
    return refreshed(spark, raw_dir).sliced_view(EXAMPLE_SLICE)


def filter_options(spark, raw_dir):
    return R.filter_options(view(spark, raw_dir), EXAMPLE_OPTIONS)


def executive_kpis(spark, raw_dir):
    return R.executive_kpis(view(spark, raw_dir))


def sliced_executive_kpis(spark, raw_dir):
    return R.executive_kpis(refreshed(spark, raw_dir).sliced_view(EXAMPLE_SLICE))


def monthly_revenue(spark, raw_dir):
    return R.monthly_revenue(view(spark, raw_dir))


def sliced_monthly_revenue(spark, raw_dir):
    return R.monthly_revenue(refreshed(spark, raw_dir).sliced_view(EXAMPLE_SLICE))


def category_performance(spark, raw_dir):
    return R.category_performance(view(spark, raw_dir))


def top_categories(spark, raw_dir):
    return R.top_categories(view(spark, raw_dir), 10)


def top_categories_15(spark, raw_dir):
    return R.top_categories_detail(view(spark, raw_dir), 15)


def customer_state_revenue(spark, raw_dir):
    return R.state_revenue(view(spark, raw_dir), "customer_state")


def top_customer_states(spark, raw_dir):
    return R.top_states(view(spark, raw_dir), "customer_state", 15)


def seller_state_revenue(spark, raw_dir):
    return R.state_revenue(view(spark, raw_dir), "seller_state")


def top_seller_states(spark, raw_dir):
    return R.top_states(view(spark, raw_dir), "seller_state", 15)


def slowest_categories(spark, raw_dir):
    return R.slowest_categories(view(spark, raw_dir), 100)


def top_slowest_categories(spark, raw_dir):
    return R.top_slowest_categories(view(spark, raw_dir), 15, 100)


def monthly_on_time(spark, raw_dir):
    return R.monthly_on_time(view(spark, raw_dir))


def payment_summary(spark, raw_dir):
    return R.payment_summary(clean_job(spark, raw_dir, "payments"))


def daily_revenue(spark, raw_dir):
    return R.daily_revenue(view(spark, raw_dir))


def daily_revenue_by_state(spark, raw_dir):
    return R.daily_revenue_by(view(spark, raw_dir), "customer_state")


# --------------------------------------------------------------------------- profiling

def raw_tables(spark: SparkSession, raw_dir: str) -> dict[str, DataFrame]:
    """The nine raw tables as staged, without the load stamp or file position."""
    from marketlake.schemas import RAW_TABLES

    src = RawSource(raw_dir)
    return {t: src.read(spark, t, with_position=False) for t in RAW_TABLES}


def profile_staging(spark, raw_dir):
    return PR.profile_staging(raw_tables(spark, raw_dir))


def profile_missing(spark, raw_dir):
    return PR.profile_missing(raw_tables(spark, raw_dir))


def profile_types(spark, raw_dir):
    return PR.profile_types(raw_tables(spark, raw_dir))


def profile_duplicates(spark, raw_dir):
    return PR.profile_duplicates(raw_tables(spark, raw_dir))


def profile_numeric(spark, raw_dir):
    return PR.profile_numeric(raw_tables(spark, raw_dir))


def profile_cardinality(spark, raw_dir):
    return PR.profile_cardinality(raw_tables(spark, raw_dir))


def profile_top_values(spark, raw_dir):
    return PR.profile_top_values(raw_tables(spark, raw_dir))


def profile_extremes(spark, raw_dir):
    return PR.profile_extremes(raw_tables(spark, raw_dir))


def profile_histogram(spark, raw_dir):
    return PR.profile_histogram(raw_tables(spark, raw_dir))


def profile_correlation(spark, raw_dir):
    return PR.profile_correlation(raw_tables(spark, raw_dir))


def approx_profile_cardinality(spark, raw_dir):
    return PR.approx_profile_cardinality(raw_tables(spark, raw_dir))


def approx_profile_quartiles(spark, raw_dir):
    return PR.approx_profile_quartiles(raw_tables(spark, raw_dir))


# --------------------------------------------------------------------------- quality

def _staged(spark, raw_dir, tables):
    jobs = LakeJobs(spark, RawSource(raw_dir), Lake(""))
    return {t: jobs.staged_raw(t) for t in tables}


def _cleaned(spark, raw_dir, tables):
    """Cleaned rows computed from the raw feed, before any check, unwritten."""
    needed = set(tables) | ({"categories"} if "products" in tables else set())
    staged_in = _staged(spark, raw_dir, needed)
    return {t: clean_frame(t, staged_in) for t in tables}


def quality_rules_orders(spark, raw_dir):
    return Q.rule_report(_cleaned(spark, raw_dir, ["customers", "sellers", "orders", "order_items"]))


def quality_rules_catalog(spark, raw_dir):
    return Q.rule_report(_cleaned(spark, raw_dir, ["payments", "products", "reviews"]))


def cleaning_audit(spark, raw_dir):
    tables = list(C.AUDIT_STEPS)
    return Q.cleaning_audit(spark, _staged(spark, raw_dir, tables), _cleaned(spark, raw_dir, tables))


def timeline_audit(spark, raw_dir):
    cleaned = _cleaned(spark, raw_dir, ["orders", "reviews"])
    return Q.timeline_audit(cleaned["orders"], cleaned["reviews"])


def header_detail_orphans(spark, raw_dir):
    cleaned = _cleaned(spark, raw_dir, ["order_items", "orders"])
    return Q.header_detail_orphans(cleaned["order_items"], cleaned["orders"])


def translation_fanout_check(spark, raw_dir):
    return C.translation_fanout(RawSource(raw_dir).read(spark, "raw_categories", with_position=False))


def raw_key_duplicates(spark, raw_dir):
    return Q.raw_key_duplicates(spark, raw_tables(spark, raw_dir))


def orphan_fact_keys(spark, raw_dir):
    """Foreign keys of the fact rows as the fact job computes them (before its
    checks, which orphans would stop) against the dimensions."""
    jobs = prepare_star(fresh_jobs(spark, raw_dir, "orphans"))
    customers, products, sellers = W.dim_customer(jobs.clean("customers")), W.dim_product(jobs.clean("products")), W.dim_seller(jobs.clean("sellers"))
    fact = W.fact_rows(jobs.clean("order_items"), jobs.clean("orders"), customers, products, sellers)
    return W.orphan_keys(fact, customers, products, sellers, jobs.warehouse("dim_date"))


# --------------------------------------------------------------------------- analyses

def _purchases(spark, raw_dir):
    jobs = refreshed(spark, raw_dir)
    return A.customer_purchases(jobs.warehouse("fact_order_items"), jobs.warehouse("dim_customer"),
                                jobs.warehouse("dim_date"))


def rfm_segments(spark, raw_dir):
    return A.rfm_segments(_purchases(spark, raw_dir))


def rfm_segment_summary(spark, raw_dir):
    return A.rfm_segment_summary(A.rfm_segments(_purchases(spark, raw_dir)))


def ab_test_readout(spark, raw_dir):
    return A.ab_test_readout(_purchases(spark, raw_dir))


def _daily(spark, raw_dir):
    return R.daily_revenue(view(spark, raw_dir))


def revenue_forecast(spark, raw_dir):
    return A.trend_weekday_forecast(_daily(spark, raw_dir))


def category_revenue_forecast(spark, raw_dir):
    by_cat = R.daily_revenue_by(view(spark, raw_dir), "product_category_name_english")
    return A.trend_weekday_forecast(by_cat, ["product_category_name_english"])


def forecast_accuracy(spark, raw_dir):
    return A.forecast_accuracy(_daily(spark, raw_dir))


def fourier_revenue_forecast(spark, raw_dir):
    return A.fourier_forecast(_daily(spark, raw_dir))


def changepoint_seasonal_forecast(spark, raw_dir):
    return A.changepoint_forecast(_daily(spark, raw_dir))


# --------------------------------------------------------------------------- streaming

def _stream_root(spark: SparkSession, raw_dir: str, table: str, purpose: str) -> str:
    """The folder of a stream's output and progress.  It belongs to the feed, so
    a later call resumes where the last one ended.  A table that is one file is
    another feed once that file is replaced."""
    feed = f"{raw_dir} {RawSource(raw_dir).file_time(spark, table)}"
    return f"{checkpoint_root(spark)}/marketlake-{purpose}-{hashlib.sha256(feed.encode()).hexdigest()[:16]}"


def _stream_dirs(spark, raw_dir, table, purpose):
    root = _stream_root(spark, raw_dir, table, purpose)
    return f"{root}/out", f"{root}/checkpoint"


def stream_ingest_orders(spark, raw_dir):
    """Append arriving orders to the staging table ``orders``."""
    root = _stream_root(spark, raw_dir, "raw_orders", "stream-ingest")
    lake, version = Lake(root), "stream"
    ST.stream_ingest(spark, RawSource(raw_dir), "raw_orders", f"{lake.table_dir('staging', 'orders')}/{version}", f"{root}/checkpoint")
    if not lake.exists(spark, "staging", "orders"):
        lake.commit(spark, "staging", "orders", version)
    return lake.read(spark, "staging", "orders").select(*raw_columns("raw_orders"), LOADED_AT)


def stream_clean_orders(spark, raw_dir):
    out, ckpt = _stream_dirs(spark, raw_dir, "raw_orders", "stream-orders")
    return ST.stream_clean_orders(spark, RawSource(raw_dir), out, ckpt)


def stream_clean_order_items(spark, raw_dir):
    out, ckpt = _stream_dirs(spark, raw_dir, "raw_order_items", "stream-items")
    return ST.stream_clean_order_items(spark, RawSource(raw_dir), out, ckpt)


def stream_daily_revenue(spark, raw_dir):
    out, ckpt = _stream_dirs(spark, raw_dir, "raw_order_items", "stream-daily")
    orders = refreshed(spark, raw_dir).clean("orders")
    return ST.stream_daily_revenue(spark, RawSource(raw_dir), orders, out, ckpt)


def approx_product_imputation(spark, raw_dir):
    """Clean products with approximate group medians (bounded memory per category)."""
    staged_in = _staged(spark, raw_dir, ["products", "categories"])
    C.require_single_translations(staged_in["categories"])
    return clean_frame("products", staged_in, median="approx")


def review_delivery_impact(spark, raw_dir):
    """Review scores by the delivery outcome of the reviewed order."""
    return R.review_delivery_impact(clean_job(spark, raw_dir, "reviews"), refreshed(spark, raw_dir).clean("orders"))


# --------------------------------------------------------------------------- customers, sellers, routes, payments

def _clean(spark, raw_dir, *tables):
    """Cleaned and validated tables, in the order asked for."""
    jobs = fresh_jobs(spark, raw_dir, "clean")
    jobs.ingest(tables=list(tables))
    run_concurrently([lambda t=t: jobs.clean_job(t) for t in tables], jobs.parallelism)
    return [jobs.clean(t) for t in tables]


def customer_address_history(spark, raw_dir):
    """The addresses of each person and when each was valid."""
    return IN.address_history(*_clean(spark, raw_dir, "orders", "customers"))


def customer_cohort_retention(spark, raw_dir):
    """How many customers buy again, by the month of their first purchase."""
    jobs = refreshed(spark, raw_dir)
    return IN.cohort_retention(jobs.warehouse("fact_order_items"), jobs.warehouse("dim_customer"), jobs.warehouse("dim_date"))


def seller_scorecard(spark, raw_dir):
    """Sales, punctuality and reviews of every seller."""
    return IN.seller_scorecard(*_clean(spark, raw_dir, "order_items", "orders", "reviews"))


def shipping_lane_performance(spark, raw_dir):
    """Distance, freight and delivery from each seller state to each customer state."""
    jobs = refreshed(spark, raw_dir)
    return IN.shipping_lanes(jobs.warehouse("fact_order_items"), jobs.warehouse("dim_customer"), jobs.warehouse("dim_seller"),
                             RawSource(raw_dir).read(spark, "raw_geolocation", with_position=False))


def category_affinity(spark, raw_dir):
    """Categories that are bought together."""
    return IN.category_affinity(view(spark, raw_dir))


def order_payment_reconciliation(spark, raw_dir):
    """What each order cost against what was paid."""
    return IN.payment_reconciliation(*_clean(spark, raw_dir, "order_items", "payments", "orders"))


def payment_item_allocation(spark, raw_dir):
    """Every payment split over the items of its order."""
    return IN.payment_allocation(*_clean(spark, raw_dir, "payments", "order_items"))


def order_backlog(spark, raw_dir):
    """Open and overdue orders at the end of every day."""
    return IN.order_backlog(*_clean(spark, raw_dir, "orders"))


def dashboard_cube(spark, raw_dir):
    """The headline figures for every selection of the dashboard, kept as the
    warehouse table ``sales_cube``."""
    jobs = refreshed(spark, raw_dir)
    jobs.lake.overwrite(R.sales_cube(jobs.dashboard_view()), "warehouse", "sales_cube")
    return jobs.lake.read(spark, "warehouse", "sales_cube")


def review_complaint_terms(spark, raw_dir):
    """The words of bad reviews."""
    return IN.complaint_terms(*_clean(spark, raw_dir, "reviews"))


def low_review_risk(spark, raw_dir):
    """The chance of a bad review for every delivered order purchased since 2022."""
    return review_risk.low_review_risk(*_clean(spark, raw_dir, "orders", "order_items", "reviews"), rated_from=date(2022, 1, 1))


def product_size_repairs(spark, raw_dir):
    """Missing and invalid product sizes and where their replacements come from."""
    return IN.size_repairs(_staged(spark, raw_dir, ["products"])["products"])
