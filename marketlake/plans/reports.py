"""Sales, delivery and payment reports over the sales view.

Revenue is always the sum of ``total_item_value``: freight included, every
order status counted.  Money is summed as decimals, so totals do not depend
on how the rows are partitioned; means are exact sums divided by counts.
Each report is one aggregation: partial aggregates are computed before the
shuffle, so a busy month, category or state costs no more than a quiet one.
Reports return sets keyed by their group columns; only top-k reports sort
(as a single take-ordered step), so no report pays for a global sort.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from marketlake.functions.numbers import safe_ratio
from marketlake.functions.time import month_label



def _revenue() -> Column:
    return F.col("total_item_value")


def _delivered() -> Column:
    """Delivered means the fact has a delivery date key; the status is ignored."""
    return F.col("delivery_date_key").isNotNull()



def mean(c: Column) -> Column:
    """Exact mean over non-NULL values: the (decimal) sum divided by the count."""
    return F.try_divide(F.sum(c).cast("double"), F.count(c).cast("double"))


def rate(flag: Column, among: Column | None = None) -> Column:
    """100 times the share of rows with ``flag`` true among rows with ``among``
    true (all rows when ``among`` is None); 0 when there are no such rows."""
    base = F.lit(True) if among is None else among
    hits = F.count_if(base & F.coalesce(flag, F.lit(False)))
    return F.coalesce(F.try_divide(hits.cast("double") * 100.0, F.count_if(base).cast("double")), F.lit(0.0))


# --------------------------------------------------------------------------- slicing

@dataclass(frozen=True)
class SalesFilters:
    """The sidebar filters.  An empty list applies no filter; the date range
    applies only when both ends are given.  Matching is exact."""

    start: date | None = None
    end: date | None = None
    years: Sequence[int] = field(default_factory=tuple)
    categories: Sequence[str] = field(default_factory=tuple)
    customer_states: Sequence[str] = field(default_factory=tuple)
    seller_states: Sequence[str] = field(default_factory=tuple)


def sales_slice(view: DataFrame, filters: SalesFilters) -> DataFrame:
    """Filter by purchase date range, year, category, customer state and seller
    state, in that order.  The filters reach the fact scan and the dimension
    scans as pushed predicates."""
    df = view
    if filters.start is not None and filters.end is not None:
        df = df.where(F.col("full_date").between(F.lit(filters.start), F.lit(filters.end)))
    for column, values in (("year", filters.years), ("product_category_name_english", filters.categories),
                           ("customer_state", filters.customer_states), ("seller_state", filters.seller_states)):
        if values:
            df = df.where(F.col(column).isin(list(values)))
    return df


def filter_options(view: DataFrame, filters: SalesFilters) -> DataFrame:
    """The choices each filter offers, each list computed after the filters
    before it: date bounds of the whole view, years after the date range,
    categories after the years, customer states after the categories and
    seller states after the customer states.  ``(filter_name, value)``."""
    passes = F.lit(True)
    if filters.start is not None and filters.end is not None:
        passes = F.col("full_date").between(F.lit(filters.start), F.lit(filters.end))
    steps = (("year", "year", filters.years), ("category", "product_category_name_english", filters.categories),
             ("customer_state", "customer_state", filters.customer_states),
             ("seller_state", "seller_state", filters.seller_states))
    day = F.date_format("full_date", "yyyy-MM-dd")
    offers = [F.struct(F.lit("date").alias("name"), day.alias("value"))]
    for name, column, chosen in steps:
        offers.append(F.struct(F.lit(name).alias("name"), F.when(passes, F.col(column).cast("string")).alias("value")))
        if chosen:
            passes = passes & F.col(column).isin(list(chosen))
    # One pass: every row offers a value to each list that its own filters leave it in.
    offered = view.select(F.explode(F.array(*offers)).alias("o")).select("o.*").where(F.col("value").isNotNull())
    is_date = F.col("name") == "date"
    ends = offered.groupBy("name", F.when(~is_date, F.col("value")).alias("kept")).agg(F.min("value").alias("lo"), F.max("value").alias("hi"))
    both = F.array(F.struct(F.lit("min_date").alias("filter_name"), F.col("lo").alias("value")),
                   F.struct(F.lit("max_date").alias("filter_name"), F.col("hi").alias("value")))
    one = F.array(F.struct(F.col("name").alias("filter_name"), F.col("lo").alias("value")))
    return ends.select(F.explode(F.when(is_date, both).otherwise(one)).alias("o")).select("o.*")


# --------------------------------------------------------------------------- headline figures

def executive_kpis(view: DataFrame) -> DataFrame:
    """Revenue, distinct orders, items, average order value, delivered and
    undelivered items, average delivery days and on-time rate, in one
    aggregation.  Delivery figures count items."""
    agg = view.agg(
        F.sum(_revenue()).alias("total_revenue"),
        F.count_distinct("order_id").alias("total_orders"),
        F.count(F.lit(1)).alias("items_sold"),
        F.count_if(_delivered()).alias("delivered_items"),
        F.count_if(~_delivered()).alias("undelivered_items"),
        mean(F.when(_delivered(), F.col("days_to_deliver"))).alias("avg_days_to_deliver"),
        rate(F.col("delivered_on_time"), _delivered()).alias("on_time_rate"),
    )
    return agg.select(
        F.coalesce(F.col("total_revenue"), F.lit(0).cast("decimal(20,2)")).cast("decimal(20,2)").alias("total_revenue"),
        "total_orders", "items_sold",
        safe_ratio(F.col("total_revenue"), F.col("total_orders")).alias("avg_order_value"),
        "delivered_items", "undelivered_items", "avg_days_to_deliver", "on_time_rate",
    )


CUBE_CHOICES = ["year", "product_category_name_english", "customer_state", "seller_state"]


def sales_cube(view: DataFrame) -> DataFrame:
    """The headline figures for every choice of year, category, customer state
    and seller state; NULL where a choice is left open.

    The items are shuffled once, by order.  An order has one year and one
    customer, so only its categories and seller states can repeat it within a
    selection.  It is therefore marked once per category, once per seller state,
    once per pair of both and once in all.  These marks add up like money does:
    the sixteen kinds of selection are summed from one row per combination of
    choices, not from the items."""
    category, seller = "product_category_name_english", "seller_state"
    lines = view.select("order_id", *CUBE_CHOICES, "total_item_value", "delivery_date_key", "days_to_deliver", "delivered_on_time").repartition("order_id")
    days = F.when(_delivered(), F.col("days_to_deliver"))
    sums = {"total_revenue": F.sum(_revenue()), "items_sold": F.count(F.lit(1)), "delivered_items": F.count_if(_delivered()),
            "on_time": F.count_if(_delivered() & F.col("delivered_on_time")), "days": F.sum(days), "timed": F.count(days)}
    per_order = lines.groupBy("order_id", *CUBE_CHOICES).agg(*[value.alias(name) for name, value in sums.items()])

    def first(among: list[str], by: list[str]) -> Column:
        return (F.row_number().over(Window.partitionBy("order_id", *among).orderBy(*by)) == 1).cast("bigint")

    marks = {"orders": first([], [category, seller]), "orders_by_category": first([category], [seller]),
             "orders_by_seller": first([seller], [category]), "orders_by_both": F.lit(1).cast("bigint")}
    cells = per_order.withColumns(marks).groupBy(*CUBE_CHOICES).agg(*[F.sum(name).alias(name) for name in (*sums, *marks)])
    cube = cells.cube(*CUBE_CHOICES).agg(
        *[F.sum(name).alias(name) for name in (*sums, *marks)], F.grouping(category).alias("any_category"), F.grouping(seller).alias("any_seller"))
    orders = (F.when((F.col("any_category") == 1) & (F.col("any_seller") == 1), F.col("orders")).when(F.col("any_seller") == 1, F.col("orders_by_category"))
              .when(F.col("any_category") == 1, F.col("orders_by_seller")).otherwise(F.col("orders_by_both")))
    return cube.withColumn("total_orders", orders).select(
        *CUBE_CHOICES, F.col("total_revenue").cast("decimal(20,2)").alias("total_revenue"), "total_orders", "items_sold",
        safe_ratio(F.col("total_revenue"), F.col("total_orders")).alias("avg_order_value"),
        "delivered_items", (F.col("items_sold") - F.col("delivered_items")).alias("undelivered_items"),
        F.try_divide(F.col("days").cast("double"), F.col("timed")).alias("avg_days_to_deliver"),
        F.coalesce(F.try_divide(100.0 * F.col("on_time"), F.col("delivered_items")), F.lit(0.0)).alias("on_time_rate"))


def monthly_revenue(view: DataFrame) -> DataFrame:
    """Revenue, distinct orders and mean item value per purchase month; months
    without rows are absent."""
    return (view.groupBy("year", "month_num", "month_name")
            .agg(F.sum(_revenue()).cast("decimal(20,2)").alias("monthly_revenue"),
                 F.count_distinct("order_id").alias("order_count"),
                 mean(_revenue()).alias("avg_item_value"))
            .withColumn("month_label", month_label(F.col("month_name"), F.col("year"))))


def category_performance(view: DataFrame) -> DataFrame:
    """Revenue, distinct orders, items and mean item value per English category."""
    return (view.groupBy("product_category_name_english")
            .agg(F.sum(_revenue()).cast("decimal(20,2)").alias("total_revenue"),
                 F.count_distinct("order_id").alias("order_count"),
                 F.count(F.lit(1)).alias("item_count"),
                 mean(_revenue()).alias("avg_item_value")))


def state_revenue(view: DataFrame, state_column: str) -> DataFrame:
    """Revenue and distinct orders per customer or seller state.  An order
    with items from several seller states counts once in each."""
    return (view.groupBy(state_column)
            .agg(F.sum(_revenue()).cast("decimal(20,2)").alias("total_revenue"),
                 F.count_distinct("order_id").alias("order_count")))


def top_k(df: DataFrame, measure: str, k: int, tie_break: str) -> DataFrame:
    """The ``k`` rows with the largest ``measure`` numbered ``rank`` 1..k.

    The input is one row per group, already aggregated; the sort and limit
    run as a single top-k (each task keeps its k best, then they merge).
    """
    ranked = df.orderBy(F.col(measure).desc_nulls_last(), F.col(tie_break).asc_nulls_last()).limit(k)
    w = Window.orderBy(F.col(measure).desc_nulls_last(), F.col(tie_break).asc_nulls_last())
    return ranked.withColumn("rank", F.row_number().over(w).cast("int")).select("rank", *df.columns)


def top_categories(view: DataFrame, k: int = 10) -> DataFrame:
    perf = category_performance(view).select("product_category_name_english", "total_revenue")
    return top_k(perf, "total_revenue", k, "product_category_name_english")


def top_categories_detail(view: DataFrame, k: int = 15) -> DataFrame:
    return top_k(category_performance(view), "total_revenue", k, "product_category_name_english")


def top_states(view: DataFrame, state_column: str, k: int = 15) -> DataFrame:
    return top_k(state_revenue(view, state_column), "total_revenue", k, state_column)


# --------------------------------------------------------------------------- delivery

def slowest_categories(view: DataFrame, min_items: int = 100) -> DataFrame:
    """Delivered items, mean delivery days and on-time rate per category, for
    categories with at least ``min_items`` delivered items."""
    return (view.where(_delivered()).groupBy("product_category_name_english")
            .agg(F.count(F.lit(1)).alias("item_count"),
                 mean(F.col("days_to_deliver")).alias("avg_days_to_deliver"),
                 rate(F.col("delivered_on_time")).alias("on_time_delivery_rate"))
            .where(F.col("item_count") >= min_items))


def top_slowest_categories(view: DataFrame, k: int = 15, min_items: int = 100) -> DataFrame:
    return top_k(slowest_categories(view, min_items), "avg_days_to_deliver", k, "product_category_name_english")


def monthly_on_time(view: DataFrame) -> DataFrame:
    """Delivered items and on-time rate per purchase month (not delivery month)."""
    return (view.where(_delivered()).groupBy("year", "month_num", "month_name")
            .agg(F.count(F.lit(1)).alias("delivered_items"),
                 rate(F.col("delivered_on_time")).alias("on_time_delivery_rate"))
            .withColumn("month_label", month_label(F.col("month_name"), F.col("year"))))


# --------------------------------------------------------------------------- payments

def payment_summary(payments: DataFrame) -> DataFrame:
    """Per cleaned payment type: records, distinct orders, total and mean
    value, mean installments and installment share.  Reads the payments
    table, never the filtered sales view.  Values are summed as decimals."""
    value = F.col("payment_value").cast("decimal(24,8)")
    return (payments.groupBy("payment_type")
            .agg(F.count(F.lit(1)).alias("payment_records"),
                 F.count_distinct("order_id").alias("order_count"),
                 F.sum(value).cast("double").alias("total_payment_value"),
                 mean(value).alias("avg_payment_value"),
                 mean(F.col("payment_installments")).alias("avg_installments"),
                 rate(F.col("is_installment_payment")).alias("installment_payment_rate")))


# --------------------------------------------------------------------------- daily series

def day_span(view: DataFrame) -> DataFrame:
    """Every day from the earliest to the latest purchase day of the view, as
    a one-column frame.  Its size is the span in days, not the data size."""
    return view.agg(F.min("full_date").alias("lo"), F.max("full_date").alias("hi")).select(
        F.explode(F.sequence("lo", "hi")).alias("full_date"))


def daily_revenue(view: DataFrame) -> DataFrame:
    """Revenue and distinct orders per purchase day, every day of the span
    present, days without sales as 0."""
    daily = view.groupBy("full_date").agg(F.sum(_revenue()).alias("revenue"),
                                           F.count_distinct("order_id").alias("order_count"))
    return (day_span(view).join(daily, "full_date", "left")
            .select("full_date",
                    F.coalesce("revenue", F.lit(0)).cast("decimal(20,2)").alias("revenue"),
                    F.coalesce("order_count", F.lit(0)).cast("bigint").alias("order_count")))


def series_grid(view: DataFrame, key: str) -> DataFrame:
    """Every ``(key, day)`` pair for the keys present in the view and the days
    of the whole view's span, generated per key with ``sequence``.  The grid
    is the output itself; the two span ends are read as scalars."""
    lo, hi = view.agg(F.min("full_date"), F.max("full_date")).first()
    keys = view.select(key).where(F.col(key).isNotNull()).distinct()
    if lo is None:
        return keys.select(key, F.lit(None).cast("date").alias("full_date")).limit(0)
    return keys.select(key, F.explode(F.sequence(F.lit(lo), F.lit(hi))).alias("full_date"))


def daily_revenue_by(view: DataFrame, key: str) -> DataFrame:
    """Daily revenue and distinct orders per value of ``key``, zero-filled over
    the whole view's span."""
    daily = (view.where(F.col(key).isNotNull()).groupBy(key, "full_date")
             .agg(F.sum(_revenue()).alias("revenue"), F.count_distinct("order_id").alias("order_count")))
    return (series_grid(view, key).join(daily, [key, "full_date"], "left")
            .select(key, "full_date",
                    F.coalesce("revenue", F.lit(0)).cast("decimal(20,2)").alias("revenue"),
                    F.coalesce("order_count", F.lit(0)).cast("bigint").alias("order_count")))


# --------------------------------------------------------------------------- reviews

def review_delivery_impact(reviews: DataFrame, orders: DataFrame) -> DataFrame:
    """Review scores by delivery outcome of the reviewed order: 'on_time',
    'late' or 'not_delivered'.  Reviews join their order (reviews of unknown
    orders drop out); per outcome: reviews, distinct orders, mean score, the
    share of scores of 1 or 2, and mean delivery days."""
    outcome = (F.when(F.col("order_delivered_customer_date").isNull(), F.lit("not_delivered"))
               .when(F.col("delivered_on_time"), F.lit("on_time")).otherwise(F.lit("late")))
    joined = reviews.select("order_id", "review_score").join(
        orders.select("order_id", "order_delivered_customer_date", "delivered_on_time", "days_to_deliver"),
        "order_id")
    return (joined.withColumn("delivery_status", outcome).groupBy("delivery_status")
            .agg(F.count(F.lit(1)).alias("reviews"),
                 F.count_distinct("order_id").alias("orders"),
                 mean(F.col("review_score")).alias("avg_review_score"),
                 rate(F.col("review_score") <= 2).alias("low_score_rate"),
                 mean(F.col("days_to_deliver")).alias("avg_days_to_deliver")))


class EmptySliceError(ValueError):
    """The chosen filters select no sales rows."""


def require_rows(sliced: DataFrame) -> DataFrame:
    """Stop when a slice is empty, as the dashboard does before drawing its
    reports; one ``isEmpty`` probe reads at most one row."""
    if sliced.isEmpty():
        raise EmptySliceError("no sales match the chosen filters")
    return sliced
