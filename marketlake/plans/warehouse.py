"""The star schema: calendar, customer, product and seller dimensions, the
order-item fact, its storage layout and the sales view that every sales
report reads.

Dimensions get dense surrogate keys in natural-key order (see
:mod:`marketlake.operators.keys`); the fact is the clean items joined to their
orders with the keys looked up.  Joins start from the fact and leave the
algorithm to the planner: adaptive execution broadcasts a dimension whose
measured size is below the broadcast threshold and otherwise sort-merges,
splitting skewed partitions (one seller holds a large share of the items).
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.functions.time import date_key, day_name, iso_weekday, month_name
from marketlake.operators.keys import dense_key
from marketlake.operators.validate import non_negative, not_null, positive, unique, violations

CALENDAR_START = date(2016, 1, 1)
CALENDAR_END = date(2026, 12, 31)

DIM_DATE_COLUMNS = ["date_key", "full_date", "year", "quarter", "quarter_name", "month_num", "month_name",
                    "week_of_year", "day_of_week", "day_name", "is_weekend", "is_holiday"]
DIM_CUSTOMER_COLUMNS = ["customer_key", "customer_id", "customer_unique_id", "customer_zip_code_prefix",
                        "customer_city", "customer_state", "customer_city_state"]
DIM_SELLER_COLUMNS = ["seller_key", "seller_id", "seller_zip_code_prefix", "seller_city", "seller_state",
                      "seller_city_state"]
SIZES = ["product_weight_g", "product_length_cm", "product_height_cm", "product_width_cm"]
DIM_PRODUCT_COLUMNS = ["product_key", "product_id", "product_category_name", "product_category_name_english",
                       *SIZES, "has_product_metadata"]
FACT_COLUMNS = ["order_item_sk", "order_id", "order_item_id", "customer_key", "product_key", "seller_key",
                "purchase_date_key", "delivery_date_key", "price", "freight_value", "total_item_value",
                "days_to_deliver", "delivered_on_time", "has_timeline_issue"]
SALES_VIEW_COLUMNS = ["order_id", "order_item_id", "full_date", "year", "month_num", "month_name",
                      "product_category_name_english", "customer_state", "customer_city_state", "seller_state",
                      "seller_city_state", "price", "freight_value", "total_item_value", "days_to_deliver",
                      "delivered_on_time", "delivery_date_key", "has_timeline_issue"]
MONEY = "decimal(10,2)"
DAYS = "decimal(10,1)"
#: Ids with their keys that every executor can hold (about 150 bytes each).
MOST_BROADCAST = 1_000_000

# Declared schemas of the warehouse tables; every load is conformed to them,
# so a replaced table keeps its column order and types.
WAREHOUSE_DDL = {
    "dim_date": "date_key int, full_date date, year int, quarter int, quarter_name string, month_num int, "
                "month_name string, week_of_year int, day_of_week int, day_name string, is_weekend boolean, "
                "is_holiday boolean",
    "dim_customer": "customer_key bigint, customer_id string, customer_unique_id string, "
                    "customer_zip_code_prefix int, customer_city string, customer_state string, "
                    "customer_city_state string",
    "dim_product": "product_key bigint, product_id string, product_category_name string, "
                   "product_category_name_english string, product_weight_g decimal(10,2), "
                   "product_length_cm decimal(10,2), product_height_cm decimal(10,2), "
                   "product_width_cm decimal(10,2), has_product_metadata boolean",
    "dim_seller": "seller_key bigint, seller_id string, seller_zip_code_prefix int, seller_city string, "
                  "seller_state string, seller_city_state string",
    "fact_order_items": "order_item_sk bigint, order_id string, order_item_id int, customer_key bigint, "
                        "product_key bigint, seller_key bigint, purchase_date_key int, delivery_date_key int, "
                        "price decimal(10,2), freight_value decimal(10,2), total_item_value decimal(10,2), "
                        "days_to_deliver decimal(10,1), delivered_on_time boolean, has_timeline_issue boolean",
}


def conform(df: DataFrame, table: str) -> DataFrame:
    """``df`` in the declared column order and types of a warehouse table
    (all fields nullable, as constraints are checked by the validations)."""
    from pyspark.sql.types import _parse_datatype_string

    return df.to(_parse_datatype_string(WAREHOUSE_DDL[table]))


# --------------------------------------------------------------------------- calendar

def dim_date(spark: SparkSession, start: date = CALENDAR_START, end: date = CALENDAR_END) -> DataFrame:
    """One row per day from ``start`` to ``end``, both included.

    The week number is ISO, the year is the calendar year (2016-01-01 is in
    year 2016, week 53); the weekday is ISO (Monday = 1); Saturday and Sunday
    are the weekend; no day is a holiday.  The row count is the number of days
    in the range, so the table is small by construction.
    """
    days = spark.range(1).select(
        F.explode(F.sequence(F.lit(start).cast("date"), F.lit(end).cast("date"))).alias("full_date"))
    d = F.col("full_date")
    return days.select(
        date_key(d).alias("date_key"), d,
        F.year(d).alias("year"), F.quarter(d).alias("quarter"),
        F.concat(F.lit("Q"), F.quarter(d).cast("string"), F.lit(" "), F.year(d).cast("string")).alias("quarter_name"),
        F.month(d).alias("month_num"), month_name(d).alias("month_name"),
        F.weekofyear(d).alias("week_of_year"), iso_weekday(d).alias("day_of_week"),
        day_name(d).alias("day_name"), (iso_weekday(d) >= 6).alias("is_weekend"),
        F.lit(False).alias("is_holiday"),
    )


def calendar_span(clean_orders: DataFrame, start: date = CALENDAR_START, end: date = CALENDAR_END) -> tuple[date, date]:
    """The calendar range: the default range widened to every date an order
    carries, so that every fact date key finds its day.  One aggregate row."""
    cols = ["order_purchase_timestamp", "order_approved_at", "order_delivered_carrier_date",
            "order_delivered_customer_date", "order_estimated_delivery_date"]
    row = clean_orders.agg(
        F.least(*[F.min(F.to_date(c)) for c in cols]).alias("lo"),
        F.greatest(*[F.max(F.to_date(c)) for c in cols]).alias("hi"),
    ).first()
    lo = min(start, row["lo"]) if row["lo"] else start
    hi = max(end, row["hi"]) if row["hi"] else end
    return lo, hi


# --------------------------------------------------------------------------- dimensions

def dimension_attributes(name: str, clean: DataFrame) -> DataFrame:
    """The attributes of a dimension, before its rows have keys.  Sizes become
    ``decimal(10,2)`` (half away from zero; a size that does not fit becomes NULL
    and fails validation)."""
    columns = {"dim_customer": DIM_CUSTOMER_COLUMNS, "dim_seller": DIM_SELLER_COLUMNS, "dim_product": DIM_PRODUCT_COLUMNS}[name][1:]
    return clean.select(*[F.col(c).try_cast(MONEY).alias(c) if c in SIZES else c for c in columns])


def dim_customer(clean_customers: DataFrame) -> DataFrame:
    """Distinct customer attribute rows with ``customer_key`` 1..N in
    ``customer_id`` order."""
    return dense_key(dimension_attributes("dim_customer", clean_customers), ["customer_id"], "customer_key", distinct=True).select(*DIM_CUSTOMER_COLUMNS)


def dim_seller(clean_sellers: DataFrame) -> DataFrame:
    """Distinct seller attribute rows with ``seller_key`` 1..N in ``seller_id`` order."""
    return dense_key(dimension_attributes("dim_seller", clean_sellers), ["seller_id"], "seller_key", distinct=True).select(*DIM_SELLER_COLUMNS)


def dim_product(clean_products: DataFrame) -> DataFrame:
    """Distinct product attribute rows with ``product_key`` 1..N in ``product_id`` order."""
    return dense_key(dimension_attributes("dim_product", clean_products), ["product_id"], "product_key", distinct=True).select(*DIM_PRODUCT_COLUMNS)


DIMENSION_RULES = {
    "dim_customer": [unique("customer_id"), unique("customer_key")],
    "dim_seller": [unique("seller_id"), unique("seller_key")],
    "dim_product": [unique("product_id"), unique("product_key")] + not_null(*SIZES),
}


# --------------------------------------------------------------------------- fact

@dataclass
class FactBuild:
    """The fact rows and the row counts observed around the key lookups."""

    fact: DataFrame
    rows_joined: int
    rows_after_lookup: int


def to_every_task(sellers: DataFrame) -> DataFrame:
    """Sellers as the small side of a join, so that the many items of a seller
    stay where they are.  More than ``MOST_BROADCAST`` are left to the planner."""
    return F.broadcast(sellers) if sellers.count() <= MOST_BROADCAST else sellers


def fact_rows(clean_items: DataFrame, clean_orders: DataFrame, customers: DataFrame, products: DataFrame,
              sellers: DataFrame) -> DataFrame:
    """The fact before row keys: items joined to their orders, with the three
    surrogate keys.  Orphan items and itemless orders drop out; every order
    status stays.

    Each key is looked up on the table that holds its id, before the two meet:
    customers once per order instead of once per item, and a looked-up id goes no
    further.  Dimensions too large to broadcast thus shuffle narrow rows."""
    orders = clean_orders.select(
        "order_id", "customer_id",
        date_key(F.col("order_purchase_timestamp")).alias("purchase_date_key"),
        date_key(F.col("order_delivered_customer_date")).alias("delivery_date_key"),
        F.col("days_to_deliver").cast(DAYS).alias("days_to_deliver"), "delivered_on_time", "has_timeline_issue",
    ).join(customers.select("customer_id", "customer_key"), "customer_id", "left").drop("customer_id")
    items = (clean_items
             .select("order_id", "order_item_id", "product_id", "seller_id",
                     *[F.col(c).cast(MONEY).alias(c) for c in ("price", "freight_value", "total_item_value")])
             .join(to_every_task(sellers.select("seller_id", "seller_key")), "seller_id", "left").drop("seller_id")
             .join(products.select("product_id", "product_key"), "product_id", "left").drop("product_id"))
    return items.join(orders, "order_id").select(*FACT_COLUMNS[1:])


def fact_order_items(clean_items: DataFrame, clean_orders: DataFrame, customers: DataFrame, products: DataFrame,
                     sellers: DataFrame) -> FactBuild:
    """Build the fact with ``order_item_sk`` 1..N.  The key step stores the
    rows.  The rows after the key lookups are counted there and compared with
    the items that have an order; counts observed while a plan runs would
    depend on how often its stages run."""
    looked_up = fact_rows(clean_items, clean_orders, customers, products, sellers)
    # Numbered in (order_id, order_item_id) order so a rerun gives the same keys.
    fact = dense_key(looked_up, ["order_id", "order_item_id"], "order_item_sk").select(*FACT_COLUMNS)
    with_order = clean_items.select("order_id").join(clean_orders.select("order_id"), "order_id", "left_semi")
    return FactBuild(fact, with_order.count(), fact.count())


def orphan_keys(fact: DataFrame, customers: DataFrame, products: DataFrame, sellers: DataFrame,
                calendar: DataFrame) -> DataFrame:
    """For each of the five foreign keys: fact rows whose key is not NULL and
    matches no dimension row, and fact rows whose key is NULL.  The fact is read
    once and counted per key before the join, so a key with many rows, or NULL,
    costs no more than another."""
    specs = [("customer_key", "dim_customer", customers, "customer_key"),
             ("product_key", "dim_product", products, "product_key"),
             ("seller_key", "dim_seller", sellers, "seller_key"),
             ("purchase_date_key", "dim_date", calendar, "date_key"),
             ("delivery_date_key", "dim_date", calendar, "date_key")]
    used = fact.select(F.explode(F.array(*[
        F.struct(F.lit(fk).alias("foreign_key"), F.col(fk).cast("bigint").alias("k")) for fk, *_ in specs])).alias("_f")
    ).groupBy("_f.foreign_key", "_f.k").agg(F.count(F.lit(1)).alias("n"))
    known = None
    for fk, _, dim, pk in specs:
        keys = dim.select(F.lit(fk).alias("foreign_key"), F.col(pk).cast("bigint").alias("k"), F.lit(True).alias("known")).distinct()
        known = keys if known is None else known.unionByName(keys)
    counts = used.join(known, ["foreign_key", "k"], "left").groupBy("foreign_key").agg(
        F.sum(F.when(F.col("k").isNotNull() & F.col("known").isNull(), F.col("n"))).alias("orphan_rows"),
        F.sum(F.when(F.col("k").isNull(), F.col("n"))).alias("null_rows"))
    names = fact.sparkSession.createDataFrame([(fk, dimension) for fk, dimension, *_ in specs], "foreign_key string, dimension string")
    return names.join(counts, "foreign_key", "left").select(
        "foreign_key", "dimension", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("orphan_rows", "null_rows")])


FACT_RULES = (not_null("customer_key", "product_key", "seller_key", "purchase_date_key")
              + positive("price", "total_item_value") + non_negative("freight_value"))


def fact_violations(build: FactBuild, customers: DataFrame, products: DataFrame, sellers: DataFrame,
                    calendar: DataFrame) -> DataFrame:
    """Every fact rule as ``(table_name, rule, column_name, violations)``: the
    row count kept through the lookups, non-NULL keys, measure ranges and the
    five foreign keys."""
    spark = build.fact.sparkSession
    rows = violations(build.fact, "fact_order_items", FACT_RULES)
    kept = spark.createDataFrame(
        [("fact_order_items", "row_count_kept", "*", abs(build.rows_joined - build.rows_after_lookup))],
        "table_name string, rule string, column_name string, violations bigint")
    fks = orphan_keys(build.fact, customers, products, sellers, calendar).select(
        F.lit("fact_order_items").alias("table_name"), F.lit("foreign_key").alias("rule"),
        F.col("foreign_key").alias("column_name"), F.col("orphan_rows").alias("violations"))
    return rows.unionByName(kept).unionByName(fks)


# --------------------------------------------------------------------------- layout and view

def with_purchase_month(fact: DataFrame) -> DataFrame:
    return fact.withColumn("purchase_month", (F.col("purchase_date_key") / 100).cast("int"))


LAYOUT_BLOOM_COLUMNS = ["order_id", "customer_key", "product_key", "seller_key"]


def layout_write_options(rows_per_file: int) -> dict[str, str]:
    """Parquet options for the fact layout: bloom filters on the lookup keys
    so a selective key filter skips row groups that cannot match, each sized
    for the distinct keys a file can hold (at most its rows) rather than the
    1 MB default per column and file."""
    ndv = str(max(1000, rows_per_file))
    opts = {}
    for c in LAYOUT_BLOOM_COLUMNS:
        opts["parquet.bloom.filter.enabled#" + c] = "true"
        opts["parquet.bloom.filter.expected.ndv#" + c] = ndv
    opts["parquet.block.size"] = str(64 * 1024 * 1024)
    return opts


def layout_fact(fact: DataFrame, num_partitions: int | None = None) -> DataFrame:
    """Arrange the fact for a write partitioned by purchase month.

    Range partitioning on (month, day, order) spreads a busy month over
    several tasks instead of one, and sorting within the tasks clusters
    purchase days and orders, so min/max statistics prune date and order
    filters; bloom filters cover the other keys.
    """
    n = num_partitions or int(fact.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keys = ["purchase_month", "purchase_date_key", "order_id", "order_item_id"]
    return with_purchase_month(fact).repartitionByRange(n, *keys).sortWithinPartitions(*keys)


def purchase_range(fact: DataFrame, start: date, end: date) -> DataFrame:
    """Fact rows purchased from ``start`` to ``end`` (both included), filtered on
    the fact's own date key -- and on ``purchase_month`` when the fact is laid
    out by month -- so the scan prunes partitions and row groups instead of
    waiting for the join with the calendar."""
    lo, hi = int(start.strftime("%Y%m%d")), int(end.strftime("%Y%m%d"))
    out = fact.where(F.col("purchase_date_key").between(lo, hi))
    if "purchase_month" in fact.columns:
        out = out.where(F.col("purchase_month").between(lo // 100, hi // 100))
    return out


def sales_view(fact: DataFrame, calendar: DataFrame, products: DataFrame, customers: DataFrame,
               sellers: DataFrame, purchased: tuple[date, date] | None = None) -> DataFrame:
    """Inner star join of the fact with the purchase day, product, customer and
    seller; one row per fact row that finds all four.  ``purchased`` restricts
    the fact to a purchase date range before the join."""
    if purchased is not None:
        fact = purchase_range(fact, *purchased)
    return (fact
            .join(calendar.select(F.col("date_key").alias("purchase_date_key"), "full_date", "year", "month_num",
                                  "month_name"), "purchase_date_key")
            .join(products.select("product_key", "product_category_name_english"), "product_key")
            .join(customers.select("customer_key", "customer_state", "customer_city_state"), "customer_key")
            .join(sellers.select("seller_key", "seller_state", "seller_city_state"), "seller_key")
            .select(*SALES_VIEW_COLUMNS))


__all__ = [
    "dim_date", "calendar_span", "dim_customer", "dim_seller", "dim_product", "fact_order_items",
    "fact_violations", "orphan_keys", "layout_fact", "sales_view", "conform",
]
