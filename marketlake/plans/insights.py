"""Questions about customers, sellers, routes, baskets, payments and open orders.

All functions take clean or warehouse tables and return small or keyed tables.
Money is summed as decimals; shares and means are NULL where nothing counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from marketlake.functions.numbers import nan_to_null
from marketlake.functions.text import normalize_lower
from marketlake.operators.dedup import keep_first
from marketlake.plans.cleaning import PRODUCT_SIZES, UNKNOWN
from marketlake.schemas import POSITION

CENTS = "decimal(20,2)"
EARTH_KM = 6371.0


def _mean(value: Column) -> Column:
    return F.try_divide(F.sum(value).cast("double"), F.count(value))


def _rate(flag: Column) -> Column:
    """Percent of the rows with a non-NULL flag where it is true."""
    return F.try_divide(100.0 * F.count_if(flag), F.count(flag))


# --------------------------------------------------------------------------- customers

def address_history(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """The addresses of each person with the time in which each was valid.  A
    person's orders in purchase order start a new version whenever the address
    differs from the one before, also when it is an old one again."""
    address = F.struct("customer_zip_code_prefix", "customer_city", "customer_state")
    used = (orders.where(F.col("order_purchase_timestamp").isNotNull()).select("order_id", "customer_id", "order_purchase_timestamp")
            .join(customers.select("customer_id", "customer_unique_id", address.alias("address")), "customer_id"))
    in_order = Window.partitionBy("customer_unique_id").orderBy("order_purchase_timestamp", "order_id")
    moved = ~F.col("address").eqNullSafe(F.lag("address").over(in_order))
    versions = used.withColumn("moved", moved.cast("int")).withColumn("version", F.sum("moved").over(in_order).cast("int"))
    spans = versions.groupBy("customer_unique_id", "version").agg(
        F.first("address").alias("address"), F.min("order_purchase_timestamp").alias("valid_from"), F.count(F.lit(1)).alias("order_count"))
    following = F.lead("valid_from").over(Window.partitionBy("customer_unique_id").orderBy("version"))
    return spans.withColumn("valid_to", following).select(
        "customer_unique_id", "version", "address.*", "valid_from", "valid_to",
        (F.lead("version").over(Window.partitionBy("customer_unique_id").orderBy("version")).isNull()).alias("is_current"), "order_count")


def cohort_retention(fact: DataFrame, customers: DataFrame, calendar: DataFrame) -> DataFrame:
    """Customers by the month of their first purchase: how many of them buy in
    each month from then on, and for how much."""
    bought = (fact.select("customer_key", "purchase_date_key", "total_item_value")
              .join(customers.select("customer_key", "customer_unique_id"), "customer_key")
              .join(calendar.select(F.col("date_key").alias("purchase_date_key"), F.trunc("full_date", "month").alias("month")), "purchase_date_key")
              .groupBy("customer_unique_id", "month").agg(F.sum("total_item_value").alias("revenue")))
    first = F.min("month").over(Window.partitionBy("customer_unique_id"))
    months = (bought.withColumn("cohort_month", first)
              .withColumn("month_number", ((F.year("month") - F.year("cohort_month")) * 12 + F.month("month") - F.month("cohort_month")).cast("int"))
              .groupBy("cohort_month", "month_number").agg(F.count(F.lit(1)).alias("active_customers"), F.sum("revenue").cast(CENTS).alias("revenue")))
    size = F.max(F.when(F.col("month_number") == 0, F.col("active_customers"))).over(Window.partitionBy("cohort_month"))
    return months.withColumn("cohort_size", size).select(
        "cohort_month", "month_number", "cohort_size", "active_customers",
        (100.0 * F.col("active_customers") / F.col("cohort_size")).alias("retention_rate"), "revenue")


# --------------------------------------------------------------------------- sellers and routes

def seller_scorecard(items: DataFrame, orders: DataFrame, reviews: DataFrame) -> DataFrame:
    """Sales, hand-over, delivery and reviews per seller.  Items are first summed
    per seller and order, so that a review counts once for each seller in its
    order, and a seller with many items is spread over many tasks."""
    steps = orders.select("order_id", "order_delivered_carrier_date", "order_delivered_customer_date", "delivered_on_time")
    late = F.col("order_delivered_carrier_date") > F.col("shipping_limit_date")
    per_order = items.join(steps, "order_id").groupBy("seller_id", "order_id").agg(
        F.count(F.lit(1)).alias("items"), F.sum(F.col("total_item_value").cast(CENTS)).alias("revenue"),
        F.count_if(late).alias("late"), F.count(late).alias("sent"),
        F.count_if(F.col("order_delivered_customer_date").isNotNull()).alias("delivered"),
        F.count_if(F.col("order_delivered_customer_date").isNotNull() & F.col("delivered_on_time")).alias("on_time"))
    scores = reviews.groupBy("order_id").agg(F.count(F.lit(1)).alias("reviews"), F.count("review_score").alias("scored"), F.sum("review_score").alias("score"))
    return per_order.join(scores, "order_id", "left").groupBy("seller_id").agg(
        F.sum("items").alias("item_count"), F.count(F.lit(1)).alias("order_count"), F.sum("revenue").cast(CENTS).alias("revenue"),
        F.try_divide(100.0 * F.sum("late"), F.sum("sent")).alias("late_dispatch_rate"),
        F.try_divide(100.0 * F.sum("on_time"), F.sum("delivered")).alias("on_time_rate"),
        F.coalesce(F.sum("reviews"), F.lit(0)).cast("bigint").alias("review_count"),
        F.try_divide(F.sum("score").cast("double"), F.sum("scored")).alias("avg_review_score"))


def zip_positions(geolocation: DataFrame) -> DataFrame:
    """``(zip, lat, lng)``: the median position of each zip prefix, rows that
    repeat counted once, so that a few far-off points don't move it."""
    return geolocation.distinct().groupBy(F.col("geolocation_zip_code_prefix").alias("zip")).agg(
        F.median("geolocation_lat").alias("lat"), F.median("geolocation_lng").alias("lng")).where("zip is not null")


def great_circle_km(lat1: Column, lng1: Column, lat2: Column, lng2: Column) -> Column:
    """Distance on a sphere, by the haversine formula."""
    lat, lng = F.radians(lat2 - lat1) / 2, F.radians(lng2 - lng1) / 2
    part = F.pow(F.sin(lat), 2) + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * F.pow(F.sin(lng), 2)
    return 2 * EARTH_KM * F.asin(F.sqrt(F.least(part, F.lit(1.0))))


def shipping_lanes(fact: DataFrame, customers: DataFrame, sellers: DataFrame, geolocation: DataFrame) -> DataFrame:
    """Items, distance, freight, delivery time and punctuality from each seller
    state to each customer state.  Items whose places aren't known count in
    everything but the distance."""
    places = zip_positions(geolocation)

    def placed(dimension: DataFrame, who: str) -> DataFrame:
        at = places.select(F.col("zip").alias(f"{who}_zip_code_prefix"), F.col("lat").alias(f"{who}_lat"), F.col("lng").alias(f"{who}_lng"))
        return dimension.select(f"{who}_key", f"{who}_state", f"{who}_zip_code_prefix").join(at, f"{who}_zip_code_prefix", "left").drop(f"{who}_zip_code_prefix")

    km = great_circle_km(F.col("seller_lat"), F.col("seller_lng"), F.col("customer_lat"), F.col("customer_lng"))
    delivered = F.col("delivery_date_key").isNotNull()
    return (fact.select("customer_key", "seller_key", "freight_value", "days_to_deliver", "delivery_date_key", "delivered_on_time")
            .join(placed(customers, "customer"), "customer_key").join(placed(sellers, "seller"), "seller_key").withColumn("km", km)
            .groupBy("seller_state", "customer_state").agg(
                F.count(F.lit(1)).alias("item_count"), F.count("km").alias("located_items"), F.avg("km").alias("avg_distance_km"),
                _mean(F.col("freight_value")).alias("avg_freight_value"), _mean(F.when(delivered, F.col("days_to_deliver"))).alias("avg_days_to_deliver"),
                _rate(F.when(delivered, F.col("delivered_on_time"))).alias("on_time_rate")))


# --------------------------------------------------------------------------- baskets and payments

def category_affinity(view: DataFrame) -> DataFrame:
    """Categories bought together in one order.  Each order sends its pairs, its
    categories and itself to one count, so the sales are read and grouped once;
    what is joined afterwards has one row per pair of categories."""
    category = "product_category_name_english"
    baskets = view.groupBy("order_id").agg(F.array_sort(F.collect_set(category)).alias("basket"))
    counts = baskets.select(F.explode(F.expr("""concat(
        flatten(transform(basket, (x, i) -> transform(slice(basket, i + 2, size(basket)), y -> struct(x as a, y as b)))),
        transform(basket, x -> struct(x as a, string(null) as b)), array(struct(string(null) as a, string(null) as b)))""")).alias("p")).groupBy("p.a", "p.b").agg(
        F.count(F.lit(1)).alias("orders"))
    single = counts.where("a is not null and b is null")
    total = counts.where("a is null").select(F.col("orders").alias("all_orders"))
    pairs = (counts.where("b is not null").join(single.select("a", F.col("orders").alias("orders_a")), "a")
             .join(single.select(F.col("a").alias("b"), F.col("orders").alias("orders_b")), "b").join(F.broadcast(total)))
    both = F.col("orders").cast("double")
    return pairs.select(
        F.col("a").alias("category_a"), F.col("b").alias("category_b"), F.col("orders").alias("pair_orders"), (both / F.col("all_orders")).alias("support"),
        (both / F.col("orders_a")).alias("confidence_a_to_b"), (both / F.col("orders_b")).alias("confidence_b_to_a"),
        (both / F.col("all_orders") / (F.col("orders_a") / F.col("all_orders") * (F.col("orders_b") / F.col("all_orders")))).alias("lift"))


def payment_reconciliation(items: DataFrame, payments: DataFrame, orders: DataFrame) -> DataFrame:
    """What each order's items cost against what was paid for it.  Both sides are
    summed in one grouping, so neither multiplies the other."""
    none = F.lit(None).cast(CENTS)
    amounts = items.select("order_id", F.col("total_item_value").cast(CENTS).alias("item"), none.alias("payment")).unionByName(
        payments.select("order_id", none.alias("item"), F.col("payment_value").cast(CENTS).alias("payment")))
    zero = F.lit(0).cast(CENTS)
    sums = amounts.groupBy("order_id").agg(
        F.coalesce(F.sum("item").cast(CENTS), zero).alias("item_total"), F.coalesce(F.sum("payment").cast(CENTS), zero).alias("payment_total"),
        F.count("item").alias("items"), F.count("payment").alias("payments"))
    difference = F.col("payment_total") - F.col("item_total")
    result = (F.when(F.col("items") == 0, "no_items").when(F.col("payments") == 0, "no_payment")
              .when(difference == 0, "matched").when(difference < 0, "underpaid").otherwise("overpaid"))
    return sums.join(orders.select("order_id", "order_status"), "order_id", "left").select(
        "order_id", "order_status", "item_total", "payment_total", difference.cast(CENTS).alias("difference"), result.alias("result"))


def payment_allocation(payments: DataFrame, items: DataFrame) -> DataFrame:
    """Each payment split over the items of its order in proportion to their
    totals.  An item gets the difference of two rounded running shares, so the
    parts of a payment add up to it to the cent."""
    def cents(column: str) -> Column:
        return (F.col(column).cast(CENTS) * 100).cast("decimal(20,0)")

    ahead = Window.partitionBy("order_id").orderBy("order_item_id")
    whole = Window.partitionBy("order_id")
    shares = (items.select("order_id", "order_item_id", cents("total_item_value").alias("value"))
              .select("order_id", "order_item_id", "value", F.sum("value").over(ahead).cast("decimal(16,0)").alias("upto"), F.sum("value").over(whole).cast("decimal(16,0)").alias("all")))
    paid = payments.select("order_id", "payment_sequential", "payment_type", cents("payment_value").alias("paid")).join(shares, "order_id", "left")
    share = "(2 * cast(paid as decimal(18, 0)) * ({}) + `all`) div (2 * `all`)".format
    part = F.expr(f"case when order_item_id is null then bigint(paid) else {share('upto')} - {share('cast(upto - value as decimal(16, 0))')} end")
    return paid.select("order_id", "payment_sequential", "order_item_id", "payment_type", (part.cast("decimal(20,0)") / 100).cast(CENTS).alias("allocated_value"))


# --------------------------------------------------------------------------- reviews

#: A letter and all letters and combining marks after it, in any script.
WORD = r"\p{L}[\p{L}\p{M}]*"


def complaint_terms(reviews: DataFrame) -> DataFrame:
    """How often each word of review titles and messages comes with one or two
    stars.  A review counts once for each of its words."""
    low = F.col("review_score") <= 2
    written = reviews.where("review_comment_title is not null or review_comment_message is not null")
    found = F.regexp_extract_all(F.concat_ws("\n", "review_comment_title", "review_comment_message"), F.lit(WORD), F.lit(0))
    terms = written.select("review_score", F.explode(F.array_distinct(F.transform(found, F.lower))).alias("word")).groupBy("word").agg(
        F.count(F.lit(1)).alias("review_count"), F.count_if(low).alias("low_review_count"), _mean(F.col("review_score")).alias("avg_review_score"))
    overall = written.agg((F.count_if(low) / F.count(F.lit(1))).alias("low_share"))  # one row
    return terms.join(F.broadcast(overall)).select(
        "word", "review_count", "low_review_count", "avg_review_score",
        F.try_divide(F.col("low_review_count") / F.col("review_count"), F.col("low_share")).alias("lift"))


# --------------------------------------------------------------------------- open orders and product repairs

def order_backlog(orders: DataFrame) -> DataFrame:
    """For every day, how many orders were open at its end, at which step they
    waited and how many were overdue.  An order adds one on the day it enters a
    step and takes one on the day it leaves it, so its cost doesn't depend on how
    long it is open; running sums over the days give the counts."""
    bought, approved, sent, delivered, due = (F.to_date(f"order_{step}") for step in (
        "purchase_timestamp", "approved_at", "delivered_carrier_date", "delivered_customer_date", "estimated_delivery_date"))
    real = ~F.col("order_status").isin("canceled", "unavailable") & ~((F.col("order_status") == "delivered") & F.col("order_delivered_customer_date").isNull())
    counted = orders.where(F.col("order_purchase_timestamp").isNotNull() & real)
    never = F.lit("9999-12-31").cast("date")
    bought, approved, sent, delivered, due = bought, *(F.coalesce(step, never) for step in (approved, sent, delivered, due))
    spans = {"open_orders": (bought, delivered), "awaiting_approval": (bought, F.least(delivered, approved, sent)),
             "awaiting_carrier": (F.greatest(bought, approved), F.least(delivered, sent)), "in_transit": (F.greatest(bought, sent), delivered),
             "overdue_orders": (F.greatest(bought, due), delivered)}
    steps = F.array(*[F.struct(F.lit(name).alias("name"), day.alias("full_date"), F.when(start < end, change).otherwise(0).alias("change"))
                      for name, (start, end) in spans.items() for day, change in ((start, 1), (end, -1))],
                    F.struct(F.lit("bought").alias("name"), bought.alias("full_date"), F.lit(1).alias("change")))
    changes = counted.select(F.explode(steps).alias("s")).groupBy("s.full_date").agg(
        *[F.sum(F.when(F.col("s.name") == name, F.col("s.change"))).alias(name) for name in (*spans, "bought")])
    ends = changes.where("bought > 0").agg(F.min("full_date").alias("lo"), F.max("full_date").alias("hi")).where("lo is not null")
    days = ends.select(F.explode(F.sequence("lo", "hi")).alias("full_date"))
    by_day = Window.orderBy("full_date")  # one row per day
    return days.join(changes, "full_date", "left").select(
        "full_date", *[F.coalesce(F.sum(name).over(by_day), F.lit(0)).cast("bigint").alias(name) for name in ("open_orders", "awaiting_approval", "awaiting_carrier", "in_transit", "overdue_orders")])


def size_repairs(products: DataFrame) -> DataFrame:
    """Per physical size of the staged products, the missing and invalid values
    that cleaning finds, and whether the median of the category or that of all
    products replaces them.  Only counts per category are needed for that."""
    first = keep_first(products, ["product_id"], POSITION)
    sizes = F.explode(F.array(*[F.struct(F.lit(c).alias("size_column"), nan_to_null(F.col(c)).alias("value")) for c in PRODUCT_SIZES])).alias("s")
    per_category = first.select(F.coalesce(normalize_lower(F.col("product_category_name")), F.lit(UNKNOWN)).alias("category"), sizes).groupBy("category", "s.size_column").agg(
        F.count(F.lit(1)).alias("products"), F.count_if(F.col("s.value").isNull()).alias("missing"), F.count_if(F.col("s.value") <= 0).alias("invalid"))
    bad = F.col("missing") + F.col("invalid")
    return per_category.groupBy("size_column").agg(*[F.coalesce(F.sum(value), F.lit(0)).cast("bigint").alias(name) for name, value in {
        "products": F.col("products"), "missing_values": F.col("missing"), "invalid_values": F.col("invalid"),
        "filled_from_category": F.when(bad < F.col("products"), bad), "filled_from_all": F.when(bad == F.col("products"), bad)}.items()])
