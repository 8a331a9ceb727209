"""The seven cleaning jobs: staging rows in, one typed, deduplicated,
flagged and validated table out.

Each ``clean_*`` function is a pure DataFrame transformation of the staged
rows (raw columns, ``_loaded_at`` and the raw file position); step order
follows the cleaning rules, because it changes the result (for example, order
items are filtered before deduplication, products are deduplicated first).
``RULES`` holds the checks each table must pass before it is written.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from marketlake.functions.numbers import coerce_number, nan_to_null, round_exact_binary, round_half_even
from marketlake.functions.text import blank_to_null, location_label, normalize_lower, normalize_title, normalize_upper
from marketlake.functions.time import at_or_before, days_between, parse_timestamp, strictly_before
from marketlake.operators.dedup import drop_exact_repeats, keep_first, keep_first_of_few
from marketlake.operators.quantiles import grouped_quantiles
from marketlake.operators.validate import Rule, ValidationError, non_negative, not_null, positive, unique
from marketlake.schemas import LOADED_AT, POSITION
from marketlake.session import stored

REJECT, PASSED = "_reject_reason", "passed"

CUSTOMER_COLUMNS = ["customer_id", "customer_unique_id", "customer_zip_code_prefix", "customer_city",
                    "customer_state", LOADED_AT, "customer_city_state"]
SELLER_COLUMNS = ["seller_id", "seller_zip_code_prefix", "seller_city", "seller_state", LOADED_AT,
                  "seller_city_state"]
ORDER_TIMESTAMPS = ["order_purchase_timestamp", "order_approved_at", "order_delivered_carrier_date",
                    "order_delivered_customer_date", "order_estimated_delivery_date"]
ORDER_TIMELINE_FLAGS = ["approved_before_purchase", "carrier_before_purchase",
                        "customer_delivery_before_purchase", "customer_delivery_before_carrier",
                        "estimated_delivery_before_purchase"]
ORDER_COLUMNS = (["order_id", "customer_id", "order_status"] + ORDER_TIMESTAMPS
                 + [LOADED_AT, "is_approved", "is_delivered_to_carrier", "is_delivered_to_customer"]
                 + ORDER_TIMELINE_FLAGS
                 + ["has_timeline_issue", "days_to_approve", "days_to_carrier", "days_to_deliver",
                    "days_carrier_to_customer", "delivered_on_time"])
ORDER_ITEM_COLUMNS = ["order_id", "order_item_id", "product_id", "seller_id", "shipping_limit_date", "price",
                      "freight_value", LOADED_AT, "total_item_value"]
PAYMENT_COLUMNS = ["order_id", "payment_sequential", "payment_type", "payment_installments", "payment_value",
                   LOADED_AT, "is_installment_payment", "payment_value_per_installment"]
PRODUCT_SIZES = ["product_weight_g", "product_length_cm", "product_height_cm", "product_width_cm"]
PRODUCT_METADATA = ["product_name_lenght", "product_description_lenght", "product_photos_qty"]
PRODUCT_COLUMNS = (["product_id", "product_category_name"] + PRODUCT_METADATA + PRODUCT_SIZES
                   + [LOADED_AT, "is_product_category_missing", "product_category_name_english",
                      "had_missing_physical_dimension", "has_product_metadata"])
REVIEW_BASE = ["review_id", "order_id", "review_score", "review_comment_title", "review_comment_message",
               "review_creation_date", "review_answer_timestamp", LOADED_AT, "has_review_title",
               "has_review_message"]
REVIEW_COLUMNS = REVIEW_BASE + ["answer_before_review_creation", "response_time_days"]

UNKNOWN = "unknown"


# --------------------------------------------------------------------------- customers and sellers

def _clean_party(staged: DataFrame, prefix: str, columns: list[str]) -> DataFrame:
    city, state = f"{prefix}_city", f"{prefix}_state"
    df = staged.withColumns({
        city: normalize_title(F.col(city)),
        state: normalize_upper(F.col(state)),
    }).withColumn(f"{prefix}_city_state", location_label(F.col(city), F.col(state)))
    return keep_first_of_few(df, [f"{prefix}_id"], POSITION).select(*columns)


def clean_customers(staged: DataFrame) -> DataFrame:
    """Title-case cities, upper-case states, add ``'City, ST'``, keep the first
    row per ``customer_id``."""
    return _clean_party(staged, "customer", CUSTOMER_COLUMNS)


def clean_sellers(staged: DataFrame) -> DataFrame:
    """The customer rules applied to sellers, keyed on ``seller_id``."""
    return _clean_party(staged, "seller", SELLER_COLUMNS)


# --------------------------------------------------------------------------- orders

def order_features(df: DataFrame) -> DataFrame:
    """Presence flags, timeline flags, durations and on-time delivery of parsed
    orders.  Row-local, so it can run before or after deduplication."""
    p, a, c, d, e = (F.col(x) for x in ORDER_TIMESTAMPS)
    flags = {
        "approved_before_purchase": strictly_before(a, p),
        "carrier_before_purchase": strictly_before(c, p),
        "customer_delivery_before_purchase": strictly_before(d, p),
        "customer_delivery_before_carrier": strictly_before(d, c),
        "estimated_delivery_before_purchase": strictly_before(e, p),
    }
    return df.withColumns({
        "is_approved": a.isNotNull(),
        "is_delivered_to_carrier": c.isNotNull(),
        "is_delivered_to_customer": d.isNotNull(),
        **flags,
    }).withColumns({
        "has_timeline_issue": _any(F.col(f) for f in ORDER_TIMELINE_FLAGS),
        "days_to_approve": days_between(p, a),
        "days_to_carrier": days_between(p, c),
        "days_to_deliver": days_between(p, d),
        "days_carrier_to_customer": days_between(c, d),
        "delivered_on_time": at_or_before(d, e),
    })


def parse_orders(staged: DataFrame) -> DataFrame:
    return staged.withColumns({t: parse_timestamp(F.col(t)) for t in ORDER_TIMESTAMPS})


def clean_orders(staged: DataFrame) -> DataFrame:
    """Parse the five timestamps, keep the first row per ``order_id``, add
    flags, durations and on-time delivery.  Suspicious rows are kept."""
    first = keep_first_of_few(parse_orders(staged), ["order_id"], POSITION)
    return order_features(first).select(*ORDER_COLUMNS)


# --------------------------------------------------------------------------- order items

def tag_order_items(staged: DataFrame) -> DataFrame:
    """Parse the shipping limit and tag each row with the first filter it
    fails (``bad_price``, ``bad_freight``) or NULL.  NULL and NaN fail both."""
    price, freight = F.col("price"), F.col("freight_value")
    price_ok = F.coalesce((price > 0) & ~F.isnan(price), F.lit(False))
    freight_ok = F.coalesce((freight >= 0) & ~F.isnan(freight), F.lit(False))
    return staged.withColumns({
        "shipping_limit_date": parse_timestamp(F.col("shipping_limit_date")),
        REJECT: F.when(~price_ok, F.lit("bad_price")).when(~freight_ok, F.lit("bad_freight")),
    })


def order_item_total(df: DataFrame) -> DataFrame:
    return df.withColumn("total_item_value", round_half_even(F.col("price") + F.col("freight_value"), 2))


def _counted(df: DataFrame, seen: Observation | None, counts: dict[str, Column]) -> DataFrame:
    """Count rows in the pass that cleans them, where the caller asks for it."""
    return df if seen is None else df.observe(seen, *[F.count_if(c).alias(name) for name, c in counts.items()])


def _rejects(table: str) -> dict[str, Column]:
    """Rows that each filter of a job removes, and those that pass them all."""
    return {step: F.col(REJECT) == step for step in AUDIT_STEPS[table][:-1]} | {PASSED: F.col(REJECT).isNull()}


def clean_order_items(staged: DataFrame, seen: Observation | None = None) -> DataFrame:
    """Drop bad prices, then bad freight, then keep the first remaining row per
    ``(order_id, order_item_id)`` and add the rounded item total.  Filtering
    first means a rejected row never hides a later valid one."""
    tagged, passes = tag_order_items(staged), F.col(REJECT).isNull()
    first = keep_first_of_few(_counted(tagged, seen, _rejects("order_items")).where(passes), ["order_id", "order_item_id"], POSITION, tagged.where(passes))
    return order_item_total(first).select(*ORDER_ITEM_COLUMNS)


# --------------------------------------------------------------------------- payments

def tag_payments(staged: DataFrame) -> DataFrame:
    """Normalise the type, coerce the three numbers and tag each row with the
    first rule it fails: ``missing_number``, ``bad_sequence``,
    ``bad_installments``, ``bad_value``."""
    seq = coerce_number(F.col("payment_sequential"))
    inst = coerce_number(F.col("payment_installments"))
    value = nan_to_null(F.col("payment_value"))
    df = staged.withColumns({
        "payment_type": F.coalesce(normalize_lower(F.col("payment_type")), F.lit(UNKNOWN)),
        "_seq": seq, "_inst": inst, "_value": value,
    })
    s, i, v = F.col("_seq"), F.col("_inst"), F.col("_value")
    return df.withColumn(
        REJECT,
        F.when(s.isNull() | i.isNull() | v.isNull(), F.lit("missing_number"))
        .when(s <= 0, F.lit("bad_sequence"))
        .when(i < 0, F.lit("bad_installments"))
        .when(v <= 0, F.lit("bad_value")),
    )


def clean_payments(staged: DataFrame, seen: Observation | None = None) -> DataFrame:
    """Filter, keep the first row per ``(order_id, payment_sequential)`` and add
    the installment features.  The per-installment value rounds the exact
    binary value (2.675 gives 2.67) and is NULL for zero installments."""
    tagged = tag_payments(staged)
    counted, again = (df.where(F.col(REJECT).isNull()).withColumn("payment_sequential", F.col("_seq").cast("int"))
                      for df in (_counted(tagged, seen, _rejects("payments")), tagged))
    first = keep_first_of_few(counted, ["order_id", "payment_sequential"], POSITION, again)
    i, v = F.col("_inst"), F.col("_value")
    return first.withColumns({
        "payment_installments": i.cast("int"),
        "payment_value": v,
        "is_installment_payment": i > 1,
        "payment_value_per_installment": F.when(i > 0, round_exact_binary(v / i, 2)),
    }).select(*PAYMENT_COLUMNS)


# --------------------------------------------------------------------------- products

def normalized_lookup(categories: DataFrame) -> DataFrame:
    """The translation lookup keyed by normalised local name (NULL names dropped)."""
    return (categories
            .select(normalize_lower(F.col("product_category_name")).alias("product_category_name"),
                    F.col("product_category_name_english").alias("_english"))
            .where(F.col("product_category_name").isNotNull()))


def translation_fanout(categories: DataFrame) -> DataFrame:
    """Normalised category names present more than once in the lookup; a
    non-empty result would multiply products in the join."""
    return (normalized_lookup(categories).groupBy("product_category_name")
            .agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1))


def require_single_translations(categories: DataFrame) -> None:
    """Raise if the lookup would multiply products."""
    repeated = translation_fanout(categories).collect()
    if repeated:
        raise ValidationError(f"translation lookup repeats names: {[tuple(r) for r in repeated]}")


def prepare_products(staged_products: DataFrame, categories: DataFrame, seen: Observation | None = None) -> DataFrame:
    """Every product step up to, but not including, the imputation of sizes:
    keep-first, category normalisation and translation, missing flags and the
    removal of sizes <= 0."""
    first = keep_first(staged_products, ["product_id"], POSITION)
    cat = normalize_lower(F.col("product_category_name"))
    df = first.withColumns({
        "is_product_category_missing": cat.isNull(),
        "product_category_name": F.coalesce(cat, F.lit(UNKNOWN)),
    })
    df = df.join(normalized_lookup(categories), "product_category_name", "left").withColumn(
        "product_category_name_english", F.coalesce(F.col("_english"), F.lit(UNKNOWN))).drop("_english")
    sizes = {c: nan_to_null(F.col(c)) for c in PRODUCT_SIZES}
    df = df.withColumns(sizes).withColumn(
        "had_missing_physical_dimension", _any(F.col(c).isNull() for c in PRODUCT_SIZES))
    df = _counted(df, seen, {f"bad_{c}": F.col(c) <= 0 for c in PRODUCT_SIZES})
    return df.withColumns({c: F.when(F.col(c) > 0, F.col(c)) for c in PRODUCT_SIZES})


def impute_sizes(df: DataFrame, method: str = "exact", accuracy: int = 10000) -> DataFrame:
    """Fill each NULL size with the median of that size's valid values in the
    same category, else over all products.  Medians use the values from before
    filling.  ``exact`` interpolates the two middle values of an even count and
    is computed by the distributed exact quantile (no category is gathered into
    one buffer); ``approx`` uses ``percentile_approx`` (rank error at most
    n / accuracy)."""
    cat = "product_category_name"
    if method == "exact":
        long = df.select(cat, F.explode(F.array(*[
            F.struct(F.lit(c).alias("size"), F.col(c).alias("value")) for c in PRODUCT_SIZES])).alias("_s")
        ).select(cat, "_s.*")
        # One pass for both scopes: per category, and over all products
        # (the category left NULL).
        scoped = long.withColumn("_overall", F.lit(False)).unionByName(
            long.withColumns({"_overall": F.lit(True), cat: F.lit(None).cast("string")}))
        medians = grouped_quantiles(scoped, ["_overall", cat, "size"], "value", [0.5], ["median"])
        overall = {r["size"]: r["median"] for r in medians.where(F.col("_overall")).collect()}
        by_cat = medians.where(~F.col("_overall")).groupBy(cat).agg(*[
            F.max(F.when(F.col("size") == c, F.col("median"))).alias(f"_cat_{c}") for c in PRODUCT_SIZES])
    elif method == "approx":
        by_cat = df.groupBy(cat).agg(*[F.percentile_approx(c, 0.5, accuracy).alias(f"_cat_{c}")
                                       for c in PRODUCT_SIZES])
        row = df.agg(*[F.percentile_approx(c, 0.5, accuracy).alias(c) for c in PRODUCT_SIZES]).first()
        overall = {c: row[c] for c in PRODUCT_SIZES}
    else:
        raise ValueError(f"unknown median method {method!r}")
    filled = df.join(by_cat, cat, "left")
    return filled.withColumns({
        c: F.coalesce(F.col(c), F.col(f"_cat_{c}"), F.lit(overall.get(c)).cast("double")) for c in PRODUCT_SIZES
    }).drop(*[f"_cat_{c}" for c in PRODUCT_SIZES])


def finish_products(df: DataFrame) -> DataFrame:
    meta = {c: F.coalesce(nan_to_null(F.col(c)), F.lit(0.0)) for c in PRODUCT_METADATA}
    return df.withColumns(meta).withColumn(
        "has_product_metadata", _any(F.col(c) > 0 for c in PRODUCT_METADATA)).select(*PRODUCT_COLUMNS)


def clean_products(staged_products: DataFrame, categories: DataFrame, median: str = "exact",
                   seen: Observation | None = None) -> DataFrame:
    """Deduplicate, normalise and translate categories, repair and impute sizes,
    zero-fill metadata counts and flag metadata presence.  The prepared rows are
    stored, as both the medians and the result are made from them."""
    prepared = stored(prepare_products(staged_products, categories, seen), "products")
    return finish_products(impute_sizes(prepared, median))


# --------------------------------------------------------------------------- reviews

def clean_reviews(staged: DataFrame) -> DataFrame:
    """Parse the two dates, blank empty comments, flag comment presence, drop
    exact repeats, flag early answers and add the response time in days."""
    df = staged.withColumns({
        "review_creation_date": parse_timestamp(F.col("review_creation_date")),
        "review_answer_timestamp": parse_timestamp(F.col("review_answer_timestamp")),
        "review_comment_title": blank_to_null(F.col("review_comment_title")),
        "review_comment_message": blank_to_null(F.col("review_comment_message")),
    }).withColumns({
        "has_review_title": F.col("review_comment_title").isNotNull(),
        "has_review_message": F.col("review_comment_message").isNotNull(),
    }).select(*REVIEW_BASE)
    df = drop_exact_repeats(df)
    created, answered = F.col("review_creation_date"), F.col("review_answer_timestamp")
    return df.withColumns({
        "answer_before_review_creation": strictly_before(answered, created),
        "response_time_days": days_between(created, answered),
    }).select(*REVIEW_COLUMNS)


# --------------------------------------------------------------------------- rules

RULES: dict[str, list[Rule]] = {
    "customers": not_null("customer_id", "customer_unique_id", "customer_city", "customer_state",
                          "customer_city_state") + [unique("customer_id")],
    "sellers": not_null("seller_id", "seller_city", "seller_state", "seller_city_state") + [unique("seller_id")],
    "orders": not_null("order_id") + [unique("order_id")] + non_negative("days_to_deliver", allow_null=True),
    "order_items": not_null("order_id", "order_item_id", "product_id", "seller_id")
    + positive("price", "total_item_value") + non_negative("freight_value")
    + [unique("order_id", "order_item_id")],
    "payments": not_null("order_id", "payment_sequential", "payment_type", "payment_installments", "payment_value")
    + positive("payment_sequential", "payment_value") + non_negative("payment_installments")
    + [unique("order_id", "payment_sequential")],
    "products": not_null("product_id", "product_category_name", "product_category_name_english")
    + [r for c in PRODUCT_SIZES for r in not_null(c) + positive(c)]
    + [r for c in PRODUCT_METADATA for r in not_null(c) + non_negative(c)]
    + [unique("product_id")],
    "reviews": not_null("review_id", "order_id", "review_score") + [Rule("range_1_5", ("review_score",)),
                                                                   unique("*")],
}

# Columns that must be typed as timestamps in each clean table.
TIMESTAMP_COLUMNS = {
    "orders": ORDER_TIMESTAMPS,
    "order_items": ["shipping_limit_date"],
    "reviews": ["review_creation_date", "review_answer_timestamp"],
}

# Removal steps of each job, in the order rows are charged to them.
AUDIT_STEPS = {
    "customers": ["duplicates"],
    "sellers": ["duplicates"],
    "orders": ["duplicates"],
    "order_items": ["bad_price", "bad_freight", "duplicates"],
    "payments": ["missing_number", "bad_sequence", "bad_installments", "bad_value", "duplicates"],
    "products": ["duplicates"],
    "reviews": ["duplicates"],
}


def _any(cols) -> Column:
    cols = list(cols)
    out = cols[0]
    for c in cols[1:]:
        out = out | c
    return out
