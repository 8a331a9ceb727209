"""Data-quality reports: rule violations before a write, what each cleaning
rule removed, timeline breaks, orphaned keys and repeated raw keys.

All counts are Spark aggregations; only the small per-rule results are
assembled into report rows.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.operators.validate import violations
from marketlake.plans import cleaning as C

# Business keys of the raw tables.
RAW_KEYS = {
    "raw_customers": ["customer_id"],
    "raw_sellers": ["seller_id"],
    "raw_orders": ["order_id"],
    "raw_order_items": ["order_id", "order_item_id"],
    "raw_payments": ["order_id", "payment_sequential"],
    "raw_products": ["product_id"],
    "raw_reviews": ["review_id"],
}


def rule_report(clean: Mapping[str, DataFrame]) -> DataFrame:
    """Violation counts of every rule of each given cleaned table (before its
    checks run): ``(table_name, rule, column_name, violations)``."""
    parts = [violations(df, table, C.RULES[table]) for table, df in clean.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def cleaning_audit(spark: SparkSession, staged: Mapping[str, DataFrame], clean: Mapping[str, DataFrame]) -> DataFrame:
    """Rows in, rows removed by each rule (charged to the first rule a row
    fails; duplicates counted among rows that passed the filters) and rows
    out, per cleaning job: ``(table_name, step, step_order, rows)``."""
    rows = []
    for table in C.AUDIT_STEPS:
        raw = staged[table]
        if table == "order_items":
            tagged = C.tag_order_items(raw)
        elif table == "payments":
            tagged = C.tag_payments(raw)
        else:
            tagged = raw.withColumn(C.REJECT, F.lit(None).cast("string"))
        by_reason = {r[0]: r[1] for r in tagged.groupBy(C.REJECT).count().collect()}
        rows_in = sum(by_reason.values())
        # A repeated translation multiplies products, which are one row per id.
        rows_out = clean[table].select("product_id").distinct().count() if table == "products" else clean[table].count()
        passed = by_reason.get(None, 0)
        steps = [("rows_in", rows_in)]
        for step in C.AUDIT_STEPS[table]:
            steps.append((step, passed - rows_out if step == "duplicates" else by_reason.get(step, 0)))
        steps.append(("rows_out", rows_out))
        rows += [(table, step, i + 1, n) for i, (step, n) in enumerate(steps)]
    return spark.createDataFrame(rows, "table_name string, step string, step_order int, rows bigint")


_TIMELINE = [
    ("orders", "approved_before_purchase", "order_approved_at", "order_purchase_timestamp"),
    ("orders", "carrier_before_purchase", "order_delivered_carrier_date", "order_purchase_timestamp"),
    ("orders", "customer_delivery_before_purchase", "order_delivered_customer_date", "order_purchase_timestamp"),
    ("orders", "customer_delivery_before_carrier", "order_delivered_customer_date", "order_delivered_carrier_date"),
    ("orders", "estimated_delivery_before_purchase", "order_estimated_delivery_date", "order_purchase_timestamp"),
    ("reviews", "answer_before_review_creation", "review_answer_timestamp", "review_creation_date"),
]


def timeline_audit(clean_orders: DataFrame, clean_reviews: DataFrame) -> DataFrame:
    """Rows breaking each timeline rule and rows where both times are present."""
    parts = []
    for table, df in (("orders", clean_orders), ("reviews", clean_reviews)):
        rules = [r for r in _TIMELINE if r[0] == table]
        agg = df.agg(*[F.count_if(F.col(rule)).alias(f"v_{rule}") for _, rule, _, _ in rules],
                     *[F.count_if(F.col(a).isNotNull() & F.col(b).isNotNull()).alias(f"c_{rule}")
                       for _, rule, a, b in rules])
        stack = ", ".join(f"'{table}', '{rule}', v_{rule}, c_{rule}" for _, rule, _, _ in rules)
        parts.append(agg.selectExpr(f"stack({len(rules)}, {stack}) as (table_name, rule, violations, checked_rows)"))
    return parts[0].unionByName(parts[1])


def header_detail_orphans(clean_items: DataFrame, clean_orders: DataFrame) -> DataFrame:
    """Items whose order is missing (rows and distinct orders), orders without
    items, and the items that do find their order (the fact's row count).
    One full outer join on ``order_id`` of the distinct order ids against the
    per-order item counts, then one aggregate."""
    items = clean_items.groupBy("order_id").agg(F.count(F.lit(1)).alias("_items"))
    orders = clean_orders.select("order_id", F.lit(True).alias("_order")).distinct()
    joined = items.join(orders, "order_id", "full_outer")
    return joined.agg(
        F.coalesce(F.sum(F.when(F.col("_order").isNull(), F.col("_items"))), F.lit(0)).cast("bigint")
        .alias("orphan_item_rows"),
        F.count_if(F.col("_order").isNull() & F.col("_items").isNotNull()).cast("bigint").alias("orphan_item_orders"),
        F.count_if(F.col("_order").isNotNull() & F.col("_items").isNull()).cast("bigint").alias("itemless_orders"),
        F.coalesce(F.sum(F.when(F.col("_order").isNotNull(), F.col("_items"))), F.lit(0)).cast("bigint")
        .alias("fact_rows"),
    )


def raw_key_duplicates(spark: SparkSession, raw: Mapping[str, DataFrame]) -> DataFrame:
    """Per raw table: rows, distinct keys, rows repeating a key, exact repeat
    rows and keys whose rows are not all equal.  Whole rows are grouped once
    (NULL equal to NULL, NaN to NaN); the distinct rows are then grouped by key."""
    parts = []
    for table, keys in RAW_KEYS.items():
        df = raw[table]
        whole = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
        per_key = whole.groupBy(*keys).agg(F.count(F.lit(1)).alias("_variants"), F.sum("_n").alias("_rows"))
        parts.append(per_key.agg(
            F.sum("_rows").alias("row_count"),
            F.count(F.lit(1)).alias("distinct_keys"),
            F.sum("_variants").alias("_distinct_rows"),
            F.count_if(F.col("_variants") > 1).alias("conflicting_keys"),
        ).select(
            F.lit(table).alias("table_name"), F.lit("+".join(keys)).alias("key_columns"),
            F.coalesce("row_count", F.lit(0)).cast("bigint").alias("row_count"),
            F.col("distinct_keys").cast("bigint").alias("distinct_keys"),
            (F.coalesce("row_count", F.lit(0)) - F.col("distinct_keys")).cast("bigint").alias("repeated_key_rows"),
            (F.coalesce("row_count", F.lit(0)) - F.coalesce("_distinct_rows", F.lit(0))).cast("bigint")
            .alias("exact_duplicate_rows"),
            F.col("conflicting_keys").cast("bigint").alias("conflicting_keys"),
        ))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
