"""Reference SQL (DuckDB) for the data-quality reports."""

from __future__ import annotations

from marketlake.plans import cleaning as C
from marketlake.plans.cleaning_sql import CLEAN_CTES
from marketlake.plans.sql_expressions import num, strip
from marketlake.plans.warehouse_sql import WITH_STAR


def _rule_sql(table: str, i: int, rule) -> str:
    src = f"clean_{table}"
    if rule.kind == "unique":
        cols = "*" if rule.columns == ("*",) else ", ".join(rule.columns)
        count = f"count(*) - (SELECT count(*) FROM (SELECT DISTINCT {cols} FROM {src}))"
    else:
        c = rule.columns[0]
        cond = {"not_null": f"{c} IS NULL",
                "positive": f"NOT coalesce({c} > 0, false)",
                "non_negative": f"NOT coalesce({c} >= 0, {str(rule.allow_null).lower()})",
                "range_1_5": f"NOT coalesce({c} BETWEEN 1 AND 5, false)"}[rule.kind]
        count = f"count(*) FILTER (WHERE {cond})"
    return (f"SELECT '{table}' AS table_name, '{rule.kind}' AS rule, '{rule.column_name}' AS column_name, "
            f"CAST({count} AS BIGINT) AS violations FROM {src}")


def rules_sql(tables: list[str]) -> str:
    parts = [_rule_sql(t, i, r) for t in tables for i, r in enumerate(C.RULES[t])]
    return f"WITH {CLEAN_CTES} " + " UNION ALL ".join(parts)


QUALITY_RULES_ORDERS_SQL = rules_sql(["customers", "sellers", "orders", "order_items"])
QUALITY_RULES_CATALOG_SQL = rules_sql(["payments", "products", "reviews"])

_PRICE_OK = "coalesce(price > 0 AND NOT isnan(price), false)"
_FREIGHT_OK = "coalesce(freight_value >= 0 AND NOT isnan(freight_value), false)"
_SEQ, _INST, _VAL = num("payment_sequential"), num("payment_installments"), \
    "(CASE WHEN NOT isnan(payment_value) THEN payment_value END)"
_MISSING = f"({_SEQ} IS NULL OR {_INST} IS NULL OR {_VAL} IS NULL)"


def _audit(table, raw, steps, out=None):
    """steps: list of (name, count expression over the raw table or None for duplicates).
    out: what counts the rows left, by default those of the clean table."""
    out = out or f"count(*) FROM clean_{table}"
    rows = [f"SELECT '{table}' AS table_name, 'rows_in' AS step, 1 AS step_order, count(*) AS rows FROM {raw}"]
    passed = []
    for i, (name, cond) in enumerate(steps):
        if cond is None:
            kept = " AND ".join(f"NOT ({p})" for p in passed) or "true"
            rows.append(f"SELECT '{table}', '{name}', {i + 2}, (SELECT count(*) FROM {raw} WHERE {kept}) - "
                        f"(SELECT {out}) FROM (SELECT 1)")
        else:
            earlier = "".join(f" AND NOT ({p})" for p in passed)
            rows.append(f"SELECT '{table}', '{name}', {i + 2}, count(*) FILTER (WHERE ({cond}){earlier}) FROM {raw}")
            passed.append(cond)
    rows.append(f"SELECT '{table}', 'rows_out', {len(steps) + 2}, {out}")
    return " UNION ALL ".join(rows)


CLEANING_AUDIT_SQL = f"WITH {CLEAN_CTES} SELECT table_name, step, CAST(step_order AS INTEGER) AS step_order, " \
    f"CAST(rows AS BIGINT) AS rows FROM (" + " UNION ALL ".join([
        _audit("customers", "raw_customers", [("duplicates", None)]),
        _audit("sellers", "raw_sellers", [("duplicates", None)]),
        _audit("orders", "raw_orders", [("duplicates", None)]),
        _audit("order_items", "raw_order_items", [("bad_price", f"NOT {_PRICE_OK}"),
                                                  ("bad_freight", f"NOT {_FREIGHT_OK}"), ("duplicates", None)]),
        _audit("payments", "raw_payments", [("missing_number", _MISSING), ("bad_sequence", f"{_SEQ} <= 0"),
                                            ("bad_installments", f"{_INST} < 0"), ("bad_value", f"{_VAL} <= 0"),
                                            ("duplicates", None)]),
        _audit("products", "raw_products", [("duplicates", None)], "count(DISTINCT product_id) FROM raw_products"),
        _audit("reviews", "raw_reviews", [("duplicates", None)]),
    ]) + ")"

_TIMELINE = [
    ("orders", "approved_before_purchase", "order_approved_at", "order_purchase_timestamp"),
    ("orders", "carrier_before_purchase", "order_delivered_carrier_date", "order_purchase_timestamp"),
    ("orders", "customer_delivery_before_purchase", "order_delivered_customer_date", "order_purchase_timestamp"),
    ("orders", "customer_delivery_before_carrier", "order_delivered_customer_date", "order_delivered_carrier_date"),
    ("orders", "estimated_delivery_before_purchase", "order_estimated_delivery_date", "order_purchase_timestamp"),
    ("reviews", "answer_before_review_creation", "review_answer_timestamp", "review_creation_date"),
]

TIMELINE_AUDIT_SQL = f"WITH {CLEAN_CTES} " + " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{r}' AS rule, count(*) FILTER (WHERE {a} < {b}) AS violations, "
    f"count(*) FILTER (WHERE {a} IS NOT NULL AND {b} IS NOT NULL) AS checked_rows FROM clean_{t}"
    for t, r, a, b in _TIMELINE)

HEADER_DETAIL_ORPHANS_SQL = f"""WITH {CLEAN_CTES}
SELECT (SELECT count(*) FROM clean_order_items WHERE order_id NOT IN (SELECT order_id FROM clean_orders)) AS orphan_item_rows,
       (SELECT count(DISTINCT order_id) FROM clean_order_items
         WHERE order_id NOT IN (SELECT order_id FROM clean_orders)) AS orphan_item_orders,
       (SELECT count(*) FROM clean_orders WHERE order_id NOT IN (SELECT order_id FROM clean_order_items))
         AS itemless_orders,
       (SELECT count(*) FROM clean_order_items WHERE order_id IN (SELECT order_id FROM clean_orders)) AS fact_rows"""

TRANSLATION_FANOUT_CHECK_SQL = f"""
SELECT lower({strip('product_category_name')}) AS product_category_name, count(*) AS copies
FROM raw_categories WHERE product_category_name IS NOT NULL
GROUP BY 1 HAVING count(*) > 1"""

_RAW_KEYS = [("raw_customers", ["customer_id"]), ("raw_sellers", ["seller_id"]), ("raw_orders", ["order_id"]),
             ("raw_order_items", ["order_id", "order_item_id"]), ("raw_payments", ["order_id", "payment_sequential"]),
             ("raw_products", ["product_id"]), ("raw_reviews", ["review_id"])]

RAW_KEY_DUPLICATES_SQL = " UNION ALL ".join(
    f"""SELECT '{t}' AS table_name, '{"+".join(k)}' AS key_columns, (SELECT count(*) FROM {t}) AS row_count,
       (SELECT count(*) FROM (SELECT DISTINCT {", ".join(k)} FROM {t})) AS distinct_keys,
       (SELECT count(*) FROM {t}) - (SELECT count(*) FROM (SELECT DISTINCT {", ".join(k)} FROM {t})) AS repeated_key_rows,
       (SELECT count(*) FROM {t}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS exact_duplicate_rows,
       (SELECT count(*) FROM (SELECT {", ".join(k)} FROM (SELECT DISTINCT * FROM {t})
                              GROUP BY {", ".join(k)} HAVING count(*) > 1)) AS conflicting_keys"""
    for t, k in _RAW_KEYS)

ORPHAN_FACT_KEYS_SQL = f"""{WITH_STAR}
SELECT 'customer_key' AS foreign_key, 'dim_customer' AS dimension,
       count(*) FILTER (WHERE customer_key IS NOT NULL AND customer_key NOT IN (SELECT customer_key FROM dim_customer))
         AS orphan_rows, count(*) FILTER (WHERE customer_key IS NULL) AS null_rows FROM fact_base
UNION ALL SELECT 'product_key', 'dim_product',
       count(*) FILTER (WHERE product_key IS NOT NULL AND product_key NOT IN (SELECT product_key FROM dim_product)),
       count(*) FILTER (WHERE product_key IS NULL) FROM fact_base
UNION ALL SELECT 'seller_key', 'dim_seller',
       count(*) FILTER (WHERE seller_key IS NOT NULL AND seller_key NOT IN (SELECT seller_key FROM dim_seller)),
       count(*) FILTER (WHERE seller_key IS NULL) FROM fact_base
UNION ALL SELECT 'purchase_date_key', 'dim_date',
       count(*) FILTER (WHERE purchase_date_key IS NOT NULL AND purchase_date_key NOT IN (SELECT date_key FROM dim_date)),
       count(*) FILTER (WHERE purchase_date_key IS NULL) FROM fact_base
UNION ALL SELECT 'delivery_date_key', 'dim_date',
       count(*) FILTER (WHERE delivery_date_key IS NOT NULL AND delivery_date_key NOT IN (SELECT date_key FROM dim_date)),
       count(*) FILTER (WHERE delivery_date_key IS NULL) FROM fact_base"""


# Row counts of the staging, clean and warehouse tables a refresh writes.
_STAGING = [("customers", "raw_customers"), ("geolocation", "raw_geolocation"), ("order_items", "raw_order_items"),
            ("payments", "raw_payments"), ("reviews", "raw_reviews"), ("orders", "raw_orders"),
            ("products", "raw_products"), ("sellers", "raw_sellers"), ("categories", "raw_categories")]
_CLEAN = ["customers", "sellers", "orders", "order_items", "payments", "products", "reviews"]
_WAREHOUSE = ["dim_date", "dim_customer", "dim_product", "dim_seller", "fact_order_items"]

INGEST_STAGING_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, count(*) AS row_count FROM {raw}" for name, raw in _STAGING)

LOAD_WAREHOUSE_SQL = f"{WITH_STAR} " + " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*) AS row_count FROM {t}" for t in _WAREHOUSE)

END_TO_END_REFRESH_SQL = f"{WITH_STAR} " + " UNION ALL ".join(
    [f"SELECT 'staging' AS layer, '{name}' AS table_name, count(*) AS row_count FROM {raw}" for name, raw in _STAGING]
    + [f"SELECT 'clean', '{t}', count(*) FROM clean_{t}" for t in _CLEAN]
    + [f"SELECT 'warehouse', '{t}', count(*) FROM {t}" for t in _WAREHOUSE])
