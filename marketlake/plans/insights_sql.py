"""Reference SQL (DuckDB) for the questions in :mod:`marketlake.plans.insights`,
written the direct way: self-joins, one row per day and order, and so on."""

from __future__ import annotations

from marketlake.plans.cleaning_sql import CLEAN_CTES
from marketlake.plans.sql_expressions import mean
from marketlake.plans.warehouse_sql import WITH_STAR

_CENTS = "CAST({} AS DECIMAL(20,2))".format

ADDRESS_HISTORY_SQL = f"""
WITH {CLEAN_CTES},
o AS (SELECT customer_unique_id AS who, order_id, order_purchase_timestamp AS bought, customer_zip_code_prefix AS zip, customer_city AS city, customer_state AS st
      FROM clean_orders JOIN clean_customers USING (customer_id) WHERE order_purchase_timestamp IS NOT NULL),
n AS (SELECT *, row_number() OVER w = 1 OR zip IS DISTINCT FROM lag(zip) OVER w OR city IS DISTINCT FROM lag(city) OVER w OR st IS DISTINCT FROM lag(st) OVER w AS moved
      FROM o WINDOW w AS (PARTITION BY who ORDER BY bought, order_id)),
v AS (SELECT *, sum(moved::INT) OVER (PARTITION BY who ORDER BY bought, order_id) AS version FROM n)
SELECT who AS customer_unique_id, CAST(version AS INTEGER) AS version, any_value(zip) AS customer_zip_code_prefix, any_value(city) AS customer_city,
       any_value(st) AS customer_state, min(bought) AS valid_from, lead(min(bought)) OVER (PARTITION BY who ORDER BY version) AS valid_to,
       version = max(version) OVER (PARTITION BY who) AS is_current, count(*) AS order_count
FROM v GROUP BY who, version"""

COHORT_RETENTION_SQL = f"""{WITH_STAR},
b AS (SELECT customer_unique_id AS who, date_trunc('month', full_date)::DATE AS month, total_item_value AS value
      FROM fact_order_items JOIN dim_customer USING (customer_key) JOIN dim_date ON purchase_date_key = date_key),
c AS (SELECT who, min(month) AS cohort_month FROM b GROUP BY who),
s AS (SELECT cohort_month, count(*) AS cohort_size FROM c GROUP BY cohort_month)
SELECT cohort_month, CAST(date_diff('month', cohort_month, month) AS INTEGER) AS month_number, any_value(cohort_size) AS cohort_size,
       count(DISTINCT who) AS active_customers, 100.0 * count(DISTINCT who) / any_value(cohort_size) AS retention_rate, {_CENTS('sum(value)')} AS revenue
FROM b JOIN c USING (who) JOIN s USING (cohort_month) GROUP BY cohort_month, month"""

SELLER_SCORECARD_SQL = f"""
WITH {CLEAN_CTES},
i AS (SELECT * FROM clean_order_items JOIN clean_orders USING (order_id)),
r AS (SELECT seller_id, count(*) AS review_count, avg(review_score) AS avg_review_score
      FROM clean_reviews JOIN (SELECT DISTINCT seller_id, order_id FROM i) USING (order_id) GROUP BY seller_id)
SELECT seller_id, count(*) AS item_count, count(DISTINCT order_id) AS order_count, {_CENTS(f"sum({_CENTS('total_item_value')})")} AS revenue,
       100.0 * avg((order_delivered_carrier_date > shipping_limit_date)::INT) AS late_dispatch_rate,
       100.0 * avg(CASE WHEN order_delivered_customer_date IS NOT NULL THEN delivered_on_time::INT END) AS on_time_rate,
       coalesce(any_value(review_count), 0) AS review_count, any_value(avg_review_score) AS avg_review_score
FROM i LEFT JOIN r USING (seller_id) GROUP BY seller_id"""

_KM = ("2 * 6371 * asin(sqrt(least(1, pow(sin(radians(c.lat - s.lat) / 2), 2) "
       "+ cos(radians(s.lat)) * cos(radians(c.lat)) * pow(sin(radians(c.lng - s.lng) / 2), 2))))")

SHIPPING_LANES_SQL = f"""{WITH_STAR},
g AS (SELECT geolocation_zip_code_prefix AS zip, median(geolocation_lat) AS lat, median(geolocation_lng) AS lng FROM (SELECT DISTINCT * FROM raw_geolocation) GROUP BY zip)
SELECT seller_state, customer_state, count(*) AS item_count, count({_KM}) AS located_items, avg({_KM}) AS avg_distance_km, {mean('freight_value')} AS avg_freight_value,
       {mean('CASE WHEN delivery_date_key IS NOT NULL THEN days_to_deliver END')} AS avg_days_to_deliver,
       100.0 * avg(CASE WHEN delivery_date_key IS NOT NULL THEN delivered_on_time::INT END) AS on_time_rate
FROM fact_order_items JOIN dim_customer USING (customer_key) JOIN dim_seller USING (seller_key)
LEFT JOIN g c ON c.zip = customer_zip_code_prefix LEFT JOIN g s ON s.zip = seller_zip_code_prefix GROUP BY seller_state, customer_state"""

CATEGORY_AFFINITY_SQL = f"""{WITH_STAR},
b AS (SELECT DISTINCT order_id, product_category_name_english AS c FROM sales_view),
k AS (SELECT c, count(*)::DOUBLE AS n FROM b GROUP BY c),
t AS (SELECT count(DISTINCT order_id)::DOUBLE AS n FROM b),
p AS (SELECT x.c AS a, y.c AS b, count(*) AS n FROM b x JOIN b y ON x.order_id = y.order_id AND x.c < y.c GROUP BY ALL)
SELECT p.a AS category_a, p.b AS category_b, p.n AS pair_orders, p.n / t.n AS support, p.n / ka.n AS confidence_a_to_b, p.n / kb.n AS confidence_b_to_a,
       p.n * t.n / (ka.n * kb.n) AS lift
FROM p JOIN k ka ON ka.c = p.a JOIN k kb ON kb.c = p.b, t"""

PAYMENT_RECONCILIATION_SQL = f"""
WITH {CLEAN_CTES},
i AS (SELECT order_id, sum({_CENTS('total_item_value')}) AS item_total FROM clean_order_items GROUP BY order_id),
p AS (SELECT order_id, sum({_CENTS('payment_value')}) AS payment_total FROM clean_payments GROUP BY order_id)
SELECT order_id, order_status, {_CENTS('coalesce(item_total, 0)')} AS item_total, {_CENTS('coalesce(payment_total, 0)')} AS payment_total,
       {_CENTS('coalesce(payment_total, 0) - coalesce(item_total, 0)')} AS difference,
       CASE WHEN item_total IS NULL THEN 'no_items' WHEN payment_total IS NULL THEN 'no_payment' WHEN payment_total = item_total THEN 'matched'
            WHEN payment_total < item_total THEN 'underpaid' ELSE 'overpaid' END AS result
FROM i FULL JOIN p USING (order_id) LEFT JOIN clean_orders USING (order_id)"""

PAYMENT_ALLOCATION_SQL = f"""
WITH {CLEAN_CTES},
i AS (SELECT order_id, order_item_id, CAST({_CENTS('total_item_value')} * 100 AS HUGEINT) AS v FROM clean_order_items),
c AS (SELECT *, sum(v) OVER (PARTITION BY order_id ORDER BY order_item_id) AS upto, sum(v) OVER (PARTITION BY order_id) AS total FROM i),
p AS (SELECT *, CAST({_CENTS('payment_value')} * 100 AS HUGEINT) AS paid FROM clean_payments)
SELECT order_id, payment_sequential, order_item_id, payment_type,
       {_CENTS('''CASE WHEN order_item_id IS NULL THEN paid
            ELSE (2 * paid * upto + total) // (2 * total) - (2 * paid * (upto - v) + total) // (2 * total) END / 100''')} AS allocated_value
FROM p LEFT JOIN c USING (order_id)"""

ORDER_BACKLOG_SQL = f"""
WITH {CLEAN_CTES},
o AS (SELECT order_purchase_timestamp AS bought, order_approved_at AS approved, order_delivered_carrier_date AS sent, order_delivered_customer_date AS delivered,
             order_estimated_delivery_date AS due
      FROM clean_orders WHERE order_purchase_timestamp IS NOT NULL AND order_status NOT IN ('canceled', 'unavailable')
        AND NOT (order_status = 'delivered' AND order_delivered_customer_date IS NULL)),
d AS (SELECT unnest(generate_series(min(bought)::DATE, max(bought)::DATE, INTERVAL 1 DAY)) AS day FROM o),
e AS (SELECT day, coalesce(approved < day + INTERVAL 1 DAY, false) AS is_approved, coalesce(sent < day + INTERVAL 1 DAY, false) AS is_sent,
             coalesce(due < day + INTERVAL 1 DAY, false) AS is_due, bought IS NOT NULL AS is_open
      FROM d LEFT JOIN o ON bought < day + INTERVAL 1 DAY AND NOT coalesce(delivered < day + INTERVAL 1 DAY, false))
SELECT day::DATE AS full_date, count(*) FILTER (is_open) AS open_orders, count(*) FILTER (is_open AND NOT is_approved AND NOT is_sent) AS awaiting_approval,
       count(*) FILTER (is_open AND is_approved AND NOT is_sent) AS awaiting_carrier, count(*) FILTER (is_open AND is_sent) AS in_transit,
       count(*) FILTER (is_open AND is_due) AS overdue_orders
FROM e GROUP BY day"""

_SIZES = ["product_weight_g", "product_length_cm", "product_height_cm", "product_width_cm"]
SIZE_REPAIRS_SQL = f"WITH {CLEAN_CTES}\n" + "\nUNION ALL\n".join(f"""
SELECT '{size}' AS size_column, count(*) AS products, count(*) FILTER (_raw_{size} IS NULL) AS missing_values, count(*) FILTER (_raw_{size} <= 0) AS invalid_values,
       count(*) FILTER ({size} IS NULL AND m_{size} IS NOT NULL) AS filled_from_category, count(*) FILTER ({size} IS NULL AND m_{size} IS NULL) AS filled_from_all
FROM (SELECT n.*, CASE WHEN _raw_{size} > 0 THEN _raw_{size} END AS {size} FROM n_products n) LEFT JOIN cat_medians USING (product_category_name)""" for size in _SIZES)

COMPLAINT_TERMS_SQL = f"""
WITH {CLEAN_CTES},
r AS (SELECT row_number() OVER () AS id, review_score AS score, concat_ws(chr(10), review_comment_title, review_comment_message) AS words
      FROM clean_reviews WHERE has_review_title OR has_review_message),
w AS (SELECT DISTINCT id, score, lower(unnest(regexp_extract_all(words, '\\p{{L}}[\\p{{L}}\\p{{M}}]*'))) AS word FROM r)
SELECT word, count(*) AS review_count, count(*) FILTER (score <= 2) AS low_review_count, avg(score) AS avg_review_score,
       count(*) FILTER (score <= 2) / count(*) / nullif((SELECT avg((score <= 2)::INT) FROM r), 0) AS lift
FROM w GROUP BY word"""
