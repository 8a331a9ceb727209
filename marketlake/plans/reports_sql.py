"""Reference SQL (DuckDB) for the sales, delivery and payment reports."""

from __future__ import annotations

from marketlake.plans.cleaning_sql import CLEAN_CTES
from marketlake.plans.sql_expressions import mean, month_label
from marketlake.plans.warehouse_sql import WITH_STAR

_REV = "CAST(sum(total_item_value) AS DECIMAL(20,2))"

EXECUTIVE_KPIS_BODY = f"""
SELECT CAST(coalesce(sum(total_item_value), 0) AS DECIMAL(20,2)) AS total_revenue,
       count(DISTINCT order_id) AS total_orders, count(*) AS items_sold,
       coalesce(sum(total_item_value)::DOUBLE / nullif(count(DISTINCT order_id), 0), 0.0) AS avg_order_value,
       count(*) FILTER (WHERE delivery_date_key IS NOT NULL) AS delivered_items,
       count(*) FILTER (WHERE delivery_date_key IS NULL) AS undelivered_items,
       {mean("CASE WHEN delivery_date_key IS NOT NULL THEN days_to_deliver END")} AS avg_days_to_deliver,
       coalesce(100.0 * count(*) FILTER (WHERE delivery_date_key IS NOT NULL AND delivered_on_time)
                / nullif(count(*) FILTER (WHERE delivery_date_key IS NOT NULL), 0), 0.0) AS on_time_rate
FROM {{src}}"""

MONTHLY_REVENUE_BODY = f"""
SELECT year, month_num, month_name, {_REV} AS monthly_revenue, count(DISTINCT order_id) AS order_count,
       {mean('total_item_value')} AS avg_item_value, {month_label('month_name', 'year')} AS month_label
FROM {{src}} GROUP BY year, month_num, month_name"""

EXECUTIVE_KPIS_SQL = WITH_STAR + EXECUTIVE_KPIS_BODY.format(src="sales_view")
MONTHLY_REVENUE_SQL = WITH_STAR + MONTHLY_REVENUE_BODY.format(src="sales_view")
SALES_CUBE_SQL = (WITH_STAR + EXECUTIVE_KPIS_BODY.format(src="sales_view").replace("SELECT", "SELECT year, product_category_name_english, customer_state, seller_state,", 1)
                  + " GROUP BY CUBE (year, product_category_name_english, customer_state, seller_state) HAVING count(*) > 0")

CATEGORY_PERFORMANCE_SQL = f"""{WITH_STAR}
SELECT product_category_name_english, {_REV} AS total_revenue, count(DISTINCT order_id) AS order_count,
       count(*) AS item_count, {mean('total_item_value')} AS avg_item_value
FROM sales_view GROUP BY product_category_name_english"""

TOP_CATEGORIES_SQL = f"""{WITH_STAR}
SELECT CAST(row_number() OVER (ORDER BY total_revenue DESC, product_category_name_english) AS INTEGER) AS rank,
       product_category_name_english, total_revenue
FROM (SELECT product_category_name_english, {_REV} AS total_revenue FROM sales_view
      GROUP BY product_category_name_english)
QUALIFY rank <= 10"""

TOP_CATEGORIES_15_SQL = f"""{WITH_STAR}
SELECT CAST(row_number() OVER (ORDER BY total_revenue DESC, product_category_name_english) AS INTEGER) AS rank, *
FROM (SELECT product_category_name_english, {_REV} AS total_revenue, count(DISTINCT order_id) AS order_count,
             count(*) AS item_count, {mean('total_item_value')} AS avg_item_value
      FROM sales_view GROUP BY product_category_name_english)
QUALIFY rank <= 15"""


def _state_sql(col: str, top: bool) -> str:
    inner = (f"SELECT {col}, {_REV} AS total_revenue, count(DISTINCT order_id) AS order_count "
             f"FROM sales_view GROUP BY {col}")
    if not top:
        return f"{WITH_STAR} {inner}"
    return (f"{WITH_STAR} SELECT CAST(row_number() OVER (ORDER BY total_revenue DESC, {col}) AS INTEGER) AS rank, * "
            f"FROM ({inner}) QUALIFY rank <= 15")


CUSTOMER_STATE_REVENUE_SQL = _state_sql("customer_state", False)
TOP_CUSTOMER_STATES_SQL = _state_sql("customer_state", True)
SELLER_STATE_REVENUE_SQL = _state_sql("seller_state", False)
TOP_SELLER_STATES_SQL = _state_sql("seller_state", True)

_SLOW = f"""
SELECT product_category_name_english, count(*) AS item_count, {mean('days_to_deliver')} AS avg_days_to_deliver,
       100.0 * count(*) FILTER (WHERE delivered_on_time) / count(*) AS on_time_delivery_rate
FROM sales_view WHERE delivery_date_key IS NOT NULL
GROUP BY product_category_name_english HAVING count(*) >= 100"""

SLOWEST_CATEGORIES_SQL = WITH_STAR + _SLOW
TOP_SLOWEST_CATEGORIES_SQL = (f"{WITH_STAR} SELECT CAST(row_number() OVER (ORDER BY avg_days_to_deliver DESC, "
                              f"product_category_name_english) AS INTEGER) AS rank, * FROM ({_SLOW}) "
                              f"QUALIFY rank <= 15")

MONTHLY_ON_TIME_SQL = f"""{WITH_STAR}
SELECT year, month_num, month_name, count(*) AS delivered_items,
       100.0 * count(*) FILTER (WHERE delivered_on_time) / count(*) AS on_time_delivery_rate,
       {month_label('month_name', 'year')} AS month_label
FROM sales_view WHERE delivery_date_key IS NOT NULL GROUP BY year, month_num, month_name"""

PAYMENT_SUMMARY_SQL = f"""WITH {CLEAN_CTES}
SELECT payment_type, count(*) AS payment_records, count(DISTINCT order_id) AS order_count,
       sum(payment_value) AS total_payment_value, {mean('payment_value')} AS avg_payment_value,
       {mean('payment_installments')} AS avg_installments,
       100.0 * count(*) FILTER (WHERE is_installment_payment) / count(*) AS installment_payment_rate
FROM clean_payments GROUP BY payment_type"""

DAILY_REVENUE_SQL = f"""{WITH_STAR},
sv_span AS (SELECT min(full_date) AS lo, max(full_date) AS hi FROM sales_view),
sv_days AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS full_date FROM sv_span),
daily AS (SELECT full_date, sum(total_item_value) AS revenue, count(DISTINCT order_id) AS order_count
          FROM sales_view GROUP BY full_date)
SELECT d.full_date, CAST(coalesce(x.revenue, 0) AS DECIMAL(20,2)) AS revenue,
       CAST(coalesce(x.order_count, 0) AS BIGINT) AS order_count
FROM sv_days d LEFT JOIN daily x ON d.full_date = x.full_date"""

DAILY_REVENUE_BY_STATE_SQL = f"""{WITH_STAR},
sv_span AS (SELECT min(full_date) AS lo, max(full_date) AS hi FROM sales_view),
sv_days AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS full_date FROM sv_span),
states AS (SELECT DISTINCT customer_state FROM sales_view WHERE customer_state IS NOT NULL),
daily AS (SELECT customer_state, full_date, sum(total_item_value) AS revenue,
                 count(DISTINCT order_id) AS order_count
          FROM sales_view GROUP BY customer_state, full_date)
SELECT s.customer_state, d.full_date, CAST(coalesce(x.revenue, 0) AS DECIMAL(20,2)) AS revenue,
       CAST(coalesce(x.order_count, 0) AS BIGINT) AS order_count
FROM states s JOIN sv_days d ON true
LEFT JOIN daily x ON x.customer_state = s.customer_state AND x.full_date = d.full_date"""

# The slice the sales filters select in the stated example: purchases in 2021,
# three categories, two customer states.
SALES_SLICE_WHERE = ("full_date BETWEEN DATE '2021-01-01' AND DATE '2021-12-31' "
                     "AND product_category_name_english IN ('kitchenware', 'bedding', 'unknown') "
                     "AND customer_state IN ('VN', 'QR')")
SALES_SLICE_SQL = f"{WITH_STAR} SELECT * FROM sales_view WHERE {SALES_SLICE_WHERE}"
SLICED_EXECUTIVE_KPIS_SQL = (f"{WITH_STAR}, sliced AS (SELECT * FROM sales_view WHERE {SALES_SLICE_WHERE}) "
                             + EXECUTIVE_KPIS_BODY.format(src="sliced"))
SLICED_MONTHLY_REVENUE_SQL = (f"{WITH_STAR}, sliced AS (SELECT * FROM sales_view WHERE {SALES_SLICE_WHERE}) "
                              + MONTHLY_REVENUE_BODY.format(src="sliced"))

FILTER_OPTIONS_SQL = f"""{WITH_STAR},
d1 AS (SELECT * FROM sales_view WHERE full_date BETWEEN DATE '2021-01-01' AND DATE '2021-06-30'),
d3 AS (SELECT * FROM d1 WHERE product_category_name_english IN ('kitchenware', 'bedding'))
SELECT 'min_date' AS filter_name, strftime(min(full_date), '%Y-%m-%d') AS value FROM sales_view
UNION ALL SELECT 'max_date', strftime(max(full_date), '%Y-%m-%d') FROM sales_view
UNION ALL SELECT DISTINCT 'year', CAST(year AS VARCHAR) FROM d1 WHERE year IS NOT NULL
UNION ALL SELECT DISTINCT 'category', product_category_name_english FROM d1
  WHERE product_category_name_english IS NOT NULL
UNION ALL SELECT DISTINCT 'customer_state', customer_state FROM d3 WHERE customer_state IS NOT NULL
UNION ALL SELECT DISTINCT 'seller_state', seller_state FROM d3 WHERE seller_state IS NOT NULL"""

# Daily totals of clean items whose order exists, by calendar day of purchase.
STREAM_DAILY_REVENUE_SQL = f"""WITH {CLEAN_CTES}
SELECT CAST(o.order_purchase_timestamp AS DATE) AS purchase_date, sum(i.total_item_value) AS revenue,
       count(*) AS item_count, count(DISTINCT i.order_id) AS order_count
FROM clean_order_items i JOIN clean_orders o ON i.order_id = o.order_id GROUP BY 1"""

REVIEW_DELIVERY_IMPACT_SQL = f"""WITH {CLEAN_CTES}
SELECT CASE WHEN o.order_delivered_customer_date IS NULL THEN 'not_delivered'
            WHEN o.delivered_on_time THEN 'on_time' ELSE 'late' END AS delivery_status,
       count(*) AS reviews, count(DISTINCT r.order_id) AS orders,
       sum(r.review_score)::DOUBLE / count(r.review_score) AS avg_review_score,
       100.0 * count(*) FILTER (WHERE r.review_score <= 2) / count(*) AS low_score_rate,
       sum(o.days_to_deliver)::DOUBLE / nullif(count(o.days_to_deliver), 0) AS avg_days_to_deliver
FROM clean_reviews r JOIN clean_orders o ON r.order_id = o.order_id GROUP BY 1"""
