"""Reference SQL (DuckDB) for the star schema and the sales view, built on
the cleaning SQL.  Dense keys are a plain ``row_number()`` in natural-key
order here, which is what the distributed numbering must equal."""

from __future__ import annotations

from marketlake.plans.cleaning_sql import CLEAN_CTES

_DATE_COLS = ["order_purchase_timestamp", "order_approved_at", "order_delivered_carrier_date",
              "order_delivered_customer_date", "order_estimated_delivery_date"]


def _dkey(x: str) -> str:
    return f"CAST(year({x}) * 10000 + month({x}) * 100 + day({x}) AS INTEGER)"


STAR_CTES = f"""
span AS (
  SELECT least(DATE '2016-01-01', {", ".join(f"min(CAST({c} AS DATE))" for c in _DATE_COLS)}) AS lo,
         greatest(DATE '2026-12-31', {", ".join(f"max(CAST({c} AS DATE))" for c in _DATE_COLS)}) AS hi
  FROM clean_orders),
days AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS full_date FROM span),
dim_date AS (
  SELECT {_dkey('full_date')} AS date_key, full_date, CAST(year(full_date) AS INTEGER) AS year,
         CAST(quarter(full_date) AS INTEGER) AS quarter,
         'Q' || CAST(quarter(full_date) AS VARCHAR) || ' ' || CAST(year(full_date) AS VARCHAR) AS quarter_name,
         CAST(month(full_date) AS INTEGER) AS month_num, strftime(full_date, '%B') AS month_name,
         CAST(weekofyear(full_date) AS INTEGER) AS week_of_year, CAST(isodow(full_date) AS INTEGER) AS day_of_week,
         strftime(full_date, '%A') AS day_name, isodow(full_date) >= 6 AS is_weekend, false AS is_holiday
  FROM days),
dim_customer AS (
  SELECT CAST(row_number() OVER (ORDER BY customer_id) AS BIGINT) AS customer_key, *
  FROM (SELECT DISTINCT customer_id, customer_unique_id, customer_zip_code_prefix, customer_city, customer_state,
               customer_city_state FROM clean_customers)),
dim_seller AS (
  SELECT CAST(row_number() OVER (ORDER BY seller_id) AS BIGINT) AS seller_key, *
  FROM (SELECT DISTINCT seller_id, seller_zip_code_prefix, seller_city, seller_state, seller_city_state
        FROM clean_sellers)),
dim_product AS (
  SELECT CAST(row_number() OVER (ORDER BY product_id) AS BIGINT) AS product_key, *
  FROM (SELECT DISTINCT product_id, product_category_name, product_category_name_english,
               CAST(product_weight_g AS DECIMAL(10,2)) AS product_weight_g,
               CAST(product_length_cm AS DECIMAL(10,2)) AS product_length_cm,
               CAST(product_height_cm AS DECIMAL(10,2)) AS product_height_cm,
               CAST(product_width_cm AS DECIMAL(10,2)) AS product_width_cm, has_product_metadata
        FROM clean_products)),
fact_base AS (
  SELECT i.order_id, i.order_item_id, c.customer_key, p.product_key, s.seller_key,
         {_dkey('o.order_purchase_timestamp')} AS purchase_date_key,
         {_dkey('o.order_delivered_customer_date')} AS delivery_date_key,
         CAST(i.price AS DECIMAL(10,2)) AS price, CAST(i.freight_value AS DECIMAL(10,2)) AS freight_value,
         CAST(i.total_item_value AS DECIMAL(10,2)) AS total_item_value,
         CAST(o.days_to_deliver AS DECIMAL(10,1)) AS days_to_deliver,
         o.delivered_on_time, o.has_timeline_issue
  FROM clean_order_items i JOIN clean_orders o ON i.order_id = o.order_id
  LEFT JOIN dim_customer c ON o.customer_id = c.customer_id
  LEFT JOIN dim_product p ON i.product_id = p.product_id
  LEFT JOIN dim_seller s ON i.seller_id = s.seller_id),
fact_order_items AS (
  SELECT CAST(row_number() OVER (ORDER BY order_id, order_item_id) AS BIGINT) AS order_item_sk, * FROM fact_base),
sales_view AS (
  SELECT f.order_id, f.order_item_id, d.full_date, d.year, d.month_num, d.month_name,
         p.product_category_name_english, c.customer_state, c.customer_city_state, s.seller_state,
         s.seller_city_state, f.price, f.freight_value, f.total_item_value, f.days_to_deliver,
         f.delivered_on_time, f.delivery_date_key, f.has_timeline_issue
  FROM fact_order_items f JOIN dim_date d ON f.purchase_date_key = d.date_key
  JOIN dim_product p ON f.product_key = p.product_key
  JOIN dim_customer c ON f.customer_key = c.customer_key
  JOIN dim_seller s ON f.seller_key = s.seller_key)"""

WITH_STAR = f"WITH {CLEAN_CTES},{STAR_CTES}"

DIM_DATE_SQL = f"{WITH_STAR} SELECT * FROM dim_date"
DIM_CUSTOMER_SQL = f"{WITH_STAR} SELECT * FROM dim_customer"
DIM_SELLER_SQL = f"{WITH_STAR} SELECT * FROM dim_seller"
DIM_PRODUCT_SQL = f"{WITH_STAR} SELECT * FROM dim_product"
FACT_ORDER_ITEMS_SQL = f"{WITH_STAR} SELECT * FROM fact_order_items"
FACT_LAYOUT_SQL = (f"{WITH_STAR} SELECT *, CAST(purchase_date_key // 100 AS INTEGER) AS purchase_month "
                   f"FROM fact_order_items")
SALES_VIEW_SQL = f"{WITH_STAR} SELECT * FROM sales_view"
