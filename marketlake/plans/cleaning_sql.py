"""Reference SQL (DuckDB) for the cleaning jobs, over the raw tables.

``CLEAN_CTES`` defines ``clean_customers`` ... ``clean_reviews`` as common
table expressions without ``_loaded_at`` (a load time cannot be restated);
the other reference queries build on it.
"""

from __future__ import annotations

from marketlake.plans.sql_expressions import before, days, nonan, num, round2_even, strip, title, ts

_ORDER_TS = ["order_purchase_timestamp", "order_approved_at", "order_delivered_carrier_date",
             "order_delivered_customer_date", "order_estimated_delivery_date"]

CLEAN_CUSTOMERS_CTE = f"""
s_customers AS (SELECT *, row_number() OVER () AS _pos FROM raw_customers),
n_customers AS (
  SELECT customer_id, customer_unique_id, customer_zip_code_prefix,
         {title(strip('customer_city'))} AS customer_city,
         upper({strip('customer_state')}) AS customer_state, _pos
  FROM s_customers),
clean_customers AS (
  SELECT customer_id, customer_unique_id, customer_zip_code_prefix, customer_city, customer_state,
         customer_city || ', ' || customer_state AS customer_city_state
  FROM n_customers QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY _pos) = 1)"""

CLEAN_SELLERS_CTE = f"""
s_sellers AS (SELECT *, row_number() OVER () AS _pos FROM raw_sellers),
n_sellers AS (
  SELECT seller_id, seller_zip_code_prefix,
         {title(strip('seller_city'))} AS seller_city,
         upper({strip('seller_state')}) AS seller_state, _pos
  FROM s_sellers),
clean_sellers AS (
  SELECT seller_id, seller_zip_code_prefix, seller_city, seller_state,
         seller_city || ', ' || seller_state AS seller_city_state
  FROM n_sellers QUALIFY row_number() OVER (PARTITION BY seller_id ORDER BY _pos) = 1)"""

_p, _a, _c, _d, _e = _ORDER_TS
CLEAN_ORDERS_CTE = f"""
s_orders AS (SELECT *, row_number() OVER () AS _pos FROM raw_orders),
p_orders AS (
  SELECT order_id, customer_id, order_status, {", ".join(f"{ts(c)} AS {c}" for c in _ORDER_TS)}, _pos
  FROM s_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY _pos) = 1),
f_orders AS (
  SELECT *, {_a} IS NOT NULL AS is_approved, {_c} IS NOT NULL AS is_delivered_to_carrier,
         {_d} IS NOT NULL AS is_delivered_to_customer,
         {before(_a, _p)} AS approved_before_purchase, {before(_c, _p)} AS carrier_before_purchase,
         {before(_d, _p)} AS customer_delivery_before_purchase,
         {before(_d, _c)} AS customer_delivery_before_carrier,
         {before(_e, _p)} AS estimated_delivery_before_purchase
  FROM p_orders),
clean_orders AS (
  SELECT order_id, customer_id, order_status, {", ".join(_ORDER_TS)},
         is_approved, is_delivered_to_carrier, is_delivered_to_customer,
         approved_before_purchase, carrier_before_purchase, customer_delivery_before_purchase,
         customer_delivery_before_carrier, estimated_delivery_before_purchase,
         (approved_before_purchase OR carrier_before_purchase OR customer_delivery_before_purchase
          OR customer_delivery_before_carrier OR estimated_delivery_before_purchase) AS has_timeline_issue,
         {days(_p, _a)} AS days_to_approve, {days(_p, _c)} AS days_to_carrier,
         {days(_p, _d)} AS days_to_deliver, {days(_c, _d)} AS days_carrier_to_customer,
         coalesce({_d} <= {_e}, false) AS delivered_on_time
  FROM f_orders)"""

CLEAN_ORDER_ITEMS_CTE = f"""
s_items AS (SELECT *, row_number() OVER () AS _pos FROM raw_order_items),
clean_order_items AS (
  SELECT order_id, order_item_id, product_id, seller_id, {ts('shipping_limit_date')} AS shipping_limit_date,
         price, freight_value, {round2_even('price + freight_value')} AS total_item_value
  FROM s_items
  WHERE coalesce(price > 0 AND NOT isnan(price), false)
    AND coalesce(freight_value >= 0 AND NOT isnan(freight_value), false)
  QUALIFY row_number() OVER (PARTITION BY order_id, order_item_id ORDER BY _pos) = 1)"""

CLEAN_PAYMENTS_CTE = f"""
s_payments AS (SELECT *, row_number() OVER () AS _pos FROM raw_payments),
c_payments AS (
  SELECT order_id, coalesce(lower({strip('payment_type')}), 'unknown') AS payment_type,
         {num('payment_sequential')} AS _seq, {num('payment_installments')} AS _inst,
         {nonan('payment_value')} AS _value, _pos
  FROM s_payments),
clean_payments AS (
  SELECT order_id, CAST(_seq AS INTEGER) AS payment_sequential, payment_type,
         CAST(_inst AS INTEGER) AS payment_installments, _value AS payment_value,
         _inst > 1 AS is_installment_payment,
         CASE WHEN _inst > 0 THEN CAST(printf('%.2f', _value / _inst) AS DOUBLE) END AS payment_value_per_installment
  FROM c_payments
  WHERE _seq IS NOT NULL AND _inst IS NOT NULL AND _value IS NOT NULL AND _seq > 0 AND _inst >= 0 AND _value > 0
  QUALIFY row_number() OVER (PARTITION BY order_id, CAST(_seq AS INTEGER) ORDER BY _pos) = 1)"""

_SIZES = ["product_weight_g", "product_length_cm", "product_height_cm", "product_width_cm"]
_META = ["product_name_lenght", "product_description_lenght", "product_photos_qty"]

CLEAN_PRODUCTS_CTE = f"""
s_products AS (SELECT *, row_number() OVER () AS _pos FROM raw_products),
k_products AS (SELECT * FROM s_products QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY _pos) = 1),
lookup AS (
  SELECT lower({strip('product_category_name')}) AS cat, product_category_name_english AS english
  FROM raw_categories WHERE product_category_name IS NOT NULL),
n_products AS (
  SELECT p.product_id, lower({strip('p.product_category_name')}) IS NULL AS is_product_category_missing,
         coalesce(lower({strip('p.product_category_name')}), 'unknown') AS product_category_name,
         {", ".join(f"{nonan('p.' + c)} AS {c}" for c in _META)},
         {", ".join(f"{nonan('p.' + c)} AS _raw_{c}" for c in _SIZES)}
  FROM k_products p),
t_products AS (
  SELECT n.*, coalesce(l.english, 'unknown') AS product_category_name_english,
         ({" OR ".join(f"_raw_{c} IS NULL" for c in _SIZES)}) AS had_missing_physical_dimension,
         {", ".join(f"CASE WHEN _raw_{c} > 0 THEN _raw_{c} END AS {c}" for c in _SIZES)}
  FROM n_products n LEFT JOIN lookup l ON n.product_category_name = l.cat),
cat_medians AS (
  SELECT product_category_name, {", ".join(f"median({c}) AS m_{c}" for c in _SIZES)}
  FROM t_products GROUP BY product_category_name),
all_medians AS (SELECT {", ".join(f"median({c}) AS g_{c}" for c in _SIZES)} FROM t_products),
clean_products AS (
  SELECT t.product_id, t.product_category_name,
         {", ".join(f"coalesce(t.{c}, 0.0::DOUBLE) AS {c}" for c in _META)},
         {", ".join(f"coalesce(t.{c}, m.m_{c}, (SELECT g_{c} FROM all_medians)) AS {c}" for c in _SIZES)},
         t.is_product_category_missing, t.product_category_name_english, t.had_missing_physical_dimension,
         ({" OR ".join(f"coalesce(t.{c}, 0) > 0" for c in _META)}) AS has_product_metadata
  FROM t_products t LEFT JOIN cat_medians m ON t.product_category_name = m.product_category_name)"""

CLEAN_REVIEWS_CTE = f"""
n_reviews AS (
  SELECT review_id, order_id, review_score,
         nullif({strip('review_comment_title')}, '') AS review_comment_title,
         nullif({strip('review_comment_message')}, '') AS review_comment_message,
         {ts('review_creation_date')} AS review_creation_date,
         {ts('review_answer_timestamp')} AS review_answer_timestamp
  FROM raw_reviews),
d_reviews AS (SELECT DISTINCT * FROM n_reviews),
clean_reviews AS (
  SELECT *, review_comment_title IS NOT NULL AS has_review_title,
         review_comment_message IS NOT NULL AS has_review_message,
         {before('review_answer_timestamp', 'review_creation_date')} AS answer_before_review_creation,
         {days('review_creation_date', 'review_answer_timestamp')} AS response_time_days
  FROM d_reviews)"""

CLEAN_CTES = ",".join([CLEAN_CUSTOMERS_CTE, CLEAN_SELLERS_CTE, CLEAN_ORDERS_CTE, CLEAN_ORDER_ITEMS_CTE,
                       CLEAN_PAYMENTS_CTE, CLEAN_PRODUCTS_CTE, CLEAN_REVIEWS_CTE])


def clean_table_sql(table: str) -> str:
    """The cleaned rows of one table (without ``_loaded_at``)."""
    return f"WITH {CLEAN_CTES} SELECT * FROM clean_{table}"
