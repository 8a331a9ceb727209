"""Declared schemas of the raw feed and the names of the staging tables.

The raw feed is read by these declared names and types, never inferred, so a
changed feed fails loudly instead of drifting.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, I, L, D = T.StringType(), T.IntegerType(), T.LongType(), T.DoubleType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


# Raw tables, in the order the staging load processes them, with the staging
# table each one becomes.
RAW_TABLES: dict[str, tuple[str, T.StructType]] = {
    "raw_customers": (
        "customers",
        _struct(
            ("customer_id", S),
            ("customer_unique_id", S),
            ("customer_zip_code_prefix", I),
            ("customer_city", S),
            ("customer_state", S),
        ),
    ),
    "raw_geolocation": (
        "geolocation",
        _struct(
            ("geolocation_zip_code_prefix", I),
            ("geolocation_lat", D),
            ("geolocation_lng", D),
            ("geolocation_city", S),
            ("geolocation_state", S),
        ),
    ),
    "raw_order_items": (
        "order_items",
        _struct(
            ("order_id", S),
            ("order_item_id", I),
            ("product_id", S),
            ("seller_id", S),
            ("shipping_limit_date", S),
            ("price", D),
            ("freight_value", D),
        ),
    ),
    "raw_payments": (
        "payments",
        _struct(
            ("order_id", S),
            ("payment_sequential", I),
            ("payment_type", S),
            ("payment_installments", S),
            ("payment_value", D),
        ),
    ),
    "raw_reviews": (
        "reviews",
        _struct(
            ("review_id", S),
            ("order_id", S),
            ("review_score", L),
            ("review_comment_title", S),
            ("review_comment_message", S),
            ("review_creation_date", S),
            ("review_answer_timestamp", S),
        ),
    ),
    "raw_orders": (
        "orders",
        _struct(
            ("order_id", S),
            ("customer_id", S),
            ("order_status", S),
            ("order_purchase_timestamp", S),
            ("order_approved_at", S),
            ("order_delivered_carrier_date", S),
            ("order_delivered_customer_date", S),
            ("order_estimated_delivery_date", S),
        ),
    ),
    "raw_products": (
        "products",
        _struct(
            ("product_id", S),
            ("product_category_name", S),
            ("product_name_lenght", D),
            ("product_description_lenght", D),
            ("product_photos_qty", D),
            ("product_weight_g", D),
            ("product_length_cm", D),
            ("product_height_cm", D),
            ("product_width_cm", D),
        ),
    ),
    "raw_sellers": (
        "sellers",
        _struct(
            ("seller_id", S),
            ("seller_zip_code_prefix", I),
            ("seller_city", S),
            ("seller_state", S),
        ),
    ),
    "raw_categories": (
        "categories",
        _struct(
            ("product_category_name", S),
            ("product_category_name_english", S),
        ),
    ),
}

STAGING_NAME = {raw: staged for raw, (staged, _) in RAW_TABLES.items()}
RAW_NAME = {staged: raw for raw, staged in STAGING_NAME.items()}


def raw_schema(raw_table: str) -> T.StructType:
    return RAW_TABLES[raw_table][1]


def raw_columns(raw_table: str) -> list[str]:
    return raw_schema(raw_table).fieldNames()


# Bookkeeping columns the staging layer adds to every raw row.
LOADED_AT = "_loaded_at"
# Position of the row in its raw file: the file and the row's index in it.
# Keep-first steps order by these two columns.
SOURCE_FILE = "_source_file"
SOURCE_ROW = "_source_row"
POSITION = [SOURCE_FILE, SOURCE_ROW]
