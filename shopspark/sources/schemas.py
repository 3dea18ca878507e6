"""Declared schemas of the raw marketplace exports.

Times arrive as text and postal prefixes as text with leading zeros, so both
stay strings on read; cleaning parses the times.
"""

from __future__ import annotations

from pyspark.sql.types import StructType

RAW_SCHEMAS_DDL: dict[str, str] = {
    "shop_orders": (
        "order_id string, customer_id string, order_status string, "
        "order_purchase_timestamp string, order_approved_at string, "
        "order_delivered_carrier_date string, order_delivered_customer_date string, "
        "order_estimated_delivery_date string"
    ),
    "shop_customers": (
        "customer_id string, customer_unique_id string, customer_zip_code_prefix string, "
        "customer_city string, customer_state string"
    ),
    "order_lines": (
        "order_id string, order_item_id int, product_id string, seller_id string, "
        "shipping_limit_date string, price double, freight_value double"
    ),
    "order_payments": (
        "order_id string, payment_sequential int, payment_type string, "
        "payment_installments bigint, payment_value double"
    ),
    "order_reviews": (
        "review_id string, order_id string, review_score bigint, review_comment_title string, "
        "review_comment_message string, review_creation_date string, review_answer_timestamp string"
    ),
    "products": (
        "product_id string, product_category_name string, product_name_lenght double, "
        "product_description_lenght double, product_photos_qty double, product_weight_g double, "
        "product_length_cm double, product_height_cm double, product_width_cm double"
    ),
    "category_names": "product_category_name string, product_category_name_english string",
    "sellers": "seller_id string, seller_zip_code_prefix string, seller_city string, seller_state string",
    "geolocation": (
        "geolocation_zip_code_prefix string, geolocation_lat double, geolocation_lng double, "
        "geolocation_city string, geolocation_state string"
    ),
}

RAW_TABLES: tuple[str, ...] = tuple(RAW_SCHEMAS_DDL)

# Names under which the cleaning job writes its eight output tables.
CLEANED_NAMES: dict[str, str] = {
    "products": "cleaned_product_table",
    "customers": "cleaned_customer_table",
    "geolocation": "cleaned_geolocation_table",
    "order_items": "cleaned_order_items_table",
    "payments": "cleaned_order_payments_table",
    "reviews": "cleaned_reviews_table",
    "sellers": "cleaned_sellers_table",
    "orders": "cleaned_orders_table",
}


def raw_schema(name: str) -> StructType:
    return StructType.fromDDL(RAW_SCHEMAS_DDL[name])
