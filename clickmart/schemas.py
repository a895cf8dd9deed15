"""Declared schemas for the input tables and the raw event table."""

from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Scalar fields sent by the store's event tracker, in the column order of the raw event table.
EVENT_TEXT_FIELDS = (
    "_id",
    "store_id",
    "referrer_url",
    "user_id_db",
    "resolution",
    "ip",
    "user_agent",
    "device_id",
    "time_stamp",
    "local_time",
    "current_url",
    "api_version",
    "collection",
    "email_address",
    "show_recommendation",
    "product_id",
    "collect_id",
    "cat_id",
    "recommendation",
    "utm_medium",
    "utm_source",
    "viewing_product_id",
    "recommendation_product_id",
    "key_search",
    "recommendation_clicked_position",
    "currency",
    "is_paypal",
    "price",
    "order_id",
    "recommendation_product_position",
)
OPTION_FIELDS = ("option_label", "option_id", "value_label", "value_id")
CART_LINE_FIELDS = ("product_id", "amount", "currency", "price")
LOCATION_FIELDS = ("country_code", "country_name", "region", "city")

# Attributes extracted from a product page, excluding the product ID and name.
PRODUCT_ATTRIBUTES = (
    "sku",
    "attribute_set",
    "type_id",
    "price",
    "min_price",
    "max_price",
    "gold_weight",
    "product_type",
    "category",
    "category_name",
    "store_code",
    "gender",
)


def _build_struct_type(*fields: str | StructField) -> StructType:
    """Build a StructType, treating bare field names as string fields."""
    return StructType(
        [
            StructField(field, StringType()) if isinstance(field, str) else field
            for field in fields
        ]
    )


OPTIONS = ArrayType(_build_struct_type(*OPTION_FIELDS))
CART = ArrayType(_build_struct_type(*CART_LINE_FIELDS, StructField("option", OPTIONS)))

RAW_EVENTS = _build_struct_type(
    *EVENT_TEXT_FIELDS,
    StructField("option", OPTIONS),
    StructField("cart_products", CART)
)
EVENT_DOCS = _build_struct_type(StructField("line_no", LongType()), "doc")
LANDING_FILES = _build_struct_type(
    StructField("upload_id", LongType()),
    "name",
    StructField("uploaded_at", TimestampType()),
    "content",
)
FILE_NOTICES = _build_struct_type(
    StructField("message_id", LongType()),
    "bucket",
    "name",
    StructField("delivered_at", TimestampType()),
)
PAGE_FETCHES = _build_struct_type(
    StructField("fetch_id", LongType()),
    "product_id",
    StructField("round", IntegerType()),
    StructField("priority", IntegerType()),
    "url",
    StructField("status", IntegerType()),
    "html",
    "error",
)
PRODUCT_DETAILS = _build_struct_type(
    "product_id", "product_name", *PRODUCT_ATTRIBUTES, "catalog_url", "source"
)
IP_LOCATIONS = _build_struct_type("ip", *LOCATION_FIELDS)
IP_RANGES = _build_struct_type(
    StructField("ip_from", LongType()),
    StructField("ip_to", LongType()),
    *LOCATION_FIELDS
)
EXCHANGE_RATES = _build_struct_type(
    "currency", StructField("rate_to_usd", DoubleType())
)
