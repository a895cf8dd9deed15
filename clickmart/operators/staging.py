"""Staging layer: rename raw columns to their warehouse names and flatten arrays.

Four of the five models are published as catalog views. Each is defined once, as a SQL template
with a `{source}` placeholder that is shared by the view and the DataFrame function.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickmart.functions.columns import ColumnOrName
from clickmart.functions.times import event_time

_EVENT_RENAMES = {
    "_id": "event_id",
    "user_id_db": "customer_id",
    "cat_id": "category_id",
    "ip": "ip_address",
}

# Deduplicate a cart's lines, ignoring options. Selecting the four fields individually lets nested
# schema pruning skip the options during the scan.
DISTINCT_CART = """
    array_distinct(arrays_zip(
        cart_products.product_id, cart_products.amount, cart_products.price, cart_products.currency
    ))
"""

EVENT_OPTIONS_VIEW = """
    SELECT event_id, chosen.option_id, chosen.option_label, chosen.value_id, chosen.value_label
    FROM {source} LATERAL VIEW inline(option) chosen
"""

CART_LINES_VIEW = f"""
    SELECT DISTINCT event_id, store_id, order_id, line.*
    FROM {{source}} LATERAL VIEW inline({DISTINCT_CART}) line
"""

LOCATIONS_VIEW = """
    SELECT ip AS ip_address, country_code, country_name, region AS region_name, city AS city_name
    FROM {source}
"""

PRODUCTS_VIEW = """
    SELECT product_id, product_name, sku AS product_sku, attribute_set AS attribute_set_name,
           type_id AS product_type_id, price AS base_price, min_price, max_price, gold_weight,
           product_type, category AS category_id, category_name, store_code, gender, catalog_url
    FROM {source}
"""


def _run_view_query(query: str, source: DataFrame) -> DataFrame:
    return source.sparkSession.sql(query, source=source)


def stage_events(raw_events: DataFrame) -> DataFrame:
    """Apply warehouse column names and add the `event_at` timestamp, keeping duplicate rows.

    The result is the `events` input of the dimensions, facts and reports.
    """
    renamed = raw_events.withColumnsRenamed(_EVENT_RENAMES)
    return renamed.withColumn("event_at", event_time("time_stamp"))


def event_options(events: DataFrame) -> DataFrame:
    """Explode each event row into one row per top-level option, excluding options inside carts."""
    return _run_view_query(EVENT_OPTIONS_VIEW, events)


def cart_lines(events: DataFrame) -> DataFrame:
    """Return one row per event and cart line, deduplicated on raw strings before price parsing."""
    return _run_view_query(CART_LINES_VIEW, events)


def stage_locations(ip_locations: DataFrame) -> DataFrame:
    """Apply warehouse column names to IP locations."""
    return _run_view_query(LOCATIONS_VIEW, ip_locations)


def stage_products(product_details: DataFrame) -> DataFrame:
    """Apply warehouse column names to crawled products and drop the crawl metadata."""
    return _run_view_query(PRODUCTS_VIEW, product_details)


def select_distinct_events(events: DataFrame, *columns: ColumnOrName) -> DataFrame:
    """Select `event_id` and `columns`, deduplicating events that were loaded more than once.

    Duplicates of an event are identical, so a distinct over the selected columns is enough.
    """
    return events.select("event_id", *columns).distinct()


def with_array_lengths(events: DataFrame) -> DataFrame:
    """Flatten raw or staged events by replacing the two array columns with their lengths."""
    lengths = {
        "option_count": F.size("option"),
        "cart_line_count": F.size("cart_products"),
    }
    return events.withColumns(lengths).drop("option", "cart_products")
