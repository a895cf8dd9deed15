"""Traffic, product engagement and search reports. Every report deduplicates events."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickmart import kinds
from clickmart.functions.columns import has_text
from clickmart.functions.times import utc_date
from clickmart.operators.journeys import device_events
from clickmart.operators.skew import join_lookup, asof_join
from clickmart.operators.staging import select_distinct_events
from clickmart.sources.scratch import materialize

_PLACEMENTS = ("product_detail", "listing_page", "landing_page")
_INTERACTION_TYPES = ("visible", "noticed", "clicked")


def traffic_by_country(events: DataFrame, locations: DataFrame) -> DataFrame:
    """Count events, devices and purchases per UTC day and country.

    If the staged locations map an IP address to several countries, the lowest country code is used.
    """
    dated_events = select_distinct_events(
        events.dropna(subset="event_at"),
        utc_date("event_at").alias("event_date"),
        "ip_address",
        F.nullif("device_id", F.lit("")).alias("device_id"),
        (F.col("collection") == kinds.PURCHASE).alias("is_purchase"),
    )
    # Pre-aggregate to reduce each bot's events to one row per day before the location join.
    visits = dated_events.groupBy("event_date", "ip_address", "device_id").agg(
        F.count("*").alias("events"), F.count_if("is_purchase").alias("purchases")
    )
    countries = locations.groupBy("ip_address").agg(
        F.min("country_code").alias("country_code")
    )
    return (
        join_lookup(visits, countries, "ip_address")
        .groupBy("event_date", "country_code")
        .agg(
            F.sum("events").alias("events"),
            F.count_distinct("device_id").alias("devices"),
            F.sum("purchases").alias("purchases"),
        )
    )


def product_conversion(events: DataFrame, products: DataFrame) -> DataFrame:
    """Count each product's views, cart additions and purchases, and compute purchases per view."""
    event_type = F.col("collection")
    product_ids = F.when(
        event_type == kinds.PURCHASE, F.col("cart_products.product_id")
    ).otherwise(F.array("product_id"))
    product_events = select_distinct_events(
        events.where(
            event_type.isin(kinds.PRODUCT_VIEW, kinds.CART_ADD, kinds.PURCHASE)
        ),
        event_type,
        F.explode(product_ids).alias("product_id"),
    )
    counts = (
        product_events.where(has_text("product_id"))
        .groupBy("product_id")
        .agg(
            F.count_if(event_type == kinds.PRODUCT_VIEW).alias("views"),
            F.count_if(event_type == kinds.CART_ADD).alias("cart_adds"),
            F.count_if(event_type == kinds.PURCHASE).alias("purchases"),
        )
    )
    return counts.join(products, "product_id", "left").select(
        "product_id",
        "product_name",
        "views",
        "cart_adds",
        "purchases",
        F.try_divide("purchases", "views").alias("purchase_rate"),
    )


def option_popularity(events: DataFrame, products: DataFrame) -> DataFrame:
    """Count selections and purchases of each option value per product type."""
    event_type = F.col("collection")
    selection_events = events.where(
        event_type.isin(kinds.OPTION_SELECTION, kinds.QUALITY_SELECTION)
    )
    selections = select_distinct_events(selection_events, "product_id", "option")
    lines = F.arrays_zip("cart_products.product_id", "cart_products.option").alias(
        "lines"
    )
    purchases = select_distinct_events(
        events.where(event_type == kinds.PURCHASE), lines
    )
    option_values = (
        selections.select("product_id", "option", F.lit(False).alias("is_bought"))
        .union(purchases.select(F.inline("lines"), F.lit(True)))
        .select("product_id", "is_bought", F.inline("option"))
        .where(has_text("option_label") & has_text("value_label"))
    )
    counts_by_product = option_values.groupBy(
        "product_id", "option_label", "value_label"
    ).agg(
        F.count_if(~F.col("is_bought")).alias("selections"),
        F.count_if("is_bought").alias("bought"),
    )
    option_key = ["product_type", "option_label"]
    counts_by_type = materialize(
        join_lookup(
            counts_by_product,
            products.select("product_id", "product_type"),
            "product_id",
        )
        .groupBy(*option_key, "value_label")
        .agg(F.sum("selections").alias("selections"), F.sum("bought").alias("bought"))
    )
    # Aggregate and join back: free-text options like engravings have too many values for a window.
    totals = counts_by_type.groupBy(option_key).agg(F.sum("selections").alias("total"))
    joined = join_lookup(counts_by_type, totals, *option_key)
    return joined.withColumn(
        "selection_share", F.try_divide("selections", "total")
    ).drop("total")


def recommendation_rates(events: DataFrame) -> DataFrame:
    """Compute recommendation notice and click-through rates per store and placement."""
    infix = "_recommendation_"
    event_types = [
        placement + infix + interaction
        for placement in _PLACEMENTS
        for interaction in _INTERACTION_TYPES
    ]
    interactions = select_distinct_events(
        events.where(F.col("collection").isin(event_types)), "store_id", "collection"
    )
    parts = F.split("collection", infix)
    counts = interactions.groupBy("store_id", parts[0].alias("placement")).agg(
        *[
            F.count_if(parts[1] == interaction).alias(interaction)
            for interaction in _INTERACTION_TYPES
        ]
    )
    return counts.withColumns(
        {
            "notice_rate": F.try_divide("noticed", "visible"),
            "click_rate": F.try_divide("clicked", "visible"),
        }
    )


def search_terms(events: DataFrame, window_seconds: int = 300) -> DataFrame:
    """Count searches per term, and those followed by a product view within `window_seconds`.

    Terms are normalized for case and whitespace.
    """
    events = device_events(events)
    term = F.trim(F.regexp_replace(F.lower("key_search"), r"\s+", " "))
    # Shift each search to the end of its window so the backward as-of join finds only later views.
    searches = select_distinct_events(
        events.where(F.col("collection") == kinds.SEARCH),
        "device_id",
        (F.col("second") + window_seconds).alias("second"),
        term.alias("term"),
    ).where(has_text("term"))
    views = events.where(F.col("collection") == kinds.PRODUCT_VIEW).select(
        "device_id", "second"
    )
    return (
        asof_join(searches, views, "device_id", within=window_seconds - 1)
        .groupBy("term")
        .agg(
            F.count("*").alias("searches"),
            F.count_distinct("device_id").alias("devices"),
            F.count("latest").alias("followed"),
        )
    )
