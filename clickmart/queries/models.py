"""Queries that build the warehouse's staging, dimension and fact models."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from clickmart.operators import dimensions, facts, pricing, staging
from clickmart.operators.skew import join_lookup
from clickmart.plans import end_to_end, repair, star
from clickmart.plans.sales_fact import SalesFact
from clickmart.queries.common import (
    read_events,
    read_locations,
    read_products,
    read_purchased_lines,
    read_rates,
    read_unique_locations,
    read_unique_products,
)
from clickmart.sources.inputs import register_input, read_input
from clickmart.sources.tables import Table
from clickmart.sources.warehouse import Warehouse


def _store_as_mart(name: str, rows: DataFrame) -> DataFrame:
    return Table(Warehouse.scratch(rows.sparkSession).marts, name).store(rows)


def deduplicate_raw_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write deduplicated raw events and return each event's original copy count."""
    raw_events = read_input(spark, data_dir, "raw_events")
    target_table = Table(Warehouse.scratch(spark).raw, "events_repaired")
    duplicates = repair.find_duplicates(raw_events)
    repair.deduplicate_events(raw_events, target_table, duplicates)
    events_with_counts = repair.with_copy_count(
        staging.with_array_lengths(target_table.read()), duplicates
    )
    return events_with_counts.select(
        "_id", "collection", "time_stamp", "cart_line_count", "copies"
    )


def stage_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write staged events with warehouse column names and a parsed event timestamp."""
    table = Table(Warehouse.scratch(spark).staging, "stg_events")
    return staging.with_array_lengths(table.store(read_events(spark, data_dir)))


def stage_event_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each event row into one row per option."""
    return staging.event_options(read_events(spark, data_dir))


def stage_cart_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode carts into one row per event and distinct cart line."""
    return staging.cart_lines(read_events(spark, data_dir))


def stage_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return IP locations with warehouse column names."""
    return read_locations(spark, data_dir)


def stage_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return crawled products with warehouse column names."""
    return read_products(spark, data_dir)


def parse_cart_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct cart price string with its detected format and parsed value."""
    return pricing.summarize_price_parsing(stage_cart_lines(spark, data_dir))


def priced_cart_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return distinct cart lines with their unit prices in USD."""
    return pricing.with_usd_price(
        stage_cart_lines(spark, data_dir), read_rates(spark, data_dir)
    )


def purchased_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated purchase lines with product, customer, timestamp and revenue."""
    return read_purchased_lines(spark, data_dir).select(
        "event_id",
        "order_id",
        "store_id",
        "customer_id",
        "ip_address",
        "event_at",
        "product_id",
        "quantity",
        "price_usd",
        "revenue_usd",
    )


def dim_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the customer dimension of customer IDs and emails."""
    return _store_as_mart(
        "dim_customers", dimensions.dim_customers(read_events(spark, data_dir))
    )


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the date dimension, covering only dates with events."""
    return _store_as_mart("dim_date", dimensions.dim_date(read_events(spark, data_dir)))


def dim_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the device dimension of device IDs, user agents and screen resolutions."""
    return _store_as_mart(
        "dim_devices", dimensions.dim_devices(read_events(spark, data_dir))
    )


def dim_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the location dimension of IP addresses and their geolocations."""
    return _store_as_mart(
        "dim_locations", dimensions.dim_locations(read_locations(spark, data_dir))
    )


def dim_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the dimension of product options and their values."""
    return _store_as_mart(
        "dim_options", dimensions.dim_options(stage_event_options(spark, data_dir))
    )


def dim_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the product dimension from the crawled products."""
    return _store_as_mart(
        "dim_products", dimensions.dim_products(read_products(spark, data_dir))
    )


def dim_customers_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per customer with their latest email."""
    return dimensions.current_customers(read_events(spark, data_dir))


def dim_locations_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return locations deduplicated by IP address."""
    return read_unique_locations(spark, data_dir)


def dim_products_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return products deduplicated by product ID, including non-numeric IDs."""
    return read_unique_products(spark, data_dir)


def dim_date_spine(
    spark: SparkSession, data_dir: str, end: date | None = None
) -> DataFrame:
    """Write a continuous date spine, including dates without events."""
    return _store_as_mart(
        "dim_date_spine", dimensions.date_spine(read_events(spark, data_dir), end=end)
    )


def customer_email_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's email history with validity intervals (SCD Type 2)."""
    return dimensions.email_history(read_events(spark, data_dir))


def fact_sales_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the star schema's sales fact: purchase lines with USD prices and dimension keys."""
    events = read_events(spark, data_dir)
    fact = facts.sales_order_fact(
        events,
        read_rates(spark, data_dir),
        dimensions.dim_customers(events),
        dimensions.dim_products(read_products(spark, data_dir)),
        dimensions.dim_locations(read_locations(spark, data_dir)),
    )
    return _store_as_mart(star.FACT_TABLE, fact)


def fact_sales_partitioned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the date-partitioned sales fact, with one row per purchase line."""
    fact = SalesFact.from_inputs(Warehouse.scratch(spark), data_dir)
    fact.rebuild(pricing.purchase_rows(read_events(spark, data_dir)))
    return fact.table.read()


def build_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all staging models and marts, and list them with their row counts."""
    warehouse = Warehouse.scratch(spark)
    table_names = ("raw_events", "ip_locations", "product_details")
    raw_tables = star.RawTables(
        *[register_input(warehouse.raw, data_dir, name) for name in table_names]
    )
    star.build_star(warehouse, raw_tables, read_rates(spark, data_dir))
    return star.describe_published_models(warehouse)


def documents_to_sales_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run enrichment, export, load and modelling on the dump, and return the sales fact."""
    warehouse = Warehouse.scratch(spark)
    end_to_end.run(warehouse, end_to_end.Sources.read(spark, data_dir))
    return Table(warehouse.marts, star.FACT_TABLE).read()


def refresh_warehouse_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the star schema from stored lookups, refresh both, and return geolocated sales."""
    warehouse = Warehouse.scratch(spark)
    sources = end_to_end.Sources.read(spark, data_dir)
    end_to_end.publish_with_lookups(
        warehouse,
        register_input(warehouse.raw, data_dir, "raw_events"),
        read_input(spark, data_dir, "ip_locations"),
        sources.product_details,
        sources.exchange_rates,
    )
    end_to_end.refresh_lookups(warehouse, sources)
    models = star.read_stored_models(warehouse)
    location_cols = ["country_code", "region_name", "city_name"]
    locations = models["dim_locations"].select("location_key", *location_cols)
    return join_lookup(models[star.FACT_TABLE], locations, "location_key")
