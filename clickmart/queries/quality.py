"""Data quality queries that monitor the raw tables and audit the warehouse models."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from clickmart.operators import (
    dimensions,
    facts,
    monitoring,
    pricing,
    sketches,
    staging,
)
from clickmart.plans import star
from clickmart.queries.common import (
    CHECK_TIME,
    read_events,
    read_locations,
    read_products,
    read_purchased_lines,
    read_rates,
)
from clickmart.sources.inputs import read_input
from clickmart.sources.tables import Table
from clickmart.sources.warehouse import Warehouse


def profile_raw_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the three raw tables with row, null, distinct and event type counts."""
    table_names = ("raw_events", "ip_locations", "product_details")
    return monitoring.raw_table_profile(
        *[read_input(spark, data_dir, name) for name in table_names]
    )


def star_data_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the star schema for duplicate and null keys."""
    events = read_events(spark, data_dir)
    dims = star.build_dimension_models(
        events, read_locations(spark, data_dir), read_products(spark, data_dir)
    )
    lookup_dims = dims["dim_customers"], dims["dim_products"], dims["dim_locations"]
    fact = facts.weighted_sales_order_fact(
        events, read_rates(spark, data_dir), *lookup_dims
    )
    return star.check_keys({"stg_events": events, **dims, star.FACT_TABLE: fact})


def source_freshness(
    spark: SparkSession, data_dir: str, check_time: datetime = CHECK_TIME
) -> DataFrame:
    """Check event freshness, overall and per store."""
    return monitoring.check_freshness(read_events(spark, data_dir), check_time)


def fact_fanout_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the excess rows per purchase in `fact_sales_order` and the causes of the fan-out."""
    events = read_events(spark, data_dir)
    return facts.fanout_audit(
        events,
        dimensions.dim_customers(events),
        dimensions.dim_products(read_products(spark, data_dir)),
        dimensions.dim_locations(read_locations(spark, data_dir)),
    )


def duplicate_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders that count as several purchases because they were sent more than once."""
    return monitoring.find_duplicate_orders(read_purchased_lines(spark, data_dir))


def price_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report unreliable USD prices by store and currency."""
    cart_lines = staging.cart_lines(read_events(spark, data_dir))
    return pricing.price_quality(cart_lines, read_rates(spark, data_dir))


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate USD price quantiles per store. Locale parsing errors appear as extreme outliers."""
    cart_lines = staging.cart_lines(read_events(spark, data_dir))
    return sketches.estimate_price_quantiles(
        pricing.with_usd_price(cart_lines, read_rates(spark, data_dir))
    )


def approx_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find IP addresses, devices and products that account for at least 1% of event rows."""
    raw_events = read_input(spark, data_dir, "raw_events")
    return sketches.find_heavy_hitters(raw_events, ["ip", "device_id", "product_id"])


def approx_daily_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write daily sketches and use them to estimate distinct devices and IPs per period."""
    table = Table(Warehouse.scratch(spark).marts, "daily_reach_sketches")
    return sketches.estimate_reach(
        table.store(sketches.daily_reach_sketches(read_events(spark, data_dir)))
    )
