"""Visitor behaviour analytics queries."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from clickmart.operators import graphs, journeys, traffic
from clickmart.queries.common import (
    CHECK_TIME,
    read_events,
    read_locations,
    read_rates,
    read_unique_products,
)


def traffic_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily events, distinct devices and purchases per country."""
    return traffic.traffic_by_country(
        read_events(spark, data_dir), read_locations(spark, data_dir)
    )


def product_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count views, cart additions and purchases per product."""
    return traffic.product_conversion(
        read_events(spark, data_dir), read_unique_products(spark, data_dir)
    )


def option_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare selection and purchase counts for each option value, by product type."""
    return traffic.option_popularity(
        read_events(spark, data_dir), read_unique_products(spark, data_dir)
    )


def recommendation_click_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute recommendation notice and click-through rates per store and placement."""
    return traffic.recommendation_rates(read_events(spark, data_dir))


def search_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count searches per term, and those followed by a product view within five minutes."""
    return traffic.search_terms(read_events(spark, data_dir))


def device_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize events per device, splitting on inactivity gaps of more than 30 minutes."""
    return journeys.sessions(read_events(spark, data_dir))


def purchase_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count devices at each funnel stage from product view to purchase, per store."""
    return journeys.purchase_funnel(read_events(spark, data_dir))


def abandoned_carts(
    spark: SparkSession, data_dir: str, check_time: datetime = CHECK_TIME
) -> DataFrame:
    """Return carts abandoned for at least a day as of `check_time`, with their USD value."""
    return journeys.abandoned_carts(
        read_events(spark, data_dir), read_rates(spark, data_dir), check_time
    )


def campaign_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each purchase to its device's last campaign touch within a seven-day lookback."""
    return journeys.campaign_attribution(
        read_events(spark, data_dir), read_rates(spark, data_dir)
    )


def weekly_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention for weekly cohorts of new devices."""
    return journeys.weekly_retention(read_events(spark, data_dir))


def visitor_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve visitor identities by linking devices that share a logged-in customer."""
    return graphs.resolve_visitor_identities(read_events(spark, data_dir))


def recommendation_graph_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's PageRank in the recommendation click graph."""
    return graphs.rank_recommended_products(read_events(spark, data_dir))
