"""Sales reports."""

from pyspark.sql import DataFrame, SparkSession

from clickmart.operators import sales
from clickmart.queries.common import (
    read_events,
    read_purchased_lines,
    read_unique_locations,
    read_unique_products,
)


def daily_store_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily sales per store with rolling seven-day revenue."""
    return sales.daily_store_revenue(read_purchased_lines(spark, data_dir))


def revenue_by_geography(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up sales by customer city, region and country, with a grand total."""
    return sales.revenue_by_geography(
        read_purchased_lines(spark, data_dir), read_unique_locations(spark, data_dir)
    )


def top_products_by_category(
    spark: SparkSession, data_dir: str, per_category: int = 5
) -> DataFrame:
    """Return the top products in each category by units sold."""
    return sales.top_products(
        read_purchased_lines(spark, data_dir),
        read_unique_products(spark, data_dir),
        per_category,
    )


def customer_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score customers by recency, frequency and monetary value (RFM)."""
    return sales.customer_value(read_purchased_lines(spark, data_dir))


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return co-purchased product pairs with their confidence and lift."""
    return sales.find_co_purchased_products(read_events(spark, data_dir))
