"""Input readers and defaults shared across queries."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from clickmart.functions.documents import field_columns
from clickmart.operators import dimensions, pricing, staging
from clickmart.operators.documents import parse_documents
from clickmart.sources.inputs import read_input

# Default as-of timestamp for freshness checks and abandoned cart detection.
CHECK_TIME = datetime(2024, 2, 5, tzinfo=timezone.utc)


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and parse the event document dump."""
    return parse_documents(read_input(spark, data_dir, "event_docs"))


def read_document_fields(
    spark: SparkSession, data_dir: str, *field_names: str
) -> DataFrame:
    """Read the given top-level document fields as string columns."""
    return read_documents(spark, data_dir).select(field_columns(*field_names))


def read_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and stage the raw events."""
    return staging.stage_events(read_input(spark, data_dir, "raw_events"))


def read_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the exchange rate lookup table."""
    return read_input(spark, data_dir, "exchange_rates")


def read_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and stage the IP locations."""
    return staging.stage_locations(read_input(spark, data_dir, "ip_locations"))


def read_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and stage the product details."""
    return staging.stage_products(read_input(spark, data_dir, "product_details"))


def read_unique_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read locations, deduplicated by IP address."""
    return dimensions.deduplicate_locations(read_input(spark, data_dir, "ip_locations"))


def read_unique_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read products, deduplicated by product ID."""
    return dimensions.deduplicate_products(read_products(spark, data_dir))


def read_purchased_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read deduplicated purchase lines with USD prices."""
    return pricing.purchased_lines(
        read_events(spark, data_dir), read_rates(spark, data_dir)
    )
