"""Queries that import, profile and normalize the event document dump."""

from pyspark.sql import DataFrame, SparkSession

from clickmart.operators import exploration, normalize, sketches
from clickmart.plans.importing import DocumentStore
from clickmart.queries.common import read_document_fields, read_documents
from clickmart.sources.inputs import read_input
from clickmart.sources.warehouse import Warehouse


def import_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the dump and return each line's status, including any rejection reason."""
    store = DocumentStore(Warehouse.scratch(spark))
    store.import_lines(read_input(spark, data_dir, "event_docs"))
    return store.line_statuses().drop("source_file")


def collection_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the collection with a document count and a sample."""
    return exploration.summarize_documents(read_documents(spark, data_dir))


def field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the JSON types and null frequency of each top-level field."""
    return exploration.field_profile(read_documents(spark, data_dir))


def field_presence_by_kind(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often each field is present, by event type."""
    return exploration.field_presence(read_documents(spark, data_dir))


def approx_field_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct values per field."""
    return sketches.estimate_field_cardinality(read_documents(spark, data_dir))


def document_time_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the event time range and the number of documents without a valid timestamp."""
    return exploration.time_range(read_documents(spark, data_dir))


def document_kind_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count documents per event type, most frequent first."""
    event_types = read_document_fields(spark, data_dir, "collection")
    return exploration.ranked_counts(event_types, "collection", "event_count")


def option_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often `option` is an array, an object, a scalar or missing."""
    return exploration.option_shapes(read_documents(spark, data_dir))


def option_label_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count occurrences of each option label in the raw documents."""
    return exploration.option_label_counts(read_documents(spark, data_dir))


def normalize_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten document options of any JSON shape into rows with a uniform schema."""
    return normalize.option_rows(read_documents(spark, data_dir))


def normalize_carts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten document carts into string columns, with one row per cart line and option."""
    return normalize.cart_rows(read_documents(spark, data_dir))
