"""Queries that run a streaming job on the currently available input and return its sink table."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from clickmart.plans.loading import RawLoader
from clickmart.plans.sales_fact import sales_lines_table
from clickmart.sources.inputs import read_input, stream_input
from clickmart.sources.landing import UploadTable
from clickmart.sources.warehouse import Warehouse
from clickmart.streaming import ingest, marts
from clickmart.streaming.jobs import StreamJobs


def _run_streaming_job(
    spark: SparkSession, data_dir: str, job: Callable[[StreamJobs], StreamingQuery]
) -> Warehouse:
    warehouse = Warehouse.scratch(spark)
    job(StreamJobs(warehouse, data_dir)).awaitTermination()
    return warehouse


def stream_load_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load files as their notifications arrive and return the load result for each."""
    landing_zone = UploadTable(read_input(spark, data_dir, "landing_files"))
    loader = RawLoader(Warehouse.scratch(spark), landing_zone)
    ingest.start_file_ingestion(
        stream_input(spark, data_dir, "file_notices"), loader
    ).awaitTermination()
    return loader.file_results()


def stream_locate_new_ips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Geolocate IP addresses in the event stream that are missing from the lookup table."""
    return ingest.new_locations_table(
        _run_streaming_job(spark, data_dir, StreamJobs.locations)
    ).read()


def stream_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the fields and types of incoming documents against the raw event schema."""
    return ingest.field_types_table(
        _run_streaming_job(spark, data_dir, StreamJobs.schema_drift)
    ).read()


def stream_sales_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally load purchases from the event stream into the partitioned sales fact table."""
    return sales_lines_table(
        _run_streaming_job(spark, data_dir, StreamJobs.sales)
    ).read()


def stream_hourly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count streamed events by hour and type, counting late and duplicate events once."""
    warehouse = _run_streaming_job(spark, data_dir, StreamJobs.hourly_activity)
    return marts.hourly_activity_table(warehouse).read()


def stream_customer_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert customers from the event stream, keeping one current row per customer."""
    return marts.customers_table(
        _run_streaming_job(spark, data_dir, StreamJobs.customers)
    ).read()


def stream_device_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize the event stream by device."""
    return marts.sessions_table(
        _run_streaming_job(spark, data_dir, StreamJobs.sessions)
    ).read()
