"""Streaming ingestion jobs: file loading, IP geolocation and schema drift monitoring."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clickmart import schemas
from clickmart.operators import exploration, geolocation
from clickmart.operators.documents import parse_documents
from clickmart.operators.skew import filter_new_rows
from clickmart.plans.loading import RawLoader
from clickmart.sources.scratch import Scratch
from clickmart.sources.tables import BatchTable, UpsertTable
from clickmart.sources.warehouse import Warehouse
from clickmart.streaming.runner import start, start_upserts


def start_file_ingestion(
    notifications_df: DataFrame, loader: RawLoader, every: str | None = None
) -> StreamingQuery:
    """Load each file in a notification stream once, ignoring duplicate notifications.

    The load log is the only deduplication state, so redelivery after a restart is also a no-op.
    A file that fails to load is logged and does not stop the stream.
    """
    names_df = notifications_df.select("name")
    return start(
        names_df, loader.load_log.path, lambda batch_df, _: loader.load(batch_df), every
    )


def new_locations_table(warehouse: Warehouse) -> BatchTable:
    """Return the output table of `geolocate_new_ips`."""
    return BatchTable(warehouse.ingest, "new_ip_locations")


def geolocate_new_ips(
    raw_events_df: DataFrame,
    known_ips_df: DataFrame,
    ip_ranges_df: DataFrame,
    warehouse: Warehouse,
    every: str | None = None,
) -> StreamingQuery:
    """Geolocate each valid IP when it first appears, skipping those in `known_ips_df.ip`."""
    table = new_locations_table(warehouse)

    def append_new_locations(batch_df: DataFrame, _: int) -> None:
        located_df = known_ips_df.select("ip")
        if table.exists():
            located_df = located_df.union(table.read().select("ip"))
        with Scratch(warehouse.spark) as scratch:
            ips_df = scratch.save(geolocation.get_distinct_ips(batch_df))
            table.append(
                geolocation.locate(
                    filter_new_rows(ips_df, located_df, "ip"), ip_ranges_df
                )
            )

    return start(raw_events_df.select("ip"), table.path, append_new_locations, every)


def field_types_table(warehouse: Warehouse) -> UpsertTable:
    """Return the output table of `monitor_schema_drift`."""
    return UpsertTable(warehouse.ingest, "field_types", key=["field", "value_type"])


def monitor_schema_drift(
    lines_df: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Count incoming documents by field and type. Exports include only `declared` fields."""
    table = field_types_table(warehouse)
    types_df = exploration.field_types(parse_documents(lines_df))
    flagged_df = types_df.withColumn(
        "declared", F.col("field").isin(schemas.RAW_EVENTS.names)
    )
    return start_upserts(flagged_df, table, every)
