"""Incremental mart updates from a stream of staged events.

Events can arrive days late and more than once, so no job uses a watermark. The tables converge to
the batch jobs' results regardless of arrival order or micro-batch boundaries.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clickmart.functions.times import truncate_to_hour
from clickmart.operators import dimensions, journeys, pricing
from clickmart.plans.sales_fact import SalesFact
from clickmart.sources.scratch import Scratch
from clickmart.sources.tables import UpsertTable
from clickmart.sources.warehouse import Warehouse
from clickmart.streaming.runner import start, start_upserts

_HOUR_KEY = ["hour_start", "collection"]

# Including `session_end` in the key lets time-range lookups filter rows before deduplication.
_SESSION_KEY = ["device_id", "session_start", "session_end"]


def deduplicate_stream(df: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the micro-batch in which it first arrives.

    `dropDuplicates` would send every duplicate of a row to one task, whereas an aggregation
    combines them before the shuffle. A row is new if its state has seen only one batch timestamp.
    """
    timestamped_df = df.withColumn("batch_time", F.current_timestamp())
    is_new = (F.min("batch_time") == F.max("batch_time")).alias("is_new")
    return timestamped_df.groupBy(df.columns).agg(is_new).where("is_new").drop("is_new")


def append_sales(
    events_df: DataFrame, fact: SalesFact, every: str | None = None
) -> StreamingQuery:
    """Merge each micro-batch's purchases into the sales fact, which handles deduplication."""
    purchases_df = pricing.purchase_rows(events_df)
    return start(
        purchases_df, fact.table.path, lambda batch_df, _: fact.merge(batch_df), every
    )


def hourly_activity_table(warehouse: Warehouse) -> UpsertTable:
    """Return the output table of `count_hourly_activity`."""
    return UpsertTable(warehouse.marts, "hourly_activity", key=_HOUR_KEY)


def count_hourly_activity(
    events_df: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Count distinct events per UTC hour and event type. Missing timestamps get a NULL hour."""
    table = hourly_activity_table(warehouse)

    def upsert_counts(batch_df: DataFrame, batch_id: int) -> None:
        with Scratch(warehouse.spark) as scratch:
            counts_df = scratch.save(
                batch_df.groupBy(_HOUR_KEY).agg(F.count("*").alias("event_count"))
            )
            if table.exists():
                keys_df = counts_df.select(F.struct(*_HOUR_KEY).alias("key"))
                existing_df = table.read_matching(
                    keys_df, [F.struct(*_HOUR_KEY) == F.col("key")]
                )
                counts_df = counts_df.union(existing_df)
            totals_df = counts_df.groupBy(_HOUR_KEY).agg(
                F.sum("event_count").alias("event_count")
            )
            table.upsert(totals_df, batch_id)

    hourly_df = events_df.select(
        "event_id", truncate_to_hour("event_at").alias("hour_start"), "collection"
    )
    return start(deduplicate_stream(hourly_df), table.path, upsert_counts, every)


def customers_table(warehouse: Warehouse) -> UpsertTable:
    """Return the output table of `upsert_customers`."""
    return UpsertTable(warehouse.marts, "live_customers", key=["customer_id"])


def upsert_customers(
    events_df: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Upsert each micro-batch's customers. The email is chosen by event time, not arrival order."""
    table = customers_table(warehouse)
    return start_upserts(dimensions.current_customers(events_df), table, every)


def sessions_table(warehouse: Warehouse) -> UpsertTable:
    """Return the output table of `track_sessions`."""
    return UpsertTable(warehouse.marts, "live_sessions", key=_SESSION_KEY)


def track_sessions(
    events_df: DataFrame,
    warehouse: Warehouse,
    gap_seconds: int = journeys.SESSION_GAP_SECONDS,
    every: str | None = None,
) -> StreamingQuery:
    """Incrementally sessionize events by device, including sessions that are still open.

    A late event can extend an existing session or merge two, and superseded sessions are deleted.
    Spark's session windows cannot do that, as they emit a session only once a watermark closes it.
    """
    table = sessions_table(warehouse)

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        with Scratch(warehouse.spark) as scratch:
            partial_df = scratch.save(
                journeys.build_partial_sessions(batch_df, gap_seconds)
            )
            if table.exists():
                table.upsert(
                    _compute_session_changes(table, partial_df, gap_seconds, scratch),
                    batch_id,
                )
            else:
                table.upsert(
                    journeys.merge_partial_sessions(partial_df, gap_seconds), batch_id
                )

    device_events_df = journeys.device_events(events_df).select(
        "event_id", "device_id", "event_at", "collection"
    )
    return start(deduplicate_stream(device_events_df), table.path, merge_batch, every)


def _compute_session_changes(
    table: UpsertTable, partial_df: DataFrame, gap_seconds: int, scratch: Scratch
) -> DataFrame:
    """Return sessions the partial sessions create or update, and tombstones for superseded ones."""
    gap_interval = F.make_dt_interval(secs=F.lit(gap_seconds))
    bounds_df = partial_df.groupBy(F.col("device_id").alias("device")).agg(
        (F.min("session_start") - gap_interval).alias("earliest"),
        (F.max("session_end") + gap_interval).alias("latest"),
    )
    overlap_conditions = [
        F.col("device_id") == F.col("device"),
        F.col("session_end") >= F.col("earliest"),
        F.col("session_start") <= F.col("latest"),
    ]
    existing_df = scratch.save(table.read_matching(bounds_df, overlap_conditions))
    merged_df = journeys.merge_partial_sessions(
        partial_df.unionByName(existing_df), gap_seconds
    )
    previous_df = existing_df.select(
        *_SESSION_KEY, F.col("event_count").alias("count_before")
    )
    return (
        merged_df.join(previous_df, _SESSION_KEY, "full")
        .where(~F.col("event_count").eqNullSafe(F.col("count_before")))
        .select(*merged_df.columns, F.isnull("event_count").alias("deleted"))
    )
