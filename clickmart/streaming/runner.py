"""Helpers for starting micro-batch queries that checkpoint in their output table's folder."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from clickmart.sources.tables import UpsertTable

_STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def start(
    stream_df: DataFrame,
    table_path: str,
    write_batch: Callable[[DataFrame, int], object],
    every: str | None,
) -> StreamingQuery:
    """Start a query that passes each micro-batch's new or updated rows to `write_batch`.

    `write_batch` must be idempotent, as batches can be replayed. `every` is a trigger interval
    such as '1 minute'. Without one, the query processes the available data and stops. The
    checkpoint is stored in the table's folder to keep the two in sync.

    No job drops late rows, so state grows without bound. It is therefore kept in RocksDB rather
    than on the heap, unless the session configures its own state store provider.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(write_batch)
        .option("checkpointLocation", f"{table_path}/_checkpoint")
        .trigger(**trigger)
    )
    conf = stream_df.sparkSession.conf
    unset_keys = [key for key in _STATE_STORE_CONFIG if conf.get(key, None) is None]
    # A query copies the session config when it starts, so these keys can be unset right after.
    for key in unset_keys:
        conf.set(key, _STATE_STORE_CONFIG[key])
    try:
        return writer.start()
    finally:
        for key in unset_keys:
            conf.unset(key)


def start_upserts(
    agg_df: DataFrame, table: UpsertTable, every: str | None
) -> StreamingQuery:
    """Upsert the rows of a streaming aggregation as they change."""

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        if table.holds(batch_id):
            # A replay has nothing to write, but must still run for Spark to commit its state.
            batch_df.write.format("noop").mode("append").save()
        table.upsert(batch_df, batch_id)

    return start(agg_df, table.path, write_batch, every)
