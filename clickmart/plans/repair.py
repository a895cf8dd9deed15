"""Repairing a raw event table into which files were loaded more than once."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from clickmart import schemas
from clickmart.functions.columns import sum_or_zero
from clickmart.sources.scratch import materialize
from clickmart.sources.tables import Table

log = logging.getLogger(__name__)

# Hash ids into a fixed number of buckets so the bucket list stays small at any table size.
_BUCKETS = 1 << 20


@dataclass(frozen=True)
class DuplicateStats:
    """Each `_id` that a table has more than once, with its `copies`, and the table's totals."""

    ids: DataFrame
    repeated_ids: int
    repeated_rows: int
    all_rows: int


def find_duplicates(raw_events: DataFrame) -> DuplicateStats:
    """Find duplicates by counting rows per `_id`. No other column is read or shuffled."""
    observation = Observation()
    is_duplicate = F.col("copies") > 1
    id_counts = raw_events.groupBy("_id").agg(F.count("*").alias("copies"))
    id_counts = id_counts.observe(
        observation,
        F.count_if(is_duplicate).alias("repeated_ids"),
        sum_or_zero(F.when(is_duplicate, F.col("copies"))).alias("repeated_rows"),
        sum_or_zero("copies").alias("all_rows"),
    )
    duplicate_ids = materialize(id_counts.where(is_duplicate))
    return DuplicateStats(duplicate_ids, **observation.get)


def deduplicate_events(
    raw_events: DataFrame, target: Table, stats: DuplicateStats | None = None
) -> int:
    """Write deduplicated events to `target` and return the number of rows removed.

    The source is not modified. Pass an existing `find_duplicates` result as `stats` to reuse it.
    """
    stats = stats or find_duplicates(raw_events)
    rows_written = target.replace(
        _drop_duplicate_rows(raw_events.select(schemas.RAW_EVENTS.names), stats)
    )
    rows_removed = stats.all_rows - rows_written
    log.info("%s: %d repeated rows removed", target.name, rows_removed)
    return rows_removed


def _drop_duplicate_rows(events: DataFrame, stats: DuplicateStats) -> DataFrame:
    """Return the distinct rows, skipping the shuffle for buckets with no duplicate ids.

    Separating those buckets needs a second scan, which is only worthwhile if they hold most rows.
    """
    if not stats.repeated_ids:
        return events
    shuffle_fraction = (
        stats.repeated_rows / stats.all_rows + stats.repeated_ids / _BUCKETS
    )
    if shuffle_fraction > 0.5:
        return events.distinct()
    bucket = F.pmod(F.hash("_id"), F.lit(_BUCKETS))
    affected_buckets = F.broadcast(stats.ids.select(bucket.alias("bucket")).distinct())
    unique_events = events.join(
        affected_buckets, bucket == F.col("bucket"), "left_anti"
    )
    duplicate_candidates = events.join(
        affected_buckets, bucket == F.col("bucket"), "left_semi"
    )
    return unique_events.union(duplicate_candidates.distinct())


def with_copy_count(deduplicated_events: DataFrame, stats: DuplicateStats) -> DataFrame:
    """Add a `copies` column with the number of times each event appears in the raw table."""
    return deduplicated_events.join(stats.ids, "_id", "left").fillna(1, "copies")
