"""Join, window and partitioning helpers for skewed data.

Guests, bots and best sellers are hot keys in clickstream data. Aggregations tolerate them because
Spark partially aggregates before the shuffle. Joins and ordered scans need explicit skew handling.
"""

import math
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickmart.functions.columns import ColumnOrName
from clickmart.sources.scratch import Scratch, materialize

# Number of narrow rows that a task can group or sort in a few hundred megabytes of memory.
ROWS_PER_TASK = 500_000


def join_lookup(
    rows: DataFrame, lookup: DataFrame, *key: str, how: str = "left"
) -> DataFrame:
    """Join rows that may be skewed on `key` to a lookup table, using null-safe equality.

    No join hint is set: Spark broadcasts the lookup if it is under the size threshold, and
    otherwise adaptive query execution (AQE) splits the skewed partitions of `rows`. AQE only does
    so when both sides come directly from a shuffle. With `=`, a lookup just grouped by the join key
    would skip its shuffle and leave the hot key in one task. The null-safe condition hashes
    differently, which forces that shuffle.
    """
    key_aliases = {name: f"matched_{name}" for name in key}
    condition = [
        F.col(name).eqNullSafe(F.col(alias)) for name, alias in key_aliases.items()
    ]
    return rows.join(lookup.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the session's shuffle partition count.

    Passing it explicitly to `repartition` stops AQE from coalescing small but expensive partitions.
    """
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def spread(rows: DataFrame, row_count: int, *key: str) -> DataFrame:
    """Repartition by key, scaling partitions with the estimated `row_count` to limit task size."""
    num_partitions = max(
        math.ceil(row_count / ROWS_PER_TASK), get_shuffle_partitions(rows)
    )
    return rows.repartition(num_partitions, *key)


def tiled_join(
    scratch: Scratch, left: DataFrame, right: DataFrame, *key: str
) -> tuple[DataFrame, int]:
    """Return a salted many-to-many inner join and its row count, valid while `scratch` is open.

    Spark sizes join tasks by their input, regardless of output size. This function counts rows per
    key first, so the number of tasks can scale with the output. Keys that produce many pairs are
    salted on both sides into tiles, each joining one left salt bucket to one right salt bucket.
    """
    tile_size = ROWS_PER_TASK / 10

    def get_bucket_count(count_col: str, other_count_col: str) -> Column:
        matches_per_row = F.least(
            F.greatest(other_count_col, F.lit(1)), F.lit(math.sqrt(tile_size))
        )
        return F.greatest(
            F.ceil(F.col(count_col) * matches_per_row / tile_size), F.lit(1)
        )

    left = left.dropna(subset=key)
    right = right.dropna(subset=key)
    tagged_keys = left.select(*key, F.lit(True).alias("is_left")).union(
        right.select(*key, F.lit(False))
    )
    left_count = F.count_if("is_left")
    right_count = F.count_if(~F.col("is_left"))
    counts, pair_count, input_count = scratch.save_measured(
        tagged_keys.groupBy(*key).agg(
            left_count.alias("lefts"), right_count.alias("rights")
        ),
        F.coalesce(F.sum(F.col("lefts") * F.col("rights")), F.lit(0)),
        F.coalesce(F.sum(F.col("lefts") + F.col("rights")), F.lit(0)),
    )
    grid = F.array(
        get_bucket_count("lefts", "rights"), get_bucket_count("rights", "lefts")
    )
    grids = scratch.save(
        counts.select(*key, grid.alias("grid")).where(F.array_max("grid") > 1)
    )

    def salt_rows(rows: DataFrame, side: int) -> DataFrame:
        buckets, other_buckets = (
            F.coalesce(F.col("grid")[axis], F.lit(1)) for axis in (side, 1 - side)
        )
        salted = (
            join_lookup(rows, grids, *key)
            .withColumn(f"piece_{side}", F.pmod(F.xxhash64(*rows.columns), buckets))
            .withColumn(
                f"piece_{1 - side}", F.explode(F.sequence(F.lit(0), other_buckets - 1))
            )
        )
        return spread(salted.drop("grid"), max(pair_count, input_count), *salted_key)

    salted_key = [*key, "piece_0", "piece_1"]
    pairs = salt_rows(left, 0).join(salt_rows(right, 1).hint("merge"), salted_key)
    return pairs.drop("piece_0", "piece_1"), pair_count


def filter_new_rows(rows: DataFrame, target: DataFrame, key: str) -> DataFrame:
    """Return the rows of a materialized increment whose key is not in the much larger `target`.

    An anti join cannot broadcast its left side and would shuffle the whole target. A semi join to
    the increment's keys first avoids that shuffle as long as the increment is small.
    """
    existing_keys = (
        target.select(key).join(rows.select(key), key, "left_semi").distinct()
    )
    return rows.join(existing_keys, key, "left_anti")


def range_partition(rows: DataFrame, *order_by: ColumnOrName) -> DataFrame:
    """Range-partition rows into similarly sized partitions and add the partition ID as `chunk`.

    Range boundaries are sampled, so materialize the result before reading it more than once.
    """
    return rows.repartitionByRange(*order_by).withColumn(
        "chunk", F.spark_partition_id()
    )


def with_running_total(
    rows: DataFrame, name: str, weight: Column, *order_by: ColumnOrName
) -> DataFrame:
    """Add a running total of the integer `weight` without using a global window.

    Chunks are summed in parallel, each offset by the total of the preceding chunks. Only one total
    per chunk is collected to the driver.
    """
    chunks = materialize(range_partition(rows, *order_by))
    totals = sorted(
        chunks.groupBy("chunk").agg(F.sum(weight).alias("weight")).collect()
    )
    prefix_sums = accumulate((total.weight for total in totals), initial=0)
    chunk_offsets = dict(zip((total.chunk for total in totals), prefix_sums))
    offsets = F.lit(
        [
            chunk_offsets.get(chunk, 0)
            for chunk in range(max(chunk_offsets, default=0) + 1)
        ]
    )
    window = (
        Window.partitionBy("chunk")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_total = F.get(offsets, "chunk") + F.sum(weight).over(window)
    return chunks.withColumn(name, running_total).drop("chunk")


def with_row_number(rows: DataFrame, *order_by: ColumnOrName) -> DataFrame:
    """Add a global, 1-based row number in the given order as the `position` column."""
    numbered = with_running_total(rows, "position", F.lit(1), *order_by)
    return numbered.withColumn("position", F.col("position").cast("int"))


def repeat_rows(
    rows: DataFrame, times: str, index: str, piece_size: int = 10_000
) -> DataFrame:
    """Replicate each row by the count in column `times`, numbering the copies in column `index`.

    Counts above `piece_size` are first split into ranges that are rebalanced across the cluster.
    """
    count, start = F.col(times), F.col("first_copy")
    starts = F.explode(F.sequence(F.lit(1), count, F.lit(piece_size)))
    small = rows.where(count.between(1, piece_size)).withColumn("first_copy", F.lit(1))
    large = (
        rows.where(count > piece_size)
        .withColumn("first_copy", starts)
        .hint("rebalance")
    )
    copy_indices = F.sequence(start, F.least(count, start + (piece_size - 1)))
    return (
        small.union(large).withColumn(index, F.explode(copy_indices)).drop("first_copy")
    )


def asof_join(rows: DataFrame, right: DataFrame, key: str, within: int) -> DataFrame:
    """As-of join each row to the latest `right` row with its key, at most `within` seconds earlier.

    Both sides need `key` and an epoch `second` column. The added struct column `latest` holds the
    right row's `second` and other non-key columns, with ties broken by their highest values. It is
    NULL if there is no match. Null keys and timestamps never match.

    To avoid a range join, both sides are bucketed by time and aggregated to one row per key and
    second, then forward-filled with a running maximum. The previous bucket's right rows are carried
    over as a single initial row, so no window partition exceeds `within` + 2 rows.
    """
    second = F.col("second")
    bucket_seconds = within + 1
    bucket = F.floor(second / bucket_seconds)
    payload = F.struct(
        second, *[name for name in right.columns if name not in (key, "second")]
    )
    bucket_entries = F.array(
        F.struct(bucket.alias("span"), second.alias("second")),
        F.struct(
            (bucket + 1).alias("span"), F.lit(None).cast("bigint").alias("second")
        ),
    )
    candidates = right.dropna(subset=[key, "second"]).select(
        key, payload.alias("mark"), F.inline(bucket_entries)
    )
    left_keys = rows.select(
        key, bucket.alias("span"), second, F.lit(True).alias("asked")
    )
    timeline = (
        candidates.unionByName(left_keys, allowMissingColumns=True)
        .groupBy(key, "span", "second")
        .agg(F.max("mark").alias("mark"), F.max("asked").alias("asked"))
    )
    window = Window.partitionBy(key, "span").orderBy(second.asc_nulls_first())
    matches = (
        timeline.withColumn("latest", F.max("mark").over(window))
        .where(F.col("asked") & (F.col("latest.second") >= second - within))
        .select(key, "second", "latest")
    )
    return join_lookup(rows, matches, key, "second")
