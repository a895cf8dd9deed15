"""DataFrame helpers shared by several operators. They work on keys to avoid shuffling text."""

import json
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clickmart.functions.columns import ColumnOrName
from clickmart.llm.arrays import run_start_mask
from clickmart.operators.skew import join_lookup, get_shuffle_partitions
from clickmart.sources.scratch import Scratch

# Maximum row count for broadcasting a table of short keys: about 100 MB as a hash table.
BROADCAST_KEYS = 2_000_000


def fingerprint(*columns: ColumnOrName) -> Column:
    """Return a 128-bit hash of the columns. Null is distinct from every value, even empty text."""
    values = [*columns, *map(F.isnull, columns)]
    halves = [
        F.lpad(F.hex(F.xxhash64(F.lit(seed), *values)), 16, "0") for seed in (1, 2)
    ]
    return F.unhex(F.concat(*halves))


def document_key() -> Column:
    """Return a key that identifies a document even when `doc_id` is null or duplicated."""
    return fingerprint("doc_id", "text")


def broadcast_if_small(keys_df: DataFrame, num_rows: int) -> DataFrame:
    """Add a broadcast hint to a table of short keys if it has at most `BROADCAST_KEYS` rows."""
    return F.broadcast(keys_df) if num_rows <= BROADCAST_KEYS else keys_df


def drop_rows_by_key(
    rows: DataFrame, key: Column, drop_keys_df: DataFrame
) -> DataFrame:
    """Drop the rows whose key is in the `key` column of `drop_keys_df`, preserving all columns.

    If the optional `keep_one` column is true, the rows with that key are deduplicated instead. The
    input is shuffled only if there are too many keys to broadcast.
    """
    keep_one = F.col("keep_one") if "keep_one" in drop_keys_df.columns else F.lit(False)
    drop_keys_df, num_keys, num_dedup_keys = Scratch(rows.sparkSession).save_measured(
        drop_keys_df.select("key", keep_one.alias("keep_one")),
        F.count("*"),
        F.count_if("keep_one"),
    )
    keyed_df = rows.select(key.alias("key"), F.struct("*").alias("row"))
    result_df = keyed_df.join(
        broadcast_if_small(drop_keys_df.select("key"), num_keys), "key", "left_anti"
    )
    if num_dedup_keys:
        dedup_keys_df = broadcast_if_small(
            drop_keys_df.where("keep_one").select("key"), num_dedup_keys
        )
        result_df = result_df.union(
            keyed_df.join(dedup_keys_df, "key", "left_semi").dropDuplicates(["key"])
        )
    return result_df.select("row.*")


def is_in_hash_sample(population_size: Column, sample_size: int) -> Column:
    """Test whether the 64-bit hash `draw` is among the lowest `sample_size`, plus a margin."""
    return (
        F.col("draw") / 2.0**64 + 0.5
    ) * population_size <= sample_size + 6 * sample_size**0.5 + 10


def sample_texts(
    docs: DataFrame,
    max_texts: int,
    max_bytes: int,
    by: str | None = None,
    labels: DataFrame | None = None,
) -> DataFrame:
    """Sample distinct, non-empty, untruncated texts as `group`, `text` and the text hash `draw`.

    Each non-null group contributes its texts with the lowest hashes, up to `max_texts` texts and
    `max_bytes` bytes. The group is the `by` column of `docs`, or of `labels` joined on `doc_id`.
    Selection shuffles only hashes, and collects only slightly more than `max_texts` per group.
    """
    text_hash = F.xxhash64("text").alias("draw")
    keys_df = docs.select(
        text_hash, F.octet_length("text").alias("bytes"), F.struct("*").alias("row")
    )
    group_col = F.col("row")[by] if by else F.lit(0)
    if labels is not None:
        keys_df = keys_df.join(labels, F.col("row.doc_id") == labels.doc_id)
        group_col = labels[by]
    keys_df = keys_df.select(group_col.alias("group"), "draw", "bytes").dropna()
    with Scratch(docs.sparkSession) as scratch:
        keys_df = scratch.save(
            keys_df.where(F.col("bytes").between(1, max_bytes)).distinct()
        )
        with_counts_df = join_lookup(keys_df, keys_df.groupBy("group").count(), "group")
        candidates = (
            with_counts_df.where(is_in_hash_sample(F.col("count"), max_texts))
            .toArrow()
            .sort_by("draw")
        )
    sizes = candidates.to_pandas().groupby("group")["bytes"]
    within_limits = (sizes.cumcount() < max_texts) & (sizes.cumsum() <= max_bytes)
    sample_keys_df = docs.sparkSession.createDataFrame(
        candidates.filter(within_limits.to_numpy())
    ).select("group", "draw")
    sample_df = docs.select(text_hash, "text").join(
        broadcast_if_small(sample_keys_df, within_limits.sum()), "draw"
    )
    return sample_df.dropDuplicates(["group", "draw"])


def map_tiles(
    rows: DataFrame,
    func: Callable[[pa.RecordBatch, list[slice]], pa.RecordBatch],
    schema: StructType | str,
    *sort_cols: str,
) -> DataFrame:
    """Apply `func` to rows grouped by `tile`. The caller must bound the size of each tile.

    `func` receives a batch of complete tiles, each sorted by `sort_cols`, and one slice per tile.
    This avoids the per-group overhead of a grouped UDF on millions of small groups.
    """

    def process_tiles(chunks: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if any(map(len, chunks)):
            batch = pa.concat_batches(chunks)
            starts = np.flatnonzero(run_start_mask(batch["tile"].to_numpy())).tolist()
            yield func(batch, list(map(slice, starts, [*starts[1:], len(batch)])))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, current_tile = [], None
        for batch in filter(len, batches):
            tiles = batch["tile"].to_numpy()
            if tiles[-1] == current_tile:
                buffer.append(batch)
                continue
            last_tile_start = int(np.searchsorted(tiles, tiles[-1]))
            yield from process_tiles([*buffer, batch[:last_tile_start]])
            buffer = [batch[last_tile_start:]]
            current_tile = tiles[-1]
        yield from process_tiles(buffer)

    partitioned_df = rows.repartition(
        get_shuffle_partitions(rows), "tile"
    ).sortWithinPartitions("tile", *sort_cols)
    return partitioned_df.mapInArrow(process_partition, schema)


def constant_array(values: list, element_type: str) -> Column:
    """Build an array column from a single literal, avoiding a JVM call per element."""
    return F.from_json(F.lit(json.dumps(values)), f"array<{element_type}>")
