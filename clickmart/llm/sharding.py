"""Seeded, uniform two-pass shuffle of a corpus into shards, without Python UDFs.

The first pass partitions rows by a seeded hash into buckets that fit in task memory. The second
applies a Fisher-Yates shuffle to each bucket. The concatenated buckets form a uniform permutation
of the corpus (Sanders, "Random Permutations on Distributed, External and Hierarchical Memory",
1998), which is split into shards of equal row count. Each text is sent over the network once.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickmart.operators.skew import with_running_total
from clickmart.sources.scratch import Scratch

ROW_OVERHEAD_BYTES = 16


def record_bytes() -> Column:
    """Estimate a document's size as its UTF-8 text length (0 if null) plus a fixed overhead."""
    return (
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint") + ROW_OVERHEAD_BYTES
    )


def shuffle_into_shards(
    docs: DataFrame, shard_count: int, seed: int = 0, bucket_bytes: int = 64 << 20
) -> DataFrame:
    """Assign each row a `shard` and a contiguous, zero-based `slot` within that shard.

    Shard row counts differ by at most one. The order depends only on the data and the arguments,
    not on input partitioning. Null ids and texts are shuffled like any other value. Rows with the
    same `doc_id` and `text` share a bucket but get distinct slots. A very long text only makes its
    bucket larger. Existing `shard` and `slot` columns are overwritten and all other columns are
    preserved. Empty input produces an empty DataFrame.
    """
    docs = docs.drop("shard", "slot")
    shuffle_key = F.xxhash64(F.lit(seed), "doc_id", "text").alias("draw")
    with Scratch(docs.sparkSession) as scratch:
        shuffle_keys, row_count, total_bytes = scratch.save_measured(
            docs.select(shuffle_key, record_bytes().alias("bytes")),
            F.count("*"),
            F.sum("bytes"),
        )
        bucket_count = math.ceil((total_bytes or 1) / bucket_bytes)
        bucket = F.pmod("draw", F.lit(bucket_count)).cast("int").alias("bucket")
        buckets = with_running_total(
            shuffle_keys.groupBy(bucket).count(), "end", F.col("count"), "bucket"
        )

    permutations = fisher_yates(buckets.repartitionById(bucket_count, "bucket"), seed)
    bucketed_docs = (
        docs.select(shuffle_key, F.struct("*").alias("row"))
        .select("*", bucket)
        .repartitionById(bucket_count, "bucket")
        .withColumn(
            "index",
            F.row_number().over(Window.partitionBy("bucket").orderBy("draw")) - 1,
        )
    )
    position = F.col("end") - F.col("count") + shuffled_position(F.col("index"))
    sharded = (
        bucketed_docs.join(permutations.hint("merge"), "bucket")
        .select("row", position.alias("position"))
        .withColumn(
            "shard", F.expr(f"position * {shard_count} div {max(row_count, 1)}")
        )
    )
    shard_offset = F.expr(
        f"(shard * {row_count} + {shard_count - 1}) div {shard_count}"
    )
    return sharded.select(
        "row.*",
        F.col("shard").cast("int"),
        (F.col("position") - shard_offset).alias("slot"),
    )


def write_shards(sharded: DataFrame, path: str) -> DataFrame:
    """Write Parquet partitioned by shard, with each file sorted by slot, and read it back.

    The output path must not already exist.
    """
    sorted_df = sharded.sortWithinPartitions("shard", "slot")
    sorted_df.write.partitionBy("shard").parquet(path)
    return sharded.sparkSession.read.schema(sharded.schema).parquet(path)


def swap_target(seed: int) -> Column:
    """Return the position in [0, `step`] to swap with position `step` of a `bucket`."""
    return F.pmod(F.xxhash64(F.lit(seed), "bucket", "step"), F.col("step") + 1).cast(
        "int"
    )


def fisher_yates(buckets: DataFrame, seed: int) -> DataFrame:
    """Compute the permutation of each `bucket` of `count` rows, for use by `shuffled_position`.

    Spark arrays are immutable, so the swaps are not applied sequentially. Row `i` moves to its swap
    target at step `i`. It moves again only when a later step `j` targets its current position (a
    "hit"), which sends it to position `j`. `moves` stores each row's target and next hit. `rests`
    stores the end of the chain of hits starting at each position, computed by pointer doubling.
    """
    step = F.col("step")
    position = F.col("place")
    is_hit = F.col("is_hit")
    swap_positions = F.array(
        F.struct(swap_target(seed).alias("place"), F.lit(True).alias("is_hit")),
        F.struct(step.alias("place"), F.lit(False).alias("is_hit")),
    )
    steps = F.explode(F.sequence(F.lit(0), F.col("count").cast("int") - 1))
    lookahead_window = Window.partitionBy("bucket", "place").orderBy("step")
    lookahead_window = lookahead_window.rangeBetween(1, Window.unboundedFollowing)
    moves = F.collect_list(F.when(is_hit, F.struct(step, position, "next_hit")))
    next_pointers = F.collect_list(
        F.when(~is_hit, F.struct(step, F.coalesce("next_hit", step).alias("to")))
    )
    doubling_rounds = F.sequence(F.lit(0), F.ceil(F.log2(F.size("hops"))))
    final_positions = F.aggregate(
        doubling_rounds, "hops", lambda acc, _: F.transform(acc, lambda i: acc[i])
    )
    return (
        buckets.withColumn("step", steps)
        .select("*", F.inline(swap_positions))
        .withColumn("next_hit", F.min(F.when(is_hit, step)).over(lookahead_window))
        .groupBy(*buckets.columns)
        .agg(
            F.sort_array(moves).alias("moves"),
            F.sort_array(next_pointers)["to"].alias("hops"),
        )
        .select(*buckets.columns, "moves", final_positions.alias("rests"))
    )


def shuffled_position(index: Column) -> Column:
    """Return the final position of the row at `index` under the `fisher_yates` permutation."""
    move = F.col("moves")[index]
    return F.coalesce(F.col("rests")[move["next_hit"]], move["place"])
