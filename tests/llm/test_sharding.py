"""Test that the shuffle matches sequential Fisher-Yates, runs in the JVM and balances shards."""

from collections import defaultdict

from pyspark.sql import functions as F

from clickmart.llm import sharding
from tests.llm.corpus import documents, make_edge_case_rows, generate_text
from tests.support import assert_same_rows, get_executed_plan


def slots_by_shard(sharded_df):
    slots = defaultdict(list)
    for row in sharded_df.orderBy("slot").select("shard", "slot").collect():
        slots[row.shard].append(row.slot)
    assert all(
        shard_slots == list(range(len(shard_slots))) for shard_slots in slots.values()
    )
    return slots


def test_bucket_permutations_match_sequential_fisher_yates(spark):
    buckets = spark.createDataFrame(
        [(0, 1), (1, 2), (2, 7), (3, 3000)], "bucket int, count long"
    )
    steps = sharding.fisher_yates(buckets, seed=3).withColumn(
        "step", F.explode(F.sequence(F.lit(0), F.col("count").cast("int") - 1))
    )
    swaps_df = steps.select(
        "bucket",
        "step",
        sharding.swap_target(3),
        sharding.shuffled_position(steps.step),
    )
    expected = defaultdict(list)
    actual = defaultdict(dict)
    for bucket, step, target, position in sorted(swaps_df.collect()):
        order = expected[bucket]
        order.append(step)
        order[step], order[target] = order[target], order[step]
        actual[bucket][position] = step
    assert actual == {
        bucket: dict(enumerate(order)) for bucket, order in expected.items()
    }


def test_shards_are_balanced_shuffled_and_deterministic(spark):
    docs = documents(spark, [generate_text(i % 50, 5) for i in range(2003)])
    sharded_df = sharding.shuffle_into_shards(docs, 8, bucket_bytes=10_000)
    assert (
        sorted(map(len, slots_by_shard(sharded_df).values())) == [250] * 5 + [251] * 3
    )
    assert (
        abs(sharded_df.corr("doc_id", "slot"))
        < 0.1
        > abs(sharded_df.corr("doc_id", "shard"))
    )
    repartitioned_df = sharding.shuffle_into_shards(
        docs.repartition(7), 8, bucket_bytes=10_000
    )
    assert_same_rows(repartitioned_df, sharded_df)
    reseeded_df = sharding.shuffle_into_shards(docs, 8, seed=1, bucket_bytes=10_000)
    assert reseeded_df.intersect(sharded_df).count() < 20


def test_plan_shuffles_texts_once_without_python_udfs(spark, sample_dir):
    docs = spark.read.parquet(f"{sample_dir}/documents.parquet")
    plan = get_executed_plan(
        sharding.shuffle_into_shards(docs, 4, bucket_bytes=500_000)
    )
    assert "Python" not in plan and "Arrow" not in plan
    assert plan.partition("FileScan")[0].count("Exchange") == 1


def test_written_shards_preserve_edge_case_rows(odd_docs, tmp_path):
    sharded_df = sharding.shuffle_into_shards(
        odd_docs.withColumn("shard", F.lit("old")), 40
    )
    written_df = sharding.write_shards(sharded_df, str(tmp_path / "shards"))
    assert_same_rows(written_df.drop("shard", "slot"), odd_docs)
    assert len(slots_by_shard(written_df)) == len(make_edge_case_rows())


def test_empty_corpus(no_docs, tmp_path):
    sharded_df = sharding.shuffle_into_shards(no_docs, 4)
    assert sharding.write_shards(sharded_df, str(tmp_path / "shards")).count() == 0
