"""Test that skew-resistant operators match naive implementations and that query plans scale."""

import random
from itertools import accumulate

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from clickmart.operators import sales, skew, staging
from clickmart.operators.geolocation import locate
from clickmart.operators.skew import (
    join_lookup,
    repeat_rows,
    asof_join,
    with_running_total,
)
from clickmart.plans import star
from clickmart.queries import (
    behaviour,
    documents,
    enrichment,
    models,
    models_sql,
    sales_sql,
)
from clickmart.queries.common import read_events
from clickmart.sources.inputs import read_input
from clickmart.sources.scratch import Scratch
from tests.support import (
    assert_same_rows,
    get_executed_plan,
    make_df,
    make_raw_event,
    settings,
    query_duckdb,
    make_staged_events,
)

# Tiny inputs would be broadcast or coalesced into one partition, leaving boundary handling untested.
LARGE_DATA_CONFIG = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    "spark.sql.shuffle.partitions": "24",
}


@pytest.fixture(autouse=True)
def as_if_large(spark):
    with settings(spark, LARGE_DATA_CONFIG):
        yield


def test_lookup_join_splits_hot_key_against_aggregated_table(spark):
    skewed_df = spark.range(90_000).selectExpr(
        "if(id % 3 = 0, 0, id) AS k", "md5(string(id)) AS load"
    )
    lookup_df = spark.range(90_000).groupBy((F.col("id") % 1000).alias("k")).count()
    aggregated_df = (
        join_lookup(skewed_df, lookup_df, "k")
        .groupBy("k")
        .agg(F.max("load"), F.sum("count"))
    )
    assert "skew=true" in get_executed_plan(aggregated_df)


def test_running_total_accumulates_across_chunks(spark):
    df = spark.range(500).withColumn("weight", F.col("id") % 7)
    descending_ids = range(499, -1, -1)
    expected = zip(descending_ids, accumulate(row_id % 7 for row_id in descending_ids))
    totals_df = with_running_total(df, "total", F.col("weight"), F.desc("id"))
    assert_same_rows(totals_df.drop("weight"), expected)


def test_repeat_rows_numbers_copies_across_chunks(spark):
    repeated_df = repeat_rows(spark.range(8), times="id", index="copy", piece_size=3)
    assert_same_rows(
        repeated_df, [(n, copy) for n in range(8) for copy in range(1, n + 1)]
    )


@pytest.mark.parametrize("within", [0, 5])
def test_asof_join_matches_brute_force_search(spark, within):
    rng = random.Random(within)

    def make_random_rows(count):
        keys = ["a", "a", "b", None]
        timestamps = [*range(60), None]
        return [
            {"k": rng.choice(keys), "second": rng.choice(timestamps), "n": n}
            for n in range(count)
        ]

    def find_latest_match(row):
        if None in row.values():
            return None
        lookback_window = range(row["second"] - within, row["second"] + 1)
        candidates = [
            right
            for right in right_rows
            if right["k"] == row["k"] and right["second"] in lookback_window
        ]
        return max(
            ((right["second"], right["n"]) for right in candidates),
            default=(None, None),
        )[1]

    left_rows = make_random_rows(200)
    right_rows = make_random_rows(50)
    left_df, right_df = (
        spark.createDataFrame(pa.Table.from_pylist(rows))
        for rows in (left_rows, right_rows)
    )
    joined_df = asof_join(left_df, right_df, "k", within).select(
        "n", F.col("latest.n").alias("mark")
    )
    assert_same_rows(
        joined_df, [(row["n"], find_latest_match(row)) for row in left_rows]
    )


def test_email_versions_continue_across_chunks(spark, awkward_dir):
    expected = query_duckdb(awkward_dir, models_sql.EMAIL_HISTORY)
    assert_same_rows(models.customer_email_history(spark, awkward_dir), expected)


def test_large_baskets_generate_product_pairs_in_blocks(spark, awkward_dir):
    pairs_df = sales.find_co_purchased_products(
        read_events(spark, awkward_dir), block_size=2
    )
    assert_same_rows(
        pairs_df, query_duckdb(awkward_dir, sales_sql.CO_PURCHASED_PRODUCTS)
    )


def test_reading_a_small_table_adds_no_shuffle(spark, awkward_dir):
    assert "Exchange" not in get_executed_plan(
        read_input(spark, awkward_dir, "event_docs")
    )


def test_guest_email_fanout_is_distributed_across_partitions(spark):
    guest_events = [
        make_raw_event(
            f"e{n}",
            "checkout_success",
            0,
            user_id_db="",
            email_address=f"{n % 20}@example",
        )
        for n in range(300)
    ]
    events_df = make_staged_events(spark, guest_events)
    locations_df = staging.stage_locations(make_df(spark, "ip_locations", []))
    products_df = staging.stage_products(make_df(spark, "product_details", []))
    dims = star.build_dimension_models(events_df, locations_df, products_df)
    fact_df = star.build_fact_model(
        events_df, make_df(spark, "exchange_rates", []), dims
    )
    partition_sizes = [
        row["count"]
        for row in fact_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 300 * 20 > 4 * max(partition_sizes)


def test_range_lookup_is_an_equi_join(spark, awkward_dir):
    ips_df = enrichment.screen_ips(spark, awkward_dir)
    plan = get_executed_plan(
        locate(ips_df, read_input(spark, awkward_dir, "ip_ranges"))
    )
    assert "NestedLoop" not in plan and "Cartesian" not in plan


@pytest.mark.parametrize("query", [documents.normalize_carts, documents.field_profile])
def test_documents_are_parsed_once_without_python_udfs(spark, awkward_dir, query):
    plan = get_executed_plan(query(spark, awkward_dir))
    assert plan.count("parseJson") == 1
    assert "Python" not in plan


def test_purchase_scan_uses_predicate_pushdown_and_column_pruning(spark, awkward_dir):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        plan = get_executed_plan(models.purchased_lines(spark, awkward_dir))
    assert "EqualTo(collection,checkout_success)" in plan
    assert "option_label" not in plan and "user_agent" not in plan


@pytest.mark.parametrize(
    "query", [behaviour.device_sessions, behaviour.purchase_funnel]
)
def test_sessions_and_funnel_scan_once_and_avoid_single_partition(
    spark, awkward_dir, query
):
    plan = get_executed_plan(query(spark, awkward_dir))
    assert plan.count("FileScan") == 1
    assert "SinglePartition" not in plan


@pytest.mark.parametrize("lefts, rights", [(150, 150), (10_000, 2), (1, 20_000)])
def test_tiled_join_distributes_hot_key_across_partitions(
    spark, monkeypatch, lefts, rights
):
    def make_skewed_df(value_col, hot_row_count):
        key_expr = f"if(id < {hot_row_count}, -1, nullif(id % 7, 0)) AS key"
        return spark.range(hot_row_count + 20).selectExpr(
            key_expr, f"id div 2 AS {value_col}"
        )

    monkeypatch.setattr(skew, "ROWS_PER_TASK", 500)
    left_df = make_skewed_df("one", lefts)
    right_df = make_skewed_df("other", rights)
    expected_df = left_df.join(right_df, "key")
    with Scratch(spark) as scratch:
        pairs_df, pair_count = skew.tiled_join(scratch, left_df, right_df, "key")
        assert_same_rows(pairs_df, expected_df)
        assert pair_count == expected_df.count()
        partition_sizes_df = pairs_df.groupBy(F.spark_partition_id()).count()
        assert partition_sizes_df.agg(F.max("count")).first()[0] < 1500
