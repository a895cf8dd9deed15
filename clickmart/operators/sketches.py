"""Single-pass estimates using mergeable, bounded-size sketches. Input rows are never shuffled."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickmart.functions import json_text
from clickmart.functions.times import utc_date, week_start
from clickmart.operators.exploration import explode_fields

# 2^14 HyperLogLog registers: a standard error of 0.8% in at most 16 kB.
_HLL_LG_CONFIG_K = 14


def _distinct_sketch(col_name: str) -> Column:
    # Hash the values first because the sketch ignores empty strings.
    return F.hll_sketch_agg(
        F.when(F.isnotnull(col_name), F.xxhash64(col_name)), _HLL_LG_CONFIG_K
    )


def daily_reach_sketches(events: DataFrame) -> DataFrame:
    """Build HyperLogLog sketches of distinct devices and IP addresses, one row per UTC date."""
    return (
        events.dropna(subset="event_at")
        .groupBy(utc_date("event_at").alias("event_date"))
        .agg(
            _distinct_sketch("device_id").alias("devices"),
            _distinct_sketch("ip_address").alias("addresses"),
        )
    )


def estimate_reach(daily_sketches: DataFrame) -> DataFrame:
    """Estimate distinct device and IP address counts per day, per week and overall."""
    periods = F.create_map(
        F.lit("day"), "event_date", F.lit("week"), week_start("event_date")
    )
    estimates = [
        F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
        for name in ("devices", "addresses")
    ]
    return (
        daily_sketches.select("*", F.explode(periods).alias("period", "period_start"))
        .groupBy("period", "period_start")
        .agg(*estimates)
        .union(daily_sketches.select(F.lit("all"), F.lit(None), *estimates))
    )


def estimate_field_cardinality(documents: DataFrame) -> DataFrame:
    """Count the scalar values of each document field and estimate their cardinality."""
    node = F.col("node")
    is_object_id = (F.col("field") == "_id") & json_text.is_object(node)
    unwrapped = F.when(is_object_id, json_text.get_member(node, "$oid")).otherwise(node)
    is_scalar = ~json_text.is_object(node) & ~json_text.is_array(node)
    return (
        explode_fields(documents)
        .select("field", unwrapped.alias("node"))
        .select("field", F.when(is_scalar, json_text.node_text(node)).alias("value"))
        .groupBy("field")
        .agg(
            F.count("value").alias("value_count"),
            F.hll_sketch_estimate(_distinct_sketch("value")).alias("distinct_values"),
        )
        .where(F.col("value_count") > 0)
    )


def estimate_price_quantiles(
    priced_lines: DataFrame, accuracy: int = 10_000
) -> DataFrame:
    """Estimate p50, p90 and p99 prices per store, within a relative rank error of 1/`accuracy`."""
    percentiles = (50, 90, 99)
    quantiles = F.percentile_approx(
        "price_usd", [p / 100 for p in percentiles], accuracy
    )
    return (
        priced_lines.groupBy("store_id")
        .agg(
            F.count("price_usd").alias("line_count"),
            *[quantiles[i].alias(f"p{p}_usd") for i, p in enumerate(percentiles)],
        )
        .where(F.col("line_count") > 0)
    )


def find_heavy_hitters(
    rows: DataFrame, fields: Sequence[str], min_share: float = 0.01
) -> DataFrame:
    """Find each field's values that occur in at least `min_share` of rows, with estimated counts.

    Values below half of `min_share` are never reported. The sketch tracks enough items to keep its
    error well below a quarter of `min_share`, and the threshold is midway between the two bounds.
    """
    threshold = 0.75 * min_share
    # NULL is counted as a value and can occupy one of the top-k slots.
    k = math.ceil(1 / threshold) + 1
    max_items_tracked = math.ceil(50 / min_share)
    top_k_exprs = [
        F.struct(
            F.lit(field).alias("field"),
            F.call_function(
                "approx_top_k", field, F.lit(k), F.lit(max_items_tracked)
            ).alias("top"),
        )
        for field in fields
    ]
    return (
        rows.agg(F.count("*").alias("total_rows"), F.array(*top_k_exprs).alias("tops"))
        .select("total_rows", F.inline("tops"))
        .select("field", F.inline("top").alias("value", "row_estimate"), "total_rows")
        .where(
            F.isnotnull("value")
            & (F.col("row_estimate") >= F.col("total_rows") * threshold)
        )
    )
