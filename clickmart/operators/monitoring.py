"""Data quality checks for the raw tables and the published models."""

from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickmart.functions.columns import has_text, sum_or_zero
from clickmart.functions.times import epoch_seconds

_NULL_CHECK_COLUMNS = (
    "_id",
    "store_id",
    "ip",
    "collection",
    "time_stamp",
    "product_id",
)
_DISTINCT_COUNT_COLUMNS = ("store_id", "collection", "ip", "device_id")


def _compute_metrics(
    df: DataFrame, metrics: Mapping[tuple[str, ...], Column], columns: Sequence[str]
) -> DataFrame:
    """Compute all metrics in one pass, returning one row per metric with its labels and value."""
    entries = [
        F.struct(
            *[
                field.alias(name)
                for field, name in zip([*map(F.lit, labels), value], columns)
            ]
        )
        for labels, value in metrics.items()
    ]
    return df.agg(F.array(*entries).alias("entries")).select(F.inline("entries"))


def raw_table_profile(
    raw_events: DataFrame, ip_locations: DataFrame, product_details: DataFrame
) -> DataFrame:
    """Profile the raw tables in six monitoring reports, as exact counts by `report` and `metric`.

    Each report is sorted by value in descending order.
    """
    row_count = F.count("*")
    event_metrics = {
        ("row_counts", "raw_events"): row_count,
        **{
            ("null_counts", name): F.count_if(F.isnull(name))
            for name in _NULL_CHECK_COLUMNS
        },
        **{
            ("distinct_counts", name): F.count_distinct(name)
            for name in _DISTINCT_COUNT_COLUMNS
        },
    }
    location_metrics = {
        ("row_counts", "ip_locations"): row_count,
        ("locations", "total_rows"): row_count,
        ("locations", "distinct_ips"): F.count_distinct("ip"),
        ("locations", "distinct_countries"): F.count_distinct("country_code"),
        ("locations", "null_country"): F.count_if(F.isnull("country_code")),
    }
    product_metrics = {
        ("row_counts", "product_details"): row_count,
        ("products", "total_rows"): row_count,
        ("products", "distinct_products"): F.count_distinct("product_id"),
        ("products", "distinct_categories"): F.count_distinct("category_name"),
        ("products", "missing_name"): F.count_if(~has_text("product_name")),
    }
    columns = ("report", "metric", "value")
    event_type_counts = raw_events.groupBy("collection").count()
    reports = [
        _compute_metrics(raw_events, event_metrics, columns),
        _compute_metrics(ip_locations, location_metrics, columns),
        _compute_metrics(product_details, product_metrics, columns),
        event_type_counts.select(F.lit("event_distribution"), "collection", "count"),
    ]
    return reduce(DataFrame.union, reports).orderBy("report", F.desc("value"), "metric")


def run_key_tests(
    models: Mapping[str, DataFrame],
    primary_keys: Mapping[str, str],
    required: Mapping[str, Sequence[str]],
) -> DataFrame:
    """Test primary keys for 'unique' and 'not_null', and required columns for 'not_null'.

    Returns one row per test with its number of `failures`, so a failing test never masks another.
    For required columns, each row is weighted by its `copies` column if the model has one.
    """
    columns = ("model", "column_name", "test", "failures")
    results = []
    for model, key in primary_keys.items():
        tests = {
            (model, key, "unique"): F.count_if(F.isnotnull(key) & (F.col("count") > 1)),
            (model, key, "not_null"): sum_or_zero(
                F.when(F.isnull(key), F.col("count"))
            ),
        }
        results.append(
            _compute_metrics(models[model].groupBy(key).count(), tests, columns)
        )
    for model, required_columns in required.items():
        copies = F.col("copies") if "copies" in models[model].columns else F.lit(1)
        tests = {
            (model, name, "not_null"): sum_or_zero(F.when(F.isnull(name), copies))
            for name in required_columns
        }
        results.append(_compute_metrics(models[model], tests, columns))
    return reduce(DataFrame.union, results).withColumn("passed", F.col("failures") == 0)


def check_freshness(
    events: DataFrame,
    check_time: datetime,
    warn_after: timedelta = timedelta(hours=12),
    error_after: timedelta = timedelta(hours=24),
) -> DataFrame:
    """Classify the age of the latest event, overall and per store, as 'pass', 'warn' or 'error'.

    Events dated after the check time are ignored, so clock skew cannot mask a store's stale data.
    """
    now = epoch_seconds(check_time)
    valid_event_at = F.when(F.unix_seconds("event_at") <= now, F.col("event_at"))
    stores = events.groupBy("store_id").agg(
        F.max(valid_event_at).alias("latest_event_at")
    )
    overall = stores.select(F.lit("all"), F.lit(None), F.max("latest_event_at"))
    age = now - F.unix_seconds("latest_event_at")
    status = (
        F.when(age <= warn_after.total_seconds(), "pass")
        .when(age <= error_after.total_seconds(), "warn")
        .otherwise("error")
    )
    scopes = stores.select(F.lit("store").alias("scope"), "*").union(overall)
    return scopes.withColumns({"age_seconds": age, "status": status})


def compare_event_type_counts(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return event types whose row counts differ between two stages. Empty for a complete load.

    NULL and '' are treated as the same type, because the export writes a JSON null as ''.
    """
    event_type = F.coalesce("collection", F.lit("")).alias("collection")
    combined = before.select(event_type, F.lit(True).alias("is_before")).union(
        after.select(event_type, F.lit(False))
    )
    counts = combined.groupBy("collection").agg(
        F.count_if("is_before").alias("before"),
        F.count_if(~F.col("is_before")).alias("after"),
    )
    return counts.where(F.col("before") != F.col("after"))


def compute_checksum(df: DataFrame) -> tuple[int, str]:
    """Return the row count and an order-independent checksum of the rows."""
    row_hash = F.xxhash64(F.to_json(F.struct(*df.columns))).cast("decimal(38, 0)")
    row_count, hash_sum = df.agg(F.count("*"), sum_or_zero(row_hash)).first()
    return row_count, f"{int(hash_sum) % (1 << 64):016x}"


def compute_control_totals(df: DataFrame) -> DataFrame:
    """Compute per-column control totals of an all-string table, to compare a copy to its source."""
    value_counts = (
        df.unpivot([], None, "column_name", "value")
        .groupBy("column_name", "value")
        .count()
    )
    # Add a zero-count row per column so that an empty table still reports every column.
    zero_counts = df.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.lit(df.columns)), F.lit(None), F.lit(0)
    )
    count = F.col("count")
    return (
        value_counts.union(zero_counts)
        .groupBy("column_name")
        .agg(
            F.sum(count).alias("row_count"),
            sum_or_zero(F.when(F.col("value") == "", count)).alias("empty_count"),
            F.count("value").alias("distinct_count"),
            sum_or_zero(F.length("value") * count).alias("total_length"),
        )
    )


def find_duplicate_orders(purchased_lines: DataFrame) -> DataFrame:
    """Find orders that a store reported in multiple purchase events, with the overstated revenue.

    Reloading the confirmation page resends the order with a new event id, sometimes with an order
    id like '12.0' instead of '12'. The earliest event is treated as the original purchase.
    """
    normalized_order_id = F.regexp_replace("order_id", r"(?<=[0-9])\.0\z", "").alias(
        "order_id"
    )
    purchases = (
        purchased_lines.where(has_text("order_id"))
        .groupBy("store_id", normalized_order_id, "event_at", "event_id")
        .agg(sum_or_zero("revenue_usd").alias("revenue_usd"))
    )
    first_purchase = F.min(
        F.struct(F.isnull("event_at"), "event_at", "event_id", "revenue_usd")
    )
    return (
        purchases.groupBy("store_id", "order_id")
        .agg(
            F.count("*").alias("purchase_events"),
            first_purchase["event_id"].alias("first_event_id"),
            (F.sum("revenue_usd") - first_purchase["revenue_usd"]).alias(
                "excess_revenue_usd"
            ),
        )
        .where(F.col("purchase_events") > 1)
    )
