"""Dimension tables, built from the staging models.

The six `dim_*` functions keep every variant of a customer, IP address or product, so joining a fact
to them can fan out. `current_customers`, `deduplicate_locations` and `deduplicate_products` keep
one row per natural key instead.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickmart.functions.columns import has_text, surrogate_key, parse_digits
from clickmart.functions.times import calendar_columns, utc_date
from clickmart.operators.geolocation import deduplicate_ip_locations
from clickmart.operators.skew import join_lookup, range_partition
from clickmart.operators.staging import select_distinct_events
from clickmart.sources.scratch import materialize

CALENDAR_START = date(2020, 1, 1)

_PRODUCT_COLUMNS = (
    "product_sku",
    "product_name",
    "product_type",
    "attribute_set_name",
    "base_price",
    "min_price",
    "max_price",
    "gold_weight",
    "gender",
    "category_id",
    "category_name",
    "catalog_url",
)


def _with_surrogate_key(df: DataFrame, key_name: str, *key_columns: str) -> DataFrame:
    return df.select(surrogate_key(*key_columns).alias(key_name), "*")


def dim_customers(events: DataFrame) -> DataFrame:
    """Return one row per customer id and email, including guests. Timestamps compare as strings."""
    customer_emails = events.groupBy("customer_id", "email_address").agg(
        F.min("time_stamp").alias("first_seen_at"),
        F.max("time_stamp").alias("last_seen_at"),
    )
    return _with_surrogate_key(
        customer_emails, "customer_key", "customer_id", "email_address"
    )


def dim_date(events: DataFrame) -> DataFrame:
    """Return one row per UTC date with at least one event."""
    dates = events.select(utc_date("event_at").alias("date")).distinct().dropna()
    return dates.select(calendar_columns("date"))


def dim_devices(events: DataFrame) -> DataFrame:
    """Return one row per combination of device id, user agent and screen resolution."""
    key_columns = ("device_id", "user_agent", "resolution")
    return _with_surrogate_key(
        events.select(*key_columns).distinct(), "device_key", *key_columns
    )


def dim_locations(locations: DataFrame) -> DataFrame:
    """Return one row per IP address and location. Rows with the same IP address share a key."""
    return _with_surrogate_key(locations.distinct(), "location_key", "ip_address")


def dim_options(options: DataFrame) -> DataFrame:
    """Return one row per option and value. The key uses only the ids, so blank ids share a key."""
    return _with_surrogate_key(
        options.drop("event_id").distinct(), "option_key", "option_id", "value_id"
    )


def dim_products(products: DataFrame) -> DataFrame:
    """Return one row per crawled product record, with the id parsed as an integer or NULL."""
    typed_products = products.select(
        parse_product_id().alias("product_id"), *_PRODUCT_COLUMNS
    )
    return _with_surrogate_key(
        typed_products, "product_key", "product_id", "product_name"
    )


def parse_product_id() -> Column:
    """Parse the string column `product_id` into the integer join key of `dim_products`."""
    return parse_digits("product_id", max_digits=18)


def current_customers(events: DataFrame) -> DataFrame:
    """Return each registered customer with their latest email. Email changes do not affect the key.

    This is a single aggregation, so it also supports streaming DataFrames.
    """
    email_event = F.struct("event_at", "event_id", "email_address")
    latest = F.max(F.when(has_text("email_address"), email_event))
    customers = (
        events.where(has_text("customer_id"))
        .groupBy("customer_id")
        .agg(
            latest["email_address"].alias("email_address"),
            F.min("event_at").alias("first_seen_at"),
            F.max("event_at").alias("last_seen_at"),
        )
    )
    return _with_surrogate_key(customers, "customer_key", "customer_id")


def deduplicate_locations(ip_locations: DataFrame) -> DataFrame:
    """Deduplicate raw lookups by IP address, adding each address's count of distinct locations."""
    renames = {"ip": "ip_address", "region": "region_name", "city": "city_name"}
    locations = deduplicate_ip_locations(ip_locations).withColumnsRenamed(renames)
    return _with_surrogate_key(locations, "location_key", "ip_address")


def deduplicate_products(products: DataFrame) -> DataFrame:
    """Deduplicate products by string id, preferring rows with a SKU, then rows with a name."""
    sort_columns = [*_PRODUCT_COLUMNS[:2], *sorted(_PRODUCT_COLUMNS[2:])]
    deduplicated = (
        products.where(has_text("product_id"))
        .groupBy("product_id")
        .agg(F.max(F.struct(*sort_columns)).alias("best"))
        .select("product_id", *[f"best.{name}" for name in _PRODUCT_COLUMNS])
    )
    return _with_surrogate_key(
        deduplicated, "product_key", "product_id", "product_name"
    )


def date_spine(
    events: DataFrame, start: date = CALENDAR_START, end: date | None = None
) -> DataFrame:
    """Build a gap-free calendar with a daily `event_count`, by default up to the latest event."""
    daily_counts = materialize(
        select_distinct_events(events, utc_date("event_at").alias("date"))
        .groupBy("date")
        .count()
    )
    end_date_df = daily_counts.agg(F.coalesce(F.lit(end), F.max("date")).alias("last"))
    dates = end_date_df.where(F.col("last") >= start).select(
        F.explode(F.sequence(F.lit(start), "last")).alias("date")
    )
    return dates.join(daily_counts, "date", "left").select(
        *calendar_columns("date"), F.coalesce("count", F.lit(0)).alias("event_count")
    )


def email_history(events: DataFrame) -> DataFrame:
    """Build each customer's SCD Type 2 email history. Reusing an old email starts a new version.

    To avoid skew, no window spans all of a customer's events. Events are range-partitioned into
    evenly sized chunks, consecutive runs of the same email are found within each chunk, and
    per-chunk summaries are used to merge runs across chunk boundaries.
    """
    email_events = select_distinct_events(
        events.where(has_text("customer_id") & has_text("email_address")).dropna(
            subset="event_at"
        ),
        "customer_id",
        "email_address",
        "event_at",
    )
    runs = materialize(
        _find_email_runs(
            range_partition(email_events, "customer_id", "event_at", "event_id")
        )
    )
    runs_with_offsets = join_lookup(
        runs, _compute_chunk_offsets(runs), "customer_id", "chunk"
    )
    version = (F.col("first_version") + F.col("run")).cast("int").alias("version")
    valid_to = F.max_by(F.coalesce("next_run_at", "next_chunk_at"), "chunk")
    return runs_with_offsets.groupBy("customer_id", version, "email_address").agg(
        F.min("first_at").alias("valid_from"),
        valid_to.alias("valid_to"),
        valid_to.isNull().alias("is_current"),
        F.sum("event_count").alias("event_count"),
    )


def _find_email_runs(chunked_events: DataFrame) -> DataFrame:
    """Find consecutive runs of the same email per customer and chunk, numbered from 0."""
    chunk_window = Window.partitionBy("customer_id", "chunk")
    event_window = chunk_window.orderBy("event_at", "event_id")
    email_changed = F.col("email_address") != F.lag("email_address").over(event_window)
    return (
        chunked_events.withColumn("run", F.count_if(email_changed).over(event_window))
        .groupBy("customer_id", "chunk", "run", "email_address")
        .agg(F.min("event_at").alias("first_at"), F.count("*").alias("event_count"))
        .withColumn("next_run_at", F.lead("first_at").over(chunk_window.orderBy("run")))
    )


def _compute_chunk_offsets(runs: DataFrame) -> DataFrame:
    """Compute the first run's version and the next chunk's start time per customer and chunk."""
    chunks = runs.groupBy("customer_id", "chunk").agg(
        F.min_by("email_address", "run").alias("first_email"),
        F.max_by("email_address", "run").alias("last_email"),
        F.max("run").alias("changes"),
        F.min("first_at").alias("first_at"),
    )
    customer_window = Window.partitionBy("customer_id").orderBy("chunk")
    continues_run = F.col("first_email").eqNullSafe(
        F.lag("last_email").over(customer_window)
    )
    new_versions = F.col("changes") + F.when(continues_run, 0).otherwise(1)
    return chunks.select(
        "customer_id",
        "chunk",
        (F.sum(new_versions).over(customer_window) - F.col("changes")).alias(
            "first_version"
        ),
        F.lead("first_at").over(customer_window).alias("next_chunk_at"),
    )
