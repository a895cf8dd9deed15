"""Per-device journey analytics: sessions, funnels, abandoned carts, attribution and retention.

A single bot can generate a large share of all events, so to avoid skew no function here sorts a
device's events in one task. Events are pre-aggregated per device and time bucket, which bounds the
row count by the time range rather than by the event volume.
"""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickmart import kinds
from clickmart.functions.columns import has_text, sum_or_zero
from clickmart.functions.times import (
    DAY,
    WEEK,
    epoch_seconds,
    time_bucket,
    utc_date,
    week_start,
)
from clickmart.operators.pricing import price_carts
from clickmart.operators.skew import asof_join
from clickmart.operators.staging import DISTINCT_CART, select_distinct_events

SESSION_GAP_SECONDS = 1800

FUNNEL_STAGES = {
    "viewed": kinds.PRODUCT_VIEW,
    "added": kinds.CART_ADD,
    "checked_out": kinds.CHECKOUT,
    "purchased": kinds.PURCHASE,
}

# Values the tracker writes to `utm_source` for a view without a campaign.
_NO_CAMPAIGN = ("", "False", "false")


def device_events(events: DataFrame) -> DataFrame:
    """Filter to events with a device id and a timestamp, and add the epoch time as `second`."""
    valid_events = events.where(has_text("device_id") & F.isnotnull("event_at"))
    return valid_events.withColumn("second", F.unix_seconds("event_at"))


def build_partial_sessions(
    events: DataFrame,
    gap_seconds: int = SESSION_GAP_SECONDS,
    extra_aggs: Sequence[Column] = (),
) -> DataFrame:
    """Aggregate distinct `device_events` per `gap_seconds` bucket, which cannot span sessions."""
    partial_sessions = events.groupBy(
        "device_id", time_bucket("event_at", gap_seconds).alias("slot")
    ).agg(
        F.min("event_at").alias("session_start"),
        F.max("event_at").alias("session_end"),
        F.count("*").alias("event_count"),
        *extra_aggs,
        F.bool_or(F.col("collection").eqNullSafe(kinds.PURCHASE)).alias("purchased"),
    )
    return partial_sessions.drop("slot")


def merge_partial_sessions(
    partial_sessions: DataFrame,
    gap_seconds: int = SESSION_GAP_SECONDS,
    extra_aggs: Sequence[Column] = (),
) -> DataFrame:
    """Merge each device's partial sessions that overlap or are at most `gap_seconds` apart."""
    device_window = Window.partitionBy("device_id").orderBy("session_start")
    max_prev_end = F.max("session_end").over(
        device_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = (
        F.unix_seconds("session_start") - F.unix_seconds(max_prev_end) > gap_seconds
    )
    sessions = (
        partial_sessions.withColumn(
            "session", F.count_if(is_new_session).over(device_window)
        )
        .groupBy("device_id", "session")
        .agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            F.sum("event_count").alias("event_count"),
            *extra_aggs,
            F.bool_or("purchased").alias("purchased"),
        )
    )
    return sessions.drop("session")


def sessions(events: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Sessionize each device's events, splitting on inactivity longer than `gap_seconds`."""
    distinct_events = select_distinct_events(
        device_events(events), "device_id", "event_at", "collection"
    )
    event = F.struct("event_at", "event_id", "collection")
    partial_sessions = build_partial_sessions(
        distinct_events,
        gap_seconds,
        [F.min(event).alias("entry"), F.max(event).alias("exit")],
    )
    entry_exit_aggs = [
        F.min("entry")["collection"].alias("entry_kind"),
        F.max("exit")["collection"].alias("exit_kind"),
    ]
    return merge_partial_sessions(partial_sessions, gap_seconds, entry_exit_aggs)


def purchase_funnel(events: DataFrame) -> DataFrame:
    """Count the devices per store that reach each of the `FUNNEL_STAGES` in order.

    Each device's daily events are reduced to a small transition table that maps the number of
    stages completed at the start of the day to the number completed at its end. Applying the tables
    in order evaluates the whole funnel in one scan. A day holds at most one step per second and
    stage, and a device at most one table per day.
    """
    num_stages = len(FUNNEL_STAGES)
    stage_index = (
        F.array_position(F.lit(list(FUNNEL_STAGES.values())), F.col("collection")) - 1
    )
    encoded_step = F.col("second") * num_stages + stage_index

    def apply_daily_steps(initial_stage_count: Column) -> Column:
        return F.aggregate(
            "steps",
            initial_stage_count,
            lambda acc, step: acc + (step % num_stages == acc).cast("int"),
        )

    daily_transitions = (
        device_events(events)
        .where(F.col("collection").isin(*FUNNEL_STAGES.values()))
        .groupBy("store_id", "device_id", time_bucket("event_at", DAY).alias("day"))
        .agg(F.sort_array(F.collect_set(encoded_step)).alias("steps"))
        .withColumn(
            "moves", F.transform(F.lit(list(range(num_stages + 1))), apply_daily_steps)
        )
    )
    sorted_transitions = F.sort_array(F.collect_list(F.struct("day", "moves")))
    stages_completed = F.aggregate(
        sorted_transitions, F.lit(0), lambda acc, day: day["moves"][acc]
    )
    return (
        daily_transitions.groupBy("store_id", "device_id")
        .agg(stages_completed.alias("passed"))
        .where(F.col("passed") > 0)
        .groupBy("store_id")
        .agg(
            *[
                F.count_if(F.col("passed") > i).alias(name)
                for i, name in enumerate(FUNNEL_STAGES)
            ]
        )
        .withColumn("conversion", F.col("purchased") / F.col("viewed"))
    )


def abandoned_carts(
    events: DataFrame,
    rates: DataFrame,
    check_time: datetime,
    idle_threshold: timedelta = timedelta(hours=24),
) -> DataFrame:
    """Return each device's latest cart and its USD value if unpurchased after `idle_threshold`."""
    event_type = F.col("collection")
    is_purchase = event_type == kinds.PURCHASE
    cart = F.struct("second", "event_id", F.expr(DISTINCT_CART).alias("cart"))
    devices = (
        device_events(events)
        .where(event_type.isin(kinds.CART_VIEW, kinds.CHECKOUT, kinds.PURCHASE))
        .groupBy("device_id")
        .agg(
            F.max(F.when(~is_purchase, cart)).alias("last"),
            F.max(F.when(is_purchase, F.col("second")).otherwise(-1)).alias(
                "last_purchase"
            ),
        )
    )
    last_cart_time = F.col("last.second")
    abandoned = devices.where(
        (F.size("last.cart") > 0)
        & (last_cart_time > F.col("last_purchase"))
        & (last_cart_time <= epoch_seconds(check_time - idle_threshold))
    ).select(
        "device_id",
        "last.event_id",
        F.timestamp_seconds(last_cart_time).alias("cart_at"),
        "last.cart",
    )
    return (
        price_carts(abandoned, rates)
        .groupBy("device_id", "event_id", "cart_at")
        .agg(F.count("*").alias("line_count"), F.sum("revenue_usd").alias("value_usd"))
    )


def campaign_attribution(
    events: DataFrame, rates: DataFrame, lookback: int = WEEK
) -> DataFrame:
    """Attribute each purchase's revenue to its device's last campaign view within `lookback`."""
    event_type = F.col("collection")
    touchpoints = (
        device_events(events)
        .where(
            (event_type == kinds.PRODUCT_VIEW)
            & ~F.col("utm_source").isin(*_NO_CAMPAIGN)
        )
        .select("device_id", "second", "event_id", "utm_source", "utm_medium")
    )
    purchases = select_distinct_events(
        events.where(event_type == kinds.PURCHASE),
        "device_id",
        F.unix_seconds("event_at").alias("second"),
        F.expr(DISTINCT_CART).alias("cart"),
    )
    attributed = asof_join(purchases, touchpoints, "device_id", within=lookback).select(
        "event_id",
        F.col("latest.event_id").alias("touch_event_id"),
        "latest.utm_source",
        "latest.utm_medium",
        "cart",
    )
    return (
        price_carts(attributed, rates)
        .groupBy("event_id", "touch_event_id", "utm_source", "utm_medium")
        .agg(sum_or_zero("revenue_usd").alias("revenue_usd"))
    )


def weekly_retention(events: DataFrame) -> DataFrame:
    """Compute weekly retention for cohorts of devices first seen in the same week."""
    week = week_start(utc_date("event_at")).alias("week")
    weekly_active = device_events(events).select("device_id", week).distinct()
    weeks_later = (
        (F.datediff("week", "cohort_week") / 7).cast("int").alias("weeks_later")
    )
    cohorts = (
        weekly_active.withColumn(
            "cohort_week", F.min("week").over(Window.partitionBy("device_id"))
        )
        .groupBy("cohort_week", weeks_later)
        .agg(F.count("*").alias("active_devices"))
    )
    cohort_size = F.max("active_devices").over(Window.partitionBy("cohort_week"))
    return cohorts.withColumn("cohort_devices", cohort_size).withColumn(
        "retention", F.col("active_devices") / F.col("cohort_devices")
    )
