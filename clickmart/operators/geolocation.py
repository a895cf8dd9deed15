"""Geolocation of visitor IP addresses using an IP range database."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickmart.functions.addresses import (
    UNKNOWN,
    classify_ip_address,
    ipv4_number,
    is_ipv4,
)
from clickmart.schemas import LOCATION_FIELDS

_BLOCK_BITS = 16


def get_distinct_ips(events: DataFrame) -> DataFrame:
    """Return the distinct `ip` values, so that each is looked up once rather than per event."""
    return events.select("ip").distinct()


def validate_ips(raw_events: DataFrame) -> DataFrame:
    """Classify each IP address by whether it can be geolocated, and count its distinct events."""
    counts = (
        raw_events.select("ip", "_id")
        .distinct()
        .groupBy("ip")
        .agg(F.count("*").alias("event_count"))
    )
    return counts.select(
        "ip",
        classify_ip_address("ip").alias("verdict"),
        ipv4_number("ip").alias("ip_number"),
        "event_count",
    )


def locate(addresses: DataFrame, ip_ranges: DataFrame) -> DataFrame:
    """Look up the location of each valid IPv4 address in `ip`, using '-' if no range matches.

    The ranges are inclusive and do not overlap. A plain BETWEEN join would compare every address
    with every range, so each range is exploded into the /16 blocks it spans and the block is used
    as an equi-join key. This adds at most 65,535 rows to the ranges, and there are no hot keys
    because a block contains at most 65,536 distinct addresses.
    """
    block_ids = F.sequence(
        F.shiftright("ip_from", _BLOCK_BITS), F.shiftright("ip_to", _BLOCK_BITS)
    )
    range_blocks = ip_ranges.withColumn("block", F.explode(block_ids))
    numeric_ips = addresses.where(is_ipv4("ip")).select(
        "ip", ipv4_number("ip").alias("number")
    )
    join_conditions = [
        F.shiftright("number", _BLOCK_BITS) == F.col("block"),
        F.col("number").between(F.col("ip_from"), F.col("ip_to")),
    ]
    return numeric_ips.join(range_blocks, join_conditions, "left").select(
        "ip",
        *[F.coalesce(name, F.lit(UNKNOWN)).alias(name) for name in LOCATION_FIELDS],
    )


def deduplicate_ip_locations(locations: DataFrame) -> DataFrame:
    """Keep the first location per `ip` in sort order, nulls last, and add its `place_count`."""
    sort_keys = [
        key for name in LOCATION_FIELDS for key in (F.col(name).isNull(), F.col(name))
    ]
    return (
        locations.select("ip", *LOCATION_FIELDS)
        .distinct()
        .groupBy("ip")
        .agg(
            F.min(F.struct(*sort_keys)).alias("place"),
            F.count("*").alias("place_count"),
        )
        .select("ip", *[f"place.{name}" for name in LOCATION_FIELDS], "place_count")
    )


def merge_locations(existing: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert new lookups into the existing locations. Both inputs must be unique on `ip`.

    `action` is 'inserted', 'updated', 'unchanged' or, if the IP has no new lookup, 'kept'.
    """
    old, new = F.col("old"), F.col("new")
    action = (
        F.when(old.isNull(), "inserted")
        .when(new.isNull(), "kept")
        .when(old == new, "unchanged")
        .otherwise("updated")
    )
    location = F.struct(*LOCATION_FIELDS)
    return (
        existing.select("ip", location.alias("old"))
        .join(updates.select("ip", location.alias("new")), "ip", "full")
        .select("ip", F.coalesce(new, old).alias("place"), action.alias("action"))
        .select("ip", "place.*", "action")
    )
