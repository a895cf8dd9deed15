"""Parse cart line prices and convert them to USD."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickmart import kinds
from clickmart.functions.columns import has_text, parse_digits
from clickmart.functions.prices import parse_price, detect_price_format
from clickmart.operators.staging import DISTINCT_CART

_PURCHASE_COLUMNS = (
    "event_id",
    "order_id",
    "store_id",
    "customer_id",
    "ip_address",
    "is_paypal",
    "event_at",
)


def summarize_price_parsing(lines: DataFrame) -> DataFrame:
    """Return each distinct price string with its format, parsed value and line count."""
    counts = lines.groupBy("price").agg(F.count("*").alias("line_count"))
    return counts.select(
        "price",
        detect_price_format("price").alias("price_format"),
        parse_price("price").alias("price_numeric"),
        "line_count",
    )


def with_usd_price(lines: DataFrame, rates: DataFrame) -> DataFrame:
    """Replace `price` and `currency` with `price_usd`. A missing exchange rate defaults to 1."""
    price_usd = parse_price("price") * F.coalesce("rate_to_usd", F.lit(1.0))
    rate_lookup = rates.where(has_text("currency")).select("currency", "rate_to_usd")
    joined = lines.join(rate_lookup, "currency", "left")
    return joined.withColumn("price_usd", price_usd).drop(
        "price", "currency", "rate_to_usd"
    )


def price_carts(carts: DataFrame, rates: DataFrame) -> DataFrame:
    """Explode `cart` into lines with `price_usd`, `quantity` and `revenue_usd`.

    An empty cart produces one row, with NULL in the line columns.
    """
    lines = carts.select("*", F.inline_outer("cart")).drop("cart")
    quantity = parse_digits("amount", max_digits=9)
    return with_usd_price(lines, rates).withColumns(
        {"quantity": quantity, "revenue_usd": F.col("price_usd") * quantity}
    )


def purchase_rows(events: DataFrame) -> DataFrame:
    """Return purchase events with their distinct lines in `cart`. Duplicate events are kept.

    Filtering first avoids exploding the far more numerous carts that were only viewed, and events
    do not need to be joined back to their own lines.
    """
    purchases = events.where(F.col("collection") == kinds.PURCHASE)
    return purchases.select(*_PURCHASE_COLUMNS, F.expr(DISTINCT_CART).alias("cart"))


def purchased_lines(events: DataFrame, rates: DataFrame) -> DataFrame:
    """Return deduplicated purchase lines with customer, time and revenue, for all sales reports."""
    return price_carts(purchase_rows(events).distinct(), rates)


def price_quality(lines: DataFrame, rates: DataFrame) -> DataFrame:
    """Count missing, heuristically parsed and unparseable prices per store and currency."""
    parse_results = lines.select(
        "store_id",
        "currency",
        detect_price_format("price").alias("format"),
        parse_price("price").isNotNull().alias("readable"),
    )
    is_unknown_format = F.col("format") == "other"
    counts = parse_results.groupBy("store_id", "currency").agg(
        F.count("*").alias("line_count"),
        F.count_if(F.col("format") == "missing").alias("missing_prices"),
        F.count_if(is_unknown_format & F.col("readable")).alias("guessed_prices"),
        F.count_if(is_unknown_format & ~F.col("readable")).alias("unreadable_prices"),
    )
    return counts.join(rates, "currency", "left").select(
        *counts.columns, F.col("rate_to_usd").isNotNull().alias("has_rate")
    )
