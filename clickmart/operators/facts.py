"""Sales fact tables: purchased line items with their USD price and dimension keys."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickmart.functions.columns import has_text, sum_or_zero, surrogate_key
from clickmart.functions.times import date_key, utc_date
from clickmart.operators.dimensions import parse_product_id
from clickmart.operators.pricing import price_carts, purchase_rows
from clickmart.operators.skew import join_lookup, get_shuffle_partitions

_LINE_COLUMNS = (
    "event_id",
    "order_id",
    "product_id",
    "store_id",
    "is_paypal",
    "price_usd",
    "amount",
)


def join_dimension_key(
    df: DataFrame, dimension: DataFrame, join_key: str, dim_key: str
) -> DataFrame:
    """Left join a dimension's key: one row per match, NULL if unmatched. Null keys never match."""
    return join_lookup(
        df, dimension.select(join_key, dim_key).dropna(subset=join_key), join_key
    )


def _join_customer_key(lines: DataFrame, customers: DataFrame) -> DataFrame:
    """Add `customer_key` with a salted join, as all guests share the id '' and match each other.

    Adaptive query execution would not fix this skew: it sees join input sizes, not output sizes.
    """
    num_salts = get_shuffle_partitions(lines)
    is_guest = F.col("customer_id") == ""
    salt = F.when(is_guest, F.pmod(F.hash("event_id"), F.lit(num_salts))).otherwise(0)
    salted_lines = lines.withColumn("lane", salt)
    all_salts = F.explode(
        F.sequence(F.lit(0), F.when(is_guest, num_salts - 1).otherwise(0))
    )
    salted_keys = customers.select(
        "customer_id", all_salts.alias("lane"), "customer_key"
    )
    return join_lookup(
        salted_lines, salted_keys.dropna(subset="customer_id"), "customer_id", "lane"
    ).drop("lane")


def _with_match_count(
    df: DataFrame, dimension: DataFrame, join_key: str, name: str
) -> DataFrame:
    match_counts = (
        dimension.dropna(subset=join_key)
        .groupBy(join_key)
        .agg(F.count("*").alias(name))
    )
    return join_lookup(df, match_counts, join_key).fillna(0, name)


def _at_least_one(name: str) -> Column:
    return F.greatest(name, F.lit(1))


def sales_order_fact(
    events: DataFrame,
    rates: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    locations: DataFrame,
) -> DataFrame:
    """Build the sales fact joined to `dim_customers`, `dim_products` and `dim_locations`.

    Do not sum it directly: a line item appears once per load of its event and once per matching
    dimension row, so sales are double-counted for a customer with two emails. `fanout_audit`
    measures this fan-out and `sales_line_fact` avoids it.
    """
    lines = price_carts(purchase_rows(events), rates).withColumn(
        "number", parse_product_id()
    )
    product_lookup = products.withColumnRenamed("product_id", "number")
    lines = join_dimension_key(lines, product_lookup, "number", "product_key")
    lines = join_dimension_key(lines, locations, "ip_address", "location_key")
    # Join customers last because they cause the largest fan-out.
    lines = _join_customer_key(lines, customers)
    # The date dimension contains every event date, so its key can be derived without a join.
    event_date_key = date_key(utc_date("event_at")).alias("date_key")
    return lines.select(
        *_LINE_COLUMNS, event_date_key, "customer_key", "product_key", "location_key"
    )


def weighted_sales_order_fact(
    events: DataFrame,
    rates: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    locations: DataFrame,
) -> DataFrame:
    """Build a weighted form of `sales_order_fact` for counting its null keys without fan-out.

    Each row represents `copies` fact rows. Each dimension key column holds the number of matching
    dimension rows, or NULL where the fact's key is NULL.
    """
    lines = price_carts(purchase_rows(events), rates).withColumn(
        "product_id", parse_product_id()
    )
    dimension_joins = {
        "product_key": (products, "product_id"),
        "location_key": (locations, "ip_address"),
        "customer_key": (customers, "customer_id"),
    }
    for dim_key, (dimension, join_key) in dimension_joins.items():
        lines = _with_match_count(lines, dimension, join_key, dim_key)
    return lines.select(
        "event_id",
        date_key(utc_date("event_at")).alias("date_key"),
        *[F.nullif(dim_key, F.lit(0)).alias(dim_key) for dim_key in dimension_joins],
        math.prod(map(_at_least_one, dimension_joins)).alias("copies"),
    )


def sales_line_fact(
    lines: DataFrame, products: DataFrame, locations: DataFrame
) -> DataFrame:
    """Build the sales fact with exactly one row per row of `purchased_lines`.

    Its foreign keys reference `deduplicate_products`, `deduplicate_locations` and
    `current_customers`. The customer key is derived from the customer id alone.
    """
    lines = join_dimension_key(lines, products, "product_id", "product_key")
    lines = join_dimension_key(lines, locations, "ip_address", "location_key")
    return lines.withColumn("event_date", utc_date("event_at")).select(
        *_LINE_COLUMNS,
        "event_date",
        date_key("event_date").alias("date_key"),
        F.when(has_text("customer_id"), surrogate_key("customer_id")).alias(
            "customer_key"
        ),
        "product_key",
        "location_key",
    )


def daily_fact_totals(fact: DataFrame) -> DataFrame:
    """Compute daily control totals for `sales_line_fact`."""
    return fact.groupBy("event_date").agg(
        F.count("*").alias("fact_rows"),
        F.count_distinct("event_id").alias("purchases"),
        F.count_distinct("customer_key").alias("customers"),
        sum_or_zero("price_usd").alias("price_usd_total"),
    )


def fanout_audit(
    events: DataFrame, customers: DataFrame, products: DataFrame, locations: DataFrame
) -> DataFrame:
    """Report each purchase's row count in `sales_order_fact` and the sources of its fan-out.

    Row counts are computed by multiplying match counts, so the audit stays cheap at high fan-out.
    """
    purchase_keys = ["event_id", "customer_id", "ip_address"]
    lines = (
        purchase_rows(events)
        .groupBy(*purchase_keys, "cart")
        .agg(F.count("*").alias("event_copies"))
        .select(
            "*",
            F.size("cart").cast("bigint").alias("line_count"),
            F.inline_outer("cart"),
        )
        .withColumn("product_id", parse_product_id())
    )
    purchases = (
        _with_match_count(lines, products, "product_id", "product_matches")
        .groupBy(*purchase_keys, "event_copies", "line_count")
        .agg(F.sum(_at_least_one("product_matches")).alias("product_rows"))
    )
    purchases = _with_match_count(
        purchases, customers, "customer_id", "customer_matches"
    )
    purchases = _with_match_count(
        purchases, locations, "ip_address", "location_matches"
    )
    fact_rows = (
        F.col("event_copies")
        * F.col("product_rows")
        * _at_least_one("customer_matches")
        * _at_least_one("location_matches")
    )
    return purchases.select(
        "event_id",
        "event_copies",
        "line_count",
        "customer_matches",
        "location_matches",
        fact_rows.alias("fact_rows"),
        (fact_rows - _at_least_one("line_count")).alias("extra_rows"),
    )
