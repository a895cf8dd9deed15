"""Sales reports. `lines` is the output of `pricing.purchased_lines`."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickmart import kinds
from clickmart.functions.columns import has_text, sum_or_zero
from clickmart.functions.times import utc_date
from clickmart.operators.skew import join_lookup, with_running_total
from clickmart.operators.staging import select_distinct_events
from clickmart.sources.scratch import Scratch, materialize

_SCORE_LEVELS = 5


def daily_store_revenue(lines: DataFrame) -> DataFrame:
    """Aggregate purchases, units, revenue and rolling 7-day revenue per store and UTC day."""
    daily_sales = (
        lines.dropna(subset="event_at")
        .groupBy("store_id", utc_date("event_at").alias("sale_date"))
        .agg(
            F.count_distinct("event_id").alias("purchases"),
            sum_or_zero("quantity").alias("units"),
            sum_or_zero("revenue_usd").alias("revenue_usd"),
        )
    )
    window_7d = (
        Window.partitionBy("store_id")
        .orderBy(F.unix_date("sale_date"))
        .rangeBetween(-6, 0)
    )
    return daily_sales.withColumn(
        "revenue_7d_usd", F.sum("revenue_usd").over(window_7d)
    )


def revenue_by_geography(lines: DataFrame, locations: DataFrame) -> DataFrame:
    """Roll up purchases, customers and revenue by city, with region, country and grand totals.

    `locations` must have one row per IP address, as returned by `deduplicate_locations`.
    """
    geo_cols = ["country_code", "region_name", "city_name"]
    customer = F.nullif("customer_id", F.lit("")).alias("customer_id")
    buyers = lines.groupBy("ip_address", customer).agg(
        F.count_distinct("event_id").alias("purchases"),
        F.sum("revenue_usd").alias("revenue_usd"),
    )
    level = F.get(
        F.lit(["city", "region", "country", "total"]), F.bit_count(F.grouping_id())
    )
    measures = ["purchases", "customers", "revenue_usd"]
    totals = (
        join_lookup(buyers, locations.select("ip_address", *geo_cols), "ip_address")
        .rollup(geo_cols)
        .agg(
            level.alias("level"),
            F.sum("purchases").alias("purchases"),
            F.count_distinct("customer_id").alias("customers"),
            F.sum("revenue_usd").alias("revenue_usd"),
        )
    )
    # A rollup of empty input returns no rows, but the report must always include a grand total.
    grand_total = lines.sparkSession.range(1, numPartitions=1).select(
        F.lit("total").alias("level")
    )
    return (
        totals.unionByName(grand_total, allowMissingColumns=True)
        .groupBy("level", *geo_cols)
        .agg(*[sum_or_zero(name).alias(name) for name in measures])
    )


def top_products(lines: DataFrame, products: DataFrame, top_n: int = 5) -> DataFrame:
    """Return each category's top products by units sold, with their share of its units."""
    product_sales = (
        lines.where(has_text("product_id"))
        .groupBy("product_id")
        .agg(
            sum_or_zero("quantity").alias("units"),
            sum_or_zero("revenue_usd").alias("revenue_usd"),
        )
    )
    product_names = products.select("product_id", "product_name", "category_name")
    enriched = materialize(product_sales.join(product_names, "product_id", "left"))
    category_units = enriched.groupBy("category_name").agg(
        F.sum("units").alias("category_units")
    )
    # Spark also applies the row_number filter before the shuffle, pruning large categories early.
    rank_window = Window.partitionBy("category_name").orderBy(
        F.desc("units"), "product_id"
    )
    top_ranked = enriched.withColumn(
        "position", F.row_number().over(rank_window)
    ).where(F.col("position") <= top_n)
    return join_lookup(top_ranked, category_units, "category_name").select(
        "category_name",
        "position",
        "product_id",
        "product_name",
        "units",
        "revenue_usd",
        F.try_divide("units", "category_units").alias("unit_share"),
    )


def customer_value(lines: DataFrame) -> DataFrame:
    """Compute recency, frequency and revenue (RFM) scores from 1 to 5 per purchasing customer.

    A score is the value's quintile across all customers. Ties share the lowest quintile they span.
    """
    buyers = (
        lines.where(has_text("customer_id"))
        .dropna(subset="event_at")
        .groupBy("customer_id")
        .agg(
            F.count_distinct("event_id").alias("purchases"),
            sum_or_zero("revenue_usd").alias("revenue_usd"),
            utc_date(F.max("event_at")).alias("last_purchase_date"),
        )
    )
    customers, customer_count = Scratch(lines.sparkSession).save_measured(
        buyers, F.count("*")
    )
    measures = {
        "recency_score": F.unix_date("last_purchase_date"),
        "frequency_score": F.col("purchases"),
        "revenue_score": F.round("revenue_usd", 2),
    }
    scores = dict.fromkeys(measures, F.lit(1))
    for name, score, threshold in _score_thresholds(
        customers, measures, customer_count
    ).collect():
        scores[name] = F.greatest(
            scores[name], F.when(measures[name] >= threshold, score)
        )
    return customers.withColumns(scores)


def _score_thresholds(
    customers: DataFrame, measures: dict[str, Column], customer_count: int
) -> DataFrame:
    """Return the minimum value for each measure and score, at most five rows per measure."""
    values = customers.select(*[value.alias(name) for name, value in measures.items()])
    histogram = (
        values.unpivot([], None, "measure", "value").groupBy("measure", "value").count()
    )
    cumulative = with_running_total(
        histogram, "so_far", F.col("count"), "measure", "value"
    )
    # Every measure counts each customer once, so the modulo resets the running total per measure.
    count_below = (F.col("so_far") - F.col("count")) % max(customer_count, 1)
    score = 1 + F.floor(count_below * _SCORE_LEVELS / max(customer_count, 1))
    return cumulative.groupBy("measure", score.alias("score")).agg(F.min("value"))


def find_co_purchased_products(events: DataFrame, block_size: int = 256) -> DataFrame:
    """Return pairs of products purchased together, with their confidence and lift.

    Identical baskets are deduplicated and weighted by frequency. Pairs are generated by exploding
    each basket rather than by a self-join, which would be skewed by best-selling products.
    """
    products = F.array_sort(
        F.array_distinct(F.filter("cart_products.product_id", has_text))
    )
    purchases = events.where(F.col("collection") == kinds.PURCHASE)
    baskets, basket_count = Scratch(events.sparkSession).save_measured(
        select_distinct_events(purchases, products.alias("products"))
        .where(F.size("products") > 0)
        .groupBy("products")
        .agg(F.count("*").alias("weight")),
        sum_or_zero("weight"),
    )
    support = (
        baskets.select(F.explode("products").alias("product"), "weight")
        .groupBy("product")
        .agg(F.sum("weight"))
    )
    pairs = (
        _basket_pairs(baskets, block_size)
        .groupBy("product_a", "product_b")
        .agg(F.sum("weight").alias("together"))
    )
    pairs = join_lookup(pairs, support.toDF("product_a", "baskets_a"), "product_a")
    pairs = join_lookup(pairs, support.toDF("product_b", "baskets_b"), "product_b")
    confidence = F.col("together") / F.col("baskets_a")
    return pairs.withColumns(
        {
            "confidence": confidence,
            "lift": confidence * basket_count / F.col("baskets_b"),
        }
    )


def _basket_pairs(baskets: DataFrame, block_size: int) -> DataFrame:
    """Generate each sorted basket's product pairs, splitting large baskets across tasks by block."""

    def explode_block_starts(start: Column) -> Column:
        return F.explode(F.sequence(start, F.size("products"), F.lit(block_size)))

    blocks = (
        baskets.where(F.size("products") > 1)
        .withColumn("start_a", explode_block_starts(F.lit(1)))
        .withColumn("start_b", explode_block_starts(F.col("start_a")))
        .select(
            "weight",
            F.slice("products", "start_a", block_size).alias("block_a"),
            F.slice("products", "start_b", block_size).alias("block_b"),
        )
    )
    return (
        blocks.hint("rebalance")
        .select("weight", "block_b", F.explode("block_a").alias("product_a"))
        .select("weight", "product_a", F.explode("block_b").alias("product_b"))
        .where(F.col("product_a") < F.col("product_b"))
    )
