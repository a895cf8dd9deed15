"""Graph algorithms on the clickstream: devices linked by logins, products by recommendations.

Both algorithms are iterative. Each iteration is checkpointed to the shared scratch folder, which
truncates the lineage and limits recomputation after an executor failure to the last iteration.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickmart import kinds
from clickmart.functions.columns import has_text, sum_or_zero
from clickmart.operators.skew import join_lookup
from clickmart.operators.staging import select_distinct_events
from clickmart.sources.scratch import Scratch, materialize


def _explode_bidirectional_edges(src_col: str, dst_col: str) -> Column:
    """Explode each edge into one `node` and `neighbour` row per direction."""
    directed_edges = [
        F.struct(F.col(node).alias("node"), F.col(neighbour).alias("neighbour"))
        for node, neighbour in ((src_col, dst_col), (dst_col, src_col))
    ]
    return F.inline(F.array(*directed_edges))


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each non-root `node` with its `root`, the smallest node in its component.

    `edges` has two columns of nodes. This is the alternating large-star and small-star algorithm
    (Kiveris et al., "Connected Components in MapReduce and Beyond", 2014): the iteration count is
    logarithmic in a chain's length, the edge count never grows, and a high-degree node needs only
    a min aggregation and a lookup join, both of which are distributed across tasks.
    """
    high = F.greatest(*edges.columns).alias("high")
    low = F.least(*edges.columns).alias("low")
    with Scratch(edges.sparkSession) as scratch:
        edges = scratch.save(edges.select(high, low).where("high != low").distinct())
        while not _is_star_forest(edges):
            edges = scratch.save(_small_star(_large_star(edges)))
        return materialize(edges.toDF("node", "root"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = edges.groupBy("high").agg(F.min("low")).toDF("low", "lowest")
    joined = join_lookup(edges, min_neighbours, "low")
    return joined.select("high", F.coalesce("lowest", "low").alias("low")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("lowest"))
    new_high = F.when(F.col("low") == F.col("lowest"), F.col("high")).otherwise(
        F.col("low")
    )
    joined = join_lookup(edges, min_neighbours, "high")
    return joined.select(
        new_high.alias("high"), F.col("lowest").alias("low")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has no other neighbour."""
    is_inner = (F.count("*") > 1) & F.bool_or(F.col("neighbour") < F.col("node"))
    nodes = (
        edges.select(_explode_bidirectional_edges("high", "low"))
        .groupBy("node")
        .agg(is_inner.alias("is_inner"))
    )
    return nodes.where("is_inner").isEmpty()


def resolve_visitor_identities(events: DataFrame) -> DataFrame:
    """Map each device to a visitor: the set of devices and customers connected by logins.

    The visitor id is the smallest device id in the set.
    """
    customer_id = F.nullif("customer_id", F.lit("")).alias("customer_id")
    id_pairs = materialize(
        events.where(has_text("device_id")).select("device_id", customer_id).distinct()
    )
    logins = id_pairs.dropna()
    # Represent each customer by their smallest device id, which removes all customer nodes and
    # single-device visitors from the graph.
    customers = logins.groupBy("customer_id").agg(F.min("device_id").alias("anchor"))
    edges = join_lookup(logins, customers, "customer_id").select("device_id", "anchor")
    roots = connected_components(edges).toDF("device_id", "root")

    members = id_pairs.select("device_id", F.lit(0).alias("customers")).union(
        customers.select("anchor", F.lit(1))
    )
    devices = (
        members.groupBy("device_id")
        .agg(F.sum("customers").alias("customers"))
        .join(roots, "device_id", "left")
        .withColumn("visitor_id", F.coalesce("root", "device_id"))
    )
    visitors = devices.groupBy("visitor_id").agg(
        F.count("*").alias("device_count"), F.sum("customers").alias("customer_count")
    )
    return join_lookup(
        devices.select("device_id", "visitor_id"), visitors, "visitor_id"
    )


def page_rank(
    edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute weighted PageRank over distinct `source`, `target` and `weight` rows.

    Returns `node`, `weight_in`, `weight_out` and `score`. The score of a dangling node (one with
    no outgoing edges) is redistributed uniformly across all nodes, so the scores sum to 1.

    The total dangling score is computed while writing an iteration and used as a scalar in the next.
    """
    with Scratch(edges.sparkSession) as scratch:
        edges = scratch.save(edges)
        endpoints = edges.select("target", "weight", F.lit(0)).union(
            edges.select("source", F.lit(0), "weight")
        )
        nodes, node_count, dangling_count = scratch.save_measured(
            endpoints.toDF("node", "weight_in", "weight_out")
            .groupBy("node")
            .agg(
                F.sum("weight_in").alias("weight_in"),
                F.sum("weight_out").alias("weight_out"),
            ),
            F.count("*"),
            F.count_if(F.col("weight_out") == 0),
        )
        uniform_prob = 1 / max(node_count, 1)
        is_dangling = F.col("weight_out") == 0
        scores, dangling_mass = (
            nodes.withColumn("score", F.lit(uniform_prob)),
            dangling_count * uniform_prob,
        )
        out_edges = edges.withColumnRenamed("source", "node")
        contribution = F.col("score") * F.col("weight") / F.col("weight_out")
        for _ in range(iterations):
            incoming_scores = (
                join_lookup(out_edges, scores, "node")
                .groupBy(F.col("target").alias("node"))
                .agg(F.sum(contribution).alias("received"))
            )
            base_score = (1 - damping + damping * dangling_mass) * uniform_prob
            score = base_score + damping * F.coalesce("received", F.lit(0.0))
            scores, dangling_mass = scratch.save_measured(
                nodes.join(incoming_scores, "node", "left")
                .withColumn("score", score)
                .drop("received"),
                sum_or_zero(F.when(is_dangling, F.col("score"))),
            )
        return materialize(scores)


def rank_recommended_products(events: DataFrame, iterations: int = 20) -> DataFrame:
    """Score products by running PageRank on the graph of recommendation clicks."""
    source = F.col("viewing_product_id")
    target = F.col("recommendation_product_id")
    clicks = events.where(
        F.col("collection").isin(
            kinds.RECOMMENDATION_CLICK, kinds.RECOMMENDATION_LIST_CLICK
        )
        & has_text(source)
        & has_text(target)
        & (source != target)
    )
    edges = (
        select_distinct_events(clicks, source.alias("source"), target.alias("target"))
        .groupBy("source", "target")
        .agg(F.count("*").alias("weight"))
    )
    return page_rank(edges, iterations).toDF(
        "product_id", "clicks_in", "clicks_out", "score"
    )
