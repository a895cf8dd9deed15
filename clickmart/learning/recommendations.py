"""Per-device product recommendations learned from sequences of product views.

The model is a Markov chain over all product-to-product transitions, with no pruning. A product's
score for a device is its mean transition probability from the device's viewed products, plus its
share of all devices' views. The popularity term ranks products that have no transition from any
viewed product, so it backfills every list. Results are the exact top-k by this score.

Scoring produces many times more rows than there are views, so each step counts its rows first and
sets its partition count accordingly.
"""

import logging
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickmart import kinds
from clickmart.functions.columns import has_text
from clickmart.functions.times import epoch_seconds
from clickmart.operators.journeys import device_events
from clickmart.operators.skew import (
    join_lookup,
    range_partition,
    repeat_rows,
    spread,
    tiled_join,
    with_row_number,
)
from clickmart.sources.scratch import Scratch, materialize

log = logging.getLogger(__name__)

_PAIR_COLUMNS = ["device_id", "product_id"]
_SOURCE_COLUMNS = ["device_id", "size", "floor", "source"]

# Pseudo-count in the denominator. Prevents overconfident probabilities for rarely viewed products.
_PRIOR_WEIGHT = 2

# Decimal sums are order-independent, so tie-breaking is deterministic across runs.
_DECIMAL_TYPE = "decimal(16, 15)"

# A device's candidates are salted into one slice per this many viewed products.
_VIEWS_PER_SLICE = 100


@dataclass(frozen=True)
class HitRates:
    """Among devices that later viewed an unseen product, the fraction recommended one they viewed."""

    judged_devices: int
    model: float | None
    most_viewed: float | None


class Recommender:
    """An item-to-item model trained on the product views before `cutoff`."""

    def __init__(self, events: DataFrame, cutoff: datetime):
        is_before_cutoff = F.col("second") < epoch_seconds(cutoff)
        self._views, self._seen_count = Scratch(events.sparkSession).save_measured(
            device_events(events)
            .where((F.col("collection") == kinds.PRODUCT_VIEW) & has_text("product_id"))
            .groupBy(_PAIR_COLUMNS)
            .agg(F.min(F.when(is_before_cutoff, F.col("second"))).alias("seen_at")),
            F.count("seen_at"),
        )
        self._seen = self._views.dropna(subset="seen_at")
        viewer_counts = self._seen.groupBy("product_id").count()
        self._popular = with_row_number(
            viewer_counts, F.desc("count"), "product_id"
        ).select(
            "product_id",
            F.col("position").cast("bigint").alias("rank"),
            (F.col("count") / max(self._seen_count, 1)).alias("share"),
        )
        shares = self._popular.select("product_id", "share")
        self._sizes, self._device_count = Scratch(events.sparkSession).save_measured(
            self._seen.groupBy("device_id").agg(F.count("*").alias("size")),
            F.count("*"),
        )
        self._histories = materialize(join_lookup(self._seen, self._sizes, "device_id"))
        self._links = materialize(
            join_lookup(
                _transition_probabilities(self._histories), shares, "product_id"
            )
        )
        self._usual_lists: dict[int, DataFrame] = {}

    def recommend(self, k: int = 10) -> DataFrame:
        """Return each device's top `k` products among those viewed only by other devices.

        The lowest score in a device's popularity baseline (`floor`) is a lower bound on its top-k
        scores. A mean reaches that bound only if one of its terms does, so only those strong links
        generate candidates. Contributions from the weak links then complete the scores.
        """
        with Scratch(self._links.sparkSession) as scratch:
            baseline = self._usual(k)
            sources = scratch.save(self._sources(baseline))
            strong_df, strong_count = self._strong_pulls(scratch, sources)
            candidates, candidate_count = scratch.save_measured(
                self._unseen(
                    strong_df.union(baseline.select(strong_df.columns)),
                    strong_count + k * self._device_count,
                ),
                F.count("*"),
            )
            weak_df, weak_count = self._weak_pulls(scratch, sources, candidates)
            scored = self._unseen(
                candidates.unionByName(weak_df), candidate_count + weak_count
            )
            top_k = _select_top_k(scored, k)
            return materialize(
                top_k.select("device_id", "position", "product_id", "score")
            )

    def hit_rates(self, recommendations: DataFrame, k: int = 10) -> HitRates:
        """Evaluate recommendations and the popularity baseline on views at or after the cutoff."""
        holdout = self._views.where(F.isnull("seen_at"))
        for name in _PAIR_COLUMNS:
            holdout = join_lookup(
                holdout, self._seen.select(name).distinct(), name, how="left_semi"
            )
        predictions = {"model": recommendations, "usual": self._usual(k)}
        for name, predicted_df in predictions.items():
            pairs = spread(
                predicted_df.select(_PAIR_COLUMNS),
                k * self._device_count,
                *_PAIR_COLUMNS
            )
            holdout = holdout.join(
                pairs.withColumn(name, F.lit(1)).hint("merge"), _PAIR_COLUMNS, "left"
            )
        device_hits = (
            holdout.fillna(0)
            .groupBy("device_id")
            .agg(*[F.max(n).alias(n) for n in predictions])
        )
        rates = HitRates(
            *device_hits.agg(F.count("*"), *map(F.avg, predictions)).first()
        )
        log.info("recommendations: %s", rates)
        return rates

    def _usual(self, k: int) -> DataFrame:
        """Return the popularity baseline: the `k` most viewed products each device has not seen."""
        if k not in self._usual_lists:
            depths = self._sizes.withColumn("depth", F.col("size") + k)
            ranks = repeat_rows(depths, times="depth", index="rank").drop("depth")
            with Scratch(ranks.sparkSession) as scratch:
                popular, popular_count = tiled_join(
                    scratch, ranks, self._popular, "rank"
                )
                unseen = self._unseen(
                    _link_contributions(popular.withColumn("chance", F.lit(0))),
                    popular_count,
                )
                self._usual_lists[k] = materialize(_select_top_k(unseen, k))
        return self._usual_lists[k]

    def _sources(self, baseline: DataFrame) -> DataFrame:
        """Return each viewed product as a `source`, with link statistics and the device's `floor`."""
        link_stats = self._links.groupBy("source").agg(
            F.count("*").alias("degree"),
            F.min(_single_source_score()).alias("weakest"),
            F.max(_single_source_score()).alias("strongest"),
        )
        score_floors = baseline.groupBy("device_id").agg(F.min("score").alias("floor"))
        viewed = self._histories.select(
            "device_id", "size", F.col("product_id").alias("source")
        )
        viewed_with_stats = join_lookup(viewed, link_stats, "source", how="inner")
        return join_lookup(viewed_with_stats, score_floors, "device_id", how="inner")

    def _strong_pulls(
        self, scratch: Scratch, sources: DataFrame
    ) -> tuple[DataFrame, int]:
        """Return contributions of links scoring at least `floor`, and a row count upper bound.

        The join key includes the score's magnitude, so links in weaker buckets are never read.
        """
        min_bucket = _magnitude(F.col("strongest"))
        max_bucket = _magnitude(F.greatest("weakest", "floor"))
        source_buckets = sources.where("strongest >= floor").select(
            *_SOURCE_COLUMNS,
            F.explode(F.sequence(min_bucket, max_bucket)).alias("magnitude")
        )
        links = self._links.withColumn("magnitude", _magnitude(_single_source_score()))
        joined, joined_count = tiled_join(
            scratch, source_buckets, links, "source", "magnitude"
        )
        return (
            _link_contributions(joined.where(_single_source_score() >= F.col("floor"))),
            joined_count,
        )

    def _weak_pulls(
        self, scratch: Scratch, sources: DataFrame, candidates: DataFrame
    ) -> tuple[DataFrame, int]:
        """Return the remaining links' contributions to `candidates`, and a row count upper bound.

        A popular product has both many viewers and many links. To limit join fan-out, a source's
        links are expanded only if they do not outnumber the device's candidates. Otherwise they
        are looked up per candidate.
        """
        candidate_counts = candidates.groupBy("device_id").count()
        sources = scratch.save(
            join_lookup(sources.where("weakest < floor"), candidate_counts, "device_id")
        )
        low_degree = sources.where("degree <= count").select(_SOURCE_COLUMNS)
        high_degree = sources.where("degree > count").select(_SOURCE_COLUMNS)
        expanded, expanded_count = tiled_join(
            scratch, low_degree, self._links, "source"
        )
        probes, _ = tiled_join(
            scratch,
            high_degree,
            candidates.select(*_PAIR_COLUMNS, "share"),
            "device_id",
        )
        probes = scratch.save(probes.where("share < floor").drop("share"))
        matched, matched_count = tiled_join(
            scratch, probes, self._links, "source", "product_id"
        )
        weak_links = expanded.unionByName(matched).where(
            _single_source_score() < F.col("floor")
        )
        return _link_contributions(weak_links), expanded_count + matched_count

    def _unseen(self, contributions: DataFrame, contribution_count: int) -> DataFrame:
        """Sum contributions (`pull`) by device and product, excluding products already viewed.

        Rows are partitioned by device so that all but the top-k can be dropped without a shuffle.
        Only devices with long histories are salted across multiple slices.
        """
        seen = self._histories.select(*_PAIR_COLUMNS, "size", F.lit(True).alias("seen"))
        slice_count = F.ceil(F.col("size") / _VIEWS_PER_SLICE)
        salted = contributions.unionByName(seen, allowMissingColumns=True).withColumn(
            "slice", F.pmod(F.xxhash64("product_id"), slice_count)
        )
        return (
            spread(salted, contribution_count + self._seen_count, "device_id", "slice")
            .groupBy(*_PAIR_COLUMNS, "size", "slice")
            .agg(
                *[F.max(n).alias(n) for n in ("share", "seen")],
                F.sum("pull").alias("pull")
            )
            .where(F.isnull("seen"))
            .select(*_PAIR_COLUMNS, "size", "share", F.col("pull").cast(_DECIMAL_TYPE))
        )


def _single_source_score() -> Column:
    """Return the score of a link's target product for a device that viewed only its source."""
    return F.col("chance") + F.col("share")


def _magnitude(value: Column) -> Column:
    return F.greatest(F.floor(-F.log2(value)), F.lit(0))


def _link_contributions(links: DataFrame) -> DataFrame:
    """Compute each link's contribution (`pull`) to its product's mean transition probability."""
    contribution = (F.col("chance") / F.col("size")).cast(_DECIMAL_TYPE).alias("pull")
    return links.select(*_PAIR_COLUMNS, "size", "share", contribution)


def _select_top_k(candidates: DataFrame, k: int) -> DataFrame:
    rank_window = Window.partitionBy("device_id").orderBy(F.desc("score"), "product_id")
    return (
        candidates.withColumn("score", F.col("pull") + F.col("share"))
        .withColumn("position", F.row_number().over(rank_window))
        .where(F.col("position") <= k)
    )


def _view_transitions(histories: DataFrame) -> DataFrame:
    """Pair each viewed `product_id` with the `previous` product viewed on the same device.

    A bot's history spans many chunks, so each chunk's first row is paired with the last row of the
    preceding chunk.
    """
    view = F.struct("seen_at", "product_id")
    chunks = materialize(
        range_partition(histories, "device_id", "seen_at", "product_id")
    )
    chunk_window = Window.partitionBy("chunk", "device_id").orderBy(view)
    within_chunk = chunks.select(
        "size", "product_id", F.lag("product_id").over(chunk_window)
    )
    boundaries = chunks.groupBy("device_id", "size", "chunk").agg(
        F.min(view)["product_id"].alias("first"),
        F.max(view)["product_id"].alias("last"),
    )
    previous_chunk_last = F.lag("last").over(
        Window.partitionBy("device_id").orderBy("chunk")
    )
    transitions = within_chunk.union(
        boundaries.select("size", "first", previous_chunk_last)
    )
    return transitions.toDF("size", "product_id", "previous").dropna()


def _transition_probabilities(histories: DataFrame) -> DataFrame:
    """Estimate the probability (`chance`) of each transition from `source` to `product_id`.

    Transitions are counted in both directions. Those from longer histories are less informative,
    so they are down-weighted.
    """
    both_directions = F.create_map("product_id", "previous", "previous", "product_id")
    weight = (1 / F.sqrt("size")).cast(_DECIMAL_TYPE).alias("weight")
    transitions = materialize(
        _view_transitions(histories)
        .select(weight, F.explode(both_directions).alias("source", "product_id"))
        .groupBy("source", "product_id")
        .agg(F.sum("weight").alias("weight"))
    )
    totals = transitions.groupBy("source").agg(
        F.sum("weight").cast("double").alias("total")
    )
    probability = F.col("weight") / (F.col("total") + _PRIOR_WEIGHT)
    return join_lookup(transitions, totals, "source").select(
        "source", "product_id", probability.alias("chance")
    )
