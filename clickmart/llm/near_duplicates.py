"""Near-duplicate detection with a Chosen Path self-join on the Jaccard similarity of word shingles.

Follows Christiani, Pagh and Sivertsen, "Scalable and Robust Set Similarity Join" (2018). Sets are
recursively bucketed by shared sampled tokens, small buckets are searched by brute force, and the
process is repeated enough times to reach the target recall. All repetitions run together, with one
Spark job per level.

Candidate pairs are never materialized as rows. Identical texts are first deduplicated into one set.
A bucket that is still oversized at the last level is split into tiles that cover all its pairs. A
pair that occurs in several buckets is assigned to the lowest, so it is verified and counted once.
Each tile returns only a link count and one edge per set.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickmart.llm.arrays import Ragged, iter_block_slices
from clickmart.llm.chosen_paths import (
    PathPlan,
    connected_component_labels,
    intersection_sizes,
    decode_sketches,
    shingle_sets,
    shingles,
)
from clickmart.llm.frames import (
    broadcast_if_small,
    constant_array,
    drop_rows_by_key,
    fingerprint,
    map_tiles,
)
from clickmart.llm.text import BLOCK_BYTES, Columns, map_texts
from clickmart.operators.graphs import connected_components
from clickmart.operators.skew import join_lookup
from clickmart.sources.scratch import Scratch, materialize

# A set's join side in a tile. A tile joins its left and right sets, or self-joins one block.
_LEFT, _BOTH, _RIGHT = 0, 1, 2
# A set's weight is 1, plus 1 per this many shingles. Weighting bounds a tile's memory use.
_SHINGLES_PER_WEIGHT = 2048


def cluster_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    recall: float = 0.999,
    bucket_size: int = 512,
    depth: int = 6,
    seed: int = 0,
) -> DataFrame:
    """Return the near-duplicate cluster and link count for each input row (`doc_id`, `text`).

    Two documents are linked if the Jaccard similarity of their lowercased, whitespace-tokenized
    shingle sets is at least `threshold`. Every link is verified on the full sets, and each true
    link is found with probability at least `recall`. `n_links` counts the other rows a row is
    linked to, including exact duplicates. A cluster is a connected component: `class_id` is its
    lowest `doc_id`, `class_size` is its row count, and `is_first` marks its lowest row. `key` is
    `row_key()`.

    A text shorter than a shingle counts as one shingle, so null, empty and blank texts are all
    linked. Texts are never truncated. Duplicate rows get identical results, including `is_first`.
    Null ids sort last. Other columns are ignored, and empty input produces empty output.
    """
    if not (0 < threshold <= 1 and 0 < recall < 1):
        raise ValueError("threshold and recall must lie between 0 and 1")
    plan = PathPlan.reaching(threshold, recall, depth, seed)
    texts = docs.select(_text_key().alias("node"), "text")

    def compute_signatures(batch: pa.Array) -> Columns:
        doc_shingles = shingles(batch, shingle_words)
        tokens, sketches = plan.sign(doc_shingles)
        weights = 1 + doc_shingles.lengths // _SHINGLES_PER_WEIGHT
        return {
            "weight": weights,
            "tokens": tokens.to_bytes(),
            "sketch": sketches.to_bytes(),
        }

    with Scratch(docs.sparkSession) as scratch:
        signatures = scratch.save(
            map_texts(
                texts, compute_signatures, "weight int, tokens binary, sketch binary"
            )
            .groupBy("node", "weight", "tokens", "sketch")
            .agg(F.count("*").alias("copies"))
        )
        tiles = _assign_tiles(
            _build_leaf_buckets(signatures, plan, bucket_size, depth, scratch),
            signatures,
        )
        candidates, count = scratch.save_measured(
            _filter_candidates(tiles, plan), F.count("*")
        )
        candidate_texts = texts.join(
            broadcast_if_small(candidates.select("node"), count), "node", "left_semi"
        )
        with_text = candidates.join(candidate_texts.dropDuplicates(["node"]), "node")
        links = scratch.save(
            _verify_candidates(with_text, plan, threshold, shingle_words)
        )
        roots = connected_components(links.select("node", "neighbour"))
        link_counts = links.groupBy("node").agg(F.sum("links").alias("links"))
        return materialize(
            _assign_clusters(
                docs, signatures, link_counts.join(roots, "node", "left"), scratch
            )
        )


def drop_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """Keep the first row of each cluster from `cluster_near_duplicates`, preserving all columns."""
    duplicates = cluster_near_duplicates(docs, **options).where("class_size > 1")
    key_counts = duplicates.groupBy("key", F.col("is_first").alias("keep_one")).count()
    return drop_rows_by_key(
        docs, row_key(), key_counts.where("NOT keep_one OR count > 1")
    )


def row_key() -> Column:
    """Return the join key from a document to its result, safe for null or duplicate `doc_id`s."""
    return fingerprint("doc_id", _text_key())


def _text_key() -> Column:
    return fingerprint(F.coalesce("text", F.lit("")))


def _build_leaf_buckets(
    signatures: DataFrame,
    plan: PathPlan,
    bucket_size: int,
    depth: int,
    scratch: Scratch,
) -> DataFrame:
    """Return one row per `node` and leaf `bucket`, with the bucket's number of `blocks`."""
    children = constant_array(plan.children(), "array<int>")
    descendants = constant_array(plan.descendants, "int")
    # `tokens` holds four bytes for each descendant of the row's current split.
    start = 4 * (F.col("child") - F.col("split") - 1) + 1
    members = signatures.select(
        "node", "weight", "tokens", F.lit(-1).alias("split"), F.lit(0).alias("bucket")
    )
    all_members, leaves = [], []
    for level in range(1, depth + 1):
        members = members.withColumn(
            "child", F.explode(children[F.col("split") + 1])
        ).select(
            "node",
            "weight",
            F.substring("tokens", start + 4, 4 * descendants[F.col("child")]).alias(
                "tokens"
            ),
            F.col("child").alias("split"),
            F.xxhash64("bucket", "child", F.substring("tokens", start, 4)).alias(
                "bucket"
            ),
        )
        if level > 1:
            members = scratch.save(members)
        needs_split = (F.col("blocks") > 1) & F.lit(level < depth)
        buckets, split_count = scratch.save_measured(
            members.groupBy("bucket")
            .agg(
                F.count("*").alias("sets"),
                F.ceil(F.sum("weight") / bucket_size).alias("blocks"),
            )
            .where("sets > 1"),
            F.count_if(needs_split),
        )
        all_members.append(members.select("node", "bucket"))
        leaves.append(buckets.where(~needs_split).select("bucket", "blocks"))
        if not split_count:
            break
        oversized = broadcast_if_small(
            buckets.where(needs_split).select("bucket"), split_count
        )
        members = members.join(oversized, "bucket", "left_semi")
    return reduce(DataFrame.union, all_members).join(
        reduce(DataFrame.union, leaves), "bucket"
    )


def _assign_tiles(leaves: DataFrame, signatures: DataFrame) -> DataFrame:
    """Return one row per set and tile, with the set's sketch and its `lower` bucket ids."""
    block = F.pmod(F.xxhash64("node"), "leaf.blocks")
    other = F.col("other")
    return (
        leaves.groupBy("node")
        .agg(F.sort_array(F.collect_list(F.struct("bucket", "blocks"))).alias("leaves"))
        .join(signatures.select("node", "copies", "sketch"), "node")
        .withColumn("buckets", F.col("leaves.bucket"))
        .select("*", F.posexplode("leaves").alias("at", "leaf"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("leaf.blocks") - 1)))
        .select(
            F.xxhash64(
                "leaf.bucket", F.least(block, other), F.greatest(block, other)
            ).alias("tile"),
            F.when(block < other, _LEFT)
            .when(block > other, _RIGHT)
            .otherwise(_BOTH)
            .alias("side"),
            "node",
            "copies",
            "sketch",
            F.slice("buckets", 1, F.col("at")).alias("lower"),
        )
    )


def _candidates(
    batch: pa.RecordBatch, tiles: list[slice], plan: PathPlan
) -> Iterator[tuple[slice, slice, slice, np.ndarray]]:
    """Yield the row slice, left and right slices, and pair mask of each tile with candidates.

    A pair is a candidate if its sketches are similar and it shares no lower bucket.
    """
    sketches = decode_sketches(batch["sketch"])
    lower_buckets = Ragged.from_arrow(batch["lower"])
    sides = batch["side"].to_numpy()
    for tile in tiles:
        count = tile.stop - tile.start
        boundary = int(sides[tile].searchsorted(_RIGHT))
        is_self_join = sides[tile.start] == _BOTH
        left = slice(0, boundary)
        right = slice(0 if is_self_join else boundary, count)
        tile_sketches = sketches[:, :, tile]
        pair_mask = plan.may_be_similar(
            tile_sketches[:, :, left], tile_sketches[:, :, right]
        )
        if is_self_join:
            pair_mask &= ~np.tri(count, dtype=bool)
        if pair_mask.any():
            pair_mask &= intersection_sizes(lower_buckets.slice(tile), left, right) == 0
            if pair_mask.any():
                yield tile, left, right, pair_mask


def _filter_candidates(tiles: DataFrame, plan: PathPlan) -> DataFrame:
    """Keep rows that have a candidate match in their tile. Only these need their text loaded."""

    def filter_batch(batch: pa.RecordBatch, slices: list[slice]) -> pa.RecordBatch:
        has_candidate = np.zeros(len(batch), bool)
        for tile, left, right, pair_mask in _candidates(batch, slices, plan):
            has_candidate[tile][left] |= pair_mask.any(axis=1)
            has_candidate[tile][right] |= pair_mask.any(axis=0)
        return batch.filter(has_candidate)

    return map_tiles(tiles, filter_batch, tiles.schema, "side")


def _verify_candidates(
    tiles: DataFrame, plan: PathPlan, threshold: float, shingle_words: int
) -> DataFrame:
    """Verify candidate pairs using exact Jaccard similarity.

    Returns one row per tile and linked `node`, with its number of `links` and its lowest connected
    `neighbour` within that tile.
    """

    def verify_batch(batch: pa.RecordBatch, slices: list[slice]) -> pa.RecordBatch:
        copies = batch["copies"].to_numpy()
        sizes = pc.binary_length(batch["text"]).fill_null(0)
        link_counts = np.zeros(len(batch), np.int64)
        neighbours = np.arange(len(batch))
        tile_bytes = np.add.reduceat(sizes.to_numpy(), [tile.start for tile in slices])
        for block in iter_block_slices(tile_bytes, BLOCK_BYTES):
            start = slices[block][0].start
            end = slices[block][-1].stop
            block_sets = shingle_sets(batch["text"][start:end], shingle_words)
            for tile, left, right, pair_mask in _candidates(batch, slices[block], plan):
                sets = block_sets.slice(slice(tile.start - start, tile.stop - start))
                intersection = intersection_sizes(sets, left, right)
                union = sets.lengths[left, None] + sets.lengths[right] - intersection
                pair_mask &= intersection / union >= threshold
                link_counts[tile][left] += pair_mask @ copies[tile][right]
                link_counts[tile][right] += copies[tile][left] @ pair_mask
                left_idx, right_idx = np.nonzero(pair_mask)
                labels = connected_component_labels(
                    len(sets), left_idx, right_idx + right.start
                )
                neighbours[tile] = tile.start + labels
        nodes = batch["node"]
        columns = {
            "node": nodes,
            "neighbour": nodes.take(neighbours),
            "links": link_counts,
        }
        return pa.RecordBatch.from_pydict(columns).filter(link_counts > 0)

    return map_tiles(
        tiles,
        verify_batch,
        "node binary, neighbour binary, links bigint",
        "side",
        "node",
    )


def _assign_clusters(
    docs: DataFrame, signatures: DataFrame, linked_nodes: DataFrame, scratch: Scratch
) -> DataFrame:
    """Join each set's cluster and link count back to its documents."""
    nodes = signatures.join(linked_nodes, "node", "left").select(
        "node",
        F.coalesce("root", "node").alias("root"),
        (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
    )
    rows = join_lookup(docs.select("doc_id", _text_key().alias("node")), nodes, "node")
    rows = scratch.save(
        rows.withColumn("key", fingerprint("doc_id", "node")).drop("node")
    )
    sort_key = F.struct(F.isnull("doc_id").alias("is_last"), "doc_id", "key")
    clusters = (
        rows.where("n_links > 0")
        .groupBy("root")
        .agg(F.min(sort_key).alias("first"), F.count("*").alias("size"))
    )
    first_row = F.coalesce("first", sort_key)
    return join_lookup(rows, clusters, "root").select(
        "doc_id",
        first_row["doc_id"].alias("class_id"),
        F.coalesce("size", F.lit(1)).alias("class_size"),
        "n_links",
        (F.col("key") == first_row["key"]).alias("is_first"),
        "key",
    )
