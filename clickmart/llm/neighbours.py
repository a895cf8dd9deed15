"""Approximate cosine nearest neighbours using balanced posting lists (Chen et al., SPANN, 2021).

Vectors near a boundary are replicated across several lists. A query searches an in-memory graph for
nearby centroids, then probes the lists whose centroid distance is within a ratio of the nearest.
The ratio and beam width are tuned so that sampled queries reach a target recall, measured against
brute-force search over all vectors. Lists are joined with their queries in tiles of bounded size.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickmart.llm.arrays import Ragged, lengths_to_offsets, run_start_mask
from clickmart.llm.centroids import CentroidGraph, l2_normalize
from clickmart.llm.frames import constant_array, is_in_hash_sample, map_tiles
from clickmart.sources.scratch import materialize

_PAIR_SCHEMA = "query_id bigint, vec_id bigint, score double"
_BLOCK_ROWS = 1024
_SAMPLES_PER_CENTROID = 8


@dataclass(frozen=True)
class VectorIndex:
    """Vectors with their `lists`, the centroid graph, and list sizes with and without replicas."""

    vectors: DataFrame
    graph: CentroidGraph
    list_sizes: np.ndarray
    own_sizes: np.ndarray


@dataclass(frozen=True)
class ProbeConfig:
    """Beam width and distance ratio for a search, and the `recall` measured on sampled queries."""

    beam: int
    ratio: float
    recall: float


def build_index(
    embeddings: DataFrame,
    list_size: int = 256,
    replicas: int = 4,
    closure: float = 1.15,
    sample_vectors: int = 1 << 16,
    seed: int = 0,
) -> VectorIndex:
    """Index all valid (`vec_id`, `embedding`) rows, with one posting list per `list_size` vectors.

    Centroids are fitted on at most `sample_vectors` vectors, with at least eight per centroid, so
    lists grow larger once that limit is reached. Each vector is stored in up to `replicas` lists.
    A row is skipped if its id is null, or its vector is null, zero, not of the most common length,
    or has a null or non-finite component. Other columns are ignored, and empty input produces an
    index that returns no results.
    """
    vectors = _filter_valid_vectors(embeddings)
    length_counts = vectors.groupBy(F.size("embedding").alias("length")).count()
    dimensions, count = length_counts.orderBy(F.desc("count"), "length").first() or (
        1,
        0,
    )
    vectors = vectors.where(F.size("embedding") == dimensions)
    sample = l2_normalize(
        np.unique(
            _to_matrix(_sample_vectors(vectors, count, sample_vectors), dimensions),
            axis=0,
        )
    )
    if not len(sample):
        sample = l2_normalize(np.ones((1, dimensions)))
    list_count = math.ceil(
        min(max(count, 1) / list_size, len(sample) / _SAMPLES_PER_CENTROID)
    )
    graph = CentroidGraph.fit(sample, list_count, seed)
    indexed = _assign_posting_lists(
        vectors, dimensions, lambda block: graph.assign(block, replicas, closure)
    )
    return VectorIndex(indexed, graph, *_list_sizes(indexed, graph))


def tune_probing(
    index: VectorIndex,
    queries: DataFrame,
    k: int,
    recall: float = 0.96,
    sample_queries: int = 512,
) -> ProbeConfig:
    """Find the narrowest probe settings that reach the target `recall` on sampled queries."""
    queries = _filter_valid_queries(queries, index)
    dimensions = index.graph.centres.shape[1]
    sample = _sample_vectors(queries, queries.count(), sample_queries)
    ids = sample["vec_id"].to_numpy()
    vectors = _to_matrix(sample, dimensions)

    def search_exact(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _split_batches(batches, 4 * _BLOCK_ROWS):
            indexed = block["vec_id"].to_numpy(), _to_matrix(block, dimensions)
            query_idx, vec_idx, scores = _top_k_cosine(ids, vectors, *indexed, k)
            columns = [
                query_idx,
                block["vec_id"].take(vec_idx),
                scores,
                block["lists"].take(vec_idx),
            ]
            yield pa.RecordBatch.from_arrays(
                columns, ["query_id", "vec_id", "score", "lists"]
            )

    ground_truth = _select_top_k(
        index.vectors.mapInArrow(search_exact, f"{_PAIR_SCHEMA}, lists array<int>"), k
    ).toArrow()
    query_idx = ground_truth["query_id"].to_numpy()
    list_ids = Ragged.from_arrow(ground_truth["lists"].combine_chunks())
    list_count, beam = len(index.list_sizes), 16
    while len(query_idx):
        centroid_ids, distances = index.graph.search(l2_normalize(vectors), beam)
        ratios = np.full((len(vectors), list_count), np.inf)
        np.put_along_axis(ratios, centroid_ids, distances / distances[:, :1], axis=1)
        min_ratios = np.minimum.reduceat(
            ratios[query_idx[list_ids.owners], list_ids.values], list_ids.offsets[:-1]
        )
        if np.isfinite(min_ratios).mean() >= (1 + recall) / 2:
            ratio = float(np.quantile(min_ratios, recall, method="higher")) * (1 + 1e-6)
            return ProbeConfig(beam, ratio, float((min_ratios <= ratio).mean()))
        beam *= 2
    return ProbeConfig(list_count, math.inf, 1.0)


def search_index(
    index: VectorIndex, queries: DataFrame, k: int, config: ProbeConfig
) -> DataFrame:
    """Return each valid query's approximate top `k` as `query_id`, `rank`, `vec_id` and `score`.

    The score is the double-precision cosine similarity of the original vectors, and ties go to the
    smaller id. A query never matches its own id, and probes more lists while it has fewer than `k`
    other candidates. Query and neighbour ids are both deduplicated, keeping the best score.
    """
    graph = index.graph
    primary_sizes = index.own_sizes
    dimensions = graph.centres.shape[1]

    def select_lists(block: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        list_ids, distances = graph.search(block, config.beam)
        prior_counts = (
            np.cumsum(primary_sizes[list_ids], axis=1) - primary_sizes[list_ids]
        )
        return list_ids, (distances <= config.ratio * distances[:, :1]) | (
            prior_counts <= k
        )

    def search_tiles(batch: pa.RecordBatch, tiles: list[slice]) -> pa.RecordBatch:
        ids = batch["vec_id"].to_numpy()
        vectors = _to_matrix(batch, dimensions)
        results = []
        is_query = batch["is_query"].to_numpy(zero_copy_only=False)
        for tile in tiles:
            boundary = tile.stop - int(is_query[tile].sum())
            index_rows = slice(tile.start, boundary)
            query_rows = slice(boundary, tile.stop)
            query_idx, vec_idx, scores = _top_k_cosine(
                ids[query_rows],
                vectors[query_rows],
                ids[index_rows],
                vectors[index_rows],
                k,
            )
            results.append(
                (ids[query_rows][query_idx], ids[index_rows][vec_idx], scores)
            )
        columns = [np.concatenate(column) for column in zip(*results)]
        return pa.RecordBatch.from_arrays(columns, ["query_id", "vec_id", "score"])

    probes = _assign_posting_lists(
        _filter_valid_queries(queries, index), dimensions, select_lists
    )
    index_blocks = -(-index.list_sizes // (2 * _BLOCK_ROWS))
    query_blocks = -(-_list_sizes(probes, graph)[0] // _BLOCK_ROWS)
    tiles = _assign_join_blocks(index.vectors, index_blocks, query_blocks, False).union(
        _assign_join_blocks(probes, query_blocks, index_blocks, True)
    )
    pairs = map_tiles(tiles, search_tiles, _PAIR_SCHEMA, "is_query")
    distinct_pairs = pairs.groupBy("query_id", "vec_id").agg(
        F.max("score").alias("score")
    )
    return _select_top_k(distinct_pairs, k).select(
        "query_id", "rank", "vec_id", "score"
    )


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    """Keep rows with a non-null id and a finite, non-zero embedding with no null components.

    Spark sorts NaN above infinity, so checking a vector's min and max also catches NaN.
    """
    low = F.array_min("embedding")
    high = F.array_max("embedding")
    has_no_nulls = F.size(F.array_compact("embedding")) == F.size("embedding")
    is_valid = (
        has_no_nulls
        & (low > -math.inf)
        & (high < math.inf)
        & ((low != 0) | (high != 0))
    )
    return (
        df.select(F.col("vec_id").cast("bigint"), "embedding").dropna().where(is_valid)
    )


def _filter_valid_queries(queries: DataFrame, index: VectorIndex) -> DataFrame:
    return _filter_valid_vectors(queries).where(
        F.size("embedding") == index.graph.centres.shape[1]
    )


def _sample_vectors(vectors: DataFrame, count: int, size: int) -> pa.Table:
    """Hash-sample at most `size` distinct rows out of `count`, filtering during the scan."""
    hashed = vectors.withColumn("draw", F.xxhash64("vec_id", "embedding"))
    return (
        hashed.where(is_in_hash_sample(F.lit(count), size))
        .distinct()
        .toArrow()
        .sort_by("draw")[:size]
    )


def _to_matrix(rows: pa.Table | pa.RecordBatch, dimensions: int) -> np.ndarray:
    return pc.list_flatten(rows["embedding"]).to_numpy().reshape(-1, dimensions)


def _split_batches(
    batches: Iterator[pa.RecordBatch], size: int
) -> Iterator[pa.RecordBatch]:
    return (
        batch.slice(start, size)
        for batch in batches
        for start in range(0, len(batch), size)
    )


def _assign_posting_lists(
    vectors: DataFrame,
    dimensions: int,
    select_lists: Callable[[np.ndarray], tuple[np.ndarray, ...]],
) -> DataFrame:
    """Materialize the vectors with a `lists` column of the candidates chosen by `select_lists`."""

    def assign_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _split_batches(batches, _BLOCK_ROWS):
            candidates, is_selected = select_lists(
                l2_normalize(_to_matrix(block, dimensions))
            )
            lists = Ragged(
                candidates[is_selected], lengths_to_offsets(is_selected.sum(axis=1))
            )
            yield block.append_column(
                "lists", lists.to_arrow().cast(pa.list_(pa.int32()))
            )

    schema = f"vec_id bigint, embedding {dict(vectors.dtypes)['embedding']}, lists array<int>"
    return materialize(vectors.mapInArrow(assign_lists, schema))


def _list_sizes(df: DataFrame, graph: CentroidGraph) -> tuple[np.ndarray, np.ndarray]:
    """Count each posting list's total and primary (first-ranked) row assignments."""
    sizes = np.zeros((2, len(graph.centres)), int)
    by_list = df.select(F.posexplode("lists").alias("rank", "list")).groupBy("list")
    for list_id, *counts in by_list.agg(
        F.count("*"), F.count_if(F.col("rank") == 0)
    ).collect():
        sizes[:, list_id] = counts
    return sizes[0], sizes[1]


def _assign_join_blocks(
    df: DataFrame,
    block_counts: np.ndarray,
    other_block_counts: np.ndarray,
    is_query: bool,
) -> DataFrame:
    """Hash each row into one block per list and replicate it for every block of the other side."""
    block_count = constant_array(block_counts.tolist(), "bigint")[F.col("list")]
    other_block_count = constant_array(other_block_counts.tolist(), "bigint")[
        F.col("list")
    ]
    other_blocks = F.when(
        other_block_count > 0, F.sequence(F.lit(0), other_block_count - 1)
    )
    block_pair = [
        F.pmod(F.xxhash64("vec_id", "embedding"), block_count),
        F.col("other"),
    ]
    tile = F.xxhash64("list", *(reversed(block_pair) if is_query else block_pair))
    return (
        df.withColumn("list", F.explode("lists"))
        .withColumn("other", F.explode(other_blocks))
        .select(
            tile.alias("tile"), F.lit(is_query).alias("is_query"), "vec_id", "embedding"
        )
    )


def _top_k_cosine(
    query_ids: np.ndarray,
    queries: np.ndarray,
    ids: np.ndarray,
    vectors: np.ndarray,
    k: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return query indices, vector indices and cosine scores for each query's top `k` other ids.

    A matrix product selects the candidates. Its rounding error depends on row position, so the
    candidates are rescored pairwise to give identical vectors identical scores.
    """
    queries, vectors = queries.astype(np.float64), vectors.astype(np.float64)
    query_norms = np.linalg.norm(queries, axis=1)
    norms = np.linalg.norm(vectors, axis=1)
    is_candidate = query_ids[:, None] != ids
    approx_scores = np.where(
        is_candidate,
        (queries / query_norms[:, None]) @ (vectors / norms[:, None]).T,
        -2,
    )
    limit = k + len(ids) - len(np.unique(ids))
    if limit < len(ids):
        is_candidate &= (
            approx_scores
            >= np.partition(approx_scores, -limit, axis=1)[:, [-limit]] - 1e-12
        )
    query_idx, vec_idx = np.nonzero(is_candidate)
    batches = np.array_split(
        np.arange(len(query_idx)), 1 + len(query_idx) // (8 * _BLOCK_ROWS)
    )
    dots = [
        (queries[query_idx[batch]] * vectors[vec_idx[batch]]).sum(axis=1)
        for batch in batches
    ]
    scores = np.concatenate(dots) / (query_norms[query_idx] * norms[vec_idx])

    order = np.lexsort((-scores, ids[vec_idx], query_idx))
    order = order[
        run_start_mask(query_idx[order]) | run_start_mask(ids[vec_idx[order]])
    ]
    order = order[np.lexsort((-scores[order], query_idx[order]))]
    order = order[
        np.arange(len(order)) - np.searchsorted(query_idx[order], query_idx[order]) < k
    ]
    return query_idx[order], vec_idx[order], scores[order]


def _select_top_k(pairs: DataFrame, k: int) -> DataFrame:
    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return pairs.withColumn("rank", F.row_number().over(rank_window)).where(
        F.col("rank") <= k
    )
