"""Test nearest-neighbour recall and exact cosine scores against brute-force search."""

import math

import numpy as np
import pytest

from clickmart.llm.centroids import CentroidGraph, l2_normalize
from clickmart.llm.neighbours import build_index, search_index, tune_probing
from tests.llm.corpus import table, with_conflicting_columns
from tests.support import assert_same_rows


def search(embeddings, queries, **options):
    index = build_index(embeddings, **options)
    return index, search_index(index, queries, 5, tune_probing(index, queries, 5))


@pytest.mark.parametrize("spread", [0.0, 3.0])
def test_recall_against_brute_force(spark, spread):
    rng = np.random.default_rng(0)
    centres = spread * rng.normal(size=(12, 24))
    vectors = np.float32(
        centres[rng.integers(12, size=4000)] + rng.normal(size=(4000, 24))
    )
    embeddings = table(spark, "embeddings", enumerate(vectors.tolist()))
    index, neighbours_df = search(
        embeddings, embeddings.where("vec_id % 4 = 0"), list_size=50
    )

    unit_vectors = np.float64(vectors) / np.linalg.norm(
        np.float64(vectors), axis=1, keepdims=True
    )
    similarities = unit_vectors[::4] @ unit_vectors.T
    true_neighbours = np.argsort(-similarities)[:, 1:6]
    rows = neighbours_df.collect()
    assert len(rows) == 5000
    assert (
        np.mean([row.vec_id in true_neighbours[row.query_id // 4] for row in rows])
        >= 0.93
    )
    assert all(
        abs(row.score - similarities[row.query_id // 4, row.vec_id]) < 1e-12
        for row in rows
    )
    assert index.own_sizes.sum() == 4000 < index.list_sizes.sum()
    assert index.own_sizes.max() < 3 * index.own_sizes.mean()


def test_graph_search_finds_nearest_centroids():
    vectors = l2_normalize(np.random.default_rng(0).normal(size=(5000, 16)))
    graph = CentroidGraph.fit(vectors, 500, seed=0)
    centroid_ids, distances = graph.search(vectors[:200], beam=16)
    assert (
        centroid_ids[:, 0] == (vectors[:200] @ graph.centres.T).argmax(axis=1)
    ).mean() > 0.95
    assert (np.diff(distances) >= 0).all()


def test_breaks_ties_by_id_when_identical_vectors_span_tiles(spark):
    embeddings = table(
        spark, "embeddings", [(vec_id, [0.3, 0.7, 0.1]) for vec_id in range(5000)]
    )
    _, neighbours_df = search(embeddings, embeddings.where("vec_id IN (2, 4000)"))
    ids = [row.vec_id for row in neighbours_df.orderBy("query_id", "rank").collect()]
    assert ids == [0, 1, 3, 4, 5, 0, 1, 2, 3, 4]


def test_excludes_invalid_vectors(spark):
    valid_rows = [
        (1, [1.0, 0.0]),
        (2, [3e38, 3e38]),
        (3, [-1e-40, 0.0]),
        (3, [-1e-40, 0.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
        [1.0] * 3,
    ]
    rows = [*valid_rows, *enumerate(invalid_vectors, 10), (None, [1.0, 0.0])]
    embeddings = with_conflicting_columns(table(spark, "embeddings", rows))
    cos_45 = math.sqrt(0.5)
    assert_same_rows(
        search(embeddings, embeddings.where("vec_id != 2"))[1],
        [(1, 1, 2, cos_45), (1, 2, 3, -1.0), (3, 1, 2, -cos_45), (3, 2, 1, -1.0)],
    )


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_empty_or_single_vector_index_returns_no_neighbours(spark, rows):
    embeddings = table(spark, "embeddings", rows)
    assert search(embeddings, embeddings)[1].count() == 0
