"""Test the Chosen Path similarity join against brute-force pairwise comparison."""

import itertools
import random

import numpy as np
import pytest

from clickmart.llm.arrays import Ragged, lengths_to_offsets
from clickmart.llm.chosen_paths import PathPlan, decode_sketches
from clickmart.llm.near_duplicates import drop_near_duplicates, cluster_near_duplicates
from tests.llm.corpus import documents, generate_text, generate_words
from tests.support import assert_same_rows


def cluster_by_brute_force(texts):
    """Cluster texts by pairwise Jaccard similarity, returning `(doc_id, class_id, n_links)` rows."""
    word_lists = [text.lower().split() for text in texts]
    shingles = [
        {tuple(words[pos : pos + 5]) for pos in range(max(len(words) - 4, 1))}
        for words in word_lists
    ]
    cluster_ids, link_counts = list(range(len(texts))), [0] * len(texts)
    for i, j in itertools.combinations(range(len(texts)), 2):
        if 5 * len(shingles[i] & shingles[j]) >= 4 * len(shingles[i] | shingles[j]):
            link_counts[i] += 1
            link_counts[j] += 1
            min_id, max_id = sorted((cluster_ids[i], cluster_ids[j]))
            cluster_ids = [
                min_id if cluster_id == max_id else cluster_id
                for cluster_id in cluster_ids
            ]
    return list(zip(range(len(texts)), cluster_ids, link_counts))


def generate_corpus():
    rng = random.Random(0)

    def mutate_words(original, edits):
        mutated = list(original)
        for pos in rng.sample(range(len(mutated)), edits):
            mutated[pos] = f"w{rng.random()}"
        return mutated

    frequent_doc = generate_words(rng, 120)
    shared_prefix = generate_words(rng, 60)
    chain = [generate_words(rng, 100)]
    for _ in range(12):
        chain.append(mutate_words(chain[-1], 2))
    originals = [generate_words(rng, rng.randint(40, 200)) for _ in range(40)] + [
        generate_words(rng, 9000)
    ]
    word_lists = [
        *chain,
        *[mutate_words(frequent_doc, rng.randint(0, 3)) for _ in range(150)],
        *[shared_prefix + generate_words(rng, rng.randint(1, 30)) for _ in range(60)],
        *[mutate_words(words, edits) for words in originals for edits in (0, 1, 3)],
    ]
    texts = [" ".join(words) for words in word_lists] + [
        "two words",
        "TWO\nwords",
        "two words more",
    ]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize("options", [{}, {"bucket_size": 16, "depth": 3}])
def test_clusters_and_link_counts_match_brute_force(spark, options):
    texts = generate_corpus()
    clusters_df = cluster_near_duplicates(
        documents(spark, texts), recall=0.999_999, **options
    )
    assert_same_rows(
        clusters_df.select("doc_id", "class_id", "n_links"),
        cluster_by_brute_force(texts),
    )


def test_similarity_threshold_is_inclusive(spark):
    words = [f"w{i}" for i in range(104)]
    texts = [" ".join(words), " ".join(words[:84]), " ".join(words[21:])]
    clusters_df = cluster_near_duplicates(documents(spark, texts)).orderBy("doc_id")
    assert [row.class_id for row in clusters_df.collect()] == [0, 0, 2]


def test_plan_adds_repetitions_to_reach_target_recall():
    plan = PathPlan.reaching(0.8, recall=0.9, depth=4, seed=0)
    num_pairs = 2000
    values = np.random.default_rng(0).integers(
        1 << 63, size=(num_pairs, 100), dtype=np.uint64
    )
    (left_signatures, left_sketches), (right_signatures, right_sketches) = (
        plan.sign(Ragged(part.ravel(), lengths_to_offsets([90] * num_pairs)))
        for part in (values[:, :90], values[:, 10:])
    )
    collisions = (left_signatures.values == right_signatures.values).reshape(
        num_pairs, -1
    )
    for split, parent in enumerate(plan.parents):
        collisions[:, split] &= collisions[:, parent] if parent >= 0 else True
    sketches = [
        decode_sketches(packed.to_bytes()) for packed in (left_sketches, right_sketches)
    ]
    is_candidate = collisions[:, np.array(plan.descendants) == 0].any(axis=1)
    assert (
        0.9 <= (is_candidate & plan.may_be_similar(*sketches).diagonal()).mean() < 0.99
    )


def test_keeps_one_edge_case_row_per_cluster(odd_docs):
    deduplicated_df = drop_near_duplicates(odd_docs)
    assert deduplicated_df.columns == odd_docs.columns
    ids = [row.doc_id for row in deduplicated_df.orderBy("doc_id").collect()]
    assert ids == [None, 0, 3, 4, 5, 6, 20, 21, 22, 22]


def test_counts_exact_duplicates_without_generating_pairs(spark):
    clusters_df = cluster_near_duplicates(
        documents(spark, [generate_text(0, 20)] * 20_000)
    )
    assert clusters_df.select("class_id", "n_links").distinct().collect() == [
        (0, 19_999)
    ]


def test_empty_corpus(no_docs):
    assert drop_near_duplicates(no_docs).count() == 0
