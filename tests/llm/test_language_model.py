"""Test HMM recursions against path enumeration, and unigram scores against token counts."""

import itertools
import math
import random
from collections import Counter

import duckdb
import numpy as np
import pytest

from clickmart.llm import queries, queries_sql
from clickmart.llm.arrays import Ragged, lengths_to_offsets
from clickmart.llm.hmm import HiddenMarkovModel
from clickmart.llm.language_model import (
    expected_counts,
    score_likelihood,
    train_language_model,
)
from tests.llm.corpus import documents, make_edge_case_rows, generate_text
from tests.support import assert_same_rows

SEQUENCES = [[0, 1, 3, 3], [2], [1, 0, 2, 3, 0], [3, 3]]
RAGGED_SEQUENCES = Ragged(
    np.uint16(sum(SEQUENCES, [])), lengths_to_offsets([len(seq) for seq in SEQUENCES])
)
MODEL = HiddenMarkovModel.random(3, np.full(4, 0.25), seed=1)


def enumerate_state_paths(sequence):
    for path in itertools.product(range(3), repeat=len(sequence)):
        transition_prob = math.prod(
            MODEL.transitions[step] for step in itertools.pairwise(path)
        )
        yield path, MODEL.start[path[0]] * transition_prob * MODEL.emissions[
            path, sequence
        ].prod()


def test_forward_recursion_sums_over_all_paths():
    expected = [
        math.log10(sum(prob for _, prob in enumerate_state_paths(seq)))
        for seq in SEQUENCES
    ]
    assert MODEL.log10_likelihoods(RAGGED_SEQUENCES) == pytest.approx(
        expected, rel=1e-12
    )


def test_expected_counts_across_partitions_match_path_enumeration(spark):
    expected = np.zeros((3, 1 + 3 + 4))
    for sequence in SEQUENCES:
        likelihood = sum(prob for _, prob in enumerate_state_paths(sequence))
        for path, prob in enumerate_state_paths(sequence):
            cells = [
                (path[0], 0),
                *((src, 1 + dst) for src, dst in itertools.pairwise(path)),
            ]
            for cell in cells + [
                (state, 4 + symbol) for state, symbol in zip(path, sequence)
            ]:
                expected[cell] += prob / likelihood
    rows = [(np.uint16(seq).tobytes(),) for seq in SEQUENCES]
    encoded_df = spark.createDataFrame(rows, "symbols binary").repartition(3)
    assert expected_counts(encoded_df, MODEL) == pytest.approx(expected, rel=1e-4)


def test_hmm_learns_word_order(spark):
    rng = random.Random(0)

    def generate_sentence(prefixes):
        return " ".join(f"{prefix}{rng.randrange(3)}" for prefix in prefixes)

    corpus = documents(spark, [generate_sentence("aaaabbbb" * 10) for _ in range(600)])
    model = train_language_model(corpus, states=4, iterations=3)
    eval_df = documents(
        spark, [generate_sentence("aaaabbbb" * 10), generate_sentence("ab" * 40)]
    )
    in_order, reordered = score_likelihood(eval_df, model).orderBy("doc_id").collect()
    assert in_order.score > in_order.base_score > reordered.score


def test_scores_are_independent_of_frequent_token_limit(spark):
    corpus = documents(spark, [generate_text(seed, 200) for seed in range(30)])
    eval_df = documents(
        spark, [generate_text(0, 200), generate_text(99, 200), "never seen"]
    )
    options = {"states": 1, "iterations": 1, "own_symbols": 0}
    join_scores, lookup_scores = (
        score_likelihood(
            eval_df, train_language_model(corpus, frequent_tokens=limit, **options)
        )
        for limit in (0, 100_000)
    )
    assert_same_rows(join_scores, lookup_scores)


def test_edge_case_unigram_scores_match_reference(odd_docs):
    token_lists = [
        [*(row[1] or "").encode().lower().split(), "end"]
        for row in make_edge_case_rows()
    ]
    counts = Counter(itertools.chain(*token_lists))
    denominator = counts.total() + 0.5 * (len(counts) + 1)
    expected = [
        (
            row[0],
            len(tokens),
            sum(math.log10((counts[token] + 0.5) / denominator) for token in tokens),
        )
        for row, tokens in zip(make_edge_case_rows(), token_lists)
    ]
    scores = score_likelihood(odd_docs, train_language_model(odd_docs, iterations=1))
    assert_same_rows(scores.select("doc_id", "n_known", "base_score"), expected)
    assert all(-math.inf < row.score < 0 for row in scores.collect())


def test_empty_corpus(spark, no_docs):
    model = train_language_model(no_docs, iterations=1)
    assert score_likelihood(no_docs, model).count() == 0
    [row] = score_likelihood(documents(spark, ["one two"]), model).collect()
    assert (row.n_tokens, row.n_known, row.train_tokens) == (3, 0, 0)
    assert row.score == pytest.approx(-3 * math.log10(256))


def test_sample_corpus_scores_match_sql_and_beat_unigram_baseline(spark, sample_dir):
    scores = queries.text_likelihoods(spark, sample_dir)
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample_dir}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(queries_sql.UNIGRAM_SCORES).fetchall()
    assert_same_rows(scores.drop("score"), expected)
    assert (
        scores.where("held_out").selectExpr("avg(int(score > base_score))").first()[0]
        > 0.95
    )
