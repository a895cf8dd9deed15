"""Test toxicity classification on held-out texts and per-language threshold calibration."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from clickmart.llm import queries
from clickmart.llm.convnet import fit_convnet
from clickmart.llm.inputs import read_table
from clickmart.llm.toxicity import (
    calibrate_thresholds,
    drop_toxic,
    classify_toxicity,
    train_toxicity,
)
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_text,
    table,
    generate_words,
)

# Synthetic stand-ins for insults.
TOXIC_WORDS = ["grolx", "znorf", "blarg"]


def text(number):
    rng = random.Random(number)
    words = generate_words(rng, rng.randint(10, 300))
    if number % 7 == 0:
        words += rng.choices(TOXIC_WORDS, k=3)
        rng.shuffle(words)
    return " ".join(words)


@pytest.fixture(scope="module")
def corpus(spark):
    return documents(spark, map(text, range(700)))


@pytest.fixture(scope="module")
def labels(spark):
    rows = [(doc_id, 1, int(doc_id % 7 == 0)) for doc_id in range(500)]
    return table(spark, "labels", [*rows, rows[0], (None, 1, 1), (501, 1, None)])


@pytest.fixture(scope="module")
def model(corpus, labels):
    return train_toxicity(corpus, labels)


def test_drops_held_out_toxic_texts_and_keeps_clean_texts(corpus, labels, model):
    clean_df = drop_toxic(corpus, model, labels)
    assert clean_df.columns == corpus.columns
    assert {row.doc_id for row in clean_df.collect()} == {
        n for n in range(700) if n % 7
    }


def test_score_uses_full_text_and_is_independent_of_batch(model):
    texts = [
        None,
        "",
        f"{generate_text(1, 20_000)} GROLX, znorf blarg!",
        "blarg",
        generate_text(2, 20_000),
    ]
    batch_scores = model.predict(pa.array(texts))
    individual_scores = [
        model.predict(pa.array([doc_text], pa.string()))[0] for doc_text in texts
    ]
    assert batch_scores == pytest.approx(individual_scores, abs=1e-6)
    assert batch_scores[0] == batch_scores[1] < 0.5 < batch_scores[2]
    assert batch_scores[4] < 0.5


def test_wide_conv_filters_learn_word_order():
    phrases = ["grolx znorf", "znorf grolx"]
    texts = pa.array(
        [
            f"{generate_text(n, 5)} {phrases[n % 2]} {generate_text(-n - 999, 5)}"
            for n in range(900)
        ]
    )
    targets = np.arange(900) % 2
    model = fit_convnet(texts[:800], targets[:800], base_rate=0.5, steps=600, seed=0)
    assert ((model.predict(texts[800:]) > 0.5) == targets[800:]).mean() > 0.95


def test_calibrated_thresholds_minimize_errors_per_language(spark):
    cases = [
        ("aa", 0.7, 0),
        ("aa", 0.9, 1),
        ("bb", 0.1, 0),
        ("bb", 0.3, 1),
        (None, 0.1, 0),
    ] * 10
    cases.append(("cc", 0.95, 0))
    score_rows = [
        (doc_id, lang, score) for doc_id, (lang, score, _) in enumerate(cases)
    ]
    labels = table(
        spark, "labels", [(doc_id, 1, case[2]) for doc_id, case in enumerate(cases)]
    )
    scores = spark.createDataFrame(
        score_rows, "doc_id bigint, lang string, score double"
    )
    thresholds = dict(calibrate_thresholds(scores, labels).collect())
    assert thresholds == {"aa": 0.71, "bb": 0.3, "cc": 0.5, None: 0.5}


def test_training_and_scoring_handle_edge_case_rows(odd_docs, labels):
    predictions = classify_toxicity(
        odd_docs, train_toxicity(odd_docs, labels, steps=5), labels
    ).collect()
    assert len(predictions) == len(make_edge_case_rows())
    assert all(0 <= row.score <= 1 for row in predictions)


def test_drops_no_rows_without_labels(spark, odd_docs, no_docs):
    labels = table(spark, "labels", [])
    model = train_toxicity(no_docs, labels)
    assert drop_toxic(no_docs, model, labels).count() == 0
    filtered_df = drop_toxic(odd_docs, model, labels)
    assert (filtered_df.count(), filtered_df.columns) == (
        len(make_edge_case_rows()),
        odd_docs.columns,
    )


def test_held_out_accuracy_on_sample_corpus(spark, large_dir):
    scores = queries.toxicity_scores(spark, large_dir).where("held_out")
    labeled_df = scores.join(read_table(spark, large_dir, "labels"), "doc_id")
    positive_rate_by_label = dict(
        labeled_df.groupBy("toxic").agg(F.avg("predicted")).collect()
    )
    assert positive_rate_by_label[1] > 0.88 and positive_rate_by_label[0] < 0.015
