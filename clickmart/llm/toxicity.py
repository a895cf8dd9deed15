"""Toxicity scoring with a convolutional classifier and per-language threshold calibration.

The model is trained on a bounded sample, with text as its only feature. Thresholds are then
calibrated on the scores of all labelled documents.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickmart.llm.convnet import ConvNet, fit_convnet
from clickmart.llm.frames import document_key, drop_rows_by_key, sample_texts
from clickmart.llm.text import Columns, map_texts
from clickmart.operators.skew import join_lookup
from clickmart.sources.scratch import materialize

DEFAULT_THRESHOLD = 0.5

_BLOCK_BYTES = 1 << 17
_THRESHOLD_STEPS = 100
# Penalty, in misclassified rows, for moving a threshold from the default all the way to 0 or 1.
_THRESHOLD_SHIFT_PENALTY = 3


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_sample_docs: int = 4000,
    max_sample_bytes: int = 12 << 20,
    steps: int = 600,
    seed: int = 0,
) -> ConvNet:
    """Train the classifier on `labels`, which has `doc_id` and `toxic` columns.

    Samples up to `max_sample_docs` distinct, untruncated texts and `max_sample_bytes` of text per
    class. Null labels and ids are ignored, and a document with conflicting labels is treated as
    toxic. If either class is missing, the model always predicts the smoothed fraction of toxic
    labels, which is below 0.5 if there are none.
    """
    labels = _deduplicate_labels(labels)
    sample = sample_texts(docs, max_sample_docs, max_sample_bytes, "toxic", labels)
    sample = sample.toArrow().sort_by([("draw", "ascending"), ("group", "ascending")])
    toxic_count, total_count = labels.agg(
        F.count_if(F.col("toxic") == 1), F.count("*")
    ).first()
    texts = sample["text"].combine_chunks()
    classes = sample["group"].to_numpy()
    return fit_convnet(
        texts,
        classes.astype(np.int64),
        (toxic_count + 0.1) / (total_count + 1),
        steps,
        seed,
    )


def classify_toxicity(docs: DataFrame, model: ConvNet, labels: DataFrame) -> DataFrame:
    """Return a toxicity `score` (0 to 1) for each input row of `doc_id`, `text` and `lang`.

    `threshold` is calibrated per language on `labels`, and `rejected` is true if the score is at
    or above it. Null is treated as its own language, and languages without labels default to 0.5.
    `key` is `document_key()`. Null text is scored as empty, texts are never truncated, and
    duplicate rows get identical results. Other columns are ignored. Empty input produces an empty
    DataFrame.
    """

    def score_texts(texts: pa.Array) -> Columns:
        return {"score": model.predict(texts)}

    keyed_docs = docs.select("doc_id", "lang", document_key().alias("key"), "text")
    scored = materialize(
        map_texts(keyed_docs, score_texts, "score double", _BLOCK_BYTES)
    )
    threshold = F.coalesce("threshold", F.lit(DEFAULT_THRESHOLD))
    return join_lookup(scored, calibrate_thresholds(scored, labels), "lang").select(
        "doc_id",
        "score",
        threshold.alias("threshold"),
        (F.col("score") >= threshold).alias("rejected"),
        "key",
    )


def calibrate_thresholds(scored: DataFrame, labels: DataFrame) -> DataFrame:
    """Grid-search the `threshold` that minimizes misclassifications per `lang`, in steps of 0.01.

    A small penalty for deviating from 0.5 breaks ties and regularizes languages with few labels.
    """
    step = F.col("step")
    is_misclassified = (F.col("bin") >= step) != (F.col("toxic") == 1)
    threshold = step / _THRESHOLD_STEPS
    cost = F.col("errors") + 2 * _THRESHOLD_SHIFT_PENALTY * F.abs(
        threshold - DEFAULT_THRESHOLD
    )
    return (
        scored.select(
            "doc_id", "lang", F.floor(F.col("score") * _THRESHOLD_STEPS).alias("bin")
        )
        .join(_deduplicate_labels(labels), "doc_id")
        .groupBy("lang", "bin", "toxic")
        .count()
        .withColumn(
            "step", F.explode(F.sequence(F.lit(1), F.lit(_THRESHOLD_STEPS - 1)))
        )
        .groupBy("lang", "step")
        .agg(
            F.sum(F.when(is_misclassified, F.col("count")).otherwise(0)).alias("errors")
        )
        .groupBy("lang")
        .agg(F.min_by(threshold, F.struct(cost, step)).alias("threshold"))
    )


def drop_toxic(docs: DataFrame, model: ConvNet, labels: DataFrame) -> DataFrame:
    """Filter out rows rejected by `classify_toxicity`, preserving all columns."""
    return drop_rows_by_key(
        docs, document_key(), classify_toxicity(docs, model, labels).where("rejected")
    )


def _deduplicate_labels(labels: DataFrame) -> DataFrame:
    binary_labels = labels.select(
        "doc_id", (F.col("toxic").cast("int") > 0).cast("int").alias("toxic")
    )
    return binary_labels.dropna().groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
