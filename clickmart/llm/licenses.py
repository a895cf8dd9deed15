"""Scan every paragraph of a corpus for licence notices.

A trained classifier predicts each notice's licence family, or labels it unknown. The prediction is
then verified against that family's templates. The scan requires no shuffle.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickmart.llm.arrays import Ragged, run_start_mask
from clickmart.llm.frames import sample_texts
from clickmart.llm.license_model import CLASSES, NONE, LicenseModel, fit_license_model
from clickmart.llm.text import Columns, map_texts, split_words

_RESULT_SCHEMA = (
    "license string, probability double, template_similarity double, confirmed boolean, "
    "start_byte int, end_byte int"
)
_SAMPLE_BYTES = 16 << 20
# The corpus has no licence labels, so paragraphs with these keywords are not used as negatives.
_LICENSE_KEYWORD_PATTERN = (
    r"(?i)licen[cs]|copyright|rights reserved|public domain|permission|redistribut|proprietary"
    r"|unauthorized|gpl|\b(cc|cc0|mit|bsd|isc|mpl|apache)\b"
)


def train_license_model(
    docs: DataFrame,
    sample_documents: int = 500,
    sample_paragraphs: int = 4000,
    seed: int = 0,
) -> LicenseModel:
    """Train the classifier on standard notices, using corpus paragraphs as negative examples.

    Samples at most `sample_paragraphs` distinct paragraphs from `sample_documents` distinct texts.
    If the corpus is empty, only the built-in examples are used.
    """
    texts = sample_texts(docs, sample_documents, _SAMPLE_BYTES)
    paragraphs = texts.select(F.explode(F.split("text", "\n")).alias("text"))
    negatives = paragraphs.where(
        ~F.col("text").rlike(_LICENSE_KEYWORD_PATTERN)
    ).distinct()
    sample = negatives.orderBy(F.xxhash64("text")).take(sample_paragraphs)
    return fit_license_model([paragraph.text for paragraph in sample], seed)


def scan_licenses(
    docs: DataFrame, model: LicenseModel, min_similarity: float = 0.7
) -> DataFrame:
    """Return one row per licence notice paragraph in each document (`doc_id`, `text`).

    Paragraphs are split on line feeds; `start_byte` and `end_byte` give the UTF-8 span of their
    words. `license` is a family or `unknown`, with its `probability`. `confirmed` is true when
    `template_similarity` is at least `min_similarity`. A text with no notice, including a null or
    empty text, produces a single row with licence `none` and null scores and offsets.

    Texts and paragraphs are never truncated. Null ids and duplicate rows are preserved, and ties go
    to the family listed first. Other columns are ignored, and empty input produces empty output.
    """

    def scan_batch(texts: pa.Array) -> Columns:
        words = split_words(texts)
        raw_bytes = Ragged.from_bytes(texts.fill_null(""))
        line_feeds = np.flatnonzero(raw_bytes.values == ord("\n"))
        breaks = np.searchsorted(
            words.starts, line_feeds + raw_bytes.owner_of(line_feeds)
        )
        bounds = np.sort(np.concatenate([words.hashes.offsets, breaks]))
        paragraphs = Ragged(words.hashes.values, bounds[run_start_mask(bounds)])
        labels, probabilities = model.classify(paragraphs)

        notice_idx = np.flatnonzero(labels != NONE)
        starts = paragraphs.offsets[notice_idx]
        ends = paragraphs.offsets[notice_idx + 1]
        rows = words.hashes.owner_of(starts)
        similarities = [model.similarity(paragraphs[i], labels[i]) for i in notice_idx]
        unmatched = np.flatnonzero(np.bincount(rows, minlength=len(texts)) == 0)
        nulls = [None] * len(unmatched)
        return {
            "row": np.concatenate([rows, unmatched]),
            "license": [CLASSES[label] for label in labels[notice_idx]]
            + [CLASSES[NONE]] * len(unmatched),
            "probability": probabilities[notice_idx].tolist() + nulls,
            "template_similarity": similarities + nulls,
            "confirmed": [score >= min_similarity for score in similarities]
            + [False] * len(unmatched),
            "start_byte": (words.starts[starts] - words.spelled.offsets[rows]).tolist()
            + nulls,
            "end_byte": (words.ends[ends - 1] - words.spelled.offsets[rows]).tolist()
            + nulls,
        }

    return map_texts(docs.select("doc_id", "text"), scan_batch, _RESULT_SCHEMA)
