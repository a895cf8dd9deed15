"""Licence family classifier: multinomial logistic regression on sparse word n-grams."""

import random
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa

from clickmart.llm.adam import Adam
from clickmart.llm.arrays import (
    GOLDEN_RATIO,
    Ragged,
    ngram_hashes,
    lengths_to_offsets,
    run_start_mask,
    softmax,
)
from clickmart.llm.license_texts import (
    NAMES,
    HARD_NEGATIVES,
    NOTICES,
    OTHER_LICENSE_NAMES,
    NOTICE_TEMPLATES,
)
from clickmart.llm.text import split_words

NONE, UNKNOWN = 0, 1
CLASSES = ("none", "unknown", *NAMES)

_MAX_NGRAM_SIZE = 3
_EXAMPLES_PER_FAMILY = 120
_STEPS, _RATE, _PENALTY = 80, 0.2, 2e-5
_CONFIDENCE_THRESHOLDS = (0.5, 0.6, 0.7, 0.8, 0.9)
# Floor on a paragraph's n-gram count, so a short fragment of a template cannot confirm a match.
_MIN_NGRAMS = 18


@dataclass(frozen=True)
class LicenseModel:
    """The vocabulary (`grams`), `weights` (one row per n-gram, bias last) and class templates."""

    grams: pd.Index
    weights: np.ndarray
    templates: list[list[frozenset[int]]]
    min_confidence: float = 0.0

    def features(self, paragraphs: Ragged) -> Ragged:
        """Return each paragraph's distinct vocabulary indices. Only known n-grams are extended."""
        words = paragraphs.padded(1)
        positions = np.arange(len(words.values))
        hashes = words.values
        row_ids = words.owners
        matches = []
        for n in range(1, _MAX_NGRAM_SIZE + 1):
            columns = self.grams.get_indexer(hashes)
            in_vocab = np.flatnonzero(columns >= 0)
            positions = positions[in_vocab]
            matches.append(row_ids[positions] * len(self.grams) + columns[in_vocab])
            hashes = hashes[in_vocab] * GOLDEN_RATIO + words.values[positions + n]
        flat_indices = np.sort(np.concatenate(matches))
        rows, columns = np.divmod(
            flat_indices[run_start_mask(flat_indices)], len(self.grams)
        )
        return Ragged(columns, np.searchsorted(rows, np.arange(len(paragraphs) + 1)))

    def logits(self, features: Ragged) -> np.ndarray:
        """Return logits with one row per paragraph and one column per class."""
        return features.sums(self.weights[features.values]) + self.weights[-1]

    def classify(self, paragraphs: Ragged) -> tuple[np.ndarray, np.ndarray]:
        """Return the predicted class and its probability for each paragraph.

        A family below `min_confidence` is reported as `UNKNOWN`, with the probability that the
        paragraph is a licence notice of any kind.
        """
        probabilities = softmax(self.logits(self.features(paragraphs)))
        labels = probabilities[:, UNKNOWN:].argmax(axis=1) + UNKNOWN
        labels[probabilities[:, UNKNOWN:].max(axis=1) < self.min_confidence] = UNKNOWN
        labels[probabilities[:, NONE] >= 0.5] = NONE
        probabilities[:, UNKNOWN] = 1 - probabilities[:, NONE]
        return labels, probabilities[np.arange(len(labels)), labels]

    def similarity(self, words: np.ndarray, label: int) -> float:
        """Return the highest n-gram overlap coefficient between `words` and a class's templates."""
        ngrams = _ngram_set(words)
        size = max(len(ngrams), _MIN_NGRAMS)
        scores = (
            len(ngrams & template) / min(len(template), size)
            for template in self.templates[label]
        )
        return max(scores, default=0.0)


def fit_license_model(negatives: list[str], seed: int) -> LicenseModel:
    """Train on synthetic notices and negative examples, then calibrate on a validation set.

    The validation set includes unknown licences not seen in training. It is used to tune the
    softmax temperature, then the confidence threshold below which a family is reported as unknown.
    """
    rng = random.Random(seed)
    model = _init_model(OTHER_LICENSE_NAMES[::2])
    _train(model, *_generate_examples(negatives[::2], OTHER_LICENSE_NAMES[::2], rng))
    return _calibrated(
        model, *_generate_examples(negatives[1::2], OTHER_LICENSE_NAMES[1::2], rng)
    )


def _init_model(other_names: list[str]) -> LicenseModel:
    """Build an untrained model. Only notice n-grams are features, so other words add no noise."""
    class_texts = [
        [*NAMES.get(family, []), *NOTICES.get(family, [])] for family in CLASSES
    ]
    names = sum(NAMES.values(), other_names)
    phrases = [template.format(name) for template in NOTICE_TEMPLATES for name in names]
    vocab = pd.Index(
        sorted(frozenset().union(*_ngram_sets(sum(class_texts, phrases)))), np.uint64
    )
    templates = [
        _ngram_sets([text.removeprefix("the ").removeprefix("a ") for text in texts])
        for texts in class_texts
    ]
    return LicenseModel(
        vocab, np.zeros((len(vocab) + 1, len(CLASSES)), np.float32), templates
    )


def _train(model: LicenseModel, paragraphs: Ragged, labels: np.ndarray) -> None:
    features = model.features(paragraphs)
    optimizer = Adam([model.weights], _RATE)
    ngram_counts = np.bincount(features.values, minlength=len(model.grams))
    postings = Ragged(
        features.owners[np.argsort(features.values)], lengths_to_offsets(ngram_counts)
    )
    targets = np.eye(len(CLASSES))[labels]
    for _ in range(_STEPS):
        errors = (softmax(model.logits(features)) - targets) / len(labels)
        gradient = (
            postings.sums(errors[postings.values]) + _PENALTY * model.weights[:-1]
        )
        optimizer.step([np.vstack([gradient, errors.sum(axis=0)])])


def _calibrated(
    model: LicenseModel, paragraphs: Ragged, labels: np.ndarray
) -> LicenseModel:
    logits = model.logits(model.features(paragraphs)).astype(np.float64)

    def log_likelihood(scale: float) -> float:
        return np.log(softmax(scale * logits)[np.arange(len(labels)), labels]).sum()

    weights = model.weights * max(np.geomspace(0.5, 2, 9).tolist(), key=log_likelihood)
    candidates = [
        replace(model, weights=weights, min_confidence=threshold)
        for threshold in _CONFIDENCE_THRESHOLDS
    ]
    return max(
        candidates,
        key=lambda candidate: (candidate.classify(paragraphs)[0] == labels).sum(),
    )


def _generate_examples(
    negatives: list[str], other_names: list[str], rng: random.Random
) -> tuple[Ragged, np.ndarray]:
    """Generate labelled paragraphs, augmenting notices with surrounding text and word dropout."""
    negatives = ["", *negatives, *HARD_NEGATIVES * 20]
    words = " ".join(negatives).split()
    patterns = ("the {} License", "the {} Public License, version 3", "{} 4.0")
    synthetic_names = [
        rng.choice(patterns).format(rng.choice(words)) for _ in range(30)
    ]
    examples = [(text, NONE) for text in negatives]
    for label, family in enumerate(CLASSES[UNKNOWN:], UNKNOWN):
        names = NAMES.get(family, other_names * 5 + synthetic_names)
        notices = NOTICES.get(family)
        for _ in range(_EXAMPLES_PER_FAMILY * (3 if label == UNKNOWN else 1)):
            if notices and rng.random() < len(notices) / (len(notices) + 2):
                notice = rng.choice(notices).split()
                if len(notice) > 8:
                    del notice[rng.randrange(len(notice))]
            else:
                notice = rng.choice(NOTICE_TEMPLATES).format(rng.choice(names)).split()
            prefix, suffix = (
                rng.choice(negatives) * (rng.random() < 0.25) for _ in range(2)
            )
            examples.append((" ".join([prefix, *notice, suffix]), label))
    texts, labels = zip(*examples)
    return split_words(pa.array(texts)).hashes, np.array(labels)


def _ngram_set(words: np.ndarray) -> frozenset[int]:
    sizes = range(1, _MAX_NGRAM_SIZE + 1)
    return frozenset(ngram for n in sizes for ngram in ngram_hashes(words, n).tolist())


def _ngram_sets(texts: list[str]) -> list[frozenset[int]]:
    words = split_words(pa.array(texts, pa.string())).hashes
    return [_ngram_set(words[row]) for row in range(len(words))]
