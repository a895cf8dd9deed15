"""A convolutional text classifier (Kim, 2014) over hashed word embeddings, in numpy.

A word's vector is the sum of the embeddings of its full hash and its prefix hashes. The prefixes
let the model generalize to other forms of the word. Hashes are 64-bit and only those seen in
training are stored, so an out-of-vocabulary word never collides with another word's embedding.
"""

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa

from clickmart.llm.adam import Adam
from clickmart.llm.arrays import Ragged, ngram_hashes
from clickmart.llm.text import Words, split_words, text_blocks

FILTER_WIDTHS = (1, 2, 3)
FILTERS_PER_WIDTH = 8
DIMENSIONS = 8

_STEM_BYTES = (5, 7)
_MAX_FILTER_WIDTH = max(FILTER_WIDTHS)
_MIN_FEATURE_COUNT = 3
# Prior odds that a feature is a marker of label 1, and the fraction of a marker's occurrences that
# fall in positive texts.
_MARKER_ODDS, _MARKER_PURITY = 1e-4, 0.9
_DROPOUT = 0.3
_INIT_NOISE = 0.01
_BATCH_SIZE = 32
_FILTER_RATE, _EMBEDDING_RATE = 0.01, 0.1


def _feature_hashes(words: Words) -> list[np.ndarray]:
    return [
        words.hashes.values,
        *(words.beginnings(size) + size for size in _STEM_BYTES),
    ]


def _filter_mask() -> np.ndarray:
    """Return a mask of the window positions that each filter covers."""
    return (
        np.arange(_MAX_FILTER_WIDTH)[:, None]
        < np.repeat(FILTER_WIDTHS, FILTERS_PER_WIDTH)
    )[..., None]


@dataclass(frozen=True)
class ConvNet:
    """A convolutional binary text classifier.

    `embeddings[i + 1]` is the embedding of `known[i]`. `filters` has shape (position, filter,
    dimension).
    """

    known: pd.Index
    embeddings: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray

    def encode(self, texts: pa.Array) -> Ragged:
        """Return the embedding indices of each word, with zero padding between texts."""
        words = split_words(texts)
        indices = np.column_stack(
            [self.known.get_indexer(hashes) + 1 for hashes in _feature_hashes(words)]
        )
        return Ragged(indices.astype(np.int32), words.hashes.offsets).padded(
            _MAX_FILTER_WIDTH
        )

    def predict(self, texts: pa.Array) -> np.ndarray:
        """Return the probability of label 1 for each text, without truncation."""
        encoded = self.encode(texts)
        bounds = np.column_stack(
            [encoded.offsets[:-1], encoded.offsets[1:] - _MAX_FILTER_WIDTH + 1]
        ).ravel()
        pooled = np.maximum.reduceat(
            self._convolve(self._vectors(encoded)), bounds[:-1], axis=1
        )
        return self._classify(pooled[:, ::2].T, encoded)[1]

    def _vectors(self, encoded: Ragged) -> np.ndarray:
        return sum(
            self.embeddings.take(indices, axis=0) for indices in encoded.values.T
        )

    def _convolve(self, vectors: np.ndarray) -> np.ndarray:
        num_windows = len(vectors) - _MAX_FILTER_WIDTH + 1
        feature_maps = self.filters[0] @ vectors[:num_windows].T
        for position in range(1, _MAX_FILTER_WIDTH):
            feature_maps += (
                self.filters[position] @ vectors[position : position + num_windows].T
            )
        return feature_maps

    def _classify(
        self, pooled: np.ndarray, encoded: Ragged
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the output layer's input features and the predicted probabilities.

        Text length is a feature because longer texts have higher max-pooled values by chance.
        """
        activations = (pooled + self.filter_bias).clip(0)
        log_length = np.log10(encoded.lengths / 100)
        features = np.column_stack([activations, log_length, np.ones(len(pooled))])
        return features, _sigmoid(features @ self.output)

    def learn(
        self, encoded: Ragged, labels: np.ndarray, optimizer: Adam, lr_scale: float
    ) -> None:
        """Take one gradient step on the cross-entropy loss of a batch.

        Gradients flow only through the positions selected by max pooling.
        """
        vectors = self._vectors(encoded)
        feature_maps = self._convolve(vectors)
        bounds = encoded.offsets.tolist()
        spans = [
            slice(start, end - _MAX_FILTER_WIDTH + 1)
            for start, end in zip(bounds, bounds[1:])
        ]
        max_idx = np.array(
            [span.start + feature_maps[:, span].argmax(axis=1) for span in spans]
        )
        features, probabilities = self._classify(
            feature_maps[np.arange(max_idx.shape[1]), max_idx], encoded
        )
        logit_grad = (probabilities - labels) / len(labels)
        pooled_grad = logit_grad[:, None] * self.output[:-2] * (features[:, :-2] > 0)
        windows = max_idx + np.arange(_MAX_FILTER_WIDTH)[:, None, None]
        updates = (
            lr_scale * _EMBEDDING_RATE * pooled_grad[..., None] * self.filters[:, None]
        )
        for indices in encoded.values.T:
            np.subtract.at(
                self.embeddings, indices[windows], updates.astype(np.float32)
            )
        self.embeddings[0] = 0
        filter_grad = (
            np.einsum("tf,ptfd->pfd", pooled_grad, vectors[windows]) * _filter_mask()
        )
        optimizer.step(
            [filter_grad, pooled_grad.sum(axis=0), logit_grad @ features], lr_scale
        )


def fit_convnet(
    texts: pa.Array, labels: np.ndarray, base_rate: float, steps: int, seed: int
) -> ConvNet:
    """Train a classifier on 0/1 labels, calibrated for a corpus whose positive rate is `base_rate`.

    One embedding dimension is initialized to the probability that the feature is a marker of label
    1, which lets the network learn from few texts without overfitting. Unless both labels are
    present, the model always predicts `base_rate`.
    """
    rng = np.random.default_rng(seed)
    num_filters = len(FILTER_WIDTHS) * FILTERS_PER_WIDTH
    has_both_classes = 0 < labels.sum() < len(labels)
    vocabulary = pd.Index([], np.uint64)
    posteriors = []
    if has_both_classes:
        weights = _near_duplicate_weights(texts)
        vocabulary, posteriors = _marker_posteriors(texts, labels, weights)
    embeddings = np.zeros((len(vocabulary) + 1, DIMENSIONS), np.float32)
    embeddings[1:] = rng.normal(0, _INIT_NOISE, (len(vocabulary), DIMENSIONS))
    embeddings[1:, 0] = posteriors
    filters = rng.normal(0, 0.1, (_MAX_FILTER_WIDTH, num_filters, DIMENSIONS))
    filters[0, :, 0] = 1
    model = ConvNet(
        vocabulary,
        embeddings,
        (filters * _filter_mask()).astype(np.float32),
        np.tile(np.linspace(-1, 0.5, FILTERS_PER_WIDTH), len(FILTER_WIDTHS)),
        np.zeros(num_filters + 2),
    )
    if has_both_classes:
        encoded = Ragged.concatenate(
            [model.encode(texts[block]) for block in text_blocks(texts)]
        )
        sample_probs = weights / np.bincount(labels, weights)[labels] / 2
        optimizer = Adam([model.filters, model.filter_bias, model.output], _FILTER_RATE)
        for step, batch_idx in enumerate(
            rng.choice(len(labels), (steps, _BATCH_SIZE), p=sample_probs)
        ):
            batch = encoded.take(batch_idx)
            batch.values[rng.random(batch.values.shape, np.float32) < _DROPOUT] = 0
            model.learn(batch, labels[batch_idx], optimizer, 1 - step / steps)
    model.output[-1] += np.log(base_rate / (1 - base_rate))
    return model


def _near_duplicate_weights(texts: pa.Array) -> np.ndarray:
    """Weight each text by 1 / group size, grouping near-duplicates by minimum shingle hash."""
    min_hashes = []
    for block in text_blocks(texts):
        words = split_words(texts[block]).hashes
        for row in range(len(words)):
            min_hashes.append(
                ngram_hashes(words[row], 3).min(initial=np.iinfo(np.uint64).max)
            )
    _, group_ids, group_sizes = np.unique(
        min_hashes, return_inverse=True, return_counts=True
    )
    return 1 / group_sizes[group_ids]


def _marker_posteriors(
    texts: pa.Array, labels: np.ndarray, weights: np.ndarray
) -> tuple[pd.Index, np.ndarray]:
    """Return the frequent feature hashes and the posterior probability that each is a marker.

    Each distinct word counts once per text, so a stem counts once for each of its forms there.
    """
    counts = []
    for block in text_blocks(texts):
        words = split_words(texts[block])
        rows = words.hashes.owners + block.start
        postings = pd.DataFrame(
            {"word": words.hashes.values, "row": rows}
        ).drop_duplicates()
        weighted = pd.DataFrame(
            {
                "uses": weights[postings.row],
                "positive": (weights * labels)[postings.row],
            }
        )
        counts += [
            weighted.set_axis(hashes[postings.index])
            for hashes in _feature_hashes(words)
        ]
        counts = [pd.concat(counts).groupby(level=0, sort=False).sum()]
    [totals] = counts
    positive_rate = (totals.positive.sum() + 1) / (totals.uses.sum() + 2)
    totals = totals[totals.uses >= _MIN_FEATURE_COUNT]
    purity = max(_MARKER_PURITY, (1 + positive_rate) / 2)
    log_bayes_factor = totals.positive * np.log(purity / positive_rate)
    log_bayes_factor += (totals.uses - totals.positive) * np.log(
        (1 - purity) / (1 - positive_rate)
    )
    return totals.index, _sigmoid(log_bayes_factor.to_numpy() + np.log(_MARKER_ODDS))


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)
