"""Train a hidden Markov language model on a full corpus and score texts by likelihood.

Texts are split on ASCII whitespace, with A to Z lowercased, and terminated with an end token.
Hidden states emit symbols. The most frequent tokens each have a dedicated symbol. Every other token
maps to the symbol of its suffix bucket, and its probability within the bucket is estimated by
absolute discounting, which reserves mass for unseen tokens. Tokens are identified by a 64-bit hash.

The vocabulary is a table that grows with the corpus. Only the most frequent tokens are shipped with
the tasks. The rest are looked up with a join, so frequent tokens never become skewed join keys.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickmart.llm.arrays import Ragged, iter_block_slices
from clickmart.llm.frames import constant_array, sample_texts
from clickmart.llm.hmm import HiddenMarkovModel
from clickmart.llm.text import (
    Columns,
    ascii_lower_case,
    map_texts,
    split_words,
    text_blocks,
)
from clickmart.sources.scratch import Scratch, materialize

NUM_SUFFIX_BUCKETS = 256
DISCOUNT = 0.75

_END_TOKEN = 0
_BLOCK_BYTES = 12 << 20
_SEGMENT_TOKENS = 256
_TOKENS_PER_RECURSION = 100_000
_MIN_SYMBOL_FREQUENCY = 10
_START_TEXTS, _START_ITERATIONS = 2000, 40


@dataclass(frozen=True)
class FrequentTokens:
    """The most frequent `tokens`, by descending `counts`. The first `own` have dedicated symbols."""

    tokens: pd.Index
    counts: np.ndarray
    own: int

    def symbols(self, tokens: Ragged, ranks: np.ndarray) -> Ragged:
        """Map each token to its symbol, given its rank in `self.tokens` (-1 if absent)."""
        is_dedicated = (ranks >= 0) & (ranks < self.own)
        symbols = np.where(
            is_dedicated, ranks + NUM_SUFFIX_BUCKETS, tokens.values % NUM_SUFFIX_BUCKETS
        )
        return Ragged(symbols.astype(np.uint16), tokens.offsets)


@dataclass(frozen=True)
class LanguageModel:
    """A `vocabulary` of `token` and `count`, totals per suffix bucket, and the trained HMM."""

    vocabulary: DataFrame
    frequent: FrequentTokens
    ending_tokens: np.ndarray
    ending_types: np.ndarray
    states: HiddenMarkovModel


def tokenize(texts: pa.Array) -> Ragged:
    """Return the token hashes of each text. The low byte hashes the token's last two bytes."""
    chunks = []
    for block in text_blocks(texts):
        words = split_words(texts[block], ascii_lower_case)
        text_bytes = words.spelled.values
        hashes = words.hashes
        suffix_buckets = (
            text_bytes[words.ends - 2] * np.uint8(37) + text_bytes[words.ends - 1]
        )
        tokens = hashes.values.view(np.int64) & -NUM_SUFFIX_BUCKETS | suffix_buckets
        terminated = np.insert(tokens, hashes.offsets[1:], _END_TOKEN)
        chunks.append(Ragged(terminated, hashes.offsets + np.arange(len(hashes) + 1)))
    return Ragged.concatenate(chunks)


def train_language_model(
    docs: DataFrame,
    states: int = 16,
    iterations: int = 2,
    own_symbols: int = 2048,
    frequent_tokens: int = 1 << 18,
    warm_start_bytes: int = 1 << 20,
    seed: int = 0,
) -> LanguageModel:
    """Count all tokens in `text`, then train the HMM on the full corpus with Baum-Welch.

    Each of the `iterations` is one pass over the corpus. The model is warm-started on a sample of
    up to `warm_start_bytes`, because a random initialization needs dozens of iterations to
    converge. Texts are split into 256-token segments during training to bound memory. Null texts
    are treated as empty, duplicate rows are counted each time, and other columns are ignored. For
    an empty input, all suffix buckets are equally likely.
    """
    if not own_symbols <= min(frequent_tokens, (1 << 16) - NUM_SUFFIX_BUCKETS):
        raise ValueError("own_symbols must fit 16 bits and not exceed frequent_tokens")
    partial_counts_df = map_texts(
        docs.select("text"), _count_tokens, "token bigint, n bigint", _BLOCK_BYTES
    )
    vocab_df = materialize(
        partial_counts_df.groupBy("token").agg(F.sum("n").alias("count"))
    )
    frequent, tokens_per_suffix, types_per_suffix = _summarize_vocabulary(
        vocab_df, frequent_tokens, own_symbols
    )
    symbol_probs = (
        np.concatenate([tokens_per_suffix, frequent.counts[: frequent.own]])
        + 1 / NUM_SUFFIX_BUCKETS
    )
    symbol_probs /= symbol_probs.sum()

    head = slice(frequent.own)
    dedicated = FrequentTokens(
        frequent.tokens[head], frequent.counts[head], frequent.own
    )

    def encode_batch(texts: pa.Array) -> Columns:
        tokens = tokenize(texts)
        return {
            "symbols": dedicated.symbols(
                tokens, dedicated.tokens.get_indexer(tokens.values)
            ).to_bytes()
        }

    hmm = HiddenMarkovModel.random(states, symbol_probs, seed)
    if (
        sample := sample_texts(docs, _START_TEXTS, warm_start_bytes)
        .toArrow()
        .sort_by("draw")
    ):
        symbols = encode_batch(sample["text"].combine_chunks())["symbols"]
        for _ in range(_START_ITERATIONS):
            hmm = HiddenMarkovModel.from_counts(
                _batch_expected_counts(symbols, hmm), symbol_probs
            )
    with Scratch(docs.sparkSession) as scratch:
        encoded_df = scratch.save(
            map_texts(docs.select("text"), encode_batch, "symbols binary")
        )
        for _ in range(iterations):
            hmm = HiddenMarkovModel.from_counts(
                expected_counts(encoded_df, hmm), symbol_probs
            )
    return LanguageModel(vocab_df, frequent, tokens_per_suffix, types_per_suffix, hmm)


def score_likelihood(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Compute the log10 probability `score` for each input row of `doc_id` and `text`.

    Also returns `n_tokens`, `n_known` (tokens seen in training), `train_tokens`, and `base_score`,
    the log10 probability under a unigram model with add-0.5 smoothing. A null or empty text
    consists of just the end token. Texts of any length are scored in a single forward pass. Rows
    with null or duplicate ids are scored independently, other columns are ignored, and an empty
    input returns no rows.
    """
    frequent = model.frequent
    hmm = model.states
    tokens_per_suffix = model.ending_tokens
    train_tokens = int(tokens_per_suffix.sum() + frequent.counts[: frequent.own].sum())
    vocab_size = int(model.ending_types.sum()) + frequent.own
    # The trailing zero in each array is for rank -1: terms for rare tokens come from the join.
    base_terms = np.append(np.log10(frequent.counts + 0.5), 0.0)
    log_numerators = np.append(np.log10(frequent.counts - DISCOUNT), 0.0)
    log_numerators[: frequent.own] = 0.0
    log_denominators = np.append(
        np.log10(tokens_per_suffix + 1), np.zeros(frequent.own)
    )

    def score_batch(texts: pa.Array) -> Columns:
        tokens = tokenize(texts)
        ranks = frequent.tokens.get_indexer(tokens.values)
        symbols = frequent.symbols(tokens, ranks)
        rare_tokens = tokens.where(ranks < 0)
        token_log_probs = tokens.sums(log_numerators[ranks]) - tokens.sums(
            log_denominators[symbols.values]
        )
        return {
            "n_tokens": tokens.lengths,
            "n_known": tokens.lengths - rare_tokens.lengths,
            "base_score": tokens.sums(base_terms[ranks]),
            "score": hmm.log10_likelihoods(symbols) + token_log_probs,
            "rare": rare_tokens.to_arrow(),
        }

    schema = "n_tokens bigint, n_known bigint, base_score double, score double, rare array<bigint>"
    scored_df = map_texts(
        docs.select("doc_id", "text"), score_batch, schema, _BLOCK_BYTES
    )
    scored_df = materialize(
        scored_df.withColumn("row", F.monotonically_increasing_id())
    )
    count_col = F.col("count")
    unseen_mass = constant_array(
        (DISCOUNT * model.ending_types + 1).tolist(), "double"
    )[_suffix_bucket()]
    rare_scores_df = (
        scored_df.select("row", F.explode("rare").alias("token"))
        .join(model.vocabulary, "token", "left")
        .groupBy("row")
        .agg(
            F.count(count_col).alias("more_n_known"),
            F.sum(F.log10(F.coalesce(count_col, F.lit(0)) + 0.5)).alias(
                "more_base_score"
            ),
            F.sum(F.log10(F.coalesce(count_col - DISCOUNT, unseen_mass))).alias(
                "more_score"
            ),
        )
    )

    def add_rare_terms(col_name: str) -> Column:
        return F.col(col_name) + F.coalesce(f"more_{col_name}", F.lit(0))

    base_log_denominator = float(np.log10(train_tokens + 0.5 * (vocab_size + 1)))
    return scored_df.join(rare_scores_df, "row", "left").select(
        "doc_id",
        "n_tokens",
        add_rare_terms("n_known").alias("n_known"),
        F.lit(train_tokens).cast("bigint").alias("train_tokens"),
        (add_rare_terms("base_score") - F.col("n_tokens") * base_log_denominator).alias(
            "base_score"
        ),
        add_rare_terms("score").alias("score"),
    )


def expected_counts(encoded_df: DataFrame, hmm: HiddenMarkovModel) -> np.ndarray:
    """Sum the Baum-Welch expected counts of `symbols` per partition, then globally by a shuffle."""
    shape = (len(hmm.start), 1 + len(hmm.start) + hmm.emissions.shape[1])

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(shape)
        for batch in batches:
            totals += _batch_expected_counts(batch["symbols"], hmm)
        flat_idx = np.flatnonzero(totals)
        yield pa.RecordBatch.from_pydict(
            {"cell": flat_idx, "n": totals.ravel()[flat_idx]}
        )

    partial_counts_df = encoded_df.select("symbols").mapInArrow(
        aggregate_partition, "cell bigint, n double"
    )
    flat_idx, sums = partial_counts_df.groupBy("cell").sum("n").toArrow().columns
    counts = np.zeros(shape)
    counts.flat[flat_idx.to_numpy()] = sums.to_numpy()
    return counts


def _batch_expected_counts(symbols: pa.Array, hmm: HiddenMarkovModel) -> np.ndarray:
    raw = Ragged.from_bytes(symbols)
    segments = Ragged(raw.values.view(np.uint16), raw.offsets // 2).cut(_SEGMENT_TOKENS)
    blocks = iter_block_slices(segments.lengths, _TOKENS_PER_RECURSION)
    return sum(hmm.expected_counts(segments.slice(block)) for block in blocks)


def _count_tokens(texts: pa.Array) -> Columns:
    tokens, counts = np.unique(tokenize(texts).values, return_counts=True)
    return {"token": tokens, "n": counts}


def _suffix_bucket() -> Column:
    return F.pmod("token", F.lit(NUM_SUFFIX_BUCKETS)).cast("int")


def _summarize_vocabulary(
    vocab_df: DataFrame, max_frequent: int, max_dedicated: int
) -> tuple[FrequentTokens, np.ndarray, np.ndarray]:
    """Return the frequent tokens, and the total and distinct token counts per suffix bucket.

    The bucket counts exclude tokens that have a dedicated symbol.
    """
    freq_bin = F.floor(8 * F.log2("count"))
    histogram = (
        vocab_df.groupBy(freq_bin, _suffix_bucket())
        .agg(F.sum("count"), F.count("*"))
        .toArrow()
    )
    freq_bins, suffix_buckets, counts, type_counts = (
        column.to_numpy() for column in histogram.columns
    )
    cumulative_types = np.cumsum(np.bincount(freq_bins, type_counts)[::-1])
    min_freq_bin = int((cumulative_types > max_frequent).sum())

    top_tokens = vocab_df.where(freq_bin >= min_freq_bin).toArrow()
    top_tokens = top_tokens.sort_by([("count", "descending"), ("token", "ascending")])
    tokens = top_tokens["token"].to_numpy()
    token_counts = top_tokens["count"].to_numpy()
    num_dedicated = min(
        max_dedicated, int((token_counts >= _MIN_SYMBOL_FREQUENCY).sum())
    )
    dedicated_buckets = tokens[:num_dedicated] % NUM_SUFFIX_BUCKETS
    dedicated_counts = np.bincount(
        dedicated_buckets, token_counts[:num_dedicated], NUM_SUFFIX_BUCKETS
    )
    return (
        FrequentTokens(pd.Index(tokens), token_counts, num_dedicated),
        np.bincount(suffix_buckets, counts, NUM_SUFFIX_BUCKETS) - dedicated_counts,
        np.bincount(suffix_buckets, type_counts, NUM_SUFFIX_BUCKETS)
        - np.bincount(dedicated_buckets, minlength=NUM_SUFFIX_BUCKETS),
    )
