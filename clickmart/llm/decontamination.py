"""Benchmark decontamination: detect exact and fuzzy matches of benchmark items in a corpus.

Each document window is embedded with CGK random walks and looked up among the item windows by
bit-sampling LSH keys. A window is about as long as its item, and items longer than the largest
window are covered by several. Each candidate is verified against the full item by exact edit
distance. Word matching ignores case and punctuation.

The benchmark is indexed in blocks of bounded size. Each block takes one pass over the corpus, with
no shuffle.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickmart.llm.arrays import (
    Ragged,
    ngram_hashes,
    lengths_to_offsets,
    ranges,
    run_start_mask,
)
from clickmart.llm.cgk import Walks, find_closest_span
from clickmart.llm.frames import document_key, drop_rows_by_key
from clickmart.llm.text import Columns, map_texts, split_words

_WINDOW_SIZES = np.array([1, 2, 3, 4, 6, 8, 12, 16, 24, 32, 48, 64])
_WINDOWS_PER_ITEM_LENGTH = 4
_NGRAM_SIZES = (1, 2, 3)
_BITMAP_SHIFT = 64 - 22
_EMBEDDED_CELLS = 1 << 20
_TRIALS = 300
_WALKS_PER_TRY = 4
_RESULT_SCHEMA = (
    "item_id bigint, edits int, item_words int, start_byte int, end_byte int"
)


def find_contamination(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Return one row per document (`doc_id`, `text`) and benchmark `item_id` that it contains.

    A document contains an item if a span of its words matches the item's `text` within
    `max_edit_rate` (default 0.2) word edits per item word, rounded down. The closest span found is
    reported with its `edits` and its UTF-8 offsets `start_byte` and `end_byte`. Exact matches are
    always found. Walks are added until the target `recall` (default 0.95) is reached on simulated
    contamination with the maximum number of edits. `block_bytes` (default 512 kB) is roughly how
    much of the benchmark is indexed at a time.

    Null texts and texts without words never match, on either side. Texts and items are never
    truncated. Null ids are passed through. Duplicate documents are each reported, duplicate items
    are reported once, and ties between spans go to the first. Other columns are ignored, and an
    empty input returns no rows.
    """
    return _match_benchmark_items(docs.select("doc_id", "text"), benchmark, **options)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Drop the documents that `find_contamination` flags, preserving all columns."""
    matches_df = _match_benchmark_items(
        docs.select(document_key().alias("key"), "text"), benchmark, **options
    )
    return drop_rows_by_key(docs, document_key(), matches_df)


def _match_benchmark_items(
    rows: DataFrame,
    benchmark: DataFrame,
    max_edit_rate: float = 0.2,
    recall: float = 0.95,
    block_bytes: int = 1 << 19,
    seed: int = 0,
) -> DataFrame:
    if not (0 <= max_edit_rate <= 0.3 and 0 < recall <= 0.99):
        raise ValueError("max_edit_rate can be 0.3 and recall 0.99 at most")
    items_df = benchmark.select("item_id", "text").distinct()
    [total_bytes] = items_df.agg(F.sum(F.octet_length("text"))).first()
    num_blocks = math.ceil((total_bytes or 1) / block_bytes)
    block_col = F.pmod(F.xxhash64("item_id", "text"), F.lit(num_blocks))
    match_dfs = []
    for block_id in range(num_blocks):
        table = items_df.where(block_col == block_id).toArrow().sort_by("text")
        match_dfs.append(
            map_texts(
                rows,
                BenchmarkIndex(table, max_edit_rate, recall, seed).find,
                _RESULT_SCHEMA,
            )
        )
    return reduce(DataFrame.union, match_dfs)


@dataclass(frozen=True)
class _HashTables:
    """LSH tables for item windows of one size.

    `keys` is sorted, and `entries` maps each key to an index into `items` and `offsets`.
    """

    walks: Walks
    keys: np.ndarray
    entries: np.ndarray
    items: np.ndarray
    offsets: np.ndarray

    def probe(
        self, words: np.ndarray, starts: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield (starts, items, item offsets) for windows that share a key with an item window."""
        batch_size = max(_EMBEDDED_CELLS // self.walks.coins.size, 1)
        for i in range(0, len(starts), batch_size):
            batch = starts[i : i + batch_size]
            keys = self.walks.keys(words, batch).ravel()
            order = np.argsort(keys)
            left = np.searchsorted(self.keys, keys[order])
            is_hit = self.keys.take(left, mode="clip") == keys[order]
            order, left = order[is_hit], left[is_hit]
            counts = np.searchsorted(self.keys, keys[order], "right") - left
            window_idx = np.repeat(order % len(batch), counts)
            entry_idx = self.entries[ranges(left, counts)]
            hits = np.sort(window_idx * len(self.items) + entry_idx)
            window_idx, entry_idx = np.divmod(
                hits[run_start_mask(hits)], len(self.items)
            )
            yield batch[window_idx], self.items[entry_idx], self.offsets[entry_idx]


class BenchmarkIndex:
    """A fuzzy-match index over one block of benchmark items."""

    def __init__(self, items: pa.Table, max_edit_rate: float, recall: float, seed: int):
        self._ids = items["item_id"].to_pylist()
        self._words = split_words(items["text"].combine_chunks()).hashes
        self._rate, self._seed = max_edit_rate, seed
        self._allowed = (max_edit_rate * self._words.lengths + 1e-9).astype(int)
        self._known_grams = np.zeros(1 << 64 - _BITMAP_SHIFT, np.uint8)
        for n in _NGRAM_SIZES:
            self._known_grams[ngram_hashes(self._words.values, n) >> _BITMAP_SHIFT] = 1
        # Use a window slightly shorter than the item, so that the item yields several windows.
        buckets = (
            np.searchsorted(_WINDOW_SIZES, np.ceil(0.9 * self._words.lengths), "right")
            - 1
        )
        self._tables = [
            self._calibrated(
                int(_WINDOW_SIZES[bucket]), np.flatnonzero(buckets == bucket), recall
            )
            for bucket in np.unique(buckets[buckets >= 0])
        ]

    def find(self, texts: pa.Array) -> Columns:
        """Return the closest verified span for each text and item, as columns for `map_texts`."""
        words = split_words(texts)
        rows, items, edits, starts, ends = self._matches(words.hashes, self._tables).T
        row_offsets = words.hashes.offsets[rows]
        return {
            "row": rows,
            "item_id": [self._ids[item] for item in items],
            "edits": edits,
            "item_words": self._words.lengths[items],
            "start_byte": words.starts[row_offsets + starts]
            - words.spelled.offsets[rows],
            "end_byte": words.ends[row_offsets + ends - 1]
            - words.spelled.offsets[rows],
        }

    def _matches(self, texts: Ragged, tables: list[_HashTables]) -> np.ndarray:
        """Return verified matches as rows of (text, item, edits, start word, end word)."""
        matches = []
        candidates = sorted(self._candidates(texts, tables))
        for (row, item), hits in groupby(candidates, lambda hit: hit[:2]):
            pattern, margin, regions = (
                self._words[item],
                2 * self._allowed[item] + 1,
                [],
            )
            for *_, start in hits:
                if not regions or start - margin > regions[-1][1]:
                    regions.append([max(start - margin, 0), 0])
                regions[-1][1] = start + len(pattern) + margin
            spans = [
                (offset, find_closest_span(pattern, texts[row][offset:end]))
                for offset, end in regions
            ]
            best = min(
                (edits, offset + start, offset + end)
                for offset, (edits, start, end) in spans
            )
            if best[0] <= self._allowed[item]:
                matches.append((row, item, *best))
        return np.array(matches, np.int64).reshape(-1, 5)

    def _candidates(
        self, texts: Ragged, tables: list[_HashTables]
    ) -> set[tuple[int, int, int]]:
        """Return (text, item, estimated start word of the item) for each key collision.

        Windows are pruned before hashing if they share too few n-grams with the benchmark to be
        within the edit rate of any item window, since one edit changes at most n n-grams.
        """
        padded = texts.padded(int(_WINDOW_SIZES[-1]))
        candidates = set()
        num_starts = len(padded.values) - int(_WINDOW_SIZES[-1])
        prefix_sums = {}
        for n in _NGRAM_SIZES:
            slots = (ngram_hashes(padded.values, n) >> _BITMAP_SHIFT).view(np.int64)
            prefix_sums[n] = np.zeros(len(slots) + 1, np.uint8)
            np.cumsum(
                self._known_grams.take(slots), dtype=np.uint8, out=prefix_sums[n][1:]
            )
        for table in tables:
            window_size = table.walks.window
            should_probe = padded.values[:num_starts] != 0
            max_edits = min(
                int(self._rate * window_size) + 1, self._allowed[table.items].max()
            )
            for n, sums in prefix_sums.items():
                num_ngrams = window_size - n + 1
                if (min_shared := int(num_ngrams - n * max_edits)) > 0:
                    should_probe &= (
                        sums[num_ngrams : num_ngrams + num_starts] - sums[:num_starts]
                        >= min_shared
                    )
            for starts, items, offsets in table.probe(
                padded.values, np.flatnonzero(should_probe)
            ):
                rows = padded.owner_of(starts)
                item_starts = starts - padded.offsets[rows] - offsets
                candidates.update(
                    zip(rows.tolist(), items.tolist(), item_starts.tolist())
                )
        return candidates

    def _calibrated(
        self, window_size: int, items: np.ndarray, recall: float
    ) -> _HashTables:
        """Build tables for `items` with enough walks to reach `recall` on simulated matches."""
        rng = np.random.default_rng([self._seed, window_size])
        targets = rng.choice(items, _TRIALS)
        queries = Ragged.concatenate([self._edited(item, rng) for item in targets])
        num_walks = 0
        while len(targets) > (1 - recall) * _TRIALS:
            if num_walks > 64 * window_size:
                raise ValueError(
                    f"a recall of {recall} is out of reach at this edit rate"
                )
            walk_ids = range(num_walks, num_walks + max(_WALKS_PER_TRY, num_walks // 4))
            rows, matched_items = self._matches(
                queries, [self._hashed(window_size, items, walk_ids)]
            ).T[:2]
            missed = np.setdiff1d(
                np.arange(len(targets)), rows[targets[rows] == matched_items]
            )
            targets, queries, num_walks = (
                targets[missed],
                queries.take(missed),
                walk_ids.stop,
            )
        return self._hashed(window_size, items, range(num_walks))

    def _edited(self, item: int, rng: np.random.Generator) -> Ragged:
        """Return the item with the maximum allowed random edits (substitute, insert or delete)."""
        words = self._words[item].tolist()
        for edit_type in rng.integers(3, size=self._allowed[item]):
            position = rng.integers(len(words))
            new_word = int(rng.integers(1, 1 << 63))
            words[position : position + 1] = (
                [new_word],
                [new_word, words[position]],
                [],
            )[edit_type]
        return Ragged(np.array(words, np.uint64), lengths_to_offsets([len(words)]))

    def _hashed(
        self, window_size: int, items: np.ndarray, walk_ids: range
    ) -> _HashTables:
        lengths = self._words.lengths[items]
        max_offsets = lengths - window_size
        counts = np.minimum(
            max_offsets + 1, _WINDOWS_PER_ITEM_LENGTH * -(-lengths // window_size)
        )
        num_gaps = np.repeat((counts - 1).clip(1), counts)
        offsets = ranges(0, counts) * np.repeat(max_offsets, counts) // num_gaps
        items = np.repeat(items, counts)
        walks = Walks.numbered(window_size, walk_ids, self._seed)
        starts = self._words.offsets[items] + offsets
        batches = np.array_split(
            starts, 1 + len(starts) * walks.coins.size // _EMBEDDED_CELLS
        )
        keys = np.hstack(
            [walks.keys(self._words.values, batch) for batch in batches]
        ).ravel()
        order = np.argsort(keys)
        entries = (order % len(items)).astype(np.int32)
        return _HashTables(walks, keys[order], entries, items, offsets)
