"""Shingle sets, MinHash tokens and sketches, and brute-force comparison within a small bucket."""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from clickmart.llm.arrays import (
    Ragged,
    iter_block_slices,
    mix64,
    ngram_hashes,
    lengths_to_offsets,
    ranges,
    run_start_mask,
)
from clickmart.llm.text import lower_case, split_words, text_blocks

# b-bit MinHash sketch size: bits per hash and number of hashes. Stored as consecutive bit planes.
_SKETCH_PLANES, _SKETCH_HASHES = 4, 128
_CACHED_SHINGLES = 1 << 15
_MATRIX_CELLS = 1 << 22


def shingles(texts: pa.Array, ngram_size: int) -> Ragged:
    """Hash each text's word n-grams. An empty or too short text yields a single shingle."""
    words = split_words(texts, lower_case).hashes
    padded = words.padded(ngram_size)
    counts = np.maximum(words.lengths - ngram_size + 1, 1)
    hashes = ngram_hashes(padded.values, ngram_size)[
        ranges(padded.offsets[:-1], counts)
    ]
    return Ragged(hashes, lengths_to_offsets(counts))


def shingle_sets(texts: pa.Array, ngram_size: int) -> Ragged:
    """Return the sorted, deduplicated shingle hashes of each text."""
    parts = []
    for block in text_blocks(texts):
        block_shingles = shingles(texts[block], ngram_size)
        for row in range(len(block_shingles)):
            block_shingles[row].sort()
        is_first = run_start_mask(block_shingles.values)
        is_first[block_shingles.offsets[:-1]] = True
        parts.append(block_shingles.where(is_first))
    return Ragged.concatenate(parts)


@dataclass(frozen=True)
class PathPlan:
    """Split trees, one per repetition, numbered depth first. Each split samples one token per set."""

    parents: list[int]
    descendants: list[int]
    most_differences: int
    seed: int

    @staticmethod
    def reaching(threshold: float, recall: float, depth: int, seed: int) -> "PathPlan":
        """Add repetitions until a pair at the similarity threshold is found with probability `recall`.

        A bucket has 1 / threshold splits on average, and a pair collides in each with probability
        equal to its similarity. Recall is computed on the sampled trees, for a pair that must reach
        the full depth. Half of the false negative budget is reserved for the sketch filter.
        """
        rng = np.random.default_rng(seed)
        parents = []
        descendants = []

        def grow_subtree(parent: int, level: int) -> float:
            subtree_miss_prob = float(level < depth)
            for _ in range(int(1 / threshold + rng.random()) if level < depth else 0):
                split = len(parents)
                parents.append(parent)
                descendants.append(0)
                subtree_miss_prob *= 1 - threshold * grow_subtree(split, level + 1)
                descendants[split] = len(parents) - split - 1
            return 1 - subtree_miss_prob

        miss_budget, miss_prob = (1 - recall) / 2, 1.0
        while miss_prob > miss_budget:
            miss_prob *= 1 - grow_subtree(-1, 0)
        mismatch_prob = (1 - threshold) * (1 - 0.5**_SKETCH_PLANES)
        hash_count = _SKETCH_HASHES
        mismatch_pmf = [
            math.comb(hash_count, k)
            * mismatch_prob**k
            * (1 - mismatch_prob) ** (hash_count - k)
            for k in range(hash_count + 1)
        ]
        max_mismatches = int(np.searchsorted(np.cumsum(mismatch_pmf), 1 - miss_budget))
        return PathPlan(parents, descendants, max_mismatches, seed)

    def children(self) -> list[list[int]]:
        """Return child lists, with all root splits at index 0 and split `i`'s children at `i + 1`."""
        children = [[] for _ in range(len(self.parents) + 1)]
        for split, parent in enumerate(self.parents):
            children[parent + 1].append(split)
        return children

    def sign(self, sets: Ragged) -> tuple[Ragged, Ragged]:
        """Compute each set's MinHash tokens (one per split) and its sketch."""
        split_count = len(self.parents)
        rng = np.random.default_rng([self.seed, 1])
        multipliers = rng.integers(1 << 32, size=split_count + _SKETCH_HASHES)
        minhashes = np.empty((len(multipliers), len(sets)), np.uint32)
        for block in iter_block_slices(sets.lengths, _CACHED_SHINGLES):
            batch = sets.slice(block)
            values = (mix64(batch.values) >> 32).astype(np.uint32)
            starts = batch.offsets[:-1]
            for multiplier, row in zip(
                multipliers.astype(np.uint32) | 1, minhashes[:, block]
            ):
                np.minimum.reduceat(values * multiplier, starts, out=row)
        bits = mix64(minhashes[split_count:].T).astype(np.uint8)
        planes = np.packbits(
            np.hstack([bits & 1 << plane for plane in range(_SKETCH_PLANES)]), 1
        )
        rows = np.arange(len(sets) + 1)
        tokens = minhashes[:split_count].T.ravel().view(np.int32)
        return Ragged(tokens, rows * split_count), Ragged(
            planes.ravel(), rows * planes.shape[1]
        )

    def may_be_similar(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return a mask of candidate pairs to verify exactly, given two `decode_sketches` arrays."""
        mismatches = left[0, :, :, None] ^ right[0, :, None]
        for plane in range(1, _SKETCH_PLANES):
            mismatches |= left[plane, :, :, None] ^ right[plane, :, None]
        return (
            np.bitwise_count(mismatches).sum(axis=0, dtype=np.uint8)
            <= self.most_differences
        )


def decode_sketches(sketches: pa.Array) -> np.ndarray:
    """Decode binary sketches into 64-bit words indexed by (plane, word, set)."""
    words = Ragged.from_bytes(sketches).values.view(np.uint64)
    return words.reshape(len(sketches), _SKETCH_PLANES, -1).transpose(1, 2, 0).copy()


def intersection_sizes(sets: Ragged, left: slice, right: slice) -> np.ndarray:
    """Compute pairwise intersection sizes of the left and right sets by matrix multiplication."""
    order = np.argsort(sets.values)
    is_first = run_start_mask(sets.values[order])
    is_shared = ~is_first
    is_shared[:-1] |= is_shared[1:]
    rows = sets.owners[order[is_shared]]
    columns = np.cumsum(is_first[is_shared]) - 1
    total = np.zeros((left.stop - left.start, right.stop - right.start))
    column_count = int(columns.max(initial=-1)) + 1
    block_width = _MATRIX_CELLS // len(sets)
    for start in range(0, column_count, block_width):
        block = slice(*np.searchsorted(columns, [start, start + block_width]))
        matrix = np.zeros(
            (len(sets), min(block_width, column_count - start)), np.float32
        )
        matrix[rows[block], columns[block] - start] = 1
        total += matrix[left] @ matrix[right].T
    return total


def connected_component_labels(
    node_count: int, sources: np.ndarray, targets: np.ndarray
) -> np.ndarray:
    """Label each node with the smallest node ID in its connected component."""
    roots = np.arange(node_count)
    while (roots[sources] != roots[targets]).any():
        endpoint_roots = roots[sources], roots[targets]
        np.minimum.at(roots, np.maximum(*endpoint_roots), np.minimum(*endpoint_roots))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots
