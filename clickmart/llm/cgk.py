"""Locality-sensitive hashing for edit distance, with exact verification of candidates.

Uses the CGK embedding (Chakraborty, Goldenberg and Koucky, 2016): at each step, a random walk emits
the current word and advances by a random bit derived from that word and the step. Walks over similar
sequences resynchronize after an edit, so a small edit distance gives a small Hamming distance, and
keys built from a few sampled positions of the embedding are likely to collide.
"""

from dataclasses import dataclass

import numpy as np

KEYS_PER_WALK = 8
_POSITIONS_PER_KEY = 6


@dataclass(frozen=True)
class Walks:
    """Random walks over windows of `window` words, and the positions sampled for their LSH keys."""

    window: int
    coins: np.ndarray
    places: np.ndarray
    factors: np.ndarray

    @staticmethod
    def numbered(window: int, walk_ids: range, seed: int) -> "Walks":
        """Create the walks with the given IDs. Each is determined by its ID, window and seed."""
        steps = 2 * window
        shape = (KEYS_PER_WALK, _POSITIONS_PER_KEY)
        rngs = [np.random.default_rng([seed, window, walk_id]) for walk_id in walk_ids]
        step_multipliers = [
            rng.integers(1 << 32, size=steps, dtype=np.uint32) for rng in rngs
        ]
        positions = [rng.integers(steps, size=shape) for rng in rngs]
        key_multipliers = [
            rng.integers(1 << 64, size=shape, dtype=np.uint64) for rng in rngs
        ]
        return Walks(
            window,
            np.array(step_multipliers) | 1,
            np.array(positions),
            np.array(key_multipliers) | 1,
        )

    def embed(self, words: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Return embeddings indexed by (step, walk, window), padded with ones past a window's end."""
        windows = np.ones((len(starts), self.window + 1), np.uint32)
        windows[:, :-1] = words[starts[:, None] + np.arange(self.window)] >> 32
        offsets = np.arange(len(starts)) * (self.window + 1)
        cursors = np.tile(offsets, (len(self.coins), 1))
        ends = offsets + self.window
        embeddings = np.empty((self.coins.shape[1], *cursors.shape), np.uint32)
        for step_words, step_multipliers in zip(embeddings, self.coins.T):
            windows.take(cursors, out=step_words, mode="clip")
            cursors += step_words * step_multipliers[:, None] >> 31
            np.minimum(cursors, ends, out=cursors)
        return embeddings

    def keys(self, words: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Return 64-bit LSH keys, with one row per hash table and one column per window."""
        embeddings = self.embed(words, starts)
        walk_indices = np.arange(len(self.coins))[:, None]
        keys = sum(
            embeddings[self.places[..., i], walk_indices] * self.factors[..., i, None]
            for i in range(_POSITIONS_PER_KEY)
        )
        return keys.reshape(len(self.coins) * KEYS_PER_WALK, len(starts))


def find_closest_span(pattern: np.ndarray, words: np.ndarray) -> tuple[int, int, int]:
    """Return (edit distance, start, end) for the span of `words` that best matches `pattern`.

    Runs Sellers' dynamic programming algorithm row by row. Each cell is encoded as
    `distance * edit_cost + start`, so taking the minimum also propagates the span's start.
    """
    edit_cost = len(words) + 1
    row = np.arange(edit_cost)
    gap_costs = row * edit_cost
    for word in pattern:
        next_row = row + edit_cost
        np.minimum(
            next_row[1:], row[:-1] + edit_cost * (words != word), out=next_row[1:]
        )
        row = np.minimum.accumulate(next_row - gap_costs) + gap_costs
    end = int(row.argmin())
    return *divmod(int(row[end]), edit_cost), end
