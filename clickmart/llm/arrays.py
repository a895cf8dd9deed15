"""NumPy helpers for ragged arrays: variable-length rows stored in one flat array."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the bijective SplitMix64 finalizer."""
    values = values.astype(np.uint64)
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> shift
        values *= multiplier
    return values ^ (values >> 31)


def ngram_hashes(hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Return one hash per n-gram of consecutive hashes, ordered by start position."""
    count = max(len(hashes) - ngram_size + 1, 0)
    combined = hashes[:count].copy()
    for offset in range(1, ngram_size):
        combined *= GOLDEN_RATIO
        combined += hashes[offset : offset + count]
    return combined


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each row, followed by the end offset of the last row."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + length)` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def iter_block_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield row slices with a total size of at most `limit`. An oversized row gets its own slice."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
            start + 1,
        )
        yield slice(start, stop)
        start = stop


def run_start_mask(keys: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the start of each run of equal keys."""
    is_run_start = np.ones(len(keys), bool)
    is_run_start[1:] = keys[1:] != keys[:-1]
    return is_run_start


def softmax(logits: np.ndarray) -> np.ndarray:
    """Compute the softmax along the last axis."""
    weights = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return weights / weights.sum(axis=-1, keepdims=True)


@dataclass(frozen=True)
class Ragged:
    """A ragged array in which row `i` is `values[offsets[i]:offsets[i + 1]]`."""

    values: np.ndarray
    offsets: np.ndarray

    @staticmethod
    def from_arrow(lists: pa.Array) -> "Ragged":
        """Build from an Arrow list array, which must not contain nulls."""
        return Ragged(
            lists.flatten().to_numpy(),
            lengths_to_offsets(lists.value_lengths().to_numpy()),
        )

    @staticmethod
    def from_bytes(strings: pa.Array) -> "Ragged":
        """Build from the bytes of an Arrow string or binary array, which must not contain nulls."""
        strings = strings.cast(pa.large_binary())
        _, offsets, data = strings.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
        values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
        return Ragged(values, offsets - offsets[0])

    @staticmethod
    def concatenate(parts: list["Ragged"]) -> "Ragged":
        """Concatenate the rows of one or more ragged arrays."""
        lengths = np.concatenate([part.lengths for part in parts])
        return Ragged(
            np.concatenate([part.values for part in parts]), lengths_to_offsets(lengths)
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.offsets[row] : self.offsets[row + 1]]

    @property
    def lengths(self) -> np.ndarray:
        """The number of values in each row."""
        return self.offsets[1:] - self.offsets[:-1]

    @property
    def owners(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def owner_of(self, indices: np.ndarray) -> np.ndarray:
        """Return the row index for each flat index into `values`."""
        return np.searchsorted(self.offsets, indices, "right") - 1

    def take(self, rows: np.ndarray) -> "Ragged":
        """Select rows by index, in the given order."""
        starts = self.offsets[rows]
        lengths = self.offsets[rows + 1] - starts
        return Ragged(self.values[ranges(starts, lengths)], lengths_to_offsets(lengths))

    def slice(self, rows: slice) -> "Ragged":
        """Return a contiguous range of rows without copying their values."""
        offsets = self.offsets[rows.start : rows.stop + 1]
        return Ragged(self.values[offsets[0] : offsets[-1]], offsets - offsets[0])

    def cut(self, max_length: int) -> "Ragged":
        """Split rows into chunks of at most `max_length` values, dropping empty rows."""
        chunk_counts = -(-self.lengths // max_length)
        starts = np.repeat(self.offsets[:-1], chunk_counts) + max_length * ranges(
            0, chunk_counts
        )
        return Ragged(self.values, np.append(starts, self.offsets[-1]))

    def padded(self, pad_width: int) -> "Ragged":
        """Right-pad each row with `pad_width` zeros."""
        offsets = self.offsets + pad_width * np.arange(len(self) + 1)
        values = np.zeros((offsets[-1], *self.values.shape[1:]), self.values.dtype)
        values[ranges(offsets[:-1], self.lengths)] = self.values
        return Ragged(values, offsets)

    def where(self, mask: np.ndarray) -> "Ragged":
        """Filter values by a boolean mask, preserving the number of rows."""
        indices = np.flatnonzero(mask)
        return Ragged(self.values[indices], np.searchsorted(indices, self.offsets))

    def sums(self, weights: np.ndarray) -> np.ndarray:
        """Sum the per-value `weights` within each row."""
        is_nonempty = self.lengths > 0
        totals = np.zeros((len(self), *weights.shape[1:]), weights.dtype)
        totals[is_nonempty] = np.add.reduceat(weights, self.offsets[:-1][is_nonempty])
        return totals

    def to_arrow(self) -> pa.Array:
        """Convert to an Arrow list array."""
        return pa.LargeListArray.from_arrays(self.offsets, self.values)

    def to_bytes(self) -> pa.Array:
        """Convert to an Arrow binary array holding the raw bytes of each row."""
        offsets = self.offsets.astype(np.int64) * self.values.itemsize
        buffers = [
            None,
            pa.py_buffer(offsets),
            pa.py_buffer(np.ascontiguousarray(self.values)),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)
