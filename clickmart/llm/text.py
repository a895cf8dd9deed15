"""Executor-side text processing: size-bounded blocks, UTF-8 normalization and word hashing."""

import unicodedata
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from clickmart.llm.arrays import (
    GOLDEN_RATIO,
    Ragged,
    iter_block_slices,
    mix64,
    lengths_to_offsets,
    ranges,
)

SPACE = ord(" ")
BLOCK_BYTES = 1 << 20
BATCH_BYTES = 15 << 20

_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
# Per-row overhead added to each text's size, which bounds the number of rows in a block.
_ROW_BYTES = 64
_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)

Columns = Mapping[str, np.ndarray | pa.Array | list]


def text_blocks(texts: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[slice]:
    """Group whole texts into slices of about `block_bytes`. An oversized text gets its own block."""
    return iter_block_slices(
        pc.binary_length(texts).fill_null(0).to_numpy() + _ROW_BYTES, block_bytes
    )


def release_memory() -> None:
    """Release unused Arrow memory so that reused workers do not retain a task's peak allocation."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def map_texts(
    df: DataFrame,
    func: Callable[[pa.Array], Columns | Iterator[Columns]],
    result_schema: str,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Apply `func` to each block of texts and replace `text` with the columns it returns.

    `func` returns either one row per text, or any number of rows with a `row` column holding the
    index of the source text in the block. It may also yield results incrementally. The other
    columns of `df` are passed through.

    Each batch is copied several times off-heap on its way to Python, so this sets a small Arrow
    batch size limit on the session unless one is already configured.
    """
    if df.sparkSession.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        df.sparkSession.conf.set(_BATCH_BYTES_CONFIG_KEY, BATCH_BYTES)
    passthrough_schema = df.drop("text").schema
    schema = StructType([*passthrough_schema, *StructType.fromDDL(result_schema)])
    passthrough_cols = passthrough_schema.names
    arrow_schema = to_arrow_schema(schema)

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch["text"], block_bytes):
                results = func(batch["text"][block])
                for output in map(
                    dict, [results] if isinstance(results, Mapping) else results
                ):
                    passthrough = batch.select(passthrough_cols)[block]
                    if "row" in output:
                        passthrough = passthrough.take(
                            pa.array(output.pop("row"), pa.int64())
                        )
                    output.update(zip(passthrough_cols, passthrough.columns))
                    yield pa.RecordBatch.from_pydict(output, arrow_schema)
            release_memory()

    return df.mapInArrow(map_batches, schema)


def letters_and_digits(character: str) -> str:
    """Case-fold letters, digits and combining marks, and map anything else to a space."""
    return character.casefold() if unicodedata.category(character)[0] in "LNM" else " "


def letters(character: str) -> str:
    """Case-fold letters and map anything else to a space."""
    return character.casefold() if character.isalpha() else " "


def lower_case(character: str) -> str:
    """Lowercase a character, mapping whitespace to a space."""
    return " " if character.isspace() else character.lower()


def ascii_lower_case(character: str) -> str:
    """Lowercase A-Z only, mapping ASCII whitespace to a space."""
    if character in " \t\n\v\f\r":
        return " "
    return character.lower() if character.isascii() else character


def _normalize_encoded(encoded: bytes, normalizer: Callable[[str], str]) -> bytes:
    normalized = normalizer(encoded.decode(errors="replace")[0]).encode()
    if normalized == b" ":
        return normalized * len(encoded)
    return normalized if len(normalized) == len(encoded) else encoded


def _make_uint64_reader(
    data: np.ndarray,
) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """Return a vectorized function that reads up to eight bytes at each offset as a uint64."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    windows = np.ndarray(len(data), "<u8", padded, strides=(1,))
    return lambda starts, lengths: windows[starts] & _BYTE_MASKS[np.minimum(lengths, 8)]


def normalize_utf8(texts: pa.Array, normalizer: Callable[[str], str]) -> Ragged:
    """Return each text's normalized UTF-8 bytes plus a trailing space. Null is treated as empty.

    To preserve byte offsets, the few characters whose case mapping has a different byte length are
    left unchanged. `normalizer` is called once per distinct character, not once per occurrence.
    """
    terminated = pc.binary_join_element_wise(
        texts.cast("string").fill_null(""), "", " "
    )
    raw = Ragged.from_bytes(terminated)
    ascii_table = b"".join(
        _normalize_encoded(bytes([code]), normalizer) for code in range(128)
    )
    data = np.frombuffer(
        bytearray(raw.values).translate(ascii_table + bytes(range(128, 256))), np.uint8
    )

    lead_offsets = np.flatnonzero(data >= 0xC0)
    widths = np.minimum(
        2 + (data[lead_offsets] >= 0xE0) + (data[lead_offsets] >= 0xF0),
        len(data) - 1 - lead_offsets,
    )
    char_indices, unique_chars = pd.factorize(
        _make_uint64_reader(data)(lead_offsets, widths)
    )
    replacements = b"".join(
        _normalize_encoded(code.to_bytes(4, "little").rstrip(b"\0"), normalizer).ljust(
            4
        )
        for code in unique_chars.tolist()
    )
    for byte_index, column in enumerate(
        np.frombuffer(replacements, np.uint8).reshape(-1, 4).T
    ):
        has_byte = widths > byte_index
        data[lead_offsets[has_byte] + byte_index] = column[char_indices[has_byte]]
    return Ragged(data, raw.offsets)


@dataclass(frozen=True)
class Words:
    """Each text's 64-bit word `hashes`, with word offsets into the normalized bytes (`spelled`)."""

    hashes: Ragged
    spelled: Ragged
    starts: np.ndarray
    ends: np.ndarray

    def beginnings(self, prefix_bytes: int) -> np.ndarray:
        """Hash the first `prefix_bytes` bytes of each word, up to a maximum of eight."""
        lengths = np.minimum(self.ends - self.starts, prefix_bytes)
        return mix64(_make_uint64_reader(self.spelled.values)(self.starts, lengths))


def split_words(
    texts: pa.Array, normalizer: Callable[[str], str] = letters_and_digits
) -> Words:
    """Normalize texts, split them on spaces and hash each full word."""
    normalized = normalize_utf8(texts, normalizer)
    boundaries = np.flatnonzero(np.diff(normalized.values != SPACE, prepend=False))
    starts = boundaries[0::2].copy()
    ends = boundaries[1::2].copy()
    lengths = ends - starts
    read_uint64 = _make_uint64_reader(normalized.values)
    hashes = mix64(
        read_uint64(starts, lengths) + lengths.view(np.uint64) * GOLDEN_RATIO
    )

    long_words = np.flatnonzero(lengths > 8)
    tail_chunk_counts = (lengths[long_words] - 1) // 8
    chunk_indices = ranges(1, tail_chunk_counts)
    chunk_starts = np.repeat(starts[long_words], tail_chunk_counts) + 8 * chunk_indices
    tails = read_uint64(
        chunk_starts, np.repeat(ends[long_words], tail_chunk_counts) - chunk_starts
    )
    tails = mix64(tails - chunk_indices.view(np.uint64) * GOLDEN_RATIO)
    hashes[long_words] = mix64(
        hashes[long_words]
        + np.add.reduceat(tails, lengths_to_offsets(tail_chunk_counts)[:-1])
    )
    return Words(
        Ragged(hashes, np.searchsorted(starts, normalized.offsets)),
        normalized,
        starts,
        ends,
    )
