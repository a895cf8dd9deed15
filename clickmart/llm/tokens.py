"""Encode batches of texts as token ids using a `tokenizers` JSON definition."""

import json
import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from clickmart.llm.arrays import Ragged, lengths_to_offsets
from clickmart.llm.text import SPACE, release_memory, text_blocks

_WORDS_PER_RUN = 64
_RUNS_PER_CALL = 64


def splits_at_spaces(tokenizer_json: str) -> bool:
    """Check whether a tokenizer is plain byte-level BPE, whose tokens never span multiple words."""
    config = json.loads(tokenizer_json)
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model = config["model"]
    unsupported_options = (
        "dropout",
        "unk_token",
        "continuing_subword_prefix",
        "end_of_word_suffix",
    )
    return (
        not config.get("normalizer")
        and (pre_tokenizer.get("type"), model.get("type")) == ("ByteLevel", "BPE")
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(model.get(option) for option in unsupported_options)
        and not any(
            token["lstrip"]
            or token["rstrip"]
            or re.search("[^!-~]|[,.]", token["content"])
            for token in config["added_tokens"]
        )
    )


class Encoder:
    """Encodes texts as token ids without adding special tokens. Null is treated as empty.

    With `by_word`, each distinct word in a batch is tokenized only once. This is several times
    faster and produces the same ids, but is only valid when `splits_at_spaces` returns true.
    """

    def __init__(self, tokenizer_json: str, by_word: bool):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._by_word = by_word
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int32)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))

    def encode(self, texts: pa.Array) -> Iterator[tuple[slice, Ragged]]:
        """Yield each block's slice and the uint32 token ids of its texts."""
        texts, blocks = texts.fill_null(""), list(text_blocks(texts))
        if not self._by_word:
            yield from (
                (block, self._ids(texts[block].to_pylist())) for block in blocks
            )
            return
        words, text_starts = zip(*(_pretokenize(texts[block]) for block in blocks))
        words = pa.chunked_array(words).dictionary_encode().combine_chunks()
        release_memory()
        ids_by_word = self._word_ids(words.dictionary)
        word_indices = words.indices.to_numpy()
        for block, starts in zip(blocks, text_starts):
            ids = ids_by_word.take(word_indices[: starts[-1]])
            yield block, Ragged(ids.values, ids.offsets[starts])
            word_indices = word_indices[starts[-1] :]

    def _ids(self, inputs: list, is_pretokenized: bool = False) -> Ragged:
        encodings = self._tokenizer.encode_batch_fast(
            inputs, is_pretokenized=is_pretokenized, add_special_tokens=False
        )
        ids = np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), np.uint32
        )
        return Ragged(
            ids, lengths_to_offsets(np.array([len(encoding) for encoding in encodings]))
        )

    def _word_ids(self, words: pa.Array) -> Ragged:
        """Tokenize words in concatenated runs, then split the ids per word by byte offset."""
        raw = Ragged.from_bytes(words)
        is_run_boundary = ~_spaces_before_letters(raw.values)[raw.offsets]
        is_run_boundary[:-1] |= raw.lengths < 2
        is_run_boundary[::_WORDS_PER_RUN] = True
        runs = _strings(raw.values, raw.offsets[is_run_boundary])
        batches = (
            runs.slice(start, _RUNS_PER_CALL)
            for start in range(0, len(runs), _RUNS_PER_CALL)
        )
        ids_by_batch = [
            self._ids([batch.to_numpy(False).tolist()], True).values
            for batch in batches
        ]
        ids = np.concatenate([np.zeros(0, np.uint32), *ids_by_batch])
        return Ragged(
            ids,
            np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), raw.offsets),
        )


def _strings(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return Ragged(data, offsets).to_bytes().cast(pa.binary()).view(pa.string())


def _is_letter(data: np.ndarray) -> np.ndarray:
    return (data | 0x20) - ord("a") < 26


def _spaces_before_letters(data: np.ndarray) -> np.ndarray:
    """Return a mask of spaces followed by an ASCII letter, with an extra entry for the end offset."""
    mask = np.zeros(len(data) + 1, bool)
    mask[:-2] = (data[:-1] == SPACE) & _is_letter(data[1:])
    return mask


def _pretokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into words, keeping leading spaces. Return the words and per-text word offsets.

    Splits occur only where the tokenizer is guaranteed to split: before a space that precedes an
    ASCII letter, before a space or line feed that follows a visible ASCII character, and between
    an ASCII letter and a comma or period.
    """
    raw = Ragged.from_bytes(texts)
    data = raw.values
    is_boundary = _spaces_before_letters(raw.values)
    before, after = data[:-1], data[1:]
    is_boundary[1:-1] |= (
        (before > SPACE) & (before < 127) & ((after == SPACE) | (after == ord("\n")))
    )
    is_boundary[1:-1] |= _is_letter(before) & (
        (after == ord(",")) | (after == ord("."))
    )
    is_boundary[raw.offsets] = True
    starts = np.flatnonzero(is_boundary)
    return _strings(data, starts), np.searchsorted(starts, raw.offsets)
