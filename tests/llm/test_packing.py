"""Test that packing preserves token IDs and uses a near-minimal number of sequences."""

import os
import random
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from clickmart.llm.inputs import default_tokenizer_path
from clickmart.llm.packing import assemble_sequences, tokenize_and_chunk, pack_chunks
from clickmart.llm.packing_plan import pack_best_fit, plan_sequences
from clickmart.llm.tokens import Encoder, splits_at_spaces
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)


def decode_token_ids(data):
    return np.frombuffer(data, "<u4").tolist()


def assert_contiguous_packing(chunks, capacity):
    sequence_lengths = defaultdict(int)
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == sequence_lengths[chunk.sequence_id]
        sequence_lengths[chunk.sequence_id] += chunk.length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


@pytest.mark.parametrize(
    "name, by_word", [("byte_bpe_50k", True), ("word_bpe_49k", False)]
)
def test_token_ids_match_reference_tokenizer(name, by_word):
    tokenizer_json = Path(os.environ["TOKENIZER_DIR"], f"{name}.json").read_text()
    assert splits_at_spaces(tokenizer_json) == by_word
    rng = random.Random(0)
    fragments = [*"   a\n\té\xa01.\x1c😀\0", "the", "'s", "<|endoftext|>"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(5000)]
    encoder = Encoder(tokenizer_json, by_word)
    [(_, empty_ids)] = encoder.encode(pa.array(["", None]))
    assert empty_ids.lengths.tolist() == [0, 0]
    [(_, ids)] = encoder.encode(pa.array(texts))
    expected = Tokenizer.from_str(tokenizer_json).encode_batch(
        texts, add_special_tokens=False
    )
    assert [ids[row].tolist() for row in range(len(ids))] == [
        encoding.ids for encoding in expected
    ]


@given(st.dictionaries(st.integers(1, 30), st.integers(1, 10**9)))
@settings(deadline=None, max_examples=40)
def test_plan_allocates_one_slot_per_chunk(histogram):
    plan = plan_sequences(histogram, 30)
    slot_counts = Counter()
    for configuration, count in plan.counts.items():
        assert sum(configuration) <= 30
        for length in configuration:
            slot_counts[length] += count
    assert slot_counts == histogram
    assert plan.lower_bound <= plan.sequences <= 1.1 * plan.lower_bound + 2


def test_linear_program_outperforms_best_fit():
    # Best fit uses 11/9 of the optimal number of sequences on this input (Johnson, 1973).
    histogram = {51: 6000, 27: 6000, 26: 6000, 23: 12_000}
    assert (
        pack_best_fit(
            Counter(), [histogram.get(size, 0) for size in range(101)]
        ).total()
        == 11_000
    )
    plan = plan_sequences(histogram, 100)
    assert plan.lower_bound == 9000 <= plan.sequences <= 9010


def test_sequences_unpack_to_original_token_ids(spark):
    texts = [generate_text(seed, seed % 70) for seed in range(300)]
    packed_df = pack_chunks(
        tokenize_and_chunk(documents(spark, texts), default_tokenizer_path(), 64), 64
    )
    sequences = {
        row.sequence_id: decode_token_ids(row.ids)
        for row in assemble_sequences(packed_df).collect()
    }
    chunks = packed_df.orderBy("doc_id", "piece").collect()
    unpacked = defaultdict(list)
    for chunk in chunks:
        assert chunk.start == len(unpacked[chunk.doc_id])
        assert chunk.length == 64 or chunk.piece == 0
        unpacked[chunk.doc_id] += sequences[chunk.sequence_id][chunk.offset :][
            : chunk.length
        ]
    tokenizer = Tokenizer.from_file(default_tokenizer_path())
    assert list(unpacked.values()) == [
        [*tokenizer.encode(text).ids, 0] for text in texts
    ]
    assert (
        assert_contiguous_packing(chunks, 64)
        <= 1.01 * sum(chunk.length for chunk in chunks) / 64
    )


def test_packs_all_edge_case_rows(odd_docs):
    chunks_df = tokenize_and_chunk(odd_docs, default_tokenizer_path())
    conflicting_df = with_conflicting_columns(
        chunks_df.withColumnRenamed("length", "size")
    ).drop("length")
    packed_chunks = pack_chunks(
        conflicting_df.withColumnRenamed("size", "length")
    ).collect()
    tokenizer = Tokenizer.from_file(default_tokenizer_path())
    total_tokens = sum(
        len(tokenizer.encode(row[1] or "")) + 1 for row in make_edge_case_rows()
    )
    assert sum(chunk.length for chunk in packed_chunks) == total_tokens
    assert sum(chunk.piece == 0 for chunk in packed_chunks) == len(
        make_edge_case_rows()
    )
    assert [
        decode_token_ids(chunk.ids) for chunk in packed_chunks if chunk.doc_id in (0, 1)
    ] == [[0], [0]]
    assert_contiguous_packing(packed_chunks, 2048)


def test_rejects_oversized_and_null_length_chunks(spark):
    chunks_df = spark.createDataFrame(
        [(1, 0, 65), (2, 0, None)], ["doc_id", "piece", "length"]
    )
    with pytest.raises(ValueError, match="2 pieces"):
        pack_chunks(chunks_df, 64)


def test_empty_corpus(no_docs):
    assert (
        pack_chunks(tokenize_and_chunk(no_docs, default_tokenizer_path())).collect()
        == []
    )
