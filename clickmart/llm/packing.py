"""Pack documents into fixed-length training sequences, splitting only those that are too long.

`tokenize_and_chunk` produces token chunks, `pack_chunks` assigns each a sequence and an offset, and
`assemble_sequences` concatenates their token ids. Only the histogram of chunk lengths is collected
to the driver.
"""

from collections import Counter
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickmart.llm.arrays import Ragged, lengths_to_offsets, ranges
from clickmart.llm.packing_plan import PackingPlan, plan_sequences
from clickmart.llm.text import Columns, map_texts
from clickmart.llm.tokens import Encoder, splits_at_spaces
from clickmart.sources.scratch import materialize

SEQUENCE_TOKENS = 2048

# Each distinct word is tokenized once per block, so larger blocks save more work.
_BLOCK_BYTES = 32 << 20
_SLICES_PER_LENGTH = 1024


def tokenize_and_chunk(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = SEQUENCE_TOKENS,
    eos_id: int = 0,
) -> DataFrame:
    """Tokenize each text, append `eos_id`, and split it into chunks of at most `capacity` tokens.

    Returns `doc_id`, `piece` (zero-based chunk index), `start` (token offset in the document),
    `length` and `ids` (little-endian unsigned 32-bit integers). Only a document's first chunk can
    be shorter than `capacity`. A null or empty text produces one chunk containing `eos_id`. Rows
    with null or duplicate ids are processed normally. Other columns are ignored, and empty input
    produces empty output. The tokenizer file is read on the machine that submits the job.
    """
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    by_word = splits_at_spaces(tokenizer_json)
    encoder_cache = []

    def chunk_batch(texts: pa.Array) -> Iterator[Columns]:
        if not encoder_cache:
            encoder_cache.append(Encoder(tokenizer_json, by_word))
        for row_slice, tokens in encoder_cache[0].encode(texts):
            ids = np.insert(tokens.values, tokens.offsets[1:], eos_id).astype(
                "<u4", copy=False
            )
            n_full, remainder = np.divmod(tokens.lengths, capacity)
            row = np.repeat(np.arange(len(tokens)), n_full + 1)
            chunk_idx = ranges(0, n_full + 1)
            ends = remainder[row] + 1 + chunk_idx * capacity
            lengths = np.minimum(ends, capacity)
            yield {
                "row": row_slice.start + row,
                "piece": chunk_idx,
                "start": ends - lengths,
                "length": lengths,
                "ids": Ragged(ids, lengths_to_offsets(lengths)).to_bytes(),
            }

    schema = "piece int, start bigint, length bigint, ids binary"
    return map_texts(docs.select("doc_id", "text"), chunk_batch, schema, _BLOCK_BYTES)


def pack_chunks(chunks: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Bin-pack chunks contiguously into sequences, adding `sequence_id` and `offset`.

    Chunks need `doc_id`, `piece` and a `length` from 1 to `capacity`; any other length raises a
    ValueError. Chunks of equal length are assigned to slots in an order determined by a hash of
    `doc_id` and `piece`, and duplicate rows get separate slots. Other columns are preserved, but
    existing `sequence_id` and `offset` columns are replaced.
    """
    chunk_hash = F.xxhash64("doc_id", "piece")
    chunks = materialize(
        chunks.drop("sequence_id", "offset").select(
            "length",
            F.pmod(chunk_hash, F.lit(_SLICES_PER_LENGTH)).alias("slice"),
            chunk_hash.alias("draw"),
            F.struct("*").alias("row"),
        )
    )
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    histogram = dict(chunks.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length from 1 to {capacity}"
        )

    # Rank within salted slices to avoid skew, as one length may account for much of the corpus.
    slice_window = Window.partitionBy("length").orderBy("slice")
    slice_offset = F.sum("count").over(slice_window) - F.col("count")
    slices = (
        chunks.groupBy("length", "slice").count().withColumn("skipped", slice_offset)
    )
    rank_in_slice = F.row_number().over(
        Window.partitionBy("length", "slice").orderBy("draw")
    )
    ranked = chunks.join(slices, ["length", "slice"]).select(
        "row", "length", (F.col("skipped") + rank_in_slice - 1).alias("rank")
    )
    placement = _lookup_placement(
        plan_sequences(histogram, capacity), F.col("length"), F.col("rank")
    )
    return ranked.select("row", placement.alias("place")).select("row.*", "place.*")


def assemble_sequences(packed_chunks: DataFrame) -> DataFrame:
    """Return one row per `sequence_id` with its `ids` and its chunks' `doc_ids` and `offsets`."""
    chunks = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    ids = F.aggregate("pieces.ids", F.lit(b""), lambda acc, x: F.concat(acc, x))
    return (
        packed_chunks.groupBy("sequence_id")
        .agg(chunks.alias("pieces"))
        .select(
            "sequence_id",
            ids.alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )


def _lookup_placement(plan: PackingPlan, length: Column, rank: Column) -> Column:
    """Return the planned `sequence_id` and `offset` for the `rank`-th chunk of a given length."""
    runs, first_sequence = [], 0
    for configuration, count in plan.counts.items():
        offset = 0
        for size, slot_count in Counter(configuration).items():
            runs.append((size, first_sequence, offset, slot_count, slot_count * count))
            offset += size * slot_count
        first_sequence += count
    sizes, sequences, offsets, slot_counts, totals = (
        np.array(sorted(runs), np.int64).reshape(-1, 5).T
    )
    run_offsets = lengths_to_offsets(totals)

    @F.arrow_udf("sequence_id bigint, offset bigint")
    def get_placement(lengths: pa.Array, ranks: pa.Array) -> pa.Array:
        global_ranks = (
            run_offsets[np.searchsorted(sizes, lengths.to_numpy())] + ranks.to_numpy()
        )
        run = np.searchsorted(run_offsets, global_ranks, "right") - 1
        sequence, slot = np.divmod(global_ranks - run_offsets[run], slot_counts[run])
        columns = [sequences[run] + sequence, offsets[run] + slot * sizes[run]]
        return pa.StructArray.from_arrays(columns, ["sequence_id", "offset"])

    return get_placement(length, rank)
