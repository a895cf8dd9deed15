"""Test that contamination detection meets the target recall with no false positives."""

import random

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from clickmart.llm.cgk import Walks, find_closest_span
from clickmart.llm.decontamination import drop_contaminated, find_contamination
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_text,
    table,
    with_conflicting_columns,
    generate_words,
)
from tests.support import assert_same_rows


def reference_edit_distance(pattern, text, match_substring=True):
    row = [0 if match_substring else i for i in range(len(text) + 1)]
    for pattern_word in pattern:
        prev_row, row = row, [row[0] + 1]
        for i, text_word in enumerate(text):
            row.append(
                min(
                    prev_row[i] + (pattern_word != text_word),
                    prev_row[i + 1] + 1,
                    row[i] + 1,
                )
            )
    return min(row) if match_substring else row[-1]


@given(
    st.lists(st.integers(0, 3), max_size=8), st.lists(st.integers(0, 3), max_size=20)
)
def test_closest_span_matches_reference_edit_distance(pattern, text):
    edits, start, end = find_closest_span(np.array(pattern), np.array(text))
    assert (
        edits
        == reference_edit_distance(pattern, text)
        == reference_edit_distance(pattern, text[start:end], False)
    )


def test_cgk_walks_resynchronize_after_deletion():
    sequence = np.random.default_rng(0).integers(1 << 64, size=200, dtype=np.uint64)
    embedded = Walks.numbered(64, range(100), seed=0).embed(
        sequence, np.array([0, 1, 100])
    )
    shifted_distance, unrelated_distance = (
        embedded[..., :1] != embedded[..., 1:]
    ).mean(axis=(0, 1))
    assert shifted_distance < 0.3 and unrelated_distance > 0.9


def test_detects_edited_items_at_target_recall(spark):
    rng = random.Random(0)
    items = [generate_words(rng, length) for length in [*range(8, 70, 3), 150]]
    texts = []
    for doc_id in range(440):
        edited_item = list(items[doc_id % len(items)])
        for _ in range(len(edited_item) // 5 + (6 if doc_id % 5 == 0 else 0)):
            pos = rng.randrange(len(edited_item))
            edited_item[pos : pos + 1] = rng.choice(
                [[], ["new"], ["new", edited_item[pos]]]
            )
        texts.append(
            generate_words(rng, doc_id % 30)
            + edited_item
            + generate_words(rng, doc_id % 7)
        )
    expected = {
        (doc_id, doc_id % len(items), edits)
        for doc_id, text in enumerate(texts)
        if (edits := reference_edit_distance(item := items[doc_id % len(items)], text))
        <= len(item) // 5
    }
    benchmark = table(spark, "benchmark", enumerate(map(" ".join, items)))
    matches_df = find_contamination(
        documents(spark, map(" ".join, texts)), benchmark, block_bytes=3000
    )
    actual = set(map(tuple, matches_df.select("doc_id", "item_id", "edits").collect()))
    assert actual <= expected and 0.92 * len(expected) <= len(actual) < len(texts)


def test_byte_span_locates_match_regardless_of_case(spark):
    item = generate_text(1, 20, "bb")
    leaked_text = item.upper().replace(" ", ", ")
    text = (
        f"{generate_text(2, 40_000, 'cc')} «{leaked_text}» {generate_text(3, 9)} {item}"
    )
    [row] = find_contamination(
        documents(spark, [text]), table(spark, "benchmark", [(7, item)])
    ).collect()
    assert (row.item_id, row.edits, row.item_words) == (7, 0, 20)
    assert text.encode()[row.start_byte : row.end_byte].decode() == leaked_text


def test_handles_edge_cases_in_documents_and_benchmark(spark, odd_docs):
    items = [(1, None), (2, ""), (3, "?!"), (4, "X"), (None, generate_text(24, 40))]
    items += [(5, generate_text(21, 30))] * 2
    benchmark = with_conflicting_columns(table(spark, "benchmark", items))
    assert_same_rows(
        find_contamination(odd_docs, benchmark).select("doc_id", "item_id"),
        [(3, 4), (None, None), *[(21, 5)] * 3],
    )
    clean_df = drop_contaminated(odd_docs, benchmark)
    assert (clean_df.count(), clean_df.columns) == (
        len(make_edge_case_rows()) - 5,
        odd_docs.columns,
    )


def test_empty_tables(spark, odd_docs, no_docs):
    assert find_contamination(odd_docs, table(spark, "benchmark", [])).count() == 0
    assert (
        find_contamination(
            no_docs, table(spark, "benchmark", [(1, "some item")])
        ).count()
        == 0
    )
