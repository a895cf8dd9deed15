"""Test phrase parsing against substring search, and language identification on held-out texts."""

import random

import pyarrow as pa
import pytest

from clickmart.llm import queries
from clickmart.llm.arrays import Ragged
from clickmart.llm.automata import SuffixAutomaton
from clickmart.llm.inputs import read_table
from clickmart.llm.language_id import (
    identify_languages,
    filter_by_language,
    train_language_identifier,
)
from tests.llm.corpus import (
    SYLLABLES,
    documents,
    make_edge_case_rows,
    generate_text,
    table,
)


def count_greedy_phrases(text, reference):
    count = start = 0
    while start < len(text):
        end = start + 1
        while end < len(text) and text[start : end + 1] in reference:
            end += 1
        count, start = count + 1, end
    return count


@pytest.mark.parametrize(
    "reference", ["", "a", "aaaaaaa", "abaababbab", generate_text(0, 600)]
)
def test_phrase_counts_match_greedy_substring_search(reference):
    rng = random.Random(1)
    texts = ["", "a" * 5000, "ab" * 3000, reference * 3, generate_text(5, 900)]
    texts += ["".join(rng.choices("abq", k=rng.randrange(700))) for _ in range(20)]
    null_terminated = Ragged.from_bytes(pa.array([f"{text}\0" for text in texts]))
    counts = SuffixAutomaton.of(reference.encode()).count_phrases(null_terminated)
    assert counts.tolist() == [count_greedy_phrases(text, reference) for text in texts]


@pytest.fixture(scope="module")
def languages(spark):
    rows = [
        (seed, generate_text(seed, 100, lang), lang)
        for lang in SYLLABLES
        for seed in range(20)
    ]
    rows += [
        (50, "ka", "tiny"),
        (51, "123", "digits"),
        (52, generate_text(0, 100), None),
        (53, None, "aa"),
    ]
    return train_language_identifier(table(spark, "documents", rows))


def test_identifies_language_of_held_out_texts(spark, languages):
    assert list(languages) == ["aa", "bb", "cc", "tiny"]
    cases = [
        (generate_text(seed, 8, lang).upper(), lang)
        for lang in SYLLABLES
        for seed in range(99, 130)
    ]
    cases.append(
        (f"{generate_text(1, 2000, 'aa')} {generate_text(2, 9000, 'bb')}", "bb")
    )
    predictions_df = identify_languages(
        documents(spark, [text for text, _ in cases]), languages
    )
    rows = predictions_df.orderBy("doc_id").collect()
    assert [row.lang_pred for row in rows] == [lang for _, lang in cases]
    assert all(0.9 < row.score <= 1 for row in rows)


def test_filter_drops_texts_outside_target_languages(spark, languages):
    docs = documents(
        spark,
        [
            generate_text(1, 30),
            generate_text(2, 30, "bb"),
            "漢字 だけ",
            "qxzj fqxj zzqx",
            "42",
        ],
    )
    assert sorted(
        row.doc_id for row in filter_by_language(docs, languages).collect()
    ) == [0, 1]
    assert [
        row.doc_id for row in filter_by_language(docs, languages, ["bb"]).collect()
    ] == [1]


def test_breaks_language_ties_alphabetically(spark):
    docs = table(spark, "documents", [(1, "same text", "zz"), (2, "same text", "yy")])
    predictions_df = identify_languages(docs, train_language_identifier(docs))
    assert predictions_df.select("lang_pred", "score").collect() == [("yy", 0.5)] * 2


def test_only_edge_case_rows_without_letters_are_undetermined(odd_docs):
    languages = train_language_identifier(odd_docs)
    rows = identify_languages(odd_docs, languages).collect()
    assert len(rows) == len(make_edge_case_rows())
    undetermined = {(row.doc_id, row.score) for row in rows if row.lang_pred == "und"}
    assert undetermined == {(doc_id, 0.0) for doc_id in (0, 1, 2, 4, None)}
    assert filter_by_language(odd_docs, languages).columns == odd_docs.columns


def test_empty_corpus(spark, no_docs):
    assert train_language_identifier(no_docs) == {}
    assert identify_languages(no_docs, {}).count() == 0
    assert identify_languages(documents(spark, ["word"]), {}).first().lang_pred == "und"


def test_held_out_accuracy_on_sample_corpus(spark, sample_dir):
    predictions_df = queries.document_languages(spark, sample_dir).where("held_out")
    labeled_df = predictions_df.join(
        read_table(spark, sample_dir, "documents"), "doc_id"
    )
    assert labeled_df.selectExpr("avg(int(lang = lang_pred))").first()[0] > 0.98
