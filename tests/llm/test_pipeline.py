"""Test that each pipeline stage filters out its target documents and the rest are packed."""

import pytest

import corpus_pipeline
from tests.llm.corpus import generate_text, write_corpus


def test_filters_bad_documents_and_packs_clean_documents(spark, tmp_path):
    benchmark_item = generate_text(-1, 30)
    clean_rows = [
        (n, generate_text(n + 10, 150, lang), lang)
        for n, lang in enumerate(["aa", "bb"] * 60)
    ]
    # The last two words are synthetic stand-ins for insults.
    toxic_rows = [
        (n, f"{generate_text(n, 150)} grolx znorf", "aa") for n in range(200, 240)
    ]
    other_bad_rows = [
        (300, clean_rows[0][1], "aa"),
        (301, f"{clean_rows[1][1]} ost", "bb"),
        (302, f"{generate_text(302, 80)} {benchmark_item.upper()}", "aa"),
        (303, "12 + 34", "aa"),
        (304, None, None),
    ]
    labels = [
        (row[0], 1, int(row in toxic_rows)) for row in clean_rows[:90] + toxic_rows[:30]
    ]
    data_dir = write_corpus(
        tmp_path,
        documents=clean_rows + toxic_rows + other_bad_rows,
        labels=labels,
        benchmark=[(1, benchmark_item)],
    )
    chunks = corpus_pipeline.run(spark, data_dir).collect()
    assert sorted(chunk.doc_id for chunk in chunks) == list(range(120))


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_handles_edge_case_rows(spark, odd_docs, tmp_path, name, stage):
    result = stage(spark, odd_docs, write_corpus(tmp_path))
    assert name == "packing" or result.columns == odd_docs.columns
    assert {None, 20, 21, 22} <= {row.doc_id for row in result.collect()}


def test_empty_corpus(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path)).count() == 0
