"""Test word splitting and hashing against a pure-Python reference."""

import re
import subprocess
import sys

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import cloudpickle
from pyspark.sql import functions as F

from clickmart.llm import frames
from clickmart.llm.text import ascii_lower_case, split_words
from tests.llm.corpus import documents, table
from tests.support import get_executed_plan
from tests.support import settings as session_settings

TEXTS = st.lists(st.none() | st.text("aAbé É😀\0\n\xa0", max_size=40), max_size=8)


@given(TEXTS)
@settings(deadline=None)
def test_words_and_hashes_map_one_to_one(texts):
    actual = split_words(
        pa.array(["skipped", *texts], pa.string())[1:], ascii_lower_case
    )
    expected = [
        re.findall(rb"[^ \t-\r]+", (text or "").encode().lower()) for text in texts
    ]
    assert actual.hashes.lengths.tolist() == list(map(len, expected))
    pairs = set(zip(sum(expected, []), actual.hashes.values.tolist()))
    assert len(pairs) == len(dict(pairs)) == len({word_hash for _, word_hash in pairs})


def test_word_hashes_ignore_case_and_punctuation():
    hashes = split_words(pa.array(["Größe, été — «да»!", "GRÖSSE ÉTÉ ДА"])).hashes
    assert hashes[0].tolist() == hashes[1].tolist()


def test_invalid_utf8_does_not_raise():
    # Deliberately invalid UTF-8: a lone continuation byte and truncated multibyte sequences.
    texts = pa.array([b"a \x80 b \xc3", b"c\xf0\x9f"]).view(pa.string())
    assert len(split_words(texts).hashes) == 2


def test_task_code_unpickles_without_package_installed(tmp_path):
    script = "import pickle, sys; sys.modules['clickmart'] = None; pickle.load(sys.stdin.buffer)"
    pickled = cloudpickle.dumps(split_words)
    subprocess.run(
        [sys.executable, "-c", script], input=pickled, cwd=tmp_path, check=True
    )


@pytest.mark.parametrize(
    "limit, join", [(10, "BroadcastHashJoin"), (1, "SortMergeJoin")]
)
def test_broadcast_and_sort_merge_joins_drop_same_rows(spark, monkeypatch, limit, join):
    monkeypatch.setattr(frames, "BROADCAST_KEYS", limit)
    rows = [(1, "a"), (1, "b"), (None, None), (2, ""), (2, ""), (2, None)]
    docs = table(spark, "documents", rows)
    drop_keys_df = docs.where("text IN ('a', '') OR doc_id IS NULL").select(
        frames.document_key().alias("key"), (F.col("text") == "").alias("keep_one")
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        filtered_df = frames.drop_rows_by_key(
            docs, frames.document_key(), drop_keys_df
        ).select("doc_id", "text")
        assert join in get_executed_plan(filtered_df)
    assert sorted(map(tuple, filtered_df.collect()), key=repr) == [
        (1, "b"),
        (2, ""),
        (2, None),
    ]


def test_sample_respects_row_and_size_limits(spark):
    docs = documents(spark, [f"{i:010}" for i in range(100)] + ["copy" * 3] * 100)
    docs = docs.withColumn("lang", (F.col("doc_id") % 2).cast("string"))
    assert frames.sample_texts(docs, 7, 1000, by="lang").distinct().count() == 14
    assert frames.sample_texts(docs, 7, 35, by="lang").count() == 6
