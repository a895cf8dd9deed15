"""Test that WARC archives deduplicate payloads and round-trip every page."""

import base64
import gzip
import hashlib
import zlib
from datetime import datetime, timezone

import pytest

from clickmart.llm.warc import read_archives, resolve_revisits, write_archives
from tests.llm.corpus import table, with_conflicting_columns
from tests.support import assert_same_rows

NOW = datetime(2024, 2, 1, tzinfo=timezone.utc)

# Synthetic pages. One payload mimics a WARC record, and one URL attempts header injection.
PAGES = [
    (1, "http://a.example/1", "<p>same</p>"),
    (9, "http://a.example/9", "<p>same</p>"),
    (5, None, "<p>same</p>"),
    (2, "http://a.example/é 2", None),
    (3, "", ""),
    (
        4,
        "http://a.example/\r\nWARC-Type: revisit",
        "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n",
    ),
    (6, "http://a.example/6", "long " * 1_000_000),
    *[(7, "http://a.example/7", "repeated row")] * 3,
    (7, "http://a.example/7", "another text"),
    (None, None, "another text"),
]


def round_trip_warc(spark, path, rows, **options):
    write_archives(
        with_conflicting_columns(table(spark, "pages", rows)), str(path), NOW, **options
    )
    return resolve_revisits(read_archives(spark, str(path)))


def test_round_trip_preserves_pages_and_deduplicates_payloads(spark, tmp_path):
    records = round_trip_warc(spark, tmp_path / "a b", PAGES)
    payloads = [(page_id, (html or "").encode()) for page_id, _, html in PAGES]
    assert_same_rows(
        records.select("page_id", "payload", "payload_bytes", "payload_digest"),
        [
            (
                page_id,
                data,
                len(data),
                base64.b32encode(hashlib.sha1(data).digest()).decode(),
            )
            for page_id, data in payloads
        ],
    )
    assert records.select("record_id").distinct().count() == len(PAGES)
    assert_same_rows(
        records.where("record_type = 'revisit'").select("page_id", "refers_to"),
        [(1, 9), (5, 9), (2, 3), (7, 7), (7, 7), (None, 7)],
    )
    warc_bytes = b"".join(
        gzip.decompress(file.read_bytes()) for file in tmp_path.rglob("*.warc.gz")
    )
    assert warc_bytes.count(b"<p>same</p>") == warc_bytes.count(b"repeated row") == 1


def test_small_payloads_are_not_deduplicated(spark, tmp_path):
    records = round_trip_warc(spark, tmp_path, PAGES, min_payload_bytes=12)
    assert {
        row.page_id for row in records.where("record_type = 'revisit'").collect()
    } == {7, None}


def test_files_roll_over_and_each_record_is_a_gzip_member(spark, tmp_path):
    pages = [
        (page_id, f"http://a.example/{page_id}", f"page {page_id % 50}")
        for page_id in range(200)
    ]
    assert round_trip_warc(spark, tmp_path, pages, archive_bytes=5000).count() == 200
    files = list(tmp_path.glob("*.warc.gz"))
    num_members = 0
    for data in (file.read_bytes() for file in files):
        assert len(data) < 6000
        while data:
            decompressor = zlib.decompressobj(wbits=31)
            assert decompressor.decompress(data).startswith(b"WARC/1.1\r\n")
            data = decompressor.unused_data
            num_members = num_members + 1
    assert num_members == 200 + len(files)


def test_read_fails_on_corrupted_payload(spark, tmp_path):
    records = round_trip_warc(spark, tmp_path, PAGES[:1])
    [file] = tmp_path.glob("*.warc.gz")
    # Deliberately corrupt the payload so it no longer matches its digest.
    file.write_bytes(
        gzip.compress(gzip.decompress(file.read_bytes()).replace(b"same", b"lame"))
    )
    with pytest.raises(Exception, match="wrong payload digest"):
        records.collect()


def test_empty_pages_table(spark, tmp_path):
    assert round_trip_warc(spark, tmp_path, []).count() == 0
