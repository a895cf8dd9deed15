"""Test that exports are complete, respect file size limits and can resume from any point."""

import json
import time
from collections import Counter

import pytest
from pyspark.sql import functions as F

from clickmart.plans.export import (
    ExportOptions,
    ExportReport,
    export_dump,
    export_events,
    export_lookup,
)
from clickmart.plans.loading import RawLoader, publish_lookup_sources
from clickmart.plans.snapshots import export_snapshot
from clickmart.plans.transfer import TransferReport, export_and_load
from clickmart.queries import transfer
from clickmart.sources.inputs import read_input
from clickmart.sources.jsonl import PartFileFolder
from clickmart.sources.landing import LandingFolder
from clickmart.sources.tables import BatchTable
from tests.plain import documents as plain
from tests.support import (
    assert_same_rows,
    with_read_counter,
    list_data_files,
    make_df,
    read_table_rows,
    task_metrics,
    write_tables,
)


def expected_events(data_dir):
    return list(
        map(
            plain.raw_event,
            plain.documents(read_table_rows(data_dir, "event_docs")).values(),
        )
    )


def read_records_per_file(folder):
    return [
        [json.loads(line) for line in file.read_bytes().splitlines()]
        for file in folder.glob("*.jsonl")
    ]


def assert_exported_events(folder, events):
    def to_canonical_json(record):
        return json.dumps(record, sort_keys=True)

    def drop_nulls(pairs):
        return {key: value for key, value in pairs if value is not None}

    actual = Counter(
        to_canonical_json(record)
        for file in read_records_per_file(folder)
        for record in file
    )
    expected = json.loads(json.dumps(events), object_pairs_hook=drop_nulls)
    assert actual == Counter(map(to_canonical_json, expected))


def test_exported_events_round_trip(spark, data_dir):
    expected = [
        [len(value) if isinstance(value, list) else value for value in event.values()]
        for event in expected_events(data_dir)
    ]
    assert_same_rows(transfer.export_events_jsonl(spark, data_dir), expected)


def test_resumed_export_preserves_duplicates(spark, data_dir):
    events = expected_events(data_dir)
    counts = Counter(
        (event["_id"], event["collection"], event["time_stamp"]) for event in events
    )
    expected = [(*key, count) for key, count in counts.items()]
    assert_same_rows(transfer.resume_export(spark, data_dir), expected)


def test_export_limits_rows_per_file_and_omits_null_fields(
    spark, awkward_dir, tmp_path
):
    lines = read_input(spark, awkward_dir, "event_docs")
    events = expected_events(awkward_dir)
    report = export_events(lines, str(tmp_path), ExportOptions(rows_per_file=25))
    files = read_records_per_file(tmp_path)
    assert max(map(len, files)) == 25
    skipped = lines.count() - len(events)
    assert report == ExportReport(0, len(events), len(files), skipped)
    assert_exported_events(tmp_path, events)


def test_restart_keeps_committed_files_and_ignores_partial_writes(
    spark, awkward_dir, tmp_path
):
    lines = read_input(spark, awkward_dir, "event_docs")
    events = expected_events(awkward_dir)
    first = export_events(
        lines, str(tmp_path), ExportOptions(40, instalments=3, stop_after=2)
    )
    assert 0 < first.rows_written < len(events) and first.lines_skipped is None
    # Simulate a partial file left by an interrupted write.
    partial_file = tmp_path / "_unfinished/killed/_temporary/0/task_0/part-00000.json"
    partial_file.parent.mkdir(parents=True)
    partial_file.write_text(json.dumps(events[0]) + '\n{"_id": "')
    committed_files = list_data_files(str(tmp_path), "*.jsonl")

    second = export_events(lines.orderBy(F.desc("doc")), str(tmp_path))
    assert second.rows_found == first.rows_written == len(events) - second.rows_written
    assert second.lines_skipped == lines.count() - len(events)
    final_files = list_data_files(str(tmp_path), "*.jsonl")
    assert committed_files.items() < final_files.items()
    assert_exported_events(tmp_path, events)

    assert export_events(lines, str(tmp_path)).rows_written == 0
    assert list_data_files(str(tmp_path), "*.jsonl") == final_files


def test_batched_export_scans_source_once(spark, awkward_dir, tmp_path):
    lines, read_counter = with_read_counter(
        read_input(spark, awkward_dir, "event_docs"), "doc"
    )
    export_events(lines, str(tmp_path), ExportOptions(instalments=4))
    assert read_counter.value == lines.count()


def test_resume_scans_source_twice_and_existing_output_once(spark, tmp_path):
    locations = [{"ip": f"10.0.0.{number}"} for number in range(100)]
    df = read_input(
        spark, write_tables(tmp_path, ip_locations=locations), "ip_locations"
    )
    folder = str(tmp_path / "parts")
    first = export_lookup(df, folder, ExportOptions(instalments=2, stop_after=1))
    with task_metrics(spark, tmp_path) as tasks:
        second = export_lookup(df, folder, ExportOptions(instalments=2))
    assert second == ExportReport(
        first.rows_written, len(locations) - first.rows_written, 1, 0
    )
    rows_read = sum(task["Input Metrics"]["Records Read"] for task in tasks)
    assert rows_read == 2 * len(locations) + first.rows_written


def test_resume_counts_invalid_lines_and_handles_source_changes(spark, tmp_path):
    # Synthetic input with null lines, malformed lines and duplicates that span batches.
    texts = ['{"_id": "a"}', None, "{}", "junk", '{"_id": null}', ""] * 4
    rows = [{"line_no": n or None, "doc": doc} for n, doc in enumerate(texts)]

    def export(count, stop_after=None):
        options = ExportOptions(instalments=3, stop_after=stop_after)
        report = export_events(
            make_df(spark, "event_docs", rows[:count]), str(tmp_path), options
        )
        return report.rows_found, report.rows_written, report.lines_skipped

    assert export(0) == (0, 0, 0)
    assert export(18, stop_after=1) == (0, 3, None)
    assert export(18) == (3, 6, 9)
    assert export(24) == (9, 3, 12)
    assert export(24) == (12, 0, 12)
    assert export(0) == (0, 0, 0)
    documents = [{"_id": "a"}, {}, {"_id": None}] * 4
    assert_exported_events(tmp_path, list(map(plain.raw_event, documents)))


def test_resume_distinguishes_documents_without_ids(spark, tmp_path):
    texts = [
        '{"ip": "a"}',
        '{"ip": "b"}',
        "junk",
        '{"ip": "a"}',
        '{"_id": "null"}',
        '{"ip": "c"}',
    ]
    lines = make_df(
        spark, "event_docs", [{"line_no": n, "doc": doc} for n, doc in enumerate(texts)]
    )
    export_events(lines.where("line_no IN (1, 3, 4)"), str(tmp_path))
    report = export_events(lines, str(tmp_path), ExportOptions(instalments=2))
    assert (report.rows_found, report.rows_written, report.lines_skipped) == (3, 2, 1)
    documents = filter(None, map(plain.parse_object, texts))
    assert_exported_events(tmp_path, list(map(plain.raw_event, documents)))


def test_dump_folder_is_exported_file_by_file(spark, tmp_path):
    dump_dir = tmp_path / "dump"
    output_dir = tmp_path / "summary"
    dump_dir.mkdir()
    for name in "abc":
        (dump_dir / f"{name}.json").write_text(f'{{"_id": "{name}"}}\n')
    options = ExportOptions(instalments=3, stop_after=2)
    assert export_dump(spark, str(dump_dir), str(output_dir), options) == ExportReport(
        0, 2, 2, None
    )
    assert export_dump(spark, str(dump_dir), str(output_dir), options) == ExportReport(
        2, 1, 1, 0
    )
    assert (
        json.loads((output_dir / "summary_part_0003.jsonl").read_text())["_id"] == "c"
    )


def test_all_exported_rows_are_loaded_from_numbered_part_files(spark, data_dir):
    expected = [
        ("summary", event["_id"], event["collection"])
        for event in expected_events(data_dir)
    ]
    lookup_columns = {
        "ip_locations": ("ip", "city"),
        "product_details": ("product_id", "product_name"),
    }
    for name, (key, label) in lookup_columns.items():
        expected += [
            (name, row[key] or "", row[label] or "")
            for row in read_table_rows(data_dir, name)
        ]
    loaded = transfer.export_while_loading(spark, data_dir, rows_per_file=100)
    assert_same_rows(loaded.drop("file_name"), expected)

    parts = loaded.groupBy("table_name", "file_name").count().collect()
    assert max(part["count"] for part in parts) <= 100
    assert {part.file_name for part in parts} == {
        f"processed/{table}/{table}_part_{number + 1:04d}.jsonl"
        for table, count in Counter(part.table_name for part in parts).items()
        for number in range(count)
    }


def test_loading_starts_before_export_finishes(spark, warehouse, monkeypatch):
    original_add = PartFileFolder.add
    table = BatchTable(warehouse.raw, "ip_locations")

    def wait_for_load_then_add(folder, *args):
        deadline = time.monotonic() + 120
        while folder.last_number() and not table.exists():
            assert time.monotonic() < deadline
            time.sleep(0.1)
        return original_add(folder, *args)

    monkeypatch.setattr(PartFileFolder, "add", wait_for_load_then_add)
    sources = {"ip_locations": spark.range(40, numPartitions=1).toDF("ip")}
    reports = export_and_load(
        warehouse, warehouse.landing, sources, ExportOptions(instalments=2)
    )
    assert reports == {"ip_locations": TransferReport(40, 2, 40, 2)}


def test_only_latest_complete_snapshot_is_published(spark, warehouse):
    loader = RawLoader(warehouse, LandingFolder(spark, warehouse.landing))

    def publish_and_count(count, options=ExportOptions()):
        folder = f"{warehouse.landing}/processed/ip_locations"
        export_snapshot(spark.range(count, numPartitions=1).toDF("ip"), folder, options)
        loader.load_all()
        return spark.table(publish_lookup_sources(warehouse)[0]).count()

    assert publish_and_count(5) == 5
    assert publish_and_count(30, ExportOptions(instalments=2, stop_after=1)) == 5
    assert [publish_and_count(count) for count in (30, 5, 0)] == [30, 5, 0]


def test_resume_completes_partially_exported_duplicates(spark, tmp_path):
    def make_duplicates(count):
        return spark.range(count).select(
            F.lit("é").alias("ip"), F.lit(None).alias("city")
        )

    export_lookup(make_duplicates(3), str(tmp_path))
    assert export_lookup(make_duplicates(25_000), str(tmp_path)).rows_written == 24_997
    assert_exported_events(tmp_path, [{"ip": "é", "city": ""}] * 25_000)


def test_rows_per_file_must_be_positive(spark, tmp_path):
    with pytest.raises(ValueError, match="rows_per_file"):
        export_lookup(spark.range(1), str(tmp_path), ExportOptions(rows_per_file=0))
