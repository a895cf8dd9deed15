"""Test atomic, exactly-once loading of landing files from an upload table or a folder."""

import json
from collections import Counter
from itertools import groupby

import pytest

from clickmart.operators import detection
from clickmart.operators.landing import PARSE_ERRORS, LOOKUP_TABLES, Routing, reconcile
from clickmart.operators.staging import with_array_lengths
from clickmart.plans.loading import RawLoader, load_exchange_rates
from clickmart.queries import streams, transfer
from clickmart.sources.files import Folder
from clickmart.sources.inputs import read_input
from clickmart.sources.landing import LandingFolder, UploadTable
from clickmart.sources.rates import InvalidRatesError
from clickmart.streaming.ingest import start_file_ingestion
from tests.plain import landing as plain
from tests.support import (
    PowerCut,
    assert_same_rows,
    with_read_counter,
    list_data_files,
    collect_dicts,
    fail_before_commit,
    get_executed_plan,
    settings,
    read_table_rows,
)


@pytest.fixture(scope="module")
def uploads(data_dir):
    return read_table_rows(data_dir, "landing_files")


@pytest.fixture(scope="module")
def announced(data_dir):
    return {
        notification["name"]
        for notification in read_table_rows(data_dir, "file_notices")
    }


def write_landing_file(folder, name, content):
    file = folder / name
    file.parent.mkdir(parents=True, exist_ok=True)
    file.write_bytes(content.encode())


def test_event_files_load_atomically(spark, data_dir, uploads):
    expected = plain.flatten_events(plain.load_records(uploads, "summary"))
    assert_same_rows(transfer.load_raw_events(spark, data_dir), expected)


def expected_recovered_lines(data_dir):
    tables = ("landing_files", "backfill_files")
    return [
        (name, *row)
        for name in tables
        for row in plain.recover_lines(read_table_rows(data_dir, name))
    ]


def test_dry_run_reports_unloadable_files(spark, data_dir):
    expected = []
    for file_key, lines in groupby(
        expected_recovered_lines(data_dir), lambda row: (*row[:2], row[3])
    ):
        line_results = [(row[2], row[4]) for row in lines]
        errors = [result for result in line_results if result[1]]
        expected.append((*file_key, len(line_results), len(errors), *errors[0]))
    assert_same_rows(transfer.unloadable_files(spark, data_dir), expected)


def test_recovery_reports_every_line_of_failed_files(spark, data_dir):
    assert_same_rows(
        transfer.recover_failed_files(spark, data_dir),
        expected_recovered_lines(data_dir),
    )


def test_recovery_resumes_after_crash_without_duplicates(
    spark, warehouse, tmp_path, monkeypatch
):
    # Deliberately malformed: line 3 is truncated, and line 4 has an option of the wrong shape.
    content = '{"_id": "a"}\n\n{"_id": "b\r\n{"_id": "c", "option": {"size": 52.0}}\n'
    write_landing_file(tmp_path, "processed/summary/bad.jsonl", content)
    write_landing_file(tmp_path, "processed/summary/good.jsonl", '{"_id": "d"}')
    landing_zone = LandingFolder(spark, str(tmp_path))
    loader = RawLoader(warehouse, landing_zone, Routing(("summary",)))
    assert loader.load_all() == Counter(loaded=1, failed=1)
    with fail_before_commit(monkeypatch, loader.tables["summary"]), pytest.raises(
        PowerCut
    ):
        loader.recover(loader.failed_files())

    assert loader.recover(landing_zone.files()) == loader.load_all() == Counter()
    assert_same_rows(
        loader.tables["summary"].read().select("_id", "option.value_label"),
        [("a", []), ("c", ["52.0"]), ("d", [])],
    )
    quarantined_df = loader.quarantined_lines()
    assert_same_rows(
        quarantined_df.drop("name"), [(3, "summary", "invalid_json", '{"_id": "b\r')]
    )
    assert loader.failed_files().isEmpty()


def test_load_reads_new_uploads_once_and_pushes_down_filters(
    spark, warehouse, sample_dir
):
    uploads_df = read_input(spark, sample_dir, "landing_files")
    instrumented_df, read_counter = with_read_counter(uploads_df, "content")
    statuses = RawLoader(warehouse, UploadTable(instrumented_df)).load_all()
    assert statuses.total() <= read_counter.value <= uploads_df.count()

    with settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        plan = get_executed_plan(
            UploadTable(uploads_df).lines(uploads_df.orderBy("name").limit(1))
        )
    [scan] = [
        line for line in plan.splitlines() if "FileScan" in line and "content" in line
    ]
    assert "GreaterThanOrEqual(upload_id" in scan and "LessThanOrEqual(name" in scan


def test_loads_files_that_spark_treats_as_hidden(spark, warehouse, tmp_path):
    names = ["a.jsonl", "_b.jsonl", ".c.jsonl", "_sub/d.jsonl"]
    for name in names:
        write_landing_file(
            tmp_path, f"processed/summary/{name}", f'{{"_id": "{name}"}}\r\n' * 2
        )
    loader = RawLoader(
        warehouse, LandingFolder(spark, str(tmp_path)), Routing(("summary",))
    )
    assert loader.load_all() == Counter(loaded=4)
    expected = [(f"processed/summary/{name}", name) for name in names * 2]
    assert_same_rows(
        loader.tables["summary"].read().select("file_name", "_id"), expected
    )


def test_notified_file_lookup_skips_listing_and_blocks_path_traversal(
    spark, tmp_path, monkeypatch
):
    write_landing_file(tmp_path, "zone/processed/summary/a.jsonl", "{}")
    write_landing_file(tmp_path, "outside.jsonl", "{}")
    monkeypatch.delattr(Folder, "walk")
    names = [
        "processed/summary/a.jsonl",
        "processed/summary/../../../outside.jsonl",
        "processed",
    ]
    requested_df = spark.createDataFrame([(name,) for name in names], ["name"])
    assert_same_rows(
        LandingFolder(spark, f"{tmp_path}/zone").files(requested_df), [(names[0], 0)]
    )


def test_infers_lookup_table_schemas(spark, data_dir, uploads):
    expected = [
        (table, *column)
        for table in LOOKUP_TABLES
        for column in plain.detect_columns(plain.load_records(uploads, table))
    ]
    assert_same_rows(transfer.load_lookup_tables(spark, data_dir), expected)


def test_each_notified_file_has_a_load_result(spark, data_dir, uploads, announced):
    expected = plain.file_results(uploads, announced)
    assert_same_rows(streams.stream_load_arrivals(spark, data_dir), expected)


def test_reconciliation_accounts_for_every_line(spark, data_dir, uploads, announced):
    counts = {table: [0] * 4 for table in Routing().tables}
    seen = set()
    for upload in sorted(uploads, key=lambda upload: upload["upload_id"]):
        name, content = upload["name"], upload["content"]
        if plain.route(name):
            parse_failed = plain.parse_records(name, content) is None
            outcome_flags = [name in seen, name not in announced, parse_failed, True]
            counts[plain.route(name)][outcome_flags.index(True)] += len(
                plain.lines(content)
            )
        seen.add(name)
    expected = [
        (table, sum(line_counts), *line_counts, True)
        for table, line_counts in counts.items()
    ]
    assert_same_rows(transfer.reconcile_load(spark, data_dir), expected)


@pytest.mark.parametrize("dying_table", ["load_log", "summary", "product_details"])
def test_load_is_idempotent_after_crash(
    spark, warehouse, awkward_dir, monkeypatch, dying_table
):
    uploads_df = read_input(spark, awkward_dir, "landing_files")
    loader = RawLoader(warehouse, UploadTable(uploads_df))
    table = loader.tables.get(dying_table, loader.load_log)
    with fail_before_commit(monkeypatch, table), pytest.raises(PowerCut):
        loader.load(uploads_df.where("upload_id > 70"))

    loader.load(uploads_df)
    rows = collect_dicts(uploads_df)
    assert_same_rows(
        loader.file_results(),
        plain.file_results(rows, plain.get_first_upload_contents(rows)),
    )
    files = list_data_files(warehouse.raw.path)
    assert loader.load(uploads_df) == Counter()
    assert list_data_files(warehouse.raw.path) == files


def test_reconciliation_detects_missing_rows(spark, warehouse, awkward_dir):
    uploads_df = read_input(spark, awkward_dir, "landing_files")
    routing = Routing(("summary",))
    loader = RawLoader(warehouse, UploadTable(uploads_df), routing)
    loader.load_all()
    incomplete_tables = {
        "summary": loader.tables["summary"].read().where("_id IS NOT NULL")
    }
    assert (
        reconcile(uploads_df, loader.verdicts(), incomplete_tables, routing)
        .first()
        .balanced
        is False
    )

    loader.recover(loader.failed_files())
    stored_tables = {"summary": loader.tables["summary"].read()}
    quarantined_df = loader.quarantined_lines()
    totals = reconcile(
        uploads_df, loader.verdicts(), stored_tables, routing, quarantined_df
    ).first()
    assert totals.balanced and totals.failed_rows == quarantined_df.count()


def test_folder_load_matches_upload_table_load(spark, warehouse, awkward_dir, tmp_path):
    uploads = read_table_rows(awkward_dir, "landing_files")
    folder = tmp_path / "landing zone"
    contents = plain.get_first_upload_contents(uploads)
    for name, content in contents.items():
        write_landing_file(folder, name, content)
    loader = RawLoader(warehouse, LandingFolder(spark, str(folder)))
    results = list(plain.file_results(uploads, filter(plain.route, contents)))

    assert loader.load_all() == Counter(status for _, _, status, _ in results)
    assert_same_rows(loader.file_results(), results)
    events_df = with_array_lengths(
        spark.table(loader.tables["summary"].name).drop("batch")
    )
    assert_same_rows(
        events_df, plain.flatten_events(plain.load_records(uploads, "summary"))
    )
    assert {row["reason"] for row in collect_dicts(loader.failed_files())} == set(
        PARSE_ERRORS.values()
    )


def test_schema_evolution_adds_columns_and_widens_types_losslessly(
    spark, warehouse, tmp_path
):
    loader = RawLoader(
        warehouse, LandingFolder(spark, str(tmp_path)), Routing(("ip_locations",))
    )
    table = loader.tables["ip_locations"]

    def load_file(name, content):
        write_landing_file(tmp_path, f"processed/ip_locations/{name}.jsonl", content)
        loader.load_all()
        return spark.table(table.name).drop(
            "file_name", "record", "load_number", "batch"
        )

    assert_same_rows(load_file("a", '{"id": "007"}'), [{"id": 7}])
    assert_same_rows(load_file("b", '{"id": "", "km": 2}'), [(7, None), (None, 2)])
    widened_df = load_file("c", '{"id": "x", "km": "2.5"}')
    assert widened_df.dtypes == [("id", "string"), ("km", "double")]
    assert_same_rows(widened_df, [("007", None), ("", 2.0), ("x", 2.5)])


def test_missing_file_is_retried_on_next_notification(spark, warehouse, tmp_path):
    loader = RawLoader(
        warehouse, LandingFolder(spark, str(tmp_path)), Routing(("summary",))
    )
    name = "processed/summary/slow.jsonl"
    notification_df = spark.sql("SELECT :name AS name", {"name": name})
    assert loader.load(notification_df) == Counter(missing=1)
    assert loader.load(notification_df) == Counter()
    write_landing_file(tmp_path, name, '{"_id": "a"}')
    assert loader.load(notification_df) == Counter(loaded=1)
    assert loader.load(notification_df) == Counter()
    assert_same_rows(loader.file_results(), [(name, "summary", "loaded", 1)])


def test_interrupted_load_completes_after_routing_change(
    spark, warehouse, tmp_path, monkeypatch
):
    write_landing_file(tmp_path, "processed/ip_locations/a.jsonl", '{"ip": "10.0.0.1"}')
    write_landing_file(tmp_path, "processed/summary/b.jsonl", '{"_id": "x"}')
    landing_zone = LandingFolder(spark, str(tmp_path))
    lookup_loader = RawLoader(warehouse, landing_zone, Routing(("ip_locations",)))
    with fail_before_commit(monkeypatch, lookup_loader.tables["ip_locations"]):
        with pytest.raises(PowerCut):
            lookup_loader.load(landing_zone.files())

    event_loader = RawLoader(warehouse, landing_zone, Routing(("summary",)))
    assert event_loader.load(landing_zone.files()) == Counter(loaded=1)
    assert lookup_loader.tables["ip_locations"].read().count() == 1


def test_running_stream_loads_new_files(spark, warehouse, tmp_path):
    folder = tmp_path / "landing zone"
    (folder / "processed/summary").mkdir(parents=True)
    landing_zone = LandingFolder(spark, str(folder))
    loader = RawLoader(warehouse, landing_zone, Routing(("summary",)))
    stream = start_file_ingestion(
        landing_zone.arrivals(), loader, every="100 milliseconds"
    )
    try:
        for count, name in enumerate(["a.jsonl", "b 100%+.jsonl"], start=1):
            write_landing_file(tmp_path, "upload", '{"_id": "x"}')
            (tmp_path / "upload").rename(folder / "processed/summary" / name)
            stream.processAllAvailable()
            assert loader.tables["summary"].read().count() == count
    finally:
        stream.stop()


def test_wide_file_loads_without_blocking_later_files(spark, warehouse, tmp_path):
    loader = RawLoader(warehouse, LandingFolder(spark, str(tmp_path)))
    record = {f"k{i}": i for i in range(10_001)}
    write_landing_file(
        tmp_path, "processed/ip_locations/wide.jsonl", json.dumps(record)
    )
    assert loader.load_all() == Counter(loaded=1)
    write_landing_file(tmp_path, "processed/summary/later.jsonl", '{"_id": "a"}')
    assert loader.load_all() == Counter(loaded=1)

    assert loader.tables["summary"].read().count() == 1
    profile_df = detection.profile_columns(loader.tables["ip_locations"].read())
    assert_same_rows(profile_df, [(key, "bigint", 1, 0) for key in record])


def test_rates_load_preserves_currency_text_and_overwrites_table(warehouse, tmp_path):
    file = tmp_path / "rates.csv"
    file.write_text("currency,rate_to_usd\nOLD,2\n")
    load_exchange_rates(warehouse, str(file))
    file.write_text(
        'currency,rate_to_usd\nEUR,1.25\n eur ,\n"¥,""x""",8.2E-3\n', encoding="utf-8"
    )
    expected = [("EUR", 1.25), (" eur ", None), ('¥,"x"', 0.0082)]
    assert_same_rows(load_exchange_rates(warehouse, str(file)), expected)


@pytest.mark.parametrize(
    "lines, complaint",
    [
        ("EUR,cheap", "no numeric rate"),
        ("EUR,NaN", "no numeric rate"),
        ("EUR,1,25", "no numeric rate"),
        ("EUR,1.25\nEUR,1.25", "more than once"),
        (',1.25\n"",1.5', "more than once"),
    ],
)
def test_invalid_rates_raise_and_leave_table_unchanged(
    spark, warehouse, tmp_path, lines, complaint
):
    file = tmp_path / "rates.csv"
    file.write_text("currency,rate_to_usd\nUSD,1\n")
    load_exchange_rates(warehouse, str(file))
    file.write_text(f"currency,rate_to_usd\n{lines}\n")
    with pytest.raises(InvalidRatesError, match=complaint):
        load_exchange_rates(warehouse, str(file))
    assert_same_rows(
        spark.table(f"{warehouse.raw.name}.exchange_rates"), [("USD", 1.0)]
    )
