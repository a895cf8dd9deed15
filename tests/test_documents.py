"""Tests for document import, profiling and normalization, with Python's JSON parser as reference."""

from collections import Counter, defaultdict
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from clickmart import schemas
from clickmart.functions.documents import field_columns
from clickmart.operators.normalize import normalize_events
from clickmart.plans.importing import DocumentStore, ImportReport
from clickmart.queries import documents as queries
from clickmart.queries import streams
from clickmart.queries.common import read_documents
from clickmart.sources.inputs import read_input
from tests.plain import documents as plain
from tests.support import (
    PowerCut,
    assert_same_rows,
    with_read_counter,
    collect_dicts,
    fail_before_commit,
    get_executed_plan,
    make_df,
    settings,
    read_table_rows,
)


@pytest.fixture(scope="module")
def documents(data_dir):
    return plain.documents(read_table_rows(data_dir, "event_docs"))


def line_statuses(lines):
    imported_ids = set()
    for line in sorted(lines, key=lambda line: line["line_no"]):
        event_id = plain.event_id(
            plain.parse_object(line["doc"], repeats_allowed=True) or {}
        )
        document = plain.parse_object(line["doc"])
        if event_id is None or document is None:
            yield line["line_no"], (
                "malformed" if event_id is None else "repeated_key"
            ), None, None
        else:
            status = "repeated_id" if event_id in imported_ids else "imported"
            imported_ids.add(event_id)
            yield line["line_no"], status, event_id, len(document)


def rank_by_frequency(values):
    counts = sorted(
        Counter(values).items(), key=lambda item: (-item[1], item[0] is None, item[0])
    )
    return [(value, count, rank) for rank, (value, count) in enumerate(counts, start=1)]


def lines_by_field_and_type(documents):
    line_numbers = defaultdict(lambda: defaultdict(list))
    for line_no, document in documents.items():
        for key, value in document.items():
            line_numbers[key][plain.json_type_name(value)].append(line_no)
    return line_numbers


def test_import_assigns_status_to_every_line(spark, data_dir):
    expected = line_statuses(read_table_rows(data_dir, "event_docs"))
    assert_same_rows(queries.import_documents(spark, data_dir), expected)


def test_import_preserves_types_and_distinguishes_null_from_missing(spark, warehouse):
    store = DocumentStore(warehouse)
    texts = ['{"_id":"a","n":1,"s":"1","z":null}', '{"n":1}', '{"_id":{"$oid":5}}']
    store.import_lines(
        make_df(
            spark,
            "event_docs",
            [{"line_no": i, "doc": doc} for i, doc in enumerate(texts)],
        )
    )
    types_df = store.documents().select(F.schema_of_variant("document"))
    assert_same_rows(
        types_df, [("OBJECT<_id: STRING, n: BIGINT, s: STRING, z: VOID>",)]
    )
    assert_same_rows(
        store.quarantine().select("doc", "status"),
        [(doc, "malformed") for doc in texts[1:]],
    )


def test_import_accepts_same_file_name_in_different_dumps(warehouse, tmp_path):
    store = DocumentStore(warehouse)
    for ids in ("ab", "cde"):
        (tmp_path / ids).mkdir()
        (tmp_path / ids / "summary.json").write_text(
            "".join(f'{{"_id":"{event_id}"}}\n' for event_id in ids)
        )
        assert store.import_folder(str(tmp_path / ids)) == ImportReport(len(ids), 0)
    assert store.import_folder(str(tmp_path / "ab")) == ImportReport(0, 0)
    assert_same_rows(
        store.documents().select("event_id"), [(event_id,) for event_id in "abcde"]
    )


def test_import_scans_dump_once_and_reads_do_not_reparse_json(
    spark, warehouse, awkward_dir
):
    lines_df, read_counter = with_read_counter(
        read_input(spark, awkward_dir, "event_docs"), "doc"
    )
    store = DocumentStore(warehouse)
    store.import_lines(lines_df)
    assert read_counter.value == lines_df.count()
    assert "parseJson" not in get_executed_plan(
        store.read().select(field_columns("_id"))
    )


def test_import_handles_very_long_values(spark, warehouse):
    texts = [
        f'{{"_id": "a", "ip": "{"x" * 21_000_000}"}}',
        f'{{"_id": "b", "ip": {"9" * 1001}}}',
        f'{{"_id": "c", "ip": {"9" * 1001}, "ip": 1}}',
        f'{{"_id": "d", "ip": 0{"9" * 1001}}}',
    ]
    store = DocumentStore(warehouse)
    store.import_lines(
        make_df(
            spark,
            "event_docs",
            [{"line_no": i, "doc": doc} for i, doc in enumerate(texts)],
        )
    )
    statuses = ["imported", "imported", "repeated_key", "malformed"]
    assert_same_rows(
        store.line_statuses().select("line_no", "status"), enumerate(statuses)
    )
    for fields_df in (
        store.read().select(field_columns("ip")),
        normalize_events(store.read()),
    ):
        assert_same_rows(fields_df.select(F.length("ip")), [(21_000_000,), (1001,)])


def test_import_recovers_from_crash_and_is_idempotent(
    spark, warehouse, awkward_dir, monkeypatch
):
    store = DocumentStore(warehouse)
    lines_df = read_input(spark, awkward_dir, "event_docs")
    store.import_lines(lines_df.where("line_no < 100"))
    with fail_before_commit(monkeypatch, store.lines), pytest.raises(PowerCut):
        store.import_lines(lines_df)
    assert store.import_lines(lines_df).imported > 0
    assert store.import_lines(lines_df) == ImportReport(0, 0)
    expected = line_statuses(read_table_rows(awkward_dir, "event_docs"))
    assert_same_rows(store.line_statuses().drop("source_file"), expected)


def test_folder_import_numbers_lines_across_splits(spark, warehouse, tmp_path):
    (tmp_path / "day 1.jsonl").write_text(
        "".join(f'{{"_id":"{n}"}}\n' for n in range(1, 901))
    )
    store = DocumentStore(warehouse)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        assert store.import_folder(str(tmp_path)) == ImportReport(900, 0)
    (tmp_path / "day 0.jsonl").write_text('\n{"_id":"7"}\n{"_id":"new"}')
    assert store.import_folder(str(tmp_path)) == ImportReport(1, 2)
    expected = [("day 1.jsonl", n, str(n)) for n in range(1, 901)] + [
        ("day 0.jsonl", 3, "new")
    ]
    assert_same_rows(
        store.documents().select("source_file", "line_no", "event_id"), expected
    )


def test_overview_shows_document_with_lowest_id(spark, data_dir, documents):
    min_id, line_no = min(
        (plain.event_id(doc), line_no) for line_no, doc in documents.items()
    )
    texts = {
        line["line_no"]: line["doc"] for line in read_table_rows(data_dir, "event_docs")
    }
    expected = [(len(documents), min_id, texts[line_no])]
    assert_same_rows(queries.collection_overview(spark, data_dir), expected)


def test_field_profile_is_ordered_by_field(spark, data_dir, documents):
    expected = []
    for field, lines_by_type in sorted(lines_by_field_and_type(documents).items()):
        null_count = len(lines_by_type.get("null", []))
        total = sum(map(len, lines_by_type.values()))
        expected.append(
            (field, ",".join(sorted(lines_by_type)), total - null_count, null_count)
        )
    assert (
        list(map(tuple, queries.field_profile(spark, data_dir).collect())) == expected
    )


def test_schema_drift_lists_every_field_and_type(spark, data_dir, documents):
    expected = [
        (
            field,
            json_type,
            len(lines),
            min(lines),
            max(lines),
            field in schemas.RAW_EVENTS.names,
        )
        for field, lines_by_type in lines_by_field_and_type(documents).items()
        for json_type, lines in lines_by_type.items()
    ]
    assert_same_rows(streams.stream_schema_drift(spark, data_dir), expected)


def test_field_presence_by_event_type(spark, data_dir, documents):
    events = [
        (plain.get_field_text(document, "collection"), document)
        for document in documents.values()
    ]
    totals = Counter(event_type for event_type, _ in events)
    counts = Counter(
        (event_type, key) for event_type, document in events for key in document
    )
    expected = [
        (event_type, key, count, count / totals[event_type])
        for (event_type, key), count in counts.items()
    ]
    assert_same_rows(queries.field_presence_by_kind(spark, data_dir), expected)


def test_approx_field_cardinality_is_within_tolerance(spark, data_dir, documents):
    values_by_field = defaultdict(list)
    for document in documents.values():
        for key, value in {**document, "_id": plain.event_id(document)}.items():
            if isinstance(value, (str, bool)):
                values_by_field[key].append(plain.text(value))
    rows = collect_dicts(queries.approx_field_cardinality(spark, data_dir))
    assert {row["field"]: row["value_count"] for row in rows} == {
        key: len(values) for key, values in values_by_field.items()
    }
    for row in rows:
        exact_cardinality = len(set(values_by_field[row["field"]]))
        assert row["distinct_values"] == pytest.approx(exact_cardinality, rel=0.03)


def test_time_range_uses_only_integer_epoch_seconds(spark, data_dir, documents):
    timestamps = [document.get("time_stamp") for document in documents.values()]
    epoch_seconds = [
        int(value) for value in timestamps if plain.json_type_name(value) == "int"
    ]
    valid_times = [
        datetime.fromtimestamp(n, timezone.utc)
        for n in epoch_seconds
        if 0 <= n < 10**10
    ]
    expected = [
        (
            min(valid_times),
            max(valid_times),
            len(valid_times),
            len(timestamps) - len(valid_times),
        )
    ]
    assert_same_rows(queries.document_time_range(spark, data_dir), expected)


def test_event_type_counts(spark, data_dir, documents):
    expected = rank_by_frequency(
        plain.get_field_text(document, "collection") for document in documents.values()
    )
    assert (
        list(map(tuple, queries.document_kind_counts(spark, data_dir).collect()))
        == expected
    )


def test_option_shapes(spark, data_dir, documents):
    shapes = [
        (
            plain.json_type_name(doc["option"]).removesuffix("Id")
            if "option" in doc
            else "missing"
        )
        for doc in documents.values()
    ]
    assert_same_rows(queries.option_shapes(spark, data_dir), rank_by_frequency(shapes))


def test_option_label_counts(spark, data_dir, documents):
    labels = []
    for option in (document.get("option") for document in documents.values()):
        elements = option if isinstance(option, list) else [option]
        records = [element if isinstance(element, dict) else {} for element in elements]
        if any("option_label" in record for record in records):
            labels += [
                plain.get_field_text(record, "option_label") for record in records
            ]
    assert_same_rows(
        queries.option_label_counts(spark, data_dir), rank_by_frequency(labels)
    )


def test_normalize_options_preserves_source_order_and_text(spark, data_dir, documents):
    expected = [
        {"line_no": line_no, "position": position, **record}
        for line_no, document in documents.items()
        for position, record in enumerate(plain.options(document.get("option")))
    ]
    assert_same_rows(queries.normalize_options(spark, data_dir), expected)


def test_normalize_carts_returns_one_row_per_line_and_option(
    spark, data_dir, documents
):
    no_option = [(-1, dict.fromkeys(schemas.OPTION_FIELDS))]
    expected = [
        (
            line_no,
            cart_index,
            option_index,
            *map(line.get, schemas.CART_LINE_FIELDS),
            *option.values(),
        )
        for line_no, document in documents.items()
        for cart_index, line in enumerate(
            plain.normalize_cart(document.get("cart_products"))
        )
        for option_index, option in list(enumerate(line["option"])) or no_option
    ]
    assert_same_rows(queries.normalize_carts(spark, data_dir), expected)


def test_normalize_events_converts_documents_to_raw_events(spark, data_dir, documents):
    events_df = normalize_events(read_documents(spark, data_dir))
    assert events_df.schema.simpleString() == schemas.RAW_EVENTS.simpleString()
    assert_same_rows(events_df, map(plain.raw_event, documents.values()))
