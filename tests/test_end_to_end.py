"""End-to-end tests from the event dump to the sales fact table, including crash recovery."""

import json
from dataclasses import replace

import pytest

from clickmart import schemas
from clickmart.plans import end_to_end, star
from clickmart.queries import models
from clickmart.queries.models_sql import (
    DIM_DATE,
    DIM_LOCATIONS,
    DIM_PRODUCTS,
    FACT_SALES_ORDER,
    PUBLISHED_MODELS,
    UNIQUE_LOCATIONS,
)
from clickmart.queries.quality_sql import KEY_TESTS
from clickmart.sources.inputs import INPUT_SCHEMAS, register_input, read_input
from clickmart.sources.tables import BatchTable, Table
from tests.plain import documents as plain_documents
from tests.plain import enrichment as plain
from tests.support import (
    PowerCut,
    assert_same_rows,
    with_read_counter,
    fail_before_commit,
    to_local_path,
    query_duckdb,
    read_table_rows,
    task_metrics,
    write_tables,
)


def write_expected_raw_tables(data_dir, output_dir):
    """Write the raw tables expected after a full pipeline run and return their directory."""
    documents = list(
        plain_documents.documents(read_table_rows(data_dir, "event_docs")).values()
    )
    existing = read_table_rows(data_dir, "product_details")
    products = existing + plain.build_crawled_products(
        documents, existing, read_table_rows(data_dir, "page_fetches")
    )
    return write_tables(
        output_dir,
        raw_events=map(plain_documents.raw_event, documents),
        ip_locations=plain.locations(documents, read_table_rows(data_dir, "ip_ranges")),
        product_details=[
            {key: text or "" for key, text in row.items()} for row in products
        ],
        exchange_rates=read_table_rows(data_dir, "exchange_rates"),
    )


def test_builds_sales_fact_from_documents(spark, sample_dir, tmp_path):
    expected = query_duckdb(
        write_expected_raw_tables(sample_dir, tmp_path), FACT_SALES_ORDER
    )
    assert expected
    assert_same_rows(models.documents_to_sales_fact(spark, sample_dir), expected)


def test_restarts_do_not_duplicate_rows(
    spark, warehouse, awkward_dir, tmp_path, monkeypatch
):
    sources = end_to_end.Sources.read(spark, awkward_dir)
    with fail_before_commit(monkeypatch, BatchTable(warehouse.raw, "summary")):
        with pytest.raises(PowerCut):
            end_to_end.run(warehouse, sources)
    end_to_end.run(warehouse, sources)
    end_to_end.run(warehouse, sources)

    raw_dir = write_expected_raw_tables(awkward_dir, tmp_path)
    assert_same_rows(
        Table(warehouse.marts, star.FACT_TABLE).read(),
        query_duckdb(raw_dir, FACT_SALES_ORDER),
    )
    assert_same_rows(
        star.describe_published_models(warehouse),
        query_duckdb(raw_dir, PUBLISHED_MODELS),
    )
    assert_same_rows(
        star.check_keys(star.read_stored_models(warehouse)),
        query_duckdb(raw_dir, KEY_TESTS),
    )
    lines = read_table_rows(awkward_dir, "event_docs")
    rejected = [
        line for line in lines if plain_documents.parse_object(line["doc"]) is None
    ]
    assert_same_rows(Table(warehouse.ingest, "rejected_lines").read(), rejected)


def assert_lookup_models(warehouse, raw_dir):
    stored_models = star.read_stored_models(warehouse)
    assert_same_rows(
        stored_models["dim_locations"], query_duckdb(raw_dir, DIM_LOCATIONS)
    )
    assert_same_rows(stored_models["dim_products"], query_duckdb(raw_dir, DIM_PRODUCTS))
    assert_same_rows(
        stored_models[star.FACT_TABLE], query_duckdb(raw_dir, FACT_SALES_ORDER)
    )
    assert_same_rows(
        star.describe_published_models(warehouse),
        query_duckdb(raw_dir, PUBLISHED_MODELS),
    )


def test_run_scans_dump_once_and_rerun_applies_lookup_changes(
    spark, warehouse, awkward_dir, tmp_path
):
    sources = end_to_end.Sources.read(spark, awkward_dir)
    lines_df, read_counter = with_read_counter(sources.event_docs, "doc")
    end_to_end.run(warehouse, replace(sources, event_docs=lines_df))
    assert read_counter.value == lines_df.count()

    tables = {name: read_table_rows(awkward_dir, name) for name in INPUT_SCHEMAS}
    tables["ip_ranges"] = [row | {"city": "Renamed"} for row in tables["ip_ranges"]]
    tables["product_details"] = [
        row | {"sku": "new"} for row in tables["product_details"][::2]
    ]
    updated_dir = write_tables(tmp_path, **tables)
    end_to_end.run(warehouse, end_to_end.Sources.read(spark, updated_dir))
    (tmp_path / "raw").mkdir()
    assert_lookup_models(
        warehouse, write_expected_raw_tables(updated_dir, tmp_path / "raw")
    )


def write_refreshed_raw_tables(data_dir, output_dir):
    """Write the existing events and the expected refreshed lookups, and return their directory."""
    raw_dir = write_expected_raw_tables(data_dir, output_dir)
    columns = "ip_address, country_code, country_name, region_name, city_name"
    stored_rows = query_duckdb(data_dir, f"SELECT {columns} FROM ({UNIQUE_LOCATIONS})")
    existing_locations = [
        dict(zip(schemas.IP_LOCATIONS.names, row.values())) for row in stored_rows
    ]
    locations_by_ip = {
        row["ip"]: row
        for row in existing_locations + read_table_rows(raw_dir, "ip_locations")
    }
    return write_tables(
        output_dir,
        raw_events=read_table_rows(data_dir, "raw_events"),
        ip_locations=[
            {key: text or "" for key, text in row.items()}
            for row in locations_by_ip.values()
        ],
        product_details=read_table_rows(raw_dir, "product_details"),
        exchange_rates=read_table_rows(data_dir, "exchange_rates"),
    )


def test_sales_join_to_refreshed_locations(spark, sample_dir, tmp_path):
    sales_with_locations_sql = f"""
        SELECT sales.*, country_code, region_name, city_name
        FROM ({FACT_SALES_ORDER}) sales LEFT JOIN ({DIM_LOCATIONS}) USING (location_key)"""
    expected = query_duckdb(
        write_refreshed_raw_tables(sample_dir, tmp_path), sales_with_locations_sql
    )
    assert_same_rows(models.refresh_warehouse_lookups(spark, sample_dir), expected)


def test_refresh_recovers_from_crash(
    spark, warehouse, awkward_dir, tmp_path, monkeypatch
):
    sources = end_to_end.Sources.read(spark, awkward_dir)
    events = register_input(warehouse.raw, awkward_dir, "raw_events")
    lookups = read_input(spark, awkward_dir, "ip_locations"), sources.product_details
    end_to_end.publish_with_lookups(warehouse, events, *lookups, sources.exchange_rates)
    with fail_before_commit(monkeypatch, BatchTable(warehouse.raw, "ip_locations")):
        with pytest.raises(PowerCut):
            end_to_end.refresh_lookups(warehouse, sources)
    end_to_end.refresh_lookups(warehouse, sources)
    assert_lookup_models(warehouse, write_refreshed_raw_tables(awkward_dir, tmp_path))
    assert len(list(to_local_path(warehouse.landing).rglob("snapshot-*"))) == 4


def test_load_export_mismatch_blocks_publishing(spark, warehouse, awkward_dir):
    unexpected_file = to_local_path(warehouse.landing) / "processed/summary/stray.jsonl"
    unexpected_file.parent.mkdir(parents=True)
    unexpected_file.write_text('{"_id": "from-elsewhere"}\n')
    with pytest.raises(end_to_end.LoadMismatchError, match="summary"):
        end_to_end.run(warehouse, end_to_end.Sources.read(spark, awkward_dir))
    assert not spark.catalog.databaseExists(warehouse.marts.name)


def write_event_docs(output_dir, texts):
    lines = [{"line_no": line_no, "doc": text} for line_no, text in enumerate(texts)]
    return write_tables(output_dir, event_docs=lines)


def test_run_avoids_extra_event_scans_for_row_counts_and_dates(
    spark, warehouse, tmp_path
):
    texts = [json.dumps({"_id": str(i), "time_stamp": i}) for i in range(1000)]
    sources = end_to_end.Sources.read(spark, write_event_docs(tmp_path, texts))
    with task_metrics(spark, tmp_path) as tasks:
        end_to_end.run(warehouse, sources)
    scan_budget = {
        "screen": 2,
        "enrich": 2,
        "export": 1,
        "load": 3,
        "verify": 2,
        "model": 5,
    }
    rows_read = sum(task["Input Metrics"]["Records Read"] for task in tasks)
    assert rows_read // len(texts) <= sum(scan_budget.values())


# Synthetic test data: null and malformed lines, duplicate IDs, and invalid or boundary timestamps.
EDGE_CASE_TIMESTAMPS = [
    None,
    "",
    "soon",
    -1,
    0,
    86_399,
    86_400,
    9_999_999_999,
    10_000_000_000,
]
EDGE_CASE_LINES = [None, "", "junk", "{}", '{"_id": null, "collection": null}'] + [
    json.dumps({"_id": "a", "time_stamp": timestamp})
    for timestamp in EDGE_CASE_TIMESTAMPS
]


@pytest.mark.parametrize("texts", [[], EDGE_CASE_LINES * 2], ids=["empty", "odd"])
def test_row_counts_and_dim_date_for_empty_and_edge_case_dumps(
    spark, warehouse, tmp_path, texts
):
    end_to_end.run(
        warehouse, end_to_end.Sources.read(spark, write_event_docs(tmp_path, texts))
    )
    documents = [json.loads(text) for text in texts if text and text.startswith("{")]
    raw_dir = write_tables(
        tmp_path, raw_events=map(plain_documents.raw_event, documents)
    )
    assert_same_rows(
        Table(warehouse.marts, "dim_date").read(), query_duckdb(raw_dir, DIM_DATE)
    )
    assert_same_rows(
        star.describe_published_models(warehouse),
        query_duckdb(raw_dir, PUBLISHED_MODELS),
    )


@pytest.mark.parametrize(
    "part, complaint",
    [
        ('{"_id": "a", "collection": "other"}', "event kind counts differ"),
        ('{"_id": "a", "option": 1}', "1 rows exported, 0 loaded"),
        ('{"_id": "a"}\n{"_id": "a"}', "1 rows exported, 2 loaded"),
    ],
)
def test_reconciliation_distinguishes_missing_extra_and_changed_events(
    spark, warehouse, tmp_path, part, complaint
):
    # Simulate a completed export part file that does not match the dump.
    part_file = (
        to_local_path(warehouse.landing) / "processed/summary/summary_part_0001.jsonl"
    )
    part_file.parent.mkdir(parents=True)
    part_file.write_text(part)
    sources = end_to_end.Sources.read(
        spark, write_event_docs(tmp_path, ['{"_id": "a"}'])
    )
    with pytest.raises(end_to_end.LoadMismatchError, match=complaint):
        end_to_end.run(warehouse, sources)
