"""Test that streaming results match batch results across micro-batches, crashes and restarts."""

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from clickmart import kinds
from clickmart.operators import exploration
from clickmart.operators.staging import stage_events
from clickmart.plans.sales_fact import SalesFact
from clickmart.queries import models_sql, streams_sql
from clickmart.queries.common import read_documents
from clickmart.sources.inputs import read_input, stream_input
from clickmart.streaming import ingest, marts
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    fail_after_commit,
    fail_before_commit,
    make_raw_event,
    settings,
    query_duckdb,
    read_table_rows,
)


class MicroBatchSource:
    """A streaming file source for tests, where each delivered file becomes one micro-batch."""

    def __init__(self, spark, folder, name):
        self._name = name
        self._files = folder / f"{name}.parquet"
        self._files.mkdir()
        self.stream = stream_input(spark, str(folder), name, files_per_batch=1)

    def deliver(self, rows):
        file_index = len(list(self._files.iterdir()))
        pq.write_table(
            make_arrow_table(self._name, rows), self._files / f"{file_index}.parquet"
        )


@pytest.fixture(autouse=True)
def few_state_partitions(spark):
    with settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield


@pytest.fixture
def run_roughly(spark, awkward_dir, tmp_path, monkeypatch):
    """Run a job over three micro-batches, failing the second once before and once after commit.

    The batches overlap when the input is ``raw_events``.
    """

    def run_with_failures(start_query, table, name="raw_events"):
        source = MicroBatchSource(spark, tmp_path, name)
        rows = read_table_rows(awkward_dir, name)
        overlap = 100 if name == "raw_events" else 0
        source.deliver(rows[:200])
        start_query(source.stream).awaitTermination()
        first_batch_df = table.read()
        assert first_batch_df.count() > 0

        source.deliver(rows[200 - overlap : 400])
        with fail_before_commit(monkeypatch, table):
            with pytest.raises(StreamingQueryException, match="PowerCut"):
                start_query(source.stream).awaitTermination()
        assert_same_rows(table.read(), first_batch_df)
        with fail_after_commit(monkeypatch, table):
            with pytest.raises(StreamingQueryException, match="PowerCut"):
                start_query(source.stream).awaitTermination()

        source.deliver(rows[400 - overlap :])
        start_query(source.stream).awaitTermination()
        return table.read()

    return run_with_failures


def test_hourly_activity(run_roughly, warehouse, awkward_dir):
    result_df = run_roughly(
        lambda stream: marts.count_hourly_activity(stage_events(stream), warehouse),
        marts.hourly_activity_table(warehouse),
    )
    assert_same_rows(result_df, query_duckdb(awkward_dir, streams_sql.HOURLY_ACTIVITY))


def test_customers(run_roughly, warehouse, awkward_dir):
    result_df = run_roughly(
        lambda stream: marts.upsert_customers(stage_events(stream), warehouse),
        marts.customers_table(warehouse),
    )
    assert_same_rows(result_df, query_duckdb(awkward_dir, models_sql.CURRENT_CUSTOMERS))


def test_sessions(run_roughly, warehouse, awkward_dir):
    result_df = run_roughly(
        lambda stream: marts.track_sessions(stage_events(stream), warehouse),
        marts.sessions_table(warehouse),
    )
    assert_same_rows(result_df, query_duckdb(awkward_dir, streams_sql.LIVE_SESSIONS))


def test_sales_fact(run_roughly, warehouse, awkward_dir):
    fact = SalesFact.from_inputs(warehouse, awkward_dir)
    result_df = run_roughly(
        lambda stream: marts.append_sales(stage_events(stream), fact), fact.table
    )
    assert_same_rows(
        result_df, query_duckdb(awkward_dir, models_sql.FACT_SALES_PARTITIONED)
    )


def test_schema_drift(spark, run_roughly, warehouse, awkward_dir):
    result_df = run_roughly(
        lambda stream: ingest.monitor_schema_drift(stream, warehouse),
        ingest.field_types_table(warehouse),
        "event_docs",
    )
    expected_df = exploration.field_types(read_documents(spark, awkward_dir))
    assert_same_rows(result_df.drop("declared"), expected_df)


def test_each_new_ip_is_geolocated_once(
    spark, warehouse, awkward_dir, tmp_path, monkeypatch
):
    source = MicroBatchSource(spark, tmp_path, "raw_events")
    table = ingest.new_locations_table(warehouse)
    known_ips_df = spark.sql("SELECT '10.1.0.1' AS ip")
    ip_ranges_df = read_input(spark, awkward_dir, "ip_ranges")

    def process_batch(*ips):
        source.deliver({"ip": ip} for ip in ips)
        ingest.geolocate_new_ips(
            source.stream, known_ips_df, ip_ranges_df, warehouse
        ).awaitTermination()

    process_batch("10.1.0.1", "10.1.0.2", "10.1.0.2", "junk", None)
    with fail_before_commit(monkeypatch, table), pytest.raises(StreamingQueryException):
        process_batch("10.1.0.2", "10.1.0.3")
    process_batch("10.1.0.3", "1.1.1.1")
    expected = [("10.1.0.2", "XB"), ("10.1.0.3", "XB"), ("1.1.1.1", "-")]
    assert_same_rows(table.read().select("ip", "country_code"), expected)


def test_late_event_merges_two_sessions(spark, warehouse, tmp_path):
    source = MicroBatchSource(spark, tmp_path, "raw_events")

    def sessionize_batch(*timestamps):
        source.deliver(
            make_raw_event(f"e{ts}", kinds.SEARCH, ts, device_id="d")
            for ts in timestamps
        )
        marts.track_sessions(stage_events(source.stream), warehouse).awaitTermination()
        return spark.table(marts.sessions_table(warehouse).name).selectExpr(
            "unix_seconds(session_start)", "unix_seconds(session_end)", "event_count"
        )

    assert_same_rows(
        sessionize_batch(0, 3600, 5401), [(0, 0, 1), (3600, 3600, 1), (5401, 5401, 1)]
    )
    assert_same_rows(sessionize_batch(1800, 0), [(0, 3600, 3), (5401, 5401, 1)])
