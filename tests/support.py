"""Test helpers for building small inputs and comparing results."""

import json
import math
from contextlib import contextmanager
from datetime import datetime, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from clickmart.operators.staging import stage_events
from clickmart.sources.files import Folder
from clickmart.sources.inputs import INPUT_SCHEMAS


def make_arrow_table(table_name, rows):
    """Build an Arrow table from dicts using an input table's schema. Missing keys become null."""
    return pa.Table.from_pylist(list(rows), to_arrow_schema(INPUT_SCHEMAS[table_name]))


def make_df(spark, table_name, rows):
    """Build a DataFrame from dicts using an input table's schema."""
    return spark.createDataFrame(make_arrow_table(table_name, rows))


def make_raw_event(event_id, kind, second, **fields):
    """Build a raw event row whose array fields default to empty."""
    time_stamp = None if second is None else str(second)
    required = {"_id": event_id, "collection": kind, "time_stamp": time_stamp}
    return {"option": [], "cart_products": [], **required, **fields}


def make_staged_events(spark, raw_events):
    """Build a DataFrame of staged events from raw event dicts."""
    return stage_events(make_df(spark, "raw_events", raw_events))


def write_tables(data_dir, **tables):
    """Write all input tables to a directory as Parquet. Omitted tables are written empty."""
    for name in INPUT_SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), f"{data_dir}/{name}.parquet"
        )
    return str(data_dir)


def read_table_rows(data_dir, table_name):
    """Read an input table as a list of dicts."""
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def query_duckdb(data_dir, query):
    """Run a DuckDB query against the input tables in `data_dir` and return the rows as dicts."""
    with duckdb.connect() as connection:
        for name in INPUT_SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        result = connection.sql(query)
        return [dict(zip(result.columns, row)) for row in result.fetchall()]


def collect_dicts(df):
    """Collect a DataFrame's rows as dicts."""
    return df.toArrow().to_pylist()


def _normalize_rows(rows):
    def normalize_value(value):
        if isinstance(value, datetime) and value.tzinfo:
            return value.astimezone(timezone.utc).replace(tzinfo=None)
        return value

    def sort_key(row):
        non_floats = [repr(value) for value in row if not isinstance(value, float)]
        return non_floats, [value for value in row if isinstance(value, float)]

    values = (row.values() if isinstance(row, dict) else row for row in rows)
    return sorted((tuple(map(normalize_value, row)) for row in values), key=sort_key)


def _is_close(one, other):
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-12)
    return one == other


def assert_same_rows(actual, expected):
    """Assert that a DataFrame matches the expected dicts, tuples or DataFrame.

    Row order is ignored, but duplicate counts must match.
    """
    expected = (
        collect_dicts(expected) if isinstance(expected, DataFrame) else list(expected)
    )
    if expected and isinstance(expected[0], dict):
        assert actual.columns == list(expected[0])
    actual_rows = _normalize_rows(collect_dicts(actual))
    expected_rows = _normalize_rows(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        is_same = len(actual_row) == len(expected_row) and all(
            map(_is_close, actual_row, expected_row)
        )
        assert is_same, f"got {actual_row}, expected {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"got {len(actual_rows)} rows, expected {len(expected_rows)}"


def to_local_path(uri):
    """Convert a `file:` URI to a local path."""
    return Path(uri.removeprefix("file:"))


def list_data_files(path, pattern="part-*"):
    """Map each matching file under `path` to its modification time."""
    return {
        file: file.stat().st_mtime_ns for file in to_local_path(path).rglob(pattern)
    }


def get_executed_plan(df):
    """Run a query and return its final physical plan."""
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    return plan.partition("== Initial Plan ==")[0]


def with_read_counter(df, column):
    """Return an instrumented DataFrame and an accumulator counting values read from `column`."""
    read_counter = df.sparkSession.sparkContext.accumulator(0)

    @F.udf(df.schema[column].dataType)
    def count_read(value):
        read_counter.add(1)
        return value

    return df.withColumn(column, count_read(column)), read_counter


@contextmanager
def settings(spark, values):
    """Temporarily override Spark session configuration."""
    original_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def task_metrics(spark, log_dir):
    """Yield a list that is populated on exit with the metrics of tasks run in the block.

    The Spark event log is written to `log_dir`, which must not already contain one.
    """
    jvm = spark._jvm
    spark_context = spark._jsc.sc()
    metrics = []
    log_conf = spark_context.getConf()
    for name in ("compress", "rolling.enabled"):
        log_conf.set(f"spark.eventLog.{name}", "false")
    log_uri = jvm.java.net.URI(log_dir.as_uri())
    hadoop_conf = spark_context.hadoopConfiguration()
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events", jvm.scala.Option.empty(), log_uri, log_conf, hadoop_conf
    )
    listener.start()
    spark_context.addSparkListener(listener)
    try:
        yield metrics
    finally:
        spark_context.listenerBus().waitUntilEmpty()
        spark_context.removeSparkListener(listener)
        listener.stop()
    with open(log_dir / "events") as log_file:
        metrics.extend(
            filter(None, (json.loads(line).get("Task Metrics") for line in log_file))
        )


class PowerCut(Exception):
    """Raised to simulate a job crash."""


@contextmanager
def _inject_commit_failure(monkeypatch, table, commits):
    original_write_text = Folder.write_text

    def failing_write_text(folder, name, text):
        if commits or folder.path != table.path:
            original_write_text(folder, name, text)
        if folder.path == table.path:
            raise PowerCut

    with monkeypatch.context() as patch:
        patch.setattr(Folder, "write_text", failing_write_text)
        yield


def fail_before_commit(monkeypatch, table):
    """Make batch table writes fail after writing their data files but before committing."""
    return _inject_commit_failure(monkeypatch, table, commits=False)


def fail_after_commit(monkeypatch, table):
    """Make batch table writes fail after committing but before returning to the caller."""
    return _inject_commit_failure(monkeypatch, table, commits=True)
