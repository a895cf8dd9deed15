"""Tests for writing tables and intermediate results."""

from datetime import date
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from clickmart.operators.pricing import purchase_rows
from clickmart.plans.sales_fact import SalesFact
from clickmart.queries.common import read_events
from clickmart.queries.models_sql import FACT_SALES_PARTITIONED
from clickmart.sources.scratch import Scratch, get_checkpoint_dir
from clickmart.sources.tables import BatchTable, Table, UpsertTable
from clickmart.sources.warehouse import Warehouse
from tests.support import (
    PowerCut,
    assert_same_rows,
    list_data_files,
    fail_before_commit,
    get_executed_plan,
    to_local_path,
    query_duckdb,
)


def test_batch_append_is_atomic(spark, warehouse, monkeypatch):
    table = BatchTable(warehouse.raw, "numbers")
    table.append(spark.range(2))
    with fail_before_commit(monkeypatch, table), pytest.raises(PowerCut):
        table.append(spark.range(50, 90))
    assert_same_rows(table.read(), [(0,), (1,)])
    table.publish()
    assert spark.table(table.name).count() == 2
    table.append(spark.range(2, 3))
    assert_same_rows(spark.table(table.name), [(0, 0), (1, 0), (2, 1)])


def test_append_with_batch_id_is_idempotent(spark, warehouse):
    table = BatchTable(warehouse.raw, "numbers")
    assert [table.append(spark.range(3), batch_id) for batch_id in (0, 0, 1, 1)] == [
        3,
        0,
        3,
        0,
    ]
    assert table.read().count() == 6


def test_replace_accepts_rows_derived_from_same_table(spark, warehouse):
    table = BatchTable(warehouse.raw, "numbers")
    table.append(spark.range(2))
    table.replace(table.read().selectExpr("string(id + 1) AS id"))
    assert_same_rows(spark.table(table.name).select("id"), [("1",), ("2",)])


@pytest.mark.parametrize("kind", [Table, BatchTable])
def test_failed_replace_preserves_existing_rows(spark, warehouse, kind):
    table = kind(warehouse.marts, "numbers")
    table.replace(spark.range(3))
    with pytest.raises(Exception, match="disk full"):
        table.replace(
            spark.range(9).selectExpr("if(id < 8, id, raise_error('disk full')) AS id")
        )
    assert table.read().count() == spark.table(table.name).count() == 3
    table.replace(table.read().selectExpr("string(id) AS name").limit(2))
    assert (
        table.read().count()
        == spark.table(table.name).dropna(subset="name").count()
        == 2
    )


def test_compaction_limits_active_batch_count(spark, warehouse):
    table = BatchTable(warehouse.raw, "numbers", compact_after=2)
    for batch in range(5):
        assert [
            table.append(spark.range(batch, batch + 1), batch) for _ in range(2)
        ] == [1, 0]
        assert len(table.batches()) <= 2
    assert table.append(spark.range(9), batch=1) == 0
    assert_same_rows(spark.table(table.name).select("id"), spark.range(5))


def test_tables_can_be_reopened_without_catalog_entries(spark, warehouse):
    Table(warehouse.marts, "replaced").replace(spark.range(5))
    BatchTable(warehouse.marts, "appended").append(spark.range(5))
    reopened = Warehouse(
        spark, warehouse.root, prefix=f"{warehouse.marts.name}_reopened_"
    ).marts
    assert Table(reopened, "replaced").read().count() == 5
    assert Table(reopened, "replaced").store(spark.range(1)).count() == 1
    BatchTable(reopened, "appended").append(spark.range(1))
    assert spark.table(f"{reopened.name}.appended").count() == 6


def test_upserts_and_deletes_survive_compaction(spark, warehouse):
    table = UpsertTable(warehouse.marts, "latest", ["k"], compact_after=2)
    expected = {}
    changes = [("a", 1), (None, 2), ("a", None), (None, 3), ("a", 4)]
    for batch_id, (key, value) in enumerate(changes):
        change_df = spark.sql(
            "SELECT string(:k) AS k, int(:v) AS v, :v IS NULL AS deleted",
            {"k": key, "v": value},
        )
        table.upsert(change_df, batch_id)
        table.upsert(change_df, batch_id)
        expected[key] = value
        active_rows = [item for item in expected.items() if item[1] is not None]
        assert_same_rows(spark.table(table.name), active_rows)
    assert_same_rows(table.read(), active_rows)


@pytest.mark.parametrize("kind", [Table, BatchTable])
def test_replace_rejects_table_not_owned_by_warehouse(spark, warehouse, kind):
    table = kind(warehouse.marts, "taken")
    warehouse.marts.create()
    spark.range(3).write.saveAsTable(table.name)
    with pytest.raises(ValueError, match="not this warehouse's table"):
        table.replace(spark.range(1))
    assert spark.table(table.name).count() == 3


@pytest.mark.parametrize("kind", [Table, BatchTable])
def test_warehouse_path_supports_special_characters(spark, tmp_path, kind):
    marts = Warehouse(
        spark, f"{tmp_path}/it's 100% é", prefix=f"{kind.__name__}_"
    ).marts
    for row_count in (1, 2):
        kind(marts, "numbers").replace(spark.range(row_count))
    assert kind(marts, "numbers").read().count() == 2
    assert spark.table(f"{marts.name}.numbers").count() == 2


def test_database_prefix_must_be_valid_identifier(spark, tmp_path):
    with pytest.raises(ValueError, match="prefix"):
        Warehouse(spark, str(tmp_path), prefix="a; b")


def test_scratch_uses_checkpoint_dir_and_removes_only_its_own_files(spark):
    other_scratch = Scratch(spark)
    other_scratch.save(spark.range(1))
    with Scratch(spark) as scratch:
        assert scratch.save_measured(spark.range(3), F.count("*"), F.max("id"))[1:] == (
            3,
            2,
        )
    assert str(to_local_path(scratch.path).parent) == spark.conf.get(
        "spark.checkpoint.dir"
    )
    assert other_scratch.exists() and not scratch.exists()


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=context))


def test_sales_fact_is_partitioned_clustered_and_replaced(spark, awkward_dir):
    fact = SalesFact.from_inputs(Warehouse.scratch(spark), awkward_dir)
    purchases_df = purchase_rows(read_events(spark, awkward_dir))
    assert (
        fact.rebuild(purchases_df)
        == fact.rebuild(purchases_df)
        == fact.table.read().count()
    )

    single_day_df = fact.table.read().where("event_date = '2024-01-22'")
    assert (
        "event_date"
        in get_executed_plan(single_day_df).partition("PartitionFilters: [")[2][:30]
    )
    for file in list_data_files(fact.table.path):
        key_rows = (
            pq.ParquetFile(file).read(["customer_key", "product_key"]).to_pylist()
        )
        sort_keys = [tuple(key or "" for key in row.values()) for row in key_rows]
        assert sort_keys == sorted(sort_keys)


def test_merge_appends_only_new_purchases_to_their_date_partitions(
    spark, awkward_dir, monkeypatch
):
    fact = SalesFact.from_inputs(Warehouse.scratch(spark), awkward_dir)
    purchases_df = purchase_rows(read_events(spark, awkward_dir))
    expected = query_duckdb(awkward_dir, FACT_SALES_PARTITIONED)
    late_id = next(
        row["event_id"] for row in expected if row["event_date"] == date(2024, 1, 22)
    )
    fact.merge(purchases_df.where(purchases_df.event_id != late_id))
    before = list_data_files(fact.table.path)

    with fail_before_commit(monkeypatch, fact.table), pytest.raises(PowerCut):
        fact.merge(purchases_df)
    assert fact.merge(purchases_df) > 0
    after = list_data_files(fact.table.path)
    assert before.items() < after.items()
    assert {file.parent.name for file in after.keys() - before.keys()} == {
        "event_date=2024-01-22"
    }

    assert fact.merge(purchases_df) == 0
    assert list_data_files(fact.table.path) == after
    assert_same_rows(fact.table.read(), expected)
    assert spark.table(fact.table.name).count() == len(expected)
