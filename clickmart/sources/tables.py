"""Parquet tables with three write modes: replace, append and upsert.

The files are the source of truth and the catalog entry is derived from them, so a job can be
restarted in a new session without a metastore. Each table supports one writer at a time.
"""

import json
import logging
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from clickmart.sources.files import Folder

log = logging.getLogger(__name__)

_BATCH_FIELD = StructField("batch", LongType())


@dataclass(frozen=True)
class Namespace:
    """A database in the catalog and the folder that holds its tables."""

    spark: SparkSession
    name: str
    path: str

    def create(self) -> None:
        """Create the database if it does not exist."""
        if not self.spark.catalog.databaseExists(self.name):
            self.spark.sql(
                f"CREATE DATABASE IF NOT EXISTS {self.name} LOCATION :path",
                {"path": self.path},
            )

    def publish_view(self, name: str, query: str) -> DataFrame:
        """Create or replace a view and return it as a DataFrame."""
        self.create()
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.name}.{name} AS {query}")
        return self.spark.table(f"{self.name}.{name}")

    def attach(self, name: str, path: str, schema: StructType) -> str:
        """Register an external Parquet table if it does not exist and return its qualified name."""
        self.create()
        full_name = f"{self.name}.{name}"
        if not self.spark.catalog.tableExists(full_name):
            location = Folder(self.spark, path).path
            self.spark.catalog.createTable(full_name, location, "parquet", schema)
        return full_name


def _create_observed_writer(
    df: DataFrame, uncounted_df: DataFrame | None = None
) -> tuple[DataFrameWriter, Observation]:
    observation = Observation()
    df = df.observe(observation, F.count("*").alias("rows"))
    if uncounted_df is not None:
        df = df.unionByName(uncounted_df, allowMissingColumns=True)
    return df.write.format("parquet").mode("overwrite"), observation


def _validate_catalog_location(
    spark: SparkSession, name: str, table_path: str
) -> str | None:
    """Return the table's catalog location, or None if it is not registered.

    Replacing an entry can delete its data, so raise ValueError unless it is an external table
    under `table_path`.
    """
    if not spark.catalog.tableExists(name):
        return None
    entry = json.loads(spark.sql(f"DESCRIBE TABLE EXTENDED {name} AS JSON").first()[0])
    location = (
        Folder(spark, entry["location"]).path if entry["type"] == "EXTERNAL" else ""
    )
    if not f"{location}/".startswith(f"{table_path}/"):
        raise ValueError(
            f"{name} is not this warehouse's table; choose another database prefix"
        )
    return location


def _list_path_numbers(folder: Folder, pattern: str) -> list[int]:
    """Return the last number in each matching path, in ascending order."""
    return sorted(int(re.findall(r"\d+", path)[-1]) for path in folder.find(pattern))


def _partition_literal(path_value: str) -> str:
    return (
        "NULL"
        if path_value == "__HIVE_DEFAULT_PARTITION__"
        else repr(unquote(path_value))
    )


class Table:
    """A derived table that is fully refreshed on every run.

    Each write goes to a new `version-<n>` folder and is committed by writing a schema file next to
    it. The previous version stays readable until then, even if the write fails.
    """

    def __init__(self, namespace: Namespace, name: str):
        self.namespace = namespace
        self.name = f"{namespace.name}.{name}"
        self.path = f"{namespace.path}/{name}"
        self._folder = Folder(namespace.spark, self.path)

    def replace(self, df: DataFrame) -> int:
        """Replace the table's contents with `df` and return the number of rows written."""
        spark = self.namespace.spark
        schema = df.schema.toNullable()
        catalog_location = _validate_catalog_location(spark, self.name, self.path)
        version = f"version-{max(self._versions(), default=0) + 1}"
        writer, observation = _create_observed_writer(df)
        writer.save(f"{self.path}/{version}")
        self._folder.write_text(f"{version}.json", schema.json())

        sql_args = {"path": f"{self.path}/{version}"}
        if catalog_location and spark.table(self.name).schema == schema:
            spark.sql(f"ALTER TABLE {self.name} SET LOCATION :path", sql_args)
        else:
            self.namespace.create()
            spark.sql(f"DROP TABLE IF EXISTS {self.name}")
            create_sql = f"CREATE TABLE {self.name} ({schema.toDDL()}) USING parquet LOCATION :path"
            spark.sql(create_sql, sql_args)
        row_count = observation.get["rows"]
        log.info("%s: %d rows", self.name, row_count)
        return row_count

    def store(self, df: DataFrame) -> DataFrame:
        """Replace the table and read it back."""
        self.replace(df)
        return self.read()

    def read(self) -> DataFrame:
        """Return a snapshot of the latest committed version. Later writes are not visible."""
        if not (versions := self._versions()):
            raise FileNotFoundError(f"nothing has been written to {self.path}")
        version = f"version-{versions[-1]}"
        schema = StructType.fromJson(
            json.loads(self._folder.read_text(f"{version}.json"))
        )
        return self.namespace.spark.read.schema(schema).parquet(
            f"{self.path}/{version}"
        )

    def _versions(self) -> list[int]:
        return _list_path_numbers(self._folder, "version-*.json")


class BatchTable:
    """A table written in numbered batches, each committed atomically.

    A plain Parquet append can fail partway through. Here each write goes to its own folder,
    `generation-<g>/batch=<n>`, and is committed by writing its schema under `_commits`. Appends
    extend the current generation; `replace` starts a new one and leaves the old one readable.
    Once the table has `compact_after` batches, the next append also starts a new generation,
    compacting them into one batch.

    Writes are idempotent when the caller, such as a streaming query, supplies its own batch IDs:
    an ID that is already committed is skipped.
    """

    def __init__(
        self,
        namespace: Namespace,
        name: str,
        partition_by: Sequence[str] = (),
        compact_after: int = 512,
    ):
        self.namespace = namespace
        self.name = f"{namespace.name}.{name}"
        self.path = f"{namespace.path}/{name}"
        self._partition_by = list(partition_by)
        self._compact_after = compact_after
        self._folder = Folder(namespace.spark, self.path)
        self._published: set[int] = set()

    def batches(self) -> list[int]:
        """Return the current generation's committed batch IDs. The first is the generation ID."""
        for generation in reversed(_list_path_numbers(self._folder, "generation-*")):
            if batch_ids := _list_path_numbers(
                self._folder, self._commit_file(generation, "*")
            ):
                return batch_ids
        return []

    def next_batch(self) -> int:
        """Return the highest committed batch ID plus one, or 0 if there is none."""
        return max(self.batches(), default=-1) + 1

    def exists(self) -> bool:
        """Return whether any batch has been committed."""
        return bool(self.batches())

    def schema(self) -> StructType:
        """Return the table schema, taken from the latest batch."""
        return self._schema(self._require_batches())

    def read(self, with_batch: bool = False) -> DataFrame:
        """Return a snapshot, optionally with the `batch` column. Later writes are not visible."""
        batch_ids = self._require_batches()
        schema = self._schema(batch_ids)
        df = (
            self.namespace.spark.read.schema(StructType([*schema, _BATCH_FIELD]))
            .option("basePath", f"{self.path}/generation-{batch_ids[0]}")
            .parquet(
                *[
                    f"{self.path}/{self._batch_folder(batch_ids[0], n)}"
                    for n in batch_ids
                ]
            )
        )
        return (
            df.select(*schema.names, "batch") if with_batch else df.select(schema.names)
        )

    def append(self, df: DataFrame, batch: int | None = None) -> int:
        """Append `df` and return the number of rows written."""
        return self._write(df, batch, extend=True)

    def replace(self, df: DataFrame, batch: int | None = None) -> int:
        """Replace the table's contents with `df`, which may be derived from the table itself."""
        return self._write(df, batch, extend=False)

    def publish(self) -> DataFrame:
        """Sync the catalog entry with the committed batches and return the catalog table.

        Unlike `read`, the result lists files only for the partitions that a query needs.
        """
        spark = self.namespace.spark
        batch_ids = self._require_batches()
        location = f"{self.path}/generation-{batch_ids[0]}"
        schema = StructType([*self._schema(batch_ids), _BATCH_FIELD]).toNullable()
        location_matches = (
            _validate_catalog_location(spark, self.name, self.path) == location
        )
        if not location_matches or set(spark.table(self.name).columns) != set(
            schema.names
        ):
            self.namespace.create()
            spark.sql(f"DROP TABLE IF EXISTS {self.name}")
            spark.sql(
                f"CREATE TABLE {self.name} ({schema.toDDL()}) USING parquet "
                f"PARTITIONED BY ({', '.join(['batch', *self._partition_by])}) LOCATION :path",
                {"path": location},
            )
            self._published.clear()
        # Add partitions explicitly: recovering them from disk would expose uncommitted batches.
        new_ids = [batch for batch in batch_ids if batch not in self._published]
        if clauses := [
            clause
            for n in new_ids
            for clause in self._partition_clauses(batch_ids[0], n)
        ]:
            spark.sql(f"ALTER TABLE {self.name} ADD IF NOT EXISTS {' '.join(clauses)}")
        self._published.update(new_ids)
        return spark.table(self.name)

    def _partition_clauses(self, generation: int, batch: int) -> Iterator[str]:
        partition_glob = "".join(f"/{name}=*" for name in self._partition_by)
        for folder in self._folder.find(
            self._batch_folder(generation, batch) + partition_glob
        ):
            partition_values = (
                segment.split("=", 1) for segment in folder.split("/")[1:]
            )
            spec = [
                f"{name} = {_partition_literal(value)}"
                for name, value in partition_values
            ]
            yield f"PARTITION ({', '.join(spec)})"

    def _require_batches(self) -> list[int]:
        if batch_ids := self.batches():
            return batch_ids
        raise FileNotFoundError(f"nothing has been written to {self.path}")

    @staticmethod
    def _batch_folder(generation: int, batch: int) -> str:
        return f"generation-{generation}/batch={batch}"

    @staticmethod
    def _commit_file(generation: int, batch: int | str) -> str:
        return f"generation-{generation}/_commits/{batch}.json"

    def _schema(self, batch_ids: list[int]) -> StructType:
        schema_json = self._folder.read_text(
            self._commit_file(batch_ids[0], batch_ids[-1])
        )
        return StructType.fromJson(json.loads(schema_json))

    def _write(self, df: DataFrame, batch: int | None, extend: bool) -> int:
        _validate_catalog_location(self.namespace.spark, self.name, self.path)
        batch_ids = self.batches()
        next_batch_id = batch_ids[-1] + 1 if batch_ids else 0
        batch_id = next_batch_id if batch is None else batch
        if batch_id < next_batch_id:
            self.publish()
            return 0
        extend = extend and bool(batch_ids)
        to_compact_df = (
            self.read() if extend and len(batch_ids) >= self._compact_after else None
        )
        extend = extend and to_compact_df is None
        generation = batch_ids[0] if extend else batch_id
        writer, observation = _create_observed_writer(df, to_compact_df)
        # Static overwrite clears any partial output a failed attempt left in this batch's folder.
        writer.option("partitionOverwriteMode", "static").partitionBy(
            self._partition_by
        )
        writer.save(f"{self.path}/{self._batch_folder(generation, batch_id)}")
        row_count = observation.get["rows"]
        # Don't commit an empty append without a batch ID, so idle runs do not accumulate batches.
        if row_count or not extend or batch is not None:
            self._folder.write_text(
                self._commit_file(generation, batch_id), df.schema.json()
            )
        self.publish()
        return row_count


class UpsertTable:
    """A merge-on-read table with one row per key, where write cost scales with the changed rows.

    Changes are appended to `<name>_changes`, and the view `<name>` shows the latest row for each
    key. Every `compact_after` batches the changes are compacted into one batch, which bounds both
    the file count and the number of versions per key.
    """

    def __init__(
        self,
        namespace: Namespace,
        name: str,
        key: Sequence[str],
        compact_after: int = 32,
    ):
        self._changes = BatchTable(
            namespace, f"{name}_changes", compact_after=compact_after
        )
        self._view = name
        self._key = list(key)
        self._compact_after = compact_after
        self.namespace = namespace
        self.name = f"{namespace.name}.{name}"
        self.path = self._changes.path

    def exists(self) -> bool:
        """Return whether any batch has been committed."""
        return self._changes.exists()

    def holds(self, batch: int) -> bool:
        """Return whether the given batch has already been committed."""
        return batch < self._changes.next_batch()

    def read(self) -> DataFrame:
        """Return the current row for each key."""
        if len(self._changes.batches()) == 1:
            return self._changes.read().where("NOT deleted").drop("deleted")
        return self._latest(self._changes.read(with_batch=True))

    def read_matching(self, other: DataFrame, on: list[Column]) -> DataFrame:
        """Return the current rows that match `other`. Join conditions must use only key columns.

        Unmatched rows are filtered out during the scan, before the deduplication shuffle.
        """
        return self._latest(
            self._changes.read(with_batch=True).join(other, on, "left_semi")
        )

    def upsert(self, df: DataFrame, batch: int) -> None:
        """Upsert one batch of rows, which must have unique keys. Replaying a batch is a no-op.

        A row whose optional `deleted` column is true is a tombstone that deletes its key.
        """
        if "deleted" not in df.columns:
            df = df.withColumn("deleted", F.lit(False))
        if len(self._changes.batches()) < self._compact_after:
            self._changes.append(df, batch)
        else:
            existing_df = self._changes.read(with_batch=True)
            latest_df = self._latest(
                df.withColumn("batch", F.lit(batch)).unionByName(existing_df)
            )
            self._changes.replace(latest_df.withColumn("deleted", F.lit(False)), batch)
        if not self.namespace.spark.catalog.tableExists(self.name):
            self.namespace.publish_view(
                self._view, self._latest_query(self._changes.name)
            )

    def _latest(self, changes_df: DataFrame) -> DataFrame:
        return changes_df.sparkSession.sql(
            self._latest_query("{changes}"), changes=changes_df
        )

    def _latest_query(self, changes_table: str) -> str:
        return f"""
            SELECT * EXCEPT (batch, deleted, age)
            FROM (
                SELECT *, row_number() OVER (
                    PARTITION BY {", ".join(self._key)} ORDER BY batch DESC
                ) AS age
                FROM {changes_table}
            )
            WHERE age = 1 AND NOT deleted
        """
