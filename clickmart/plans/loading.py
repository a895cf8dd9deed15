"""Load landing zone files into the raw tables, atomically and exactly once per file name."""

import logging
from collections import Counter
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickmart import schemas
from clickmart.operators import detection, landing
from clickmart.operators.landing import EVENTS_TABLE, FAILED, LOADED, RECOVERED, Routing
from clickmart.plans import snapshots
from clickmart.plans.star import RawTables
from clickmart.session import run_concurrently
from clickmart.sources.files import Folder
from clickmart.sources.jsonl import assign_line_numbers
from clickmart.sources.landing import LandingZone
from clickmart.sources.rates import read_rates_csv
from clickmart.sources.scratch import Scratch, materialize
from clickmart.sources.tables import BatchTable, Table
from clickmart.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


class RawLoader:
    """Loads the raw tables of a `Routing` and records each file's result in `raw.load_log`.

    A load reads and parses its files once, into a staging folder next to the log. It then commits
    their validation results as the next log batch and writes a batch with the same number to each
    raw table. A file cannot be rejected once its result is committed. Every run first completes the
    previous load from its staged lines, so an interruption never loses or duplicates a row.
    """

    def __init__(
        self, warehouse: Warehouse, zone: LandingZone, routing: Routing = Routing()
    ):
        self._spark = warehouse.spark
        self._raw = warehouse.raw
        self._zone = zone
        self._routing = routing
        self.load_log = BatchTable(warehouse.raw, "load_log")
        self.recovery_log = BatchTable(warehouse.raw, "recovery_log")
        self.tables = {name: BatchTable(warehouse.raw, name) for name in routing.tables}
        self._parsed = Folder(self._spark, f"{self.load_log.path}/_parsed")

    def load_all(self) -> Counter[str]:
        """Load every file in the landing zone that has a route and has not been loaded yet."""
        return self._load(self._routed_files())

    def load(self, notifications: DataFrame) -> Counter[str]:
        """Load the unlogged files listed in the `name` column and return file counts by status.

        A file logged as missing or ignored is retried once it exists and has a route.
        """
        with Scratch(self._spark) as scratch:
            file_names = scratch.save(notifications.select("name").distinct())
            files = file_names.join(self._zone.files(file_names), "name", "left")
            return self._load(
                files.withColumn("table_name", self._routing.table_name())
            )

    def unloadable_files(self) -> DataFrame:
        """Return the routed files that fail a dry run, each with its first invalid line."""
        with Scratch(self._spark) as scratch:
            lines = assign_line_numbers(
                self._zone.lines(scratch.save(self._routed_files())), scratch
            )
            return materialize(
                landing.find_invalid_files(landing.parse_lines(lines, self._routing))
            )

    def recover(self, failed_files: DataFrame) -> Counter[str]:
        """Load the files listed in the `name` column line by line, skipping any already loaded.

        Malformed options and carts are repaired. `raw.recovery_log` records the outcome of each
        line and keeps the text of unrecoverable lines.
        """
        self._complete_last_load()
        with Scratch(self._spark) as scratch:
            files = self._routed_files(
                scratch.save(failed_files.select("name").distinct())
            )
            files, file_count = scratch.save_measured(
                self._unsettled(files, F.col("status").isin(LOADED, RECOVERED)),
                F.count("*"),
            )
            if file_count == 0 and self.recovery_log.exists():
                return Counter()
            lines = assign_line_numbers(self._zone.lines(files), scratch)
            repaired = landing.repair_lines(landing.parse_lines(lines, self._routing))
            return self._commit(files, repaired, F.lit(RECOVERED))

    def quarantined_lines(self) -> DataFrame:
        """Return the lines quarantined during recovery, with their original text."""
        entries = self.recovery_log.read().where(F.col("status") == "quarantined")
        return entries.select("name", "line_number", "table_name", "fault", "line")

    def verdicts(self) -> DataFrame:
        """Return the latest load log entry for each file."""
        latest_load = F.max("load_number").over(Window.partitionBy("name"))
        entries = self.load_log.read().withColumn("latest", latest_load)
        return entries.where("load_number = latest").drop("load_number", "latest")

    def failed_files(self) -> DataFrame:
        """Return the files rejected because of an invalid line, with the failure reason."""
        failed = self.verdicts().where(F.col("status") == FAILED)
        return failed.select("name", "table_name", "line_count", "reason")

    def file_results(self) -> DataFrame:
        """Return each logged file with its status and its row count in the raw tables."""
        rows = reduce(
            DataFrame.union,
            [table.read().select("file_name") for table in self.tables.values()],
        )
        row_counts = rows.groupBy(F.col("file_name").alias("name")).count()
        rows_loaded = F.coalesce("count", F.lit(0)).alias("rows_loaded")
        results = self.verdicts().join(row_counts, "name", "left")
        return results.select("name", "table_name", "status", rows_loaded)

    def _routed_files(self, file_names: DataFrame | None = None) -> DataFrame:
        files = self._zone.files(file_names).withColumn(
            "table_name", self._routing.table_name()
        )
        return files.dropna(subset="table_name")

    def _unsettled(self, files: DataFrame, is_processed: Column) -> DataFrame:
        if not self.load_log.exists():
            return files
        logged = self.load_log.read().select(
            F.col("name").alias("logged_name"), "status"
        )
        return files.join(
            logged, [F.col("name") == F.col("logged_name"), is_processed], "left_anti"
        )

    def _load(self, files: DataFrame) -> Counter[str]:
        self._complete_last_load()
        readable = F.isnotnull("table_name") & F.isnotnull("upload_id")
        files = self._unsettled(
            files, F.col("status").isin(LOADED, FAILED, RECOVERED) | ~readable
        )
        with Scratch(self._spark) as scratch:
            files, file_count = scratch.save_measured(files, F.count("*"))
            if file_count == 0 and all(
                table.exists() for table in self.tables.values()
            ):
                return Counter()
            lines = self._zone.lines(files.where(readable)).select("name", "line")
            return self._commit(
                files, landing.parse_lines(lines, self._routing), F.col("status")
            )

    def _commit(
        self, files: DataFrame, parsed: DataFrame, status: Column
    ) -> Counter[str]:
        batch = self.load_log.next_batch()
        staging = Scratch(self._spark, parent=self._parsed.path)
        parsed = staging.save(parsed)
        entries = landing.build_load_log_entries(files, landing.validate_files(parsed))
        load_number = (
            F.lit(batch)
            .cast("bigint")
            .alias("load_number", metadata={"parsed": staging.name})
        )
        self.load_log.append(
            entries.withColumn("status", status).select("*", load_number), batch
        )
        status_counts = self._fill_tables(batch, parsed)
        staging.remove()

        log.info("files by status: %s", dict(status_counts))
        if status_counts[FAILED]:
            log.warning(
                "%d files failed, see %s", status_counts[FAILED], self.load_log.name
            )
        return status_counts

    def _complete_last_load(self) -> None:
        """Resume the last load if the staged lines referenced by its log commit still exist."""
        if self.load_log.exists():
            staging_dir = self.load_log.schema()["load_number"].metadata["parsed"]
            if self._parsed.find(f"{staging_dir}/*/part-*"):
                parsed = self._spark.read.parquet(
                    f"{self._parsed.path}/{staging_dir}/*"
                )
                self._fill_tables(self.load_log.next_batch() - 1, parsed)

    def _fill_tables(self, batch: int, parsed: DataFrame) -> Counter[str]:
        entries = self.load_log.read(with_batch=True)
        entries = entries.where(
            (F.col("batch") == batch) & (F.col("load_number") == batch)
        )
        status_counts, target_tables = Counter(), set()
        for table, status, file_count in (
            entries.groupBy("table_name", "status").count().collect()
        ):
            status_counts[status] += file_count
            if status in (LOADED, RECOVERED):
                target_tables.add(table)
        if status_counts[FAILED]:
            failed_files = entries.where(F.col("status") == FAILED).select("name")
            parsed = parsed.join(failed_files, "name", "left_anti")

        write_tasks = []
        if "line_number" in parsed.columns:
            recovery_entries = landing.recovery_entries(parsed)
            write_tasks.append(
                partial(self.recovery_log.append, recovery_entries, batch)
            )
        # An interrupted load may have used different routing than this loader.
        for name in target_tables | self.tables.keys():
            table = self.tables.get(name) or BatchTable(self._raw, name)
            if table.next_batch() <= (batch if name in target_tables else 0):
                lines = parsed.where(F.col("table_name") == name)
                write_fn = (
                    _append_events
                    if name == EVENTS_TABLE
                    else _append_with_schema_evolution
                )
                write_tasks.append(partial(write_fn, table, lines, batch))
        run_concurrently(self._spark, write_tasks)
        return status_counts


def _append_events(table: BatchTable, parsed: DataFrame, batch: int) -> None:
    table.append(landing.event_rows(parsed), batch)


def _append_with_schema_evolution(
    table: BatchTable, parsed: DataFrame, batch: int
) -> None:
    """Append records using column types inferred from both existing and new rows.

    Rows keep their original text in `record`. When new values change a column's type, the table is
    rebuilt from that text, so an id like '007' is preserved when its column widens to string and
    the result does not depend on how files were batched.
    """
    records = landing.lookup_records(parsed).withColumn(
        "load_number", F.lit(batch).cast("bigint")
    )
    existing_columns = (
        detection.get_detected_columns(table.schema()) if table.exists() else []
    )
    columns = detection.detect_columns(records, existing_columns, reserved=["batch"])
    if all(
        old.data_type == new.data_type for old, new in zip(existing_columns, columns)
    ):
        table.append(detection.with_typed_columns(records, columns), batch)
    else:
        all_records = table.read().select(records.columns).union(records)
        table.replace(detection.with_typed_columns(all_records, columns), batch)


def publish_sources(warehouse: Warehouse) -> RawTables:
    """Publish a `raw.<table>_source` view over each loaded table for downstream models."""
    events_view = _publish_source(
        warehouse, EVENTS_TABLE, schemas.RAW_EVENTS.names, "true"
    )
    return RawTables(events_view, *publish_lookup_sources(warehouse))


def publish_lookup_sources(warehouse: Warehouse) -> list[str]:
    """Publish the location and product source views and return their names.

    The views expose the original values, so models do not depend on inferred types. They exclude
    rows superseded by a snapshot.
    """
    filters = snapshots.build_current_row_filters(
        BatchTable(warehouse.raw, "load_log").read()
    )
    lookup_schemas = {
        "ip_locations": schemas.IP_LOCATIONS,
        "product_details": schemas.PRODUCT_DETAILS,
    }
    return [
        _publish_source(
            warehouse,
            name,
            [f"record['{key}'] AS {key}" for key in schema.names],
            filters[name],
        )
        for name, schema in lookup_schemas.items()
    ]


def _publish_source(
    warehouse: Warehouse, name: str, columns: list[str], condition: str
) -> str:
    table = BatchTable(warehouse.raw, name)
    table.publish()
    query = f"SELECT {', '.join(columns)} FROM {table.name} WHERE {condition}"
    warehouse.raw.publish_view(f"{name}_source", query)
    return f"{table.name}_source"


def load_exchange_rates(warehouse: Warehouse, csv_path: str) -> DataFrame:
    """Replace `raw.exchange_rates` with a CSV file's rates. A refused file changes nothing."""
    return Table(warehouse.raw, "exchange_rates").store(
        read_rates_csv(warehouse.spark, csv_path)
    )
