"""Queries that export JSON Lines files and load landing files into the raw tables."""

from dataclasses import replace
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickmart import schemas
from clickmart.operators import detection, landing, monitoring
from clickmart.operators.landing import EVENTS_TABLE, LOOKUP_TABLES, Routing
from clickmart.operators.staging import with_array_lengths
from clickmart.plans.export import ExportOptions, export_events, export_lookup
from clickmart.plans.loading import RawLoader
from clickmart.plans.transfer import export_and_load
from clickmart.session import run_concurrently
from clickmart.sources import jsonl
from clickmart.sources.inputs import INPUT_SCHEMAS, read_input
from clickmart.sources.landing import UploadTable
from clickmart.sources.scratch import Scratch
from clickmart.sources.tables import BatchTable
from clickmart.sources.warehouse import Warehouse

_UPLOAD_TABLES = ("landing_files", "backfill_files")


def _union_table_reports(reports: dict[str, DataFrame]) -> DataFrame:
    tagged_dfs = [
        df.select(F.lit(name).alias("table_name"), "*") for name, df in reports.items()
    ]
    return reduce(DataFrame.union, tagged_dfs)


def _create_bucket_loaders(spark: SparkSession, data_dir: str) -> list[RawLoader]:
    """Create one loader per upload table, all sharing a new warehouse.

    File names are prefixed with the name of their upload table.
    """
    warehouse, loaders = Warehouse.scratch(spark), []
    for table in _UPLOAD_TABLES:
        prefixed_name = F.concat(F.lit(f"{table}/"), "name")
        zone = UploadTable(
            read_input(spark, data_dir, table).withColumn("name", prefixed_name)
        )
        loaders.append(
            RawLoader(warehouse, zone, Routing(prefix=f"{table}/{Routing.prefix}"))
        )
    return loaders


def _with_source_table(rows: DataFrame) -> DataFrame:
    parts = F.split("name", "/", 2)
    other_columns = rows.drop("name").columns
    return rows.select(
        parts[0].alias("source_table"), parts[1].alias("name"), *other_columns
    )


def export_events_jsonl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export event documents using the raw event schema and read the files back."""
    export_dir = Scratch(spark).path
    export_events(read_input(spark, data_dir, "event_docs"), export_dir)
    return with_array_lengths(jsonl.read_records(spark, export_dir, schemas.RAW_EVENTS))


def export_lookups_jsonl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the location and product lookups and return the files' per-column control totals."""
    export_dir = Scratch(spark).path
    export_jobs = [
        partial(
            export_lookup, read_input(spark, data_dir, name), f"{export_dir}/{name}"
        )
        for name in LOOKUP_TABLES
    ]
    run_concurrently(spark, export_jobs)
    exported_dfs = {
        name: jsonl.read_records(spark, f"{export_dir}/{name}", INPUT_SCHEMAS[name])
        for name in LOOKUP_TABLES
    }
    return _union_table_reports(
        {
            name: monitoring.compute_control_totals(df)
            for name, df in exported_dfs.items()
        }
    )


def resume_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interrupt an export halfway, resume it, and count the exported copies of each event ID."""
    docs_df = read_input(spark, data_dir, "event_docs")
    export_dir = Scratch(spark).path
    export_events(docs_df, export_dir, ExportOptions(instalments=2, stop_after=1))
    export_events(docs_df, export_dir, ExportOptions(instalments=2))
    exported_df = jsonl.read_records(spark, export_dir, schemas.RAW_EVENTS)
    return exported_df.groupBy("_id", "collection", "time_stamp").agg(
        F.count("*").alias("copies")
    )


def export_while_loading(
    spark: SparkSession, data_dir: str, rows_per_file: int = 10_000
) -> DataFrame:
    """Load part files as they are exported, across a restart, and return each row's source file."""
    warehouse = Warehouse.scratch(spark)
    options = ExportOptions(rows_per_file, instalments=2)
    tables = {name: read_input(spark, data_dir, name) for name in LOOKUP_TABLES}
    tables[EVENTS_TABLE] = read_input(spark, data_dir, "event_docs")
    export_and_load(
        warehouse, warehouse.landing, tables, replace(options, stop_after=1)
    )
    export_and_load(warehouse, warehouse.landing, tables, options)

    def read_lineage(table: str, id_col: str, label_col: str) -> DataFrame:
        df = BatchTable(warehouse.raw, table).read()
        return df.select("file_name", id_col, label_col).toDF(
            "file_name", "record_id", "label"
        )

    report_columns = {
        EVENTS_TABLE: ("_id", "collection"),
        "ip_locations": ("record.ip", "record.city"),
        "product_details": ("record.product_id", "record.product_name"),
    }
    return _union_table_reports(
        {
            table: read_lineage(table, *columns)
            for table, columns in report_columns.items()
        }
    )


def route_landing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each upload's raw table and schema mode, flagging the first upload per file name."""
    uploads_df = read_input(spark, data_dir, "landing_files")
    return landing.route_uploads(uploads_df.select("upload_id", "name"))


def unloadable_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the load and return each failing file with its first invalid line and the reason."""
    checks = [
        loader.unloadable_files for loader in _create_bucket_loaders(spark, data_dir)
    ]
    return _with_source_table(reduce(DataFrame.union, run_concurrently(spark, checks)))


def recover_failed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover unloadable files line by line, reporting lines as intact, repaired or quarantined."""
    for loader in _create_bucket_loaders(spark, data_dir):
        loader.recover(loader.unloadable_files())
    return _with_source_table(loader.recovery_log.read().drop("line"))


def load_raw_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all event files from the landing zone and return the raw event table."""
    landing_zone = UploadTable(read_input(spark, data_dir, "landing_files"))
    loader = RawLoader(
        Warehouse.scratch(spark), landing_zone, Routing(tables=(EVENTS_TABLE,))
    )
    loader.load_all()
    return with_array_lengths(loader.tables[EVENTS_TABLE].read())


def load_lookup_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all lookup files from the landing zone and profile the inferred columns."""
    landing_zone = UploadTable(read_input(spark, data_dir, "landing_files"))
    loader = RawLoader(
        Warehouse.scratch(spark), landing_zone, Routing(tables=LOOKUP_TABLES)
    )
    loader.load_all()
    return _union_table_reports(
        {
            name: detection.profile_columns(table.read())
            for name, table in loader.tables.items()
        }
    )


def reconcile_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load files that have a notification and reconcile all uploaded lines per raw table."""
    uploads_df = read_input(spark, data_dir, "landing_files")
    loader = RawLoader(Warehouse.scratch(spark), UploadTable(uploads_df))
    loader.load(read_input(spark, data_dir, "file_notices"))
    loaded_dfs = {name: table.read() for name, table in loader.tables.items()}
    return landing.reconcile(uploads_df, loader.verdicts(), loaded_dfs)


def notice_delivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report notifications per file name as delivered once, redelivered, missing or orphaned."""
    return landing.delivery_report(
        read_input(spark, data_dir, "landing_files"),
        read_input(spark, data_dir, "file_notices"),
    )
