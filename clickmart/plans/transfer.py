"""Export to a landing folder while a streaming query loads each part file as it arrives."""

import logging
from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickmart.operators.landing import EVENTS_TABLE, LOADED, Routing
from clickmart.plans.export import (
    ExportOptions,
    ExportReport,
    export_events,
    export_lookup,
)
from clickmart.plans.loading import RawLoader
from clickmart.session import run_concurrently
from clickmart.sources.files import Folder
from clickmart.sources.jsonl import PartFileFolder
from clickmart.sources.landing import LandingFolder
from clickmart.sources.warehouse import Warehouse
from clickmart.streaming.ingest import start_file_ingestion

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class TransferReport:
    """Cumulative export and load counts for one table across all runs."""

    rows_exported: int
    files_exported: int
    rows_loaded: int
    files_loaded: int


def export_and_load(
    warehouse: Warehouse,
    landing_dir: str,
    tables: Mapping[str, DataFrame],
    options: ExportOptions = ExportOptions(),
    trigger_interval: str = "1 second",
) -> dict[str, TransferReport]:
    """Transfer each source (event dump lines or a flat lookup) to the raw table of the same name.

    The loader polls for new part files every `trigger_interval` and stops when the export ends. If
    either side is interrupted, rerunning the call writes and loads only the missing data.
    """
    spark = warehouse.spark
    routing = Routing(tuple(tables))
    Folder(spark, landing_dir).create()
    zone = LandingFolder(spark, landing_dir)
    loader = RawLoader(warehouse, zone, routing)
    output_dirs = {name: routing.folder(landing_dir, name) for name in tables}

    def export_table(name: str) -> ExportReport:
        export_fn = export_events if name == EVENTS_TABLE else export_lookup
        return export_fn(tables[name], output_dirs[name], options)

    query = start_file_ingestion(zone.arrivals(), loader, trigger_interval)
    try:
        export_reports = run_concurrently(
            spark, [partial(export_table, name) for name in tables]
        )
        query.processAllAvailable()
    finally:
        query.stop()
    # The file source skips files much older than the newest it has seen, e.g. after a long outage.
    loader.load_all()

    loaded_by_table = (
        loader.load_log.read().where(F.col("status") == LOADED).groupBy("table_name")
    )
    load_totals = dict(
        loaded_by_table.agg(F.struct(F.sum("line_count"), F.count("*"))).collect()
    )
    reports = {
        name: TransferReport(
            report.rows_found + report.rows_written,
            PartFileFolder(spark, output_dirs[name]).last_number(),
            *load_totals.get(name, (0, 0)),
        )
        for name, report in zip(tables, export_reports)
    }
    log.info("%s", reports)
    return reports
