"""End-to-end pipeline from an event document dump to the star schema, plus lookup refreshes."""

import dataclasses
from collections.abc import Sequence
from functools import partial
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickmart import schemas
from clickmart.functions.columns import sum_or_zero
from clickmart.functions.documents import field_columns
from clickmart.operators.crawl import MENTION_FIELDS
from clickmart.operators.documents import parse_documents, parse_lines
from clickmart.operators.landing import EVENTS_TABLE, Routing
from clickmart.operators.monitoring import compare_event_type_counts
from clickmart.plans.enrichment import IpLocationStore, ProductCatalog
from clickmart.plans.export import (
    ExportOptions,
    ExportReport,
    document_record,
    export_records,
)
from clickmart.plans.loading import RawLoader, publish_lookup_sources, publish_sources
from clickmart.plans.snapshots import export_snapshot
from clickmart.plans.star import RawTables, build_star, rebuild_lookup_models
from clickmart.session import run_concurrently
from clickmart.sources.inputs import read_input
from clickmart.sources.landing import LandingFolder
from clickmart.sources.scratch import Scratch
from clickmart.sources.tables import Table
from clickmart.sources.warehouse import Warehouse


class LoadMismatchError(RuntimeError):
    """Raised before any model is published when the raw tables do not match the export."""


@dataclasses.dataclass(frozen=True)
class Sources:
    """Inputs for a full run. Each has the schema of the input table with the same name."""

    event_docs: DataFrame
    ip_ranges: DataFrame
    page_fetches: DataFrame
    product_details: DataFrame
    exchange_rates: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> Self:
        """Read the input tables from `data_dir`."""
        return cls(
            *[
                read_input(spark, data_dir, field.name)
                for field in dataclasses.fields(cls)
            ]
        )


def run(
    warehouse: Warehouse, sources: Sources, options: ExportOptions = ExportOptions()
) -> None:
    """Enrich, export, load and verify the data, then build the star schema.

    Every stage either overwrites its table or appends only missing rows, so an interrupted run can
    be rerun without creating duplicates. Updated lookups supersede the previous versions.
    """
    spark = warehouse.spark
    with Scratch(spark) as scratch:
        validate_lines = partial(
            _quarantine_invalid_lines, warehouse, sources.event_docs, scratch
        )
        ingest_crawl = partial(_ingest_crawl_responses, warehouse, sources)
        (documents, document_count), _ = run_concurrently(
            spark, [validate_lines, ingest_crawl]
        )
        event_options = options.sized_for(spark, document_count)
        exports = [
            partial(
                export_records,
                documents,
                _folder(warehouse, EVENTS_TABLE),
                event_options,
            ),
            partial(
                _export_locations,
                warehouse,
                documents,
                sources,
                options,
                keep_others=False,
            ),
            partial(_export_products, warehouse, documents, options),
        ]
        event_report, *lookup_reports = run_concurrently(spark, exports)
        _load(warehouse)
        raw = publish_sources(warehouse)
        _verify_events(documents, document_count, raw.events, event_report)
        _verify_row_counts(
            spark, [raw.ip_locations, raw.product_details], lookup_reports
        )
    build_star(warehouse, raw, sources.exchange_rates)


def publish_with_lookups(
    warehouse: Warehouse,
    events_table: str,
    ip_locations: DataFrame,
    product_details: DataFrame,
    rates: DataFrame,
    options: ExportOptions = ExportOptions(),
) -> None:
    """Export and load precomputed lookups, then build the star schema with `events_table`."""
    exports = [
        partial(
            export_snapshot, ip_locations, _folder(warehouse, "ip_locations"), options
        ),
        partial(
            export_snapshot,
            product_details,
            _folder(warehouse, "product_details"),
            options,
        ),
    ]
    seed_locations = partial(IpLocationStore(warehouse).adopt, ip_locations)
    *reports, _ = run_concurrently(warehouse.spark, [*exports, seed_locations])
    build_star(
        warehouse, RawTables(events_table, *_load_lookups(warehouse, reports)), rates
    )


def refresh_lookups(
    warehouse: Warehouse, sources: Sources, options: ExportOptions = ExportOptions()
) -> None:
    """Refresh a published warehouse with a newer IP database and newly crawled products.

    IP addresses in the documents are geolocated again, and all others keep their location. Both
    lookups are exported and loaded as snapshots, and only their downstream models are rebuilt.
    Rerunning completes an interrupted refresh and is a no-op after a successful one.
    """
    with Scratch(warehouse.spark) as scratch:
        fields = field_columns("ip", *MENTION_FIELDS)
        steps = [
            partial(scratch.save, parse_documents(sources.event_docs).select(fields)),
            partial(_ingest_crawl_responses, warehouse, sources),
            partial(_backfill_locations_from_raw, warehouse),
        ]
        documents, *_ = run_concurrently(warehouse.spark, steps)
        exports = [
            partial(
                _export_locations,
                warehouse,
                documents,
                sources,
                options,
                keep_others=True,
            ),
            partial(_export_products, warehouse, documents, options),
        ]
        reports = run_concurrently(warehouse.spark, exports)
    rebuild_lookup_models(
        warehouse, *_load_lookups(warehouse, reports), sources.exchange_rates
    )


def _folder(warehouse: Warehouse, table: str) -> str:
    return Routing().folder(warehouse.landing, table)


def _quarantine_invalid_lines(
    warehouse: Warehouse, lines: DataFrame, scratch: Scratch
) -> tuple[DataFrame, int]:
    """Quarantine lines that do not parse as documents, and return the valid rows and their count.

    This is the only scan of the dump. The export, both enrichments and the load verification all
    reuse its result.
    """
    rejected = F.when(F.isnull("parsed"), F.struct("line_no", "doc")).alias("rejected")
    required_cols = [
        *field_columns("ip", *MENTION_FIELDS),
        document_record().alias("record"),
    ]
    parsed_lines, document_count = scratch.save_measured(
        parse_lines(lines).select("line_no", rejected, *required_cols),
        F.count_if(F.isnull("rejected")),
    )
    quarantined = parsed_lines.where(F.isnotnull("rejected")).select("rejected.*")
    Table(warehouse.ingest, "rejected_lines").replace(quarantined)
    return parsed_lines.where(F.isnull("rejected")), document_count


def _export_locations(
    warehouse: Warehouse,
    documents: DataFrame,
    sources: Sources,
    options: ExportOptions,
    keep_others: bool,
) -> ExportReport:
    location_store = IpLocationStore(warehouse)
    (location_store.refresh if keep_others else location_store.locate)(
        documents, sources.ip_ranges
    )
    locations = location_store.locations.read().select(schemas.IP_LOCATIONS.names)
    return export_snapshot(locations, _folder(warehouse, "ip_locations"), options)


def _backfill_locations_from_raw(warehouse: Warehouse) -> None:
    """Seed the ingest locations from the raw table if they do not exist yet.

    A warehouse loaded from landing files has its locations only in the raw table.
    """
    location_store = IpLocationStore(warehouse)
    if not location_store.locations.exists():
        locations_view, _ = publish_lookup_sources(warehouse)
        location_store.adopt(warehouse.spark.table(locations_view))


def _ingest_crawl_responses(warehouse: Warehouse, sources: Sources) -> None:
    catalog = ProductCatalog(warehouse)
    catalog.adopt(sources.product_details)
    catalog.read_responses(sources.page_fetches)


def _export_products(
    warehouse: Warehouse, documents: DataFrame, options: ExportOptions
) -> ExportReport:
    catalog = ProductCatalog(warehouse)
    catalog.collect_urls(documents)
    catalog.add_found_products()
    return export_snapshot(
        catalog.details.read(), _folder(warehouse, "product_details"), options
    )


def _load(warehouse: Warehouse) -> None:
    RawLoader(warehouse, LandingFolder(warehouse.spark, warehouse.landing)).load_all()


def _load_lookups(warehouse: Warehouse, reports: list[ExportReport]) -> list[str]:
    _load(warehouse)
    views = publish_lookup_sources(warehouse)
    _verify_row_counts(warehouse.spark, views, reports)
    return views


def _verify_row_counts(
    spark: SparkSession, views: Sequence[str], reports: list[ExportReport]
) -> None:
    counts = run_concurrently(spark, [spark.table(view).count for view in views])
    for view, loaded_count, report in zip(views, counts, reports, strict=True):
        _verify_row_count(view, loaded_count, report)


def _verify_events(
    documents: DataFrame, document_count: int, view: str, report: ExportReport
) -> None:
    """Reconcile the loaded row counts, in total and per event type.

    The per-type differences sum to the total difference, so one scan checks both.
    """
    differences = compare_event_type_counts(
        documents, documents.sparkSession.table(view)
    )
    row_count_diff, first_mismatch = differences.agg(
        sum_or_zero(F.col("after") - F.col("before")), F.min(F.struct("*"))
    ).first()
    _verify_row_count(view, document_count + row_count_diff, report)
    if first_mismatch:
        raise LoadMismatchError(
            f"event kind counts differ after the load: {first_mismatch}"
        )


def _verify_row_count(view: str, loaded_count: int, report: ExportReport) -> None:
    if loaded_count != (exported_count := report.rows_found + report.rows_written):
        raise LoadMismatchError(
            f"{view}: {exported_count} rows exported, {loaded_count} loaded"
        )
