"""Run clickstream warehouse jobs and queries."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from clickmart import schemas
from clickmart.functions.documents import field_columns
from clickmart.operators import crawl, exploration, monitoring
from clickmart.operators.landing import EVENTS_TABLE, LOOKUP_TABLES, Routing
from clickmart.plans import end_to_end, loading, star
from clickmart.plans.enrichment import IpLocationStore, ProductCatalog
from clickmart.plans.export import ExportOptions, export_dump
from clickmart.plans.importing import DocumentStore
from clickmart.plans.snapshots import export_snapshot
from clickmart.plans.transfer import export_and_load
from clickmart.queries import (
    behaviour,
    documents,
    enrichment,
    models,
    predictions,
    quality,
    sales,
    streams,
    transfer,
)
from clickmart.session import build_session
from clickmart.sources.files import Folder
from clickmart.sources.inputs import read_input
from clickmart.sources.landing import LandingFolder
from clickmart.sources.scratch import removing_scratch
from clickmart.sources.tables import Table
from clickmart.sources.warehouse import Warehouse
from clickmart.streaming.ingest import start_file_ingestion
from clickmart.streaming.jobs import StreamJobs

_QUERY_MODULES = (
    documents,
    enrichment,
    transfer,
    models,
    quality,
    sales,
    behaviour,
    streams,
    predictions,
)


def named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of the query modules, keyed by name."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _create_warehouse(args: argparse.Namespace) -> Warehouse:
    return Warehouse(build_session(), args.warehouse, args.prefix)


def _build_export_options(args: argparse.Namespace) -> ExportOptions:
    return ExportOptions(args.rows_per_file, args.instalments)


def _create_landing_folder(
    warehouse: Warehouse, args: argparse.Namespace
) -> LandingFolder:
    if not Folder(warehouse.spark, args.landing).exists():
        raise SystemExit(f"no such landing folder: {args.landing}")
    return LandingFolder(warehouse.spark, args.landing)


def _output_report(
    report_df: DataFrame, args: argparse.Namespace, name: str = ""
) -> None:
    if args.output:
        report_df.write.parquet(f"{args.output}/{name}")
    else:
        report_df.show(args.rows, truncate=False)


def _list(_: argparse.Namespace) -> None:
    """List the built-in queries."""
    for name, query in named_queries().items():
        print(f"{name:28}{inspect.getdoc(query).splitlines()[0]}")


def _query(args: argparse.Namespace) -> None:
    """Run a built-in query on a folder of input tables."""
    spark = build_session()
    with removing_scratch(spark):
        _output_report(named_queries()[args.name](spark, args.data), args)


def _import(args: argparse.Namespace) -> None:
    """Import a JSON Lines dump, quarantining the lines that cannot be stored."""
    DocumentStore(_create_warehouse(args)).import_folder(args.dump)


def _explore(args: argparse.Namespace) -> None:
    """Profile the imported documents: count, fields, time range, event types and options."""
    warehouse = _create_warehouse(args)
    documents_df = DocumentStore(warehouse).read()
    event_types_df = documents_df.select(field_columns("collection"))
    with removing_scratch(warehouse.spark):
        reports = {
            "overview": exploration.summarize_documents(documents_df),
            "fields": exploration.field_profile(documents_df),
            "time_range": exploration.time_range(documents_df),
            "event_kinds": exploration.ranked_counts(
                event_types_df, "collection", "event_count"
            ),
            "option_shapes": exploration.option_shapes(documents_df),
            "option_labels": exploration.option_label_counts(documents_df),
        }
        for name, report_df in reports.items():
            _output_report(report_df, args, name)


def _locate(args: argparse.Namespace) -> None:
    """Geolocate the IP addresses in the imported documents using the IP range database."""
    warehouse = _create_warehouse(args)
    store = IpLocationStore(warehouse)
    ranges_df = warehouse.spark.read.parquet(args.ranges)
    addresses_df = DocumentStore(warehouse).read().select(field_columns("ip"))
    if args.upsert:
        store.refresh(addresses_df, ranges_df)
    else:
        store.locate(addresses_df, ranges_df)
    if args.export:
        export_snapshot(
            store.locations.read().select(schemas.IP_LOCATIONS.names), args.export
        )


def _crawl(args: argparse.Namespace) -> None:
    """Add the products referenced in the imported documents, using a log of fetched pages."""
    warehouse = _create_warehouse(args)
    catalog = ProductCatalog(warehouse, args.catalog_prefix)
    mentions_df = (
        DocumentStore(warehouse).read().select(field_columns(*crawl.MENTION_FIELDS))
    )
    fetches_df = warehouse.spark.read.schema(schemas.PAGE_FETCHES).parquet(args.fetches)
    catalog.crawl(mentions_df, fetches_df)
    if args.requests:
        catalog.next_requests(fetches_df).write.parquet(args.requests)
    if args.export:
        export_snapshot(catalog.details.read(), args.export)


def _export(args: argparse.Namespace) -> None:
    """Normalize a JSON Lines dump into string-typed files, or resume an interrupted export."""
    export_dump(build_session(), args.dump, args.output, _build_export_options(args))


def _load(args: argparse.Namespace) -> None:
    """Load new files from a landing folder, by directory listing or file notifications."""
    warehouse = _create_warehouse(args)
    landing_folder = _create_landing_folder(warehouse, args)
    loader = loading.RawLoader(warehouse, landing_folder, Routing(suffix=args.suffix))
    if args.notices:
        notifications_df = warehouse.spark.readStream.json(
            args.notices, schemas.FILE_NOTICES
        )
        start_file_ingestion(notifications_df, loader, args.every).awaitTermination()
        return
    loader.load_all()
    if args.every:
        start_file_ingestion(
            landing_folder.arrivals(), loader, args.every
        ).awaitTermination()


def _recover(args: argparse.Namespace) -> None:
    """Reload failed files line by line, repairing or quarantining malformed records."""
    warehouse = _create_warehouse(args)
    landing_folder = _create_landing_folder(warehouse, args)
    loader = loading.RawLoader(warehouse, landing_folder, Routing(suffix=args.suffix))
    loader.recover(loader.failed_files())


def _transfer(args: argparse.Namespace) -> None:
    """Export the dump and the stored lookup tables, loading each part as it lands."""
    warehouse = _create_warehouse(args)
    tables = {
        name: read_input(warehouse.spark, args.data, name) for name in LOOKUP_TABLES
    }
    tables[EVENTS_TABLE] = read_input(warehouse.spark, args.data, "event_docs")
    export_and_load(warehouse, args.landing, tables, _build_export_options(args))


def _profile(args: argparse.Namespace) -> None:
    """Show the monitoring reports for the loaded raw tables."""
    warehouse = _create_warehouse(args)
    raw = loading.publish_sources(warehouse)
    tables = map(
        warehouse.spark.table, (raw.events, raw.ip_locations, raw.product_details)
    )
    _output_report(monitoring.raw_table_profile(*tables), args)


def _build(args: argparse.Namespace) -> None:
    """Build the star schema from the loaded raw tables."""
    warehouse = _create_warehouse(args)
    if args.rates:
        rates_df = loading.load_exchange_rates(warehouse, args.rates)
    else:
        rates_df = Table(warehouse.raw, "exchange_rates").read()
    star.build_star(warehouse, loading.publish_sources(warehouse), rates_df)


def _check(args: argparse.Namespace) -> int:
    """Test the key constraints of the star schema. Exit with status 1 if any test fails."""
    results = star.check_keys(
        star.read_stored_models(_create_warehouse(args))
    ).collect()
    for model, column, test, failures, passed in results:
        print(
            f"{'pass' if passed else 'FAIL'}  {model}.{column} {test}: {failures} failures"
        )
    return 0 if all(result.passed for result in results) else 1


def _run(args: argparse.Namespace) -> None:
    """Run the full pipeline (enrich, export, load, model) on a folder of input tables."""
    warehouse = _create_warehouse(args)
    sources = end_to_end.Sources.read(warehouse.spark, args.data)
    end_to_end.run(warehouse, sources, _build_export_options(args))


def _refresh(args: argparse.Namespace) -> None:
    """Refresh a published warehouse's locations, products and their downstream models."""
    warehouse = _create_warehouse(args)
    sources = end_to_end.Sources.read(warehouse.spark, args.data)
    end_to_end.refresh_lookups(warehouse, sources, _build_export_options(args))


def _stream(args: argparse.Namespace) -> None:
    """Run a streaming job that updates a table as files are added to an input table."""
    jobs = StreamJobs(_create_warehouse(args), args.data, args.every)
    getattr(jobs, args.job)().awaitTermination()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="clickmart", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, run: Callable, in_warehouse: bool = True
    ) -> argparse.ArgumentParser:
        command = subparsers.add_parser(name, help=run.__doc__, description=run.__doc__)
        command.set_defaults(run=run)
        if in_warehouse:
            command.add_argument(
                "--warehouse", required=True, help="root folder of the tables"
            )
            command.add_argument(
                "--prefix", default="", help="prefix of the database names"
            )
        return command

    def add_report_args(
        command: argparse.ArgumentParser, rows: int
    ) -> argparse.ArgumentParser:
        command.add_argument(
            "--output", help="new folder to write the whole result to, as Parquet"
        )
        command.add_argument(
            "--rows", type=int, default=rows, help="rows to show otherwise"
        )
        return command

    def add_export_args(command: argparse.ArgumentParser) -> argparse.ArgumentParser:
        command.add_argument(
            "--rows-per-file", type=int, default=ExportOptions.rows_per_file
        )
        command.add_argument(
            "--instalments", type=int, help="writes to cut each export into"
        )
        return command

    add_command("list", _list, in_warehouse=False)

    command = add_report_args(add_command("query", _query, in_warehouse=False), rows=20)
    command.add_argument("name", choices=named_queries(), metavar="name")
    command.add_argument("data", help="folder of input tables")

    add_command("import", _import).add_argument(
        "dump", help="folder of JSON Lines files"
    )
    add_report_args(add_command("explore", _explore), rows=200)

    command = add_command("locate", _locate)
    command.add_argument("ranges", help="Parquet table of address ranges")
    command.add_argument(
        "--upsert", action="store_true", help="keep the other stored addresses"
    )
    command.add_argument("--export", help="folder to export the locations to")

    command = add_command("crawl", _crawl)
    command.add_argument("fetches", help="Parquet table of fetched pages")
    command.add_argument(
        "--catalog-prefix", default=crawl.CATALOG_PREFIX, help="URL before an id"
    )
    command.add_argument(
        "--requests", help="new folder for the fetcher's next requests"
    )
    command.add_argument("--export", help="folder to export the products to")

    command = add_export_args(add_command("export", _export, in_warehouse=False))
    command.add_argument("dump", help="folder of JSON Lines files")
    command.add_argument("output", help="folder to add the files to")

    command = add_command("load", _load)
    command.add_argument("landing", help="folder that holds processed/<table>/")
    command.add_argument(
        "--suffix", default=Routing.suffix, help="ending of the files to load"
    )
    command.add_argument(
        "--notices", help="folder in which notices arrive as JSON Lines"
    )
    command.add_argument(
        "--every", help="keep running at this interval, e.g. '1 minute'"
    )

    command = add_command("recover", _recover)
    command.add_argument("landing", help="folder that holds processed/<table>/")
    command.add_argument(
        "--suffix", default=Routing.suffix, help="ending of the files to load"
    )

    command = add_export_args(add_command("transfer", _transfer))
    command.add_argument("data", help="folder of input tables")
    command.add_argument("landing", help="folder to pass the files through")

    add_report_args(add_command("profile", _profile), rows=200)
    add_command("build", _build).add_argument(
        "--rates", help="CSV file that replaces the stored rates"
    )
    add_command("check", _check)
    add_export_args(add_command("run", _run)).add_argument(
        "data", help="folder of input tables"
    )
    add_export_args(add_command("refresh", _refresh)).add_argument(
        "data", help="folder of input tables"
    )

    command = add_command("stream", _stream)
    command.add_argument("job", choices=StreamJobs.NAMES)
    command.add_argument("data", help="folder of input tables")
    command.add_argument(
        "--every", help="keep running at this interval, e.g. '1 minute'"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code. Job activity is logged."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("clickmart").setLevel(logging.INFO)
    return args.run(args) or 0
