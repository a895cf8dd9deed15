"""Input tables, each stored as a `<name>.parquet` file or directory in the data directory."""

from pyspark.sql import DataFrame, SparkSession

from clickmart import schemas
from clickmart.sources.files import escape_glob
from clickmart.sources.tables import Namespace

INPUT_SCHEMAS = {
    "raw_events": schemas.RAW_EVENTS,
    "event_docs": schemas.EVENT_DOCS,
    "landing_files": schemas.LANDING_FILES,
    "backfill_files": schemas.LANDING_FILES,
    "file_notices": schemas.FILE_NOTICES,
    "page_fetches": schemas.PAGE_FETCHES,
    "product_details": schemas.PRODUCT_DETAILS,
    "ip_locations": schemas.IP_LOCATIONS,
    "ip_ranges": schemas.IP_RANGES,
    "exchange_rates": schemas.EXCHANGE_RATES,
}


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(INPUT_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def stream_input(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int = 1000
) -> DataFrame:
    """Read an input table as a stream that picks up newly added files."""
    # The file stream source needs a directory or a glob. Braces turn even a file path into a glob.
    return (
        spark.readStream.schema(INPUT_SCHEMAS[name])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(f"{escape_glob(data_dir)}/{{{name}.parquet}}")
    )


def register_input(namespace: Namespace, data_dir: str, name: str) -> str:
    """Register an input table in the catalog so views can query it, and return its name."""
    return namespace.attach(name, f"{data_dir}/{name}.parquet", INPUT_SCHEMAS[name])
