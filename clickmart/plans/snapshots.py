"""Export changing lookup tables as full snapshots, where the latest supersedes earlier data.

Raw tables are append-only, so simply re-exporting a changed lookup would leave stale rows alongside
the new ones. A snapshot is a folder named `snapshot-<number>-<rows>-<checksum>`. Exports use the
name to detect changes, and readers use it to check that the snapshot is fully loaded.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickmart.operators.landing import LOADED, LOOKUP_TABLES
from clickmart.operators.monitoring import compute_checksum
from clickmart.operators.normalize import normalize_lookup
from clickmart.plans.export import ExportOptions, ExportReport, export_lookup
from clickmart.sources.files import Folder
from clickmart.sources.jsonl import PartFileFolder

_SNAPSHOT_PATTERN = "/snapshot-[0-9]{6}-([0-9]{1,18})-[0-9a-f]+/"


def export_snapshot(
    rows: DataFrame, output_dir: str, options: ExportOptions = ExportOptions()
) -> ExportReport:
    """Export a lookup as a new snapshot under `output_dir`, or resume the latest if unchanged."""
    root = Folder(rows.sparkSession, output_dir)
    row_count, checksum = compute_checksum(normalize_lookup(rows))
    fingerprint = f"{row_count}-{checksum}"
    _, version, last_fingerprint = max(
        root.find("snapshot-*"), default="snapshot-0-"
    ).split("-", 2)
    path = f"{root.path}/snapshot-{int(version) + (fingerprint != last_fingerprint):06d}-{fingerprint}"
    table = root.path.rpartition("/")[2]
    report = export_lookup(
        rows, path, options.sized_for(rows.sparkSession, row_count), stem=table
    )
    part_folder = PartFileFolder(rows.sparkSession, path, table)
    if not part_folder.last_number():
        part_folder.add_empty()
    return report


def build_current_row_filters(load_log: DataFrame) -> dict[str, str]:
    """Build a SQL predicate for each raw lookup table that selects its current rows.

    Current rows come from the latest fully loaded snapshot and non-snapshot files loaded after it.
    """
    snapshot, rows = (
        F.regexp_extract("name", _SNAPSHOT_PATTERN, group) for group in (0, 1)
    )
    latest_snapshots = (
        load_log.where((F.col("status") == LOADED) & (snapshot != ""))
        .groupBy(
            "table_name", snapshot.alias("snapshot"), rows.cast("bigint").alias("rows")
        )
        .agg(
            F.sum("line_count").alias("loaded"),
            F.min("load_number").alias("first_load"),
            F.max("load_number").alias("last_load"),
        )
        .where("loaded = rows")
        .groupBy("table_name")
        .agg(F.max(F.struct("snapshot", "first_load", "last_load")))
    )
    not_snapshot = f"NOT file_name RLIKE '{_SNAPSHOT_PATTERN}'"
    filters = dict.fromkeys(LOOKUP_TABLES, not_snapshot)
    for table, (name, first_load, last_load) in latest_snapshots.collect():
        filters[table] = (
            f"load_number >= {first_load} AND "
            f"(contains(file_name, '{name}') OR load_number > {last_load} AND {not_snapshot})"
        )
    return filters
