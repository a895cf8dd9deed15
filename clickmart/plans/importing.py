"""Import a JSON Lines dump into a document table, quarantining invalid and duplicate lines."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from clickmart.operators.documents import LINE_KEY, inspect_lines, find_duplicate_lines
from clickmart.sources import jsonl
from clickmart.sources.scratch import Scratch
from clickmart.sources.tables import BatchTable
from clickmart.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

_IS_IMPORTED = "status = 'imported'"


@dataclass(frozen=True)
class ImportReport:
    """Number of lines imported and quarantined in one run."""

    imported: int
    quarantined: int


class DocumentStore:
    """Manages the `ingest.dump_lines` table and its views `ingest.documents`, `ingest.quarantine`.

    Each document is stored as its original line, `doc`, and as the Variant `document`, which has
    typed values and distinguishes null from missing fields. The table is partitioned by `status`,
    so a single write populates both views atomically, and a rerun imports only the missing lines.
    """

    def __init__(self, warehouse: Warehouse):
        self._spark = warehouse.spark
        self.lines = BatchTable(warehouse.ingest, "dump_lines", partition_by=["status"])

    def import_folder(self, dump_dir: str) -> ImportReport:
        """Import the JSON Lines files under `dump_dir`."""
        with Scratch(self._spark) as scratch:
            return self.import_lines(jsonl.read_dump(self._spark, dump_dir, scratch))

    def import_lines(self, lines: DataFrame) -> ImportReport:
        """Import rows with `line_no` and `doc`, plus `source_file` if there are multiple dumps."""
        if "source_file" not in lines.columns:
            lines = lines.select(F.lit("").alias("source_file"), "*")
        lines = lines.withColumn("line_hash", F.xxhash64("doc"))
        existing = None
        if self.lines.exists():
            lines = lines.join(self.lines.read(), LINE_KEY, "left_anti")
            existing = self.documents()
        with Scratch(self._spark) as scratch:
            # Read and parse the dump once, and shuffle only keys to find duplicates.
            inspected = scratch.save(inspect_lines(lines.select(*LINE_KEY, "doc")))
            duplicates = scratch.save(find_duplicate_lines(inspected, existing))
            observation = Observation()
            total_rows = self.lines.append(
                inspected.join(
                    duplicates.withColumn("status", F.lit("repeated_id")),
                    LINE_KEY,
                    "left",
                )
                .withColumn("status", F.coalesce("defect", "status", F.lit("imported")))
                .drop("defect")
                .observe(observation, F.count_if(F.expr(_IS_IMPORTED)).alias("rows"))
            )
        for view, condition in (
            ("documents", _IS_IMPORTED),
            ("quarantine", f"NOT {_IS_IMPORTED}"),
        ):
            query = f"SELECT * FROM {self.lines.name} WHERE {condition}"
            self.lines.namespace.publish_view(view, query)
        report = ImportReport(
            observation.get["rows"], total_rows - observation.get["rows"]
        )
        log.info("%s", report)
        return report

    def documents(self) -> DataFrame:
        """Return the imported lines."""
        return self.lines.read().where(_IS_IMPORTED)

    def quarantine(self) -> DataFrame:
        """Return the quarantined lines."""
        return self.lines.read().where(f"NOT {_IS_IMPORTED}")

    def read(self) -> DataFrame:
        """Return the imported documents in the `parse_documents` schema without reparsing them."""
        parsed = F.array("document").cast("variant").alias("parsed")
        return self.documents().select("source_file", "line_no", "doc", parsed)

    def line_statuses(self) -> DataFrame:
        """Return the import status of every line processed so far."""
        lines = self.lines.read()
        return lines.select(
            "source_file", "line_no", "status", "event_id", "field_count"
        )
