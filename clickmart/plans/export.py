"""Resumable export of records to numbered JSON Lines part files.

The source is written in batches ("instalments"), each a range that supports scan pruning, so part
files become available while the export runs. All state lives in the output folder. A resumed export
compares per-key counts with the completed part files instead of tracking offsets, so it does not
depend on scan order or on where it was interrupted. That comparison shuffles only keys. Completed
batches are skipped, and unstarted batches are written directly from their scan.
"""

import json
import logging
import math
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from clickmart.functions.columns import bind, sum_or_zero
from clickmart.functions.documents import document_id, get_field_node
from clickmart.operators.documents import parse_lines
from clickmart.operators.normalize import event_record, normalize_lookup
from clickmart.operators.skew import join_lookup, repeat_rows
from clickmart.sources.files import Folder
from clickmart.sources.jsonl import UNFINISHED, PartFileFolder, read_lines
from clickmart.sources.scratch import Scratch

log = logging.getLogger(__name__)

_DUMP_BYTES_PER_CORE = 512 << 20


@dataclass(frozen=True)
class ExportOptions:
    """Batch and file sizing options. None of them affects the records in a completed export.

    `instalments` is the number of batches. By default it gives each core about one part file per
    batch. `stop_after` limits the number of batches written in one run.
    """

    rows_per_file: int = 500_000
    instalments: int | None = None
    stop_after: int | None = None

    def __post_init__(self) -> None:
        if self.rows_per_file < 1 or (
            self.instalments is not None and self.instalments < 1
        ):
            raise ValueError("rows_per_file and instalments must be at least 1")

    def sized_for(self, spark: SparkSession, row_count: int) -> Self:
        """Return a copy with `instalments` resolved, so the export can skip counting its rows."""
        max_batch_rows = self.rows_per_file * spark.sparkContext.defaultParallelism
        num_batches = max(math.ceil(row_count / max_batch_rows), 1)
        return replace(self, instalments=self.instalments or num_batches)


@dataclass(frozen=True)
class ExportReport:
    """Row and file counts for one run, plus the number of rows written by previous runs.

    `lines_skipped` counts the input rows missing from the output. It is None if the run stopped
    early, and otherwise the number of lines that are not valid documents.
    """

    rows_found: int
    rows_written: int
    files_written: int
    lines_skipped: int | None


@dataclass(frozen=True)
class _ExportSource:
    """Source rows, split into batches by `position` at the boundaries in `cuts`.

    `record` is NULL for rows that are not exported. Records that share a `record_id` are
    duplicates, so they can be counted without being built. Records without an id are compared by
    content.
    """

    rows: DataFrame
    cuts: list
    record: Column
    record_id: Column | None = None

    def share(self, batch_index: int) -> DataFrame:
        """Return the rows in the given batch."""
        rows, position = self.rows, F.col("position")
        if batch_index > 0:
            rows = rows.where(position >= self.cuts[batch_index - 1])
        if batch_index < len(self.cuts):
            rows = rows.where((position < self.cuts[batch_index]) | position.isNull())
        return rows

    def key(self) -> Column:
        """Return the record key: its id if it has one, otherwise a hash of its content."""
        digest = F.sha2(F.to_json(self.record, {"ignoreNullFields": "true"}), 256)
        return digest if self.record_id is None else F.coalesce(self.record_id, digest)

    def written_key(self) -> Column:
        """Return the equivalent of `key` for a line in a completed part file."""
        digest = F.sha2("value", 256)
        record_id = F.get_json_object("value", "$._id")
        return digest if self.record_id is None else F.coalesce(record_id, digest)


def document_record() -> Column:
    """Build the `event_record` for a parsed line, or NULL if the line is not a document."""
    record = bind(get_field_node(), lambda fields: event_record(document_id(), fields))
    return F.when(F.isnotnull("parsed"), record)


def export_events(
    lines: DataFrame, output_dir: str, options: ExportOptions = ExportOptions()
) -> ExportReport:
    """Export the valid documents in (`line_no`, `doc`) rows using the raw event schema."""
    rows = lines.select(F.col("line_no").alias("position"), "doc")
    part_folder = PartFileFolder(lines.sparkSession, output_dir)
    boundaries = _get_batch_boundaries(rows, part_folder, options)
    source = _ExportSource(
        parse_lines(rows), boundaries, document_record(), document_id()
    )
    return _run_export(source, part_folder, options)


def export_dump(
    spark: SparkSession,
    dump_dir: str,
    output_dir: str,
    options: ExportOptions = ExportOptions(),
) -> ExportReport:
    """Export a folder of JSON Lines files like `export_events`, batching by ranges of files."""
    lines = read_lines(spark, dump_dir)
    file_names = sorted(uri.rpartition("/")[2] for uri in lines.inputFiles())
    batch_bytes = _DUMP_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    target_batches = options.instalments or math.ceil(
        Folder(spark, dump_dir).size() / batch_bytes
    )
    num_batches = min(target_batches, len(file_names))
    boundaries = [
        file_names[len(file_names) * i // num_batches] for i in range(1, num_batches)
    ]
    rows = lines.select("_metadata.file_name", "value").toDF("position", "doc")
    source = _ExportSource(
        parse_lines(rows), boundaries, document_record(), document_id()
    )
    return _run_export(source, PartFileFolder(spark, output_dir), options)


def export_records(
    records: DataFrame, output_dir: str, options: ExportOptions = ExportOptions()
) -> ExportReport:
    """Export rows of `line_no` and a `record` built by `document_record`, like `export_events`."""
    rows = records.select(F.col("line_no").alias("position"), "record")
    part_folder = PartFileFolder(records.sparkSession, output_dir)
    source = _ExportSource(
        rows,
        _get_batch_boundaries(rows, part_folder, options),
        F.col("record"),
        F.col("record._id"),
    )
    return _run_export(source, part_folder, options)


def export_lookup(
    rows: DataFrame,
    output_dir: str,
    options: ExportOptions = ExportOptions(),
    stem: str | None = None,
) -> ExportReport:
    """Export a flat table with all values as strings, preserving duplicate rows.

    The table has no ordering column to split on, so each batch scans it for a range of hashes.
    """
    records = normalize_lookup(rows).select(F.struct("*").alias("record"))
    records = records.withColumn("position", F.hash("record"))
    part_folder = PartFileFolder(rows.sparkSession, output_dir, stem)
    source = _ExportSource(
        records, _get_batch_boundaries(records, part_folder, options), F.col("record")
    )
    return _run_export(source, part_folder, options)


def _get_batch_boundaries(
    rows: DataFrame, folder: PartFileFolder, options: ExportOptions
) -> list[int]:
    """Return the batch boundaries, reusing the saved ones when resuming an export.

    Boundaries are approximate. Recomputing them would need another scan and could shift them,
    making a completed batch look partial. The exported records do not depend on the boundaries,
    even if the source has changed.
    """
    num_batches = (
        options.instalments
        or options.sized_for(rows.sparkSession, rows.count()).instalments
    )
    if num_batches <= 1:
        return []
    boundaries_file = f"{UNFINISHED}/cuts-{num_batches}.json"
    if folder.has_file(boundaries_file):
        return json.loads(folder.read_text(boundaries_file))
    quantiles = [i / num_batches for i in range(1, num_batches)]
    boundaries = rows.agg(F.percentile_approx("position", quantiles)).first()[0] or []
    if boundaries:
        folder.write_text(boundaries_file, json.dumps(boundaries))
    return boundaries


def _run_export(
    source: _ExportSource, folder: PartFileFolder, options: ExportOptions
) -> ExportReport:
    rows_found = rows_written = files_written = lines_skipped = 0
    with Scratch(source.rows.sparkSession) as scratch:
        pending_batches = dict.fromkeys(range(len(source.cuts) + 1), False)
        if folder.last_number():
            progress, rows_found, started, incomplete, skip_counts = (
                scratch.save_measured(
                    _compute_export_progress(source, folder),
                    sum_or_zero("found"),
                    F.collect_set(F.when(F.col("found") > 0, F.col("instalment"))),
                    F.collect_set(F.when(F.col("due") > 0, F.col("instalment"))),
                    # Skipped rows have a NULL key, so each batch has at most one skip count.
                    F.collect_list(
                        F.when(F.col("skipped") > 0, F.array("instalment", "skipped"))
                    ),
                )
            )
            pending_batches = {i: i in started for i in sorted(incomplete)}
            lines_skipped = sum(
                count for i, count in skip_counts if pending_batches.get(i, True)
            )
        for batch_index, is_started in list(pending_batches.items())[
            : options.stop_after
        ]:
            if is_started:
                records = _get_pending_records(source, batch_index, progress, scratch)
            else:
                records = source.share(batch_index).select(
                    source.record.alias("record")
                )
            observation = Observation()
            records = records.observe(
                observation, F.count("*").alias("all"), F.count("record").alias("good")
            )
            files_written += folder.add(
                records.dropna().select("record.*"), options.rows_per_file
            )
            rows_written += observation.get["good"]
            lines_skipped += observation.get["all"] - observation.get["good"]

    stopped_early = options.stop_after is not None and options.stop_after < len(
        pending_batches
    )
    report = ExportReport(
        rows_found,
        rows_written,
        files_written,
        None if stopped_early else lines_skipped,
    )
    log.info("%s: %s", folder.path, report)
    return report


def _compute_export_progress(
    source: _ExportSource, folder: PartFileFolder
) -> DataFrame:
    """Count exported (`found`), pending (`due`) and `skipped` rows per `key` and `instalment`.

    Exported duplicates are attributed to the earliest batches that contain the key.
    """
    batch_index = F.size(
        F.filter(F.lit(source.cuts), lambda bound: bound <= F.col("position"))
    )
    source_counts = source.rows.groupBy(
        source.key().alias("key"), batch_index.alias("instalment")
    ).count()
    exported_counts = (
        read_lines(source.rows.sparkSession, folder.path)
        .groupBy(source.written_key().alias("key"))
        .agg(F.count("*").alias("done"))
    )
    expected = F.when(F.isnotnull("key"), F.col("count")).otherwise(0)
    preceding = (
        F.sum(expected).over(Window.partitionBy("key").orderBy("instalment")) - expected
    )
    found = F.least(expected, F.greatest(F.col("done") - preceding, F.lit(0)))
    return source_counts.join(exported_counts, "key", "left").withColumns(
        {"found": found, "due": expected - found, "skipped": F.col("count") - expected}
    )


def _get_pending_records(
    source: _ExportSource, batch_index: int, progress: DataFrame, scratch: Scratch
) -> DataFrame:
    """Build only the records that are missing from a partially exported batch."""
    pending = progress.where(
        (F.col("instalment") == batch_index) & (F.col("due") > 0)
    ).select("key", "due")
    rows = join_lookup(
        source.share(batch_index).withColumn("key", source.key()),
        pending,
        "key",
        how="inner",
    )
    records = rows.dropDuplicates(["key"]).select(source.record.alias("record"), "due")
    return repeat_rows(scratch.save(records), times="due", index="copy").select(
        "record"
    )
