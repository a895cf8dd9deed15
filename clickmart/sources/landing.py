"""Landing zones for exported files awaiting ingestion, backed by a directory or an upload table."""

import io
from collections.abc import Iterable, Iterator
from typing import Protocol

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickmart.sources import jsonl
from clickmart.sources.files import Folder, escape_glob

# Staging directories that hold uncommitted files, and the suffix Spark gives those files.
_DRAFT_FOLDERS = {"_temporary", jsonl.UNFINISHED}
_DRAFT_SUFFIX = ".json"
_BATCH_BYTES = 8 << 20


class LandingZone(Protocol):
    """Interface the loader uses to list and read landing files."""

    def files(self, requested_df: DataFrame | None = None) -> DataFrame:
        """Return one row per file with its `name` and the `upload_id` of the version to load.

        If `requested_df` is given, look up only the distinct file names in its `name` column.
        """

    def lines(self, files_df: DataFrame) -> DataFrame:
        """Return all lines of the given files, with the schema of `jsonl.add_line_positions`."""


class UploadTable:
    """A landing zone backed by a table of `upload_id`, `name` and `content`.

    Only the first upload of each file name is used.
    """

    def __init__(self, uploads_df: DataFrame):
        self._uploads = uploads_df

    def files(self, requested_df: DataFrame | None = None) -> DataFrame:
        """Return the first upload of each file name without reading its content."""
        uploads_df = self._uploads
        if requested_df is not None:
            uploads_df = uploads_df.join(
                requested_df.select("name"), "name", "left_semi"
            )
        return uploads_df.groupBy("name").agg(F.min("upload_id").alias("upload_id"))

    def lines(self, files_df: DataFrame) -> DataFrame:
        """Return the content of the given uploads, split on line feeds.

        Range predicates on `upload_id` and `name` are pushed down so that the scan skips content
        from earlier loads and other directories.
        """
        bounds = [
            agg_fn(column)
            for column in ("upload_id", "name")
            for agg_fn in (F.min, F.max)
        ]
        min_id, max_id, min_name, max_name = files_df.agg(*bounds).first()
        exploded_lines = F.posexplode(F.split("content", "\n")).alias("row_id", "line")
        return (
            self._uploads.where(F.col("upload_id").between(min_id, max_id))
            .where(F.col("name").between(min_name, max_name))
            .join(files_df.select("upload_id"), "upload_id", "left_semi")
            .select("name", F.lit(0).alias("split_start"), exploded_lines)
        )


class LandingFolder:
    """A landing zone backed by a directory. File names are relative paths, with one upload each."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._folder = Folder(spark, path)

    def files(self, requested_df: DataFrame | None = None) -> DataFrame:
        """Return the currently committed files, including empty ones.

        The directory is listed only when `requested_df` is omitted.
        """
        if requested_df is not None:
            names = filter(self._folder.has_file, _collect_file_names(requested_df))
        else:
            names = self._folder.walk() if self._folder.exists() else ()
        committed_df = self._table(name for name in names if not _is_draft(name))
        return committed_df.withColumn("upload_id", F.lit(0).cast("bigint"))

    def lines(self, files_df: DataFrame) -> DataFrame:
        """Read the given files' lines, opening no other files. Only their paths are collected."""
        names = set(_collect_file_names(files_df))
        hidden_names = {
            name for name in names if name.rpartition("/")[2].startswith(("_", "."))
        }
        paths = [f"{self._folder.path}/{name}" for name in sorted(names - hidden_names)]
        lines_df = jsonl.add_line_positions(
            jsonl.read_lines(self._spark, *paths), self._folder
        )
        return (
            lines_df.union(self._hidden_lines(hidden_names))
            if hidden_names
            else lines_df
        )

    def arrivals(self) -> DataFrame:
        """Stream the `name` of each new non-empty file, for use when notifications are unavailable.

        Spark ignores paths with a component that starts with '_' or '.'. Those files require a
        notification or `RawLoader.load_all`.
        """
        stream_df = self._spark.readStream.load(
            escape_glob(self._folder.path),
            "binaryFile",
            "path string, modificationTime timestamp, length bigint, content binary",
            recursiveFileLookup=True,
        )
        return stream_df.select(
            jsonl.relative_name(F.input_file_name(), self._folder).alias("name")
        )

    def _table(self, names: Iterable[str]) -> DataFrame:
        return self._spark.createDataFrame(
            pa.table({"name": pa.array(names, pa.string())})
        )

    def _hidden_lines(self, names: set[str]) -> DataFrame:
        """Read hidden files directly in tasks, as Spark skips names starting with '_' or '.'."""
        uri = self._folder.arrow_uri

        def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            fs, root = FileSystem.from_uri(uri)
            for name in (
                name for batch in batches for name in batch["name"].to_pylist()
            ):
                with io.BufferedReader(fs.open_input_file(f"{root}/{name}")) as file:
                    while raw_lines := file.readlines(_BATCH_BYTES):
                        lines = [
                            line.rstrip(b"\n").decode(errors="replace")
                            for line in raw_lines
                        ]
                        yield pa.record_batch(
                            {"name": [name] * len(lines), "line": lines}
                        )

        repartitioned_df = self._table(sorted(names)).repartition(len(names), "name")
        lines_df = repartitioned_df.mapInArrow(read_files, "name string, line string")
        return lines_df.select(
            "name", F.lit(0), F.monotonically_increasing_id(), "line"
        )


def _collect_file_names(files_df: DataFrame) -> list[str]:
    return files_df.select("name").dropna().toArrow()["name"].to_pylist()


def _is_draft(name: str) -> bool:
    return name.endswith(_DRAFT_SUFFIX) and not _DRAFT_FOLDERS.isdisjoint(
        name.split("/")
    )
