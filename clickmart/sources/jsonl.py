"""Readers and writers for directories of JSON Lines files."""

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clickmart.sources.files import Folder, escape_glob
from clickmart.sources.scratch import Scratch

PART_SUFFIX = ".jsonl"
# Staging directory, ignored by readers. Part files are written here and then moved into place.
UNFINISHED = "_unfinished"


def _reader(spark: SparkSession) -> DataFrameReader:
    return spark.read.options(recursiveFileLookup=True, lineSep="\n")


def relative_name(uri: Column, folder: Folder) -> Column:
    """Convert a file URI to a decoded path relative to `folder`."""

    def extract_path(location: Column) -> Column:
        return F.regexp_replace(location, r"\A[^:/]+:(?://[^/]*)?", "")

    decoded_uri = F.url_decode(F.replace(uri, F.lit("+"), F.lit("%2B")))
    return F.substr(
        extract_path(decoded_uri), F.length(extract_path(F.lit(folder.path))) + 2
    )


def read_lines(spark: SparkSession, *paths: str) -> DataFrame:
    """Read lines from files and directories into a `value` column, splitting only on line feeds."""
    return _reader(spark).text([escape_glob(path) for path in paths])


def read_records(spark: SparkSession, input_dir: str, schema: StructType) -> DataFrame:
    """Read a directory's JSON records, ignoring unknown fields and failing on malformed lines."""
    return _reader(spark).json(escape_glob(input_dir), schema, mode="FAILFAST")


def add_line_positions(lines_df: DataFrame, folder: Folder) -> DataFrame:
    """Return each `line` from `read_lines` with its file `name` and position.

    Lines are ordered within a file by `split_start` and `row_id`.
    """
    return lines_df.select(
        relative_name(F.col("_metadata.file_path"), folder).alias("name"),
        F.col("_metadata.file_block_start").alias("split_start"),
        F.monotonically_increasing_id().alias("row_id"),
        F.col("value").alias("line"),
    )


def assign_line_numbers(lines_df: DataFrame, scratch: Scratch) -> DataFrame:
    """Return `name`, `line_number` (1-based per file) and `line` for `add_line_positions` output.

    Large files are still read in parallel splits, each offset by the line count of the preceding
    splits. The input is materialized first because a second read might split the files differently.
    """
    split_keys = ["name", "split_start"]
    lines_df = scratch.save(lines_df)
    splits_df = lines_df.groupBy(split_keys).agg(
        F.max("row_id").alias("last_id"), F.count("*").alias("size")
    )
    last_line_no = F.sum("size").over(Window.partitionBy("name").orderBy("split_start"))
    offsets_df = splits_df.select(
        *split_keys, (last_line_no - F.col("last_id")).alias("shift")
    )
    return lines_df.join(scratch.save(offsets_df), split_keys).select(
        "name", (F.col("row_id") + F.col("shift")).alias("line_number"), "line"
    )


def read_dump(spark: SparkSession, input_dir: str, scratch: Scratch) -> DataFrame:
    """Read a directory's lines as `source_file`, `line_no` (1-based per file) and `doc`."""
    lines_df = add_line_positions(
        read_lines(spark, input_dir), Folder(spark, input_dir)
    )
    return assign_line_numbers(lines_df, scratch).toDF("source_file", "line_no", "doc")


class PartFileFolder(Folder):
    """A single-writer directory of consecutively numbered files like `<stem>_part_0001.jsonl`."""

    def __init__(self, spark: SparkSession, path: str, stem: str | None = None):
        super().__init__(spark, path)
        self._stem = stem or self.path.rpartition("/")[2]

    def last_number(self) -> int:
        """Return the highest part number, or 0 if there are no part files."""
        names = self.find(f"{escape_glob(self._stem)}_part_*{PART_SUFFIX}")
        part_numbers = (
            name.removesuffix(PART_SUFFIX).rpartition("_")[2] for name in names
        )
        return max(
            (int(number) for number in part_numbers if number.isdecimal()), default=0
        )

    def add(self, df: DataFrame, rows_per_file: int) -> int:
        """Append records as new UTF-8 part files and return the number of files written.

        Each file is committed atomically. NULL fields are omitted. Existing parts are unchanged.
        """
        with Scratch(df.sparkSession, parent=f"{self.path}/{UNFINISHED}") as staging:
            writer = df.write.option("maxRecordsPerFile", rows_per_file)
            writer.json(
                staging.path, ignoreNullFields=True, encoding="UTF-8", lineSep="\n"
            )
            staged_files = [
                f"{UNFINISHED}/{staging.name}/{name}"
                for name in sorted(staging.find("part-*"))
            ]
            non_empty_files = [name for name in staged_files if self.size(name)]
            for part_number, name in enumerate(non_empty_files, self.last_number() + 1):
                self.rename(name, self._part_name(part_number))
        return len(non_empty_files)

    def add_empty(self) -> None:
        """Write an empty part file to distinguish an empty table from one not yet exported."""
        self.write_text(self._part_name(self.last_number() + 1), "")

    def _part_name(self, part_number: int) -> str:
        return f"{self._stem}_part_{part_number:04d}{PART_SUFFIX}"
