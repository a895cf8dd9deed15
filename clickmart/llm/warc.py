"""Deduplicated WARC archives: one response per payload, with revisit records for its duplicates.

Only headers are grouped by payload digest. Each task streams its own `.warc.gz` files, one gzip
member per record, to a directory accessible to both Spark and `pyarrow.fs`. The `manifest` Parquet
table in that directory is committed last and is the authoritative list of files.
"""

import gzip
import itertools
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from clickmart.llm.frames import drop_rows_by_key, fingerprint
from clickmart.llm.warc_records import (
    RECORD_SCHEMA,
    format_capture,
    format_warcinfo,
    parse_captures,
)
from clickmart.operators.skew import join_lookup, repeat_rows, get_shuffle_partitions
from clickmart.sources.files import Folder
from clickmart.sources.scratch import Scratch

_MANIFEST_SCHEMA = "name string, records bigint, bytes bigint"
_GZIP_LEVEL = 3
_BATCH_BYTES = 4 << 20
_BATCH_ROWS = 1000


def write_archives(
    pages: DataFrame,
    path: str,
    captured_at: datetime,
    min_payload_bytes: int = 0,
    archive_bytes: int = 1 << 30,
) -> DataFrame:
    """Write one record per (`page_id`, `url`, `html`) row to a new directory; return its manifest.

    Payloads of at least `min_payload_bytes` are deduplicated: the row with the largest `page_id`
    becomes the response and the rest become revisits. Ties go to the larger URL, nulls rank lowest,
    and exact duplicate rows become revisits of the same response. Smaller payloads are always
    written as responses. Null HTML becomes an empty payload, a null or empty URL becomes
    `about:blank`, and payloads are never truncated. Other columns are ignored. Empty input produces
    no archives. Files roll over after the record that reaches `archive_bytes`.
    """
    spark = pages.sparkSession
    folder_uri = Folder(spark, path).arrow_uri
    date = captured_at.astimezone(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    payload = F.coalesce("html", F.lit("")).cast("binary")
    captures = pages.select(
        "page_id",
        "url",
        F.unhex(F.sha1(payload)).alias("sha1"),
        F.octet_length(payload).alias("payload_bytes"),
        payload.alias("payload"),
    )
    key = fingerprint("page_id", "url", "sha1")
    is_original = F.col("original") == F.struct("page_id", "url")
    with Scratch(spark) as scratch:
        dedup_candidates = captures.where(F.col("payload_bytes") >= min_payload_bytes)
        headers = scratch.save(
            dedup_candidates.groupBy("sha1", "page_id", "url", "payload_bytes").count()
        )
        originals = headers.groupBy("sha1").agg(
            F.max(F.struct("page_id", "url")).alias("original"),
            F.sum("count").alias("records"),
        )
        duplicate_digests = originals.where("records > 1").drop("records")
        duplicates = scratch.save(
            join_lookup(headers, duplicate_digests, "sha1", how="inner")
        )

        keys_to_drop = duplicates.where(~is_original | (F.col("count") > 1)).select(
            key.alias("key"), is_original.alias("keep_one")
        )
        responses = drop_rows_by_key(captures, key, keys_to_drop).withColumn(
            "copy", F.lit(1)
        )
        revisits = repeat_rows(duplicates, "count", "copy").where(
            ~is_original | (F.col("copy") > 1)
        )
        records = responses.unionByName(
            revisits.drop("count"), allowMissingColumns=True
        )
        manifest = records.mapInArrow(
            lambda batches: _write_files(batches, folder_uri, date, archive_bytes),
            _MANIFEST_SCHEMA,
        )
        manifest.write.parquet(f"{path}/manifest")
    return _read_manifest(spark, path)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read response and revisit records from an archive directory. Only responses have a `payload`.

    Every payload is verified against its digest, and a corrupt archive fails the read.
    """
    folder_uri = Folder(spark, path).arrow_uri
    schema = to_arrow_schema(StructType.fromDDL(RECORD_SCHEMA))

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file_name in batch["name"].to_pylist():
                yield from _read_file(folder_uri, file_name, schema)

    files = _read_manifest(spark, path).select("name")
    return files.repartition(get_shuffle_partitions(files), "name").mapInArrow(
        read_partition, RECORD_SCHEMA
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Join revisits to their responses, adding the response's page id as `refers_to`.

    If `records` has a `payload` column, revisit payloads are restored from the response. Both
    columns are null for unmatched revisits, and `refers_to` is null for responses. To handle skew,
    a response with many revisits is spread across tasks.
    """
    payload_cols = ["payload"] if "payload" in records.columns else []
    records = records.drop("refers_to")
    responses = records.where(F.col("record_type") == "response")
    originals = responses.select(
        F.col("record_id").alias("original_id"),
        F.col("page_id").alias("refers_to"),
        *payload_cols,
    )
    revisits = records.where(F.col("record_type") == "revisit").drop(*payload_cols)
    resolved = join_lookup(revisits, originals, "original_id")
    return responses.unionByName(resolved, allowMissingColumns=True)


def _read_manifest(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{path}/manifest")


def _write_files(
    batches: Iterator[pa.RecordBatch], folder_uri: str, date: str, archive_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Write archives to temporary files, renamed when complete. Retries reuse the final names."""
    fs, root = FileSystem.from_uri(folder_uri)
    captures = (
        capture
        for batch in batches
        for start in range(0, len(batch), _BATCH_ROWS)
        for capture in batch.slice(start, _BATCH_ROWS).to_pylist()
    )
    for file_index, first_capture in enumerate(captures):
        file_name = (
            f"part-{TaskContext.get().partitionId():06d}-{file_index:04d}.warc.gz"
        )
        temp_path = f"{root}/{file_name}.{uuid.uuid4().hex}.open"
        record_count = 0
        with fs.open_output_stream(
            temp_path, compression=None, buffer_size=_BATCH_BYTES
        ) as stream:
            bytes_written = stream.write(
                gzip.compress(format_warcinfo(file_name, date), _GZIP_LEVEL, mtime=0)
            )
            for capture in itertools.chain([first_capture], captures):
                record = format_capture(capture, date)
                bytes_written += stream.write(
                    gzip.compress(record, _GZIP_LEVEL, mtime=0)
                )
                record_count += 1
                if bytes_written >= archive_bytes:
                    break
        fs.move(temp_path, f"{root}/{file_name}")
        yield pa.RecordBatch.from_pylist(
            [{"name": file_name, "records": record_count, "bytes": bytes_written}]
        )


def _read_file(
    folder_uri: str, file_name: str, schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    fs, root = FileSystem.from_uri(folder_uri)
    rows, buffered_bytes = [], 0
    with fs.open_input_stream(f"{root}/{file_name}", compression=None) as stream:
        for capture in parse_captures(gzip.GzipFile(fileobj=stream)):
            rows.append(capture)
            buffered_bytes += capture["payload_bytes"]
            if buffered_bytes >= _BATCH_BYTES or len(rows) >= _BATCH_ROWS:
                yield pa.RecordBatch.from_pylist(rows, schema)
                rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, schema)
