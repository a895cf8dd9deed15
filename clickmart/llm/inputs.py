"""Read corpus tables from a data directory, each stored as a `<name>.parquet` file or directory."""

import os

from pyspark.sql import DataFrame, SparkSession

CORPUS_SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table with its declared schema."""
    return spark.read.schema(CORPUS_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def default_tokenizer_path() -> str:
    """Return the path of the byte-level BPE tokenizer under `TOKENIZER_DIR`."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
