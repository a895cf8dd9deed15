"""Queries that run each operator on a full table. Each query takes `(spark, data_dir)`."""

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickmart.llm import (
    decontamination,
    language_id,
    language_model,
    licenses,
    near_duplicates,
    neighbours,
    packing,
    sharding,
    toxicity,
    warc,
)
from clickmart.llm.inputs import default_tokenizer_path, read_table
from clickmart.sources.scratch import Scratch, materialize

SHARD_COUNT = 40
NEIGHBOUR_COUNT = 5


def in_fold(fold: int, fold_count: int) -> Column:
    """Check whether `doc_id` hashes to the given fold. Null ids are not in any fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % fold_count).eqNullSafe(fold)


def text_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's likelihood with a hidden Markov model trained on 80% of the corpus."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = in_fold(1, 5)
    model = language_model.train_language_model(docs.where(~is_held_out))
    scores = language_model.score_likelihood(docs, model)
    return scores.select("doc_id", is_held_out.alias("held_out"), *scores.columns[1:])


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's license notices, or a single placeholder row if it has none."""
    docs = read_table(spark, data_dir, "documents")
    return licenses.scan_licenses(docs, licenses.train_license_model(docs))


def packing_layout(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Return each document chunk's packed position, with a checksum instead of its token ids."""
    chunks = packing.tokenize_and_chunk(
        docs, tokenizer_path or default_tokenizer_path()
    )
    return packing.pack_chunks(
        chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all document chunks into 2,048-token sequences and return their positions."""
    return packing_layout(read_table(spark, data_dir, "documents"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write pages to WARC archives with deduplicated payloads and read back each page's record."""
    with Scratch(spark) as scratch:
        pages = read_table(spark, data_dir, "pages")
        warc.write_archives(pages, scratch.path, datetime.now(timezone.utc))
        records = warc.read_archives(spark, scratch.path)
        headers = materialize(records.drop("payload", "url", "date"))
    return warc.resolve_revisits(headers).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained on the labels of 80% of the corpus."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = in_fold(0, 5)
    labels = read_table(spark, data_dir, "labels").where(~is_held_out)
    return toxicity.classify_toxicity(
        docs, toxicity.train_toxicity(docs, labels), labels
    ).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        (F.col("score") >= toxicity.DEFAULT_THRESHOLD).cast("int").alias("predicted"),
        "threshold",
        "rejected",
    )


def near_duplicate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and link count."""
    clusters = near_duplicates.cluster_near_duplicates(
        read_table(spark, data_dir, "documents")
    )
    return clusters.select("doc_id", "class_id", "n_links")


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write 40 shuffled shards of equal row count and read back each document's position."""
    docs = read_table(spark, data_dir, "documents")
    sharded = sharding.shuffle_into_shards(docs, SHARD_COUNT)
    return sharding.write_shards(sharded, Scratch(spark).path).select(
        "doc_id",
        sharding.record_bytes().alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return documents that contain a benchmark item, with the item and the match position."""
    docs = read_table(spark, data_dir, "documents")
    return decontamination.find_contamination(
        docs, read_table(spark, data_dir, "benchmark")
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours of each embedding whose id is divisible by 50."""
    embeddings = read_table(spark, data_dir, "embeddings")
    index = neighbours.build_index(embeddings)
    query_vectors = embeddings.where("vec_id % 50 = 0")
    probe_config = neighbours.tune_probing(index, query_vectors, NEIGHBOUR_COUNT)
    return neighbours.search_index(index, query_vectors, NEIGHBOUR_COUNT, probe_config)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each document's language with a model trained on two thirds of the corpus."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = in_fold(1, 3)
    predictions = language_id.identify_languages(
        docs, language_id.train_language_identifier(docs.where(~is_held_out))
    )
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), *predictions.columns[1:]
    )
