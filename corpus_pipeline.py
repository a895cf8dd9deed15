"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes `(spark, docs, data_dir)` and processes the full output of the previous stage.
The four filter stages return retained rows unchanged, including any extra columns. See the
underlying operators for how null, empty, long and duplicate texts are handled. Empty input
produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from clickmart.llm import decontamination, language_id, near_duplicates, toxicity
from clickmart.llm.inputs import read_table
from clickmart.llm.queries import packing_layout
from clickmart.session import build_session
from clickmart.sources.scratch import Scratch, removing_scratch


def remove_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents whose toxicity score is at or above their language's threshold.

    The classifier is trained on the `labels` table in `data_dir`. If there are no labels, all
    documents are kept. Null text is scored as empty text.
    """
    labels = read_table(spark, data_dir, "labels")
    return toxicity.drop_toxic(docs, toxicity.train_toxicity(docs, labels), labels)


def remove_unknown_languages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents that match none of the languages labeled in the `lang` column.

    Texts that are null, empty or contain no letters are dropped. A null `lang` alone does not
    exclude a document.
    """
    return language_id.filter_by_language(
        docs, language_id.train_language_identifier(docs)
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep one row, the one with the lowest ID, from each cluster of exact or near duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the `benchmark` table. Null texts are kept."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, data_dir, "benchmark")
    )


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Return one row per document chunk with its sequence position. Null text counts as empty."""
    return packing_layout(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("language_id", remove_unknown_languages),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `data_dir`.

    Each stage's output is materialized as Parquet in the shared scratch folder, read back as the
    next stage's input, and deleted once that stage's output has been written.
    """
    docs = read_table(spark, data_dir, "documents")
    previous_scratch = None
    for _, stage in STAGES:
        scratch = Scratch(spark)
        docs = scratch.save(stage(spark, docs, data_dir))
        if previous_scratch:
            previous_scratch.remove()
        previous_scratch = scratch
    return docs


def main() -> None:
    """Run the pipeline on a data folder and write its result."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument("data", help="folder with documents, labels and benchmark")
    parser.add_argument("output", help="new folder for the packed pieces, as Parquet")
    args, spark = parser.parse_args(), build_session()
    with removing_scratch(spark):
        run(spark, args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
