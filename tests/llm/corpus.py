"""Helpers for building small test corpora. All texts are synthetic."""

import random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from clickmart.llm.inputs import CORPUS_SCHEMAS

# Syllables for three synthetic languages.
SYLLABLES = {
    "aa": "ka lo mi nu pe ra si to ve wa".split(),
    "bb": "sch urg eld örn ach ütz ing erb ald ost".split(),
    "cc": "жа ло ми ну пе ра си то вэ да".split(),
}

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "key row node draw bucket slice rank count score length offset tile index position payload "
    "sha1 toxic lists all threshold"
).split()

EDGE_CASE_TEXTS = [None, "", " \n\t ", "x", "1234 !?", "a\0b 😀 İẞ z", "y" * 300_000]


def generate_words(rng, count, lang="aa"):
    """Generate `count` random words in a synthetic language."""
    return [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(count)
    ]


def generate_text(seed, count, lang="aa"):
    """Generate a seeded random text of `count` words."""
    return " ".join(generate_words(random.Random(seed), count, lang))


def make_arrow_table(name, rows):
    """Build an Arrow corpus table from tuples, filling missing trailing values with null."""
    schema = to_arrow_schema(StructType.fromDDL(CORPUS_SCHEMAS[name]))
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def table(spark, name, rows, num_partitions=3):
    """Create a DataFrame from tuples using the named corpus table's schema."""
    return spark.createDataFrame(make_arrow_table(name, rows)).repartition(
        num_partitions
    )


def documents(spark, texts):
    """Create a documents DataFrame from texts, with sequential IDs starting at 0."""
    return table(spark, "documents", enumerate(texts))


def write_corpus(output_dir, **tables):
    """Write all corpus tables as Parquet files. Omitted tables are written empty."""
    for name in CORPUS_SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), f"{output_dir}/{name}.parquet"
        )
    return str(output_dir)


def with_conflicting_columns(df):
    """Add string columns whose names conflict with the operators' internal columns."""
    return df.withColumns(
        {name: F.lit("extra") for name in [*CONFLICTING_COLUMN_NAMES, "a.b"]}
    )


def make_edge_case_rows():
    """Return rows with edge-case and very long texts, exact duplicates, and reused or null IDs."""
    return [
        *enumerate(EDGE_CASE_TEXTS),
        (20, generate_text(20, 30_000), "aa"),
        *[(21, generate_text(21, 40), "aa")] * 3,
        (22, generate_text(22, 40), None),
        (22, generate_text(23, 40, "bb"), "bb"),
        (None, generate_text(24, 40), "aa"),
        (None, None),
    ]
