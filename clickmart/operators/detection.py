"""Schema inference for flat, schemaless records.

Records are string-to-string maps in the `record` column. Exports quote every value, so types are
inferred from the text rather than from the JSON type. Records may have any number of keys: every
value is stored in `record`, and `profile_columns` infers a type for every key. Keys also get their
own typed columns, up to a limit that keeps the Parquet table manageable.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass, replace
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clickmart.functions.columns import has_text

MAX_TYPED_COLUMNS = 500

# Column types in widening order, indexed by width. Width 0 means "no values yet".
_TYPES = ("string", "bigint", "double", "string")
_INTEGER_PATTERN = r"\A-?[0-9]{1,18}"


@dataclass(frozen=True)
class DetectedColumn:
    """A record key, its table column name, and the widest type inferred for its values."""

    key: str
    name: str
    width: int

    @property
    def data_type(self) -> str:
        """The narrowest SQL type that holds every value."""
        return _TYPES[self.width]


def _max_type_width() -> Column:
    """Return an aggregate expression for the type width that the `value` column requires."""
    value = F.col("value")
    return F.max(
        F.when(~has_text(value), 0)
        .when(value.rlike(rf"{_INTEGER_PATTERN}\z"), 1)
        .when(value.rlike(rf"{_INTEGER_PATTERN}\.[0-9]++\z"), 2)
        .otherwise(3)
    )


def detect_columns(
    records: DataFrame,
    known_columns: Sequence[DetectedColumn] = (),
    reserved: Sequence[str] = (),
) -> list[DetectedColumn]:
    """Return `known_columns`, widened to fit the records, plus inferred columns for new keys.

    Scans every value rather than sampling. The most frequent new keys get columns, up to a total of
    `MAX_TYPED_COLUMNS`. Names in `reserved` are never assigned.
    """
    columns = {column.key: column for column in known_columns}
    key_stats = (
        records.select(F.explode("record"))
        .groupBy("key")
        .agg(_max_type_width(), F.count("*").alias("rows"))
        .orderBy(~F.col("key").isin(list(columns)), F.desc("rows"), "key")
    )
    used_names = {
        *reserved,
        *records.columns,
        *(column.name for column in known_columns),
    }
    for key, width, _ in sorted(
        key_stats.take(max(MAX_TYPED_COLUMNS, len(known_columns)))
    ):
        if key not in columns:
            columns[key] = DetectedColumn(
                key, _make_unique_column_name(key, used_names), width
            )
            used_names.add(columns[key].name)
        elif width > columns[key].width:
            columns[key] = replace(columns[key], width=width)
    return list(columns.values())


def _make_unique_column_name(key: str, used_names: set[str]) -> str:
    """Return a unique, catalog-safe column name, even for keys like 'a.b', or 'IP' and 'ip'."""
    base_name = re.sub(r"[^a-z0-9_]", "_", key.lower()) or "_"
    if base_name not in used_names:
        return base_name
    return next(
        name
        for suffix in count(2)
        if (name := f"{base_name}_{suffix}") not in used_names
    )


def with_typed_columns(
    records: DataFrame, columns: Sequence[DetectedColumn]
) -> DataFrame:
    """Add one typed column per detected key. Empty strings become NULL in numeric columns."""
    record = F.col("record")
    typed_columns = [
        record[column.key]
        .try_cast(column.data_type)
        .alias(column.name, metadata={"key": column.key, "width": column.width})
        for column in columns
    ]
    return records.select(*typed_columns, "*")


def get_detected_columns(schema: StructType) -> list[DetectedColumn]:
    """Read the detected columns from the schema metadata written by `with_typed_columns`."""
    return [
        DetectedColumn(field.metadata["key"], field.name, field.metadata["width"])
        for field in schema
        if "key" in field.metadata
    ]


def profile_columns(records: DataFrame) -> DataFrame:
    """Return the inferred type, row count and null count for each record key."""
    row_count = records.count()
    data_type = F.lit(list(_TYPES))[_max_type_width()]
    non_null_count = F.when(data_type == "string", F.count("value")).otherwise(
        F.count_if(has_text("value"))
    )
    return (
        records.select(F.explode("record").alias("column_name", "value"))
        .groupBy("column_name")
        .agg(
            data_type.alias("detected_type"),
            F.lit(row_count).cast("bigint").alias("row_count"),
            (row_count - non_null_count).alias("null_count"),
        )
    )
