"""Parsing, validation and duplicate detection for the event documents in a dump.

A *document* is a line that holds one JSON object without duplicate keys.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickmart.functions import json_text
from clickmart.functions.columns import bind
from clickmart.functions.documents import document_id, document_value, parse_document
from clickmart.operators.skew import join_lookup

# Composite key that identifies and orders lines across all dumps. It includes the line hash
# because two dumps may share a file name.
LINE_KEY = ["source_file", "line_no", "line_hash"]


def parse_lines(lines: DataFrame) -> DataFrame:
    """Add `parsed` to the lines in `doc`. It is NULL where a line is not a document."""
    # The generator keeps filters on `parsed` from being pushed down, which would parse twice.
    return lines.withColumn("parsed", F.explode(F.array(parse_document(F.col("doc")))))


def parse_documents(lines: DataFrame) -> DataFrame:
    """Parse the lines and return the valid documents, without deduplicating them."""
    return parse_lines(lines).where(F.col("parsed").isNotNull())


def _is_object_with_id(line: Column) -> Column:
    """Apply the same validation as `parse_document` and `document_id`, but allow duplicate keys."""

    def is_valid_id(node: Column) -> Column:
        id_node = F.when(
            json_text.is_object(node), json_text.get_member(node, "$oid")
        ).otherwise(node)
        return json_text.is_string(id_node)

    record = json_text.parse_json_strict(
        json_text.to_node(line), json_text.projection_schema("_id")
    )
    return bind(record[json_text.key_node("_id")], is_valid_id)


def inspect_lines(lines: DataFrame) -> DataFrame:
    """Validate each line and add its `event_id`, Variant `document` and `field_count`.

    Invalid lines get a `defect` instead: 'malformed' or 'repeated_key'.
    """
    defect = F.when(_is_object_with_id(F.col("doc")), "repeated_key").otherwise(
        "malformed"
    )
    is_valid = F.isnotnull("event_id")
    fields = document_value(as_type="map<string, variant>")
    return (
        parse_lines(lines)
        .withColumn("event_id", document_id())
        .select(
            *lines.columns,
            "event_id",
            F.when(is_valid, document_value()).alias("document"),
            F.when(is_valid, F.size(fields)).alias("field_count"),
            F.when(~is_valid, defect).alias("defect"),
        )
    )


def find_duplicate_lines(
    inspected: DataFrame, existing: DataFrame | None = None
) -> DataFrame:
    """Return the `LINE_KEY` of each line whose event id is on an earlier line or in `existing`."""
    inspected = inspected.select(*LINE_KEY, "event_id").dropna(subset="event_id")
    position = F.struct(F.lit(True).alias("is_new"), *LINE_KEY)
    occurrences = inspected.select("event_id", position.alias("place"))
    if existing is not None:
        min_position = F.struct(F.lit(False).alias("is_new")).alias("place")
        occurrences = occurrences.unionByName(
            existing.select("event_id", min_position), allowMissingColumns=True
        )
    duplicate_ids = (
        occurrences.groupBy("event_id")
        .agg(F.min("place").alias("first_place"), F.count("*").alias("claims"))
        .where(F.col("claims") > 1)
    )
    candidates = join_lookup(inspected, duplicate_ids, "event_id", how="inner")
    return (
        candidates.where(F.col("first_place") != position).select(LINE_KEY).distinct()
    )
