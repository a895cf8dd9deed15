"""Exploratory profiling of the schemaless documents returned by `parse_documents`."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickmart.functions import json_text
from clickmart.functions.columns import bind
from clickmart.functions.documents import (
    document_id,
    get_field_node,
    document_value,
    field_columns,
    field_integer,
    get_integer_field,
)
from clickmart.operators.skew import join_lookup, with_row_number
from clickmart.sources.scratch import materialize

_MAX_EPOCH_SECOND = 9_999_999_999


def summarize_documents(documents: DataFrame) -> DataFrame:
    """Return one row with the document count and the lowest-id document as a sample."""
    with_ids = documents.select(document_id().alias("id"), "line_no", "doc")
    sample = F.min(F.when(F.col("id").isNotNull(), F.struct("id", "line_no", "doc")))
    return with_ids.agg(
        F.count("*").alias("total_documents"),
        sample["id"].alias("sample_id"),
        sample["doc"].alias("sample_doc"),
    )


def explode_fields(documents: DataFrame) -> DataFrame:
    """Explode top-level document keys into rows of `line_no`, `field`, `node` and `value_type`."""
    entries = documents.select(
        "line_no", F.explode(get_field_node()).alias("key", "node")
    )
    return entries.select(
        "line_no",
        json_text.string_text(F.col("key")).alias("field"),
        "node",
        json_text.node_type(F.col("node")).alias("value_type"),
    )


def field_types(documents: DataFrame) -> DataFrame:
    """Return the document count and the first and last line numbers for each field and type."""
    return (
        explode_fields(documents)
        .groupBy("field", "value_type")
        .agg(
            F.count("*").alias("document_count"),
            F.min("line_no").alias("first_line_no"),
            F.max("line_no").alias("last_line_no"),
        )
    )


def field_profile(documents: DataFrame) -> DataFrame:
    """Return the inferred schema: each field's types and its null and non-null counts."""
    null_count = F.sum(
        F.when(F.col("value_type") == "null", F.col("document_count")).otherwise(0)
    )
    return (
        field_types(documents)
        .groupBy("field")
        .agg(
            F.array_join(F.sort_array(F.collect_list("value_type")), ",").alias(
                "types"
            ),
            (F.sum("document_count") - null_count).alias("not_null_count"),
            null_count.alias("null_count"),
        )
        .orderBy("field")
    )


def field_presence(documents: DataFrame) -> DataFrame:
    """Return the count and share of documents that contain each field, per event kind.

    This is a starting point for a data dictionary: it distinguishes fields that do not apply to an
    event kind from fields that are sometimes missing.
    """
    keys = documents.select(
        *field_columns("collection"),
        F.posexplode(F.json_object_keys("doc")).alias("at", "field"),
    )
    # Each document has one key at position 0, so those keys count the documents in the same pass.
    counts = materialize(
        keys.groupBy("collection", "field").agg(
            F.count("*").alias("document_count"),
            F.count_if(F.col("at") == 0).alias("firsts"),
        )
    )
    totals = counts.groupBy("collection").agg(F.sum("firsts").alias("total"))
    share = (F.col("document_count") / F.col("total")).alias("share")
    with_totals = join_lookup(counts, totals, "collection")
    return with_totals.select("collection", "field", "document_count", share)


def time_range(documents: DataFrame) -> DataFrame:
    """Return the time range of documents with integer epoch seconds in `time_stamp`, as one row."""
    seconds = F.col("second")
    timestamp = F.timestamp_seconds(
        F.when(seconds.between(0, _MAX_EPOCH_SECOND), seconds)
    )
    return documents.select(field_integer("time_stamp").alias("second")).agg(
        F.min(timestamp).alias("min_time"),
        F.max(timestamp).alias("max_time"),
        F.count(timestamp).alias("timed_documents"),
        F.count_if(timestamp.isNull()).alias("untimed_documents"),
    )


def ranked_counts(df: DataFrame, column: str, count_name: str) -> DataFrame:
    """Count rows by `column` and assign a `position` by descending count, with ties by value."""
    counts = df.groupBy(column).agg(F.count("*").alias(count_name))
    return with_row_number(
        counts, F.desc(count_name), F.asc_nulls_last(column)
    ).orderBy("position")


def option_shapes(documents: DataFrame) -> DataFrame:
    """Count documents by the JSON type of `option`, using 'missing' when the key is absent."""

    def classify_shape(option: Column) -> Column:
        return (
            F.when(option.isNull(), "missing")
            .when(option.startswith("["), "array")
            .when(option.startswith("{"), "object")
            .otherwise(bind(get_integer_field("option"), json_text.node_type))
        )

    shapes = documents.select(
        bind(F.to_json(document_value("option")), classify_shape).alias("shape")
    )
    return ranked_counts(shapes, "shape", "document_count")


def option_label_counts(documents: DataFrame) -> DataFrame:
    """Count option elements by their raw `option_label`, before normalization.

    Only documents with at least one labelled element are included. Their unlabelled elements are
    counted under NULL.
    """
    option = F.col("option")
    key = json_text.key_node("option_label")
    elements = F.when(
        json_text.is_array(option), json_text.array_elements(option)
    ).otherwise(F.array(option))
    option_maps = F.transform(
        elements,
        lambda element: F.when(
            json_text.is_object(element), json_text.members(element)
        ),
    )
    options_to_count = bind(
        option_maps,
        lambda maps: F.when(
            F.exists(maps, lambda fields: F.map_contains_key(fields, key)), maps
        ),
    )
    label = F.col("fields")[key]
    labels = (
        documents.where(document_value("option").isNotNull())
        .select(get_integer_field("option").alias("option"))
        .select(F.explode(options_to_count).alias("fields"))
        .select(
            F.when(label.isNotNull(), json_text.node_text(label)).alias("option_label")
        )
    )
    return ranked_counts(labels, "option_label", "option_count")
