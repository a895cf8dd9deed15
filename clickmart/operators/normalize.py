"""Normalize semi-structured documents and lookup rows to the all-string export format.

Each function is a projection that runs inside the scan, without a shuffle or a Python worker.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickmart import schemas
from clickmart.functions.columns import bind
from clickmart.functions.documents import (
    document_id,
    get_field_node,
    document_value,
    get_integer_field,
)
from clickmart.functions.json_text import key_node, member_texts
from clickmart.functions.options import cart_records, option_records


def event_record(event_id: Column, fields: Column) -> Column:
    """Build a raw event struct from a document's id and the fields from `get_field_node`.

    A missing key becomes NULL and a JSON null becomes '', so the two remain distinguishable in the
    warehouse. Both arrays are always present. Keys outside the schema are dropped.
    """
    option_key = key_node("option")
    cart_key = key_node("cart_products")
    scalars = F.map_filter(
        fields, lambda key, _: ~key.isin(key_node("_id"), option_key, cart_key)
    )

    def build_record(text_values: Column) -> Column:
        field_names = [name for name in schemas.EVENT_TEXT_FIELDS if name != "_id"]
        return F.struct(
            event_id.alias("_id"),
            *[text_values[key_node(name)].alias(name) for name in field_names],
            bind(fields[option_key], option_records).alias("option"),
            bind(fields[cart_key], cart_records).alias("cart_products"),
        )

    return bind(member_texts(scalars), build_record)


def normalize_events(documents: DataFrame) -> DataFrame:
    """Convert parsed documents to raw event rows using `event_record`."""
    extracted = documents.select(
        document_id().alias("_id"), get_field_node().alias("fields")
    )
    return extracted.select(
        F.inline(F.array(event_record(F.col("_id"), F.col("fields"))))
    )


def normalize_lookup(df: DataFrame) -> DataFrame:
    """Cast every column of a flat table to string and replace NULL with ''."""
    return df.withColumns(
        {name: F.coalesce(F.col(name).cast("string"), F.lit("")) for name in df.columns}
    )


def _field_nodes(documents: DataFrame, key: str) -> DataFrame:
    documents_with_key = documents.where(document_value(key).isNotNull())
    return documents_with_key.select("line_no", get_integer_field(key).alias("node"))


def option_rows(documents: DataFrame) -> DataFrame:
    """Return one row per normalized top-level option, with its `position` in the document."""
    records = F.posexplode(option_records(F.col("node"))).alias("position", "record")
    return (
        _field_nodes(documents, "option")
        .select("line_no", records)
        .select("line_no", "position", "record.*")
    )


def cart_rows(documents: DataFrame) -> DataFrame:
    """Return one row per normalized cart line and option. Lines without options get position -1."""
    lines = F.posexplode(cart_records(F.col("node"))).alias("line_position", "line")
    return (
        _field_nodes(documents, "cart_products")
        .select("line_no", lines)
        .select(
            "*", F.posexplode_outer("line.option").alias("option_position", "record")
        )
        .select(
            "line_no",
            "line_position",
            F.coalesce("option_position", F.lit(-1)).alias("option_position"),
            *[f"line.{name}" for name in schemas.CART_LINE_FIELDS],
            "record.*",
        )
    )
