"""Extract individual fields from event documents.

These expressions read the columns `doc` (the raw JSON line) and `parsed` (see `parse_document`).
Most values come from the Variant; the line is reparsed only when the original formatting matters.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from clickmart.functions import json_text


def parse_document(line: Column) -> Column:
    """Parse a JSON line into a Variant array whose first element is the document.

    Returns NULL unless the line is exactly one JSON object without duplicate keys. The second
    element is a checksum of the line, which the parser reaches only if there is no trailing
    content. If parsing fails, it is retried with oversized values replaced by placeholders; the
    field expressions then read those values from the raw line.
    """
    checksum = F.xxhash64(line)

    def try_parse(parsed: Column, is_retry: Column) -> Column:
        text = F.when(is_retry, json_text.replace_oversized_values(line)).otherwise(
            line
        )
        envelope = F.concat(
            F.lit("["), text, F.lit(","), checksum.cast("string"), F.lit("]")
        )
        return F.coalesce(parsed, F.try_parse_json(envelope))

    def validate(parsed: Column) -> Column:
        return F.when(F.try_variant_get(parsed, "$[1]", "bigint") == checksum, parsed)

    parsed = F.aggregate(
        F.lit([False, True]), F.lit(None).cast("variant"), try_parse, validate
    )
    return F.when(line.rlike(r"\A\s*+\{"), parsed)


def document_value(*keys: str, as_type: str = "variant") -> Column:
    """Return the value at the given key path, or the whole document if no keys are given."""
    path = "$[0]" + "".join(f'["{key}"]' for key in keys)
    return F.try_variant_get("parsed", path, as_type)


def _value_of_type(sql_type: str, *keys: str) -> Column:
    has_type = F.schema_of_variant(document_value(*keys)) == sql_type
    return F.when(has_type, document_value(*keys, as_type=sql_type))


def document_id() -> Column:
    """Return the string at `_id.$oid` or `_id`, or NULL if neither is a string."""
    return F.coalesce(
        _value_of_type("STRING", "_id", "$oid"), _value_of_type("STRING", "_id")
    )


def field_integer(key: str) -> Column:
    """Return the field as a bigint if it is a JSON integer literal, otherwise NULL."""
    return _value_of_type("BIGINT", key)


def get_integer_field(key: str) -> Column:
    """Return a top-level field of any JSON type as a `json_text` node."""
    return json_text.get_member(json_text.to_node(F.col("doc")), key)


def get_field_node() -> Column:
    """Return all top-level fields as a map of nodes (see `json_text.members`)."""
    return json_text.members(json_text.to_node(F.col("doc")))


def field_columns(*keys: str) -> list[Column]:
    """Extract top-level fields as string columns, with NULL for null or missing fields."""
    raw_values = json_text.member_texts(get_field_node())

    def extract_field(key: str) -> Column:
        is_non_string = ~F.schema_of_variant(document_value(key)).isin("STRING", "VOID")
        return F.when(is_non_string, raw_values[json_text.key_node(key)]).otherwise(
            document_value(key, as_type="string")
        )

    return [
        (document_id() if key == "_id" else extract_field(key)).alias(key)
        for key in keys
    ]
