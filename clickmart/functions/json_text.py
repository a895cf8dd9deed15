"""Parse schemaless JSON with built-in expressions, preserving key order, types and number format.

Both of Spark's JSON parsers lose information that the export needs. Variant sorts keys and turns
12.0 into 12. `from_json` preserves key order, but when reading strings it conflates true with
"true" and reformats 4200000001.0 as 4.200000001E9. Both ignore content after the first value.

`to_node` therefore preprocesses the text for `from_json`: every string is prefixed with a space,
and numbers that would be reformatted are quoted. Each value parsed from the result is a *node*, a
string whose first character identifies its JSON type. A JSON null is a NULL node.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from clickmart.functions.columns import bind

MEMBERS = MapType(StringType(), StringType())
OVERSIZED_PLACEHOLDER = '{"oversized":true}'

_STRING_MARKER = " "
_STRING_BODY = r'[^"\\]*+(?:\\.[^"\\]*+)*+'
_NUMBER = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?"
_VALUE_END = r"\s*+[,\]}]"
_NEXT_NUMBER = rf'\G((?:[^"0-9-]++|"{_STRING_BODY}")*+)({_NUMBER})(?={_VALUE_END})'
# By default the parser rejects very long strings and numbers.
_UNLIMITED_JSON_OPTIONS = {"maxStringLen": str(2**31 - 1), "maxNumLen": str(2**31 - 1)}
_STRICT_JSON_OPTIONS = _UNLIMITED_JSON_OPTIONS | {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "error",
}


def parse_json_strict(text: Column, schema: DataType) -> Column:
    """Parse the text, returning NULL unless it is exactly one JSON value matching `schema`.

    A checksum of the text is appended. The parser reaches it only if there is no trailing content.
    """
    checksum = F.xxhash64(text)
    envelope = F.concat(
        F.lit('{"value":'), text, F.lit(',"seal":'), checksum.cast("string"), F.lit("}")
    )
    envelope_schema = (
        StructType().add("value", schema).add("seal", "long").add("error", "string")
    )
    return bind(
        F.from_json(envelope, envelope_schema, _STRICT_JSON_OPTIONS),
        lambda parsed: F.when(
            parsed["error"].isNull() & (parsed["seal"] == checksum), parsed["value"]
        ),
    )


def _needs_number_quoting(text: Column) -> Column:
    return text.rlike(rf"[.eE+-][0-9]++{_VALUE_END}")


def _quote_numbers(text: Column) -> Column:
    return F.regexp_replace(text, _NEXT_NUMBER, '$1"$2"')


def preserve_number_format(text: Column) -> Column:
    """Quote the numbers in the JSON text if `from_json` might reformat any of them."""
    return F.when(_needs_number_quoting(text), _quote_numbers(text)).otherwise(text)


def replace_oversized_values(text: Column) -> Column:
    """Replace JSON strings and numbers too long for a Variant with `OVERSIZED_PLACEHOLDER`."""
    string = r'"(?:[^"\\]|\\.){0,1000000}+"'
    number = r"[0-9-][0-9.eE+-]{0,500}+(?![0-9.eE+-])"
    valid_string = r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u\p{XDigit}{4})*+"'
    oversized_pattern = (
        rf'\G((?:[^"0-9-]++|{string}|{number})*+)(?:{valid_string}|{_NUMBER})'
    )
    return F.regexp_replace(text, oversized_pattern, f"$1{OVERSIZED_PLACEHOLDER}")


def to_node(text: Column) -> Column:
    """Convert a JSON object or array to a node. Invalid JSON stays invalid."""
    # Once escaped backslashes and quotes become Unicode escapes, every quote is a delimiter.
    # A space after a quote then either starts a string or is insignificant whitespace.
    backslashes_encoded = F.replace(text, F.lit(r"\\"), F.lit(r"\u005c"))
    quotes_encoded = F.replace(backslashes_encoded, F.lit(r"\""), F.lit(r"\u0022"))
    normalized = F.when(text.contains("\\"), quotes_encoded).otherwise(text)
    marked = F.replace(normalized, F.lit('"'), F.lit('"' + _STRING_MARKER))
    # Quote numbers last so that they do not get the string marker.
    return F.when(_needs_number_quoting(text), _quote_numbers(marked)).otherwise(marked)


def key_node(key: str) -> str:
    """Prefix a key with the string marker to match the keys used by `members` and `get_member`."""
    return _STRING_MARKER + key


def projection_schema(*keys: str) -> StructType:
    """Build a schema that reads only the given members of an object node."""
    return StructType([StructField(key_node(key), StringType()) for key in keys])


def get_member(node: Column, key: str) -> Column:
    """Return one member of an object node, or NULL if null or missing. Cheaper than `members`."""
    return F.from_json(node, projection_schema(key), _UNLIMITED_JSON_OPTIONS)[
        key_node(key)
    ]


def members(node: Column) -> Column:
    """Parse an object node into a map of key nodes to value nodes, preserving key order."""
    return F.from_json(node, MEMBERS, _UNLIMITED_JSON_OPTIONS)


def array_elements(node: Column) -> Column:
    """Parse an array node into an array of nodes."""
    return F.from_json(node, ArrayType(StringType()), _UNLIMITED_JSON_OPTIONS)


def is_string(node: Column) -> Column:
    """Check whether the node is a JSON string."""
    return node.startswith(_STRING_MARKER)


def is_object(node: Column) -> Column:
    """Check whether the node is a JSON object."""
    return node.startswith("{")


def is_array(node: Column) -> Column:
    """Check whether the node is a JSON array."""
    return node.startswith("[")


def string_text(node: Column) -> Column:
    """Strip the marker from a string node, such as a key."""
    return F.substr(node, F.lit(len(_STRING_MARKER) + 1))


def node_type(node: Column) -> Column:
    """Return the type: null, string, bool, int, double, array, objectId ({"$oid": ...}), object."""
    is_object_id = F.json_object_keys(node) == F.array(F.lit(key_node("$oid")))
    return (
        F.when(node.isNull(), "null")
        .when(is_string(node), "string")
        .when(is_array(node), "array")
        .when(is_object(node), F.when(is_object_id, "objectId").otherwise("object"))
        .when(node.isin("true", "false"), "bool")
        .when(node.rlike(r"\A-?[0-9]++\z"), "int")
        .otherwise("double")
    )


def node_text(node: Column) -> Column:
    """Convert a node to the string representation stored in the warehouse.

    Strings are unchanged, numbers keep their original format, booleans become 'True' or 'False',
    null becomes '', and objects and arrays become compact JSON.
    """
    quoted_pattern = rf'("){_STRING_MARKER}({_STRING_BODY}")|"([^"]*+)"'
    return (
        F.when(is_string(node), string_text(node))
        .when(node.isNull(), "")
        .when(node == "true", "True")
        .when(node == "false", "False")
        .when(
            is_object(node) | is_array(node),
            F.regexp_replace(node, quoted_pattern, "$1$2$3"),
        )
        .otherwise(node)
    )


def member_texts(fields: Column) -> Column:
    """Convert the values of a `members` map to strings, so only missing keys return NULL."""
    return F.transform_values(fields, lambda _, value: node_text(value))


def parse_flat_record(text: Column) -> Column:
    """Parse a single JSON object into a map of strings. Any other input returns NULL.

    JSON nulls stay NULL. For duplicate keys, the last value is kept.
    """

    def decode_entry(entry: Column) -> Column:
        value = entry["value"]
        return F.struct(
            string_text(entry["key"]), F.when(value.isNotNull(), node_text(value))
        )

    def deduplicate_keys(fields: Column) -> Column:
        entries = F.map_entries(fields)
        keys = F.map_keys(fields)
        deduped = F.filter(
            entries,
            lambda entry, i: F.array_position(F.reverse(keys), entry["key"])
            == F.size(keys) - i,
        )
        return F.when(F.size(F.array_distinct(keys)) < F.size(keys), deduped).otherwise(
            entries
        )

    entries = bind(parse_json_strict(to_node(text), MEMBERS), deduplicate_keys)
    return F.map_from_entries(F.transform(entries, decode_entry))
