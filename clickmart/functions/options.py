"""Normalize the tracker's options and carts into arrays of structs with a uniform string schema.

Inputs are `json_text` nodes.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from clickmart import schemas
from clickmart.functions.columns import bind
from clickmart.functions.json_text import (
    array_elements,
    is_array,
    is_object,
    key_node,
    member_texts,
    members,
    node_text,
    string_text,
)


def _build_option(**fields: Column) -> Column:
    """Build an option struct, defaulting missing or NULL fields to ''."""
    empty = F.lit("")
    return F.struct(
        *[
            F.coalesce(fields.get(name, empty), empty).alias(name)
            for name in schemas.OPTION_FIELDS
        ]
    )


def _entries_to_options(texts: Column) -> Column:
    return F.transform(
        F.map_entries(texts),
        lambda entry: _build_option(
            option_label=string_text(entry["key"]), value_label=entry["value"]
        ),
    )


def _parse_object_options(texts: Column) -> Column:
    option = _build_option(
        **{name: texts[key_node(name)] for name in schemas.OPTION_FIELDS}
    )
    has_label = texts[key_node("option_label")].isNotNull()
    return F.when(has_label, F.array(option)).otherwise(_entries_to_options(texts))


def _parse_element_options(element: Column) -> Column:
    return F.when(
        is_object(element), bind(member_texts(members(element)), _parse_object_options)
    ).otherwise(F.array(_build_option(option_label=node_text(element))))


def option_records(option: Column) -> Column:
    """Normalize any `option` value into an array of (label, ID, value, value ID) structs.

    Product pages send an array of option records, identified by their `option_label`. Listing
    pages send their filters as an object whose keys become labels. Unlabelled objects in an array
    are parsed the same way, and any other element becomes a label-only record. Scalars produce an
    empty array.
    """
    return (
        F.when(
            is_array(option),
            F.flatten(F.transform(array_elements(option), _parse_element_options)),
        )
        .when(is_object(option), _entries_to_options(member_texts(members(option))))
        .otherwise(F.array())
    )


def _build_cart_line(fields: Column) -> Column:
    def extract_field(name: str) -> Column:
        key = key_node(name)
        return F.when(F.map_contains_key(fields, key), node_text(fields[key])).alias(
            name
        )

    options = bind(fields[key_node("option")], option_records).alias("option")
    return F.struct(*map(extract_field, schemas.CART_LINE_FIELDS), options)


def cart_records(cart: Column) -> Column:
    """Parse a `cart_products` value into line items with string fields and normalized options.

    Each object in an array, or a single object, is one line item. Anything else is an empty cart.
    """
    line_items = (
        F.when(is_array(cart), F.filter(array_elements(cart), is_object))
        .when(is_object(cart), F.array(cart))
        .otherwise(F.array())
    )
    return F.transform(F.transform(line_items, members), _build_cart_line)
