"""Pure-Python reference implementation of event document parsing and normalization."""

import json

from clickmart import schemas


class JsonNumber(str):
    """A JSON number that preserves its source text."""


class DuplicateKeyError(ValueError):
    """Raised when a JSON object contains a duplicate key."""


def _reject_json_constant(text):
    raise ValueError(text)


def _reject_duplicate_keys(pairs):
    if len(dict(pairs)) < len(pairs):
        raise DuplicateKeyError
    return dict(pairs)


def parse_object(line, repeats_allowed=False):
    """Parse a line as a JSON object, returning None if it is invalid or not an object."""
    try:
        value = json.loads(
            line,
            parse_int=JsonNumber,
            parse_float=JsonNumber,
            parse_constant=_reject_json_constant,
            object_pairs_hook=dict if repeats_allowed else _reject_duplicate_keys,
        )
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def documents(lines):
    """Return parsed documents keyed by line number, skipping invalid lines."""
    parsed = {line["line_no"]: parse_object(line["doc"]) for line in lines}
    return {
        line_no: document
        for line_no, document in parsed.items()
        if document is not None
    }


def event_id(document):
    """Return the document's `_id`, unwrapping `$oid`, or None if it is not a string."""
    value = document.get("_id")
    value = value.get("$oid") if isinstance(value, dict) else value
    return value if type(value) is str else None


def json_type_name(value):
    """Return the JSON type name of a parsed value."""
    if isinstance(value, JsonNumber):
        return "int" if value.lstrip("-").isdigit() else "double"
    if isinstance(value, dict):
        return "objectId" if list(value) == ["$oid"] else "object"
    return {type(None): "null", bool: "bool", str: "string", list: "array"}[type(value)]


def compact(value):
    """Serialize a parsed value as compact JSON."""
    if isinstance(value, JsonNumber):
        return value
    if isinstance(value, dict):
        return (
            "{" + ",".join(f"{compact(k)}:{compact(v)}" for k, v in value.items()) + "}"
        )
    if isinstance(value, list):
        return "[" + ",".join(map(compact, value)) + "]"
    return json.dumps(value, ensure_ascii=False)


def text(value):
    """Convert a parsed value to the string stored in the warehouse."""
    if isinstance(value, (dict, list)):
        return compact(value)
    return "" if value is None else str(value)


def get_field_text(document, key):
    """Return a field as a string, or None if it is null or missing."""
    return None if document.get(key) is None else text(document[key])


def get_exported_fields(record, keys):
    """Return the given fields as exported strings. Only missing fields map to None."""
    return {key: text(record[key]) if key in record else None for key in keys}


def options(value):
    """Normalize an `option` value into a list of option records."""
    records = []
    for element in (
        [value] if isinstance(value, dict) else value if isinstance(value, list) else []
    ):
        if not isinstance(element, dict):
            records.append([text(element), "", "", ""])
        elif element is not value and "option_label" in element:
            records.append([text(element.get(name)) for name in schemas.OPTION_FIELDS])
        else:
            records += [
                [key, "", text(field_value), ""] for key, field_value in element.items()
            ]
    return [dict(zip(schemas.OPTION_FIELDS, record)) for record in records]


def normalize_cart(value):
    """Normalize a `cart_products` value into a list of cart lines."""
    return [
        {
            **get_exported_fields(line, schemas.CART_LINE_FIELDS),
            "option": options(line.get("option")),
        }
        for line in (value if isinstance(value, list) else [value])
        if isinstance(line, dict)
    ]


def raw_event(document):
    """Convert a document to its exported raw event row."""
    return {
        **get_exported_fields(document, schemas.EVENT_TEXT_FIELDS),
        "_id": event_id(document),
        "option": options(document.get("option")),
        "cart_products": normalize_cart(document.get("cart_products")),
    }
