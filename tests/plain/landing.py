"""Pure-Python reference implementation of loading landing zone files into raw tables."""

import json
import re

from clickmart import schemas
from tests.plain.documents import normalize_cart, get_field_text, options, parse_object


def route(name):
    """Return the target raw table for a file name, or None if no route matches."""
    match = re.fullmatch(
        r"processed/(summary|ip_locations|product_details)/.*\.jsonl", name
    )
    return match and match[1]


def get_first_upload_contents(uploads):
    """Map each file name to the content of its earliest upload."""
    latest_first = sorted(uploads, key=lambda upload: -upload["upload_id"])
    return {upload["name"]: upload["content"] for upload in latest_first}


def lines(content):
    """Return the non-blank lines of a file's content."""
    return [line for line in content.split("\n") if line.strip()]


def get_load_error(table, line):
    """Validate a line for the target table and return its error code, or None if it is valid."""

    def is_null_or_object_array(value):
        return value is None or (
            type(value) is list and all(type(item) is dict for item in value)
        )

    try:
        record = json.loads(line, parse_constant=int)
    except ValueError:
        return "invalid_json"
    if type(record) is not dict:
        return "not_object"
    if table != "summary":
        return None
    if not is_null_or_object_array(record.get("option")):
        return "bad_option"
    if not is_null_or_object_array(cart_lines := record.get("cart_products")):
        return "bad_cart"
    if not all(
        is_null_or_object_array(item.get("option")) for item in cart_lines or []
    ):
        return "bad_cart_option"
    return None


def parse_records(name, content):
    """Parse a file's records, returning None if any line fails validation."""
    if any(get_load_error(route(name), line) for line in lines(content)):
        return None
    return [parse_object(line, repeats_allowed=True) for line in lines(content)]


def recover_lines(uploads):
    """Yield a recovery result for each non-blank line of the files that fail to load.

    Each result is (file name, line number, table, error, status, ID, option count,
    cart line count, cart option count).
    """
    for name, content in get_first_upload_contents(uploads).items():
        if not (table := route(name)) or parse_records(name, content) is not None:
            continue
        for line_no, line in enumerate(content.split("\n"), start=1):
            if line.strip():
                yield name, line_no, table, get_load_error(table, line), *_recover_line(
                    table, line
                )


def _recover_line(table, line):
    record = parse_object(line, repeats_allowed=True)
    if record is None:
        return "quarantined", None, None, None, None
    if table != "summary":
        return "intact", get_field_text(record, "_id"), None, None, None
    status, event_options, cart_lines = (
        "intact",
        record.get("option"),
        record.get("cart_products"),
    )
    if get_load_error(table, line):
        status, event_options, cart_lines = (
            "repaired",
            options(event_options),
            normalize_cart(cart_lines),
        )
    cart_option_count = sum(len(item.get("option") or []) for item in cart_lines or [])
    return (
        status,
        get_field_text(record, "_id"),
        len(event_options or []),
        len(cart_lines or []),
        cart_option_count,
    )


def load_records(uploads, table, file_names=None):
    """Return (file name, record) for each row loaded into a table from `file_names` (default: all)."""
    return [
        (name, record)
        for name, content in get_first_upload_contents(uploads).items()
        if route(name) == table and (file_names is None or name in file_names)
        for record in parse_records(name, content) or []
    ]


def flatten_events(rows):
    """Flatten loaded event rows into tuples, replacing arrays with their lengths."""
    return [
        (
            name,
            *[get_field_text(record, key) for key in schemas.EVENT_TEXT_FIELDS],
            *[len(record.get(key) or []) for key in ("option", "cart_products")],
        )
        for name, record in rows
    ]


def detect_columns(rows):
    """Yield (column name, inferred type, row count, null count) for loaded lookup rows."""
    for key in {key for _, record in rows for key in record}:
        values = [get_field_text(record, key) for _, record in rows]
        non_empty = [value for value in values if value]
        if non_empty and all(
            re.fullmatch(r"-?[0-9]{1,18}(\.[0-9]+)?", value) for value in non_empty
        ):
            data_type = "double" if "." in "".join(non_empty) else "bigint"
            yield key, data_type, len(rows), len(rows) - len(non_empty)
        else:
            yield key, "string", len(rows), values.count(None)


def file_results(uploads, file_names):
    """Yield (file name, table, load status, row count) for each file named in a notification."""
    contents = get_first_upload_contents(uploads)
    for name in file_names:
        if not route(name) or name not in contents:
            yield name, route(name), "missing" if route(name) else "ignored", 0
        else:
            rows = parse_records(name, contents[name])
            yield name, route(name), "failed" if rows is None else "loaded", len(
                rows or []
            )
