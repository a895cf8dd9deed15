"""SQL fragments shared by the `*_sql` modules.

Each of those modules defines the expected output of its query module as DuckDB SQL over the input
tables. This reference SQL is written for clarity rather than scale, and the tests validate each
query against it.
"""

from clickmart.functions.columns import NULL_KEY_PART


def parse_bigint(expr: str, max_digits: int) -> str:
    """Build SQL that casts a string of 1 to `max_digits` digits to BIGINT, or else returns NULL."""
    return f"CASE WHEN regexp_full_match({expr}, '[0-9]{{1,{max_digits}}}') THEN {expr}::BIGINT END"


def key(*columns: str) -> str:
    """Build SQL for an MD5 surrogate key over the given columns."""
    exprs = [f"coalesce({column}::VARCHAR, '{NULL_KEY_PART}')" for column in columns]
    return f"md5(concat_ws('-', {', '.join(exprs)}))"


def count_where(condition: str) -> str:
    """Build SQL for a conditional count that returns a non-null BIGINT."""
    return f"count(*) FILTER ({condition})"


EVENT_ROWS = f"""(
    SELECT *, make_timestamp(t * 1000000) AS event_at
    FROM (SELECT *, {parse_bigint("time_stamp", 10)} AS t FROM raw_events)
)"""

EVENTS = f"(SELECT DISTINCT ON (_id) * FROM {EVENT_ROWS})"

DEVICE_EVENTS = f"(SELECT * FROM {EVENTS} WHERE device_id <> '' AND t IS NOT NULL)"

PRICE_FORMAT = r"""CASE
    WHEN coalesce(price, '') = '' THEN 'missing'
    WHEN regexp_full_match(price, '(\d+|\d{1,3}(,\d{3})+)\.\d\d') THEN 'dot_decimal'
    WHEN regexp_full_match(price, '(\d+|\d{1,3}(\.\d{3})+),\d\d') THEN 'comma_decimal'
    ELSE 'other'
END"""

PRICE_NUMBER = f"""CASE
    WHEN {PRICE_FORMAT} LIKE '%decimal' THEN regexp_replace(price, '[,.]', '', 'g')::DOUBLE / 100
    ELSE try_cast(regexp_replace(price, '[^0-9.]', '', 'g') AS DOUBLE)
END"""
