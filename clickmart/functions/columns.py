"""General-purpose column expressions, mostly for string columns."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# Placeholder for NULL in a surrogate key. Existing keys depend on this exact string.
NULL_KEY_PART = "_dbt_utils_surrogate_key_null_"


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once however often `func` references it."""
    return F.transform(F.array(value), func)[0]


def has_text(value: ColumnOrName) -> Column:
    """Check that the value is neither NULL nor empty. The tracker uses both for missing values."""
    value = as_column(value)
    return value.isNotNull() & (value != "")


def parse_digits(text: ColumnOrName, max_digits: int) -> Column:
    """Parse a string of 1 to `max_digits` ASCII digits as a bigint. Anything else returns NULL.

    A plain cast would also accept signs and padding.
    """
    text = as_column(text)
    return F.when(text.rlike(rf"\A[0-9]{{1,{max_digits}}}\z"), text.try_cast("bigint"))


def sum_or_zero(value: ColumnOrName) -> Column:
    """Sum the non-null values in a group, returning 0 if there are none."""
    return F.coalesce(F.sum(value), F.lit(0))


def surrogate_key(*cols: ColumnOrName) -> Column:
    """Return the hex MD5 of the columns, cast to strings and joined with dashes.

    NULL and '' produce different keys.
    """
    key_parts = [
        F.coalesce(as_column(col).cast("string"), F.lit(NULL_KEY_PART)) for col in cols
    ]
    return F.md5(F.concat_ws("-", *key_parts))
