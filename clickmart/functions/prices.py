"""Parse prices in the stores' locale-specific formats."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from clickmart.functions.columns import ColumnOrName, as_column, has_text


def _two_decimal_pattern(grouping: str, point: str) -> str:
    return (
        rf"\A(?:[0-9]++|[0-9]{{1,3}}(?:[{grouping}][0-9]{{3}})++)[{point}][0-9]{{2}}\z"
    )


_DOT_DECIMAL = _two_decimal_pattern(grouping=",", point=".")
_COMMA_DECIMAL = _two_decimal_pattern(grouping=".", point=",")


def detect_price_format(price: ColumnOrName) -> Column:
    """Return 'dot_decimal' (1,234.56), 'comma_decimal' (1.234,56), 'missing' or 'other'."""
    price = as_column(price)
    return (
        F.when(~has_text(price), "missing")
        .when(price.rlike(_DOT_DECIMAL), "dot_decimal")
        .when(price.rlike(_COMMA_DECIMAL), "comma_decimal")
        .otherwise("other")
    )


def parse_price(price: ColumnOrName) -> Column:
    """Parse the price as a double, returning NULL if it is unparsable.

    Outside the two known formats, parsing falls back to keeping only digits and dots, so
    '1 234,56' becomes 123456 and '-5.00' becomes 5. `price_quality` counts these fallbacks.
    """
    price = as_column(price)
    normalized = F.when(
        price.rlike(_COMMA_DECIMAL), F.translate(price, ",.", ".")
    ).otherwise(F.regexp_replace(price, "[^0-9.]+", ""))
    return normalized.try_cast("double")
