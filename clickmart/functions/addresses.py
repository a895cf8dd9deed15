"""IPv4 address validation and parsing."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from clickmart.functions.columns import ColumnOrName, as_column

# Placeholder that the tracker and the IP database use for unknown values.
UNKNOWN = "-"

_OCTET = "(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"


def is_ipv4(address: ColumnOrName) -> Column:
    """Check that the string is exactly four dotted octets (0-255) without leading zeros."""
    return as_column(address).rlike(rf"\A{_OCTET}(?:\.{_OCTET}){{3}}\z")


def ipv4_number(address: ColumnOrName) -> Column:
    """Convert an IPv4 address to an integer below 2^32, or NULL if it is invalid."""
    octets = F.split(address, r"\.")
    ip_number = sum(octets[i].cast("bigint") * 256 ** (3 - i) for i in range(4))
    return F.when(is_ipv4(address), ip_number)


def classify_ip_address(address: ColumnOrName) -> Column:
    """Classify an IP address as 'valid', 'missing' or 'unparsable'.

    IPv6 is treated as unparsable because the IP database does not cover it.
    """
    address = as_column(address)
    return (
        F.when(address.isNull() | address.isin("", UNKNOWN), "missing")
        .when(is_ipv4(address), "valid")
        .otherwise("unparsable")
    )
