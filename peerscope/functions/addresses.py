"""Convert IPv4 addresses and CIDR blocks to integers."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, struct, substring_index, when

from peerscope.functions.text import full_match

_OCTET = "(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
IPV4 = rf"{_OCTET}(?:\.{_OCTET}){{3}}"
CIDR = rf"{IPV4}/(?:3[0-2]|[12]?[0-9])"


def ipv4_to_long(address: Column) -> Column:
    """Convert a dotted-decimal address to BIGINT. Return null for padded, IPv6 or malformed input."""
    result = lit(0)
    for position in range(1, 5):
        octet = substring_index(substring_index(address, ".", position), ".", -1)
        result = result * 256 + octet.cast("bigint")
    return when(full_match(address, IPV4), result)


def cidr_range(network: Column) -> Column:
    """Return a CIDR block's ``first`` and ``last`` addresses as integers, or null if it is malformed.

    Host bits in the network address are ignored.
    """
    address = ipv4_to_long(substring_index(network, "/", 1))
    size = F.pow(lit(2), 32 - substring_index(network, "/", -1).cast("int")).cast(
        "bigint"
    )
    first = address - address % size
    return when(
        full_match(network, CIDR),
        struct(first.alias("first"), (first + size - 1).alias("last")),
    )
