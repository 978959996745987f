"""Conversions between ISO strings, epoch values and timestamps, independent of the session time zone.

Epoch nanoseconds exceed double precision, so they are only handled with integer arithmetic.
"""

import re
from datetime import UTC, datetime, timedelta
from typing import Literal

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    concat,
    floor,
    lit,
    struct,
    timestamp_micros,
    to_csv,
    unix_micros,
    when,
)

from peerscope.functions.binding import let
from peerscope.functions.text import INTEGER, cast_if_matches, full_match

US_PER_SECOND = 1_000_000
NS_PER_SECOND = 1_000_000_000
ISO_OPTIONS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "timeZone": "UTC"}

_DATETIME_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}"
_FRACTION_PATTERN = r"(?:\.([0-9]+))?"
_TIMEZONE_PATTERN = r"(Z|[+-][0-9]{2}:[0-9]{2})"
_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
_YEAR_10000_US = 253_402_300_800 * US_PER_SECOND
_NS_PER_UNIT = {"s": NS_PER_SECOND, "ms": 1_000_000, "us": 1000, "ns": 1}
_EPOCH_NS_THRESHOLD = 10**12

Instant = str | int
EpochUnit = Literal["auto", "s", "ms", "us", "ns"]


def floor_div(dividend: Column, divisor: int) -> Column:
    """Divide integers, rounding toward negative infinity."""
    return call_function("div", dividend, lit(divisor)) - (dividend % divisor < 0).cast(
        "bigint"
    )


def from_epoch_ns(nanoseconds: Column, step_us: int = 1) -> Column:
    """Convert epoch nanoseconds to a timestamp, floored to an epoch-aligned interval of ``step_us`` microseconds."""
    return timestamp_micros(floor_div(nanoseconds, 1000 * step_us) * step_us)


def iso_time(text: Column) -> Column:
    """Parse an ISO timestamp, defaulting to UTC if it has no offset. Return null for invalid input."""
    with_offset = when(
        full_match(text, _DATETIME_PATTERN + _FRACTION_PATTERN + _TIMEZONE_PATTERN),
        text,
    )
    return with_offset.when(
        full_match(text, _DATETIME_PATTERN + _FRACTION_PATTERN), concat(text, lit("Z"))
    ).try_cast("timestamp")


def format_iso_seconds(timestamp: Column | str) -> Column:
    """Format a timestamp as ``YYYY-MM-DDTHH:MM:SSZ``."""
    options = {**ISO_OPTIONS, "timestampFormat": "yyyy-MM-dd'T'HH:mm:ssXXX"}
    return to_csv(struct(timestamp), options)


def parse_message_time(
    text: Column, is_number: Column, unit: EpochUnit = "auto"
) -> Column:
    """Parse a message timestamp sent as an ISO string or an epoch value.

    With unit ``auto``, JSON numbers above 10^12 are read as nanoseconds and all other epoch values as seconds,
    so epoch milliseconds resolve to 1970. Return null for invalid input or years outside 1970 to 9999.
    """
    epoch_value = cast_if_matches(text, "[0-9]+", "decimal(21,0)")
    if unit == "auto":
        unit_ns = when(is_number & (epoch_value > _EPOCH_NS_THRESHOLD), 1).otherwise(
            NS_PER_SECOND
        )
    else:
        unit_ns = lit(_NS_PER_UNIT[unit])
    epoch_us = floor(epoch_value * unit_ns / 1000).try_cast("bigint")
    timestamp_us = when(epoch_value.isNull(), unix_micros(iso_time(text))).otherwise(
        epoch_us
    )
    return let(
        timestamp_us,
        lambda micros: when(
            micros.between(0, _YEAR_10000_US - 1), timestamp_micros(micros)
        ),
    )


def epoch_ns(instant: Instant) -> int:
    """Convert a job parameter (ISO string or epoch nanoseconds) to epoch nanoseconds without precision loss."""
    if re.fullmatch(INTEGER, str(instant)):
        return int(instant)
    match = re.fullmatch(
        f"({_DATETIME_PATTERN}){_FRACTION_PATTERN}{_TIMEZONE_PATTERN}?", str(instant)
    )
    if not match:
        raise ValueError(f"expected an ISO time or epoch nanoseconds, got {instant!r}")
    datetime_text, fraction, offset = match.groups(default="")
    seconds = (
        datetime.fromisoformat(datetime_text + (offset or "Z")) - _EPOCH
    ) // timedelta(seconds=1)
    return seconds * NS_PER_SECOND + int(fraction[:9].ljust(9, "0"))
