"""UTC timestamp helpers that produce the same instants in any session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from claimlake.functions.expressions import column, floor_div
from claimlake.functions.text import null_if_empty, trim_whitespace

MICROS_PER_SECOND = 1_000_000
MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR

ISO_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
_ISO_SECONDS_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\dT(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d"


def _parse_timestamp(text: Column, suffix_pattern: str) -> Column:
    """Parse a timestamp whose fraction and zone (``Z`` if omitted) match ``suffix_pattern``."""
    zoned = F.regexp_extract(
        F.concat(text, F.lit("Z")), rf"({_ISO_SECONDS_PATTERN}{suffix_pattern})Z?\z", 1
    )
    return null_if_empty(zoned).try_cast("timestamp")


def iso_time(text: Column | str) -> Column:
    """Parse ISO 8601 with optional fraction and offset (default UTC); return null if invalid."""
    return _parse_timestamp(trim_whitespace(text), r"(?:\.\d{1,6})?(?:Z|[+-]\d\d:\d\d)")


def whole_second_time(text: Column | str) -> Column:
    """Parse a UTC timestamp with no whitespace, fraction or offset; return null otherwise."""
    return _parse_timestamp(column(text), "Z")


def format_iso_timestamp(time: Column | str) -> Column:
    """Format a timestamp as an ISO 8601 string that round-trips through ``iso_time``."""
    return F.date_format(time, ISO_FORMAT)


def utc_date(time: Column | str) -> Column:
    return F.date_from_unix_date(floor_div(F.unix_seconds(time), DAY).cast("int"))


def window_start(time: Column | str, seconds: int) -> Column:
    """Return the start of the epoch-aligned window ``[start, end)`` containing ``time``."""
    return F.timestamp_seconds(floor_div(F.unix_seconds(time), seconds) * seconds)


def window_end(time: Column | str, seconds: int) -> Column:
    """Return the end of the epoch-aligned window ``(start, end]`` containing ``time``."""
    micros = F.unix_micros(time)
    return F.timestamp_micros(
        micros + F.pmod(-micros, F.lit(seconds * MICROS_PER_SECOND))
    )


def add_seconds(time: Column | str, seconds: Column | int) -> Column:
    return F.timestamp_micros(
        F.unix_micros(time) + F.lit(seconds).cast("bigint") * MICROS_PER_SECOND
    )


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return fractional seconds from ``start`` to ``end``, negative if ``end`` is earlier."""
    return (F.unix_micros(end) - F.unix_micros(start)) / MICROS_PER_SECOND
