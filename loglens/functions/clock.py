"""Helpers for times of day and TIMESTAMP_NTZ values, both measured in microseconds.

``date_format``, ``date_trunc`` and ``unix_micros`` convert TIMESTAMP_NTZ values through the session time
zone, which shifts times that fall in a daylight saving gap. These helpers are time zone independent.
"""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from loglens.functions.columns import div, is_full_match

MILLISECOND = 1_000
SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

_TIME_OF_DAY_REGEX = (
    r"([01][0-9]|2[0-3]):([0-5][0-9])(?::([0-5][0-9])(?:\.([0-9]{1,9}))?)?"
)
_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_ONE_MICROSECOND = "INTERVAL '0.000001' SECOND"


def is_time_of_day(text: Column) -> Column:
    """Check whether ``text`` is a valid ``HH:mm[:ss[.fraction]]`` with up to nine fractional digits."""
    return is_full_match(text, _TIME_OF_DAY_REGEX)


def time_of_day(text: Column) -> Column:
    """Parse ``text`` to microseconds since midnight, truncating extra precision. Invalid times return null."""
    return F.when(
        is_time_of_day(text),
        to_epoch_us(F.concat(F.lit("1970-01-01 "), text).try_cast("timestamp_ntz")),
    )


def parse_time_setting(text: str) -> int:
    """Parse a configured time like ``time_of_day``, but raise ``ValueError`` if it is invalid."""
    match = re.fullmatch(_TIME_OF_DAY_REGEX, text)
    if match is None:
        raise ValueError(f"{text!r} is not a time of the form HH:mm[:ss[.fraction]]")
    hour, minute, second, fraction = match.groups("0")
    return (
        int(hour) * HOUR
        + int(minute) * MINUTE
        + int(second) * SECOND
        + int(fraction[:6].ljust(6, "0"))
    )


def format_time_label(time_us: Column) -> Column:
    """Format a time in the shortest lossless form: HH:mm, HH:mm:ss, HH:mm:ss.SSS or HH:mm:ss.SSSSSS."""
    return F.regexp_replace(
        format_time_of_day(from_epoch_us(time_us), decimals=6),
        r"((:00)?\.000)?000$",
        "",
    )


def format_time_of_day(ts: Column, decimals: int = 3) -> Column:
    """Format a timestamp as ``HH:mm:ss.SSS``, truncating to ``decimals`` fractional digits."""
    zeros = "00:00:00." + "0" * decimals
    time = F.substring_index(ts.cast("string"), " ", -1)
    return F.substring(F.overlay(F.lit(zeros), time, 1), 1, len(zeros))


def to_epoch_us(ts: Column) -> Column:
    """Convert a TIMESTAMP_NTZ to microseconds since 1970-01-01."""
    return div(ts - F.expr(_EPOCH), F.expr(_ONE_MICROSECOND))


def add_microseconds(ts: Column, micros: Column) -> Column:
    """Add ``micros`` microseconds to the TIMESTAMP_NTZ ``ts``."""
    return ts + F.expr(_ONE_MICROSECOND) * micros


def from_epoch_us(micros: Column) -> Column:
    """Convert epoch microseconds to a TIMESTAMP_NTZ. Inverse of ``to_epoch_us``."""
    return add_microseconds(F.expr(_EPOCH), micros)


def time_bucket_index(ts: Column, width_us: int) -> Column:
    """Return the index of the epoch-aligned time bucket of width ``width_us`` that contains ``ts``."""
    micros = to_epoch_us(ts)
    return div(micros - F.pmod(micros, F.lit(width_us)), width_us)


def time_bucket_start(bucket_index: Column, width_us: int) -> Column:
    """Return the start timestamp of a bucket, given its index from ``time_bucket_index``."""
    return from_epoch_us(bucket_index * width_us)
