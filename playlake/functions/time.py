"""Event time parsing and date arithmetic in UTC, independent of the session time zone."""

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    floor,
    lit,
    pmod,
    timestamp_millis,
    timestamp_seconds,
    trunc,
    try_to_timestamp,
    unix_date,
    unix_micros,
    unix_millis,
    unix_seconds,
    when,
)
from pyspark.sql.types import (
    DateType,
    IntegralType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

DEFAULT_TIME_PATTERN = "yyyy-MM-dd HH:mm:ss"
SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400
MICROS_PER_SECOND = 1_000_000
MICROS_PER_DAY = SECONDS_PER_DAY * MICROS_PER_SECOND

# Supported timestamp range in epoch milliseconds: the start of year 1 to the end of year 9999.
MIN_EPOCH_MILLIS = -62_135_596_800_000
MAX_EPOCH_MILLIS = 253_402_300_799_999

# Maximum number of digits for each numeric datetime pattern letter.
_MAX_FIELD_DIGITS = {
    "y": 4,
    "D": 3,
    **dict.fromkeys("MLdHhKkms", 2),
    **dict.fromkeys("QqF", 1),
}


def instant(text: str) -> Column:
    """Return a timestamp literal for a UTC time formatted as `yyyy-MM-dd HH:mm:ss`."""
    return lit(f"{text}Z").cast("timestamp")


def utc_date(time: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(floor(unix_seconds(time) / SECONDS_PER_DAY).cast("int"))


def utc_hour(time: Column | str) -> Column:
    """Return the UTC hour of a timestamp, from 0 to 23."""
    return floor(
        pmod(unix_seconds(time), lit(SECONDS_PER_DAY)) / SECONDS_PER_HOUR
    ).cast("int")


def utc_week(time: Column | str) -> Column:
    """Return the Monday of a timestamp's UTC week."""
    return trunc(utc_date(time), "week")


def utc_month(time: Column | str) -> Column:
    """Return the first day of a timestamp's UTC month."""
    return trunc(utc_date(time), "month")


def utc_midnight(date: Column | str) -> Column:
    """Convert a date to a timestamp at 00:00 UTC."""
    return timestamp_seconds(unix_date(date).cast("long") * SECONDS_PER_DAY)


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the exact number of microseconds from `start` to `end`."""
    return unix_micros(end) - unix_micros(start)


def days_between(start: Column | str, end: Column | str) -> Column:
    """Return the fractional number of days from `start` to `end`."""
    return micros_between(start, end) / MICROS_PER_DAY


def from_epoch_millis(millis: Column) -> Column:
    """Convert epoch milliseconds to a timestamp, or null if outside the years 1 to 9999."""
    return when(
        millis.between(MIN_EPOCH_MILLIS, MAX_EPOCH_MILLIS), timestamp_millis(millis)
    )


def parse_time(text: Column, pattern: str = DEFAULT_TIME_PATTERN) -> Column:
    """Parse a string with a Spark datetime pattern, returning null if invalid or outside the years 1 to 9999.

    The string is interpreted as UTC unless the pattern includes a time zone.
    """
    # Even try_to_timestamp throws on year overflow, so null out malformed strings before parsing.
    text = when(text.rlike(_pattern_to_regex(pattern)), text)
    has_zone = re.search("[VzOXxZ]", re.sub("'[^']*'", "", pattern))
    if not has_zone:
        text = concat(text, lit(" Z"))
        pattern = f"{pattern} X"
    parsed = try_to_timestamp(text, lit(pattern))
    return when(unix_millis(parsed).between(MIN_EPOCH_MILLIS, MAX_EPOCH_MILLIS), parsed)


def _pattern_to_regex(pattern: str) -> str:
    """Build a regex that matches a datetime pattern's literals and unsigned numbers of the expected widths."""

    def token_to_regex(match: re.Match) -> str:
        token, letter = match[0], match[1]
        if not letter:
            literal = (
                re.sub("'('?)", r"\1", token[1:-1] or token)
                if token[0] == "'"
                else token
            )
            return {"[": "(?:", "]": ")?"}.get(token) or "".join(
                rf"\x{{{ord(char):x}}}" for char in literal
            )
        if letter == "S":
            return f"[0-9]{{1,{len(token)}}}"
        if letter in _MAX_FIELD_DIGITS and (len(token) < 3 or letter in "yD"):
            padding = max(0, len(token) - _MAX_FIELD_DIGITS[letter])
            return f"0{{{padding}}}[0-9]{{{len(token) - padding},{_MAX_FIELD_DIGITS[letter]}}}"
        return ".{1,40}?"

    return (
        r"(?i)\A"
        + re.sub(
            r"([A-Za-z])\1*|'(?:[^']|'')*'|.", token_to_regex, pattern, flags=re.DOTALL
        )
        + r"\z"
    )


def event_time(
    df: DataFrame, column: str | None, pattern: str = DEFAULT_TIME_PATTERN
) -> Column:
    """Convert a timestamp, date, string or epoch-millisecond column of `df` to an event timestamp."""
    if column is None:
        raise ValueError("an event time column is required")
    if column not in df.columns:
        raise ValueError(f"event time column {column!r} is not among {df.columns}")
    value = df[column]
    match df.schema[column].dataType:
        case TimestampType():
            return value
        case TimestampNTZType():
            return concat(value.cast("string"), lit("Z")).cast("timestamp")
        case DateType():
            return utc_midnight(value)
        case StringType():
            return parse_time(value, pattern)
        case IntegralType():
            return from_epoch_millis(value.cast("long"))
        case other:
            raise ValueError(
                f"column {column!r} of type {other.simpleString()} cannot be an event time"
            )
