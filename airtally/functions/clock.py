"""Parsing and conversion of local dates and times.

Airing times are local times without a time zone. They are stored as a date plus an `HH:mm:ss` string and never
cast to a timestamp, so neither the session time zone nor daylight saving time can shift them.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    concat_ws,
    date_from_unix_date,
    floor,
    format_string,
    lit,
    octet_length,
    pmod,
    regexp_replace,
    reverse,
    split,
    unix_date,
    when,
)

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 24 * SECONDS_PER_HOUR

_DAY_FIRST_DATE_PATTERN = r"\A\d{1,2}/\d{1,2}/(?!0000)\d{4}\z"
_LENIENT_TIME_PATTERN = r"\A(?:[01]?\d|2[0-3]):[0-5]?\d:[0-5]?\d\z"
_DATETIME_PREFIX_PATTERN = (
    r"\A(?!0000)\d{4}-\d\d-\d\d (?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d"
)


def day_first_date(text: Column) -> Column:
    """Parse `day/month/year` with optional leading zeros. Return null for other formats and invalid dates."""
    year_first = array_join(reverse(split(text, "/")), "-")
    return when(text.rlike(_DAY_FIRST_DATE_PATTERN), year_first.try_cast("date"))


def padded_time(text: Column) -> Column:
    """Zero-pad `hour:minute:second` to `HH:mm:ss`. Return null for invalid input."""
    padded = when(octet_length(text) == 8, text).otherwise(
        regexp_replace(text, r"\b\d\b", "0$0")
    )
    return when(text.rlike(_LENIENT_TIME_PATTERN), padded)


def parse_datetime_prefix(text: Column) -> tuple[Column, Column]:
    """Parse a `yyyy-MM-dd HH:mm:ss` prefix into a date and a time. Both are null if either is invalid."""
    date = when(
        text.rlike(_DATETIME_PREFIX_PATTERN), text.substr(1, 10).try_cast("date")
    )
    return date, when(date.isNotNull(), text.substr(12, 8))


def extract_hour(time: Column) -> Column:
    """Extract the hour (0-23) from an `HH:mm:ss` string."""
    return time.substr(1, 2).cast("int")


def second_of_day(time: Column) -> Column:
    """Convert an `HH:mm:ss` string to seconds since midnight."""
    return (
        extract_hour(time) * SECONDS_PER_HOUR
        + time.substr(4, 2).cast("int") * 60
        + time.substr(7, 2).cast("int")
    )


def to_local_epoch_seconds(date: Column, time: Column) -> Column:
    """Convert a local date and time to seconds since 1970-01-01 00:00:00 local time."""
    return unix_date(date).cast("long") * SECONDS_PER_DAY + second_of_day(time)


def from_local_epoch_seconds(epoch_seconds: Column) -> tuple[Column, Column]:
    """Convert local epoch seconds to a date and a time. Inverse of `to_local_epoch_seconds`."""
    seconds_since_midnight = pmod(epoch_seconds, lit(SECONDS_PER_DAY))
    date = date_from_unix_date(floor(epoch_seconds / SECONDS_PER_DAY).cast("int"))
    hour = floor(seconds_since_midnight / SECONDS_PER_HOUR)
    minute = floor(seconds_since_midnight / 60) % 60
    return date, format_string(
        "%02d:%02d:%02d", hour, minute, seconds_since_midnight % 60
    )


def file_date(file_id: Column) -> Column:
    """Parse a `YYYYMMDD` audit file id as a date. Return null if it is invalid."""
    iso_date = concat_ws(
        "-", file_id.substr(1, 4), file_id.substr(5, 2), file_id.substr(7, 2)
    )
    return when(file_id.rlike(r"\A(?!0000)\d{8}\z"), iso_date.try_cast("date"))
