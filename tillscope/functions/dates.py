"""Helpers for TIMESTAMP_NTZ values and inclusive date ranges, all independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    coalesce,
    date_add,
    datediff,
    expr,
    lit,
    regexp_extract,
    regexp_replace,
    sequence,
    to_date,
    trim,
    trunc,
    when,
)

from tillscope.settings import DEFAULTS

ISO_DATE_PATTERN = r"[0-9]{4}-[0-9]{2}-[0-9]{2}"
ISO_TIME_PATTERN = r" [0-9]{2}:[0-9]{2}:[0-9]{2}"
UTC_OFFSET_PATTERN = r" ?[+-][0-9]{2}:?[0-9]{2}"
US_DATETIME_PATTERN = (
    r"\A([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})((?: [0-9]{1,2}:[0-9]{2})?)\z"
)


def _parse_time(text: Column, iso_pattern: str) -> Column:
    """Parse a US-format timestamp, falling back to the first group of `iso_pattern`. Invalid values cast to null."""
    iso_text = when(
        text.rlike(US_DATETIME_PATTERN),
        regexp_replace(text, US_DATETIME_PATTERN, "$3-$1-$2$4"),
    )
    return iso_text.otherwise(regexp_extract(text, iso_pattern, 1)).try_cast(
        "timestamp_ntz"
    )


def parse_export_time(text: Column) -> Column:
    """Read '2023-03-10 22:30:11 -0500' or '3/10/2023 22:30' as the time written; anything else is null.

    The offset is ignored so that a late-evening sale stays on the day on which the shop saw it.
    """
    return _parse_time(
        text, rf"\A({ISO_DATE_PATTERN}{ISO_TIME_PATTERN})(?:{UTC_OFFSET_PATTERN})?\z"
    )


def parse_sheet_date(text: Column) -> Column:
    """Parse a manually entered '2023-03-10' or '3/10/2023', with an optional time; other formats return null."""
    return _parse_time(
        trim(text), rf"\A({ISO_DATE_PATTERN}(?:{ISO_TIME_PATTERN})?)\z"
    ).cast("date")


def default_end_date(
    start: Column, end: Column, days: int = DEFAULTS.open_ended_days
) -> Column:
    """Return the promotion's end date, defaulting to `days` after its start when null."""
    return coalesce(end, date_add(start, days))


def promo_length(
    start: Column | str, end: Column | str, inclusive: bool = True
) -> Column:
    """Return the number of days from `start` to `end`, counting the end date if `inclusive`."""
    return datediff(end, start) + int(inclusive)


def date_range(start: Column, end: Column) -> Column:
    """Return all dates in an inclusive range, or null for a reversed range, where `sequence` would count down."""
    return when(start <= end, sequence(start, end))


def sale_day(timestamp: Column | str = "created_timestamp") -> Column:
    """Return the date of a sale, aliased as `sale_date`."""
    return to_date(timestamp).alias("sale_date")


def sale_month(timestamp: Column | str = "created_timestamp") -> Column:
    """Truncate the sale date to the first of the month, aliased as `sale_month`."""
    return trunc(to_date(timestamp), "month").alias("sale_month")


def _epoch() -> Column:
    return lit("1970-01-01").cast("timestamp_ntz")


def to_micros(timestamp: Column) -> Column:
    """Convert a TIMESTAMP_NTZ to epoch microseconds, treating every day as 24 hours."""
    microsecond = expr("INTERVAL '0.000001' SECOND")
    return call_function("div", timestamp - _epoch(), microsecond)


def from_micros(micros: Column) -> Column:
    """Convert epoch microseconds to a TIMESTAMP_NTZ; the inverse of `to_micros`."""
    return _epoch() + expr("INTERVAL '0.000001' SECOND") * micros
