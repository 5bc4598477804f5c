"""Date parsing and calendar arithmetic. All functions are independent of the session time zone."""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    date_from_unix_date,
    floor,
    lit,
    make_date,
    trunc,
    try_to_date,
    unix_seconds,
    when,
)

# Date format used in the report, e.g. 01-Mar-2024.
REPORT_DATE_FORMAT = "dd-MMM-yyyy"
MICROSECONDS_PER_HOUR = 3_600_000_000
# Reference year in which every valid yearless label parses, including 29-Feb.
LEAP_YEAR = 2000

_YEARLESS_DATE_PATTERN = r"^[0-9]{1,2}-[A-Za-z]{3}\z"
_SECONDS_PER_DAY = 86_400


def parse_date(
    label: Column, formats: Sequence[str], year: int | None = None
) -> Column:
    """Parse a trimmed label with the first matching format, or return null. Any time component is dropped.

    If ``year`` is given, yearless labels such as ``03-Mar`` are also parsed.
    """
    yearless_dates = [] if year is None else [parse_yearless_date(label, year)]
    return coalesce(
        *yearless_dates,
        *(
            when(label.rlike(_format_to_regex(fmt)), try_to_date(label, fmt))
            for fmt in formats
        ),
    )


def parse_yearless_date(label: Column, year: int) -> Column:
    """Parse a trimmed label such as ``03-Mar`` as a date in ``year``, or return null."""
    return when(
        label.rlike(_YEARLESS_DATE_PATTERN),
        try_to_date(concat(label, lit(f"-{year:04}")), "d-MMM-yyyy"),
    )


def latest_anniversary(day: Column, max_date: Column) -> Column:
    """Return the latest date on or before ``max_date`` with the same month and day as ``day``.

    29 February resolves to its most recent occurrence in a leap year.
    """
    month, day_of_month = F.month(day), F.day(day)
    is_later_in_year = month * 100 + day_of_month > F.month(max_date) * 100 + F.day(
        max_date
    )
    year = F.year(max_date) - is_later_in_year.cast("int")
    candidate_leap_year = year - year % 4
    return when(
        (month != 2) | (day_of_month != 29), make_date(year, month, day_of_month)
    ).otherwise(
        make_date(
            candidate_leap_year
            - when((candidate_leap_year % 400).isin(100, 200, 300), 4).otherwise(0),
            month,
            day_of_month,
        )
    )


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )


def month_of(day: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(day, "month")


def _format_to_regex(fmt: str) -> str:
    """Convert a datetime format to a regex that prefilters labels, since failed date parses are expensive."""

    def token_to_regex(match: re.Match) -> str:
        token = match.group()
        if not token.isalpha():
            return re.escape(token)
        if token.startswith(("MMM", "E")):
            return "[A-Za-z]+" if len(token) > 3 else "[A-Za-z]{3}"
        if token == "yyyy":
            return "(?!0000)[0-9]{4}"
        return "[0-9]{1,2}" if len(token) == 1 else f"[0-9]{{{len(token)}}}"

    segments = fmt.split("'")
    segments[0::2] = [
        re.sub(r"(.)\1*", token_to_regex, unquoted) for unquoted in segments[0::2]
    ]
    segments[1::2] = [re.escape(quoted) for quoted in segments[1::2]]
    return "^" + "".join(segments) + r"\z"
