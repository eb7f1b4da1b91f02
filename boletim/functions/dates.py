"""Report-date parsing.

Extracts carry the report date as text in several shapes.  Only an ISO day
(``yyyy-MM-dd``), optionally followed by a space or ``T`` and a clock time,
is accepted; any other text, or a day that does not exist, becomes NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An ISO day, optionally followed by a space or 'T' and a clock time.
ISO_DAY_PATTERN = r"^\d{4}-\d{2}-\d{2}([ T]\d{1,2}:\d{2}(:\d{2}(\.\d{1,9})?)?)?$"


def iso_day(text: Column) -> Column:
    """The day of a text that starts with ``yyyy-MM-dd``; NULL for a day that does not exist.

    Year 0000 has no calendar day, so it is rejected like month 00 or 30 February.
    """
    return F.when(F.substring(text, 1, 4) != F.lit("0000"), F.try_to_date(F.substring(text, 1, 10), "yyyy-MM-dd"))


def report_date(column: Column | str) -> Column:
    """Calendar day of a raw report-date text, or NULL when it is not one."""
    text = F.trim(F.col(column) if isinstance(column, str) else column)
    return F.when(text.rlike(ISO_DAY_PATTERN), iso_day(text))


def utc_day(ts: Column | str) -> Column:
    """Calendar day in UTC of an instant, whatever the session time zone."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / F.lit(86400)).cast("int"))


def week_start(day: Column | str) -> Column:
    """The Sunday on or before a day (epidemiological weeks start on Sunday)."""
    day = F.col(day) if isinstance(day, str) else day
    return F.date_sub(day, F.dayofweek(day) - F.lit(1))
