"""Date expressions for timezone-naive UTC timestamps. All are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_EVENT_TIME_PATTERN = (
    r"\A((?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2})\.000Z\z"
)


def parse_event_time(text: Column) -> Column:
    """Read a time written like ``2024-03-09T18:00:00.000Z``; other forms and impossible times give null."""
    return F.regexp_extract(text, _EVENT_TIME_PATTERN, 1).try_cast("timestamp_ntz")


def week_start(time: Column) -> Column:
    """Truncate a timestamp to the Monday of its week."""
    return F.trunc(time.cast("date"), "week")


def month_start(time: Column) -> Column:
    """Truncate a timestamp to the first day of its month."""
    return F.trunc(time.cast("date"), "month")


def months_apart(start_date: Column, end_date: Column) -> Column:
    """Return the number of calendar months from ``start_date`` to ``end_date``."""
    return (
        (F.year(end_date) - F.year(start_date)) * 12
        + F.month(end_date)
        - F.month(start_date)
    )
