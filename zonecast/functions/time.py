"""Wall-clock time expressions.

All timestamps are ``TIMESTAMP_NTZ``: local wall-clock time with no zone. The
expressions here never pass through the session time zone, so a pickup at
02:30 on a day when clocks jump still lands in the 02:00 hour.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

# A feed time text: date, a space or 'T', time, up to six fractional digits,
# optional blanks around it.
TIME_TEXT_PATTERN = r"^\s*\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,6})?\s*$"


def parse_time_text(col: Column) -> Column:
    """Parse a time text in the feed's form; anything else, or null, is null.

    The pattern fixes the layout and ``try_cast`` rejects impossible dates
    such as 2025-02-30 or hour 25.
    """
    return F.when(
        col.rlike(TIME_TEXT_PATTERN),
        F.trim(col).try_cast("timestamp_ntz"),
    )


def ntz_literal(value: datetime | None) -> Column:
    """A wall-clock ``TIMESTAMP_NTZ`` literal.

    ``F.lit`` turns a Python datetime into a zoned ``TIMESTAMP``, which the
    session time zone then shifts when it meets a ``TIMESTAMP_NTZ`` column;
    going through text keeps the wall-clock value.
    """
    if value is None:
        return F.lit(None).cast("timestamp_ntz")
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def to_timestamp_ntz(col: Column, strict: bool = False) -> Column:
    """Convert a timestamp or text column to ``TIMESTAMP_NTZ``.

    With ``strict`` a value that does not convert raises an error (ANSI cast);
    otherwise it becomes null.
    """
    return col.cast("timestamp_ntz") if strict else col.try_cast("timestamp_ntz")


def floor_to_hour(ts: Column) -> Column:
    """Start of the wall-clock hour of ``ts``, still ``TIMESTAMP_NTZ``.

    ``date_trunc`` would return a zoned ``TIMESTAMP`` and move hours that do
    not exist in the session zone.
    """
    return F.make_timestamp_ntz(
        F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.lit(0), F.lit(0)
    )


def minutes_between(start: Column, end: Column) -> Column:
    """``end - start`` in fractional minutes, microseconds included.

    The day-time interval is cast to exact decimal seconds; there is no
    truncation to whole minutes and no session time zone involved.
    """
    seconds = (end - start).cast("decimal(20,6)").cast("double")
    return seconds / F.lit(60.0)


def hours_between(start: Column, end: Column) -> Column:
    """``end - start`` in fractional hours."""
    seconds = (end - start).cast("decimal(20,6)").cast("double")
    return seconds / F.lit(3600.0)


def day_of_week(ts: Column) -> Column:
    """Weekday with Monday = 0 and Sunday = 6 (``dayofweek`` has Sunday = 1)."""
    return F.weekday(ts)


def hour_of_week(ts: Column) -> Column:
    """Monday 00:00 is 0, Sunday 23:00 is 167."""
    return day_of_week(ts) * F.lit(24) + F.hour(ts)


def month_of(ts: Column) -> Column:
    """``yyyy-MM`` of a wall-clock timestamp, from its calendar fields."""
    return F.format_string("%04d-%02d", F.year(ts), F.month(ts))


def month_start(month: Column) -> Column:
    """First hour of a ``yyyy-MM`` month; text that names no month is null."""
    return F.concat(month, F.lit("-01 00:00:00")).try_cast("timestamp_ntz")


def next_month_start(start: Column) -> Column:
    """First hour of the month after the one that begins at ``start``."""
    return F.make_timestamp_ntz(
        F.year(start) + (F.month(start) == 12).cast("int"), F.month(start) % 12 + 1, F.lit(1), F.lit(0), F.lit(0), F.lit(0)
    )


def days_in_month(start: Column) -> Column:
    return F.dayofmonth(F.last_day(start))


def hours_after(ts: Column, hours: Column) -> Column:
    """``hours`` of wall-clock time after ``ts``."""
    return ts + F.make_dt_interval(F.lit(0), hours)
