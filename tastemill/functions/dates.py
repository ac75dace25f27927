"""UTC date arithmetic on epoch seconds, independent of the session time zone."""

import calendar
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400


def epoch_day(ts: Column) -> Column:
    """Convert ``ts`` to days since 1970-01-01. Negative timestamps map to earlier days."""
    return F.floor(ts / SECONDS_PER_DAY).cast("int")


def year_month(ts: Column) -> Column:
    """Return the calendar month of ``ts`` as a ``yyyyMM`` integer."""
    day = F.date_from_unix_date(epoch_day(ts))
    return F.year(day) * 100 + F.month(day)


def previous_month(yearmonth: Column) -> Column:
    """Return the month before ``yearmonth`` as a ``yyyyMM`` integer."""
    return F.when(yearmonth % 100 == 1, yearmonth - 100 + 11).otherwise(yearmonth - 1)


def epoch_seconds(day: date) -> int:
    """Return the start of ``day`` as integer epoch seconds, allowing Parquet predicate pushdown."""
    return calendar.timegm(day.timetuple())


def subtract_months(day: date, months: int) -> date:
    """Subtract ``months`` from ``day``, clamping to the last day of the resulting month."""
    year, month_index = divmod(day.year * 12 + day.month - 1 - months, 12)
    month = month_index + 1
    return date(year, month, min(day.day, calendar.monthrange(year, month)[1]))
