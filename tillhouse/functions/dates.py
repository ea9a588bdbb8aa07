"""Date and time expressions. None of them depends on the session's time zone or locale."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

_SATURDAY = 5


def to_day(column: str) -> Column:
    """Cast a date or ``timestamp_ntz`` column to a date."""
    return F.expr(f"date(`{column}`)")


def month_of(column: str) -> Column:
    """Truncate the column to the first day of its month."""
    return F.trunc(to_day(column), "month")


def quarter_start(column: str) -> Column:
    """Truncate the column to the first day of its calendar quarter."""
    return F.trunc(to_day(column), "quarter")


def months_between(start: date, end: date) -> list[date]:
    """Return the first day of each month from the month of ``start`` through the month of ``end``."""
    month_indexes = range(start.year * 12 + start.month - 1, end.year * 12 + end.month)
    return [date(index // 12, index % 12 + 1, 1) for index in month_indexes]


def date_key(column: str) -> Column:
    """Return the ``yyyyMMdd`` join key between facts and the calendar dimension."""
    return F.date_format(column, "yyyyMMdd")


def utc_from_micros(micros: Column) -> Column:
    """Convert Unix epoch microseconds to a ``timestamp_ntz`` in UTC."""
    return F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'") + micros * F.expr(
        "INTERVAL '0.000001' SECOND"
    )


def utc_now() -> Column:
    """Return the processing time as a ``timestamp_ntz`` in UTC."""
    return F.expr("convert_timezone('UTC', localtimestamp())")


def timestamp_literal(value: date | datetime | str | None) -> Column:
    """Build a ``timestamp_ntz`` literal, avoiding the local time zone conversion in ``lit``. Dates map to midnight."""
    return F.lit(None if value is None else str(value)).cast("timestamp_ntz")


def flag(condition: Column) -> Column:
    """Return 1 if the condition is true, and 0 if it is false or null."""
    return F.coalesce(condition, F.lit(False)).cast("int")


def weekend_flag(column: str) -> Column:
    """Return 1 for Saturdays and Sundays, and 0 for other days and null dates."""
    return flag(F.weekday(column) >= _SATURDAY)
