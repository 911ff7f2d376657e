"""Built-in column expressions used across the library.

All helpers return ``Column`` objects so they stay inside whole-stage codegen.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# A signed decimal number with an optional fraction and exponent, e.g. "-1.5e3".
DECIMAL_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"

SECONDS_PER_DAY = 86400
# 0001-01-01 and 9999-12-31 as days since 1970-01-01.
FIRST_DAY, LAST_DAY = -719162, 2932896


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def finite_number(text: str | Column) -> Column:
    """Lenient number parse: the double value of a finite decimal number, else NULL.

    Surrounding white space is ignored. ``nan``, ``inf``, quoted or empty text and
    numbers too large for a double give NULL.
    """
    s = F.trim(_col(text).cast("string"))
    value = s.try_cast("double")
    return F.when(
        s.rlike(DECIMAL_NUMBER) & (F.abs(value) < F.lit(float("inf"))), value
    )


def utc_day(epoch_seconds: str | Column) -> Column:
    """The UTC calendar day holding an epoch-seconds instant, whatever the session zone;
    NULL outside the years 1 to 9999 (a time in milliseconds, say)."""
    day = F.floor(_col(epoch_seconds).cast("long") / SECONDS_PER_DAY)
    return F.date_from_unix_date(F.when(day.between(FIRST_DAY, LAST_DAY), day).cast("int"))


def utc_day_of_timestamp(ts: str | Column) -> Column:
    """The day of a zone-less UTC timestamp."""
    return F.to_date(_col(ts).cast("timestamp_ntz"))


def day_start_seconds(day: str | Column) -> Column:
    """Epoch seconds of the first instant of a UTC day."""
    return F.unix_date(_col(day)).cast("long") * SECONDS_PER_DAY


def iso_weekday(day: str | Column) -> Column:
    """ISO weekday number: 1 for Monday through 7 for Sunday."""
    return (F.weekday(_col(day)) + 1).cast("int")


def last_complete_day(now: dt.datetime, buffer_hours: int = 2) -> dt.date:
    """The newest UTC day that is complete at ``now``.

    A day counts as complete once ``buffer_hours`` have passed after its end, so at
    02:00 UTC exactly yesterday is complete. ``now`` is naive UTC or zone-aware.
    """
    if now.tzinfo is not None:
        now = now.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return (now - dt.timedelta(hours=buffer_hours)).date() - dt.timedelta(days=1)


def pct_change(new: str | Column, old: str | Column) -> Column:
    """``(new - old) / old * 100``; NULL when either side is NULL or ``old`` is 0."""
    new_c, old_c = _col(new), _col(old)
    return F.try_divide(new_c - old_c, old_c) * 100.0
