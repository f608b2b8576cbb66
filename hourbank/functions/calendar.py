"""Calendar arithmetic with the semantics of the platform's SQL indicators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _whole_years_forward(lo: Column, hi: Column) -> Column:
    # Completed years from lo to hi (lo <= hi): the year difference, minus one when
    # the anniversary (month, day) has not been reached.  29 Feb -> 28 Feb of a
    # later year is therefore one year short, as a calendar age is.
    years = F.year(hi) - F.year(lo)
    before = (F.month(hi) * 100 + F.dayofmonth(hi)) < (F.month(lo) * 100 + F.dayofmonth(lo))
    return (years - F.when(before, 1).otherwise(0)).cast("long")


def whole_years(start: Column, end: Column) -> Column:
    """Whole calendar years from ``start`` to ``end`` (dates), truncated toward zero.

    Negative when ``start`` is after ``end``: the age is taken the other way round
    and negated, so a year minus one day is 0 in both directions.
    """
    return (F.when(start <= end, _whole_years_forward(start, end))
             .otherwise(-_whole_years_forward(end, start)))


def days_truncated(start_ts: Column, end_ts: Column) -> Column:
    """Whole days from ``start_ts`` to ``end_ts`` truncated toward zero (-11 h gives 0).

    This is the day field of the interval ``end_ts - start_ts``; zone-less
    timestamps keep it free of daylight-saving shifts.
    """
    return F.timestamp_diff("DAY", start_ts, end_ts)


def month_start(ts: Column) -> Column:
    """First day of the calendar month of a timestamp, as a date."""
    return F.trunc(F.to_date(ts), "month")
