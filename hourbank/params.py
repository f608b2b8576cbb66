"""Run parameters shared by the jobs.

A calculation date ``end`` means its midnight everywhere: ``start <= created_at <= end``
keeps rows of the day ``end`` only when they fall exactly at 00:00:00.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

# First day of the ledger history that indicators look at by default.
DEFAULT_START = dt.date(2013, 1, 1)
# Default calculation date: the day after the extracts end (2020-06-30), so that
# the default window covers the whole history.
DEFAULT_END = dt.date(2020, 7, 1)
# Reference date for the age of a bank in months.
DEFAULT_AGE_REF = dt.date(2020, 1, 1)
# Members with a leg since this date count as active users in the scheduled task.
DEFAULT_ACTIVE_SINCE = dt.date(2019, 9, 1)


def as_date(value: dt.date | str) -> dt.date:
    """Accept a ``datetime.date`` or an ISO ``yyyy-mm-dd`` string."""
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def midnight(value: dt.date | str) -> dt.datetime:
    """The calculation date as a zone-less timestamp at 00:00:00."""
    d = as_date(value)
    return dt.datetime(d.year, d.month, d.day)


@dataclass(frozen=True)
class RunWindow:
    """Date window of one indicator run.

    ``start`` and ``end`` are inclusive midnights; ``end`` is also the calculation
    date of point-in-time indicators (active members, ages, last-year activity).
    """

    start: dt.date = DEFAULT_START
    end: dt.date = DEFAULT_END
    age_ref: dt.date = DEFAULT_AGE_REF

    def __post_init__(self) -> None:
        object.__setattr__(self, "start", as_date(self.start))
        object.__setattr__(self, "end", as_date(self.end))
        object.__setattr__(self, "age_ref", as_date(self.age_ref))
        if self.end <= self.start:
            raise ValueError(f"calculation date {self.end} must be after the start {self.start}")

    @property
    def start_ts(self) -> dt.datetime:
        return midnight(self.start)

    @property
    def end_ts(self) -> dt.datetime:
        return midnight(self.end)

    @property
    def run_timestamp(self) -> dt.datetime:
        """Timestamp stamped on the run's KPI rows: the calculation date at 23:59:59."""
        return midnight(self.end) + dt.timedelta(hours=23, minutes=59, seconds=59)
