"""Load calendar utilities: time slices, trailing periods and reporting periods.

Timestamps are timezone-naive, and nothing here depends on the session time zone.
"""

from __future__ import annotations

import re
from calendar import monthrange
from collections.abc import Collection
from dataclasses import dataclass
from datetime import date, datetime, timedelta
from enum import StrEnum
from typing import TypeVar

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    date_add,
    date_sub,
    lit,
    pmod,
    struct,
    trunc,
)

from tablecook.functions.names import require_name

# Slices are aligned to the anchor date. Monthly and quarterly slices start this many days after the 1st.
SLICE_ANCHOR = date(2016, 10, 1)
SLICE_OFFSET_DAYS = 12

DayOrTime = TypeVar("DayOrTime", date, datetime)


class Frequency(StrEnum):
    """A table's load frequency, which determines the length of its time slices."""

    DAILY = "daily"
    MONTHLY = "monthly"
    QUARTERLY = "quarterly"

    @classmethod
    def parse(cls, text: str) -> Frequency:
        return cls(require_name(text, cls, "frequency"))


_MONTHS = {Frequency.MONTHLY: 1, Frequency.QUARTERLY: 3}


@dataclass(frozen=True)
class Period:
    """A date range from ``start`` (inclusive) to ``end`` (exclusive)."""

    start: date
    end: date

    def holds(self, timestamp: Column) -> Column:
        return (timestamp >= lit(self.start)) & (timestamp < lit(self.end))

    def overlaps(self, start: Column, end: Column) -> Column:
        return (start < lit(self.end)) & (end > lit(self.start))


def timestamp_ntz_literal(value: date | datetime | str) -> Column:
    """Return a ``TIMESTAMP_NTZ`` literal. Plain ``lit`` would apply the Python process's time zone."""
    return lit(str(value)).cast("timestamp_ntz")


def subtract_months(value: DayOrTime, months: int) -> DayOrTime:
    """Subtract ``months`` from ``value``, clamping the day to the end of the resulting month."""
    year, month_index = divmod(value.year * 12 + value.month - 1 - months, 12)
    last_day = monthrange(year, month_index + 1)[1]
    return value.replace(year=year, month=month_index + 1, day=min(value.day, last_day))


def trailing_period(frequency: str, as_of: date) -> Period:
    """Return the last full day, month or three months (not aligned to calendar quarters) before ``as_of``."""
    frequency = Frequency.parse(frequency)
    as_of_date = date(as_of.year, as_of.month, as_of.day)
    if frequency is Frequency.DAILY:
        return Period(as_of_date - timedelta(days=1), as_of_date)
    month_start = as_of_date.replace(day=1)
    return Period(subtract_months(month_start, _MONTHS[frequency]), month_start)


def quarter_start(name: str) -> date | None:
    """Return the start date of a reporting period such as ``2024Q3``, or None if it is not a calendar quarter."""
    match = re.fullmatch(r"([1-9][0-9]{0,3})Q([1-4])", name)
    return date(int(match[1]), 3 * int(match[2]) - 2, 1) if match else None


def slice_of_day(day: date, frequency: str) -> Period:
    """Return the slice containing ``day``. This is the driver-side equivalent of :func:`time_slice`."""
    frequency = Frequency.parse(frequency)
    offset = timedelta(days=SLICE_OFFSET_DAYS)
    if frequency is Frequency.DAILY:
        return Period(day, day + timedelta(days=1))
    month = (day - offset).replace(day=1)
    first_month = subtract_months(
        month, (month.month - SLICE_ANCHOR.month) % _MONTHS[frequency]
    )
    return Period(
        first_month + offset, subtract_months(first_month, -_MONTHS[frequency]) + offset
    )


def slices_spanning(days: Collection[date], frequency: str) -> list[Period]:
    """Return the consecutive slices covering the earliest through the latest of ``days``, in order."""
    slices = [slice_of_day(min(days), frequency)] if days else []
    last_day = max(days, default=None)
    while slices and slices[-1].end <= last_day:
        slices.append(slice_of_day(slices[-1].end, frequency))
    return slices


def time_slice(
    timestamp: Column,
    frequency: str,
    anchor: date = SLICE_ANCHOR,
    offset_days: int = SLICE_OFFSET_DAYS,
) -> Column:
    """Return the slice containing ``timestamp`` as a struct of ``slice_start`` and ``slice_end`` (exclusive)."""
    frequency = Frequency.parse(frequency)
    day = timestamp.cast("date")
    if frequency is Frequency.DAILY:
        start, end = day, date_add(day, 1)
    else:
        months_per_slice = _MONTHS[frequency]
        month = trunc(date_sub(day, offset_days), "month")
        first_month = add_months(
            month, -pmod(F.month(month) - anchor.month, months_per_slice)
        )
        start = date_add(first_month, offset_days)
        end = date_add(add_months(first_month, months_per_slice), offset_days)
    return struct(
        start.cast("timestamp_ntz").alias("slice_start"),
        end.cast("timestamp_ntz").alias("slice_end"),
    )


def seconds_between(start: Column, end: Column) -> Column:
    """Return the exact number of seconds from ``start`` to ``end`` as a decimal."""
    return (end - start).cast("decimal(20, 6)")
