from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql.functions import col

from tablecook.errors import SettingError
from tablecook.functions.calendar import (
    Frequency,
    Period,
    subtract_months,
    seconds_between,
    slice_of_day,
    time_slice,
    trailing_period,
)
from tablecook.operators.periods import (
    explode_trailing_periods,
    aggregate_by_time_slice,
)
from tests.support import assert_rows_equal


@pytest.mark.parametrize(
    ("frequency", "as_of", "start", "end"),
    [
        ("daily", date(2001, 8, 15), date(2001, 8, 14), date(2001, 8, 15)),
        ("Monthly", date(2001, 8, 15), date(2001, 7, 1), date(2001, 8, 1)),
        ("quarterly", date(2001, 8, 15), date(2001, 5, 1), date(2001, 8, 1)),
        ("quarterly", datetime(2024, 2, 1, 23), date(2023, 11, 1), date(2024, 2, 1)),
    ],
)
def test_trailing_periods(frequency, as_of, start, end):
    assert trailing_period(frequency, as_of) == Period(start, end)


def test_trailing_period_rejects_unknown_frequency():
    with pytest.raises(SettingError, match="weekly"):
        trailing_period("weekly", date(2024, 1, 1))


def test_subtract_months_clamps_to_month_end():
    assert subtract_months(datetime(2024, 3, 31, 18), 1) == datetime(2024, 2, 29, 18)


@pytest.mark.parametrize(("frequency", "months"), [("monthly", 1), ("quarterly", 3)])
@pytest.mark.parametrize(
    ("anchor", "offset"), [(date(2016, 10, 1), 12), (date(2016, 2, 1), 0)]
)
def test_time_slices_match_reference_calendar(frame, frequency, months, anchor, offset):
    anchor_month = datetime(anchor.year, anchor.month, 1)
    starts = sorted(
        subtract_months(anchor_month, step * months) + timedelta(days=offset)
        for step in range(-30, 30)
    )
    timestamps = [
        start + timedelta(microseconds=delta)
        for start in starts[1:-1]
        for delta in (-1, 0, 1)
    ]
    expected = [
        (ts, max(s for s in starts if s <= ts), min(s for s in starts if s > ts))
        for ts in timestamps
    ]
    sliced_df = frame("at TIMESTAMP_NTZ", [(ts,) for ts in timestamps]).select(
        "at", time_slice(col("at"), frequency, anchor, offset).alias("slice")
    )
    assert_rows_equal(sliced_df.select("at", "slice.*"), expected)


def test_durations_ignore_daylight_saving(frame):
    df = frame(
        "a TIMESTAMP_NTZ, b TIMESTAMP_NTZ",
        [(datetime(2024, 3, 10, 1), datetime(2024, 3, 10, 4, 0, 0, 5))],
    )
    assert df.select(seconds_between(col("a"), col("b"))).first()[0] == Decimal(
        "10800.000005"
    )


@pytest.mark.parametrize("frequency", Frequency)
def test_slice_of_day_matches_time_slice_expression(frame, frequency):
    days_df = frame(
        "day DATE",
        [(date(2024, month, day),) for month in range(1, 13) for day in (12, 13)],
    )
    for day, bounds in days_df.select(
        "day", time_slice(col("day"), frequency)
    ).collect():
        assert slice_of_day(day, frequency) == Period(
            *(bound.date() for bound in bounds)
        )


def test_aggregate_by_time_slice_excludes_null_timestamps(frame):
    timestamps = [datetime(2017, 1, 12, 23), datetime(2017, 1, 13), None]
    df = frame("at TIMESTAMP_NTZ, amount INT", zip(timestamps, [None, 2, 4]))
    assert_rows_equal(
        aggregate_by_time_slice(df, "at", ["amount"], ["quarterly"]),
        [
            ("quarterly", datetime(2016, 10, 13), datetime(2017, 1, 13), 1, None),
            ("quarterly", datetime(2017, 1, 13), datetime(2017, 4, 13), 1, 2),
        ],
    )


def test_row_can_belong_to_multiple_trailing_periods(frame):
    timestamps = [
        datetime(2024, 10, 31, 23, 59),
        datetime(2024, 8, 1),
        datetime(2024, 7, 31),
        datetime(2024, 11, 1),
        None,
    ]
    exploded_df = explode_trailing_periods(
        frame("n INT, at TIMESTAMP_NTZ", enumerate(timestamps)), "at", date(2024, 11, 1)
    )
    assert_rows_equal(
        exploded_df.select("n", "frequency"),
        [(0, "daily"), (0, "monthly"), (0, "quarterly"), (1, "quarterly")],
    )
