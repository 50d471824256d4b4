from datetime import date

import pytest
from pyspark.sql import functions as F

from simrec.functions.days import DayRange, day_to_date, rolling_range
from simrec.operators.rolling import explode_rolling_windows
from tests.support import assert_rows_equal, create_df


def test_rolling_range_ends_on_previous_day():
    assert rolling_range(20170602, 7) == DayRange(20170525, 20170601)
    assert rolling_range(20160302, 2).days() == [20160228, 20160229, 20160301]
    assert rolling_range(20180101, 0).days() == [20171231]


@pytest.mark.parametrize(
    "first, last",
    [
        (20170602, 20170601),
        (None, 20170229),
        (2017051, 20170601),
        (None, "20170601"),
        (None, None),
    ],
)
def test_day_range_rejects_invalid_bounds(first, last):
    with pytest.raises(ValueError):
        DayRange(first, last)


def test_day_to_date_returns_null_for_invalid_days(spark):
    expected = {20160229: date(2016, 2, 29), 20171231: date(2017, 12, 31)}
    expected |= dict.fromkeys(
        [20170229, 20171301, 20170100, 2017051, 0, -20170601, 2**62, None]
    )
    days_df = create_df(spark, zip(expected), "day long")
    assert_rows_equal(
        days_df.select("day", day_to_date(F.col("day"))), expected.items()
    )


def test_explode_rolling_windows_emits_each_window_containing_the_day(spark):
    days_df = create_df(spark, [(20171230,), (20171232,)], "stat_date long")
    expected = [(20171230, window_end) for window_end in (20171230, 20171231, 20180101)]
    assert_rows_equal(explode_rolling_windows(days_df, 2), expected)
