"""Lag, lead and rolling window expressions. ``series`` is an ordered window over one time series.

Rolling statistics are computed from a value and its lags, at half the cost of a sliding window
frame. They take these columns as ``recent``, oldest first. A rolling window spans ``size`` rows
ending at the current row, including rows with missing values. Statistics ignore nulls and return
null if there are fewer than ``min_values`` non-null values.
"""

from collections.abc import Sequence
from itertools import combinations, pairwise

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F

from wearcast.functions.rowwise import count_non_null, row_sum

MEAN_WINDOW_ROWS = 4
STD_WINDOW_ROWS = 3
MIN_PERIODS = 2


def encode_failure(fail: Column) -> Column:
    """Encode the failure flag as 0 or 1, preserving nulls."""
    return fail.cast("int")


def next_failure(fail: Column, series: WindowSpec) -> Column:
    """Return the next reading's failure flag as 0 or 1, or null for the last reading."""
    return F.lead(encode_failure(fail)).over(series)


def failure_label(fail: Column, series: WindowSpec) -> Column:
    """Return 1 if the machine is currently failing, otherwise the next reading's failure flag.

    Current failures are labelled positive because a machine keeps failing until it is repaired.
    """
    return F.when(encode_failure(fail) == 1, 1).otherwise(next_failure(fail, series))


def recent_values(value: Column, series: WindowSpec, count: int) -> list[Column]:
    """Return the last ``count`` values, including the current row, oldest first."""
    return [F.lag(value, offset).over(series) for offset in range(count - 1, 0, -1)] + [
        value
    ]


def differences(recent: Sequence[Column]) -> list[Column]:
    """Return the first differences of consecutive values."""
    return [later - earlier for earlier, later in pairwise(recent)]


def rolling_sum(
    recent: Sequence[Column],
    size: int = MEAN_WINDOW_ROWS,
    min_values: int = MIN_PERIODS,
) -> Column:
    """Compute the sum over a rolling window."""
    window = recent[-size:]
    return F.when(count_non_null(window) >= min_values, row_sum(window))


def rolling_mean(
    recent: Sequence[Column],
    size: int = MEAN_WINDOW_ROWS,
    min_values: int = MIN_PERIODS,
) -> Column:
    """Compute the mean over a rolling window."""
    window = recent[-size:]
    count = count_non_null(window)
    return F.when(count >= min_values, F.try_divide(row_sum(window), count))


def rolling_std(
    recent: Sequence[Column], size: int = STD_WINDOW_ROWS, min_values: int = MIN_PERIODS
) -> Column:
    """Compute the sample standard deviation over a rolling window.

    Uses pairwise differences so that identical values give exactly 0. For large windows, the sum
    of squared differences is derived from the deviations from the latest non-null value.
    """
    window = recent[-size:]
    count = count_non_null(window)
    if size <= STD_WINDOW_ROWS:
        pairwise_diffs = (later - earlier for earlier, later in combinations(window, 2))
        sum_squares = row_sum([F.pow(diff, 2) for diff in pairwise_diffs])
    else:
        latest = F.coalesce(*reversed(window))
        deviations = [value - latest for value in window]
        sum_squares = count * row_sum([F.pow(deviation, 2) for deviation in deviations])
        sum_squares -= F.pow(row_sum(deviations), 2)
    return F.when(
        count >= min_values, F.sqrt(F.try_divide(sum_squares, count * (count - 1)))
    )
