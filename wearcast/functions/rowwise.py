"""Row-wise statistics across columns. All of them ignore nulls."""

import math
import operator
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark traverses expression trees recursively, so longer sums aggregate over an array instead.
_MAX_NESTED_TERMS = 100


def finite(value: Column) -> Column:
    """Cast to double, replacing NaN and infinite values with null."""
    as_double = value.cast("double")
    # Spark orders NaN above infinity, so one comparison rules out both.
    return F.when(F.abs(as_double) < math.inf, as_double)


def ordered_sum(terms: Iterable[Column], start: Column) -> Column:
    """Add the terms to ``start`` in order so that floating-point rounding is deterministic."""
    terms = list(terms)
    if len(terms) > _MAX_NESTED_TERMS:
        return F.aggregate(F.array(*terms), start, lambda acc, x: acc + x)
    return reduce(operator.add, terms, start)


def row_sum(values: Sequence[Column]) -> Column:
    """Return the sum of the non-null values, or 0 if there are none."""
    zero = F.lit(0.0)
    return ordered_sum((F.ifnull(value, zero) for value in values), zero)


def row_max(values: Sequence[Column]) -> Column:
    """Return the maximum non-null value, or null if there is none."""
    if len(values) < 2:
        return values[0] if values else F.lit(None).cast("double")
    return F.greatest(*values)


def row_std(values: Sequence[Column], shift: Column | None = None) -> Column:
    """Return the population standard deviation of the non-null values, or null if there are none.

    Uses the shifted-data algorithm. ``shift`` must be one of the non-null values and defaults to
    the maximum. Shifting preserves precision for large values and gives exactly 0 when all values
    are equal.
    """
    shift = row_max(values) if shift is None else shift
    deviations = [value - shift for value in values]
    squares = [deviation * deviation for deviation in deviations]
    return _std_from_sums(count_non_null(values), row_sum(deviations), row_sum(squares))


def array_sum(values: Column) -> Column:
    """Compute ``row_sum`` over the elements of an array column."""
    zero = F.lit(0.0)
    return F.aggregate(values, zero, lambda acc, value: acc + F.ifnull(value, zero))


def array_std(values: Column, shift: Column) -> Column:
    """Compute ``row_std`` over the elements of an array column."""
    deviations = F.transform(values, lambda value: value - shift)
    squares = F.transform(deviations, lambda deviation: deviation * deviation)
    count = F.size(F.array_compact(values))
    return _std_from_sums(count, array_sum(deviations), array_sum(squares))


def _std_from_sums(count: Column, total: Column, sum_squares: Column) -> Column:
    return F.try_divide(F.sqrt(count * sum_squares - F.pow(total, 2)), count)


def is_high(value: Column, threshold: Column) -> Column:
    """Return whether the value is at or above the threshold, or false if either is null."""
    return F.ifnull(value >= threshold, F.lit(False))


def count_true(flags: Sequence[Column]) -> Column:
    """Count the true flags, treating null as false."""
    default = F.lit(False)
    return ordered_sum(
        (F.ifnull(flag, default).cast("int") for flag in flags), F.lit(0)
    )


def count_non_null(values: Sequence[Column]) -> Column:
    """Return the number of non-null values as a double."""
    one, zero = F.lit(1.0), F.lit(0.0)
    return ordered_sum((F.nvl2(value, one, zero) for value in values), zero)


def concat_flagged_names(flags: Mapping[str, Column]) -> Column:
    """Return the comma-separated names of the true flags, or an empty string if there are none."""
    return F.concat_ws(",", *(F.when(flag, name) for name, flag in flags.items()))
