"""Aggregate expressions. Standard deviations are sample estimates; undefined results are null."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    expm1,
    greatest,
    lit,
    log1p,
    rint,
    stddev_samp,
    try_divide,
    when,
)

from alphaloom.conventions import TRADING_DAYS
from alphaloom.functions.numeric import as_column, or_zero

# Summation order is non-deterministic, so mathematically equal daily values may differ by this much.
_SUMMATION_TOLERANCE = 1e-15
_MIN_TRACKING_ERROR = 1e-12


def total(value: Column | str) -> Column:
    """Sum the values, ignoring nulls. Return 0 if there are no non-null values."""
    return or_zero(F.sum(value))


def precise_mean(value: Column | str) -> Column:
    """Compute a mean that stays precise for large values.

    Integer and fractional parts are averaged separately, because the integer parts sum exactly.
    """
    integer_part = rint(value)
    return avg(integer_part) + avg(as_column(value) - integer_part)


def differ(value: Column | str) -> Column:
    """Check whether there is more than one distinct non-null value."""
    return F.max(value) > F.min(value)


def has_variance(value: Column | str) -> Column:
    """Check whether a computed daily series varies by more than floating-point summation error."""
    return differs_beyond_tolerance(F.min(value), F.max(value))


def differs_beyond_tolerance(min_value: Column, max_value: Column) -> Column:
    """Check whether two computed values differ by more than floating-point summation error."""
    return max_value - min_value > _SUMMATION_TOLERANCE * greatest(
        F.abs(max_value), lit(1.0)
    )


def mean_over_std(value: Column | str) -> Column:
    """Return mean divided by standard deviation, not annualised; null for a constant series."""
    return when(has_variance(value), try_divide(avg(value), stddev_samp(value)))


def annualized_mean(value: Column | str, periods: int = TRADING_DAYS) -> Column:
    return avg(value) * periods


def annualized_std(value: Column | str, periods: int = TRADING_DAYS) -> Column:
    return stddev_samp(value) * math.sqrt(periods)


def compound_return(value: Column | str) -> Column:
    """Compute product(1 + return) - 1. The result is -1 if any return is -100% or worse."""
    return when(F.min(value) <= -1, -1.0).otherwise(expm1(F.sum(log1p(value))))


def active_return_metrics(
    active_return: Column, periods: int = TRADING_DAYS
) -> list[Column]:
    """Compute the annualised active return, tracking error and information ratio."""
    mean = annualized_mean(active_return, periods)
    tracking_error = annualized_std(active_return, periods)
    return [
        mean.alias("annual_active_return"),
        tracking_error.alias("tracking_error"),
        when(
            tracking_error > _MIN_TRACKING_ERROR, try_divide(mean, tracking_error)
        ).alias("information_ratio"),
    ]
