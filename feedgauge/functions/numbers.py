"""Ratios, rounding and quantiles. An undefined result is null, never an error or infinity."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Differences this small are floating-point noise and never count as crossing a bound.
TOLERANCE = 1e-9


def round_half_even(value: Column, decimals: int) -> Column:
    """Round the scaled double with ties to even, so 1/16 becomes 0.062 where ``round`` gives 0.063."""
    scale = 10.0**decimals
    return F.rint(value * scale) / scale + 0.0


def safe_ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Return a ratio rounded to three decimal places for reporting, or null if the denominator is zero."""
    return round_half_even(F.try_divide(numerator, denominator), 3)


def safe_percent(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator`` as an unrounded percentage of ``denominator``, or null if the denominator is zero."""
    return F.try_divide(numerator * 100, denominator)


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(F.abs(value) < float("inf"), value)


def total(value: Column | str, condition: Column) -> Column:
    """Sum ``value`` over the rows matching ``condition``, returning 0 if none match."""
    value = F.col(value) if isinstance(value, str) else value
    return F.sum(F.when(condition, value).otherwise(0))


def row_mean(values: Sequence[Column]) -> Column:
    """Return the row-wise mean of the non-null values, summed in the order given."""
    non_null_count = sum(value.isNotNull().cast("int") for value in values)
    return F.try_divide(
        sum(F.coalesce(value, F.lit(0.0)) for value in values), non_null_count
    )


def dispersion_index(event_count: Column | str, user_count: Column | str) -> Column:
    """Estimate a count's overdispersion relative to Poisson, assuming each user's events arrive in a burst."""
    return F.greatest(2 * F.try_divide(event_count, user_count) - 1, F.lit(1.0))


def sorted_quantile(values: Column, quantile: float, size: int | None = None) -> Column:
    """Return the linearly interpolated quantile of an ascending array, or null if it is empty.

    Passing ``size`` for a fixed-length array reduces the expression to one or two lookups.
    """
    if size is not None:
        index, fraction = divmod((size - 1) * quantile, 1)
        lower = F.get(values, int(index))
        upper = F.get(values, int(index) + 1)
        return lower + (upper - lower) * fraction if fraction else lower
    position = (F.size(values) - 1) * quantile
    index = F.floor(position).cast("int")
    lower = F.get(values, index)
    upper = F.get(values, index + 1)
    return F.when(position == index, lower).otherwise(
        lower + (upper - lower) * (position - index)
    )


def iqr_bounds(width: Column | float, q25: Column, q75: Column) -> dict[str, Column]:
    """Return the upper (``up``) and lower (``down``) bounds, each ``width`` IQRs beyond its quartile."""
    margin = width * (q75 - q25)
    return {"up": q75 + margin, "down": q25 - margin}


def is_out_of_bounds(value: Column, down: Column, up: Column) -> Column:
    """Check whether a value is outside the bounds; false if the value or both bounds are null."""
    return F.coalesce(
        (value > up + TOLERANCE) | (value < down - TOLERANCE), F.lit(False)
    )
