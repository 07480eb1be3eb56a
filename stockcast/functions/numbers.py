"""Arithmetic shared by the operators."""

from __future__ import annotations

import math

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    avg,
    coalesce,
    cos,
    least,
    lit,
    radians,
    rint,
    sin,
    sqrt,
    var_pop,
    when,
)

from stockcast.schemas import MONEY_TOTAL

EARTH_RADIUS_KM = 6371.0


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null. Relies on Spark ordering NaN above infinity."""
    return when(F.abs(value) < math.inf, value)


def null_to_zero(value: Column | str) -> Column:
    """Replace nulls with 0."""
    return coalesce(value, lit(0))


def total(value: Column | str) -> Column:
    """Sum ``value``, returning 0 for empty or all-null input."""
    return null_to_zero(F.sum(value))


def sum_money(value: Column | str) -> Column:
    """Sum monetary amounts exactly, keeping the same type across repeated aggregations."""
    return total(value).cast(MONEY_TOTAL)


def round_for_comparison(value: Column | str) -> Column:
    """Round to six decimal places so floating-point error cannot affect a threshold comparison."""
    return F.round(value, 6)


def zero_if_negligible(value: Column, tolerance: float = 1e-9) -> Column:
    """Replace values whose magnitude is below ``tolerance`` with 0."""
    return when(F.abs(value) < tolerance, 0.0).otherwise(value)


def round_half_even(value: Column) -> Column:
    """Round to the nearest integer, with ties to even. Adding 0 normalizes -0.0 to 0.0."""
    return rint(value) + 0.0


def padded_sum_of_squares(
    value: Column | str, padded_size: Column | int, window: WindowSpec | None = None
) -> Column:
    """Sum the squared deviations from the mean over a group or ``window`` zero-padded to ``padded_size`` values.

    Combines the moments of the observed values with those of the implicit zeros, which avoids
    materializing the zeros and prevents catastrophic cancellation on large values.
    """
    moments = F.count(value), avg(value), var_pop(value)
    count, mean, variance = (
        moment.over(window) if window else moment for moment in moments
    )
    return count * (variance + F.pow(mean, 2) * (padded_size - count) / padded_size)


def great_circle_km(
    from_lat: Column, from_lon: Column, to_lat: Column, to_lon: Column
) -> Column:
    """Return the haversine distance in kilometres between two points given in degrees."""
    lat_term = F.pow(sin(radians(to_lat - from_lat) / 2), 2)
    lon_term = F.pow(sin(radians(to_lon - from_lon) / 2), 2)
    haversine = lat_term + cos(radians(from_lat)) * cos(radians(to_lat)) * lon_term
    return 2 * EARTH_RADIUS_KM * asin(sqrt(least(haversine, lit(1.0))))
