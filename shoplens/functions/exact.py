"""Exact aggregate arithmetic.

Money is summed as decimal(18,2) values, so totals never depend on row order
or partitioning; means and shares are exact quotients rounded half away from
zero, and only the final value becomes a double.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(18,2)"
TOO_LARGE = 9.99e15
DISCOUNT = "decimal(18,10)"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def money(c: str | Column) -> Column:
    """A double amount as an exact 2-decimal value (its shortest text, rounded half up); NULL from 10^16 on."""
    return _col(c).try_cast(MONEY)


def money_sum(c: str | Column) -> Column:
    """Exact sum of amounts, as a decimal; NULL when every amount is NULL."""
    return F.sum(money(c))


def _beyond_money(c: str | Column) -> Column:
    """Whether a group has an amount too large for an exact sum. A double that large has no cents to lose."""
    return F.max(F.abs(_col(c))) >= F.lit(TOO_LARGE)


def money_total(c: str | Column) -> Column:
    """Sum of amounts as a double, exact to 2 places; a plain sum where an amount is infinite or 10^16 or more."""
    return F.when(_beyond_money(c), F.sum(_col(c))).otherwise(F.round(money_sum(c), 2).cast("double"))


def money_per(c: str | Column, count: Column) -> Column:
    """Sum of amounts over ``count`` as a double, exact to 2 places; a plain quotient where money_total is a plain sum."""
    plain = F.try_divide(F.sum(_col(c)), count.cast("double"))
    return F.when(_beyond_money(c), plain).otherwise(rounded_ratio(money_sum(c), count, 2))


def rounded_ratio(numerator: Column, denominator: Column, places: int) -> Column:
    """numerator / denominator, exact, rounded half away from zero; NULL when dividing by 0.

    The numerator must be a decimal (such as a money sum) or use
    ``integral()``; the quotient keeps at least 12 decimals before the final
    rounding, so only a denominator beyond 10^10 could round twice.
    """
    quotient = F.try_divide(numerator, denominator.cast("decimal(20,0)"))
    return F.round(quotient, places).cast("double")


def integral(c: Column) -> Column:
    """An integer expression as an exact decimal numerator."""
    return c.cast("decimal(20,0)")


def money_mean(c: str | Column, places: int = 2) -> Column:
    """Exact mean of the non-null amounts, rounded to ``places``."""
    return rounded_ratio(money_sum(c), F.count(_col(c)), places)


def exact_mean(c: str | Column, places: int | None = None, scale_type: str | None = None) -> Column:
    """Mean of the non-null values of an integer or decimal column.

    With ``places`` the exact quotient is rounded half away from zero; without,
    it is the exact sum divided once by the count, as a double. With ``scale_type``
    doubles are taken as decimals of that type, NaN left out; a group with a value
    beyond the type has a plain mean.
    """
    value = _col(c) if scale_type is None else _col(c).try_cast(scale_type)
    if places is None:
        return F.try_divide(F.sum(value).cast("double"), F.count(value))
    if scale_type is None:
        return rounded_ratio(integral(F.sum(value)), F.count(value), places)
    number = F.when(~F.isnan(_col(c)), _col(c))
    beyond = F.count(number) > F.count(value)
    return F.when(beyond, F.round(F.avg(number), places)).otherwise(rounded_ratio(F.sum(value), F.count(value), places))


def percent_of(part: Column, whole: Column, places: int = 2) -> Column:
    """part * 100 / whole, exact, rounded half away from zero; NULL when whole is 0."""
    return rounded_ratio(integral(part) * F.lit(100), whole, places)
