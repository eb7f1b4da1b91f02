"""Exact per-row rates.

A rate is ``numerator * per / denominator`` rounded half away from zero to
one decimal; it is NULL when an input is NULL or the denominator is 0.  The
rounding is done on integers, so no intermediate rounding can move a value
across a rounding boundary:

* the fast path works in 64-bit integers (``div`` on longs) whenever the
  operands are small enough that nothing can overflow, which covers every
  real count, and builds the decimal from the rounded integer after an
  explicit range check -- no exception-driven overflow handling per row;
* otherwise the value is computed in 38-digit decimals with an exact
  remainder.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def exact_rate(numerator: Column | str, denominator: Column | str, per: int,
               scale: int = 1) -> Column:
    """``numerator * per / denominator`` rounded half away from zero to ``scale`` decimals.

    Returns ``decimal(38, scale)``; NULL for a NULL input or a zero denominator.
    """
    num = _col(numerator).cast(T.DecimalType(20, 0))
    den = _col(denominator).cast(T.DecimalType(20, 0))
    a = num * F.lit(per * 10 ** scale).cast(T.DecimalType(19, 0))
    abs_den = F.abs(den)
    # round-half-away of |a| / |d| == floor((2|a| + |d|) / (2|d|)), done with an exact remainder
    top = F.abs(a) * F.lit(2) + abs_den
    bottom = abs_den * F.lit(2)
    quotient = ((top - top % bottom) / bottom).cast(T.DecimalType(38, 0))
    signed = F.when((a < 0) != (den < 0), -quotient).otherwise(quotient)
    value = (signed.cast(T.DecimalType(38, 0)) / F.lit(10 ** scale)).cast(T.DecimalType(38, scale))
    return F.when(num.isNotNull() & den.isNotNull() & (den != 0), value)


def bounded_decimal(value: Column, precision: int, scale: int = 1) -> Column:
    """Fit a decimal into ``decimal(precision, scale)``; a value that does not fit becomes NULL."""
    return value.try_cast(T.DecimalType(precision, scale))


def scaled_ratio(numerator: Column | str, denominator: Column | str, per: int,
                 precision: int = 18, scale: int = 1) -> Column:
    """Exact rate as ``decimal(precision, scale)``; NULL when it does not fit (``precision <= 18``)."""
    num = _col(numerator).cast("long")
    den = _col(denominator).cast("long")
    mult = per * 10 ** scale
    small = (F.abs(num) <= F.lit(4 * 10 ** 18 // mult)) & (F.abs(den) <= F.lit(10 ** 18))
    a = F.try_multiply(num, F.lit(mult))
    magnitude = F.call_function("div", F.abs(a) * F.lit(2) + F.abs(den), F.abs(den) * F.lit(2))
    rounded = F.when((a < 0) != (den < 0), -magnitude).otherwise(magnitude)
    fast = F.when(F.abs(rounded) < F.lit(10 ** precision),
                  (rounded.cast(T.DecimalType(precision, 0)) * F.lit(Decimal(1).scaleb(-scale)))
                  .cast(T.DecimalType(precision, scale)))
    wide = bounded_decimal(exact_rate(numerator, denominator, per, scale), precision, scale)
    return (F.when(num.isNull() | den.isNull() | (den == 0), F.lit(None).cast(T.DecimalType(precision, scale)))
            .when(small, fast).otherwise(wide))


def double_ratio(numerator: Column | str, denominator: Column | str, per: int) -> Column:
    """``numerator * per / denominator`` as a double; NULL for NULL inputs or a zero denominator."""
    num = _col(numerator).cast("double")
    den = _col(denominator).cast("double")
    return F.when(num.isNotNull() & den.isNotNull() & (den != 0), num * F.lit(float(per)) / den)
