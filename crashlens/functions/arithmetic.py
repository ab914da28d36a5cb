"""Exact integer means and ratios.

Means are computed from a sum and a count with integer arithmetic, so results
never pass through floating point or a second rounding step.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _int_div(a: Column, b: Column) -> Column:
    """Integral division truncating toward zero (Spark's ``div``)."""
    return F.call_function("div", a, b)


def truncated_ratio(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator`` truncated toward zero, as int.

    This is the integer mean of a warehouse integer column: the mean of 1 and 2
    is 1. Null when the denominator is zero or either side is null.
    """
    den = denominator.cast("long")
    return F.when(den != 0, _int_div(numerator.cast("long"), den).cast("int"))


def rounded_ratio(numerator: Column, denominator: Column, scale: int,
                  precision: int = 38) -> Column:
    """``numerator / denominator`` rounded half away from zero to ``scale`` decimals.

    Both arguments are integers and the denominator a count; the result is an
    exact ``decimal(precision, scale)``, null when the denominator is zero or
    either side is null.
    """
    num = numerator.cast("long") * F.lit(10 ** scale)
    den = denominator.cast("long")
    magnitude = _int_div(F.abs(num) * 2 + den, den * 2)
    signed = F.when(num < 0, -magnitude).otherwise(magnitude)
    scaled = signed.cast("decimal(38,0)") / F.lit(10 ** scale).cast("decimal(20,0)")
    return F.when(den > 0, scaled.cast(f"decimal({precision},{scale})"))
