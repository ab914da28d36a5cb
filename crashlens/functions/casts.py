"""Lenient and strict casts used by staging and cleaning."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optionally signed run of digits with optional surrounding spaces.
_INTEGER_TEXT = r"^ *[+-]?[0-9]+ *$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lenient_int(c: Column | str) -> Column:
    """Text that spells an integer ('01' gives 1) as int; anything else null.

    Decimal text such as '1.5' and values outside the 32-bit range are null.
    """
    c = _col(c)
    return F.when(c.rlike(_INTEGER_TEXT), c.try_cast("int"))


def digits_only_int(c: Column | str) -> Column:
    """Text made only of digits as int; otherwise (signs, '2019.0', labels) null."""
    c = _col(c)
    return F.when(c.rlike(r"^[0-9]+$"), c.try_cast("int"))


def code_flag(c: Column | str) -> Column:
    """Numeric code as a flag: 0 is false, any other number true, null stays null."""
    c = _col(c)
    return c != F.lit(0)
