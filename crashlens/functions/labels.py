"""Label comparison under the warehouse's collation.

The dashboard database compares text ignoring letter case and trailing spaces,
so ``'Clear'``, ``'CLEAR'`` and ``'Clear '`` are one weather. These helpers fold
labels to that comparison key explicitly, so grouping, filtering and ordering
agree with the models' intent on any engine.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def label_key(c: Column | str) -> Column:
    """Comparison key of a label: lowercased, trailing spaces removed."""
    return F.lower(F.rtrim(_col(c)))


def label_in(c: Column | str, labels: Iterable[str]) -> Column:
    """True when the label equals one of ``labels`` under the label collation."""
    return label_key(c).isin([s.lower().rstrip(" ") for s in labels])


def label_like(c: Column | str, phrase: str) -> Column:
    """True when the label contains ``phrase``, ignoring case."""
    return F.contains(F.lower(_col(c)), F.lit(phrase.lower()))


def yes_flag(c: Column | str) -> Column:
    """True exactly when the label is 'yes' under the collation; never null."""
    return F.coalesce(label_key(c) == F.lit("yes"), F.lit(False))


def label_flag(c: Column | str, label: str) -> Column:
    """True exactly when the label equals ``label`` under the collation; never null."""
    return F.coalesce(label_key(c) == F.lit(label.lower().rstrip(" ")), F.lit(False))


def normalize_text(c: Column | str) -> Column:
    """Leading and trailing spaces removed, lowercased; other white space kept."""
    return F.lower(F.trim(_col(c)))
