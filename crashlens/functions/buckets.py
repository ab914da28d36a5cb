"""Recoding expressions: time-of-day buckets and state postal codes."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

from crashlens.datasets import HOUR_BUCKETS, OTHER_HOURS, STATE_CODES
from crashlens.functions.labels import label_key


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _bucket(hour: Column, pick: int) -> Column:
    expr = None
    for first, last, label, order in HOUR_BUCKETS:
        value = F.lit((label, order)[pick])
        cond = hour.between(first, last)
        expr = F.when(cond, value) if expr is None else expr.when(cond, value)
    return expr.otherwise(F.lit(OTHER_HOURS[pick]))


def hour_bucket_label(hour: Column | str) -> Column:
    """Named time-of-day bucket of an hour; unknown hours are 'Late Night'."""
    return _bucket(_col(hour), 0)


def hour_bucket_order(hour: Column | str) -> Column:
    """Ordinal 1-5 of the time-of-day bucket of an hour."""
    return _bucket(_col(hour), 1)


def _state_map() -> Column:
    return F.create_map(*chain.from_iterable(
        (F.lit(name.lower()), F.lit(code)) for name, code in STATE_CODES.items()))


def state_abbrev(state: Column | str) -> Column:
    """Postal code of a state name (compared ignoring case and trailing spaces).

    Any other text, such as District of Columbia, passes through unchanged.
    """
    state = _col(state)
    return F.coalesce(F.try_element_at(_state_map(), label_key(state)), state)
