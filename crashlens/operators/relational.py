"""Generic relational building blocks: filters, rankings, top-k and checks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """First ``k`` rows of a total order; ties beyond ``k`` are cut.

    Planned as ``TakeOrderedAndProject``: each task keeps only its own best
    ``k`` rows, so a single final task merges ``k`` rows per input partition.
    """
    return df.orderBy(*order).limit(k)


def rank_all(df: DataFrame, order: Sequence[Column], name: str = "rn") -> DataFrame:
    """Number every row from 1 in ``order``.

    Only for already-aggregated, bounded inputs (one row per label): the
    unpartitioned window gathers its input in one task.
    """
    return df.withColumn(name, F.row_number().over(Window.orderBy(*order)))


def top_k_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int,
                    name: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group in ``order``, numbered from 1."""
    ranked = df.withColumn(name, F.row_number().over(Window.partitionBy(*group).orderBy(*order)))
    return ranked.where(F.col(name) <= k)


def repeated_keys(df: DataFrame, keys: Sequence[str], count_name: str = "rows") -> DataFrame:
    """Keys, all parts non-null, that occur in two or more rows, with their count.

    A uniqueness check: it passes when the result is empty.
    """
    present = F.lit(True)
    for k in keys:
        present = present & F.col(k).isNotNull()
    return (df.where(present).groupBy(*keys).agg(F.count(F.lit(1)).alias(count_name))
            .where(F.col(count_name) > 1))


def distinct_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Distinct key values; map-side partial aggregation collapses hot keys early."""
    return df.select(*keys).distinct()


def labelled_aggregate(df: DataFrame, by: Sequence[str], shown: Sequence[str],
                       measures: dict[str, Column | tuple[Column, str]]) -> DataFrame:
    """Group on comparison keys ``by``; report each ``shown`` column's smallest member
    and the ``measures``.

    A string ``min`` would force Spark to sort every input row (string
    aggregation buffers rule out hash aggregation). Instead the measures are
    first hash-aggregated per key and spelling (numeric buffers only), and the
    spelling is chosen in a second aggregate over those few rows. Measures must
    therefore merge: counts and sums are summed, and a measure given as
    ``(expression, "min")`` or ``(expression, "max")`` is merged with that.
    """
    by, shown = list(by), list(shown)
    merges = {"sum": F.sum, "min": F.min, "max": F.max}
    parts = {n: (m, "sum") if isinstance(m, Column) else m for n, m in measures.items()}
    per_spelling = df.groupBy(*by, *shown).agg(*[m.alias(n) for n, (m, _) in parts.items()])
    return per_spelling.groupBy(*by).agg(*[F.min(s).alias(s) for s in shown],
                                         *[merges[how](n).alias(n) for n, (_, how) in parts.items()])
