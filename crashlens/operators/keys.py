"""Surrogate keys: stable, unique bigint ids for new natural keys.

New rows get ``start + rank`` where ``rank`` is their position (from 0) in the
ascending order of their natural key. The ids are therefore compact, never
collide with ids below ``start``, and do not depend on how the data happens
to be partitioned.

The rank is computed without gathering rows anywhere: the rows are
range-partitioned and sorted by key, checkpointed so the layout is fixed,
then each partition's row count (one number per partition) gives its offset
and ``monotonically_increasing_id`` gives the position inside the partition.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate, chain

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.session import checkpoint_root

_PARTITION_SHIFT = 33  # monotonically_increasing_id = partition << 33 | row position


def sequential_ids(df: DataFrame, order: Sequence[str], start: int,
                   id_col: str = "id") -> DataFrame:
    """Add ``id_col`` = ``start`` + rank of each row in ascending ``order``.

    ``order`` must be a total order (unique over the rows) for the ids to be
    reproducible. The result is checkpointed to the shared checkpoint folder.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    parts = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    laid_out = (df.repartitionByRange(parts, *order)
                .sortWithinPartitions(*order)
                .checkpoint(eager=True))
    pid = F.spark_partition_id()
    counts = dict(laid_out.groupBy(pid.alias("p")).count().collect())
    if not counts:
        return laid_out.withColumn(id_col, F.lit(None).cast("long"))
    ordered = sorted(counts)
    offsets = [0] + list(accumulate(counts[p] for p in ordered))[:-1]
    offset_map = F.create_map(*chain.from_iterable(
        (F.lit(p), F.lit(o).cast("long")) for p, o in zip(ordered, offsets)))
    position = F.monotonically_increasing_id() - pid.cast("long") * (1 << _PARTITION_SHIFT)
    return laid_out.withColumn(
        id_col, F.lit(start).cast("long") + F.element_at(offset_map, pid) + position)


def next_id(df: DataFrame, id_col: str = "id") -> int:
    """One more than the largest id in ``df`` (1 for an empty table)."""
    top = df.agg(F.max(id_col)).first()[0]
    return 1 if top is None else int(top) + 1
