"""Helpers shared by the text operators: running totals, small batches and word codes."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Words are runs of characters other than the six ASCII white-space characters.
WORD = r"[^\x20\x09-\x0D]+"


def running_total(df: DataFrame, group: list[str], cell: str, order: list[Column],
                  amount: str, name: str, ties_together: bool = False) -> DataFrame:
    """Adds ``name``: the sum of ``amount`` over earlier rows of the group and the row itself.

    With ``ties_together``, rows that the order leaves equal all count for each other.

    ``cell`` is a whole number that does not decrease along the order and cuts
    each group into small parts. Only one sum per cell is totalled across cells,
    so no task ever holds a whole group.
    """
    keys = [*group, cell]
    cells = df.groupBy(*keys).agg(F.sum(amount).alias("_cell_sum"))
    before = Window.partitionBy(*group).orderBy(cell).rowsBetween(Window.unboundedPreceding, -1)
    cells = cells.select(*(F.col(k).alias(f"_k{i}") for i, k in enumerate(keys)),
                         F.coalesce(F.sum("_cell_sum").over(before), F.lit(0)).alias("_before"))
    within = Window.partitionBy(*keys).orderBy(*order)
    frame = within.rangeBetween if ties_together else within.rowsBetween
    same = [F.col(k).eqNullSafe(F.col(f"_k{i}")) for i, k in enumerate(keys)]
    joined = df.withColumn(name, F.sum(amount).over(frame(Window.unboundedPreceding, 0))).join(cells, same)
    return joined.withColumn(name, F.col(name) + F.col("_before")).drop(
        "_before", *(f"_k{i}" for i in range(len(keys))))


def hand_over_in_parts(spark: SparkSession, rows: int = 1_000) -> None:
    """Lets the session pass at most ``rows`` rows at once to Python, from now on.

    Spark's usual 10,000 rows are too many for long texts: every Python worker and the
    executor hold a batch each, and some stages have several workers per task.
    """
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(key)) <= rows:
        spark.conf.set(key, str(rows))


def small_batches(batches: Iterator[pa.RecordBatch], rows: int = 1_000) -> Iterator[pa.RecordBatch]:
    """The same rows in parts of at most ``rows``, so that what a task makes of one part stays small."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def list_array(parts: list[np.ndarray], kind: pa.DataType) -> pa.ListArray:
    """An Arrow array with one list for each part."""
    offsets = np.cumsum([0, *map(len, parts)], dtype=np.int32)
    values = np.concatenate(parts) if parts else np.zeros(0)
    return pa.ListArray.from_arrays(offsets, pa.array(values, kind))


class WordCodes:
    """64-bit codes of a text's words, computed for all of its bytes at once.

    A word's code is the sum of a random number for each byte value times a power of
    ``BASE`` for its place. Texts are taken in blocks that end between words, so that a
    very long text needs little memory.
    """

    BLOCK = 1 << 16
    BASE = 0x9E3779B97F4A7C15
    SPACE = re.compile(rb"[ \t-\r]")

    def __init__(self) -> None:
        self.values = np.random.default_rng(7).integers(1, 2**64 - 1, 256, np.uint64)
        self.is_space = np.isin(np.arange(256), list(b" \t\n\v\f\r"))
        self.powers = self.inverses = np.zeros(0, np.uint64)

    def of(self, data: bytes) -> np.ndarray:
        parts, start = [], 0
        while start < len(data):
            space = self.SPACE.search(data, start + self.BLOCK)
            stop = space.end() if space else len(data)
            parts.append(self._block(np.frombuffer(data, np.uint8, stop - start, start)))
            start = stop
        return parts[0] if len(parts) == 1 else np.concatenate([np.zeros(0, np.uint64), *parts])

    def _block(self, data: np.ndarray) -> np.ndarray:
        if len(data) >= len(self.powers):
            count = max(2 * len(data), self.BLOCK)
            self.powers = np.cumprod(np.full(count, self.BASE, np.uint64))
            self.inverses = np.cumprod(np.full(count, pow(self.BASE, -1, 2**64), np.uint64))
        space = np.ones(len(data) + 2, bool)
        space[1:-1] = self.is_space[data]
        edges = np.flatnonzero(space[1:] != space[:-1])
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(self.values[data] * self.powers[:len(data)], out=sums[1:])
        codes = (sums[edges[1::2]] - sums[edges[::2]]) * self.inverses[edges[::2]]
        return (codes ^ (codes >> np.uint64(32))) * np.uint64(0xBF58476D1CE4E5B9)


def distinct(codes: np.ndarray) -> np.ndarray:
    """The sorted distinct codes."""
    codes = np.sort(codes)
    return codes[np.concatenate([[True], codes[1:] != codes[:-1]])] if len(codes) else codes


def window_codes(codes: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit code of every ``size`` neighbouring words, in order."""
    count = len(codes) - size + 1
    if size < 1 or count < 1:
        return np.zeros(0, np.uint64)
    out = codes[:count].copy()
    for i in range(1, size):
        out *= np.uint64(0x94D049BB133111EB)
        out += codes[i:i + count]
    out ^= out >> np.uint64(32)
    out *= np.uint64(0xBF58476D1CE4E5B9)
    return out ^ (out >> np.uint64(32))
