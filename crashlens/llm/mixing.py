"""Mixing sources to target weights by weighted fair queueing.

Each source is a queue of shuffled documents, served whole as often as its target
allows. In the last round, a document that would overshoot the target is passed over
and those behind it are still served. A document leaves its queue at a virtual finish
time: the tokens served from its source up to and with it, over the source's target.
Documents from all queues, merged by that time, hold the sources in their target
proportions at every point.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crashlens.llm.common import WORD, running_total
from crashlens.session import saved
from crashlens.sources.tables import read_table

CELL_ROWS = 20_000
FIRST_LOOK = 500


def source_targets(sizes: DataFrame, weights: tuple[float, ...], budget: float, most: float) -> DataFrame:
    """Per source: rows, size and target, from (source, size) rows.

    Sources in code point order (null last) take the weights in turn. Targets
    share ``budget`` times the total size by weight. None is above ``most`` times
    its source's size; what is cut there goes to the others by weight.
    """
    sources = sizes.groupBy("source").agg(F.count("*").alias("source_rows"), F.sum("size").alias("source_size"))
    everything = Window.partitionBy(F.lit(0))
    place = F.row_number().over(everything.orderBy(F.col("source").asc_nulls_last())) - 1
    sources = sources.withColumn("weight", F.element_at(F.array(*map(F.lit, map(float, weights))), (place % len(weights) + 1).cast("int")))
    sources = sources.withColumn("cap", F.col("source_size") * F.lit(float(most)))
    # Sources fill up in order of cap over weight. After those before it are full,
    # a source's share of the rest shows whether it fills up as well.
    fill = everything.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before = fill.rowsBetween(Window.unboundedPreceding, -1)
    total = F.sum("source_size").over(everything) * F.lit(float(budget))
    left = total - F.coalesce(F.sum("cap").over(before), F.lit(0.0))
    weight_left = F.sum("weight").over(fill.rowsBetween(0, Window.unboundedFollowing))
    sources = sources.withColumn("level", left / weight_left)
    open_level = F.min(F.when(F.col("level") * F.col("weight") < F.col("cap"), F.struct(F.col("cap") / F.col("weight"), "level"))).over(everything)
    target = F.least("cap", F.coalesce(open_level["level"] * F.col("weight"), F.col("cap")))
    return sources.withColumn("target", target).select("source", "source_rows", "source_size", "target")


def queue_key(docs: DataFrame, seed: int) -> Column:
    """A row's place in its shuffled queue, from its id and text alone."""
    return F.xxhash64(F.lit(seed), F.col("doc_id"), F.col("text"))


def small_table(spark: SparkSession, rows: list[tuple], types: dict[str, str]) -> DataFrame:
    """A few rows as a table with columns of these types.

    They are sent as Arrow data. Plain rows would make every executor start Python workers to unpack them.
    """
    columns = [*zip(*rows)] or [()] * len(types)
    table = pa.table([pa.array(column) for column in columns], names=[*types])
    return spark.createDataFrame(table).select(*(F.col(name).cast(kind).alias(name) for name, kind in types.items()))


def fill_gaps(queues: DataFrame) -> DataFrame:
    """Serves every queue on from where a document did not fit.

    Returns (source, queue_key, doc_id, late), where ``late`` is the words that the last
    round has served up to and with this document. Queues are walked in order on the
    driver. It gets the documents that may still fit: first of about FIRST_LOOK
    places, then of eight times as many each time, since ever fewer fit.
    """
    waiting = F.col("size").between(1, F.col("rest")) & (F.col("partial") > F.col("rest"))
    found = queues.groupBy("source", "source_rows", "rest").agg(
        F.coalesce(F.max(F.when(F.col("partial") <= F.col("rest"), F.col("partial"))), F.lit(0)).alias("late"),
        F.min(F.when(waiting, F.col("share"))).alias("start")).filter("start is not null").collect()
    late = {r.source: r.late for r in found}
    looks = [(r.source, r.rest, r.start, FIRST_LOOK / r.source_rows) for r in found]
    name = queues.schema["source"].dataType.simpleString()
    filled = []
    while looks := [look for look in looks if look[2] <= 1 and look[1] - late[look[0]] >= 1]:
        bounds = small_table(
            queues.sparkSession, [(source, float(rest - late[source]), start, start + width) for source, rest, start, width in looks],
            {"_source": name, "room": "double", "start": "double", "stop": "double"})
        near = queues.filter(waiting).join(F.broadcast(bounds), F.col("source").eqNullSafe(F.col("_source")))
        near = near.filter("size <= room and share >= start and share < stop")
        rows = near.groupBy("source", "queue_key", "doc_id", "rest").agg(F.sum("size").alias("size")).collect()
        for r in sorted(rows, key=lambda r: r.queue_key):
            if late[r.source] + r.size <= r.rest:
                late[r.source] += r.size
                filled.append((r.source, r.queue_key, r.doc_id, late[r.source]))
        looks = [(source, rest, start + width, 8 * width) for source, rest, start, width in looks]
    id_type = queues.schema["doc_id"].dataType.simpleString()
    return small_table(queues.sparkSession, filled, {"source": name, "queue_key": "long", "doc_id": id_type, "late": "long"})


def mix_sources(spark: SparkSession, docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), budget: float = 1.5,
                copies: int = 2, seed: int = 17) -> DataFrame:
    """Decides for every row of ``docs`` how often the mix takes it.

    Returns doc_id, queue_key, source, size (words), source_size, target, taken (words
    with repeats) and ``finish``, the virtual times of the copies taken. A null
    text has size 0. A source's queue runs ``copies`` times at most, so no
    document is taken more often. No source gets more than its target, and what it lacks
    is less than any document that its last round left out. Rows equal in every column
    share their fate. An empty table gives an empty result.
    """
    rows = docs.select("doc_id", "source", queue_key(docs, seed).alias("queue_key"),
                       F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"))
    rows = saved(spark, rows, "document-sizes")
    # Rounding in the targets must not leave out a last document that fits.
    room = F.col("target") + 1e-3
    targets = source_targets(rows, weights, budget, copies).withColumn(
        "rounds", F.when(F.col("source_size") > 0, F.floor(room / F.col("source_size"))).otherwise(0))
    targets = saved(spark, targets.withColumn("rest", room - F.col("rounds") * F.col("source_size")), "source-targets")
    named = targets.withColumnRenamed("source", "_source")
    rows = rows.join(named, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
    rows = rows.withColumn("share", F.col("queue_key") / F.lit(2.0**64) + 0.5)
    rows = rows.withColumn("cell", F.floor(F.col("share") * F.ceil(F.col("source_rows") / CELL_ROWS)))
    rows = rows.withColumn("fitting", F.when(F.col("size") <= F.col("rest"), F.col("size")).otherwise(0))
    order = [F.col("queue_key"), F.col("doc_id")]
    rows = running_total(rows, ["source"], "cell", order, "size", "served", ties_together=True)
    rows = running_total(rows, ["source"], "cell", order, "fitting", "partial", ties_together=True)
    queues = saved(spark, rows.drop("cell", "fitting"), "queues")

    late = fill_gaps(queues).select(F.col("source").alias("_source"), F.col("queue_key").alias("_key"), F.col("doc_id").alias("_id"), "late")
    rows = queues.join(F.broadcast(late), F.col("source").eqNullSafe(F.col("_source")) & (F.col("queue_key") == F.col("_key"))
                       & F.col("doc_id").eqNullSafe(F.col("_id")), "left")
    # Documents without words fit everywhere.
    last = F.when((F.col("size") == 0) | (F.col("size") <= F.col("rest")) & (F.col("partial") <= F.col("rest")),
                  F.least("partial", "rest")).otherwise(F.col("late"))
    times = [F.when(F.col("rounds") > i, F.col("served") + F.col("source_size") * i) for i in range(copies)]
    times.append(F.when(F.col("rest") >= 1, F.col("source_size") * F.col("rounds") + last))
    finish = F.array_compact(F.array(*(F.when(F.col("target") > 0, time / F.col("target")) for time in times)))
    return rows.select("doc_id", "queue_key", "source", "size", "source_size", "target",
                       (F.col("size") * F.size(finish)).alias("taken"), finish.alias("finish"))


def mixed_documents(spark: SparkSession, docs: DataFrame, seed: int = 17, **options) -> DataFrame:
    """The mix itself: the rows of ``docs``, each as often as taken, in order of virtual finish time."""
    chosen = mix_sources(spark, docs, seed=seed, **options)
    chosen = chosen.filter(F.size("finish") > 0).select(F.col("doc_id").alias("_id"), F.col("queue_key").alias("_key"), "finish").distinct()
    keyed = docs.withColumn("_queue", queue_key(docs, seed))
    rows = keyed.join(chosen, F.col("_queue").eqNullSafe(F.col("_key")) & F.col("doc_id").eqNullSafe(F.col("_id")))
    rows = rows.select(*(docs[c] for c in docs.columns), F.explode("finish").alias("_finish"))
    return rows.repartitionByRange("_finish").sortWithinPartitions("_finish").drop("_finish")


def build_source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document the mix of all sources takes."""
    return mix_sources(spark, read_table(spark, root, "documents")).drop("queue_key", "finish")
