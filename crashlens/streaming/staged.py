"""Structured Streaming over the staged crash and vehicle batches.

Both jobs read the staged tables as file streams and do their work in
``foreachBatch``, writing every micro-batch's output to a folder named by its
epoch and the writing run (``epoch=<n>/attempt=<run id>``); nothing is ever
overwritten. After a failure Spark replays an epoch with the same id and
input, so readers take exactly one attempt per epoch, and the stream
checkpoint guarantees no input file is consumed twice. Results are read from
those folders, so they are correct after any stop and restart.

``stream_staged_batches`` buffers arriving rows and applies a staged batch with
the insert-only loader once it is complete: when a later batch has arrived,
or when the input is exhausted. The loader's ledger makes each batch apply
exactly once.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crashlens import datasets as ds
from crashlens.plans.warehouse import LedgerEntry, Warehouse, batch_outcomes, load_units
from crashlens.session import path_exists, scratch_path
from crashlens.sources.tables import CrashTables, table_path


def staged_stream(spark: SparkSession, root: str, name: str, files_per_trigger: int = 64) -> DataFrame:
    """Table ``name`` under ``root`` as a file stream, whether it is one file or a folder of them."""
    schema = spark.read.parquet(table_path(root, name)).schema
    return (spark.readStream.schema(schema)
            .option("maxFilesPerTrigger", files_per_trigger)
            .parquet(f"{root.rstrip('/')}/{name}.parque[t]"))  # as a pattern it may name a file


EPOCH_COLUMNS = [T.StructField("epoch", T.LongType()), T.StructField("attempt", T.StringType())]


def _epochs(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Rows written per epoch under ``path``, one attempt per epoch (none yet: empty).

    A replayed epoch has the same input as its first attempt, so any complete
    attempt gives the same rows; the smallest attempt id is taken.
    """
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    rows = spark.read.schema(T.StructType(schema.fields + EPOCH_COLUMNS)).parquet(path)
    chosen = rows.groupBy("epoch").agg(F.min("attempt").alias("attempt"))
    return rows.join(chosen, ["epoch", "attempt"], "left_semi").select(*schema.fieldNames())


def _epoch_path(root: str, epoch: int, run_id: str) -> str:
    return f"{root}/epoch={epoch}/attempt={run_id}"


COUNT_SCHEMA = T.StructType([
    T.StructField("year", T.IntegerType()),
    T.StructField("rows_received", T.LongType()),
    T.StructField("distinct_cases", T.LongType()),
    T.StructField("null_key_rows", T.LongType()),
])


def crash_counts(state_root: str, spark: SparkSession) -> DataFrame:
    """Current per-year counts: the sums of what each epoch added, a row per year and epoch."""
    added = _epochs(spark, f"{state_root}/rows", COUNT_SCHEMA).unionByName(_epochs(spark, f"{state_root}/cases", COUNT_SCHEMA))
    return added.groupBy("year").agg(*[F.sum(c).alias(c) for c in COUNT_SCHEMA.fieldNames()[1:]])


def stream_crash_counts_by_year(spark: SparkSession, crash_stream: DataFrame, state_root: str,
                                checkpoint: str) -> DataFrame:
    """Running rows, distinct case numbers and null-key rows per crash year.

    Two queries read only new rows. One counts them. The other passes on case numbers that it
    hasn't met in a year yet; Spark keeps those it has in its state store, across restarts. Every
    epoch adds one small row per year.
    """
    run_id, none = uuid.uuid4().hex[:16], F.lit(0).cast("long")
    case = F.col("st_case").isNotNull()
    parts = {
        "rows": (crash_stream.select("year", "st_case"),
                 {"rows_received": F.count(F.lit(1)), "distinct_cases": none, "null_key_rows": F.count_if(~case)}),
        "cases": (crash_stream.where(case).select("year", "st_case").dropDuplicates(["year", "st_case"]),
                  {"rows_received": none, "distinct_cases": F.count(F.lit(1)), "null_key_rows": none}),
    }
    queries = []
    for name, (rows, counts) in parts.items():
        def add(df: DataFrame, epoch: int, name: str = name, counts: dict = counts) -> None:
            totals = df.groupBy("year").agg(*[c.alias(n) for n, c in counts.items()])
            totals.coalesce(1).write.mode("errorifexists").parquet(_epoch_path(f"{state_root}/{name}", epoch, run_id))

        queries.append(rows.writeStream.foreachBatch(add).option("checkpointLocation", f"{checkpoint}/{name}")
                       .trigger(availableNow=True).start())
    for query in queries:
        query.awaitTermination()
    return crash_counts(state_root, spark)


BUFFER_SCHEMA = T.StructType([
    T.StructField("batch_id", T.LongType()),
    T.StructField("received_at", T.TimestampNTZType()),
    T.StructField("part", T.StringType()),
    T.StructField("row", T.StringType()),
])


def _packed(stream: DataFrame, part: str) -> DataFrame:
    return stream.select("batch_id", F.col("received_at").cast("timestamp_ntz").alias("received_at"),
                         F.lit(part).alias("part"), F.to_json(F.struct(*stream.columns)).alias("row"))


def _apply_ready(wh: Warehouse, buffer: str, schemas: dict[str, T.StructType], final: bool) -> None:
    spark = wh.spark
    rows = _epochs(spark, buffer, BUFFER_SCHEMA)
    order = [(r.batch_id, r.received_at) for r in
             rows.groupBy("batch_id").agg(F.min("received_at").alias("received_at"))
             .orderBy("received_at", "batch_id").collect()]
    place = {batch_id: seq for seq, (batch_id, _) in enumerate(order)}
    seen = {part: 0 for part in schemas}
    for r in rows.select("part", "batch_id").distinct().collect():
        seen[r.part] = max(seen[r.part], place[r.batch_id])
    done = wh.committed_units()
    ready = [LedgerEntry(f"batch-{batch_id}", seq, batch_id) for seq, (batch_id, _) in enumerate(order)
             if f"batch-{batch_id}" not in done and (final or seq < min(seen.values()))]
    places = spark.createDataFrame([(unit.batch_id, unit.seq) for unit in ready], "batch_id long, seq int")
    parts = [rows.where(F.col("part") == part).join(places, "batch_id").select("seq", F.from_json("row", schema).alias("r"))
             .select("r.*", "seq").drop("batch_id", "received_at") for part, schema in schemas.items()]
    load_units(wh, ready, *parts)


def stream_staged_batches(wh: Warehouse, crash_stream: DataFrame, vehicle_stream: DataFrame,
                          state_root: str, checkpoint: str, input_complete: bool = True) -> DataFrame:
    """Load staged batches as they stream in, with the batch loader's outcome.

    Both streams are merged into one, so a micro-batch holds crash and vehicle
    rows of the same arrivals; each micro-batch is buffered under its epoch.
    When all that has arrived is buffered, complete batches are applied in order.
    With ``input_complete`` these are all batches. Otherwise a batch is complete
    once both streams, which then must deliver their batches in order, have
    brought rows of a later one. Restarting with
    the same ``state_root``, ``checkpoint`` and warehouse resumes the load.
    """
    schemas = {"accident": crash_stream.schema, "vehicle": vehicle_stream.schema}
    buffer = f"{state_root}/buffer"
    merged = _packed(crash_stream, "accident").unionByName(_packed(vehicle_stream, "vehicle"))

    def per_epoch(df: DataFrame, epoch: int) -> None:
        df.write.mode("errorifexists").parquet(_epoch_path(buffer, epoch, wh.run_id))

    query = (merged.writeStream.foreachBatch(per_epoch)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    _apply_ready(wh, buffer, schemas, final=input_complete)
    return batch_outcomes(wh)


def build_stream_crash_counts_by_year(spark: SparkSession, root: str) -> DataFrame:
    work = scratch_path(spark, "stream-counts")
    return stream_crash_counts_by_year(spark, staged_stream(spark, root, ds.ACCIDENT_BATCH),
                                       f"{work}/state", f"{work}/checkpoint")


def build_stream_staged_batches(spark: SparkSession, root: str) -> DataFrame:
    tables = CrashTables(spark, root)
    work = scratch_path(spark, "stream-load")
    wh = Warehouse.create(spark, f"{work}/warehouse", table_path(root, "accident"), table_path(root, "vehicle"))
    return stream_staged_batches(wh, staged_stream(spark, root, ds.ACCIDENT_BATCH),
                                 staged_stream(spark, root, ds.VEHICLE_BATCH),
                                 f"{work}/state", f"{work}/checkpoint")


# Expected-result SQL for the tests (DuckDB dialect) for the final state of the running counts.
STREAM_CRASH_COUNTS_BY_YEAR_SQL = """
select year, count(*)::bigint as rows_received, count(distinct st_case)::bigint as distinct_cases,
       count(*) filter (where st_case is null)::bigint as null_key_rows
from accident_batch group by year
"""
