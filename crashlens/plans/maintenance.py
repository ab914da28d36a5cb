"""Warehouse maintenance: bootstrap empty tables, cascade deletes, layout by year.

Each job writes new snapshots rather than changing files in place. Rows are counted
in the written files, whose footers hold the counts, so a repeated task changes no count.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crashlens.plans.ingest import ingest_for, infer_column_types
from crashlens.session import path_exists, scratch_path
from crashlens.sources.tables import CrashTables

TABLE_COUNTS_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("rows_before", T.LongType()),
    T.StructField("rows_deleted", T.LongType()),
    T.StructField("rows_after", T.LongType()),
])


# Removed keys are marked in this many bits, 64 to a row, so that the marks never take more than some 20 MB.
MARK_BITS = 1 << 25


def without(rows: DataFrame, key: str, removed: DataFrame) -> DataFrame:
    """``rows`` whose ``key`` is not in ``removed``, which has that column only; null keys stay.

    Marks of the removed keys' hashes are sent to all tasks. Rows without a mark stay where they are, and only the
    others are joined, since different keys can share a mark.
    """
    mark = F.pmod(F.xxhash64(key), F.lit(MARK_BITS))
    word, bit = F.shiftright(mark, 6).alias("_word"), mark.bitwiseAND(63).cast("int").alias("_bit")
    marks = removed.select(word, bit).groupBy("_word").agg(F.bit_or(F.expr("shiftleft(1L, _bit)")).alias("_bits"))
    looked_up = rows.select("*", word, bit).join(F.broadcast(marks), "_word", "left")
    marked = F.coalesce(F.expr("shiftright(_bits, _bit) & 1") == 1, F.lit(False))
    unmarked, unsure = (looked_up.where(which).select(*rows.columns) for which in (~marked, marked))
    return unmarked.union(unsure.join(removed, key, "left_anti").select(*rows.columns))


def cascade_delete_crashes(accident: DataFrame, vehicle: DataFrame, out_root: str,
                           years: Iterable[int] = (2015,)) -> DataFrame:
    """Remove the crashes of ``years`` and every vehicle whose crash was removed.

    Vehicles are judged by their parent crash, not their own year column.
    Writes new snapshots ``<out_root>/accident`` and ``<out_root>/vehicle``
    (existing paths are refused, never replaced).
    """
    spark, years = accident.sparkSession, [int(y) for y in years]
    doomed = F.col("year").isin(years)
    removed_ids = accident.where(doomed).select(F.col("id").alias("accident_id")).distinct()
    kept = {"accident": accident.where(~doomed | F.col("year").isNull()),
            "vehicle": without(vehicle, "accident_id", removed_ids)}
    out = []
    for name, source in (("accident", accident), ("vehicle", vehicle)):
        kept[name].write.mode("errorifexists").parquet(f"{out_root}/{name}")
        before, after = source.count(), spark.read.parquet(f"{out_root}/{name}").count()
        out.append((name, before, before - after, after))
    return spark.createDataFrame(out, TABLE_COUNTS_SCHEMA)


def cluster_by_year(df: DataFrame, path: str, parts: int | None = None) -> None:
    """Rewrite a table partitioned by ``year`` with rows ordered by ``st_case`` within a year.

    Range partitioning on (year, st_case) spreads even a very large year over
    many tasks; each task writes sorted, non-overlapping case ranges, so
    Parquet min/max statistics prune lookups by case number.
    """
    spark = df.sparkSession
    parts = parts or int(spark.conf.get("spark.sql.shuffle.partitions"))
    (df.repartitionByRange(parts, "year", "st_case")
     .sortWithinPartitions("year", "st_case")
     .write.mode("errorifexists").partitionBy("year").parquet(path))


def cluster_warehouse_by_year(accident: DataFrame, vehicle: DataFrame, out_root: str) -> DataFrame:
    """Rewrite both tables laid out by year and case number; rows per table and year."""
    spark = accident.sparkSession
    counts = None
    for name, df in (("accident", accident), ("vehicle", vehicle)):
        path = f"{out_root}/{name}"
        cluster_by_year(df, path)
        written = (spark.read.parquet(path).groupBy("year").agg(F.count(F.lit(1)).alias("rows"))
                   .select(F.lit(name).alias("table_name"), F.col("year").cast("int"), "rows"))
        counts = written if counts is None else counts.unionByName(written)
    return counts


BOOTSTRAP_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("column_count", T.IntegerType()),
    T.StructField("created", T.BooleanType()),
])


def _exists(spark: SparkSession, path: str) -> DataFrame | None:
    return spark.read.parquet(path) if path_exists(spark, path) else None


def bootstrap_warehouse_tables(spark: SparkSession, types: DataFrame, catalog_root: str) -> DataFrame:
    """Create the empty targets and stages from the inferred column types, where absent.

    ``accident`` gets ``id`` then the cleaned crash columns, ``vehicle`` gets
    ``id`` and ``accident_id`` then the cleaned vehicle columns; the stages
    hold the cleaned columns only. Existing tables are left exactly as they are.
    """
    spark_type = {"int": T.IntegerType(), "double": T.DoubleType(), "string": T.StringType()}
    cols: dict[str, list[T.StructField]] = {"accident": [], "vehicle": []}
    for r in types.select("dataset", "column_name", "data_type").collect():
        cols[r.dataset].append(T.StructField(r.column_name, spark_type[r.data_type]))
    ident = [T.StructField("id", T.LongType())]
    layouts = {
        "accident": T.StructType(ident + cols["accident"]),
        "vehicle": T.StructType(ident + [T.StructField("accident_id", T.LongType())] + cols["vehicle"]),
        "accident_stage": T.StructType(cols["accident"]),
        "vehicle_stage": T.StructType(cols["vehicle"]),
    }
    out = []
    for name, schema in layouts.items():
        path = f"{catalog_root.rstrip('/')}/{name}"
        existing = _exists(spark, path)
        if existing is None:
            spark.createDataFrame([], schema).write.mode("ignore").parquet(path)
            out.append((name, len(schema.fields), True))
        else:
            out.append((name, len(existing.columns), False))
    return spark.createDataFrame(out, BOOTSTRAP_SCHEMA)


def build_cascade_delete_crashes(spark: SparkSession, root: str) -> DataFrame:
    t = CrashTables(spark, root)
    return cascade_delete_crashes(t.accident, t.vehicle, scratch_path(spark, "cascade"))


def build_cluster_warehouse_by_year(spark: SparkSession, root: str) -> DataFrame:
    t = CrashTables(spark, root)
    return cluster_warehouse_by_year(t.accident, t.vehicle, scratch_path(spark, "clustered"))


def build_bootstrap_warehouse_tables(spark: SparkSession, root: str) -> DataFrame:
    types = infer_column_types(ingest_for(spark, root))
    return bootstrap_warehouse_tables(spark, types, scratch_path(spark, "catalog"))
