"""Sinks: CSV snapshots, Parquet tables, catalog materialization and JDBC export."""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from crashlens.datasets import JDBC_BATCH_SIZE


# Text keeps its outer spaces, and quotes inside it are doubled.
SNAPSHOT_OPTIONS = {"header": True, "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def write_csv_snapshot(df: DataFrame, path: str, partition_by: str | None = None) -> None:
    """Write a headed CSV snapshot (UTF-8, one part file per task, no index column) to a new path.

    Nulls are written as empty fields; text is quoted only where needed. An
    existing path is refused rather than replaced.
    """
    writer = df.write.mode("errorifexists").options(**SNAPSHOT_OPTIONS)
    (writer.partitionBy(partition_by) if partition_by else writer).csv(path)


def read_csv_snapshot(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The rows of a snapshot as they were written, line breaks inside values included; empty text is null."""
    return spark.read.schema(schema).options(**SNAPSHOT_OPTIONS, multiLine=True).csv(path)


def materialize(df: DataFrame, name: str, kind: str, location: str | None = None) -> str | None:
    """Expose a model as a temporary view or as a wholly rebuilt table.

    A table is rebuilt in full, never appended: with ``location`` each rebuild
    is written as a new version folder ``<location>/version=<time>-<id>`` and
    the name is pointed at it, so earlier versions stay readable until their
    owner removes them; without it the catalog table is overwritten. Returns
    the written folder.
    """
    spark = df.sparkSession
    if kind == "view":
        df.createOrReplaceTempView(name)
        return None
    if kind == "table":
        if location is None:
            df.write.mode("overwrite").saveAsTable(name)
            return None
        version = f"{location.rstrip('/')}/version={int(time.time() * 1000)}-{uuid.uuid4().hex[:8]}"
        df.write.mode("errorifexists").parquet(version)
        spark.read.parquet(version).createOrReplaceTempView(name)
        return version
    else:
        raise ValueError(f"unknown materialization {kind!r}")


def jdbc_batch_sink(df: DataFrame, url: str, table: str, properties: dict | None = None,
                    batch_size: int = JDBC_BATCH_SIZE) -> None:
    """Insert rows into an external relational table in batches of ``batch_size``.

    Each task inserts its own rows over its own connection; empty input writes
    nothing beyond creating the table when it is absent.
    """
    props = dict(properties or {})
    props.setdefault("batchsize", str(batch_size))
    df.write.mode("append").jdbc(url, table, properties=props)
