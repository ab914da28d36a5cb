"""Warehouse and staging tables stored as Parquet under one root folder."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens import datasets as ds


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str,
               columns: list[str] | None = None) -> DataFrame:
    """Read a table, optionally only some of its columns (pruned at the scan)."""
    df = spark.read.parquet(table_path(root, name))
    return df.select(*columns) if columns else df


def with_types(df: DataFrame, types: dict[str, str]) -> DataFrame:
    """``df`` with all columns that ``types`` names, as those types; absent columns are null in every row.

    Text that is not a number becomes null as one. Columns that are right already stay untouched.
    """
    present = dict(df.dtypes)
    changed = {name: F.col(name).try_cast(kind) if name in present else F.lit(None).cast(kind)
               for name, kind in types.items() if present.get(name) != kind}
    return df.withColumns(changed) if changed else df


@dataclass(frozen=True)
class CrashTables:
    """The crash warehouse: loaded tables, staged arrivals and release archives."""

    spark: SparkSession
    root: str

    @property
    def accident(self) -> DataFrame:
        return read_table(self.spark, self.root, ds.ACCIDENT)

    @property
    def vehicle(self) -> DataFrame:
        return read_table(self.spark, self.root, ds.VEHICLE)

    @property
    def accident_batch(self) -> DataFrame:
        return read_table(self.spark, self.root, ds.ACCIDENT_BATCH)

    @property
    def vehicle_batch(self) -> DataFrame:
        return read_table(self.spark, self.root, ds.VEHICLE_BATCH)

    @property
    def crash_archives(self) -> DataFrame:
        return read_table(self.spark, self.root, ds.CRASH_ARCHIVES)

    @property
    def restated_archives(self) -> DataFrame:
        return read_table(self.spark, self.root, ds.RESTATED_ARCHIVES)
