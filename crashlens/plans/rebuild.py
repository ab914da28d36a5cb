"""A whole warehouse from the release archives alone, starting without any tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crashlens.plans.ingest import (
    LANDED_YEAR,
    ReleaseIngest,
    clean,
    infer_column_types,
    ingest_release_archives,
    landed_years,
)
from crashlens.plans.maintenance import bootstrap_warehouse_tables
from crashlens.plans.quality import run_schema_tests
from crashlens.plans.refresh import refresh_models
from crashlens.plans.staging import stg_accident, stg_vehicle
from crashlens.plans.warehouse import Warehouse, backfill_release_years
from crashlens.session import scratch_path
from crashlens.sources.sinks import read_csv_snapshot
from crashlens.sources.tables import CrashTables


def rebuild_warehouse_from_releases(spark: SparkSession, archives: DataFrame, target: str) -> Warehouse:
    """Ingest all archives, create the tables, load every landed year and build all models.

    Years are loaded from the written snapshots of the cleaned rows, exact repeats within a year
    once. Under ``target`` lie the snapshots with the report of unreadable archives and skipped
    files (``snapshots``), the tables' layouts (``catalog``), the outcome of every year, rejected ones
    included (``years``), the models (``models``) and their test results (``model_tests``).
    """
    run = ReleaseIngest.start(spark, archives, f"{target}/landing")
    ingest_release_archives(run, out_root=f"{target}/snapshots", by_year=True)
    bootstrap_warehouse_tables(spark, infer_column_types(run), f"{target}/catalog")
    warehouse = Warehouse(spark, f"{target}/warehouse", {name: f"{target}/catalog/{name}" for name in ("accident", "vehicle")})
    cleaned = [read_csv_snapshot(spark, f"{target}/snapshots/cleaned/{name}", clean(run.standardized(name), name).schema).distinct()
               for name in ("accident", "vehicle")]
    years = [r.year for r in landed_years(run).collect()]
    backfill_release_years(warehouse, years, *cleaned, LANDED_YEAR).coalesce(1).write.json(f"{target}/years")
    accident, vehicle = warehouse.table("accident"), warehouse.table("vehicle")
    refresh_models(accident, vehicle, f"{target}/models")
    run_schema_tests(stg_accident(accident), stg_vehicle(vehicle)).coalesce(1).write.json(f"{target}/model_tests")
    return warehouse


def build_rebuild_warehouse_from_releases(spark: SparkSession, root: str) -> DataFrame:
    """The annual summary of a warehouse that is built from the archives under ``root`` alone."""
    target = scratch_path(spark, "rebuilt")
    rebuild_warehouse_from_releases(spark, CrashTables(spark, root).crash_archives, target)
    return spark.read.parquet(f"{target}/models/mrt_annual_fatality_summary").drop("version")
