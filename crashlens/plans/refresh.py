"""Rebuilding the dashboard models, and the full release-to-dashboard refresh.

The four table models are rewritten in full (never appended) and the other
thirteen are defined as temporary views, in dependency order. Row counts of
the tables come from observed metrics on their own writes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crashlens.plans import facts, intermediate, marts, quality
from crashlens.plans.ingest import (
    LANDED_YEAR,
    ReleaseIngest,
    infer_column_types,
    ingest_release_archives,
    landed_years,
)
from crashlens.plans.maintenance import bootstrap_warehouse_tables
from crashlens.plans.staging import stg_accident, stg_vehicle
from crashlens.plans.warehouse import Warehouse, backfill_release_years, load_staged_batches
from crashlens.session import scratch_path
from crashlens.sources.sinks import materialize
from crashlens.sources.tables import CrashTables, table_path

TABLE_MODELS = ("mrt_annual_fatality_summary", "mrt_avg_fatalities_by_weather",
                "mrt_top_states", "mrt_top_vehicle_makes")

REFRESH_SCHEMA = T.StructType([
    T.StructField("model_name", T.StringType()),
    T.StructField("kind", T.StringType()),
    T.StructField("row_count", T.LongType()),
])


def model_plans(accident: DataFrame, vehicle: DataFrame) -> dict[str, DataFrame]:
    """All seventeen models over the given warehouse tables, in dependency order."""
    a, v = stg_accident(accident), stg_vehicle(vehicle)
    return {
        "stg_accident": a,
        "stg_vehicle": v,
        "int_accident_vehicle_joined": intermediate.int_accident_vehicle_joined(a, v),
        "int_accidents_with_fire": intermediate.int_accidents_with_fire(a, v),
        "fct_accident_by_weather": facts.fct_accident_by_weather(a),
        "fct_fatal_accidents": facts.fct_fatal_accidents(a),
        "fct_vehicle_discrepencies": facts.fct_vehicle_discrepencies(a, v),
        "mrt_accidents_by_time_of_day": marts.mrt_accidents_by_time_of_day(a, v),
        "mrt_alcohol_related_accidents": marts.mrt_alcohol_related_accidents(a, v),
        "mrt_alcohol_related_vehicles": marts.mrt_alcohol_related_vehicles(a, v),
        "mrt_annual_fatality_summary": marts.mrt_annual_fatality_summary(a, v),
        "mrt_avg_fatalities_by_weather": marts.mrt_avg_fatalities_by_weather(a),
        "mrt_body_type_accident_outcomes": marts.mrt_body_type_accident_outcomes(a, v),
        "mrt_top_accident_collision_manners": marts.mrt_top_accident_collision_manners(a, v),
        "mrt_top_states": marts.mrt_top_states(a),
        "mrt_top_vehicle_makes": marts.mrt_top_vehicle_makes(v),
        "qa_anomalies_vehicle_deaths": quality.qa_anomalies_vehicle_deaths(v),
    }


def refresh_models(accident: DataFrame, vehicle: DataFrame, models_root: str) -> DataFrame:
    """Rewrite the table models under ``models_root``, define the views, count every model."""
    spark = accident.sparkSession
    out = []
    for name, plan in model_plans(accident, vehicle).items():
        if name in TABLE_MODELS:
            obs = Observation(name)
            materialize(plan.observe(obs, F.count(F.lit(1)).alias("rows")), name, "table",
                        location=f"{models_root.rstrip('/')}/{name}")
            out.append((name, "table", int(obs.get["rows"])))
        else:
            materialize(plan, name, "view")
            out.append((name, "view", spark.table(name).count()))
    return spark.createDataFrame(out, REFRESH_SCHEMA)


def build_refresh_models(spark: SparkSession, root: str) -> DataFrame:
    tables = CrashTables(spark, root)
    return refresh_models(tables.accident, tables.vehicle, scratch_path(spark, "models"))


STEP_SCHEMA = T.StructType([
    T.StructField("step", T.StringType()),
    T.StructField("detail", T.StringType()),
    T.StructField("rows", T.LongType()),
])


def release_to_dashboard(spark: SparkSession, root: str, work_root: str | None = None) -> DataFrame:
    """Full refresh: ingest the release archives, bootstrap the tables, load the
    release years and then the staged batches insert-only, and rebuild every model; one summary row per step result."""
    work = (work_root or scratch_path(spark, "release")).rstrip("/")
    tables = CrashTables(spark, root)
    run = ReleaseIngest.start(spark, tables.crash_archives, f"{work}/landing")
    steps = []
    manifest = ingest_release_archives(run).first()
    steps += [("ingest", "accident snapshot", manifest.accident_rows),
              ("ingest", "vehicle snapshot", manifest.vehicle_rows)]
    for r in bootstrap_warehouse_tables(spark, infer_column_types(run), f"{work}/catalog").collect():
        steps.append(("bootstrap", f"{r.table_name} created={r.created}", r.column_count))
    wh = Warehouse.create(spark, f"{work}/warehouse", table_path(root, "accident"), table_path(root, "vehicle"))
    years = [r.year for r in landed_years(run).collect()]
    releases = backfill_release_years(wh, years, run.cleaned("accident"), run.cleaned("vehicle"), LANDED_YEAR)
    for r in releases.orderBy("year").collect():
        steps += [("release", f"{r.year} accident {r.accident_status}", r.accidents_inserted),
                  ("release", f"{r.year} vehicle {r.vehicle_status}", r.vehicles_inserted)]
    loaded = load_staged_batches(wh, tables.accident_batch, tables.vehicle_batch)
    for r in loaded.groupBy("table_name").agg(F.sum("inserted").alias("n")).collect():
        steps.append(("load", f"{r.table_name} inserted", int(r.n)))
    for r in refresh_models(wh.table("accident"), wh.table("vehicle"), f"{work}/models").collect():
        steps.append(("models", f"{r.model_name} ({r.kind})", r.row_count))
    return spark.createDataFrame(steps, STEP_SCHEMA)


def build_release_to_dashboard(spark: SparkSession, root: str) -> DataFrame:
    return release_to_dashboard(spark, root)
