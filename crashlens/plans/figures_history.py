"""How each staged load changed the yearly figures of the dashboard."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crashlens.plans.staging import stg_accident, stg_vehicle
from crashlens.plans.warehouse import Warehouse, load_staged_batches
from crashlens.session import saved, scratch_path
from crashlens.sources.sinks import materialize
from crashlens.sources.tables import CrashTables, table_path

SUMMARY = "mrt_annual_fatality_summary"
FIGURES = ("alcohol_accidents", "non_alcohol_accidents", "total_vehicles", "total_accidents", "total_fatalities",
           "total_vehicle_deaths", "school_bus_accidents")
BEFORE_ALL = -1


def _with_arrival(wh: Warehouse, name: str, staging, id_col: str) -> DataFrame:
    """The staged view of a table with ``seq``, the batch that brought a row; all other rows were there before."""
    there = staging(wh.base(name)).withColumn("seq", F.lit(BEFORE_ALL))
    added = wh.added(name)
    if added is None:
        return there
    batches = wh.ledger().where(F.col("unit").startswith("batch-")).select("unit", "seq").distinct()
    places = added.join(F.broadcast(batches), "unit", "left").select(F.col("id").alias(id_col), F.coalesce("seq", F.lit(BEFORE_ALL)).alias("seq"))
    return there.unionByName(staging(added.drop("unit")).join(places, id_col))


def annual_figures_by_batch(crashes: DataFrame, vehicles: DataFrame) -> DataFrame:
    """The figures of the annual summary after every batch (``seq``) that changed those of a year.

    Each crash and vehicle adds to the figures of its year once, when it arrives, so running totals over
    the few rows per year and batch give every state of the summary. A crash counts its fatalities once until it has a
    vehicle, then once per vehicle. It turns into a drinking (or sober) crash with its first such vehicle.
    """
    crash = crashes.select("accident_id", "accident_year", "fatalities", F.col("school_bus_involved").cast("long").alias("school_bus"), F.col("seq").alias("since"))
    arrivals = (vehicles.where(F.col("accident_id").isNotNull()).groupBy("accident_id", "seq").agg(
        F.count(F.lit(1)).alias("vehicles"), F.count_if("driver_had_alcohol").alias("drinking"), F.count_if(~F.col("driver_had_alcohol")).alias("sober"),
        F.sum("deaths").alias("deaths")).join(crash, "accident_id").withColumn("seq", F.greatest("seq", "since")))
    earlier = Window.partitionBy("accident_id").orderBy("seq", "vehicles", "drinking").rowsBetween(Window.unboundedPreceding, -1)

    def starts(count: str):
        return ((F.col(count) > 0) & (F.coalesce(F.sum(count).over(earlier), F.lit(0)) == 0)).cast("long")

    more_rows = F.col("vehicles") - starts("vehicles")
    none = F.lit(0).cast("long")
    by_vehicles = arrivals.select(
        "accident_year", "seq", starts("drinking").alias("alcohol_accidents"), starts("sober").alias("non_alcohol_accidents"),
        F.col("vehicles").alias("total_vehicles"), none.alias("total_accidents"), (F.col("fatalities") * more_rows).alias("total_fatalities"),
        F.col("deaths").alias("total_vehicle_deaths"), none.alias("school_bus_accidents"))
    by_crashes = crash.select(
        "accident_year", F.col("since").alias("seq"), none.alias("alcohol_accidents"), none.alias("non_alcohol_accidents"), none.alias("total_vehicles"),
        F.lit(1).cast("long").alias("total_accidents"), F.col("fatalities").cast("long").alias("total_fatalities"),
        F.lit(None).cast("long").alias("total_vehicle_deaths"), F.col("school_bus").alias("school_bus_accidents"))
    changes = by_crashes.unionByName(by_vehicles).groupBy("accident_year", "seq").agg(*[F.sum(figure).alias(figure) for figure in FIGURES])
    so_far = Window.partitionBy("accident_year").orderBy("seq")
    return changes.select("accident_year", "seq", *[F.sum(figure).over(so_far).alias(figure) for figure in FIGURES])


def published_figures_history(wh: Warehouse, accident_batch: DataFrame, vehicle_batch: DataFrame, models_root: str) -> DataFrame:
    """Load the staged batches and return the yearly figures after each batch that changed them.

    There is one row per batch and changed year, with the year's crashes and fatalities before the batch (null for
    a new year). ``load_order`` numbers all batches, rejected ones too. The summary table under ``models_root`` is
    written anew from the last state of every year. Rows that came with release years count as there before all batches.
    """
    load_staged_batches(wh, accident_batch, vehicle_batch)
    states = saved(wh.spark, annual_figures_by_batch(
        _with_arrival(wh, "accident", stg_accident, "accident_id"), _with_arrival(wh, "vehicle", stg_vehicle, "vehicle_id")), "yearly-figures")
    in_order = Window.partitionBy("accident_year").orderBy("seq")
    latest = states.withColumn("_last", F.lead("seq").over(in_order).isNull()).where("_last")
    materialize(latest.select("accident_year", *FIGURES), SUMMARY, "table", f"{models_root.rstrip('/')}/{SUMMARY}")

    batches = wh.ledger().where(F.col("unit").startswith("batch-")).select("batch_id", "seq").distinct()
    before = [F.lag(f"total_{what}").over(in_order).alias(f"previous_{what}") for what in ("accidents", "fatalities")]
    return states.select("*", *before).join(F.broadcast(batches), "seq").select(
        "batch_id", (F.col("seq") + 1).alias("load_order"), "accident_year", *FIGURES, "previous_accidents", "previous_fatalities")


def build_published_figures_history(spark: SparkSession, root: str) -> DataFrame:
    """Load the staged batches under ``root`` into a fresh copy of its warehouse and trace the yearly figures."""
    tables = CrashTables(spark, root)
    wh = Warehouse.create(spark, scratch_path(spark, "warehouse"), table_path(root, "accident"), table_path(root, "vehicle"))
    return published_figures_history(wh, tables.accident_batch, tables.vehicle_batch, scratch_path(spark, "models"))
