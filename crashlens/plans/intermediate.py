"""Intermediate models joining crashes to their vehicles.

``int_accident_vehicle_joined`` is the vehicle-grain view the marts are defined
over. Marts that only need per-crash vehicle facts use ``crash_vehicle_rollup``
instead: it aggregates vehicles per crash first (a map-side partial aggregate
that also collapses a crash with very many vehicles), so the join to crashes is
one-to-one and no vehicle-grain fan-out is ever shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.plans.staging import (
    STG_ACCIDENT_COLUMNS,
    STG_ACCIDENT_SQL,
    STG_VEHICLE_SQL,
    stg_accident,
    stg_vehicle,
)
from crashlens.sources.tables import CrashTables

JOINED_VEHICLE_COLUMNS = (
    "vehicle_id", "num_of_occupants", "make", "model", "model_year", "body_typ",
    "travel_spd_mph", "hit_and_run", "rolled_over", "towed", "deaths", "driver_had_alcohol",
)
JOINED_COLUMNS = STG_ACCIDENT_COLUMNS + JOINED_VEHICLE_COLUMNS


def staged(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """``(stg_accident, stg_vehicle)`` over the warehouse tables under ``root``."""
    tables = CrashTables(spark, root)
    return stg_accident(tables.accident), stg_vehicle(tables.vehicle)


def int_accident_vehicle_joined(stg_a: DataFrame, stg_v: DataFrame) -> DataFrame:
    """Every crash with each of its vehicles (vehicle grain), keeping crashes without one.

    Written as an inner join plus the crashes that no vehicle references: unlike
    a left outer join, the inner join lets adaptive execution split a crash
    whose vehicles would overload one task, and the anti join only shuffles
    distinct crash ids.
    """
    vehicles = stg_v.select("accident_id", *JOINED_VEHICLE_COLUMNS)
    matched = stg_a.join(vehicles, "accident_id", "inner")
    referenced = stg_v.where(F.col("accident_id").isNotNull()).select("accident_id").distinct()
    lonely = stg_a.join(referenced, "accident_id", "left_anti")
    schema = dict(vehicles.dtypes)
    lonely = lonely.select("*", *[F.lit(None).cast(schema[c]).alias(c) for c in JOINED_VEHICLE_COLUMNS])
    return matched.select(*JOINED_COLUMNS).unionByName(lonely.select(*JOINED_COLUMNS))


def crash_vehicle_rollup(stg_v: DataFrame) -> DataFrame:
    """Per crash id: vehicle rows, drinking / sober drivers, fire vehicles, deaths.

    Unused measures are pruned by the optimizer, so each mart pays only for
    what it reads.
    """
    return (stg_v.where(F.col("accident_id").isNotNull())
            .groupBy("accident_id")
            .agg(F.count(F.lit(1)).alias("vehicles"),
                 F.count_if(F.col("driver_had_alcohol")).alias("alcohol_vehicles"),
                 F.count_if(~F.col("driver_had_alcohol")).alias("sober_vehicles"),
                 F.count_if(F.col("fire_or_explosion")).alias("fire_vehicles"),
                 F.sum("deaths").alias("vehicle_deaths")))


def crashes_with_rollup(stg_a: DataFrame, stg_v: DataFrame) -> DataFrame:
    """Each crash with its vehicle rollup; ``joined_rows`` is its row count in the joined view.

    A crash without vehicles has one joined row and zero vehicles.
    """
    rolled = stg_a.join(crash_vehicle_rollup(stg_v), "accident_id", "left")
    vehicles = F.coalesce(F.col("vehicles"), F.lit(0))
    return rolled.withColumn("vehicles", vehicles) \
        .withColumn("joined_rows", F.greatest(vehicles, F.lit(1)))


def int_accidents_with_fire(stg_a: DataFrame, stg_v: DataFrame) -> DataFrame:
    """Crashes with at least one vehicle fire or explosion, and how many such vehicles."""
    fire = (stg_v.where(F.col("fire_or_explosion") & F.col("accident_id").isNotNull())
            .groupBy("accident_id").agg(F.count(F.lit(1)).alias("vehicles_with_fire")))
    return stg_a.select("accident_id", "st_case", "accident_year", "city", "state",
                        "weather_condition", "light_condition", "fatalities") \
        .join(fire, "accident_id", "inner")


def build_int_accident_vehicle_joined(spark: SparkSession, root: str) -> DataFrame:
    return int_accident_vehicle_joined(*staged(spark, root))


def build_int_accidents_with_fire(spark: SparkSession, root: str) -> DataFrame:
    return int_accidents_with_fire(*staged(spark, root))


# Expected-result SQL for the tests (DuckDB dialect): the staging views as common table expressions.
STAGED_CTE = f"with stg_accident as ({STG_ACCIDENT_SQL}), stg_vehicle as ({STG_VEHICLE_SQL})"
JOINED_CTE = STAGED_CTE + """,
int_accident_vehicle_joined as (
    select a.*, v.vehicle_id, v.num_of_occupants, v.make, v.model, v.model_year, v.body_typ,
           v.travel_spd_mph, v.hit_and_run, v.rolled_over, v.towed, v.deaths, v.driver_had_alcohol
    from stg_accident a left join stg_vehicle v on a.accident_id = v.accident_id
)"""

INT_ACCIDENT_VEHICLE_JOINED_SQL = JOINED_CTE + " select * from int_accident_vehicle_joined"

INT_ACCIDENTS_WITH_FIRE_SQL = STAGED_CTE + """
select a.accident_id, a.st_case, a.accident_year, a.city, a.state, a.weather_condition,
       a.light_condition, a.fatalities, f.vehicles_with_fire
from stg_accident a
join (select accident_id, count(*)::bigint as vehicles_with_fire from stg_vehicle
      where fire_or_explosion group by accident_id) f on a.accident_id = f.accident_id
"""
