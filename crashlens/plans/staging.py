"""Staging views: typed, renamed projections of the warehouse tables.

Columns are looked up in the table at hand: a column that it lacks counts as null in
every row, so the models also run on tables built from releases alone.

Every crash-level model starts from ``stg_accident`` and every vehicle-level
model from ``stg_vehicle``. Both are single projections, so Catalyst prunes the
columns a model does not use straight down to the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.datasets import ACCIDENT_TYPES, TRIPPED_ROLLOVER, VEHICLE_TYPES
from crashlens.functions import code_flag, label_flag, lenient_int, yes_flag
from crashlens.sources.tables import CrashTables, with_types

STG_ACCIDENT_COLUMNS = (
    "accident_id", "st_case", "state", "county", "city", "accident_year", "month", "day",
    "day_of_week", "hour", "minute", "lat", "lon", "rur_urb", "func_sys", "rd_owner",
    "milept", "nhs", "sp_jur", "harm_ev", "collision_manner", "at_junction",
    "intersection_type", "road_relation", "light_condition", "weather_condition",
    "school_bus_involved", "drunk_drivers", "fatalities",
)

STG_VEHICLE_COLUMNS = (
    "vehicle_id", "accident_id", "st_case", "num_of_occupants", "year", "month", "day",
    "hour", "minute", "state", "harm_ev", "collision_manner", "unittype", "hit_and_run",
    "owner", "make", "model", "model_year", "body_typ", "vin", "jackknifed", "towed",
    "hazmat_involved", "bus_use", "special_use", "travel_spd_mph", "rolled_over",
    "rollover_location", "initial_impact", "deformed", "main_harmful_event",
    "fire_or_explosion", "deaths", "driver_had_alcohol",
)


def stg_accident(accident: DataFrame) -> DataFrame:
    """One typed, renamed row per crash, with junction and school-bus flags.

    Text passes unchanged (placeholders and case kept); ``milept`` becomes an
    integer when its text is one, else null.
    """
    c = F.col
    return with_types(accident, ACCIDENT_TYPES).select(
        c("id").cast("long").alias("accident_id"),
        c("st_case").cast("int").alias("st_case"),
        c("state"), c("county"), c("city"),
        c("year").cast("int").alias("accident_year"),
        c("month").cast("int").alias("month"),
        c("day").cast("int").alias("day"),
        c("day_week").alias("day_of_week"),
        c("hour").cast("int").alias("hour"),
        c("minute").cast("int").alias("minute"),
        c("latitude").cast("double").alias("lat"),
        c("longitud").cast("double").alias("lon"),
        c("rur_urb"), c("func_sys"), c("rd_owner"),
        lenient_int("milept").alias("milept"),
        c("nhs"), c("sp_jur"), c("harm_ev"),
        c("man_coll").alias("collision_manner"),
        yes_flag("reljct1").alias("at_junction"),
        c("typ_int").alias("intersection_type"),
        c("rel_road").alias("road_relation"),
        c("lgt_cond").alias("light_condition"),
        c("weather").alias("weather_condition"),
        yes_flag("sch_bus").alias("school_bus_involved"),
        c("drunk_dr").cast("int").alias("drunk_drivers"),
        c("fatals").cast("int").alias("fatalities"),
    )


def stg_vehicle(vehicle: DataFrame) -> DataFrame:
    """One typed, renamed row per vehicle with lenient casts and seven flags.

    ``num_of_occupants`` is the occupant text as an integer when it is one;
    yes-flags are never null; code flags keep null; deaths keep negatives.
    """
    c = F.col
    return with_types(vehicle, VEHICLE_TYPES).select(
        c("id").cast("long").alias("vehicle_id"),
        c("accident_id").cast("long").alias("accident_id"),
        c("st_case").cast("int").alias("st_case"),
        lenient_int("numoccs").alias("num_of_occupants"),
        c("year").cast("int").alias("year"),
        c("month").cast("int").alias("month"),
        c("day").cast("int").alias("day"),
        c("hour").cast("int").alias("hour"),
        c("minute").cast("int").alias("minute"),
        c("state"), c("harm_ev"),
        c("man_coll").alias("collision_manner"),
        c("unittype"),
        yes_flag("hit_run").alias("hit_and_run"),
        c("owner"), c("make"), c("model"),
        c("mod_year").cast("int").alias("model_year"),
        c("body_typ"), c("vin"),
        code_flag("j_knife").alias("jackknifed"),
        code_flag("tow_veh").alias("towed"),
        yes_flag("haz_inv").alias("hazmat_involved"),
        c("bus_use"),
        c("spec_use").alias("special_use"),
        c("trav_sp").cast("int").alias("travel_spd_mph"),
        label_flag("rollover", TRIPPED_ROLLOVER).alias("rolled_over"),
        c("rolinloc").alias("rollover_location"),
        c("impact1").alias("initial_impact"),
        c("deformed"),
        c("m_harm").alias("main_harmful_event"),
        yes_flag("fire_exp").alias("fire_or_explosion"),
        c("deaths").cast("int").alias("deaths"),
        yes_flag("dr_drink").alias("driver_had_alcohol"),
    )


def build_stg_accident(spark: SparkSession, root: str) -> DataFrame:
    """``stg_accident`` over the crash table under ``root``."""
    return stg_accident(CrashTables(spark, root).accident)


def build_stg_vehicle(spark: SparkSession, root: str) -> DataFrame:
    """``stg_vehicle`` over the vehicle table under ``root``."""
    return stg_vehicle(CrashTables(spark, root).vehicle)


# Expected-result SQL for the tests (DuckDB dialect), over the raw tables.
STG_ACCIDENT_SQL = """
select id as accident_id, st_case, state, county, city, year as accident_year, month, day,
       day_week as day_of_week, hour, minute, latitude as lat, longitud as lon, rur_urb,
       func_sys, rd_owner,
       case when regexp_full_match(milept, ' *[+-]?[0-9]+ *') then try_cast(trim(milept) as integer) end as milept,
       nhs, sp_jur, harm_ev, man_coll as collision_manner,
       coalesce(lower(rtrim(reljct1)) = 'yes', false) as at_junction,
       typ_int as intersection_type, rel_road as road_relation, lgt_cond as light_condition,
       weather as weather_condition,
       coalesce(lower(rtrim(sch_bus)) = 'yes', false) as school_bus_involved,
       drunk_dr as drunk_drivers, fatals as fatalities
from accident
"""

STG_VEHICLE_SQL = """
select id as vehicle_id, accident_id, st_case,
       case when regexp_full_match(numoccs, ' *[+-]?[0-9]+ *') then try_cast(trim(numoccs) as integer) end as num_of_occupants,
       year, month, day, hour, minute, state, harm_ev, man_coll as collision_manner, unittype,
       coalesce(lower(rtrim(hit_run)) = 'yes', false) as hit_and_run,
       owner, make, model, mod_year as model_year, body_typ, vin,
       j_knife <> 0 as jackknifed, tow_veh <> 0 as towed,
       coalesce(lower(rtrim(haz_inv)) = 'yes', false) as hazmat_involved,
       bus_use, spec_use as special_use, trav_sp as travel_spd_mph,
       coalesce(lower(rtrim(rollover)) = 'rollover, tripped by object/vehicle', false) as rolled_over,
       rolinloc as rollover_location, impact1 as initial_impact, deformed,
       m_harm as main_harmful_event,
       coalesce(lower(rtrim(fire_exp)) = 'yes', false) as fire_or_explosion,
       deaths,
       coalesce(lower(rtrim(dr_drink)) = 'yes', false) as driver_had_alcohol
from vehicle
"""
