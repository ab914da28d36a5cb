"""Looking up whole crash records by their keys."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.sources.tables import CrashTables

CRASH_COLUMNS = ("st_case", "year", "state", "county", "city", "weather", "fatals")
VEHICLE_COLUMNS = ("veh_no", "vin", "make", "model", "body_typ", "deaths")
CARS_TYPE = "array<struct<vehicle_id:bigint,veh_no:int,vin:string,make:string,model:string,body_typ:string,deaths:int>>"


def fetch_crash_files(accident: DataFrame, vehicle: DataFrame, staged: DataFrame) -> DataFrame:
    """The loaded record and all vehicles of every crash that ``staged`` rows (batch_id, st_case, year) mention.

    One row per stored crash with a wanted key, with the batches that mention it and its vehicles as
    lists. On tables laid out by year and case number (``maintenance.cluster_by_year``), only
    the wanted years are read, and of their files only the row groups between the least and the
    greatest wanted case number: two numbers that are fetched first.
    """
    staged = staged.where(F.col("st_case").isNotNull())
    low, high = staged.agg(F.min("st_case"), F.max("st_case")).first()
    between = F.col("st_case").between(F.lit(low), F.lit(high))
    wanted = staged.where(between).groupBy("st_case", "year").agg(F.sort_array(F.collect_set("batch_id")).alias("batch_ids"))
    keys = wanted.select("st_case", "year")
    entry = F.struct(F.col("veh_no"), F.col("id").alias("vehicle_id"), *VEHICLE_COLUMNS[1:])
    cars = (vehicle.where(between).join(keys, ["st_case", "year"], "left_semi").groupBy("accident_id", "st_case", "year")
            .agg(F.sort_array(F.collect_list(entry)).alias("cars")))
    crashes = accident.where(between).select(F.col("id").alias("accident_id"), *CRASH_COLUMNS).join(wanted, ["st_case", "year"])
    shown = F.transform("cars", lambda car: F.struct(car["vehicle_id"].alias("vehicle_id"), *[car[c].alias(c) for c in VEHICLE_COLUMNS]))
    return crashes.join(cars, ["accident_id", "st_case", "year"], "left").select(
        "accident_id", *CRASH_COLUMNS, "batch_ids", F.coalesce(shown, F.array().cast(CARS_TYPE)).alias("vehicles"))


def build_fetch_crash_files(spark: SparkSession, root: str) -> DataFrame:
    tables = CrashTables(spark, root)
    return fetch_crash_files(tables.accident, tables.vehicle, tables.accident_batch)


# Expected-result SQL for the tests (DuckDB dialect).
FETCH_CRASH_FILES_SQL = """
with wanted as (
    select st_case, year, list(distinct batch_id order by batch_id) as batch_ids
    from accident_batch where st_case is not null group by st_case, year
)
select a.id as accident_id, a.st_case, a.year, a.state, a.county, a.city, a.weather, a.fatals, w.batch_ids,
       coalesce((select list({'vehicle_id': v.id, 'veh_no': v.veh_no, 'vin': v.vin, 'make': v.make, 'model': v.model,
                              'body_typ': v.body_typ, 'deaths': v.deaths} order by v.veh_no nulls first, v.id)
                 from vehicle v where v.accident_id = a.id and v.st_case = a.st_case and v.year = a.year), []) as vehicles
from accident a join wanted w on a.st_case = w.st_case and a.year = w.year
"""
