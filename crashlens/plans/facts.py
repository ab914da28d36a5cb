"""Fact models: crash counts and fatality measures by weather and by place."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.datasets import WEATHER_PLACEHOLDERS
from crashlens.functions import label_in, label_key, truncated_ratio
from crashlens.operators.relational import labelled_aggregate
from crashlens.plans.intermediate import STAGED_CTE, crash_vehicle_rollup, staged


def fct_accident_by_weather(stg_a: DataFrame) -> DataFrame:
    """Crashes, fatalities and truncated mean fatalities per reported weather.

    Weather labels group ignoring case and trailing spaces; missing weather and
    the placeholders Unknown, Not Reported and NOT APPLICABLE are left out.
    """
    weather = F.col("weather_condition")
    rows = stg_a.where(weather.isNotNull() & ~label_in(weather, WEATHER_PLACEHOLDERS))
    fat = F.col("fatalities")
    grouped = labelled_aggregate(
        rows.withColumn("_k", label_key(weather)), ["_k"], ["weather_condition"],
        {"n": F.count(F.lit(1)), "s": F.sum(fat), "c": F.count(fat)})
    return grouped.select("weather_condition", F.col("n").alias("total_accidents"),
                          F.col("s").cast("long").alias("total_fatalities"),
                          truncated_ratio(F.col("s"), F.col("c")).alias("avg_fatalities"))


def fct_fatal_accidents(stg_a: DataFrame) -> DataFrame:
    """Fatal crashes, fatalities and truncated mean per year, state and county."""
    fat = F.col("fatalities")
    rows = stg_a.where(fat > 0).withColumn("_s", label_key("state")).withColumn("_c", label_key("county"))
    grouped = labelled_aggregate(rows, ["accident_year", "_s", "_c"], ["state", "county"],
                                 {"n": F.count(F.lit(1)), "s": F.sum(fat)})
    return grouped.select("accident_year", "state", "county", F.col("n").alias("total_accidents"),
                          F.col("s").cast("long").alias("total_fatalities"),
                          truncated_ratio(F.col("s"), F.col("n")).alias("avg_fatalities_per_accident"))


def fct_vehicle_discrepencies(stg_a: DataFrame, stg_v: DataFrame) -> DataFrame:
    """Vehicles with deaths in multi-vehicle crashes whose crash reports no fatality.

    The three inputs meet on the crash id, so one hash partitioning serves both
    joins; the multi-vehicle test is a partial aggregate, safe for a crash with
    very many vehicles.
    """
    multi = crash_vehicle_rollup(stg_v).where(F.col("vehicles") > 1).select("accident_id")
    dead = stg_v.where(F.col("deaths") > 0).select("accident_id", "vehicle_id", "deaths")
    calm = stg_a.where(F.col("fatalities") == 0).select("accident_id", "fatalities")
    return (dead.join(calm, "accident_id", "inner").join(multi, "accident_id", "left_semi")
            .select("accident_id", "vehicle_id", "deaths", "fatalities"))


def build_fct_accident_by_weather(spark: SparkSession, root: str) -> DataFrame:
    return fct_accident_by_weather(staged(spark, root)[0])


def build_fct_fatal_accidents(spark: SparkSession, root: str) -> DataFrame:
    return fct_fatal_accidents(staged(spark, root)[0])


def build_fct_vehicle_discrepencies(spark: SparkSession, root: str) -> DataFrame:
    return fct_vehicle_discrepencies(*staged(spark, root))


# Expected-result SQL for the tests (DuckDB dialect).
FCT_ACCIDENT_BY_WEATHER_SQL = STAGED_CTE + """
select min(weather_condition) as weather_condition, count(*)::bigint as total_accidents,
       sum(fatalities)::bigint as total_fatalities,
       (sum(fatalities) // count(fatalities))::integer as avg_fatalities
from stg_accident
where weather_condition is not null
  and lower(rtrim(weather_condition)) not in ('unknown', 'not reported', 'not applicable')
group by lower(rtrim(weather_condition))
"""

FCT_FATAL_ACCIDENTS_SQL = STAGED_CTE + """
select accident_year, min(state) as state, min(county) as county, count(*)::bigint as total_accidents,
       sum(fatalities)::bigint as total_fatalities,
       (sum(fatalities) // count(*))::integer as avg_fatalities_per_accident
from stg_accident where fatalities > 0
group by accident_year, lower(rtrim(state)), lower(rtrim(county))
"""

FCT_VEHICLE_DISCREPENCIES_SQL = STAGED_CTE + """
select v.accident_id, v.vehicle_id, v.deaths, a.fatalities
from stg_vehicle v join stg_accident a on a.accident_id = v.accident_id
where a.fatalities = 0 and v.deaths > 0
  and v.accident_id in (select accident_id from stg_vehicle group by accident_id having count(*) > 1)
"""
