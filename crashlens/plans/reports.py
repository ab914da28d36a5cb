"""Year-by-year dashboard reports built from the staging views.

These slice the marts by crash year (and state), counting each crash once
unless stated otherwise. Per-year rankings are window functions over already
aggregated rows, partitioned by year.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crashlens.functions import (
    hour_bucket_label,
    hour_bucket_order,
    label_key,
    rounded_ratio,
    state_abbrev,
)
from crashlens.operators.relational import labelled_aggregate, top_k_per_group
from crashlens.plans.intermediate import (
    STAGED_CTE,
    crashes_with_rollup,
    int_accidents_with_fire,
    staged,
)
from crashlens.plans.intermediate import JOINED_CTE
from crashlens.plans.marts import (
    _ALCOHOL_ROWS,
    PLACES_CTE,
    _STATE_CASE,
    _mode_sql,
    alcohol_profile,
    alcohol_rows,
    make_counts,
    place_order,
    place_totals,
)


def fatalities_by_state_year(stg_a: DataFrame) -> DataFrame:
    """Crashes, fatal crashes and fatalities per state postal code and crash year."""
    fat = F.col("fatalities")
    rows = stg_a.withColumn("state_abbrev", state_abbrev("state")).withColumn("_s", label_key("state_abbrev"))
    grouped = labelled_aggregate(rows, ["_s", "accident_year"], ["state_abbrev"], {
        "crashes": F.count(F.lit(1)), "fatal_crashes": F.count_if(fat > 0), "fatalities": F.sum(fat)})
    return grouped.select("state_abbrev", "accident_year", "crashes", "fatal_crashes",
                          F.col("fatalities").cast("long").alias("fatalities"))


def alcohol_share_by_state_year(stg_a: DataFrame, stg_v: DataFrame) -> DataFrame:
    """Share of crashes (with at least one vehicle) that had a drinking driver."""
    crashes = crashes_with_rollup(stg_a, stg_v).where(F.col("vehicles") > 0).withColumn("_s", label_key("state"))
    return (labelled_aggregate(crashes, ["_s", "accident_year"], ["state"], {
                "crashes": F.count(F.lit(1)),
                "alcohol_crashes": F.count_if(F.col("alcohol_vehicles") > 0)})
            .select("state", "accident_year", "crashes", "alcohol_crashes",
                    (F.col("alcohol_crashes") / F.col("crashes")).cast("double").alias("alcohol_share")))


def hourly_profile_by_state(stg_a: DataFrame, stg_v: DataFrame) -> DataFrame:
    """Crashes, vehicles and fatalities per state and time-of-day bucket, each crash once."""
    crashes = (crashes_with_rollup(stg_a, stg_v).withColumn("_s", label_key("state"))
               .withColumn("time_of_day_order", hour_bucket_order("hour"))
               .withColumn("time_of_day", hour_bucket_label("hour")))
    grouped = labelled_aggregate(crashes, ["_s", "time_of_day_order"], ["state", "time_of_day"], {
        "crashes": F.count(F.lit(1)), "vehicles": F.sum("vehicles"), "fatalities": F.sum("fatalities")})
    return grouped.select("state", "time_of_day_order", "time_of_day", "crashes",
                          F.col("vehicles").cast("long").alias("vehicles"),
                          F.col("fatalities").cast("long").alias("fatalities"))


def make_rank_by_year(stg_v: DataFrame) -> DataFrame:
    """The five most frequent normalized makes of each year, ranked from 1."""
    counts = make_counts(stg_v, ["year"])
    order = [F.col("vehicles").desc(), F.col("distinct_accidents").desc(), F.col("vehicle_make").asc()]
    return (top_k_per_group(counts, ["year"], order, 5, "rank")
            .select("year", "rank", "vehicle_make", "vehicles", "distinct_accidents"))


def alcohol_profile_by_year(stg_a: DataFrame, stg_v: DataFrame) -> DataFrame:
    """The drinking-driver profile computed separately for each crash year."""
    return alcohol_profile(alcohol_rows(stg_a, stg_v), ["accident_year"])


def top_places_by_year(stg_a: DataFrame) -> DataFrame:
    """The ten deadliest places of each crash year, ranked from 1."""
    totals = place_totals(stg_a, ["accident_year"])
    return (top_k_per_group(totals, ["accident_year"], place_order(), 10, "rank")
            .select("accident_year", "rank", "state_abbrev", "county", "city",
                    "total_accidents", "total_fatalities"))


def fire_crashes_by_state_year(stg_a: DataFrame, stg_v: DataFrame) -> DataFrame:
    """Crashes with a vehicle fire, fire vehicles and fatalities per state and year."""
    fire = int_accidents_with_fire(stg_a, stg_v).withColumn("_s", label_key("state"))
    grouped = labelled_aggregate(fire, ["_s", "accident_year"], ["state"], {
        "fire_crashes": F.count(F.lit(1)), "fire_vehicles": F.sum("vehicles_with_fire"),
        "fatalities": F.sum("fatalities")})
    return grouped.select("state", "accident_year", "fire_crashes",
                          F.col("fire_vehicles").cast("long").alias("fire_vehicles"),
                          F.col("fatalities").cast("long").alias("fatalities"))


def fatality_trend_by_state(stg_a: DataFrame) -> DataFrame:
    """Fatal crashes and fatalities per state and year, with the change from the previous year.

    ``previous_fatalities`` is the state's total for the year before (null
    when that year has no crash of the state); ``fatality_change`` is the
    difference. The window runs over the already aggregated state-year rows.
    """
    per_year = fatalities_by_state_year(stg_a).withColumn("_s", label_key("state_abbrev"))
    w = Window.partitionBy("_s").orderBy("accident_year")
    prev_year, prev = F.lag("accident_year").over(w), F.lag("fatalities").over(w)
    previous = F.when(prev_year == F.col("accident_year") - 1, prev)
    return (per_year.withColumn("previous_fatalities", previous)
            .select("state_abbrev", "accident_year", "fatal_crashes", "fatalities", "previous_fatalities",
                    (F.col("fatalities") - F.col("previous_fatalities")).alias("fatality_change")))


CUBE_DIMENSIONS = ("accident_year", "state", "weather_condition", "light_condition")


def fatality_conditions_cube(stg_a: DataFrame) -> DataFrame:
    """Crashes and fatalities for every combination of year, state, weather and light, with all subtotals.

    ``dimensions`` names the columns that a row is grouped by, so that a missing
    value differs from a subtotal. Crashes are summed up per full combination
    first; only those sums are repeated for the sixteen groupings.
    """
    year, *labels = CUBE_DIMENSIONS
    cells = (stg_a.select(year, *[label_key(c).alias(c) for c in labels], "fatalities").groupBy(*CUBE_DIMENSIONS)
             .agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("fatalities") > 0).alias("fatal"),
                  F.sum("fatalities").alias("dead")))
    named = [F.when(F.grouping(c) == 0, F.lit(c)) for c in CUBE_DIMENSIONS]
    return (cells.cube(*CUBE_DIMENSIONS)
            .agg(F.concat_ws(",", *named).alias("dimensions"), F.sum("n").alias("crashes"),
                 F.sum("fatal").alias("fatal_crashes"), F.sum("dead").cast("long").alias("fatalities"))
            .select("dimensions", *CUBE_DIMENSIONS, "crashes", "fatal_crashes", "fatalities"))


def build_fatality_conditions_cube(spark: SparkSession, root: str) -> DataFrame:
    return fatality_conditions_cube(staged(spark, root)[0])


def build_fatality_trend_by_state(spark: SparkSession, root: str) -> DataFrame:
    return fatality_trend_by_state(staged(spark, root)[0])


# Model-year codes meaning "not reported" and "unknown".
UNKNOWN_MODEL_YEARS = (9998, 9999)


def vehicle_age_at_crash(stg_a: DataFrame, stg_v: DataFrame) -> DataFrame:
    """Age of vehicles at the crash (crash year minus model year) per crash year and body type.

    Vehicles with a null or coded-unknown model year are left out. Per group:
    vehicles, youngest and oldest age, exact mean age to one decimal (half
    away from zero), and vehicles at most 1 or at least 15 years old. Body
    types group ignoring case and trailing spaces; a null body type is a group.
    """
    aged = (stg_v.where(F.col("model_year").isNotNull() & ~F.col("model_year").isin(list(UNKNOWN_MODEL_YEARS)))
            .select("accident_id", "model_year", "body_typ")
            .join(stg_a.select("accident_id", "accident_year"), "accident_id", "inner")
            .withColumn("age", F.col("accident_year") - F.col("model_year"))
            .withColumn("_b", label_key("body_typ")))
    age = F.col("age")
    grouped = labelled_aggregate(aged, ["accident_year", "_b"], ["body_typ"], {
        "vehicles": F.count(F.lit(1)), "age_sum": F.sum(age),
        "min_age": (F.min(age), "min"), "max_age": (F.max(age), "max"),
        "new_vehicles": F.count_if(age <= 1), "old_vehicles": F.count_if(age >= 15)})
    return grouped.select("accident_year", "body_typ", "vehicles", "min_age", "max_age",
                          rounded_ratio(F.col("age_sum"), F.col("vehicles"), 1).alias("avg_age"),
                          "new_vehicles", "old_vehicles")


def build_vehicle_age_at_crash(spark: SparkSession, root: str) -> DataFrame:
    return vehicle_age_at_crash(*staged(spark, root))


def build_fatalities_by_state_year(spark: SparkSession, root: str) -> DataFrame:
    return fatalities_by_state_year(staged(spark, root)[0])


def build_alcohol_share_by_state_year(spark: SparkSession, root: str) -> DataFrame:
    return alcohol_share_by_state_year(*staged(spark, root))


def build_hourly_profile_by_state(spark: SparkSession, root: str) -> DataFrame:
    return hourly_profile_by_state(*staged(spark, root))


def build_make_rank_by_year(spark: SparkSession, root: str) -> DataFrame:
    return make_rank_by_year(staged(spark, root)[1])


def build_alcohol_profile_by_year(spark: SparkSession, root: str) -> DataFrame:
    return alcohol_profile_by_year(*staged(spark, root))


def build_top_places_by_year(spark: SparkSession, root: str) -> DataFrame:
    return top_places_by_year(staged(spark, root)[0])


def build_fire_crashes_by_state_year(spark: SparkSession, root: str) -> DataFrame:
    return fire_crashes_by_state_year(*staged(spark, root))


# Expected-result SQL for the tests (DuckDB dialect).
FATALITIES_BY_STATE_YEAR_SQL = STAGED_CTE + f"""
select min(sa) as state_abbrev, accident_year, count(*)::bigint as crashes,
       count(*) filter (where fatalities > 0)::bigint as fatal_crashes, sum(fatalities)::bigint as fatalities
from (select *, {_STATE_CASE} as sa from stg_accident)
group by lower(rtrim(sa)), accident_year
"""

ALCOHOL_SHARE_BY_STATE_YEAR_SQL = STAGED_CTE + """
select min(a.state) as state, a.accident_year, count(*)::bigint as crashes,
       count(*) filter (where v.alc > 0)::bigint as alcohol_crashes,
       (count(*) filter (where v.alc > 0))::double / count(*) as alcohol_share
from stg_accident a
join (select accident_id, count(*) filter (where driver_had_alcohol) as alc from stg_vehicle group by accident_id) v
  on v.accident_id = a.accident_id
group by lower(rtrim(a.state)), a.accident_year
"""

HOURLY_PROFILE_BY_STATE_SQL = STAGED_CTE + """
select min(a.state) as state,
       case when hour between 6 and 9 then 1 when hour between 10 and 16 then 2
            when hour between 17 and 19 then 3 when hour between 20 and 23 then 4 else 5 end as time_of_day_order,
       min(case when hour between 6 and 9 then 'Morning Rush' when hour between 10 and 16 then 'Afternoon'
            when hour between 17 and 19 then 'Evening Rush' when hour between 20 and 23 then 'Night'
            else 'Late Night' end) as time_of_day,
       count(*)::bigint as crashes, coalesce(sum(v.n), 0)::bigint as vehicles, sum(a.fatalities)::bigint as fatalities
from stg_accident a
left join (select accident_id, count(*) as n from stg_vehicle group by accident_id) v on v.accident_id = a.accident_id
group by lower(rtrim(a.state)), 2
"""

MAKE_RANK_BY_YEAR_SQL = STAGED_CTE + """
select year, rank, vehicle_make, vehicles, distinct_accidents from (
    select year, lower(trim(make)) as vehicle_make, count(*)::bigint as vehicles,
           count(distinct accident_id)::bigint as distinct_accidents,
           row_number() over (partition by year order by count(*) desc, count(distinct accident_id) desc,
                              lower(trim(make)))::integer as rank
    from stg_vehicle where make is not null and trim(make) <> ''
    group by year, lower(trim(make))
) where rank <= 5
"""

TOP_PLACES_BY_YEAR_SQL = PLACES_CTE + """
select accident_year, rank, state_abbrev, county, city, total_accidents, total_fatalities from (
    select accident_year, min(state_abbrev) as state_abbrev, min(county) as county, min(city) as city,
           count(*)::bigint as total_accidents, sum(fatalities)::bigint as total_fatalities,
           row_number() over (partition by accident_year
                              order by sum(fatalities) desc nulls last, count(*) desc,
                                       lower(rtrim(state_abbrev)) nulls first, lower(rtrim(county)) nulls first,
                                       lower(rtrim(city)) nulls first)::integer as rank
    from places
    group by accident_year, lower(rtrim(state_abbrev)), lower(rtrim(county)), lower(rtrim(city))
) where rank <= 10
"""

FIRE_CRASHES_BY_STATE_YEAR_SQL = STAGED_CTE + """
select min(a.state) as state, a.accident_year, count(*)::bigint as fire_crashes,
       sum(f.n)::bigint as fire_vehicles, sum(a.fatalities)::bigint as fatalities
from stg_accident a
join (select accident_id, count(*) as n from stg_vehicle where fire_or_explosion group by accident_id) f
  on f.accident_id = a.accident_id
group by lower(rtrim(a.state)), a.accident_year
"""

ALCOHOL_PROFILE_BY_YEAR_SQL = JOINED_CTE + "," + _ALCOHOL_ROWS + """,
totals as (
    select accident_year, count(*)::bigint as total_accidents, sum(fatalities)::bigint as total_fatalities,
           (sum(fatalities) // count(fatalities))::integer as avg_fatalities_per_accident,
           count(*) filter (where at_junction)::bigint as junction_related_count,
           count(*) filter (where school_bus_involved)::bigint as school_bus_incidents
    from alc group by accident_year
),
place as (
    select accident_year, s, c, t from (
        select accident_year, min(state) as s, min(county) as c, min(city) as t,
               row_number() over (partition by accident_year order by count(*) desc, lower(rtrim(state)),
                                  lower(rtrim(county)), lower(rtrim(city))) as r
        from alc where state is not null and county is not null and city is not null
        group by accident_year, lower(rtrim(state)), lower(rtrim(county)), lower(rtrim(city)))
    where r = 1
)
select t.*, p.s as most_common_state, p.c as most_common_county, p.t as most_common_city,
       d.shown as most_common_day, h.shown as peak_hour, u.shown as dominant_area_type,
       l.shown as most_common_light_condition, w.shown as most_common_weather_condition
from totals t
left join place p using (accident_year)
""" + f"""
left join {_mode_sql('alc', 'day_of_week', 'lower(rtrim(day_of_week))', 'accident_year')} d using (accident_year)
left join {_mode_sql('alc', 'hour', 'hour', 'accident_year')} h using (accident_year)
left join {_mode_sql('alc', 'rur_urb', 'lower(rtrim(rur_urb))', 'accident_year')} u using (accident_year)
left join {_mode_sql('alc', 'light_condition', 'lower(rtrim(light_condition))', 'accident_year')} l using (accident_year)
left join {_mode_sql('alc', 'weather_condition', 'lower(rtrim(weather_condition))', 'accident_year')} w using (accident_year)
"""

FATALITY_TREND_BY_STATE_SQL = STAGED_CTE + f""",
per_year as (
    select lower(rtrim(sa)) as k, min(sa) as state_abbrev, accident_year,
           count(*) filter (where fatalities > 0)::bigint as fatal_crashes, sum(fatalities)::bigint as fatalities
    from (select *, {_STATE_CASE} as sa from stg_accident)
    group by lower(rtrim(sa)), accident_year
)
select c.state_abbrev, c.accident_year, c.fatal_crashes, c.fatalities, p.fatalities as previous_fatalities,
       c.fatalities - p.fatalities as fatality_change
from per_year c left join per_year p on p.k = c.k and p.accident_year = c.accident_year - 1
"""

VEHICLE_AGE_AT_CRASH_SQL = STAGED_CTE + """,
aged as (
    select a.accident_year, v.body_typ, a.accident_year - v.model_year as age
    from stg_vehicle v join stg_accident a on a.accident_id = v.accident_id
    where v.model_year is not null and v.model_year not in (9998, 9999)
)
select accident_year, min(body_typ) as body_typ, count(*)::bigint as vehicles, min(age) as min_age,
       max(age) as max_age,
       ((sign(sum(age)) * ((2 * abs(sum(age)) * 10 + count(*)) // (2 * count(*))))::decimal(38,0) * 0.1)::decimal(38,1)
           as avg_age,
       count(*) filter (where age <= 1)::bigint as new_vehicles,
       count(*) filter (where age >= 15)::bigint as old_vehicles
from aged group by accident_year, lower(rtrim(body_typ))
"""

FATALITY_CONDITIONS_CUBE_SQL = STAGED_CTE + """,
labelled as (
    select accident_year, lower(rtrim(state)) as state, lower(rtrim(weather_condition)) as weather_condition,
           lower(rtrim(light_condition)) as light_condition, fatalities from stg_accident
)
select concat_ws(',', case when grouping(accident_year) = 0 then 'accident_year' end,
                 case when grouping(state) = 0 then 'state' end,
                 case when grouping(weather_condition) = 0 then 'weather_condition' end,
                 case when grouping(light_condition) = 0 then 'light_condition' end) as dimensions,
       accident_year, state, weather_condition, light_condition, count(*)::bigint as crashes,
       count(*) filter (where fatalities > 0)::bigint as fatal_crashes, sum(fatalities)::bigint as fatalities
from labelled group by cube (accident_year, state, weather_condition, light_condition)
"""
