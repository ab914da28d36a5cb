"""Dashboard marts.

Several marts are defined over the vehicle-grain joined view, where a crash
repeats once per vehicle. Their "accident" counts and fatality sums therefore
count joined rows, not crashes; that is the dashboard's definition and is kept.
Marts that only need per-crash vehicle counts compute them from the vehicle
rollup and weight each crash by its joined-row count, which gives the same
numbers without shuffling the fan-out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.session import scratch_path
from crashlens.sources.sinks import materialize
from crashlens.datasets import (
    BODY_EXCLUDED_PHRASE,
    CITY_PLACEHOLDERS,
    MANNER_EXCLUDED_PHRASE,
    MANNER_PLACEHOLDERS,
    STATE_CODES,
)
from crashlens.functions import (
    hour_bucket_label,
    hour_bucket_order,
    label_in,
    label_key,
    label_like,
    normalize_text,
    rounded_ratio,
    state_abbrev,
    truncated_ratio,
)
from crashlens.operators.modes import ModePart, grouped_modes
from crashlens.operators.relational import labelled_aggregate, rank_all, top_k
from crashlens.plans.intermediate import JOINED_CTE, STAGED_CTE, crashes_with_rollup, staged


def _label_part(name: str) -> ModePart:
    return ModePart(label_key(name), F.col(name))


def known_city(city: Column) -> Column:
    """The city is present and not a placeholder (compared ignoring case)."""
    return city.isNotNull() & ~label_in(city, CITY_PLACEHOLDERS)


def mrt_accidents_by_time_of_day(stg_a: DataFrame, stg_v: DataFrame) -> DataFrame:
    """Joined rows, vehicles and fatalities per crash hour, with its time-of-day bucket."""
    crashes = crashes_with_rollup(stg_a, stg_v)
    rows = F.col("joined_rows")
    return (crashes.groupBy("hour")
            .agg(F.sum(rows).alias("total_accidents"),
                 F.sum("vehicles").alias("total_vehicles"),
                 F.sum(F.col("fatalities") * rows).alias("total_fatalities"))
            .select("hour", hour_bucket_label("hour").alias("time_of_day"),
                    hour_bucket_order("hour").alias("time_of_day_order"),
                    F.col("total_accidents").cast("long"), F.col("total_vehicles").cast("long"),
                    F.col("total_fatalities").cast("long")))


def alcohol_rows(stg_a: DataFrame, stg_v: DataFrame) -> DataFrame:
    """Joined rows of drinking-driver vehicles in crashes with a known city."""
    drinking = stg_v.where(F.col("driver_had_alcohol")).select("accident_id")
    return stg_a.where(known_city(F.col("city"))).join(drinking, "accident_id", "inner")


ALCOHOL_PROFILE_COLUMNS = (
    "total_accidents", "total_fatalities", "avg_fatalities_per_accident",
    "junction_related_count", "school_bus_incidents", "most_common_state",
    "most_common_county", "most_common_city", "most_common_day", "peak_hour",
    "dominant_area_type", "most_common_light_condition", "most_common_weather_condition",
)


def alcohol_profile(rows: DataFrame, by: list[str]) -> DataFrame:
    """Totals and modal place, day, hour and conditions of drinking-driver rows."""
    fat = F.col("fatalities")
    prof = grouped_modes(
        rows, by,
        modes={
            "place": [_label_part("state"), _label_part("county"), _label_part("city")],
            "most_common_day": [_label_part("day_of_week")],
            "peak_hour": [ModePart(F.col("hour"), F.col("hour"))],
            "dominant_area_type": [_label_part("rur_urb")],
            "most_common_light_condition": [_label_part("light_condition")],
            "most_common_weather_condition": [_label_part("weather_condition")],
        },
        totals={
            "rows": F.count(F.lit(1)),
            "fatality_sum": F.sum(fat),
            "fatality_count": F.count(fat),
            "junctions": F.count_if(F.col("at_junction")),
            "school_buses": F.count_if(F.col("school_bus_involved")),
        },
        shown_names={"place": ["most_common_state", "most_common_county", "most_common_city"]},
    )
    has_rows = F.coalesce(F.col("rows"), F.lit(0)) > 0
    return prof.select(
        *by,
        F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("total_accidents"),
        F.col("fatality_sum").cast("long").alias("total_fatalities"),
        truncated_ratio(F.col("fatality_sum"), F.col("fatality_count")).alias("avg_fatalities_per_accident"),
        F.when(has_rows, F.col("junctions")).cast("long").alias("junction_related_count"),
        F.when(has_rows, F.col("school_buses")).cast("long").alias("school_bus_incidents"),
        "most_common_state", "most_common_county", "most_common_city", "most_common_day",
        "peak_hour", "dominant_area_type", "most_common_light_condition",
        "most_common_weather_condition",
    )


def mrt_alcohol_related_accidents(stg_a: DataFrame, stg_v: DataFrame) -> DataFrame:
    """One-row profile of drinking-driver vehicle rows in crashes with a known city.

    Row counts are at vehicle grain. Exactly one row, also on empty input.
    """
    return alcohol_profile(alcohol_rows(stg_a, stg_v), [])


def mrt_alcohol_related_vehicles(stg_a: DataFrame, stg_v: DataFrame) -> DataFrame:
    """One-row summary of drinking-driver vehicles with their modal vehicle profile.

    The profile ties go to make ascending, newest model year, body type ascending.
    """
    crash_ids = stg_a.select("accident_id")
    rows = stg_v.where(F.col("driver_had_alcohol")).join(crash_ids, "accident_id", "left_semi")
    speed = F.col("travel_spd_mph")
    prof = grouped_modes(
        rows, [],
        modes={"profile": [_label_part("make"),
                           ModePart(F.col("model_year"), F.col("model_year"), descending=True),
                           _label_part("body_typ")]},
        totals={
            "rows": F.count(F.lit(1)),
            "hits": F.count_if(F.col("hit_and_run")),
            "rolls": F.count_if(F.col("rolled_over")),
            "tows": F.count_if(F.col("towed")),
            "occupants": F.sum("num_of_occupants"),
            "deaths": F.sum("deaths"),
            "speed_sum": F.sum(speed),
            "speed_count": F.count(speed),
        },
        shown_names={"profile": ["top_vehicle_make", "top_model_year", "top_body_type"]},
    )

    def zero(name: str) -> Column:
        return F.coalesce(F.col(name), F.lit(0)).cast("long")

    return prof.select(
        zero("rows").alias("alcohol_vehicle_count"),
        zero("hits").alias("hit_and_run_count"),
        zero("rolls").alias("rollover_count"),
        zero("tows").alias("towed_count"),
        zero("occupants").alias("total_occupants"),
        zero("deaths").alias("total_vehicle_deaths"),
        F.coalesce(rounded_ratio(F.col("speed_sum"), F.col("speed_count"), 1, precision=18),
                   F.lit(0).cast("decimal(18,1)")).alias("avg_travel_speed"),
        "top_vehicle_make", "top_model_year", "top_body_type",
    )


def mrt_annual_fatality_summary(stg_a: DataFrame, stg_v: DataFrame) -> DataFrame:
    """Per crash year: crashes with and without drinking drivers, school-bus crashes,
    crashes, vehicles, fatalities and vehicle deaths.

    A crash can count as both a drinking and a sober crash; fatalities are summed
    over joined rows, so a crash counts once per vehicle. Distinct crash counts
    come from the per-crash rollup (crash ids are unique), which avoids the
    row expansion of several distinct aggregates.
    """
    crashes = crashes_with_rollup(stg_a, stg_v)
    return (crashes.groupBy("accident_year")
            .agg(F.count_if(F.col("alcohol_vehicles") > 0).alias("alcohol_accidents"),
                 F.count_if(F.col("sober_vehicles") > 0).alias("non_alcohol_accidents"),
                 F.sum("vehicles").cast("long").alias("total_vehicles"),
                 F.count(F.lit(1)).alias("total_accidents"),
                 F.sum(F.col("fatalities") * F.col("joined_rows")).cast("long").alias("total_fatalities"),
                 F.sum("vehicle_deaths").cast("long").alias("total_vehicle_deaths"),
                 F.count_if(F.col("school_bus_involved")).alias("school_bus_accidents")))


def mrt_avg_fatalities_by_weather(stg_a: DataFrame) -> DataFrame:
    """Exact mean fatalities per weather label to 2 decimals, placeholders and null included."""
    fat = F.col("fatalities")
    grouped = labelled_aggregate(stg_a.withColumn("_k", label_key("weather_condition")), ["_k"],
                                 ["weather_condition"], {"s": F.sum(fat), "c": F.count(fat)})
    return grouped.select("weather_condition", rounded_ratio(F.col("s"), F.col("c"), 2).alias("avg_fatalities"))


def mrt_body_type_accident_outcomes(stg_a: DataFrame, stg_v: DataFrame) -> DataFrame:
    """The ten most common known body types with outcome counts and rates per 100 vehicles."""
    body = F.col("body_typ")
    rows = (stg_v.where(body.isNotNull() & ~label_like(body, BODY_EXCLUDED_PHRASE))
            .join(stg_a.select("accident_id"), "accident_id", "left_semi"))
    speed = F.col("travel_spd_mph")
    grouped = labelled_aggregate(rows.withColumn("_k", label_key(body)), ["_k"], ["body_typ"], {
        "total_vehicles": F.count(F.lit(1)),
        "rollover_count": F.count_if(F.col("rolled_over")),
        "towed_count": F.count_if(F.col("towed")),
        "total_deaths": F.sum("deaths"),
        "speed_sum": F.sum(speed),
        "speed_count": F.count(speed)})
    grouped = grouped.select("_k", "body_typ", "total_vehicles", "rollover_count", "towed_count",
                             F.col("total_deaths").cast("long").alias("total_deaths"),
                             truncated_ratio(F.col("speed_sum"), F.col("speed_count")).alias("avg_travel_speed"))
    best = top_k(grouped, [F.col("total_vehicles").desc(), F.col("_k").asc()], 10)
    total = F.col("total_vehicles")
    return best.select(
        "body_typ", "total_vehicles", "rollover_count", "towed_count", "total_deaths",
        "avg_travel_speed",
        rounded_ratio(F.col("rollover_count") * 100, total, 2).alias("pct_rollovers"),
        rounded_ratio(F.col("towed_count") * 100, total, 2).alias("pct_towed"),
        rounded_ratio(F.col("total_deaths") * 100, total, 2).alias("pct_fatalities"))


def mrt_top_accident_collision_manners(stg_a: DataFrame, stg_v: DataFrame) -> DataFrame:
    """Every known collision manner ranked by joined crash-vehicle rows."""
    manner = F.col("collision_manner")
    known = stg_a.where(manner.isNotNull() & ~label_in(manner, MANNER_PLACEHOLDERS)
                        & ~label_like(manner, MANNER_EXCLUDED_PHRASE))
    crashes = crashes_with_rollup(known, stg_v)
    counted = labelled_aggregate(crashes.withColumn("_k", label_key(manner)), ["_k"], ["collision_manner"],
                                 {"count": F.sum("joined_rows")}).withColumn("count", F.col("count").cast("long"))
    ranked = rank_all(counted, [F.col("count").desc(), F.col("_k").asc()], "rn")
    return ranked.select("collision_manner", "count", "rn")


def place_totals(stg_a: DataFrame, by: list[str]) -> DataFrame:
    """Crashes and fatalities per (state code, county, city) for crashes with a known city.

    Labels group ignoring case and trailing spaces; ``_s``, ``_c``, ``_t`` are
    the comparison keys used for ordering.
    """
    rows = (stg_a.where(known_city(F.col("city"))).withColumn("state_abbrev", state_abbrev("state"))
            .withColumn("_s", label_key("state_abbrev")).withColumn("_c", label_key("county"))
            .withColumn("_t", label_key("city")))
    grouped = labelled_aggregate(rows, [*by, "_s", "_c", "_t"], ["state_abbrev", "county", "city"],
                                 {"total_accidents": F.count(F.lit(1)), "total_fatalities": F.sum("fatalities")})
    return grouped.withColumn("total_fatalities", F.col("total_fatalities").cast("long"))


def place_order() -> list[Column]:
    """Deadliest first: fatalities, then crashes, then the place names ascending."""
    return [F.col("total_fatalities").desc(), F.col("total_accidents").desc(),
            F.col("_s").asc_nulls_first(), F.col("_c").asc_nulls_first(),
            F.col("_t").asc_nulls_first()]


def mrt_top_states(stg_a: DataFrame) -> DataFrame:
    """The ten deadliest places (state postal code, county, city), by fatalities then crashes."""
    best = top_k(place_totals(stg_a, []), place_order(), 10)
    return best.select("state_abbrev", "county", "city", "total_accidents", "total_fatalities")


def make_counts(stg_v: DataFrame, by: list[str]) -> DataFrame:
    """Vehicles and distinct crashes per normalized make (trimmed, lowercased, non-blank)."""
    make = F.col("make")
    rows = stg_v.where(make.isNotNull() & (F.trim(make) != F.lit("")))
    return (rows.groupBy(*by, normalize_text(make).alias("vehicle_make"))
            .agg(F.count(F.lit(1)).alias("vehicles"),
                 F.count_distinct("accident_id").alias("distinct_accidents")))


def mrt_top_vehicle_makes(stg_v: DataFrame) -> DataFrame:
    """The ten most frequent normalized makes, with their distinct crash counts."""
    counts = make_counts(stg_v, [])
    best = top_k(counts, [F.col("vehicles").desc(), F.col("distinct_accidents").desc(),
                          F.col("vehicle_make").asc()], 10)
    return best.select("vehicle_make", F.col("vehicles").alias("total_vehicles_involved"),
                       "distinct_accidents")


def build_mrt_accidents_by_time_of_day(spark: SparkSession, root: str) -> DataFrame:
    return mrt_accidents_by_time_of_day(*staged(spark, root))


def build_mrt_alcohol_related_accidents(spark: SparkSession, root: str) -> DataFrame:
    return mrt_alcohol_related_accidents(*staged(spark, root))


def build_mrt_alcohol_related_vehicles(spark: SparkSession, root: str) -> DataFrame:
    return mrt_alcohol_related_vehicles(*staged(spark, root))


def _as_table(spark: SparkSession, model: DataFrame, name: str) -> DataFrame:
    """The model as a fully rebuilt table in the shared folder."""
    return spark.read.parquet(materialize(model, name, "table", scratch_path(spark, f"models/{name}")))


def build_mrt_annual_fatality_summary(spark: SparkSession, root: str) -> DataFrame:
    return _as_table(spark, mrt_annual_fatality_summary(*staged(spark, root)), "mrt_annual_fatality_summary")


def build_mrt_avg_fatalities_by_weather(spark: SparkSession, root: str) -> DataFrame:
    return _as_table(spark, mrt_avg_fatalities_by_weather(staged(spark, root)[0]), "mrt_avg_fatalities_by_weather")


def build_mrt_body_type_accident_outcomes(spark: SparkSession, root: str) -> DataFrame:
    return mrt_body_type_accident_outcomes(*staged(spark, root))


def build_mrt_top_accident_collision_manners(spark: SparkSession, root: str) -> DataFrame:
    return mrt_top_accident_collision_manners(*staged(spark, root))


def build_mrt_top_states(spark: SparkSession, root: str) -> DataFrame:
    return _as_table(spark, mrt_top_states(staged(spark, root)[0]), "mrt_top_states")


def build_mrt_top_vehicle_makes(spark: SparkSession, root: str) -> DataFrame:
    return _as_table(spark, mrt_top_vehicle_makes(staged(spark, root)[1]), "mrt_top_vehicle_makes")


# Expected-result SQL for the tests (DuckDB dialect). Rounded decimals use integer arithmetic:
# round-half-away(n / d, s) = sign(n) * ((2 * |n| * 10^s + d) // (2 * d)) / 10^s.
MRT_ACCIDENTS_BY_TIME_OF_DAY_SQL = JOINED_CTE + """
select hour,
       case when hour between 6 and 9 then 'Morning Rush' when hour between 10 and 16 then 'Afternoon'
            when hour between 17 and 19 then 'Evening Rush' when hour between 20 and 23 then 'Night'
            else 'Late Night' end as time_of_day,
       case when hour between 6 and 9 then 1 when hour between 10 and 16 then 2
            when hour between 17 and 19 then 3 when hour between 20 and 23 then 4 else 5 end as time_of_day_order,
       count(*)::bigint as total_accidents, count(vehicle_id)::bigint as total_vehicles,
       sum(fatalities)::bigint as total_fatalities
from int_accident_vehicle_joined group by hour
"""

_ALCOHOL_ROWS = """
alc as (
    select * from int_accident_vehicle_joined
    where driver_had_alcohol and city is not null
      and lower(rtrim(city)) not in ('not applicable', 'not reported', 'unknown')
)"""


def _mode_sql(source: str, shown: str, key: str, by: str = "") -> str:
    """DuckDB: the most frequent non-null key's smallest shown value (per ``by``)."""
    group = f"{by}, " if by else ""
    part = f"partition by {by}" if by else ""
    return f"""(select {group}shown from (
        select {group}min({shown}) as shown,
               row_number() over ({part} order by count(*) desc, {key}) as r
        from {source} where {key} is not null group by {group}{key}) where r = 1)"""


MRT_ALCOHOL_RELATED_ACCIDENTS_SQL = JOINED_CTE + "," + _ALCOHOL_ROWS + """,
totals as (
    select count(*)::bigint as total_accidents,
           case when count(*) > 0 then sum(fatalities)::bigint end as total_fatalities,
           (sum(fatalities) // count(fatalities))::integer as avg_fatalities_per_accident,
           case when count(*) > 0 then count(*) filter (where at_junction)::bigint end as junction_related_count,
           case when count(*) > 0 then count(*) filter (where school_bus_involved)::bigint end as school_bus_incidents
    from alc
),
place as (
    select min(state) as s, min(county) as c, min(city) as t
    from alc where state is not null and county is not null and city is not null
    group by lower(rtrim(state)), lower(rtrim(county)), lower(rtrim(city))
    order by count(*) desc, lower(rtrim(state)), lower(rtrim(county)), lower(rtrim(city)) limit 1
)
select t.*, p.s as most_common_state, p.c as most_common_county, p.t as most_common_city,
""" + f"""
       {_mode_sql('alc', 'day_of_week', 'lower(rtrim(day_of_week))')} as most_common_day,
       {_mode_sql('alc', 'hour', 'hour')} as peak_hour,
       {_mode_sql('alc', 'rur_urb', 'lower(rtrim(rur_urb))')} as dominant_area_type,
       {_mode_sql('alc', 'light_condition', 'lower(rtrim(light_condition))')} as most_common_light_condition,
       {_mode_sql('alc', 'weather_condition', 'lower(rtrim(weather_condition))')} as most_common_weather_condition
from totals t left join place p on true
"""

MRT_ALCOHOL_RELATED_VEHICLES_SQL = JOINED_CTE + """,
alc as (select * from int_accident_vehicle_joined where driver_had_alcohol),
totals as (
    select count(*)::bigint as alcohol_vehicle_count,
           count(*) filter (where hit_and_run)::bigint as hit_and_run_count,
           count(*) filter (where rolled_over)::bigint as rollover_count,
           count(*) filter (where towed)::bigint as towed_count,
           coalesce(sum(num_of_occupants), 0)::bigint as total_occupants,
           coalesce(sum(deaths), 0)::bigint as total_vehicle_deaths,
           coalesce((sign(sum(travel_spd_mph)) * ((2 * abs(sum(travel_spd_mph)) * 10 + count(travel_spd_mph))
                     // (2 * count(travel_spd_mph))))::decimal(38,0) * 0.1, 0)::decimal(18,1) as avg_travel_speed
    from alc
),
profile as (
    select min(make) as top_vehicle_make, model_year as top_model_year, min(body_typ) as top_body_type
    from alc where make is not null and model_year is not null and body_typ is not null
    group by lower(rtrim(make)), model_year, lower(rtrim(body_typ))
    order by count(*) desc, lower(rtrim(make)), model_year desc, lower(rtrim(body_typ)) limit 1
)
select * from totals left join profile on true
"""

MRT_ANNUAL_FATALITY_SUMMARY_SQL = JOINED_CTE + """
select accident_year,
       count(distinct case when driver_had_alcohol then accident_id end)::bigint as alcohol_accidents,
       count(distinct case when not driver_had_alcohol then accident_id end)::bigint as non_alcohol_accidents,
       count(distinct vehicle_id)::bigint as total_vehicles,
       count(distinct accident_id)::bigint as total_accidents,
       sum(fatalities)::bigint as total_fatalities,
       sum(deaths)::bigint as total_vehicle_deaths,
       count(distinct case when school_bus_involved then accident_id end)::bigint as school_bus_accidents
from int_accident_vehicle_joined group by accident_year
"""

MRT_AVG_FATALITIES_BY_WEATHER_SQL = STAGED_CTE + """
select min(weather_condition) as weather_condition,
       ((sign(sum(fatalities)) * ((2 * abs(sum(fatalities)) * 100 + count(fatalities))
         // (2 * count(fatalities))))::decimal(38,0) * 0.01)::decimal(38,2) as avg_fatalities
from stg_accident group by lower(rtrim(weather_condition))
"""

MRT_BODY_TYPE_ACCIDENT_OUTCOMES_SQL = JOINED_CTE + """,
g as (
    select lower(rtrim(body_typ)) as k, min(body_typ) as body_typ, count(*)::bigint as total_vehicles,
           count(*) filter (where rolled_over)::bigint as rollover_count,
           count(*) filter (where towed)::bigint as towed_count,
           sum(deaths)::bigint as total_deaths,
           (sum(travel_spd_mph) // count(travel_spd_mph))::integer as avg_travel_speed
    from int_accident_vehicle_joined
    where body_typ is not null and lower(body_typ) not like '%unknown%'
    group by lower(rtrim(body_typ))
    order by total_vehicles desc, k limit 10
)
select body_typ, total_vehicles, rollover_count, towed_count, total_deaths, avg_travel_speed,
       ((sign(rollover_count) * ((2 * abs(rollover_count * 100) * 100 + total_vehicles) // (2 * total_vehicles)))::decimal(38,0) * 0.01)::decimal(38,2) as pct_rollovers,
       ((sign(towed_count) * ((2 * abs(towed_count * 100) * 100 + total_vehicles) // (2 * total_vehicles)))::decimal(38,0) * 0.01)::decimal(38,2) as pct_towed,
       ((sign(total_deaths) * ((2 * abs(total_deaths * 100) * 100 + total_vehicles) // (2 * total_vehicles)))::decimal(38,0) * 0.01)::decimal(38,2) as pct_fatalities
from g
"""

MRT_TOP_ACCIDENT_COLLISION_MANNERS_SQL = JOINED_CTE + """
select min(collision_manner) as collision_manner, count(*)::bigint as count,
       row_number() over (order by count(*) desc, lower(rtrim(collision_manner)))::integer as rn
from int_accident_vehicle_joined
where collision_manner is not null
  and lower(rtrim(collision_manner)) not in ('not reported', 'unknown', 'reported as unknown')
  and lower(collision_manner) not like '%the first harmful event%'
group by lower(rtrim(collision_manner))
"""

_STATE_CASE = "case lower(rtrim(state)) " + " ".join(
    f"when '{name.lower()}' then '{code}'"
    for name, code in STATE_CODES.items()
) + " else state end"

PLACES_CTE = STAGED_CTE + f""",
places as (
    select accident_year, {_STATE_CASE} as state_abbrev, county, city, fatalities
    from stg_accident
    where city is not null and lower(rtrim(city)) not in ('not applicable', 'unknown', 'not reported')
)"""

MRT_TOP_STATES_SQL = PLACES_CTE + """
select min(state_abbrev) as state_abbrev, min(county) as county, min(city) as city,
       count(*)::bigint as total_accidents, sum(fatalities)::bigint as total_fatalities
from places
group by lower(rtrim(state_abbrev)), lower(rtrim(county)), lower(rtrim(city))
order by total_fatalities desc nulls last, total_accidents desc,
         lower(rtrim(state_abbrev)) nulls first, lower(rtrim(county)) nulls first, lower(rtrim(city)) nulls first
limit 10
"""

MRT_TOP_VEHICLE_MAKES_SQL = STAGED_CTE + """
select lower(trim(make)) as vehicle_make, count(*)::bigint as total_vehicles_involved,
       count(distinct accident_id)::bigint as distinct_accidents
from stg_vehicle where make is not null and trim(make) <> ''
group by lower(trim(make))
order by total_vehicles_involved desc, distinct_accidents desc, vehicle_make limit 10
"""
