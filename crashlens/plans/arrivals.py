"""Reports on staged arrivals: batch keys, corrections, lateness, parents and ids.

Staged crash and vehicle rows wait in ``accident_batch`` and ``vehicle_batch``
until the insert-only load applies them. These reports show what a load will
do with them before it runs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.functions import label_key
from crashlens.operators.keys import next_id, sequential_ids
from crashlens.sources.tables import CrashTables

BATCH_META = ("batch_id", "received_at")


def batch_order(df: DataFrame) -> Column:
    """Sortable position of a row's batch: received time, then batch id."""
    return F.struct(F.col("received_at").alias("received_at"), F.col("batch_id").alias("batch_id"))


def crash_keys(accident: DataFrame, among: DataFrame | None = None) -> DataFrame:
    """Distinct crash natural keys ``(st_case, year)`` with their crash id.

    With ``among`` (staged rows), only keys that occur there are kept, and
    they are kept before aggregating: the planner can broadcast the small
    staged keys into a semi join, so the crash table is filtered where it is
    read instead of shuffled whole.
    """
    present = accident.where(F.col("st_case").isNotNull() & F.col("year").isNotNull())
    if among is not None:
        present = present.join(among.select("st_case", "year").distinct(), ["st_case", "year"], "left_semi")
    return present.groupBy("st_case", "year").agg(F.min("id").alias("accident_id"))


def duplicate_batch_keys(accident: DataFrame, accident_batch: DataFrame) -> DataFrame:
    """Crash keys repeated inside one staged batch, with their distinct row versions.

    ``versions`` counts distinct row contents over all columns but the batch
    metadata (nulls equal); ``key_known`` tells whether the crash is loaded.
    """
    content = [c for c in accident_batch.columns if c not in BATCH_META]
    repeated = (accident_batch.where(F.col("st_case").isNotNull())
                .groupBy("batch_id", "st_case", "year")
                .agg(F.count(F.lit(1)).alias("rows"),
                     F.count_distinct(F.struct(*content)).alias("versions"))
                .where(F.col("rows") >= 2))
    known = crash_keys(accident, accident_batch).select("st_case", "year", F.lit(True).alias("key_known"))
    return (repeated.join(known, ["st_case", "year"], "left")
            .select("batch_id", "st_case", "year", "rows", "versions",
                    F.coalesce(F.col("key_known"), F.lit(False)).alias("key_known")))


def batch_corrections_report(accident: DataFrame, accident_batch: DataFrame) -> DataFrame:
    """Staged crash rows that restate a loaded crash with different values.

    Values compare exactly (case and spaces count, nulls equal); the changed
    column names are listed in ascending order. Repeated staged rows repeat.
    """
    shared = sorted((set(accident.columns) & set(accident_batch.columns)) - {"st_case", "year"})
    loaded = accident.select("st_case", "year", *[F.col(c).alias(f"_old_{c}") for c in shared])
    paired = accident_batch.join(loaded, ["st_case", "year"], "inner")
    changed = F.array_compact(F.array(*[
        F.when(~F.col(c).eqNullSafe(F.col(f"_old_{c}")), F.lit(c)) for c in shared]))
    return (paired.select("batch_id", "st_case", "year", changed.alias("changed_columns"))
            .where(F.size("changed_columns") > 0))


def crash_date(df: DataFrame) -> Column:
    """The crash date from ``year``, ``month``, ``day``; null when not a valid date."""
    y, m, d = F.col("year"), F.col("month"), F.col("day")
    first = F.make_date(y, m, F.lit(1))
    valid = y.between(1, 9999) & m.between(1, 12) & (d >= 1)
    month_start = F.when(valid, first)
    return F.when(d <= F.dayofmonth(F.last_day(month_start)), F.make_date(y, m, d))


def late_arrivals_report(accident_batch: DataFrame, lag_days: int = 365) -> DataFrame:
    """Per staged batch: all rows, rows received more than ``lag_days`` after the
    crash date's midnight, and the oldest crash year among the late rows."""
    due = F.date_add(crash_date(accident_batch), lag_days).cast("timestamp_ntz")
    late = F.coalesce(F.col("received_at").cast("timestamp_ntz") > due, F.lit(False))
    return (accident_batch.groupBy("batch_id")
            .agg(F.min(F.col("received_at").cast("timestamp_ntz")).alias("received_at"),
                 F.count(F.lit(1)).alias("rows"),
                 F.count_if(late).alias("late_rows"),
                 F.min(F.when(late, F.col("year"))).alias("oldest_year")))


def report_orphan_vehicles(accident: DataFrame, accident_batch: DataFrame,
                           vehicle_batch: DataFrame) -> DataFrame:
    """Staged vehicles whose crash is neither loaded nor staged, per batch and key."""
    wanted = vehicle_batch.select("st_case", "year").where(F.col("st_case").isNotNull()).distinct()
    known = (accident.select("st_case", "year")
             .unionByName(accident_batch.select("st_case", "year"))
             .join(wanted, ["st_case", "year"], "left_semi").distinct())
    orphans = vehicle_batch.join(known, ["st_case", "year"], "left_anti")
    return orphans.groupBy("batch_id", "st_case", "year").agg(F.count(F.lit(1)).alias("orphan_rows"))


def resolve_vehicle_parents(accident: DataFrame, vehicle_batch: DataFrame) -> DataFrame:
    """Staged vehicles with the id of their loaded crash; others silently dropped."""
    parents = accident.select("st_case", "year", F.col("id").alias("accident_id"))
    return (vehicle_batch.join(parents, ["st_case", "year"], "inner")
            .select("batch_id", "st_case", "year", "veh_no", "accident_id"))


def assign_surrogate_keys(accident: DataFrame, accident_batch: DataFrame) -> DataFrame:
    """A stable crash id for every distinct staged crash key.

    Loaded keys keep their id; new keys get ids above every loaded id, in
    ascending (year, st_case) order, identical on every run and partitioning.
    """
    staged_keys = (accident_batch.where(F.col("st_case").isNotNull() & F.col("year").isNotNull())
                   .select("st_case", "year").distinct())
    resolved = staged_keys.join(crash_keys(accident, staged_keys), ["st_case", "year"], "left")
    known = resolved.where(F.col("accident_id").isNotNull())
    fresh = sequential_ids(resolved.where(F.col("accident_id").isNull()).select("st_case", "year"),
                           ["year", "st_case"], next_id(accident), "accident_id")
    return known.unionByName(fresh.select("st_case", "year", "accident_id"))


def match_vehicles_to_staged_crashes(accident_batch: DataFrame,
                                     vehicle_batch: DataFrame) -> DataFrame:
    """Per staged vehicle batch: rows whose crash first arrived in the same, an
    earlier or a later batch, or in none."""
    first = (accident_batch.where(F.col("st_case").isNotNull())
             .groupBy("st_case", "year").agg(F.min(batch_order(accident_batch)).alias("first")))
    rows = vehicle_batch.select("batch_id", "received_at", "st_case", "year") \
        .join(first, ["st_case", "year"], "left")
    mine = batch_order(rows)
    first_col = F.col("first")
    same = first_col.isNotNull() & (first_col.getField("batch_id") == F.col("batch_id"))
    earlier = first_col.isNotNull() & ~same & (first_col < mine)
    later = first_col.isNotNull() & ~same & (first_col > mine)
    return (rows.groupBy("batch_id")
            .agg(F.count(F.lit(1)).alias("vehicles"),
                 F.count_if(same).alias("same_batch"),
                 F.count_if(earlier).alias("earlier"),
                 F.count_if(later).alias("later"),
                 F.count_if(first_col.isNull()).alias("unmatched")))


# What a vehicle row repeats of its crash, besides the case number.
CRASH_TRAITS = ("year", "month", "day", "hour", "minute", "state", "harm_ev", "man_coll")


def relink_orphan_vehicles(accident: DataFrame, vehicle: DataFrame, accident_batch: DataFrame,
                           vehicle_batch: DataFrame) -> DataFrame:
    """For each staged vehicle without a crash: how many crashes agree with it, and the only one if it is one.

    Crashes agree in all ``CRASH_TRAITS``, nulls with nulls and text by its
    comparison key. ``number_taken`` tells whether the proposed crash already has
    a vehicle of that number. Crashes and vehicles are reduced to what the
    orphans ask for before they are grouped.
    """
    def traits(df: DataFrame) -> list[Column]:
        return [(label_key(c) if dict(df.dtypes)[c] == "string" else F.col(c)).alias(f"_{c}") for c in CRASH_TRAITS]

    def agree(left: DataFrame, right: DataFrame) -> Column:
        same = F.lit(True)
        for c in CRASH_TRAITS:
            same = same & left[f"_{c}"].eqNullSafe(right[f"_{c}"])
        return same

    crashes = accident.select("st_case", *traits(accident)).unionByName(accident_batch.select("st_case", *traits(accident_batch)))
    staged_keys = vehicle_batch.select("st_case", F.col("year").alias("_year")).distinct()
    known = (crashes.select("st_case", "_year").join(staged_keys, ["st_case", "_year"], "left_semi").distinct()
             .withColumnRenamed("_year", "year"))
    orphans = (vehicle_batch.select("batch_id", "st_case", "year", "veh_no", *traits(vehicle_batch))
               .join(known, ["st_case", "year"], "left_anti"))
    asked = orphans.select(*[f"_{c}" for c in CRASH_TRAITS]).distinct()
    found = (crashes.where(F.col("st_case").isNotNull()).join(asked, agree(crashes, asked), "left_semi")
             .groupBy(*[f"_{c}" for c in CRASH_TRAITS])
             .agg(F.count_distinct("st_case").alias("_found"), F.min("st_case").alias("_only")))
    proposals = orphans.join(found, agree(orphans, found), "left").select(
        "batch_id", "st_case", "year", "veh_no", F.coalesce("_found", F.lit(0)).cast("long").alias("candidates"),
        F.when(F.col("_found") == 1, F.col("_only")).alias("proposed_st_case"))
    number = ["proposed_st_case", "year", "veh_no"]
    taken = (vehicle.select("st_case", "year", "veh_no").unionByName(vehicle_batch.select("st_case", "year", "veh_no"))
             .toDF(*number).join(proposals.select(*number).distinct(), number, "left_semi").distinct()
             .withColumn("_taken", F.lit(True)))
    return proposals.join(taken, number, "left").select(
        "batch_id", "st_case", "year", "veh_no", "candidates", "proposed_st_case",
        F.when(F.col("proposed_st_case").isNotNull(), F.coalesce("_taken", F.lit(False))).alias("number_taken"))


def build_relink_orphan_vehicles(spark: SparkSession, root: str) -> DataFrame:
    t = CrashTables(spark, root)
    return relink_orphan_vehicles(t.accident, t.vehicle, t.accident_batch, t.vehicle_batch)


def build_duplicate_batch_keys(spark: SparkSession, root: str) -> DataFrame:
    t = CrashTables(spark, root)
    return duplicate_batch_keys(t.accident, t.accident_batch)


def build_batch_corrections_report(spark: SparkSession, root: str) -> DataFrame:
    t = CrashTables(spark, root)
    return batch_corrections_report(t.accident, t.accident_batch)


def build_late_arrivals_report(spark: SparkSession, root: str) -> DataFrame:
    return late_arrivals_report(CrashTables(spark, root).accident_batch)


def build_report_orphan_vehicles(spark: SparkSession, root: str) -> DataFrame:
    t = CrashTables(spark, root)
    return report_orphan_vehicles(t.accident, t.accident_batch, t.vehicle_batch)


def build_resolve_vehicle_parents(spark: SparkSession, root: str) -> DataFrame:
    t = CrashTables(spark, root)
    return resolve_vehicle_parents(t.accident, t.vehicle_batch)


def build_assign_surrogate_keys(spark: SparkSession, root: str) -> DataFrame:
    t = CrashTables(spark, root)
    return assign_surrogate_keys(t.accident, t.accident_batch)


def build_match_vehicles_to_staged_crashes(spark: SparkSession, root: str) -> DataFrame:
    t = CrashTables(spark, root)
    return match_vehicles_to_staged_crashes(t.accident_batch, t.vehicle_batch)


# Expected-result SQL for the tests (DuckDB dialect).
DUPLICATE_BATCH_KEYS_SQL = """
with rep as (
    select batch_id, st_case, year, count(*)::bigint as rows,
           count(distinct (state, county, city, month, day, day_week, hour, minute, latitude, longitud,
                           rur_urb, func_sys, rd_owner, milept, nhs, sp_jur, harm_ev, man_coll, reljct1,
                           typ_int, rel_road, lgt_cond, weather, sch_bus, drunk_dr, fatals, st_case, year))::bigint as versions
    from accident_batch where st_case is not null
    group by batch_id, st_case, year having count(*) >= 2
)
select r.*, exists (select 1 from accident a where a.st_case = r.st_case and a.year = r.year) as key_known
from rep r
"""

LATE_ARRIVALS_REPORT_SQL = """
with t as (
    select *, coalesce(received_at > (try_cast(make_date(year, month, day) as date) + interval 365 day)::timestamp, false) as late
    from accident_batch
)
select batch_id, min(received_at) as received_at, count(*)::bigint as rows,
       count(*) filter (where late)::bigint as late_rows, min(case when late then year end) as oldest_year
from t group by batch_id
"""

REPORT_ORPHAN_VEHICLES_SQL = """
select batch_id, st_case, year, count(*)::bigint as orphan_rows from vehicle_batch v
where not exists (select 1 from accident a where a.st_case = v.st_case and a.year = v.year)
  and not exists (select 1 from accident_batch b where b.st_case = v.st_case and b.year = v.year)
group by batch_id, st_case, year
"""

RESOLVE_VEHICLE_PARENTS_SQL = """
select v.batch_id, v.st_case, v.year, v.veh_no, a.id as accident_id
from vehicle_batch v join accident a on a.st_case = v.st_case and a.year = v.year
"""

MATCH_VEHICLES_TO_STAGED_CRASHES_SQL = """
with first as (
    select st_case, year, arg_min(batch_id, (received_at, batch_id)) as fb, min((received_at, batch_id)) as fo
    from accident_batch where st_case is not null group by st_case, year
), v as (
    select v.batch_id, (v.received_at, v.batch_id) as mine, f.fb, f.fo
    from vehicle_batch v left join first f on f.st_case = v.st_case and f.year = v.year
)
select batch_id, count(*)::bigint as vehicles,
       count(*) filter (where fb = batch_id)::bigint as same_batch,
       count(*) filter (where fb <> batch_id and fo < mine)::bigint as earlier,
       count(*) filter (where fb <> batch_id and fo > mine)::bigint as later,
       count(*) filter (where fb is null)::bigint as unmatched
from v group by batch_id
"""

# Columns shared by the crash table and its staging batches, other than the key.
_SHARED = ("city", "county", "day", "day_week", "drunk_dr", "fatals", "func_sys", "harm_ev", "hour",
           "latitude", "lgt_cond", "longitud", "man_coll", "milept", "minute", "month", "nhs", "rd_owner",
           "rel_road", "reljct1", "rur_urb", "sch_bus", "sp_jur", "state", "typ_int", "weather")

BATCH_CORRECTIONS_REPORT_SQL = """
select batch_id, st_case, year, changed_columns from (
    select b.batch_id, b.st_case, b.year,
           list_filter([""" + ", ".join(
    f"case when b.{c} is distinct from a.{c} then '{c}' end" for c in _SHARED) + """], lambda x: x is not null)
               as changed_columns
    from accident_batch b join accident a on a.st_case = b.st_case and a.year = b.year
) where len(changed_columns) > 0
"""

RELINK_ORPHAN_VEHICLES_SQL = """
with crashes as (
    select st_case, year, month, day, hour, minute, lower(rtrim(state)) as state, lower(rtrim(harm_ev)) as harm_ev,
           lower(rtrim(man_coll)) as man_coll from accident
    union
    select st_case, year, month, day, hour, minute, lower(rtrim(state)), lower(rtrim(harm_ev)), lower(rtrim(man_coll))
    from accident_batch where st_case is not null
), orphans as (
    select row_number() over () as n, * from vehicle_batch v
    where not exists (select 1 from crashes c where c.st_case = v.st_case and c.year = v.year)
), proposals as (
    select o.n, any_value(o.batch_id) as batch_id, any_value(o.st_case) as st_case, any_value(o.year) as year,
           any_value(o.veh_no) as veh_no, count(distinct c.st_case)::bigint as candidates,
           case when count(distinct c.st_case) = 1 then min(c.st_case) end as proposed_st_case
    from orphans o left join crashes c on c.year = o.year and c.month = o.month and c.day = o.day
         and c.hour is not distinct from o.hour and c.minute is not distinct from o.minute
         and c.state is not distinct from lower(rtrim(o.state)) and c.harm_ev is not distinct from lower(rtrim(o.harm_ev))
         and c.man_coll is not distinct from lower(rtrim(o.man_coll))
    group by o.n
)
select batch_id, st_case, year, veh_no, candidates, proposed_st_case,
       case when proposed_st_case is not null then
           exists (select 1 from (select st_case, year, veh_no from vehicle union all select st_case, year, veh_no from vehicle_batch) t
                   where t.st_case = p.proposed_st_case and t.year = p.year and t.veh_no = p.veh_no) end as number_taken
from proposals p
"""
