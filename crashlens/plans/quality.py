"""Data checks: anomaly views, key and reference checks, and the declared model tests.

A check returns the offending rows (or one failure count per test); it passes
when nothing is returned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.operators.relational import distinct_keys, repeated_keys
from crashlens.plans.intermediate import STAGED_CTE, staged
from crashlens.plans.marts import mrt_alcohol_related_accidents, mrt_body_type_accident_outcomes
from crashlens.sources.tables import CrashTables


def qa_anomalies_vehicle_deaths(stg_v: DataFrame) -> DataFrame:
    """Vehicles whose deaths exceed their occupants, or are negative, with the reason.

    A null on either side makes that comparison fail.
    """
    deaths, occupants = F.col("deaths"), F.col("num_of_occupants")
    too_many = deaths > occupants
    return (stg_v.where(too_many | (deaths < 0))
            .select("vehicle_id", "accident_id", "num_of_occupants", "deaths",
                    F.when(too_many, F.lit("Too many fatalities"))
                    .otherwise(F.lit("Negative values")).alias("inconsistency_reason")))


def check_accident_key_unique(accident: DataFrame) -> DataFrame:
    """Crash natural keys ``(st_case, year)`` held by more than one crash row."""
    return repeated_keys(accident, ["st_case", "year"])


def check_vehicle_key_unique(vehicle: DataFrame) -> DataFrame:
    """Vehicle natural keys ``(accident_id, veh_no)`` held by more than one vehicle row."""
    return repeated_keys(vehicle, ["accident_id", "veh_no"])


def check_vehicle_parent_exists(accident: DataFrame, vehicle: DataFrame) -> DataFrame:
    """Vehicles whose crash reference is null or names no crash."""
    crash_ids = accident.select(F.col("id").alias("accident_id")).distinct()
    return (vehicle.select(F.col("id").alias("vehicle_id"), "accident_id")
            .join(crash_ids, "accident_id", "left_anti")
            .select("vehicle_id", "accident_id"))


def crashes_without_vehicles(accident: DataFrame, vehicle: DataFrame) -> DataFrame:
    """Loaded crashes that no vehicle row references."""
    referenced = distinct_keys(vehicle.where(F.col("accident_id").isNotNull()), ["accident_id"])
    return (accident.select(F.col("id").alias("accident_id"), "st_case", "year", "state", "fatals")
            .join(referenced, "accident_id", "left_anti"))


def null_counts(df: DataFrame, columns: list[str]) -> DataFrame:
    """Rows with a null in each of ``columns``: one aggregate pass, one output row per column.

    A not-null check on a column passes when its count is 0.
    """
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(columns)])
    pairs = ", ".join(f"'{c}', _n{i}" for i, c in enumerate(columns))
    return counts.selectExpr(f"stack({len(columns)}, {pairs}) as (column_name, null_rows)")


SCHEMA_TESTS = (
    "stg_accident_st_case_unique", "stg_accident_st_case_not_null",
    "stg_vehicle_vehicle_id_unique", "stg_vehicle_vehicle_id_not_null",
    "stg_vehicle_accident_id_not_null", "mrt_alcohol_related_accidents_one_row",
    "mrt_body_type_accident_outcomes_body_typ_not_null",
)


def run_schema_tests(stg_a: DataFrame, stg_v: DataFrame) -> DataFrame:
    """The declared model tests, one row per test with its failure count.

    Uniqueness of ``st_case`` is tested alone, as declared, although case
    numbers repeat across years; the test is expected to fail on multi-year data.
    """
    def one(name: str, failures: DataFrame) -> DataFrame:
        return failures.select(F.lit(name).alias("test_name"),
                               F.coalesce(F.col("f"), F.lit(0)).cast("long").alias("failures"))

    def dup_count(df: DataFrame, col: str) -> DataFrame:
        return repeated_keys(df, [col]).agg(F.count(F.lit(1)).alias("f"))

    a_nulls = stg_a.agg(F.count_if(F.col("st_case").isNull()).alias("f"))
    v_ids = stg_v.agg(F.count_if(F.col("vehicle_id").isNull()).alias("f"))
    v_parents = stg_v.agg(F.count_if(F.col("accident_id").isNull()).alias("f"))
    one_row = mrt_alcohol_related_accidents(stg_a, stg_v).agg(
        F.when(F.count(F.lit(1)) == 1, 0).otherwise(1).alias("f"))
    body_nulls = mrt_body_type_accident_outcomes(stg_a, stg_v).agg(
        F.count_if(F.col("body_typ").isNull()).alias("f"))
    parts = [
        one(SCHEMA_TESTS[0], dup_count(stg_a, "st_case")),
        one(SCHEMA_TESTS[1], a_nulls),
        one(SCHEMA_TESTS[2], dup_count(stg_v, "vehicle_id")),
        one(SCHEMA_TESTS[3], v_ids),
        one(SCHEMA_TESTS[4], v_parents),
        one(SCHEMA_TESTS[5], one_row),
        one(SCHEMA_TESTS[6], body_nulls),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("passed", F.col("failures") == 0)


def build_qa_anomalies_vehicle_deaths(spark: SparkSession, root: str) -> DataFrame:
    return qa_anomalies_vehicle_deaths(staged(spark, root)[1])


def build_check_accident_key_unique(spark: SparkSession, root: str) -> DataFrame:
    return check_accident_key_unique(CrashTables(spark, root).accident)


def build_check_vehicle_key_unique(spark: SparkSession, root: str) -> DataFrame:
    return check_vehicle_key_unique(CrashTables(spark, root).vehicle)


def build_check_vehicle_parent_exists(spark: SparkSession, root: str) -> DataFrame:
    t = CrashTables(spark, root)
    return check_vehicle_parent_exists(t.accident, t.vehicle)


def build_crashes_without_vehicles(spark: SparkSession, root: str) -> DataFrame:
    t = CrashTables(spark, root)
    return crashes_without_vehicles(t.accident, t.vehicle)


def build_run_schema_tests(spark: SparkSession, root: str) -> DataFrame:
    return run_schema_tests(*staged(spark, root))


# Expected-result SQL for the tests (DuckDB dialect).
QA_ANOMALIES_VEHICLE_DEATHS_SQL = STAGED_CTE + """
select vehicle_id, accident_id, num_of_occupants, deaths,
       case when deaths > num_of_occupants then 'Too many fatalities' else 'Negative values' end as inconsistency_reason
from stg_vehicle where deaths > num_of_occupants or deaths < 0
"""

CHECK_ACCIDENT_KEY_UNIQUE_SQL = """
select st_case, year, count(*)::bigint as rows from accident
where st_case is not null and year is not null group by st_case, year having count(*) > 1
"""

CHECK_VEHICLE_KEY_UNIQUE_SQL = """
select accident_id, veh_no, count(*)::bigint as rows from vehicle
where accident_id is not null and veh_no is not null group by accident_id, veh_no having count(*) > 1
"""

CHECK_VEHICLE_PARENT_EXISTS_SQL = """
select v.id as vehicle_id, v.accident_id from vehicle v
where v.accident_id is null or not exists (select 1 from accident a where a.id = v.accident_id)
"""

CRASHES_WITHOUT_VEHICLES_SQL = """
select a.id as accident_id, a.st_case, a.year, a.state, a.fatals from accident a
where not exists (select 1 from vehicle v where v.accident_id = a.id)
"""

RUN_SCHEMA_TESTS_SQL = STAGED_CTE + """,
t as (
    select 'stg_accident_st_case_unique' as test_name,
           (select count(*) from (select st_case from stg_accident where st_case is not null
                                  group by st_case having count(*) > 1))::bigint as failures
    union all select 'stg_accident_st_case_not_null', count(*) filter (where st_case is null)::bigint from stg_accident
    union all select 'stg_vehicle_vehicle_id_unique',
           (select count(*) from (select vehicle_id from stg_vehicle where vehicle_id is not null
                                  group by vehicle_id having count(*) > 1))::bigint
    union all select 'stg_vehicle_vehicle_id_not_null', count(*) filter (where vehicle_id is null)::bigint from stg_vehicle
    union all select 'stg_vehicle_accident_id_not_null', count(*) filter (where accident_id is null)::bigint from stg_vehicle
    union all select 'mrt_alcohol_related_accidents_one_row', 0::bigint
    union all select 'mrt_body_type_accident_outcomes_body_typ_not_null', 0::bigint
)
select test_name, failures, failures = 0 as passed from t
"""
