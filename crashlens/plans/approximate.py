"""Approximate variants of the marts for very large vehicle tables.

Distinct counts use HyperLogLog++ sketches (``approx_count_distinct``): each
task keeps a fixed-size sketch per group and sketches merge in the final
aggregate, so no per-id state is shuffled or kept. Frequent makes use the
bounded number of counters of ``approx_top_k``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.functions import normalize_text
from crashlens.plans.intermediate import staged

# Relative standard error of the distinct-count sketches (1%, so the 5%
# tolerance is five standard errors); small counts are exact in the sketch's
# sparse mode.
DISTINCT_RSD = 0.01
# Counters per partition for the frequent-make summary: the count error stays
# below N / 2001, well inside 0.1% of N.
MAKE_COUNTERS = 20_000


def approx_annual_fatality_summary(stg_a: DataFrame, stg_v: DataFrame,
                                   rsd: float = DISTINCT_RSD) -> DataFrame:
    """The annual fatality summary with sketched distinct counts; sums stay exact.

    Vehicle rows carry only the columns the summary needs into the join, and
    each year's distinct crash and vehicle counts are HyperLogLog sketches.
    """
    vehicles = stg_v.select("accident_id", "vehicle_id", "driver_had_alcohol", "deaths")
    crashes = stg_a.select("accident_id", "accident_year", "fatalities", "school_bus_involved")
    joined = crashes.join(vehicles, "accident_id", "left")
    crash = F.col("accident_id")
    alcohol = F.col("driver_had_alcohol")

    def sketch(c):
        return F.approx_count_distinct(c, rsd)

    return (joined.groupBy("accident_year")
            .agg(sketch(F.when(alcohol, crash)).alias("alcohol_accidents"),
                 sketch(F.when(~alcohol, crash)).alias("non_alcohol_accidents"),
                 sketch("vehicle_id").alias("total_vehicles"),
                 sketch(crash).alias("total_accidents"),
                 F.sum("fatalities").cast("long").alias("total_fatalities"),
                 F.sum("deaths").cast("long").alias("total_vehicle_deaths"),
                 sketch(F.when(F.col("school_bus_involved"), crash)).alias("school_bus_accidents")))


def approx_top_vehicle_makes(stg_v: DataFrame, k: int = MAKE_COUNTERS) -> DataFrame:
    """About the ten most frequent normalized makes, with estimated vehicle counts."""
    make = F.col("make")
    rows = stg_v.where(make.isNotNull() & (F.trim(make) != F.lit("")))
    found = rows.select(normalize_text(make).alias("make")).agg(F.expr(f"approx_top_k(make, 10, {int(k)})").alias("top"))
    return (found.select(F.explode("top").alias("t"))
            .select(F.col("t.item").alias("vehicle_make"), F.col("t.count").alias("approx_vehicles")))


def approx_distinct_vins_by_year(vehicle: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct non-null VINs per vehicle year."""
    return vehicle.groupBy("year").agg(F.approx_count_distinct("vin", rsd).alias("approx_distinct_vins"))


def build_approx_annual_fatality_summary(spark: SparkSession, root: str) -> DataFrame:
    return approx_annual_fatality_summary(*staged(spark, root))


def build_approx_top_vehicle_makes(spark: SparkSession, root: str) -> DataFrame:
    return approx_top_vehicle_makes(staged(spark, root)[1])


def build_approx_distinct_vins_by_year(spark: SparkSession, root: str) -> DataFrame:
    return approx_distinct_vins_by_year(staged(spark, root)[1])
