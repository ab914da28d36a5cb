"""Circumstances that often occur together in crashes, and how deadly each combination is."""

from __future__ import annotations

import math
from fractions import Fraction
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.functions.labels import label_key
from crashlens.session import saved
from crashlens.sources.tables import CrashTables

CRASH_CIRCUMSTANCES = ("rur_urb", "func_sys", "lgt_cond", "weather", "man_coll", "rel_road")
VEHICLE_CIRCUMSTANCES = ("body_typ", "rollover", "dr_drink")
NO_CIRCUMSTANCE = ("", "unknown", "not reported", "reported as unknown", "not applicable")

PATTERN_COLUMNS = "circumstances array<string>, crashes long, deadly_crashes long, deadly_share double, best_part_share double"


def _circumstances(columns: tuple[str, ...]):
    """The row's 'column=value' texts; placeholders and nulls give none."""
    texts = [F.when(~label_key(c).isin(*NO_CIRCUMSTANCE), F.concat(F.lit(f"{c}="), label_key(c))) for c in columns]
    return F.array_compact(F.array(*texts))


def crash_circumstances(accident: DataFrame, vehicle: DataFrame) -> DataFrame:
    """One row per crash with known fatalities: its different circumstances, and whether several people died."""
    of_vehicles = (vehicle.where(F.col("accident_id").isNotNull())
                   .select("accident_id", F.explode(_circumstances(VEHICLE_CIRCUMSTANCES)).alias("circumstance"))
                   .groupBy("accident_id").agg(F.collect_set("circumstance").alias("of_vehicles")))
    crashes = accident.where(F.col("fatals").isNotNull()).select(
        F.col("id").alias("accident_id"), (F.col("fatals") >= 2).alias("deadly"), _circumstances(CRASH_CIRCUMSTANCES).alias("of_crash"))
    # The files are far smaller than these texts in memory, so Spark might broadcast too much.
    return crashes.join(of_vehicles.hint("merge"), "accident_id", "left").select(
        "deadly", F.concat("of_crash", F.coalesce("of_vehicles", F.array().cast("array<string>"))).alias("items"))


def like_crashes(crashes: DataFrame, least: int) -> tuple[list[str], DataFrame]:
    """The items that at least ``least`` crashes have, rarest first, and how many crashes have the same ones of them.

    The second table has ``rest``, the places of these items in the list, and the numbers ``crashes`` and ``deadly_crashes``.
    """
    counts = crashes.select(F.explode("items").alias("item")).groupBy("item").count().where(F.col("count") >= least)
    items = [r.item for r in counts.orderBy("count", "item").collect()]
    alike = (crashes.select("deadly", F.sort_array(F.filter("items", lambda item: item.isin(items))).alias("items"))
             .groupBy("items").agg(F.count(F.lit(1)).alias("crashes"), F.count_if("deadly").alias("deadly_crashes")))
    names = F.lit(items) if items else F.array().cast("array<string>")
    places = F.sort_array(F.transform("items", lambda item: F.array_position(names, item).cast("int")))
    return items, alike.select(places.alias("rest"), "crashes", "deadly_crashes").where(F.size("rest") > 0)


def common_sets(crashes: DataFrame, least: int) -> DataFrame:
    """All sets of items that at least ``least`` crashes have: ``circumstances``, ``crashes`` and ``deadly_crashes``.

    Sets grow by one item at a time. Crashes that have a set and the same more frequent items besides are one row
    with their number, so that more crashes of the same kinds make no more rows.
    """
    spark, numbers = crashes.sparkSession, ("crashes", "deadly_crashes")
    items, alike = like_crashes(crashes, least)
    level, found = alike.withColumn("part", F.array().cast("array<int>")), []
    while True:
        grown = (level.select("*", F.posexplode("rest").alias("at", "item"))
                 .groupBy(F.concat("part", F.array("item")).alias("part"), F.expr("slice(rest, at + 2, size(rest))").alias("rest"))
                 .agg(*[F.sum(n).alias(n) for n in numbers]))
        grown = saved(spark, grown, "growing-patterns")
        common = saved(spark, grown.groupBy("part").agg(*[F.sum(n).alias(n) for n in numbers]).where(F.col("crashes") >= least), "common-patterns")
        found.append(common)
        if not common.head(1):
            break
        level = grown.where(F.size("rest") > 0).join(common.select("part"), "part", "left_semi")
    names = F.lit(items) if items else F.array().cast("array<string>")
    return reduce(DataFrame.union, found).select(
        F.sort_array(F.transform("part", lambda place: F.element_at(names, place))).alias("circumstances"), *numbers)


def deadly_crash_patterns(accident: DataFrame, vehicle: DataFrame, min_share: float | str = 0.02) -> DataFrame:
    """How often crashes of each common combination of circumstances kill several people.

    A combination is common if at least ``min_share`` of all crashes with known fatalities have it in full. Its
    ``best_part_share`` is the highest deadly share among the combinations with one circumstance less: if that is
    about as high, the whole explains nothing that a part doesn't. Without crashes there are no rows.
    """
    spark = accident.sparkSession
    crashes = saved(spark, crash_circumstances(accident, vehicle), "circumstances")
    total = crashes.count()
    if total == 0:
        return spark.createDataFrame([], PATTERN_COLUMNS)
    least = max(1, math.ceil(Fraction(str(min_share)) * total))
    shares = saved(spark, common_sets(crashes, least).withColumn("deadly_share", F.col("deadly_crashes") / F.col("crashes")), "patterns")

    # Every part of a common set is common too, so its share is among the rows.
    parts = shares.where(F.size("circumstances") > 1).select(F.col("circumstances").alias("whole"), F.explode(
        F.transform("circumstances", lambda left_out: F.array_remove("circumstances", left_out))).alias("circumstances"))
    best = (parts.join(shares.select("circumstances", "deadly_share"), "circumstances")
            .groupBy(F.col("whole").alias("circumstances")).agg(F.max("deadly_share").alias("best_part_share")))
    return shares.join(best, "circumstances", "left")


def build_deadly_crash_patterns(spark: SparkSession, root: str) -> DataFrame:
    tables = CrashTables(spark, root)
    return deadly_crash_patterns(tables.accident, tables.vehicle)
