"""Places where crashes cluster, whatever county or state lines they cross."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.operators.components import components
from crashlens.operators.nearby import close_cells, in_space, on_map
from crashlens.session import saved
from crashlens.sources.tables import CrashTables


def crash_hotspots(accident: DataFrame, radius_km: float = 1.0, min_crashes: int = 3) -> DataFrame:
    """Groups of crashes joined by steps of at most ``radius_km``, with at least ``min_crashes``.

    One row per group: its smallest crash id, counts, years and the mean of its coordinates. Crashes
    without real coordinates are left out.
    """
    spark = accident.sparkSession
    crashes = accident.where(on_map("latitude", "longitud"))
    marked, links = close_cells(crashes.select("id", "year", "fatals", "latitude", "longitud", *in_space("latitude", "longitud")), radius_km)
    cells = saved(spark, marked.groupBy("cell").agg(
        F.count(F.lit(1)).alias("crashes"), F.sum("fatals").alias("fatalities"), F.min("year").alias("first_year"),
        F.max("year").alias("last_year"), F.sum("latitude").alias("latitude"), F.sum("longitud").alias("longitud")), "map-cells")
    groups = components(spark, links)
    joined = cells.join(groups, cells["cell"] == groups["node"], "left").withColumn("hotspot_id", F.coalesce("component", "cell"))
    return joined.groupBy("hotspot_id").agg(
        F.sum("crashes").alias("crashes"), F.sum("fatalities").alias("fatalities"),
        F.min("first_year").cast("int").alias("first_year"), F.max("last_year").cast("int").alias("last_year"),
        (F.sum("latitude") / F.sum("crashes")).alias("latitude"), (F.sum("longitud") / F.sum("crashes")).alias("longitud"),
    ).where(F.col("crashes") >= min_crashes)


def build_crash_hotspots(spark: SparkSession, root: str) -> DataFrame:
    return crash_hotspots(CrashTables(spark, root).accident)
