"""Expected road deaths per state and month, from the level of each state and the season."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.functions import label_key
from crashlens.operators.relational import labelled_aggregate
from crashlens.session import saved
from crashlens.sources.tables import CrashTables

RECENT_YEARS = 3
MONTHS = 12


def forecast_year(deaths: DataFrame, states: DataFrame, year: int, recent: int = RECENT_YEARS) -> DataFrame:
    """(key, year, month, forecast) of ``year``, from earlier years alone.

    A state's level is its mean yearly deaths over the ``recent`` years before, of which only
    those since the first year in the data count. It is spread over the months like the deaths of all states
    and years, since one state's months are too few to tell season from chance.
    """
    past = deaths.where(F.col("year") < year)
    first = past.agg(F.min("year")).first()[0]
    years = max(1, min(recent, year - (year if first is None else first)))
    level = past.where(F.col("year") >= year - years).groupBy("key").agg((F.sum("deaths") / years).alias("level"))
    season = past.groupBy("month").agg(F.sum("deaths").alias("of_month"))
    total = season.agg(F.sum("of_month").alias("of_all"))
    months = states.sparkSession.range(1, MONTHS + 1).select(F.col("id").cast("int").alias("month"))
    shares = months.join(season, "month", "left").join(total, how="cross").select(
        "month", F.when(F.col("of_all") > 0, F.coalesce("of_month", F.lit(0)) / F.col("of_all")).otherwise(1 / MONTHS).alias("share"))
    return (states.select("key", F.explode(F.sequence(F.lit(1), F.lit(MONTHS))).alias("month")).join(F.broadcast(shares), "month")
            .join(level, "key", "left")
            .select("key", F.lit(year).alias("year"), "month", (F.coalesce("level", F.lit(0.0)) * F.col("share")).alias("forecast")))


def forecast_state_fatalities(accident: DataFrame) -> DataFrame:
    """Forecasts of the latest year, beside its deaths, and of the coming one, per state and month."""
    spark = accident.sparkSession
    rows = accident.select(F.coalesce(label_key("state"), F.lit("")).alias("key"), "state", "year", "month", "fatals")
    deaths = saved(spark, labelled_aggregate(rows, ["key", "year", "month"], ["state"], {"deaths": F.coalesce(F.sum("fatals"), F.lit(0))}), "state-deaths")
    states = deaths.groupBy("key").agg(F.min("state").alias("state"))
    latest = deaths.agg(F.max("year")).first()[0]
    if latest is None:
        return spark.createDataFrame([], "state string, year int, month int, held_out boolean, actual long, forecast double")
    actual = deaths.where(F.col("year") == latest).select("key", "month", "deaths")
    test = (forecast_year(deaths, states, latest).join(actual, ["key", "month"], "left")
            .select("key", "year", "month", F.lit(True).alias("held_out"), F.coalesce("deaths", F.lit(0)).cast("long").alias("actual"), "forecast"))
    coming = forecast_year(deaths, states, latest + 1).select(
        "key", "year", "month", F.lit(False).alias("held_out"), F.lit(None).cast("long").alias("actual"), "forecast")
    return test.unionByName(coming).join(states, "key").select("state", "year", "month", "held_out", "actual", "forecast")


def build_forecast_state_fatalities(spark: SparkSession, root: str) -> DataFrame:
    return forecast_state_fatalities(CrashTables(spark, root).accident)
