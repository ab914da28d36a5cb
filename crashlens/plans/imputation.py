"""Estimates for missing alcohol information of drivers.

Whether a driver had been drinking is often not reported. A logistic
regression learns it from the drivers where it is known, from the vehicle and
its crash, and gives every other driver a probability.
"""

from __future__ import annotations

import math

from pyspark import StorageLevel
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.functions import label_key
from crashlens.session import scratch_path
from crashlens.sources.tables import CrashTables

# What the estimate may look at. All values count as categories.
VEHICLE_FEATURES = ("state", "hour", "harm_ev", "man_coll", "hit_run", "body_typ", "rollover", "fire_exp", "deaths",
                    "numoccs", "owner", "m_harm")
CRASH_FEATURES = ("day_week", "rur_urb", "func_sys", "lgt_cond", "weather", "rel_road", "sch_bus", "fatals")
HASH_BUCKETS = 1 << 12
HOLD_OUT_EVERY = 5
# Drivers that a task learns from at once. Their features take far more memory than the files they come from.
LEARNED_PER_TASK = 250_000


def driver_features(accident: DataFrame, vehicle: DataFrame) -> DataFrame:
    """Per vehicle: id, hold-out flag, known label (1, 0 or null) and its category features."""
    crash = accident.select(F.col("id").alias("_crash"), *[label_key(F.col(c).cast("string")).alias(f"crash_{c}") for c in CRASH_FEATURES])
    drink = label_key("dr_drink")
    held_out = F.coalesce(F.col("accident_id") % HOLD_OUT_EVERY == 0, F.lit(False))
    rows = vehicle.select(
        F.col("id").alias("vehicle_id"), "accident_id", held_out.alias("held_out"),
        F.when(drink == "yes", 1.0).when(drink == "no", 0.0).alias("label"),
        *[label_key(F.col(c).cast("string")).alias(f"vehicle_{c}") for c in VEHICLE_FEATURES])
    return rows.join(crash, rows["accident_id"] == crash["_crash"], "left").drop("accident_id", "_crash")


def impute_driver_drinking(features: DataFrame) -> DataFrame:
    """(vehicle_id, held_out, label, plain_share, probability) of every unknown or held-out vehicle.

    Only known vehicles that are not held out are learned from. ``plain_share``
    is their share of drinking drivers; it is also the estimate when all of them
    are alike, and null when there are none.
    """
    learned = features.where(F.col("label").isNotNull() & ~F.col("held_out"))
    share, known = learned.agg(F.avg("label"), F.count(F.lit(1))).first()
    wanted = (features.where(F.col("label").isNull() | F.col("held_out"))
              .withColumn("held_out", F.col("label").isNotNull() & F.col("held_out"))
              .withColumn("plain_share", F.lit(share).cast("double")))
    shown = ["vehicle_id", "held_out", "label", "plain_share"]
    if share is None or share in (0.0, 1.0):
        return wanted.select(*shown, F.col("plain_share").alias("probability"))
    inputs = [c for c in features.columns if c.startswith(("vehicle_", "crash_")) and c != "vehicle_id"]
    hasher = FeatureHasher(inputCols=inputs, outputCol="features", numFeatures=HASH_BUCKETS)
    if known > LEARNED_PER_TASK:
        learned = learned.repartition(math.ceil(known / LEARNED_PER_TASK), "vehicle_id")
    learned = learned.persist(StorageLevel.DISK_ONLY)  # Fitting reads them several times.
    fitted = LogisticRegression(maxIter=30, regParam=0.01).fit(hasher.transform(learned).select("label", "features"))
    learned.unpersist()
    # A fitted model keeps a summary that refers to the session and can't always be sent to tasks; a loaded one has none.
    path = scratch_path(features.sparkSession, "driver-drinking-model")
    fitted.save(path)
    scored = LogisticRegressionModel.load(path).transform(hasher.transform(wanted).select(*shown, "features"))
    return scored.select(*shown, vector_to_array("probability")[1].alias("probability"))


def held_out_loss(estimates: DataFrame) -> DataFrame:
    """One row: held-out vehicles, mean log loss of the estimate and of the plain share."""
    def loss(p: str):
        clipped = F.greatest(F.lit(0.001), F.least(F.lit(0.999), F.col(p)))
        return F.avg(-F.when(F.col("label") == 1, F.log(clipped)).otherwise(F.log(1 - clipped)))

    return estimates.where("held_out").agg(F.count(F.lit(1)).alias("vehicles"), loss("probability").alias("log_loss"),
                                           loss("plain_share").alias("plain_log_loss"))


def build_impute_driver_drinking(spark: SparkSession, root: str) -> DataFrame:
    """Writes the estimates and a report of their held-out loss; returns the estimates."""
    tables, target = CrashTables(spark, root), scratch_path(spark, "driver-drinking")
    driver_features(tables.accident, tables.vehicle).write.parquet(f"{target}/features")
    impute_driver_drinking(spark.read.parquet(f"{target}/features")).write.parquet(f"{target}/estimates")
    estimates = spark.read.parquet(f"{target}/estimates")
    held_out_loss(estimates).write.json(f"{target}/held_out_loss")
    return estimates.select("vehicle_id", "held_out", "probability")
