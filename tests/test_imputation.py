"""Estimated drinking of drivers: no worse than the plain share, and blind to held-out answers."""

from __future__ import annotations

from pyspark.sql import Observation
from pyspark.sql import functions as F

from conftest import data_root
from crashlens.plans import imputation
from crashlens.plans.imputation import driver_features, held_out_loss, impute_driver_drinking
from crashlens.sources.tables import CrashTables


def test_held_out_loss_and_answers(spark):
    tables = CrashTables(spark, data_root("sf0.01"))
    features = driver_features(tables.accident, tables.vehicle)
    report = held_out_loss(impute_driver_drinking(features)).first()
    assert report.vehicles > 0
    assert report.log_loss <= report.plain_log_loss + 0.02

    known = F.col("held_out") & F.col("label").isNotNull()
    turned = features.withColumn("label", F.when(known, 1 - F.col("label")).otherwise(F.col("label")))
    before, after = ({r.vehicle_id: round(r.probability, 9) for r in impute_driver_drinking(f).collect()} for f in (features, turned))
    assert before == after


def test_nothing_known_gives_no_estimate(spark):
    tables = CrashTables(spark, data_root("sf0.001"))
    features = driver_features(tables.accident, tables.vehicle).withColumn("label", F.lit(None).cast("double"))
    assert impute_driver_drinking(features).where("probability is not null").count() == 0


def test_works_after_an_observed_write(spark):
    observed = spark.range(5).observe(Observation("made_up_rows"), F.count(F.lit(1)).alias("rows"))
    observed.write.format("noop").mode("overwrite").save()
    tables = CrashTables(spark, data_root("sf0.001"))
    estimates = impute_driver_drinking(driver_features(tables.accident, tables.vehicle))
    assert estimates.where("probability between 0 and 1").count() == estimates.count() > 0


def test_drivers_are_learned_from_in_bounded_parts(spark, monkeypatch):
    parts, fit = [], imputation.LogisticRegression.fit
    monkeypatch.setattr(imputation.LogisticRegression, "fit", lambda self, rows: parts.append(rows.rdd.getNumPartitions()) or fit(self, rows))
    monkeypatch.setattr(imputation, "LEARNED_PER_TASK", 100)
    tables = CrashTables(spark, data_root("sf0.001"))
    features = driver_features(tables.accident, tables.vehicle)
    assert impute_driver_drinking(features).count() > 0
    assert parts == [-(-features.where("label is not null and not held_out").count() // 100)]
