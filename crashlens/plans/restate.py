"""Corrections: later releases that restate loaded crashes and their vehicles.

Only rows that a release touches are compared. The new version of a table is the old one
without the changed rows, plus these in their new form and the added ones.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens import datasets as ds
from crashlens.operators.keys import next_id, sequential_ids
from crashlens.plans.ingest import LANDED_YEAR, ReleaseIngest, save_skipped_files, standardize_plan
from crashlens.session import scratch_path
from crashlens.sources.tables import CrashTables

CRASH, VEHICLE = ["st_case", "year"], ["accident_id", "veh_no"]


@dataclass
class Restatement:
    """What releases change in one pair of tables; every intermediate result lies under ``work``."""

    spark: SparkSession
    accident: DataFrame
    vehicle: DataFrame
    work: str

    def keep(self, name: str, rows: DataFrame) -> DataFrame:
        path = f"{self.work}/{name}-{uuid.uuid4().hex[:8]}"
        rows.write.parquet(path)
        return self.spark.read.schema(rows.schema).parquet(path)


def released_rows(run: ReleaseIngest, dataset: str, stored: DataFrame) -> DataFrame:
    """The cleaned rows with the stored types, exact repeats once, and the landed year.

    Columns that the table lacks stay text. They only count when rows are compared.
    """
    cleaned, types = run.cleaned(dataset), dict(stored.dtypes)
    if cleaned is None:
        return run.spark.createDataFrame([], f"st_case int, year int, veh_no int, {LANDED_YEAR} int")
    return cleaned.select(*[F.col(c).try_cast(types[c]).alias(c) if c in types else F.col(c) for c in cleaned.columns]).distinct()


def supplied_columns(run: ReleaseIngest, dataset: str, stored: DataFrame, keys: Sequence[str]) -> dict[str, list[int]]:
    """Each cleaned column that can change, with the landed years whose file has it."""
    cleaned = run.cleaned(dataset)
    names = {} if cleaned is None else {c: [] for c in cleaned.columns if c in stored.columns and c not in {*keys, *CRASH, "id", "accident_id"}}
    for file in run.readable_files(dataset):
        for name, _ in standardize_plan(file.header, dataset):
            if name in names:
                names[name].append(file.year)
    return names


def compared(stored: DataFrame, released: DataFrame, keys: list[str], supplied: dict[str, list[int]]) -> DataFrame:
    """The stored rows that a release names, with its values, their old ones in ``old``, and ``changed``."""
    news = released.select(*keys, F.struct(LANDED_YEAR, *supplied).alias("new"))
    both = stored.join(news, keys)
    given = {c: F.col(f"new.{LANDED_YEAR}").isin(years) for c, years in supplied.items()}
    differs: list[Column] = [given[c] & ~F.col(c).eqNullSafe(F.col(f"new.{c}")) for c in supplied]
    return both.select(*[F.when(given[c], F.col(f"new.{c}")).otherwise(F.col(c)).alias(c) if c in given else F.col(c) for c in stored.columns],
                       F.struct(*[c for c in stored.columns]).alias("old"), reduce(Column.__or__, differs, F.lit(False)).alias("changed"))


def new_version(stored: DataFrame, matched: DataFrame, added: DataFrame) -> DataFrame:
    """The table with changed rows replaced and new ones appended."""
    changed = matched.where("changed").select(*stored.columns)
    added = added.select(*[F.col(c).cast(t) if c in added.columns else F.lit(None).cast(t).alias(c) for c, t in stored.dtypes])
    return stored.join(changed.select("id"), "id", "left_anti").select(*stored.columns).unionByName(changed).unionByName(added)


def _quarantined(table: str, rows: DataFrame, reason: str | Column) -> DataFrame:
    """Rows that change nothing, as JSON, with their table and the reason."""
    reason = F.lit(reason) if isinstance(reason, str) else reason
    return rows.select(F.lit(table).alias("table_name"), *CRASH, reason.alias("reason"), F.to_json(F.struct(*rows.columns)).alias("row"))


def restate_loaded_crashes(r: Restatement, run: ReleaseIngest) -> DataFrame:
    """Bring loaded crashes and vehicles up to date; one row per crash key that the releases hold.

    A known crash takes the values of every column that its own year's file has, nulls included.
    New crashes and vehicles are appended. Quarantined are: crashes with different rows in the
    releases or several in the table, their vehicles, and vehicles without a crash or number or
    with different rows. Nothing is deleted, and a second run changes nothing. Under ``work``: the
    new ``accident`` and ``vehicle`` tables, ``quarantine`` with reasons, and ``skipped`` files.
    """
    crashes = r.keep("released-crashes", released_rows(run, "accident", r.accident))
    vehicles = released_rows(run, "vehicle", r.vehicle)
    whole = F.col("st_case").isNotNull() & F.col("year").isNotNull()

    # Crashes: how often each key is released and stored decides its fate.
    named = crashes.select(*CRASH).union(vehicles.select(*CRASH))
    stored = (r.accident.join(named.where(whole).distinct(), CRASH, "left_semi").groupBy(*CRASH)
              .agg(F.count(F.lit(1)).alias("stored"), F.min("id").alias("stored_id")))
    released = crashes.where(whole).groupBy(*CRASH).agg(F.count(F.lit(1)).alias("released"))
    reason = F.when(F.col("released") > 1, "different rows in the releases").when(F.col("stored") > 1, "several rows in the table")
    keys = r.keep("crash-keys", released.join(stored, CRASH, "full").withColumn("reason", reason))
    good = crashes.join(keys.where("reason IS NULL"), CRASH)
    columns = supplied_columns(run, "accident", r.accident, CRASH)
    matched = r.keep("matched-crashes", compared(r.accident, good.where("stored IS NOT NULL"), CRASH, columns))
    added = r.keep("new-crashes", sequential_ids(good.where("stored IS NULL").drop("stored_id"), ["year", "st_case"], next_id(r.accident)))
    new_version(r.accident, matched, added).write.parquet(f"{r.work}/accident")

    # Vehicles follow their crash, which by now may be a new one.
    ids = keys.where("reason IS NOT NULL OR stored IS NOT NULL").select(*CRASH, "reason", F.col("stored_id").alias("accident_id")).unionByName(
        added.select(*CRASH, F.lit(None).cast("string").alias("reason"), F.col("id").alias("accident_id")))
    parented = r.keep("released-vehicles", vehicles.join(ids, CRASH, "left"))
    repeats = (parented.where("accident_id IS NOT NULL AND veh_no IS NOT NULL").groupBy(*VEHICLE)
               .agg(F.count(F.lit(1)).alias("n")).where("n > 1").withColumn("repeated", F.lit(True)))
    wrong = (F.when(F.col("reason").isNotNull(), F.concat(F.lit("its crash: "), F.col("reason")))
             .when(F.col("accident_id").isNull(), "no crash").when(F.col("veh_no").isNull(), "no vehicle number")
             .when(F.col("repeated"), "different rows in the releases"))
    judged = parented.join(repeats.drop("n"), VEHICLE, "left").withColumn("wrong", wrong).drop("reason", "repeated")
    fit = r.keep("good-vehicles", judged.where("wrong IS NULL").drop("wrong"))
    columns = supplied_columns(run, "vehicle", r.vehicle, VEHICLE)
    cars = r.keep("matched-vehicles", compared(r.vehicle, fit, VEHICLE, columns))
    fresh = r.keep("new-vehicles", sequential_ids(fit.join(cars.select(*VEHICLE), VEHICLE, "left_anti"), VEHICLE, next_id(r.vehicle)))
    new_version(r.vehicle, cars, fresh).write.parquet(f"{r.work}/vehicle")

    bad = crashes.join(keys.where("reason IS NOT NULL").select(*CRASH, "reason"), CRASH)
    quarantine = (_quarantined(ds.ACCIDENT, bad, F.col("reason")).unionByName(_quarantined(ds.ACCIDENT, crashes.where(~whole), "no whole key"))
                  .unionByName(_quarantined(ds.VEHICLE, judged.where("wrong IS NOT NULL"), F.col("wrong"))))
    quarantine.write.json(f"{r.work}/quarantine")
    save_skipped_files(run, f"{r.work}/skipped")

    per_crash = (cars.where("changed").select("accident_id", F.lit(0).alias("new")).union(fresh.select("accident_id", F.lit(1)))
                 .groupBy("accident_id").agg(F.sum("new").alias("vehicles_inserted"), F.count_if(F.col("new") == 0).alias("vehicles_updated")))
    status = F.when(F.col("changed"), "updated").otherwise("unchanged")
    known = matched.select(*CRASH, F.col("id").alias("accident_id"), status.alias("status"),
                           F.col("old.fatals").alias("fatals_before"), F.col("fatals").alias("fatals_after"))
    fatals = F.col("fatals") if "fatals" in added.columns else F.lit(None)
    new = added.select(*CRASH, F.col("id").alias("accident_id"), F.lit("inserted").alias("status"),
                       F.lit(None).cast("int").alias("fatals_before"), fatals.cast("int").alias("fatals_after"))
    held = keys.where("released IS NOT NULL AND reason IS NOT NULL").select(
        *CRASH, F.lit(None).cast("long").alias("accident_id"), F.lit("quarantined").alias("status"),
        F.lit(None).cast("int").alias("fatals_before"), F.lit(None).cast("int").alias("fatals_after"))
    return known.unionByName(new).unionByName(held).join(per_crash, "accident_id", "left").select(
        *CRASH, "status", "fatals_before", "fatals_after",
        *(F.coalesce(c, F.lit(0).cast("long")).alias(c) for c in ("vehicles_inserted", "vehicles_updated")))


def build_restate_loaded_crashes(spark: SparkSession, root: str) -> DataFrame:
    """Applies the restating releases under ``root`` to a new version of its tables."""
    tables, work = CrashTables(spark, root), scratch_path(spark, "restated")
    run = ReleaseIngest.start(spark, tables.restated_archives, f"{work}/landing")
    return restate_loaded_crashes(Restatement(spark, tables.accident, tables.vehicle, work), run)
