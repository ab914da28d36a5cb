"""The code book of the release files: what each number code means, and since when."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.functions import label_key
from crashlens.plans.ingest import ReleaseIngest, ingest_for, landed_year, save_skipped_files
from crashlens.sources.landed_csv import group_by_header, missing_to_null, read_header_group

PAIR = "dataset string, column_name string, code string, label string, lines long, first_year int, last_year int"


def code_pairs(run: ReleaseIngest, dataset: str) -> DataFrame | None:
    """How often each code stands beside each label, per column with both and landed year."""
    parts = []
    for files in group_by_header(run.readable_files(dataset)):
        places = {name: f"_c{i}" for i, name in enumerate(files[0].header)}
        pairs = [F.struct(F.lit(name).alias("column_name"), missing_to_null(place).alias("code"),
                          label_key(missing_to_null(places[f"{name}name"])).alias("label"))
                 for name, place in places.items() if f"{name}name" in places]
        if pairs:
            rows = read_header_group(run.spark, files).select(landed_year().alias("year"), F.explode(F.array(*pairs)).alias("pair"))
            parts.append(rows.select("year", "pair.*").where("code IS NOT NULL AND label IS NOT NULL")
                         .groupBy("year", "column_name", "code", "label").agg(F.count(F.lit(1)).alias("lines")))
    return reduce(DataFrame.union, parts).withColumn("dataset", F.lit(dataset)) if parts else None


def release_code_book(run: ReleaseIngest) -> DataFrame:
    """One row per code and label that occur together, with their years and how many others either has.

    Codes compare as text, labels without regard to case and trailing spaces.
    """
    parts = [part for part in (code_pairs(run, dataset) for dataset in ("accident", "vehicle")) if part is not None]
    if not parts:
        return run.spark.createDataFrame([], f"{PAIR}, labels_of_code long, codes_of_label long")
    column = ["dataset", "column_name"]
    book = reduce(DataFrame.unionByName, parts).groupBy(*column, "code", "label").agg(
        F.sum("lines").alias("lines"), F.min("year").alias("first_year"), F.max("year").alias("last_year"))
    labels = book.groupBy(*column, "code").agg(F.count(F.lit(1)).alias("labels_of_code"))
    codes = book.groupBy(*column, "label").agg(F.count(F.lit(1)).alias("codes_of_label"))
    return book.join(labels, [*column, "code"]).join(codes, [*column, "label"]).select(
        *column, "code", "label", "lines", "first_year", "last_year", "labels_of_code", "codes_of_label")


def build_release_code_book(spark: SparkSession, root: str) -> DataFrame:
    run = ingest_for(spark, root)
    save_skipped_files(run)
    return release_code_book(run)
