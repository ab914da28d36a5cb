"""Running counts over staged crash batches that arrive as separate files, across a restart."""

from __future__ import annotations

import tempfile

import pandas as pd
from pyspark.sql import functions as F

from conftest import data_root
from crashlens.streaming.staged import stream_crash_counts_by_year


def test_running_counts_survive_a_restart(spark):
    root = data_root("odd")
    batches = spark.read.parquet(f"{root}/accident_batch.parquet")
    ids = sorted(r.batch_id for r in batches.select("batch_id").distinct().collect())
    drop, work = tempfile.mkdtemp(prefix="arrivals-"), tempfile.mkdtemp(prefix="counts-")

    def deliver(batch_ids):
        for b in batch_ids:
            batches.where(F.col("batch_id") == b).coalesce(1).write.parquet(f"{drop}/b{b}")

    def run():
        stream = (spark.readStream.schema(batches.schema).option("recursiveFileLookup", True)
                  .option("maxFilesPerTrigger", 1).parquet(drop))
        return stream_crash_counts_by_year(spark, stream, f"{work}/state", f"{work}/ckpt")

    deliver(ids[:1])
    first = {r.year: r.rows_received for r in run().collect()}
    deliver(ids[1:])
    final = {r.year: (r.rows_received, r.distinct_cases, r.null_key_rows) for r in run().collect()}

    pdf = pd.read_parquet(f"{root}/accident_batch.parquet")
    head = pdf[pdf.batch_id == ids[0]]
    assert first == head.groupby("year").size().to_dict()
    expected = {y: (len(g), g.st_case.dropna().nunique(), int(g.st_case.isna().sum()))
                for y, g in pdf.groupby("year")}
    assert final == expected
