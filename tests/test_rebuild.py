"""A warehouse built from archives alone, against plain counts of the cleaned rows."""

from __future__ import annotations

import tempfile

import pandas as pd

from conftest import data_root
from crashlens.plans.ingest import LANDED_YEAR, ReleaseIngest
from crashlens.plans.rebuild import rebuild_warehouse_from_releases
from crashlens.sources.tables import CrashTables


def plain_summary(crashes: pd.DataFrame, vehicles: pd.DataFrame) -> dict:
    """Per crash year: crashes, vehicles, fatalities over joined rows and drinking crashes, by the loading rules."""
    stored, cars = {}, {}
    for year in sorted({*crashes[LANDED_YEAR], *vehicles[LANDED_YEAR]}):
        part = crashes[crashes[LANDED_YEAR] == year].drop_duplicates()
        keys = list(zip(part.st_case, part.year))
        if len({*keys} - {*stored}) == len([k for k in keys if k not in stored]):
            stored |= {k: f for k, f in zip(keys, part.fatals) if k not in stored}
        part = vehicles[vehicles[LANDED_YEAR] == year].drop_duplicates()
        part = [(r.st_case, r.year, r.veh_no, r.dr_drink) for r in part.itertuples() if (r.st_case, r.year) in stored]
        new = [r for r in part if r[:3] not in cars]
        if len({r[:3] for r in new}) == len(new):
            cars |= {r[:3]: r[3] for r in new}
    out = {}
    for (case, year), fatals in stored.items():
        own = [drink for key, drink in cars.items() if key[:2] == (case, year)]
        row = out.setdefault(int(year), [0, 0, 0, 0])
        row[0] += 1
        row[1] += len(own)
        row[2] += int(fatals or 0) * max(1, len(own))
        row[3] += any((drink or "").strip().lower() == "yes" for drink in own)
    return {year: tuple(row) for year, row in out.items()}


def test_rebuilt_summary_counts_what_the_archives_hold(spark):
    archives = CrashTables(spark, data_root("sf0.001")).crash_archives
    target = tempfile.mkdtemp(prefix="rebuilt-")
    rebuild_warehouse_from_releases(spark, archives, target)
    summary = spark.read.parquet(f"{target}/models/mrt_annual_fatality_summary")
    got = {r.accident_year: (r.total_accidents, r.total_vehicles, r.total_fatalities, r.alcohol_accidents) for r in summary.collect()}
    run = ReleaseIngest.start(spark, archives, tempfile.mkdtemp(prefix="landing-"))
    assert got == plain_summary(run.cleaned("accident").toPandas(), run.cleaned("vehicle").toPandas())
    assert spark.read.json(f"{target}/snapshots/skipped").count() > 0
    assert spark.read.json(f"{target}/years").count() == archives.select("year").distinct().count()
    assert spark.read.json(f"{target}/model_tests").count() == 7
