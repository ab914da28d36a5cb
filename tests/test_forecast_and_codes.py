"""Death forecasts and the code book of the releases."""

from __future__ import annotations

import csv
import io
import zipfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from builders import crash, table
from conftest import data_root
from crashlens.datasets import MISSING_TOKENS
from crashlens.plans.code_book import release_code_book
from crashlens.plans.forecast import forecast_state_fatalities
from crashlens.plans.ingest import ReleaseIngest
from crashlens.sources.tables import CrashTables


def test_forecast_beats_repeating_last_year_and_ignores_held_out_deaths(spark):
    accident = CrashTables(spark, data_root("sf0.1")).accident
    rows = forecast_state_fatalities(accident).collect()
    latest = max(r.year for r in rows) - 1
    before = {(r.key, r.month): r.deaths for r in accident.where(F.col("year") == latest - 1).groupBy(
        F.lower(F.rtrim("state")).alias("key"), "month").agg(F.sum("fatals").alias("deaths")).collect()}
    test = [r for r in rows if r.held_out]
    assert len(test) * 2 == len(rows) == len({(r.state, r.year, r.month) for r in rows})
    error = sum((r.actual - r.forecast) ** 2 for r in test)
    repeated = sum((r.actual - (before.get((r.state.lower().rstrip(), r.month)) or 0)) ** 2 for r in test)
    assert sum(r.actual for r in test) >= 1_000 and error <= 0.75 * repeated
    doubled = accident.withColumn("fatals", F.when(F.col("year") == latest, 9).otherwise(F.col("fatals")))
    again = {(r.state, r.month): r.forecast for r in forecast_state_fatalities(doubled).collect() if r.held_out}
    assert again == pytest.approx({(r.state, r.month): r.forecast for r in test})


def test_forecast_of_few_rows(spark):
    assert forecast_state_fatalities(table(spark, "accident", [])).count() == 0
    one = forecast_state_fatalities(table(spark, "accident", [crash(1, fatals=None)])).collect()
    assert len(one) == 24 and all(r.forecast == 0 for r in one)


def test_code_book_equals_plain_reading(spark):
    archives = CrashTables(spark, data_root("sf0.001")).crash_archives
    run = ReleaseIngest.start(spark, archives)
    landed = {(r.archive_name, r.dataset): r.member for r in run.members().where("status = 'landed'").collect()}
    pairs, years = Counter(), {}
    for row in archives.collect():
        for dataset in ("accident", "vehicle"):
            if (row.archive_name, dataset) in landed:
                text = zipfile.ZipFile(io.BytesIO(row.content)).read(landed[row.archive_name, dataset])
                header, *lines = csv.reader(io.StringIO(text.removeprefix(b"\xef\xbb\xbf").decode("latin-1")))
                header, lines = [h.strip().lower() for h in header], list(lines)
                if any(len(line) > len(header) for line in lines):
                    continue
                for line in lines:
                    values = {k: None if v in MISSING_TOKENS else v for k, v in zip(header, line)}
                    for name, code in values.items():
                        label = values.get(f"{name}name")
                        if code is not None and label is not None:
                            key = dataset, name, code, label.rstrip(" ").lower()
                            pairs[key] += 1
                            years.setdefault(key, set()).add(row.year)
    labels, codes = Counter(k[:3] for k in pairs), Counter((k[0], k[1], k[3]) for k in pairs)
    want = {(*k, n, min(years[k]), max(years[k]), labels[k[:3]], codes[k[0], k[1], k[3]]) for k, n in pairs.items()}
    assert {tuple(r) for r in release_code_book(run).collect()} == want
