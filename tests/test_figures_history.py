"""Yearly figures after each staged batch, against computing the summary anew after every batch."""

from __future__ import annotations

import tempfile
from datetime import datetime

import pytest

from builders import car, crash, table
from conftest import data_root, rows_of, same_rows
from crashlens.plans.figures_history import FIGURES, published_figures_history
from crashlens.plans.marts import mrt_annual_fatality_summary
from crashlens.plans.staging import stg_accident, stg_vehicle
from crashlens.plans.warehouse import Warehouse, apply_staged_batch, batch_sequence


def summary(wh) -> dict[int, tuple]:
    rows = mrt_annual_fatality_summary(stg_accident(wh.table("accident")), stg_vehicle(wh.table("vehicle"))).collect()
    return {r.accident_year: tuple(r[f] for f in FIGURES) for r in rows}


def check(spark, accident, vehicle, accident_batch, vehicle_batch) -> list[tuple]:
    plain = Warehouse.create(spark, tempfile.mkdtemp(prefix="wh-"), accident, vehicle)
    before, expected = summary(plain), []
    for seq, (batch_id, _) in enumerate(batch_sequence(accident_batch, vehicle_batch)):
        apply_staged_batch(plain, seq, batch_id, *(t.where(t.batch_id == batch_id) for t in (accident_batch, vehicle_batch)))
        after = summary(plain)
        expected += [(batch_id, seq + 1, year, *figures, *((before[year][3], before[year][4]) if year in before else (None, None)))
                     for year, figures in after.items() if before.get(year) != figures]
        before = after
    wh = Warehouse.create(spark, tempfile.mkdtemp(prefix="wh-"), accident, vehicle)
    got = rows_of(published_figures_history(wh, accident_batch, vehicle_batch, tempfile.mkdtemp(prefix="models-")))
    assert same_rows(got, expected)
    published = {r.accident_year: tuple(r[f] for f in FIGURES) for r in spark.table("mrt_annual_fatality_summary").collect()}
    assert published == before
    return got


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_given_batches(spark, scale):
    def read(name):
        return spark.read.parquet(f"{data_root(scale)}/{name}.parquet")

    assert check(spark, *map(read, ("accident", "vehicle", "accident_batch", "vehicle_batch")))


def test_later_vehicles_new_years_and_rejected_batches(spark):
    def staged(batch, row, **values):
        return {**row, "batch_id": batch, "received_at": datetime(2023, 1, batch), **values}

    accident = table(spark, "accident", [crash(1, fatals=3), crash(2, fatals=None, year=2021), crash(3, fatals=2, sch_bus="Yes")])
    vehicle = table(spark, "vehicle", [car(1, 1), car(2, 1, dr_drink="Yes", deaths=1)])
    crashes = [staged(1, crash(50, year=2024, fatals=None)), staged(2, crash(60)), staged(2, crash(60)), staged(4, crash(1, fatals=9))]
    cars = [staged(1, car(1, 3)), staged(3, car(2, 3, dr_drink="Yes", deaths=2)), staged(3, car(3, 3)), staged(4, car(7, 50, year=2024, deaths=1)),
            staged(5, car(1, 2, year=2021))]
    got = check(spark, accident, vehicle, table(spark, "accident_batch", crashes), table(spark, "vehicle_batch", cars))
    assert sorted((r[0], r[1], r[2]) for r in got) == [(1, 1, 2022), (1, 1, 2024), (3, 3, 2022), (4, 4, 2024), (5, 5, 2021)]
