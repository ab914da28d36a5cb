"""Crash hotspots against comparing all pairs of crashes. The added places are made up."""

from __future__ import annotations

import math
import random

import pytest

from builders import crash, table
from conftest import data_root
from crashlens.plans.hotspots import crash_hotspots


def distance_km(a, b) -> float:
    (lat, lon), (lat2, lon2) = (tuple(map(math.radians, p)) for p in (a, b))
    h = math.sin((lat2 - lat) / 2) ** 2 + math.cos(lat) * math.cos(lat2) * math.sin((lon2 - lon) / 2) ** 2
    return 2 * 6371.0088 * math.asin(min(1, math.sqrt(h)))


def plain_groups(points: dict[int, tuple], radius: float, least: int) -> dict[int, int]:
    ids, group = sorted(points), {i: i for i in points}

    def top(i):
        while group[i] != i:
            i = group[i]
        return i

    for n, i in enumerate(ids):
        for j in ids[n + 1:]:
            if abs(points[i][0] - points[j][0]) * 111 <= radius + 1 and distance_km(points[i], points[j]) <= radius:
                a, b = sorted((top(i), top(j)))
                group[b] = a
    sizes = {}
    for i in ids:
        sizes[top(i)] = sizes.get(top(i), 0) + 1
    return {i: n for i, n in sizes.items() if n >= least}


@pytest.mark.parametrize("radius", [1, 25])
def test_given_crashes(spark, radius):
    accident = spark.read.parquet(f"{data_root('sf0.001')}/accident.parquet")
    points = {r.id: (r.latitude, r.longitud) for r in accident.collect() if r.latitude is not None and r.longitud is not None
              and abs(r.latitude) <= 90 and abs(r.longitud) <= 180}
    assert {r.hotspot_id: r.crashes for r in crash_hotspots(accident, radius, 2).collect()} == plain_groups(points, radius, 2)


def test_borders_chains_poles_and_one_crowded_place(spark):
    rng = random.Random(4)
    places = [(10 + i * 0.008, 20.0) for i in range(40)]  # a chain of 0.89 km steps
    places += [(0.001, 180.0), (0.0, -179.999), (-0.001, 179.999)]  # across the date line
    places += [(89.9999, lon) for lon in (-170.0, -50.0, 60.0, 170.0)]  # around the pole
    places += [(50.0, 8.0)] * 300 + [(50.0 + rng.uniform(-0.02, 0.02), 8.0 + rng.uniform(-0.02, 0.02)) for _ in range(150)]
    places += [(77.7777, 777.7777), (None, 3.0), (88.8888, 888.8888)]
    rows = [crash(i, latitude=lat, longitud=lon, fatals=None if i % 2 else 1, year=2000 + i % 7) for i, (lat, lon) in enumerate(places, 1)]
    got = {r.hotspot_id: r for r in crash_hotspots(table(spark, "accident", rows)).collect()}
    points = {i: p for i, p in enumerate(places, 1) if None not in p and abs(p[1]) <= 180}
    assert {i: r.crashes for i, r in got.items()} == plain_groups(points, 1, 3)
    assert (got[1].crashes, got[1].fatalities, got[1].first_year, got[1].last_year) == (40, 20, 2000, 2006)
    assert got[1].latitude == pytest.approx(10 + 39 * 0.004) and got[1].longitud == pytest.approx(20)
    assert crash_hotspots(table(spark, "accident", [])).count() == 0


def test_cells_whose_first_crashes_are_far_apart(spark):
    places = [(10.0, 20.0), (10.0, 20.0044), (10.0, 20.0176), (10.0, 20.0132), (10.0, 20.05), (10.0, 20.0625)]
    accident = table(spark, "accident", [crash(i, latitude=lat, longitud=lon) for i, (lat, lon) in enumerate(places, 1)])
    points = dict(enumerate(places, 1))
    for radius in (0.9, 1, 1.2, 1.5, 3, 4):
        assert {r.hotspot_id: r.crashes for r in crash_hotspots(accident, radius, 1).collect()} == plain_groups(points, radius, 1)
