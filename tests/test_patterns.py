"""Common combinations of circumstances against counting all combinations of every crash."""

from __future__ import annotations

from collections import Counter
from fractions import Fraction
from itertools import combinations

import pytest

from builders import car, crash, table
from conftest import data_root
from crashlens.plans.patterns import CRASH_CIRCUMSTANCES, NO_CIRCUMSTANCE, VEHICLE_CIRCUMSTANCES, common_sets, deadly_crash_patterns, like_crashes


def plain_patterns(accident, vehicle, share: str) -> dict[tuple, tuple]:
    def texts(row, columns):
        values = {c: row[c].lower().rstrip(" ") for c in columns if row[c] is not None}
        return {f"{c}={v}" for c, v in values.items() if v not in NO_CIRCUMSTANCE}

    of = {}
    for r in vehicle.select("accident_id", *VEHICLE_CIRCUMSTANCES).collect():
        of.setdefault(r.accident_id, set()).update(texts(r, VEHICLE_CIRCUMSTANCES))
    crashes = [(texts(r, CRASH_CIRCUMSTANCES) | of.get(r.id, set()), r.fatals >= 2)
               for r in accident.select("id", "fatals", *CRASH_CIRCUMSTANCES).collect() if r.fatals is not None]
    least = Fraction(share) * len(crashes)
    single = Counter(i for items, _ in crashes for i in items)
    counts, deadly = Counter(), Counter()
    for items, died in crashes:
        items = sorted(i for i in items if single[i] >= least)
        for size in range(1, len(items) + 1):
            for part in combinations(items, size):
                counts[part] += 1
                deadly[part] += died
    shares = {s: deadly[s] / n for s, n in counts.items() if n >= least}
    return {s: (counts[s], deadly[s], share, max((shares[s[:i] + s[i + 1:]] for i in range(len(s))), default=None) if len(s) > 1 else None)
            for s, share in shares.items()}


def found(accident, vehicle, share: str) -> dict[tuple, tuple]:
    rows = deadly_crash_patterns(accident, vehicle, share).collect()
    result = {tuple(r.circumstances): (r.crashes, r.deadly_crashes, r.deadly_share, r.best_part_share) for r in rows}
    assert len(result) == len(rows)
    return result


@pytest.mark.parametrize("scale, share", [("sf0.001", "0.02"), ("odd", "0.05")])
def test_given_crashes(spark, scale, share):
    accident, vehicle = (spark.read.parquet(f"{data_root(scale)}/{name}.parquet") for name in ("accident", "vehicle"))
    assert found(accident, vehicle, share) == plain_patterns(accident, vehicle, share)


def test_limit_is_exact_and_placeholders_give_nothing(spark):
    rows = [crash(i, weather="Rain " if i <= 7 else "Unknown", lgt_cond="Dark" if i <= 6 else None, fatals=1 + i % 2) for i in range(1, 351)]
    rows.append(crash(999, weather="Snow", fatals=None))
    cars = [car(1, 1, dr_drink="Yes"), car(2, 1, dr_drink="no"), car(3, 2, dr_drink="NO"), {**car(4, 0, dr_drink="Yes"), "accident_id": None}]
    accident, vehicle = table(spark, "accident", rows), table(spark, "vehicle", cars)
    assert found(accident, vehicle, "0.02") == {("weather=rain",): (7, 4, 4 / 7, None)}
    assert found(accident, vehicle, "0.002") == plain_patterns(accident, vehicle, "0.002")


def test_no_crashes(spark):
    assert found(table(spark, "accident", []), table(spark, "vehicle", []), "0.02") == {}
    assert found(table(spark, "accident", [crash(1)]), table(spark, "vehicle", []), "0.02") == {}


def test_crashes_of_one_kind_are_counted_as_one_row(spark):
    """However many crashes there are, combinations are looked for in their different kinds only."""
    crashes = spark.range(5000).selectExpr("id % 10 = 0 deadly", "array('a=1', concat('b=', id % 2), concat('c=', id)) items")
    items, alike = like_crashes(crashes, 100)
    assert items == ["b=0", "b=1", "a=1"]
    assert sorted(map(tuple, alike.collect())) == [([1, 3], 2500, 500), ([2, 3], 2500, 0)]
    assert sorted(map(tuple, common_sets(crashes, 2500).collect())) == [
        (["a=1"], 5000, 500), (["a=1", "b=0"], 2500, 500), (["a=1", "b=1"], 2500, 0), (["b=0"], 2500, 500), (["b=1"], 2500, 0)]
