"""Corrections by later releases: given ones against a plain replay, and reruns."""

from __future__ import annotations

import tempfile
from collections import defaultdict

import pytest

from conftest import data_root
from crashlens.plans.ingest import LANDED_YEAR, ReleaseIngest, standardize_plan
from crashlens.plans.restate import Restatement, restate_loaded_crashes
from crashlens.sources.tables import CrashTables


def number(value, kind):
    if value is None or kind == "string":
        return value
    try:
        return float(value) if kind == "double" else int(value)
    except ValueError:
        return None


def plain_restatement(run, accident, vehicle):
    """(status, fatals before and after, vehicles added and changed) per crash key, row by row."""
    supply = {(d, f.year): {n for n, _ in standardize_plan(f.header, d)} for d in ("accident", "vehicle") for f in run.readable_files(d)}
    released = {}
    for dataset, stored in (("accident", accident), ("vehicle", vehicle)):
        types, rows = dict(stored.dtypes), set()
        for row in run.cleaned(dataset).collect():
            rows.add(tuple((k, number(v, types.get(k))) for k, v in row.asDict().items()))
        released[dataset] = [dict(r) for r in rows]
    crashes, news, cars = defaultdict(list), defaultdict(list), defaultdict(list)
    for row in accident.collect():
        crashes[row.st_case, row.year].append(row.asDict())
    for row in released["accident"]:
        news[row["st_case"], row["year"]].append(row)
    out, blocked = {}, {k for k, v in crashes.items() if len(v) > 1}
    for key, rows in news.items():
        if None in key:
            continue
        if len(rows) > 1 or key in blocked:
            blocked.add(key)
            out[key] = ["quarantined", None, None, 0, 0]
        elif key not in crashes:
            crashes[key] = [{"id": ("new", key)}]
            out[key] = ["inserted", None, rows[0]["fatals"], 0, 0]
        else:
            old, new = crashes[key][0], rows[0]
            names = [c for c in new if c in old and c not in ("st_case", "year") and c in supply["accident", new[LANDED_YEAR]]]
            changed = any(old[c] != new[c] for c in names)
            out[key] = ["updated" if changed else "unchanged", old["fatals"], new["fatals"] if "fatals" in names else old["fatals"], 0, 0]
    stored = {(r.accident_id, r.veh_no): r.asDict() for r in vehicle.collect()}
    for row in released["vehicle"]:
        key = row["st_case"], row["year"]
        if key in crashes and key not in blocked and row["veh_no"] is not None:
            cars[crashes[key][0]["id"], row["veh_no"]].append((key, row))
    for car, rows in cars.items():
        key, new = rows[0]
        if len(rows) == 1 and key in out:
            if car not in stored:
                out[key][3] += 1
            else:
                names = [c for c in new if c in stored[car] and c not in ("st_case", "year", "veh_no") and c in supply["vehicle", new[LANDED_YEAR]]]
                out[key][4] += any(stored[car][c] != new[c] for c in names)
    return {key: tuple(row) for key, row in out.items()}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_equals_plain_restatement_and_rerun_changes_nothing(spark, scale):
    tables, work = CrashTables(spark, data_root(scale)), tempfile.mkdtemp(prefix="restated-")
    run = ReleaseIngest.start(spark, tables.restated_archives, f"{work}/landing")
    first = Restatement(spark, tables.accident, tables.vehicle, f"{work}/first")
    got = {(r[0], r[1]): tuple(r[2:]) for r in restate_loaded_crashes(first, run).collect()}
    assert got == plain_restatement(run, tables.accident, tables.vehicle)
    assert {"inserted", "updated", "unchanged", "quarantined"} >= {row[0] for row in got.values()} >= {"inserted", "updated"}
    accident, vehicle = (spark.read.parquet(f"{work}/first/{name}") for name in ("accident", "vehicle"))
    assert accident.count() == tables.accident.count() + sum(row[0] == "inserted" for row in got.values())
    assert accident.select("id").distinct().count() == tables.accident.select("id").distinct().count() + sum(r[0] == "inserted" for r in got.values())
    again = restate_loaded_crashes(Restatement(spark, accident, vehicle, f"{work}/again"), run)
    assert {tuple(r) for r in again.select("status", "vehicles_inserted", "vehicles_updated").distinct().collect()} <= {
        ("unchanged", 0, 0), ("quarantined", 0, 0)}
    assert spark.read.json(f"{work}/first/quarantine").where("reason IS NULL").count() == 0
