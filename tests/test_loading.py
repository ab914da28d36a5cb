"""Insert-only loading: against a brute-force replay of the rules, reruns and resumes."""

from __future__ import annotations

import tempfile
from collections import Counter

import pandas as pd
import pytest
from pyspark.sql import functions as F

from builders import car, crash, table
from conftest import data_root
from crashlens.plans.warehouse import (
    Warehouse,
    apply_staged_batch,
    batch_sequence,
    direct_load_vehicles,
    load_staged_batches,
)
from crashlens.streaming.staged import staged_stream, stream_staged_batches


def brute_force(acc: pd.DataFrame, veh: pd.DataFrame, ab: pd.DataFrame, vb: pd.DataFrame) -> list[tuple]:
    """Replay the load rules row by row in plain Python."""
    key_id = {}
    for r in acc.itertuples():
        if pd.notna(r.st_case) and pd.notna(r.year):
            key_id.setdefault((r.st_case, r.year), r.id)
    vkeys = {(r.accident_id, r.veh_no) for r in veh.itertuples()}
    order = (pd.concat([ab[["batch_id", "received_at"]], vb[["batch_id", "received_at"]]])
             .groupby("batch_id").received_at.min().reset_index().sort_values(["received_at", "batch_id"]))
    next_id = acc.id.max() + 1
    out = []
    for b in order.batch_id:
        part = ab[ab.batch_id == b]
        nulls = int(part.st_case.isna().sum() + part.year.isna().sum())
        new = Counter((r.st_case, r.year) for r in part.itertuples()
                      if pd.notna(r.st_case) and (r.st_case, r.year) not in key_id)
        if nulls or any(n >= 2 for n in new.values()):
            out.append((b, "accident", "rejected", len(part), 0, 0, 0))
        else:
            for k in sorted(new, key=lambda k: (k[1], k[0])):
                key_id[k] = next_id
                next_id += 1
            out.append((b, "accident", "loaded", len(part), len(new), len(part) - len(new), 0))
        part = vb[vb.batch_id == b]
        parented, orphans = [], 0
        for r in part.itertuples():
            k = (r.st_case, r.year)
            if pd.isna(r.st_case) or k not in key_id:
                orphans += 1
            else:
                parented.append((key_id[k], r.veh_no))
        nulls = sum(1 for p in parented if pd.isna(p[1]))
        new = Counter(p for p in parented if pd.notna(p[1]) and p not in vkeys)
        known = sum(1 for p in parented if pd.notna(p[1]) and p in vkeys)
        if nulls or any(n >= 2 for n in new.values()):
            out.append((b, "vehicle", "rejected", len(part), 0, 0, orphans))
        else:
            vkeys |= set(new)
            out.append((b, "vehicle", "loaded", len(part), len(new), known, orphans))
    return sorted(out)


def fresh_warehouse(spark, root):
    def t(name):
        return spark.read.parquet(f"{root}/{name}.parquet")

    wh = Warehouse.create(spark, tempfile.mkdtemp(prefix="wh-"), t("accident"), t("vehicle"))
    return wh, t("accident_batch"), t("vehicle_batch")


def outcome_rows(df) -> list[tuple]:
    return sorted(tuple(r) for r in df.collect())


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_load_matches_brute_force(spark, scale):
    root = data_root(scale)
    wh, ab, vb = fresh_warehouse(spark, root)
    got = outcome_rows(load_staged_batches(wh, ab, vb))
    tables = [pd.read_parquet(f"{root}/{n}.parquet")
              for n in ("accident", "vehicle", "accident_batch", "vehicle_batch")]
    assert got == brute_force(*tables)
    # Ids stay unique and every loaded vehicle has its crash.
    acc, veh = wh.table("accident"), wh.table("vehicle")
    assert acc.select("id").distinct().count() == acc.count()
    assert veh.select("id").distinct().count() == veh.count()
    assert veh.join(acc.select(F.col("id").alias("accident_id")), "accident_id", "left_anti").count() == 0
    # A rerun adds nothing and reports the same outcome.
    before = (acc.count(), veh.count())
    assert outcome_rows(load_staged_batches(wh, ab, vb)) == got
    assert (wh.table("accident").count(), wh.table("vehicle").count()) == before


def test_resume_after_stop_equals_full_run(spark):
    root = data_root("sf0.001")
    full, ab, vb = fresh_warehouse(spark, root)
    expected = outcome_rows(load_staged_batches(full, ab, vb))
    stopped, ab, vb = fresh_warehouse(spark, root)
    order = batch_sequence(ab, vb)
    first, second = order[0][0], order[1][0]
    apply_staged_batch(stopped, 0, first, ab.where(F.col("batch_id") == first),
                       vb.where(F.col("batch_id") == first))
    # A half-written later batch (rows written, ledger not) must stay invisible
    # and be replaced when the batch is applied again.
    stopped.write_unit("accident", f"batch-{second}", stopped.table("accident").limit(3))
    resumed = Warehouse(spark, stopped.root, stopped.bases)
    assert resumed.table("accident").count() == stopped.table("accident").count()
    assert outcome_rows(load_staged_batches(resumed, ab, vb)) == expected
    assert sorted(tuple(r) for r in resumed.table("accident").collect()) == \
        sorted(tuple(r) for r in full.table("accident").collect())


def test_stream_equals_batch_load(spark):
    root = data_root("sf0.001")
    batch_wh, ab, vb = fresh_warehouse(spark, root)
    expected = outcome_rows(load_staged_batches(batch_wh, ab, vb))
    stream_wh, _, _ = fresh_warehouse(spark, root)
    work = tempfile.mkdtemp(prefix="stream-")
    got = stream_staged_batches(stream_wh, staged_stream(spark, root, "accident_batch"),
                                staged_stream(spark, root, "vehicle_batch"), f"{work}/state", f"{work}/ckpt")
    assert outcome_rows(got) == expected
    assert sorted(tuple(r) for r in stream_wh.table("vehicle").collect()) == \
        sorted(tuple(r) for r in batch_wh.table("vehicle").collect())


def _batch(spark, name, rows, batch_id, when):
    full = [dict(r, batch_id=batch_id, received_at=when) for r in rows]
    return table(spark, name, full)


def test_known_keys_never_update_and_repeated_new_keys_reject(spark):
    import datetime as dt
    base = [crash(1, st_case=10, fatals=1)]
    wh = Warehouse.create(spark, tempfile.mkdtemp(prefix="wh-"), table(spark, "accident", base),
                          table(spark, "vehicle", [car(1, 1, st_case=10, veh_no=1)]))
    t1, t2 = dt.datetime(2024, 1, 1), dt.datetime(2024, 2, 1)
    known_changed = [dict(crash(0, st_case=10, fatals=5), id=None)]
    repeated_new = [dict(crash(0, st_case=11), id=None), dict(crash(0, st_case=11, fatals=3), id=None)]
    ab = _batch(spark, "accident_batch", known_changed, 1, t1).unionByName(
        _batch(spark, "accident_batch", repeated_new, 2, t2))
    vb = _batch(spark, "vehicle_batch", [dict(car(0, 0, st_case=11, veh_no=1), id=None)], 2, t2)
    got = outcome_rows(load_staged_batches(wh, ab, vb))
    assert got == [(1, "accident", "loaded", 1, 0, 1, 0), (1, "vehicle", "loaded", 0, 0, 0, 0),
                   (2, "accident", "rejected", 2, 0, 0, 0), (2, "vehicle", "loaded", 1, 0, 0, 1)]
    assert [r.fatals for r in wh.table("accident").collect()] == [1]


def test_direct_load_refuses_orphans_and_accepts_clean_stage(spark):
    import datetime as dt
    acc = table(spark, "accident", [crash(1, st_case=10)])
    veh = table(spark, "vehicle", [car(1, 1, st_case=10, veh_no=1, vin="A")])
    when = dt.datetime(2024, 1, 1)
    good = _batch(spark, "vehicle_batch", [dict(car(0, 0, st_case=10, veh_no=2, vin="B"), id=None),
                                           dict(car(0, 0, st_case=10, veh_no=3, vin="A"), id=None)], 1, when)
    wh = Warehouse.create(spark, tempfile.mkdtemp(prefix="wh-"), acc, veh)
    assert tuple(direct_load_vehicles(wh, good).first()) == (2, 0, 1, "loaded")
    assert sorted(r.vin for r in wh.table("vehicle").collect()) == ["A", "B"]
    orphan = _batch(spark, "vehicle_batch", [dict(car(0, 0, st_case=99, veh_no=1, vin="C"), id=None)], 2, when)
    wh2 = Warehouse.create(spark, tempfile.mkdtemp(prefix="wh-"), acc, veh)
    assert tuple(direct_load_vehicles(wh2, good.unionByName(orphan)).first()) == (3, 1, 0, "rejected")
    assert wh2.table("vehicle").count() == 1


def test_stream_stop_and_restart_equals_batch_load(spark):
    """Batches arrive as separate files; the stream stops half-way and restarts."""
    root = data_root("sf0.001")
    batch_wh, ab, vb = fresh_warehouse(spark, root)
    expected = outcome_rows(load_staged_batches(batch_wh, ab, vb))
    order = [b for b, _ in batch_sequence(ab, vb)]
    drop = tempfile.mkdtemp(prefix="arrivals-")

    def deliver(batch_ids):
        for b in batch_ids:
            ab.where(F.col("batch_id") == b).coalesce(1).write.parquet(f"{drop}/accident/b{b}")
            vb.where(F.col("batch_id") == b).coalesce(1).write.parquet(f"{drop}/vehicle/b{b}")

    def streams():
        return [spark.readStream.schema(df.schema).option("recursiveFileLookup", True)
                .option("maxFilesPerTrigger", 1).parquet(f"{drop}/{name}")
                for name, df in (("accident", ab), ("vehicle", vb))]

    work = tempfile.mkdtemp(prefix="stream-")
    first, _, _ = fresh_warehouse(spark, root)
    deliver(order[:1])
    stream_staged_batches(first, *streams(), f"{work}/state", f"{work}/ckpt", input_complete=False)
    # Nothing later has arrived, so the first batch is not applied yet.
    assert first.committed_units() == set()
    deliver(order[1:])
    restarted = Warehouse(spark, first.root, first.bases)
    got = stream_staged_batches(restarted, *streams(), f"{work}/state", f"{work}/ckpt")
    assert outcome_rows(got) == expected
    assert sorted(tuple(r) for r in restarted.table("vehicle").collect()) == \
        sorted(tuple(r) for r in batch_wh.table("vehicle").collect())


def test_direct_loads_in_separate_sessions_keep_all_rows_and_ids_apart(spark):
    """Two made-up deliveries, each loaded by a warehouse object of its own; the second twice."""
    import datetime as dt
    acc = table(spark, "accident", [crash(1, st_case=10)])
    veh = table(spark, "vehicle", [car(1, 1, st_case=10, veh_no=1, vin="A")])
    wh = Warehouse.create(spark, tempfile.mkdtemp(prefix="wh-"), acc, veh)
    for number, vin in enumerate("BCC", 2):
        stage = _batch(spark, "vehicle_batch", [dict(car(0, 0, st_case=10, veh_no=2, vin=vin), id=None)], number,
                       dt.datetime(2024, 1, number))
        direct_load_vehicles(Warehouse(spark, wh.root, wh.bases), stage)
    rows = Warehouse(spark, wh.root, wh.bases).table("vehicle").collect()
    assert sorted(r.vin for r in rows) == ["A", "B", "C"]
    assert len({r.id for r in rows}) == 3


def test_stream_over_tables_of_several_files_equals_batch_load(spark):
    """Both staged tables are folders whose part files mix batches."""
    from crashlens.streaming.staged import staged_stream

    root = data_root("sf0.001")
    batch_wh, ab, vb = fresh_warehouse(spark, root)
    expected = outcome_rows(load_staged_batches(batch_wh, ab, vb))
    folder = tempfile.mkdtemp(prefix="staged-")
    ab.repartition(3).write.parquet(f"{folder}/accident_batch.parquet")
    vb.repartition(5).write.parquet(f"{folder}/vehicle_batch.parquet")
    wh, _, _ = fresh_warehouse(spark, root)
    work = tempfile.mkdtemp(prefix="stream-")
    streams = [staged_stream(spark, folder, name, 1) for name in ("accident_batch", "vehicle_batch")]
    assert outcome_rows(stream_staged_batches(wh, *streams, f"{work}/state", f"{work}/ckpt")) == expected
