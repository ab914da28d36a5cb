"""Maintenance, refresh and estimate jobs checked against direct counts of the inputs."""

from __future__ import annotations

import tempfile

import pandas as pd
from pyspark.sql import functions as F

from conftest import data_root
from crashlens.plans import approximate, lookups, maintenance, refresh
from crashlens.plans.intermediate import staged
from crashlens.plans.marts import mrt_top_states


def tables(spark, scale):
    root = data_root(scale)
    return (spark.read.parquet(f"{root}/accident.parquet"), spark.read.parquet(f"{root}/vehicle.parquet"),
            pd.read_parquet(f"{root}/accident.parquet"), pd.read_parquet(f"{root}/vehicle.parquet"))


def test_cascade_delete_removes_children_by_parent(spark):
    accident, vehicle, acc, veh = tables(spark, "odd")
    out = tempfile.mkdtemp(prefix="cascade-") + "/snap"
    got = {r.table_name: tuple(r)[1:] for r in
           maintenance.cascade_delete_crashes(accident, vehicle, out, years=[2015, 2016]).collect()}
    doomed = set(acc.loc[acc.year.isin([2015, 2016]), "id"])
    kept_vehicles = veh[~veh.accident_id.isin(doomed)]
    assert got["accident"] == (len(acc), len(doomed), len(acc) - len(doomed))
    assert got["vehicle"] == (len(veh), len(veh) - len(kept_vehicles), len(kept_vehicles))
    written = spark.read.parquet(f"{out}/vehicle")
    assert written.join(spark.read.parquet(f"{out}/accident").select(F.col("id").alias("accident_id")),
                        "accident_id", "left_anti").where(F.col("accident_id").isin(list(doomed))).count() == 0


def test_cluster_by_year_keeps_rows_and_orders_cases(spark):
    accident, vehicle, acc, veh = tables(spark, "sf0.01")
    out = tempfile.mkdtemp(prefix="cluster-") + "/snap"
    got = {(r.table_name, r.year): r.rows for r in
           maintenance.cluster_warehouse_by_year(accident, vehicle, out).collect()}
    expected = {("accident", y): n for y, n in acc.groupby("year").size().items()}
    expected |= {("vehicle", y): n for y, n in veh.groupby("year").size().items()}
    assert got == expected
    rewritten = spark.read.parquet(f"{out}/accident")
    assert sorted(tuple(r) for r in rewritten.select("id", "st_case").collect()) == \
        sorted(zip(acc.id, acc.st_case))
    # Within every written file, case numbers ascend.
    per_file = (rewritten.withColumn("f", F.input_file_name())
                .groupBy("f").agg(F.collect_list("st_case").alias("cases")).collect())
    assert all(r.cases == sorted(r.cases) for r in per_file)


def test_bootstrap_leaves_existing_tables_alone(spark):
    types = spark.createDataFrame([("accident", "st_case", "int"), ("accident", "state", "string"),
                                   ("vehicle", "veh_no", "int")], "dataset string, column_name string, data_type string")
    catalog = tempfile.mkdtemp(prefix="catalog-")
    first = {r.table_name: (r.column_count, r.created) for r in
             maintenance.bootstrap_warehouse_tables(spark, types, catalog).collect()}
    assert first == {"accident": (3, True), "vehicle": (3, True), "accident_stage": (2, True),
                     "vehicle_stage": (1, True)}
    wider = types.union(spark.createDataFrame([("accident", "city", "string")], types.schema))
    second = {r.table_name: (r.column_count, r.created) for r in
              maintenance.bootstrap_warehouse_tables(spark, wider, catalog).collect()}
    assert second == {k: (v[0], False) for k, v in first.items()}


def test_refresh_counts_every_model_and_replaces_tables(spark):
    accident, vehicle, _, _ = tables(spark, "sf0.001")
    models = tempfile.mkdtemp(prefix="models-")
    got = {r.model_name: (r.kind, r.row_count) for r in refresh.refresh_models(accident, vehicle, models).collect()}
    assert len(got) == 17 and sum(kind == "table" for kind, _ in got.values()) == 4
    assert got["mrt_top_states"] == ("table", mrt_top_states(staged(spark, data_root("sf0.001"))[0]).count())
    again = {r.model_name: r.row_count for r in refresh.refresh_models(accident, vehicle, models).collect()}
    assert again == {k: v[1] for k, v in got.items()}
    assert spark.table("mrt_top_states").count() == got["mrt_top_states"][1]


def test_distinct_vins_estimate_within_tolerance(spark):
    _, _, _, veh = tables(spark, "sf0.01")
    exact = veh.dropna(subset=["vin"]).groupby("year").vin.nunique().to_dict()
    _, v = staged(spark, data_root("sf0.01"))
    got = {r.year: r.approx_distinct_vins for r in approximate.approx_distinct_vins_by_year(v).collect()}
    assert set(got) == set(veh.year.unique())
    for year, n in exact.items():
        assert abs(got[year] - n) <= (2 if n < 40 else 0.05 * n)


def test_lookup_reads_only_wanted_years_and_row_groups(spark):
    accident, vehicle, acc, _ = tables(spark, "sf0.01")
    out = tempfile.mkdtemp(prefix="cluster-") + "/snap"
    maintenance.cluster_warehouse_by_year(accident, vehicle, out)
    laid_out = [spark.read.parquet(f"{out}/{name}") for name in ("accident", "vehicle")]
    some = acc[acc.year == 2019].head(3)
    wanted = spark.createDataFrame([(7, int(r.st_case), 2019) for r in some.itertuples()], "batch_id long, st_case int, year int")
    found = lookups.fetch_crash_files(*laid_out, wanted)
    assert {r.accident_id for r in found.collect()} == set(some.id)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert plan.count("dynamicpruningexpression") >= 2
    assert f"GreaterThanOrEqual(st_case,{some.st_case.min()})" in plan


def test_only_rows_that_may_be_removed_are_joined(spark, monkeypatch):
    rows = spark.range(1000).selectExpr("nullif(id % 100, 99) key", "id value")
    removed = spark.range(0, 100, 9).selectExpr("id key")
    expected = {i for i in range(1000) if i % 100 == 99 or i % 100 % 9}
    for bits in (maintenance.MARK_BITS, 64):  # with 64, many keys share a mark
        monkeypatch.setattr(maintenance, "MARK_BITS", bits)
        kept = maintenance.without(rows, "key", removed)
        assert sorted(r.value for r in kept.collect()) == sorted(expected)
        assert kept.columns == rows.columns and "Union" in kept._jdf.queryExecution().optimizedPlan().toString()
