"""Generic operators: modes, sequential ids, sketches and approximate marts."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from conftest import data_root
from crashlens.operators.keys import sequential_ids
from crashlens.operators.modes import ModePart, grouped_modes
from crashlens.plans import approximate, marts
from crashlens.plans.intermediate import staged


def test_modes_break_ties_and_skip_nulls(spark):
    df = spark.createDataFrame([("b", 1, "x"), ("a", 1, "x"), ("b", 2, None), ("a", 2, None), (None, 3, None),
                                (None, 3, None), (None, 3, None)], "c string, n int, g string")
    out = grouped_modes(df, [], {"c": [ModePart(F.col("c"), F.col("c"))],
                                 "pair": [ModePart(F.col("c"), F.col("c")),
                                          ModePart(F.col("n"), F.col("n"), descending=True)]},
                        totals={"rows": F.count(F.lit(1))}).first()
    assert (out.c, out.pair_0, out.pair_1, out.rows) == ("a", "a", 2, 7)


def test_modes_on_empty_input_give_one_row(spark):
    df = spark.createDataFrame([], "c string")
    rows = grouped_modes(df, [], {"c": [ModePart(F.col("c"), F.col("c"))]},
                         totals={"rows": F.count(F.lit(1))}).collect()
    assert len(rows) == 1 and rows[0].c is None


def test_modes_per_group(spark):
    df = spark.createDataFrame([(1, "x"), (1, "x"), (1, "y"), (2, "y"), (2, None)], "k int, c string")
    got = {r.k: r.c for r in grouped_modes(df, ["k"], {"c": [ModePart(F.col("c"), F.col("c"))]}).collect()}
    assert got == {1: "x", 2: "y"}


@pytest.mark.parametrize("parts", [1, 3, 7])
def test_sequential_ids_do_not_depend_on_partitioning(spark, parts):
    keys = spark.createDataFrame([(y, c) for y in (2023, 2024) for c in range(50, 0, -1)], "year int, st_case int")
    out = sequential_ids(keys.repartition(parts), ["year", "st_case"], 1000, "id")
    got = {(r.year, r.st_case): r.id for r in out.collect()}
    expected = {k: 1000 + i for i, k in enumerate(sorted(got))}
    assert got == expected


def test_approximate_marts_within_tolerance(spark):
    a, v = staged(spark, data_root("sf0.01"))
    exact = {r.accident_year: r for r in marts.mrt_annual_fatality_summary(a, v).collect()}
    approx = {r.accident_year: r for r in approximate.approx_annual_fatality_summary(a, v).collect()}
    assert set(exact) == set(approx)
    for year, e in exact.items():
        g = approx[year]
        assert (g.total_fatalities, g.total_vehicle_deaths) == (e.total_fatalities, e.total_vehicle_deaths)
        for c in ("alcohol_accidents", "non_alcohol_accidents", "total_vehicles", "total_accidents",
                  "school_bus_accidents"):
            want, have = e[c], g[c]
            assert abs(have - want) <= (2 if want < 40 else 0.05 * want), (year, c, want, have)


def test_approximate_top_makes_within_tolerance(spark):
    _, v = staged(spark, data_root("sf0.01"))
    exact = {r.vehicle_make: r.total_vehicles_involved for r in
             marts.make_counts(v, []).select("vehicle_make", F.col("vehicles").alias("total_vehicles_involved")).collect()}
    n = sum(exact.values())
    got = {r.vehicle_make: r.approx_vehicles for r in approximate.approx_top_vehicle_makes(v).collect()}
    tenth = sorted(exact.values(), reverse=True)[9]
    assert len(got) == 10
    for make, est in got.items():
        assert abs(est - exact[make]) <= 0.001 * n
    for make, count in exact.items():
        if count > tenth + 0.002 * n:
            assert make in got


def test_checkpoint_folder_without_a_cluster_setting(spark):
    from crashlens.session import checkpoint_root

    class NoSetting:
        def get(self, key, default=None):
            return default

    class Context:
        master, applicationId = "local[2]", "checkpoint-test"
        folder = None

        def getCheckpointDir(self):
            return self.folder

        def setCheckpointDir(self, folder):
            self.folder = folder

    class Session:
        conf = NoSetting()
        sparkContext = Context()

    first, second = checkpoint_root(Session()), checkpoint_root(Session())
    assert first == second.removesuffix("/rdd") and first.startswith("/")
    Session.sparkContext = Context()
    Context.master = "spark://host:7077"
    with pytest.raises(ValueError):
        checkpoint_root(Session())


def test_snapshot_round_trip_keeps_text(spark):
    """Made-up values with everything that CSV could change."""
    from crashlens.sources.sinks import read_csv_snapshot, write_csv_snapshot

    values = [" NORVALE ", 'say "hi", now', "back\\", "two\nlines", None, "a,b", "\\\""]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    path = f"{tempfile.mkdtemp(prefix='snapshot-')}/t"
    write_csv_snapshot(df, path)
    assert sorted(map(tuple, read_csv_snapshot(spark, path, df.schema).collect())) == list(enumerate(values))


def test_number_columns_hold_only_numbers(spark):
    from crashlens.plans.ingest import profile_types

    df = spark.createDataFrame([("12D", "1.5", "7"), ("13F", "2e3", None)], "a string, b string, c string")
    assert [row[2] for row in profile_types(df, "t")] == ["string", "double", "int"]
