"""Staged-batch reports on small hand-made batches (values made up for the test)."""

from __future__ import annotations

import datetime as dt

from builders import crash, table
from crashlens.plans import arrivals


def staged_rows(spark, rows):
    return table(spark, "accident_batch", [dict(crash(0, **r), id=None) for r in rows])


def test_late_rows_need_a_valid_date(spark):
    received = dt.datetime(2024, 6, 2, 12, 0)
    rows = staged_rows(spark, [
        dict(batch_id=1, received_at=received, st_case=1, year=2023, month=2, day=30),   # no such date
        dict(batch_id=1, received_at=received, st_case=2, year=2023, month=1, day=1),    # 518 days late
        dict(batch_id=1, received_at=received, st_case=3, year=2023, month=6, day=2),    # 366 days: late
        dict(batch_id=1, received_at=received, st_case=4, year=2023, month=6, day=3),    # 365.5 days: late
        dict(batch_id=1, received_at=received, st_case=5, year=2023, month=6, day=4),    # 364.5 days
        dict(batch_id=1, received_at=received, st_case=6, year=2024, month=13, day=1),   # no such month
    ])
    (row,) = arrivals.late_arrivals_report(rows).collect()
    assert (row.rows, row.late_rows, row.oldest_year) == (6, 3, 2023)
    (strict,) = arrivals.late_arrivals_report(rows, lag_days=400).collect()
    assert (strict.late_rows, strict.oldest_year) == (1, 2023)


def test_corrections_list_changed_columns(spark):
    loaded = table(spark, "accident", [crash(1, st_case=10, city="Elm", fatals=1, weather="Clear")])
    staged = staged_rows(spark, [
        dict(batch_id=1, received_at=dt.datetime(2024, 1, 1), st_case=10, city="Elm ", fatals=2, weather="Clear"),
        dict(batch_id=1, received_at=dt.datetime(2024, 1, 1), st_case=10, city="Elm", fatals=1, weather="Clear"),
        dict(batch_id=2, received_at=dt.datetime(2024, 2, 1), st_case=11, city="Elm", fatals=1),
    ])
    got = [(r.batch_id, r.changed_columns) for r in arrivals.batch_corrections_report(loaded, staged).collect()]
    assert got == [(1, ["city", "fatals"])]


def test_surrogate_keys_keep_loaded_ids(spark):
    loaded = table(spark, "accident", [crash(7, st_case=10, year=2023)])
    staged = staged_rows(spark, [
        dict(batch_id=1, received_at=dt.datetime(2024, 1, 1), st_case=10, year=2023),
        dict(batch_id=1, received_at=dt.datetime(2024, 1, 1), st_case=12, year=2024),
        dict(batch_id=2, received_at=dt.datetime(2024, 2, 1), st_case=11, year=2024),
        dict(batch_id=2, received_at=dt.datetime(2024, 2, 1), st_case=11, year=2024),
        dict(batch_id=2, received_at=dt.datetime(2024, 2, 1), st_case=None, year=2024),
    ])
    got = {(r.st_case, r.year): r.accident_id for r in arrivals.assign_surrogate_keys(loaded, staged).collect()}
    assert got == {(10, 2023): 7, (11, 2024): 8, (12, 2024): 9}


def test_null_counts_per_column(spark):
    from crashlens.plans.quality import null_counts

    df = spark.createDataFrame([(1, None, "a"), (None, None, "b"), (3, 4, None)], "x int, y int, z string")
    got = {r.column_name: r.null_rows for r in null_counts(df, ["x", "y", "z"]).collect()}
    assert got == {"x": 1, "y": 2, "z": 1}
