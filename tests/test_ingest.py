"""Release ingest over small archives built here (all file contents are made up)."""

from __future__ import annotations

import datetime as dt
import io
import tempfile
import zipfile

import pytest
from pyspark.sql import types as T

from crashlens.plans import ingest as ig
from crashlens.sources.landed_csv import decode_labels

ARCHIVE_SCHEMA = T.StructType([
    T.StructField("archive_id", T.LongType()), T.StructField("year", T.IntegerType()),
    T.StructField("archive_name", T.StringType()), T.StructField("published_at", T.TimestampNTZType()),
    T.StructField("content", T.BinaryType())])


def zip_of(members: list[tuple[str, bytes]]) -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        for name, data in members:
            zf.writestr(name, data)
    return buf.getvalue()


def csv(*lines: str) -> bytes:
    return ("\r\n".join(lines) + "\r\n").encode("latin-1")


# A drifting release set: reordered, missing and added columns, a reused case number.
A2022 = b"\xef\xbb\xbf" + csv("STATE,STATENAME,ST_CASE,YEAR,HOUR,HOURNAME,DRUNK_DR,FATALS",
                               '48,"Texas",1,2022,9,"9am",1,2')
A2023 = csv("ST_CASE,YEAR,STATE,STATENAME,HOUR,HOURNAME,TWAY_ID,FATALS,CITY,CITYNAME",
            '1,2023,39,"Ohio",99,"Unknown",I-70,1,5,"Ca\xf1on"',
            '2,2023,39,"Ohio",16,"4pm",I-71,1,6,"None"')
V2023 = csv("ST_CASE,VEH_NO,MAKE,MAKENAME,MAK_MOD,MAK_MODNAME,TRAV_SP,TRAV_SPNAME,MOD_YEAR,DEATHS,YEAR",
            '1,1,12,"Ford",12001,"Ford Ranger",998,"Not Reported",2019,1,2022',
            '1,2,62,"Land Rover",62001,"Land Rover X",55,"55 MPH",,-1,2022')
V2023_OLD = csv("ST_CASE,VEH_NO,MAKE,MAKENAME", '9,9,1,"Old"')
V2022_BAD = csv("ST_CASE,VEH_NO,MAKE,MAKENAME", '1,1,12,"Ford"', '1,2,12,"Ford",extra,fields')


@pytest.fixture(scope="module")
def run(spark):
    t0 = dt.datetime(2024, 1, 1)
    archives = [
        (1, 2022, "r2022.zip", t0, zip_of([("data/ACCIDENT.CSV", A2022), ("data/Vehicle.csv", V2022_BAD)])),
        (2, 2023, "r2023.zip", t0, zip_of([("x/vehicle.csv", V2023_OLD), ("Accident.csv", A2023),
                                           ("y/vehicle.csv", V2023), ("aux/xvehicle.csv", b"a\r\n")])),
        (3, 2023, "r2023-old.zip", t0 - dt.timedelta(days=30), zip_of([("accident.csv", A2023)])),
        (4, 2024, "notes.zip", t0, zip_of([("readme.txt", b"nothing here")])),
        (5, 2021, "broken.zip", t0, b"PK\x03\x04 truncated"),
    ]
    df = spark.createDataFrame(archives, ARCHIVE_SCHEMA)
    return ig.ReleaseIngest.start(spark, df, tempfile.mkdtemp(prefix="landing-"))


def test_members_and_status(run):
    got = {(r.archive_name, r.dataset): (r.member, r.status) for r in ig.extract_archive_members(run).collect()}
    assert got[("r2023.zip", "vehicle")] == ("y/vehicle.csv", "landed")
    assert got[("r2023.zip", "accident")] == ("Accident.csv", "landed")
    assert got[("r2023-old.zip", "accident")] == ("accident.csv", "replaced")
    assert got[("notes.zip", None)] == (None, "skipped")
    assert got[("broken.zip", None)] == (None, "skipped")
    assert got[("r2022.zip", "accident")] == ("data/ACCIDENT.CSV", "landed")


def test_unreadable_files(run):
    got = {(r.archive_name, r.dataset, r.reason) for r in ig.report_unreadable_files(run).collect()}
    assert got == {("notes.zip", None, "no_crash_files"), ("broken.zip", None, "bad_archive"),
                   ("r2022.zip", "vehicle", "malformed")}


def test_standardize_accident_binds_by_name(run):
    rows = ig.visible(run.standardized("accident")).orderBy("year", "st_case").collect()
    assert [(r.st_case, r.state, r.year) for r in rows] == [("1", "Texas", "2022"), ("1", "Ohio", "2023"),
                                                            ("2", "Ohio", "2023")]
    # A kept code keeps its number; a label replaces its code; the BOM is gone from the header.
    assert [r.hour for r in rows] == ["9", "99", "16"]
    assert [r.city for r in rows] == [None, "Cañon", None]


def test_standardize_vehicle_stamps_year_and_derives_model(run):
    rows = ig.visible(run.standardized("vehicle")).orderBy("veh_no").collect()
    assert [r.year for r in rows] == ["2023", "2023"]
    assert [r.model for r in rows] == ["Ranger", "Rover X"]
    assert [r.mak_mod for r in rows] == ["Ford Ranger", "Land Rover X"]


def test_clean_vehicle_repairs(run):
    rows = ig.visible(run.cleaned("vehicle")).orderBy("veh_no").collect()
    assert [(r.trav_sp, r.mod_year, r.deaths) for r in rows] == [(0, 2019, 1), (55, None, None)]
    assert "mak_mod" not in rows[0].asDict()


def test_clean_accident_drops_sparse_and_listed(run):
    cols = set(ig.visible(run.cleaned("accident")).columns)
    assert "tway_id" not in cols and "drunk_dr" not in cols
    assert {"st_case", "state", "year", "hour", "fatals"} <= cols


def test_years_reports(run):
    assert [r.year for r in ig.pending_release_years(run, [2021, 2022, 2025, 2025]).collect()] in ([2021, 2025], [2025, 2021])
    assert ig.latest_landed_year(run).first().latest_year == 2023


def test_schema_drift(run):
    got = {(r.dataset, r.column_name): (r.first_year, r.last_year, r.years_present, r.gaps)
           for r in ig.schema_drift_report(run).collect()}
    assert got[("accident", "tway_id")] == (2023, 2023, 1, False)
    assert got[("accident", "st_case")] == (2022, 2023, 2, False)
    assert ("vehicle", "extra") not in got


def test_manifest(run):
    (m,) = ig.ingest_release_archives(run, target_year=2023).collect()
    assert (m.target_year, m.accident_rows, m.vehicle_rows) == (2023, 3, 2)


def test_sparse_threshold_keeps_half(spark):
    df = spark.createDataFrame([("a", "x"), ("b", None), (None, None), (None, None)], "p string, q string")
    assert ig.keep_filled_columns(df) == ["p"]


def test_model_years_judged_alone(spark):
    df = spark.createDataFrame([("2019",), ("9999",), ("Unknown",), ("-1",), (None,), ("2019.0",)], "mod_year string")
    assert [r.mod_year for r in ig.repair_vehicle(df).collect()] == [2019, 9999, None, None, None, None]


def test_speed_sentinels(spark):
    df = spark.createDataFrame([("996",), ("997",), ("999",), (None,)], "trav_sp string")
    assert [r.trav_sp for r in ig.repair_vehicle(df).collect()] == [996, 0, 0, None]


def test_label_decoding_plan():
    plan = decode_labels(["st_case", "hour", "hourname", "state", "statename", "surname", "arr_hourname"],
                         ["hour", "arr_hour"])
    assert plan == [("st_case", "st_case"), ("hour", "hour"), ("state", "statename"), ("sur", "surname")]


def test_type_inference(run):
    got = {(r.dataset, r.column_name): (r.data_type, r.width) for r in ig.infer_column_types(run).collect()}
    assert got[("accident", "st_case")] == ("int", None)
    assert got[("accident", "state")] == ("string", 128)
    assert got[("vehicle", "mod_year")] == ("int", None)


def test_release_vs_warehouse_diff(spark, run):
    from builders import crash, table

    # Warehouse crashes made up for the test: case 1 of 2023 matches the release
    # with other fatalities, case 7 of 2023 exists only in the warehouse.
    stored = table(spark, "accident", [crash(1, st_case=1, year=2023, state="Ohio", fatals=3),
                                       crash(2, st_case=7, year=2023, state="OHIO ", fatals=1),
                                       crash(3, st_case=9, year=2015, state="Ohio", fatals=1)])
    got = {(r.release_year, r.state.lower().rstrip()): tuple(r)[2:] for r in
           ig.release_vs_warehouse_diff(run.cleaned("accident"), stored).collect()}
    assert got == {(2022, "texas"): (1, 0, 0, 0), (2023, "ohio"): (1, 1, 1, 1)}


def test_quoted_line_breaks_are_read_and_open_quotes_reported(spark):
    """Made-up files: one with valid breaks and commas in quoted text, one with a quote that never closes."""
    good = csv("ST_CASE,YEAR,CITY,CITYNAME,FATALS", '1,2022,5,"New\r\nTown, ""East""",1', "2,2022,6,Plain,2", '3,2022,7,"Two\nlines",3')
    bad = csv("ST_CASE,YEAR,CITY,CITYNAME,FATALS", '1,2023,5,"Open,1', "2,2023,6,Plain,2")
    when = dt.datetime(2024, 1, 1)
    archives = spark.createDataFrame([(i, 2021 + i, f"r{i}.zip", when, zip_of([("accident.csv", data)])) for i, data in ((1, good), (2, bad))], ARCHIVE_SCHEMA)
    run = ig.ReleaseIngest.start(spark, archives, tempfile.mkdtemp(prefix="landing-"))
    assert {(r.archive_name, r.reason) for r in ig.report_unreadable_files(run).collect()} == {("r2.zip", "malformed")}
    rows = {r.st_case: (r.city, r.fatals) for r in run.standardized("accident").collect()}
    assert rows == {"1": ('New\nTown, "East"', "1"), "2": ("Plain", "2"), "3": ("Two\nlines", "3")}
