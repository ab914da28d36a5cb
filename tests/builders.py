"""Small hand-made crash and vehicle tables on the real schemas (values made up for tests)."""

from __future__ import annotations

from conftest import data_root


def schema_of(spark, name):
    return spark.read.parquet(f"{data_root('sf0.001')}/{name}.parquet").schema


def table(spark, name, rows: list[dict]):
    """A DataFrame of ``rows`` on table ``name``'s schema; unspecified columns are null."""
    schema = schema_of(spark, name)
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)


def crash(i: int, **values) -> dict:
    base = {"id": i, "st_case": 100 + i, "state": "Texas", "county": "Adams", "city": "Dover",
            "year": 2022, "month": 1, "day": 1, "hour": 12, "fatals": 1}
    base.update(values)
    return base


def car(i: int, accident_id: int, **values) -> dict:
    base = {"id": i, "accident_id": accident_id, "st_case": 100 + accident_id, "year": 2022,
            "month": 1, "day": 1, "state": "Texas", "veh_no": i, "dr_drink": "No"}
    base.update(values)
    return base
