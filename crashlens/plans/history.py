"""Version history of crash records: what the crash table held at any time.

A crash is first recorded by its loaded rows and then restated by staged
batches. The history keeps one row per change, with the time span in which
each version held.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crashlens.plans.arrivals import BATCH_META
from crashlens.session import scratch_path
from crashlens.sources.tables import CrashTables


def _shared_columns(accident: DataFrame, accident_batch: DataFrame) -> list[str]:
    return [c for c in accident.columns if c in accident_batch.columns]


def conflicting_rows(accident: DataFrame, accident_batch: DataFrame) -> DataFrame:
    """Staged rows with a ``conflicting`` flag, rows without a case number left out.

    Rows of one crash in one delivery (same batch and received time) conflict
    when their values differ; equal repeats become one row.
    """
    content = F.struct(*_shared_columns(accident, accident_batch))
    delivery = Window.partitionBy("st_case", "year", *BATCH_META)
    return (accident_batch.where(F.col("st_case").isNotNull())
            .repartition("st_case", "year")
            .withColumn("conflicting", F.min(content).over(delivery) != F.max(content).over(delivery))
            .withColumn("_repeat", F.row_number().over(delivery.orderBy("st_case")))
            .where(F.col("conflicting") | (F.col("_repeat") == 1)).drop("_repeat"))


def crash_versions(accident: DataFrame, staged: DataFrame) -> DataFrame:
    """One row per version of each crash, numbered from 1, with its time span.

    Loaded rows come first in order of id, then ``staged`` rows in order of
    arrival. A row that changes nothing adds no version; a return to an older
    state does. All windows share one shuffle on the crash key.
    """
    shared = _shared_columns(accident, staged)
    loaded = accident.select(*shared, F.col("id").alias("_id"), F.lit(None).cast("long").alias("batch_id"),
                             F.lit(None).cast("timestamp_ntz").alias("valid_from"))
    arrived = staged.select(*shared, F.lit(None).cast("long").alias("_id"), F.col("batch_id").cast("long").alias("batch_id"),
                            F.col("received_at").cast("timestamp_ntz").alias("valid_from"))
    content = F.struct(*shared)
    crash = Window.partitionBy("st_case", "year").orderBy(
        F.col("_id").asc_nulls_last(), F.col("valid_from"), F.col("batch_id"))
    changes = (loaded.unionByName(arrived).repartition("st_case", "year")
               .withColumn("_same", content.eqNullSafe(F.lag(content).over(crash)))
               .where(~F.col("_same")))
    return changes.select(
        *shared, "batch_id", "valid_from",
        F.row_number().over(crash).alias("version"),
        F.lead("valid_from").over(crash).alias("valid_to"),
        F.lead(F.lit(True)).over(crash).isNull().alias("is_current"))


def write_crash_history(accident: DataFrame, accident_batch: DataFrame, target: str) -> DataFrame:
    """Write ``<target>/history`` and ``<target>/quarantined`` and read the history back."""
    spark = accident.sparkSession
    judged = conflicting_rows(accident, accident_batch)
    judged.where("conflicting").drop("conflicting").write.parquet(f"{target}/quarantined")
    crash_versions(accident, judged.where("not conflicting")).write.parquet(f"{target}/history")
    return spark.read.parquet(f"{target}/history")


def build_crash_version_history(spark: SparkSession, root: str) -> DataFrame:
    """Writes the history of all crashes and returns its versions with city, weather and fatalities."""
    tables = CrashTables(spark, root)
    history = write_crash_history(tables.accident, tables.accident_batch, scratch_path(spark, "crash-history"))
    return history.select("st_case", "year", "version", "batch_id", "valid_from", "valid_to", "is_current",
                          "city", "weather", "fatals")


# Expected-result SQL for the tests (DuckDB dialect).
_CONTENT = ("(state, county, city, month, day, day_week, hour, minute, latitude, longitud, rur_urb, func_sys,"
            " rd_owner, milept, nhs, sp_jur, harm_ev, man_coll, reljct1, typ_int, rel_road, lgt_cond, weather,"
            " sch_bus, drunk_dr, fatals)")
CRASH_VERSION_HISTORY_SQL = f"""
with staged as (
    select distinct st_case, year, received_at, batch_id, {_CONTENT} as content
    from accident_batch where st_case is not null
), clean as (
    select * from staged
    qualify count(*) over (partition by st_case, year, received_at, batch_id) = 1
), records as (
    select st_case, year, id, null::timestamp as valid_from, null::bigint as batch_id, {_CONTENT} as content from accident
    union all
    select st_case, year, null, received_at, batch_id, content from clean
), numbered as (
    select *, row_number() over (partition by st_case, year order by id nulls last, valid_from, batch_id) as n from records
), changes as (
    select a.* from numbered a
    left join numbered b on b.st_case = a.st_case and b.year = a.year and b.n = a.n - 1
    where b.n is null or a.content is distinct from b.content
)
select st_case, year, row_number() over w as version, batch_id, valid_from, lead(valid_from) over w as valid_to,
       lead(n) over w is null as is_current, content[3] as city, content[23] as weather, content[26] as fatals
from changes window w as (partition by st_case, year order by n)
"""
