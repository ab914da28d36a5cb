"""Column profiles per year: where reporting breaks off or gets worse."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crashlens.sources.tables import CrashTables

# Labels that stand for a missing value.
PLACEHOLDERS = ("unknown", "not reported", "reported as unknown", "not applicable")


def _as_text(field: T.StructField) -> Column:
    """The value as text, so that equal values and only those have equal text; NaN is null."""
    value = F.col(f"`{field.name}`")
    if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
        value = F.when(~F.isnan(value), value + F.lit(0.0).cast(field.dataType))  # -0.0 becomes 0.0
    return value.cast("string")


def column_profile(df: DataFrame, table_name: str) -> DataFrame:
    """Per column and year: rows, nulls, placeholders, exact distinct values and the missing share.

    Values are counted per (column, year, value) first. Frequent values collapse
    before that shuffle, and no task holds all values of a column.
    """
    fields = [f for f in df.schema.fields if f.name != "year"]
    cells = df.select("year", F.inline(F.array(*[
        F.struct(F.lit(f.name).alias("column_name"), _as_text(f).alias("value")) for f in fields])))
    values = cells.groupBy("column_name", "year", "value").agg(F.count(F.lit(1)).alias("n"))
    value, n = F.col("value"), F.col("n")
    text_columns = [f.name for f in fields if isinstance(f.dataType, T.StringType)]
    placeholder = F.col("column_name").isin(text_columns) & F.lower(F.trim(value)).isin(list(PLACEHOLDERS))
    profile = values.groupBy("column_name", "year").agg(
        F.sum("n").alias("rows"),
        F.sum(F.when(value.isNull(), n).otherwise(0)).alias("nulls"),
        F.sum(F.when(placeholder, n).otherwise(0)).alias("placeholders"),
        F.count("value").alias("distinct_values"))
    by_year = Window.partitionBy("column_name").orderBy("year")
    return (profile.withColumn("missing_share", ((F.col("nulls") + F.col("placeholders")) / F.col("rows")).cast("double"))
            .select(F.lit(table_name).alias("table_name"), "column_name", "year", "rows", "nulls", "placeholders",
                    "distinct_values", "missing_share",
                    F.lag("missing_share").over(by_year).alias("previous_missing_share")))


def build_profile_warehouse_by_year(spark: SparkSession, root: str) -> DataFrame:
    """Profiles of every column of the crash and vehicle tables."""
    tables = CrashTables(spark, root)
    return column_profile(tables.accident, "accident").unionByName(column_profile(tables.vehicle, "vehicle"))


# Expected-result SQL for the tests (DuckDB dialect).
_PROFILE = """
select '{0}' as table_name, column_name, year, count(*)::bigint as rows,
       count(*) filter (where value is null or value = 'nan')::bigint as nulls,
       count(*) filter (where lower(trim(value)) in ('unknown', 'not reported', 'reported as unknown', 'not applicable'))::bigint as placeholders,
       count(distinct value) filter (where value <> 'nan')::bigint as distinct_values
from (select year, columns(* exclude (year))::varchar from {0})
     unpivot include nulls (value for column_name in (columns(* exclude (year))))
group by column_name, year
"""
PROFILE_WAREHOUSE_BY_YEAR_SQL = f"""
with profile as ({_PROFILE.format("accident")} union all {_PROFILE.format("vehicle")}),
shares as (select *, (nulls + placeholders) / rows as missing_share from profile)
select *, lag(missing_share) over (partition by table_name, column_name order by year) as previous_missing_share from shares
"""
