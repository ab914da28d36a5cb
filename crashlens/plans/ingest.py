"""Release ingest: archives to landed files, standardized and cleaned snapshots.

The flow, per run:

1. ``land``: list the crash members of every archive (one task per archive),
   decide which member lands for each year and dataset, and write the
   winners under ``<landing>/<year>/<dataset>.csv``. The member listing is
   saved as a small Parquet table next to the landed files.
2. ``standardize``: read every landed file of a dataset under its own header,
   skip malformed files, null the missing-value tokens, decode code/label
   pairs and union all years by column name. All values stay text.
3. ``clean``: drop columns that are mostly empty over all years, repair the
   vehicle speed, model-year and death values, and drop unwanted columns.

The standardized table is persisted while it feeds the column profile and the
cleaned output, so raw files are parsed once per run.
"""

from __future__ import annotations

import datetime as dt
import uuid
from functools import reduce
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crashlens import datasets as ds
from crashlens.functions import digits_only_int, label_key
from crashlens.operators.relational import labelled_aggregate
from crashlens.session import scratch_path
from crashlens.sources.archives import (
    choose_landed,
    land_members,
    list_archive_members,
    one_archive_per_batch,
)
from crashlens.sources.landed_csv import (
    FILE,
    LandedFile,
    decode_labels,
    doubtful_files,
    group_by_header,
    malformed_years,
    missing_to_null,
    read_header_group,
)
from crashlens.sources.sinks import read_csv_snapshot, write_csv_snapshot
from crashlens.sources.tables import CrashTables, table_path

KEEP_CODES = {"accident": ds.ACCIDENT_KEEP_CODES, "vehicle": ds.VEHICLE_KEEP_CODES}
DROP_LISTS = {"accident": ds.ACCIDENT_DROP, "vehicle": ds.VEHICLE_DROP}
LANDED_YEAR = "_landed_year"
_YEAR_IN_PATH = r"/([0-9]+)/[^/]+\.csv$"


def _text(df: DataFrame) -> list[str]:
    return [c for c in df.columns if c not in (FILE, LANDED_YEAR)]


def derive_model(mak_modname: Column) -> Column:
    """Model text: what follows the first space of the make-and-model label, stripped.

    Null when the label is null or has no space ('Land Rover X' gives 'Rover X').
    """
    after = F.regexp_extract(mak_modname, r"(?s)^[^ ]* (.*)$", 1)
    return F.when(F.instr(mak_modname, " ") > 0, F.regexp_replace(after, r"^\s+|\s+$", ""))


def standardize_plan(header: Sequence[str], dataset: str) -> list[tuple[str, Column]]:
    """Output columns of one header group as (name, expression over the raw ``_c<i>`` columns).

    Missing-value tokens become null; for vehicles the model is derived from
    the make-and-model label before labels are decoded, and the folder year
    replaces any year column of the file.
    """
    if len(set(header)) != len(header):
        dupes = sorted({h for h in header if list(header).count(h) > 1})
        raise ValueError(f"{dataset} header repeats column names: {dupes}")
    exprs = {name: missing_to_null(f"_c{i}") for i, name in enumerate(header)}
    names = list(header)
    if dataset == "vehicle" and "mak_modname" in exprs:
        exprs["model"] = derive_model(exprs["mak_modname"])
        if "model" not in names:
            names.append("model")
    plan = [(dst, exprs[src]) for dst, src in decode_labels(names, KEEP_CODES[dataset])]
    if dataset == "vehicle":
        plan = [(n, e) for n, e in plan if n != "year"] + [("year", landed_year().cast("string"))]
    return plan


def landed_year() -> Column:
    return F.regexp_extract(F.col(FILE), _YEAR_IN_PATH, 1).cast("int")


def standardize_groups(spark: SparkSession, groups: Sequence[Sequence[LandedFile]], dataset: str) -> DataFrame | None:
    """Union of all header groups by column name (first-seen order), absent columns null.

    Each group is one flat projection of its raw rows, padded to the common
    column list, so the union stays a single shallow plan however many
    header variants the releases have.
    """
    plans = [standardize_plan(files[0].header, dataset) for files in groups]
    if not plans:
        return None
    columns: list[str] = []
    for plan in plans:
        columns += [n for n, _ in plan if n not in columns]
    parts = []
    for files, plan in zip(groups, plans):
        exprs = dict(plan)
        raw = read_header_group(spark, files)
        parts.append(raw.select(*[(exprs[c] if c in exprs else F.lit(None).cast("string")).alias(c)
                                  for c in columns], landed_year().alias(LANDED_YEAR)))
    return reduce(DataFrame.union, parts)


@dataclass
class ReleaseIngest:
    """One ingest run over a table of release archives, landing under ``landing``."""

    spark: SparkSession
    archives: DataFrame
    landing: str
    _members: DataFrame | None = field(default=None, repr=False)
    _bad_years: dict[str, set[int]] = field(default_factory=dict, repr=False)
    _line_breaks: dict[str, set[int]] = field(default_factory=dict, repr=False)
    _standardized: dict[str, DataFrame] = field(default_factory=dict, repr=False)

    @classmethod
    def start(cls, spark: SparkSession, archives: DataFrame,
              landing: str | None = None) -> "ReleaseIngest":
        """A run landing in a fresh folder of its own under ``landing`` (or the checkpoint folder)."""
        if landing is None:
            return cls(spark, archives, scratch_path(spark, "landing"))
        return cls(spark, archives, f"{landing.rstrip('/')}/run-{uuid.uuid4().hex[:12]}")

    # -- landing ---------------------------------------------------------
    def members(self) -> DataFrame:
        """The member listing with status; lands the files on first use."""
        if self._members is None:
            listing_path = f"{self.landing.rstrip('/')}/_members.parquet"
            with one_archive_per_batch(self.spark):
                chosen = choose_landed(list_archive_members(self.archives))
                chosen.write.mode("errorifexists").parquet(listing_path)
                saved = self.spark.read.parquet(listing_path)
                land_members(self.archives, saved, self.landing).collect()
            self._members = saved
        return self._members

    def landed_files(self, dataset: str) -> list[LandedFile]:
        """Landed files of a dataset (one per landed year), from the member listing."""
        rows = (self.members().where((F.col("status") == "landed") & (F.col("dataset") == dataset))
                .select("year", "header").orderBy("year").collect())
        return [LandedFile(f"{self.landing.rstrip('/')}/{r.year}/{dataset}.csv", r.year, tuple(r.header))
                for r in rows]

    def bad_years(self, dataset: str) -> set[int]:
        """Landed years whose file of ``dataset`` is malformed and skipped."""
        if dataset not in self._bad_years:
            files = self.landed_files(dataset)
            doubts = doubtful_files(self.spark, group_by_header(files))
            years = {r.y for r in doubts.select(F.regexp_extract(FILE, _YEAR_IN_PATH, 1).cast("int").alias("y")).collect()}
            bad = malformed_years(self.spark, [f for f in files if f.year in years])
            self._line_breaks[dataset] = years - bad
            self._bad_years[dataset] = bad | {f.year for f in files if len({*f.header}) < len(f.header)}
        return self._bad_years[dataset]

    def readable_files(self, dataset: str) -> list[LandedFile]:
        bad = self.bad_years(dataset)
        return [replace(f, line_breaks=f.year in self._line_breaks[dataset]) for f in self.landed_files(dataset) if f.year not in bad]

    # -- standardize -----------------------------------------------------
    def standardized(self, dataset: str) -> DataFrame | None:
        """All readable years of ``dataset`` as text, with the hidden landed year.

        None when no file of the dataset is readable. The table is written as a CSV
        snapshot, which the column profile and the cleaned output both read.
        """
        if dataset not in self._standardized:
            out = standardize_groups(self.spark, group_by_header(self.readable_files(dataset)), dataset)
            if out is None:
                return None
            path = f"{self.landing.rstrip('/')}/_standardized/{dataset}"
            write_csv_snapshot(out, path, partition_by=LANDED_YEAR)
            self._standardized[dataset] = read_csv_snapshot(self.spark, path, out.schema)
        return self._standardized[dataset]

    def cleaned(self, dataset: str) -> DataFrame | None:
        """The cleaned rows of ``dataset`` with the hidden landed year, or None."""
        std = self.standardized(dataset)
        if std is None:
            return None
        return clean(std, dataset)


def keep_filled_columns(df: DataFrame, threshold: float = ds.SPARSE_THRESHOLD) -> list[str]:
    """Columns whose non-null count is at least ``threshold`` of all rows.

    One aggregate over the table; only its single row reaches the driver.
    """
    cols = _text(df)
    row = df.agg(F.expr("count(1) AS __rows"),
                 *[F.expr(f"count(`{c}`) AS __n{i}") for i, c in enumerate(cols)]).first()
    total = row["__rows"]
    return [c for i, c in enumerate(cols) if row[f"__n{i}"] >= threshold * total]


def repair_vehicle(df: DataFrame, sentinel: int = ds.SPEED_SENTINEL) -> DataFrame:
    """Speed codes at or above ``sentinel`` become 0, model years must be all digits,
    negative deaths become null; present columns only."""
    out = df
    if "trav_sp" in df.columns:
        speed = F.col("trav_sp").try_cast("double")
        out = out.withColumn("trav_sp", F.when(speed >= sentinel, F.lit(0)).otherwise(speed.try_cast("int")))
    if "mod_year" in df.columns:
        out = out.withColumn("mod_year", digits_only_int("mod_year"))
    if "deaths" in df.columns:
        deaths = F.col("deaths").try_cast("double").try_cast("int")
        out = out.withColumn("deaths", F.when(deaths >= 0, deaths))
    return out


def clean(std: DataFrame, dataset: str) -> DataFrame:
    """Drop mostly-empty columns, repair vehicle values, drop unwanted columns; keep every row."""
    kept = keep_filled_columns(std)
    out = std.select(*kept, LANDED_YEAR)
    if dataset == "vehicle":
        out = repair_vehicle(out)
    return out.drop(*[c for c in DROP_LISTS[dataset] if c in out.columns])


def visible(df: DataFrame) -> DataFrame:
    """The table without its hidden bookkeeping columns."""
    return df.select(*_text(df))


# -- reports over the landing -------------------------------------------------

def extract_archive_members(ingest: ReleaseIngest) -> DataFrame:
    """One row per archive and crash dataset: member, size and landing status."""
    return ingest.members().select("archive_name", "year", "dataset", "member", "bytes", "status")


def report_unreadable_files(ingest: ReleaseIngest) -> DataFrame:
    """Archives that could not be used and landed files skipped as malformed."""
    members = ingest.members()
    skipped = members.where(F.col("status") == "skipped").select(
        "archive_name", "year", F.lit(None).cast("string").alias("dataset"), F.col("reason"))
    bad = [(y, d) for d in ("accident", "vehicle") for y in ingest.bad_years(d)]
    schema = T.StructType([T.StructField("year", T.IntegerType()), T.StructField("dataset", T.StringType())])
    bad_df = ingest.spark.createDataFrame(bad, schema)
    malformed = (members.where(F.col("status") == "landed")
                 .join(bad_df, ["year", "dataset"], "inner")
                 .select("archive_name", "year", "dataset", F.lit("malformed").alias("reason")))
    return skipped.unionByName(malformed)


def save_skipped_files(ingest: ReleaseIngest, path: str | None = None) -> None:
    """Writes the report of unreadable archives and skipped files beside the snapshots."""
    path = path or f"{ingest.landing.rstrip('/')}/_skipped-{uuid.uuid4().hex[:8]}"
    report_unreadable_files(ingest).coalesce(1).write.mode("errorifexists").json(path)


def landed_years(ingest: ReleaseIngest) -> DataFrame:
    """Years with at least one landed file."""
    return ingest.members().where(F.col("status") == "landed").select("year").distinct()


def pending_release_years(ingest: ReleaseIngest, wanted: Iterable[int] = range(2014, 2026)) -> DataFrame:
    """Wanted years that have nothing landed yet."""
    schema = T.StructType([T.StructField("year", T.IntegerType())])
    want = ingest.spark.createDataFrame([(int(y),) for y in sorted(set(wanted))], schema)
    return want.join(landed_years(ingest), "year", "left_anti")


def latest_landed_year(ingest: ReleaseIngest) -> DataFrame:
    """The most recent year with a landed file; exactly one row, null if none."""
    return landed_years(ingest).agg(F.max("year").cast("int").alias("latest_year"))


def schema_drift_report(ingest: ReleaseIngest) -> DataFrame:
    """Per dataset and header column: first and last year, years present, and gaps."""
    rows = []
    for dataset in ("accident", "vehicle"):
        rows += [(dataset, f.year, list(f.header)) for f in ingest.readable_files(dataset)]
    schema = T.StructType([T.StructField("dataset", T.StringType()), T.StructField("year", T.IntegerType()),
                           T.StructField("header", T.ArrayType(T.StringType()))])
    files = ingest.spark.createDataFrame(rows, schema)
    cols = (files.select("dataset", "year", F.explode(F.array_distinct("header")).alias("column_name"))
            .groupBy("dataset", "column_name")
            .agg(F.min("year").alias("first_year"), F.max("year").alias("last_year"),
                 F.count(F.lit(1)).cast("int").alias("years_present")))
    years = files.select("dataset", F.col("year").alias("y"))
    spans = (cols.join(years, "dataset")
             .where(F.col("y").between(F.col("first_year"), F.col("last_year")))
             .groupBy("dataset", "column_name").agg(F.count(F.lit(1)).alias("span")))
    return (cols.join(spans, ["dataset", "column_name"])
            .select("dataset", "column_name", "first_year", "last_year", "years_present",
                    (F.col("span") > F.col("years_present")).alias("gaps")))


def infer_column_types(ingest: ReleaseIngest) -> DataFrame:
    """Warehouse type, non-null count, longest text and text width of each cleaned column."""
    rows = []
    for dataset in ("accident", "vehicle"):
        cleaned = ingest.cleaned(dataset)
        if cleaned is not None:
            rows += profile_types(visible(cleaned), dataset)
    schema = T.StructType([
        T.StructField("dataset", T.StringType()), T.StructField("column_name", T.StringType()),
        T.StructField("data_type", T.StringType()), T.StructField("non_null", T.LongType()),
        T.StructField("max_length", T.IntegerType()), T.StructField("width", T.IntegerType())])
    return ingest.spark.createDataFrame(rows, schema)


# Decimal numbers, without the type suffixes that a cast to double accepts.
NUMBER = r"^\\s*[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?\\s*$"


def profile_types(df: DataFrame, dataset: str) -> list[tuple]:
    """Type each column from one aggregate of its values; returns one tuple per column.

    The aggregate is written as SQL text so a wide table costs one call.
    """
    aggs = []
    for i, c in enumerate(df.columns):
        text = f"CAST(`{c}` AS STRING)"
        aggs += [f"count({text}) AS n{i}",
                 f"count_if({text} IS NOT NULL AND try_cast({text} AS INT) IS NULL) AS ni{i}",
                 f"count_if(NOT {text} RLIKE '{NUMBER}') AS nd{i}",
                 f"max(length({text})) AS l{i}"]
    row = df.agg(*[F.expr(a) for a in aggs]).first()
    out = []
    for i, c in enumerate(df.columns):
        n = row[f"n{i}"]
        if n == 0:
            kind = "string"
        elif row[f"ni{i}"] == 0:
            kind = "int"
        elif row[f"nd{i}"] == 0:
            kind = "double"
        else:
            kind = "string"
        is_text = kind == "string"
        out.append((dataset, c, kind, int(n), row[f"l{i}"] if is_text else None,
                    ds.TEXT_WIDTHS.get(c, ds.DEFAULT_TEXT_WIDTH) if is_text else None))
    return out


MANIFEST_SCHEMA = T.StructType([
    T.StructField("generated_at", T.TimestampType()),
    T.StructField("target_year", T.IntegerType()),
    T.StructField("accident_rows", T.LongType()),
    T.StructField("vehicle_rows", T.LongType()),
    T.StructField("accident_path", T.StringType()),
    T.StructField("vehicle_path", T.StringType()),
])


def ingest_release_archives(ingest: ReleaseIngest, target_year: int = 2024,
                            out_root: str | None = None, by_year: bool = False) -> DataFrame:
    """Land, standardize and clean every year, write both snapshots and publish the manifest.

    With ``by_year``, the cleaned snapshots are partitioned by landed year.
    Fails, writing no manifest, when no accident or no vehicle file is readable.
    """
    out_root = (out_root or f"{ingest.landing.rstrip('/')}/_snapshots").rstrip("/")
    counts, paths = {}, {}
    for dataset in ("accident", "vehicle"):
        std = ingest.standardized(dataset)
        if std is None:
            raise ValueError(f"no readable {dataset} file in the release archives")
        write_csv_snapshot(visible(std), f"{out_root}/standardized/{dataset}")
        cleaned = clean(std, dataset) if by_year else visible(clean(std, dataset))
        path = f"{out_root}/cleaned/{dataset}"
        write_csv_snapshot(cleaned, path, partition_by=LANDED_YEAR if by_year else None)
        counts[dataset], paths[dataset] = read_csv_snapshot(ingest.spark, path, cleaned.schema).count(), path
    row = (dt.datetime.now(dt.timezone.utc), int(target_year),
           counts["accident"], counts["vehicle"], paths["accident"], paths["vehicle"])
    save_skipped_files(ingest, f"{out_root}/skipped")
    manifest = ingest.spark.createDataFrame([row], MANIFEST_SCHEMA)
    manifest.coalesce(1).write.mode("errorifexists").json(f"{out_root}/manifest")
    return manifest


def release_vs_warehouse_diff(release_crashes: DataFrame, accident: DataFrame) -> DataFrame:
    """Per release year and state: crash keys only in the release, only in the
    warehouse, in both, and in both with different fatalities.

    ``release_crashes`` are cleaned crash rows carrying their landed year;
    their key text is read as integers and rows with an incomplete key are
    left out. The warehouse side is restricted to the release years before the
    full outer join on the crash key. States group ignoring case and trailing
    spaces, taking the release's spelling when the crash is in both.
    """
    key = F.col("st_case").try_cast("int"), F.col("year").try_cast("int")
    release = (release_crashes
               .select(F.col(LANDED_YEAR).alias("release_year"), key[0].alias("st_case"), key[1].alias("year"),
                       F.col("state").alias("r_state"), F.col("fatals").try_cast("int").alias("r_fatals"))
               .where(F.col("st_case").isNotNull() & F.col("year").isNotNull())
               .groupBy("release_year", "st_case", "year")
               .agg(F.min("r_state").alias("r_state"), F.min("r_fatals").alias("r_fatals")))
    years = release.select(F.col("release_year").alias("year")).distinct()
    stored = (accident.join(years, "year", "left_semi")
              .select("st_case", "year", F.col("state").alias("w_state"), F.col("fatals").alias("w_fatals"),
                      F.lit(True).alias("in_store")))
    both = release.join(stored, ["st_case", "year"], "full_outer")
    in_release, in_store = F.col("release_year").isNotNull(), F.col("in_store").isNotNull()
    rows = both.select(
        F.coalesce(F.col("release_year"), F.col("year")).alias("release_year"),
        F.coalesce(F.col("r_state"), F.col("w_state")).alias("state"),
        (in_release & ~in_store).alias("release_only"),
        (~in_release).alias("warehouse_only"),
        (in_release & in_store).alias("in_both"),
        (in_release & in_store & ~F.col("r_fatals").eqNullSafe(F.col("w_fatals"))).alias("mismatch"))
    grouped = labelled_aggregate(rows.withColumn("_s", label_key("state")), ["release_year", "_s"], ["state"], {
        "release_only": F.count_if("release_only"), "warehouse_only": F.count_if("warehouse_only"),
        "in_both": F.count_if("in_both"), "fatality_mismatch": F.count_if("mismatch")})
    return grouped.select(F.col("release_year").cast("int"), "state", "release_only", "warehouse_only",
                          "in_both", "fatality_mismatch")


# -- entry points over a data root ---------------------------------------------

def ingest_for(spark: SparkSession, root: str) -> ReleaseIngest:
    """A new ingest run over the archives that ``root`` holds now."""
    return ReleaseIngest.start(spark, CrashTables(spark, root).crash_archives)


def _standardized(spark: SparkSession, root: str, dataset: str) -> DataFrame:
    run = ingest_for(spark, root)
    save_skipped_files(run)
    return visible(run.standardized(dataset))


def _cleaned(spark: SparkSession, root: str, dataset: str) -> DataFrame:
    run = ingest_for(spark, root)
    cleaned, path = visible(run.cleaned(dataset)), f"{run.landing}/_cleaned/{dataset}"
    write_csv_snapshot(cleaned, path)
    return read_csv_snapshot(spark, path, cleaned.schema)


def build_extract_archive_members(spark: SparkSession, root: str) -> DataFrame:
    return extract_archive_members(ingest_for(spark, root))


def build_report_unreadable_files(spark: SparkSession, root: str) -> DataFrame:
    return report_unreadable_files(ingest_for(spark, root))


def build_pending_release_years(spark: SparkSession, root: str) -> DataFrame:
    return pending_release_years(ingest_for(spark, root))


def build_latest_landed_year(spark: SparkSession, root: str) -> DataFrame:
    return latest_landed_year(ingest_for(spark, root))


def build_schema_drift_report(spark: SparkSession, root: str) -> DataFrame:
    return schema_drift_report(ingest_for(spark, root))


def build_infer_column_types(spark: SparkSession, root: str) -> DataFrame:
    return infer_column_types(ingest_for(spark, root))


def build_standardize_accident(spark: SparkSession, root: str) -> DataFrame:
    return _standardized(spark, root, "accident")


def build_standardize_vehicle(spark: SparkSession, root: str) -> DataFrame:
    return _standardized(spark, root, "vehicle")


def build_clean_accident(spark: SparkSession, root: str) -> DataFrame:
    return _cleaned(spark, root, "accident")


def build_clean_vehicle(spark: SparkSession, root: str) -> DataFrame:
    return _cleaned(spark, root, "vehicle")


def build_release_vs_warehouse_diff(spark: SparkSession, root: str) -> DataFrame:
    run = ingest_for(spark, root)
    return release_vs_warehouse_diff(run.cleaned("accident"), CrashTables(spark, root).accident)


def build_ingest_release_archives(spark: SparkSession, root: str) -> DataFrame:
    return ingest_release_archives(ingest_for(spark, root))


def build_backfill_release_years(spark: SparkSession, root: str) -> DataFrame:
    """Backfill every landed release year under ``root`` into a fresh copy of its warehouse."""
    from crashlens.plans.warehouse import Warehouse, backfill_release_years

    tables = CrashTables(spark, root)
    run = ingest_for(spark, root)
    years = [r.year for r in landed_years(run).collect()]
    wh = Warehouse.create(spark, scratch_path(spark, "warehouse"),
                          table_path(root, "accident"), table_path(root, "vehicle"))
    return backfill_release_years(wh, years, run.cleaned("accident"), run.cleaned("vehicle"), LANDED_YEAR)
