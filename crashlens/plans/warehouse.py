"""Insert-only loading into the crash warehouse, safe to stop and rerun.

Parquet has no transactions, ``MERGE`` or identity columns, so a load is built
from plain writes whose effect is idempotent:

- Each table is a *base* snapshot plus an *appends* folder partitioned by load
  unit and attempt (``unit=<name>/attempt=<id>``). Every load writes an
  attempt of its own and never deletes or overwrites another one's files.
- A *ledger* lists committed units with the attempt that committed them. A load
  commits all of its units with one file, written last. Readers see the base plus
  committed attempts only; a load interrupted half-way is invisible and is
  repeated, as a new attempt, by the next run. New ids are a deterministic function
  of the data: above the base snapshot's largest id, a crash gets
  ``year * 10^10 + case number`` and a vehicle ``crash id * 10^4 + vehicle
  number``; keys outside those ranges get ranked ids (``operators.keys``) in a
  separate range above every encoded id.

Units (staged batches or release years) take effect one after the other, but they
are not applied one by one. The keys of all of them are matched with the warehouse
once. Then the order only matters for new keys that a unit repeats, and what remains
of those decides which parts are rejected (``rejected_parts``). So a load scans each
warehouse table once, however many units it has.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crashlens.operators.keys import next_id, sequential_ids
from crashlens.session import path_exists, scratch_path
from crashlens.sources.tables import CrashTables, table_path

LEDGER_SCHEMA = T.StructType([
    T.StructField("unit", T.StringType()),
    T.StructField("attempt", T.StringType()),
    T.StructField("seq", T.LongType()),
    T.StructField("batch_id", T.LongType()),
    T.StructField("table_name", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("rows_in", T.LongType()),
    T.StructField("inserted", T.LongType()),
    T.StructField("skipped", T.LongType()),
    T.StructField("orphans", T.LongType()),
])

OUTCOME_COLUMNS = ("batch_id", "table_name", "status", "rows_in", "inserted", "skipped", "orphans")


@dataclass(frozen=True)
class PartOutcome:
    table_name: str
    status: str
    rows_in: int
    inserted: int
    skipped: int
    orphans: int


@dataclass(frozen=True)
class LedgerEntry:
    """A unit's name, its place in the load order, the batch or year it stands for and its outcomes."""

    unit: str
    seq: int
    batch_id: int | None
    outcomes: tuple[PartOutcome, ...] = ()


@dataclass
class Warehouse:
    """A crash warehouse of base snapshots, committed appends and a ledger under ``root``."""

    spark: SparkSession
    root: str
    bases: dict[str, str] | None = None
    run_id: str = field(default_factory=lambda: uuid.uuid4().hex[:16])
    _units: dict[str, str] | None = None
    _id_bases: dict[str, int] | None = None

    def _path(self, *parts: str) -> str:
        return "/".join([self.root.rstrip("/"), *parts])

    @classmethod
    def create(cls, spark: SparkSession, root: str, accident: DataFrame | str,
               vehicle: DataFrame | str) -> "Warehouse":
        """Start a warehouse at ``root`` on base snapshots of the crash and vehicle tables.

        A path is used in place as an immutable base snapshot (nothing is ever
        written there); a DataFrame is first written under ``root``.
        """
        bases = {}
        for name, source in (("accident", accident), ("vehicle", vehicle)):
            if isinstance(source, str):
                bases[name] = source
            else:
                bases[name] = f"{root.rstrip('/')}/{name}/base"
                source.write.mode("errorifexists").parquet(bases[name])
        return cls(spark, root, bases)

    def base(self, name: str) -> DataFrame:
        """The immutable base snapshot of table ``name``."""
        path = (self.bases or {}).get(name) or self._path(name, "base")
        return self.spark.read.parquet(path)

    def id_base(self, name: str) -> int:
        """One more than the largest id of the base snapshot: new ids start above it."""
        if self._id_bases is None:
            self._id_bases = {}
        if name not in self._id_bases:
            self._id_bases[name] = next_id(self.base(name))
        return self._id_bases[name]

    # -- ledger --------------------------------------------------------------
    def ledger(self) -> DataFrame:
        path = self._path("_ledger")
        if not path_exists(self.spark, path):
            return self.spark.createDataFrame([], LEDGER_SCHEMA)
        return self.spark.read.schema(LEDGER_SCHEMA).parquet(path).select(*LEDGER_SCHEMA.fieldNames())

    def committed(self) -> dict[str, str]:
        """Committed unit -> the attempt that committed it (read once, then kept up to date)."""
        if self._units is None:
            rows = self.ledger().groupBy("unit").agg(F.min("attempt").alias("attempt")).collect()
            self._units = {r.unit: r.attempt for r in rows}
        return dict(self._units)

    def committed_units(self) -> set[str]:
        return set(self.committed())

    def commit(self, entries: Iterable[LedgerEntry], attempt: str | None = None) -> None:
        """Make the units of ``entries`` visible, all at once: the ledger file appears whole or not at all."""
        attempt, entries = attempt or self.run_id, list(entries)
        rows = [(e.unit, attempt, e.seq, e.batch_id, o.table_name, o.status, o.rows_in, o.inserted, o.skipped, o.orphans)
                for e in entries for o in e.outcomes]
        self.spark.createDataFrame(rows, LEDGER_SCHEMA).coalesce(1).write.mode("errorifexists") \
            .parquet(self._path("_ledger", f"load={uuid.uuid4().hex[:16]}"))
        self.committed()
        self._units |= {e.unit: attempt for e in entries}

    # -- tables --------------------------------------------------------------
    def table(self, name: str) -> DataFrame:
        """Base rows plus the rows of committed units."""
        added = self.added(name)
        return self.base(name) if added is None else self.base(name).unionByName(added.drop("unit"))

    def added(self, name: str) -> DataFrame | None:
        """The rows that committed units added to table ``name``, with their ``unit``; None before the first load."""
        committed = self.committed()
        path = self._path(name, "appends")
        if not committed or not path_exists(self.spark, path):
            return None
        schema = T.StructType(self.base(name).schema.fields + [T.StructField("unit", T.StringType()),
                                                               T.StructField("attempt", T.StringType())])
        appended = self.spark.read.schema(schema).parquet(path)
        pairs = [f"{u}/{a}" for u, a in sorted(committed.items())]
        return appended.where(F.concat_ws("/", "unit", "attempt").isin(pairs)).drop("attempt")

    def write_unit(self, name: str, unit: str, rows: DataFrame) -> None:
        """Write this run's attempt of a unit's accepted rows (never another run's files)."""
        rows.write.mode("errorifexists").parquet(self.unit_path(name, unit))

    def unit_path(self, name: str, unit: str) -> str:
        return self._path(name, "appends", f"unit={unit}", f"attempt={self.run_id}")

    def write_units(self, name: str, rows: DataFrame, attempt: str) -> None:
        """Write the accepted rows of many units, named by column ``unit``, as one attempt."""
        (rows.withColumn("attempt", F.lit(attempt)).hint("rebalance", "unit")
         .write.mode("append").partitionBy("unit", "attempt").parquet(self._path(name, "appends")))

    def keep(self, name: str, rows: DataFrame) -> DataFrame:
        """An intermediate result of a load, written once under a name of its own and read back."""
        path = self._path("_work", f"{name}-{uuid.uuid4().hex[:12]}")
        rows.write.mode("errorifexists").parquet(path)
        return self.spark.read.schema(rows.schema).parquet(path)

    def stage(self, name: str, rows: DataFrame) -> DataFrame:
        """Fill this run's stage ``name`` with ``rows`` (replacing its contents) and read it back."""
        path = self._path("_stage", self.run_id, name)
        rows.write.mode("overwrite").parquet(path)
        return self.spark.read.parquet(path)

    def empty_stage(self, name: str, schema: T.StructType) -> None:
        """Empty this run's stage ``name`` after its unit is applied."""
        self.spark.createDataFrame([], schema).write.mode("overwrite") \
            .parquet(self._path("_stage", self.run_id, name))


# Encoded ids stay below this bound; ranked fallback ids start at it, so the two
# kinds never collide.
ENCODED_ID_LIMIT = 1 << 62
CASE_FACTOR = 10 ** 10
VEHICLE_FACTOR = 10 ** 4


def _crash_key_ids(accident: DataFrame, keys: DataFrame | None = None) -> DataFrame:
    """Crash id per natural key, restricted to ``keys`` when given.

    Restricting first lets the planner broadcast the (small, staged) keys into
    a semi join, so only matching crash rows are aggregated.
    """
    present = accident.where(F.col("st_case").isNotNull() & F.col("year").isNotNull())
    if keys is not None:
        present = present.join(keys.select("st_case", "year").distinct(), ["st_case", "year"], "left_semi")
    return present.groupBy("st_case", "year").agg(F.min("id").alias("accident_id"))


def _conformed(rows: DataFrame, target: DataFrame, *extra: str) -> DataFrame:
    return rows.select(*[F.col(c).cast(target.schema[c].dataType) if c in rows.columns
                         else F.lit(None).cast(target.schema[c].dataType).alias(c) for c in target.columns], *extra)


def rejected_parts(keys: DataFrame, key: list[str]) -> tuple[set[int], DataFrame]:
    """Which parts are rejected, and the accepted part (``born``) that brings each new key.

    ``keys`` has one row per part (``seq``) and key: its rows ``n``, whether the key is ``known``
    beforehand, and whether it is ``broken`` (a null part). A part is rejected if it has a broken key,
    or repeats a key that is not known by its turn. Whether an earlier part has made it known
    depends on that part's own fate. So the parts using such a key are gathered, and one row per
    different pattern of parts reaches the driver, which decides in order.
    """
    broken = {r.seq for r in keys.where("broken").select("seq").distinct().collect()}
    new = keys.where("NOT known AND NOT broken")
    repeated = new.where("n > 1").select(*key).distinct()
    uses = F.sort_array(F.collect_list(F.struct("seq", (F.col("n") > 1).alias("repeats"))))
    patterns = [r.uses for r in new.join(repeated, key, "left_semi").groupBy(*key).agg(uses.alias("uses")).select("uses").distinct().collect()]
    rejected = set(broken)
    for seq in sorted({use.seq for pattern in patterns for use in pattern} - broken):
        for pattern in patterns:
            if any(use.seq == seq and use.repeats for use in pattern) and not any(
                    use.seq < seq and use.seq not in rejected for use in pattern):
                rejected.add(seq)
                break
    accepted = new if not rejected else new.where(~F.col("seq").isin(rejected))
    return rejected, accepted.groupBy(*key).agg(F.min("seq").alias("born"))


def _new_ids(wh: Warehouse, name: str, fresh: DataFrame, id_col: str, encoded: Column, limits: list[Column], order: list[str]) -> DataFrame:
    """Rows with ids: the injective key encoding when all ``limits`` hold, else ranks above it."""
    fits = fresh.agg(*[F.coalesce(F.bool_and(limit), F.lit(True)) for limit in limits]).first()
    if all(fits):
        return fresh.withColumn(id_col, F.lit(wh.id_base(name)).cast("long") + encoded)
    return sequential_ids(fresh, order, max(next_id(wh.table(name)), ENCODED_ID_LIMIT), id_col)


def _per_part(rows: DataFrame, part: str, amount: Column) -> dict[int, int]:
    return {r[0]: int(r[1]) for r in rows.groupBy(part).agg(amount).collect()}


def load_crashes(wh: Warehouse, rows: DataFrame, vehicles: DataFrame) -> tuple[dict[int, PartOutcome], DataFrame, DataFrame]:
    """Match the crash rows of all parts (``seq``) with the warehouse.

    Known keys are skipped, never updated. A part is rejected whole if a key part is null or
    a key that is new by its turn occurs twice. Returns the outcome per part, the accepted rows with
    their id, and the crashes that these rows or ``vehicles`` name: (st_case, year, accident_id, born), where
    ``born`` is the part that adds the crash, -1 for stored ones.
    """
    key = ["st_case", "year"]
    stored = wh.keep("stored-crashes", _crash_key_ids(wh.table("accident"), rows.select(*key).union(vehicles.select(*key))))
    broken = F.col("st_case").isNull() | F.col("year").isNull()
    keys = wh.keep("crash-keys", rows.groupBy("seq", *key).agg(F.count(F.lit(1)).alias("n")).join(stored, key, "left").select(
        "seq", *key, "n", "accident_id", F.col("accident_id").isNotNull().alias("known"), broken.alias("broken")))
    rejected, born = rejected_parts(keys, key)
    # year * 10^10 + case number is injective for non-negative int case numbers.
    room = F.col("year") < (ENCODED_ID_LIMIT - wh.id_base("accident")) // CASE_FACTOR - 1
    with_ids = _new_ids(wh, "accident", wh.keep("new-crashes", born), "accident_id",
                        F.col("year").cast("long") * CASE_FACTOR + F.col("st_case").cast("long"),
                        [F.col("st_case") >= 0, F.col("year") >= 0, room], ["year", "st_case"])
    old = stored.withColumn("born", F.lit(-1))
    crashes = wh.keep("crashes", old.unionByName(with_ids.select(*key, "accident_id", F.col("born").cast("int"))))
    total, inserted = _per_part(keys, "seq", F.sum("n")), _per_part(crashes, "born", F.count(F.lit(1)))
    outcomes = {seq: PartOutcome("accident", "rejected", n, 0, 0, 0) if seq in rejected else
                PartOutcome("accident", "loaded", n, inserted.get(seq, 0), n - inserted.get(seq, 0), 0) for seq, n in total.items()}
    fresh = rows.join(crashes.select(*key, F.col("accident_id").alias("id"), F.col("born").alias("seq")), [*key, "seq"])
    return outcomes, fresh, crashes


def load_vehicles(wh: Warehouse, rows: DataFrame, crashes: DataFrame) -> tuple[dict[int, PartOutcome], DataFrame]:
    """Match the vehicle rows of all parts with their crashes and the warehouse.

    A row's parent is the crash with its ``(st_case, year)`` that is stored by its turn; rows without
    one are orphans and dropped. A part is rejected whole if a parented row has no number or a
    new vehicle occurs twice. Returns the outcome per part and the accepted rows with their ids.
    """
    key = ["accident_id", "veh_no"]
    parents = crashes.withColumnRenamed("born", "_since")
    parented = rows.join(parents, ["st_case", "year"], "left").withColumn(
        "accident_id", F.when(F.col("_since") <= F.col("seq"), F.col("accident_id"))).drop("_since")
    parts = parented.groupBy("seq", *key).agg(F.count(F.lit(1)).alias("n"))
    named = crashes.where("born = -1").select("accident_id").distinct()
    stored = (wh.table("vehicle").where(F.col("veh_no").isNotNull()).select(*key).join(named, "accident_id", "left_semi")
              .distinct().withColumn("known", F.lit(True)))
    keys = wh.keep("vehicle-keys", parts.join(stored, key, "left").select(
        "seq", *key, "n", F.coalesce("known", F.lit(False)).alias("known"),
        (F.col("accident_id").isNotNull() & F.col("veh_no").isNull()).alias("broken")))
    rejected, born = rejected_parts(keys.where(F.col("accident_id").isNotNull()), key)
    # crash id * 10^4 + vehicle number is injective for vehicle numbers below 10^4.
    room = F.col("accident_id") < (ENCODED_ID_LIMIT - wh.id_base("vehicle")) // VEHICLE_FACTOR - 1
    number = F.col("veh_no")
    with_ids = wh.keep("new-vehicles", _new_ids(
        wh, "vehicle", wh.keep("vehicles", born), "id", F.col("accident_id") * VEHICLE_FACTOR + number.cast("long"),
        [F.col("accident_id") >= 0, number >= 0, number < VEHICLE_FACTOR, room], key))
    total, inserted = _per_part(keys, "seq", F.sum("n")), _per_part(with_ids, "born", F.count(F.lit(1)))
    orphans = _per_part(keys.where(F.col("accident_id").isNull()), "seq", F.sum("n"))
    outcomes = {}
    for seq, n in total.items():
        lost, added = orphans.get(seq, 0), inserted.get(seq, 0)
        outcomes[seq] = (PartOutcome("vehicle", "rejected", n, 0, 0, lost) if seq in rejected else
                         PartOutcome("vehicle", "loaded", n, added, n - lost - added, lost))
    return outcomes, parented.join(with_ids.withColumnRenamed("born", "seq"), [*key, "seq"])


def load_units(wh: Warehouse, units: list[LedgerEntry], crash_rows: DataFrame, vehicle_rows: DataFrame,
               without: Iterable[tuple[int, str]] = ()) -> None:
    """Apply units in order and commit them together; their rows name them by ``seq``.

    Rows are staged first, so their source is read once. ``without`` lists (seq, table name) of parts that
    don't exist, as opposed to parts without rows.
    """
    if not units:
        return
    attempt, names = uuid.uuid4().hex[:16], wh.spark.createDataFrame([(u.seq, u.unit) for u in units], "seq int, unit string")
    crash_stage, vehicle_stage = wh.stage("accident_stage", crash_rows), wh.stage("vehicle_stage", vehicle_rows)
    crash_parts, new_crashes, crashes = load_crashes(wh, crash_stage, vehicle_stage)
    vehicle_parts, new_vehicles = load_vehicles(wh, vehicle_stage, crashes)
    for name, rows in (("accident", new_crashes), ("vehicle", new_vehicles)):
        wh.write_units(name, _conformed(rows.join(names, "seq"), wh.base(name), "unit"), attempt)
    missing, entries = set(without), []
    for unit in units:
        outcomes = tuple(PartOutcome(name, "none", 0, 0, 0, 0) if (unit.seq, name) in missing else
                         parts.get(unit.seq, PartOutcome(name, "loaded", 0, 0, 0, 0))
                         for name, parts in (("accident", crash_parts), ("vehicle", vehicle_parts)))
        entries.append(replace(unit, outcomes=outcomes))
    wh.commit(entries, attempt)
    wh.empty_stage("accident_stage", crash_stage.schema)
    wh.empty_stage("vehicle_stage", vehicle_stage.schema)


def batch_sequence(accident_batch: DataFrame, vehicle_batch: DataFrame) -> list[tuple[int, object]]:
    """Staged batch ids in load order (received time, then id); one small row per batch."""
    both = (accident_batch.select("batch_id", "received_at")
            .unionByName(vehicle_batch.select("batch_id", "received_at"))
            .groupBy("batch_id").agg(F.min("received_at").alias("received_at"))
            .orderBy("received_at", "batch_id"))
    return [(r.batch_id, r.received_at) for r in both.collect()]


def apply_staged_batch(wh: Warehouse, seq: int, batch_id: int, crash_rows: DataFrame,
                       vehicle_rows: DataFrame) -> None:
    """Apply one staged batch (crash part, then vehicle part) and commit it."""
    crash_rows, vehicle_rows = (rows.drop("batch_id", "received_at").withColumn("seq", F.lit(seq)) for rows in (crash_rows, vehicle_rows))
    load_units(wh, [LedgerEntry(f"batch-{batch_id}", seq, batch_id)], crash_rows, vehicle_rows)


def load_staged_batches(wh: Warehouse, accident_batch: DataFrame, vehicle_batch: DataFrame) -> DataFrame:
    """Apply every staged batch not yet committed, in order; return every batch's outcome.

    Rerunning after a stop resumes at the first uncommitted batch; rerunning
    after completion adds nothing.
    """
    done = wh.committed_units()
    pending = [LedgerEntry(f"batch-{batch_id}", seq, batch_id)
               for seq, (batch_id, _) in enumerate(batch_sequence(accident_batch, vehicle_batch)) if f"batch-{batch_id}" not in done]
    places = wh.spark.createDataFrame([(u.batch_id, u.seq) for u in pending], "batch_id long, seq int")
    load_units(wh, pending, *(rows.join(places, "batch_id").drop("batch_id", "received_at") for rows in (accident_batch, vehicle_batch)))
    return batch_outcomes(wh)


def batch_outcomes(wh: Warehouse) -> DataFrame:
    """The ledger's staged-batch outcomes, one row per batch and table."""
    committed = [f"{u}/{a}" for u, a in wh.committed().items()]
    return (wh.ledger().where(F.col("unit").startswith("batch-")
                              & F.concat_ws("/", "unit", "attempt").isin(committed))
            .select(*OUTCOME_COLUMNS))


def build_load_staged_batches(spark: SparkSession, root: str) -> DataFrame:
    """Load the staged batches under ``root`` into a fresh copy of its warehouse tables."""
    tables = CrashTables(spark, root)
    wh = Warehouse.create(spark, scratch_path(spark, "warehouse"),
                          table_path(root, "accident"), table_path(root, "vehicle"))
    return load_staged_batches(wh, tables.accident_batch, tables.vehicle_batch)


DIRECT_LOAD_SCHEMA = T.StructType([
    T.StructField("rows_in", T.LongType()),
    T.StructField("orphan_rows", T.LongType()),
    T.StructField("inserted", T.LongType()),
    T.StructField("status", T.StringType()),
])


def direct_load_vehicles(wh: Warehouse, vehicle_batch: DataFrame, unit: str | None = None) -> DataFrame:
    """Strict one-shot vehicle load keyed on ``(accident_id, vin)``.

    The whole stage is refused, writing nothing, when the crash table is empty,
    any row has no crash, or a new pair occurs twice (null VINs group
    together but never match a stored VIN). Otherwise new pairs are appended.
    A stage is known by its contents unless ``unit`` names it; one that is already
    loaded is not loaded again.
    """
    spark = wh.spark
    accident = wh.table("accident")
    stage = wh.stage("vehicle_stage", vehicle_batch.drop("batch_id", "received_at"))
    code = F.xxhash64(*stage.columns)
    rows, mixed, low = stage.agg(F.count(F.lit(1)), F.bit_xor(code), F.sum(F.pmod(code, F.lit(1 << 31)))).first()
    unit = unit or f"direct-load-{rows}-{mixed}-{low}"
    if unit in wh.committed_units():
        wh.empty_stage("vehicle_stage", stage.schema)
        return spark.createDataFrame([(rows, 0, 0, "loaded")], DIRECT_LOAD_SCHEMA)
    parented = stage.join(_crash_key_ids(accident, stage), ["st_case", "year"], "left")
    target = wh.table("vehicle")
    named = parented.select("accident_id", "vin").distinct()
    stored = (target.select("accident_id", "vin").join(named, ["accident_id", "vin"], "left_semi")
              .distinct().withColumn("known", F.lit(True)))
    groups = (parented.groupBy("accident_id", "vin").agg(F.count(F.lit(1)).alias("n"))
              .join(stored, ["accident_id", "vin"], "left"))
    orphan = F.col("accident_id").isNull()
    is_new = ~orphan & F.col("known").isNull()
    s = groups.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("rows_in"),
                   F.coalesce(F.sum(F.when(orphan, F.col("n"))), F.lit(0)).alias("orphans"),
                   F.count_if(is_new & (F.col("n") >= 2)).alias("repeated_new"),
                   F.coalesce(F.sum(F.when(is_new, F.col("n"))), F.lit(0)).alias("new_rows")).first()
    crashes_present = accident.limit(1).count() > 0
    if not crashes_present or s.orphans > 0 or s.repeated_new > 0:
        row = (s.rows_in, s.orphans, 0, "rejected")
    else:
        fresh = parented.join(stored, ["accident_id", "vin"], "left_anti")
        start = max(next_id(target), ENCODED_ID_LIMIT)
        with_ids = sequential_ids(fresh, ["accident_id", "vin", "veh_no"], start, "id")
        wh.write_unit("vehicle", unit, _conformed(with_ids, target))
        wh.commit([LedgerEntry(unit, 0, None, (PartOutcome("vehicle", "loaded", s.rows_in, s.new_rows, 0, 0),))])
        row = (s.rows_in, 0, s.new_rows, "loaded")
    wh.empty_stage("vehicle_stage", stage.schema)
    return spark.createDataFrame([row], DIRECT_LOAD_SCHEMA)


def build_direct_load_vehicles(spark: SparkSession, root: str) -> DataFrame:
    """Strictly load every staged vehicle under ``root`` into a fresh copy of its warehouse."""
    tables = CrashTables(spark, root)
    wh = Warehouse.create(spark, scratch_path(spark, "warehouse"),
                          table_path(root, "accident"), table_path(root, "vehicle"))
    return direct_load_vehicles(wh, tables.vehicle_batch)


BACKFILL_SCHEMA = T.StructType([
    T.StructField("year", T.IntegerType()),
    T.StructField("accident_status", T.StringType()),
    T.StructField("accidents_inserted", T.LongType()),
    T.StructField("vehicle_status", T.StringType()),
    T.StructField("vehicles_inserted", T.LongType()),
    T.StructField("orphans", T.LongType()),
])


def conform(rows: DataFrame, target: T.StructType, drop: Iterable[str] = ("id", "accident_id")) -> DataFrame:
    """Rows shaped like ``target`` (less ``drop``): matching columns cast, text that
    is not a number becoming null, absent columns null, other columns dropped."""
    present = set(rows.columns)
    return rows.select(*[
        (F.col(f.name).try_cast(f.dataType) if f.name in present else F.lit(None).cast(f.dataType)).alias(f.name)
        for f in target.fields if f.name not in set(drop)])


def backfill_release_years(wh: Warehouse, years: list[int], crash_rows: DataFrame | None,
                           vehicle_rows: DataFrame | None, year_col: str) -> DataFrame:
    """Load each release year's cleaned rows as one unit, in ascending year order.

    ``crash_rows`` and ``vehicle_rows`` carry the release year in ``year_col``;
    a None input means no readable file of that dataset. Years already
    committed are skipped, so a rerun resumes at the first unapplied year.
    """
    done = wh.committed_units()
    units = [LedgerEntry(f"year-{year}", seq, year) for seq, year in enumerate(sorted(years)) if f"year-{year}" not in done]
    places = wh.spark.createDataFrame([(u.batch_id, u.seq) for u in units], f"{year_col} int, seq int")
    parts, without = [], []
    for name, rows in (("accident", crash_rows), ("vehicle", vehicle_rows)):
        target = wh.base(name).schema
        if rows is None:
            rows = wh.spark.createDataFrame([], T.StructType([T.StructField(year_col, T.IntegerType())]))
        readable = {r[0] for r in rows.select(year_col).distinct().collect()}
        without += [(u.seq, name) for u in units if u.batch_id not in readable]
        parts.append(conform(rows.join(places, year_col), T.StructType([*target.fields, T.StructField("seq", T.IntegerType())])))
    load_units(wh, units, *parts, without)
    committed = [f"{u}/{a}" for u, a in wh.committed().items()]
    ledger = wh.ledger().where(F.col("unit").startswith("year-")
                               & F.concat_ws("/", "unit", "attempt").isin(committed))
    crash = ledger.where(F.col("table_name") == "accident").select(
        F.col("batch_id").cast("int").alias("year"), F.col("status").alias("accident_status"),
        F.col("inserted").alias("accidents_inserted"))
    vehicle = ledger.where(F.col("table_name") == "vehicle").select(
        F.col("batch_id").cast("int").alias("year"), F.col("status").alias("vehicle_status"),
        F.col("inserted").alias("vehicles_inserted"), "orphans")
    return crash.join(vehicle, "year").select(*BACKFILL_SCHEMA.fieldNames())
