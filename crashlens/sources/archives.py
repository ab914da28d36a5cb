"""Release archives: find the crash members of each ZIP and land them by year.

Archives are rows of a table (``archive_id``, ``year``, ``archive_name``,
``published_at``, ``content``). A ZIP cannot be split, so each archive is one
task: ``mapInPandas`` opens it on an executor with ``zipfile``, lists its
members and later streams the winning members straight to the landing folder
through ``pyarrow.fs`` (local, HDFS or object storage). Only member metadata,
one row per archive and dataset, ever leaves the executors.
"""

from __future__ import annotations

import csv
import io
import sys
import zipfile
import zlib
from collections.abc import Iterator
from contextlib import contextmanager

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crashlens.datasets import CRASH_MEMBERS, RELEASE_ENCODING
from crashlens.session import qualified_path

# The executor-side functions below travel with the task, so executors need
# no installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_BOM = b"\xef\xbb\xbf"

MEMBER_SCHEMA = T.StructType([
    T.StructField("archive_id", T.LongType()),
    T.StructField("archive_name", T.StringType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("published_at", T.TimestampNTZType()),
    T.StructField("dataset", T.StringType()),
    T.StructField("member", T.StringType()),
    T.StructField("bytes", T.LongType()),
    T.StructField("header", T.ArrayType(T.StringType())),
    T.StructField("reason", T.StringType()),
])

LANDED_SCHEMA = T.StructType([
    T.StructField("archive_id", T.LongType()),
    T.StructField("dataset", T.StringType()),
    T.StructField("path", T.StringType()),
    T.StructField("written", T.LongType()),
])


def clean_header(raw: bytes) -> list[str]:
    """Column names of a CSV header line: BOM removed, names trimmed and lowercased."""
    if raw.startswith(_BOM):
        raw = raw[len(_BOM):]
    text = raw.decode(RELEASE_ENCODING).rstrip("\r\n")
    names = next(csv.reader([text]), [])
    return [n.strip().lower() for n in names]


def crash_members(zf: zipfile.ZipFile) -> dict[str, zipfile.ZipInfo]:
    """The crash member of each dataset; on a repeated base name the later member wins."""
    chosen: dict[str, zipfile.ZipInfo] = {}
    for info in zf.infolist():
        if info.is_dir():
            continue
        base = info.filename.rsplit("/", 1)[-1].lower()
        for dataset, name in CRASH_MEMBERS.items():
            if base == name:
                chosen[dataset] = info
    return chosen


def _list_members(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        out = []
        for row in pdf.itertuples(index=False):
            base = {"archive_id": row.archive_id, "archive_name": row.archive_name,
                    "year": row.year, "published_at": row.published_at}
            try:
                zf = zipfile.ZipFile(io.BytesIO(row.content))
                members = crash_members(zf)
                headers = {}
                for dataset, info in members.items():
                    with zf.open(info) as fh:
                        headers[dataset] = clean_header(fh.readline())
                        while fh.read(1 << 20):  # to the end, where the checksum is compared
                            pass
            except (zipfile.BadZipFile, zipfile.LargeZipFile, zlib.error, csv.Error, OSError, EOFError, ValueError,
                    RuntimeError):
                out.append({**base, "dataset": None, "member": None, "bytes": None,
                            "header": None, "reason": "bad_archive"})
                continue
            if not members:
                out.append({**base, "dataset": None, "member": None, "bytes": None,
                            "header": None, "reason": "no_crash_files"})
            for dataset in sorted(members):
                info = members[dataset]
                out.append({**base, "dataset": dataset, "member": info.filename,
                            "bytes": info.file_size, "header": headers[dataset], "reason": None})
        yield pd.DataFrame(out, columns=MEMBER_SCHEMA.fieldNames())


def list_archive_members(archives: DataFrame) -> DataFrame:
    """One row per archive and crash dataset it holds, with the member's header.

    An archive that cannot be read whole or holds no crash member gives one row with
    a null dataset and ``reason`` 'bad_archive' or 'no_crash_files'. Each
    archive is its own task.
    """
    n = max(1, archives.select("archive_id").count())
    return (archives.repartition(n, "archive_id")
            .mapInPandas(_list_members, MEMBER_SCHEMA))


def choose_landed(members: DataFrame) -> DataFrame:
    """Add ``status``: 'landed', 'replaced' (a later archive of the year won) or 'skipped'.

    Among archives of one year that hold the same dataset, the latest
    ``published_at`` wins (then the larger archive id).
    """
    w = Window.partitionBy("year", "dataset").orderBy(F.col("published_at").desc(),
                                                      F.col("archive_id").desc())
    ranked = members.withColumn("_r", F.when(F.col("dataset").isNotNull(), F.row_number().over(w)))
    status = (F.when(F.col("dataset").isNull(), F.lit("skipped"))
              .when(F.col("_r") == 1, F.lit("landed")).otherwise(F.lit("replaced")))
    return ranked.withColumn("status", status).drop("_r")


def landed_path(root: str, year: int, dataset: str) -> str:
    """Where the landed file of ``dataset`` for ``year`` lives."""
    return f"{root.rstrip('/')}/{year}/{dataset}.csv"


def _writer(root: str, target_root: str):
    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyarrow import fs as pafs

        filesystem, base = pafs.FileSystem.from_uri(target_root)
        for pdf in batches:
            out = []
            for row in pdf.itertuples(index=False):
                zf = zipfile.ZipFile(io.BytesIO(row.content))
                info = zf.getinfo(row.member)
                target = f"{base.rstrip('/')}/{row.year}/{row.dataset}.csv"
                filesystem.create_dir(target.rsplit("/", 1)[0], recursive=True)
                written = 0
                with zf.open(info) as src, filesystem.open_output_stream(target) as dst:
                    while chunk := src.read(1 << 20):
                        dst.write(chunk)
                        written += len(chunk)
                out.append({"archive_id": row.archive_id, "dataset": row.dataset,
                            "path": landed_path(root, row.year, row.dataset), "written": written})
            yield pd.DataFrame(out, columns=LANDED_SCHEMA.fieldNames())
    return write


# The winner list (two rows per archive at most) is broadcast only below this size.
BROADCAST_WINNERS_LIMIT = 100_000


@contextmanager
def one_archive_per_batch(spark: SparkSession):
    """Hand archives to Python one row per Arrow batch: each row is a whole ZIP file."""
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    previous = spark.conf.get(key)
    spark.conf.set(key, "1")
    try:
        yield
    finally:
        spark.conf.set(key, previous)


def land_members(archives: DataFrame, chosen: DataFrame, root: str) -> DataFrame:
    """Write each landed member, bytes unchanged, to ``root/<year>/<dataset>.csv``.

    Returns one row per written file. A retried task rewrites the same file
    with the same bytes. Only the small winner list meets the archives: it is
    broadcast when its checked size allows, so archive bytes are shuffled only
    once, to spread archives over tasks.
    """
    winners = chosen.where(F.col("status") == "landed").select("archive_id", "dataset", "member")
    n = max(1, winners.count())
    if n <= BROADCAST_WINNERS_LIMIT:
        winners = F.broadcast(winners)
    work = archives.select("archive_id", "year", "content").join(winners, "archive_id", "inner")
    return work.repartition(n, "archive_id", "dataset").mapInPandas(
        _writer(root, qualified_path(archives.sparkSession, root)), LANDED_SCHEMA)
