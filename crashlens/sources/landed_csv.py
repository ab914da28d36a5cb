"""Reading landed release CSV files, each under its own header.

Release files of different years have different, reordered columns. One
Spark CSV read over files with different headers binds values by position
and silently puts them in the wrong columns, so files are grouped by their
header (captured when they were landed) and each group is read with a
positional all-text schema built from that header. Groups are then unioned by
column name.

A file is skipped whole when a record has more fields than its header or broken
quoting; short records are kept and padded with nulls. Quoted text may hold line
breaks, which are read as one newline character each. Files that have such text are few; they are told by a scan of all lines and are
then judged, and later read, record by record.
"""

from __future__ import annotations

import csv
import io
import re
import sys
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crashlens.datasets import MISSING_TOKENS, RELEASE_ENCODING
from crashlens.session import qualified_path

# Executors need no installed copy of this module, see ``sources.archives``.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

FILE = "_file"


@dataclass(frozen=True)
class LandedFile:
    """A landed file: its path, release year, cleaned header names and whether quoted text has line breaks."""

    path: str
    year: int
    header: tuple[str, ...]
    line_breaks: bool = False


def _schema(header: Sequence[str]) -> T.StructType:
    return T.StructType([T.StructField(f"_c{i}", T.StringType()) for i in range(len(header))])


def read_header_group(spark: SparkSession, files: Sequence[LandedFile]) -> DataFrame:
    """Raw text rows of files sharing one header, with the file path.

    Short lines are padded with nulls; files with longer lines were already
    set aside by ``malformed_files``.

    Column ``_c<i>`` holds the i-th header column; names are applied later so
    that duplicate or odd header names never confuse the reader.
    """
    parts = []
    for line_breaks in sorted({f.line_breaks for f in files}):
        parts.append(_read(spark, [f for f in files if f.line_breaks == line_breaks], line_breaks))
    return reduce(DataFrame.union, parts)


def _read(spark: SparkSession, files: Sequence[LandedFile], line_breaks: bool) -> DataFrame:
    return (spark.read.schema(_schema(files[0].header))
            .option("header", True)
            .option("multiLine", line_breaks)
            .option("encoding", RELEASE_ENCODING)
            .option("mode", "PERMISSIVE")
            .option("enforceSchema", True)
            .option("escape", '"')
            .csv([f.path for f in files])
            .withColumn(FILE, F.col("_metadata.file_path")))


def _field_count(raw: Column) -> Column:
    """Fields on a raw CSV line: commas outside complete quoted sections, plus one."""
    unquoted = F.regexp_replace(raw, r'"[^"]*"', "")
    return F.size(F.split(unquoted, ",", -1))


def _broken_quoting(raw: Column) -> Column:
    """A quote left over once complete quoted sections are removed."""
    return F.contains(F.regexp_replace(raw, r'"[^"]*"', ""), F.lit('"'))


def doubtful_files(spark: SparkSession, groups: Iterable[Sequence[LandedFile]]) -> DataFrame:
    """Paths (``_file``) of landed files with a line that has extra fields or an open quote.

    All files are read in one plain-text scan: fields are counted as commas
    outside complete quoted sections (no CSV parser state needed) and compared
    with the width of that file's header, looked up by its landed year.
    """
    files = [f for group in groups for f in group]
    if not files:
        return spark.createDataFrame([], T.StructType([T.StructField(FILE, T.StringType())]))
    widths = F.create_map(*[x for f in files for x in (F.lit(f.year), F.lit(len(f.header)))])
    lines = spark.read.text([f.path for f in files]).withColumn(FILE, F.col("_metadata.file_path"))
    year = F.regexp_extract(F.col(FILE), r"/([0-9]+)/[^/]+$", 1).cast("int")
    line = F.col("value")
    bad = (_field_count(line) > F.element_at(widths, year)) | _broken_quoting(line)
    return (lines.groupBy(FILE).agg(F.count_if(bad).alias("bad_lines"))
            .where(F.col("bad_lines") > 0).select(FILE))


_QUOTED = re.compile(r'"[^"]*"')


def broken_records(lines: Iterable[str], width: int) -> bool:
    """Whether a CSV record has more than ``width`` fields or a quote that is not part of quoted text."""
    csv.field_size_limit(1 << 30)
    taken: list[str] = []

    def noted() -> Iterator[str]:
        for line in lines:
            taken.append(line)
            yield line

    try:
        for record in csv.reader(noted(), strict=True):
            if len(record) > width or '"' in _QUOTED.sub("", "".join(taken)):
                return True
            taken.clear()
    except csv.Error:
        return True
    return False


def malformed_years(spark: SparkSession, files: Sequence[LandedFile]) -> set[int]:
    """Years of those ``files`` that have a broken record. Each file is a task, which reads it as a stream."""
    if not files:
        return set()

    def judge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyarrow import fs

        for batch in batches:
            bad = []
            for row in batch.itertuples(index=False):
                system, path = fs.FileSystem.from_uri(row.path)
                with system.open_input_stream(path) as stream, io.TextIOWrapper(stream, RELEASE_ENCODING, newline="") as text:
                    bad.append(broken_records(text, row.width))
            yield pd.DataFrame({"year": batch["year"][bad]})

    rows = [(qualified_path(spark, f.path), f.year, len(f.header)) for f in files]
    listed = spark.createDataFrame(rows, "path string, year int, width int").repartition(len(rows), "path")
    return {r.year for r in listed.mapInPandas(judge, "year int").collect()}


def _sql_text(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


_TOKENS_SQL = ", ".join(_sql_text(t) for t in MISSING_TOKENS)


def missing_to_null(column: str) -> Column:
    """Column ``column`` with missing-value tokens as null; other text unchanged.

    Built as one SQL expression, so a wide header costs one call per column.
    """
    quoted = f"`{column}`"
    return F.expr(f"CASE WHEN {quoted} IN ({_TOKENS_SQL}) THEN NULL ELSE {quoted} END")


def decode_labels(names: Sequence[str], keep_codes: Iterable[str]) -> list[tuple[str, str]]:
    """Plan how a header's columns map to output columns, as (output name, source name).

    For a column ``x`` with a label column ``xname``: a kept code keeps ``x``
    and drops ``xname``; otherwise the label's values replace ``x`` under the
    name ``x``, at the label's position. A label without its code is renamed
    to the code's name, unless that code is a kept one.
    """
    keep = set(keep_codes)
    present = set(names)
    labelled = {n[:-4] for n in names if n.endswith("name") and len(n) > 4}
    plan = []
    for n in names:
        if n.endswith("name") and len(n) > 4:
            base = n[:-4]
            if base in keep:
                continue
            plan.append((base, n))
        elif n in labelled and n not in keep and f"{n}name" in present:
            continue
        else:
            plan.append((n, n))
    return plan


def group_by_header(files: Iterable[LandedFile]) -> list[list[LandedFile]]:
    """Landed files grouped by identical header, in first-seen order."""
    groups: dict[tuple[str, ...], list[LandedFile]] = {}
    for f in files:
        groups.setdefault(f.header, []).append(f)
    return list(groups.values())
