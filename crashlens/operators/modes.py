"""Most-frequent values (modes) of several columns in one aggregation pass.

A profile needs the mode of several independent columns, and sometimes of a
tuple of columns. Computing each with its own ``groupBy`` would read and
shuffle the input once per mode. Instead every mode becomes one grouping set
of a single ``GROUPING SETS`` aggregate, and the group totals one more set:
Spark expands each input row once per set inside the map-side partial hash
aggregate, so only per-value counts are shuffled and the input is read once.
Small follow-up aggregates fold spellings of one key together and pick each
set's winner with ``min_by`` on an ordering struct (count descending, then the
tie-break keys).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ModePart:
    """One column of a mode: the comparison key, the value shown, tie direction.

    ``key`` decides grouping and ties; ``shown`` is the value reported for the
    group (its smallest member). A descending tie-break needs a numeric key.
    """

    key: Column
    shown: Column
    descending: bool = False


def grouped_modes(rows: DataFrame, by: Sequence[str],
                  modes: Mapping[str, Sequence[ModePart]],
                  totals: Mapping[str, Column] | None = None,
                  shown_names: Mapping[str, Sequence[str]] | None = None) -> DataFrame:
    """Per ``by`` group: each mode's most frequent all-non-null value, plus totals.

    Ties go to the smallest key (largest for descending parts). A mode without
    candidates is null. ``totals`` are aggregate expressions over all rows of
    the group (null when the input is empty). With ``by`` empty the result has
    exactly one row, also on empty input; otherwise one row per group with rows.

    ``shown_names`` names the output columns of each mode; by default a
    single-part mode is named after the mode and tuple parts ``<mode>_<i>``.
    """
    totals = dict(totals or {})
    by = list(by)
    keyed = []
    part_cols: dict[str, list[tuple[str, str, bool]]] = {}
    for m_idx, (name, parts) in enumerate(modes.items()):
        cols = []
        for p_idx, part in enumerate(parts):
            key_name, shown_name = f"__k{m_idx}_{p_idx}", f"__s{m_idx}_{p_idx}"
            keyed += [part.key.alias(key_name), part.shown.alias(shown_name)]
            cols.append((key_name, shown_name, part.descending))
        part_cols[name] = cols

    keys = [k for cols in part_cols.values() for k, _, _ in cols]
    spellings = [s for cols in part_cols.values() for _, s, _ in cols]
    # Spellings are grouping columns too, so the big aggregate keeps only
    # numeric buffers and runs as a hash aggregate; the smallest spelling per
    # key is chosen afterwards over the few aggregated rows.
    grouping_cols = by + keys + spellings
    sets = [by + [k for k, _, _ in cols] + [s for _, s, _ in cols] for cols in part_cols.values()]
    if totals:
        sets.append(list(by))
    width = len(grouping_cols)

    def gid(members: list[str]) -> int:
        return sum(1 << (width - 1 - i) for i, c in enumerate(grouping_cols) if c not in members)

    prepared = rows.select("*", *keyed)
    per_spelling = prepared.groupingSets(sets, *grouping_cols).agg(
        F.count(F.lit(1)).alias("__n"),
        F.grouping_id().alias("__gid"),
        *[expr.alias(f"__t{i}") for i, expr in enumerate(totals.values())],
    )
    counted = per_spelling.groupBy("__gid", *by, *keys).agg(
        F.sum("__n").alias("__n"),
        *[F.min(s).alias(s) for s in spellings],
        *[F.max(f"__t{i}").alias(f"__t{i}") for i in range(len(totals))],
    )

    picks = []
    for name, cols in part_cols.items():
        members = by + [k for k, _, _ in cols] + [s for _, s, _ in cols]
        candidate = F.col("__gid") == F.lit(gid(members))
        for k, _, _ in cols:
            candidate = candidate & F.col(k).isNotNull()
        order = [-F.col("__n")] + [(-F.col(k) if desc else F.col(k)) for k, _, desc in cols]
        value = F.struct(*[F.col(s).alias(f"v{i}") for i, (_, s, _) in enumerate(cols)])
        picks.append(F.min_by(value, F.when(candidate, F.struct(*order))).alias(f"__pick{len(picks)}"))
    total_gid = F.lit(gid(by))
    for i in range(len(totals)):
        picks.append(F.max(F.when(F.col("__gid") == total_gid, F.col(f"__t{i}"))).alias(f"__t{i}"))

    winners = counted.groupBy(*by).agg(*picks) if by else counted.agg(*picks)
    out_cols = [F.col(b) for b in by]
    for i, (name, t) in enumerate(totals.items()):
        out_cols.append(F.col(f"__t{i}").alias(name))
    for m_idx, (name, cols) in enumerate(part_cols.items()):
        names = (shown_names or {}).get(name)
        if names is None:
            names = [name] if len(cols) == 1 else [f"{name}_{i}" for i in range(len(cols))]
        out_cols += [F.col(f"__pick{m_idx}").getField(f"v{i}").alias(n) for i, n in enumerate(names)]
    return winners.select(*out_cols)
