"""Quality rules learned from labelled documents as an ordered decision list.

Sequential covering: a rule is a conjunction of thresholds on text statistics.
It grows by the threshold that best separates bad documents from good ones, is
pruned on rows it did not grow on, and covers its documents before the next rule
is learned. The finished list is one Spark CASE expression that people can read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from crashlens.llm.common import WordCodes, distinct, window_codes
from crashlens.sources.tables import read_table

SYMBOLS = "#*$%&|<>"
SPACES = " \t\n\v\f\r"
CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
STATS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_distinct_words",
         "n_capitals", "n_exclamations")

# What rules may test, in terms of the statistics.
FEATURES = {
    "mean_word_length": "word_chars / greatest(n_words, 1)",
    "symbols_per_word": "n_symbols / greatest(n_words, 1)",
    "duplicate_line_share": "n_dup_lines / greatest(n_lines, 1)",
    "repeated_word_share": "n_repeat_words / greatest(n_words, 1)",
    "distinct_word_share": "n_distinct_words / greatest(n_words, 1)",
    "capitals_per_char": "n_capitals / greatest(word_chars, 1)",
    "exclamations_per_word": "n_exclamations / greatest(n_words, 1)",
}
BASE_FAILED = "n_words < 10 or 100 * n_repeat_words > 20 * n_words"
SAMPLE_ROWS = 20_000

Condition = tuple[str, str, float]


def stats_of(text: str | None, codes: WordCodes) -> tuple[int, ...]:
    """The statistics named in STATS, of the whole text; null counts as empty."""
    if not text:
        return (0,) * len(STATS)
    data = text.encode("utf-8", "surrogatepass")
    hashed = codes.of(data)
    lines = [line for line in text.split("\n") if line.strip(SPACES)]
    windows = window_codes(hashed, 5)
    repeated = 0
    if len(windows) > 1:
        order = np.argsort(windows)
        same = np.diff(windows[order]) == 0
        starts = np.flatnonzero(np.bincount(order[np.r_[False, same] | np.r_[same, False]], minlength=len(windows)))
        if len(starts):
            # Words from each repeated window's start up to its end or the next one's start.
            repeated = int(np.minimum(np.diff(np.r_[starts, starts[-1] + 5]), 5).sum())
    return (len(hashed), len(text) - sum(map(text.count, SPACES)), sum(map(text.count, SYMBOLS)),
            len(lines) - len({*lines}), repeated, len(lines), len(distinct(hashed)),
            len(data) - len(data.translate(None, CAPITALS)), text.count("!"))


@F.pandas_udf(StructType([StructField(name, LongType()) for name in STATS]))
def text_stats(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    """Text statistics of each whole text."""
    codes = WordCodes()
    for batch in texts:
        yield pd.DataFrame([stats_of(text, codes) for text in batch], columns=STATS, dtype="int64")


def _best_condition(values: np.ndarray, bad: np.ndarray, names: list[str]) -> tuple[Condition, np.ndarray] | None:
    """The threshold whose rows gain the most information about being bad."""
    best, found = 1e-9, None
    prior = np.log2(max(bad.mean(), 1e-12))
    for k, name in enumerate(names):
        order = np.argsort(values[:, k], kind="stable")
        column, hits = values[order, k], np.cumsum(bad[order])
        ends = np.flatnonzero(column[1:] != column[:-1])
        if not len(ends):
            continue
        low_hits, low_rows = hits[ends], ends + 1
        for sign, p, n in (("<=", low_hits, low_rows), (">", hits[-1] - low_hits, len(column) - low_rows)):
            gain = p * (np.log2(np.maximum(p, 1e-12) / n) - prior)
            i = int(np.argmax(gain))
            if gain[i] > best:
                cut = float((column[ends[i]] + column[ends[i] + 1]) / 2)
                best, found = gain[i], (name, sign, cut)
    return found and (found, _holds(values, names, found))


def _holds(values: np.ndarray, names: list[str], condition: Condition) -> np.ndarray:
    name, sign, cut = condition
    column = values[:, names.index(name)]
    return column <= cut if sign == "<=" else column > cut


def _covers(values: np.ndarray, names: list[str], rule: list[Condition]) -> np.ndarray:
    return np.logical_and.reduce([np.ones(len(values), bool), *(_holds(values, names, c) for c in rule)])


def learn_rules(values: np.ndarray, bad: np.ndarray, names: list[str], precision: float = 0.9,
                least: int = 5, longest: int = 4) -> list[list[Condition]]:
    """An ordered list of rules that tell bad rows, learned by sequential covering.

    Every third row is kept out of growing and judges the pruned rule: it must
    cover at least ``least`` bad rows overall, and ``precision`` of what it covers must
    be bad. The list ends with the first rule that fails.
    """
    rules = []
    judge = np.arange(len(values)) % 3 == 2
    left = np.ones(len(values), bool)
    while (bad & left & ~judge).any():
        grow, rule = left & ~judge, []
        rows, marks = values[grow], bad[grow]
        while len(rule) < longest and not marks.all():
            step = _best_condition(rows, marks, names)
            if step is None:
                break
            rule.append(step[0])
            rows, marks = rows[step[1]], marks[step[1]]
        def worth(conditions: list[Condition]) -> tuple[float, int]:
            covered = _covers(values, names, conditions) & left & judge
            p, n = int((covered & bad).sum()), int(covered.sum())
            return (2 * p - n) / (n + 1), -len(conditions)
        rule = max((rule[:size] for size in range(1, len(rule) + 1)), key=worth, default=[])
        covered = _covers(values, names, rule) & left
        held_out = covered & judge
        if (not rule or (covered & bad).sum() < least or bad[covered].mean() < precision
                or (held_out.any() and bad[held_out].mean() < precision)):
            break
        rules.append(rule)
        left &= ~covered
    return rules


def rejected(rules: list[list[Condition]]) -> Column:
    """The decision list as a Spark CASE: the number of the first rule that fits, else null."""
    out = "null"
    for number, rule in reversed([*enumerate(rules, 1)]):
        test = " and ".join(f"({FEATURES[name]}) {sign} {cut!r}D" for name, sign, cut in rule)
        out = f"case when {test} then {number} else {out} end"
    return F.expr(f"cast({out} as int)")


def labelled_features(docs: DataFrame, labels: DataFrame, sample_rows: int) -> DataFrame:
    """doc_id, bad, base_failed and all features of the documents to learn from.

    Rows that fail the base rule are marked, not dropped: for a filter, Spark would compute
    the statistics a second time, in a second Python worker for each task.
    """
    chosen = (labels.filter("quality in (0, 1) and doc_id is not null").groupBy("doc_id").agg(F.min("quality").alias("quality"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows))
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")  # bounded by sample_rows
    rows = rows.select("doc_id", "quality", text_stats("text").alias("s")).select("doc_id", "quality", "s.*")
    return rows.select("doc_id", (F.col("quality") == 0).alias("bad"), F.expr(BASE_FAILED).alias("base_failed"),
                       *(F.expr(f"cast({e} as double)").alias(n) for n, e in FEATURES.items()))


def fit_rules(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> list[list[Condition]]:
    """Rules learned from at most ``sample_rows`` labelled documents, picked by a hash of their id.

    ``labels`` holds doc_id and quality (0 is bad, 1 good; other rows don't count).
    Without labels of both kinds the list is empty.
    """
    table = labelled_features(docs, labels, sample_rows).toPandas()
    table = table[~table["base_failed"].to_numpy(bool)].sort_values("doc_id", kind="stable")
    return learn_rules(table[[*FEATURES]].to_numpy(), table["bad"].to_numpy(bool), [*FEATURES])


def judge_quality(docs: DataFrame, rules: list[list[Condition]]) -> DataFrame:
    """Adds a struct ``quality`` to every row: the statistics, base_failed, failed_rule and kept.

    Texts with under ten words, null and empty ones included, fail the base rule.
    An existing column named ``quality`` is replaced; no row is dropped or merged.
    """
    # Kept apart from the input's columns, whose names may equal those of statistics.
    names = [c for c in docs.columns if c != "quality"]
    rows = docs.select(F.struct(*(docs[c] for c in names)).alias("_row"), text_stats(docs["text"]).alias("_stats"))
    rows = rows.select("_row", "_stats.*").withColumn("base_failed", F.expr(BASE_FAILED)).withColumn("failed_rule", rejected(rules))
    rows = rows.withColumn("kept", ~F.col("base_failed") & F.col("failed_rule").isNull())
    return rows.select("_row.*", F.struct(*STATS, "base_failed", "failed_rule", "kept").alias("quality"))


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that pass the base rule and the rules learned from ``labels``.

    Null and empty texts fail the base rule, which asks for ten words.
    """
    return judge_quality(docs, fit_rules(docs, labels)).filter("quality.kept").select(*docs.columns)


def build_quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Statistics and verdict for every document."""
    docs = read_table(spark, root, "documents", ["doc_id", "text"])
    rules = fit_rules(docs, read_table(spark, root, "labels"))
    return judge_quality(docs, rules).select(
        "doc_id", *(f"quality.{c}" for c in (*STATS[:5], "base_failed", "kept", "failed_rule")))
