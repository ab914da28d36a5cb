"""Toxicity scores for texts whose insults may be disguised.

Disguised words (l33t, s p a c e d, streeetched) are read through a noisy channel: every
character has the readings it may stand for, and a Viterbi search picks the most
likely path through this lattice under a character language model counted over all
documents. The restored words are then scored with word beginnings learned from
labelled documents.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from crashlens.llm.common import WordCodes
from crashlens.llm.ngram_join import counter_table, ngram_set
from crashlens.sources.tables import read_table

# Letters that a digit or symbol may stand for.
READINGS = {
    "0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "bg", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "(": "c", "€": "e", "£": "l", "*": "aeiou",
}
SIGNS = re.escape("".join(READINGS))
# A word with signs among its letters, or with a letter three times in a row.
DISGUISED = re.compile(rf"(?=.*[^\W\d_])(?=.*[{SIGNS}]|.*(.)\1\1)[{SIGNS}\w]+", re.DOTALL)
STRETCHED = re.compile(r"(.)\1\1")
# One-character words in a row, enough for the shortest telling word, in a string that has 1 for each of them and 0 for others.
SPACED = re.compile(b"\x01{3,}")
GAPS = ".-_*"
EDGES = ".,;:?!\"'()[]{}<>|#%&*$-_/\\"
# Signs at a word's edges that may be letters or mere punctuation.
EDGE_SIGNS = "".join(sign for sign in EDGES if sign in READINGS)
MARKS = "".join(mark for mark in EDGES if mark not in READINGS)

NO_LETTER = 24  # cost of reading a sign as punctuation, about that of a letter within a word
SYMBOLS = 32  # a to z have numbers of their own in the language model, other letters share five; 0 is the rest
ORDER = 4
SHORTEST_BEGINNING, LONGEST_BEGINNING = 3, 9
REPEATS = (1, 2, 4, 8, 16)
SAMPLE_ROWS = 12_000
PREDICT_AT = 0.7
# So many unseen documents with the overall share of toxic ones are added to every
# signal's own, since among very many signals some are right by chance.
CAUTION = 5
TELLING = 0.5


def symbol_of(letter: str) -> int:
    """A letter's number in the language model."""
    if "a" <= letter <= "z":
        return ord(letter) - 96
    return 27 + ord(letter) % 5 if letter.isalpha() else 0


class LetterModel:
    """Costs of the next letter after the three before it, in eighths of a bit."""

    def __init__(self, cost: np.ndarray):
        self.cost = cost

    @classmethod
    def of(cls, counts: np.ndarray) -> LetterModel:
        """The model of counted runs of four letters, backed off to pairs."""
        pairs = counts.reshape(-1, SYMBOLS, SYMBOLS).sum(0, dtype=np.float64) + 0.1
        shorter = pairs / pairs.sum(1, keepdims=True)
        full = counts.reshape(-1, SYMBOLS, SYMBOLS)
        cost = np.empty(full.shape, np.uint8)
        for i, part in enumerate(full):
            likely = (part + 5 * shorter) / (part.sum(1, keepdims=True, dtype=np.float64) + 5)
            cost[i] = np.minimum(-8 * np.log2(likely), 255)
        return cls(cost.reshape(-1))

    def restore(self, lattice: list[list[str]]) -> tuple[float, str]:
        """The likeliest text that takes one reading from every place, and its cost a letter.

        A place read as nothing costs as much as an average letter, or short texts would always win.
        Paths are chains of readings, so that time grows evenly with the number of places.
        """
        paths = {0: (0, None)}
        for readings in [*lattice, [" "]]:
            ahead: dict[int, tuple[int, tuple | None]] = {}
            for state, (cost, chain) in paths.items():
                for reading in readings:
                    now, total = state, cost if reading else cost + NO_LETTER
                    for letter in reading:
                        now = now * SYMBOLS + symbol_of(letter)
                        total += int(self.cost[now])
                        now %= SYMBOLS ** (ORDER - 1)
                    if now not in ahead or total < ahead[now][0]:
                        ahead[now] = total, (reading, chain)
            paths = ahead
        cost, chain = min(paths.values(), key=lambda path: path[0])
        parts = []
        while chain:
            reading, chain = chain
            parts.append(reading)
        text = "".join(reversed(parts))
        return cost / len(text), text.strip()


def lattice_of(word: str) -> list[list[str]]:
    """The readings of each run of equal characters."""
    out = []
    for run in re.finditer(r"(.)\1*", word, re.DOTALL):
        character, length = run[1], len(run[0])
        letters = READINGS.get(character, character)
        # A stretched letter was one or two.
        sizes = (1, 2) if length > 2 else (length,)
        out.append([letter * size for letter in letters for size in sizes])
    return out


def spaced_lattices(letters: str) -> Iterator[list[list[str]]]:
    """Readings of letters written apart, where a new word may begin at each of them.

    Three equal letters may be a stretched one or belong to two words, so they are read both ways.
    """
    ways = [[READINGS.get(letter, letter) for letter in letters]]
    if STRETCHED.search(letters):
        ways.append([readings for run in re.finditer(r"(.)\1*", letters, re.DOTALL)
                     for readings in (lattice_of(run[0]) if len(run[0]) > 2 else [READINGS.get(run[1], run[1])] * len(run[0]))])
    for way in ways:
        yield [[start + reading for reading in readings for start in ("", " ")] for readings in way]


def letter_codes(text: str) -> np.ndarray:
    """Codes of all runs of ORDER characters in the lower-cased text."""
    points = np.frombuffer(f"   {text.lower()}   ".encode("utf-32-le", "surrogatepass"), np.uint32)
    symbols = _SYMBOL_TABLE[np.minimum(points, len(_SYMBOL_TABLE) - 1)]
    out = symbols[:len(symbols) - ORDER + 1].astype(np.uint64)
    for i in range(1, ORDER):
        out = out * np.uint64(SYMBOLS) + symbols[i:len(symbols) - ORDER + 1 + i]
    return out


_SYMBOL_TABLE = np.array([symbol_of(chr(i)) for i in range(0x2000)] + [0], np.uint8)


def letter_counts(docs: DataFrame) -> np.ndarray:
    """How often each run of four letters occurs in all texts."""
    def members(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for batch in batches:
            for i in range(0, batch.num_rows, 64):
                yield letter_codes("   ".join(t for t in batch.column(0)[i:i + 64].to_pylist() if t))

    return counter_table(docs.select("text"), members, 5 * ORDER)


class Reader:
    """Reads texts as distinct restored words, each disguised word decoded once."""

    MOST = 100_000

    def __init__(self, model: LetterModel):
        self.model, self.known, self.single = model, {}, {}

    def _apart(self, letters: str) -> set[str]:
        """The words in letters written apart, and all letters as one word."""
        out = set()
        for lattice in spaced_lattices(letters):
            text = self.model.restore(lattice)[1]
            out.update(text.split(), [text.replace(" ", "")])
        return out

    def _word(self, token: str) -> str:
        if token.isalpha() and not STRETCHED.search(token):
            return token
        word = token.strip(EDGES)
        start = token.find(word)
        before, after = token[:start], token[start + len(word):]
        before, after = before[len(before.rstrip(EDGE_SIGNS)):], after[:len(after) - len(after.lstrip(EDGE_SIGNS))]
        if not before and not after and word.isalpha() and not STRETCHED.search(word):
            return word
        for whole in (token.strip(MARKS), word):
            if len(whole) > 4 and whole[1] in GAPS and not whole[1::2].strip(whole[1]):
                before, word, after = "", whole[::2], ""
                break
        if not DISGUISED.fullmatch(before + word + after):
            before = after = ""
            if not DISGUISED.fullmatch(word):
                return word
        edges = [[["", *readings] for readings in lattice_of(signs)] for signs in (before, after)]
        return self.model.restore([*edges[0], *lattice_of(word), *edges[1]])[1]

    def words(self, text: str | None) -> set[str]:
        """The text's distinct words in lower case, disguised ones restored."""
        ordered = (text or "").lower().split()
        tokens, known = {*ordered}, self.known
        new = [token for token in tokens if token not in known]
        if new:
            if len(known) > self.MOST:
                known.clear()
                self.single.clear()
                new = tokens
            known.update((token, self._word(token)) for token in new)
            # Marks around a single letter, as at the end of a sentence, don't make it a longer word.
            self.single.update((token, token if len(token) == 1 else token.strip(EDGES)) for token in new
                               if len(token) == 1 or len(token.strip(EDGES)) == 1)
        out = {known[token] for token in tokens}
        for run in SPACED.finditer(bytes(map(self.single.__contains__, ordered))):
            out |= self._apart("".join(self.single[token] for token in ordered[run.start():run.end()]))
        return out


def signals_of(words: set[str]) -> Iterator[tuple[str, int]]:
    """(word or word beginning with ``~``, how many different words at least share it)."""
    beginnings: Counter[str] = Counter()
    for word in words:
        if len(word) >= SHORTEST_BEGINNING:
            yield word, 1
            beginnings.update([word[:n] for n in range(SHORTEST_BEGINNING, min(len(word), LONGEST_BEGINNING) + 1)])
    for beginning, count in beginnings.items():
        for least in REPEATS:
            if count >= least:
                yield beginning + "~", least


class ToxicModel:
    """The letter model, and the share of toxic documents behind each telling signal."""

    def __init__(self, letters: LetterModel, weights: dict[tuple[str, int], float], base: float):
        self.letters, self.weights, self.base = letters, weights, base
        self.words = {signal: weight for (signal, _), weight in weights.items() if not signal.endswith("~")}
        self.starts = {signal[:-1] for signal, _ in weights if signal.endswith("~")}
        self.stems = {start[:SHORTEST_BEGINNING] for start in self.starts}

    def score(self, words: set[str]) -> float:
        """From 0 to 1: the strongest beginning, or the chance that one of the telling words is right.

        Without either the score is half the overall share.
        """
        best, doubt, beginnings = self.base / 2, 1.0, Counter()
        for word in sorted(words & self.words.keys()):
            weight = self.words[word]
            best = max(best, weight)
            if weight >= TELLING:
                doubt *= 1 - weight
        for word in words:
            if word[:SHORTEST_BEGINNING] in self.stems:
                starts = (word[:n] for n in range(SHORTEST_BEGINNING, min(len(word), LONGEST_BEGINNING) + 1))
                beginnings.update(start for start in starts if start in self.starts)
        for start, count in beginnings.items():
            best = max(best, *(self.weights.get((start + "~", least), 0.0) for least in REPEATS if least <= count))
        return max(best, 1 - doubt)


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept out of learning: the checksum of its id leaves 1 when divided by 3."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def signal_weights(counts: dict[tuple[str, int], tuple[int, int]], base: float) -> dict[tuple[str, int], float]:
    """The cautious toxic share of every signal from its (toxic, all) documents.

    A beginning that owes its toxic documents to one longer beginning says nothing
    about other words, so the documents of its most toxic continuation don't count for it.
    """
    longer: dict[tuple[str, int], tuple[int, int]] = {}
    for (signal, least), found in counts.items():
        if signal.endswith("~"):
            shorter = signal[:-2] + "~", least
            longer[shorter] = max(longer.get(shorter, (0, 0)), found)
    weights = {}
    for key, (toxic, documents) in counts.items():
        less_toxic, less = longer.get(key, (0, 0))
        weights[key] = (toxic - less_toxic + CAUTION * base) / (max(documents - less, toxic - less_toxic) + CAUTION)
    return weights


@F.pandas_udf(LongType())
def text_mark(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
    """The smallest n-gram code of a text, which copies and most near copies share."""
    codes = WordCodes()
    for batch in texts:
        sets = (ngram_set(text, 3, codes) for text in batch)
        yield pd.Series([int(members[0] >> np.uint64(1)) if len(members) else -1 for members in sets], dtype="int64")


def fit_toxicity(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> ToxicModel:
    """Counts the letter model over all ``docs`` and learns signals from labelled ones.

    ``labels`` holds doc_id and toxic (0 or 1; other rows don't count). At most
    ``sample_rows`` labelled documents are used, picked by a hash of their id, none of
    them held out.
    """
    letters = LetterModel.of(letter_counts(docs))
    sent = docs.sparkSession.sparkContext.broadcast(letters.cost)
    chosen = (labels.filter(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
              .groupBy("doc_id").agg(F.max("toxic").alias("toxic")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows))
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("doc_id", "text", F.col("toxic").cast("int").alias("toxic"))
    # The words of one much copied document would otherwise look as telling as real insults. The
    # copy with the least id and text stands for all, however rows are partitioned.
    rows = (rows.groupBy(text_mark("text").alias("mark"), "toxic").agg(F.min(F.struct("doc_id", "text")).alias("least"))
            .select("least.text", "toxic"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = Reader(LetterModel(sent.value))
        totals: tuple[Counter, Counter] = Counter(), Counter()
        for batch in batches:
            for text, toxic in zip(*(c.to_pylist() for c in batch.columns)):
                signals = [("", 0), *signals_of(reader.words(text))]
                totals[0].update(signals)
                if toxic:
                    totals[1].update(signals)
        keys = list(totals[0])
        for i in range(0, len(keys), 50_000):
            part = keys[i:i + 50_000]
            yield pa.RecordBatch.from_arrays(
                [pa.array([k[0] for k in part]), pa.array([k[1] for k in part], pa.int32()),
                 pa.array([totals[1][k] for k in part], pa.int64()), pa.array([totals[0][k] for k in part], pa.int64())],
                names=["signal", "least", "toxic", "documents"])

    counts = (rows.mapInArrow(count, "signal string, least int, toxic long, documents long")
              .groupBy("signal", "least").agg(F.sum("toxic").alias("toxic"), F.sum("documents").alias("documents"))
              .filter("signal = '' or toxic >= 3 and toxic > 0.3 * documents").collect())
    overall = next((row for row in counts if row["signal"] == ""), None)
    base = (overall["toxic"] + 0.5) / (overall["documents"] + 5) if overall else 0.1
    known = {(row["signal"], row["least"]): (row["toxic"], row["documents"]) for row in counts if row["signal"]}
    return ToxicModel(letters, signal_weights(known, base), base)


def toxic_score(model: ToxicModel, spark: SparkSession):
    """A column function that scores whole texts with ``model``; null counts as empty."""
    sent = spark.sparkContext.broadcast((model.letters.cost, model.weights, model.base))

    @F.pandas_udf("double")
    def score(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        cost, weights, base = sent.value
        fitted = ToxicModel(LetterModel(cost), weights, base)
        reader = Reader(fitted.letters)
        for batch in texts:
            yield pd.Series([fitted.score(reader.words(text)) for text in batch], dtype="float64")

    return score


def drop_toxic(spark: SparkSession, docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that score below PREDICT_AT, with unchanged columns. A null text scores as an empty one."""
    score = toxic_score(fit_toxicity(docs, labels), spark)
    return docs.filter(score(docs["text"]) < PREDICT_AT)


def build_toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity score and verdict for every document."""
    docs = read_table(spark, root, "documents", ["doc_id", "text"])
    score = toxic_score(fit_toxicity(docs, read_table(spark, root, "labels")), spark)
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), score("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= PREDICT_AT).cast("int"))
