"""Ranked search for words: the best documents of many queries at once, exactly.

Documents are indexed in segments. A segment lists, for each query term, the documents
holding it and what the term adds to their scores. MaxScore skips documents whose terms can't
lift them into the results. Its usual bound adds up the greatest impact of each term. Here
frequent terms are paired: the documents holding both terms of a pair are intersected beforehand,
and the greatest sum of both impacts bounds the pair. That is less than the sum of their
maxima, since these seldom meet in one document.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crashlens.llm.common import small_batches
from crashlens.session import saved
from crashlens.sources.tables import read_table

TERM = re.compile(rb"[0-9a-z\x80-\xff]+")  # in UTF-8 with lower-case ASCII letters
BEST = 20
QUERIES_AT_ONCE = 2_000
SEGMENT_DOCUMENTS = 20_000
Query = list[tuple[int, int]]  # (term number, repeats)


def terms_of(text: str | None) -> list[bytes]:
    """All terms of a whole text, with repeats. Only A-Z are lower-cased."""
    return TERM.findall((text or "").encode().lower())


def write_segments(spark: SparkSession, docs: DataFrame, vocabulary: list[bytes]) -> DataFrame:
    """Indexes all documents for the given terms; one row per segment.

    Documents stay where they are read, so nothing is shuffled. ``found`` is how many
    documents have any term, ``words`` how many terms all have. The others are arrays, written
    as bytes: ``ids`` and ``lengths`` of documents, and ``places``, ``counts`` of documents by term, of which
    ``terms`` and ``holders`` give number and documents held.
    """
    numbers = {term: i for i, term in enumerate(vocabulary)}

    def segment(ids: list, lengths: list, held: list) -> pa.RecordBatch:
        sizes = [len(h) for h in held]
        pairs = np.array([pair for h in held for pair in h], np.int64).reshape(-1, 2)
        order = np.argsort(pairs[:, 0], kind="stable")
        terms, holders = np.unique(pairs[:, 0], return_counts=True)
        places = np.repeat(np.arange(len(held), dtype="<i4"), sizes)[order]
        arrays = (np.array(ids, "<i8"), np.array(lengths, "<i8"), places, pairs[order, 1].astype("<i4"))
        return pa.RecordBatch.from_arrays(
            [pa.array([sum(n > 0 for n in lengths)], pa.int64()), pa.array([sum(lengths)], pa.int64()),
             pa.array([terms.tolist()], pa.list_(pa.int32())), pa.array([holders.tolist()], pa.list_(pa.int64())),
             *(pa.array([a.tobytes()], pa.binary()) for a in arrays)],
            names=["found", "words", "terms", "holders", "ids", "lengths", "places", "counts"])

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, ids, lengths, held = numbers.keys(), [], [], []
        for batch in small_batches(batches):
            for doc_id, text in zip(*(c.to_pylist() for c in batch.columns)):
                counts = Counter(terms_of(text))
                ids.append(doc_id)
                lengths.append(counts.total())
                held.append([(numbers[term], counts[term]) for term in known & counts.keys()])
            if len(ids) >= SEGMENT_DOCUMENTS:
                yield segment(ids, lengths, held)
                ids, lengths, held = [], [], []
        if ids:
            yield segment(ids, lengths, held)

    ids = F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63)))
    columns = "found long, words long, terms array<int>, holders array<long>, ids binary, lengths binary, places binary, counts binary"
    return saved(spark, docs.select(ids.alias("doc_id"), "text").mapInArrow(index, columns), "segments")


def term_weights(segments: DataFrame) -> tuple[dict[int, int], dict[int, int], int, int]:
    """Weight and documents of every query term, then the documents with terms and the terms in all."""
    found, words = segments.agg(F.sum("found"), F.sum("words")).first()
    each = segments.select(F.explode(F.arrays_zip("terms", "holders")).alias("t")).groupBy("t.terms").agg(F.sum("t.holders").alias("n"))
    holders = {row["terms"]: row["n"] for row in each.collect()}
    weights = {term: math.floor(1000 * math.log((2 * found + 2) / (2 * n + 1))) for term, n in holders.items()}
    return weights, holders, found or 0, words or 0


def term_pairs(query: Query, holders: dict[int, int]) -> tuple[list[tuple], Query]:
    """A query's terms in pairs from the most frequent on, and the term left over."""
    terms = sorted((t for t in query if t[0] in holders), key=lambda t: (-holders[t[0]], t))
    return [tuple(sorted(pair)) for pair in zip(terms[::2], terms[1::2])], terms[len(terms) // 2 * 2:]


class Segment:
    """One segment with the impacts of its terms and the joint maxima of pairs."""

    def __init__(self, row: dict, weights: dict[int, int], found: int, words: int):
        self.ids, lengths = np.frombuffer(row["ids"], "<i8"), np.frombuffer(row["lengths"], "<i8")
        places, counts = np.frombuffer(row["places"], "<i4"), np.frombuffer(row["counts"], "<i4").astype(np.int64)
        shortness = 75 + 25 * lengths * found // max(words, 1)
        impacts = 1_000_000_000 * counts // (1000 * counts + 12 * shortness[places])
        self.lists, start = {}, 0
        for term, size in zip(row["terms"], row["holders"]):
            self.lists[term] = places[start:start + size], weights[term] * impacts[start:start + size]
            start += size
        self.greatest = {term: int(impact.max()) for term, (_, impact) in self.lists.items()}
        self.joint: dict[tuple, int] = {}
        self.scores = np.zeros(len(self.ids), np.int64)

    def bound(self, unit: tuple) -> int:
        """The most that the terms of ``unit``, one or two, can add to a document's score."""
        held = [(term, times) for term, times in unit if term in self.lists]
        if len(held) < 2:
            return sum(self.greatest[term] * times for term, times in held)
        if unit not in self.joint:
            (a, of_a), (b, of_b) = held
            places, impacts = self.lists[a]
            self.scores[places] = impacts * of_a
            others, more = self.lists[b]
            both = self.scores[others]
            shared = (both + more * of_b)[both > 0]
            self.scores[places] = 0
            self.joint[unit] = max(self.greatest[a] * of_a, self.greatest[b] * of_b, int(shared.max(initial=0)))
        return self.joint[unit]

    def _add(self, unit: tuple, places: np.ndarray, scores: np.ndarray) -> None:
        """Adds what the terms of ``unit`` give to the documents at the sorted ``places``."""
        for term, times in unit:
            if term in self.lists:
                held, impacts = self.lists[term]
                at = np.minimum(np.searchsorted(held, places), len(held) - 1)
                scores += np.where(held[at] == places, impacts[at] * times, 0)

    def search(self, units: list[tuple], best: int) -> tuple[np.ndarray, np.ndarray]:
        """(ids, scores) of the best documents with a score above 0; of equal scores the smaller ids."""
        bounds = [self.bound(unit) for unit in units]
        order = sorted((i for i, bound in enumerate(bounds) if bound), key=bounds.__getitem__, reverse=True)
        if not order:
            return self.ids[:0], self.scores[:0]
        units, bounds = [units[i] for i in order], np.array([bounds[i] for i in order])
        rest = np.append(bounds[::-1].cumsum()[::-1], 0)  # the most that this unit and later ones can add
        least, done = 1, 0
        # Later units alone can't reach the results once their bounds add up to less than the
        # worst result so far; until then their documents are all considered.
        while done < len(units) and rest[done] >= least:
            for term, times in units[done]:
                if term in self.lists:
                    held, impacts = self.lists[term]
                    self.scores[held] += impacts * times
            done += 1
            places = np.flatnonzero(self.scores)
            if len(places) >= best:
                least = max(least, int(np.partition(self.scores[places], -best)[-best]))
        scores = self.scores[places]
        self.scores[places] = 0
        for unit, left in zip(units[done:], rest[done:]):
            keep = scores + left >= least
            places, scores = places[keep], scores[keep]
            self._add(unit, places, scores)
            if len(places) >= best:
                least = max(least, int(np.partition(scores, -best)[-best]))
        keep = scores >= least
        places, scores = places[keep], scores[keep]
        first = np.lexsort((self.ids[places], -scores))[:best]
        return self.ids[places[first]], scores[first]


def _search_block(spark: SparkSession, docs: DataFrame, rows: list, best: int) -> DataFrame:
    texts = [Counter(terms_of(row["text"])) for row in rows]
    vocabulary = sorted(set().union(*texts))
    numbers = {term: i for i, term in enumerate(vocabulary)}
    segments = write_segments(spark, docs, vocabulary)
    weights, holders, found, words = term_weights(segments)
    plans = []
    for row, counts in zip(rows, texts):
        pairs, single = term_pairs([(numbers[term], n) for term, n in counts.items()], holders)
        plans.append((row["query"], row["item_id"], pairs + [(term,) for term in single]))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, 1):
            segment = Segment(batch.to_pylist()[0], weights, found, words)
            out: list[list] = [[], [], [], []]
            for query, item, units in plans:
                ids, scores = segment.search(units, best)
                for column, values in zip(out, ([query] * len(ids), [item] * len(ids), ids.tolist(), scores.tolist())):
                    column += values
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in out], names=["query", "item_id", "doc_id", "score"])

    hits = segments.repartition(max(1, segments.count())).mapInArrow(search, "query long, item_id long, doc_id long, score long")
    return saved(spark, hits, "hits")


def best_documents(spark: SparkSession, docs: DataFrame, queries: DataFrame, best: int = BEST) -> DataFrame:
    """(item_id, rank, doc_id, score) of each query's ``best`` highest-scoring documents.

    ``queries`` (item_id, text) are sent to the tasks in blocks of about ``QUERIES_AT_ONCE``, all
    documents being indexed for each. Repeated rows of either table count as rows of their own; null
    texts have no terms and find nothing; extra columns are ignored. Equal scores come by doc_id, a
    null one as the least number.
    """
    queries = saved(spark, queries.select(F.monotonically_increasing_id().alias("query"), F.col("item_id").cast("long"), "text"), "queries")
    blocks = queries.count() // QUERIES_AT_ONCE + 1
    hits = None
    for block in range(blocks):
        rows = queries.filter(F.pmod(F.xxhash64("query"), F.lit(blocks)) == block).collect()
        part = _search_block(spark, docs, rows, best)
        hits = part if hits is None else hits.union(part)
    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "doc_id"))
    return hits.withColumn("rank", rank).filter(F.col("rank") <= best).select("item_id", "rank", "doc_id", "score")


def build_best_documents(spark: SparkSession, root: str) -> DataFrame:
    """Ranks all documents for every benchmark item."""
    return best_documents(spark, read_table(spark, root, "documents", ["doc_id", "text"]), read_table(spark, root, "benchmark"))
