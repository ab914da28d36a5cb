"""N-gram Jaccard join: documents that share most of their word n-grams.

Every document is the set of its n-grams, ordered from the rarest in the corpus to
the most frequent. Two sets as similar as asked must share one of their first
few members, so only those are joined. Lengths, the positions of the shared
member and short signatures of the sets rule out most pairs. The others are
compared once.

Many near copies of one text would still make pairs of each with each. So
documents are first compared with one central document of each list they are
in, then with a few members of each list's largest group. Afterwards, only pairs that
these links leave in separate components are tried.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from crashlens.llm.common import WordCodes, distinct, list_array, small_batches, window_codes
from crashlens.operators.components import components
from crashlens.session import saved
from crashlens.sources.tables import read_table

CHUNK = 1 << 16
SIGNATURE = 16  # 64-bit numbers
# How often, and how many, members of its list's largest group a document meets.
TURNS = 2
MEMBERS = 8


def ngram_set(text: str | None, size: int, codes: WordCodes) -> np.ndarray:
    """Sorted codes of the text's distinct word n-grams, with A-Z lower-cased.

    A text with fewer words is one n-gram; one without words is an empty set.
    """
    words = codes.of((text or "").encode("utf-8", "surrogatepass").lower())
    return distinct(window_codes(words, min(size, len(words))))


def set_code(members: np.ndarray) -> int | None:
    """A 64-bit code of the whole set; None for the empty set."""
    return xxhash.xxh3_64_intdigest(members.tobytes()) - 2**63 if len(members) else None


def counter_table(rows: DataFrame, members: Callable[[Iterator[pa.RecordBatch]], Iterator[np.ndarray]], bits: int) -> np.ndarray:
    """How often each of 2^bits hash slots occurs in ``members`` of all rows.

    Tasks count into a table of this fixed size and send its filled parts, which are
    added up part by part.
    """
    slots = np.uint64((1 << bits) - 1)
    schema = "part int, counts binary"

    def packed(parts: Iterator[tuple[int, np.ndarray]]) -> Iterator[pa.RecordBatch]:
        for part, counts in parts:
            yield pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), pa.array([zlib.compress(counts.tobytes(), 1)], pa.binary())],
                                             names=["part", "counts"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros(1 << bits, np.uint32)
        for codes in members(batches):
            np.add.at(table, (codes & slots).view(np.int64), np.uint32(1))  # in place, without a second table
        return packed((i, part) for i, part in enumerate(table.reshape(-1, CHUNK)) if part.any())

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, counts in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                values = np.frombuffer(zlib.decompress(counts), np.uint32)
                sums[part] = sums[part] + values if part in sums else values
        return packed(sums.items())

    out = np.zeros((max((1 << bits) // CHUNK, 1), CHUNK), np.uint32)
    for row in rows.mapInArrow(count, schema).repartition("part").mapInArrow(add, schema).collect():
        out[row["part"]] = np.frombuffer(zlib.decompress(row["counts"]), np.uint32)
    return out.reshape(-1)


def similar(overlap: Column, percent: int) -> Column:
    """Whether sets sized ``n`` and ``m`` with this overlap are similar enough."""
    return 100 * overlap >= percent * (F.col("n") + F.col("m") - overlap)


def sharing_pairs(left: DataFrame, right: DataFrame, percent: int, sizes: Column | None = None) -> DataFrame:
    """Pairs (a, b), a < b, that share a listed n-gram, fulfil ``sizes`` and can be similar by their sizes and its places.

    ``left`` has columns gram, a, n, i, from; ``right`` gram, b, m, j, to.
    """
    after = F.least(F.col("n") - F.col("i"), F.col("m") - F.col("j"))  # the shared n-gram and all that can follow it
    pairs = left.join(right, "gram").filter(F.col("from") != F.col("to")).filter(similar(F.least("n", "m"), percent))
    if sizes is not None:
        pairs = pairs.filter(sizes)
    return pairs.filter(similar(after, percent)).select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))


def is_early(size: str, place: str, percent: int) -> Column:
    """Whether an n-gram is among those of which a set shares one with every similar set that is not smaller.

    Sets of size n and m >= n share at least 2p / (100 + p) * n members, so they share one before the last of these.
    """
    return F.expr(f"{place} <= {size} - ({2 * percent} * {size} + {percent + 99}) div {100 + percent}")


def signature(members: np.ndarray) -> np.ndarray:
    """Per hash range one bit: whether an odd number of members falls into it.

    Two sets differ in at least as many members as their signatures do in bits.
    """
    counts = np.bincount((members >> np.uint64(54)).astype(np.int64), minlength=64 * SIGNATURE)
    return np.packbits((counts & 1).astype(bool)).view(np.int64)


def candidate_pairs(pairs: DataFrame, signatures: DataFrame, percent: int) -> DataFrame:
    """The distinct ``pairs`` (a, b) that can also be similar by the signatures of their sets."""
    pairs = pairs.distinct()
    for side, count, bits in (("a", "n", "x"), ("b", "m", "y")):
        pairs = pairs.join(signatures.select(F.col("node").alias(side), F.col("n").alias(count), F.col("signature").alias(bits)), side)
    differ = " + ".join(f"bit_count(x[{i}] ^ y[{i}])" for i in range(SIGNATURE))
    return pairs.filter(similar(F.expr(f"(n + m - ({differ})) div 2"), percent)).select("a", "b")


def verified(spark: SparkSession, pairs: DataFrame, texts: DataFrame, size: int, percent: int, bits: int) -> DataFrame:
    """The pairs whose whole sets are similar enough.

    A hashed table of the nodes in ``pairs`` keeps the sets of all other texts from moving.
    """
    nodes = pairs.select(F.explode(F.array("a", "b")).alias("node"))
    wanted = counter_table(nodes, lambda batches: (b.column(0).to_numpy().view(np.uint64) for b in batches), bits)
    wanted = spark.sparkContext.broadcast(np.packbits(wanted > 0))

    def sets_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes, table = WordCodes(), np.unpackbits(wanted.value)
        for batch in small_batches(batches):
            found = []
            for text in batch.column(0):
                members = ngram_set(text.as_py(), size, codes)
                node = set_code(members)
                if node is not None and table[node & (len(table) - 1)]:
                    found.append((node, members.view(np.int64)))
            nodes, sets = zip(*found) if found else ((), ())
            yield pa.RecordBatch.from_arrays([pa.array(nodes, pa.int64()), list_array(sets, pa.int64())], names=["node", "members"])

    sets = texts.select("text").mapInArrow(sets_of, "node long, members array<long>").groupBy("node").agg(F.first("members").alias("members"))
    both = pairs.join(sets.select(F.col("node").alias("a"), F.col("members").alias("x")), "a")
    both = both.join(sets.select(F.col("node").alias("b"), F.col("members").alias("y")), "b")
    both = both.select("a", "b", F.size("x").alias("n"), F.size("y").alias("m"), F.size(F.array_intersect("x", "y")).alias("overlap"))
    return both.filter(similar(F.col("overlap"), percent)).select("a", "b")


def by_largest_group(listed: DataFrame, found: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The rows of ``listed`` with their ``group``: those in their list's largest group, and the others.

    A node's group is its component in ``found``, or the node itself.
    """
    placed = listed.join(found, "node", "left").withColumn("group", F.coalesce("component", "node")).drop("component")
    sizes = placed.groupBy("gram", "group").agg(F.count("*").alias("size"))
    largest = sizes.groupBy("gram").agg(F.max(F.struct("size", "group")).alias("largest")).select("gram", F.col("largest.group").alias("main"))
    placed = placed.join(largest, "gram")
    return placed.filter("group = main").drop("main"), placed.filter("group != main").drop("main")


def near_duplicates(spark: SparkSession, docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """One row (doc_id, text_code, node, group, n_shingles, component_id) per row of ``docs``.

    Rows link when their sets of ``size``-word n-grams have a Jaccard similarity of
    ``percent`` hundredths or more; ``component_id`` is the smallest doc_id reachable over
    links, and ``group`` tells components apart even if they share this id. ``text_code`` is
    a hash of the text. ``node`` stands for the set, and is null for texts without words, which
    link with nothing. Rows with equal sets are one node throughout, so any number of
    exact copies costs one comparison. The driver holds tables of at most 2^24 counters.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.xxhash64("text").alias("text_code"))
    bits = min(max(math.ceil(math.log2(texts.count() * 16 + 1)), 16), 24)
    slots = np.uint64((1 << bits) - 1)

    def all_members(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        codes = WordCodes()
        for batch in batches:
            for text in batch.column(0):
                yield ngram_set(text.as_py(), size, codes)

    # Finer than whole powers of two, in a byte.
    counts = counter_table(texts.select("text"), all_members, bits)
    frequency = spark.sparkContext.broadcast(np.round(8 * np.log2(counts + 1.0)).astype(np.uint8))

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes, rank = WordCodes(), frequency.value
        for batch in small_batches(batches):
            rows = []
            for text in batch.column(1):
                members = ngram_set(text.as_py(), size, codes)
                order = np.argsort(rank[members & slots], kind="stable")
                prefix = len(members) - -(-percent * len(members) // 100) + 1 if len(members) else 0
                rows.append((set_code(members), len(members), members[order[:prefix]].view(np.int64), signature(members)))
            nodes, sizes, prefixes, signatures = zip(*rows) if rows else ((), (), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(2), pa.array(nodes, pa.int64()), pa.array(sizes, pa.int64()), list_array(prefixes, pa.int64()),
                 list_array(signatures, pa.int64())], names=["doc_id", "text_code", "node", "n_shingles", "prefix", "signature"])

    indexed = texts.mapInArrow(index, "doc_id long, text_code long, node long, n_shingles long, prefix array<long>, signature array<long>")
    rows = saved(spark, indexed, "ngram-prefixes")
    nodes = rows.filter("node is not null").groupBy("node").agg(F.first("n_shingles").alias("n"), F.first("prefix").alias("prefix"))
    listed = nodes.select("node", "n", F.posexplode("prefix").alias("i", "gram"))
    # Texts of one template share n-grams, but none early: such a list has no similar pair that another one lacks.
    listed = listed.withColumn("early", is_early("n", "i", percent))
    same_gram = Window.partitionBy("gram")
    listed = listed.withColumn("lists", F.count("*").over(same_gram)).withColumn("any_early", F.bool_or("early").over(same_gram))
    listed = listed.filter("lists > 1 AND any_early").drop("lists", "any_early")
    listed = saved(spark, listed, "shared-ngrams")

    signatures = rows.filter("node is not null").groupBy("node").agg(F.first("n_shingles").alias("n"), F.first("signature").alias("signature"))

    # A document is central when others share much of its prefix. Each list has one centre.
    shared = listed.groupBy("node").agg(F.count("*").alias("shared"))
    centre = listed.join(shared, "node").groupBy("gram").agg(F.max(F.struct("shared", "node", "n", "i")).alias("c"))
    centre = saved(spark, centre.select("gram", "c.node", "c.n", "c.i"), "ngram-centres")
    left = listed.select("gram", F.col("node").alias("a"), "n", "i", F.col("node").alias("from"))
    right = centre.select("gram", F.col("node").alias("b"), F.col("n").alias("m"), F.col("i").alias("j"), F.col("node").alias("to"))
    tried = saved(spark, candidate_pairs(sharing_pairs(left, right, percent), signatures, percent), "central-pairs")
    found = components(spark, verified(spark, tried, texts, size, percent, bits))

    # Members of a wide group are similar to some others of it, not always to the centre. So what is still outside a
    # list's largest group meets a few members of that, others on each list and in each turn.
    for turn in range(TURNS):
        inside, outside = by_largest_group(listed, found)
        part = F.pmod(F.xxhash64("node"), F.lit(MEMBERS))
        met = inside.groupBy("gram", part).agg(F.max(F.struct(F.xxhash64("gram", "node", F.lit(turn)), "node", "n", "i", "group")).alias("c"))
        left = outside.select("gram", F.col("node").alias("a"), "n", "i", F.col("group").alias("from"))
        right = met.select("gram", F.col("c.node").alias("b"), F.col("c.n").alias("m"), F.col("c.i").alias("j"), F.col("c.group").alias("to"))
        pairs = candidate_pairs(sharing_pairs(left, right, percent), signatures, percent).join(tried, ["a", "b"], "left_anti")
        pairs = saved(spark, pairs, f"member-pairs-{turn}")
        if pairs.isEmpty():
            break
        tried = tried.union(pairs)
        found = components(spark, found.toDF("a", "b").union(verified(spark, pairs, texts, size, percent, bits)))

    # What is left: on each list, documents outside its largest group against all others.
    inside, outside = by_largest_group(listed, found)
    # The smaller set of a pair must have the shared n-gram early, whichever of the two is outside.
    left = outside.select("gram", F.col("node").alias("a"), "n", "i", F.col("group").alias("from"), "early")
    right = inside.union(outside).select("gram", F.col("node").alias("b"), F.col("n").alias("m"), F.col("i").alias("j"),
                                         F.col("group").alias("to"), F.col("early").alias("also_early"))
    shared = (sharing_pairs(left.filter("early"), right, percent, F.col("n") < F.col("m"))
              .union(sharing_pairs(left, right.filter("also_early"), percent, F.col("n") >= F.col("m"))))
    rest = saved(spark, candidate_pairs(shared, signatures, percent).join(tried, ["a", "b"], "left_anti"), "other-pairs")
    if not rest.isEmpty():
        found = components(spark, found.toDF("a", "b").union(verified(spark, rest, texts, size, percent, bits)))

    group = F.coalesce("component", "node")
    grouped = rows.drop("prefix", "signature").join(found, "node", "left").withColumn("group", group)
    least = grouped.filter("node is not null").groupBy("group").agg(F.min("doc_id").alias("least")).withColumnRenamed("group", "_group")
    return grouped.join(least, F.col("group") == F.col("_group"), "left").select(
        "doc_id", "text_code", "node", "group", "n_shingles", F.coalesce("least", "doc_id").alias("component_id"))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """The documents without near copies: of each component only the row with the smallest doc_id stays.

    Rows without a doc_id come last, and among different texts with one doc_id a hash
    decides. Of equal rows one stays. Texts without words all stay.
    """
    found = saved(spark, near_duplicates(spark, docs, size, percent).filter("node is not null").select("doc_id", F.col("text_code").alias("_text_code"), "group"), "near-copies")
    first = found.groupBy("group").agg(F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "_text_code")).alias("first"))

    def without_text(rows: DataFrame, doc_id: str, text_code: str) -> DataFrame:
        return rows.select(F.col(doc_id).alias("_id"), F.col(text_code).alias("_code"))

    same = F.col("doc_id").cast("long").eqNullSafe(F.col("_id")) & (F.col("_text_code") == F.col("_code"))
    spare = without_text(found.join(without_text(first, "first.doc_id", "first._text_code"), same, "left_anti").distinct(), "doc_id", "_text_code")
    copies = without_text(found.groupBy("doc_id", "_text_code").count().filter("count > 1"), "doc_id", "_text_code")
    kept = docs.withColumn("_text_code", F.xxhash64("text")).join(spare, same, "left_anti")
    return (kept.join(copies, same, "left_anti").select(*docs.columns)
            .unionByName(kept.join(copies, same, "left_semi").dropDuplicates(["doc_id", "_text_code"]).select(*docs.columns)))


def build_ngram_components(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share 85 in 100 of their four-word n-grams."""
    docs = read_table(spark, root, "documents", ["doc_id", "text"])
    return near_duplicates(spark, docs, 4, 85).drop("text_code", "node", "group")
