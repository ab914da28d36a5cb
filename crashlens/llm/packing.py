"""Packing documents into padded batches with the least padding.

Pieces of similar length share a bucket and are padded to the bucket's length.
Dynamic programming over the histogram of all lengths finds the bucket lengths
that need the least padding in total.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.llm.common import hand_over_in_parts, running_total
from crashlens.llm.token_files import ChunkEncoder, default_tokenizer
from crashlens.session import saved
from crashlens.sources.tables import read_table

MAX_LENGTH = 2_048
BUCKETS = 16
BATCH_TOKENS = 65_536
CELL_ROWS = 20_000


def bucket_lengths(histogram: dict[int, int], buckets: int) -> list[int]:
    """The at most ``buckets`` padded lengths with the least padding for the lengths counted.

    Each length goes to the smallest bucket that holds it. Of equally good
    choices the one with fewer buckets wins.
    """
    lengths = np.array(sorted(histogram), np.int64)
    if not len(lengths):
        return []
    counts = np.cumsum([0, *(histogram[int(n)] for n in lengths)])
    # Padding of lengths i..j in one bucket is length j times their count, less a sum
    # that does not depend on the choice.
    best = lengths * counts[1:]
    cuts = []
    for _ in range(min(buckets, len(lengths)) - 1):
        cost = np.empty_like(best)
        cut = np.empty_like(best)
        for j in range(len(lengths)):
            options = np.r_[0, best[:j]] + lengths[j] * (counts[j + 1] - counts[:j + 1])
            cut[j] = np.argmin(options)
            cost[j] = options[cut[j]]
        cuts.append(cut)
        if cost[-1] == best[-1]:
            cuts.pop()
            break
        best = cost
    out, j = [], len(lengths) - 1
    for cut in reversed([np.zeros_like(best), *cuts]):
        out.append(int(lengths[j]))
        if cut[j] == 0:
            break
        j = int(cut[j]) - 1
    return out[::-1]


class TokenCounter:
    """Counts the tokens of texts. Two libraries know the same vocabulary.

    The one that reads ``.tiktoken`` files counts several times as fast, but its pattern search runs
    out of stack in very long white space, so the other one counts texts with that.
    """

    SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    LONG_SPACE = re.compile(r"\s{10000}")

    def __init__(self, tokenizer_file: str):
        from tiktoken import Encoding

        self.tokenizer_file = tokenizer_file
        with Path(tokenizer_file).with_suffix(".tiktoken").open("rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.fast = Encoding("ranks", pat_str=self.SPLIT, mergeable_ranks=ranks, special_tokens={})

    @cached_property
    def whole(self) -> ChunkEncoder:
        """The slower tokenizer. Few tasks need it, so the others don't hold a second vocabulary."""
        return ChunkEncoder(self.tokenizer_file, None)

    def __call__(self, text: str | None) -> int:
        """The tokens of the whole text and its end id."""
        if not text:
            return 1
        if self.LONG_SPACE.search(text):
            return len(self.whole(text)) // self.whole.dtype.itemsize + 1
        return len(self.fast.encode_ordinary(text)) + 1


def token_lengths(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """(doc_id, tokens) of every row, the end id included; a null text has the end id alone."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = TokenCounter(tokenizer_file)
        for batch in batches:
            sizes = [tokens(text.as_py()) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64())], names=["doc_id", "tokens"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(count, "doc_id long, tokens long")


def pack(spark: SparkSession, lengths: DataFrame, max_length: int = MAX_LENGTH, buckets: int = BUCKETS,
         batch_tokens: int = BATCH_TOKENS) -> DataFrame:
    """Places every token of (doc_id, tokens) rows in a batch; one row per piece.

    Documents longer than ``max_length`` are cut into pieces of that length and a
    rest. A piece is (doc_id, start, length); its place is (padded_length, batch,
    slot). A batch holds as many pieces of one bucket as fit into ``batch_tokens``
    when padded, at least one. Rows without tokens take no place. Repeated rows are
    each placed. The driver gets the histogram, at most ``max_length`` rows.
    """
    start = F.explode(F.sequence(F.lit(0).cast("long"), F.col("tokens") - 1, F.lit(max_length).cast("long")))
    pieces = lengths.filter("tokens > 0").select("doc_id", "tokens", start.alias("start"))
    pieces = pieces.select("doc_id", "start", F.least(F.col("tokens") - F.col("start"), F.lit(max_length)).alias("length"))
    histogram = {row["length"]: row["count"] for row in pieces.groupBy("length").count().collect()}
    bounds = bucket_lengths(histogram, buckets)
    padded = F.lit(None).cast("long")
    for bound in reversed(bounds):
        padded = F.when(F.col("length") <= bound, F.lit(bound).cast("long")).otherwise(padded)
    cells = sum(histogram.values()) // CELL_ROWS + 1
    order = F.xxhash64("doc_id", "start")
    pieces = (pieces.withColumn("padded_length", padded).withColumn("_order", order).withColumn("_one", F.lit(1))
              .withColumn("_cell", F.floor((F.col("_order") / F.lit(2.0**64) + 0.5) * cells)))
    placed = running_total(pieces, ["padded_length"], "_cell", [F.col("_order"), F.col("doc_id"), F.col("start")], "_one", "_place")
    rows_each = F.greatest(F.floor(F.lit(batch_tokens) / F.col("padded_length")), F.lit(1))
    return placed.select("doc_id", "start", "length", "padded_length",
                         F.floor((F.col("_place") - 1) / rows_each).alias("batch"),
                         ((F.col("_place") - 1) % rows_each).alias("slot"))


def pack_documents(spark: SparkSession, docs: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """The batch places of all pieces of all documents.

    ``tokenizer_file`` is a ``.json`` file that has the same vocabulary beside it as ``.tiktoken``.
    """
    hand_over_in_parts(spark)
    lengths = saved(spark, token_lengths(docs, tokenizer_file or default_tokenizer()), "token-lengths")
    return pack(spark, lengths)


def build_packed_batches(spark: SparkSession, root: str) -> DataFrame:
    """Packs all documents into padded training batches."""
    return pack_documents(spark, read_table(spark, root, "documents", ["doc_id", "text"]))
