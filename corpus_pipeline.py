"""From raw documents to packed training batches, stage by stage.

Each stage takes the session, the documents that its predecessor kept and the folder
of the other tables. All but the last return documents with unchanged columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crashlens.llm import mixing, ngram_join, packing, quality_rules, toxicity
from crashlens.llm.common import hand_over_in_parts
from crashlens.session import saved
from crashlens.sources.tables import read_table


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that the base rule or the learned quality rules reject."""
    hand_over_in_parts(spark)
    return quality_rules.keep_good(docs, read_table(spark, sf_dir, "labels"))


def nontoxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents whose restored text scores as toxic."""
    hand_over_in_parts(spark)
    return toxicity.drop_toxic(spark, docs, read_table(spark, sf_dir, "labels"))


def near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group that shares most five-word n-grams."""
    hand_over_in_parts(spark)
    return ngram_join.keep_one_of_each(spark, docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeats or leaves out documents so that the sources reach their target weights."""
    return mixing.mixed_documents(spark, docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Places all tokens in padded batches."""
    return packing.pack_documents(spark, docs)


STAGES = [("quality rules", quality), ("toxicity", nontoxic), ("n-gram join", near_copies), ("source mix", mix), ("packing", pack)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents, each to the saved result of the one before."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = saved(spark, stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
