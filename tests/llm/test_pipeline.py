"""The whole chain from documents to packed batches, and stable learning. All texts are made up."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

import corpus_pipeline
from conftest import data_root
from crashlens.llm import archives, packing, toxicity
from crashlens.llm.token_files import default_tokenizer


def test_each_stage_keeps_what_it_should(spark, tmp_path):
    rng = random.Random(6)
    texts = [" ".join(f"w{rng.randint(0, 9_999)}" for _ in range(80)) for _ in range(60)]
    rows = [(i, text, "en", "ab"[i % 2], len(text)) for i, text in enumerate(texts)]
    rows += [(100, texts[0], "en", "a", 0), (101, texts[1] + " more", "en", "a", 0)]  # an exact and a near copy
    rows += [(102, "too short", "en", "a", 0), (103, None, None, None, None), (104, "again and again " * 40, "en", "a", 0)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    docs, kept = spark.read.parquet(f"{tmp_path}/documents.parquet"), []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, str(tmp_path))
        assert out.columns == docs.columns
        out.write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")
        kept.append(sorted(r.doc_id for r in docs.select("doc_id").collect()))
    assert kept[0] == kept[1] == [*range(60), 100, 101]
    assert len(kept[2]) == 60 and len({0, 100} & {*kept[2]}) == len({1, 101} & {*kept[2]}) == 1
    assert {*kept[3]} <= {*kept[2]} and len(kept[3]) > 60
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert packed.agg(F.sum("length")).first()[0] == packing.token_lengths(docs, default_tokenizer()).agg(F.sum("tokens")).first()[0]


def test_learned_signals_do_not_depend_on_partitions(spark):
    docs, labels = (spark.read.parquet(f"{data_root('sf0.01')}/{name}.parquet") for name in ("documents", "labels"))
    once, often = (toxicity.fit_toxicity(docs.repartition(n), labels) for n in (1, 7))
    assert once.weights == often.weights and once.base == often.base


def test_damaged_gaps_are_logged(spark, tmp_path):
    records = spark.createDataFrame([("f", 0, 9, None, "response"), ("f", 9, 20, "no valid record", None)],
                                    "file string, start long, end long, damage string, record_type string")
    archives.write_gaps(records, f"{tmp_path}/gaps")
    assert [(r.start, r.end) for r in spark.read.json(f"{tmp_path}/gaps").collect()] == [(9, 20)]
