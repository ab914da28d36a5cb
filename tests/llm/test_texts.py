"""Text operators against plain versions on small made-up documents."""

from __future__ import annotations

import os
import random
import re
import zlib
from collections import Counter, defaultdict
from itertools import combinations_with_replacement

import numpy as np
import pytest
from conftest import data_root
from pyspark.sql import functions as F

from crashlens.llm import mixing, ngram_join, packing, quality_rules, token_files, toxicity
from crashlens.session import saved, scratch_path

ODD_TEXTS = [None, "", " \n\t", "one", "One  two", "a b c d", "A B C D", "a b c d e f g h i j", " x   y", "<|endoftext|> hi", "é" * 3_000,
             "word " * 5_000, "same line\nsame line\n\nsame line", "!!", "tab\there"]


@pytest.fixture(scope="module")
def odd(spark):
    """Odd texts, repeated ids and rows, and columns named like the operators' own."""
    rows = [(i, t, None if i % 3 else f"s{i % 2}", i, "x") for i, t in enumerate(ODD_TEXTS)] + [(4, "One  two", None, 4, "x"), (None, "null id", "s0", 0, "x")]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, n_words long, quality string")


def test_token_files_round_trip(spark, odd):
    from tokenizers import Tokenizer

    tokenizer, folder = Tokenizer.from_file(token_files.default_tokenizer()), scratch_path(spark, "tokens")
    shards = saved(spark, token_files.write_shards(odd, folder, token_files.default_tokenizer()), "shards")
    got = sorted((tuple(r) for r in token_files.read_documents(odd, folder, shards).collect()), key=lambda r: r[1])
    start, expected = 0, []
    rows = sorted((r.doc_id is not None, r.doc_id or 0, r.text or "", r.doc_id) for r in odd.collect())
    for _, _, text, doc_id in rows:
        ids = tokenizer.encode(text, add_special_tokens=False).ids + [0]
        expected.append((doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    assert got == expected
    strangers = spark.createDataFrame([(i,) for i in range(1_000, 1_500)], "doc_id long")
    assert token_files.read_documents(strangers, folder, shards).count() == 0


def test_token_counter_loads_its_second_tokenizer_when_needed():
    count = packing.TokenCounter(token_files.default_tokenizer())
    assert count("usual text") == 3
    assert "whole" not in vars(count)
    assert count(" " * 20_000 + "end") > 1
    assert "whole" in vars(count)


def test_new_chunks_are_encoded_together():
    """Made-up texts of odd characters: one call of the tokenizer a text, with the ids of whole texts."""
    encode, calls = token_files.ChunkEncoder(token_files.default_tokenizer()), []
    encode_texts = encode._encode
    encode._encode = lambda texts: calls.append(len(texts)) or encode_texts(texts)
    draw = random.Random(3)
    for _ in range(3_000):
        text = "".join(draw.choices([*"ab'sĠ1.\n\t\r\x1c\x85é漢\u0301<|>", "'re", "\n\n", *"    "], k=draw.randint(1, 14)))
        ids = encode.tokenizer.encode(text, add_special_tokens=False).ids + [0]
        assert encode(text) == np.array(ids, encode.dtype).tobytes(), repr(text)
    assert calls == [1] * 3_000


def test_perfect_hash_is_minimal():
    keys = np.unique(np.random.default_rng(1).integers(0, 2**63, 5_000).astype(np.uint64))
    assert sorted(token_files.PerfectHash.of(keys).slots(keys)) == list(range(len(keys)))


def plain_stats(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    counts = Counter(windows)
    covered = {j for i, w in enumerate(windows) if counts[w] > 1 for j in range(i, i + 5)}
    lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len({*lines}), len(covered)


def test_quality_statistics_and_learned_rules(spark, odd):
    judged = quality_rules.judge_quality(odd, []).select("doc_id", "text", "quality.*").collect()
    assert len(judged) == odd.count()
    assert all(tuple(r)[2:7] == plain_stats(r.text) for r in judged)
    generator = np.random.default_rng(3)
    values = generator.random((3_000, 2))
    bad = (values[:, 0] > 0.8) & (values[:, 1] <= 0.5) | (values[:, 1] > 0.95)
    rules = quality_rules.learn_rules(values[:2_000], bad[:2_000], ["x", "y"])
    told = np.any([quality_rules._covers(values[2_000:], ["x", "y"], rule) for rule in rules], axis=0)
    assert (told == bad[2_000:]).mean() > 0.98


def plain_components(rows, size, percent):
    sets = []
    for _, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(words[i:i + size]) for i in range(len(words) - size + 1)} or ({tuple(words)} if words else set()))
    parent = list(range(len(rows)))

    def top(i):
        return i if parent[i] == i else top(parent[i])

    for i in range(len(rows)):
        for j in range(i):
            if sets[i] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
                parent[max(top(i), top(j))] = min(top(i), top(j))
    least = defaultdict(list)
    for i, (doc_id, _) in enumerate(rows):
        least[top(i)].append(doc_id)
    return sorted((rows[i][0], len(sets[i]), min(least[top(i)])) for i in range(len(rows)))


def test_statistics_to_learn_from_are_computed_once(spark, odd, capsys):
    labels = spark.createDataFrame([(i, i % 2) for i in range(50)], "doc_id long, quality int")
    quality_rules.labelled_features(odd, labels, 20).explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1


def test_ngram_join_equals_all_pairs(spark, odd):
    """Many near copies of a few texts, some only linked over others."""
    generator = random.Random(5)
    rows = [(i, t) for i, t in enumerate(ODD_TEXTS)]
    for _ in range(4):
        base = [f"w{generator.randrange(3_000)}" for _ in range(generator.choice([12, 60, 150]))]
        for _ in range(40):
            words = [w if generator.random() > 0.012 * generator.randrange(4) else "new" + str(generator.random()) for w in base]
            rows.append((len(rows), " ".join(words)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    for size, percent in ((4, 85), (5, 80)):
        got = ngram_join.near_duplicates(spark, docs, size, percent).select("doc_id", "n_shingles", "component_id")
        assert sorted(map(tuple, got.collect())) == plain_components(rows, size, percent)
    kept = ngram_join.keep_one_of_each(spark, odd)
    assert kept.columns == odd.columns and kept.filter("doc_id = 4").count() == 1
    assert ngram_join.near_duplicates(spark, odd.limit(0)).count() == 0


def test_texts_of_one_template_are_not_compared(spark, monkeypatch):
    """Made-up texts that differ in one word: each shares most n-grams with all others, but too few to link."""
    tables = {}
    saved = ngram_join.saved
    monkeypatch.setattr(ngram_join, "saved", lambda spark, df, name: tables.setdefault(name, saved(spark, df, name)))
    template = [f"word{i}" for i in range(30)]
    rows = [(i, " ".join([*template[:15], f"name{i}", *template[15:]])) for i in range(400)]
    rows += [(400, rows[7][1] + " more"), (401, " ".join(template))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = ngram_join.near_duplicates(spark, docs, 4, 85).select("doc_id", "n_shingles", "component_id")
    assert sorted(map(tuple, got.collect())) == plain_components(rows, 4, 85)
    assert sum(table.count() for name, table in tables.items() if "pairs" in name) < 10


def test_wide_groups_are_not_compared_pair_by_pair(spark, monkeypatch):
    """Made-up copies of copies, each with one more changed word: no text is similar to all others."""
    tables = {}
    saved = ngram_join.saved
    monkeypatch.setattr(ngram_join, "saved", lambda spark, df, name: tables.setdefault(name, saved(spark, df, name)))
    generator = random.Random(3)
    texts = [[f"word{i}" for i in range(250)]]
    while len(texts) < 500:
        words = list(generator.choice(texts))
        words[generator.randrange(250)] = f"new{len(texts)}"
        texts.append(words)
    rows = [(i, " ".join(words)) for i, words in enumerate(texts)]
    got = ngram_join.near_duplicates(spark, spark.createDataFrame(rows, "doc_id long, text string"), 4, 85)
    assert {r.component_id for r in got.collect()} == {0}
    assert sum(table.count() for name, table in tables.items() if "pairs" in name) < 10 * len(rows)


def test_one_of_each_is_chosen_by_row(spark):
    """Made-up texts of which some share an id or have none."""
    one, two, three = (" ".join(f"{name}{i}" for i in range(30)) for name in "abc")
    rows = [(1, one), (5, one), (5, two), (5, three), (7, three), (None, two), (None, "only here"), (None, "only here"), (None, ""), (None, "")]
    kept = ngram_join.keep_one_of_each(spark, spark.createDataFrame(rows, "doc_id long, text string"))
    assert Counter(map(tuple, kept.collect())) == Counter([(1, one), (5, two), (5, three), (None, "only here"), (None, ""), (None, "")])


def test_mix_meets_targets(spark, odd):
    docs = spark.read.parquet(f"{data_root('sf0.01')}/documents.parquet")
    rows = mixing.mix_sources(spark, docs).collect()
    assert len(rows) == docs.count() and all(r.taken <= 2 * r.size for r in rows)
    taken, target = Counter(), {}
    for r in rows:
        taken[r.source] += r.taken
        target[r.source] = r.target
    assert all(abs(taken[s] - t) <= 0.03 * t for s, t in target.items())
    assert sum(target.values()) == pytest.approx(1.5 * sum(r.size for r in rows))
    assert mixing.mix_sources(spark, odd).count() == odd.count()
    assert mixing.mixed_documents(spark, odd).columns == odd.columns
    assert mixing.mix_sources(spark, odd.limit(0)).count() == 0


def test_few_rows_are_sent_without_python_workers(spark):
    types = {"source": "string", "late": "bigint"}
    for rows in ([(None, 1), ("a", 2)], [(None, 3)], []):
        table = mixing.small_table(spark, rows, types)
        assert dict(table.dtypes) == types and sorted(map(tuple, table.collect()), key=str) == sorted(rows, key=str)
        assert "PythonRDD" not in table._jdf.toJavaRDD().toDebugString()


def test_mix_passes_over_documents_that_do_not_fit(spark):
    """One made-up document is longer than its source's target of 990 words."""
    rows = [(0, "a", "w " * 5_000)] + [(i, "ab"[i % 2], "w " * 20) for i in range(1, 81)]
    mixed = mixing.mix_sources(spark, spark.createDataFrame(rows, "doc_id long, source string, text string"), weights=(1,), budget=0.3)
    taken = Counter()
    for r in mixed.collect():
        taken[r.source] += r.taken
    assert taken == {"a": 800, "b": 980}


def test_mix_keeps_one_shuffled_order(spark):
    """A small source gives short documents as well as long ones."""
    docs = spark.read.parquet(f"{data_root('sf0.01')}/documents.parquet")
    sizes = [(r.size, r.taken) for r in mixing.mix_sources(spark, docs).filter("source = 'src19'").collect()]
    assert max(size for size, taken in sizes if not taken) > min(size for size, taken in sizes if taken)


def test_token_counts_equal_the_encoder(spark):
    texts = [None, "", " ", "One, two  three.\n\n It's <|endoftext> 4You", "x" * 50_000, " " * 60_000 + "end", "!" * 9_000, "é\u00a0ü " * 5_000]
    encode = token_files.ChunkEncoder(token_files.default_tokenizer())
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = dict(packing.token_lengths(docs, token_files.default_tokenizer()).collect())
    assert got == {i: len(encode(text)) // encode.dtype.itemsize for i, text in enumerate(texts)}


def test_packing_places_every_token_with_least_padding(spark):
    histogram = {3: 5, 4: 1, 9: 2, 10: 7, 30: 1}
    def padding(bounds):
        return sum(n * (min(b for b in bounds if b >= length) - length) for length, n in histogram.items())
    for buckets in (1, 2, 3, 9):
        best = min(padding({*c, 30}) for c in combinations_with_replacement(histogram, buckets - 1))
        assert padding(packing.bucket_lengths(histogram, buckets)) == best
    lengths = spark.createDataFrame([(1, 25), (2, 10), (2, 10), (3, 0), (None, 4)], "doc_id long, tokens long")
    rows = packing.pack(spark, lengths, max_length=10, buckets=2, batch_tokens=20).collect()
    assert sum(r.length for r in rows) == 49 and all(r.length <= r.padded_length for r in rows)
    assert len({(r.padded_length, r.batch, r.slot) for r in rows}) == len(rows)
    assert all((r.slot + 1) * r.padded_length <= 20 for r in rows)
    assert packing.pack(spark, lengths.limit(0)).count() == 0


def test_toxicity_restores_and_generalises(spark, odd):
    """Held-out documents of the smallest labelled tables, and disguised spellings made up here."""
    docs = spark.read.parquet(f"{data_root('sf0.1')}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{data_root('sf0.1')}/labels.parquet")
    model = toxicity.fit_toxicity(docs, labels)
    reader = toxicity.Reader(model.letters)
    for disguised in ("1d10t", "st*pid", "i d i o t", "m.o.r.o.n", "looooser", "p@thetic"):
        assert model.score(reader.words(f"the {disguised} of it")) >= 0.7, disguised
    assert model.score(reader.words("the of it")) < 0.7
    score = toxicity.toxic_score(model, spark)
    rows = (docs.join(labels, "doc_id").filter(toxicity.held_out(F.col("doc_id"))).select("toxic", (score("text") >= 0.7).alias("told")).collect())
    clean = [r.told for r in rows if r.toxic == 0]
    assert sum(clean) / len(clean) < 0.02
    assert sum(r.told for r in rows if r.toxic) / sum(r.toxic for r in rows) > 0.85
    assert odd.select(score("text").alias("s")).filter("s between 0 and 1").count() == odd.count()


def small_reader():
    """A reader whose letter model knows a few made-up sentences."""
    text = "you are a moron and an idiot . this is what the old clown said to us . " * 50
    counts = np.bincount(toxicity.letter_codes(text).astype(np.int64), minlength=toxicity.SYMBOLS**toxicity.ORDER)
    return toxicity.Reader(toxicity.LetterModel.of(counts))


def test_words_written_apart():
    """Made-up insults whose letters stand apart, among other such words."""
    reader = small_reader()
    assert "moron" in reader.words("you are a m o r o n.")
    assert "old" in reader.words("this o l d clown")
    assert {"moron", "idiot", "clown"} <= reader.words(" ".join("youareamoronandan1d10tthisiswhattheoldclownsaidtous"))


def test_signs_at_edges_and_stretched_words():
    """Made-up insults with signs at their edges, or one letter repeated very often."""
    reader = small_reader()
    for disguised, word in {"!diot": "idiot", "|diot": "idiot", "(lown": "clown", '"(lown!"': "clown", "(idiot)!": "idiot", "moron!!": "moron",
                            "id" + "i" * 60 + "ot": "idiot", "m" + "o" * 90 + "r0n": "moron"}.items():
        assert word in reader.words(f"you {disguised} there"), disguised


def test_default_tokenizer_is_in_its_folder():
    assert os.path.exists(token_files.default_tokenizer())
