"""Fingerprints, against the similarity that they estimate."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from crashlens.llm.fingerprints import fingerprint, likeness


def pairs(text: str) -> Counter:
    words = text.split()
    return Counter(zip(["<start>", *words], words))


def similarity(a: str, b: str) -> float:
    a, b = pairs(a), pairs(b)
    return (a & b).total() / ((a | b).total() or 1)


def test_likeness_estimates_weighted_similarity(spark):
    rng = random.Random(3)
    rows = []
    for share in [0, 0.1, 0.3, 0.5, 0.7, 0.9, 1] * 30:
        words = [f"w{rng.randint(0, 60) if rng.random() < 0.5 else rng.randint(0, 9_999)}" for _ in range(300)]
        cut = int(share * len(words))
        other = words[:cut] + [f"v{rng.randint(0, 99)}" for _ in words[cut:]]
        rows.append((" ".join(words), " ".join(other)))
    marked = spark.createDataFrame(rows, "a string, b string").select("a", "b", fingerprint("a").alias("x"), fingerprint("b").alias("y"))
    errors = [row["near"] - similarity(row["a"], row["b"]) for row in marked.select("a", "b", likeness("x", "y").alias("near")).collect()]
    assert abs(sum(errors) / len(errors)) < 0.01
    assert (sum(e * e for e in errors) / len(errors)) ** 0.5 < 0.05


def test_odd_texts(spark):
    long = "one two three\n" * 100_000
    rows = [None, "", " \t", "word", "word", "other", long, long + "four"]
    marked = spark.createDataFrame([(t,) for t in rows], "text string").select(fingerprint("text").alias("f")).collect()
    none, empty, blank, word, same, other, longer, nearly = (row["f"] for row in marked)
    assert none == empty == blank != word == same != other
    assert sum(longer[i:i + 4] == nearly[i:i + 4] for i in range(0, len(longer), 4)) > 0.95 * len(longer) / 4


@pytest.mark.parametrize("count", [0, 1])
def test_small_tables(spark, count):
    assert spark.createDataFrame([("a b",)] * count, "text string").select(fingerprint("text")).count() == count
