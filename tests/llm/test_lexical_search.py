"""Word search, against scoring every document. All texts are made up for the tests."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

from crashlens.llm import lexical_search
from crashlens.llm.lexical_search import best_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]


def score_all(docs, queries, best):
    counts = [(doc_id, Counter(terms(text))) for doc_id, text in docs]
    found, words = sum(c.total() > 0 for _, c in counts), sum(c.total() for _, c in counts)
    holders = Counter(t for _, c in counts for t in c)
    out = []
    for item, text in queries:
        scored = []
        for doc_id, c in counts:
            m = 75 + 25 * c.total() * found // words if words else 0
            score = sum(math.floor(1000 * math.log((2 * found + 2) / (2 * holders[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 12 * m))
                        for t in terms(text) if c[t])
            if score > 0:
                scored.append((-score, doc_id))
        out += [(item, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scored)[:best], 1)]
    return sorted(out)


def test_equals_scoring_every_document(spark, monkeypatch):
    monkeypatch.setattr(lexical_search, "QUERIES_AT_ONCE", 8)
    rng = random.Random(2)
    words = [f"w{i}" for i in range(300)] + ["Ärger", "ÄRGER", "the", "THE"]
    weights = [1 / (i + 1) for i in range(300)] + [0.1, 0.1, 2, 1]

    def text(n):
        return rng.choice([" ", ", ", "\n"]).join(rng.choices(words, weights, k=n))

    docs = [(i // 2 * 2 if i < 20 else i, text(rng.randint(1, 80))) for i in range(900)]
    docs += [(2_000, None), (2_001, ""), (2_002, "?! --"), (2_003, "w7 " * 50_000), (2_004, "w7 the"), (2_005, "w7 the")]
    queries = [(i, text(rng.randint(1, 25))) for i in range(20)] + [(30, None), (31, "unheard"), (32, "w7 w7 the"), (32, "w7 w7 the")]
    got = best_documents(spark, spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, score int").repartition(5),
                         spark.createDataFrame([(*q, 1) for q in queries], "item_id long, text string, rank int"), 7)
    assert sorted(map(tuple, got.collect())) == score_all(docs, queries, 7)


def test_empty_tables(spark):
    none, one = (spark.createDataFrame(rows, "doc_id long, item_id long, text string") for rows in ([], [(1, 1, "word")]))
    assert best_documents(spark, none, one).count() == best_documents(spark, one, none).count() == 0
    assert best_documents(spark, one, one).count() == 1
