"""Vector search against a full comparison."""

from __future__ import annotations

import numpy as np

from crashlens.llm import metric_search


def test_top_matches_equal_full_comparison(spark):
    generator = np.random.default_rng(2)
    centres = generator.normal(size=(6, 8))
    vectors = [(i, [float(x) for x in centres[i % 6] + 0.1 * generator.normal(size=8)]) for i in range(900)]
    vectors += [(900 + i, [0.5] * 8) for i in range(150)]  # a very common vector
    odd = [(2_000, None), (2_050, []), (2_100, [float("nan")] * 8), (2_150, [1.0, None]), (2_200, [float("inf")] * 8), (None, [1.0] * 8), (2_250, [1.0, 2.0])]
    table = spark.createDataFrame(vectors + odd, "vec_id long, embedding array<float>").repartition(5)
    got = sorted(map(tuple, metric_search.top_matches(table, table.filter("vec_id % 50 = 0")).collect()))
    matrix = np.floor(256 * np.array([v for _, v in vectors], np.float32).astype(float)).astype(int)
    ids, expected = np.arange(len(vectors)), []
    for i in range(0, len(vectors), 50):
        scores = matrix @ matrix[i]
        order = [j for j in np.lexsort((ids, -scores)) if j != i][:5]
        expected += [(i, rank, int(j), int(scores[j])) for rank, j in enumerate(order, 1)]
    assert got == expected
    assert metric_search.top_matches(table.limit(0), table.limit(0)).count() == 0


def test_queries_from_outside_the_table(spark):
    """Made-up queries that are far more alike than any vector of the table is to them."""
    table = spark.createDataFrame([(i, [1.0, i / 64]) for i in range(20)], "vec_id long, embedding array<double>")
    queries = spark.createDataFrame([(100 + i, [50.0, 50.0]) for i in range(10)], "vec_id long, embedding array<double>")
    got = metric_search.top_matches(table, queries, k=3).collect()
    assert sorted((r.query_id, r["rank"], r.vec_id) for r in got) == [(100 + i, rank, 20 - rank) for i in range(10) for rank in (1, 2, 3)]


def test_repeated_ids_are_rows_of_their_own(spark):
    """Made-up vectors: two different rows with id 50, and two equal ones with id 100."""
    rows = [(50, [1.0, 0.0]), (50, [0.0, 2.0]), (100, [1.0, 1.0]), (100, [1.0, 1.0]), (7, [0.5, 0.5])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>").repartition(3)
    got = metric_search.top_matches(table, table.filter("vec_id % 50 = 0"), k=9).collect()
    expected = []
    for i, (own, query) in enumerate(rows[:4]):
        others = [(-int(256 * 256 * sum(a * b for a, b in zip(query, v))), j) for n, (j, v) in enumerate(rows) if n != i]
        expected += [(own, rank, j, -score) for rank, (score, j) in enumerate(sorted(others), 1)]
    assert sorted(map(tuple, got)) == sorted(expected)
