"""Vector search on small rows made for the tests, against a full comparison."""

import random

import pytest
from pyspark.sql import functions as F

from rentscope.llm import vector_search
from rentscope.llm.vector_search import nearest_vectors

SCHEMA = "vec_id long, embedding array<double>, score string, query long"


def plain(rows, count, scale):
    whole = [(i, [int(x * scale // 1) for x in v]) for i, v, *_ in rows if i is not None and v is not None and all(x is not None and abs(x) < 1e300 for x in v)]
    out = []
    for i, q in whole:
        if i % 5 == 0:
            scores = sorted((-sum(a * b for a, b in zip(q, v, strict=False)), j) for j, v in whole if j != i)
            out += [(i, n + 1, j, -s) for n, (s, j) in enumerate(scores[:count])]
    return sorted(out)


@pytest.mark.parametrize("size", [1.0, 1e5, 1e7])
def test_results_equal_a_full_comparison(spark, monkeypatch, size):
    monkeypatch.setattr(vector_search, "HELD", 70)
    monkeypatch.setattr(vector_search, "TILE", 32)
    monkeypatch.setattr(vector_search, "QUERIES", 3)
    rng = random.Random(1)
    rows = [(i, [rng.uniform(-size, size) for _ in range(6)]) for i in range(200)]
    rows += [(200 + i, [0.5 * size] * 6) for i in range(60)]  # copies tie, and so do all scores of the zero vector
    rows += [(300, [0.0] * 6), (305, [0.25 * size, size]), (310, None), (315, [None] * 6), (320, [float("nan")] * 6), (325, [float("inf")] * 6), (None, [1.0] * 6), (7, [size] * 6)]
    vectors = spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA)
    assert sorted(tuple(r) for r in nearest_vectors(vectors, F.col("vec_id") % 5 == 0, 4, 16).collect()) == plain(rows, 4, 16)


def test_few_or_no_vectors(spark):
    one = spark.createDataFrame([(0, [1.0], "x", 1), (1, [2.0], "x", 1)], SCHEMA)
    assert [tuple(r) for r in nearest_vectors(one, F.col("vec_id") == 0, 10).collect()] == [(0, 1, 1, 2 * 1024 * 1024)]
    assert nearest_vectors(one.limit(0), F.col("vec_id") == 0, 10).count() == 0
