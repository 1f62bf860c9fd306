"""Exact vector searches against brute force, on small made-up vectors with odd rows."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from cumulus.llm import hard_negatives, kd_search, vector_search

SCHEMA = "vec_id long, embedding array<float>, label int, score string, low int"


def table(spark, n, seed=1, dims=12):
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(5, dims))
    rows = [(i, [float(x) for x in centres[i % 5] + rng.normal(size=dims)], int(i % 5), "x", 0) for i in range(n)]
    rows[7] = (7, rows[6][1], 1, "x", 0)
    odd = [None, [], [1.0] * 3, [None] + [1.0] * (dims - 1), [float("nan")] * dims, [float("inf")] * dims, [0.0] * dims]
    rows += [(10_000 + 10 * i, v, i % 2, "x", 0) for i, v in enumerate(odd)] + [(20_000, [1.0] * dims, None, "x", 0)]
    rows += [(30_000 + i, rows[5][1], 3, "x", 0) for i in range(40)]
    return spark.createDataFrame(rows, SCHEMA), rows


def whole(rows, scale, dims=12):
    out = {}
    for vec_id, v, label, *_ in rows:
        if v is not None and None not in v and np.isfinite(v).all():
            out[vec_id] = np.floor(scale * np.array(v + [0.0] * (dims - len(v)), np.float32).astype(float)).astype(np.int64), label
    return out


@pytest.fixture(params=["one shard", "many shards"])
def pieces(request, monkeypatch):
    if request.param == "many shards":
        monkeypatch.setattr(vector_search, "SHARD_ROWS", 100)
        monkeypatch.setattr(vector_search, "PART_QUERIES", 20)
        monkeypatch.setattr(kd_search, "LEAF", 16)
        monkeypatch.setattr(kd_search, "BLOCK", 8)
        monkeypatch.setattr(hard_negatives, "ROWS", 64)
        monkeypatch.setattr(hard_negatives, "ANCHORS", 7)


def test_nearest(spark, pieces):
    vectors, rows = table(spark, 600)
    held = whole(rows, 1024)
    expected = set()
    for q in held:
        if q % 10 == 0:
            order = sorted((-int(held[q][0] @ v), i) for i, (v, _) in held.items() if i != q)
            expected |= {(q, rank, i, -s) for rank, (s, i) in enumerate(order[:10], 1)}
    assert {tuple(r) for r in kd_search.nearest(vectors, F.col("vec_id") % 10 == 0).collect()} == expected


def test_hard_negatives(spark, pieces):
    vectors, rows = table(spark, 500, 2)
    held = {i: x for i, x in whole(rows, 256).items() if x[1] is not None}
    expected = set()
    for a in held:
        if a % 10 == 0:
            scores = sorted((-int(held[a][0] @ v), i, label) for i, (v, label) in held.items() if i != a)
            for p, positive, _ in [s for s in scores if s[2] == held[a][1]][:5]:
                fitting = [(s, i) for s, i, label in scores if label != held[a][1] and 30 * -p <= 100 * -s <= 90 * -p]
                expected |= {(a, positive, rank, i, -p, -s) for rank, (s, i) in enumerate(fitting[:10], 1)}
    found = [tuple(r) for r in hard_negatives.mined(vectors, F.col("vec_id") % 10 == 0).collect()]
    assert set(found) == expected and len(found) == len(expected) > 1000


def test_empty_and_few_vectors(spark):
    vectors, _ = table(spark, 10)
    for rows in (vectors.where("false"), vectors.where("embedding IS NULL"), vectors.where("vec_id = 0")):
        assert kd_search.nearest(rows, F.lit(True)).count() == 0
        assert hard_negatives.mined(rows, F.lit(True)).count() == 0
    assert kd_search.nearest(vectors.where("vec_id < 3"), F.lit(True)).count() == 6


def test_large_components_stay_exact():
    rng = np.random.default_rng(4)
    for size in (1 << 10, 1 << 20, 1 << 28):
        vectors, points = rng.integers(-size, size, (700, 6)), rng.integers(-size, size, (30, 6))
        shard = vector_search.Shard(np.arange(700), np.zeros(700, int), vectors)
        asked = vector_search.Asked(np.arange(1000, 1030), np.zeros(30, int), points, np.full(30, vector_search.LOWEST), np.full(30, vector_search.HIGHEST))
        expected = np.sort(points @ vectors.T, axis=1)[:, :-6:-1].ravel()
        for search in (kd_search.search(5), hard_negatives.search(5, True)):
            query, _, scores = search(shard, asked)
            assert sorted(zip(query, scores)) == sorted(zip(np.repeat(np.arange(30), 5), expected))
