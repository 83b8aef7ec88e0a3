"""Neighbour search against comparing all pairs."""

from __future__ import annotations

import math

import numpy as np

from wattaudit.llm.vantage import nearest_neighbours

SCHEMA = "vec_id long, embedding array<float>, vector string, shard int"


def table(spark, vectors):
    return spark.createDataFrame([(i, None if v is None else [None if x is None else float(x) for x in v], "clash", 0) for i, v in vectors], SCHEMA)


def plain(vectors: dict[int, np.ndarray], queries: list[int], k: int) -> dict[int, list[int]]:
    def cosine(a, b):
        return round(float(np.dot(a, b) / math.sqrt(np.dot(a, a) * np.dot(b, b))), 12)

    return {q: sorted((i for i in vectors if i != q), key=lambda i: (-cosine(vectors[q], vectors[i]), i))[:k] for q in queries}


def test_factor_one_is_exact_over_several_shards_and_blocks(spark):
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(20, 8))
    data = {i: np.float32(centres[i % 20] + 0.3 * rng.normal(size=8)).astype(float) for i in range(3000)}
    data.update({3000 + i: data[0] for i in range(700)})  # many copies of one vector
    frame = table(spark, data.items())
    queries = [i for i in data if i % 50 == 0]
    got: dict[int, list] = {}
    for r in nearest_neighbours(frame, frame.where("vec_id % 50 = 0"), factor=1.0, shard_rows=1500, query_rows=30).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append(r.vec_id)
    assert got == plain(data, queries, 5)


def test_relaxed_search_finds_nine_in_ten(spark):
    rng = np.random.default_rng(2)
    data = {i: rng.normal(size=64) for i in range(6000)}
    frame = table(spark, data.items())
    got = {(r.query_id, r.vec_id) for r in nearest_neighbours(frame, frame.where("vec_id % 100 = 0")).collect()}
    exact = {(r.query_id, r.vec_id) for r in nearest_neighbours(frame, frame.where("vec_id % 100 = 0"), factor=1.0).collect()}
    assert len(got & exact) >= 0.9 * len(exact)


def test_unusable_vectors_take_no_part(spark):
    odd = [(0, [1, 0]), (1, [0, 0]), (2, None), (3, [1, None]), (4, [math.nan, 1]), (5, [math.inf, 1]), (6, [2, 0]), (7, [1, 1]), (7, [1, 1]), (8, [])]
    frame = table(spark, odd)
    got = sorted((r.query_id, r["rank"], r.vec_id, round(r.score, 6)) for r in nearest_neighbours(frame, frame).collect())
    assert got == [(0, 1, 6, 1.0), (0, 2, 7, 0.707107), (6, 1, 0, 1.0), (6, 2, 7, 0.707107), (7, 1, 0, 0.707107), (7, 2, 6, 0.707107)]
    assert nearest_neighbours(frame.where("false"), frame).count() == 0
