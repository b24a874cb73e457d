"""Nearest vectors against a search of all pairs."""

import numpy as np
from pyspark.sql import functions as F

from sensorlake.llm.vector_search import MultiIndex, nearest_vectors, unit


def all_pairs(ids, vectors, k=5):
    cosine = unit(vectors) @ unit(vectors).T
    return {ids[q]: sorted((-round(cosine[q, i], 9), ids[i]) for i in range(len(ids)) if i != q)[:k] for q in range(len(ids)) if ids[q] % 50 == 0}


def searched(spark, rows, **how):
    docs = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, embedding array<float>, id string")
    found = {}
    for r in nearest_vectors(docs, F.col("vec_id") % 50 == 0, **how).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((-round(r.score, 9), r.id))
        assert r.rank == len(found[r.query_id])
    return found


def test_finds_true_neighbours(spark):
    rng = np.random.default_rng(8)
    vectors = rng.normal(size=(900, 12)) + 2 * rng.normal(size=(9, 12))[rng.integers(0, 9, 900)]
    vectors[100:400] = vectors[100]  # a third of all rows are the same
    vectors = vectors.astype(np.float32)
    nan, inf = float("nan"), float("inf")
    odd = [(1000, None), (1050, []), (1100, [0.0] * 12), (1150, [nan] + [1.0] * 11), (1200, [None] + [1.0] * 11), (1250, [inf] + [1.0] * 11), (1300, [1.0] * 5), (None, [1.0] * 12)]
    rows = list(enumerate(vectors.tolist())) + odd
    truth = all_pairs(list(range(900)), vectors.astype(float))
    for blocks in (50, 32_768):
        assert searched(spark, rows, centroids_per_half=8, recall=1.0, rows_per_block=blocks) == truth
    found = searched(spark, rows, centroids_per_half=8)
    assert np.mean([i in [j for _, j in found[q]] for q, near in truth.items() for _, i in near]) >= 0.9


def test_few_vectors(spark):
    assert searched(spark, []) == searched(spark, [(0, [1.0, 2.0])]) == {}
    tiny, huge = [1e-38, 2e-38], [3e38, 1e38]
    assert searched(spark, [(0, tiny), (7, huge), (3, [-1.0, -2.0])]) == all_pairs([0, 7, 3], np.array([tiny, huge, [-1.0, -2.0]], np.float32).astype(float))


def test_cells_are_visited_from_the_nearest():
    rng = np.random.default_rng(9)
    index = MultiIndex(unit(rng.normal(size=(500, 8))), 6)
    for a, b in zip(*index.distances(unit(rng.normal(size=(20, 8))))):
        order = np.argsort((a[:, None] + b).ravel(), kind="stable").tolist()
        assert index.visited(a, b, np.ones(36, int), 15) == order[:15]
