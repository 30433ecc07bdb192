"""Nearest vectors against a comparison with every vector."""

import numpy as np
import pytest

from cohortlab.llm.vector_search import Page, Settings, nearest_vectors

SCHEMA = "vec_id long, embedding array<float>"


def compared_with_all(rows, wanted, k=5, scale=256):
    whole = {}
    for vec_id, vector in sorted(rows, key=str):
        if vec_id is not None and vector is not None and all(x is not None and np.isfinite(x) for x in vector):
            found = [int(np.floor(scale * float(np.float32(x)))) for x in vector]
            whole[vec_id] = min(whole.get(vec_id, found), found)
    out = []
    for q in sorted(i for i in whole if wanted(i)):
        scores = [(-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q and len(v) == len(whole[q])]
        out += [(q, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:k], 1)]
    return out


@pytest.mark.parametrize("spread", [0.1, 40.0])
def test_equals_comparison_with_all(spark, spread):
    draw = np.random.default_rng(3)
    rows = [(i, draw.normal(0, spread, 12).tolist()) for i in range(400)]
    rows += [(i, rows[7][1]) for i in range(400, 520)]  # one vector under many ids
    vectors = spark.createDataFrame(rows, SCHEMA).repartition(4)
    small = Settings(page=64, block=5, cells=8)
    found = sorted(map(tuple, nearest_vectors(vectors, vectors.where("vec_id % 20 = 0"), small).collect()))
    assert found == compared_with_all(rows, lambda i: i % 20 == 0)


def test_odd_rows(spark):
    rows = [
        (0, [1.0, 2.0]), (1, [0.5, None]), (2, [float("nan"), 1.0]), (3, None), (None, [9.0, 9.0]), (4, [float("inf"), 0.0]),
        (5, [1.0, 1.0]), (5, [1.0, 1.0]), (6, [3.0, -1.0]), (6, [1.0, 1.0]), (7, [1.0, 2.0, 3.0]), (8, [1.0, 1.0]), (10, []),
    ]
    vectors = spark.createDataFrame([(*r, 1, "x") for r in rows], SCHEMA + ", rank int, score string")
    found = sorted(map(tuple, nearest_vectors(vectors, vectors).collect()))
    assert found == compared_with_all(rows, lambda i: True)
    empty = spark.createDataFrame([], SCHEMA)
    assert nearest_vectors(empty, vectors).count() == nearest_vectors(vectors, empty).count() == 0


def test_few_exact_vectors_are_read():
    draw = np.random.default_rng(1)
    vectors = (draw.normal(0, 32, (4000, 64))).astype(np.int64)
    page = Page(np.arange(4000), vectors, 64)
    products, below, above = page.bounds(vectors[:1])
    true = vectors @ vectors[0]
    assert (products[0] - below[0] <= true).all() and (true <= products[0] + above[0]).all()
    fifth = np.partition(products[0], -5)[-5]
    assert (products[0] + above[0] >= fifth - below[0]).sum() < 400
