"""Exact nearest vectors against a full sort of all scores."""

import math
import random

import pytest

from tandem.llm import top_k


@pytest.mark.parametrize("tile", [16384, 7])
def test_nearest_equals_a_full_sort(spark, monkeypatch, tile):
    monkeypatch.setattr(top_k, "CANDIDATE_TILE", tile)
    monkeypatch.setattr(top_k, "FAN_IN", 3)
    rng = random.Random(5)
    rows = [(i, [rng.choice([-0.5, 0.0, 0.25, rng.random()]) for _ in range(6)]) for i in range(150)]
    rows += [(200 + i, rows[i][1]) for i in range(30)]  # ties
    odd = [(300, None), (301, [1.0, None, 0.0, 0.0, 0.0, 0.0]), (302, [math.nan] * 6), (303, [math.inf] * 6), (None, [1.0] * 6), (304, [1.0, 2.0])]
    table = spark.createDataFrame([(i, v, 0) for i, v in rows + odd], "vec_id long, embedding array<double>, tile int")
    vectors = top_k.integer_vectors(table)
    found = [tuple(r) for r in top_k.nearest(vectors.where("vec_id % 20 = 0"), vectors, k=5).collect()]
    whole = {i: [math.floor(1024 * x) for x in v] for i, v in rows}
    wanted = []
    for q in whole:
        if q % 20 == 0:
            scores = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)[:5]
            wanted += [(q, n + 1, i, -s) for n, (s, i) in enumerate(scores)]
    assert sorted(found) == sorted(wanted)


def test_few_candidates_and_empty_tables(spark):
    table = spark.createDataFrame([(0, [1.0]), (1, [-2.0])], "vec_id long, embedding array<double>")
    vectors = top_k.integer_vectors(table)
    assert sorted(map(tuple, top_k.nearest(vectors, vectors, k=10).collect())) == [(0, 1, 1, -2097152), (1, 1, 0, -2097152)]
    assert top_k.nearest(vectors.limit(0), vectors).count() == 0
    assert top_k.nearest(vectors.where("vec_id = 0"), vectors.where("vec_id = 0")).count() == 0
