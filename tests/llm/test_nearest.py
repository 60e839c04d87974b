import math
import random

import pytest

from encore.llm.nearest import nearest_report, nearest_vectors, usable_vectors


def vector_rows():
    rng = random.Random(5)
    some = lambda n=8: [rng.uniform(-1, 1) for _ in range(n)]
    common = some()
    rows = [(i, some() if i % 3 else common) for i in range(400)]
    return rows + [(500, None), (520, [0.0] * 8), (540, [1.0, None] + [0.0] * 6), (560, [math.nan] * 8), (580, [math.inf] * 8),
                   (600, [1.0, 2.0]), (601, [3.0, 1.0]), (620, [100.0] * 8), (620, [100.0] * 8), (641, [1e-9] * 8)]


@pytest.mark.parametrize("block_rows", [60, 16_384])
def test_equals_brute_force(spark, block_rows):
    rows = vector_rows()
    table = usable_vectors(spark.createDataFrame([(*r, 1) for r in rows], "vec_id long, embedding array<float>, vector int"))
    stored = {r.vec_id: r.vector for r in table.collect()}
    assert {500, 520, 540, 560, 580}.isdisjoint(stored)
    got = {}
    for r in nearest_vectors(table.where("vec_id % 20 = 0"), table, 20, block_rows).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r["rank"], r.vec_id, r.score))
    for query in (i for i in stored if i % 20 == 0):
        scores = [(math.fsum(a * b for a, b in zip(stored[query], v)), i) for i, v in stored.items()
                  if i != query and len(v) == len(stored[query])]
        best = sorted(scores, key=lambda s: (-round(s[0], 12), s[1]))[:20]
        assert [(r, i) for r, i, _ in got[query]] == [(k + 1, i) for k, (_, i) in enumerate(best)]
        assert all(abs(a[2] - b[0]) < 1e-9 for a, b in zip(got[query], best))


def test_empty_table(spark):
    assert nearest_report(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0
