"""Nearest vectors against brute force."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from chatlake.llm import questions as Q
from chatlake.llm import vector_search as VS


@pytest.mark.parametrize("dimension", [3, 64])
def test_recall_ties_and_unusable_vectors(spark, monkeypatch, dimension):
    monkeypatch.setattr(VS, "CELL_ROWS", 200)
    monkeypatch.setattr(VS, "QUERIES", 7)
    monkeypatch.setattr(Q, "QUESTIONS", 17)
    rng = np.random.default_rng(2)
    table = rng.standard_normal((1500, dimension)).astype(np.float32)
    table[100:160] = table[40]  # copies: equal scores
    rows = [(i, v.tolist(), 7) for i, v in enumerate(table)]
    odd = [None, [0.0] * dimension, [float("nan")] * dimension, [float("inf")] + [1.0] * (dimension - 1),
           [None] + [1.0] * (dimension - 1), [1.0], []]
    rows += [(2000 + 20 * i, v, 7) for i, v in enumerate(odd)]
    given = spark.createDataFrame(rows, "vec_id long, embedding array<float>, score int").repartition(3)
    found = VS.nearest(given, F.col("vec_id") % 20 == 0).orderBy("query_id", "rank").collect()
    exact = table.astype(np.float64) @ table.astype(np.float64).T
    right = total = 0
    for q in range(0, 1500, 20):
        mine = [r for r in found if r.query_id == q]
        assert [r["rank"] for r in mine] == list(range(1, 21))
        want = sorted((i for i in range(1500) if i != q), key=lambda i: (-round(exact[q, i], 9), i))[:20]
        right += len({r.vec_id for r in mine} & set(want))
        total += 20
        assert np.allclose([r.score for r in mine], [exact[q, r.vec_id] for r in mine])
        assert all((-a.score, a.vec_id) < (-b.score, b.vec_id) for a, b in zip(mine, mine[1:]))
    assert len(found) == total
    assert right / total > 0.99


def test_few_and_no_rows(spark):
    one = spark.createDataFrame([(0, [1.0, 2.0]), (1, [2.0, 1.0])], "vec_id long, embedding array<float>")
    assert [tuple(r) for r in VS.nearest(one, F.col("vec_id") % 20 == 0).collect()] == [(0, 1, 1, 4.0)]
    assert VS.nearest(one.limit(0), F.lit(True)).count() == 0


def test_repeated_rows_are_one_query(spark):
    rows = [(0, [1.0, 0.0]), (0, [1.0, 0.0]), (1, [3.0, 1.0]), (1, [3.0, 1.0]), (2, [2.0, 0.0]), (3, [-1e30, 1e30])]
    given = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = VS.nearest(given, F.col("vec_id") % 20 == 0).orderBy("rank").collect()
    assert [(r["rank"], r.vec_id, r.score) for r in found] == [(1, 1, 3.0), (2, 1, 3.0), (3, 2, 2.0), (4, 3, -1e30)]


def test_only_cells_out_of_reach_are_skipped():
    rng = np.random.default_rng(4)
    cells = [c + 0.2 * rng.standard_normal((100, 8)) for c in 2 * rng.standard_normal((30, 8))]
    centres = [v.mean(axis=0) for v in cells]
    outlines = [np.append(c, np.linalg.norm(v - c, axis=1).max()).tobytes() for c, v in zip(centres, cells)]
    given = np.zeros(50, VS.kinds(8)[1])
    given["vector"] = np.concatenate(cells)[::60]
    best = np.stack([(given["vector"] @ v.T).max(axis=1) for v in cells], axis=1)
    given["bar"] = np.sort(given["vector"] @ np.concatenate(cells).T, axis=1)[:, -20]
    worth = VS.promising(given, outlines)
    assert worth[best >= given["bar"][:, None]].all() and worth.mean() < 0.5
