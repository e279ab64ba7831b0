"""Hard negatives equal those of a comparison with every row."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from chatlake.llm import hard_negatives as H
from chatlake.llm import questions as Q

SCHEMA = "vec_id long, embedding array<float>, label int"


def plain_negatives(rows, asks):
    """The same by sorting all rows for each anchor."""
    whole = lambda v: [int(np.floor(256 * float(np.float32(x)))) for x in v]
    rows = [(i, whole(v), c) for i, v, c in rows if v is not None and c is not None and all(x is not None and np.isfinite(x) for x in v)]
    found = []
    for anchor, mine, label in rows:
        if not asks(anchor):
            continue
        score = {i: (sum(a * b for a, b in zip(mine, v)), c) for i, v, c in rows if i != anchor}
        ranked = sorted(score, key=lambda i: (-score[i][0], i))
        for positive in [i for i in ranked if score[i][1] == label][:5]:
            p = score[positive][0]
            fits = [i for i in ranked if score[i][1] != label and 50 * p <= 100 * score[i][0] <= 95 * p]
            found += [(anchor, positive, rank, i, p, score[i][0]) for rank, i in enumerate(fits[:3], 1)]
    return sorted(found)


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(5)
    centres = rng.standard_normal((9, 6))
    vectors = (centres[rng.integers(9, size=900)] + 0.4 * rng.standard_normal((900, 6))).round(1).astype(np.float32)
    made = [(i, v.tolist(), int(c)) for i, (v, c) in enumerate(zip(vectors, rng.integers(4, size=900)))]
    made += [(i, made[20][1], i % 3) for i in range(900, 1300)]  # one vector, very often
    odd = [None, [None] * 6, [float("nan")] * 6, [float("inf")] + [0.0] * 5]
    made += [(1300 + 10 * i, v, 1) for i, v in enumerate(odd)] + [(1350, [0.0] * 6, 1), (1360, made[0][1], None)]
    return made


@pytest.mark.parametrize("shard, leaf", [(16_384, 128), (100, 8)])
def test_equals_comparison_with_every_row(spark, monkeypatch, rows, shard, leaf):
    for name, value in {"SHARD_ROWS": shard, "LEAF_ROWS": leaf, "BRANCHES": 3}.items():
        monkeypatch.setattr(H, name, value)
    for name, value in {"QUESTIONS": 16, "OUTLINES": 4, "TASK_QUESTIONS": 50}.items():
        monkeypatch.setattr(Q, name, value)
    table = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "0 AS shard", "1 AS score")
    found = H.hard_negatives(table.repartition(4), F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, found.collect())) == plain_negatives(rows, lambda i: i % 10 == 0)


def test_odd_tables(spark, rows):
    table = spark.createDataFrame(rows[:40] + rows[:20], SCHEMA)
    asks = F.col("vec_id") % 10 == 0
    assert H.hard_negatives(table, asks).where("anchor_id IN (positive_id, negative_id)").count() == 0
    assert H.hard_negatives(table.limit(0), asks).count() == 0
