"""Shards: equal bytes, gapless slots, hot texts split."""

from __future__ import annotations

import random
from bisect import bisect_right
from collections import defaultdict

from pyspark.sql import functions as F

from chatlake.llm import sharding as S


def test_ranges_match_bisection(spark):
    rng = random.Random(0)
    for count in (0, 1, 2, 7, 100):
        cuts = sorted(rng.sample(range(-500, 500), count))
        keys = spark.range(-510, 510).select("id", S.range_of(F.col("id"), cuts).alias("r"))
        assert all(r.r == bisect_right(cuts, r.id) for r in keys.collect())


def test_sizes_slots_and_hot_text(spark):
    rng = random.Random(1)
    texts = ["hot " * 50] * 3000 + ["é" * rng.randrange(900) for _ in range(5000)] + [None, "", "x" * 30_000]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)] + [(7, "again", "")], "doc_id long, text string, size string")
    rows = S.shard_records(docs, 10, carry={"n": F.length("text")}).collect()
    assert len(rows) == len(texts) + 1
    assert all(r["size"] == len((texts[r.doc_id] or "").encode()) + 16 for r in rows if r.n != 5 or r.doc_id != 7)
    shards = defaultdict(list)
    for r in rows:
        shards[r.shard].append(r)
    total = sum(r["size"] for r in rows)
    assert sorted(shards) == list(range(10))
    for held in shards.values():
        assert sorted(r.slot for r in held) == list(range(len(held)))
        assert abs(sum(r["size"] for r in held) - total / 10) < 0.01 * total / 10
    assert S.shard_records(docs.limit(0)).count() == 0


def test_equal_rows_without_an_id_are_split(spark):
    rows = [(None, "same text")] * 3000 + [(i, f"other text {i}") for i in range(3000)]
    found = S.shard_records(spark.createDataFrame(rows, "doc_id long, text string"), 10).collect()
    held = defaultdict(list)
    for r in found:
        held[r.shard].append(r)
    assert len(found) == 6000
    assert all(sorted(r.slot for r in part) == list(range(len(part))) for part in held.values())
    sizes = [sum(r["size"] for r in part) for part in held.values()]
    assert len(sizes) == 10 and max(sizes) < 1.05 * min(sizes)
