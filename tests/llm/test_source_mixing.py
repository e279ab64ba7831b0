"""Mixes against their target weights."""

from __future__ import annotations

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from chatlake.llm.source_mixing import mix_sources, poisson_steps


@pytest.mark.parametrize("rate", [0.01, 1.0, 7.5, 2000.0, 1e7])
def test_steps_have_the_stated_mean(rate):
    first, steps = poisson_steps(rate)
    chances = [b - a for a, b in zip([0.0, *steps], steps)]
    assert math.isclose(sum((first + k) * p for k, p in enumerate(chances)), rate, rel_tol=1e-6)
    assert math.isclose(steps[-1], 1, rel_tol=1e-6) and len(steps) < 100_000


def plain_copies(rate: float, draw: float) -> int:
    """The least count whose cumulated chance exceeds ``draw``."""
    count, chance = 0, math.exp(-rate)
    upto = chance
    while upto <= draw:
        count += 1
        chance *= rate / count
        upto += chance
    return count


def test_copies_equal_plain_inversion(spark):
    rows = [(i, "t" * (i % 50), "wide" if i % 3 else "narrow") for i in range(900)] + [(900, "alone" * 30, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").selectExpr("*", "1 AS copies", "2 AS steps", "3 AS doc")
    got = Counter(r.doc_id for r in mix_sources(docs, seed=9).select("doc_id").collect())
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len(text) + 1
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(9), "doc_id"), 11) / float(1 << 53)
    for doc, source, drawn in docs.select("doc_id", "source", draw).collect():
        assert got[doc] == plain_copies(sum(sizes.values()) / 3 / sizes[source], drawn)


def test_one_document_beside_a_large_source(spark):
    docs = spark.range(20_000).selectExpr("id AS doc_id", "repeat('x', 99) AS text", "IF(id = 7, NULL, 'large') AS source")
    mix = mix_sources(docs).groupBy("doc_id").agg(F.count("*").alias("n"), F.countDistinct("copy").alias("numbers")).where("doc_id = 7").first()
    assert mix.n == mix.numbers and abs(mix.n - 10_000) < 600


def test_weights_hold_and_seed_decides(spark):
    sources = ["big"] * 6000 + ["small"] * 600 + ["kept"] * 50 + [None] * 1500
    rows = [(i, "x" * 9, s, 5) for i, s in enumerate(sources)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, copy int")
    mix = mix_sources(docs, {"big": 1, "small": 1, None: 2, "absent": 9}, seed=4).collect()
    got = Counter(r.source for r in mix)
    assert got["kept"] == 50
    share = 8100 / 4
    for source, want in (("big", share), ("small", share), (None, 2 * share)):
        assert abs(got[source] - want) < 6 * math.sqrt(want * max(1, want / sources.count(source)))
    again = mix_sources(docs.repartition(7), {"big": 1, "small": 1, None: 2}, seed=4).collect()
    assert sorted((r.doc_id, r["copy"]) for r in again) == sorted((r.doc_id, r["copy"]) for r in mix)
    other = mix_sources(docs, {"big": 1, "small": 1, None: 2}, seed=5).collect()
    assert sorted(r.doc_id for r in other) != sorted(r.doc_id for r in mix)


def test_odd_rows(spark):
    docs = spark.createDataFrame(
        [(None, None, None), (1, "", "a"), (1, "", "a"), (2, "t" * 40, "a")], "doc_id long, text string, source string"
    )
    assert {r["copy"] for r in mix_sources(docs).collect()} <= set(range(50))
    assert mix_sources(docs.limit(0)).count() == 0


def test_rows_without_an_id_draw_by_their_text(spark):
    rows = [(None, f"text {i:04}", "a") for i in range(2000)] + [(i, "text 0000", "b") for i in range(1000)]
    mix = mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    counts = {r.source: r["count"] for r in mix.groupBy("source").count().collect()}
    assert all(abs(n - 1500) < 6 * 1500**0.5 * 1.5 for n in counts.values())
    order = [r.source for r in mix.select("source").collect()]
    assert sum(a != b for a, b in zip(order, order[1:])) > 1000
