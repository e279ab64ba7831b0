"""Held-out accuracy of the byte network, and rows without a language."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from chatlake.llm import language_id as L


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = L.Network(["a", "b", "c"])
    network.weights = {k: v.astype(np.float64) for k, v in network.weights.items()}
    windows, wanted = rng.integers(0, 256, (5, 40)).astype(np.uint8), rng.integers(0, 3, 5)
    loss = lambda: -network.log_chances(windows, network.pair_tables())[np.arange(5), wanted].mean()
    found = network.gradients(windows, wanted)
    for name, weight in network.weights.items():
        for flat in np.argsort(-np.abs(found[name]).ravel())[:5]:
            at = np.unravel_index(flat, weight.shape)
            before, weight[at] = weight[at], weight[at] + 1e-6
            high, weight[at] = loss(), before - 1e-6
            assert np.isclose((high - loss()) / 2e-6, found[name][at], atol=1e-4)
            weight[at] = before


def test_chances_equal_a_plain_convolution():
    rng = np.random.default_rng(1)
    network = L.Network(["a", "b", "c"])
    windows = rng.integers(0, 256, (4, 30)).astype(np.uint8)
    vectors, filters, out = (network.weights[k].astype(float) for k in ("bytes", "filters", "out"))
    for window, found in zip(windows, network.log_chances(windows, network.pair_tables())):
        pooled = []
        for number in range(filters.shape[1]):
            width = L.WIDTHS[number // L.FILTERS]
            kernel = filters[:, number].reshape(L.SPAN, L.BYTE_SIZE)[:width]
            places = range(len(window) - L.SPAN + 1)
            pooled.append(max(0, *(sum(vectors[window[p + k]] @ kernel[k] for k in range(width)) for p in places)))
        chances = np.exp([*pooled, 1] @ out)
        assert np.allclose(np.exp(found), chances / chances.sum(), atol=1e-4)


def test_held_out_accuracy_and_odd_rows(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet").withColumn("score", F.lit("clash"))
    network = L.fit(docs, F.col("doc_id") % 4 != 0)
    found = L.identify(docs, network).collect()
    held = [r for r in found if r.doc_id % 4 == 0 and r.lang and r.text and L.has_letter(r.text)]
    assert sum(r.lang == r.lang_pred for r in held) > 0.97 * len(held)
    assert all((r.lang_pred == "und") == (not r.text or not L.has_letter(r.text)) for r in found)
    assert all(0 <= r.score <= 1 for r in found)
    made = spark.createDataFrame([(1, None), (2, ""), (3, "12 ?!"), (4, "the " * 200_000)], "doc_id long, text string")
    assert [r.lang_pred for r in L.identify(made, network).collect()] == ["und"] * 3 + ["en"]
    assert L.fit(docs.withColumn("lang", F.lit(None).cast("string")), F.lit(True)) is None
    assert L.identify(made.limit(0), None).count() == 0
