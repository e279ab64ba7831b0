"""Maximum-scoring segments against brute force, and models without labels."""

from __future__ import annotations

from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from chatlake.llm import toxicity as T


def plain_segments(scores, start=0):
    """The best segment (the shortest of equals), then the same on either side."""
    spans = [(sum(scores[a:b]), a - b, -a, a, b) for a in range(len(scores)) for b in range(a + 1, len(scores) + 1)]
    total, _, _, a, b = max(spans, default=(0, 0, 0, 0, 0))
    if total <= 0:
        return []
    return [*plain_segments(scores[:a], start), (total, start + a, start + b), *plain_segments(scores[b:], start + b)]


@given(st.lists(st.integers(-40, 40).filter(bool), max_size=24))
def test_segments_match_brute_force(scores):
    # Small different fractions keep sums from being equal.
    scores = [s + 2.0 ** -(i + 3) for i, s in enumerate(scores)]
    assert T.segments(scores) == plain_segments(scores)


def test_rare_toxic_labels_are_all_learnt_from(spark, monkeypatch):
    monkeypatch.setattr(T, "FIT_ROWS", 400)
    # Made-up texts: one in 100 has the words that stand for toxic ones.
    rows = [(i, f"plain words number {'grumble snarl' if i % 100 == 0 else 'about tea'} today", int(i % 100 == 0)) for i in range(20_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = T.fit(docs.select("doc_id", "text"), docs.select("doc_id", "toxic"), F.lit(True))
    scores = {r.doc_id: r.score for r in T.score_documents(docs.where("doc_id < 200"), model).collect()}
    assert all((score > 0.5) == (i % 100 == 0) for i, score in scores.items())
    # Texts without evidence are toxic no more often than the labels are.
    assert model.probability(0.0) < 0.01


def test_odd_rows_and_no_labels(spark):
    docs = spark.createDataFrame([(1, None, 0), (2, "", 0), (3, "word " * 100_000, 0), (3, "again", 0)], "doc_id long, text string, toxic int")
    marks = spark.createDataFrame([(1, 0), (3, None)], "doc_id long, toxic int")
    assert T.fit(docs, marks, F.lit(True)) is None
    assert [r.score for r in T.score_documents(docs, None).collect()] == [0.0] * 4
    model = T.Model({"word ": 4.0}, decay=1.0, rate=0.1, slope=1.0, offset=-2.0)
    scores = {(r.doc_id, r.words): r.score for r in T.score_documents(docs, model).collect()}
    assert scores[3, 100_000] > 0.99 and scores[1, 0] == scores[2, 0] == scores[3, 1] < 0.2
    assert T.score_documents(docs.limit(0), model).count() == 0
