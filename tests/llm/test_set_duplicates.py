"""Groups by shared shingles equal those of a comparison of all pairs."""

from __future__ import annotations

import random
import re
from itertools import combinations

import numpy as np
import pytest

from chatlake.llm import set_duplicates as S


def plain_groups(docs, n=5, percent=85):
    """``{doc_id: (set size, least id reachable)}`` by comparing all pairs."""
    sets, least = {}, {}
    for doc, text in docs:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
        sets[doc] = {tuple(words[i : i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()
        least[doc] = doc
    links = [(a, b) for a, b in combinations(sets, 2) if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    for _ in sets:
        for a, b in links:
            least[a] = least[b] = min(least[a], least[b])
    return {doc: (len(sets[doc]), least[doc]) for doc in sets}


def changed(rng, words, edits):
    words = list(words)
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"w{rng.random()}"
    return " ".join(words)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    word = lambda: rng.choice(["alpha", "Beta", "gamma", "delta", "é", "zeta,"]) + str(rng.randrange(300))
    found = [None, "", " \n\t", "one", "ONE", "one two", "one two three four", "One\ttwo three  four"]
    for _ in range(12):  # chains and crowds of copies around the limit
        words = [word() for _ in range(rng.randrange(60, 400))]
        found += [changed(rng, words, rng.randrange(0, 5)) for _ in range(rng.randrange(2, 14))]
    passage = " ".join(word() for _ in range(80))
    found += [f"{passage} {' '.join(word() for _ in range(k))}" for k in range(5, 125, 6)]
    found += [" ".join(word() for _ in range(40_000))] * 2
    return list(enumerate(found))


@pytest.mark.parametrize("task_sets, task_shingles", [(S.TASK_SETS, S.TASK_SHINGLES), (6, 900)])
def test_groups_equal_those_of_all_pairs(spark, monkeypatch, texts, task_sets, task_shingles):
    monkeypatch.setattr(S, "TASK_SETS", task_sets)
    monkeypatch.setattr(S, "TASK_SHINGLES", task_shingles)
    docs = spark.createDataFrame(texts, "doc_id long, text string").selectExpr("*", "0 AS band", "1 AS node", "2 AS component")
    rows = S.near_duplicate_sets(docs.repartition(5)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == plain_groups(texts) and len(rows) == len(texts)


def test_odd_ids(spark):
    rows = [(1, "a b c d e f"), (1, "a b c d e f"), (1, "other words than those above"), (None, "x y z"), (None, "x y z"), (7, "A b c d e F")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = S.near_duplicate_sets(docs).collect()
    assert sorted(map(str, map(tuple, found))) == sorted(map(str, [(1, 2, 1), (1, 2, 1), (1, 1, 1), (None, 1, None), (None, 1, None), (7, 2, 1)]))
    assert S.near_duplicate_sets(docs.limit(0)).count() == 0


def test_pruning_keeps_linked_pairs():
    rng = np.random.default_rng(0)
    one, rules = rng.integers(256, size=S.BANDS * S.BAND_HASHES, dtype=np.uint8), S.least_matches(85, 1e-7)
    others = np.where(rng.random((20_000, len(one))) < 0.85, one, rng.integers(256, size=(20_000, len(one)), dtype=np.uint8))
    assert len(S.survivors(one, others, rules)) == len(others)
    unlike = np.where(rng.random((20_000, len(one))) < 0.5, one, rng.integers(256, size=(20_000, len(one)), dtype=np.uint8))
    assert len(S.survivors(one, unlike, rules)) < 20
