"""The jobs and the pipeline over small tables, odd rows included."""

from __future__ import annotations

import hashlib
import re
import zlib
from collections import defaultdict

import pytest

import corpus_pipeline
from chatlake.llm import jobs


@pytest.fixture(scope="module")
def documents(spark, odd):
    return {r.doc_id: r for r in jobs.read(spark, odd, "documents").collect()}


def test_every_document_has_one_row(spark, odd, documents):
    for job in (jobs.near_duplicate_documents, jobs.quality_verdicts, jobs.byte_balanced_shards):
        assert sorted(r.doc_id for r in job(spark, odd).select("doc_id").collect()) == sorted(documents)


def test_secret_digest(spark, odd, documents):
    assign = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
    rows = jobs.secret_spans(spark, odd).collect()
    assert sorted(r.doc_id for r in rows) == sorted(documents)
    for r in rows:
        text = documents[r.doc_id].text or ""
        spans = [(m.start(), 0, m.end()) for m in assign.finditer(text) if len(m[2]) >= 6]
        spans += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
        spans += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
        assert (r.n_assign, r.n_access, r.n_hex) == tuple(sum(s[1] == k for s in spans) for k in range(3))
        listed = [f"{('assign', 'access', 'hex')[k]}:{a}:{b}" for a, k, b in sorted(spans)]
        assert r.base_sha256 == hashlib.sha256(",".join(listed).encode()).hexdigest()
        assert set(listed) <= set(r.spans.split(","))


def test_toxicity_holds_on_unseen_rows(spark, data_root):
    folder = f"{data_root}/sf0.1"
    marks = {r.doc_id: r.toxic for r in jobs.read(spark, folder, "labels").collect()}
    rows = jobs.document_toxicity(spark, folder).collect()
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 4 == 2) and 0 <= r.score <= 1 for r in rows)
    held = [(marks[r.doc_id], r.predicted) for r in rows if r.held_out and r.doc_id in marks]
    right = sum(a and b for a, b in held)
    assert right > 0.85 * sum(a for a, _ in held) and right > 0.9 * sum(b for _, b in held)


def test_pipeline(spark, odd):
    rows = corpus_pipeline.run(spark, odd).collect()
    filled = defaultdict(int)
    for r in rows:
        filled[r.sequence_id] += r.length
    assert rows and max(filled.values()) <= 2048


def test_documents_stay_if_none_names_its_language(spark):
    rows = [(1, "some words", None), (2, None, None), (3, "more words", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert sorted(map(tuple, corpus_pipeline.with_known_language(spark, docs, "").collect())) == rows


def test_documents_without_an_id_stay(spark):
    rows = [(1, "a b c d e"), (2, "a b c d e"), (None, "f g h i j"), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "0 AS first_id")
    kept = corpus_pipeline.without_near_copies(spark, docs, "")
    assert sorted(str(r.text) for r in kept.collect()) == ["None", "a b c d e", "f g h i j"]
