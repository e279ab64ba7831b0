"""Groups, links and their counts equal those found byte by byte."""

from __future__ import annotations

import os
from collections import Counter, defaultdict

import pytest
import sentencepiece
from tokenizers import Tokenizer

from chatlake.llm import token_alignment as T

FOLDER = os.environ["TOKENIZER_DIR"]
RANKS, MODEL = f"{FOLDER}/byte_bpe_50k.tiktoken", f"{FOLDER}/piece_bpe_32k.model"


def byte_level() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


def plain_tokens(text: str):
    """``(id, bytes)`` of both tokenizers, or nothing if they do not spell the text."""
    a = Tokenizer.from_file(f"{FOLDER}/byte_bpe_50k.json")
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=MODEL)
    of = byte_level()
    left = [(i, bytes(of[c] for c in a.id_to_token(i))) for i in a.encode(" " + text, add_special_tokens=False).ids]
    piece = lambda i: bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode()
    right = [(i, piece(i)) for i in b.encode(text)]
    spelled = (" " + text).encode()
    whole = text and all(b"".join(x for _, x in side) == spelled for side in (left, right))
    return (left, right) if whole else ([], [])


def plain_alignment(texts: dict) -> dict:
    links, found, groups = {}, {}, {}
    for doc, text in texts.items():
        left, right = plain_tokens(text or "")
        spans = []
        for side in (left, right):
            at, mine = 0, []
            for i, raw in side:
                mine.append((i, at, at + len(raw)))
                at += len(raw)
            spans.append(mine)
        links[doc] = [(i, j) for i, s, e in spans[0] for j, t, f in spans[1] if max(s, t) < min(e, f)]
        ends = sorted({e for *_, e in spans[0]} & {e for *_, e in spans[1]})
        inside = lambda side, low, high: ",".join(str(i) for i, _, e in side if low < e <= high)
        groups[doc] = ";".join(f"{inside(spans[0], a, b)}|{inside(spans[1], a, b)}" for a, b in zip([0, *ends], ends))
        found[doc] = (len(left), len(right), len(ends))
    counts = Counter(pair for mine in links.values() for pair in set(mine))
    most = defaultdict(int)
    for (a, _), n in counts.items():
        most[a] = max(most[a], n)
    return {
        doc: (*found[doc], len(mine), sum(counts[p] == most[p[0]] for p in mine), sum(counts[p] for p in mine), groups[doc])
        for doc, mine in links.items()
    }


@pytest.mark.parametrize("common_pairs", [T.COMMON_PAIRS, 25, 0])
def test_equals_alignment_byte_by_byte(spark, odd, monkeypatch, common_pairs):
    monkeypatch.setattr(T, "COUNTED_LINKS", 500)
    made = ["", None, " ", "a▁b", "<|endoftext|> </s> <unk> <0x41>", "  two\n\n\tspaces  ", "naïve 漢字 😀 é 　", "\x00\x01", "same words here", "same words here"]
    table = spark.read.parquet(f"{odd}/documents.parquet").where("length(text) < 400").select("doc_id", "text").dropDuplicates(["doc_id"]).limit(25)
    docs = table.union(spark.createDataFrame([(10**6 + i, t) for i, t in enumerate(made)], table.schema)).selectExpr("*", "1 AS n_a", "2 AS pairs").cache()
    rows = T.with_support(T.align(docs, RANKS, MODEL), common_pairs).collect()
    texts = {r.doc_id: r.text for r in docs.collect()}
    found = {r.doc_id: (r.n_a, r.n_b, r.n_groups, r.n_links, r.n_best, r.count_sum, r.groups) for r in rows}
    assert found == plain_alignment(texts) and len(rows) == len(texts)


def test_odd_tables(spark):
    docs = spark.createDataFrame([(1, "two rows"), (1, "two rows"), (None, "x")], "doc_id long, text string")
    rows = T.with_support(T.align(docs, RANKS, MODEL)).collect()
    assert sorted(r.count_sum for r in rows) == [1, 4, 4]
    for nothing in (docs.limit(0), docs.selectExpr("doc_id", "CAST(NULL AS STRING) AS text")):
        assert {r.n_links for r in T.with_support(T.align(nothing, RANKS, MODEL)).collect()} <= {0}
