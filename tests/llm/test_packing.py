"""Sequences: exact ids, whole documents, gapless places, few sequences."""

from __future__ import annotations

import glob
import os
import zlib
from collections import defaultdict

import numpy as np
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from chatlake.llm import packing as P

FOLDER = os.environ["TOKENIZER_DIR"]


@given(st.lists(st.integers(1, 50), max_size=80))
def test_any_lengths_are_packed_without_gaps(lengths):
    bins, offsets = P.pack(np.array(lengths, np.int64), 50)
    held = defaultdict(list)
    for b, o, n in zip(bins, offsets, lengths):
        held[b].append((o, n))
    for pieces in held.values():
        pieces.sort()
        assert [o for o, _ in pieces] == np.cumsum([0, *(n for _, n in pieces[:-1])]).tolist()
        assert sum(n for _, n in pieces) <= 50
    assert len(held) <= len(P.best_fit(np.array(lengths, np.int64), 50))


def fewest(lengths, room):
    """The least number of sequences, by trying every place for every piece."""
    best = len(lengths)

    def place(rest, fills):
        nonlocal best
        if len(fills) >= best:
            return
        if not rest:
            best = len(fills)
            return
        for i in {fill: i for i, fill in enumerate(fills)}.values():
            if fills[i] + rest[0] <= room:
                place(rest[1:], [*fills[:i], fills[i] + rest[0], *fills[i + 1 :]])
        place(rest[1:], [*fills, rest[0]])

    place(sorted(lengths, reverse=True), [])
    return best


def test_few_pieces_are_packed_as_well_as_can_be():
    rng = np.random.default_rng(3)
    spare = []
    for _ in range(300):
        lengths = rng.integers(5, 60, rng.integers(1, 10))
        spare.append(len(set(P.pack(lengths.astype(np.int64), 100)[0])) - fewest(lengths.tolist(), 100))
    # The search is a heuristic: now and then it needs one sequence more.
    assert min(spare) == 0 and max(spare) <= 1 and sum(spare) < 0.05 * len(spare)


def test_search_empties_sequences():
    lengths = np.random.default_rng(0).integers(600, 1100, 4000)
    assert len(set(P.pack(lengths, 2048)[0])) < len(P.best_fit(lengths, 2048))


def test_documents_round_trip(spark, monkeypatch, odd):
    monkeypatch.setattr(P, "GROUP_PIECES", 100)
    table = spark.read.parquet(f"{odd}/documents.parquet").select("doc_id", "text", "lang").limit(150)
    made = [(10**6, None, "x"), (10**6 + 1, "", "x"), (10**6 + 2, "a  b\n \n c \t it's", "x"), (10**6 + 3, "word " * 30_000, "x"),
            (10**6 + 4, "<|endoftext|>  　 x́", "x")]
    docs = table.union(spark.createDataFrame(made, table.schema))
    rows = P.pack_documents(docs, f"{FOLDER}/byte_bpe_50k.tiktoken", keep_ids=True).collect()
    plain = Tokenizer.from_file(f"{FOLDER}/byte_bpe_50k.json")
    plain.encode_special_tokens = True
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    pieces = defaultdict(list)
    for r in rows:
        pieces[r.doc_id].append(r)
        assert r.ids_crc32 == zlib.crc32(r.ids) and len(r.ids) == 4 * r.length
    assert pieces.keys() == texts.keys()
    for doc, found in pieces.items():
        found.sort(key=lambda r: r.piece)
        ids = np.frombuffer(b"".join(r.ids for r in found), "<u4").tolist()
        assert ids == [*plain.encode(texts[doc], add_special_tokens=False).ids, 0]
        assert [r.piece for r in found] == list(range(len(found)))
        assert [r.start for r in found] == np.cumsum([0, *(r.length for r in found[:-1])]).tolist()
        assert all(r.length == 2048 for r in found[1:])
    held = defaultdict(list)
    for r in rows:
        held[r.sequence_id].append((r.offset, r.length))
    for places in held.values():
        places.sort()
        assert [o for o, _ in places] == np.cumsum([0, *(n for _, n in places[:-1])]).tolist()
        assert sum(n for _, n in places) <= 2048
    assert P.pack_documents(docs.limit(0), f"{FOLDER}/byte_bpe_50k.tiktoken").count() == 0


def test_ids_are_not_stored_on_the_way(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet").limit(50)
    folder = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir")
    files = lambda: {f for f in glob.glob(f"{folder.removeprefix('file:')}/**/*.parquet", recursive=True)}
    before = files()
    assert P.pack_documents(docs, f"{FOLDER}/byte_bpe_50k.tiktoken", keep_ids=True).count() >= 50
    assert files() == before
