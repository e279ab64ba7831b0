"""Near-duplicate groups against brute force over small texts made for the test."""

from __future__ import annotations

import random

import numpy as np
import pytest
import xxhash

from chatlake.llm import near_duplicates as ND


def plain_fingerprint(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    for c in "\t\n\x0b\x0c\r":
        words = words.replace(c, " ")
    words = [w for w in words.split(" ") if w]
    shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(prints, bits):
    label = list(range(len(prints)))
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(prints):
            for j, b in enumerate(prints[:i]):
                if (a ^ b).bit_count() <= bits and label[i] != label[j]:
                    label[i] = label[j] = min(label[i], label[j])
                    changed = True
    return label


def test_documents_match_brute_force(spark):
    rng = random.Random(3)
    words = [f"w{i}Ü" for i in range(400)]
    texts = [None, "", " \n\t ", "one", "ONE", "a b c", "x" * 300_000, " "]
    for _ in range(40):
        base = [rng.choice(words) for _ in range(150)]
        texts += [" ".join(base), "\n".join(base)]
        for _ in range(3):
            copy = list(base)
            copy[rng.randrange(150)] = "changed"
            texts.append(" ".join(copy))
    docs = spark.createDataFrame(
        [(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, component_id string"
    )
    rows = sorted(ND.near_duplicates(docs).collect())
    prints = [plain_fingerprint(t) for t in texts]
    assert [r.fingerprint % 2**64 for r in rows] == prints
    assert [r.component_id for r in rows] == plain_components(prints, 4)


@pytest.mark.parametrize("max_bits,task_rows,sample", [(0, 1000, 65_536), (1, 1000, 100), (3, 60, 100), (4, 1000, 65_536), (4, 60, 200), (7, 200, 100)])
def test_trees_lose_no_link(spark, monkeypatch, max_bits, task_rows, sample):
    monkeypatch.setattr(ND, "TASK_ROWS", task_rows)
    monkeypatch.setattr(ND, "FULL_ROWS", task_rows)
    monkeypatch.setattr(ND, "SAMPLE_ROWS", sample)
    monkeypatch.setattr(ND, "SHARD_ROWS", 40)
    monkeypatch.setattr(ND, "LEAF_ROWS", 10)
    rng = np.random.default_rng(1)
    prints = rng.integers(0, 2**63, 500, dtype=np.uint64)
    dense = [prints[0] ^ np.uint64(sum(1 << int(b) for b in rng.integers(0, 64, 3))) for _ in range(300)]
    near = [p ^ np.uint64(sum(1 << int(b) for b in rng.integers(0, 64, 4))) for p in prints[:200]]
    prints = np.unique(np.concatenate([prints, dense, near]).astype(np.uint64))
    place = {int(p.view(np.int64)): i for i, p in enumerate(prints)}
    table = spark.createDataFrame([(p,) for p in place], "fingerprint long")
    edges = [(place[r.a], place[r.b]) for r in ND.linked_pairs(table, max_bits).collect()]
    values = [int(p) for p in prints]
    assert all((values[a] ^ values[b]).bit_count() <= max_bits for a, b in edges)
    label = list(range(len(values)))
    for _ in range(60):
        for a, b in edges:
            label[a] = label[b] = min(label[a], label[b])
    assert label == plain_components(values, max_bits)


def test_overfull_shards_are_split_again(spark, monkeypatch):
    for name, value in {"SAMPLE_ROWS": 400, "SHARD_ROWS": 100, "FULL_ROWS": 2500, "TASK_ROWS": 4000}.items():
        monkeypatch.setattr(ND, name, value)
    prints = np.random.default_rng(2).integers(-(2**63), 2**63, 20_000)
    table = spark.createDataFrame([(int(p),) for p in prints], "fingerprint long")
    cuts, reach = ND.bands(4)
    top = {(r.band, r.shard): r["count"] for r in ND.dealt_out(table, cuts, reach).groupBy("band", "shard").count().collect()}
    rows = ND.in_shards(table, cuts, reach)
    assert max(top.values()) > 2500 and rows.groupBy("band", "shard").count().where("count > 2500").isEmpty()
    assert rows.where("cell > 0").isEmpty() and rows.where("owned").count() == 3 * len(prints)


def test_empty_table(spark):
    assert ND.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_rows_without_an_id(spark):
    rows = [(None, "a b c d e"), (None, "f g h i j"), (2, "a b c d e"), (3, None), (None, "")]
    found = ND.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    groups = {(r.doc_id, r.fingerprint): r.component_id for r in found}
    wanted = {(i, ND.fingerprint_of(t)): c for (i, t), c in zip(rows, [2, None, 2, 3, 3])}
    assert len(found) == 5 and groups == wanted


def test_a_repeated_id_does_not_link_its_texts(spark):
    rows = [(5, "a b c d e"), (5, "f g h i j"), (7, "a b c d e"), (8, "f g h i j"), (8, "k l m n o"), (1, "k l m n o")]
    found = ND.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.component_id) for r in found) == [(1, 1), (5, 5), (5, 5), (7, 5), (8, 1), (8, 5)]


def test_one_row_of_each_group_stays(spark):
    rows = [
        (3, "a b c d e", "x"), (3, "a b c d e", "x"), (4, "a b c d e", "x"),  # the same row twice, and a copy
        (3, "f g h i j", "x"), (2, "f g h i j", "x"),  # a kept id with a text that is a copy
        (None, "k l m n o", "x"), (None, "k l m n o", "x"), (None, None, "x"), (None, "", "x"), (9, "p q r s t", "x"),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component string")
    kept = ND.one_of_each(docs)
    assert kept.columns == docs.columns
    found = sorted((str(r.doc_id), r.text or "") for r in kept.collect())
    assert found == [("2", "f g h i j"), ("3", "a b c d e"), ("9", "p q r s t"), ("None", ""), ("None", "k l m n o")]
    assert ND.one_of_each(docs.limit(0)).count() == 0
