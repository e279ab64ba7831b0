"""Aligning the tokens of two tokenizers over the same texts.

Both tokenizers cut a text's bytes into tokens: A is byte-level BPE, B a
SentencePiece model, and both see the text behind one space.  Where a token of
A and a token of B end at the same byte, the text falls into groups that hold
the same bytes in either vocabulary.  The cumulative ends of each side are kept
in a dictionary from end to token index; the ends that both have, in order, cut
the two id lists into groups.  Inside a group every token of A is linked with
every token of B that shares a byte with it.

Links teach which ids stand for each other, so each pair of ids is counted over
the corpus: in how many documents it is linked.  Few pairs make up most links.
The most frequent ones, up to a fixed number, go to every task as a table of
known size, so links that everybody has are never shuffled; only the rare rest
is joined.

A text has no tokens if it is NULL or empty, or if B's tokens do not spell its
bytes (a model may normalise characters).  Such documents have zeros and no
groups.  Repeated ids are documents of their own.  Strings of special tokens
inside texts are ordinary text.  Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatlake.llm.packing import tokenizer
from chatlake.session import stored

#: Pairs of ids whose counts every task holds: 16 bytes each.
COMMON_PAIRS = 1 << 19
#: Bytes of results that a task collects before it sends them on.
SEND_BYTES = 8 << 20
#: Links counted at a time.
COUNTED_LINKS = 1 << 21

NO_TOKENS = (0, 0, 0, 0, "", b"", b"")


class Vocabularies:
    """Both tokenizers, the byte length of each token, and ids as text."""

    def __init__(self, ranks: bytes, model: bytes):
        self.a = tokenizer(ranks)
        self.b = sentencepiece.SentencePieceProcessor(model_proto=model)
        ids = range(self.b.get_piece_size())
        self.b_bytes = [
            bytes([int(piece[3:5], 16)]) if self.b.is_byte(i) else piece.replace("▁", " ").encode()
            for i, piece in zip(ids, map(self.b.id_to_piece, ids))
        ]
        self.a_length = np.array([len(self.a.decode_single_token_bytes(i)) for i in range(self.a.n_vocab)])
        self.b_length = np.array([len(piece) for piece in self.b_bytes])
        # At 2 * id an id that others of its group follow, at 2 * id + 1 the last one.
        texts = lambda n, end: np.array([f"{i}{mark}" for i in range(n) for mark in (",", end)], object)
        self.a_text, self.b_text = texts(self.a.n_vocab, "|"), texts(len(ids), ";")

    def align(self, text: str | None) -> tuple:
        """``n_a, n_b, n_groups, n_links, groups, pairs, times`` of one text."""
        b = self.b.encode(text or "")
        spelled = b"".join(map(self.b_bytes.__getitem__, b))
        if not text or spelled != b" " + text.encode():
            return NO_TOKENS
        a, b = self.a.encode_to_numpy(" " + text).astype(np.int64), np.array(b)
        ends_a, ends_b = np.cumsum(self.a_length[a]), np.cumsum(self.b_length[b])
        at_a, at_b = (dict(zip(ends.tolist(), range(len(ends)))) for ends in (ends_a, ends_b))
        common = sorted(at_a.keys() & at_b.keys())
        last_a, last_b = (np.fromiter(map(at.__getitem__, common), np.int64, len(common)) for at in (at_a, at_b))
        # Bytes between two neighbouring ends of either side are in one token of A and one of B: one link.
        ends_at = np.zeros((2, len(spelled) + 1), bool)
        ends_at[0, ends_a], ends_at[1, ends_b] = True, True
        ends = ends_at[:, ends_at.any(axis=0)]
        linked_a, linked_b = np.cumsum(ends, axis=1) - ends
        pairs, times = np.unique(a[linked_a] << 32 | b[linked_b], return_counts=True)
        groups = self.written(a, b, last_a, last_b)
        return len(a), len(b), len(common), ends.shape[1], groups, in_planes(pairs), in_planes(times.astype(np.int32))

    def written(self, a: np.ndarray, b: np.ndarray, last_a: np.ndarray, last_b: np.ndarray) -> str:
        """``a1,a2|b1;a3|b2,b3``: each group's ids, the last of which are at
        ``last_a`` and ``last_b``."""
        size_a, size_b = np.diff(last_a, prepend=-1), np.diff(last_b, prepend=-1)
        out = np.empty(len(a) + len(b), object)
        ends_a, ends_b = np.zeros(len(a), np.int64), np.zeros(len(b), np.int64)
        ends_a[last_a], ends_b[last_b] = 1, 1
        out[np.arange(len(a)) + np.repeat(last_b + 1 - size_b, size_a)] = self.a_text[2 * a + ends_a]
        out[np.arange(len(b)) + np.repeat(last_a + 1, size_b)] = self.b_text[2 * b + ends_b]
        return "".join(out.tolist())[:-1]


def in_planes(numbers: np.ndarray) -> bytes:
    """The first bytes of all numbers, then the second ones and so on, which
    compress far better."""
    return numbers.view(np.uint8).reshape(-1, numbers.itemsize).T.tobytes()


def from_planes(raw: bytes, kind: type) -> np.ndarray:
    width = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(raw, np.uint8).reshape(width, -1).T).view(kind).ravel()


def align(docs: DataFrame, ranks_file: str, model_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document ``doc_id, n_a, n_b, n_groups, n_links, groups`` (as
    ``a1,a2|b1;a3|b2,b3`` in order) and its distinct links: ``pairs`` (A's id
    in the upper half of a bigint) and ``times``, both for ``with_support``."""
    ranks, model = Path(ranks_file).read_bytes(), Path(model_file).read_bytes()
    kinds = [pa.int64()] * 5 + [pa.string(), pa.binary(), pa.binary()]
    names = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups", "pairs", "times"]

    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = Vocabularies(ranks, model)
        rows, held = [], 0
        send = lambda: pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=names)
        for batch in batches:
            for doc, text in zip(batch.column(0), batch.column(1)):
                rows.append((doc.as_py(), *both.align(text.as_py())))
                held += len(rows[-1][5]) + len(rows[-1][6]) + 100
                if held > SEND_BYTES:
                    yield send()
                    rows, held = [], 0
        if rows:
            yield send()

    schema = "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string, pairs binary, times binary"
    return docs.select(F.col(id_col).cast("long"), F.col(text_col).cast("string")).mapInArrow(aligned, schema)


def pair_counts(aligned: DataFrame) -> DataFrame:
    """``(pair, a, documents)``: in how many documents each pair is linked."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        send = lambda: pa.RecordBatch.from_arrays([pa.array(x) for x in np.unique(np.concatenate(held), return_counts=True)], names=["pair", "n"])
        for batch in batches:
            for raw in batch.column(0):
                held.append(from_planes(raw.as_py(), np.int64))
                size += len(held[-1])
                if size > COUNTED_LINKS:
                    yield send()
                    held, size = [], 0
        if size:
            yield send()

    counted = aligned.select("pairs").mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("documents"))
    return stored(counted.withColumn("a", F.shiftright("pair", 32)), "pair-counts")


def with_support(aligned: DataFrame, common_pairs: int = COMMON_PAIRS) -> DataFrame:
    """The rows of ``align`` with ``n_best``, the links whose pair is in at
    least as many documents as any other pair of its A id, and ``count_sum``,
    the documents of each link's pair summed over the links.

    Columns added to ``aligned`` stay; ``pairs`` and ``times`` go.
    """
    aligned = stored(aligned.withColumn("row", F.monotonically_increasing_id()), "alignments")
    counts = pair_counts(aligned)
    # One row for each id of A at most, so it may go to every task.
    best = stored(counts.groupBy("a").agg(F.max("documents").alias("most")), "best-counts")
    judged = counts.join(F.broadcast(best), "a").select("pair", "documents", (F.col("documents") == F.col("most")).alias("is_best"))
    often = judged.orderBy(F.desc("documents"), "pair").limit(common_pairs).toArrow().sort_by("pair")
    pairs, documents, is_best = (often.column(i).to_numpy() for i in range(3))

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for row, mine, times in zip(*batch.columns):
                mine, times = from_planes(mine.as_py(), np.int64), from_planes(times.as_py(), np.int32).astype(np.int64)
                at = np.minimum(np.searchsorted(pairs, mine), len(pairs) - 1)
                known = pairs[at] == mine if len(pairs) else np.zeros(len(mine), bool)
                at, rare = at[known], ~known
                found.append((
                    row.as_py(), int(times[known] @ is_best[at]), int(times[known] @ documents[at]),
                    [{"pair": p, "times": t} for p, t in zip(mine[rare].tolist(), times[rare].tolist())],
                ))
            rest = pa.list_(pa.struct([("pair", pa.int64()), ("times", pa.int64())]))
            kinds = (pa.int64(), pa.int64(), pa.int64(), rest)
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(zip(*found) if found else [[]] * 4, kinds)], names=["row", "n_best", "count_sum", "rare"]
            )

    schema = "row long, n_best long, count_sum long, rare array<struct<pair: long, times: long>>"
    sums = stored(aligned.select("row", "pairs", "times").mapInArrow(add_up, schema), "link-sums")
    rare = sums.select("row", F.inline("rare")).join(judged, "pair").select(
        "row", F.when(F.col("is_best"), F.col("times")).otherwise(0).alias("n_best"), (F.col("times") * F.col("documents")).alias("count_sum")
    )
    totals = sums.select("row", "n_best", "count_sum").unionByName(rare).groupBy("row").agg(
        F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum")
    )
    return aligned.drop("pairs", "times").join(totals, "row").drop("row")
