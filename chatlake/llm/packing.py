"""Packing tokenised documents into sequences of a fixed length.

A document is its token ids and one end token.  Only documents longer than a
sequence are cut: into full sequences, with the remainder as the first piece.

Pieces are dealt at random into groups of bounded size, and each group is
packed by itself, so memory and time per task stay the same at any scale and a
group loses at most a part of one sequence.  In a group, best fit in falling
order of length gives a first packing.  A local search then improves it: going
from the fullest unfilled sequence to the emptiest, each takes a piece from an
emptier one, for nothing, for one of its own or for two of its own, whichever
fills it best.  Every exchange raises the sum of squared fills, so the search
ends: passes are repeated until one changes nothing.

NULL and empty texts are the end token alone.  Repeated ids are packed as
documents of their own.  Other columns are ignored.
"""

from __future__ import annotations

import base64
import math
import zlib
from collections import defaultdict
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatlake.session import stored

#: How byte-level BPE splits a text before merging; possessive repeats only save time.
SPLIT_PATTERN = (
    r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""
)
#: Pieces packed together.
GROUP_PIECES = 16_384
#: Rows per Arrow batch sent back from tokenising.
BATCH_ROWS = 4_096


def tokenizer(ranks: bytes) -> tiktoken.Encoding:
    """The encoder of a rank file's contents, built once per Python worker."""
    name, known = f"ranks-{zlib.crc32(ranks)}", tiktoken.registry.ENCODINGS
    if name not in known:
        pairs = (line.split() for line in ranks.splitlines() if line)
        known[name] = tiktoken.Encoding(
            name,
            pat_str=SPLIT_PATTERN,
            mergeable_ranks={base64.b64decode(token): int(rank) for token, rank in pairs},
            special_tokens={},
        )
    return known[name]


def cut(tokens: int, room: int) -> list[tuple[int, int]]:
    """``(start, length)`` of each piece of a document of ``tokens`` ids."""
    first = tokens % room or room
    starts = [0, *range(first, tokens, room)]
    return [(a, b - a) for a, b in zip(starts, [*starts[1:], tokens])]


def tokenized_pieces(
    docs: DataFrame, ranks_file: str, room: int, end_id: int, id_col: str, text_col: str, keep_ids: bool
) -> DataFrame:
    """One row per piece; ``ids`` (little-endian unsigned 32-bit) if ``keep_ids``."""
    ranks = Path(ranks_file).read_bytes()
    schema = "doc_id long, piece int, start long, length long, ids_crc32 long" + ", ids binary" * keep_ids

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = tokenizer(ranks)
        names = [column.split()[0] for column in schema.split(", ")]
        kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary()]
        rows: list[tuple] = []
        send = lambda: pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=names)
        for batch in batches:
            for doc, text in zip(batch.column(0), batch.column(1)):
                ids = np.append(encoder.encode_to_numpy(text.as_py() or ""), end_id).astype("<u4")
                for piece, (start, length) in enumerate(cut(len(ids), room)):
                    raw = ids[start : start + length].tobytes()
                    rows.append((doc.as_py(), piece, start, length, zlib.crc32(raw)) + (raw,) * keep_ids)
                if len(rows) >= BATCH_ROWS:
                    yield send()
                    rows = []
        if rows:
            yield send()

    return docs.select(F.col(id_col).cast("long"), F.col(text_col).cast("string")).mapInArrow(tokenize, schema)


def best_fit(lengths: np.ndarray, room: int) -> list[list[int]]:
    """Bins of lengths: each length, longest first, goes where least room is left over."""
    bins: list[list[int]] = []
    by_room: dict[int, list[int]] = defaultdict(list)
    free = 0  # bit r is set when a bin has r left
    for length in sorted(lengths.tolist(), reverse=True):
        if fitting := free >> length:
            left = length + (fitting & -fitting).bit_length() - 1
            at = by_room[left].pop()
            if not by_room[left]:
                free ^= 1 << left
        else:
            left, at = room, len(bins)
            bins.append([])
        bins[at].append(length)
        by_room[left - length].append(at)
        free |= 1 << (left - length)
    return bins


def exchange_pass(bins: list[list[int]], room: int) -> list[list[int]]:
    """One pass of the local search, without the bins that it emptied."""
    done = [b for b in bins if sum(b) == room]
    rest = sorted((b for b in bins if sum(b) < room), key=sum, reverse=True)
    holders: dict[int, set[int]] = defaultdict(set)
    present = 0  # bit n is set when a bin still to come holds length n
    for i, b in enumerate(rest):
        for n in set(b):
            holders[n].add(i)
            present |= 1 << n

    def tell(i: int, n: int) -> None:
        """Bin i may have gained or lost length n."""
        nonlocal present
        (holders[n].add if n in rest[i] else holders[n].discard)(i)
        present = present | 1 << n if holders[n] else present & ~(1 << n)

    for i, mine in enumerate(rest):
        for n in set(mine):
            holders[n].discard(i)
            if not holders[n]:
                present &= ~(1 << n)
        while mine and (gap := room - sum(mine)):
            kinds = sorted(set(mine))
            offers = [(), *((n,) for n in kinds)]
            offers += [(a, b) for k, a in enumerate(kinds) for b in kinds[k:] if a != b or mine.count(a) > 1]
            best, gain = None, 0
            for offer in offers:
                given = sum(offer)
                reachable = present & ((1 << (given + gap + 1)) - 1)
                if (take := reachable.bit_length() - 1) - given > gain:
                    best, gain = (offer, take), take - given
                    if gain == gap:
                        break
            if not best:
                break
            offer, take = best
            other = next(iter(holders[take]))
            rest[other].remove(take)
            mine.append(take)
            for n in offer:
                mine.remove(n)
                rest[other].append(n)
            for n in {take, *offer}:
                tell(other, n)
        done.append(mine)
    return [b for b in done if b]


def pack(lengths: np.ndarray, room: int) -> tuple[np.ndarray, np.ndarray]:
    """The bin and the place in it of each length."""
    bins = best_fit(lengths, room)
    squares = lambda packed: sum(sum(b) ** 2 for b in packed)
    while squares(better := exchange_pass([list(b) for b in bins], room)) > squares(bins):
        bins = better
    slots = np.array([(n, i, p) for i, b in enumerate(bins) for n, p in zip(b, np.cumsum([0, *b]).tolist())], np.int64)
    # Pieces of one length are interchangeable, so any of them may take a slot of it.
    slots = slots.reshape(-1, 3)[np.argsort(slots.reshape(-1, 3)[:, 0], kind="stable")]
    placed = np.empty((len(lengths), 2), np.int64)
    placed[np.argsort(lengths, kind="stable")] = slots[:, 1:]
    return placed[:, 0], placed[:, 1]


def pack_documents(
    docs: DataFrame,
    ranks_file: str,
    room: int = 2048,
    end_id: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
    keep_ids: bool = False,
) -> DataFrame:
    """One row per piece: ``doc_id, piece, start, length, ids_crc32``, its
    ``sequence_id`` and ``offset`` there, and ``ids`` if ``keep_ids``.

    ``ranks_file`` is a byte-level BPE vocabulary as base64 tokens with ranks.
    The driver reads it and sends it along, so executors need no copy.
    """
    if keep_ids:
        return _packed_where_tokenized(docs, ranks_file, room, end_id, id_col, text_col)
    pieces = tokenized_pieces(docs, ranks_file, room, end_id, id_col, text_col, keep_ids)
    pieces = stored(pieces.withColumn("row", F.monotonically_increasing_id()), "pieces")
    groups = math.ceil(pieces.count() / GROUP_PIECES) or 1

    def place(group: pa.Table) -> pa.Table:
        bins, offsets = pack(group.column("length").to_numpy(), room)
        numbers = (group.column("packed_with").to_numpy().astype(np.int64) << 32) + bins
        found = group.drop_columns(["row", "packed_with"])
        return found.append_column("sequence_id", pa.array(numbers)).append_column("offset", pa.array(offsets))

    dealt = pieces.withColumn("packed_with", F.pmod(F.xxhash64("row"), F.lit(groups)))
    columns = ", ".join(f"{n} {t}" for n, t in pieces.drop("row").dtypes)
    return dealt.groupBy("packed_with").applyInArrow(place, f"{columns}, sequence_id long, offset long")


def _packed_where_tokenized(docs: DataFrame, ranks_file: str, room: int, end_id: int, id_col: str, text_col: str) -> DataFrame:
    """Packed pieces with their ids.  Ids take more room than texts, so the texts
    are dealt out at random, and each task packs what it has tokenised: ids are
    neither stored nor shuffled on the way."""
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    groups = math.ceil(docs.count() / GROUP_PIECES) or 1
    dealt = docs.repartition(groups, F.xxhash64("doc_id", "text"))
    pieces = tokenized_pieces(dealt, ranks_file, room, end_id, "doc_id", "text", keep_ids=True)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 40

        def packed(group: pa.Table) -> list[pa.RecordBatch]:
            nonlocal first
            bins, offsets = pack(group.column("length").to_numpy(), room)
            numbers = first + bins
            first += len(group)
            found = group.append_column("sequence_id", pa.array(numbers)).append_column("offset", pa.array(offsets))
            return found.to_batches(max_chunksize=BATCH_ROWS)

        held, rows = [], 0
        for batch in batches:
            held.append(batch)
            rows += batch.num_rows
            # A little more than a group waits, so that the last group is no tiny one.
            if rows >= GROUP_PIECES * 5 // 4:
                group = pa.Table.from_batches(held)
                yield from packed(group.slice(0, GROUP_PIECES))
                held = group.slice(GROUP_PIECES).to_batches()
                rows -= GROUP_PIECES
        if rows:
            yield from packed(pa.Table.from_batches(held))

    columns = ", ".join(f"{n} {t}" for n, t in pieces.dtypes)
    return pieces.mapInArrow(place, f"{columns}, sequence_id long, offset long")
