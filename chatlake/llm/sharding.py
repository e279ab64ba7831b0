"""Shards of nearly equal bytes from sampled splitters.

Records are ordered by a key, here a hash of the text, so equal texts lie next
to each other.  A sample that draws records in proportion to their size gives
splitters at even steps of bytes, and they cut the keys into many more ranges
than there are shards.  Every range is then measured exactly.  Ranges that came
out overfull, such as one text with very many copies, are subdivided by a hash
of the record's id, or of its place in the input if it has none.  The pieces are dealt to the shards, largest first, each to
the shard with least so far; a shard's records are numbered in the order of
their keys.

Only ids, keys and sizes are moved, and the driver sees no more than a bounded
sample and one row per range.  Built-in functions do all work on records.

NULL texts count as empty.  Repeated ids are records of their own.
"""

from __future__ import annotations

import heapq

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatlake.plans.ordering import number_within
from chatlake.session import stored

#: Bytes that a record takes beside its text.
RECORD_BYTES = 16
#: Ranges cut for each shard, and sampled keys behind each range.
RANGES_PER_SHARD, KEYS_PER_RANGE = 64, 8


def size_weighted_splitters(rows: DataFrame, key: str, size: str, ranges: int) -> list[int]:
    """At most ``ranges - 1`` ascending values of the bigint ``key`` that cut
    the rows into ranges of about equal ``size``; the same for the same rows."""
    total = rows.agg(F.sum(size)).first()[0] or 0
    if ranges < 2 or not total:
        return []
    hits = F.col(size) * F.lit(ranges * KEYS_PER_RANGE / total)
    luck = F.pmod(F.xxhash64(F.col(key), F.col(size), F.lit("splitters")), F.lit(1 << 30)) / F.lit(float(1 << 30))
    drawn = rows.where(F.col(key).isNotNull()).groupBy(key).agg(F.sum(F.floor(hits + luck)).alias("hits")).where("hits > 0")
    sample = sorted((r[0], r[1]) for r in drawn.collect())
    splitters, seen, whole = [], 0, sum(n for _, n in sample)
    for value, n in sample:
        if seen * ranges // whole < (seen + n) * ranges // whole:
            splitters.append(value)
        seen += n
    return splitters[: ranges - 1]


def numbers(values: list[int]) -> Column:
    """An array literal of bigints."""
    return F.expr(f"cast(array({', '.join(f"'{v}'" for v in values)}) as array<bigint>)")


def range_of(key: Column, splitters: list[int]) -> Column:
    """How many ``splitters`` are less than or equal to ``key``, found in two steps; 0 for NULL."""
    if not splitters:
        return F.lit(0)
    step = max(1, int(len(splitters) ** 0.5))
    upto = lambda values: F.size(F.filter(values, lambda s: s <= key))
    block = F.greatest(upto(numbers(splitters[::step])) - 1, F.lit(0))
    inside = F.slice(numbers(splitters), block * step + 1, step)
    return F.coalesce(block * step + upto(inside), F.lit(0))


def deal(sizes: list[int], shards: int) -> list[int]:
    """The shard of each piece: largest first, to the shard with least so far."""
    filled = [(0, s) for s in range(shards)]
    found = [0] * len(sizes)
    for piece in sorted(range(len(sizes)), key=lambda i: (-sizes[i], i)):
        size, shard = filled[0]
        heapq.heapreplace(filled, (size + sizes[piece], shard))
        found[piece] = shard
    return found


def shard_records(
    docs: DataFrame, shards: int = 40, id_col: str = "doc_id", text_col: str = "text", carry: dict[str, Column] | None = None
) -> DataFrame:
    """``doc_id, size, shard, slot`` for every record, and the columns of
    ``carry``; ``slot`` counts from 0 in each shard, without gaps."""
    text, carry = F.coalesce(F.col(text_col).cast("string"), F.lit("")), carry or {}
    size = (F.octet_length(text) + RECORD_BYTES).cast("long")
    rows = stored(
        docs.select(F.col(id_col).alias("doc_id"), size.alias("size"), F.xxhash64(text).alias("key"), *(c.alias(n) for n, c in carry.items()))
        .withColumn("row", F.when(F.col("doc_id").isNull(), F.monotonically_increasing_id())),
        "record-sizes",
    )
    ranges = shards * RANGES_PER_SHARD
    splitters = size_weighted_splitters(rows, "key", "size", ranges)
    ranged = rows.withColumn("range", range_of(F.col("key"), splitters))
    held = {r["range"]: r["bytes"] for r in ranged.groupBy("range").agg(F.sum("size").alias("bytes")).collect()}
    fair = max(1, sum(held.values()) // ranges)
    parts = [max(1, held.get(r, 0) // fair) for r in range(len(splitters) + 1)]
    first = [0]
    for n in parts:
        first.append(first[-1] + n)
    within = F.pmod(F.xxhash64("doc_id", "row"), F.get(numbers(parts), F.col("range")))
    pieces = ranged.withColumn("piece", (F.get(numbers(first), F.col("range")) + within).cast("int"))
    sizes = [0] * first[-1]
    for r in pieces.groupBy("piece").agg(F.sum("size").alias("bytes")).collect():
        sizes[r["piece"]] = r["bytes"]
    dealt = pieces.withColumn("shard", F.get(numbers(deal(sizes, shards)), F.col("piece")).cast("int"))
    order = [F.col("key"), F.col("doc_id"), F.col("row")]
    numbered = number_within(dealt.select("doc_id", "size", "key", "row", "shard", *carry), ["shard"], order, "slot", kind="bigint")
    return numbered.select("doc_id", "size", *carry, "shard", (F.col("slot") - 1).alias("slot"))
