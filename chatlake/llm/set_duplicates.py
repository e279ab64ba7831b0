"""Near-duplicates by the words that documents share: MinHash with sequential
Bayesian verification.

A document is the set of its distinct word shingles.  Two are linked if their
sets overlap in at least ``percent`` per cent of their union.

1. Equal sets are collapsed, so exact copies cost one row.  A set is sketched
   by the least of its hashes under many functions, and the sketch is cut into
   bands.  Two linked sets have a band in common with a chance that
   ``BANDS`` and ``BAND_HASHES`` put within a millionth of one.
2. Sets that share a band are compared by their signatures (a byte of each
   least hash), one batch of functions after the other.  After each batch, a
   pair goes if, given its matches so far and no prior knowledge, it is linked
   with less than the probability ``miss``.  What remains forms loose groups.
3. Each loose group meets in one task with its full texts, once.  There the
   pairs that survive the same test are verified on the full sets.

Both comparisons walk through a group from its first member: whoever links to a
member joins it and is not looked at again.  A tight group of n copies thus
takes about n comparisons and gives n - 1 edges.  Bands or groups that overfill
a task are cut into blocks, and every two blocks meet.

A text with fewer words than a shingle is one shingle; NULL texts and texts
without words have the empty set, which links with nothing.  Repeated ids give
one output row per input row and do not link different texts; rows without an id
link like any other, and a group of such rows alone has no id.  Other columns of
the input are ignored, whatever their names.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatlake.plans.components import connected_components
from chatlake.session import stored

#: Bands of a sketch, and least hashes in a band.
BANDS, BAND_HASHES = 24, 5
#: Functions whose matches are counted before a pair is judged again.
BATCH = 24
#: Sets of one band, and shingles of one loose group, that a task gets at most.
TASK_SETS, TASK_SHINGLES = 1 << 16, 1 << 23
#: Shingles hashed by all functions at a time.
HASHED_SHINGLES = 2_048

MULTIPLIERS = np.random.default_rng(1).integers(1 << 62, size=BANDS * BAND_HASHES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def mixed(numbers: np.ndarray) -> np.ndarray:
    """``numbers`` with every bit spread over all bits."""
    for shift, factor in ((32, 0xD6E8FEB86659FD93), (32, 0xD6E8FEB86659FD93)):
        numbers = (numbers ^ (numbers >> np.uint64(shift))) * np.uint64(factor)
    return numbers ^ (numbers >> np.uint64(32))


def folded(columns: np.ndarray) -> np.ndarray:
    """One number for each row of ``columns``, which depends on their order."""
    total = np.full(columns.shape[0], columns.shape[1], np.uint64)
    for column in columns.T:
        total = total * np.uint64(0x9E3779B97F4A7C15) + column
    return mixed(total)


def shingle_set(text: str | None, shingle_words: int) -> np.ndarray:
    """The sorted hashes of a text's distinct shingles."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, words, repeat(7)), np.uint64, len(words))
    return np.unique(folded(np.lib.stride_tricks.sliding_window_view(hashes, min(shingle_words, len(words)))))


def sketch(shingles: np.ndarray) -> np.ndarray:
    """The least hash of a set under each function."""
    least = np.full(len(MULTIPLIERS), np.iinfo(np.uint64).max)
    for s in range(0, len(shingles), HASHED_SHINGLES):
        part = shingles[s : s + HASHED_SHINGLES, None] * MULTIPLIERS[None, :]
        np.minimum(least, part.min(axis=0), out=least)
    return least


def least_matches(percent: int, miss: float) -> list[tuple[int, int]]:
    """``(functions, matches)`` for each batch: with fewer matches among so many
    functions, a pair is linked with less than the probability ``miss``.

    With all similarities equally likely beforehand, the similarity after m
    matches of n exceeds t as often as n + 1 draws with chance t succeed m
    times at most.  Bytes also match by chance, once in 256.
    """
    t = percent / 100 + (1 - percent / 100) / 256
    found = []
    for n in range(BATCH, len(MULTIPLIERS) + 1, BATCH):
        chances = np.cumsum([math.comb(n + 1, m) * t**m * (1 - t) ** (n + 1 - m) for m in range(n + 1)])
        found.append((n, int(np.searchsorted(chances, miss))))
    return found


def survivors(one: np.ndarray, others: np.ndarray, rules: list[tuple[int, int]]) -> np.ndarray:
    """Which rows of the signatures ``others`` may be linked with ``one`` (a
    signature, or one for each of them)."""
    left, matches, start = np.arange(len(others)), np.zeros(len(others), np.int64), 0
    for n, least in rules:
        mine = one if one.ndim == 1 else one[left]
        matches = matches + (others[left, start:n] == mine[..., start:n]).sum(axis=1)
        passed = matches >= least
        left, matches, start = left[passed], matches[passed], n
    return left


def walk(count: int, linked: Callable[[int, np.ndarray], np.ndarray]) -> list[tuple[int, int]]:
    """Edges ``(member, first member)`` of the groups among ``count`` rows;
    ``linked(row, rows)`` gives the positions in ``rows`` that link to ``row``."""
    edges, left = [], np.arange(count)
    while len(left) > 1:
        first, left = int(left[0]), left[1:]
        waiting = [first]
        while waiting and len(left):
            at = linked(waiting.pop(), left)
            joined = left[at].tolist()
            left = np.delete(left, at)
            edges += zip(joined, repeat(first))
            waiting += joined
    return edges


def whole_runs(batches: Iterator[pa.RecordBatch], keys: int) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Tables of whole runs, with the bounds of the runs, from batches sorted by
    their first ``keys`` columns."""

    def bounds(table: pa.Table | pa.RecordBatch) -> np.ndarray:
        columns = [table.column(k).to_numpy() for k in range(keys)]
        changes = np.any([c[1:] != c[:-1] for c in columns], axis=0)
        return np.concatenate([[0], np.flatnonzero(changes) + 1, [len(table)]])

    held: list[pa.RecordBatch] = []
    for batch in (b for b in batches if len(b)):
        last = int(bounds(batch)[-2])
        if last:
            table = pa.Table.from_batches([*held, batch.slice(0, last)])
            yield table, bounds(table)
            held = []
        held.append(batch.slice(last))
    if held:
        table = pa.Table.from_batches(held)
        yield table, bounds(table)


def in_blocks(rows: DataFrame, node: str, weight: str, most: int) -> DataFrame:
    """``rows`` with the ``cell`` of its group that each row goes to: one for
    most groups, and one for every two blocks of a group whose ``weight``
    exceeds ``most``."""
    blocks = F.when(F.col(weight) > most, F.ceil(2 * F.col(weight) / most)).otherwise(1).cast("long")
    mine = F.pmod(F.xxhash64(node), blocks)
    cells = F.transform(F.sequence(F.lit(0).cast("long"), blocks - 1), lambda other: F.least(mine, other) * blocks + F.greatest(mine, other))
    return rows.withColumn("cell", F.explode(cells))


def edges_from(pairs: list[np.ndarray]) -> pa.RecordBatch:
    a, b = np.concatenate(pairs, axis=1) if pairs else np.empty((2, 0), np.int64)
    return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])


def signatures_of(column: pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(len(column), -1)


def loose_groups(sets: DataFrame, rules: list[tuple[int, int]]) -> DataFrame:
    """``(node, component)`` of all sets that may be linked with another one."""
    banded = sets.select("node", F.explode("bands").alias("band"))
    shared = stored(banded.groupBy("band").agg(F.count(F.lit(1)).alias("held")).where("held > 1"), "shared-bands")
    met = in_blocks(banded.join(shared, "band"), "node", "held", TASK_SETS).select("node", "band", "cell")
    signed = met.join(sets.select("node", "signature"), "node").select("band", "cell", "node", "signature")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, bounds in whole_runs(batches, 2):
            nodes, signatures = table.column(2).to_numpy(), signatures_of(table.column(3))
            run = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
            # Most runs are done once each member is compared with the first.
            first = bounds[run]
            alike = np.zeros(len(nodes), bool)
            alike[survivors(signatures[first], signatures, rules)] = True
            pairs = [np.array([nodes[alike], nodes[first[alike]]])]
            open_runs = np.flatnonzero((np.bincount(run, ~alike) > 0) & (np.diff(bounds) > 2))
            for low, high in zip(bounds[open_runs].tolist(), bounds[open_runs + 1].tolist()):
                mine = signatures[low:high]
                edges = np.array(walk(high - low, lambda at, rows: survivors(mine[at], mine[rows], rules)), np.int64)
                pairs.append(nodes[low + edges.reshape(-1, 2).T])
            yield edges_from(pairs)

    dealt = signed.repartition("band", "cell").sortWithinPartitions("band", "cell")
    found = connected_components(dealt.mapInArrow(compare, "a long, b long"))
    return found.unionByName(found.select(F.col("component").alias("node"), "component").distinct())


def verified_links(groups: DataFrame, rules: list[tuple[int, int]], shingle_words: int, percent: int) -> DataFrame:
    """Edges that span all links inside each ``(component, cell)`` of
    ``groups``, which also has ``node, signature, text``."""

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, bounds in whole_runs(batches, 2):
            pairs = []
            for low, high in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
                part = table.slice(low, high - low)
                nodes, kept = np.unique(part.column(2).to_numpy(), return_index=True)
                part = part.take(kept)
                signatures = signatures_of(part.column(3))
                sets = [shingle_set(t.as_py(), shingle_words) for t in part.column(4)]
                sizes = np.array([len(s) for s in sets])
                numbers = np.unique(np.concatenate(sets), return_inverse=True)[1]
                members = np.split(numbers, np.cumsum(sizes)[:-1])
                marked = np.zeros(len(numbers), bool)

                def linked(at: int, rows: np.ndarray) -> np.ndarray:
                    near = survivors(signatures[at], signatures[rows], rules)
                    marked[members[at]] = True
                    both = np.fromiter((np.count_nonzero(marked[members[r]]) for r in rows[near].tolist()), np.int64, len(near))
                    marked[members[at]] = False
                    return near[100 * both >= percent * (sizes[at] + sizes[rows[near]] - both)]

                pairs.append(nodes[np.array(walk(len(nodes), linked), np.int64).reshape(-1, 2).T])
            yield edges_from(pairs)

    dealt = groups.select("component", "cell", "node", "signature", "text").repartition("component", "cell")
    return dealt.sortWithinPartitions("component", "cell").mapInArrow(verify, "a long, b long")


def sketches(docs: DataFrame, id_col: str, text_col: str, shingle_words: int) -> DataFrame:
    """Per document ``doc_id, text_key`` (a hash of the text), ``n_shingles``,
    ``set_key`` (of the set), ``signature`` and ``bands``."""

    def sketched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for text in batch.column(2):
                shingles = shingle_set(text.as_py(), shingle_words)
                least = sketch(shingles)
                bands = folded(least.reshape(BANDS, BAND_HASHES)) ^ mixed(np.arange(BANDS, dtype=np.uint64))
                found.append((
                    len(shingles), xxhash.xxh3_128_digest(shingles.tobytes()),
                    (least >> np.uint64(16)).astype(np.uint8).tobytes(), bands.view(np.int64),
                ))
            kinds = (pa.int64(), pa.binary(), pa.binary(), pa.list_(pa.int64()))
            columns = [pa.array(c, k) for c, k in zip(zip(*found) if found else [[]] * 4, kinds)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), *columns], names=names)

    names = ["doc_id", "text_key", "n_shingles", "set_key", "signature", "bands"]
    text = F.col(text_col).cast("string")
    given = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.xxhash64(text).alias("text_key"), text.alias("text"))
    return given.mapInArrow(sketched, "doc_id long, text_key long, n_shingles long, set_key binary, signature binary, bands array<long>")


def near_duplicate_sets(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = 5,
    percent: int = 85,
    miss: float = 1e-7,
) -> DataFrame:
    """One row per document: ``doc_id``, ``n_shingles``, the size of its set,
    and ``component_id``, the least id reachable over links (its own if it has
    none)."""
    rules = least_matches(percent, miss)
    sketched = stored(sketches(docs, id_col, text_col, shingle_words), "sketches")
    one = F.min(F.struct("doc_id", "text_key")).alias("one")
    distinct = sketched.where("n_shingles > 0").groupBy("set_key").agg(
        one, F.min("doc_id").alias("least_id"), *(F.first(c).alias(c) for c in ("n_shingles", "signature", "bands"))
    )
    sets = stored(distinct.withColumn("node", F.monotonically_increasing_id()), "distinct-sets")
    loose = stored(loose_groups(sets, rules).join(sets.select("node", "one", "n_shingles", "signature"), "node"), "loose-groups")
    weights = loose.groupBy("component").agg(F.sum("n_shingles").alias("weight"))
    members = in_blocks(loose.join(weights, "component"), "node", "weight", TASK_SHINGLES)
    text = F.col(text_col).cast("string")
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.xxhash64(text).alias("key"), text.alias("text"))
    chosen = F.col("id").eqNullSafe(F.col("one.doc_id")) & (F.col("key") == F.col("one.text_key"))
    links = connected_components(verified_links(texts.join(members, chosen), rules, shingle_words, percent))
    named = sets.join(links, "node", "left").select("set_key", "least_id", F.coalesce("component", "node").alias("component"))
    least = named.groupBy("component").agg(F.min("least_id").alias("component_id"))
    groups = stored(named.join(least, "component").select("set_key", "component_id"), "set-components")
    found = sketched.select("doc_id", "n_shingles", "set_key").join(groups, "set_key", "left")
    return found.select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"))
