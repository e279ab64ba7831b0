"""SimHash near-duplicates: documents whose 64-bit fingerprints differ in few bits.

A fingerprint bit is set when more than half of the text's word shingles have
it set in their hash.  Equal fingerprints are collapsed first, so copies cost
one row each.  The distinct fingerprints are then searched with vantage-point
trees under Hamming distance:

- Full 64-bit distances lie too close to 32 for triangle bounds to prune
  anything.  So the bits are cut into ``max_bits // 2 + 1`` bands: two
  fingerprints within ``max_bits`` are within ``reach = max_bits // bands`` on
  some band.  Each band gets a tree of its own, whose bounds are that tight.
- A node of a tree has a vantage point and a radius; fingerprints inside the
  radius go left, the others right.  A fingerprint so close to the radius that
  a partner may lie across it also visits the right side (as a query only).
- The top of each tree is fitted on a bounded sample and gives the shards that
  Spark deals out.  A shard that is still overfull gets a sample and a subtree
  of its own, and only its fingerprints are dealt again, until all shards fit.
  Inside a shard the tree grows on until leaves are small, and there the full
  distance decides.
- Fingerprints that crowd around one point cannot be told apart by any bound.
  Only a shard that such a crowd overfills is cut into blocks at random, and
  every two blocks meet in a task of their own.

Each shard returns edges that span what it has found linked, not every pair:
a dense group of n near copies gives n - 1 edges.  Components of all edges are
the groups.  No link is lost and none is approximate.

Rows with a NULL or empty text, or without words, have fingerprint zero and
link like any other.  Repeated ids give one output row per input row, and do not
link different texts.  Rows without an id link like any other; the group of
such rows alone has no id either.  Other columns of the input are ignored,
whatever their names.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterator
from functools import reduce
from itertools import repeat

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatlake.plans.components import connected_components
from chatlake.session import stored

#: Distinct fingerprints that the top of the trees, or a subtree, is fitted on, at most about.
SAMPLE_ROWS = 65_536
#: Distinct fingerprints that one shard should own, and the least sample rows behind a shard.
SHARD_ROWS, SHARD_SAMPLE = 4_096, 16
#: Fingerprints, visitors included, beyond which a shard is split, and those that
#: one task gets at most about.
FULL_ROWS, TASK_ROWS = 1 << 18, 1 << 20
#: Leaves this small are compared outright.
LEAF_ROWS = 256
#: Fingerprint pairs compared at a time, which bounds memory.
BLOCK_PAIRS = 1 << 20


def fingerprint_of(text: str | None, shingle_words: int = 4) -> int:
    """The SimHash of one text as a signed 64-bit number."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    n = min(shingle_words, len(words))
    shingles = list(map(b" ".join, zip(*(words[i:] for i in range(n)))))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(42)), np.uint64, len(shingles))
    ones = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0)
    return int(np.packbits(2 * ones > len(shingles), bitorder="little").view(np.int64)[0])


def fingerprints(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 4
) -> DataFrame:
    """``(doc_id, text_key, fingerprint)``: a hash of the text, and the
    fingerprint as a signed bigint."""

    @F.pandas_udf("long")
    def simhash(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint_of(t, shingle_words) for t in texts], dtype="int64")

    text = F.col(text_col).cast("string")
    return docs.select(F.col(id_col).alias("doc_id"), F.xxhash64(text).alias("text_key"), simhash(text).alias("fingerprint"))


# --- vantage-point trees -------------------------------------------------------------------------

#: A leaf is its shard number; an inner node is (vantage code, radius, inside, outside).
Tree = int | tuple


def bands(max_bits: int) -> tuple[list[tuple[int, int]], int]:
    """``(shift, mask)`` of each band, and the distance within which any two
    linked fingerprints are on at least one band."""
    count = max_bits // 2 + 1
    cuts = [64 * i // count for i in range(count + 1)]
    return [(low, (1 << (high - low)) - 1) for low, high in zip(cuts, cuts[1:])], max_bits // count


def band_codes(prints: np.ndarray, band: tuple[int, int]) -> np.ndarray:
    return (prints >> np.uint64(band[0])) & np.uint64(band[1])


def choose_split(codes: np.ndarray, reach: int) -> tuple[int, int] | None:
    """The vantage code and radius, of a few tried, that cut ``codes`` most
    evenly with the fewest codes near the cut; None if no cut has two sides."""
    best, found = 0.0, None
    for at in np.linspace(0, len(codes) - 1, 6).astype(int):
        per_distance = np.bincount(np.bitwise_count(codes ^ codes[at]), minlength=66) / len(codes)
        inside = np.cumsum(per_distance)
        for radius in range(64):
            even = 4 * inside[radius] * (1 - inside[radius])
            near = per_distance[max(0, radius + 1 - reach) : radius + 1 + reach].sum()
            if even * (1.2 - near) > best:
                best, found = even * (1.2 - near), (int(codes[at]), radius)
    return found if best > 0.05 else None


def fit_tree(codes: np.ndarray, reach: int, leaf_sample: int, first_leaf: int) -> tuple[Tree, int]:
    """A tree over the sampled codes, and the next free leaf number."""
    split = choose_split(codes, reach) if len(codes) >= 2 * leaf_sample else None
    if split is None:
        return first_leaf, first_leaf + 1
    inside = np.bitwise_count(codes ^ np.uint64(split[0])) <= split[1]
    left, free = fit_tree(codes[inside], reach, leaf_sample, first_leaf)
    right, free = fit_tree(codes[~inside], reach, leaf_sample, free)
    return (*split, left, right), free


def sides(codes: np.ndarray, owned: np.ndarray, vantage: int, radius: int, reach: int):
    """Who goes inside and outside, and who of those is owned there.

    Partners across the radius are found once, from the inner side: only it
    sends visitors over.  Visitors themselves go wherever the triangle bound
    leaves room for a partner.
    """
    distance = np.bitwise_count(codes ^ np.uint64(vantage)).astype(np.int16)
    within = distance <= radius
    goes_in = np.where(owned, within, distance <= radius + reach)
    goes_out = np.where(owned, ~within, False) | (distance >= radius + 1 - reach)
    return (goes_in, owned & within), (goes_out, owned & ~within)


def route(tree: Tree, codes: np.ndarray, owned: np.ndarray, reach: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """``(shard, rows, owned)`` for each shard that any of ``codes`` must see."""
    waiting = [(tree, np.arange(len(codes)), owned)]
    while waiting:
        node, rows, owned = waiting.pop()
        if not len(rows):
            continue
        if isinstance(node, int):
            yield node, rows, owned
            continue
        vantage, radius, inside, outside = node
        for child, (goes, own) in zip((inside, outside), sides(codes[rows], owned, vantage, radius, reach)):
            waiting.append((child, rows[goes], own[goes]))


# --- the pairs of one shard ----------------------------------------------------------------------


class Groups:
    """Joined sets over 0..n-1, each named by its least member."""

    def __init__(self, n: int):
        self.least = np.arange(n)
        self.edges: list[tuple[int, int]] = []

    def name(self, x: int) -> int:
        least = self.least
        while least[x] != x:
            least[x] = least[least[x]]
            x = least[x]
        return x

    def join(self, left: np.ndarray, right: np.ndarray) -> None:
        for a, b in zip(left.tolist(), right.tolist()):
            x, y = self.name(a), self.name(b)
            if x != y:
                self.least[max(x, y)] = min(x, y)
                self.edges.append((a, b))

    def names(self) -> np.ndarray:
        """The name of every member at once."""
        while (up := self.least[self.least]).tobytes() != self.least.tobytes():
            self.least = up
        return self.least


def shard_edges(prints: np.ndarray, owned: np.ndarray, band: tuple[int, int], reach: int, max_bits: int) -> list:
    """Edges, as pairs of positions, that span all links of the shard's owned
    fingerprints to each other and to its visitors."""
    groups, codes = Groups(len(prints)), band_codes(prints, band)
    # Neighbours in a few bit orders join most of a dense group at once; pairs
    # inside one group then need no comparison.
    for turn in range(0, 64, 16):
        order = np.argsort((prints << np.uint64(turn)) | (prints >> np.uint64((64 - turn) % 64)))
        near = np.bitwise_count(prints[order[1:]] ^ prints[order[:-1]]) <= max_bits
        groups.join(order[1:][near], order[:-1][near])
    waiting = [(np.arange(len(prints)), owned)]
    while waiting:
        rows, own = waiting.pop()
        mine = rows[own]
        if not len(mine) or len(rows) < 2:
            continue
        split = choose_split(codes[mine], reach) if len(mine) > LEAF_ROWS else None
        if split:
            waiting += [(rows[goes], o[goes]) for goes, o in sides(codes[rows], own, *split, reach)]
            continue
        compare(prints, mine, rows, groups, max_bits)
    return groups.edges


def compare(prints: np.ndarray, mine: np.ndarray, rows: np.ndarray, groups: Groups, max_bits: int) -> None:
    """Join each of ``mine`` with all of ``rows`` within ``max_bits``, except
    where both are in one group already."""
    names = groups.names()
    mine, rows = mine[np.argsort(names[mine], kind="stable")], rows[np.argsort(names[rows], kind="stable")]
    step = max(1, BLOCK_PAIRS // len(rows))
    for i in range(0, len(mine), step):
        names = groups.names()
        block = mine[i : i + step]
        others = rows[names[rows] != names[block[0]]] if (names[block] == names[block[0]]).all() else rows
        near = np.bitwise_count(prints[block][:, None] ^ prints[others][None, :]) <= max_bits
        near &= names[block][:, None] != names[others][None, :]
        a, b = np.nonzero(near)
        groups.join(block[a], others[b])


# --- the distributed search ----------------------------------------------------------------------


def drawn(rows: DataFrame, total: Column) -> DataFrame:
    """About ``SAMPLE_ROWS`` of ``total`` fingerprints, chosen by their hash."""
    luck = F.pmod(F.xxhash64(F.col("fingerprint"), F.lit("sample")), F.lit(1 << 30)) / F.lit(float(1 << 30))
    return rows.where(luck * total < SAMPLE_ROWS)


def leaf_sample(sampled: int, total: int) -> int:
    """Sampled fingerprints behind one shard."""
    return max(SHARD_SAMPLE, math.ceil(sampled * SHARD_ROWS / max(1, total) / 2))


def dealt_out(prints: DataFrame, cuts: list[tuple[int, int]], reach: int) -> DataFrame:
    """``(band, shard, fingerprint, owned)`` by the tops of the trees."""
    total = prints.count()
    sample = np.sort(np.array([r[0] for r in drawn(prints, F.lit(total)).select("fingerprint").collect()], np.int64)).view(np.uint64)
    np.random.default_rng(0).shuffle(sample)
    trees = [fit_tree(band_codes(sample, band), reach, leaf_sample(len(sample), total), 0)[0] for band in cuts]

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = batch.column(0).to_numpy()
            for number, (band, tree) in enumerate(zip(cuts, trees)):
                yield from dealt_rows(number, tree, band, codes, np.ones(len(codes), bool), reach)

    return prints.select("fingerprint").mapInArrow(deal, "band int, shard long, fingerprint long, owned boolean")


def dealt_rows(number: int, tree: Tree, band: tuple[int, int], codes: np.ndarray, owned: np.ndarray, reach: int) -> Iterator[pa.RecordBatch]:
    for shard, rows, own in route(tree, band_codes(codes.view(np.uint64), band), owned, reach):
        columns = [pa.array(np.full(len(rows), number, np.int32)), pa.array(np.full(len(rows), shard)), pa.array(codes[rows]), pa.array(own)]
        yield pa.RecordBatch.from_arrays(columns, names=["band", "shard", "fingerprint", "owned"])


def dealt_again(held: DataFrame, cuts: list[tuple[int, int]], reach: int) -> tuple[DataFrame, DataFrame]:
    """Subtrees ``(band, shard, tree)`` of overfull shards that can be split, and
    the rows of those shards, dealt out by them.  ``held`` also has ``total``, the
    rows of the shard, and ``own``, those that it owns."""

    def fit(key: tuple, sample: pa.Table) -> pa.Table:
        codes = np.sort(sample.column("fingerprint").to_numpy()).view(np.uint64)
        np.random.default_rng(0).shuffle(codes)
        size = leaf_sample(len(codes), sample.column("own")[0].as_py())
        tree, leaves = fit_tree(band_codes(codes, cuts[key[0].as_py()]), reach, size, 0)
        found = [[k.as_py()] * (leaves > 1) for k in key] + [[json.dumps(tree)] * (leaves > 1)]
        return pa.table([pa.array(c, k) for c, k in zip(found, (pa.int32(), pa.int64(), pa.string()))], names=["band", "shard", "tree"])

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree = None
        for batch in batches:
            texts = batch.column(2)
            # A subtree comes before the rows that it deals out.
            bounds = np.flatnonzero(texts.is_valid().to_numpy(zero_copy_only=False)).tolist()
            for low, high in zip([-1, *bounds], [*bounds, len(batch)]):
                tree = json.loads(texts[low].as_py()) if low >= 0 else tree
                if rows := batch.slice(low + 1, high - low - 1):
                    number, shard = rows.column(0)[0].as_py(), rows.column(1)[0].as_py()
                    codes, owned = (rows.column(i).to_numpy(zero_copy_only=False) for i in (3, 4))
                    for found in dealt_rows(number, tree, cuts[number], codes, owned, reach):
                        yield found.append_column("parent", pa.array(np.full(len(found), shard)))

    sample = drawn(held.where("owned"), F.col("own"))
    trees = stored(sample.groupBy("band", "shard").applyInArrow(fit, "band int, shard long, tree string"), "subtrees")
    parts = F.ceil(F.col("total") / TASK_ROWS)
    place = F.pmod(F.xxhash64("fingerprint"), parts).alias("part")
    sizes = held.select("band", "shard", "total").distinct()
    each = F.explode(F.sequence(F.lit(0).cast("long"), parts - 1)).alias("part")
    nothing = (F.lit(None).cast("long").alias("fingerprint"), F.lit(None).cast("boolean").alias("owned"))
    rows = held.join(trees.select("band", "shard"), ["band", "shard"]).select("band", "shard", F.lit(None).cast("string").alias("tree"), "fingerprint", "owned", place)
    both = rows.unionByName(trees.join(sizes, ["band", "shard"]).select("band", "shard", "tree", *nothing, each))
    ordered = both.repartition("band", "shard", "part").sortWithinPartitions("band", "shard", "part", F.col("tree").isNull())
    again = ordered.drop("part").mapInArrow(deal, "band int, shard long, fingerprint long, owned boolean, parent long")
    return trees, again.select("band", F.xxhash64("parent", "shard").alias("shard"), "fingerprint", "owned")


def in_shards(prints: DataFrame, cuts: list[tuple[int, int]], reach: int) -> DataFrame:
    """``(band, shard, cell, fingerprint, owned)``: every shard fits a task, and
    so does every cell of a shard that no tree can split."""
    waiting, ready = stored(dealt_out(prints, cuts, reach), "shards"), []
    crowds = None
    while True:
        sizes = waiting.groupBy("band", "shard").agg(F.count(F.lit(1)).alias("total"), F.count_if("owned").alias("own"))
        full = stored(sizes.where(F.col("total") > FULL_ROWS), "full-shards")
        if full.isEmpty():
            ready.append(waiting)
            break
        held = waiting.join(full, ["band", "shard"])
        trees, again = dealt_again(held, cuts, reach)
        ready.append(waiting.join(full, ["band", "shard"], "left_anti"))
        crowd = held.join(trees, ["band", "shard"], "left_anti")
        crowds = crowd if crowds is None else crowds.unionByName(crowd)
        waiting = stored(again, "shards")
    alone = F.lit(0).cast("long").alias("cell")
    fitting = reduce(DataFrame.unionByName, ready).select("band", "shard", alone, "fingerprint", "owned")
    return fitting if crowds is None else fitting.unionByName(in_blocks(crowds))


def in_blocks(crowds: DataFrame) -> DataFrame:
    """The rows of overfull shards, each in one ``cell`` for every block that
    its own block of the shard meets."""
    blocks = F.ceil(2 * F.col("total") / TASK_ROWS)
    mine = F.pmod(F.xxhash64("fingerprint"), blocks)
    meets = lambda other: F.least(mine, other) * blocks + F.greatest(mine, other)
    cells = F.transform(F.sequence(F.lit(0).cast("long"), blocks - 1), meets)
    return crowds.select("band", "shard", F.explode(cells).alias("cell"), "fingerprint", "owned")


def linked_pairs(prints: DataFrame, max_bits: int) -> DataFrame:
    """Edges ``(a, b)`` that span all links among the distinct values of the
    column ``fingerprint``."""
    cuts, reach = bands(max_bits)

    def search(key: tuple, shard: pa.Table) -> pa.Table:
        codes, owned = (shard.column(c).to_numpy() for c in ("fingerprint", "owned"))
        edges = np.array(shard_edges(codes.view(np.uint64), owned, cuts[key[0].as_py()], reach, max_bits), np.int64).reshape(-1, 2)
        return pa.table({"a": codes[edges[:, 0]], "b": codes[edges[:, 1]]})

    return in_shards(prints, cuts, reach).groupBy("band", "shard", "cell").applyInArrow(search, "a long, b long")


def near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = 4,
    max_bits: int = 4,
) -> DataFrame:
    """One row per document: ``doc_id``, ``fingerprint`` (bigint),
    ``component_id``, the least id reachable over links of at most ``max_bits``
    differing bits (its own if it has none), ``component``, the least
    fingerprint reachable, and ``text_key``, the hash of its text."""
    printed = stored(fingerprints(docs, id_col, text_col, shingle_words), "fingerprints")
    distinct = stored(printed.groupBy("fingerprint").agg(F.min("doc_id").alias("least_id")), "distinct-fingerprints")
    links = connected_components(linked_pairs(distinct, max_bits))
    member = distinct.join(links, F.col("fingerprint") == F.col("node"), "left").select(
        F.col("fingerprint").alias("print"), F.coalesce("component", "fingerprint").alias("component"), "least_id"
    )
    least = member.groupBy("component").agg(F.min("least_id").alias("component_id"))
    named = stored(member.drop("least_id").join(least, "component"), "fingerprint-components")
    return printed.join(named, F.col("fingerprint") == F.col("print")).select(
        "doc_id", "fingerprint", "component_id", "component", "text_key"
    )


def one_of_each(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **how) -> DataFrame:
    """The rows of ``docs`` without near copies: of each group the one with the
    least id stays, or with the least hash of its text if no row has an id."""
    groups = near_duplicates(docs, id_col, text_col, **how)
    rows = groups.groupBy("component", "doc_id", "text_key").agg(F.count(F.lit(1)).alias("repeats"))
    place = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_key")
    shared = rows.groupBy("component").agg(F.min(place).alias("least"), F.sum("repeats").alias("held")).where("held > 1")
    copies = stored(
        rows.join(shared, "component").select(
            F.col("doc_id").alias("copy_id"), F.col("text_key").alias("copy_key"), place.eqNullSafe(F.col("least")).alias("stays")
        ),
        "copies",
    )

    def found(some: DataFrame, how: str) -> DataFrame:
        same = docs[id_col].eqNullSafe(some["copy_id"]) & (F.xxhash64(docs[text_col].cast("string")) == some["copy_key"])
        return docs.join(some, same, how)

    # Rows equal in id and text are told apart by nothing, so one of them is taken.
    stay = found(copies.where("stays"), "left_semi").dropDuplicates([id_col, text_col])
    return found(copies, "left_anti").unionByName(stay)
