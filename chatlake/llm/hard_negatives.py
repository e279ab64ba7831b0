"""Mining hard negatives with an R-tree over inner products.

An anchor's positives are the vectors of its own label that score highest with
it.  Its hard negatives, for each positive, are the highest-scoring vectors of
other labels whose score lies in a window below the positive's: close enough to
teach something, far enough not to be a mislabelled copy.

The table is tiled by two of its coordinates into shards of about equal size,
and each shard is packed as an R-tree by sort-tile-recursive: sort by the widest
coordinate, slice, and go on inside the slices.  A node knows the least and
greatest value of every coordinate below it, which bounds the inner product with
any vector from both sides.  A search takes nodes from a queue, best bound
first.  It leaves out nodes whose bounds miss the window or lie strictly below
the worst score it would still return, so results are exact, ties included.

Every anchor asks its own shard first, and then only those whose outermost box
can still improve the answer.

Components count as whole multiples of ``1 / scale``, rounded down, so scores
are whole numbers, and exact below 2**53.  Rows with a NULL id, label or vector,
with a NULL or non-finite component or of another length than most take no part.
Equal scores go to the smaller id.  Rows that repeat an id are each candidates,
but one anchor, with the least of their labels and vectors; no row of an
anchor's id answers it.  Extra columns are ignored.
"""

from __future__ import annotations

import heapq
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatlake.llm.questions import best_answers, matrix
from chatlake.session import stored

#: Vectors in a shard, about, in a leaf of its tree, and branches of a node.
SHARD_ROWS, LEAF_ROWS, BRANCHES = 16_384, 128, 8
#: Coordinates that shards are tiled by.
TILED = 2


def kinds(dimension: int) -> tuple[np.dtype, np.dtype, np.dtype]:
    """How points, boxes and questions lie in memory."""
    one = ("f8", (dimension,))
    return (
        np.dtype([("id", "i8"), ("label", "i8"), ("vector", *one)]),
        np.dtype([("least", *one), ("most", *one), ("rows", "i8", (2,)), ("below", "i8", (2,))]),
        np.dtype([(n, "i8") for n in ("key", "id", "label", "home")] + [(n, "f8") for n in ("low", "high", "bar")] + [("vector", *one)]),
    )


def packed(points: np.ndarray, node: np.dtype) -> tuple[np.ndarray, np.ndarray]:
    """``points`` in the order of their tree's leaves, and its nodes, root first."""
    vectors, order, waiting, nodes = points["vector"], np.arange(len(points)), [(0, len(points))], []
    for low, high in waiting:  # grows while it is read
        held, first = vectors[order[low:high]], len(waiting)
        least, most = held.min(axis=0), held.max(axis=0)
        if high - low > LEAF_ROWS:
            order[low:high] = order[low:high][np.argsort(held[:, np.argmax(most - least)], kind="stable")]
            leaves = -(-(high - low) // LEAF_ROWS)
            step = -(-leaves // BRANCHES) * LEAF_ROWS
            waiting += [(s, min(s + step, high)) for s in range(low, high, step)]
        nodes.append((least, most, (low, high), (first, len(waiting))))
    return points[order], np.array(nodes, node)


def reach(vectors: np.ndarray, boxes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bounds (vectors by boxes) of the inner products with anything in a box."""
    up, down = np.maximum(vectors, 0), np.minimum(vectors, 0)
    return up @ boxes["least"].T + down @ boxes["most"].T, up @ boxes["most"].T + down @ boxes["least"].T


class Tree(NamedTuple):
    """A shard's points, in the order of the leaves, and the nodes over them."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    nodes: np.ndarray
    rows: list[list[int]]
    below: list[list[int]]


def answers(question: np.void, tree: Tree, least: list[float], most: list[float], k: int, same: bool, scored: dict[int, np.ndarray]):
    """Ids and scores of the k best points for one question, best first.
    ``scored`` keeps the scores of leaves for further questions of the anchor."""
    asker, label, top, vector = question["id"], question["label"], float(question["high"]), question["vector"]
    ids, scores, bar = np.empty(0, np.int64), np.empty(0), float(max(question["bar"], question["low"]))
    queue = [(-min(most[0], top), 0)]
    while queue:
        bound, at = heapq.heappop(queue)
        if -bound < bar:
            break
        (low, high), (first, last) = tree.rows[at], tree.below[at]
        for below in range(first, last):
            if most[below] >= bar and least[below] <= top:
                heapq.heappush(queue, (-min(most[below], top), below))
        if first == last:
            if at not in scored:
                scored[at] = tree.vectors[low:high] @ vector
            score = scored[at]
            # Few points are within the window, so labels and ids are compared for those alone.
            near = np.flatnonzero((score >= bar) & (score <= top))
            near = near[((tree.labels[low + near] == label) == same) & (tree.ids[low + near] != asker)]
            if len(near):
                ids, scores = np.append(ids, tree.ids[low + near]), np.append(scores, score[near])
                best = np.lexsort((ids, -scores))[:k]
                ids, scores = ids[best], scores[best]
                bar = max(bar, float(scores[-1])) if len(ids) == k else bar
    return ids, scores


def tiled(given: DataFrame) -> DataFrame:
    """``given`` with the ``shard`` of each row."""
    side = int(np.ceil((given.count() / SHARD_ROWS) ** (1 / TILED)))
    rows = given.withColumn("tile", F.lit(0).cast("long"))
    for axis in range(TILED if side > 1 else 0):
        at = F.element_at("vector", axis + 1)
        cuts = rows.groupBy("tile").agg(F.percentile_approx(at, [i / side for i in range(1, side)], 10 * side + 1_000).alias("cuts"))
        inner = F.size(F.filter("cuts", lambda cut: cut < at))
        rows = rows.join(stored(cuts, "tile-cuts"), "tile").withColumn("tile", F.col("tile") * side + inner).drop("cuts")
    # Equal vectors cannot be tiled apart; what they overfill is dealt out by id.
    sizes = stored(rows.groupBy("tile").agg(F.ceil(F.count(F.lit(1)) / SHARD_ROWS).alias("parts")), "tile-sizes")
    part = F.pmod(F.xxhash64("id", "label"), F.col("parts"))
    return rows.join(sizes, "tile").withColumn("shard", F.xxhash64("tile", part)).drop("tile", "parts")


def planted(rows: DataFrame, dimension: int, scale: float) -> DataFrame:
    """One row per shard: ``shard``, ``held`` (the root, the other nodes and the
    points) and ``outline`` (the root)."""
    point, node, _ = kinds(dimension)

    def pack(key: tuple, part: pa.Table) -> pa.Table:
        points = np.empty(len(part), point)
        points["id"], points["label"] = part.column("id").to_numpy(), part.column("label").to_numpy()
        points["vector"] = np.floor(matrix(part.column("vector"), dimension) * scale)
        points, nodes = packed(points, node)
        found = [[key[0].as_py()], [nodes.tobytes() + points.tobytes()], [nodes[:1].tobytes()]]
        return pa.table([pa.array(c, k) for c, k in zip(found, [pa.int64(), pa.binary(), pa.binary()])], names=["shard", "held", "outline"])

    return rows.select("shard", "id", "label", "vector").groupBy("shard").applyInArrow(pack, "shard long, held binary, outline binary")


def best(trees: DataFrame, asked: DataFrame, dimension: int, scale: float, k: int, same: bool) -> DataFrame:
    """``(key, id, score, rank)``: for each row of ``asked`` the k best points
    with a score from ``low`` to ``high``, of its own label or of others."""
    point, node, question = kinds(dimension)

    def useful(given: np.ndarray, boxes: list[bytes]) -> np.ndarray:
        least, most = reach(given["vector"], np.frombuffer(b"".join(boxes), node))
        return (most >= np.maximum(given["bar"], given["low"])[:, None]) & (least <= given["high"][:, None])

    def opened(held: bytes) -> Tree:
        # The root's rows are all points.
        count = int(np.frombuffer(held, node, 1)["rows"][0, 1])
        points = np.frombuffer(held, point, offset=len(held) - count * point.itemsize)
        nodes = np.frombuffer(held, node, (len(held) - points.nbytes) // node.itemsize)
        columns = (np.ascontiguousarray(points[name]) for name in ("id", "label", "vector"))
        return Tree(*columns, nodes, nodes["rows"].tolist(), nodes["below"].tolist())

    def answer(tree: Tree, given: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        found, asker, scored = [], None, {}
        for q, low, high in zip(given, *reach(given["vector"], tree.nodes)):
            if q["id"] != asker:
                asker, scored = q["id"], {}
            found.append(answers(q, tree, low.tolist(), high.tolist(), k, same, scored))
        return found

    whole = lambda vectors: np.floor(vectors * scale)
    return best_answers(asked, trees, k, question, opened, answer, useful, whole, "long")


def hard_negatives(
    vectors: DataFrame,
    anchors: Column,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
    positives: int = 5,
    negatives: int = 3,
    window: tuple[int, int] = (50, 95),
    scale: float = 256,
) -> DataFrame:
    """For each row where ``anchors`` holds and each of its best positives, the
    best rows of other labels that score from ``window[0]`` to ``window[1]`` per
    cent of the positive: ``anchor_id, positive_id, rank`` (from 1),
    ``negative_id, positive_score, negative_score``."""
    vector = F.col(vector_col).cast("array<double>")
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    given = vectors.select(
        F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"), vector.alias("vector"), anchors.alias("asks")
    ).where("id IS NOT NULL AND label IS NOT NULL").where(F.forall("vector", finite))
    dimension = given.select(F.mode(F.size("vector"), True)).first()[0] or 1
    placed = stored(tiled(given.where(F.size("vector") == dimension)), "tiled-vectors")
    trees = stored(planted(placed, dimension, scale), "trees")

    one = F.min(F.struct("label", "vector", "shard")).alias("one")
    asking = stored(placed.where("asks").groupBy("id").agg(one).select("id", "one.label", "one.vector", F.col("one.shard").alias("home")), "anchors")
    anywhere = asking.withColumns({"key": F.col("id"), "low": F.lit(float("-inf")), "high": F.lit(float("inf"))})
    found = best(trees, anywhere, dimension, scale, positives, same=True)
    per_cent = lambda of, up: F.expr(f"cast((score * {of} + {up}) div 100 as double)")
    pairs = found.where("score >= 0").select(
        F.col("key").alias("anchor_id"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score"),
        per_cent(window[0], 99).alias("low"), per_cent(window[1], 0).alias("high"),
    ).withColumn("key", F.monotonically_increasing_id())
    pairs = stored(pairs.where("low <= high"), "positives")
    questions = pairs.select("key", F.col("anchor_id").alias("id"), "low", "high").join(asking, "id")
    near = best(trees, questions, dimension, scale, negatives, same=False).select(
        "key", "rank", F.col("id").alias("negative_id"), F.col("score").alias("negative_score")
    )
    return pairs.join(near, "key").select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
