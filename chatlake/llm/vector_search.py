"""Nearest neighbours by inner product over randomly rotated one-bit codes.

Every vector is turned by one random rotation and kept as the signs of its
coordinates, packed into bits, with two scalars: its length and the alignment
of the signs with the turned vector.  From these the inner product with any
query can be estimated without bias, and the error of the estimate is bounded
(with ``confidence`` standard deviations) by a term that shrinks with the
dimension.  Only vectors whose upper bound reaches the query's k-th best exact
score so far are reranked with the original numbers, in double precision.

Vectors whose codes begin alike lie on the same side of the same planes and form
a cell; the more vectors, the more bits name a cell.  A cell knows its centre and
how far its vectors are from it, which bounds any query's inner products there.
A query searches its own cell first, and then only those whose bound reaches the
k-th score it has found.

Vectors that are NULL, all zero, of another length than most, or that hold
NULL or non-finite components take no part, neither as query nor as candidate.
Equal scores go to the smaller id.  Rows that repeat an id are each candidates,
but one query, with the least of their vectors.  Extra columns are ignored.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatlake.llm.questions import best_answers, matrix
from chatlake.session import stored

#: Vectors in a cell, about, and queries that search it at a time.
CELL_ROWS, QUERIES = 8_192, 256
#: Vector pairs reranked at a time.
RERANK_PAIRS = 65_536


def usable(vector: Column) -> Column:
    """Whether a vector can take part: finite throughout and not all zero."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return vector.isNotNull() & F.forall(vector, finite) & F.exists(vector, lambda x: x != 0)


def rotation(dimension: int, seed: int) -> np.ndarray:
    """A random orthogonal matrix, the same for the same seed."""
    q, r = np.linalg.qr(np.random.default_rng(seed).standard_normal((dimension, dimension)))
    return q * np.sign(np.diag(r))


def encode(vectors: np.ndarray, turn: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Packed signs, lengths and alignments of the rows of ``vectors``."""
    lengths = np.linalg.norm(vectors, axis=1)
    turned = vectors @ turn
    alignment = np.abs(turned).sum(axis=1) / np.sqrt(vectors.shape[1]) / lengths
    return np.packbits(turned > 0, axis=1), lengths, alignment


def estimates(queries: np.ndarray, turn: np.ndarray, codes, lengths, alignment, confidence: float):
    """Estimated inner products (queries by vectors) and the bound on their error."""
    dimension = queries.shape[1]
    signs = np.unpackbits(codes, axis=1, count=dimension).astype(np.float32) * 2 - 1
    scale = lengths / alignment / np.sqrt(dimension)
    sizes = np.linalg.norm(queries, axis=1)[:, None]
    guess = ((queries / sizes @ turn).astype(np.float32) @ signs.T) * scale * sizes
    spread = lengths * np.sqrt(np.maximum(0, 1 / alignment**2 - 1) / max(1, dimension - 1))
    return guess, confidence * sizes * spread


def exact(queries: np.ndarray, vectors: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """Inner products of the pairs (i, j), each summed in the same order."""
    parts = [
        (queries[i[s : s + RERANK_PAIRS]] * vectors[j[s : s + RERANK_PAIRS]]).sum(axis=1)
        for s in range(0, len(i), RERANK_PAIRS)
    ]
    return np.concatenate(parts) if parts else np.empty(0)


def keep_best(i: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int):
    """The k best of each query number in ``i``, best first."""
    order = np.lexsort((ids, -scores, i))
    i, ids, scores = i[order], ids[order], scores[order]
    first = np.searchsorted(i, i, side="left")
    keep = np.arange(len(i)) - first < k
    return i[keep], ids[keep], scores[keep]


def search_cell(given: np.ndarray, held: np.ndarray, vectors: np.ndarray, turn: np.ndarray, k: int, confidence: float):
    """Query numbers, ids and scores of the k best vectors of a cell for each of
    ``given``, as far as they reach its bar."""
    queries, ids = given["vector"], held["id"]
    guess, error = estimates(queries, turn, held["code"], held["length"], held["alignment"], confidence)
    own = given["key"][:, None] == ids[None, :]
    guess[own] = -np.inf
    n, top = len(queries), min(k, len(ids))
    # The likeliest k raise each query's bar; bounds then decide about the rest.
    likely = np.argpartition(-guess, top - 1, axis=1)[:, :top]
    i, j = np.repeat(np.arange(n), top), likely.ravel()
    i, j = i[~own[i, j]], j[~own[i, j]]
    seen = keep_best(i, ids[j], exact(queries, vectors, i, j), k)
    bar, full = given["bar"].copy(), np.flatnonzero(np.bincount(seen[0], minlength=n) >= k)
    if len(full):
        worst = seen[2][np.searchsorted(seen[0], full, side="right") - 1]
        bar[full] = np.maximum(bar[full], worst)
    maybe = (guess + error >= bar[:, None]) & ~own
    maybe[i, j] = False
    i, j = np.nonzero(maybe)
    found = (np.concatenate(x) for x in zip(seen, (i, ids[j], exact(queries, vectors, i, j))))
    i, ids, scores = keep_best(*found, k)
    worth = scores >= given["bar"][i]
    return i[worth], ids[worth], scores[worth]


def in_cells(given: DataFrame, turn: np.ndarray) -> DataFrame:
    """``given`` with the ``cell`` of each vector: the leading bits of its code,
    and a part by id where equal or near vectors overfill a cell."""
    bits = min(len(turn), 62, max(0, int(np.ceil(np.log2(max(1, given.count()) / CELL_ROWS)))))

    @F.pandas_udf("long")
    def leading(vectors: pd.Series) -> pd.Series:
        turned = np.stack(vectors.to_numpy()) @ turn[:, :bits] > 0
        return pd.Series(turned @ (1 << np.arange(bits)))

    placed = stored(given.withColumn("code", leading("vector") if bits else F.lit(0).cast("long")), "coded-vectors")
    sizes = stored(placed.groupBy("code").agg(F.ceil(F.count(F.lit(1)) / (2 * CELL_ROWS)).alias("parts")), "cell-sizes")
    part = F.pmod(F.xxhash64("id"), F.col("parts"))
    return placed.join(sizes, "code").select("id", "vector", "asks", F.xxhash64("code", part).alias("cell"))


def kinds(dimension: int) -> tuple[np.dtype, np.dtype]:
    """How the vectors of a cell and queries lie in memory."""
    one, code = ("f8", (dimension,)), ("u1", ((dimension + 7) // 8,))
    return (
        np.dtype([("id", "i8"), ("length", "f8"), ("alignment", "f8"), ("code", *code), ("vector", *one)]),
        np.dtype([("key", "i8"), ("home", "i8"), ("bar", "f8"), ("vector", *one)]),
    )


def indexed(placed: DataFrame, turn: np.ndarray) -> DataFrame:
    """One row per cell: ``shard``, ``held`` (ids, codes, vectors) and ``outline``
    (its centre and radius)."""
    kind = kinds(len(turn))[0]

    def pack(key: tuple, part: pa.Table) -> pa.Table:
        held = np.empty(len(part), kind)
        held["id"], held["vector"] = part.column("id").to_numpy(), matrix(part.column("vector"), len(turn))
        held["code"], held["length"], held["alignment"] = encode(held["vector"], turn)
        centre = held["vector"].mean(axis=0)
        outline = np.append(centre, np.linalg.norm(held["vector"] - centre, axis=1).max())
        found = ([key[0].as_py()], [held.tobytes()], [outline.tobytes()])
        return pa.table([pa.array(c, k) for c, k in zip(found, (pa.int64(), pa.binary(), pa.binary()))], names=["shard", "held", "outline"])

    return placed.select("cell", "id", "vector").groupBy("cell").applyInArrow(pack, "shard long, held binary, outline binary")


def promising(given: np.ndarray, outlines: list[bytes]) -> np.ndarray:
    """Which cells (columns) may hold a vector that reaches a query's bar."""
    shapes = np.frombuffer(b"".join(outlines)).reshape(len(outlines), -1)
    centres, radii = shapes[:, :-1], shapes[:, -1]
    room = radii + 1e-9 * (radii + np.linalg.norm(centres, axis=1))  # for rounding
    return given["vector"] @ centres.T + np.linalg.norm(given["vector"], axis=1)[:, None] * room >= given["bar"][:, None]


def nearest(
    vectors: DataFrame,
    queries: Column,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    k: int = 20,
    confidence: float = 3.0,
    seed: int = 0,
) -> DataFrame:
    """For each row where ``queries`` holds, its k nearest other rows:
    ``query_id``, ``rank`` from 1, ``vec_id``, ``score``."""
    given = vectors.select(
        F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"), queries.alias("asks")
    ).where(F.col("id").isNotNull() & usable(F.col("vector")))
    dimension = given.select(F.mode(F.size("vector"), True)).first()[0] or 1
    given = given.where(F.size("vector") == dimension)
    turn = rotation(dimension, seed)
    placed = stored(in_cells(given, turn), "vectors-in-cells")
    cells = stored(indexed(placed, turn), "vector-index")
    one = F.min(F.struct("vector", "cell")).alias("one")
    asked = stored(placed.where("asks").groupBy("id").agg(one).select(F.col("id").alias("key"), "one.vector", F.col("one.cell").alias("home")), "queries")
    kind, query = kinds(dimension)

    def opened(raw: bytes) -> tuple[np.ndarray, np.ndarray]:
        held = np.frombuffer(raw, kind)
        return held, np.ascontiguousarray(held["vector"])

    def answer(cell: tuple[np.ndarray, np.ndarray], given: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        found = []
        for part in (given[s : s + QUERIES] for s in range(0, len(given), QUERIES)):
            i, ids, scores = search_cell(part, *cell, turn, k, confidence)
            cuts = np.searchsorted(i, np.arange(1, len(part)))
            found += zip(np.split(ids, cuts), np.split(scores, cuts))
        return found

    found = best_answers(asked, cells, k, query, opened, answer, promising)
    return found.select(F.col("key").alias("query_id"), "rank", F.col("id").alias("vec_id"), "score")
