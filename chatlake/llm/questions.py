"""Putting questions about vectors to the shards of an index.

Every question goes to its own shard first, where its vector lies.  The score of
the worst answer it would still return from there is the bar for all other
shards: a look at their outlines tells which of them can beat it, and only those
are asked.  Questions travel in blocks.  What a shard holds is sent once for each
``TASK_QUESTIONS`` of them, not with each block, and stays with the task while
the blocks stream past.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chatlake.session import stored

#: Questions that travel together, outlines compared with them at a time, and
#: questions that one task puts to a shard.
QUESTIONS, OUTLINES, TASK_QUESTIONS = 1_024, 256, 65_536


def matrix(column: pa.ChunkedArray | pa.Array, dimension: int) -> np.ndarray:
    """The vectors of an array column as rows of doubles."""
    chunks = column.chunks if isinstance(column, pa.ChunkedArray) else [column]
    numbers = np.concatenate([c.flatten().to_numpy(zero_copy_only=False) for c in chunks] or [np.empty(0)])
    return np.ascontiguousarray(numbers, np.float64).reshape(-1, dimension)


def rows_of(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    return (tuple(x.as_py() for x in row) for batch in batches for row in zip(*batch.columns))


def in_blocks(asked: DataFrame, question: np.dtype, prepared: Callable[[np.ndarray], np.ndarray]) -> DataFrame:
    """``(questions)``: blocks of the rows of ``asked``, near ones together."""
    *names, vector = question.names

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.empty(len(batch), question)
            for i, name in enumerate(names):
                found[name] = batch.column(i).to_numpy()
            found[vector] = prepared(matrix(batch.column(len(names)), question[vector].shape[0]))
            parts = [found[s : s + QUESTIONS].tobytes() for s in range(0, len(found), QUESTIONS)]
            yield pa.RecordBatch.from_arrays([pa.array(parts, pa.binary())], names=["questions"])

    ordered = asked.select(*question.names).repartitionByRange("home", "key").sortWithinPartitions("home", "key")
    return ordered.mapInArrow(pack, "questions binary")


def put_to_shards(
    questions: DataFrame, shards: DataFrame, parts: int, opened: Callable, answer: Callable, schema: str
) -> DataFrame:
    """The batches of ``answer(opened(held), block)`` for each row ``(shard,
    questions)`` and the ``held`` of its shard in ``shards``.  The questions of a
    shard are dealt out to ``parts`` tasks."""
    part = F.pmod(F.xxhash64("questions"), F.lit(parts))
    asked = questions.select("shard", part.alias("part"), F.lit(1).alias("turn"), F.col("questions").alias("content"))
    each = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(parts - 1).cast("long"))).alias("part")
    both = asked.unionByName(shards.select("shard", each, F.lit(0).alias("turn"), F.col("held").alias("content")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for turn, content in rows_of(batches):
            if turn:
                yield answer(held, content)
            else:
                held = opened(content)

    ordered = both.repartition("shard", "part").sortWithinPartitions("shard", "part", "turn")
    return ordered.select("turn", "content").mapInArrow(run, schema)


def best_answers(
    asked: DataFrame,
    shards: DataFrame,
    k: int,
    question: np.dtype,
    opened: Callable[[bytes], object],
    answer: Callable[[object, np.ndarray], list[tuple[np.ndarray, np.ndarray]]],
    useful: Callable[[np.ndarray, list[bytes]], np.ndarray],
    prepared: Callable[[np.ndarray], np.ndarray] = lambda vectors: vectors,
    score: str = "double",
) -> DataFrame:
    """``(key, id, score, rank)``: the k best answers to each row of ``asked``.

    ``question`` names the columns of ``asked``: among them ``key``, ``home`` (its
    shard) and ``bar`` (the least score of use, filled in here), and at last
    ``vector``.  ``shards`` has ``shard, held, outline``.  ``answer`` gives ids and
    scores for each question of a block, and ``useful`` tells which outlines
    (columns) promise an answer at or above the bar to which questions (rows).
    """
    sent, kinds = "shard long, questions binary", (pa.int64(), pa.int64(), pa.int64() if score == "long" else pa.float64())

    def rows_for(found: list[tuple[int, np.ndarray]]) -> pa.RecordBatch:
        columns = [pa.array([s for s, _ in found], pa.int64()), pa.array([q.tobytes() for _, q in found], pa.binary())]
        return pa.RecordBatch.from_arrays(columns, names=["shard", "questions"])

    def send_home(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (raw,) in rows_of(batches):
            given = np.frombuffer(raw, question)
            yield rows_for([(int(s), given[given["home"] == s]) for s in np.unique(given["home"])])

    def send_on(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for raw, numbers, outlines in rows_of(batches):
            given = np.frombuffer(raw, question)
            worth = useful(given, outlines) & (given["home"][:, None] != np.array(numbers)[None, :])
            yield rows_for([(s, given[worth[:, i]]) for i, s in enumerate(numbers) if worth[:, i].any()])

    def answered(held: object, questions: bytes) -> pa.RecordBatch:
        given = np.frombuffer(questions, question)
        found = answer(held, given)
        keys = np.repeat(given["key"], [len(ids) for ids, _ in found])
        columns = (keys, *(np.concatenate([f[i] for f in found]) for i in range(2)))
        return pa.RecordBatch.from_arrays([pa.array(c).cast(t) for c, t in zip(columns, kinds)], names=["key", "id", "score"])

    parts = max(1, -(-asked.count() // TASK_QUESTIONS))
    put = lambda questions: put_to_shards(questions, shards, parts, opened, answered, f"key long, id long, score {score}")
    asked = asked.withColumn("bar", F.lit(float("-inf")))
    near = stored(put(in_blocks(asked, question, prepared).mapInArrow(send_home, sent)), "answers-at-home")
    bars = near.groupBy("key").agg(F.when(F.count(F.lit(1)) == k, F.min("score")).cast("double").alias("found"))
    raised = asked.join(bars, "key", "left").withColumn("bar", F.coalesce("found", "bar"))
    group = F.pmod("shard", F.ceil(F.lit(shards.count()) / OUTLINES))
    outlines = shards.groupBy(group).agg(F.collect_list(F.struct("shard", "outline")).alias("all")).select("all.shard", "all.outline")
    far = put(in_blocks(raised, question, prepared).crossJoin(outlines).mapInArrow(send_on, sent))
    order = Window.partitionBy("key").orderBy(F.desc("score"), "id")
    return near.unionByName(far).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
