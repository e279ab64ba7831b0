"""Load archives into a columnar store: one Parquet dataset per table,
partitioned by ``archive_id``.

Only readable archives (status 'ok' in the listing) are loaded.  A message
column that an archive does not declare is NULL in all its rows, whatever the
source holds.

The store is append-only.  Every load writes a new run folder per table
(``<table>/run=<id>/archive_id=<id>``) and then appends one commit row per
archive to a small commit log; readers see, per archive, only the run of its
latest commit.  Commits are ordered by a load number that counts up, not by any
clock.  An archive that is no longer readable is withdrawn by a commit row
without a run.  A load stopped before its commit is therefore invisible, a
rerun never duplicates rows, and nothing stored is ever deleted or replaced.
"""

from __future__ import annotations

import sys
import uuid
from collections.abc import Iterator
from functools import reduce
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from chatlake.model import ARCHIVE_TABLES, BODY, TABLE_KEYS, TABLE_SCHEMAS, Archive
from chatlake.session import opened, partition_folder, stored
from chatlake.sources.catalog import ascii_lower, ok_archives

# Functions used inside tasks are sent along: executors need not have this library.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Message columns that an archive may or may not declare, by declared name.
DECLARED_NAMES = {
    "text": "text",
    "body": "body",
    "attributed_body": "attributedBody",
    "payload_data": "payload_data",
    "date_ns": "date",
    "date_read": "date_read",
    "date_delivered": "date_delivered",
    "is_from_me": "is_from_me",
    "handle_id": "handle_id",
    "service": "service",
    "account": "account",
    "subject": "subject",
    "cache_has_attachments": "cache_has_attachments",
    "balloon_bundle_id": "balloon_bundle_id",
    "associated_message_type": "associated_message_type",
    "associated_message_guid": "associated_message_guid",
    "message_summary_info": "message_summary_info",
}

COMMIT_LOG = "_committed"
_COMMIT_SCHEMA = StructType(
    [
        StructField("archive_id", StringType(), False),
        StructField("run", StringType(), True),
        StructField("load", LongType(), False),
    ]
)


def declared_flags(message_columns: DataFrame) -> DataFrame:
    """One row per archive with a boolean per optional message column."""
    name = ascii_lower(F.col("name"))
    return message_columns.groupBy("archive_id").agg(
        *[
            F.max(name == declared.lower()).alias(f"__has_{col}")
            for col, declared in DECLARED_NAMES.items()
        ]
    )


def conform_messages(messages: DataFrame, message_columns: DataFrame) -> DataFrame:
    """NULL every message column the archive does not declare (names compared
    with ASCII case folded); keys stay as they are."""
    flags = declared_flags(message_columns)
    joined = messages.join(flags, "archive_id", "left")
    cols = []
    for field in _stored_fields("message", messages):
        c = field.name
        if c in DECLARED_NAMES:
            cols.append(F.when(F.coalesce(F.col(f"__has_{c}"), F.lit(False)), F.col(c)).cast(field.dataType).alias(c))
        else:
            cols.append(F.col(c))
    return joined.select(*cols)


def _stored_fields(table: str, df: DataFrame) -> list[StructField]:
    """The columns of ``df`` that the store keeps: those of ``table``, and the
    messages' ``body`` if the source has it."""
    return [*TABLE_SCHEMAS[table].fields, *([BODY] if table == "message" and "body" in df.columns else [])]


def readable_tables(a: Archive, archives: DataFrame | None = None) -> dict[str, DataFrame]:
    """The five tables restricted to readable archives (or to ``archives``),
    in their fixed schemas, with rows missing a key dropped."""
    chosen = archives if archives is not None else ok_archives(a.archive_files).select("archive_id")
    out = {}
    for name in ARCHIVE_TABLES:
        df = getattr(a, name)
        if name == "message":
            df = conform_messages(df, a.message_columns)
        df = df.select(*[F.col(f.name).cast(f.dataType) for f in _stored_fields(name, df)])
        keys = TABLE_KEYS[name]
        df = df.where(_all_not_null(keys))
        out[name] = df.join(chosen, "archive_id", "left_semi")
    return out


def _all_not_null(cols):
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


def write_tables(tables: dict[str, DataFrame], store: str, run_id: str) -> None:
    """Write each table under ``store/<table>/run=<run_id>``, partitioned by
    archive.  Every run writes a new folder; nothing already stored is replaced.

    A small archive is one file, and a large one is written by several tasks.
    Archives are many and their files small, so the tasks write them through
    Arrow, one open at a time; Spark's own writer takes many times as long for
    each.  A repeated task gives its files the same names.

    All tables are written by one job: the files of a small table are as many as
    those of a large one but lie with few tasks, which others need not wait for."""
    written = []
    for name, df in tables.items():
        folder = f"{store}/{name}/run={run_id}"
        files, root = opened(folder)
        files.create_dir(root)
        columns = [c for c in df.columns if c != "archive_id"]
        written.append(
            df.select("archive_id", *columns)
            .hint("rebalance", "archive_id")
            .sortWithinPartitions(*TABLE_KEYS[name])
            .mapInArrow(_archive_writer(folder), "file string")
        )
    reduce(DataFrame.union, written).write.format("noop").mode("overwrite").save()


def _archive_writer(folder: str):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = opened(folder)
        part = f"part-{TaskContext.get().partitionId():05d}.parquet"
        for archive_id, found in groupby(by_archive(batches), key=itemgetter(0)):
            place = f"{root}/{partition_folder('archive_id', archive_id)}"
            files.create_dir(place)
            temporary = f"{place}/.{uuid.uuid4().hex}"
            _, first = next(found)
            with pq.ParquetWriter(temporary, first.schema, filesystem=files) as out:
                out.write_batch(first)
                for _, rows in found:
                    out.write_batch(rows)
            files.move(temporary, f"{place}/{part}")
        yield from ()

    return write


def by_archive(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, pa.RecordBatch]]:
    """Batches sorted by their first column, cut where it changes and without it."""
    for batch in batches:
        runs = pc.run_end_encode(batch.column(0))
        start = 0
        for archive_id, end in zip(runs.values.to_pylist(), runs.run_ends.to_pylist()):
            yield archive_id, batch.slice(start, end - start).select(batch.schema.names[1:])
            start = end


def commit(spark: SparkSession, loaded: DataFrame, readable: DataFrame, store: str, run_id: str) -> None:
    """Make ``run_id`` the current run of the ``loaded`` archives, and withdraw
    the stored ones that are not among ``readable``.

    The append is one job commit, so either all of it becomes visible or none.
    """
    log = _commit_rows(spark, store)
    number = (log.agg(F.max("load")).first()[0] or 0) + 1
    gone = _current_runs(log).join(readable, "archive_id", "left_anti")
    rows = loaded.select("archive_id", F.lit(run_id).alias("run")).unionByName(
        gone.select("archive_id", F.lit(None).cast("string").alias("run"))
    )
    rows = stored(rows.withColumn("load", F.lit(number).cast("long")), "commit")
    if not rows.isEmpty():
        rows.write.mode("append").parquet(f"{store}/{COMMIT_LOG}")


def _commit_rows(spark: SparkSession, store: str) -> DataFrame:
    try:
        return spark.read.schema(_COMMIT_SCHEMA).parquet(f"{store}/{COMMIT_LOG}")
    except Exception as exc:
        if "PATH_NOT_FOUND" not in str(exc) and "does not exist" not in str(exc):
            raise
        return spark.createDataFrame([], _COMMIT_SCHEMA)


def _current_runs(log: DataFrame) -> DataFrame:
    latest = F.max_by(F.col("run"), F.struct("load", "run"))
    return log.groupBy("archive_id").agg(latest.alias("run")).where("run IS NOT NULL")


def read_commit_log(spark: SparkSession, store: str) -> DataFrame:
    """The current run of every archive in the store: its latest commit."""
    return _current_runs(_commit_rows(spark, store))


def read_store(spark: SparkSession, store: str) -> dict[str, DataFrame]:
    """The stored tables: for each archive, the rows of its current run only.
    Messages have a ``body``, NULL where the source had none."""
    current = read_commit_log(spark, store)
    # The current runs are few (one per load still owning an archive), so they
    # become a literal partition filter: folders of superseded runs are pruned
    # before any file is listed for reading.
    runs = [r.run for r in current.select("run").distinct().collect()]
    out = {}
    for name in ARCHIVE_TABLES:
        schema = StructType([*TABLE_SCHEMAS[name].fields, *([BODY] if name == "message" else [])])
        with_run = StructType(list(schema.fields) + [StructField("run", StringType(), True)])
        try:
            df = spark.read.schema(with_run).parquet(f"{store}/{name}")
        except Exception as exc:
            if "PATH_NOT_FOUND" not in str(exc) and "does not exist" not in str(exc):
                raise
            df = spark.createDataFrame([], with_run)
        df = df.where(F.col("run").isin(runs))
        out[name] = df.join(current, ["archive_id", "run"], "left_semi").select(*[f.name for f in schema.fields])
    return out


def superseded_files(spark: SparkSession, store: str) -> DataFrame:
    """``(archive_id, run, file_path)`` of stored files that no reader sees any
    more: those of earlier loads and of loads stopped before their commit.

    The store itself deletes nothing.  Where rows must be gone for good, as after
    an erasure, these are the files to remove.
    """
    current = read_commit_log(spark, store)
    files = None
    for name in ARCHIVE_TABLES:
        schema = StructType([*TABLE_SCHEMAS[name].fields, StructField("run", StringType(), True)])
        found = spark.read.schema(schema).parquet(f"{store}/{name}").select("archive_id", "run", "_metadata.file_path").distinct()
        files = found if files is None else files.unionByName(found)
    return files.join(current, ["archive_id", "run"], "left_anti")


def row_counts(spark: SparkSession, tables: dict[str, DataFrame], archives: DataFrame) -> DataFrame:
    """One row per archive and table with the table's row count (0 when none)."""
    counts = None
    for name, df in tables.items():
        c = df.groupBy("archive_id").agg(F.count(F.lit(1)).alias("row_count")).withColumn("table_name", F.lit(name))
        counts = c if counts is None else counts.unionByName(c)
    per_table = [archives.select("archive_id").withColumn("table_name", F.lit(n)) for n in ARCHIVE_TABLES]
    grid = per_table[0]
    for p in per_table[1:]:
        grid = grid.unionByName(p)
    return grid.join(counts, ["archive_id", "table_name"], "left").select(
        "archive_id", "table_name", F.coalesce("row_count", F.lit(0)).cast("long").alias("row_count")
    )


def archive_ingest(spark: SparkSession, a: Archive, store: str) -> DataFrame:
    """Load every readable archive into ``store`` as a new run, commit it, and
    report rows per archive and table.

    The report is read from the committed store, so it states what was stored.
    Rerunning writes another run and moves every archive to it; a run stopped
    before its commit stays invisible.
    """
    archives = ok_archives(a.archive_files).select("archive_id")
    run_id = uuid.uuid4().hex
    write_tables(readable_tables(a, archives), store, run_id)
    commit(spark, archives, archives, store, run_id)
    return row_counts(spark, read_store(spark, store), archives)


def archive_ingest_incremental(spark: SparkSession, a: Archive, store: str) -> DataFrame:
    """Load only readable archives not yet committed to ``store``; report the
    store's rows per readable archive and table after the run.

    Pending archives (readable, not committed) are written as a new run and
    then committed.  A run stopped before its commit leaves rows no reader
    sees; the next run loads those archives again, whole.
    """
    readable = ok_archives(a.archive_files).select("archive_id")
    committed = read_commit_log(spark, store).select("archive_id")
    # Written down: the commit log changes below, and the set of archives this
    # run loads must not change with it.
    pending = stored(readable.join(committed, "archive_id", "left_anti"), "pending")
    run_id = uuid.uuid4().hex
    if not pending.isEmpty():
        write_tables(readable_tables(a, pending), store, run_id)
    commit(spark, pending, readable, store, run_id)
    return row_counts(spark, read_store(spark, store), readable)
