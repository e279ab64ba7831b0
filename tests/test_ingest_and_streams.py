"""Stores that must survive stops: archive ingest (full and incremental) and
the streaming jobs, checked against one uninterrupted batch computation."""

from __future__ import annotations

import os
import re
import tempfile

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from chatlake.model import ARCHIVE_TABLES, MESSAGE_SCHEMA, load_archive
from chatlake.operators import contacts as C
from chatlake.sources import ingest as IN
from chatlake.streaming import jobs as S


def _bag(df):
    return sorted(tuple(r) for r in df.collect())


def test_a_small_archive_is_one_file_without_others_beside_it(spark, sf001):
    a = load_archive(spark, sf001)
    store = tempfile.mkdtemp(prefix="store-")
    report = IN.archive_ingest(spark, a, store)
    for name in ARCHIVE_TABLES:
        folders = {d.rsplit("archive_id=", 1)[1]: files for d, _, files in os.walk(f"{store}/{name}") if "archive_id=" in d}
        assert folders.keys() == {r.archive_id for r in report.collect() if r.table_name == name and r.row_count}
        assert {len(files) for files in folders.values()} == {1}


def test_tables_are_computed_once_to_be_stored(spark):
    """Rows may come from database files, which are slow to read."""
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    chats = spark.range(600).selectExpr(
        "CONCAT('a', id % 3) AS archive_id", "id AS chat_id", *[f"CAST(id AS STRING) AS {c}" for c in ("guid", "chat_identifier")]
    )
    store = tempfile.mkdtemp(prefix="store-")
    IN.write_tables({"chat": chats.mapInArrow(counted, chats.schema)}, store, "one")
    assert read.value == 600
    assert _bag(spark.read.parquet(f"{store}/chat").select(*chats.columns)) == _bag(chats)


def _split_messages(spark, src_dir, parts=4):
    """Copy the message table into ``parts`` files, as if it arrived in pieces."""
    folder = tempfile.mkdtemp(prefix="arrivals-")
    table = pq.read_table(f"{src_dir}/message.parquet")
    step = (table.num_rows + parts - 1) // parts
    files = []
    for i in range(parts):
        path = f"{folder}/part-{i}.parquet"
        pq.write_table(table.slice(i * step, step), path)
        files.append(path)
    return folder, files


def test_message_stream_ingest_restarts_without_duplicates(spark, sf001):
    incoming = tempfile.mkdtemp(prefix="incoming-")
    _, files = _split_messages(spark, sf001)
    store, ckpt = tempfile.mkdtemp(prefix="mstore-") + "/out", tempfile.mkdtemp(prefix="mckpt-") + "/c"
    import shutil

    # First run sees two files, then stops; the restart sees all of them, one twice.
    shutil.copy(files[0], incoming)
    shutil.copy(files[1], incoming)
    S.run_until_caught_up(S.start_message_ingest(S.message_stream(spark, incoming), store, ckpt))
    shutil.copy(files[2], incoming)
    shutil.copy(files[3], incoming)
    shutil.copy(files[1], f"{incoming}/again-part-1.parquet")
    S.run_until_caught_up(S.start_message_ingest(S.message_stream(spark, incoming), store, ckpt))
    got = spark.read.parquet(store)
    want = spark.read.schema(MESSAGE_SCHEMA).parquet(f"{sf001}/message.parquet")
    assert got.count() == want.count()
    assert got.select(*want.columns).exceptAll(want).count() == 0


def test_streaming_contact_stats_equal_batch(spark, sf001):
    a = load_archive(spark, sf001)
    folder, _ = _split_messages(spark, sf001, parts=3)
    out, ckpt = tempfile.mkdtemp(prefix="cs-") + "/out", tempfile.mkdtemp(prefix="csck-") + "/c"
    stream = S.message_stream(spark, folder, max_files_per_trigger=1)
    S.run_until_caught_up(S.start_contact_stats(stream, a, out, ckpt))
    got = S.read_contact_stats(spark, a, out)
    want = C.active_contacts(C.contact_stats(a))
    assert _bag(got.select(*want.columns)) == _bag(want)


def test_streaming_daily_volume_equals_batch(spark, sf001):
    from chatlake.functions.dates import epoch_timestamp, is_unknown_date

    folder, _ = _split_messages(spark, sf001, parts=3)
    out, ckpt = tempfile.mkdtemp(prefix="dv-") + "/out", tempfile.mkdtemp(prefix="dvck-") + "/c"
    S.run_until_caught_up(S.start_daily_volume(S.message_stream(spark, folder, max_files_per_trigger=1), out, ckpt))
    m = spark.read.schema(MESSAGE_SCHEMA).parquet(f"{sf001}/message.parquet")
    want = (
        m.where(~is_unknown_date("date_ns"))
        .groupBy("archive_id", F.to_date(epoch_timestamp("date_ns")).alias("day"))
        .agg(F.count(F.lit(1)).alias("messages"), F.count_if(F.coalesce(F.col("is_from_me") != 0, F.lit(False))).alias("from_me"))
    )
    assert _bag(S.read_daily_volume(spark, out).select(*want.columns)) == _bag(want)


def test_reading_an_update_log_does_not_grow_with_its_batches(spark, sf001, monkeypatch):
    monkeypatch.setattr(S, "SNAPSHOT_EVERY", 2)
    a = load_archive(spark, sf001)
    folder, _ = _split_messages(spark, sf001, parts=5)
    out, ckpt = tempfile.mkdtemp(prefix="log-") + "/out", tempfile.mkdtemp(prefix="logck-") + "/c"
    S.run_until_caught_up(S.start_contact_stats(S.message_stream(spark, folder, max_files_per_trigger=1), a, out, ckpt))
    want = C.active_contacts(C.contact_stats(a))
    assert _bag(S.read_contact_stats(spark, a, out).select(*want.columns)) == _bag(want)
    read = {path.rsplit("/", 2)[1].split("-")[0] for path in S._update_rows(spark, out).inputFiles()}
    assert read == {"updates", "snapshot"}
    assert {r.batch_id for r in S._update_rows(spark, out).select("batch_id").distinct().collect()} == {3, 4}


def test_a_batch_reads_only_the_links_of_its_archives(spark, sf001):
    a = load_archive(spark, sf001)
    links = S.store_links(a)
    assert links.count() == a.chat_message_join.count()
    one = a.message.agg(F.min("archive_id")).first()[0]
    batch = a.message.where(F.col("archive_id") == one)
    near = S.links_near(links, batch)
    plan = near._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"PartitionFilters: \[[^\]]*folder", plan) and "GreaterThanOrEqual(message_id" in plan
    files = lambda df: {r[0] for r in df.select(F.input_file_name()).distinct().collect()}
    assert len(files(near)) < len(files(links))
    join = lambda df: _bag(batch.join(df, ["archive_id", "message_id"]).select("chat_id", "message_id"))
    assert join(near) == join(a.chat_message_join)
    assert S.links_near(links, a.message.limit(0)).count() == 0


def test_a_repeated_batch_counts_once(spark):
    rows = [("a", 1, 5, 2, 9, 0), ("a", 1, 5, 2, 9, 0), ("a", 1, 1, 0, None, 1), ("a", 2, 3, 3, 4, 1)]
    updates = spark.createDataFrame(rows, "archive_id string, chat_id long, links long, text_links long, last_date long, batch_id long")
    assert _bag(S.summed_links(updates)) == [("a", 1, 6, 2, 9), ("a", 2, 3, 3, 4)]
