"""Sessions, threads, JSON records, recovered media and erasure, with answers
worked by hand.  All messages, people and files are made up for the test."""

from __future__ import annotations

import hashlib
import json

from pyspark.sql import functions as F

from chatlake import jobs
from chatlake.model import TABLE_KEYS, TABLE_SCHEMAS, Archive
from chatlake.operators import media as M
from chatlake.operators import threads as T
from chatlake.plans import ordering
from chatlake.plans.ordering import running_count
from chatlake.sources.ingest import read_store

HOUR = 3600 * 10**9


def table(spark, name, rows):
    """Rows given as dicts, all of archive 'a' unless they say otherwise."""
    schema = TABLE_SCHEMAS[name]
    return spark.createDataFrame([tuple({"archive_id": "a", **row}.get(c) for c in schema.names) for row in rows], schema)


def archive(spark, **rows):
    return Archive(**{name: table(spark, name, rows.get(name, [])) for name in TABLE_KEYS})


def test_sessions_split_only_at_longer_gaps(spark):
    times = {1: 1, 2: 1 + 8 * HOUR, 3: 2 + 16 * HOUR, 4: None, 5: 0, 6: -(2**63) + 2**40, 7: 2**62}
    a = archive(
        spark,
        handle=[{"handle_id": 1, "contact_identifier": "ann"}],
        chat=[{"chat_id": 7}],
        chat_message_join=[{"chat_id": 7, "message_id": i} for i in times],
        message=[{"message_id": i, "date_ns": t, "handle_id": i % 2} for i, t in times.items()],
    )
    rows = T.conversation_sessions(a).orderBy("session").collect()
    assert [(r.session, r.started_by, r.messages, r.senders) for r in rows] == [
        (1, "Unknown", 1, 1), (2, "ann", 2, 2), (3, "ann", 1, 1), (4, "ann", 1, 1)]
    assert rows[1].seconds == 8 * 3600 and rows[1].started_at == "2001-01-01 00:00:00"
    assert T.conversation_sessions(a, gap_hours=9).count() == 3


def test_running_count_over_many_slices(spark):
    rows = spark.range(1000).select((F.col("id") % 3).alias("g"), "id")
    found = running_count(rows, ["g"], [F.col("id").asc()], F.col("id") % 2 == 0, "n", slices=7)
    seen = [0, 0, 0]
    for r in found.orderBy("id").collect():
        seen[r.g] += r.id % 2 == 0
        assert r.n == seen[r.g]


def test_threads_keep_order_and_lost_roots(spark):
    a = archive(
        spark,
        message=[{"message_id": i, "guid": f"g{i}", "date_ns": t, "text": f"t{i}", "is_from_me": 1} for i, t in [(1, 9), (2, 5), (3, None), (4, 5), (5, 7)]],
    )
    answers = {2: "g1", 3: "g1", 4: "g1", 5: "lost", 1: "g1", 99: "g2"}
    replies = table(spark, "message_replies", [{"message_id": i, "thread_originator_guid": g} for i, g in answers.items()])
    found = {(r.thread_guid, r.seq): (r.message_id, r.is_root) for r in T.reply_threads(a, replies).collect()}
    assert found == {("g1", 1): (1, True), ("g1", 2): (3, False), ("g1", 3): (2, False), ("g1", 4): (4, False), ("lost", 1): (5, False)}


def test_json_export_of_the_tables(spark, sf001):
    found = jobs.chat_json_export(spark, sf001)
    known = spark.read.parquet(f"{sf001}/message.parquet")
    answered = T.reacting_messages(known).join(known.select("archive_id", F.col("guid").alias("target")), ["archive_id", "target"], "left_semi")
    left = jobs.chat_transcript(spark, sf001).join(answered, ["archive_id", "message_id"], "left_anti")
    columns = ["archive_id", "chat_id", "seq", "message_id", "sender", F.col("display_text").alias("message")]
    assert found.select(*columns[:-1], "message").exceptAll(left.select(*columns)).isEmpty() and found.count() == left.count() > 0


def test_json_records_are_numbered_on_narrow_rows(spark, sf001, monkeypatch):
    sorted_columns, keep = [], ordering.stored
    monkeypatch.setattr(ordering, "stored", lambda df, name: (sorted_columns.append([c for c in df.columns if not c.startswith("__")]), keep(df, name))[1])
    jobs.chat_json_export(spark, sf001)
    assert [sorted(c) for c in sorted_columns] == [["archive_id", "chat_id", "date_ns", "message_id"]]


def test_each_distinct_file_is_stored_once(spark, tmp_path):
    name = lambda path: hashlib.sha1(f"MediaDomain-{path}".encode()).hexdigest()
    content = {"Library/é 1.jpg": b"same", "x": b"same", "empty": b"", "unused": b"other"}
    files = table(spark, "backup_files", [{"file_id": name(p), "content": c} for p, c in content.items()]
                  + [{"archive_id": "b", "file_id": name("x"), "content": b"same"}])
    names = ["~/Library/é 1.jpg", "/var/mobile/x", "~/empty", "~/gone", "/tmp/x", None]
    attachments = table(spark, "attachment", [{"attachment_id": i, "filename": n, "total_bytes": b} for i, (n, b) in enumerate(zip(names, [4, 9, None, 1, 1, 1]))]
                        + [{"archive_id": "b", "attachment_id": 0, "filename": "~/x"}])
    a = archive(spark, message=[{"message_id": 1}])
    attached = table(spark, "message_attachment_join", [{"message_id": m, "attachment_id": i} for m, i in [(1, 0), (1, 1), (2, 0), (2, 2)]])
    found = M.attachment_files(a, attachments, attached, M.backup_digests(files))
    rows = {(r.archive_id, r.attachment_id): (r.message_id, r.status, r.size) for r in found.collect()}
    assert rows == {("a", 0): (1, "complete", 4), ("a", 1): (1, "incomplete", 4), ("a", 2): (None, "complete", 0), ("a", 3): (None, "missing", None),
                    ("a", 4): (None, "missing", None), ("a", 5): (None, "missing", None), ("b", 0): (None, "complete", 4)}
    M.write_distinct_files(found, files, str(tmp_path / "files"))
    kept = spark.read.parquet(str(tmp_path / "files")).collect()
    assert sorted(bytes(r.content) for r in kept) == [b"", b"same"]
    assert all(hashlib.sha256(r.content).hexdigest() == r.sha256 and len(r.content) == r.size for r in kept)
