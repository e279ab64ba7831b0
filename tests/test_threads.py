"""Transcripts, reply times, reactions, search and file contents, with answers
worked by hand.  All messages are made up for the test."""

from __future__ import annotations

import os
import sqlite3
import subprocess
import sys
from pathlib import Path

import chatlake
from chatlake import jobs
from chatlake.model import MESSAGE_SCHEMA, Archive
from chatlake.operators import threads as T

SECOND = 10**9


def archive(spark, messages, contents):
    rows = [tuple({"archive_id": "a", **m}.get(f.name) for f in MESSAGE_SCHEMA.fields) for m in messages]
    return Archive(
        handle=spark.createDataFrame([("a", 1, "ann"), ("a", 2, "bob")], "archive_id string, handle_id long, contact_identifier string"),
        chat=spark.createDataFrame([("a", 7), ("a", 8)], "archive_id string, chat_id long"),
        chat_handle_join=spark.createDataFrame([], "archive_id string, chat_id long, handle_id long"),
        chat_message_join=spark.createDataFrame([("a", *c) for c in contents], "archive_id string, chat_id long, message_id long"),
        message=spark.createDataFrame(rows, MESSAGE_SCHEMA),
    )


def test_transcript_and_reply_times(spark):
    times = [(1, 10, 1), (2, 14, 2), (3, 15, 2), (4, 25, 1), (5, 26, 9), (6, None, 1), (7, 40, 2)]
    messages = [{"message_id": i, "guid": f"g{i}", "date_ns": t and t * SECOND, "handle_id": h, "text": f"t{i}"} for i, t, h in times]
    messages[6]["is_from_me"] = 1
    a = archive(spark, messages, [(7, i) for i, *_ in times] + [(8, 1), (99, 1), (7, 50)])
    rows = [(r.chat_id, r.seq, r.message_id, r.sender, r.display_text) for r in T.chat_transcript(a).orderBy("chat_id", "seq").collect()]
    order = [(6, "ann"), (1, "ann"), (2, "bob"), (3, "bob"), (4, "ann"), (5, "Unknown"), (7, "Me")]
    assert rows == [(7, k + 1, i, s, f"t{i}") for k, (i, s) in enumerate(order)] + [(8, 1, 1, "ann", "t1")]
    found = {r.sender: (r.replies, r.median_delay, r.longest_delay) for r in T.reply_times(a).collect()}
    assert found == {"bob": (1, 4.0, 4.0), "ann": (1, 10.0, 10.0), "Unknown": (1, 1.0, 1.0), "Me": (1, 14.0, 14.0)}


def test_median_of_an_even_number_of_replies(spark):
    times = [0.5, 1, 3, 5, 10, 12]  # ann and bob in turn: bob replies after 0.5, 2 and 2, ann after 2 and 5
    messages = [{"message_id": i, "date_ns": int(t * SECOND), "handle_id": 1 + i % 2} for i, t in enumerate(times)]
    found = {r.sender: (r.replies, r.median_delay, r.longest_delay) for r in T.reply_times(archive(spark, messages, [(7, i) for i in range(6)])).collect()}
    assert found == {"bob": (3, 2.0, 2.0), "ann": (2, 3.5, 5.0)}


def test_reactions_still_standing(spark):
    react = lambda i, kind, who, when, target="p:0/g1", **more: {
        "message_id": i, "guid": f"g{i}", "associated_message_type": kind, "handle_id": who, "date_ns": when, "associated_message_guid": target, **more}
    messages = [{"message_id": 1, "guid": "g1"}, react(2, 2000, 1, 5), react(3, 3000, 1, 6), react(4, 2000, 2, 5), react(5, 2000, 9, 5, is_from_me=1),
                react(6, 2001, 1, None), react(7, 3001, 1, 1), react(8, 2003, 1, 1, "g1"), react(9, 2003, 1, 1, "p:0/none"), react(10, 2003, None, 1)]
    found = sorted(tuple(r) for r in T.reaction_summary(archive(spark, messages, []).message).collect())
    assert found == [("a", 1, 2000, 2, True), ("a", 1, 2003, 2, False)]


def test_search_folds_case_and_narrows(spark, sf001):
    keys = lambda term: {(r.device_id, r.guid) for r in jobs.message_search(spark, sf001, term).select("device_id", "guid").collect()}
    some, more, every = keys("sTaTion"), keys("station "), keys("")
    assert some == keys("station") and more <= some <= every and every


def database(path, rows, wal=False):
    conn = sqlite3.connect(path)
    if wal:
        conn.execute("PRAGMA journal_mode=WAL")
    conn.executescript("""CREATE TABLE handle (id TEXT); CREATE TABLE chat (guid TEXT);
        CREATE TABLE chat_handle_join (chat_id, handle_id); CREATE TABLE chat_message_join (chat_id, message_id);
        CREATE TABLE message (text TEXT, body TEXT, date INTEGER);
        INSERT INTO handle VALUES ('ann'); INSERT INTO chat VALUES ('c'); INSERT INTO chat_handle_join VALUES (1, 1);""")
    for rowid, text, body in rows:
        conn.execute("INSERT INTO message (rowid, text, body, date) VALUES (?, ?, ?, 5)", (rowid, text, body))
        conn.execute("INSERT INTO chat_message_join VALUES (1, ?)", (rowid,))
    conn.commit()
    conn.close()
    return path.read_bytes()


WITHOUT_LIBRARY = """
import sys
sys.path.insert(0, sys.argv[1])
from pyspark.sql import SparkSession
spark = SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").getOrCreate()
from chatlake.sources.database_files import read_rows
files = spark.createDataFrame([("a", b"bplist")], "archive_id string, content binary")
assert [r.reason for r in read_rows(files).collect()] == ["not a database"]
missing = lambda batches: (b for b in batches if __import__("importlib.util").util.find_spec("chatlake") is None)
assert spark.range(1).mapInArrow(missing, "id long").count() == 1
"""


def test_executors_need_no_copy_of_the_library(tmp_path):
    library = Path(chatlake.__file__).parents[1]
    path = os.pathsep.join(p for p in os.environ.get("PYTHONPATH", "").split(os.pathsep) if p and Path(p).resolve() != library)
    run = subprocess.run([sys.executable, "-c", WITHOUT_LIBRARY, str(library)], cwd=tmp_path, env=os.environ | {"PYTHONPATH": path}, capture_output=True, text=True)
    assert run.returncode == 0, run.stderr[-3000:]


def test_picked_contact_is_the_searched_one(spark, sf001):
    found = jobs.search_contacts(spark, sf001)
    picked = jobs.contact_pick(spark, sf001, rank=2)
    assert picked.columns == found.columns
    assert sorted(map(tuple, picked.collect())) == sorted(map(tuple, found.where("rank = 2").collect()))
