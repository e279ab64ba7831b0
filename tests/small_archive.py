"""A small hand-built archive with known answers.

All rows are made up for the tests.  Chat 99 and message 404 do not exist;
handle 3 shares an identifier with handle 1; handle 4 is in a chat without
messages; handle 5 is linked only to a missing chat.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from chatlake.model import (
    CHAT_HANDLE_JOIN_SCHEMA,
    CHAT_MESSAGE_JOIN_SCHEMA,
    CHAT_SCHEMA,
    HANDLE_SCHEMA,
    MESSAGE_SCHEMA,
    Archive,
)

M = b"\x01NSAttributedString\x00"
T = 725760000000000000  # 2024-01-01 00:00:00 as nanoseconds since 2001-01-01
S = 10**9

HANDLES = [
    (1, "+15550000001", "(555) 000-0001", "WebChat"),
    (2, "Ann_Lee@Example.com", None, "WebChat"),
    (3, "+15550000001", None, "SMS"),
    (4, "émile@example.org", None, "WebChat"),
    (5, "+15550000005", None, "SMS"),
]
CHATS = [10, 11, 12, 13, 14]
MEMBERS = [(10, 1), (11, 1), (11, 2), (12, 3), (13, 4), (14, 1), (99, 5)]
CONTENTS = [(10, 1), (10, 2), (10, 3), (10, 4), (10, 5), (10, 404), (11, 6), (11, 7), (12, 8), (12, 9), (14, 3), (99, 10)]

MESSAGES = [
    dict(message_id=1, date_ns=T, text=" hi ", is_from_me=1, service="WebChat"),
    dict(message_id=2, date_ns=T + 60 * S, attributed_body=M + b"see you at the station at noon\x86"),
    dict(message_id=3, date_ns=T + 120 * S, cache_has_attachments=1, balloon_bundle_id="com.example.photo"),
    dict(
        message_id=4,
        date_ns=T + 120 * S,
        text="",
        payload_data=b"\xff\xfe",
        balloon_bundle_id="com.example.game",
        associated_message_type=2,
    ),
    dict(message_id=5, date_ns=None, text=" ", associated_message_type=2000),
    dict(message_id=6, date_ns=T + 180 * S, text='a,"b"\nc', is_from_me=0),
    dict(message_id=7, date_ns=0, payload_data=b"plain", is_from_me=1),
    dict(message_id=8, date_ns=500000000, service="", balloon_bundle_id="", associated_message_type=0),
    dict(message_id=9, date_ns=T + 300 * S, text="ok", service="SMS"),
    dict(message_id=10, date_ns=T + 240 * S, text="orphan"),
]


def message_rows(archive_id: str, messages=MESSAGES):
    names = [f.name for f in MESSAGE_SCHEMA.fields]
    rows = []
    for m in messages:
        values = dict(m, archive_id=archive_id, guid=f"g-{m['message_id']}")
        rows.append(tuple(values.get(n) for n in names))
    return rows


def small_archive(spark: SparkSession, archive_ids=("a0",)) -> Archive:
    handles, chats, members, contents, messages = [], [], [], [], []
    for a in archive_ids:
        handles += [(a, h, ident, typed, svc, None) for h, ident, typed, svc in HANDLES]
        chats += [(a, c, f"chat-{c}", None, None, 45, "WebChat") for c in CHATS]
        members += [(a, c, h) for c, h in MEMBERS]
        contents += [(a, c, m) for c, m in CONTENTS]
        messages += message_rows(a)
    return Archive(
        handle=spark.createDataFrame(handles, HANDLE_SCHEMA),
        chat=spark.createDataFrame(chats, CHAT_SCHEMA),
        chat_handle_join=spark.createDataFrame(members, CHAT_HANDLE_JOIN_SCHEMA),
        chat_message_join=spark.createDataFrame(contents, CHAT_MESSAGE_JOIN_SCHEMA),
        message=spark.createDataFrame(messages, MESSAGE_SCHEMA),
    )
