"""Messages as their chats show them: transcripts with true authors, sessions,
reply threads and times, reactions, and search over recovered text."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatlake.functions.dates import readable_date
from chatlake.functions.labels import export_message_type, export_service
from chatlake.functions.text import is_nonzero
from chatlake.model import CONTACT, Archive
from chatlake.operators.captures import merged_messages
from chatlake.operators.contacts import contains_term
from chatlake.operators.conversations import enriched_messages, named_messages, timeline_order
from chatlake.operators.links import existing_contents
from chatlake.plans.ordering import number_within, running_count, running_max_before
from chatlake.session import stored

CHAT = ["archive_id", "chat_id"]
MESSAGE = ["archive_id", "message_id"]
NANOS = 1_000_000_000
REACTIONS, REMOVALS = (2000, 2005), (3000, 3005)


def authors(a: Archive) -> DataFrame:
    """``sender`` of every message: 'Me', the contact who wrote it, or 'Unknown'."""
    names = a.handle.select(*CONTACT, "contact_identifier")
    named = a.message.select(*MESSAGE, "handle_id", "is_from_me", "date_ns").join(names, CONTACT, "left")
    sender = F.when(is_nonzero("is_from_me"), "Me").otherwise(F.coalesce("contact_identifier", F.lit("Unknown")))
    return named.select(*MESSAGE, "date_ns", sender.alias("sender"))


def _chat_rows(a: Archive, messages: DataFrame) -> DataFrame:
    """``messages`` by existing chat, in the chat's order.  All their columns are
    sorted with them, so they should be few."""
    known = a.with_tables(chat_message_join=a.chat_message_join.join(a.chat.select(*CHAT), CHAT, "left_semi"))
    rows = existing_contents(known, messages, [c for c in messages.columns if c not in MESSAGE])
    return number_within(rows, CHAT, timeline_order())


def chat_transcript(a: Archive) -> DataFrame:
    """One row per message of each chat, numbered by date; members play no part.

    Order is found on narrow rows; display texts are joined afterwards.
    """
    shown = enriched_messages(a.message).select(*MESSAGE, "readable_date", "display_text")
    return _chat_rows(a, authors(a)).join(shown, MESSAGE).select(
        *CHAT, "seq", "message_id", "date_ns", "readable_date", "sender", "display_text"
    )


def reply_times(a: Archive) -> DataFrame:
    """Per chat and sender with replies: ``replies, median_delay, longest_delay``
    in seconds.  A reply is a dated message right after one by someone else.

    Neighbours meet by joining on consecutive numbers, and medians are read off
    a numbering, so a huge chat is never sorted in one task.
    """
    rows = _chat_rows(a, authors(a).where("date_ns != 0"))
    before = rows.select(*CHAT, (F.col("seq") + 1).alias("seq"), F.col("sender").alias("asker"), F.col("date_ns").alias("asked"))
    replies = rows.join(before, [*CHAT, "seq"]).where("sender != asker").select(
        *CHAT, "sender", "message_id", (F.col("date_ns") - F.col("asked")).alias("nanos")
    )
    keys = [*CHAT, "sender"]
    totals = replies.groupBy(*keys).agg(F.count(F.lit(1)).alias("replies"), F.max("nanos").alias("longest"))
    placed = number_within(replies, keys, [F.col("nanos").asc(), F.col("message_id").asc()], "place", kind="bigint")
    middle = F.abs(2 * F.col("place") - F.col("replies") - 1) <= 1
    return placed.join(totals, keys).where(middle).groupBy(*keys, "replies", "longest").agg(F.avg(F.col("nanos") / NANOS).alias("median_delay")).select(
        *keys, "replies", "median_delay", (F.col("longest") / NANOS).alias("longest_delay")
    )


def conversation_sessions(a: Archive, gap_hours: float = 8) -> DataFrame:
    """Every chat's dated messages, split wherever more than ``gap_hours`` pass
    without one: who began each session and when, how long it lasted, and its
    messages and senders.

    Messages are in order of their dates, so the latest date among earlier ones
    is that of the message just before, and a huge chat needs no window of its own.
    """
    dated = existing_contents(a, authors(a).where("date_ns != 0"), ["date_ns", "sender"])
    rows = dated.join(a.chat.select(*CHAT), CHAT, "left_semi")
    rows = running_max_before(rows, CHAT, timeline_order(), "date_ns", "previous")
    # Decimals, as two far-off dates can be further apart than a bigint holds.
    nanos = lambda date: F.col(date).cast("decimal(20,0)")
    begins = F.col("previous").isNull() | (nanos("date_ns") - nanos("previous") > F.lit(int(gap_hours * 3600 * NANOS)))
    sessions = running_count(rows, CHAT, timeline_order(), begins, "session").groupBy(*CHAT, F.col("session").cast("int").alias("session"))
    found = sessions.agg(
        F.min(F.struct("date_ns", "message_id", "sender")).alias("first"),
        F.max("date_ns").alias("last"),
        F.count(F.lit(1)).alias("messages"),
        F.countDistinct("sender").alias("senders"),
    )
    return found.select(
        *CHAT,
        "session",
        F.col("first.sender").alias("started_by"),
        readable_date(F.col("first.date_ns")).alias("started_at"),
        ((nanos("last") - nanos("first.date_ns")).cast("double") / NANOS).alias("seconds"),
        "messages",
        "senders",
    )


def reply_threads(a: Archive, replies: DataFrame) -> DataFrame:
    """Messages that were answered directly, each followed by its replies.

    ``replies`` names the guid that each reply answers.  A thread whose first
    message is gone keeps its replies; chats play no part.  Texts are recovered
    for messages in threads alone.
    """
    thread = ["archive_id", "thread_guid"]
    given = replies.select(*MESSAGE, F.col("thread_originator_guid").alias("thread_guid")).where("thread_guid IS NOT NULL")
    messages = a.message.select(*MESSAGE, "guid")
    answers = given.join(messages, MESSAGE)
    roots = messages.withColumnRenamed("guid", "thread_guid").join(answers.select(*thread), thread, "left_semi")
    # A message that answers itself is its thread's root only.
    rest = answers.where(~F.col("guid").eqNullSafe(F.col("thread_guid"))).select(*thread, "message_id")
    members = roots.withColumn("is_root", F.lit(True)).unionByName(rest.withColumn("is_root", F.lit(False)))
    order = [F.col("is_root").desc(), *timeline_order()]
    numbered = number_within(members.join(authors(a), MESSAGE), thread, order)
    shown = enriched_messages(named_messages(a.message, numbered)).select(*MESSAGE, "readable_date", "display_text")
    return numbered.join(shown, MESSAGE).select(
        *thread, "seq", "message_id", "is_root", "readable_date", "sender", "display_text"
    )


def reacting_messages(messages: DataFrame) -> DataFrame:
    """Messages that add or take back a reaction, each with the ``target`` it
    reacts to (a guid), the ``reaction`` and whether it ``adds`` it."""
    kind = F.col("associated_message_type")
    adds = kind.between(*REACTIONS)
    return messages.where(adds | kind.between(*REMOVALS)).withColumns({
        "target": F.substring_index("associated_message_guid", "/", -1),
        "reaction": F.when(adds, kind).otherwise(kind - 1000),
        "adds": adds,
    })


def reaction_summary(messages: DataFrame, targets: DataFrame | None = None) -> DataFrame:
    """Per message and reaction: how many reactors' last word adds it, and
    whether the owner is one of them.  ``targets`` are the messages reacted to,
    where they are known already."""
    given = reacting_messages(messages).select(
        "archive_id",
        F.col("target").alias("guid"),
        "reaction",
        F.when(is_nonzero("is_from_me"), F.lit(None)).otherwise(F.coalesce("handle_id", F.lit(0))).alias("reactor"),
        is_nonzero("is_from_me").alias("by_owner"),
        F.struct("date_ns", "message_id", "adds").alias("word"),
    )
    last = given.groupBy("archive_id", "guid", "reaction", "reactor", "by_owner").agg(F.max("word").alias("last")).where("last.adds")
    counted = last.groupBy("archive_id", "guid", "reaction").agg(F.count(F.lit(1)).alias("reactors"), F.max("by_owner").alias("by_owner"))
    return (messages if targets is None else targets).select(*MESSAGE, "guid").join(counted, ["archive_id", "guid"]).select(*MESSAGE, "reaction", "reactors", "by_owner")


def chat_records(a: Archive, replies: DataFrame, attachments: DataFrame, attached: DataFrame) -> DataFrame:
    """Each message of each chat as one self-contained record, numbered as in the
    transcript: its author and texts, the guid it replies to, the reactions to it
    and its attachments.  Reactions to known messages are no records of their own.
    """
    message = a.message
    by_guid = ["archive_id", "guid"]
    reacting = reacting_messages(message).select(*MESSAGE, F.col("target").alias("guid"))
    # Few messages have reactions; they are looked up among all messages once.
    targets = stored(message.select(*MESSAGE, "guid").join(reacting, by_guid, "left_semi"), "reaction-targets")
    shown_elsewhere = reacting.join(targets, by_guid, "left_semi")
    reactions = reaction_summary(message, targets).groupBy(*MESSAGE).agg(
        F.array_sort(F.collect_list(F.struct("reaction", "reactors", "by_owner"))).alias("reactions")
    )
    files = attached.select(*MESSAGE, "attachment_id").join(
        attachments.select("archive_id", "attachment_id", "transfer_name", "mime_type", "total_bytes"), ["archive_id", "attachment_id"]
    )
    files = files.groupBy(*MESSAGE).agg(
        F.array_sort(F.collect_list(F.struct("attachment_id", "transfer_name", "mime_type", "total_bytes"))).alias("attachments")
    )
    shown = enriched_messages(message, carry=["guid"]).select(
        *MESSAGE,
        "guid",
        F.col("readable_date").alias("date"),
        F.col("display_text").alias("message"),
        export_service().alias("service"),
        export_message_type().alias("message_type"),
    )
    # Everything about a message is put together once, however many chats hold it.
    facts = (
        shown.join(authors(a).select(*MESSAGE, "sender"), MESSAGE)
        .join(shown_elsewhere, MESSAGE, "left_anti")
        .join(replies.select(*MESSAGE, F.col("thread_originator_guid").alias("reply_to")), MESSAGE, "left")
        .join(reactions, MESSAGE, "left")
        .join(files, MESSAGE, "left")
    )
    none = lambda lists, kind: F.coalesce(lists, F.array().cast(kind)).alias(lists)
    return _chat_rows(a, message.select(*MESSAGE, "date_ns")).join(facts, MESSAGE).select(
        *CHAT, "seq", "message_id", "guid", "date", "sender", "message", "service", "message_type", "reply_to",
        none("reactions", reactions.schema["reactions"].dataType),
        none("attachments", files.schema["attachments"].dataType),
    )


def message_search(a: Archive, term: str) -> DataFrame:
    """Current messages of every device, deleted ones included, whose recovered
    text contains ``term`` ('%' and '_' are wildcards, ASCII case is folded)."""
    merged = merged_messages(a)
    found = enriched_messages(merged).where(F.col("extracted_text").isNotNull() & contains_term("extracted_text", term))
    names = merged.select(*MESSAGE, "device_id", "guid", "deleted")
    return found.join(names, MESSAGE).select("device_id", "guid", *MESSAGE, "readable_date", "extracted_text", "deleted")
