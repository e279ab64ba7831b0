"""Contact search, statistics and ranking."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatlake.functions.text import is_nonempty
from chatlake.model import CONTACT, Archive
from chatlake.operators.links import existing_members
from chatlake.plans.ordering import first_k_within, number_within

HANDLE_COLUMNS = ["archive_id", "handle_id", "contact_identifier", "uncanonicalized_id", "handle_service"]
STAT_COLUMNS = ["message_count", "text_message_count", "last_message_date"]


def rank_order() -> list:
    return [F.col("message_count").desc(), F.col("handle_id").asc()]


_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER = "abcdefghijklmnopqrstuvwxyz"


def like_pattern(term: str) -> str:
    """A Spark LIKE pattern matching values that contain ``term``.

    '%' and '_' in the term stay wildcards and every other character is
    literal: backslash is Spark's escape character, so it is doubled.  ASCII
    letters are lower-cased here and in the compared values, so only A-Z fold.
    """
    folded = term.translate(str.maketrans(_UPPER, _LOWER))
    return "%" + folded.replace("\\", "\\\\") + "%"


def contains_term(column: str, term: str) -> Column:
    """Whether ``column`` contains ``term``; NULL never does."""
    folded = F.translate(F.col(column), _UPPER, _LOWER)
    return F.coalesce(folded.like(like_pattern(term)), F.lit(False))


def contact_filter(handles: DataFrame, term: str = "") -> DataFrame:
    """Handles whose identifier or typed spelling contains ``term`` (SQL LIKE
    wildcards, ASCII case folded, no escape character).  '' keeps all."""
    out = handles.select(*HANDLE_COLUMNS)
    if not term:
        return out
    return out.where(contains_term("contact_identifier", term) | contains_term("uncanonicalized_id", term))


def chat_message_stats(a: Archive) -> DataFrame:
    """Per chat: links to existing messages, those with raw text, latest raw date.

    Aggregating per chat before the membership join means the fan-out to
    members (a group chat's messages belong to every member) multiplies one
    row per chat, not one row per message, and the partial aggregation absorbs
    hot chats on the map side.
    """
    flags = a.message.select(
        "archive_id",
        "message_id",
        is_nonempty("text").cast("long").alias("has_text"),
        "date_ns",
    )
    contents = a.chat_message_join.select("archive_id", "chat_id", "message_id")
    return (
        contents.join(flags, ["archive_id", "message_id"], "inner")
        .groupBy("archive_id", "chat_id")
        .agg(
            F.count(F.lit(1)).alias("links"),
            F.sum("has_text").alias("text_links"),
            F.max("date_ns").alias("last_date"),
        )
    )


def contact_stats(a: Archive, handles: DataFrame | None = None) -> DataFrame:
    """One row per handle row: join-row message count, count of those with raw
    text (not NULL, not ''), and the greatest raw date_ns (NULL if none).

    A message in two of a contact's chats counts twice, as in the link table.
    """
    base = (handles if handles is not None else a.handle).select(*HANDLE_COLUMNS)
    members = existing_members(a, base)
    per_handle = (
        members.join(chat_message_stats(a), ["archive_id", "chat_id"], "inner")
        .groupBy(*CONTACT)
        .agg(
            F.sum("links").alias("message_count"),
            F.sum("text_links").alias("text_message_count"),
            F.max("last_date").alias("last_message_date"),
        )
    )
    return base.join(per_handle, CONTACT, "left").select(
        *HANDLE_COLUMNS,
        F.coalesce("message_count", F.lit(0)).cast("long").alias("message_count"),
        F.coalesce("text_message_count", F.lit(0)).cast("long").alias("text_message_count"),
        F.col("last_message_date"),
    )


def active_contacts(stats: DataFrame) -> DataFrame:
    """Contacts with at least one linked message."""
    return stats.where(F.col("message_count") > 0)


def rank_contacts(stats: DataFrame, limit: int | None = 50) -> DataFrame:
    """Per archive, rank = 1, 2, ... by message_count descending then
    handle_id; keep rank <= limit (None or negative keeps all)."""
    if limit is None or limit < 0:
        return number_within(stats, ["archive_id"], rank_order(), name="rank")
    return first_k_within(stats, ["archive_id"], rank_order(), limit, name="rank")


def search_contacts(a: Archive, term: str = "", limit: int | None = 50) -> DataFrame:
    """Ranked contacts matching ``term`` with their statistics, per archive."""
    matched = contact_filter(a.handle, term)
    stats = active_contacts(contact_stats(a, matched))
    ranked = rank_contacts(stats, limit)
    return ranked.select(*HANDLE_COLUMNS, *STAT_COLUMNS, "rank")


def top_contacts(a: Archive, limit: int = 50) -> DataFrame:
    """The busiest contacts of each archive by linked message count."""
    ranked = rank_contacts(active_contacts(contact_stats(a)), limit)
    return ranked.select("archive_id", "handle_id", "contact_identifier", *STAT_COLUMNS, "rank")


def contact_pick(a: Archive, term: str = "", rank: int = 1) -> DataFrame:
    """The ``rank``-th match of a search per archive (no row when out of range)."""
    return search_contacts(a, term, 50).where(F.col("rank") == rank)
