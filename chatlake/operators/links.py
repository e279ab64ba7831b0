"""Joins from contacts to messages.

A message reaches a contact only through chat membership:

    handle 1--* chat_handle_join *--1 chat 1--* chat_message_join *--1 message

Every join includes ``archive_id``, because row ids restart in every archive.
A group-chat message belongs to every member, and a message held by two of a
contact's chats is linked twice; operators that need one row per contact and
message de-duplicate the narrow keys before any wide column is joined.

Join strategies are left to Spark: small sides are broadcast only when their
measured size is under the broadcast threshold, and adaptive execution splits
skewed join partitions (one group chat can hold a large share of an archive).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatlake.model import CONTACT, Archive

_LINK_COLUMNS = ["archive_id", "handle_id", "chat_id", "message_id"]


def existing_members(a: Archive, handles: DataFrame | None = None) -> DataFrame:
    """Membership rows whose chat and handle both exist: (archive_id, chat_id, handle_id).

    ``handles`` narrows the contacts, for example to a search result.
    """
    members = a.chat_handle_join.select("archive_id", "chat_id", "handle_id")
    chats = a.chat.select("archive_id", "chat_id")
    contacts = (handles if handles is not None else a.handle).select(*CONTACT)
    return members.join(chats, ["archive_id", "chat_id"], "left_semi").join(contacts, CONTACT, "left_semi")


def existing_contents(a: Archive, messages: DataFrame | None = None, carry: Sequence[str] = ()) -> DataFrame:
    """Containment rows whose message exists: (archive_id, chat_id, message_id).

    ``messages`` narrows the messages, for example to those without text.
    ``carry`` names narrow message columns to bring along, so that they need no
    second join once each message has been copied to every member.
    """
    contents = a.chat_message_join.select("archive_id", "chat_id", "message_id")
    msgs = (messages if messages is not None else a.message).select("archive_id", "message_id", *carry)
    return contents.join(msgs, ["archive_id", "message_id"], "inner" if carry else "left_semi")


def message_contact_links(
    a: Archive, handles: DataFrame | None = None, messages: DataFrame | None = None, carry: Sequence[str] = ()
) -> DataFrame:
    """One row per (archive_id, handle_id, chat_id, message_id) where the handle
    belongs to an existing chat that holds an existing message.

    Dangling links drop out; ``message.handle_id`` plays no part.  ``carry``
    adds columns of the message.  With chosen ``handles``, contents are cut to
    their chats before any message is looked up.
    """
    members = existing_members(a, handles)
    if handles is not None:
        chats = members.select("archive_id", "chat_id").distinct()
        a = a.with_tables(chat_message_join=a.chat_message_join.join(chats, ["archive_id", "chat_id"], "left_semi"))
    contents = existing_contents(a, messages, carry)
    return contents.join(members, ["archive_id", "chat_id"], "inner").select(*_LINK_COLUMNS, *carry)


def contact_message_links(a: Archive) -> DataFrame:
    """Every handle, outer-joined through membership, chat and contents to messages.

    A handle without membership keeps one row with NULL chat and message; a
    membership to a missing chat gives NULL for both; a chat without contents,
    or a link to a missing message, gives a NULL message.

    Written as a union rather than a chain of left joins: the rows that match
    all the way come from an inner join, which adaptive execution can split on
    either side (a hot group chat's contents), and each kind of missing match
    is an anti-join of narrow key tables.
    """
    handles = a.handle.select(*CONTACT)
    memberships = a.chat_handle_join.select("archive_id", "chat_id", "handle_id").join(handles, CONTACT, "left_semi")
    chats = a.chat.select("archive_id", "chat_id")
    to_chats = memberships.join(chats, ["archive_id", "chat_id"], "left_semi")
    contents = a.chat_message_join.select("archive_id", "chat_id", "message_id")
    messages = a.message.select("archive_id", F.col("message_id").alias("found_id"))
    null_id = F.lit(None).cast("long")

    no_membership = handles.join(memberships, CONTACT, "left_anti").select(
        *CONTACT, null_id.alias("chat_id"), null_id.alias("message_id")
    )
    missing_chat = memberships.join(chats, ["archive_id", "chat_id"], "left_anti").select(
        *CONTACT, null_id.alias("chat_id"), null_id.alias("message_id")
    )
    empty_chat = to_chats.join(contents, ["archive_id", "chat_id"], "left_anti").select(
        *CONTACT, "chat_id", null_id.alias("message_id")
    )
    held = (
        to_chats.join(contents, ["archive_id", "chat_id"], "inner")
        .join(
            messages,
            (contents["archive_id"] == messages["archive_id"]) & (F.col("message_id") == F.col("found_id")),
            "left",
        )
        .select(contents["archive_id"].alias("archive_id"), "handle_id", contents["chat_id"].alias("chat_id"),
                F.col("found_id").alias("message_id"))
    )
    return no_membership.unionByName(missing_chat).unionByName(empty_chat).unionByName(held)


def message_dedup(links: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """One row per contact and message, however many of the contact's chats
    hold it, with the message columns ``carry``."""
    return distinct_links(links.select("archive_id", "handle_id", "message_id", *carry))


def distinct_links(links: DataFrame) -> DataFrame:
    """The distinct rows of ``links``, dealt out before they are compared.

    A plain ``distinct`` first collects what each task has read.  A few megabytes
    of chat contents become very many links, few of them equal, so that would
    take memory for all of them and save next to nothing.
    """
    return links.repartition(*links.columns).distinct()


def contact_select(links: DataFrame, contacts: DataFrame) -> DataFrame:
    """Rows of ``links`` whose (archive_id, handle_id) is among ``contacts``."""
    return links.join(contacts.select(*CONTACT), CONTACT, "left_semi")
