"""Which rows go when one person is erased from all archives.

The person is every handle linked to an identifier, over all archives, through
shared identifiers or typed spellings.  With them go the chats in which nobody
else is a member, the messages they wrote, the messages that only erased chats
hold, reactions to any of those, and the links that name an erased row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatlake.functions.text import is_nonzero
from chatlake.model import CONTACT, TABLE_KEYS, Archive
from chatlake.operators.identity import handle_identity_components
from chatlake.operators.links import existing_members
from chatlake.operators.threads import reacting_messages
from chatlake.session import stored

CHAT = ["archive_id", "chat_id"]
MESSAGE = ["archive_id", "message_id"]


def commonest_identifier(handles: DataFrame) -> str | None:
    """The identifier with the most handles, the first in order of code points on a tie."""
    counts = handles.where("contact_identifier IS NOT NULL").groupBy("contact_identifier").count()
    first = counts.orderBy(F.desc("count"), "contact_identifier").first()
    return first and first.contact_identifier


def handles_of_person(handles: DataFrame, identifier: str) -> DataFrame:
    """``(archive_id, handle_id)`` of the person whom ``identifier`` names."""
    components = handle_identity_components(handles)
    component = ["component_archive_id", "component_handle_id"]
    named = handles.where(F.col("contact_identifier") == identifier).select(*CONTACT)
    person = components.join(named, CONTACT, "left_semi").select(*component).distinct()
    return components.join(person, component, "left_semi").select(*CONTACT)


def erased_chats(a: Archive, person: DataFrame) -> DataFrame:
    """Chats with members, all of whom are ``person``."""
    members = existing_members(a)
    others = members.join(person, CONTACT, "left_anti")
    return members.join(person, CONTACT, "left_semi").select(*CHAT).distinct().join(others, CHAT, "left_anti")


def erased_messages(a: Archive, person: DataFrame, chats: DataFrame) -> DataFrame:
    """Messages that ``person`` wrote or only ``chats`` hold, and all reactions to
    them.  Reactions to reactions take one more pass for each step between them."""
    written = a.message.where(~is_nonzero("is_from_me")).join(person, CONTACT, "left_semi").select(*MESSAGE)
    kept_chats = a.chat.select(*CHAT).join(chats, CHAT, "left_anti")
    held = a.chat_message_join.select(*CHAT, "message_id")
    lost = held.join(chats, CHAT, "left_semi").select(*MESSAGE)
    lost = lost.join(held.join(kept_chats, CHAT, "left_semi"), MESSAGE, "left_anti")
    found = latest = stored(written.unionByName(lost).distinct(), "erased-messages")
    reactions = stored(reacting_messages(a.message).select(*MESSAGE, "target"), "reactions")
    guids = a.message.select(*MESSAGE, F.col("guid").alias("target"))
    while not latest.isEmpty():
        targets = guids.join(latest, MESSAGE, "left_semi").select("archive_id", "target")
        answers = reactions.join(targets, ["archive_id", "target"], "left_semi").select(*MESSAGE)
        latest = stored(answers.distinct().join(found, MESSAGE, "left_anti"), "erased-reactions")
        found = found.unionByName(latest)
    return found


def without_person(a: Archive, person: DataFrame) -> dict[str, DataFrame]:
    """The five tables of the archives that know ``person``, without the rows to
    erase; all other rows are as they were."""
    known = person.select("archive_id").distinct()
    tables = {name: getattr(a, name).join(known, "archive_id", "left_semi") for name in TABLE_KEYS}
    here = Archive(**tables)
    chats = stored(erased_chats(here, person), "erased-chats")
    gone = ((person, CONTACT), (chats, CHAT), (erased_messages(here, person, chats), MESSAGE))

    def kept(table: str) -> DataFrame:
        rows = tables[table]
        for erased, key in gone:
            if set(key) <= set(TABLE_KEYS[table]):
                rows = rows.join(erased, key, "left_anti")
        return rows.select(*getattr(a, table).columns)

    return {table: kept(table) for table in TABLE_KEYS}
