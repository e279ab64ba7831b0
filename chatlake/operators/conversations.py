"""Per-contact conversations: de-duplicated, ordered, with recovered text.

Text recovery runs once per message, before the fan-out to contacts, and
ordering runs on narrow key rows; wide columns are joined last.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatlake.functions import labels as L
from chatlake.functions.dates import readable_date
from chatlake.functions.text import DEFAULT_CANDIDATES, display_text, message_kind, with_message_text
from chatlake.model import CONTACT, Archive
from chatlake.operators.links import message_contact_links, message_dedup
from chatlake.plans.ordering import first_k_within, number_within
from chatlake.session import stored


#: Older databases keep some texts in a body column, which comes right after text.
CANDIDATES_WITH_BODY = ("text", "body", "attributed_body", "payload_data")


def timeline_order() -> list:
    return [F.col("date_ns").asc_nulls_first(), F.col("message_id").asc()]


RECORD_COLUMNS = [
    "text",
    "attributed_body",
    "payload_data",
    "date_ns",
    "date_read",
    "date_delivered",
    "is_from_me",
    "service",
    "account",
    "subject",
    "cache_has_attachments",
    "balloon_bundle_id",
    "associated_message_type",
    "message_summary_info",
]

CONVERSATION_COLUMNS = [
    "archive_id",
    "handle_id",
    "seq",
    "message_id",
    "date_ns",
    "readable_date",
    "sender",
    "extracted_text",
    "display_text",
    "service",
    "is_from_me",
    "cache_has_attachments",
    "balloon_bundle_id",
]


def add_enrichment(df: DataFrame, tz: str = "UTC", keep_blobs: bool = False) -> DataFrame:
    """Add recovered text, its source, display text, kind and readable date to
    rows that carry the message columns; the blobs are dropped unless kept."""
    out = with_message_text(df, CANDIDATES_WITH_BODY if "body" in df.columns else DEFAULT_CANDIDATES).select(
        "*",
        display_text().alias("display_text"),
        message_kind().alias("kind"),
        readable_date("date_ns", tz).alias("readable_date"),
    )
    return out if keep_blobs else out.drop("attributed_body", "payload_data", "text", "body")


def enriched_messages(messages: DataFrame, tz: str = "UTC", carry: Sequence[str] = ()) -> DataFrame:
    """Each message with recovered text, its source, display text, kind and
    readable date, and the further columns ``carry``; the blobs are dropped here,
    before any fan-out."""
    base = messages.select(
        "archive_id",
        "message_id",
        "text",
        *(["body"] if "body" in messages.columns else []),
        "attributed_body",
        "payload_data",
        "date_ns",
        "is_from_me",
        "service",
        "cache_has_attachments",
        "balloon_bundle_id",
        "associated_message_type",
        *carry,
    )
    return add_enrichment(base, tz)


def contact_messages(
    a: Archive, contacts: DataFrame | None = None, carry: Sequence[str] = (), messages: DataFrame | None = None
) -> DataFrame:
    """Distinct (archive_id, handle_id, message_id) reached through links,
    optionally for a chosen set of contacts only, with the columns ``carry`` of
    ``messages`` (the archive's own by default)."""
    return message_dedup(message_contact_links(a, contacts, messages, carry), carry)


def message_records(a: Archive) -> DataFrame:
    """Raw message fields with the viewed contact's identifiers, per contact and message."""
    pairs = contact_messages(a)
    msgs = a.message.select("archive_id", "message_id", *RECORD_COLUMNS)
    ids = a.handle.select(*CONTACT, "contact_identifier", "uncanonicalized_id")
    return (
        pairs.join(msgs, ["archive_id", "message_id"], "inner")
        .join(ids, CONTACT, "inner")
        .select(*CONTACT, "message_id", *RECORD_COLUMNS, "contact_identifier", "uncanonicalized_id")
    )


def _numbered(rows: DataFrame, limit: int | None) -> DataFrame:
    if limit is not None and limit > 0:
        return first_k_within(rows, CONTACT, timeline_order(), limit)
    return number_within(rows, CONTACT, timeline_order())


def timeline(a: Archive, contacts: DataFrame | None = None, limit: int | None = None) -> DataFrame:
    """Each contact's distinct messages numbered by raw date (NULL first), then id.

    ``limit`` keeps the earliest messages per contact; None, 0 or negative keeps all.
    """
    rows = contact_messages(a, contacts, ["date_ns"])
    return _numbered(rows, limit).select(*CONTACT, "message_id", "date_ns", "seq")


def sender_label(a: Archive) -> DataFrame:
    """'Me' or the viewed contact's identifier, per contact and message."""
    ids = a.handle.select(*CONTACT, "contact_identifier")
    return (
        contact_messages(a, carry=["is_from_me"])
        .join(ids, CONTACT, "inner")
        .select(*CONTACT, "message_id", L.sender().alias("sender"))
    )


FACTS = ["kind", "service", "is_from_me"]


def message_facts(a: Archive, contacts: DataFrame | None = None) -> DataFrame:
    """One row per contact and distinct message with what the summaries below
    count: the message's kind, service and owner flag.  Texts are recovered
    once per message and stay behind."""
    if contacts is None:
        return contact_messages(a, None, FACTS, enriched_messages(a.message))
    chosen = stored(contact_messages(a, contacts), "chosen-messages")
    facts = enriched_messages(named_messages(a.message, chosen)).select("archive_id", "message_id", *FACTS)
    return chosen.join(facts, ["archive_id", "message_id"])


def named_messages(messages: DataFrame, rows: DataFrame) -> DataFrame:
    """The messages that ``rows`` name, so that no other text is recovered."""
    keys = ["archive_id", "message_id"]
    return messages.join(rows.select(*keys), keys, "left_semi")


def conversation_extract(
    a: Archive, contacts: DataFrame | None = None, limit: int | None = None, tz: str = "UTC"
) -> DataFrame:
    """Every chosen contact's ordered conversation (all contacts by default).

    Numbering runs on narrow (contact, message, date) rows; the recovered
    text and labels are joined afterwards, once per numbered row.  Where
    messages have a ``body`` column, ``source`` names the column that gave each text.
    """
    numbered = timeline(a, contacts, limit).drop("date_ns")
    ids = a.handle.select(*CONTACT, "contact_identifier")
    messages = a.message if contacts is None and not limit else named_messages(a.message, numbered)
    out = (
        numbered.join(enriched_messages(messages, tz), ["archive_id", "message_id"], "inner")
        .join(ids, CONTACT, "inner")
        .withColumn("sender", L.sender())
    )
    return out.select(*CONVERSATION_COLUMNS, *(["source"] if "body" in a.message.columns else []))


def extraction_coverage(rows: DataFrame) -> DataFrame:
    """Per contact: conversation messages with recovered text, and all of them."""
    return rows.groupBy(*CONTACT).agg(
        F.count_if(F.col("kind") == "text").alias("with_text"), F.count(F.lit(1)).alias("messages")
    )


def export_rows(conversation: DataFrame) -> DataFrame:
    """The six export strings of each conversation row, with its contact and seq."""
    return conversation.select(
        *CONTACT,
        "seq",
        F.col("readable_date").alias("date"),
        F.col("sender"),
        F.col("display_text").alias("message"),
        L.export_service().alias("service"),
        L.export_has_attachments().alias("has_attachments"),
        L.export_message_type().alias("message_type"),
    )


def contact_content_mix(rows: DataFrame) -> DataFrame:
    """Per contact, conversation rows of each kind and those sent by the owner."""
    def count_kind(kind: str):
        return F.count_if(F.col("kind") == kind).cast("long")

    return rows.groupBy(*CONTACT).agg(
        count_kind("text").alias("text"),
        count_kind("attachment").alias("attachment"),
        count_kind("app").alias("app"),
        count_kind("reaction").alias("reaction"),
        count_kind("none").alias("no_content"),
        F.count_if(F.coalesce(F.col("is_from_me") != 0, F.lit(False))).cast("long").alias("from_me"),
    )


def service_breakdown(rows: DataFrame) -> DataFrame:
    """Per contact and export service, the number of conversation messages."""
    return rows.groupBy(*CONTACT, L.export_service().alias("service")).agg(
        F.count(F.lit(1)).alias("messages")
    )
