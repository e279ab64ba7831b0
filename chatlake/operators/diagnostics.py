"""Diagnostics of where message content is stored and why some messages show
no text, plus data-quality reports over links and dates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatlake.functions import labels as L
from chatlake.functions.dates import epoch_timestamp, is_unknown_date, ONE_DAY_NS
from chatlake.functions.text import clean_plain_text, is_nonempty, rich_text, unmarked_blob_text, with_message_text
from chatlake.model import CONTACT, Archive
from chatlake.operators.conversations import enriched_messages, named_messages
from chatlake.operators.links import existing_contents, message_contact_links
from chatlake.plans.ordering import first_k_within, running_max_before
from chatlake.session import stored
from chatlake.sources.catalog import ok_archives


def empty_sample_order() -> list:
    return [F.col("date_ns").asc_nulls_first(), F.col("message_id").asc(), F.col("chat_id").asc()]


def _count_if(cond) -> F.Column:
    return F.count_if(F.coalesce(cond, F.lit(False))).cast("long")


def empty_text_filter(messages: DataFrame) -> DataFrame:
    """Messages whose raw text is NULL or exactly ''; white space is not empty.

    Written as a plain predicate so that it reaches the Parquet scan."""
    return messages.where(F.col("text").isNull() | (F.col("text") == ""))


def text_field_profile(messages: DataFrame) -> DataFrame:
    """Five counts per archive over the raw message columns, in one scan."""
    return messages.groupBy("archive_id").agg(*_profile_counts())


def _profile_counts():
    return [
        _count_if(is_nonempty("text")).alias("non_empty_text"),
        _count_if(F.col("text").isNull()).alias("null_text"),
        _count_if(F.col("text") == "").alias("empty_text"),
        _count_if(F.col("attributed_body").isNotNull()).alias("rich_blob"),
        _count_if(F.col("payload_data").isNotNull()).alias("payload"),
    ]


def debug_profile(a: Archive) -> DataFrame:
    """Per readable archive: message count, declared columns, text-field counts."""
    ok = ok_archives(a.archive_files).select("archive_id")
    profile = a.message.groupBy("archive_id").agg(F.count(F.lit(1)).alias("message_count"), *_profile_counts())
    declared = a.message_columns.groupBy("archive_id").agg(F.count(F.lit(1)).alias("declared_columns"))
    counts = ["non_empty_text", "null_text", "empty_text", "rich_blob", "payload"]
    return (
        ok.join(profile, "archive_id", "left")
        .join(declared, "archive_id", "left")
        .select(
            "archive_id",
            F.coalesce("message_count", F.lit(0)).cast("long").alias("message_count"),
            F.coalesce("declared_columns", F.lit(0)).cast("long").alias("declared_columns"),
            *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in counts],
        )
    )


def plain_text_clean(messages: DataFrame) -> DataFrame:
    return messages.select("archive_id", "message_id", clean_plain_text("text").alias("clean_text"))


def rich_text_recover(messages: DataFrame) -> DataFrame:
    return messages.select("archive_id", "message_id", rich_text("attributed_body").alias("rich_text"))


def blob_utf8_decode(messages: DataFrame) -> DataFrame:
    return messages.select("archive_id", "message_id", unmarked_blob_text("payload_data").alias("decoded_text"))


def message_text(messages: DataFrame) -> DataFrame:
    return with_message_text(
        messages.select("archive_id", "message_id", "text", "attributed_body", "payload_data")
    ).select("archive_id", "message_id", "extracted_text", "source")


def payload_diagnostics(messages: DataFrame) -> DataFrame:
    return messages.select(
        "archive_id",
        "message_id",
        F.coalesce(F.col("cache_has_attachments") != 0, F.lit(False)).alias("has_attachments"),
        L.payload_length().alias("payload_length"),
        L.payload_hex().alias("payload_hex"),
    )


def text_source_breakdown(messages: DataFrame) -> DataFrame:
    """Per archive, messages by the candidate column that gave their text."""
    return (
        enriched_messages(messages)
        .groupBy("archive_id", "source")
        .agg(F.count(F.lit(1)).alias("messages"))
    )


def placeholder_breakdown(messages: DataFrame) -> DataFrame:
    """Per archive, messages showing text and each placeholder kind."""
    return (
        enriched_messages(messages)
        .groupBy("archive_id", "kind")
        .agg(F.count(F.lit(1)).alias("messages"))
    )


def app_bundle_usage(messages: DataFrame) -> DataFrame:
    """Per archive and app bundle: messages, those with recovered text, with payload."""
    apps = messages.where(is_nonempty("balloon_bundle_id"))
    with_text = with_message_text(
        apps.select("archive_id", "balloon_bundle_id", "text", "attributed_body", "payload_data")
    )
    return with_text.groupBy("archive_id", "balloon_bundle_id").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count("extracted_text").alias("with_text"),
        F.count("payload_data").alias("with_payload"),
    )


def empty_links(a: Archive, contacts: DataFrame | None = None) -> DataFrame:
    """Links (not de-duplicated) to messages without raw text, with their date.

    The empty-text predicate is applied to the message scan, so only text-less
    messages are joined to chats and members."""
    links = message_contact_links(a, contacts, empty_text_filter(a.message), ["date_ns"])
    return links.select(*CONTACT, "chat_id", "message_id", "date_ns")


def empty_sample(a: Archive, limit: int = 10, contacts: DataFrame | None = None) -> DataFrame:
    """Per contact, the earliest ``limit`` links to text-less messages."""
    ranked = first_k_within(empty_links(a, contacts), CONTACT, empty_sample_order(), limit)
    return ranked.select(*CONTACT, "seq", "chat_id", "message_id", "date_ns")


def empty_message_report(a: Archive, contacts: DataFrame | None = None, limit: int = 10) -> DataFrame:
    """Per sampled text-less message: flags, raw fields, payload size and hex.

    The per-contact top-k runs on narrow rows; raw fields are joined after,
    and are read of text-less messages only."""
    sample = empty_sample(a, limit, contacts)
    raw = empty_text_filter(a.message).select(
        "archive_id",
        "message_id",
        F.coalesce(F.col("cache_has_attachments") != 0, F.lit(False)).alias("has_attachments"),
        "balloon_bundle_id",
        "associated_message_type",
        "service",
        "text",
        "attributed_body",
        L.payload_length().alias("payload_length"),
        L.payload_hex().alias("payload_hex"),
    )
    return sample.join(raw, ["archive_id", "message_id"], "inner").select(
        *CONTACT,
        "seq",
        "chat_id",
        "message_id",
        "date_ns",
        "has_attachments",
        "balloon_bundle_id",
        "associated_message_type",
        "service",
        "text",
        "attributed_body",
        "payload_length",
        "payload_hex",
    )


def dangling_link_report(a: Archive) -> DataFrame:
    """Per archive, membership and containment rows that point at missing rows,
    and messages that no existing chat holds."""
    chats = a.chat.select("archive_id", "chat_id")
    handles = a.handle.select(*CONTACT)
    msgs = a.message.select("archive_id", "message_id")
    chj = a.chat_handle_join.select("archive_id", "chat_id", "handle_id")
    cmj = a.chat_message_join.select("archive_id", "chat_id", "message_id")

    def per_archive(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy("archive_id").agg(F.count(F.lit(1)).alias(name))

    parts = [
        per_archive(chj.join(chats, ["archive_id", "chat_id"], "left_anti"), "membership_missing_chat"),
        per_archive(chj.join(handles, CONTACT, "left_anti"), "membership_missing_handle"),
        per_archive(cmj.join(chats, ["archive_id", "chat_id"], "left_anti"), "content_missing_chat"),
        per_archive(cmj.join(msgs, ["archive_id", "message_id"], "left_anti"), "content_missing_message"),
        per_archive(orphan_keys(a), "messages_without_chat"),
    ]
    archives = (
        handles.select("archive_id")
        .union(chats.select("archive_id"))
        .union(chj.select("archive_id"))
        .union(cmj.select("archive_id"))
        .union(msgs.select("archive_id"))
        .distinct()
    )
    out = archives
    for p in parts:
        out = out.join(p, "archive_id", "left")
    names = [
        "membership_missing_chat",
        "membership_missing_handle",
        "content_missing_chat",
        "content_missing_message",
        "messages_without_chat",
    ]
    return out.select("archive_id", *[F.coalesce(n, F.lit(0)).cast("long").alias(n) for n in names])


def orphan_keys(a: Archive) -> DataFrame:
    """(archive_id, message_id) of messages no existing chat holds."""
    held = a.chat_message_join.select("archive_id", "chat_id", "message_id").join(
        a.chat.select("archive_id", "chat_id"), ["archive_id", "chat_id"], "left_semi"
    )
    return a.message.select("archive_id", "message_id").join(
        held.select("archive_id", "message_id"), ["archive_id", "message_id"], "left_anti"
    )


def orphan_messages(a: Archive) -> DataFrame:
    """Messages no existing chat holds, with raw date and display text.

    Their keys are found and written first, so that Spark knows how few they
    are when it joins texts and blobs to them."""
    orphans = named_messages(a.message, stored(orphan_keys(a), "orphans"))
    return enriched_messages(orphans).select("archive_id", "message_id", "date_ns", "display_text")


def date_quality_profile(messages: DataFrame) -> DataFrame:
    """Per archive: missing, zero and unknown dates, and the range of the others."""
    known_ts = F.when(~is_unknown_date("date_ns"), epoch_timestamp("date_ns"))
    return (
        messages.select("archive_id", "date_ns", known_ts.alias("ts"))
        .groupBy("archive_id")
        .agg(
            F.count(F.lit(1)).alias("messages"),
            _count_if(F.col("date_ns").isNull()).alias("null_dates"),
            _count_if(F.col("date_ns") == 0).alias("zero_dates"),
            _count_if(F.col("ts").isNull()).alias("unknown_dates"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
        )
    )


def late_messages(messages: DataFrame) -> DataFrame:
    """Messages dated more than a day before a message with a smaller id.

    prior_max is a running maximum in id order within each archive; it is
    computed over ordered slices so that a hot archive is not one task."""
    dated = messages.select(
        "archive_id",
        "message_id",
        "date_ns",
        F.when((F.col("date_ns").isNotNull()) & (F.col("date_ns") != 0), F.col("date_ns")).alias("__d"),
    )
    scanned = running_max_before(dated, ["archive_id"], [F.col("message_id").asc()], "__d", "prior_max")
    lag = F.col("prior_max") - F.col("date_ns")
    return scanned.where(F.col("__d").isNotNull() & (lag > F.lit(ONE_DAY_NS))).select(
        "archive_id", "message_id", "date_ns", "prior_max", lag.alias("lag_ns")
    )


def contact_distinct_message_count(links: DataFrame) -> DataFrame:
    """Per contact: link rows and distinct messages, in two partial aggregations."""
    per_message = links.groupBy(*CONTACT, "message_id").agg(F.count(F.lit(1)).alias("n"))
    return per_message.groupBy(*CONTACT).agg(
        F.sum("n").cast("long").alias("link_rows"), F.count(F.lit(1)).alias("messages")
    )


def chat_membership_profile(a: Archive) -> DataFrame:
    """Per chat: style, display name, existing members and existing messages."""
    members = (
        a.chat_handle_join.select("archive_id", "chat_id", "handle_id")
        .join(a.handle.select(*CONTACT), CONTACT, "left_semi")
        .groupBy("archive_id", "chat_id")
        .agg(F.count(F.lit(1)).alias("members"))
    )
    contents = (
        existing_contents(a).groupBy("archive_id", "chat_id").agg(F.count(F.lit(1)).alias("messages"))
    )
    return (
        a.chat.select("archive_id", "chat_id", "style", "display_name")
        .join(members, ["archive_id", "chat_id"], "left")
        .join(contents, ["archive_id", "chat_id"], "left")
        .select(
            "archive_id",
            "chat_id",
            "style",
            "display_name",
            F.coalesce("members", F.lit(0)).cast("long").alias("members"),
            F.coalesce("messages", F.lit(0)).cast("long").alias("messages"),
        )
    )
