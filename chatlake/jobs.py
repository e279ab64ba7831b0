"""Ready-to-run jobs: each takes a SparkSession and the folder holding the
tables as ``<name>.parquet`` and returns the job's result as a DataFrame.

Jobs that write (exports, ingest, merges, streams) write under the session's
shared folder (see ``chatlake.session``) and return what they wrote, read back.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from chatlake.functions import dates as DT
from chatlake.model import MESSAGE_SCHEMA, load_archive, read_table
from chatlake.operators import approx as AP
from chatlake.operators import captures as CP
from chatlake.operators import identity as ID
from chatlake.operators import contacts as C
from chatlake.operators import conversations as V
from chatlake.operators import diagnostics as D
from chatlake.operators import links as K
from chatlake.operators import media as M
from chatlake.operators import threads as T
from chatlake.plans import pipelines as P
from chatlake.session import run_dir, stored
from chatlake.sinks import export as X
from chatlake.sources import catalog as G
from chatlake.sources import database_files as DF
from chatlake.sources import ingest as IN
from chatlake.streaming import jobs as S


def _archive(spark: SparkSession, data_dir: str):
    return load_archive(spark, data_dir)


def _messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "message")


# Contacts -------------------------------------------------------------------


def search_contacts(spark: SparkSession, data_dir: str, term: str = "", limit: int | None = 50) -> DataFrame:
    """Contacts matching ``term``, ranked per archive by linked message count."""
    return C.search_contacts(_archive(spark, data_dir), term, limit)


def top_contacts(spark: SparkSession, data_dir: str, limit: int = 50) -> DataFrame:
    """The busiest contacts of each archive."""
    return C.top_contacts(_archive(spark, data_dir), limit)


def contact_filter(spark: SparkSession, data_dir: str, term: str = "") -> DataFrame:
    """Handles whose identifiers contain ``term`` (SQL LIKE semantics)."""
    return C.contact_filter(read_table(spark, data_dir, "handle"), term)


def contact_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per handle: linked messages, those with raw text, last raw date."""
    return C.contact_stats(_archive(spark, data_dir))


def active_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Handles with at least one linked message."""
    return C.active_contacts(C.contact_stats(_archive(spark, data_dir)))


def contact_pick(spark: SparkSession, data_dir: str, term: str = "", rank: int = 1) -> DataFrame:
    """The ``rank``-th search match per archive."""
    return C.contact_pick(_archive(spark, data_dir), term, rank)


def contact_select(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links of each archive's busiest contact."""
    a = _archive(spark, data_dir)
    return K.message_contact_links(a, handles=C.contact_pick(a, "", 1))


# Links ----------------------------------------------------------------------


def message_contact_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per message, chat and member (inner joins)."""
    return K.message_contact_links(_archive(spark, data_dir))


def contact_message_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every handle outer-joined through to messages."""
    return K.contact_message_links(_archive(spark, data_dir))


def message_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (archive, contact, message) triples."""
    return K.message_dedup(K.message_contact_links(_archive(spark, data_dir)))


def contact_distinct_message_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per contact: link rows next to distinct messages."""
    return D.contact_distinct_message_count(K.message_contact_links(_archive(spark, data_dir)))


# Conversations --------------------------------------------------------------


def message_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw message fields per contact and message."""
    return V.message_records(_archive(spark, data_dir))


def timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each contact's distinct messages numbered by raw date."""
    return V.timeline(_archive(spark, data_dir))


def timeline_head(spark: SparkSession, data_dir: str, n: int | None = 5) -> DataFrame:
    """Each contact's earliest ``n`` messages."""
    return V.timeline(_archive(spark, data_dir), limit=n)


def sender_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """'Me' or the viewed contact, per contact and message."""
    return V.sender_label(_archive(spark, data_dir))


def conversation_extract(spark: SparkSession, data_dir: str, limit: int | None = None) -> DataFrame:
    """Every contact's ordered conversation with recovered text and labels."""
    return V.conversation_extract(_archive(spark, data_dir), None, limit)


def extraction_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per contact: messages with recovered text out of all its messages."""
    return V.extraction_coverage(V.message_facts(_archive(spark, data_dir)))


def contact_content_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per contact: conversation rows by kind, and rows sent by the owner."""
    return V.contact_content_mix(V.message_facts(_archive(spark, data_dir)))


def service_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per contact and service: conversation messages."""
    return V.service_breakdown(V.message_facts(_archive(spark, data_dir)))


def export_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The six export strings of every conversation row."""
    return V.export_rows(V.conversation_extract(_archive(spark, data_dir)))


# Message-level text, dates and labels ----------------------------------------


def plain_text_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each message's plain text stripped of white space; blank becomes NULL."""
    return D.plain_text_clean(_messages(spark, data_dir))


def rich_text_recover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readable text recovered from each marked rich-text blob."""
    return D.rich_text_recover(_messages(spark, data_dir))


def blob_utf8_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each unmarked payload blob decoded as strict UTF-8."""
    return D.blob_utf8_decode(_messages(spark, data_dir))


def message_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each message's recovered text and the column it came from."""
    return D.message_text(_messages(spark, data_dir))


def display_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each message's recovered text, or a placeholder naming its kind."""
    return V.enriched_messages(_messages(spark, data_dir)).select("archive_id", "message_id", "display_text")


def epoch_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each message's raw date as a UTC wall-time timestamp."""
    return _messages(spark, data_dir).select("archive_id", "message_id", DT.epoch_timestamp("date_ns").alias("ts"))


def readable_date(spark: SparkSession, data_dir: str, tz: str = "UTC") -> DataFrame:
    """Each message's date as 'yyyy-MM-dd HH:mm:ss' in ``tz``, or 'Unknown'."""
    return _messages(spark, data_dir).select("archive_id", "message_id", DT.readable_date("date_ns", tz).alias("readable_date"))


def payload_diagnostics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attachment flag, payload size and hex dump of small payloads per message."""
    return D.payload_diagnostics(_messages(spark, data_dir))


def export_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """A path-safe, collision-free export file name per handle."""
    return P.export_names(_archive(spark, data_dir))


# Diagnostics ----------------------------------------------------------------


def empty_text_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages whose raw text is NULL or ''."""
    return D.empty_text_filter(_messages(spark, data_dir)).select("archive_id", "message_id", "text")


def text_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where message content is stored: five counts per archive."""
    return D.text_field_profile(_messages(spark, data_dir))


def text_source_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages per archive by the column that gave their text."""
    return D.text_source_breakdown(_messages(spark, data_dir))


def placeholder_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages per archive showing text or each placeholder."""
    return D.placeholder_breakdown(_messages(spark, data_dir))


def app_bundle_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages per archive and app bundle, with recovered text and payloads."""
    return D.app_bundle_usage(_messages(spark, data_dir))


def empty_sample(spark: SparkSession, data_dir: str, limit: int = 10) -> DataFrame:
    """Per contact, the earliest links to messages without raw text."""
    return D.empty_sample(_archive(spark, data_dir), limit)


def empty_message_report(spark: SparkSession, data_dir: str, limit: int = 10) -> DataFrame:
    """Per contact, diagnostics of its earliest messages without raw text."""
    return D.empty_message_report(_archive(spark, data_dir), None, limit)


def contact_analysis(spark: SparkSession, data_dir: str, term: str = "") -> DataFrame:
    """Counts, coverage and text-less sample of each archive's best match."""
    return P.contact_analysis(_archive(spark, data_dir), term)


def dangling_link_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per archive, links to missing rows and messages no chat holds."""
    return D.dangling_link_report(_archive(spark, data_dir))


def orphan_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages no existing chat holds, with their display text."""
    return D.orphan_messages(_archive(spark, data_dir))


def date_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per archive, missing, zero and unknown dates and the range of the rest."""
    return D.date_quality_profile(_messages(spark, data_dir))


def late_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages dated more than a day before an earlier-written message."""
    return D.late_messages(_messages(spark, data_dir))


def chat_membership_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per chat, style, existing members and existing messages."""
    return D.chat_membership_profile(_archive(spark, data_dir))


# Catalog --------------------------------------------------------------------


def archive_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status and message count of every listed archive."""
    return G.archive_check(_archive(spark, data_dir))


def archive_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Declared message columns of each readable archive."""
    return G.archive_schema(_archive(spark, data_dir))


def message_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages of each readable archive."""
    return G.message_total(_archive(spark, data_dir))


def debug_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per readable archive: messages, declared columns and text-field counts."""
    return D.debug_profile(_archive(spark, data_dir))


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which message columns readable archives declare, and their type variants."""
    return G.schema_drift_report(_archive(spark, data_dir))


# Threads and search ----------------------------------------------------------


def chat_transcript(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every chat's messages in order, each once, with its true author."""
    return T.chat_transcript(_archive(spark, data_dir))


def reply_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per chat and sender: replies, median and longest delay."""
    return T.reply_times(_archive(spark, data_dir))


def reaction_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reactions still standing on each message."""
    return T.reaction_summary(_messages(spark, data_dir))


def conversation_sessions(spark: SparkSession, data_dir: str, gap_hours: float = 8) -> DataFrame:
    """Every chat split into conversations wherever it was silent for longer than ``gap_hours``."""
    return T.conversation_sessions(_archive(spark, data_dir), gap_hours)


def reply_threads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every message that was answered directly, followed by its replies in order."""
    return T.reply_threads(_archive(spark, data_dir), read_table(spark, data_dir, "message_replies"))


def message_search(spark: SparkSession, data_dir: str, term: str = "station") -> DataFrame:
    """Messages whose recovered text contains ``term``, once per device."""
    return T.message_search(_archive(spark, data_dir), term)


def database_file_extract(spark: SparkSession, data_dir: str, report: str | None = None) -> DataFrame:
    """Every contact's conversation, straight from the bytes of database files.

    Why a file could not be read is written to the folder ``report``, one row
    ``(archive_id, reason)`` per such file; by default to a new folder under the
    shared one, which the log names.
    """
    a, unreadable = DF.read_database_files(spark.read.parquet(f"{data_dir}/database_files.parquet"))
    report = report or run_dir(spark, "unreadable-database-files")
    unreadable.write.parquet(report)
    if count := spark.read.parquet(report).count():
        logging.getLogger(__name__).warning("%d database files could not be read; see %s", count, report)
    columns = list(V.CONVERSATION_COLUMNS)
    columns.insert(columns.index("display_text"), "source")
    return V.conversation_extract(a).select(*columns)


# Exports --------------------------------------------------------------------


def csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every contact's conversation as its own CSV; return the records read back."""
    out = run_dir(spark, "csv_export")
    X.write_contact_csvs(P.csv_rows(_archive(spark, data_dir)), out)
    return X.read_contact_csvs(spark, out)


def search_and_export(
    spark: SparkSession, data_dir: str, term: str = "", pick: int = 1, limit: int | None = None
) -> DataFrame:
    """Export the ``pick``-th match of ``term`` per archive as CSV; return the records read back."""
    out = run_dir(spark, "search_and_export")
    X.write_contact_csvs(P.picked_csv_rows(_archive(spark, data_dir), term, pick, limit), out)
    return X.read_contact_csvs(spark, out)


def conversation_table_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all contacts' export rows as one dataset; return it read back."""
    out = run_dir(spark, "conversation_table_export")
    X.write_conversation_table(V.export_rows(V.conversation_extract(_archive(spark, data_dir))), out)
    return X.read_conversation_table(spark, out)


def chat_json_export(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Write whole chats as JSON records to the new folder ``out`` (by default
    below the shared one); return the records read back."""
    out = out or run_dir(spark, "chat_json_export")
    more = (read_table(spark, data_dir, name) for name in ("message_replies", "attachment", "message_attachment_join"))
    records = T.chat_records(_archive(spark, data_dir), *more)
    X.write_chat_json(records, out)
    return X.read_chat_json(spark, out, records.schema)


def attachment_extract(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Find the file of every attachment in the phone backups, and write each
    distinct file once to the new folder ``out`` (by default below the shared one)."""
    attachments, attached, files = (read_table(spark, data_dir, name) for name in ("attachment", "message_attachment_join", "backup_files"))
    found = stored(M.attachment_files(_archive(spark, data_dir), attachments, attached, M.backup_digests(files)), "attachments")
    M.write_distinct_files(found, files, out or run_dir(spark, "attachment_extract"))
    return found.drop("file_id")


# Captures across one device --------------------------------------------------


def capture_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readable captures per device in time order with message counts."""
    return CP.capture_catalog(_archive(spark, data_dir))


def snapshot_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all captures of each device into one table keyed by (device_id, guid),
    write it, and return it read back."""
    out = run_dir(spark, "snapshot_merge")
    merged = CP.snapshot_merge(_archive(spark, data_dir))
    merged.write.mode("errorifexists").parquet(out)
    return spark.read.schema(merged.schema).parquet(out)


def snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages added, removed, changed and newly read between consecutive captures."""
    return CP.snapshot_diff(_archive(spark, data_dir))


def device_conversation_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each device contact's conversation over all captures merged."""
    return CP.device_conversation_extract(_archive(spark, data_dir))


def identifier_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per contact identifier: handles, archives, devices and distinct messages."""
    return CP.identifier_rollup(_archive(spark, data_dir))


def handle_identity_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Handles of all archives grouped into the same contact through shared identifiers."""
    return ID.handle_identity_components(read_table(spark, data_dir, "handle"))


# Approximate aggregates ------------------------------------------------------


def approx_distinct_identifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct contact identifiers per archive."""
    return AP.approx_distinct_identifiers(read_table(spark, data_dir, "handle"))


def approx_contact_volume_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quantiles of active contacts' message counts per archive."""
    return AP.approx_contact_volume_quantiles(_archive(spark, data_dir))


def approx_top_contacts(spark: SparkSession, data_dir: str, limit: int = 50) -> DataFrame:
    """Heaviest contacts per archive with bounded count error."""
    return AP.approx_top_contacts(_archive(spark, data_dir), limit)


# Ingest ----------------------------------------------------------------------


def archive_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every readable archive into a new store; report rows per archive and table."""
    return IN.archive_ingest(spark, _archive(spark, data_dir), run_dir(spark, "archive_store"))


def archive_ingest_incremental(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Load archives not yet committed to ``store`` (a new store by default)."""
    target = store or run_dir(spark, "archive_store")
    return IN.archive_ingest_incremental(spark, _archive(spark, data_dir), target)


def contact_erasure(spark: SparkSession, data_dir: str, identifier: str | None = None, store: str | None = None) -> DataFrame:
    """Erase the person whom ``identifier`` names (by default the one with most
    handles) and report erased and kept rows per archive and table.

    Archives that know the person are written anew to ``store``, a new one by default.
    """
    return P.erase_contact(spark, _archive(spark, data_dir), store or run_dir(spark, "erased_archives"), identifier)


# Streaming -------------------------------------------------------------------


def _stream_dirs(spark: SparkSession, name: str, progress: str | None) -> tuple[str, str]:
    """Output and checkpoint folders: below ``progress``, which a later call may
    name again to go on from there, or below a new folder."""
    base = progress or run_dir(spark, name)
    return f"{base}/out", f"{base}/checkpoint"


def _message_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The message table in ``data_dir``, one file or a folder of them, as a stream."""
    # A file source needs a folder or a pattern; this pattern matches either form of the table.
    return S.message_stream(spark, f"{data_dir}/message.parque[t]")


def message_stream_ingest(spark: SparkSession, data_dir: str, progress: str | None = None) -> DataFrame:
    """Stream the message table into a store; return the store read back."""
    out, ckpt = _stream_dirs(spark, "message_stream_ingest", progress)
    S.run_until_caught_up(S.start_message_ingest(_message_stream(spark, data_dir), out, ckpt))
    return spark.read.parquet(out).select(*[f.name for f in MESSAGE_SCHEMA.fields])


def streaming_message_enrich(spark: SparkSession, data_dir: str, progress: str | None = None) -> DataFrame:
    """Stream messages, enrich each, and return the written rows."""
    out, ckpt = _stream_dirs(spark, "streaming_message_enrich", progress)
    S.run_until_caught_up(S.start_message_enrich(_message_stream(spark, data_dir), out, ckpt))
    return spark.read.parquet(out)


def streaming_contact_stats(spark: SparkSession, data_dir: str, progress: str | None = None) -> DataFrame:
    """Stream messages against static links; return the contact statistics table."""
    out, ckpt = _stream_dirs(spark, "streaming_contact_stats", progress)
    stream = _message_stream(spark, data_dir)
    a = _archive(spark, data_dir)
    S.run_until_caught_up(S.start_contact_stats(stream, a, out, ckpt))
    return S.read_contact_stats(spark, a, out)


def streaming_daily_volume(spark: SparkSession, data_dir: str, progress: str | None = None) -> DataFrame:
    """Stream messages; return messages per archive and day."""
    out, ckpt = _stream_dirs(spark, "streaming_daily_volume", progress)
    S.run_until_caught_up(S.start_daily_volume(_message_stream(spark, data_dir), out, ckpt))
    return S.read_daily_volume(spark, out)


def streaming_windowed_volume(spark: SparkSession, data_dir: str, progress: str | None = None) -> DataFrame:
    """Stream messages; return the hourly windows finalised by the watermark."""
    out, ckpt = _stream_dirs(spark, "streaming_windowed_volume", progress)
    S.run_until_caught_up(S.start_windowed_volume(_message_stream(spark, data_dir), out, ckpt))
    return spark.read.parquet(out)
