"""Reference SQL (DuckDB) for conversation queries and per-message rules."""

from chatlake.functions import sql_fragments as Q

_PAIRS = f"SELECT DISTINCT archive_id, handle_id, message_id FROM ({Q.LINKS})"

_TIMELINE = f"""
SELECT p.archive_id, p.handle_id, p.message_id, m.date_ns,
  (row_number() OVER (PARTITION BY p.archive_id, p.handle_id
                      ORDER BY m.date_ns ASC NULLS FIRST, p.message_id))::INTEGER AS seq
FROM ({_PAIRS}) p JOIN message m ON m.archive_id = p.archive_id AND m.message_id = p.message_id
"""

TIMELINE = _TIMELINE

TIMELINE_HEAD = f"SELECT * FROM ({_TIMELINE}) WHERE seq <= 5"

MESSAGE_RECORDS = f"""
SELECT p.archive_id, p.handle_id, p.message_id, m.text, m.attributed_body, m.payload_data, m.date_ns,
  m.date_read, m.date_delivered, m.is_from_me, m.service, m.account, m.subject, m.cache_has_attachments,
  m.balloon_bundle_id, m.associated_message_type, m.message_summary_info,
  h.contact_identifier, h.uncanonicalized_id
FROM ({_PAIRS}) p
JOIN message m ON m.archive_id = p.archive_id AND m.message_id = p.message_id
JOIN handle h ON h.archive_id = p.archive_id AND h.handle_id = p.handle_id
"""

SENDER_LABEL = f"""
SELECT p.archive_id, p.handle_id, p.message_id, {Q.sender()} AS sender
FROM ({_PAIRS}) p
JOIN message m ON m.archive_id = p.archive_id AND m.message_id = p.message_id
JOIN handle h ON h.archive_id = p.archive_id AND h.handle_id = p.handle_id
"""

# One row per message with its recovered text and labels.
_ENRICHED = f"""
SELECT m.*, {Q.extracted_text()} AS extracted_text, {Q.text_source()} AS source,
  {Q.readable_date('m.date_ns')} AS readable_date
FROM message m
"""

_ENRICHED_FULL = f"""
SELECT e.*, coalesce(e.extracted_text, {Q.placeholder('e')}) AS display_text, {Q.kind('e.extracted_text', 'e')} AS kind
FROM ({_ENRICHED}) e
"""

CONVERSATION_EXTRACT = f"""
SELECT t.archive_id, t.handle_id, t.seq, t.message_id, e.date_ns, e.readable_date,
  {Q.sender('e')} AS sender, e.extracted_text, e.display_text, e.service, e.is_from_me,
  e.cache_has_attachments, e.balloon_bundle_id
FROM ({_TIMELINE}) t
JOIN ({_ENRICHED_FULL}) e ON e.archive_id = t.archive_id AND e.message_id = t.message_id
JOIN handle h ON h.archive_id = t.archive_id AND h.handle_id = t.handle_id
"""

_CONVERSATION_FULL = f"""
SELECT t.archive_id, t.handle_id, t.seq, e.*  EXCLUDE (archive_id, handle_id, message_id), t.message_id,
  {Q.sender('e')} AS sender
FROM ({_TIMELINE}) t
JOIN ({_ENRICHED_FULL}) e ON e.archive_id = t.archive_id AND e.message_id = t.message_id
JOIN handle h ON h.archive_id = t.archive_id AND h.handle_id = t.handle_id
"""

EXTRACTION_COVERAGE = f"""
SELECT archive_id, handle_id, count(extracted_text)::BIGINT AS with_text, count(*)::BIGINT AS messages
FROM ({_CONVERSATION_FULL}) GROUP BY archive_id, handle_id
"""

CONTACT_CONTENT_MIX = f"""
SELECT archive_id, handle_id,
  (count(*) FILTER (WHERE kind = 'text'))::BIGINT AS text,
  (count(*) FILTER (WHERE kind = 'attachment'))::BIGINT AS attachment,
  (count(*) FILTER (WHERE kind = 'app'))::BIGINT AS app,
  (count(*) FILTER (WHERE kind = 'reaction'))::BIGINT AS reaction,
  (count(*) FILTER (WHERE kind = 'none'))::BIGINT AS no_content,
  (count(*) FILTER (WHERE coalesce(is_from_me, 0) <> 0))::BIGINT AS from_me
FROM ({_CONVERSATION_FULL}) GROUP BY archive_id, handle_id
"""

_EXPORT_SERVICE = "(CASE WHEN coalesce(service, '') <> '' THEN service ELSE 'Unknown' END)"

SERVICE_BREAKDOWN = f"""
SELECT archive_id, handle_id, {_EXPORT_SERVICE} AS service, count(*)::BIGINT AS messages
FROM ({_CONVERSATION_FULL}) GROUP BY ALL
"""

EXPORT_ROWS = f"""
SELECT archive_id, handle_id, seq, readable_date AS date, sender, display_text AS message,
  {_EXPORT_SERVICE} AS service,
  CASE WHEN coalesce(cache_has_attachments, 0) <> 0 THEN 'Yes' ELSE 'No' END AS has_attachments,
  CASE WHEN coalesce(balloon_bundle_id, '') <> '' THEN balloon_bundle_id ELSE 'Text' END AS message_type
FROM ({_CONVERSATION_FULL})
"""

EXPORT_NAME = """
SELECT archive_id, handle_id,
  rtrim(regexp_replace(contact_identifier, '[^\\pL\\pN _-]', '', 'g'), ' ') || '_' || handle_id::VARCHAR AS export_name
FROM handle
"""

CSV_EXPORT = f"""
SELECT r.archive_id, n.export_name, r.seq, r.date, r.sender, r.message, r.service, r.has_attachments, r.message_type
FROM ({EXPORT_ROWS}) r JOIN ({EXPORT_NAME}) n ON n.archive_id = r.archive_id AND n.handle_id = r.handle_id
"""

CONVERSATION_TABLE_EXPORT = EXPORT_ROWS

PLAIN_TEXT_CLEAN = f"SELECT archive_id, message_id, {Q.clean_text('text')} AS clean_text FROM message"

RICH_TEXT_RECOVER = f"SELECT archive_id, message_id, {Q.rich_text('attributed_body')} AS rich_text FROM message"

BLOB_UTF8_DECODE = f"SELECT archive_id, message_id, {Q.unmarked_text('payload_data')} AS decoded_text FROM message"

MESSAGE_TEXT = f"SELECT archive_id, message_id, extracted_text, source FROM ({_ENRICHED})"

DISPLAY_TEXT = f"SELECT archive_id, message_id, display_text FROM ({_ENRICHED_FULL})"

EPOCH_TIMESTAMP = f"SELECT archive_id, message_id, {Q.epoch_ts('date_ns')} AS ts FROM message"

READABLE_DATE = f"SELECT archive_id, message_id, {Q.readable_date('date_ns')} AS readable_date FROM message"

PAYLOAD_DIAGNOSTICS = """
SELECT archive_id, message_id, coalesce(cache_has_attachments <> 0, false) AS has_attachments,
  coalesce(octet_length(payload_data), 0)::INTEGER AS payload_length,
  CASE WHEN coalesce(octet_length(payload_data), 0) BETWEEN 1 AND 199 THEN hex(payload_data) END AS payload_hex
FROM message
"""

TEXT_SOURCE_BREAKDOWN = f"""
SELECT archive_id, source, count(*)::BIGINT AS messages FROM ({_ENRICHED}) GROUP BY ALL
"""

PLACEHOLDER_BREAKDOWN = f"""
SELECT archive_id, kind, count(*)::BIGINT AS messages FROM ({_ENRICHED_FULL}) GROUP BY ALL
"""

APP_BUNDLE_USAGE = f"""
SELECT archive_id, balloon_bundle_id, count(*)::BIGINT AS messages,
  count(extracted_text)::BIGINT AS with_text, count(payload_data)::BIGINT AS with_payload
FROM ({_ENRICHED}) WHERE coalesce(balloon_bundle_id, '') <> '' GROUP BY ALL
"""

STREAMING_MESSAGE_ENRICH = f"""
SELECT archive_id, message_id, extracted_text, source, display_text, readable_date FROM ({_ENRICHED_FULL})
"""

ORPHAN_MESSAGES = f"""
SELECT e.archive_id, e.message_id, e.date_ns, e.display_text FROM ({_ENRICHED_FULL}) e
WHERE NOT EXISTS (
  SELECT 1 FROM chat_message_join cmj JOIN chat c ON c.archive_id = cmj.archive_id AND c.chat_id = cmj.chat_id
  WHERE cmj.archive_id = e.archive_id AND cmj.message_id = e.message_id)
"""

MESSAGE_STREAM_INGEST = "SELECT * FROM message"

STREAMING_DAILY_VOLUME = f"""
SELECT archive_id, CAST({Q.epoch_ts('date_ns')} AS DATE) AS day, count(*)::BIGINT AS messages,
  (count(*) FILTER (WHERE coalesce(is_from_me, 0) <> 0))::BIGINT AS from_me
FROM message WHERE NOT {Q.unknown_date('date_ns')} GROUP BY ALL
"""

_BEST = f"""
SELECT * FROM (
  SELECT s.*, row_number() OVER (PARTITION BY archive_id ORDER BY message_count DESC, handle_id) AS r
  FROM (
    SELECT h.archive_id, h.handle_id, h.contact_identifier, count(*)::BIGINT AS message_count,
      (count(*) FILTER (WHERE m.text IS NOT NULL AND m.text <> ''))::BIGINT AS text_message_count
    FROM ({Q.LINKS}) l
    JOIN message m ON m.archive_id = l.archive_id AND m.message_id = l.message_id
    JOIN handle h ON h.archive_id = l.archive_id AND h.handle_id = l.handle_id
    GROUP BY ALL) s)
WHERE r = 1
"""

SEARCH_AND_EXPORT = f"""
SELECT c.* FROM ({CSV_EXPORT}) c
JOIN ({EXPORT_NAME}) n ON n.archive_id = c.archive_id AND n.export_name = c.export_name
JOIN ({_BEST}) b ON b.archive_id = n.archive_id AND b.handle_id = n.handle_id
"""
