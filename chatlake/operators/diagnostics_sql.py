"""Reference SQL (DuckDB) for the diagnostic and data-quality queries."""

from chatlake.functions import sql_fragments as Q

EMPTY_TEXT_FILTER = "SELECT archive_id, message_id, text FROM message WHERE text IS NULL OR text = ''"

_PROFILE_COUNTS = """
  (count(*) FILTER (WHERE text IS NOT NULL AND text <> ''))::BIGINT AS non_empty_text,
  (count(*) FILTER (WHERE text IS NULL))::BIGINT AS null_text,
  (count(*) FILTER (WHERE text = ''))::BIGINT AS empty_text,
  (count(*) FILTER (WHERE attributed_body IS NOT NULL))::BIGINT AS rich_blob,
  (count(*) FILTER (WHERE payload_data IS NOT NULL))::BIGINT AS payload
"""

TEXT_FIELD_PROFILE = f"SELECT archive_id, {_PROFILE_COUNTS} FROM message GROUP BY archive_id"

_EMPTY_SAMPLE = f"""
SELECT l.archive_id, l.handle_id,
  (row_number() OVER (PARTITION BY l.archive_id, l.handle_id
                      ORDER BY m.date_ns ASC NULLS FIRST, l.message_id, l.chat_id))::INTEGER AS seq,
  l.chat_id, l.message_id, m.date_ns
FROM ({Q.LINKS}) l JOIN message m ON m.archive_id = l.archive_id AND m.message_id = l.message_id
WHERE m.text IS NULL OR m.text = ''
"""

EMPTY_SAMPLE = f"SELECT * FROM ({_EMPTY_SAMPLE}) WHERE seq <= 10"

EMPTY_MESSAGE_REPORT = f"""
SELECT s.archive_id, s.handle_id, s.seq, s.chat_id, s.message_id, s.date_ns,
  coalesce(m.cache_has_attachments <> 0, false) AS has_attachments,
  m.balloon_bundle_id, m.associated_message_type, m.service, m.text, m.attributed_body,
  coalesce(octet_length(m.payload_data), 0)::INTEGER AS payload_length,
  CASE WHEN coalesce(octet_length(m.payload_data), 0) BETWEEN 1 AND 199 THEN hex(m.payload_data) END AS payload_hex
FROM ({EMPTY_SAMPLE}) s JOIN message m ON m.archive_id = s.archive_id AND m.message_id = s.message_id
"""

DANGLING_LINK_REPORT = """
WITH archives AS (
  SELECT archive_id FROM handle UNION SELECT archive_id FROM chat UNION SELECT archive_id FROM chat_handle_join
  UNION SELECT archive_id FROM chat_message_join UNION SELECT archive_id FROM message),
mc AS (SELECT archive_id, count(*) n FROM chat_handle_join j
       WHERE NOT EXISTS (SELECT 1 FROM chat c WHERE c.archive_id = j.archive_id AND c.chat_id = j.chat_id)
       GROUP BY archive_id),
mh AS (SELECT archive_id, count(*) n FROM chat_handle_join j
       WHERE NOT EXISTS (SELECT 1 FROM handle h WHERE h.archive_id = j.archive_id AND h.handle_id = j.handle_id)
       GROUP BY archive_id),
cc AS (SELECT archive_id, count(*) n FROM chat_message_join j
       WHERE NOT EXISTS (SELECT 1 FROM chat c WHERE c.archive_id = j.archive_id AND c.chat_id = j.chat_id)
       GROUP BY archive_id),
cm AS (SELECT archive_id, count(*) n FROM chat_message_join j
       WHERE NOT EXISTS (SELECT 1 FROM message m WHERE m.archive_id = j.archive_id AND m.message_id = j.message_id)
       GROUP BY archive_id),
mw AS (SELECT archive_id, count(*) n FROM message m
       WHERE NOT EXISTS (SELECT 1 FROM chat_message_join j JOIN chat c ON c.archive_id = j.archive_id AND c.chat_id = j.chat_id
                         WHERE j.archive_id = m.archive_id AND j.message_id = m.message_id)
       GROUP BY archive_id)
SELECT a.archive_id,
  coalesce(mc.n, 0)::BIGINT AS membership_missing_chat, coalesce(mh.n, 0)::BIGINT AS membership_missing_handle,
  coalesce(cc.n, 0)::BIGINT AS content_missing_chat, coalesce(cm.n, 0)::BIGINT AS content_missing_message,
  coalesce(mw.n, 0)::BIGINT AS messages_without_chat
FROM archives a LEFT JOIN mc USING (archive_id) LEFT JOIN mh USING (archive_id) LEFT JOIN cc USING (archive_id)
LEFT JOIN cm USING (archive_id) LEFT JOIN mw USING (archive_id)
"""

DATE_QUALITY_PROFILE = f"""
SELECT archive_id, count(*)::BIGINT AS messages,
  (count(*) FILTER (WHERE date_ns IS NULL))::BIGINT AS null_dates,
  (count(*) FILTER (WHERE date_ns = 0))::BIGINT AS zero_dates,
  (count(*) FILTER (WHERE {Q.unknown_date('date_ns')}))::BIGINT AS unknown_dates,
  min(CASE WHEN NOT {Q.unknown_date('date_ns')} THEN {Q.epoch_ts('date_ns')} END) AS first_ts,
  max(CASE WHEN NOT {Q.unknown_date('date_ns')} THEN {Q.epoch_ts('date_ns')} END) AS last_ts
FROM message GROUP BY archive_id
"""

LATE_MESSAGES = """
WITH d AS (
  SELECT archive_id, message_id, date_ns,
    max(CASE WHEN date_ns <> 0 THEN date_ns END) OVER (
      PARTITION BY archive_id ORDER BY message_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max
  FROM message)
SELECT archive_id, message_id, date_ns, prior_max, prior_max - date_ns AS lag_ns FROM d
WHERE date_ns IS NOT NULL AND date_ns <> 0 AND prior_max - date_ns > 86400000000000
"""

CHAT_MEMBERSHIP_PROFILE = """
SELECT c.archive_id, c.chat_id, c.style, c.display_name,
  (SELECT count(*) FROM chat_handle_join j JOIN handle h ON h.archive_id = j.archive_id AND h.handle_id = j.handle_id
   WHERE j.archive_id = c.archive_id AND j.chat_id = c.chat_id)::BIGINT AS members,
  (SELECT count(*) FROM chat_message_join j JOIN message m ON m.archive_id = j.archive_id AND m.message_id = j.message_id
   WHERE j.archive_id = c.archive_id AND j.chat_id = c.chat_id)::BIGINT AS messages
FROM chat c
"""

CONTACT_ANALYSIS = f"""
WITH best AS (
  SELECT * FROM (
    SELECT s.*, row_number() OVER (PARTITION BY archive_id ORDER BY message_count DESC, handle_id) AS r
    FROM (
      SELECT h.archive_id, h.handle_id, h.contact_identifier, count(*)::BIGINT AS message_count,
        (count(*) FILTER (WHERE m.text IS NOT NULL AND m.text <> ''))::BIGINT AS text_message_count
      FROM ({Q.LINKS}) l
      JOIN message m ON m.archive_id = l.archive_id AND m.message_id = l.message_id
      JOIN handle h ON h.archive_id = l.archive_id AND h.handle_id = l.handle_id
      GROUP BY ALL) s)
  WHERE r = 1),
cov AS (
  SELECT p.archive_id, p.handle_id,
    count({Q.extracted_text('m')})::BIGINT AS with_text, count(*)::BIGINT AS messages
  FROM (SELECT DISTINCT archive_id, handle_id, message_id FROM ({Q.LINKS})) p
  JOIN message m ON m.archive_id = p.archive_id AND m.message_id = p.message_id
  GROUP BY ALL)
SELECT b.archive_id, b.handle_id, b.contact_identifier, b.message_count, b.text_message_count,
  c.with_text, c.messages, s.seq AS sample_seq, s.message_id AS sample_message_id
FROM best b
JOIN cov c ON c.archive_id = b.archive_id AND c.handle_id = b.handle_id
LEFT JOIN ({EMPTY_SAMPLE}) s ON s.archive_id = b.archive_id AND s.handle_id = b.handle_id
"""
