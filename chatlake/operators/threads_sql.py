"""Reference SQL (DuckDB) for queries over whole chats, threads, media and people."""

from chatlake.functions import sql_fragments as Q

_AUTHORS = """
SELECT m.archive_id, m.message_id, m.guid, m.date_ns,
  CASE WHEN coalesce(m.is_from_me, 0) <> 0 THEN 'Me' ELSE coalesce(h.contact_identifier, 'Unknown') END AS sender
FROM message m LEFT JOIN handle h ON h.archive_id = m.archive_id AND h.handle_id = m.handle_id
"""

_SHOWN = f"""
SELECT m.archive_id, m.message_id, {Q.readable_date('m.date_ns')} AS readable_date,
  coalesce({Q.extracted_text()}, {Q.placeholder('m')}) AS display_text
FROM message m
"""

_CHAT_ROWS = f"""
SELECT l.chat_id, a.*
FROM chat_message_join l
JOIN chat c ON c.archive_id = l.archive_id AND c.chat_id = l.chat_id
JOIN ({_AUTHORS}) a ON a.archive_id = l.archive_id AND a.message_id = l.message_id
"""

CONVERSATION_SESSIONS = f"""
WITH dated AS (
  SELECT *, date_ns - lag(date_ns) OVER chat AS gap FROM ({_CHAT_ROWS}) WHERE date_ns <> 0
  WINDOW chat AS (PARTITION BY archive_id, chat_id ORDER BY date_ns, message_id)
), split AS (
  SELECT *, sum(CASE WHEN gap IS NULL OR gap > 8 * 3600 * 1000000000::BIGINT THEN 1 ELSE 0 END)
    OVER (PARTITION BY archive_id, chat_id ORDER BY date_ns, message_id ROWS UNBOUNDED PRECEDING)::INTEGER AS session
  FROM dated
)
SELECT archive_id, chat_id, session, arg_min(sender, (date_ns, message_id)) AS started_by,
  {Q.readable_date('min(date_ns)')} AS started_at, (max(date_ns) - min(date_ns)) / 1e9 AS seconds,
  count(*) AS messages, count(DISTINCT sender) AS senders
FROM split GROUP BY archive_id, chat_id, session
"""

REPLY_THREADS = f"""
WITH answers AS (
  SELECT r.archive_id, r.thread_originator_guid AS thread_guid, m.message_id, m.guid
  FROM message_replies r JOIN message m ON m.archive_id = r.archive_id AND m.message_id = r.message_id
), members AS (
  SELECT archive_id, guid AS thread_guid, message_id, true AS is_root FROM message
  WHERE (archive_id, guid) IN (SELECT (archive_id, thread_guid) FROM answers)
  UNION ALL SELECT archive_id, thread_guid, message_id, false FROM answers WHERE guid IS DISTINCT FROM thread_guid
)
SELECT t.archive_id, t.thread_guid, t.message_id, t.is_root, s.readable_date, a.sender, s.display_text,
  (row_number() OVER (PARTITION BY t.archive_id, t.thread_guid
                      ORDER BY t.is_root DESC, a.date_ns NULLS FIRST, t.message_id))::INTEGER AS seq
FROM members t
JOIN ({_AUTHORS}) a ON a.archive_id = t.archive_id AND a.message_id = t.message_id
JOIN ({_SHOWN}) s ON s.archive_id = t.archive_id AND s.message_id = t.message_id
"""

ATTACHMENT_EXTRACT = """
WITH named AS (
  SELECT *, sha1('MediaDomain-' || CASE WHEN starts_with(filename, '~/') THEN substr(filename, 3)
    WHEN starts_with(filename, '/var/mobile/') THEN substr(filename, 13) END) AS file_id
  FROM attachment
), carried AS (
  SELECT j.* FROM message_attachment_join j JOIN message m ON m.archive_id = j.archive_id AND m.message_id = j.message_id
)
SELECT n.archive_id, n.attachment_id, c.message_id, n.transfer_name, n.mime_type,
  CASE WHEN b.file_id IS NULL THEN 'missing' WHEN octet_length(b.content) < n.total_bytes THEN 'incomplete'
    ELSE 'complete' END AS status,
  octet_length(b.content) AS size, sha256(b.content) AS sha256
FROM named n
LEFT JOIN backup_files b ON b.archive_id = n.archive_id AND b.file_id = n.file_id
LEFT JOIN carried c ON c.archive_id = n.archive_id AND c.attachment_id = n.attachment_id
"""

_REACTIONS = """
SELECT r.archive_id, r.message_id, t.message_id AS target_id
FROM message r JOIN message t ON t.archive_id = r.archive_id
  AND t.guid = regexp_replace(r.associated_message_guid, '^.*/', '', 's')
WHERE r.associated_message_type BETWEEN 2000 AND 2005 OR r.associated_message_type BETWEEN 3000 AND 3005
"""

CONTACT_ERASURE = f"""
WITH RECURSIVE names(name) AS (
  (SELECT contact_identifier FROM handle GROUP BY ALL ORDER BY count(*) DESC, contact_identifier LIMIT 1)
  UNION
  SELECT unnest([h.contact_identifier, h.uncanonicalized_id])
  FROM names n JOIN handle h ON n.name IN (h.contact_identifier, h.uncanonicalized_id)
), person AS (
  SELECT archive_id, handle_id FROM handle WHERE contact_identifier IN (SELECT name FROM names WHERE name IS NOT NULL)
    OR uncanonicalized_id IN (SELECT name FROM names WHERE name IS NOT NULL)
), chats AS (
  SELECT l.archive_id, l.chat_id FROM chat_handle_join l SEMI JOIN handle USING (archive_id, handle_id)
  SEMI JOIN chat USING (archive_id, chat_id) LEFT JOIN person p ON p.archive_id = l.archive_id AND p.handle_id = l.handle_id
  GROUP BY ALL HAVING count(*) = count(p.handle_id)
), lost AS (
  SELECT l.archive_id, l.message_id FROM chat_message_join l SEMI JOIN chat USING (archive_id, chat_id)
  LEFT JOIN chats c ON c.archive_id = l.archive_id AND c.chat_id = l.chat_id
  GROUP BY ALL HAVING count(*) = count(c.chat_id)
), messages(archive_id, message_id) AS (
  SELECT archive_id, message_id FROM message m WHERE (coalesce(is_from_me, 0) = 0
    AND (archive_id, handle_id) IN (SELECT (archive_id, handle_id) FROM person))
    OR (archive_id, message_id) IN (SELECT (archive_id, message_id) FROM lost)
  UNION
  SELECT r.archive_id, r.message_id FROM messages e JOIN ({_REACTIONS}) r
    ON r.archive_id = e.archive_id AND r.target_id = e.message_id
), marked AS (
  SELECT archive_id, 'handle' AS table_name, (archive_id, handle_id) IN (SELECT (archive_id, handle_id) FROM person) AS gone FROM handle
  UNION ALL SELECT archive_id, 'chat', (archive_id, chat_id) IN (SELECT (archive_id, chat_id) FROM chats) FROM chat
  UNION ALL SELECT archive_id, 'message', (archive_id, message_id) IN (SELECT (archive_id, message_id) FROM messages) FROM message
  UNION ALL SELECT archive_id, 'chat_handle_join', (archive_id, chat_id) IN (SELECT (archive_id, chat_id) FROM chats)
    OR (archive_id, handle_id) IN (SELECT (archive_id, handle_id) FROM person) FROM chat_handle_join
  UNION ALL SELECT archive_id, 'chat_message_join', (archive_id, chat_id) IN (SELECT (archive_id, chat_id) FROM chats)
    OR (archive_id, message_id) IN (SELECT (archive_id, message_id) FROM messages) FROM chat_message_join
)
SELECT a.archive_id, t.table_name, count(m.gone) FILTER (WHERE m.gone) AS erased, count(m.gone) FILTER (WHERE NOT m.gone) AS kept
FROM (SELECT DISTINCT archive_id FROM person) a
CROSS JOIN (SELECT unnest(['handle', 'chat', 'chat_handle_join', 'chat_message_join', 'message']) AS table_name) t
LEFT JOIN marked m ON m.archive_id = a.archive_id AND m.table_name = t.table_name
GROUP BY a.archive_id, t.table_name
"""
