"""Reference SQL (DuckDB) for the capture and cross-archive queries."""

from chatlake.functions import sql_fragments as Q
from chatlake.sources import catalog_sql as G

_TAGGED = f"""
SELECT m.*, c.device_id, c.capture_seq, c.is_latest
FROM message m JOIN ({G.CAPTURE_CATALOG}) c ON c.archive_id = m.archive_id
"""

SNAPSHOT_MERGE = f"""
SELECT device_id, guid, archive_id, message_id, text, date_ns, date_read, date_delivered, is_from_me,
  handle_id, service, captures, NOT is_latest AS deleted
FROM (
  SELECT *, row_number() OVER (PARTITION BY device_id, guid ORDER BY capture_seq DESC) AS rn,
    (count(*) OVER (PARTITION BY device_id, guid))::INTEGER AS captures
  FROM ({_TAGGED}))
WHERE rn = 1
"""

SNAPSHOT_DIFF = f"""
WITH t AS ({_TAGGED}),
steps AS (
  SELECT b.device_id, a.archive_id AS from_archive, b.archive_id AS to_archive, a.capture_seq AS from_seq,
    b.capture_seq AS to_seq
  FROM ({G.CAPTURE_CATALOG}) a JOIN ({G.CAPTURE_CATALOG}) b ON a.device_id = b.device_id AND b.capture_seq = a.capture_seq + 1)
SELECT s.device_id, s.from_archive, s.to_archive,
  (SELECT count(*) FROM t n WHERE n.archive_id = s.to_archive
     AND NOT EXISTS (SELECT 1 FROM t f WHERE f.archive_id = s.from_archive AND f.guid = n.guid))::BIGINT AS added,
  (SELECT count(*) FROM t f WHERE f.archive_id = s.from_archive
     AND NOT EXISTS (SELECT 1 FROM t n WHERE n.archive_id = s.to_archive AND n.guid = f.guid))::BIGINT AS removed,
  (SELECT count(*) FROM t f JOIN t n ON n.archive_id = s.to_archive AND n.guid = f.guid
     WHERE f.archive_id = s.from_archive AND (
      f.message_id IS DISTINCT FROM n.message_id OR f.text IS DISTINCT FROM n.text
      OR f.attributed_body IS DISTINCT FROM n.attributed_body OR f.payload_data IS DISTINCT FROM n.payload_data
      OR f.date_ns IS DISTINCT FROM n.date_ns OR f.date_read IS DISTINCT FROM n.date_read
      OR f.date_delivered IS DISTINCT FROM n.date_delivered OR f.is_from_me IS DISTINCT FROM n.is_from_me
      OR f.handle_id IS DISTINCT FROM n.handle_id OR f.service IS DISTINCT FROM n.service
      OR f.account IS DISTINCT FROM n.account OR f.subject IS DISTINCT FROM n.subject
      OR f.cache_has_attachments IS DISTINCT FROM n.cache_has_attachments
      OR f.balloon_bundle_id IS DISTINCT FROM n.balloon_bundle_id
      OR f.associated_message_type IS DISTINCT FROM n.associated_message_type
      OR f.associated_message_guid IS DISTINCT FROM n.associated_message_guid
      OR f.message_summary_info IS DISTINCT FROM n.message_summary_info))::BIGINT AS changed,
  (SELECT count(*) FROM t f JOIN t n ON n.archive_id = s.to_archive AND n.guid = f.guid
     WHERE f.archive_id = s.from_archive AND coalesce(f.date_read, 0) = 0 AND coalesce(n.date_read, 0) <> 0
     )::BIGINT AS read_updates
FROM steps s
"""

IDENTIFIER_ROLLUP = f"""
WITH dev AS (
  SELECT a.archive_id, coalesce(l.device_id, a.archive_id) AS device
  FROM (SELECT archive_id FROM handle UNION SELECT archive_id FROM message) a
  LEFT JOIN (SELECT DISTINCT archive_id, device_id FROM archive_files) l USING (archive_id)),
hc AS (
  SELECT h.contact_identifier, count(*)::BIGINT AS handles, count(DISTINCT h.archive_id)::BIGINT AS archives,
    count(DISTINCT d.device)::BIGINT AS devices
  FROM handle h LEFT JOIN dev d USING (archive_id) GROUP BY h.contact_identifier),
mc AS (
  SELECT h.contact_identifier, count(DISTINCT (d.device, m.guid))::BIGINT AS messages
  FROM ({Q.LINKS}) l
  JOIN message m ON m.archive_id = l.archive_id AND m.message_id = l.message_id
  JOIN handle h ON h.archive_id = l.archive_id AND h.handle_id = l.handle_id
  JOIN dev d ON d.archive_id = l.archive_id
  GROUP BY h.contact_identifier)
SELECT hc.contact_identifier, hc.handles, hc.archives, hc.devices, coalesce(mc.messages, 0)::BIGINT AS messages
FROM hc LEFT JOIN mc USING (contact_identifier)
"""
