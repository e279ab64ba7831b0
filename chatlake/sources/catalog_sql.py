"""Reference SQL (DuckDB) for the listing, schema and ingest queries."""

from chatlake.functions import sql_fragments as Q

_COUNTS = "SELECT archive_id, count(*) AS n FROM message GROUP BY archive_id"

ARCHIVE_CHECK = f"""
SELECT s.archive_id, s.status,
  CASE WHEN s.status = 'ok' THEN coalesce(c.n, 0) END::BIGINT AS message_count, s.error
FROM ({Q.ARCHIVE_STATUS}) s LEFT JOIN ({_COUNTS}) c USING (archive_id)
"""

_OK = f"SELECT archive_id, device_id, modified_at FROM ({Q.ARCHIVE_STATUS}) WHERE status = 'ok'"

MESSAGE_TOTAL = f"""
SELECT o.archive_id, coalesce(c.n, 0)::BIGINT AS message_count
FROM ({_OK}) o LEFT JOIN ({_COUNTS}) c USING (archive_id)
"""

ARCHIVE_SCHEMA = f"""
SELECT mc.archive_id, mc.cid::INTEGER AS position, mc.name AS column_name, mc.decl_type AS declared_type
FROM message_columns mc WHERE mc.archive_id IN (SELECT archive_id FROM ({_OK}))
"""

DEBUG_PROFILE = f"""
WITH p AS (
  SELECT archive_id, count(*) AS message_count,
    count(*) FILTER (WHERE text IS NOT NULL AND text <> '') AS non_empty_text,
    count(*) FILTER (WHERE text IS NULL) AS null_text,
    count(*) FILTER (WHERE text = '') AS empty_text,
    count(*) FILTER (WHERE attributed_body IS NOT NULL) AS rich_blob,
    count(*) FILTER (WHERE payload_data IS NOT NULL) AS payload
  FROM message GROUP BY archive_id),
d AS (SELECT archive_id, count(*) AS declared_columns FROM message_columns GROUP BY archive_id)
SELECT o.archive_id, coalesce(p.message_count, 0)::BIGINT AS message_count,
  coalesce(d.declared_columns, 0)::BIGINT AS declared_columns,
  coalesce(p.non_empty_text, 0)::BIGINT AS non_empty_text, coalesce(p.null_text, 0)::BIGINT AS null_text,
  coalesce(p.empty_text, 0)::BIGINT AS empty_text, coalesce(p.rich_blob, 0)::BIGINT AS rich_blob,
  coalesce(p.payload, 0)::BIGINT AS payload
FROM ({_OK}) o LEFT JOIN p USING (archive_id) LEFT JOIN d USING (archive_id)
"""

SCHEMA_DRIFT_REPORT = f"""
WITH decl AS (
  SELECT archive_id, lower(name) AS column_name, decl_type FROM message_columns
  WHERE archive_id IN (SELECT archive_id FROM ({_OK}))),
n AS (SELECT count(DISTINCT archive_id) AS counted FROM decl)
SELECT column_name, count(DISTINCT archive_id)::BIGINT AS archives_with,
  (max(n.counted) - count(DISTINCT archive_id))::BIGINT AS archives_without,
  count(DISTINCT decl_type)::BIGINT AS type_variants
FROM decl, n GROUP BY column_name
"""

CAPTURE_CATALOG = f"""
SELECT o.device_id, o.archive_id,
  (row_number() OVER (PARTITION BY o.device_id ORDER BY o.modified_at ASC NULLS FIRST, o.archive_id))::INTEGER
    AS capture_seq,
  o.modified_at, coalesce(c.n, 0)::BIGINT AS messages,
  row_number() OVER (PARTITION BY o.device_id ORDER BY o.modified_at ASC NULLS FIRST, o.archive_id)
    = count(*) OVER (PARTITION BY o.device_id) AS is_latest
FROM ({_OK}) o LEFT JOIN ({_COUNTS}) c USING (archive_id)
"""

_TABLE_COUNTS = " UNION ALL ".join(
    f"SELECT archive_id, '{t}' AS table_name, count(*) AS n FROM {t} GROUP BY archive_id"
    for t in ["handle", "chat", "chat_handle_join", "chat_message_join", "message"]
)

ARCHIVE_INGEST = f"""
WITH t(table_name) AS (VALUES ('handle'), ('chat'), ('chat_handle_join'), ('chat_message_join'), ('message'))
SELECT o.archive_id, t.table_name, coalesce(c.n, 0)::BIGINT AS row_count
FROM ({_OK}) o CROSS JOIN t LEFT JOIN ({_TABLE_COUNTS}) c ON c.archive_id = o.archive_id AND c.table_name = t.table_name
"""

ARCHIVE_INGEST_INCREMENTAL = ARCHIVE_INGEST
