"""Reference SQL (DuckDB) for the link and contact queries."""

from chatlake.functions import sql_fragments as Q

MESSAGE_CONTACT_LINKS = Q.LINKS

CONTACT_MESSAGE_LINKS = """
SELECT h.archive_id, h.handle_id, c.chat_id, m.message_id
FROM handle h
LEFT JOIN chat_handle_join chj ON chj.archive_id = h.archive_id AND chj.handle_id = h.handle_id
LEFT JOIN chat c ON c.archive_id = h.archive_id AND c.chat_id = chj.chat_id
LEFT JOIN chat_message_join cmj ON cmj.archive_id = h.archive_id AND cmj.chat_id = c.chat_id
LEFT JOIN message m ON m.archive_id = h.archive_id AND m.message_id = cmj.message_id
"""

MESSAGE_DEDUP = f"SELECT DISTINCT archive_id, handle_id, message_id FROM ({Q.LINKS})"

CONTACT_FILTER = """
SELECT archive_id, handle_id, contact_identifier, uncanonicalized_id, handle_service FROM handle
"""

CONTACT_STATS = f"""
SELECT h.archive_id, h.handle_id, h.contact_identifier, h.uncanonicalized_id, h.handle_service,
  count(l.message_id)::BIGINT AS message_count,
  (count(*) FILTER (WHERE l.message_id IS NOT NULL AND m.text IS NOT NULL AND m.text <> ''))::BIGINT
    AS text_message_count,
  max(m.date_ns) AS last_message_date
FROM handle h
LEFT JOIN ({Q.LINKS}) l ON l.archive_id = h.archive_id AND l.handle_id = h.handle_id
LEFT JOIN message m ON m.archive_id = l.archive_id AND m.message_id = l.message_id
GROUP BY ALL
"""

ACTIVE_CONTACTS = f"SELECT * FROM ({CONTACT_STATS}) WHERE message_count > 0"

_RANKED = f"""
SELECT *, (row_number() OVER (PARTITION BY archive_id ORDER BY message_count DESC, handle_id))::INTEGER AS rank
FROM ({ACTIVE_CONTACTS})
"""

SEARCH_CONTACTS = f"""
SELECT archive_id, handle_id, contact_identifier, uncanonicalized_id, handle_service,
  message_count, text_message_count, last_message_date, rank
FROM ({_RANKED}) WHERE rank <= 50
"""

TOP_CONTACTS = f"""
SELECT archive_id, handle_id, contact_identifier, message_count, text_message_count, last_message_date, rank
FROM ({_RANKED}) WHERE rank <= 50
"""

CONTACT_PICK = f"SELECT * FROM ({SEARCH_CONTACTS}) WHERE rank = 1"

CONTACT_SELECT = f"""
SELECT l.* FROM ({Q.LINKS}) l
JOIN ({CONTACT_PICK}) p ON p.archive_id = l.archive_id AND p.handle_id = l.handle_id
"""

CONTACT_DISTINCT_MESSAGE_COUNT = f"""
SELECT archive_id, handle_id, count(*)::BIGINT AS link_rows, count(DISTINCT message_id)::BIGINT AS messages
FROM ({Q.LINKS}) GROUP BY archive_id, handle_id
"""

STREAMING_CONTACT_STATS = ACTIVE_CONTACTS

# Handles linked through a shared identifier value, closed transitively.
HANDLE_IDENTITY_COMPONENTS = """
WITH RECURSIVE
vals AS (
  SELECT archive_id, handle_id, contact_identifier AS v FROM handle WHERE contact_identifier IS NOT NULL
  UNION SELECT archive_id, handle_id, uncanonicalized_id FROM handle WHERE uncanonicalized_id IS NOT NULL),
edges AS (
  SELECT DISTINCT a.archive_id AS a1, a.handle_id AS h1, b.archive_id AS a2, b.handle_id AS h2
  FROM vals a JOIN vals b ON a.v = b.v),
reach(a1, h1, a2, h2) AS (
  SELECT archive_id, handle_id, archive_id, handle_id FROM handle
  UNION
  SELECT r.a1, r.h1, e.a2, e.h2 FROM reach r JOIN edges e ON e.a1 = r.a2 AND e.h1 = r.h2),
comp AS (
  SELECT a1 AS archive_id, h1 AS handle_id, min((a2, h2)) AS root, count(DISTINCT (a2, h2))::BIGINT AS component_size
  FROM reach GROUP BY a1, h1)
SELECT archive_id, handle_id, root[1] AS component_archive_id, root[2] AS component_handle_id, component_size
FROM comp
"""
