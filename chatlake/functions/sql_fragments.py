"""DuckDB SQL fragments for the per-message rules, used by the reference SQL
of the queries (see ``chatlake.reference``).  Each fragment is written from the
rule it states, not from the Spark expression, so the two check each other."""

from __future__ import annotations

from chatlake.functions.text import WHITESPACE_CODE_POINTS

# The white-space set as a DuckDB string expression.
WHITESPACE_SQL = " || ".join(f"chr({cp})" for cp in WHITESPACE_CODE_POINTS)


def clean_text(col: str) -> str:
    return f"nullif(trim({col}, {WHITESPACE_SQL}), '')"


def printable(col: str) -> str:
    """The blob with every byte outside 0x20-0x7E replaced by chr(1)."""
    return (
        f"array_to_string(list_transform(regexp_extract_all(hex({col}), '..'), "
        f"lambda h: CASE WHEN h BETWEEN '20' AND '7E' THEN chr(('0x' || h)::INT) ELSE chr(1) END), '')"
    )


def has_marker(col: str) -> str:
    p = printable(col)
    return f"(contains({p}, 'NSAttributedString') OR contains({p}, 'NSMutableAttributedString'))"


def longest_run(col: str) -> str:
    p = printable(col)
    runs = f"regexp_extract_all({p}, '[ -~]{{21,}}')"
    kept = f"list_filter({runs}, lambda r: NOT (starts_with(r, 'NS') OR starts_with(r, '__kIM')))"
    best = (
        f"list_reduce(list_prepend('', {kept}), "
        f"lambda acc, r: CASE WHEN length(r) > length(acc) THEN r ELSE acc END)"
    )
    return f"nullif({best}, '')"


def rich_text(col: str) -> str:
    return f"(CASE WHEN octet_length({col}) > 0 AND {has_marker(col)} THEN {longest_run(col)} END)"


def strict_utf8(col: str) -> str:
    return f"nullif(try(decode({col})), '')"


def unmarked_text(col: str) -> str:
    return f"(CASE WHEN octet_length({col}) > 0 AND NOT {has_marker(col)} THEN {strict_utf8(col)} END)"


def blob_text(col: str) -> str:
    return (
        f"(CASE WHEN {col} IS NULL OR octet_length({col}) = 0 THEN NULL "
        f"WHEN {has_marker(col)} THEN {longest_run(col)} ELSE {strict_utf8(col)} END)"
    )


def extracted_text(alias: str = "m") -> str:
    return (
        f"coalesce({clean_text(f'{alias}.text')}, {blob_text(f'{alias}.attributed_body')}, "
        f"{blob_text(f'{alias}.payload_data')})"
    )


def text_source(alias: str = "m") -> str:
    return (
        f"(CASE WHEN {clean_text(f'{alias}.text')} IS NOT NULL THEN 'text' "
        f"WHEN {blob_text(f'{alias}.attributed_body')} IS NOT NULL THEN 'attributed_body' "
        f"WHEN {blob_text(f'{alias}.payload_data')} IS NOT NULL THEN 'payload_data' ELSE 'none' END)"
    )


def placeholder(alias: str = "m") -> str:
    return (
        f"(CASE WHEN coalesce({alias}.cache_has_attachments, 0) <> 0 THEN '[Attachment]' "
        f"WHEN coalesce({alias}.balloon_bundle_id, '') <> '' THEN '[App Message: ' || {alias}.balloon_bundle_id || ']' "
        f"WHEN coalesce({alias}.associated_message_type, 0) <> 0 THEN '[Reaction/Effect]' "
        f"ELSE '[No text content]' END)"
    )


def kind(extracted: str, alias: str = "m") -> str:
    return (
        f"(CASE WHEN {extracted} IS NOT NULL THEN 'text' "
        f"WHEN coalesce({alias}.cache_has_attachments, 0) <> 0 THEN 'attachment' "
        f"WHEN coalesce({alias}.balloon_bundle_id, '') <> '' THEN 'app' "
        f"WHEN coalesce({alias}.associated_message_type, 0) <> 0 THEN 'reaction' ELSE 'none' END)"
    )


def floor_micros(col: str) -> str:
    return f"(({col} - ((({col} % 1000) + 1000) % 1000)) // 1000)"


def epoch_ts(col: str) -> str:
    return f"make_timestamp({floor_micros(col)} + 978307200000000)"


def unknown_date(col: str) -> str:
    return f"({col} IS NULL OR {col} = 0 OR {col} = -978307200000000000)"


def readable_date(col: str) -> str:
    return f"(CASE WHEN {unknown_date(col)} THEN 'Unknown' ELSE strftime({epoch_ts(col)}, '%Y-%m-%d %H:%M:%S') END)"


def sender(alias: str = "m", ident: str = "h.contact_identifier") -> str:
    return f"(CASE WHEN coalesce({alias}.is_from_me, 0) <> 0 THEN 'Me' ELSE {ident} END)"


# One row per (archive, handle, chat, message) reachable through existing rows.
LINKS = """
SELECT cmj.archive_id, chj.handle_id, cmj.chat_id, cmj.message_id
FROM chat_message_join cmj
JOIN message mx ON mx.archive_id = cmj.archive_id AND mx.message_id = cmj.message_id
JOIN chat c ON c.archive_id = cmj.archive_id AND c.chat_id = cmj.chat_id
JOIN chat_handle_join chj ON chj.archive_id = cmj.archive_id AND chj.chat_id = cmj.chat_id
JOIN handle hx ON hx.archive_id = chj.archive_id AND hx.handle_id = chj.handle_id
"""

# Listed archives with their status, one row per archive_id.
ARCHIVE_STATUS = """
SELECT archive_id, device_id, modified_at,
  CASE WHEN size_bytes IS NULL THEN 'missing'
       WHEN header IS NULL OR NOT starts_with(hex(header), hex('SQLite format 3'::BLOB) || '00') THEN 'unreadable'
       WHEN table_names IS NULL OR NOT list_contains(table_names, 'message') THEN 'unreadable'
       ELSE 'ok' END AS status,
  CASE WHEN size_bytes IS NULL THEN 'file not found'
       WHEN header IS NULL OR NOT starts_with(hex(header), hex('SQLite format 3'::BLOB) || '00') THEN 'not an SQLite 3 database'
       WHEN table_names IS NULL THEN 'table list unreadable'
       WHEN NOT list_contains(table_names, 'message') THEN 'no message table' END AS error
FROM (SELECT DISTINCT ON (archive_id) * FROM archive_files ORDER BY archive_id)
"""
