"""Pipelines over the small hand-built archive, checked against answers worked
out by hand: fan-out, dangling links, ties and placeholders."""

from __future__ import annotations

from pyspark.sql import functions as F

from chatlake.operators import contacts as C
from chatlake.operators import conversations as V
from chatlake.operators import diagnostics as D
from chatlake.operators import links as K

from small_archive import S, T, small_archive


def _rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_search_contacts_counts_join_rows(spark):
    a = small_archive(spark)
    got = _rows(C.search_contacts(a), "handle_id", "message_count", "text_message_count", "last_message_date", "rank")
    assert got == [
        (1, 8, 3, T + 180 * S, 1),
        (2, 2, 1, T + 180 * S, 2),
        (3, 2, 1, T + 300 * S, 3),
    ]


def test_contact_stats_keeps_handles_without_messages(spark):
    stats = C.contact_stats(small_archive(spark))
    assert _rows(stats.where("handle_id in (4, 5)"), "handle_id", "message_count", "last_message_date") == [
        (4, 0, None),
        (5, 0, None),
    ]


def test_outer_and_inner_links_agree(spark):
    a = small_archive(spark)
    outer = K.contact_message_links(a).where(F.col("message_id").isNotNull())
    inner = K.message_contact_links(a)
    assert _rows(outer, "handle_id", "chat_id", "message_id") == _rows(inner, "handle_id", "chat_id", "message_id")
    # Handle 5's only membership is to a missing chat: one row, chat and message NULL.
    assert _rows(K.contact_message_links(a).where("handle_id = 5"), "chat_id", "message_id") == [(None, None)]


def test_search_term_cases(spark):
    handles = small_archive(spark).handle
    cases = {
        "": [1, 2, 3, 4, 5],
        "EXAMPLE": [2, 4],
        "ÉMILE": [],
        "(555)": [1],
        "555_000001": [1, 3],
        "ann%com": [2],
        "n\\_L": [],
    }
    for term, expected in cases.items():
        got = sorted(r.handle_id for r in C.contact_filter(handles, term).collect())
        assert got == expected, term


def test_conversation_extract_rows(spark):
    a = small_archive(spark)
    got = _rows(
        V.conversation_extract(a), "handle_id", "seq", "message_id", "readable_date", "sender", "display_text"
    )
    assert got == [
        (1, 1, 5, "Unknown", "+15550000001", "[Reaction/Effect]"),
        (1, 2, 7, "Unknown", "Me", "plain"),
        (1, 3, 1, "2024-01-01 00:00:00", "Me", "hi"),
        (1, 4, 2, "2024-01-01 00:01:00", "+15550000001", "see you at the station at noon"),
        (1, 5, 3, "2024-01-01 00:02:00", "+15550000001", "[Attachment]"),
        (1, 6, 4, "2024-01-01 00:02:00", "+15550000001", "[App Message: com.example.game]"),
        (1, 7, 6, "2024-01-01 00:03:00", "+15550000001", 'a,"b"\nc'),
        (2, 1, 7, "Unknown", "Me", "plain"),
        (2, 2, 6, "2024-01-01 00:03:00", "Ann_Lee@Example.com", 'a,"b"\nc'),
        (3, 1, 8, "2001-01-01 00:00:00", "+15550000001", "[No text content]"),
        (3, 2, 9, "2024-01-01 00:05:00", "+15550000001", "ok"),
    ]


def test_limited_extraction_keeps_earliest(spark):
    got = _rows(V.conversation_extract(small_archive(spark), limit=2), "handle_id", "seq", "message_id")
    assert got == [(1, 1, 5), (1, 2, 7), (2, 1, 7), (2, 2, 6), (3, 1, 8), (3, 2, 9)]


def test_extraction_coverage(spark):
    got = _rows(V.extraction_coverage(V.message_facts(small_archive(spark))), "handle_id", "with_text", "messages")
    assert got == [(1, 4, 7), (2, 2, 2), (3, 1, 2)]


def test_empty_message_report_keeps_duplicate_links(spark):
    a = small_archive(spark)
    report = D.empty_message_report(a).where("handle_id = 1")
    got = _rows(report, "seq", "message_id", "chat_id", "payload_length", "payload_hex")
    assert got == [
        (1, 7, 11, 5, "706C61696E"),
        (2, 2, 10, 0, None),
        (3, 3, 10, 0, None),
        (4, 3, 14, 0, None),
        (5, 4, 10, 2, "FFFE"),
    ]


def test_message_total_and_profile(spark):
    a = small_archive(spark)
    profile = D.text_field_profile(a.message).collect()[0]
    assert (profile.non_empty_text, profile.null_text, profile.empty_text, profile.rich_blob, profile.payload) == (
        5,
        4,
        1,
        1,
        2,
    )


def test_archives_are_isolated(spark):
    """The same archive under two ids gives the same per-archive results."""
    one = _rows(C.search_contacts(small_archive(spark, ("a0",))), "handle_id", "message_count", "rank")
    both = C.search_contacts(small_archive(spark, ("a0", "a1")))
    assert _rows(both.where("archive_id = 'a1'"), "handle_id", "message_count", "rank") == one
    assert _rows(both.where("archive_id = 'a0'"), "handle_id", "message_count", "rank") == one


def test_orphans_and_dangling_links(spark):
    a = small_archive(spark)
    assert _rows(D.orphan_messages(a), "message_id", "display_text") == [(10, "orphan")]
    r = D.dangling_link_report(a).collect()[0]
    assert (
        r.membership_missing_chat,
        r.membership_missing_handle,
        r.content_missing_chat,
        r.content_missing_message,
        r.messages_without_chat,
    ) == (1, 0, 1, 1, 1)


def test_links_are_dealt_out_before_they_are_compared(spark, capsys):
    links = K.message_contact_links(small_archive(spark))
    K.message_dedup(links).explain()
    after, read = capsys.readouterr().out.split("REPARTITION_BY_COL")
    assert "HashAggregate" in after and "HashAggregate" not in read
    assert K.message_dedup(links.union(links)).count() == K.message_dedup(links).count() == links.select("archive_id", "handle_id", "message_id").distinct().count()
