"""Per-message rules: text recovery, dates, export names and payload dumps.

Exact value cases, plus property tests against small Python models written
from the rules themselves."""

from __future__ import annotations

import re

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from chatlake.functions import dates as D
from chatlake.functions import text as T

M = b"\x01NSAttributedString\x00"
S = 10**9
T0 = 725760000000000000

TEXT_CASES = [
    ("\t hi\n", M + b"a" * 30, None, "hi", "text"),
    ("￼", None, None, "￼", "text"),
    (" ", M + b"a" * 21, None, "a" * 21, "attributed_body"),
    (None, M + b"a" * 20, None, None, "none"),
    (None, M + b"a" * 20, b"next", "next", "payload_data"),
    (None, M + b"b" * 21 + b"\x00" + b"z" * 21, None, "b" * 21, "attributed_body"),
    (None, M + b"b" * 21 + b"\n" + b"a" * 22, None, "a" * 22, "attributed_body"),
    (None, M + b"NSFW " + b"x" * 30, None, None, "none"),
    (None, M + b"__kIM" + b"x" * 30, None, None, "none"),
    (None, M + b"+)" + b"x" * 41, None, "+)" + "x" * 41, "attributed_body"),
    (None, M + "meet me at the corner café".encode(), None, "meet me at the corner caf", "attributed_body"),
    (None, None, b"NSMutableAttributedString\x00" + b"p" * 21, "p" * 21, "payload_data"),
    (None, " café ".encode(), None, " café ", "attributed_body"),
    (None, b"  ", b"next", "  ", "attributed_body"),
    ("", b"", b"\xed\xa0\x80", None, "none"),
    ("​", None, None, "​", "text"),
    (None, None, b"\xef\xbb\xbfbom\x00", "﻿bom\x00", "payload_data"),
    (None, None, b"\xc0\xaf", None, "none"),
    (None, None, b"\xe2\x82", None, "none"),
]


def _message_text(spark, rows):
    df = spark.createDataFrame(rows, "text string, attributed_body binary, payload_data binary")
    return [(r.extracted_text, r.source) for r in T.with_message_text(df).collect()]


def test_text_recovery_cases(spark):
    got = _message_text(spark, [c[:3] for c in TEXT_CASES])
    assert got == [(c[3], c[4]) for c in TEXT_CASES]


DATE_CASES = [
    (None, "Unknown"),
    (0, "Unknown"),
    (-978307200 * S, "Unknown"),
    (-S, "2000-12-31 23:59:59"),
    (725760000, "2001-01-01 00:00:00"),
    (731730600 * S, "2024-03-10 02:30:00"),
    (T0 + S - 1, "2024-01-01 00:00:00"),
    (-1, "2000-12-31 23:59:59"),
]


@pytest.mark.parametrize("session_zone", ["UTC", "America/New_York", "Asia/Kolkata"])
def test_readable_date_does_not_depend_on_session_zone(spark, session_zone):
    spark.conf.set("spark.sql.session.timeZone", session_zone)
    try:
        df = spark.createDataFrame([(c[0],) for c in DATE_CASES], "date_ns long")
        got = [r[0] for r in df.select(D.readable_date("date_ns")).collect()]
        assert got == [c[1] for c in DATE_CASES]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_readable_date_in_another_zone(spark):
    df = spark.createDataFrame([(T0,), (731730600 * S,)], "date_ns long")
    got = [r[0] for r in df.select(D.readable_date("date_ns", "America/New_York")).collect()]
    assert got == ["2023-12-31 19:00:00", "2024-03-09 21:30:00"]


def test_epoch_timestamp_floors(spark):
    import datetime as dt

    df = spark.createDataFrame([(0,), (-1,), (1999,), (None,)], "date_ns long")
    got = [r[0] for r in df.select(D.epoch_timestamp("date_ns")).collect()]
    base = dt.datetime(2001, 1, 1)
    assert got == [base, base - dt.timedelta(microseconds=1), base + dt.timedelta(microseconds=1), None]


# Models written from the rules -------------------------------------------------

_WS = set(T.WHITESPACE)


def model_clean(text):
    if text is None:
        return None
    out = text.strip("".join(_WS))
    return out or None


def model_rich(blob):
    if not blob or not any(m.encode() in blob for m in T.RICH_TEXT_MARKERS):
        return None
    best = ""
    for run in re.findall(rb"[\x20-\x7e]+", blob):
        s = run.decode("ascii")
        if len(s) >= 21 and not s.startswith(("NS", "__kIM")) and len(s) > len(best):
            best = s
    return best or None


def model_blob(blob):
    if not blob:
        return None
    if any(m.encode() in blob for m in T.RICH_TEXT_MARKERS):
        return model_rich(blob)
    try:
        return blob.decode("utf-8") or None
    except UnicodeDecodeError:
        return None


pieces = st.sampled_from(
    [b"NSAttributedString", b"NSMutableAttributedString", b"NS", b"__kIM", b"a" * 21, b"b" * 25, b"\n", b"\x00",
     b"\xc3\xa9", b"\xff", b" ", b"x" * 5, b"\xed\xa0\x80", b"+)"]
)
blobs = st.one_of(st.none(), st.lists(pieces, max_size=8).map(b"".join), st.binary(max_size=40))
texts = st.one_of(st.none(), st.text(alphabet=st.sampled_from(list(T.WHITESPACE) + ["a", "é", "​", "￼"]), max_size=6))


@settings(max_examples=60, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(st.tuples(texts, blobs, blobs), min_size=1, max_size=25))
def test_message_text_matches_model(spark, rows):
    got = _message_text(spark, rows)
    expected = []
    for text, ab, pd in rows:
        for value, source in ((model_clean(text), "text"), (model_blob(ab), "attributed_body"), (model_blob(pd), "payload_data")):
            if value is not None:
                expected.append((value, source))
                break
        else:
            expected.append((None, "none"))
    assert got == expected


@settings(max_examples=30, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=st.lists(texts, min_size=1, max_size=20))
def test_clean_is_idempotent(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "text string")
    once = df.select(T.clean_plain_text("text").alias("text"))
    twice = once.select(T.clean_plain_text("text").alias("text"))
    a = [r[0] for r in once.collect()]
    assert a == [r[0] for r in twice.collect()]
    assert a == [model_clean(v) for v in values]
