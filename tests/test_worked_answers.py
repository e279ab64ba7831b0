"""Reports over captures, schemas and single contacts against answers worked out
by hand, and the scans that their plans make."""

from __future__ import annotations

import glob
from datetime import datetime

from chatlake.model import  load_archive
from chatlake.operators import  contacts, conversations, diagnostics

from small_archive import S, T, small_archive


def _rows(df, *cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_late_message(spark):
    late = diagnostics.late_messages(small_archive(spark).message)
    assert _rows(late, "message_id", "date_ns", "prior_max") == [(8, 500000000, T + 180 * S)]


def _scans(df, column):
    plan = df._jdf.queryExecution().executedPlan().toString()
    return [line for line in plan.splitlines() if "FileScan" in line and column in line.split("ReadSchema")[1]]


def test_messages_are_read_once_and_filtered_at_the_scan(spark, sf001):
    a = load_archive(spark, sf001)
    assert len(_scans(conversations.contact_messages(a, carry=["date_ns"]), "date_ns")) == 1
    raw = _scans(diagnostics.empty_message_report(a), "text:string")
    assert raw and all("Or(IsNull(text),EqualTo(text,))" in line for line in raw)
