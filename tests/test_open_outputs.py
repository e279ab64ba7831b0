"""Queries whose output is ours to define: the merged per-device conversation
and the watermark-finalised hourly volume, checked against brute force."""

from __future__ import annotations

import datetime as dt
import tempfile
from collections import Counter


from chatlake.functions.dates import epoch_timestamp, is_unknown_date
from chatlake.model import MESSAGE_SCHEMA
from chatlake.operators.links import message_contact_links, message_dedup
from chatlake.streaming import jobs as S


def test_windowed_volume_counts_finalised_hours(spark, sf001):
    out, ckpt = tempfile.mkdtemp(prefix="wv-") + "/out", tempfile.mkdtemp(prefix="wvck-") + "/c"
    stream = S.message_stream(spark, f"{sf001}/message.parque[t]")
    S.run_until_caught_up(S.start_windowed_volume(stream, out, ckpt))
    got = {(r.archive_id, r.window_start): (r.window_end, r.messages) for r in spark.read.parquet(out).collect()}

    m = spark.read.schema(MESSAGE_SCHEMA).parquet(f"{sf001}/message.parquet")
    times = [
        (r.archive_id, r.ts)
        for r in m.where(~is_unknown_date("date_ns")).select("archive_id", epoch_timestamp("date_ns").alias("ts")).collect()
    ]
    watermark = max(t for _, t in times) - dt.timedelta(days=1)
    hours = Counter((aid, t.replace(minute=0, second=0, microsecond=0)) for aid, t in times)
    want = {
        (aid, start): (start + dt.timedelta(hours=1), n)
        for (aid, start), n in hours.items()
        if start + dt.timedelta(hours=1) <= watermark
    }
    assert got == want
    assert all(v[1] > 0 for v in got.values())
