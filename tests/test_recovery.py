"""Loads, files and streams that must not lose rows: shrinking listings, other
time zones, odd row ids, locked and damaged files, tables kept as folders."""

from __future__ import annotations

import sqlite3

import pytest

from chatlake import jobs
from chatlake.sources import ingest as IN


def counts(spark, store):
    return {name: df.count() for name, df in IN.read_store(spark, store).items()}


@pytest.mark.parametrize("job", [jobs.message_stream_ingest, jobs.streaming_message_enrich, jobs.streaming_contact_stats,
                                 jobs.streaming_daily_volume, jobs.streaming_windowed_volume])
def test_streams_read_folders_and_go_on(spark, sf001, tmp_path, job):
    for name in ("handle", "chat", "chat_handle_join", "chat_message_join", "archive_files", "message_columns"):
        (tmp_path / f"{name}.parquet").symlink_to(f"{sf001}/{name}.parquet")
    table = spark.read.parquet(f"{sf001}/message.parquet")
    parts = table.repartition(2, "message_id")
    parts.where("message_id % 2 = 0").write.parquet(str(tmp_path / "message.parquet"))
    progress = str(tmp_path / "progress")
    job(spark, str(tmp_path), progress)
    parts.where("message_id % 2 = 1").write.mode("append").parquet(str(tmp_path / "message.parquet"))
    found = job(spark, str(tmp_path), progress)
    if job is jobs.streaming_windowed_volume:  # its later rows may come too late
        assert found.count() > 0
    else:
        assert sorted(map(str, found.collect())) == sorted(map(str, job(spark, sf001).collect()))
