"""Structured Streaming jobs over arriving message rows.

Messages are read as a file stream of Parquet (``message_stream``); static
tables (contacts, chats, links) are read as batch DataFrames.  Every job keeps
its progress in a checkpoint folder, so a stopped job restarts where it left
off.  Sinks only ever add files: the exactly-once file sink, or
``foreachBatch`` update logs whose readers take each key's latest row or add up
its rows.  ``run_until_caught_up`` processes whatever is available and stops,
which is how the batch entry points drive them.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from chatlake.functions.dates import (
    EPOCH_2001_UNIX_SECONDS,
    epoch_timestamp,
    floor_micros,
    is_unknown_date,
    utc_wall_time,
)
from chatlake.functions.text import is_nonempty, is_nonzero
from chatlake.model import CONTACT, MESSAGE_SCHEMA, Archive
from chatlake.operators.contacts import HANDLE_COLUMNS
from chatlake.operators.conversations import add_enrichment
from chatlake.operators.links import existing_members
from chatlake.session import run_dir

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
MESSAGE_KEY = ["archive_id", "message_id"]
CHAT_KEY, DAY_KEY = ["archive_id", "chat_id"], ["archive_id", "day"]
#: Batches of an update log from one snapshot to the next.
SNAPSHOT_EVERY = 16
#: Folders that a stream's static links are dealt to, by archive.
LINK_FOLDERS = 1_024


def message_stream(
    spark: SparkSession,
    folder: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Message rows as a stream of the Parquet files arriving in ``folder``."""
    reader = spark.readStream.schema(MESSAGE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def run_until_caught_up(query: StreamingQuery) -> None:
    """Wait for a query started with ``availableNow`` and surface its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def start_message_ingest(stream: DataFrame, store: str, checkpoint: str) -> StreamingQuery:
    """Append arriving messages to ``store`` exactly once per (archive_id, message_id).

    The file sink commits each batch in its metadata log, so a restarted query
    never writes a batch twice; de-duplication state on the message key drops
    a row delivered again by the source after a restart.  The state holds one
    key per message, so it is kept in RocksDB on the executors' disks and not
    on the heap.
    """
    conf, name = stream.sparkSession.conf, "spark.sql.streaming.stateStore.providerClass"
    before = conf.get(name)
    conf.set(name, ROCKSDB)  # a query keeps the settings that it starts with
    try:
        return (
            stream.dropDuplicates(MESSAGE_KEY)
            .writeStream.format("parquet")
            .option("path", store)
            .option("checkpointLocation", checkpoint)
            .outputMode("append")
            .trigger(availableNow=True)
            .start()
        )
    finally:
        conf.set(name, before)


def start_message_enrich(stream: DataFrame, out: str, checkpoint: str, tz: str = "UTC") -> StreamingQuery:
    """Append each arriving message with recovered text, source, display text
    and readable date.  Rows depend only on themselves, so the job is stateless."""
    enriched = add_enrichment(stream, tz).select(
        "archive_id", "message_id", "extracted_text", "source", "display_text", "readable_date"
    )
    return (
        enriched.writeStream.format("parquet")
        .option("path", out)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )


def _append_updates(path: str, current: Callable[[DataFrame], DataFrame]):
    """A ``foreachBatch`` writer that appends the batch's rows, tagged with the
    batch id; ``current`` makes the table out of such rows.  Nothing written is ever replaced: a batch that runs
    again after a restart appends identical rows with the same id.

    Batches are kept in runs of ``SNAPSHOT_EVERY``.  The first of a run also
    writes down the table as it was before, and then commits both to the list of
    runs, so readers need one snapshot and one run however long the log is.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        spark, (run, place) = batch.sparkSession, divmod(batch_id, SNAPSHOT_EVERY)
        batch.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("append").parquet(f"{path}/updates-{run}")
        if place:
            return
        snapshot = f"{path}/snapshot-{uuid.uuid4().hex}" if run else None
        if run:
            before = current(_update_rows(spark, path, run - 1))
            before.withColumn("batch_id", F.lit(batch_id - 1).cast("long")).write.parquet(snapshot)
        spark.createDataFrame([(run, snapshot)], "run long, snapshot string").write.mode("append").parquet(f"{path}/runs")

    return write


def _update_rows(spark: SparkSession, path: str, run: int | None = None) -> DataFrame:
    """The snapshot before a run of batches (the last one by default) and the
    rows of its batches."""
    runs = spark.read.parquet(f"{path}/runs")
    last = (runs if run is None else runs.where(F.col("run") == run)).orderBy(F.desc("run"), F.desc("snapshot")).first()
    updates = spark.read.parquet(f"{path}/updates-{last.run}")
    return updates if last.snapshot is None else updates.unionByName(spark.read.parquet(last.snapshot))


def latest_rows(updates: DataFrame, keys: list[str]) -> DataFrame:
    """The current table behind an update log: per key, the row of the latest batch.

    A key has at most one row per batch, so each window group is small."""
    w = Window.partitionBy(*keys).orderBy(F.col("batch_id").desc())
    return updates.withColumn("__rn", F.row_number().over(w)).where(F.col("__rn") == 1).drop("__rn", "batch_id")


def _folder_of(archive_id: str) -> Column:
    return F.pmod(F.xxhash64(archive_id), F.lit(LINK_FOLDERS)).cast("int")


def store_links(a: Archive) -> DataFrame:
    """Which chat holds which message, stored in folders by archive and sorted
    by message, so that ``links_near`` reads few of them."""
    spark, order = a.chat_message_join.sparkSession, ["folder", *MESSAGE_KEY]
    links = a.chat_message_join.select(*MESSAGE_KEY, "chat_id", _folder_of("archive_id").alias("folder"))
    path = run_dir(spark, "stream-links")
    links.repartitionByRange(*order).sortWithinPartitions(*order).write.partitionBy("folder").parquet(path)
    return spark.read.schema(links.schema).parquet(path)


def links_near(links: DataFrame, batch: DataFrame) -> DataFrame:
    """The stored links from the folders and the range of ids that the batch's
    messages lie in.  At most ``LINK_FOLDERS`` numbers pass through the driver."""
    held = batch.agg(
        F.collect_set(_folder_of("archive_id")).alias("folders"), F.min("message_id").alias("first"), F.max("message_id").alias("last")
    ).first()
    return links.where(F.col("folder").isin(held.folders) & F.col("message_id").between(held.first, held.last)).drop("folder")


def summed_links(updates: DataFrame) -> DataFrame:
    """Statistics per chat from those of single batches.  A batch that ran again
    left its rows twice, and one of them counts."""
    return (
        updates.dropDuplicates([*CHAT_KEY, "batch_id"])
        .groupBy(*CHAT_KEY)
        .agg(F.sum("links").alias("links"), F.sum("text_links").alias("text_links"), F.max("last_date").alias("last_date"))
    )


def start_contact_stats(stream: DataFrame, a: Archive, out: str, checkpoint: str) -> StreamingQuery:
    """Keep per-chat link statistics current as messages arrive.

    Each batch is joined to the static chat contents of its own archives and
    aggregated per chat (links, links with raw text, latest raw date), and the
    result appended to an update log at ``out``; no state is kept beside it.
    ``read_contact_stats`` turns the log into active-contact statistics by
    joining the small per-chat table to memberships, so a group chat's messages
    are counted once per member without fanning the stream out to members.
    """
    links, append = store_links(a), _append_updates(out, summed_links)

    def write(batch: DataFrame, batch_id: int) -> None:
        per_chat = (
            batch.join(links_near(links, batch), MESSAGE_KEY)
            .groupBy(*CHAT_KEY)
            .agg(F.count(F.lit(1)).alias("links"), F.sum("has_text").alias("text_links"), F.max("date_ns").alias("last_date"))
        )
        append(per_chat, batch_id)

    return (
        stream.select(*MESSAGE_KEY, is_nonempty("text").cast("long").alias("has_text"), "date_ns")
        .writeStream.foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def read_contact_stats(spark: SparkSession, a: Archive, out: str) -> DataFrame:
    """Active-contact statistics from the per-chat update log written by
    ``start_contact_stats``."""
    per_chat = summed_links(_update_rows(spark, out))
    per_handle = (
        existing_members(a)
        .join(per_chat, ["archive_id", "chat_id"], "inner")
        .groupBy(*CONTACT)
        .agg(
            F.sum("links").cast("long").alias("message_count"),
            F.sum("text_links").cast("long").alias("text_message_count"),
            F.max("last_date").alias("last_message_date"),
        )
    )
    return (
        a.handle.select(*HANDLE_COLUMNS)
        .join(per_handle, CONTACT, "inner")
        .where(F.col("message_count") > 0)
    )


def start_daily_volume(stream: DataFrame, out: str, checkpoint: str) -> StreamingQuery:
    """Messages per archive and UTC calendar day, late arrivals included.

    No watermark: a day stays open for late messages.  State holds one row
    per archive and day, which grows with calendar time, not message volume.
    Each batch appends the days it changed to an update log at ``out``.
    """
    dated = stream.where(~is_unknown_date("date_ns")).select(
        "archive_id", F.to_date(epoch_timestamp("date_ns")).alias("day"), "is_from_me"
    )
    counts = dated.groupBy("archive_id", "day").agg(
        F.count(F.lit(1)).alias("messages"), F.count_if(is_nonzero("is_from_me")).cast("long").alias("from_me")
    )
    return (
        counts.writeStream.outputMode("update")
        .foreachBatch(_append_updates(out, partial(latest_rows, keys=DAY_KEY)))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def read_daily_volume(spark: SparkSession, out: str) -> DataFrame:
    """Messages per archive and day from the update log of ``start_daily_volume``."""
    return latest_rows(_update_rows(spark, out), DAY_KEY).select(
        "archive_id", "day", "messages", "from_me"
    )


def start_windowed_volume(
    stream: DataFrame, out: str, checkpoint: str, lateness: str = "1 day", width: str = "1 hour"
) -> StreamingQuery:
    """Hourly message counts per archive over event time, finalised by a watermark.

    A window is written once the watermark (latest event time seen minus
    ``lateness``) passes its end; rows arriving later than that are dropped.
    Windows still open when the input ends are written once later input moves
    the watermark past them.
    """
    # Watermarks need an instant (TIMESTAMP); hour windows over it are aligned
    # to UTC whatever the session zone, and are reported as UTC wall time.
    unix_micros = floor_micros("date_ns") + F.lit(EPOCH_2001_UNIX_SECONDS * 1_000_000)
    timed = stream.where(~is_unknown_date("date_ns")).select(
        "archive_id", F.timestamp_micros(unix_micros).alias("event_time")
    )
    counts = (
        timed.withWatermark("event_time", lateness)
        .groupBy("archive_id", F.window("event_time", width).alias("w"))
        .agg(F.count(F.lit(1)).alias("messages"))
        .select(
            "archive_id",
            utc_wall_time(F.unix_micros(F.col("w.start"))).alias("window_start"),
            utc_wall_time(F.unix_micros(F.col("w.end"))).alias("window_end"),
            "messages",
        )
    )
    return (
        counts.writeStream.format("parquet")
        .option("path", out)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
