"""Web archives: pages written as WARC files by many tasks, and read back.

Pages are cut into ranges of their ids that hold about equal bytes, sorted
inside each range and written by one task per range, record by record.  A file
is closed once its compressed size reaches a limit and the next one begins.
Ranges, names, record ids and digests depend on the pages alone, so a rerun
gives the same files.

A task writes under a temporary name and renames the file when it is whole.
What it returns becomes the manifest: a file counts only if the manifest names
it, so leftovers of lost tasks are never read.

Of pages with equal payloads, the one with the greatest id is written in full
and the others as revisits of it, unless the payload is short.  Which page
revisits which is found on digests; those decisions then travel to the pages'
ranges as rows of their own, so page contents are shuffled once.

NULL html is an empty payload; a NULL url is left out.  Extra columns are
ignored.  Rows that repeat a page id are all written, each by its own payload.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chatlake.llm.sorted_arrays import count_upto
from chatlake.session import opened, run_dir, stored

#: Payload bytes that a range holds, about, and ids sampled for each range.
RANGE_BYTES, SAMPLED_IDS = 64 << 20, 8
#: Compressed bytes at which a file is closed.
FILE_BYTES = 64 << 20
#: Payloads below this many bytes are always written in full.
REVISIT_BYTES = 1_000
#: Date of records whose pages carry none.
DATE = "1970-01-01T00:00:00Z"
READ_BYTES = 1 << 20


def record(kind: str, fields: dict[str, str | None], block: bytes) -> bytes:
    """One WARC record as a gzip member of its own."""
    head = {"WARC-Type": kind, **fields, "Content-Length": str(len(block))}
    lines = [f"{k}: {re.sub(r'[\x00-\x1f\x7f]', lambda c: f'%{ord(c[0]):02X}', v)}" for k, v in head.items() if v is not None]
    whole = "\r\n".join(["WARC/1.1", *lines, "", ""]).encode() + block + b"\r\n\r\n"
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(whole) + packer.flush()


def labelled(digest: bytes) -> str:
    return "sha1:" + base64.b32encode(digest).decode()


def record_id(of: int | str | None) -> str:
    """The same for the same page id or file name."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_OID, f'page {of}').urn}>"


def page_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, refers_url: str | None, date: str) -> bytes:
    """A response, or a revisit if ``refers_to`` is given."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = http + payload if refers_to is None else http
    fields = {
        "WARC-Record-ID": record_id(page_id),
        "WARC-Date": date,
        "WARC-Target-URI": url,
        "WARC-Payload-Digest": labelled(hashlib.sha1(payload).digest()),
        "WARC-Block-Digest": labelled(hashlib.sha1(block).digest()),
        "Content-Type": "application/http;msgtype=response",
        "Page-ID": None if page_id is None else str(page_id),
    }
    if refers_to is None:
        return record("response", fields, block)
    fields |= {
        "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
        "WARC-Refers-To": record_id(refers_to),
        "WARC-Refers-To-Target-URI": refers_url,
        "WARC-Refers-To-Date": date,
        "Refers-To-Page-ID": str(refers_to),
    }
    return record("revisit", fields, block)


class RollingWriter:
    """Files of one range, each under a temporary name until it is whole."""

    def __init__(self, folder: str, number: int, limit: int, date: str):
        self.store, self.folder = opened(folder)
        self.number, self.limit, self.date = number, limit, date
        self.files: list[tuple[str, int, int]] = []
        self.out = None

    def write(self, data: bytes) -> None:
        if self.out is None:
            self.name = f"pages-{self.number:05d}-{len(self.files):05d}.warc.gz"
            self.temporary = f"{self.folder}/.{self.name}.{uuid.uuid4().hex}"
            self.out, self.records, self.size = self.store.open_output_stream(self.temporary, compression=None), 0, 0
            info = {"WARC-Record-ID": record_id(self.name), "WARC-Date": self.date, "WARC-Filename": self.name, "Content-Type": "application/warc-fields"}
            self.put(record("warcinfo", info, b"format: WARC File Format 1.1\r\n"))
        self.put(data)
        self.records += 1
        if self.size >= self.limit:
            self.close()

    def put(self, data: bytes) -> None:
        self.out.write(data)
        self.size += len(data)

    def close(self) -> None:
        if self.out is not None:
            self.out.close()
            self.store.move(self.temporary, f"{self.folder}/{self.name}")
            self.files.append((self.name, self.records, self.size))
            self.out = None


def revisits(pages: DataFrame, least: int) -> DataFrame:
    """``(page_id, digest, refers_to, refers_url)`` of pages whose payload a later page has."""
    known = pages.where(F.col("size") >= least)
    latest = known.groupBy("digest", "size").agg(F.max(F.struct("page_id", "url")).alias("last"), F.count(F.lit(1)).alias("n")).where("n > 1")
    pairs = known.select("page_id", "digest", "size").join(latest, ["digest", "size"])
    return pairs.where("page_id < last.page_id").select("page_id", "digest", F.col("last.page_id").alias("refers_to"), F.col("last.url").alias("refers_url")).distinct()


def range_starts(sizes: DataFrame) -> tuple[int, DataFrame]:
    """The number of ranges, and one row ``(starts)`` with the ascending first ids
    of all ranges but the first, so that each holds about ``RANGE_BYTES``.

    Ids are drawn with a chance that grows with their ``size``; only this sample,
    a few ids for each range, is put in order."""
    total = sizes.agg(F.sum("size")).first()[0] or 0
    ranges = int(total // RANGE_BYTES) + 1
    luck = F.pmod(F.xxhash64("page_id", "digest", F.lit("ranges")), F.lit(1 << 30)) / F.lit(float(1 << 30))
    hits = F.floor(F.col("size") * F.lit(ranges * SAMPLED_IDS / max(1, total)) + luck)
    drawn = sizes.where("page_id IS NOT NULL").groupBy("page_id").agg(F.sum(hits).alias("hits")).where("hits > 0")
    seen = drawn.withColumn("upto", F.sum("hits").over(Window.orderBy("page_id"))).withColumn("whole", F.sum("hits").over(Window.partitionBy()))
    number = lambda hits: F.floor(hits * ranges / F.col("whole"))
    starts = seen.where(number(F.col("upto") - F.col("hits")) < number(F.col("upto"))).where("upto < whole")
    found = stored(starts.agg(F.sort_array(F.collect_list("page_id")).alias("starts")), "range-starts")
    return found.select(F.size("starts")).first()[0] + 1, found


def write_pages(pages: DataFrame, folder: str, file_bytes: int = FILE_BYTES, revisit_bytes: int = REVISIT_BYTES, date: str = DATE) -> DataFrame:
    """The manifest: ``path, records, bytes`` of every file written to ``folder``."""
    html = F.coalesce(F.col("html").cast("string"), F.lit(""))
    given = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), html.cast("binary").alias("html"))
    narrow = stored(given.select("page_id", "url", F.sha1("html").alias("digest"), F.octet_length("html").cast("long").alias("size")), "page-digests")
    ranges, starts = range_starts(narrow.withColumn("size", F.col("size") + 1))
    decisions = revisits(narrow, revisit_bytes)
    nothing = lambda *names: [F.lit(None).cast("binary" if n == "html" else "long" if n == "refers_to" else "string").alias(n) for n in names]
    rows = given.select("page_id", F.sha1("html").alias("digest"), "url", "html", *nothing("refers_to", "refers_url"), F.lit(True).alias("is_page")).unionByName(
        decisions.select("page_id", "digest", *nothing("url", "html"), "refers_to", "refers_url", F.lit(False).alias("is_page"))
    )
    # One row of starts goes to every task: 8 bytes for each RANGE_BYTES of pages.
    ranged = rows.crossJoin(F.broadcast(starts)).withColumn("range", count_upto(F.col("starts"), F.col("page_id"))).drop("starts")
    ranged = ranged.repartitionById(ranges, "range")
    ordered = ranged.sortWithinPartitions("range", "page_id", "digest", "is_page")
    store, root = opened(folder)
    store.create_dir(root)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        writer, decided, files = None, None, []
        for batch in batches:
            for page_id, digest, url, payload, refers_to, refers_url, is_page, number in zip(*batch.columns):
                if writer is None or writer.number != number.as_py():
                    if writer:
                        writer.close()
                        files += writer.files
                    writer = RollingWriter(folder, number.as_py(), file_bytes, date)
                if not is_page.as_py():
                    decided = (page_id.as_py(), digest.as_py()), (refers_to.as_py(), refers_url.as_py())
                    continue
                refers = decided[1] if decided and decided[0] == (page_id.as_py(), digest.as_py()) else (None, None)
                writer.write(page_record(page_id.as_py(), url.as_py(), payload.as_py(), *refers, date))
        if writer:
            writer.close()
            files += writer.files
        names, records, sizes = zip(*files) if files else ((), (), ())
        columns = [pa.array([f"{folder}/{n}" for n in names], pa.string()), pa.array(records, pa.int64()), pa.array(sizes, pa.int64())]
        yield pa.RecordBatch.from_arrays(columns, names=["path", "records", "bytes"])

    return stored(ordered.mapInArrow(write, "path string, records long, bytes long"), "warc-manifest")


def records_in(stream) -> Iterator[tuple[dict[str, str], bytes]]:
    """``(fields, block)`` of each record of a compressed archive, holding one
    record at a time."""
    raw = b""
    while True:
        unpacker, parts = zlib.decompressobj(31), []
        while not unpacker.eof:
            if not raw:
                raw = stream.read(READ_BYTES)
                if not raw:
                    if parts:
                        raise ValueError("the archive ends inside a record")
                    return
            parts.append(unpacker.decompress(raw))
            raw = unpacker.unused_data
        head, _, rest = b"".join(parts).partition(b"\r\n\r\n")
        fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
        yield fields, rest[: int(fields["Content-Length"])]


def read_pages(manifest: DataFrame) -> DataFrame:
    """One row per page record of the manifest's files: ``page_id, url,
    record_type, payload`` (NULL for revisits), ``payload_bytes,
    payload_digest`` (hex SHA-1) and ``refers_to``.  A response whose payload
    does not match its digest is an error."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["page_id", "url", "record_type", "payload", "payload_bytes", "payload_digest", "refers_to"]
        kinds = [pa.int64(), pa.string(), pa.string(), pa.binary(), pa.int64(), pa.string(), pa.int64()]
        send = lambda rows: pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=names)
        for path in (p.as_py() for batch in batches for p in batch.column(0)):
            store, place = opened(path)
            rows, held = [], 0
            with store.open_input_stream(place, compression=None) as stream:
                for fields, block in records_in(stream):
                    kind = fields["WARC-Type"]
                    if kind == "warcinfo":
                        continue
                    head, _, payload = block.partition(b"\r\n\r\n")
                    size = int(re.search(rb"\r\nContent-Length: (\d+)", head)[1])
                    digest = base64.b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:"))
                    if kind == "response" and (len(payload) != size or hashlib.sha1(payload).digest() != digest):
                        raise ValueError(f"{path}: the payload of {fields['WARC-Record-ID']} is damaged")
                    number = lambda name: int(fields[name]) if name in fields else None
                    rows.append((number("Page-ID"), fields.get("WARC-Target-URI"), kind, payload if kind == "response" else None, size, digest.hex(), number("Refers-To-Page-ID")))
                    held += len(payload)
                    if held >= 8 * READ_BYTES:
                        yield send(rows)
                        rows, held = [], 0
            if rows:
                yield send(rows)

    schema = "page_id long, url string, record_type string, payload binary, payload_bytes long, payload_digest string, refers_to long"
    number = F.row_number().over(Window.orderBy("path"))
    files = manifest.select("path", number.alias("number")).repartitionById(max(1, manifest.count()), "number")
    return files.select("path").mapInArrow(read, schema)


def archive_folder(pages: DataFrame) -> str:
    """A new folder for archives under the session's shared folder."""
    return run_dir(pages.sparkSession, "warc")
