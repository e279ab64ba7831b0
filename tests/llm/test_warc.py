"""Archives: exact round trips, revisits, rolled files, equal reruns."""

from __future__ import annotations

import gzip
import hashlib
import re
from pathlib import Path

from pyspark.sql import functions as F

from chatlake.llm import warc as W


def test_round_trip(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(W, "RANGE_BYTES", 100_000)
    long, short = "é" * 700, "x" * 999
    htmls = [None, "", short, short, long, long, "a" * 1000, long, "\r\n\r\nWARC/1.1\r\n" * 90, "big" * 500_000]
    htmls += [f"page {i} " * 300 for i in range(300)]
    rows = [(i, None if i % 7 == 0 else f"http://h/{i}\r\nX: y", h, "extra") for i, h in enumerate(htmls)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, digest string")
    manifest = W.write_pages(pages, str(tmp_path / "one"), file_bytes=20_000)
    found = {r.page_id: r for r in W.read_pages(manifest).collect()}
    assert len(found) == len(htmls) and manifest.count() > 5
    for i, html in enumerate(htmls):
        raw, r = (html or "").encode(), found[i]
        assert (r.payload_bytes, r.payload_digest) == (len(raw), hashlib.sha1(raw).hexdigest())
        same = max(k for k, h in enumerate(htmls) if (h or "").encode() == raw)
        revisit = len(raw) >= 1000 and same != i
        assert (r.record_type, r.refers_to) == (("revisit", same) if revisit else ("response", None))
        assert r.payload == (None if revisit else raw)
        assert (r.url is None) == (i % 7 == 0)
    W.write_pages(pages.repartition(5), str(tmp_path / "two"), file_bytes=20_000)
    one, two = ({p.name: p.read_bytes() for p in (tmp_path / n).glob("pages-*")} for n in ("one", "two"))
    assert one == two
    assert gzip.decompress(next(iter(one.values()))).startswith(b"WARC/1.1\r\nWARC-Type: warcinfo\r\n")
    ids = re.findall(rb"WARC-Record-ID: (\S+)", b"".join(map(gzip.decompress, one.values())))
    assert len(set(ids)) == len(ids) == len(htmls) + len(one)
    assert not list(Path(tmp_path).glob("*/.pages*"))
    assert W.read_pages(W.write_pages(pages.limit(0), str(tmp_path / "none"))).count() == 0


def test_repeated_ids_keep_their_own_payloads(spark, tmp_path):
    one, two, three = "one " * 300, "two " * 300, "three " * 300
    rows = [(1, one), (1, two), (1, three), (2, one), (2, three), (3, three)]
    pages = spark.createDataFrame([(i, f"http://h/{i}", h) for i, h in rows], "page_id long, url string, html string")
    found = W.read_pages(W.write_pages(pages, str(tmp_path / "repeated"))).collect()
    digest = lambda html: hashlib.sha1(html.encode()).hexdigest()
    wanted = [(1, one, 2), (1, two, None), (1, three, 3), (2, one, None), (2, three, 3), (3, three, None)]
    assert {(r.page_id, r.payload_digest, r.refers_to) for r in found} == {(i, digest(h), to) for i, h, to in wanted}
    assert len(found) == 6 and {r.payload.decode() for r in found if r.payload} == {one, two, three}


def test_each_task_writes_one_range_however_many_there_are(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(W, "RANGE_BYTES", 500)
    pages = spark.range(60_000).selectExpr("id * 3 AS page_id", "'u' AS url", "repeat('x', 60) AS html")
    sizes = pages.selectExpr("page_id", "sha1(html) AS digest", "61L AS size")
    ranges, starts = W.range_starts(sizes)
    assert ranges > 4_096 and len(starts.first().starts) == ranges - 1
    held = sizes.crossJoin(starts).groupBy(W.count_upto(F.col("starts"), F.col("page_id")).alias("range")).count().collect()
    assert sorted(r.range for r in held) == list(range(ranges)) and max(r["count"] for r in held) < 60
    monkeypatch.setattr(W, "RANGE_BYTES", 100_000)
    manifest = W.write_pages(pages, str(tmp_path / "many")).collect()
    numbers = [r.path.rsplit("-", 2)[1] for r in manifest]
    assert len(set(numbers)) == len(numbers) > 20 and sum(r.records for r in manifest) == 60_000


def test_names_of_object_stores():
    for scheme in ("s3", "s3a", "s3n"):
        store, path = W.opened(f"{scheme}://bucket/folder?region=eu-west-1")
        assert (store.type_name, path) == ("s3", "bucket/folder")
