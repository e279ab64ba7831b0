"""Secrets in text, told apart from examples by who else has them.

Each text is scanned for candidates of several kinds.  A candidate's value is
hashed, and over the whole corpus every hash gets the number of distinct
repositories and owners that hold it.  A value that many owners hold is a
copied example, such as a key from a tutorial; one that few hold looks live.

The base kinds (assign, access, hex) are always reported.  The other kinds are
looser or rarer patterns, and are reported only while their value looks live.

Values meet by hash in two summing steps, first per owner and then per value,
so a value copied into a third of all documents is added up where it is read.
Only hashes, positions and counts are shuffled, never texts.

NULL texts count as empty.  A document without a repository counts as one
unnamed owner.  Repeated rows are scanned and returned each for itself.
Positions are code points, with the end exclusive.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatlake.session import stored

#: A private key between its marks: header lines if it has any, then base64; line ends may be escaped, as in JSON.
PRIVATE_KEY = (
    r"-----BEGIN [A-Z ]*PRIVATE KEY-----(?!-)"
    r"(?:(?:\s|\\+[nrt])*+[A-Za-z][A-Za-z0-9-]*+:(?:[^\r\n\\-]|-(?!----))*+)*+"
    r"[A-Za-z0-9+/=\s\\]*+-----END [A-Z ]*PRIVATE KEY-----"
)
#: Kinds always reported: pattern, and the least length of its value (the last group, or all of it).
BASE_KINDS = {
    "assign": (re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A), 6),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 20),
    "hex": (re.compile(r"[0-9a-f]{24,}"), 24),
}
#: Kinds reported while they look live: keys with well-known prefixes, signed web tokens, private keys, logins in addresses.
LIVE_KINDS = {
    "prefixed": (re.compile(r"\b(?:gh[pousr]_[A-Za-z0-9]{36,}|glpat-[\w-]{20,}|xox[abprs]-[A-Za-z0-9-]{10,}|[sr]k_live_[A-Za-z0-9]{16,}|AIza[\w-]{35})", re.A), 0),
    "jwt": (re.compile(r"\beyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,}", re.A), 0),
    "private_key": (re.compile(PRIVATE_KEY), 0),
    "login": (re.compile(r"\b[a-z][a-z0-9+.-]{1,20}://[^\s:/@]*+:([^\s:/@]{6,}+)(?=@)", re.A), 0),
}
KINDS = list(BASE_KINDS | LIVE_KINDS)
#: A value held by this many owners, or by this many repositories, is a copied example.
EXAMPLE_OWNERS, EXAMPLE_REPOSITORIES = 5, 10

SPAN = "struct<start: long, kind: int, end: long, value: binary>"


def candidates(text: str) -> list[tuple[int, int, int, bytes]]:
    """``(start, kind number, end, value hash)`` in order of start, then kind."""
    found = []
    for number, (pattern, least) in enumerate((BASE_KINDS | LIVE_KINDS).values()):
        for match in pattern.finditer(text):
            value = match[pattern.groups]
            if len(value) >= least:
                digest = hashlib.blake2b(value.encode("utf-8", "surrogatepass"), digest_size=16).digest()
                found.append((match.start(), number, match.end(), digest))
    return sorted(found)


def scanned(docs: DataFrame, id_col: str, text_col: str, repository_col: str) -> DataFrame:
    """One row per document with its candidates; texts stay behind."""
    kind = pa.list_(pa.struct([("start", pa.int64()), ("kind", pa.int32()), ("end", pa.int64()), ("value", pa.binary())]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ("start", "kind", "end", "value")
        for batch in batches:
            spans = [[dict(zip(names, s)) for s in candidates(text.as_py() or "")] for text in batch.column(2)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(spans, kind)], names=["doc_id", "repository", "spans"])

    given = docs.select(F.col(id_col).cast("long"), F.col(repository_col).cast("string"), F.col(text_col).cast("string"))
    return given.mapInArrow(scan, f"doc_id long, repository string, spans array<{SPAN}>")


def owner_of(repository: Column) -> Column:
    """``owner`` of ``owner/name``; a name without an owner owns itself."""
    return F.coalesce(F.substring_index(repository, "/", 1), F.lit(""))


def find_secrets(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    repository_col: str = "source",
    example_owners: int = EXAMPLE_OWNERS,
    example_repositories: int = EXAMPLE_REPOSITORIES,
) -> DataFrame:
    """``doc_id`` and ``spans`` of every document: an array, by start and then
    kind, of ``start, kind, end, name, owners, repositories, live``."""
    found = stored(
        scanned(docs, id_col, text_col, repository_col).withColumn("row", F.monotonically_increasing_id()), "secret-candidates"
    )
    each = found.select("row", owner_of(F.col("repository")).alias("owner"), F.coalesce("repository", F.lit("")).alias("repository"), F.inline("spans"))
    held = (
        each.groupBy("value", "owner", "repository").agg(F.lit(1).alias("one"))
        .groupBy("value", "owner").agg(F.sum("one").alias("repositories"))
        .groupBy("value").agg(F.count(F.lit(1)).alias("owners"), F.sum("repositories").alias("repositories"))
    )
    live = (F.col("owners") < example_owners) & (F.col("repositories") < example_repositories)
    name = F.element_at(F.array(*map(F.lit, KINDS)), F.col("kind") + 1)
    judged = (
        each.select("row", "start", "kind", "end", "value")
        .join(held, "value")
        .withColumn("live", live)
        .where(F.col("live") | (F.col("kind") < len(BASE_KINDS)))
        .groupBy("row")
        .agg(F.sort_array(F.collect_list(F.struct("start", "kind", "end", name.alias("name"), "owners", "repositories", "live"))).alias("spans"))
    )
    none = F.array().cast(judged.schema["spans"].dataType)
    return found.select("row", "doc_id").join(judged, "row", "left").select("doc_id", F.coalesce("spans", none).alias("spans"))


def mask_secrets(docs: DataFrame, mask: str = "<SECRET>", text_col: str = "text", **how) -> DataFrame:
    """``docs`` with every live-looking secret's span replaced by ``mask``.

    Copied examples stay, and so do all documents.  What is masked in a text
    depends on nothing but the text and the corpus, so documents meet their
    spans by a hash of the text; ids may repeat or be missing.
    """
    live = F.filter("spans", lambda s: s["live"])
    found = find_secrets(docs.withColumn("text_key", F.xxhash64(F.col(text_col).cast("string"))), "text_key", text_col, **how)
    spans = found.select(F.col("doc_id").alias("hit_key"), live.alias("live")).where(F.size("live") > 0).dropDuplicates(["hit_key"])
    # Written down, their size is known: if they are few they are broadcast, and texts are not shuffled.
    hits = stored(spans.select("hit_key", F.col("live.start").alias("starts"), F.col("live.end").alias("ends")), "live-secrets")

    @F.pandas_udf("string")
    def masked(texts: pd.Series, starts: pd.Series, ends: pd.Series) -> pd.Series:
        def one(text, begin, end):
            if begin is None:
                return text
            out, at = [], 0
            for a, b in zip(begin, end):
                if a >= at:
                    out += [text[at:a], mask]
                at = max(at, b)
            return "".join([*out, text[at:]])

        return pd.Series(map(one, texts, starts, ends), dtype="object")

    text = masked(docs[text_col], hits["starts"], hits["ends"]).alias(text_col)
    joined = docs.join(hits, F.xxhash64(docs[text_col].cast("string")) == hits["hit_key"], "left")
    return joined.select(*(text if c == text_col else docs[c] for c in docs.columns))
