"""Ready-made jobs over the folder holding ``<table>.parquet``: each applies one
operator of this package to its whole table and returns a digest of the result."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chatlake.llm import language_id as LI
from chatlake.llm import near_duplicates as ND
from chatlake.llm import packing as PK
from chatlake.llm import quality_rules as QR
from chatlake.llm import secret_scan as SS
from chatlake.llm import set_duplicates as SD
from chatlake.llm import sharding as SH
from chatlake.llm import source_mixing as SM
from chatlake.llm import token_alignment as TA
from chatlake.llm import toxicity as TX
from chatlake.llm import vector_search as VS
from chatlake.llm import warc as WA

RANKS_FILE, MODEL_FILE = "byte_bpe_50k.tiktoken", "piece_bpe_32k.model"


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def fold(id_col: str, folds: int) -> Column:
    """A document's fold, by the checksum of its id as text."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % folds


def ranks_file(tokenizer_dir: str | None = None, name: str = RANKS_FILE) -> str:
    """The vocabulary that documents are packed with, or another file beside it;
    the folder defaults to the environment's TOKENIZER_DIR."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's fingerprint and group of near copies."""
    found = ND.near_duplicates(read(spark, data_dir, "documents"), shingle_words=4, max_bits=4)
    digits = F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint")
    return found.select("doc_id", digits, "component_id")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector, by inner product."""
    return VS.nearest(read(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0, k=20)


def evenly_mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents, repeated and shuffled so that all sources weigh the same."""
    return SM.mix_sources(read(spark, data_dir, "documents"))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's secrets: counts and a checksum of the base kinds, and
    all spans as ``kind:start:end``."""
    found = SS.find_secrets(read(spark, data_dir, "documents"))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["name"], s["start"], s["end"])), ",")
    base = F.filter("spans", lambda s: s["kind"] < len(SS.BASE_KINDS))
    of_kind = lambda name: F.size(F.filter("spans", lambda s: s["name"] == name)).cast("long")
    return found.select(
        "doc_id",
        *(of_kind(name).alias(f"n_{name}") for name in SS.BASE_KINDS),
        F.sha2(listed(base), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
        F.size(F.filter("spans", lambda s: s["live"])).cast("long").alias("n_live"),
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in sequences of 2048 tokens."""
    return PK.pack_documents(read(spark, data_dir, "documents"), ranks_file(), room=2048, end_id=0)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's quality measures and whether the rules keep it."""
    judged = QR.judge(QR.measures(read(spark, data_dir, "documents").select("doc_id", "text")))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's language, by a network that never saw the held-out fifth."""
    docs = read(spark, data_dir, "documents")
    network = LI.fit(docs, fold("doc_id", 5) != 0)
    found = LI.identify(docs.select("doc_id", "text"), network)
    return found.select("doc_id", (fold("doc_id", 5) == 0).alias("held_out"), "lang_pred", "score")


def byte_balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's shard of 40 nearly equal ones, and its place there."""
    checksum = F.crc32(F.coalesce(F.col("text"), F.lit("")).cast("binary"))
    found = SH.shard_records(read(spark, data_dir, "documents"), 40, carry={"text_crc32": checksum})
    grown = F.lit(None).cast("int").alias("grown_shard")
    return found.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", grown)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What reading back gives for each page written to web archives."""
    pages = read(spark, data_dir, "pages")
    manifest = WA.write_pages(pages, WA.archive_folder(pages))
    return WA.read_pages(manifest).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's toxicity, by a model that never saw the held-out quarter."""
    docs = read(spark, data_dir, "documents")
    model = TX.fit(docs, read(spark, data_dir, "labels"), fold("doc_id", 4) != 2)
    found = TX.score_documents(docs, model)
    predicted = (F.col("score") >= 0.3).cast("int").alias("predicted")
    return found.select("doc_id", (fold("doc_id", 4) == 2).alias("held_out"), "score", predicted)


def aligned_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each document's tokens line up between a byte-level and a piece
    vocabulary, with a checksum of the groups, and how common its links are."""
    found = TA.align(read(spark, data_dir, "documents"), ranks_file(), ranks_file(name=MODEL_FILE))
    checksum = F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("")
    return TA.with_support(found.withColumn("groups_sha256", checksum).drop("groups")).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"
    )


def overlapping_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share most of their five-word shingles, and
    which document of each group to keep."""
    found = SD.near_duplicate_sets(read(spark, data_dir, "documents"), shingle_words=5, percent=85)
    return found.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
