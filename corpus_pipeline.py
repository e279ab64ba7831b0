"""From raw documents to training sequences, in five stages.

Each stage takes the documents that the one before it kept, and its result is
written before the next one reads it.  All stages but the last return documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatlake.llm import jobs
from chatlake.llm.language_id import UNKNOWN, fit, identify
from chatlake.llm.near_duplicates import one_of_each
from chatlake.llm.packing import pack_documents
from chatlake.llm.secret_scan import mask_secrets
from chatlake.llm.source_mixing import mix_sources
from chatlake.session import stored

#: A document stays if its language has at least this probability.
LEAST_LANGUAGE_SCORE = 0.4


def with_known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents in no recognisable language, and names the language of
    those that lack it.  If no document names its language, there is nothing to
    learn languages from, and all documents stay as they are."""
    network = fit(docs, F.lit(True))
    if network is None:
        return docs
    found = identify(docs, network)
    kept = found.where((F.col("lang_pred") != UNKNOWN) & (F.col("score") >= LEAST_LANGUAGE_SCORE))
    return kept.withColumn("lang", F.coalesce("lang", "lang_pred")).select(*docs.columns)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near copies, the one with the least id."""
    return one_of_each(docs, shingle_words=4, max_bits=4)


def without_live_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Masks secrets that look live; documents and copied examples stay."""
    return mask_secrets(docs).withColumn("n_chars", F.length("text").cast("long"))


def in_even_shares(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeats documents so that all sources weigh the same, in random order."""
    return mix_sources(docs).select(*docs.columns)


def as_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Packs the documents into sequences of 2048 tokens, ids included."""
    return pack_documents(docs, jobs.ranks_file(), room=2048, end_id=0, keep_ids=True)


STAGES = [
    ("language", with_known_language),
    ("near copies", without_near_copies),
    ("secrets", without_live_secrets),
    ("mixing", in_even_shares),
    ("packing", as_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The sequences made of the documents in ``sf_dir``."""
    docs = jobs.read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
