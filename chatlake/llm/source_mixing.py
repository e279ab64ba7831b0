"""Mixing sources to target weights by Poisson replication.

Each source gets a repetition rate: the bytes it should have in the mix over
the bytes it has.  Each document then draws its number of copies from a Poisson
distribution with that mean, by inverting the distribution at a number hashed
from the document's id and the seed.  The same seed gives the same mix on any
cluster, documents need no knowledge of each other, and a source's share is
right in expectation with an error that falls as it grows.  Documents are
repeated by their count (none for a count of zero) and dealt out at random.

A hot source costs nothing extra: its sizes are summed before any shuffle, and
the shuffle goes by a hash of document and copy.  Nor does a tiny one, whose few
documents must be repeated millions of times: only counts near the mean are
tabled, so the table grows with the square root of the rate, and copies are made
in two steps, so none of them needs the room of all.

Sources without a stated weight keep every document once, and so do rows of a
source without any bytes.  NULL is a source like any other.  Repeated ids draw
the same count; a row without an id draws by its text.  Columns named ``copy``
or ``repetition_rate`` are replaced.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StructType

from chatlake.llm.draws import identity_of
from chatlake.llm.sorted_arrays import count_upto
from chatlake.session import stored

#: Bytes that a row counts beside its text, so that short documents have weight too.
ROW_BYTES = 1
#: Copies of one document whose numbers are made together.
COPIES_AT_ONCE = 4_096


def poisson_steps(rate: float) -> tuple[int, list[float]]:
    """The least count worth telling apart from none, n, and P(count <= n),
    P(count <= n + 1), ... up to where nothing is left to round."""
    if not rate > 0:
        return 0, [1.0]
    reach = 12 * math.sqrt(rate) + 30
    counts = np.arange(max(0, int(rate - reach)), int(rate + reach))
    first = counts[0] * math.log(rate) - rate - math.lgamma(counts[0] + 1)
    return int(counts[0]), np.cumsum(np.exp(first + np.cumsum(np.log(np.append(1.0, rate / counts[1:]))))).tolist()


@F.pandas_udf(StructType().add("first", LongType()).add("steps", ArrayType(DoubleType())))
def steps_of(rates: pd.Series) -> pd.DataFrame:
    return pd.DataFrame(list(rates.map(poisson_steps)), columns=["first", "steps"])


def repetition_rates(docs: DataFrame, weights: dict | None, source_col: str, text_col: str) -> DataFrame:
    """``(mix_source, repetition_rate, first, steps)`` per source; rate NULL if it has no weight."""
    size = F.coalesce(F.octet_length(F.col(text_col).cast("string")), F.lit(0)) + ROW_BYTES
    sizes = docs.groupBy(F.col(source_col).alias("mix_source")).agg(F.sum(size).alias("bytes"))
    if weights is None:
        weighted = sizes.withColumn("weight", F.lit(1.0))
    else:
        stated = docs.sparkSession.createDataFrame(
            [(k, float(w)) for k, w in weights.items()], "stated string, weight double"
        )
        weighted = sizes.join(stated, F.col("mix_source").eqNullSafe(F.col("stated")), "left").drop("stated")
    totals = weighted.where("weight IS NOT NULL").agg(
        F.sum("weight").alias("all_weight"), F.sum("bytes").alias("all_bytes")
    ).first()
    share = F.col("weight") / F.lit(float(totals["all_weight"] or 1))
    rate = share * F.lit(float(totals["all_bytes"] or 0)) / F.col("bytes")
    rated = weighted.select("mix_source", rate.alias("repetition_rate"))
    return rated.withColumn("poisson", steps_of("repetition_rate")).select("mix_source", "repetition_rate", "poisson.*")


def mix_sources(
    docs: DataFrame,
    weights: dict | None = None,
    seed: int = 0,
    id_col: str = "doc_id",
    source_col: str = "source",
    text_col: str = "text",
) -> DataFrame:
    """The mixed corpus, in random order: the columns of ``docs`` plus ``copy``
    (from 0) and ``repetition_rate``.

    ``weights`` maps sources to relative weights; without it all sources weigh
    the same.  The mix is about as large as the weighted sources together.
    """
    docs = docs.drop("copy", "repetition_rate")
    # Written down, its size is known: if small it is broadcast, and documents
    # are not shuffled by source; if large, skewed sources are split.
    rates = stored(repetition_rates(docs, weights, source_col, text_col), "repetition-rates")
    identity = F.struct(*identity_of(id_col, text_col)).alias("identity")
    made = docs.select(F.struct(*docs.columns).alias("doc"), identity, F.col(source_col).alias("from")).join(
        rates, F.col("from").eqNullSafe(F.col("mix_source")), "left"
    )
    # The upper 53 bits of the hash, as a number from 0 to just under 1.
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "identity"), 11) / F.lit(float(1 << 53))
    drawn = F.when(F.col("repetition_rate").isNull(), 1).otherwise(F.col("first") + count_upto(F.col("steps"), draw))
    counted = made.select("doc", "identity", "repetition_rate", drawn.alias("copies")).where("copies > 0")
    last = F.col("copies") - 1
    in_runs = counted.withColumn("start", F.explode(F.sequence(F.lit(0).cast("long"), last, F.lit(COPIES_AT_ONCE).cast("long"))))
    copies = in_runs.withColumn("copy", F.explode(F.sequence("start", F.least(last, F.col("start") + COPIES_AT_ONCE - 1))))
    place = F.xxhash64(F.lit(seed + 1), "identity", "copy").alias("place")
    dealt = copies.select("doc", "copy", "repetition_rate", place).repartition("place").sortWithinPartitions("place")
    return dealt.select("doc.*", "copy", "repetition_rate")
