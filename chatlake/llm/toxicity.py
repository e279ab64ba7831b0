"""Toxic passages as maximum-scoring segments of a text.

Every word has a score: the log-odds of meeting it in toxic and in clean text,
less a small toll, so that ordinary words count slightly against a passage.  A
linear scan then finds all passages that cannot be made to score more by
growing or shrinking.

- Log-odds come from counts over labelled documents, each word once per
  document so that one repetitive text cannot decide, with a Dirichlet prior in
  proportion to the word's overall share, so rare words need more evidence.
  Counts are also kept for beginnings of words.  A word that is not known well
  enough takes the score of its longest beginning that is.
- Long texts have high-scoring passages by chance.  The greatest such score
  follows an extreme-value law in the length of the text, whose two constants
  are fitted on clean documents.  It turns each passage's score into evidence
  that is comparable between texts of any length.  Evidence that is worth
  something is summed over the passages of a text, and a logistic curve, fitted
  on labelled documents that the words were not counted in, maps the sum to a
  probability.
- Toxic and clean documents are drawn separately, so that rare toxic ones are
  not lost; the curve is then moved to the shares that both have among all labels.

NULL and empty texts have no passages and get the probability of no evidence.
Without labelled rows of both kinds every score is 0.  Repeated rows are each
scored.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatlake.session import stored

#: Labelled documents of each kind, toxic and clean, that the model is fitted on, at most about; this part of them fits the calibration.
FIT_ROWS, CALIBRATION_PART = 16_000, 0.25
#: Least and greatest length of the beginnings of words that are counted too.
BEGINNINGS = (4, 8)
#: Total weight of the prior in words; least count, and standard errors from zero, for a score of its own.
PRIOR_WORDS, LEAST_COUNT, LEAST_ERRORS = 1_000.0, 3, 3.0
#: What every word costs a passage, and the greatest score of a word either way.
TOLL, GREATEST = 0.5, 6.0
#: Different words remembered per task before starting anew.
REMEMBERED = 200_000

WORD = re.compile(r"[^\W\d_]+")


def words_of(text: str | None) -> list[str]:
    return WORD.findall((text or "").lower())


class WordScores(dict):
    """Scores by word, filled in on first use from scores of words (ending in
    a space) and of beginnings."""

    def __init__(self, known: dict[str, float]):
        super().__init__()
        self.known = known

    def __missing__(self, word: str) -> float:
        ends = range(min(len(word), BEGINNINGS[1]), BEGINNINGS[0] - 1, -1)
        names = (word + " ", *(word[:n] for n in ends))
        score = next((self.known[n] for n in names if n in self.known), 0.0) - TOLL
        if len(self) >= REMEMBERED:
            self.clear()
        self[word] = score
        return score


def segments(scores: list[float]) -> list[tuple[float, int, int]]:
    """``(score, start, end)`` of all maximal-scoring segments, from left to
    right; they do not overlap.  Runs of one sign are taken together first."""
    found: list[tuple[float, float, int, int, int]] = []  # sum before, sum after, start, end, last one that starts lower
    total, at = 0.0, 0
    for good, run in groupby(scores, lambda s: s > 0):
        run = list(run)
        before, start = total, at
        total, at = total + math.fsum(run), at + len(run)
        if not good:
            continue
        after = total
        while True:
            lower = len(found) - 1
            while lower >= 0 and found[lower][0] >= before:
                lower = found[lower][4]
            if lower < 0 or found[lower][1] >= after:
                found.append((before, after, start, at, lower))
                break
            before, start = found[lower][0], found[lower][2]
            del found[lower:]
    return [(after - before, start, end) for before, after, start, end, _ in found]


@dataclass
class Model:
    """Word scores, the extreme-value constants, and the logistic curve."""

    known: dict[str, float]
    decay: float = 1.0
    rate: float = 1.0
    slope: float = 1.0
    offset: float = 0.0

    def evidence(self, length: int, scores: list[float]) -> float:
        """Summed over passages: how far each is beyond the best that chance
        gives a text of ``length`` words."""
        chance = math.log(self.rate * max(1, length))
        return math.fsum(max(0.0, self.decay * s - chance) for s in scores)

    def probability(self, evidence: float) -> float:
        return 1 / (1 + math.exp(-max(-500.0, min(500.0, self.slope * evidence + self.offset))))


def labelled(docs: DataFrame, labels: DataFrame, learn: Column) -> tuple[DataFrame, float] | None:
    """``(doc_id, text, toxic)`` of about ``FIT_ROWS`` labelled documents of each
    kind, and how many times likelier a toxic one was drawn than a clean one;
    None if the labels are not of both kinds."""
    marked = labels.where(learn & F.col("toxic").isNotNull()).select(F.col("doc_id").alias("marked_id"), "toxic")
    is_toxic = F.col("toxic") > 0
    shares = {kind: min(1.0, FIT_ROWS / n) for kind, n in marked.groupBy(is_toxic).count().collect()}
    if len(shares) < 2:
        return None
    share = F.when(is_toxic, int(shares[True] * (1 << 30))).otherwise(int(shares[False] * (1 << 30)))
    drawn = marked.where(F.pmod(F.xxhash64("marked_id", F.lit("toxicity")), F.lit(1 << 30)) < share)
    # Written down, their size is known: they are few and are broadcast, and texts are not shuffled.
    drawn = stored(drawn, "toxicity-labels")
    rows = docs.select("doc_id", "text").join(drawn, F.col("doc_id") == F.col("marked_id")).select("doc_id", "text", "toxic")
    return rows, shares[True] / shares[False]


def word_scores(counted: DataFrame) -> dict[str, float]:
    """Log-odds of the words and beginnings that differ clearly between toxic
    and clean rows of ``counted`` (``text``, ``toxic``)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = (Counter(), Counter())
        for batch in batches:
            for text, toxic in zip(batch.column(0), batch.column(1)):
                seen[toxic.as_py() > 0].update(set(words_of(text.as_py())))
        parts = (Counter(), Counter())
        for part, words in zip(parts, seen):
            for word, n in words.items():
                part[word + " "] += n
                for end in range(BEGINNINGS[0], min(len(word), BEGINNINGS[1]) + 1):
                    part[word[:end]] += n
        names = list(parts[0] | parts[1])
        columns = [pa.array(names, pa.string()), *(pa.array([part[n] for n in names], pa.int64()) for part in parts)]
        yield pa.RecordBatch.from_arrays(columns, names=["name", "clean", "toxic"])

    counts = counted.select("text", "toxic").mapInArrow(count, "name string, clean long, toxic long")
    counts = counts.groupBy("name").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    frequent = counts.where(F.col("clean") + F.col("toxic") >= LEAST_COUNT).toArrow()
    names, clean, toxic = (frequent.column(c).to_numpy(zero_copy_only=False) for c in ("name", "clean", "toxic"))
    whole = np.array([n.endswith(" ") for n in names], bool)
    if not len(names) or not toxic[whole].sum() or not clean[whole].sum():
        return {}
    total = (clean + toxic)[whole].sum()
    prior = PRIOR_WORDS * (clean + toxic) / total
    odds = lambda n: np.log((n + prior) / np.maximum(n[whole].sum() + PRIOR_WORDS - n - prior, 1))
    difference = odds(toxic) - odds(clean)
    errors = np.abs(difference) / np.sqrt(1 / (toxic + prior) + 1 / (clean + prior))
    clear = errors >= LEAST_ERRORS
    return dict(zip(names[clear].tolist(), np.clip(difference[clear], -GREATEST, GREATEST).tolist()))


def passages(docs: DataFrame, known: dict[str, float], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``words`` (how many) and ``segments``: score, first word and
    end word of every maximal-scoring segment."""
    kind = pa.list_(pa.struct([("score", pa.float64()), ("start", pa.int64()), ("end", pa.int64())]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scores = WordScores(known)
        for batch in batches:
            lengths, found = [], []
            for text in batch.column(1):
                words = words_of(text.as_py())
                lengths.append(len(words))
                found.append([dict(zip(("score", "start", "end"), s)) for s in segments([scores[w] for w in words])])
            columns = [batch.column(0), pa.array(lengths, pa.int64()), pa.array(found, kind)]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "words", "segments"])

    schema = "doc_id long, words long, segments array<struct<score: double, start: long, end: long>>"
    return docs.select(F.col(id_col).cast("long"), F.col(text_col).cast("string")).mapInArrow(scan, schema)


def extreme_value_constants(lengths: np.ndarray, greatest: np.ndarray) -> tuple[float, float]:
    """The decay and rate of the law P(greatest < s) = exp(-rate * length *
    exp(-decay * s)), by maximum likelihood over clean texts."""
    lengths = np.maximum(lengths, 1)
    best = (-math.inf, 1.0, 1.0)
    for decay in np.geomspace(0.05, 5, 60):
        tails = lengths * np.exp(-decay * greatest)
        rate = len(lengths) / tails.sum()
        likelihood = np.log(decay * rate * tails).sum() - rate * tails.sum()
        best = max(best, (likelihood, float(decay), float(rate)))
    return best[1], best[2]


def logistic_curve(evidence: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """Slope and offset by Newton's method, held back slightly towards zero."""
    x, weights = np.stack([evidence, np.ones_like(evidence)], axis=1), np.zeros(2)
    for _ in range(50):
        chance = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (toxic - chance) - 0.1 * weights
        curve = (x * (chance * (1 - chance))[:, None]).T @ x + 0.1 * np.eye(2)
        weights = weights + np.clip(np.linalg.solve(curve, slope), -2, 2)
    return float(max(weights[0], 0.0)), float(weights[1])


def fit(docs: DataFrame, labels: DataFrame, learn: Column) -> Model | None:
    """A model from the rows of ``labels`` (``doc_id``, ``toxic``) where
    ``learn`` holds; None if they are not of both kinds."""
    found = labelled(docs, labels, learn)
    if found is None:
        return None
    rows, favour = found
    calibrates = F.pmod(F.xxhash64("doc_id", F.lit("calibration")), F.lit(1000)) < int(1000 * CALIBRATION_PART)
    known = word_scores(rows.where(~calibrates))
    if not known:
        return None
    kept = rows.where(calibrates)
    found = passages(kept, known).join(kept.select(F.col("doc_id").alias("kept_id"), "toxic"), F.col("doc_id") == F.col("kept_id"))
    seen = [(r.words, list(r.scores), int(r.toxic > 0)) for r in found.select("words", F.col("segments.score").alias("scores"), "toxic").collect()]
    clean = [(n, max(s, default=0.0)) for n, s, toxic in seen if not toxic]
    if not clean or len(clean) == len(seen):
        return None
    model = Model(known)
    model.decay, model.rate = extreme_value_constants(*np.array(clean, float).T)
    evidence = np.array([model.evidence(n, s) for n, s, _ in seen])
    model.slope, offset = logistic_curve(evidence, np.array([t for *_, t in seen], float))
    model.offset = offset - math.log(favour)
    return model


def score_documents(docs: DataFrame, model: Model | None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``passages`` of every document with ``score``, the probability that it
    is toxic."""
    found = passages(docs, model.known if model else {}, id_col, text_col)
    if model is None:
        return found.withColumn("score", F.lit(0.0))
    chance = F.log(F.lit(model.rate) * F.greatest(F.col("words"), F.lit(1)))
    beyond = F.transform("segments.score", lambda s: F.greatest(F.lit(0.0), model.decay * s - chance))
    evidence = F.aggregate(beyond, F.lit(0.0), lambda total, e: total + e)
    return found.withColumn("score", 1 / (1 + F.exp(-(model.slope * evidence + model.offset))))
