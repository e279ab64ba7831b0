"""Language identification by a small convolutional network over bytes.

A text's UTF-8 bytes are cut into windows of fixed length.  In each window
every byte becomes a short vector, filters of several widths slide over them,
each filter keeps its greatest response, and a softmax over those gives the
languages' probabilities.  A document gets the mean of its windows'
log-probabilities, so all of its text counts.

The network is trained in numpy, on the driver, on excerpts of a bounded number
of labelled documents per language.  Half of the excerpts are short, so that
short texts are recognised as well.  It is a few thousand numbers that go along
with the tasks.

NULL texts and texts without any letter are ``und`` with score 0, and so is
everything if no row has a language.  Repeated rows are each predicted.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatlake.llm.draws import identity_of

#: Labelled documents per language that the network is fitted on, at most about.
FIT_ROWS = 1_000
#: Bytes in a window, and windows computed at a time.
WINDOW, BATCH_WINDOWS = 512, 8
#: Widths of the filters and the greatest of them, filters of each width, numbers that stand for a byte.
WIDTHS, SPAN, FILTERS, BYTE_SIZE = (2, 3, 4), 4, 12, 6
UNKNOWN = "und"


@dataclass
class Network:
    """Weights: a vector per byte, the filters over ``SPAN`` bytes (those of
    lesser width have zeros at the end), and the softmax layer."""

    languages: list[str]
    weights: dict[str, np.ndarray] = field(default_factory=dict)

    def __post_init__(self):
        if not self.weights:
            rng = np.random.default_rng(0)
            shapes = {"bytes": (256, BYTE_SIZE), "filters": (SPAN * BYTE_SIZE, FILTERS * len(WIDTHS))}
            shapes["out"] = (FILTERS * len(WIDTHS) + 1, len(self.languages))
            self.weights = {k: rng.normal(0, 0.4, shape).astype(np.float32) for k, shape in shapes.items()}
            self.weights["filters"] *= reach_of_filters()

    def pair_tables(self) -> tuple[np.ndarray, np.ndarray]:
        """What each pair of bytes adds to the filters' responses, as the first
        and as the last two of ``SPAN`` bytes; saves the sums over long texts."""
        each = self.weights["bytes"] @ self.weights["filters"].reshape(SPAN, BYTE_SIZE, -1)
        pairs = [(each[k][:, None] + each[k + 1][None]).reshape(256 * 256, -1) for k in (0, 2)]
        return pairs[0], pairs[1]

    def log_chances(self, windows: np.ndarray, tables: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
        pairs = windows[:, :-1].astype(np.intp) * 256 + windows[:, 1:]
        responses = tables[0].take(pairs[:, :-2], axis=0)
        responses += tables[1].take(pairs[:, 2:], axis=0)
        scores = with_one(responses.max(axis=1)) @ self.weights["out"]
        scores -= scores.max(axis=1, keepdims=True)
        return scores - np.log(np.exp(scores).sum(axis=1, keepdims=True))

    def gradients(self, windows: np.ndarray, wanted: np.ndarray) -> dict[str, np.ndarray]:
        """Of the mean cross-entropy; only the places that won the pooling matter."""
        rows = np.arange(len(windows))
        vectors = self.weights["bytes"][windows].reshape(len(windows), -1)
        patches = np.lib.stride_tricks.sliding_window_view(vectors, SPAN * BYTE_SIZE, axis=1)[:, ::BYTE_SIZE]
        responses = (patches.reshape(-1, SPAN * BYTE_SIZE) @ self.weights["filters"]).reshape(*patches.shape[:2], -1)
        won = responses.argmax(axis=1)
        features = with_one(np.take_along_axis(responses, won[:, None], axis=1)[:, 0])
        scores = features @ self.weights["out"]
        error = np.exp(scores - scores.max(axis=1, keepdims=True))
        error /= error.sum(axis=1, keepdims=True)
        error[rows, wanted] -= 1
        error /= len(wanted)
        back = (error @ self.weights["out"].T)[:, :-1] * (features[:, :-1] > 0)
        to_filters = np.einsum("nf,nfd->df", back, patches[rows[:, None], won]) * reach_of_filters()
        to_bytes = np.zeros_like(self.weights["bytes"])
        read = windows[rows[:, None, None], won[:, :, None] + np.arange(SPAN)]
        np.add.at(to_bytes, read.ravel(), (back[:, :, None] * self.weights["filters"].T[None]).reshape(-1, BYTE_SIZE))
        return {"out": features.T @ error, "filters": to_filters, "bytes": to_bytes}


def reach_of_filters() -> np.ndarray:
    """1 where a filter of its width has a weight, else 0."""
    widths = np.repeat(WIDTHS, FILTERS)
    return (np.arange(SPAN * BYTE_SIZE)[:, None] < widths * BYTE_SIZE).astype(np.float32)


def with_one(pooled: np.ndarray) -> np.ndarray:
    """Pooled responses, at least 0, and a constant for the bias."""
    return np.concatenate([np.maximum(pooled, 0), np.ones((len(pooled), 1), np.float32)], axis=1)


def windows_of(raw: bytes, length: int = WINDOW) -> np.ndarray:
    """The bytes in rows of ``length``, the last one filled up with zeros."""
    rows = max(1, -(-len(raw) // length))
    return np.frombuffer(raw.ljust(rows * length, b"\0"), np.uint8).reshape(rows, length)


def train(texts: list[str], languages: list[str], epochs: int = 12, batch: int = 64, rate: float = 0.01) -> Network:
    """A network fitted with Adam on two excerpts of each text, one of them short."""
    names = sorted(set(languages))
    rng = np.random.default_rng(0)
    excerpts, wanted = [], []
    for text, language in zip(texts, languages):
        raw = text.encode("utf-8", "replace")
        for size in (WINDOW // 2, int(rng.integers(8, 80))):
            start = int(rng.integers(0, max(1, len(raw) - size + 1)))
            excerpts.append(windows_of(raw[start : start + size], WINDOW // 2)[0])
            wanted.append(names.index(language))
    excerpts, wanted = np.array(excerpts), np.array(wanted)
    network = Network(names)
    mean = {k: np.zeros_like(v) for k, v in network.weights.items()}
    square = {k: np.zeros_like(v) for k, v in network.weights.items()}
    step, steps = 0, epochs * -(-len(wanted) // batch)
    for _ in range(epochs):
        order = rng.permutation(len(wanted))
        for start in range(0, len(order), batch):
            step += 1
            rows = order[start : start + batch]
            pace = rate * (1 - step / (steps + 1))
            for k, g in network.gradients(excerpts[rows], wanted[rows]).items():
                mean[k] = 0.9 * mean[k] + 0.1 * g
                square[k] = 0.99 * square[k] + 0.01 * g * g
                fixed = mean[k] / (1 - 0.9**step), square[k] / (1 - 0.99**step)
                network.weights[k] -= (pace * fixed[0] / (np.sqrt(fixed[1]) + 1e-8)).astype(np.float32)
    return network


def fit(docs: DataFrame, learn: Column, id_col: str = "doc_id", text_col: str = "text", language_col: str = "lang") -> Network | None:
    """A network trained on the rows of ``docs`` where ``learn`` holds, about
    ``FIT_ROWS`` of each language; None if no such row has a language and text."""
    usable = docs.where(learn & F.col(language_col).isNotNull())
    counts = usable.groupBy(language_col).count().collect()
    if not counts:
        return None
    share = F.coalesce(*[F.when(F.col(language_col) == n, int(min(1.0, FIT_ROWS / c) * (1 << 30))) for n, c in counts])
    drawn = F.pmod(F.xxhash64(*identity_of(id_col, text_col), F.lit("language")), F.lit(1 << 30)) < share
    # An excerpt from a random place is all that training reads of a document.
    room = F.greatest(F.length(text_col) - WINDOW, F.lit(1))
    start = F.pmod(F.xxhash64(F.col(id_col), F.lit("start")), room) + 1
    excerpt = F.substring(F.col(text_col), start.cast("int"), F.lit(WINDOW))
    rows = usable.where(drawn & (F.length(text_col) > 0)).select(excerpt, language_col).collect()
    return train([r[0] for r in rows], [r[1] for r in rows]) if rows else None


def has_letter(text: str) -> bool:
    return bool(re.search(r"[A-Za-z]", text)) or any(map(str.isalpha, text))


def predict(texts: list[str | None], network: Network, tables: tuple | None = None) -> list[tuple[str, float]]:
    """The language and its probability for each text, over all of its bytes."""
    known = [i for i, t in enumerate(texts) if t and has_letter(t)]
    cut = [windows_of(texts[i].encode("utf-8", "replace")) for i in known]
    found: list[tuple[str, float]] = [(UNKNOWN, 0.0)] * len(texts)
    if not cut:
        return found
    rows, tables = np.concatenate(cut), tables or network.pair_tables()
    logs = np.concatenate([network.log_chances(rows[s : s + BATCH_WINDOWS], tables) for s in range(0, len(rows), BATCH_WINDOWS)])
    filled = np.count_nonzero(rows, axis=1)[:, None] + 1e-9
    starts = np.cumsum([0, *(len(c) for c in cut[:-1])])
    means = np.add.reduceat(logs * filled, starts) / np.add.reduceat(filled, starts)
    chances = np.exp(means - means.max(axis=1, keepdims=True))
    chances /= chances.sum(axis=1, keepdims=True)
    for i, row in zip(known, chances):
        found[i] = (network.languages[int(row.argmax())], float(row.max()))
    return found


def identify(docs: DataFrame, network: Network | None, text_col: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score`` (both replaced if present)."""
    docs = docs.drop("lang_pred", "score")
    if network is None:
        return docs.withColumn("lang_pred", F.lit(UNKNOWN)).withColumn("score", F.lit(0.0))
    place, names = docs.columns.index(text_col), [*docs.columns, "lang_pred", "score"]

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = network.pair_tables()
        for batch in batches:
            for part in (batch.slice(s, 256) for s in range(0, len(batch), 256)):
                found = predict(part.column(place).to_pylist(), network, tables)
                columns = [*part.columns, pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())]
                yield pa.RecordBatch.from_arrays(columns, names=names)

    schema = docs.withColumn("lang_pred", F.lit("")).withColumn("score", F.lit(0.0)).schema
    return docs.mapInArrow(label, schema)
