"""Toxicity scores from a linear classifier on character n-grams.

Each n-gram is scaled by its naive Bayes log-count ratio: how much more often it
occurs in toxic than in other texts. N-grams that say nothing thus nearly vanish
before the classifier sees them, which lets it learn from few labelled texts.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lapse.llm.tables import in_small_batches
from lapse.llm.text import add_per_text, flat, steps, utf8

NGRAMS = (4, 6)
SLOT_BITS = 18
# Labelled texts of each class that the classifier is fitted on.
FIT_ROWS_PER_CLASS = 750
# N-grams with a smaller log-count ratio, either way, are left out.
LEAST_RATIO = 0.7
_PASSES = 400
_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32
_FOLD[9:14] = 32


def ngram_slots(body: np.ndarray, n: int) -> np.ndarray:
    """The hash slot of the ``n`` bytes that start at each position."""
    if len(body) < n:
        return np.zeros(0, np.int32)
    size = len(body) - n + 1
    code = np.full(size, n, np.uint64)
    for i in range(n):
        code <<= np.uint64(8)
        code |= body[i: i + size]
    code *= np.uint64(0x9E3779B97F4A7C15)
    code ^= code >> np.uint64(32)
    code *= np.uint64(0xD6E8FEB86659FD93)
    return (code >> np.uint64(64 - SLOT_BITS)).astype(np.int32)


@dataclass
class ToxicityModel:
    """A weight for each n-gram slot, and the score of a text without any."""

    weights: np.ndarray
    bias: float

    def score(self, texts: pa.Array) -> np.ndarray:
        """The probability that each text is toxic."""
        body, bounds = flat(texts)
        lengths = np.diff(bounds)
        sums = np.zeros(len(lengths))
        for n in NGRAMS:
            # The last n - 1 bytes of a text start no n-gram of it.
            tails = (bounds[1:, None] - np.arange(1, n)).ravel()
            for start, stop, read_to in steps(len(body), n - 1):
                values = np.zeros(stop - start, np.float32)
                slots = ngram_slots(_FOLD[body[start:read_to]], n)[: stop - start]
                values[: len(slots)] = self.weights[slots]
                values[tails[(tails >= start) & (tails < stop)] - start] = 0
                add_per_text(sums, bounds, start, values)
        count = sum(np.maximum(lengths - n + 1, 0) for n in NGRAMS)
        return 1 / (1 + np.exp(-np.clip(sums / np.sqrt(np.maximum(count, 1)) + self.bias, -50, 50)))


def _counts(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    body = _FOLD[np.frombuffer(text, np.uint8)]
    total = np.zeros(1 << SLOT_BITS, np.int64)
    for n in NGRAMS:
        for start, stop, read_to in steps(len(body), n - 1):
            total += np.bincount(ngram_slots(body[start:read_to], n)[: stop - start], minlength=len(total))
    slots = np.flatnonzero(total)
    return slots.astype(np.int32), total[slots].astype(np.float32)


def fit(texts: Iterable[tuple[bytes, int]]) -> ToxicityModel:
    """Fit the classifier on ``(text, toxic)``. Without examples of both kinds all texts score alike."""
    slots, counts, labels = [], [], []
    present = np.ones((2, 1 << SLOT_BITS))
    for text, toxic in texts:
        found, count = _counts(text)
        if len(found):
            present[int(toxic), found] += 1
            slots.append(found)
            counts.append(count / np.sqrt(count.sum()))
            labels.append(int(toxic))
    y = np.array(labels, np.float32)
    weights = np.zeros(present.shape[1])
    if not 0 < y.sum() < len(y):
        return ToxicityModel(weights.astype(np.float32), float(np.log((y.sum() + 0.5) / (len(y) - y.sum() + 1))))
    ratio = np.log(present[1] / present[1].sum()) - np.log(present[0] / present[0].sum())
    row = np.repeat(np.arange(len(slots), dtype=np.int32), [len(s) for s in slots])
    slot, x = np.concatenate(slots), np.concatenate(counts)
    telling = np.abs(ratio[slot]) > LEAST_RATIO
    row, slot, x = row[telling], slot[telling], x[telling] * ratio[slot[telling]]

    def forward(w: np.ndarray, b: float) -> np.ndarray:
        return np.bincount(row, x * w[slot], len(y)) + b

    # Both classes weigh the same, also when there are few toxic examples.
    share = np.where(y > 0, len(y) / (2 * y.sum()), len(y) / (2 * (len(y) - y.sum())))

    def backward(error: np.ndarray) -> tuple[np.ndarray, float]:
        error = error * share
        return np.bincount(slot, x * error[row], len(weights)) / len(y), float(error.mean())

    # The step is the inverse of the loss's steepest curvature, found by power iteration.
    at, steepest = (np.ones(len(weights)), 1.0), 1.0
    for _ in range(15):
        steepest = float(np.sqrt(at[0] @ at[0] + at[1] ** 2)) or 1.0
        at = backward(forward(at[0] / steepest, at[1] / steepest))
    rate = 4 / (steepest or 1.0)
    bias = bias_ahead = 0.0
    ahead = weights
    for i in range(_PASSES):  # accelerated gradient descent on the logistic loss
        slope, bias_slope = backward(1 / (1 + np.exp(-np.clip(forward(ahead, bias_ahead), -50, 50))) - y)
        step, bias_step = ahead - rate * slope, bias_ahead - rate * bias_slope
        speed = i / (i + 3)
        ahead, bias_ahead = step + speed * (step - weights), bias_step + speed * (bias_step - bias)
        weights, bias = step, bias_step
    return ToxicityModel((weights * ratio * (np.abs(ratio) > LEAST_RATIO)).astype(np.float32), bias)


def sample_labelled(docs: DataFrame, labels: DataFrame, label: str, rows_per_class: int, id_column: str,
                    text_column: str) -> DataFrame:
    """``text, label`` of up to ``rows_per_class`` documents of each label, chosen by a hash of the id.

    A document labelled twice counts as the larger label; NULL ids and labels are left out.
    """
    known = labels.where(F.col("doc_id").isNotNull() & F.col(label).isNotNull()) \
        .groupBy("doc_id").agg(F.max(label).cast("int").alias("label"))
    chosen = [known.where(F.col("label") == value).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows_per_class)
              for value in (0, 1)]
    # At most 2 * rows_per_class rows, so the broadcast is small at any size of the corpus.
    sample = F.broadcast(chosen[0].union(chosen[1]).select(F.col("doc_id").alias("labelled_id"), "label"))
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    return texts.join(sample, texts["id"] == sample["labelled_id"]) \
        .dropDuplicates(["labelled_id"]).select("text", "label")


def fit_toxicity(docs: DataFrame, labels: DataFrame, rows_per_class: int = FIT_ROWS_PER_CLASS,
                 id_column: str = "doc_id", text_column: str = "text") -> ToxicityModel:
    """Fit the classifier on texts of ``docs`` that ``labels`` (``doc_id, toxic``) marks.

    One task fits it, on at most ``rows_per_class`` texts of each class.
    """
    def train(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = fit((text, toxic) for b in batches
                    for text, toxic in zip(utf8(b.column(0)).to_pylist(), b.column(1).to_pylist()))
        yield pa.RecordBatch.from_arrays(
            [pa.array([model.weights.tobytes()], pa.binary()), pa.array([model.bias])], ["weights", "bias"])

    row = sample_labelled(docs, labels, "toxic", rows_per_class, id_column, text_column) \
        .repartition(1).mapInArrow(train, "weights binary, bias double").first()
    return ToxicityModel(np.frombuffer(row["weights"], np.float32), row["bias"]) if row else fit([])


def score_toxicity(docs: DataFrame, model: ToxicityModel, score_column: str = "score",
                   text_column: str = "text") -> DataFrame:
    """``docs`` with the probability that each text is toxic; NULL and empty texts score alike.

    An existing column called ``score_column`` is replaced.
    """
    kept = [f for f in docs.schema.fields if f.name != score_column]
    names = [f.name for f in kept]
    text = names.index(text_column)
    schema = StructType(list(kept)).add(score_column, "double")

    def scored(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = model.score(utf8(batch.column(text)))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores)], [*names, score_column])

    return in_small_batches(docs).select(*names).mapInArrow(scored, schema)
