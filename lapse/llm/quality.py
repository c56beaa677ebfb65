"""Quality scores: kernel ridge regression on document statistics, calibrated.

Random Fourier features stand in for a Gaussian kernel over a few statistics of
each text. Each partition sums its part of the normal equations, the sums are
added up, and the driver solves one small system. Isotonic regression then turns
the ridge scores into the share of good texts at that score.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapse.llm.tables import in_small_batches, stored
from lapse.llm.text import utf8

FEATURES = 256
KERNEL_WIDTH = 5.0
PENALTY = 0.01
BINS = 2000
STATISTICS = 11
_UPPER, _DIGITS, _POINTS = bytes(range(65, 91)), b"0123456789", b".,;:'\"-()?"
_SYMBOLS = bytes(c for c in range(33, 127) if not chr(c).isalnum() and c not in _POINTS)


def statistics(text: bytes) -> list[float]:
    """Length, white space, word length, capitals, digits, points, symbols, repeated words and lines."""
    words, lines = text.split(), text.split(b"\n")
    size, count = max(len(text), 1), max(len(words), 1)

    def number(characters: bytes) -> int:
        return len(text) - len(text.translate(None, characters))

    letters = sum(map(len, words))
    return [float(np.log1p(len(text))), (len(text) - letters) / size, letters / count,
            number(_UPPER) / size, number(_DIGITS) / size, number(_POINTS) / count, number(_SYMBOLS) / count,
            sum(map(eq, words, words[1:])) / count, len(set(words)) / count, len(lines) / count,
            1 - len(set(lines)) / len(lines)]


def document_statistics(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``doc_id, stats`` for each row of ``docs``; NULL counts as empty."""
    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [statistics(t) for t in utf8(batch.column(1)).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.list_(pa.float64()))],
                                             ["doc_id", "stats"])

    return in_small_batches(docs).select(F.col(id_column).cast("long"), text_column) \
        .mapInArrow(rows, "doc_id long, stats array<double>")


@dataclass
class QualityModel:
    """Scaling of the statistics, ridge weights, and the calibration curve."""

    mean: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    curve: tuple[np.ndarray, np.ndarray]

    def features(self, stats: np.ndarray) -> np.ndarray:
        """Random Fourier features, the same for every model and run."""
        rng = np.random.default_rng(7)
        waves = rng.normal(size=(STATISTICS, FEATURES)) / KERNEL_WIDTH
        phases = rng.uniform(0, 2 * np.pi, FEATURES)
        scaled = np.clip((stats - self.mean) / self.spread, -6, 6)
        return np.column_stack([np.sqrt(2 / FEATURES) * np.cos(scaled @ waves + phases), np.ones(len(stats))])

    def raw(self, stats: np.ndarray) -> np.ndarray:
        return self.features(stats) @ self.weights

    def score(self, stats: np.ndarray) -> np.ndarray:
        return np.clip(np.interp(self.raw(stats), *self.curve), 0, 1)


def isotonic(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The non-decreasing sequence nearest to ``values``, by pooling adjacent violators."""
    pools: list[list[float]] = []
    for value, weight in zip(values.tolist(), weights.tolist()):
        pools.append([value, weight, 1])
        while len(pools) > 1 and pools[-2][0] >= pools[-1][0]:
            v, w, n = pools.pop()
            u, x, m = pools[-1]
            pools[-1] = [(u * x + v * w) / (x + w), x + w, m + n]
    return np.repeat([p[0] for p in pools], [int(p[2]) for p in pools])


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    return batch.column("stats").flatten().to_numpy().reshape(batch.num_rows, STATISTICS)


def fit_quality(stats: DataFrame, labels: DataFrame) -> QualityModel:
    """Fit on all rows of ``stats`` (``doc_id, stats``) that ``labels`` (``doc_id, quality``) marks.

    Without labelled rows every text scores 0.
    """
    known = labels.where("doc_id is not null and quality is not null") \
        .groupBy("doc_id").agg(F.max("quality").cast("double").alias("label"))
    rows = stored(stats.join(known, "doc_id").select("stats", "label"), "labelled-statistics")
    moments = rows.select(F.count(F.lit(1)), *[f(F.col("stats")[i]) for f in (F.avg, F.stddev_pop)
                                              for i in range(STATISTICS)]).first()
    model = QualityModel(np.zeros(STATISTICS), np.ones(STATISTICS), np.zeros(FEATURES + 1),
                         (np.zeros(1), np.zeros(1)))
    if not moments[0]:
        return model
    model.mean = np.array(moments[1: STATISTICS + 1])
    model.spread = np.array(moments[STATISTICS + 1:]) + 1e-9

    def equations(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((FEATURES + 1, FEATURES + 2))
        for batch in batches:
            x = model.features(_matrix(batch))
            total += x.T @ np.column_stack([x, batch.column("label").to_numpy()])
        yield pa.RecordBatch.from_arrays([pa.array(range(len(total)), pa.int32()), pa.array(list(total))],
                                         ["line", "sums"])

    def add(group: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"line": group["line"].iloc[:1], "sums": [np.sum(np.stack(group["sums"]), axis=0)]})

    schema = "line int, sums array<double>"
    lines = rows.mapInArrow(equations, schema).groupBy("line").applyInPandas(add, schema).collect()
    system = np.array([line["sums"] for line in sorted(lines, key=lambda line: line["line"])])
    model.weights = np.linalg.solve(system[:, :-1] + PENALTY * np.eye(len(system)), system[:, -1])

    def scores(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bins = np.clip(model.raw(_matrix(batch)), -0.5, 1.5) * BINS // 2
            yield pa.RecordBatch.from_arrays([pa.array(bins.astype(np.int32)), batch.column("label")], ["bin", "label"])

    # One row for each of at most BINS + 1 score bins.
    bins = rows.mapInArrow(scores, "bin int, label double").groupBy("bin") \
        .agg(F.avg("label").alias("good"), F.count(F.lit(1)).alias("rows")).orderBy("bin").toPandas()
    model.curve = ((bins["bin"].to_numpy() + 0.5) * 2 / BINS, isotonic(bins["good"].to_numpy(), bins["rows"].to_numpy()))
    return model


def score_quality(stats: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id, score`` for each row of ``stats``: the share of good texts among those alike."""
    def scored(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(model.score(_matrix(batch)))],
                                             ["doc_id", "score"])

    return stats.select("doc_id", "stats").mapInArrow(scored, "doc_id long, score double")
