"""Document fingerprints by consistent weighted sampling.

A text is a set of words weighted by how often they occur. For each of a
fingerprint's samples, a word has its own gamma-distributed draws, and the word
with the smallest value, together with its quantized weight, is the sample. Two
texts share a sample with a probability equal to their generalised Jaccard
similarity: the sum of the smaller weights over the sum of the larger ones.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lapse.llm.tables import in_small_batches
from lapse.llm.text import utf8

SAMPLES = 64
# Hex digits of one sample in a fingerprint.
DIGITS = 4
# Weighted words worked on at once.
STEP_WORDS = 100_000
_GOLDEN = np.uint64(0x9E3779B97F4A7C15)


def _uniform(words: np.ndarray, draw: int, samples: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Three numbers in (0, 1) for each word hash and sample, the same wherever they are drawn."""
    x = words[:, None] + _GOLDEN * np.arange(1 + draw * samples, 1 + (draw + 1) * samples, dtype=np.uint64)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    mask, scale = np.uint64(2**21 - 1), np.float32(2.0**-21)
    return tuple(((x >> np.uint64(shift) & mask).astype(np.float32) + np.float32(0.5)) * scale for shift in (1, 22, 43))


def sample_values(words: np.ndarray, weights: np.ndarray, samples: int) -> np.ndarray:
    """The value that each weighted word takes part with, by sample; the smallest is the sample.

    The value depends on the word and its quantized weight alone, so it also names the sample.
    """
    a, b, shift = _uniform(words, 0, samples)
    c, d, _ = _uniform(words, 1, samples)
    rate, scale = -np.log(a * b), np.log(-np.log(c * d))
    values = scale + rate * (shift - 1)
    # A weight of 1 always lies on step 0.
    more = weights > 1
    steps = np.floor(np.log(weights[more])[:, None] / rate[more] + shift[more])
    values[more] -= rate[more] * steps
    return values


def fingerprint_texts(texts: Iterable[bytes], samples: int = SAMPLES) -> list[str]:
    """The fingerprint of each text in hex. Texts without words share one of their own."""
    known: dict[tuple[bytes, int], int] = {}
    rows: list[int] = []
    sizes = []
    for text in texts:
        counts = Counter(text.lower().split())
        rows.extend([known.setdefault(term, len(known)) for term in counts.items()])
        sizes.append(len(counts))
    best = np.full((len(sizes), samples), np.inf, np.float32)
    if rows:
        words = np.array([xxhash.xxh64_intdigest(word) for word, _ in known], np.uint64)
        weights = np.array([count for _, count in known], np.float32)
        values = np.empty((len(known), samples), np.float32)
        for i in range(0, len(known), STEP_WORDS // 4):
            j = i + STEP_WORDS // 4
            values[i:j] = sample_values(words[i:j], weights[i:j], samples)
        row, bounds = np.array(rows), np.concatenate([[0], np.cumsum(sizes)])
        filled = np.flatnonzero(np.diff(bounds))
        for i in range(0, len(row), STEP_WORDS):
            j = min(len(row), i + STEP_WORDS)
            here = filled[(bounds[filled + 1] > i) & (bounds[filled] < j)]
            least = np.minimum.reduceat(values[row[i:j]], np.maximum(bounds[here] - i, 0))
            best[here] = np.minimum(best[here], least)
    bits = best.view(np.uint32).astype(np.uint64)
    short = ((bits * _GOLDEN) >> np.uint64(64 - 4 * DIGITS)).astype(">u2")
    return [row.tobytes().hex() for row in short]


def fingerprint(df: DataFrame, columns: dict[str, str], samples: int = SAMPLES,
                batch_bytes: int = 8_000_000) -> DataFrame:
    """``df`` with a fingerprint of each text column; ``columns`` maps it to the name of the new one.

    A text column itself is dropped. NULL counts as empty; equal texts have equal
    fingerprints. An existing column with the name of a new one is replaced.
    """
    kept = [f for f in df.schema.fields if f.name not in columns and f.name not in columns.values()]
    schema = StructType(list(kept))
    for name in columns.values():
        schema = schema.add(name, "string")

    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            count = max(1, batch.num_rows * batch_bytes // max(batch.nbytes, 1))
            for start in range(0, batch.num_rows, count):
                part = batch.slice(start, count)
                texts = [t for i in range(len(columns)) for t in utf8(part.column(i)).to_pylist()]
                found = fingerprint_texts(texts, samples)
                made = [pa.array(found[i: i + part.num_rows], pa.string())
                        for i in range(0, len(found), part.num_rows)]
                yield pa.RecordBatch.from_arrays([*part.columns[len(columns):], *made], schema.names)

    return in_small_batches(df).select(*columns, *[f.name for f in kept]).mapInArrow(rows, schema)


def likeness(a: Column, b: Column, samples: int = SAMPLES) -> Column:
    """The share of equal samples: an estimate of the generalised Jaccard similarity."""
    def sample(fingerprint: Column, i: Column) -> Column:
        return F.substring(fingerprint, i * DIGITS + 1, F.lit(DIGITS))

    equal = F.filter(F.sequence(F.lit(0), F.lit(samples - 1)), lambda i: sample(a, i) == sample(b, i))
    return F.size(equal) / F.lit(float(samples))
