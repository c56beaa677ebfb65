"""Periodic runs in texts: stretches of words that repeat the same few words over and over.

A run is found by how far a text agrees with itself a period further on. Those common
extensions come from a difference cover: of each 31 places only six are sampled, and any
two places reach sampled ones together within 31 words. So a query compares a few words,
and from there looks up what the sorted samples have in common. Periods are tried on a
harmonic grid: places for period ``p`` lie ``3 p`` apart, which no run of four periods
can slip through.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import chain, compress, count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapse.llm.text import utf8

# Every difference modulo 31 is one between two of these places.
MODULUS = 31
COVER = np.array([0, 1, 3, 8, 12, 18])
SHORTEST_RUN = 6
PERIODS_IN_RUN = 4
# Bytes of text worked on at once, unless a single text is longer.
STEP_BYTES = 2_000_000

RUNS = "array<struct<start: long, length: long, period: long>>"
_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])

_SLOT = np.full(MODULUS, -1)
_SLOT[COVER] = np.arange(len(COVER))
# Words from a place, by it and its distance to another one, until both are sampled.
_REACH = np.array([[next(d for d in range(MODULUS) if _SLOT[(i + d) % MODULUS] >= 0 <= _SLOT[(i + gap + d) % MODULUS])
                    for gap in range(MODULUS)] for i in range(MODULUS)])


class CommonExtensions:
    """How many words from two places on agree, for many pairs of places at once.

    ``words`` are numbers; the last one occurs nowhere else, so no extension passes it.
    ``text`` says which text a place belongs to. Only places of the same text may be compared.
    """

    def __init__(self, words: np.ndarray, text: np.ndarray):
        self.words = np.concatenate([words, np.full(2 * MODULUS, words[-1])])
        blocks = -(-len(words) // MODULUS)
        places = (np.arange(blocks)[:, None] * MODULUS + COVER).ravel()
        names = self._block_names(places, text[np.minimum(places, len(text) - 1)])
        self._sort(names)

    def _block_names(self, places: np.ndarray, text: np.ndarray) -> np.ndarray:
        """A number for the 31 words from each sampled place on; equal words of a text have equal numbers."""
        mix = np.random.default_rng(31).integers(1, 2**63, MODULUS + 1, dtype=np.uint64) | np.uint64(1)
        keys = text.astype(np.uint64) * mix[-1]
        for i in range(MODULUS):
            keys += (self.words[places + i].astype(np.uint64) + np.uint64(1)) * mix[i]
        names = np.arange(len(places))
        order = np.argsort(keys)
        same = keys[order][1:] == keys[order][:-1]
        again = order[np.append(same, False) | np.append(False, same)]
        if len(again):
            # Keys only tell which blocks may be equal; the words decide.
            rows = np.column_stack([text[again], self.words[places[again][:, None] + np.arange(MODULUS)]])
            names[again] = len(places) + np.unique(rows, axis=0, return_inverse=True)[1].ravel()
        return names

    def _sort(self, names: np.ndarray) -> None:
        """Sort the samples by the blocks that follow each, and keep how many blocks neighbours share."""
        width, size = len(COVER), len(names)
        levels, reach = [], width
        names = np.unique(names, return_inverse=True)[1]
        while True:
            levels.append(names)
            if reach >= size or names.max(initial=0) == size - 1:
                break
            later = np.concatenate([names[reach:] + 1, np.zeros(min(reach, size), names.dtype)])
            names = np.unique(names * (size + 1) + later, return_inverse=True)[1]
            reach *= 2
        order = np.argsort(names, kind="stable")
        self.rank = np.empty(size, np.int64)
        self.rank[order] = np.arange(size)
        a, b = order[:-1], order[1:]
        shared = np.zeros(len(a), np.int64)
        for level in range(len(levels) - 1, -1, -1):
            inside = np.flatnonzero(np.maximum(a, b) + shared * width < size)
            at = shared[inside] * width
            equal = inside[levels[level][a[inside] + at] == levels[level][b[inside] + at]]
            shared[equal] += 1 << level
        self.least = [shared]
        while 1 << len(self.least) <= len(shared):
            half, last = 1 << (len(self.least) - 1), self.least[-1]
            self.least.append(np.minimum(last[:-half], last[half:]))

    def _shared_blocks(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Equal blocks from two samples on: the least that neighbours between them share."""
        low, high = np.minimum(self.rank[a], self.rank[b]), np.maximum(self.rank[a], self.rank[b])
        level = np.frexp((high - low).astype(float))[1] - 1
        out = np.empty(len(a), np.int64)
        for k in np.unique(level).tolist():
            at = level == k
            out[at] = np.minimum(self.least[k][low[at]], self.least[k][high[at] - (1 << k)])
        return out

    def _compare(self, a: np.ndarray, b: np.ndarray, length: np.ndarray, at: np.ndarray, most: np.ndarray) -> np.ndarray:
        """Add up to ``most`` equal words to ``length`` of the pairs ``at``; return those that agree in all."""
        through = []
        for step in range(MODULUS + 1):
            done = most == step
            through.append(at[done])
            at, most = at[~done], most[~done]
            if not len(at):
                break
            equal = self.words[a[at] + length[at]] == self.words[b[at] + length[at]]
            at, most = at[equal], most[equal]
            length[at] += 1
        return np.concatenate(through)

    def lengths(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """The number of equal words from ``a`` and from ``b`` on; no place may be paired with itself."""
        length = np.zeros(len(a), np.int64)
        met = self._compare(a, b, length, np.arange(len(a)), _REACH[a % MODULUS, (b - a) % MODULUS])
        if len(met):
            x, y = a[met] + length[met], b[met] + length[met]
            slots = [p // MODULUS * len(COVER) + _SLOT[p % MODULUS] for p in (x, y)]
            length[met] += MODULUS * self._shared_blocks(*slots)
            self._compare(a, b, length, met, np.full(len(met), MODULUS))
        return length


def _grid(starts: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``(place, period)`` for every place to try: ``3 p`` apart for each period ``p`` that fits four times."""
    periods = sizes // PERIODS_IN_RUN
    text = np.repeat(np.arange(len(sizes)), periods)
    period = np.arange(len(text)) - np.repeat(np.cumsum(periods) - periods, periods) + 1
    step = (PERIODS_IN_RUN - 1) * period
    tries = -(-(sizes[text] - period) // step)
    nth = np.arange(int(tries.sum())) - np.repeat(np.cumsum(tries) - tries, tries)
    return np.repeat(starts[text], tries) + nth * np.repeat(step, tries), np.repeat(period, tries)


def find_runs(texts: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray]:
    """All runs of several texts, given as lists of words.

    Returns one row ``text, start, length, period`` for each run, in that order, and for
    all words one after the other whether a run repeats them (they lie after its first period).
    """
    sizes = np.array([len(words) for words in texts], np.int64)
    total = int(sizes.sum())
    number: dict[bytes, int] = defaultdict(count().__next__)
    flat = np.fromiter(map(number.__getitem__, chain.from_iterable(texts)), np.int64, total)
    # A number of its own stands before, between and after the texts.
    text = np.repeat(np.arange(len(texts)), sizes)
    words = np.empty(total + len(texts) + 1, np.int64)
    starts = np.cumsum(sizes) - sizes + np.arange(len(texts)) + 1
    ends = np.concatenate([[0], starts + sizes])
    words[ends] = total + np.arange(len(ends))
    inner = np.arange(total) + text + 1
    words[inner] = flat
    owner = np.zeros(len(words), np.int64)
    owner[inner] = text

    place, period = _grid(starts, sizes)
    same = np.flatnonzero(words[place] == words[place + period])
    place, period = place[same], period[same]
    repeated = np.zeros(total, bool)
    if not len(place):
        return np.zeros((0, 4), np.int64), repeated
    last = len(words) - 1
    after = CommonExtensions(words, owner).lengths(place, place + period)
    before = CommonExtensions(words[::-1], owner[::-1]).lengths(last - place, last - place - period) - 1
    length = period + after + before
    long = np.flatnonzero(length >= np.maximum(SHORTEST_RUN, PERIODS_IN_RUN * period))
    begin, length, period = (place - before)[long], length[long], period[long]
    # Multiples of a run's period find the same stretch again.
    order = np.lexsort((period, length, begin))
    begin, length, period = begin[order], length[order], period[order]
    new = np.ones(len(begin), bool)
    new[1:] = (begin[1:] != begin[:-1]) | (length[1:] != length[:-1])
    begin, length, period = begin[new], length[new], period[new]
    of = owner[begin]
    runs = np.column_stack([of, begin - starts[of], length, period])
    runs = runs[np.lexsort((runs[:, 3], runs[:, 1], runs[:, 0]))]
    edges = np.zeros(total + 1, np.int64)
    first = (np.cumsum(sizes) - sizes)[runs[:, 0]] + runs[:, 1]
    np.add.at(edges, first + runs[:, 3], 1)
    np.add.at(edges, first + runs[:, 2], -1)
    return runs, np.cumsum(edges)[:-1] > 0


def _pieces(texts: pa.Array) -> Iterator[list[bytes]]:
    """The texts in lists of about ``STEP_BYTES``."""
    held, size = [], 0
    for text in texts:
        held.append(text.as_py())
        size += len(held[-1])
        if size > STEP_BYTES:
            yield held
            held, size = [], 0
    if held:
        yield held


def periodic_runs(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``id, runs, collapsed`` for each row of ``docs``.

    ``runs`` lists every stretch of at least six words and four times its smallest period that
    no neighbouring word continues, by start and period; starts are word numbers from 0. Words
    lie between ASCII white space. ``collapsed`` is the text with one period left of each run,
    its words joined by single spaces. NULL and empty texts have no runs and an empty
    ``collapsed``. Equal rows get equal results; an empty table gives no rows.
    """
    def found(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for texts in _pieces(utf8(batch.column(1))):
                words = [text.split() for text in texts]
                runs, repeated = find_runs(words)
                offsets = np.searchsorted(runs[:, 0], np.arange(len(texts) + 1))
                structs = pa.StructArray.from_arrays([pa.array(runs[:, i]) for i in (1, 2, 3)], fields=list(_RUN))
                kept, ends = ~repeated, np.cumsum([len(w) for w in words])
                for i in np.unique(runs[:, 0]).tolist():
                    words[i] = compress(words[i], kept[ends[i] - len(words[i]): ends[i]].tolist())
                collapsed = pa.array([b" ".join(w) for w in words], pa.binary()).cast(pa.string())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(at, len(texts)), pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), structs),
                     collapsed], ["id", "runs", "collapsed"])
                at += len(texts)

    kind = docs.schema[id_column].dataType.simpleString()
    return docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")) \
        .mapInArrow(found, f"id {kind}, runs {RUNS}, collapsed string")


def summarize_runs(found: DataFrame) -> DataFrame:
    """``id, n_runs``, the longest run, and digests of all runs and of the collapsed text.

    Of runs of equal length, the first by start, then period, counts as the longest;
    its columns ``start, length, period, exponent_milli`` are NULL without runs.
    """
    best = F.array_max(F.transform("runs", lambda r: F.struct(r["length"], -r["start"], -r["period"])))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.withColumn("best", best).select(
        "id", F.size("runs").cast("long").alias("n_runs"), (-F.col("best.col2")).alias("start"), "best.length",
        (-F.col("best.col3")).alias("period"),
        F.floor(1000 * F.col("best.length") / -F.col("best.col3")).alias("exponent_milli"),
        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"))
