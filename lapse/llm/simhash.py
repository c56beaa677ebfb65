"""SimHash near-duplicates, found by meet-in-the-middle ball hashing.

Two fingerprints within ``distance`` bits of each other have a value halfway
between them. If each emits every value within half the distance, they meet on
that value. Over all 64 bits and a distance of 4 that makes 2,081 values for each
fingerprint. So fingerprints are cut into ``parts`` first: one part of two
fingerprints then differs by ``distance // parts`` bits at most, and balls are
hashed within parts (66 values for two halves). Fingerprints that meet are
verified over all bits. More parts emit fewer values but let more unrelated
fingerprints meet. Two parts suit any corpus: among ten billion distinct
fingerprints about 77 meet on each value of a half. Comparing them is cheaper
than to shuffle thirty times the rows, as one part would.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapse.llm.components import connected_components
from lapse.llm.tables import free_name, in_small_batches, numbered, stored
from lapse.llm.text import utf8
from lapse.operators.relational import drop_keys

SEED = 42
# Buckets up to this size are compared by one array operation per offset.
SMALL_BUCKET = 16


def fingerprint(text: bytes, shingle_words: int) -> int:
    """The 64-bit SimHash of a text's word shingles, repeats included; 0 without words."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    span = min(shingle_words, len(words))
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], SEED) for a, b in
                       zip(starts[: len(words) - span + 1].tolist(), ends[span - 1:].tolist())], ">u8")
    ones = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 100_000):
        part = hashes[i: i + 100_000]
        ones += np.unpackbits(part.view(np.uint8)).reshape(len(part), 64).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, shingle_words: int, id_column: str = "doc_id",
                 text_column: str = "text", row_column: str | None = None) -> DataFrame:
    """``(id, row, fp)`` for each row; NULL texts count as empty."""
    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(t, shingle_words) for t in utf8(batch.column(2)).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(found, pa.int64())], ["id", "row", "fp"])

    row = F.col(row_column) if row_column else F.lit(0)
    return in_small_batches(docs).select(F.col(id_column).cast("long"), row.cast("long"), text_column) \
        .mapInArrow(rows, "id long, row long, fp long")


def _balls(distance: int, parts: int) -> list[tuple[int, int, int]]:
    """``(part, mask of the part, bits to flip)`` for every value that a fingerprint emits."""
    width = 64 // parts
    radius = -(-(distance // parts) // 2)
    out = []
    for part in range(parts):
        low, high = part * width, 64 if part == parts - 1 else (part + 1) * width
        mask = (1 << high) - (1 << low)
        for flips in range(radius + 1):
            for bits in combinations(range(low, high), flips):
                out.append((part, mask, sum(1 << b for b in bits)))
    return out


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


class _Links:
    """Which fingerprints of a task belong together: a forest, so copies need no pair each."""

    def __init__(self) -> None:
        self.parent: dict[int, int] = {}

    def root(self, node: int) -> int:
        parent = self.parent
        parent.setdefault(node, node)
        while parent[node] != node:
            parent[node] = parent[parent[node]]
            node = parent[node]
        return node

    def add(self, a: int, b: int) -> None:
        a, b = self.root(a), self.root(b)
        if a != b:
            self.parent[max(a, b)] = min(a, b)


def _link_buckets(meet: np.ndarray, part: np.ndarray, fps: np.ndarray, masks: np.ndarray,
                  distance: int, links: _Links) -> None:
    """Verify and link the fingerprints of whole buckets, sorted by ``(part, meet)``."""
    new = np.flatnonzero((meet[1:] != meet[:-1]) | (part[1:] != part[:-1])) + 1
    starts = np.concatenate([[0], new])
    sizes = np.diff(np.concatenate([starts, [len(meet)]]))
    shared = np.repeat(sizes, sizes)
    bucket = np.repeat(np.arange(len(sizes)), sizes)
    left = np.flatnonzero((shared > 1) & (shared <= SMALL_BUCKET))
    for offset in range(1, SMALL_BUCKET):
        left = left[left + offset < len(fps)]
        left = left[bucket[left] == bucket[left + offset]]
        if not len(left):
            break
        differ = fps[left] ^ fps[left + offset]
        # Equal parts meet on every value of their common ball; once is enough.
        mask = masks[part[left]]
        fresh = ((differ & mask) != 0) | ((fps[left] & mask) == meet[left])
        near = left[fresh & (np.bitwise_count(differ) <= distance)]
        for a, b in zip(fps[near].tolist(), fps[near + offset].tolist()):
            links.add(a, b)
    for i in np.flatnonzero(sizes > SMALL_BUCKET).tolist():
        rest = fps[starts[i]: starts[i] + sizes[i]]
        own = rest & masks[part[starts[i]]]
        if (own == own[0]).all() and own[0] != meet[starts[i]]:
            continue
        todo: list[int] = []
        while len(rest):
            if not todo:
                todo, rest = [int(rest[0])], rest[1:]
            node = todo.pop()
            near = np.bitwise_count(rest ^ np.uint64(node)) <= distance
            for other in rest[near].tolist():
                links.add(node, other)
                todo.append(other)
            rest = rest[~near]


def near_links(distinct: DataFrame, distance: int, parts: int = 2) -> DataFrame:
    """Links ``(a, b)`` that connect all fingerprints ``fp`` within ``distance`` bits.

    ``distinct`` holds each fingerprint once. Every pair within the distance is
    connected, directly or through others; not every such pair is a row.
    """
    balls = _balls(distance, parts)
    masks = np.array([next(m for p, m, _ in balls if p == part) for part in range(parts)], np.uint64)

    def link(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        links, kept = _Links(), None
        for batch in batches:
            part = batch.column(0).to_numpy().astype(np.int64)
            meet, fps = (batch.column(i).to_numpy().view(np.uint64) for i in (1, 2))
            if kept is not None:
                part, meet, fps = (np.concatenate(x) for x in zip(kept, (part, meet, fps)))
            # The last bucket may go on in the next batch.
            last = (part == part[-1]) & (meet == meet[-1])
            cut = len(last) - int(last.sum())
            kept = part[cut:], meet[cut:], fps[cut:]
            if cut:
                _link_buckets(meet[:cut], part[:cut], fps[:cut], masks, distance, links)
        if kept is not None:
            _link_buckets(kept[1], kept[0], kept[2], masks, distance, links)
        nodes = [n for n in links.parent if links.root(n) != n]
        for i in range(0, len(nodes), 50_000):
            part_nodes = nodes[i: i + 50_000]
            roots = np.array([links.root(n) for n in part_nodes], np.uint64)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.array(part_nodes, np.uint64).view(np.int64)), pa.array(roots.view(np.int64))], ["a", "b"])

    flips = F.array(*[F.struct(F.lit(part).alias("part"), F.lit(_signed(mask)).alias("mask"),
                               F.lit(_signed(flip)).alias("flip")) for part, mask, flip in balls])
    return (distinct.select("fp", F.explode(flips).alias("ball"))
            .select(F.col("ball.part").alias("part"),
                    F.col("fp").bitwiseAND(F.col("ball.mask")).bitwiseXOR(F.col("ball.flip")).alias("meet"), "fp")
            .repartition("part", "meet").sortWithinPartitions("part", "meet")
            .mapInArrow(link, "a long, b long"))


def near_duplicates(docs: DataFrame, shingle_words: int = 4, distance: int = 4, parts: int = 2,
                    id_column: str = "doc_id", text_column: str = "text",
                    row_column: str | None = None) -> DataFrame:
    """``id, row, fp, component_id`` for each row of ``docs``.

    ``component_id`` is the smallest id that can be reached over links of
    ``distance`` bits or fewer. Texts without words have fingerprint 0 and are
    linked like any other. NULL ids do not name a component unless it has no
    other id. Equal rows get equal results; an empty table gives no rows.
    """
    rows = stored(fingerprints(docs, shingle_words, id_column, text_column, row_column), "fingerprints")
    distinct = stored(rows.groupBy("fp").agg(F.min("id").alias("first")), "distinct-fingerprints")
    roots = connected_components(near_links(distinct.select("fp"), distance, parts))
    linked = distinct.join(roots, distinct["fp"] == roots["node"]).select("fp", "root", "first")
    names = linked.join(linked.groupBy("root").agg(F.min("first").alias("named")), "root").select("fp", "named")
    groups = distinct.join(names, "fp", "left").select("fp", F.coalesce("named", "first").alias("component_id"))
    return rows.join(groups, "fp").select("id", "row", "fp", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 4, distance: int = 4,
                         id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``docs`` with one row of each component: that with the smallest id. All columns are kept.

    NULL and texts without words are near-duplicates of each other. Of rows with the same id, or
    without any, one stays. An empty table gives no rows.
    """
    row = free_name(docs, "row")
    rows = numbered(docs, row, "rows")
    found = stored(near_duplicates(rows, shingle_words, distance, id_column=id_column,
                                   text_column=text_column, row_column=row), "components")
    keepers = found.groupBy("component_id").agg(
        F.min(F.struct(F.col("id").isNull().alias("no_id"), "id", "row"))["row"].alias("keep_row"),
        F.count(F.lit(1)).alias("copies")).where("copies > 1")
    losers = found.join(keepers, found["component_id"].eqNullSafe(keepers["component_id"])) \
        .where("row <> keep_row").select("row")
    return drop_keys(rows, row, losers, "row").drop(row)
