"""Near-duplicate embeddings: all pairs above a cosine, found block by block.

Unit vectors with a cosine of ``t`` lie ``2 - 2 t`` apart, squared. Rotated and cut into
blocks, they must be within an equal share of that in one block at least. So each block
is joined by range on its own: its first coordinates are cut into cells, and a vector
also visits the cells next to its own that its share reaches into. Vectors that share a
cell are compared there, first by block, then whole. A pair counts in the first block
that holds it within its share and in no other, so pairs need not be collected.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lapse.llm.components import connected_components
from lapse.llm.tables import stored
from lapse.operators.relational import checked_broadcast

BLOCKS = 4
# A cell is this many times as wide as a vector's reach.
CELL_REACHES = 2.5
# Vectors compared with each other in one task; a larger cell is dealt out in parts.
TOGETHER = 4096
# Each more makes three times as many neighbours of a cell.
MOST_AXES = 6
# Vectors with links up to this many are sent to all executors to be joined with their copies.
BROADCAST_VECTORS = 100_000
# Far above the rounding errors of a matrix product; nearer cases are computed one by one.
CLOSE = 1e-9


def _row_sums(x: np.ndarray) -> np.ndarray:
    """Sums over the last axis (a power of two long), the same in whatever batch a row comes."""
    while x.shape[-1] > 1:
        half = x.shape[-1] // 2
        x = x[..., :half] + x[..., half:]
    return x[..., 0]


class Vectors:
    """A batch of vectors of one length: scaled ``values``, their ``norms``, and rotated unit vectors."""

    def __init__(self, arrays: pa.ListArray, blocks: int):
        values = arrays.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(arrays), -1)
        width = max(blocks, 1 << (values.shape[1] - 1).bit_length())
        values = np.pad(values, ((0, 0), (0, width - values.shape[1])))
        # Powers of two keep every digit, and squares in range.
        self.values = np.ldexp(values, -np.frexp(np.abs(values).max(axis=1, keepdims=True))[1])
        self.norms = np.sqrt(_row_sums(self.values * self.values))
        unit = self.values / self.norms[:, None] * np.random.default_rng(13).choice([-1.0, 1.0], width)
        span = 1
        while span < width:
            pairs = unit.reshape(len(unit), -1, 2, span)
            unit = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(len(unit), width)
            span *= 2
        self.rotated = unit / math.sqrt(width)
        self.blocks = self.rotated.reshape(len(unit), blocks, width // blocks)


def _cells(vectors: Vectors, block: int, axes: int, reach: float) -> Iterator[tuple[np.ndarray, np.ndarray, bool]]:
    """``(vectors, cells, home)``: the cell of each vector, and the later ones that it reaches into."""
    width = CELL_REACHES * reach
    places = vectors.blocks[:, block, :axes]
    base = np.floor(places / width)
    below, digits = places - base * width, 2 * math.ceil(1 / width) + 5
    scale = digits ** np.arange(places.shape[1])[::-1]
    home = ((base + digits // 2) @ scale).astype(np.int64)
    yield np.arange(len(home)), home, True
    for step in product((-1, 0, 1), repeat=places.shape[1]):
        if step > (0,) * len(step):
            away = np.where(np.array(step) < 0, below, width - below) * np.abs(step)
            near = np.flatnonzero((away * away).sum(axis=1) <= reach * reach + CLOSE)
            yield near, home[near] + int(np.dot(step, scale)), False


def _join_roots(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Give both ends of every link the same smallest root."""
    while True:
        x, y = root[a], root[b]
        apart = x != y
        if not apart.any():
            return
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        np.minimum.at(root, np.maximum(x, y), np.minimum(x, y))
        while (root[root] != root).any():
            root[:] = root[root]


def _near_pairs(v: Vectors, left: np.ndarray, right: np.ndarray, block: int, threshold: float,
                share: float) -> tuple[np.ndarray, np.ndarray]:
    """The pairs from ``left`` and ``right`` above the threshold whose first near block is ``block``."""
    def apart(rows: np.ndarray, part: int) -> np.ndarray:
        x, y = v.blocks[rows, part], v.blocks[right, part]
        return (x * x).sum(axis=1)[:, None] + (y * y).sum(axis=1) - 2 * (x @ y.T)

    rows = left[(apart(left, block) <= share + CLOSE).any(axis=1)]
    if not len(rows):
        return rows, rows
    cosine = v.rotated[rows] @ v.rotated[right].T
    kept, close = cosine >= threshold, np.abs(cosine - threshold) <= CLOSE
    for part in range(block + 1):
        distance = apart(rows, part)
        kept &= (distance <= share) == (part == block)
        close |= np.abs(distance - share) <= CLOSE
    close &= cosine >= threshold - CLOSE
    i, j = np.nonzero(kept & ~close)
    a, b = rows[i], right[j]
    i, j = np.nonzero(close)
    if len(i):
        x, y = rows[i], right[j]
        difference = v.blocks[x] - v.blocks[y]
        near = _row_sums(difference * difference) <= share
        exact = _row_sums(v.values[x] * v.values[y]) / (v.norms[x] * v.norms[y]) >= threshold
        fits = exact & near[:, block] & ~near[:, :block].any(axis=1)
        a, b = np.append(a, x[fits]), np.append(b, y[fits])
    return a, b


def _usable(vector: Column) -> Column:
    """Whether a vector has a direction: no NULL, NaN or infinite component, and not all zero."""
    odd = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(~odd & F.exists(vector, lambda x: x != 0), F.lit(False))


def near_vectors(df: DataFrame, threshold: float = 0.98, id_column: str = "vec_id",
                 vector_column: str = "embedding", group_column: str = "label") -> DataFrame:
    """``id, n_links, component_id`` for each row of ``df``.

    Rows of the same group link when the cosine of their vectors is ``threshold`` or more.
    ``n_links`` counts the other rows that a row links to, ``component_id`` is the smallest
    id it can reach, its own included. Rows without a group, and vectors that are NULL, all
    zero, or hold a NULL or non-finite component, link to nothing; so do vectors of different
    lengths. Equal vectors are compared once and count as often as they occur. Rows with the
    same id are told apart. An empty table gives no rows.
    """
    rows = df.select(F.col(id_column).alias("id"), F.col(group_column).alias("group"), F.col(vector_column).alias("vector"))
    nodes = stored(rows.where(F.col("group").isNotNull() & _usable(F.col("vector"))).groupBy("group", "vector")
                   .agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("copies"))
                   .withColumn("node", F.monotonically_increasing_id()), "vectors")
    found = stored(_links(nodes, threshold), "vector-links")
    degrees = found.groupBy("node").agg(F.sum("links").alias("links"))
    roots = connected_components(found.select(F.col("node").alias("a"), F.col("root").alias("b")))
    linked = nodes.join(degrees, "node", "left").join(roots, "node", "left") \
        .where("links is not null or copies > 1").withColumn("root", F.coalesce("root", "node"))
    linked = stored(linked.select("group", "vector", "first", "root", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1)
                                  .alias("n_links")), "linked-vectors")
    names, _ = checked_broadcast(linked.groupBy("root").agg(F.min("first").alias("component_id")))
    linked, _ = checked_broadcast(linked.join(names, "root").select("group", "vector", "n_links", "component_id"),
                                  BROADCAST_VECTORS)
    return rows.join(linked, ["group", "vector"], "left").select(
        "id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "id").alias("component_id"))


def _links(nodes: DataFrame, threshold: float) -> DataFrame:
    """``node, links, root``: links that a node has in one cell, and the smallest node they lead to there."""
    share = (2 - 2 * threshold) / BLOCKS * (1 + CLOSE) + CLOSE / 1000
    reach = math.sqrt(share)
    # More vectors are cut into finer cells, by up to MOST_AXES coordinates.
    axes = 1 + max(0, math.ceil(math.log(max(1, nodes.count()) / (8 * TOGETHER), 4)))
    axes = min(axes, MOST_AXES)
    vector = nodes.schema["vector"].dataType
    group = nodes.schema["group"].dataType

    def placed(wide: bool):
        def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                sizes = batch.column(1).to_numpy()
                for size in np.unique(sizes).tolist():
                    part = batch.filter(pa.array(sizes == size))
                    vectors = Vectors(part.column(2), BLOCKS)
                    for block in range(BLOCKS):
                        for at, cell, home in _cells(vectors, block, axes, reach):
                            rows = part.take(pa.array(at))
                            where = [pa.array(np.full(len(at), block), pa.int32()), pa.array(cell)]
                            rest = [pa.array(np.full(len(at), home)), *rows.columns[2:]] if wide else []
                            yield pa.RecordBatch.from_arrays([*rows.columns[:2], *where, *rest], names(wide).names)
        return run

    def names(wide: bool) -> StructType:
        out = StructType().add("group", group).add("size", "integer").add("block", "integer").add("cell", "long")
        return out.add("home", "boolean").add("vector", vector).add("node", "long").add("copies", "long") if wide else out

    def compared(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        vectors = Vectors(table.column("vector").combine_chunks(), BLOCKS)
        home, part, copies, node = (table.column(c).to_numpy() for c in ("home", "part", "copies", "node"))
        first, second, block = (table.column(c)[0].as_py() for c in ("first", "second", "block"))
        links, root = np.zeros(len(node), np.int64), np.arange(len(node))
        order = np.argsort(node)
        left, right = order[part[order] == first], order[part[order] == second]
        for i in range(0, len(left), 256):
            some = left[i: i + 256]
            a, b = _near_pairs(vectors, some, right[i:] if first == second else right, block, threshold, share)
            fresh = (home[a] | home[b]) & ((first != second) | (node[a] < node[b]))
            a, b = a[fresh], b[fresh]
            links += np.bincount(a, copies[b], len(node)).astype(np.int64) + np.bincount(b, copies[a], len(node)).astype(np.int64)
            _join_roots(root, a, b)
        some = links > 0
        return pa.table({"node": node[some], "links": links[some], "root": node[root[some]]})

    keys = ["group", "size", "block", "cell"]
    source = nodes.select("group", F.size("vector").alias("size"), "vector", "node", "copies")
    # There are fewer crowded cells than places in cells by a factor of TOGETHER.
    crowded = source.mapInArrow(placed(False), names(False)).groupBy(*keys).count().where(F.col("count") > TOGETHER) \
        .select(*keys, F.ceil(F.col("count") / TOGETHER).alias("parts"))
    crowded, _ = checked_broadcast(crowded)
    parts = F.coalesce("parts", F.lit(1))
    pair = F.transform(F.sequence(F.lit(0).cast("long"), parts - 1), lambda other: F.struct(
        F.least("part", other).alias("first"), F.greatest("part", other).alias("second")))
    return source.mapInArrow(placed(True), names(True)).join(crowded, keys, "left") \
        .withColumn("part", F.pmod(F.xxhash64("node"), parts)).select("*", F.inline(pair)).drop("parts") \
        .groupBy(*keys, "first", "second").applyInArrow(compared, "node long, links long, root long")
