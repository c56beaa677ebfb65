"""A prefix tree of conversations, and what sharing their beginnings would save.

Conversations that begin with the same turns share a node for each of them. Totals over
subtrees come from an Euler tour, which enters and leaves every node once. Each of these
arcs knows the one after it. Pointer jumping adds up what lies between an arc and the
end of the tour, in a number of rounds that grows with the logarithm of the tree. A
subtree's total is the difference between entering and leaving its top.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lapse.llm.tables import stored

PREFIX = ["depth", "h1", "h2"]


@dataclass
class PrefixTrie:
    """``nodes`` has a row for each distinct beginning, ``ends`` one for each conversation.

    Both name a beginning by its number of turns and a hash of them: ``depth, h1, h2``.
    """

    nodes: DataFrame
    ends: DataFrame


def in_ranges(rows: DataFrame, keys: list[str | Column], label: str) -> DataFrame:
    """``rows`` stored with the number of the key range they lie in, ``part``.

    Rows that belong together may be spread over several ranges, so no task has to hold them all.
    """
    return stored(rows.repartitionByRange(*keys).withColumn("part", F.spark_partition_id()), label)


def _running(rows: DataFrame, order: list, values: dict[str, Column], total, add) -> DataFrame:
    """Adds running totals of ``values`` over each conversation of ``rows``, which lie in ranges.

    Only conversations that go on in another range need what came before: fewer than there are ranges.
    """
    ends = rows.groupBy("conv", "part").agg(*[total(value).alias(name) for name, value in values.items()])
    earlier = Window.partitionBy("conv").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = ends.select("conv", "part", F.struct(*[total(name).over(earlier).alias(name) for name in values]).alias("before")) \
        .where(F.col(f"before.{next(iter(values))}").isNotNull())
    here = Window.partitionBy("part", "conv").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    return rows.withColumns({name: total(value).over(here) for name, value in values.items()}) \
        .join(F.broadcast(before), ["conv", "part"], "left") \
        .withColumns({name: add(F.col(name), F.coalesce(f"before.{name}", F.lit(0))) for name in values}).drop("before")


def number_turns(turns: DataFrame, id_column: str = "conv_id", turn_column: str = "turn", role_column: str = "role",
                 text_column: str = "text") -> DataFrame:
    """``conv, depth, role, text, part``: the turns of each conversation, numbered from 1.

    Turns without a number come first, and equally numbered ones in any fixed order. A NULL
    role or text is empty. Rows without a conversation are left out.
    """
    empty = F.lit("")
    rows = turns.where(F.col(id_column).isNotNull()).select(
        F.col(id_column).cast("long").alias("conv"), F.col(turn_column).alias("turn"), F.coalesce(role_column, empty).alias("role"),
        F.coalesce(text_column, empty).alias("text")).withColumn("tie", F.xxhash64("role", "text")) \
        .withColumn("row", F.monotonically_increasing_id())
    order = ["conv", "turn", "tie", "row"]
    numbered = _running(in_ranges(rows, order, "turns"), order[1:], {"depth": F.lit(1)}, F.sum, lambda a, b: a + b)
    return numbered.select("conv", "depth", "role", "text", "part")


def _beginnings(numbered: DataFrame, conversations: DataFrame) -> DataFrame:
    """``conv, depth, h1, h2, x1, x2, size``: every beginning of every conversation, the empty one too.

    ``h1`` and ``h2`` combine the hashes ``x1`` and ``x2`` of all turns so far, each hashed with its place.
    """
    hashes = {"x1": F.xxhash64("depth", "role", "text"), "x2": F.xxhash64(F.lit("second"), "depth", "text", "role")}
    rows = stored(numbered.select("conv", "part", "depth", F.octet_length("text").cast("long").alias("size"),
                                  *[value.alias(name) for name, value in hashes.items()]), "turn-hashes")
    rows = _running(rows, ["depth"], {"h1": F.col("x1"), "h2": F.col("x2")}, F.bit_xor, lambda a, b: a.bitwiseXOR(b))
    zero = F.lit(0).cast("long")
    empty = conversations.select("conv", *[zero.alias(name) for name in ("depth", "h1", "h2", "x1", "x2", "size")])
    return rows.select(*empty.columns).union(empty)


def _tour(nodes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(arcs, parents)``: the Euler tour with each arc's successor, and the parent of each node.

    A node's children follow it in one sorted list, so the next row names the next arc.
    Arc ``2 n`` enters node ``n``, arc ``2 n + 1`` leaves it.
    """
    node = F.struct("node", "owner")
    up = [(F.col("depth") - 1).alias("depth"), *[F.col(h).bitwiseXOR(F.col(x)).alias(h) for h, x in (("h1", "x1"), ("h2", "x2"))]]
    family = nodes.select(*PREFIX, F.lit(0).alias("child"), "owner", "saved", node.alias("this")) \
        .union(nodes.where("depth > 0").select(*up, F.lit(1), "owner", F.lit(0).cast("long"), node))
    family = in_ranges(family, [*PREFIX, "child", "owner"], "families")
    order = F.struct("child", "owner")
    heads = family.groupBy(*PREFIX, "part").agg(F.min_by("this", order).alias("head"))
    ranges = Window.partitionBy(*PREFIX).orderBy("part")
    # Fewer families than there are ranges go on in another one.
    spread = heads.select(*PREFIX, "part", F.lead("head").over(ranges).alias("follows"),
                          F.first("head").over(ranges).alias("top"), F.row_number().over(ranges).alias("nth")) \
        .where("follows is not null or nth > 1").drop("nth")
    here = Window.partitionBy("part", *PREFIX).orderBy("child", "owner")
    family = family.withColumns({"next": F.lead("this").over(here), "first": F.first("this").over(here)}) \
        .join(F.broadcast(spread), [*PREFIX, "part"], "left") \
        .withColumns({"next": F.coalesce("next", "follows")["node"], "parent": F.coalesce("top", "first")})
    family = stored(family.select("child", "this", "next", "parent", "saved"), "tour")
    this, enters_next = F.col("this.node"), 2 * F.col("next")
    one, none = F.lit(1).cast("long"), F.lit(0).cast("long")
    enter = family.where("child = 0").select(
        (2 * this).alias("arc"), F.coalesce(enters_next, 2 * this + 1).alias("next"), one.alias("arcs"),
        F.when(F.col("next").isNull(), one).otherwise(none).alias("leaves"), "saved")
    leave = family.where("child = 1").select(2 * this + 1, F.coalesce(enters_next, 2 * F.col("parent.node") + 1), one, none, none)
    root = nodes.where("depth = 0").select(2 * F.col("node") + 1, F.lit(None).cast("long"), one, none, none)
    parents = family.where("child = 1").select(this.alias("node"), F.col("parent.node").alias("parent"),
                                               F.col("parent.owner").alias("parent_conv_id"))
    return enter.union(leave).union(root), parents


def rank_list(items: DataFrame, key: str, sums: list[str]) -> DataFrame:
    """``items`` of a linked list, with the totals of ``sums`` from each one to the end of the list.

    ``next`` names the ``key`` of the item after, NULL for the last one. In each round an item adds
    the totals of the one it points to and points as far as that one did.
    """
    items = stored(items, "ranks")
    while not items.where("next is not null").isEmpty():
        ahead = items.select(F.col(key).alias("next"), F.struct(F.col("next").alias("next"), *sums).alias("ahead"))
        items = stored(items.join(ahead, "next", "left").select(
            key, F.col("ahead.next").alias("next"),
            *[(F.col(s) + F.coalesce(f"ahead.{s}", F.lit(0))).alias(s) for s in sums]), "ranks")
    return items.drop("next")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> PrefixTrie:
    """The prefix tree of numbered ``turns`` (see ``number_turns``).

    Columns of ``nodes``: ``conv_id``, the smallest conversation that begins so; ``depth``,
    its number of turns; ``parent_conv_id``; ``n_convs``, conversations that begin so;
    ``n_children``; ``n_leaves``, nodes without children in the subtree; ``saved``, the
    bytes of text in the subtree that need not be stored again; and ``position``, its place
    in the tour, which sorts every node before its children. ``conversations`` names all
    conversations in ``conv``, those without turns too; without any there are no nodes.
    """
    if conversations is None:
        conversations = turns.select("conv")
    rows = stored(_beginnings(turns, conversations.distinct()), "beginnings")
    nodes = rows.groupBy(*PREFIX).agg(
        F.min("conv").alias("owner"), F.count(F.lit(1)).alias("n_convs"), F.min("x1").alias("x1"), F.min("x2").alias("x2"),
        ((F.count(F.lit(1)) - 1) * F.max("size")).alias("saved")).withColumn("node", F.monotonically_increasing_id())
    nodes = stored(nodes, "nodes")
    arcs, parents = _tour(nodes)
    sums = ["arcs", "leaves", "saved"]
    to_end = rank_list(arcs, "arc", sums)
    entered = F.col("arc") % 2 == 0
    totals = to_end.groupBy(F.shiftright("arc", 1).alias("node")).agg(
        F.max("arcs").alias("arcs"), *[F.sum(F.when(entered, F.col(s)).otherwise(-F.col(s))).alias(s) for s in sums[1:]])
    children = parents.groupBy(F.col("parent").alias("node")).agg(F.count(F.lit(1)).alias("n_children"))
    length = 2 * nodes.count()
    found = nodes.drop("saved").join(totals, "node").join(children, "node", "left").join(parents, "node", "left").select(
        F.col("owner").alias("conv_id"), *PREFIX, "parent_conv_id", "n_convs",
        F.coalesce("n_children", F.lit(0)).alias("n_children"), F.col("leaves").alias("n_leaves"), "saved",
        (length - F.col("arcs")).alias("position"))
    ends = rows.groupBy("conv").agg(F.max(F.struct(*PREFIX)).alias("last")).select("conv", "last.*")
    return PrefixTrie(found, ends)


def end_digests(ends: DataFrame) -> DataFrame:
    """``depth, h1, h2, ends_sha256``: the SHA-256 of the sorted conversations that end at each node, joined by commas."""
    def digests(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, digest = None, None
        for batch in batches:
            done = []
            for *key, conv in zip(*[c.to_pylist() for c in batch.columns]):
                if key != held:
                    if held is not None:
                        done.append((*held, digest.hexdigest()))
                    held, digest = key, hashlib.sha256(str(conv).encode())
                else:
                    digest.update(b",%d" % conv)
            if done:
                yield table(done)
        if held is not None:
            yield table([(*held, digest.hexdigest())])

    def table(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], [*PREFIX, "ends_sha256"])

    return ends.select(*PREFIX, "conv").repartition(*PREFIX).sortWithinPartitions(*PREFIX, "conv") \
        .mapInArrow(digests, "depth long, h1 long, h2 long, ends_sha256 string")


def summarize_trie(trie: PrefixTrie) -> DataFrame:
    """The nodes of a trie with a digest of the conversations that end at each."""
    none = hashlib.sha256(b"").hexdigest()
    return trie.nodes.join(end_digests(trie.ends), PREFIX, "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", F.col("saved").alias("saved_tokens"),
        F.coalesce("ends_sha256", F.lit(none)).alias("ends_sha256"), "position")
