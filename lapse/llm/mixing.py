"""Mixing sources to target weights by Sainte-Laguë apportionment of word blocks.

A mix is counted in blocks of equally many words. Blocks go to the sources by
highest quotients, ``target / (2 * blocks so far + 1)``, and each source's
blocks go to its shards in the same way, by groups of shards first, so that no
task divides more than a few thousand quotas. A shard is a part of a source whose
documents stand in a seeded order. It takes its quota as a run of blocks that
starts at a seeded place and may go round the shard more than once. So all but
the documents at the ends of a run are taken whole, and no block is listed
one by one.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType
from pyspark.sql.window import Window

from lapse.llm.tables import WORD
from lapse.session import cut_lineage

BLOCK_WORDS = 64
SHARD_WORDS = 1_000_000
# Shards are made of slots, so that one pass finds the sizes of both. A table has a slot
# for every SLOT_ROWS rows, so shards stay near SHARD_WORDS however large it is.
MIN_SLOTS = 4096
SLOT_ROWS = 64
GROUP_SHARDS = 4096


def sainte_lague(votes: Sequence[float], seats: int, caps: Sequence[int]) -> np.ndarray:
    """Seats for each party by highest quotients, none above its cap.

    Bisection finds a divisor that gives out nearly all seats; the rest go one
    by one to the highest quotient, ties to the earlier party.
    """
    votes, caps = np.asarray(votes, float), np.asarray(caps, np.int64)
    caps = np.where(votes > 0, caps, 0)
    seats = int(min(seats, caps.sum()))
    if seats <= 0:
        return np.zeros(len(votes), np.int64)

    def given(divisor: float) -> np.ndarray:
        return np.minimum(caps, np.floor(votes / divisor + 0.5).astype(np.int64))

    low, high = votes[votes > 0].min() / (2.0 * seats + 2), 2.0 * votes.max() + 1
    for _ in range(200):
        middle = (low + high) / 2
        if given(middle).sum() > seats:
            low = middle
        else:
            high = middle
    quotas = given(high)
    queue = [(-votes[i] / (2 * quotas[i] + 1), i) for i in range(len(votes)) if quotas[i] < caps[i]]
    heapq.heapify(queue)
    for _ in range(seats - int(quotas.sum())):
        _, i = heapq.heappop(queue)
        quotas[i] += 1
        if quotas[i] < caps[i]:
            heapq.heappush(queue, (-votes[i] / (2 * quotas[i] + 1), i))
    return quotas


def mix_targets(sizes: Sequence[float], weights: Sequence[float], total: float,
                repeats: float) -> np.ndarray:
    """Share ``total`` by weight; a source stops at ``repeats`` times its size, others get the rest."""
    sizes, weights = np.asarray(sizes, float), np.asarray(weights, float)
    targets, open_ = np.zeros(len(sizes)), sizes > 0
    rest = min(float(total), repeats * float(sizes.sum()))
    while open_.any() and rest > 0:
        share = np.where(open_, rest * weights / weights[open_].sum(), 0.0)
        full = open_ & (share >= repeats * sizes)
        if not full.any():
            targets[open_] = share[open_]
            break
        targets[full] = repeats * sizes[full]
        rest -= targets[full].sum()
        open_ &= ~full
    return targets


def _overlap(start: Column, end: Column, run_start: Column, run_end: Column) -> tuple[Column, Column]:
    """Where a run of words covers a document, as places in the document."""
    first = F.greatest(start, run_start) - start
    return first, F.greatest(first, F.least(end, run_end) - start)


def mix_sources(docs: DataFrame, weights: Callable[[int], float], volume: float = 1.0,
                repeats: int = 2, keep: Sequence[str] | None = None, id_column: str = "doc_id",
                text_column: str = "text", source_column: str = "source",
                seed: int = 17) -> DataFrame:
    """Decide how often a mix takes each document, and which words of those it cuts.

    ``weights`` gives the weight of a source by its place among all sources in
    code-point order, NULL last. The mix holds ``volume`` times the words of
    ``docs``, and no document's words more than ``repeats`` times.

    Returns ``doc`` (a struct of the columns in ``keep``, by default all),
    ``size``, ``source_size``, ``target``, ``copies`` (how often the whole
    document is taken) and ``cuts``: an array of word ranges ``(start, stop)``
    taken once more. NULL and empty texts have no words and are never taken.
    Equal rows are placed one after the other, so each has its own decision. A
    table without rows or words gives no words to the mix.

    One row for each source comes to the driver: sources are what weights are
    set for. All else, the quotas of the shards included, stays distributed.
    """
    spark = docs.sparkSession
    slot_count = max(MIN_SLOTS, docs.count() // SLOT_ROWS)
    text, key = F.col(text_column), F.col(id_column)
    size = F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")
    columns = docs.columns if keep is None else keep
    sized = docs.select(
        F.struct(*[F.col(c) for c in columns]).alias("doc"), F.col(source_column).alias("source"),
        size.alias("size"), F.xxhash64(key, F.lit(seed)).alias("place"), key.alias("key"),
        F.pmod(F.xxhash64(F.lit(seed), key), F.lit(slot_count)).cast("long").alias("slot"))

    slots = cut_lineage(sized.groupBy("source", "slot").agg(F.sum("size").alias("words")))
    totals = slots.groupBy("source").agg(F.sum("words").alias("words")).collect()
    totals.sort(key=lambda r: (r["source"] is None, r["source"] or ""))
    sizes = [r["words"] for r in totals]
    targets = mix_targets(sizes, [weights(i) for i in range(len(sizes))], volume * sum(sizes), repeats)
    blocks = [repeats * (-(-s // BLOCK_WORDS) + slot_count) for s in sizes]
    quotas = sainte_lague(targets, round(float(targets.sum()) / BLOCK_WORDS), blocks)
    sources = spark.createDataFrame(
        [(r["source"], i, r["words"], float(t), int(q), min(slot_count, -(-r["words"] // SHARD_WORDS) or 1))
         for i, (r, t, q) in enumerate(zip(totals, targets, quotas))],
        "source string, source_no int, source_size long, target double, quota long, shards long")

    shard = F.floor(F.col("slot") * F.col("shards") / F.lit(slot_count)).cast("long").alias("shard")
    shards = (slots.join(sources, slots["source"].eqNullSafe(sources["source"]))
              .groupBy("source_no", shard, "quota").agg(F.sum("words").alias("words"))
              .withColumn("blocks", F.ceil(F.col("words") / BLOCK_WORDS))
              .withColumn("shard_group", F.floor(F.col("shard") / GROUP_SHARDS)))
    groups = shards.groupBy("source_no", "shard_group", "quota").agg(
        F.sum("words").alias("words"), F.sum("blocks").alias("blocks"))
    groups = _divide_quota(groups, ["source_no"], "shard_group", repeats)
    shards = _divide_quota(
        shards.drop("quota").join(groups.select("source_no", "shard_group", "quota"), ["source_no", "shard_group"]),
        ["source_no", "shard_group"], "shard", repeats).select("source_no", "shard", "blocks", "quota")

    placed = (sized.join(sources, sized["source"].eqNullSafe(sources["source"]))
              .select("doc", "size", "place", "key", "source_no", shard, "source_size", "target")
              .join(shards, ["source_no", "shard"]))
    order = Window.partitionBy("source_no", "shard").orderBy("place", "key", "size") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    end = F.sum("size").over(order)
    run = F.pmod(F.xxhash64(F.lit(seed), "source_no", "shard"), F.greatest("blocks", F.lit(1)))
    placed = placed.select(
        "doc", "size", "source_size", "target", end.alias("end"), (end - F.col("size")).alias("start"),
        F.coalesce(F.expr("quota div nullif(blocks, 0)"), F.lit(0)).alias("rounds"),
        (run * BLOCK_WORDS).alias("run_start"), (F.col("blocks") * BLOCK_WORDS).alias("around"),
        ((run + F.coalesce(F.expr("quota % nullif(blocks, 0)"), F.lit(0))) * BLOCK_WORDS).alias("run_end"))
    ranges = [_overlap(F.col("start"), F.col("end"), F.col("run_start"), F.col("run_end")),
              _overlap(F.col("start"), F.col("end"), F.lit(0), F.col("run_end") - F.col("around"))]
    cuts = F.filter(F.array(*[F.struct(a.cast("long").alias("start"), b.cast("long").alias("stop"))
                              for a, b in ranges]), lambda c: c["stop"] > c["start"])
    whole = F.exists(cuts, lambda c: c["stop"] - c["start"] == F.col("size"))
    return placed.select(
        "doc", "size", "source_size", "target",
        F.when(F.col("size") > 0, F.col("rounds") + whole.cast("long")).otherwise(0).alias("copies"),
        F.when(whole, F.slice(cuts, 1, 0)).otherwise(cuts).alias("cuts"))


def _divide_quota(parts: DataFrame, whole: list[str], part: str, repeats: int) -> DataFrame:
    """Divide the ``quota`` that all parts of a whole share among them by their ``words``."""
    def divide(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            quotas = []
            for own, quota in zip(batch.column("parts"), batch.column("quota").to_pylist()):
                words, blocks = (own.values.field(name).to_numpy() for name in ("words", "blocks"))
                quotas.append(sainte_lague(words, quota, repeats * blocks))
            yield batch.append_column("quotas", pa.array(quotas, pa.list_(pa.int64())))

    wholes = parts.groupBy(*whole, "quota").agg(F.sort_array(F.collect_list(F.struct(part, "words", "blocks"))).alias("parts"))
    divided = wholes.mapInArrow(divide, StructType([*wholes.schema, StructField("quotas", ArrayType(LongType()))]))
    return divided.select(*whole, F.explode(F.arrays_zip("parts", "quotas")).alias("own")) \
        .select(*whole, "own.parts.*", F.col("own.quotas").alias("quota"))


def taken_words(size: Column, copies: Column, cuts: Column) -> Column:
    """How many words of a document the mix takes, repeats counted."""
    return copies * size + F.aggregate(cuts, F.lit(0).cast("long"),
                                       lambda n, c: n + c["stop"] - c["start"])


def mixed_texts(mixed: DataFrame, text_column: str = "text") -> DataFrame:
    """The mix itself: each taken document as often as taken, and the cut passages.

    Returns the columns of ``doc``; a passage keeps the white space between its words.
    """
    columns = mixed.schema["doc"].dataType.names
    taken = mixed.select("doc", F.explode(F.concat(
        F.expr("transform(array_repeat(0, int(copies)), x -> struct(-1L as start, -1L as stop))"),
        "cuts")).alias("cut"))
    text = F.col("doc")[text_column]
    words = F.split(F.regexp_replace(text, r"^[\x20\x09-\x0D]+", ""),
                    r"(?<=[\x20\x09-\x0D])(?=[^\x20\x09-\x0D])")
    passage = F.array_join(F.slice(words, (F.col("cut.start") + 1).cast("int"),
                                   (F.col("cut.stop") - F.col("cut.start")).cast("int")), "")
    return taken.select(*[
        (F.when(F.col("cut.start") < 0, text).otherwise(passage) if c == text_column
         else F.col("doc")[c]).alias(c) for c in columns])
