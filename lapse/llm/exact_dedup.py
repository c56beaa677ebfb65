"""Exact duplicates through a cuckoo-filter index of live digests."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapse.llm.tables import free_name, in_small_batches, numbered, stored
from lapse.llm.text import utf8
from lapse.operators.relational import drop_keys

SLOTS = 4
MAX_KICKS = 200
# A first pass hands its entries on when it holds so many; the second has one partition for so many.
INDEX_ROWS = 500_000


class CuckooIndex:
    """A cuckoo filter whose slots also hold the digest and a value.

    A lookup compares short tags in two buckets and verifies a hit against the
    digest stored in that slot, so different texts are never taken for equal. An
    insertion that finds no room after ``MAX_KICKS`` moves doubles the table and
    enters all stored digests again.
    """

    def __init__(self, buckets: int = 256):
        self._clear(buckets)

    def _clear(self, buckets: int) -> None:
        self.mask, self.size = buckets - 1, 0
        self.tags = bytearray(buckets * SLOTS * 2)
        self.keys: list[bytes | None] = [None] * (buckets * SLOTS)
        self.values: list[object] = [None] * (buckets * SLOTS)

    def _places(self, digest: bytes) -> tuple[bytes, int, int]:
        tag = digest[:2] if digest[:2] != b"\0\0" else b"\0\1"
        bucket = int.from_bytes(digest[2:10], "little") & self.mask
        return tag, bucket, self._other(bucket, tag)

    def _other(self, bucket: int, tag: bytes) -> int:
        return bucket ^ (int.from_bytes(tag, "little") * 0x5BD1E995 & self.mask)

    def find(self, digest: bytes) -> int:
        """The slot of a live digest, or -1."""
        tag, first, second = self._places(digest)
        for bucket in (first, second):
            for slot in range(bucket * SLOTS, bucket * SLOTS + SLOTS):
                if self.tags[2 * slot: 2 * slot + 2] == tag and self.keys[slot] == digest:
                    return slot
        return -1

    def _put(self, slot: int, tag: bytes, digest: bytes | None, value: object) -> None:
        self.tags[2 * slot: 2 * slot + 2] = tag
        self.keys[slot], self.values[slot] = digest, value

    def insert(self, digest: bytes, value: object) -> None:
        """Enter a digest that is not in the index."""
        tag, first, second = self._places(digest)
        bucket = first
        for kick in range(MAX_KICKS):
            for choice in (first, second) if not kick else (bucket,):
                for slot in range(choice * SLOTS, choice * SLOTS + SLOTS):
                    if self.keys[slot] is None:
                        self._put(slot, tag, digest, value)
                        self.size += 1
                        return
            slot = bucket * SLOTS + kick % SLOTS
            moved = bytes(self.tags[2 * slot: 2 * slot + 2]), self.keys[slot], self.values[slot]
            self._put(slot, tag, digest, value)
            tag, digest, value = moved
            bucket = self._other(bucket, tag)
        entries = [*self.items(), (digest, value)]
        self._clear(2 * (self.mask + 1))
        for entry in entries:
            self.insert(*entry)

    def delete(self, digest: bytes) -> object:
        """Remove a live digest and return its value; None if it is not there."""
        slot = self.find(digest)
        if slot < 0:
            return None
        value = self.values[slot]
        self._put(slot, b"\0\0", None, None)
        self.size -= 1
        return value

    def items(self) -> Iterator[tuple[bytes, object]]:
        return ((k, v) for k, v in zip(self.keys, self.values) if k is not None)


DIGEST_SCHEMA = "row long, id long, digest binary"
HOLDER_SCHEMA = "digest binary, has_id boolean, id long, row long, copies long"


def _digests(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each text after lower-casing A-Z."""
    for batch in batches:
        digests = [hashlib.sha256(t.lower()).digest() for t in utf8(batch.column(2)).to_pylist()]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(1), pa.array(digests, pa.binary())], ["row", "id", "digest"])


def _holders(batches: Iterable[pa.RecordBatch], limit: int | None) -> Iterator[pa.RecordBatch]:
    """The holder and the number of copies of each digest, by way of the index.

    A row that outranks the holder of its digest takes its place: the old entry
    is deleted and the new one inserted. At ``limit`` entries they are handed on.
    """
    index = CuckooIndex()

    def entries() -> Iterator[pa.RecordBatch]:
        rows = list(index.items())
        for i in range(0, len(rows), 20_000):
            part = rows[i: i + 20_000]
            rank, copies = zip(*[v for _, v in part])
            has_id, ids, numbers = zip(*rank)
            yield pa.RecordBatch.from_arrays(
                [pa.array([k for k, _ in part], pa.binary()), pa.array(has_id), pa.array(ids, pa.int64()),
                 pa.array(numbers, pa.int64()), pa.array(copies, pa.int64())],
                ["digest", "has_id", "id", "row", "copies"])

    for batch in batches:
        for digest, *rank, copies in zip(*[c.to_pylist() for c in batch.columns]):
            slot, rank = index.find(digest), tuple(rank)
            if slot < 0:
                index.insert(digest, (rank, copies))
            elif index.values[slot][0] >= rank:
                index.values[slot] = index.values[slot][0], index.values[slot][1] + copies
            else:
                index.insert(digest, (rank, index.delete(digest)[1] + copies))
        if limit and index.size >= limit:
            yield from entries()
            index = CuckooIndex()
    yield from entries()


def duplicate_holders(docs: DataFrame, row_column: str, id_column: str = "doc_id",
                      text_column: str = "text") -> tuple[DataFrame, DataFrame]:
    """``(digests, holders)``: each row's digest, and for each digest the row that stays.

    Texts are equal when identical after lower-casing A-Z; NULL counts as
    empty. The row with the largest id stays, among equal ids that with the
    largest ``row_column``; a NULL id only if there is no other. Each partition
    folds its own copies first, so a text with very many copies sends few rows on.
    """
    digests = stored(in_small_batches(docs).select(
        F.col(row_column).alias("row"), F.col(id_column).cast("long").alias("id"), F.col(text_column))
        .mapInArrow(_digests, DIGEST_SCHEMA), "digests")
    parts = -(-digests.count() // INDEX_ROWS) or 1
    parts = max(parts, int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    holders = (digests.select("digest", F.col("id").isNotNull().alias("has_id"),
                              F.coalesce("id", F.lit(0)).alias("id"), "row", F.lit(1).cast("long").alias("copies"))
               .mapInArrow(lambda b: _holders(b, INDEX_ROWS), HOLDER_SCHEMA)
               .repartition(parts, "digest")
               .mapInArrow(lambda b: _holders(b, None), HOLDER_SCHEMA))
    return digests, holders


def duplicate_report(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """For every row: who holds its text, the number of copies, and whether it stays.

    Returns ``doc_id, keep_id, group_size, kept, text_sha256``. Of rows equal in
    id and text, one is kept. No rows give no rows.
    """
    row = free_name(docs, "row")
    slim = docs.select(id_column, text_column).withColumn(row, F.monotonically_increasing_id())
    digests, holders = duplicate_holders(slim, row, id_column, text_column)
    holders = holders.select("digest", F.when(F.col("has_id"), F.col("id")).alias("keep_id"),
                             F.col("row").alias("keep_row"), "copies")
    return digests.join(holders, "digest").select(
        F.col("id").alias("doc_id"), "keep_id", F.col("copies").alias("group_size"),
        (F.col("row") == F.col("keep_row")).alias("kept"), F.lower(F.hex("digest")).alias("text_sha256"))


def drop_exact_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``docs`` with one row for each text, that with the largest id; all columns are kept.

    A NULL text is an empty one. Of equal rows one stays; an empty table gives no rows.
    """
    row = free_name(docs, "row")
    rows = numbered(docs, row, "rows")
    digests, holders = duplicate_holders(rows, row, id_column, text_column)
    groups = holders.where("copies > 1").select("digest", F.col("row").alias("keep_row"))
    losers = digests.join(groups, "digest").where("row <> keep_row").select("row")
    return drop_keys(rows, row, losers, "row").drop(row)
