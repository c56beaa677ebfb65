"""Packing tokenized documents into fixed-length training sequences."""

from __future__ import annotations

import os
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from lapse.llm.tables import in_small_batches
from lapse.llm.text import utf8

END_OF_DOCUMENT = 0
# Pieces that are packed together; a task holds so many at a time.
PACKED_TOGETHER = 32_768
# Fewer, if they carry more bytes than this.
PACKED_BYTES = 48_000_000
# Documents whose pieces go to one partition, if their number is known.
GROUP_DOCUMENTS = 16_384
CACHED_WORDS = 600_000
_MARKS = b".,!?;:|%*$&#"


class WordTokens(dict):
    """Token ids (little-endian, 4 bytes each) of words, each encoded once.

    For tokenizers that lower-case and drop white space, so that a text's ids are
    those of its words one after the other. Marks after a word are tokens of
    their own, so a word with marks is put together from known parts. Words of
    plain letters are looked up in lower case; all others go to the tokenizer
    as they are, since case matters in control strings and before accents.
    """

    def __init__(self, path: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)

    def __missing__(self, word: bytes) -> bytes:
        stem = word.rstrip(_MARKS)
        if word.isalpha() and not word.islower():
            ids = self[word.lower()]
        elif stem and len(stem) < len(word) and stem.decode(errors="replace")[-1].isalpha():
            ids = self[stem] + self[word[len(stem):]]
        else:
            ids = np.array(self.tokenizer.encode(word.decode(errors="replace"), add_special_tokens=False).ids, "<u4").tobytes()
        self[word] = ids
        return ids

    def text(self, text: bytes) -> bytes:
        if len(self) > CACHED_WORDS:
            self.clear()
        return b"".join(map(self.__getitem__, text.split()))


@lru_cache(maxsize=1)
def _word_tokens(path: str) -> WordTokens:
    return WordTokens(path)


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = 2048, id_column: str = "doc_id",
                 text_column: str = "text") -> DataFrame:
    """``doc_id, piece, start, length, ids`` for every piece of every document.

    A document is its tokens and an end mark. Only documents longer than
    ``capacity`` are cut, into full pieces and a last one. A NULL or empty text is
    the end mark alone. ``ids`` holds little-endian 32-bit numbers.
    """
    end, most = END_OF_DOCUMENT.to_bytes(4, "little"), 4 * capacity

    def pieces(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = _word_tokens(tokenizer)
        for batch in batches:
            keys, texts = batch.column(0), utf8(batch.column(1))
            rows: list[tuple[int, int, bytes]] = []
            held = 0
            for i in range(len(texts)):
                ids = words.text(texts[i].as_py()) + end
                for start in range(0, len(ids), most):
                    rows.append((i, start, ids[start: start + most]))
                    held += min(most, len(ids) - start)
                    if held > 4_000_000:
                        yield table(keys, rows)
                        rows, held = [], 0
            if rows:
                yield table(keys, rows)

    def table(keys: pa.Array, rows: list[tuple[int, int, bytes]]) -> pa.RecordBatch:
        at, starts, ids = zip(*rows)
        return pa.RecordBatch.from_arrays(
            [keys.take(pa.array(at)), pa.array([s // most for s in starts], pa.int32()),
             pa.array([s // 4 for s in starts], pa.int64()), pa.array([len(x) // 4 for x in ids], pa.int64()),
             pa.array(ids, pa.binary())], ["doc_id", "piece", "start", "length", "ids"])

    return in_small_batches(docs).select(F.col(id_column).cast("long"), text_column) \
        .mapInArrow(pieces, "doc_id long, piece int, start long, length long, ids binary")


def best_fit(lengths: Sequence[int], capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """``(bin, offset)`` of each item, none longer than ``capacity``.

    No more than two items above a third of the capacity share a bin: from the
    longest on, each is matched with the longest other one that fits beside it.
    Shorter items, longest first, go to the bin with the smallest gap that holds them.
    """
    by_length: dict[int, list[int]] = defaultdict(list)
    for i, length in enumerate(lengths):
        by_length[length].append(i)
    bins, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    gaps: dict[int, list[int]] = defaultdict(list)
    open_gaps = opened = 0
    large = [n for n in sorted(by_length, reverse=True) if 3 * n > capacity]
    waiting = sum(1 << n for n in large)

    def take(length: int) -> int:
        nonlocal waiting
        item = by_length[length].pop()
        if not by_length[length]:
            waiting &= ~(1 << length)
        return item

    for length in large:
        while by_length[length]:
            bins[take(length)] = opened
            partner = (waiting & ((1 << (capacity - length + 1)) - 1)).bit_length() - 1
            gap = capacity - length
            if partner > 0:
                other = take(partner)
                bins[other], offsets[other] = opened, length
                gap -= partner
            gaps[gap].append(opened)
            open_gaps |= 1 << gap
            opened += 1
    for length in sorted((n for n in by_length if 3 * n <= capacity), reverse=True):
        for item in by_length[length]:
            fitting = open_gaps >> length
            if fitting:
                gap = length + (fitting & -fitting).bit_length() - 1
                chosen = gaps[gap].pop()
                if not gaps[gap]:
                    open_gaps &= ~(1 << gap)
            else:
                gap, chosen, opened = capacity, opened, opened + 1
            bins[item], offsets[item] = chosen, capacity - gap
            gaps[gap - length].append(chosen)
            open_gaps |= 1 << (gap - length)
    return bins, offsets


def pack(pieces: DataFrame, capacity: int = 2048, documents: int | None = None) -> DataFrame:
    """``pieces`` with the sequence and the place in it of each: ``sequence_id, offset``.

    Pieces are spread over the partitions at random and packed in groups of
    ``PACKED_TOGETHER``, so memory stays bounded and each group may leave one
    sequence part empty. With the number of ``documents`` that the pieces come
    from, few documents make few groups. No rows give no rows.
    """
    schema = StructType(list(pieces.schema.fields)).add("sequence_id", "long").add("offset", "long")

    def packed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        used, held, rows = TaskContext.get().partitionId() << 40, [], 0

        def group() -> Iterator[pa.RecordBatch]:
            nonlocal used, held, rows
            table = pa.Table.from_batches(held)
            bins, offsets = best_fit(table.column("length").to_pylist(), capacity)
            table = table.append_column("sequence_id", pa.array(bins + used)) \
                .append_column("offset", pa.array(offsets))
            used, held, rows = used + int(bins.max()) + 1, [], 0
            yield from table.to_batches(max_chunksize=1024)

        for batch in batches:
            while batch.num_rows:
                part = batch.slice(0, PACKED_TOGETHER - rows)
                batch = batch.slice(part.num_rows)
                held.append(part)
                rows += part.num_rows
                if rows == PACKED_TOGETHER or sum(b.nbytes for b in held) > PACKED_BYTES:
                    yield from group()
        if rows:
            yield from group()

    spread = F.xxhash64("doc_id", "piece", "length")
    groups = [] if documents is None else [max(1, -(-documents // GROUP_DOCUMENTS))]
    return pieces.repartition(*groups, spread).mapInArrow(packed, schema)


def sequences(packed: DataFrame) -> DataFrame:
    """The training sequences: ``sequence_id, length, doc_ids, ids``, tokens in packing order."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return packed.groupBy("sequence_id").agg(F.sum("length").alias("length"), parts.alias("parts")) \
        .select("sequence_id", "length", F.col("parts.doc_id").alias("doc_ids"),
                F.aggregate("parts", F.lit(b""), lambda all_, p: F.concat(all_, p["ids"])).alias("ids"))


def default_tokenizer() -> str:
    """The word tokenizer in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
