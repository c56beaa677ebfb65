"""Source mixing and sequence packing: apportionment, exact round trips and tight packing."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from lapse.llm import mixing
from lapse.llm.mixing import BLOCK_WORDS, mix_sources, mix_targets, mixed_texts, sainte_lague, taken_words
from lapse.llm.packing import best_fit, default_tokenizer, pack, sequences, token_pieces
from pyspark.sql import functions as F

DOCS = "doc_id long, text string, source string, size string"


@settings(max_examples=60, deadline=None)
@given(st.lists(st.integers(0, 1000), min_size=1, max_size=8), st.integers(0, 60), st.integers(1, 30))
def test_sainte_lague_gives_each_seat_to_the_highest_quotient(votes, seats, cap):
    expected = [0] * len(votes)
    for _ in range(seats):
        open_ = [i for i, v in enumerate(votes) if v > 0 and expected[i] < cap]
        if not open_:
            break
        expected[max(open_, key=lambda i: (votes[i] / (2 * expected[i] + 1), -i))] += 1
    assert sainte_lague(votes, seats, [cap] * len(votes)).tolist() == expected


def test_targets_stop_at_the_repeats_and_share_the_rest():
    targets = mix_targets([10, 1000, 1000], [3, 1, 2], 1500, 2)
    assert targets == pytest.approx([20, 1480 / 3, 2960 / 3])
    assert mix_targets([5, 0, 5], [1, 1, 1], 100, 2).tolist() == [10, 0, 10]
    assert mix_targets([], [], 0, 2).tolist() == []


def mixing_docs() -> list[tuple]:
    rng = random.Random(5)
    docs = [(i, " ".join(f"w{i}.{k}" for k in range(rng.randint(0, 300))), rng.choice(["a", "b", "b", "b", None]), "x")
            for i in range(400)]
    return docs + [(None, None, "a", None), (7, docs[7][1], docs[7][2], "x"), (401, " \n lead  and\ttail ", "c", "x"),
                   (402, "long " * 20_000, "d", "x")]


@pytest.mark.parametrize("shard_words, group_shards", [(mixing.SHARD_WORDS, mixing.GROUP_SHARDS), (500, 8)])
def test_mix_comes_near_its_targets_and_its_texts_hold_the_taken_words(spark, monkeypatch, shard_words, group_shards):
    monkeypatch.setattr(mixing, "SHARD_WORDS", shard_words)
    monkeypatch.setattr(mixing, "GROUP_SHARDS", group_shards)
    docs = spark.createDataFrame(mixing_docs(), DOCS)
    mixed = mix_sources(docs, lambda i: (3, 1, 2)[i % 3], 1.5, 2)
    rows = mixed.select("doc.*", F.col("size").alias("words"), "target",
                        taken_words(F.col("size"), F.col("copies"), F.col("cuts")).alias("taken")) \
        .toDF("doc_id", "text", "source", "clash", "words", "target", "taken").collect()
    assert len(rows) == len(mixing_docs())
    assert all(r["words"] == len((r["text"] or "").split()) and 0 <= r["taken"] <= 2 * r["words"] for r in rows)
    texts = mixed_texts(mixed).collect()
    for source in ("a", "b", "c", "d", None):
        own = [r for r in rows if r["source"] == source]
        taken = sum(r["taken"] for r in own)
        # The last block of each shard may be short.
        short = 2 * sum(r["words"] for r in own) // shard_words
        assert abs(taken - own[0]["target"]) <= (3 + short) * BLOCK_WORDS
        assert taken == sum(len(t["text"].split()) for t in texts if t["source"] == source)
    whole = {r["doc_id"]: r["text"] or "" for r in rows}
    assert all(t["text"] in whole[t["doc_id"]] for t in texts)


def test_mix_of_very_many_shards_takes_all_words(spark, monkeypatch):
    for name, value in (("MIN_SLOTS", 4), ("SLOT_ROWS", 2), ("SHARD_WORDS", 1), ("GROUP_SHARDS", 16)):
        monkeypatch.setattr(mixing, name, value)
    docs = spark.range(2000).selectExpr("id AS doc_id", "repeat('w ', 64) AS text", "'a' AS source")
    taken = mix_sources(docs, lambda i: 1).select(taken_words(F.col("size"), F.col("copies"), F.col("cuts"))).collect()
    assert [t[0] for t in taken] == [64] * 2000


def test_mix_is_repeatable_and_handles_empty_tables(spark):
    docs = spark.createDataFrame(mixing_docs(), DOCS)
    runs = [sorted(map(str, mix_sources(d, lambda i: 1, 0.7).select("doc.doc_id", "copies", "cuts").collect()))
            for d in (docs, docs.repartition(7))]
    assert runs[0] == runs[1]
    assert mix_sources(docs.limit(0), lambda i: 1).count() == 0
    assert mixed_texts(mix_sources(docs.where("text is null"), lambda i: 1)).count() == 0


@settings(max_examples=80, deadline=None)
@given(st.lists(st.integers(1, 60), min_size=1, max_size=120))
def test_best_fit_fills_bins_without_gaps_or_overlaps(lengths):
    bins, offsets = best_fit(lengths, 60)
    used: dict[int, int] = {}
    for b, o, n in sorted(zip(bins.tolist(), offsets.tolist(), lengths)):
        assert used.get(b, 0) == o
        used[b] = o + n
    assert all(n <= 60 for n in used.values())
    assert len(used) <= 1.25 * -(-sum(lengths) // 60) + sum(n > 30 for n in lengths) + 1


def test_best_fit_is_near_the_lower_bound_on_mixed_lengths():
    lengths = np.minimum(np.random.default_rng(1).lognormal(6.3, 1, 20_000).astype(int) + 1, 2048)
    bins, _ = best_fit(lengths.tolist(), 2048)
    assert bins.max() + 1 <= 1.002 * lengths.sum() / 2048 + 1


def test_packed_documents_decode_to_the_tokenizer_ids(spark):
    # Made-up texts with control strings, rare letters and marks that could be split wrongly.
    texts = ["", None, "Don't stop... <|endoftext|> now!!", "ÀÉ éa ΑΣ. Σ%% x%%.", "a" * 900, "1234.5 'tis I'm,",
             "word, " * 3000, "中文。字符!", "tab\tand space wide", "İstanbul. ǅ, ½. ².",
             "<|ENDOFTEXT|> <|endoftext|>, a<|EndOfText|>b", "J\u030c T\u0308 H\u0331, K\u212a. HELLO World!"] * 2
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    tokenizer = Tokenizer.from_file(default_tokenizer())
    pieces = pack(token_pieces(docs, default_tokenizer(), 256), 256)
    rows = pieces.collect()
    for i, text in enumerate(texts):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        own = sorted((r for r in rows if r["doc_id"] == i), key=lambda r: r["piece"])
        assert b"".join(r["ids"] for r in own) == np.array(ids, "<u4").tobytes()
        assert [r["start"] for r in own] == list(range(0, len(ids), 256))
    for row in sequences(pieces).collect():
        assert len(row["ids"]) == 4 * row["length"] <= 4 * 256
        parts = sorted((r for r in rows if r["sequence_id"] == row["sequence_id"]), key=lambda r: r["offset"])
        assert zlib.crc32(b"".join(r["ids"] for r in parts)) == zlib.crc32(row["ids"])
    assert pack(token_pieces(docs.limit(0), default_tokenizer())).count() == 0


def test_word_by_word_ids_equal_whole_text_ids_on_real_documents(spark):
    docs = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001", "documents.parquet"))
    tokenizer = Tokenizer.from_file(default_tokenizer())
    texts = {r["doc_id"]: r["text"] for r in docs.collect()}
    for row in token_pieces(docs, default_tokenizer(), 10**6).collect():
        ids = tokenizer.encode(texts[row["doc_id"]], add_special_tokens=False).ids + [0]
        assert row["ids"] == np.array(ids, "<u4").tobytes()


def test_few_documents_leave_one_sequence_part_empty(spark):
    docs = spark.range(3000).selectExpr("id doc_id", "repeat('word ', cast(id % 200 as int)) text").repartition(16)
    found = pack(token_pieces(docs, default_tokenizer(), 256), 256, docs.count())
    total, used = found.selectExpr("sum(length)", "count(distinct sequence_id)").first()
    assert used <= 1.02 * total / 256 + 1
