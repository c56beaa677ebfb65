"""Exact and near duplicates against brute force over small, odd tables."""

from __future__ import annotations

import random
from itertools import combinations

import pytest
import xxhash

from lapse.llm.components import connected_components
from lapse.llm.exact_dedup import CuckooIndex, drop_exact_duplicates, duplicate_report
from lapse.llm.simhash import drop_near_duplicates, near_duplicates, near_links

DOCS = "doc_id long, text string, row string"


def odd_docs() -> list[tuple]:
    rng = random.Random(3)
    words = [rng.choice("abcdefgh") * rng.randint(1, 4) for _ in range(60)]
    docs = [(i, " ".join(rng.choice(words) for _ in range(rng.randint(0, 40))), "x") for i in range(60)]
    docs += [(100 + i, docs[i % 7][1].upper(), None) for i in range(25)]
    docs += [(None, None, "n"), (None, "", "n"), (5, docs[5][1], "x"), (5, docs[5][1], "x"), (200, None, "n"),
             (201, "É é É", "u"), (202, "é É É", "u"), (203, "word " * 30_000, "long"), (204, " \n ", "blank")]
    return docs


def fold(text: str | None) -> str:
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")


def test_cuckoo_index_agrees_with_a_dict():
    rng, index, known = random.Random(1), CuckooIndex(2), {}
    for step in range(6000):
        digest = rng.randrange(1500).to_bytes(2, "big") * 8 if step % 2 else rng.randrange(1500).to_bytes(16, "little")
        if digest in known and rng.random() < 0.6:
            assert index.delete(digest) == known.pop(digest)
        elif digest not in known:
            index.insert(digest, step)
            known[digest] = step
    assert dict(index.items()) == known and index.size == len(known)
    assert all(index.values[index.find(d)] == v for d, v in known.items())
    assert index.find(b"none" * 4) == -1 and index.delete(b"none" * 4) is None


def test_exact_duplicates_match_brute_force(spark):
    docs = odd_docs()
    got = duplicate_report(spark.createDataFrame(docs, DOCS).repartition(5)).collect()
    assert sorted(r["doc_id"] or -1 for r in got) == sorted(d[0] or -1 for d in docs)
    groups: dict[str, list] = {}
    for doc_id, text, _ in docs:
        groups.setdefault(fold(text), []).append(doc_id)
    expected = {(min(ids, key=lambda i: (i is not None, -(i or 0))) if False else
                 max((i for i in ids if i is not None), default=None), len(ids)) for ids in groups.values()}
    assert {(r["keep_id"], r["group_size"]) for r in got} == expected
    assert sum(r["kept"] for r in got) == len(groups)
    assert all(r["doc_id"] == r["keep_id"] for r in got if r["kept"])


def test_dropping_exact_duplicates_keeps_one_row_of_each_text(spark):
    docs = spark.createDataFrame(odd_docs(), DOCS)
    kept = drop_exact_duplicates(docs)
    assert kept.columns == docs.columns
    texts = [fold(r["text"]) for r in kept.collect()]
    assert sorted(texts) == sorted({fold(d[1]) for d in odd_docs()})
    assert drop_exact_duplicates(docs.limit(0)).count() == 0


def slow_fingerprint(text: str | None, span: int = 4) -> int:
    words = fold(text).encode().split()
    if not words:
        return 0
    span = min(span, len(words))
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i: i + span]), 42) for i in range(len(words) - span + 1)]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def slow_components(prints: list[int], distance: int) -> list[int]:
    root = list(range(len(prints)))
    for i, j in combinations(range(len(prints)), 2):
        if (prints[i] ^ prints[j]).bit_count() <= distance:
            a, b = root[i], root[j]
            root = [a if r == b else r for r in root]
    return root


def test_near_duplicates_match_brute_force(spark):
    docs = [d for d in odd_docs() if d[2] != "long"]
    text = " ".join(f"w{i}" for i in range(400))
    docs += [(300 + i, text.replace(f"w{i * 9} ", "other "), "near") for i in range(20)]
    got = near_duplicates(spark.createDataFrame(docs, DOCS)).collect()
    prints = [slow_fingerprint(d[1]) for d in docs]
    assert sorted((d[0] or -1, p) for d, p in zip(docs, prints)) == \
        sorted((r["id"] or -1, r["fp"] % 2**64) for r in got)
    members: dict[int, list] = {}
    for root, doc in zip(slow_components(prints, 4), docs):
        members.setdefault(root, []).append(doc[0])
    expected = sorted((str(i), str(min((x for x in ids if x is not None), default=None)))
                      for ids in members.values() for i in ids)
    assert sorted((str(r["id"]), str(r["component_id"])) for r in got) == expected
    assert drop_near_duplicates(spark.createDataFrame(docs, DOCS)).count() == len(members)


@pytest.mark.parametrize("parts", [1, 2])
def test_ball_hashing_links_every_near_pair(spark, parts):
    rng = random.Random(parts)
    prints = {rng.getrandbits(64) for _ in range(150)}
    for base in list(prints)[:12]:
        for _ in range(25):
            prints.add(base ^ sum(1 << b for b in rng.sample(range(64), rng.randint(1, 5))))
    prints = sorted(prints)
    signed = [(p - 2**64 if p >> 63 else p,) for p in prints]
    links = near_links(spark.createDataFrame(signed, "fp long"), 4, parts)
    roots = {r["node"] % 2**64: r["root"] for r in connected_components(links).collect()}
    expected = slow_components(prints, 4)
    got = [roots.get(p, ("alone", p)) for p in prints]
    assert len(set(got)) == len(set(expected)) == len(set(zip(got, expected)))


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(7, 7), (300, 301)]
    roots = {r["node"]: r["root"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert roots == {**dict.fromkeys(range(41), 0), **dict.fromkeys(range(100, 160), 100), 300: 300, 301: 300}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_near_duplicates_of_no_documents(spark):
    assert near_duplicates(spark.createDataFrame([], DOCS)).count() == 0
