"""Prefix trees of conversations against brute force over small, odd tables."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

from lapse.llm.prefix_trie import number_turns, prefix_trie, rank_list, summarize_trie

TURNS = "conv_id long, turn long, role string, text string, depth string"


def odd_turns() -> list[tuple]:
    """Made-up turns: shared openings, one long conversation, NULLs and repeated rows."""
    rng = random.Random(4)
    rows = [(c, t, rng.choice(["user", "assistant", None]), rng.choice(["a", "é", "", None]), "x")
            for c in range(60) for t in range(rng.randint(1, 6))]
    rows += [(70, t, "user", "a" if t < 3 else f"turn {t}", "x") for t in range(400)]
    rows += [(71, None, "user", "a", None), (71, None, "user", "a", None), (71, 1, "b", "word " * 20_000, None), (None, 1, "user", "a", "x")]
    return rows


def slow_trie(rows: list[tuple], extra: list[int]) -> list[tuple]:
    conversations = defaultdict(list, {c: [] for c in extra})
    for conv, turn, role, text, _ in rows:
        if conv is not None:
            conversations[conv].append((turn is not None, turn or 0, role or "", text or ""))
    built = {c: tuple(t[2:] for t in sorted(turns)) for c, turns in conversations.items()}
    members, children = defaultdict(list), defaultdict(int)
    for conv, turns in built.items():
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv)
    leaves, saved = defaultdict(int), defaultdict(int)
    for node in members:
        if node:
            children[node[:-1]] += 1
    for node, convs in members.items():
        for depth in range(len(node) + 1):
            saved[node[:depth]] += (len(convs) - 1) * len(node[-1][1].encode()) if node else 0
            leaves[node[:depth]] += not children[node]
    return sorted(((min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs), children[node], leaves[node], saved[node],
                    hashlib.sha256(",".join(str(c) for c in sorted(convs) if len(built[c]) == len(node)).encode()).hexdigest())
                   for node, convs in members.items()), key=repr)


def test_trie_matches_brute_force(spark):
    rows = odd_turns()
    turns = number_turns(spark.createDataFrame(rows, TURNS).repartition(6))
    convs = turns.select("conv").union(spark.range(900, 903).toDF("conv"))
    trie = summarize_trie(prefix_trie(turns, convs)).collect()
    assert sorted((tuple(r)[:-1] for r in trie), key=repr) == slow_trie(rows, [900, 901, 902])
    place = {(r["conv_id"], r["depth"]): r["position"] for r in trie}
    assert len(set(place.values())) == len(trie) and place[0, 0] == 0
    assert all(r["position"] > place[r["parent_conv_id"], r["depth"] - 1] for r in trie if r["depth"])


def test_no_turns(spark):
    turns = number_turns(spark.createDataFrame([(None, 1, "user", "a", "x")], TURNS))
    assert summarize_trie(prefix_trie(turns)).count() == 0


def test_list_ranks_are_suffix_sums(spark):
    order = random.Random(1).sample(range(100), 100)
    rows = [(a, b, 1, a) for a, b in zip(order, order[1:] + [None])]
    ranks = {r["id"]: (r["one"], r["own"]) for r in
             rank_list(spark.createDataFrame(rows, "id long, next long, one long, own long"), "id", ["one", "own"]).collect()}
    assert ranks == {a: (100 - i, sum(order[i:])) for i, a in enumerate(order)}
