"""Tries of conversations against a plain version over all beginnings."""

from __future__ import annotations

import random
from collections import defaultdict
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from salesloom.llm import prefix_tries


def plain_trie(conversations: dict[int, list[tuple]]) -> set[tuple]:
    """Every node by its definition."""
    members, ended = defaultdict(list), defaultdict(list)
    for conv, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
        ended[tuple(turns)].append(conv)
    rows = set()
    for node, convs in members.items():
        under = [n for n in members if n[:len(node)] == node]
        leaves = sum(not any(len(m) == len(n) + 1 and m[:-1] == n for m in under) for n in under)
        children = sum(len(n) == len(node) + 1 for n in under)
        kept = sum((len(members[n]) - 1) * len(n[-1][1].encode()) for n in under if n)
        parent = min(members[node[:-1]]) if node else None
        rows.add((min(convs), len(node), parent, len(convs), children, leaves, kept,
                  sha256(",".join(map(str, ended[node])).encode()).hexdigest()))
    return rows


def messages(conversations: dict[int, list[tuple]]) -> list[tuple]:
    return [(conv, i, *turn) for conv, turns in conversations.items() for i, turn in enumerate(turns)]


@pytest.mark.parametrize("shard_turns", [10**6, 60, 7])
def test_nodes_equal_the_plain_version(spark, shard_turns):
    # Made-up turns: many conversations share beginnings, a third are the same, one is long.
    rng = random.Random(shard_turns)
    said = [("user", "hé"), ("assistant", "hello"), ("user", ""), ("", "x" * 40)]
    talks = {conv * 3 - 50: [rng.choice(said) for _ in range(rng.randint(1, 5))] for conv in range(60)}
    talks |= {conv: said[:2] for conv in range(1000, 1030)} | {2000: said * 10, 2001: said * 10, 2002: said * 9}
    frame = spark.createDataFrame(messages(talks), "conv_id long, turn long, role string, text string").withColumn("depth", F.lit("own"))
    got = [tuple(r) for r in prefix_tries.prefix_trie(prefix_tries.turn_sequences(frame), shard_turns).collect()]
    assert len(got) == len(set(got)) and set(got) == plain_trie(talks)


def test_odd_conversations(spark):
    # Made-up rows: nulls in every column, a repeated message and a conversation without turns.
    rows = [(1, None, None, None), (1, 2, "user", "b"), (1, 2, "user", "b"), (2, None, "", ""), (None, 1, "user", "lost")]
    sequences = prefix_tries.turn_sequences(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    bare = spark.createDataFrame([(9, [], [])], "conv_id long, turns array<bigint>, bytes array<bigint>")
    got = {tuple(r) for r in prefix_tries.prefix_trie(sequences.unionByName(bare)).collect()}
    assert got == plain_trie({1: [("", ""), ("user", "b"), ("user", "b")], 2: [("", "")], 9: []})
    assert prefix_tries.prefix_trie(sequences.limit(0)).isEmpty()
